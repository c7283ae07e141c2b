"""Set phrases: word sequences that occur together more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, bounded_batches, mix, ngram_hashes, split_words, word_hashes
from ledgerlens.operators.stats import join_small
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FILTER_BITS = 27  # the table of frequent pairs has 2^27 bits, 16 MB, whatever the data

_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[list(PIECE_ENDS)] = ord("\n")


class Pieces:
    """Words of a batch of texts in lower case, and which of them continue in the same piece."""

    def __init__(self, texts: pa.Array, lang_hash: np.ndarray):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        raw = texts.buffers()[2]
        data = _AS_SPACE[np.frombuffer(raw if raw is not None else b"", dtype=np.uint8)]
        words = split_words(pa.LargeStringArray.from_buffers(
            len(texts), texts.buffers()[1], pa.py_buffer(data), offset=texts.offset), lower=True)
        ends = np.cumsum(words.data == ord("\n"))[words.start] if len(words) else np.empty(0, np.int64)
        self.text = words.text_of_word()
        self.goes_on = np.append((np.diff(ends) == 0) & (np.diff(self.text) == 0), False)[:len(words)]
        encoded = _strings(words).dictionary_encode()
        self.words, self.ids = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        # A pair's number depends on both words and the language of the text.
        self.pairs = np.zeros(len(words), dtype=np.uint64)
        if len(words):
            self.pairs[:-1] = ngram_hashes(word_hashes(words), 2)
            self.pairs = mix(self.pairs ^ lang_hash[self.text])


def _strings(words: Words) -> pa.Array:
    length = words.end - words.start
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(words.start - offsets[:-1], length)]
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data))


def _count(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of one row with each distinct value, and how many have it."""
    _, first, n = np.unique(values, return_index=True, return_counts=True)
    return first, n


def _word_counts(rows: DataFrame, min_count: int) -> DataFrame:
    """Frequent words (``lang``, ``word``), frequent pairs (``pair``) and all words of a language (``lang`` alone)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            pieces = Pieces(batch["text"], batch["lang_hash"].to_numpy().view(np.uint64))
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[pieces.text]
            total, n_total = _count(lang)
            word, n_word = _count(lang * (len(pieces.words) + 1) + pieces.ids)
            pair, n_pair = _count(pieces.pairs[pieces.goes_on])
            none = np.full(len(total), -1)
            yield pa.record_batch([
                _take(langs.dictionary, np.concatenate([lang[total], lang[word], np.full(len(pair), -1)])),
                _take(pieces.words, np.concatenate([none, pieces.ids[word], np.full(len(pair), -1)])).cast(pa.string()),
                _take(pa.array(pieces.pairs[pieces.goes_on].view(np.int64)), np.concatenate([none, np.full(len(word), -1), pair])),
                pa.array(np.concatenate([n_total, n_word, n_pair]))], names=["lang", "word", "pair", "n"])

    return (rows.mapInArrow(count, "lang string, word string, pair long, n long")
            .groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("word").isNull() & F.col("pair").isNull())).checkpoint())


def _take(values: pa.Array, places: np.ndarray) -> pa.Array:
    """Values at the places; null where a place is -1."""
    return values.take(pa.array(places, mask=places < 0))


def _pair_filter(counts: DataFrame) -> np.ndarray:
    """A bit for every frequent pair. Its size is fixed; pairs may share a bit, which only lets more through."""
    place = F.shiftrightunsigned("pair", 64 - FILTER_BITS)
    bits = (counts.where("pair IS NOT NULL")
            .groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
            .toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _longest_sequences(rows: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """Counts of all sequences of ``longest`` words and of shorter ones that end a piece.

    Pieces are cut between words that are no frequent pair: no frequent phrase
    goes across. Of each piece the last ``longest - 1`` words, or all if it has
    fewer, are its end; single words are left out.
    """
    table = rows.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            pieces = Pieces(batch["text"], batch["lang_hash"].to_numpy().view(np.uint64))
            place = (pieces.pairs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            goes_on = pieces.goes_on & (table.value[place >> 6] >> (place & 63) & 1).astype(bool)
            last = np.flatnonzero(~goes_on)
            left = last[np.searchsorted(last, np.arange(len(goes_on)))] - np.arange(len(goes_on)) + 1
            begins = ~np.concatenate([[False], goes_on[:-1]]) if len(goes_on) else goes_on
            start = np.flatnonzero((left >= longest - 1) | (begins & (left >= 2)))
            size = np.minimum(left[start], longest)
            langs = batch["lang"].dictionary_encode()
            code = langs.indices.to_numpy().astype(np.int64)[pieces.text[start]]
            none = len(pieces.words)
            for k in range(longest):
                word = np.where(k < size, pieces.ids[np.minimum(start + k, len(goes_on) - 1)], none)
                code = np.unique(code * (none + 1) + word, return_inverse=True)[1]
            first, n = _count(code)
            words, ids = pieces.words.to_pylist(), pieces.ids.tolist()
            phrases = [" ".join([words[i] for i in ids[a:a + k]]) for a, k in zip(start[first].tolist(), size[first].tolist())]
            yield pa.record_batch([
                batch["lang"].take(pa.array(pieces.text[start[first]])), pa.array(phrases, pa.string()),
                pa.array(size[first], pa.int32()), pa.array(n)], names=["lang", "phrase", "words", "n"])

    return (rows.mapInArrow(cut, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).checkpoint())


def _first(k) -> F.Column:
    return F.substring_index("phrase", " ", k)


def phrase_counts(sequences: DataFrame, longest: int) -> list[DataFrame]:
    """Counts of all phrases of 2, 3, ... ``longest`` words, from the longest ones.

    The longest sequences are the edges of a graph, each from the node of its
    first words to that of its last. A node occurs as often as edges leave it,
    plus the times that it ends a piece. The same holds for every shorter
    length, with the next longer phrases as edges.
    """
    counts = [sequences.where(F.col("words") == longest).select("lang", "phrase", "n")]
    ends = sequences.where(F.col("words") < longest)
    for k in range(longest - 1, 1, -1):
        leaving = counts[0].select("lang", _first(k).alias("phrase"), "n")
        ending = ends.where(F.col("words") >= k).select("lang", _first(-k).alias("phrase"), "n")
        counts.insert(0, leaving.unionByName(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return counts


def unbranched_passages(edges: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """The longest text around each edge that always occurs whole: ``lang``, ``phrase``, ``passage``.

    Where one edge brings all the occurrences of a node and one edge takes them
    all on, the two belong to one path. Every edge learns the end of its path and
    its distance to it by doubling jumps, so the number of passes grows with the
    logarithm of the longest path. A path is a part of one piece of text, so
    putting its words together is a task of bounded size.
    """
    flow = nodes.select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))
    into = edges.select("lang", "phrase", _first(1 - longest).alias("node"), "n").join(flow, ["lang", "node"]).where("n = flow")
    out = (edges.select("lang", F.col("phrase").alias("next"), F.substring_index("phrase", " ", longest - 1).alias("node"), "n")
           .join(flow, ["lang", "node"]).where("n = flow"))
    steps = into.select("lang", "phrase", "node").join(out.select("lang", "next", "node"), ["lang", "node"])
    jumps = (edges.join(steps.select("lang", "phrase", "next"), ["lang", "phrase"], "left")
             .select("lang", "phrase", F.coalesce("next", "phrase").alias("last"),
                     F.col("next").isNotNull().cast("long").alias("far")).checkpoint())
    total = None
    while (now := jumps.agg(F.sum("far")).first()[0]) != total:
        total = now
        onward = jumps.select("lang", F.col("phrase").alias("last"), F.col("last").alias("_last"), F.col("far").alias("_far"))
        jumps = (jumps.join(onward, ["lang", "last"])
                 .select("lang", "phrase", F.col("_last").alias("last"), (F.col("far") + F.col("_far")).alias("far")).checkpoint())
    word = F.substring_index("phrase", " ", -1)
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("far")).alias("at"), word.alias("word"))))
    passages = (jumps.groupBy("lang", "last").agg(in_order.alias("w"), F.max_by("phrase", "far").alias("start"))
                .select("lang", "last", F.concat_ws(" ", F.substring_index("start", " ", longest - 1), F.col("w.word")).alias("passage")))
    return jumps.join(passages, ["lang", "last"]).select("lang", "phrase", "passage")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, min_count: int = 100,
                 keep_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are put in lower case (A-Z) and cut into pieces at ``. , ; : ! ?`` and
    line ends, and pieces into words at blanks and tabs. Candidates are phrases of
    2 to ``longest`` words that occur at least ``min_count`` times, without those
    that occur inside a longer one in ``keep_percent`` of cases. A phrase is cut
    in two where its parts explain it best. With ``a`` occurrences of the phrase,
    ``l`` and ``r`` of the parts and ``n`` words in all, its score is
    ``1000 * a * n / (l * r)``, rounded down.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``
    and ``passage``, the longest text around the phrase that always occurs whole.
    A null text has no words, a null language is ``und``, repeated rows each
    count, and an empty table gives an empty result.

    A phrase can't be more frequent than the pairs of words in it. Frequent pairs
    are found first, and only what lies between infrequent ones is counted as
    longer sequences. Every batch adds up equal sequences before they travel.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    language = F.coalesce(F.col(lang), F.lit("und"))
    rows = docs.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("lang_hash"))
    found = _word_counts(rows, min_count)
    counts = phrase_counts(_longest_sequences(rows, _pair_filter(found), longest), longest)
    phrases = reduce(DataFrame.unionByName, [
        c.where(F.col("n") >= min_count).withColumn("words", F.lit(k)) for k, c in enumerate(counts, 2)]).checkpoint()

    # Whatever holds a phrase as often as this also holds it with one more word on a side.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    covered = (phrases.where("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("around"))
               .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    kept = (phrases.join(covered, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < keep_percent * F.col("n"), F.lit(True))))

    parts = phrases.select("lang", "phrase", "n").unionByName(
        found.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), "n"))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                       F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    totals = found.where("word IS NULL AND pair IS NULL").select("lang", F.col("n").alias("n"))
    score = F.expr("(cast(a as decimal(19,0)) * cast(n as decimal(19,0)) * 1000)"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct("score", "cut", "l", "r"))
    scored = (join_small(cuts, totals, "lang", "inner").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(lowest.alias("s")).select("lang", "phrase", "a", "n", "s.l", "s.r", "s.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    passages = unbranched_passages(phrases.where(F.col("words") == longest), phrases.where(F.col("words") == longest - 1), longest)
    return best.join(passages, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage", "phrase").alias("passage"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases of every language in the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))
