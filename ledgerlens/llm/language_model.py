"""Log-probabilities of documents under a smoothed n-gram model learned from the collection itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import mix, ngram_hashes, small_batches, split_words, whole_ngrams, word_hashes
from ledgerlens.sources.tables import read_table

ORDER = 3
PRIOR = 300.0  # strength of the shorter context, in observed words
BLOCK_BYTES = 6 << 20
END = np.uint64(0x5BD1E995C0FFEE11)
SPARE_BITS = 18  # an n-gram of several words shares its number with another one in at most 1 of 2^18 cases


@dataclass
class Tokens:
    """Tokens of a block of texts: its words and one end mark per text, as n-grams of every order."""

    bounds: np.ndarray          # tokens of text i: bounds[i] to bounds[i + 1]
    keys: list[np.ndarray]      # by order, the distinct n-grams, ascending
    at: list[np.ndarray]        # by order and token: place in keys of the n-gram that ends with the token, or -1

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, order: int, bits: int = 64) -> Tokens:
        """``bits`` is the length of the numbers that stand for n-grams of several words."""
        words = split_words(texts, lower=True)
        hashes = np.insert(word_hashes(words), words.bounds[1:], END)
        bounds = words.bounds + np.arange(len(words.bounds))
        keys, at = [], []
        for n in range(1, order + 1):
            start = np.flatnonzero(whole_ngrams(bounds, n))
            numbers = mix(ngram_hashes(hashes, n)[start] ^ np.uint64(n))
            if n > 1:
                numbers &= ~np.uint64((1 << (64 - bits)) - 1)
            known, place = np.unique(numbers, return_inverse=True)
            keys.append(known)
            at.append(np.full(len(hashes), -1))
            at[-1][start + n - 1] = place
        return cls(bounds, keys, at)


def _planes(values: np.ndarray) -> bytes:
    """Numbers in few bytes: those of equal significance stand together, where compression finds the zeros."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(8, -1).T).view("<u8").ravel()


@dataclass
class Automaton:
    """A state for every known context and a failure arc from each to the context without its first word.

    ``arcs[n - 1]`` holds log10 weights of n-grams, taken from the state of
    their first n - 1 words; NaN if the n-gram is unknown. ``failures[n - 1]``
    holds the weight of leaving the state of an n-gram by its failure arc. Each
    has one more entry, for places (-1) where a text has no such n-gram.
    """

    arcs: list[np.ndarray]
    failures: list[np.ndarray]
    unknown: float

    @classmethod
    def of(cls, tokens: Tokens, counts: list[np.ndarray], totals: np.ndarray, prior: float) -> Automaton:
        """Smooth: each order adds ``prior`` observations spread like the order below; the lowest discounts
        known words for the benefit of unknown ones."""
        n_tokens, n_words, once, twice = (float(t) for t in totals)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        unknown = discount * n_words / n_tokens if n_tokens else 1.0
        chance = [np.where(counts[0] > 0, (counts[0] - discount) / max(n_tokens, 1), unknown)]
        for n in range(2, len(counts) + 1):
            last = np.flatnonzero(tokens.at[n - 1] >= 0)
            here = tokens.at[n - 1][last]
            context, shorter = (np.zeros(len(counts[n - 1]), dtype=np.int64) for _ in range(2))
            context[here], shorter[here] = tokens.at[n - 2][last - 1], tokens.at[n - 2][last]
            chance.append((counts[n - 1] + prior * chance[-1][shorter]) / (counts[n - 2][context] + prior))
        with np.errstate(divide="ignore"):
            arcs = [np.append(np.where(c > 0, np.log10(p), np.nan), np.nan) for c, p in zip(counts, chance)]
        return cls(arcs, [np.append(np.log10(prior / (c + prior)), 0) for c in counts[:-1]], float(np.log10(unknown or 1e-99)))

    def score(self, places: np.ndarray) -> float:
        """Walk through one text from left to right; ``places`` are its columns of :attr:`Tokens.at`."""
        arcs = [a[p].tolist() for a, p in zip(self.arcs, places)]
        failures = [f[p].tolist() for f, p in zip(self.failures, places)]
        longest, total, state = len(failures), 0.0, 0
        for i, first in enumerate(arcs[0]):
            while state and arcs[state][i] != arcs[state][i]:  # no such arc: follow the failure arc
                total += failures[state - 1][i - 1]
                state -= 1
            weight = arcs[state][i] if state else first
            total += weight if weight == weight else self.unknown
            # The next state is the longest known context that ends here.
            state = min(state + 1, longest) if weight == weight else 0
        return total


def token_totals(texts: DataFrame) -> np.ndarray:
    """Of the column ``text``: all tokens, distinct ones, and those that occur once and twice."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens = Tokens.of(batch["text"], 1)
            yield pa.record_batch([pa.array(tokens.keys[0].view(np.int64)), pa.array(np.bincount(tokens.at[0]))],
                                  names=["token", "n"])

    counts = texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    totals = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return np.array([t or 0 for t in totals], dtype=np.int64)


def score_documents(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text",
                    order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    A-Z are lower-cased, and tokens are words and one end mark per text. The
    model learns from the rows where ``learn_from`` is true. ``base_score`` is
    the log10 probability by single words with add-one smoothing, ``score`` that
    of the n-gram model. ``n_known`` counts tokens that were learned.

    The model is never held in one place. Documents are dealt into blocks of
    about ``BLOCK_BYTES``. Each block sends its distinct n-grams with their
    counts to as many hash ranges, where counts are added up and sent back, so
    every block gets just the part of the automaton that its own texts can
    reach. A frequent n-gram is sent once per block. N-grams travel as packed
    columns, one row per block and range that share any, so there are never more
    rows than distinct n-grams in the blocks. N-grams are told apart by numbers
    that get longer with the input: always exactly for single words, and but for
    one in ``2^SPARE_BITS`` for longer ones.

    A null text has the end mark only. Rows with null or repeated keys are
    scored like others. If nothing is learned from, all scores are 0.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    blocks = int((rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // BLOCK_BYTES) + 1
    bits = min(64, (blocks * BLOCK_BYTES).bit_length() + SPARE_BITS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int")).repartition("block")
    totals = token_totals(docs.where(learn_from).select(F.col(text).alias("text")))

    def count(table: pa.Table) -> pa.Table:
        tokens = Tokens.of(table["text"], order, bits)
        learn = np.repeat(table["learn"].to_numpy().astype(np.float64), np.diff(tokens.bounds))
        block, out = table["block"][0].as_py(), []
        for n, (keys, at) in enumerate(zip(tokens.keys, tokens.at), 1):
            seen = np.bincount(at[at >= 0], weights=learn[at >= 0], minlength=len(keys))
            places = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            first = np.flatnonzero(np.diff(places, prepend=~places[:1]))
            out += [(int(places[a]), block, n, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(seen[a:b]))
                    for a, b in zip(first, [*first[1:], len(keys)])]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["range", "block", "n", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_numbers(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([_numbers(c) for c in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, weights=counts).astype(np.int64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.Table.from_arrays(
            [table["range"], table["block"], table["n"],
             pa.array([_planes(total[p]) for p in np.split(place, cuts)], pa.binary())],
            names=["range", "block", "n", "counts"])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        tokens = Tokens.of(texts["text"], order, bits)
        parts = [[np.empty(0, np.uint64)] for _ in range(order)]
        for part in sorted(found.to_pylist(), key=lambda r: r["range"]):
            parts[part["n"] - 1].append(_numbers(part["counts"]))
        counts = [np.concatenate(p).astype(np.float64) for p in parts]
        automaton = Automaton.of(tokens, counts, totals, prior)
        own = counts[0][tokens.at[0]]
        base = np.log10((own + 1) / (totals[0] + totals[1] + 1))
        start = tokens.bounds[:-1]
        scores = [automaton.score([p[a:b] for p in tokens.at]) for a, b in zip(start, tokens.bounds[1:])]
        return pa.Table.from_arrays(
            [texts["key"], pa.array(np.diff(tokens.bounds)), pa.array(np.add.reduceat((own > 0).astype(np.int64), start)),
             pa.array(np.full(len(start), totals[0])), pa.array(np.add.reduceat(base, start)), pa.array(scores, pa.float64())],
            names=["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    counted = rows.groupBy("block").applyInArrow(count, "range int, block int, n int, keys binary, counts binary")
    added = counted.groupBy("range", "n").applyInArrow(add_up, "range int, block int, n int, counts binary")
    result = T.StructType([rows.schema["key"], *T.StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])
    return (rows.groupBy("block").cogroup(added.groupBy("block")).applyInArrow(score, result)
            .withColumnRenamed("key", key))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
