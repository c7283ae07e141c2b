"""Documents that contain exact, edited or paraphrased copies of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import ngram_hashes, small_batches, split_words, whole_ngrams, word_hashes
from ledgerlens.sources.tables import read_table

SEED_WORDS = 3
RARE_BELOW = 1e-8
LEAST_SCORE = 0.5
ITEMS_BLOCK_BYTES = 16 << 20


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local (Smith-Waterman) alignment: its score, and the passage position after its last word.

    An equal word counts 1; another word in its place, a missing and an
    additional word cost 1 each. A full copy of the item scores its word count.
    """
    steps = np.arange(1, len(passage) + 1)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        here = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        # Additional words: the best earlier cell of this row, less one for each word since.
        row[1:] = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _item_words(texts: list[str | None]) -> list[np.ndarray]:
    words = split_words(pa.array(texts, pa.string()))
    return np.split(word_hashes(words), words.bounds[1:-1])


def _word_shares(docs: DataFrame, text: str, wanted: np.ndarray) -> np.ndarray:
    """Share of each wanted word (by hash, ascending) among all words of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted) + 1, dtype=np.int64)
        for batch in small_batches(batches):
            hashes = word_hashes(split_words(batch["text"]))
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            found += np.bincount(np.where(wanted[at] == hashes, at, len(wanted)), minlength=len(wanted) + 1)
        yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], names=["word", "n"])

    counts = np.zeros(len(wanted) + 1)
    rows = docs.select(F.lower(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    for word, n in rows.collect():  # as many rows as the block of items has words
        counts[word] = n
    return counts[:-1] / max(1, counts.sum())


def _rare_seeds(items: list[np.ndarray], words: np.ndarray, shares: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """By n-gram size: seed hashes (ascending), their items and their positions in the items.

    An n-gram is rare if its words, drawn independently, would form it with a
    probability under ``RARE_BELOW``. How often an item was copied does not make
    its seeds common. If all rare n-grams of an item overlap, its next rarest ones
    are seeds too, up to the first that stands apart, so that one changed word
    never touches all seeds. An item without rare n-grams uses all it has, and one
    with fewer words than a seed is a seed as a whole.
    """
    found: dict[int, list] = {}
    for number, item in enumerate(items):
        n = min(SEED_WORDS, len(item))
        if not n:
            continue
        share = shares[np.searchsorted(words, item)]
        chance = np.prod([share[k:len(item) - n + 1 + k] for k in range(n)], axis=0)
        at = np.argsort(chance, kind="stable")
        rare = np.count_nonzero(chance < RARE_BELOW)
        apart = np.flatnonzero(np.maximum.accumulate(at) - np.minimum.accumulate(at) >= n)
        if rare and len(apart):
            at = at[:max(rare, apart[0] + 1)]
        found.setdefault(n, []).append((ngram_hashes(item, n)[at], np.full(len(at), number), at))
    seeds = {}
    for n, parts in found.items():
        hashes, number, at = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        seeds[n] = hashes[order], number[order], at[order]
    return seeds


def _seed_hits(hashes: np.ndarray, bounds: np.ndarray, seeds: dict) -> tuple[np.ndarray, ...]:
    """(word position, item, position in the item) wherever a seed occurs inside one text."""
    found = []
    for n, (wanted, number, at) in seeds.items():
        grams = ngram_hashes(hashes, n)
        first = np.searchsorted(wanted, grams)
        hit = np.flatnonzero((wanted[np.minimum(first, len(wanted) - 1)] == grams) & whole_ngrams(bounds, n))
        first, count = first[hit], np.searchsorted(wanted, grams[hit], side="right") - first[hit]
        each = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        found.append((np.repeat(hit, count), number[each], at[each]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _copies(hashes: np.ndarray, bounds: np.ndarray, items: list[np.ndarray], seeds: dict,
            least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end word) of the best copy of each item in each text."""
    where, item, at = _seed_hits(hashes, bounds, seeds)
    text = np.searchsorted(bounds, where, side="right") - 1
    sizes = np.array([len(i) for i in items])
    slack = sizes[item] // 2 + 2
    low = np.maximum(where - at - slack, bounds[text])
    high = np.minimum(where - at + sizes[item] + slack, bounds[text + 1])
    order = np.lexsort((low, item, text))
    best: tuple | None = None
    i = 0
    while i < len(order):
        k = order[i]
        start, end = int(low[k]), int(high[k])
        i += 1
        while i < len(order) and (text[order[i]], item[order[i]]) == (text[k], item[k]) and low[order[i]] <= end:
            end = max(end, int(high[order[i]]))
            i += 1
        words = items[item[k]]
        points, stop = align(words, hashes[start:end])
        if points >= least * len(words):
            _, length = align(words[::-1], hashes[start:start + stop][::-1])
            copy = (int(text[k]), int(item[k]), points / len(words), start + stop - length - int(bounds[text[k]]),
                    start + stop - int(bounds[text[k]]))
            if best and best[:2] != copy[:2]:
                yield best
                best = None
            best = max(best or copy, copy, key=lambda c: (c[2], -c[3]))
    if best:
        yield best


def find_copies(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                item_key: str = "item_id", item_text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a copy.

    Rare word n-grams of the items are looked up in every document; around each
    hit the item is aligned with the document's words; letter case is ignored. A
    pair is returned if the alignment scores at least ``least`` times the item's
    word count. Columns: document key, item key, ``score`` (1 for a full copy),
    and the words ``from_word`` to ``to_word`` (excluded) of the best copy.

    The items are the query set: they are sent to all tasks in blocks of at most
    about ``ITEMS_BLOCK_BYTES``, and all documents are read for each block.
    Documents are never shuffled. Null and empty texts match nothing. Repeated
    documents give repeated pairs; repeated items give a pair each.
    """
    chosen = items.select(F.col(item_key).alias("item"), F.lower(item_text).alias("text"))
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // ITEMS_BLOCK_BYTES) + 1
    rows = docs.select(F.col(key).alias("key"), F.lower(text).alias("text"))
    item_type = chosen.schema["item"].dataType
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), T.StructField("number", T.IntegerType()),
                           T.StructField("score", T.DoubleType()), T.StructField("from_word", T.IntegerType()),
                           T.StructField("to_word", T.IntegerType())])
    result = None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        words = _item_words([r["text"] for r in part])
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *words]))
        seeds = _rare_seeds(words, known, _word_shares(docs, text, known)) if len(known) else {}

        def work(batches: Iterator[pa.RecordBatch], words=words, seeds=seeds) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                split = split_words(batch["text"])
                found = list(_copies(word_hashes(split), split.bounds, words, seeds, least)) if seeds else []
                if found:
                    of, item, score, start, end = zip(*found)
                    yield pa.record_batch([batch["key"].take(pa.array(of)), pa.array(item, pa.int32()), pa.array(score),
                                           pa.array(start, pa.int32()), pa.array(end, pa.int32())], names=schema.names)

        names = docs.sparkSession.createDataFrame(
            [(i, r["item"]) for i, r in enumerate(part)],
            T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item", item_type)]))
        copies = rows.mapInArrow(work, schema).join(F.broadcast(names), "number").select(
            F.col("key").alias(key), F.col("item").alias(item_key), "score", "from_word", "to_word")
        result = copies if result is None else result.unionByName(copies)
    return result


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All copies of benchmark items found in the documents."""
    return find_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
