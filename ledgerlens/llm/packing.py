"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.words import split_words
from ledgerlens.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)


def sequence_cost(length: int) -> float:
    """Relative training cost of one sequence: a fixed part, its tokens, and attention between them."""
    return 32 + length + length * length / 16384


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Put pieces into bins: the bin of each piece, and the length of each bin.

    Pieces go in from large to small, each into the open bin that it fills best.
    If none has room, a bin is opened with the length that costs least per
    token, given the pieces that are still to come. At the end every bin shrinks
    to the shortest permitted length that holds its contents. No piece may
    exceed the longest length.
    """
    lengths = sorted(lengths)
    bins = np.empty(len(sizes), dtype=np.int64)
    room: list[tuple[int, int]] = []  # of open bins, least first
    used: list[int] = []
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            space, target = room.pop(at)
        else:
            space = min((c for c in lengths if c >= size), key=lambda c: (cost(c) / min(c, left), c))
            target = len(used)
            used.append(0)
        left -= size
        used[target] += size
        bins[i] = target
        if space > size:
            insort(room, (space - size, target))
    return bins, np.array(lengths)[np.searchsorted(lengths, used)]


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Sequences made of whole documents and pieces of long ones; a row for each piece.

    A document takes one token per word and one for its end. If that exceeds the
    longest permitted length, full pieces of that length are cut off first.
    Columns: ``sequence`` (unique number), ``length`` (of the sequence), ``place``
    (tokens before the piece in it), the document's key, ``piece`` (from 0),
    ``n_tokens`` and ``text``. The pieces of a document put together in order
    give back its exact text.

    Each task packs the documents it reads in blocks of one Arrow batch, so
    nothing is shuffled and no order over all documents is needed; the price is
    a little padding in the last sequences of a block. A null or empty text
    takes one token (its end) and has the empty text. Repeated rows are packed
    as often as they occur. Other columns are left out.
    """
    longest = max(lengths)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not len(batch):
                continue
            words = split_words(batch["text"])
            tokens = np.diff(words.bounds) + 1
            pieces = -(-tokens // longest)
            owner = np.repeat(np.arange(len(tokens)), pieces)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(longest, tokens[owner] - number * longest)
            # A piece starts at its first word, so spaces stay with the word before them.
            starts = np.append(words.start, len(words.data))[np.minimum(
                words.bounds[owner] + number * longest, len(words))]
            starts = np.where(number == 0, words.texts[owner], np.minimum(starts, words.texts[owner + 1]))
            cuts = pa.py_buffer(np.append(starts, len(words.data)).astype(np.int64))
            texts = pa.LargeStringArray.from_buffers(len(owner), cuts, pa.py_buffer(words.data)).cast(pa.string())
            bins, length = pack(size, lengths)
            order = np.lexsort((number, owner, bins))
            before = np.cumsum(size[order]) - size[order]
            opening = np.searchsorted(bins[order], np.arange(len(length)))
            place = before - before[opening][bins[order]]
            yield pa.record_batch(
                [pa.array(first_sequence + bins[order]), pa.array(length[bins[order]].astype(np.int32)),
                 pa.array(place.astype(np.int32)), batch["key"].take(pa.array(owner[order])),
                 pa.array(number[order].astype(np.int32)), pa.array(size[order].astype(np.int32)),
                 texts.take(pa.array(order))],
                names=["sequence", "length", "place", "key", "piece", "n_tokens", "text"])
            first_sequence += len(length)

    fields = [("sequence", T.LongType()), ("length", T.IntegerType()), ("place", T.IntegerType()),
              ("key", rows.schema["key"].dataType), ("piece", T.IntegerType()), ("n_tokens", T.IntegerType()),
              ("text", T.StringType())]
    return rows.mapInArrow(work, T.StructType([T.StructField(*f) for f in fields])).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
