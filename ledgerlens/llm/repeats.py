"""Removal of long passages that already occur in an earlier document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.columns import make_room
from ledgerlens.llm.words import ngram_hashes, small_batches, split_words, whole_ngrams, word_hashes
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table

WINDOW_WORDS = 50
MARKER_WORDS = 8
SPLIT_ABOVE = 1000


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _range_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end; equal sequences have equal ones wherever they stand."""
    base = 0x9E3779B97F4A7C15
    powers = np.array([[base], [pow(base, -1, 2**64)]], dtype=np.uint64).repeat(len(hashes) + 1, axis=1)
    powers[:, 0] = 1
    power, inverse = np.cumprod(powers, axis=1, dtype=np.uint64)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)])
    return (upto[end] - upto[start]) * inverse[start]


def marked_runs(texts: pa.Array, window: int = WINDOW_WORDS) -> tuple[list, list, list]:
    """Per text, the runs of windows that share a minimiser: the minimisers, where runs start and end, and hashes of their words.

    The minimiser of a window is the smallest hash among its sequences of
    ``MARKER_WORDS`` words, so equal windows have equal minimisers wherever they
    stand. A text with fewer words than a window has no runs.
    """
    words = split_words(texts)
    marks, starts, contents = ([[] for _ in range(len(texts))] for _ in range(3))
    if len(words) < window:
        return marks, starts, contents
    size = min(MARKER_WORDS, window)
    hashes = word_hashes(words)
    least = _window_minimum(ngram_hashes(hashes, size), window - size + 1)
    inside = np.flatnonzero(whole_ngrams(words.bounds, window))
    owner = words.text_of_word()[inside]
    begins = np.flatnonzero((np.diff(least[inside], prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
    cuts = np.searchsorted(owner[begins], np.arange(len(texts) + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        part = begins[cuts[i]:cuts[i + 1]]
        marks[i] = least[inside[part]].view(np.int64)
        last = words.bounds[i + 1] - words.bounds[i] - window + 1
        starts[i] = np.append(inside[part] - words.bounds[i], last).astype(np.int32)
        ends = np.append(inside[part][1:], words.bounds[i] + last)
        contents[i] = np.stack([inside[part], ends + window - 1])
    found = [i for i in range(len(texts)) if len(contents[i])]
    if found:
        digests = _range_hashes(hashes, *np.concatenate([contents[i] for i in found], axis=1)).view(np.int64)
        for i, part in zip(found, np.split(digests, np.cumsum([len(marks[i]) for i in found])[:-1])):
            contents[i] = part
    return marks, starts, contents


def _pack(text: bytes, runs: list[dict], window: int) -> Iterator[tuple[int, bytes, int, int]]:
    """(bucket, packed words, first window, end window) of each run; crowded runs are cut into single windows."""
    words = text.split()
    for run in runs:
        start, end = run["start"], run["end"]
        if not run["crowded"]:
            yield run["mark"], b" ".join(words[start:end + window - 1]), start, end
            continue
        for at in range(start, end):
            packed = b" ".join(words[at:at + window])
            yield int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True), packed, at, at + 1


def _digest(packed: bytes) -> bytes:
    return hashlib.blake2b(packed, digest_size=16).digest()


def _earlier_windows(strings: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each (packed words, first document) of one bucket: its windows that occur for an earlier document.

    All windows of the bucket are sorted, which brings equal ones together.
    """
    found: list[list[int]] = [[] for _ in strings]
    rows = []
    for n, (packed, owner) in enumerate(strings):
        words = packed.split(b" ")
        rows += [(b" ".join(words[i:i + window]), owner, n, i) for i in range(len(words) - window + 1)]
    rows.sort()
    first = None
    for row in rows:
        if first is None or row[0] != first[0]:
            first = row
        elif first[1] < row[1]:
            found[row[2]].append(row[3])
    return found


def _repeated_windows(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Windows (from, to) of each document (``_key``, ``_hash``) that also start in a document with a smaller key."""
    named = docs.where(F.col(key).isNotNull())
    rows = named.select(F.col(key).alias("_key"), F.col("_hash"), F.col(text).alias("text"))
    key_fields = rows.schema.fields[:2]

    def find_runs(batches):
        for batch in small_batches(batches):
            marks, starts, contents = marked_runs(batch["text"], window)
            yield pa.record_batch([batch["_key"], batch["_hash"], pa.array(marks, pa.list_(pa.int64())),
                                   pa.array(starts, pa.list_(pa.int32())), pa.array(contents, pa.list_(pa.int64()))],
                                  names=["_key", "_hash", "marks", "starts", "contents"])

    runs = rows.mapInArrow(find_runs, T.StructType(
        [*key_fields, T.StructField("marks", T.ArrayType(T.LongType())),
         T.StructField("starts", T.ArrayType(T.IntegerType())),
         T.StructField("contents", T.ArrayType(T.LongType()))])).where(F.size("marks") > 0).checkpoint()
    # Copies of a run are merged before they travel; only different ones crowd a bucket.
    shared = (runs.select("_key", F.explode(F.arrays_zip("marks", "contents")).alias("x"))
              .groupBy(F.col("x.marks").alias("mark"), "x.contents").agg(F.min("_key").alias("low"), F.max("_key").alias("high"))
              .groupBy("mark").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("kinds"))
              .where("low < high").select("mark", (F.col("kinds") > SPLIT_ABOVE).alias("crowded")))
    candidates = (runs.select("_key", "_hash", "starts", F.posexplode("marks").alias("i", "mark"))
                  .select("_key", "_hash", "mark", F.get("starts", F.col("i")).alias("start"),
                          F.get("starts", F.col("i") + 1).alias("end"))
                  .join(shared, "mark").groupBy("_key", "_hash")
                  .agg(F.collect_set(F.struct("mark", "start", "end", "crowded")).alias("_runs")))

    def packed_runs(batch):
        for i, (body, found) in enumerate(zip(batch[text].cast(pa.binary()), batch["_runs"])):
            for run in _pack(body.as_py() or b"", found.as_py(), window):
                yield i, *run

    def place(batches):
        """Where each packed string stands, by its digest."""
        for batch in batches:
            found = [(i, _digest(packed), start, end) for i, _, packed, start, end in packed_runs(batch)]
            if found:
                row, digest, start, end = zip(*found)
                yield pa.record_batch([pa.array(digest), batch["_key"].take(pa.array(row)), batch["_hash"].take(pa.array(row)),
                                       pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                      names=["digest", "_key", "_hash", "start", "end"])

    def merge(batches):
        """The packed strings with their smallest keys; equal ones of a batch are merged before they travel."""
        for batch in batches:
            keys, owners = batch["_key"].to_pylist(), {}
            for i, bucket, packed, _, _ in packed_runs(batch):
                at = bucket, packed
                owners[at] = min(owners.get(at, keys[i]), keys[i])
            if owners:
                bucket, packed = zip(*owners)
                yield pa.record_batch([pa.array(bucket, pa.int64()), pa.array(packed, pa.binary()),
                                       pa.array(owners.values(), batch["_key"].type)], names=["bucket", "packed", "owner"])

    with_runs = docs.join(candidates, _same_document(docs, candidates, key)).drop(
        candidates["_key"]).drop(candidates["_hash"]).withColumnRenamed(key, "_key")
    places = with_runs.mapInArrow(place, T.StructType([
        T.StructField("digest", T.BinaryType()), *key_fields, T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())]))
    distinct = with_runs.mapInArrow(merge, T.StructType([
        T.StructField("bucket", T.LongType()), T.StructField("packed", T.BinaryType()),
        T.StructField("owner", key_fields[0].dataType)])).repartition("bucket").sortWithinPartitions("bucket")

    def compare(batches):
        bucket, owners = None, {}

        def close():
            strings = list(owners.items())
            earlier = _earlier_windows(strings, window) if len(strings) > 1 else [[] for _ in strings]
            return pa.record_batch([pa.array([_digest(s) for s, _ in strings], pa.binary()),
                                    pa.array([o for _, o in strings], owner_type),
                                    pa.array(earlier, pa.list_(pa.int32()))], names=["digest", "owner", "earlier"])

        ready, waiting = [], 0
        for batch in batches:
            owner_type = batch["owner"].type
            for b, s, o in zip(*(batch[c].to_pylist() for c in ("bucket", "packed", "owner"))):
                if b != bucket and owners:
                    ready.append(close())
                    waiting += len(owners)
                    owners = {}
                    if waiting > 5000:
                        yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                        ready, waiting = [], 0
                bucket = b
                owners[s] = min(owners.get(s, o), o)
        if owners:
            ready.append(close())
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()

    judged = distinct.mapInArrow(compare, T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("owner", key_fields[0].dataType),
        T.StructField("earlier", T.ArrayType(T.IntegerType()))]))
    own = F.transform("earlier", lambda i: F.struct((F.col("start") + i).alias("from"), (F.col("start") + i + 1).alias("to")))
    whole = F.array(F.struct(F.col("start").alias("from"), F.col("end").alias("to")))
    return (places.join(judged, "digest")
            .select("_key", "_hash", F.explode(F.when(F.col("_key") > F.col("owner"), whole).otherwise(own)).alias("part"))
            .groupBy("_key", "_hash").agg(F.collect_set("part").alias("_parts")))


def _same_document(docs: DataFrame, other: DataFrame, key: str) -> Column:
    """Join condition; null-safe, so that no join filters the texts and all can read one shuffle of them."""
    return docs[key].eqNullSafe(other["_key"]) & docs["_hash"].eqNullSafe(other["_hash"])


def cut_words(text: bytes, parts: list[dict], window: int) -> tuple[bytes, int]:
    """The text without the words that the given windows cover, and how many went. Kept words keep their spacing."""
    words = split_words(pa.array([text], pa.binary()).cast(pa.string()))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for part in parts:
        change[part["from"]] += 1
        change[part["to"] + window - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:words.start[first]])
        at = words.start[end] if end < len(words) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts in a document with a smaller key.

    All columns stay; ``n_words`` and ``n_removed`` (words before, words cut)
    are added and replace columns of those names. Windows are judged on the
    texts as given, not on what is left of them.

    Neighbouring windows that share a minimiser travel together as one string to
    the minimiser's bucket, where sorting finds equal windows. Only strings
    whose minimiser occurs for several keys travel. Equal strings are merged
    before they are shuffled, and runs of a minimiser with more than
    ``SPLIT_ABOVE`` different strings are cut into single windows with a
    bucket each, so neither many copies nor a very common passage fills one task.

    A null text has no words and stays null. A row with a null key is left as it
    is and takes nothing from others. Rows that share a key never count as
    earlier than each other. Texts shorter than a window are left as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.drop("n_words", "n_removed")
    docs = make_room(given, "_key", "_hash", "_runs", "_parts")
    hashed = docs.withColumn("_hash", F.xxhash64(text))
    found = _repeated_windows(hashed, key, text, window)
    names = docs.columns
    joined = hashed.join(found, _same_document(hashed, found, key), "left").select(*names, "_parts")

    def cut(batches):
        for batch in small_batches(batches):
            count = np.diff(split_words(batch[text]).bounds)
            removed = np.zeros(len(count), dtype=np.int64)
            texts = batch[text].to_pylist() if batch["_parts"].null_count < len(batch) else None
            for i in np.flatnonzero(batch["_parts"].is_valid().to_numpy(zero_copy_only=False)):
                left, removed[i] = cut_words(texts[i].encode(), batch["_parts"][int(i)].as_py(), window)
                texts[i] = left.decode()
            columns = [pa.array(texts, batch[text].type) if c == text and texts is not None else batch[c]
                       for c in names]
            yield pa.record_batch([*columns, pa.array(count, pa.int64()), pa.array(removed)],
                                  names=[*names, "n_words", "n_removed"])

    return joined.mapInArrow(cut, T.StructType([
        *docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])).toDF(*given.columns, "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and repeated words of every document, and a digest of the words that are kept."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
