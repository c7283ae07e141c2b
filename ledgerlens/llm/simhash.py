"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.columns import make_room
from ledgerlens.operators.components import connected_components
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
COMPARED_DIRECTLY = 4096


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority of that bit over the hashes of all word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words than a shingle has one shingle
    of all its words; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), 1 << 16):
        hashes = np.array([digest(s, SEED) for s in shingles[at:at + (1 << 16)]], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(shingles), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``key``, ``text_hash`` (tells apart rows with one key) and ``fingerprint`` (signed 64 bits)."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t or b"", shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["key"], batch["text_hash"],
                                   pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                  names=["key", "text_hash", "fingerprint"])

    return rows.mapInArrow(work, T.StructType([*rows.schema.fields[:2], T.StructField("fingerprint", T.LongType())]))


def _variants(bits: list[int]) -> Iterator[int]:
    """Masks that keep all given bits, or all but one."""
    whole = sum(1 << b for b in bits)
    yield whole
    for b in bits:
        yield whole & ~(1 << b)


def link_all(prints: np.ndarray, bits: list[int], most: int = MAX_BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever chains of fingerprints within ``most`` bits connect, without listing all pairs.

    ``bits`` are the positions where the given distinct fingerprints may differ
    freely. Small sets are searched breadth first, dropping each fingerprint
    once it is reached. Larger ones are cut again by half of those bits, one of
    which may differ, until sets are small.
    """
    links = []
    if len(prints) > COMPARED_DIRECTLY and len(bits) > 8:
        middle = len(bits) // 2
        for fixed, free in ((bits[:middle], bits[middle:]), (bits[middle:], bits[:middle])):
            for mask in _variants(fixed):
                part = prints & np.uint64(mask)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order])) + 1
                for same in np.split(prints[order], cuts):
                    if len(same) > 1:
                        links += link_all(same, free, most)
        return links
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            near = np.bitwise_count(prints ^ one) <= most
            if near.any():
                links.append((np.full(near.sum(), one), prints[near]))
                reached.extend(prints[near])
                prints = prints[~near]
    return links


def _links_of_buckets(keys: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    size = np.diff(first, append=len(keys))
    # If all members agree in the left-out bit too, the bucket without a gap has them together already.
    gap = (keys[first] >> 32) & 63
    bit = np.where(gap < 32, gap + 32 * (keys[first] >> 38), 0).astype(np.uint64)
    value = (prints >> np.repeat(bit, size)) & np.uint64(1)
    mixed = np.add.reduceat(value.astype(np.int64), first)
    useful = (size > 1) & ((gap == 32) | ((mixed > 0) & (mixed < size)))
    two = first[useful & (size == 2)]
    near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_BITS
    links = [(prints[two[near]], prints[two[near] + 1])]
    for at, n, half in zip(first[useful & (size > 2)], size[useful & (size > 2)], keys[first[useful & (size > 2)]] >> 38):
        links += link_all(prints[at:at + n], [*range(32, 64)] if half == 0 else [*range(32)])
    return links


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints which chains of at most ``MAX_BITS`` differing bits join.

    Of the two 32-bit halves of near fingerprints, one differs in one bit at
    most. Every half is indexed whole and with each bit left out, so that near
    fingerprints meet under an equal key, where their distance is checked.
    """
    def variant(i):
        half, gap = F.floor(i / 33), i % 33
        value = F.shiftrightunsigned("fingerprint", 32).bitwiseAND(0xFFFFFFFF)
        value = F.when(half == 0, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(value)
        masks = F.array(*[F.lit(0xFFFFFFFF & ~(1 << b)).cast("long") for b in range(33)])
        kept = value.bitwiseAND(F.get(masks, gap.cast("int")))
        return kept + half * (1 << 38) + gap * (1 << 32)

    index = (distinct.select("fingerprint", F.explode(F.transform(F.sequence(F.lit(0), F.lit(65)), variant)).alias("key"))
             .repartition("key").sortWithinPartitions("key").select("key", "fingerprint"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def done(parts):
            links = _links_of_buckets(*(np.concatenate(x) for x in zip(*parts))) if parts else []
            if any(len(a) for a, _ in links):
                yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links)], names=["a", "b"])

        for batch in batches:
            keys, prints = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "fingerprint"))
            prints = prints.view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last or (kept and kept[-1][0][-1] != keys[-1]):
                yield from done([*kept, (keys[:last], prints[:last])])
                kept = []
            kept.append((keys[last:], prints[last:]))
        yield from done(kept)

    return index.mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``text_hash``, ``fingerprint``, ``component_id`` and ``first``.

    Documents whose fingerprints differ in at most ``MAX_BITS`` bits are linked,
    and ``component_id`` is the smallest key that links lead to, itself
    included. ``first`` is true for the rows of the document that stands for the
    group: the one with that key (and the smallest text hash if several have it).

    A null text counts as one without words; all such texts have fingerprint 0
    and are linked like any others. Rows with a null key take part, but a null
    is only the ``component_id`` of a group without other keys. Repeated rows
    keep their number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text).checkpoint()
    leader = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")).alias("leader")
    distinct = prints.groupBy("fingerprint").agg(leader)
    groups = connected_components(near_links(distinct.select("fingerprint")), "a", "b")
    of_print = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "leader")
    leaders = of_print.groupBy("component").agg(F.min("leader").alias("leader"))
    of_print = of_print.select("fingerprint", "component").join(leaders, "component").select("fingerprint", "leader")
    return prints.join(of_print, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", F.col("leader.key").alias("component_id"),
        (F.col("key").eqNullSafe(F.col("leader.key")) & (F.col("text_hash") == F.col("leader.text_hash"))).alias("first"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The document with the smallest key stays; of repeated equal rows one stays.
    """
    chosen = (near_duplicates(docs, key, text).where("first")
              .select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).distinct())
    once = Window.partitionBy("_key", "_hash").orderBy("_hash")
    rows = make_room(docs, "_key", "_hash", "_text_hash", "_copy")
    return (rows.withColumn("_text_hash", F.xxhash64(text))
            .join(chosen, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_hash")))
            .withColumn("_copy", F.row_number().over(once)).where("_copy = 1").select(*rows.columns).toDF(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
