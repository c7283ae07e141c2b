"""Stable assignment of documents to weighted shards, and their order inside each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

ROWS_PER_CHUNK = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins the key: every shard draws a number from (key, shard) and the lowest one wins.

    Draws are exponential with the shard's weight as rate, so shard i gets a
    share of the keys in proportion to ``weights[i]``. A draw does not depend on
    the other shards: a new shard only takes keys for itself, and a removed
    shard's keys alone are dealt anew. Null keys all go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        text = F.concat_ws(":", F.lit(str(shard)), key.cast("string"))
        bits = F.shiftrightunsigned(F.xxhash64(text), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))

    draws = [F.struct(draw(i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ``size`` (UTF-8 bytes + 1), ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps inside each shard. It is numbered in
    chunks of about ``ROWS_PER_CHUNK`` rows, whose offsets come from a small
    table of counts, so a shard is never sorted by one task. The order is that
    of chunk, key, size and checksum; equal rows may swap slots, which changes
    nothing in the result. A null text has size 1 and checksum 0.
    """
    chunks = max(1, docs.count() // (ROWS_PER_CHUNK * len(weights)) + 1)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"),
                        rendezvous_shard(F.col(key), weights).alias("shard"))
            .withColumn("_chunk", F.pmod(F.xxhash64(key, "text_crc32", "size"), F.lit(chunks))))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "_chunk").count()
               .select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    order = Window.partitionBy("shard", "_chunk").orderBy(F.col(key), "size", "text_crc32")
    return (rows.withColumn("_place", F.row_number().over(order)).join(offsets, ["shard", "_chunk"])
            .select(key, "size", "text_crc32", "shard", (F.col("_offset") + F.col("_place") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write whole documents as Parquet, one folder per shard."""
    (docs.withColumn("shard", rendezvous_shard(F.col(key), weights))
     .repartition("shard", F.pmod(F.xxhash64(key), F.lit(64))).write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place of every document in equally weighted shards, and its shard once one more is added."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
