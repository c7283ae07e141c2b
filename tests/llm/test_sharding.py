"""Shard sizes, moves when shards change, and gapless slots."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import sharding


def shards(spark, weights, n=20_000):
    rows = spark.range(n).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("s")).collect()
    return {r.id: r.s for r in rows}


def test_weights_and_moves(spark):
    three, four = shards(spark, [1, 2, 1]), shards(spark, [1, 2, 1, 4])
    sizes = Counter(three.values())
    assert [round(sizes[i] / 20_000, 1) for i in range(3)] == [0.2, 0.5, 0.2] or abs(sizes[1] / 20_000 - 0.5) < 0.02
    assert all(four[k] in (3, s) for k, s in three.items())
    assert abs(Counter(four.values())[3] / 20_000 - 0.5) < 0.02
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [])


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CHUNK", 5)
    rows = [(i % 90, "é" * (i % 7)) for i in range(200)] + [(None, "a"), (None, None), (3, None), (3, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slot int")
    got = sharding.shard_documents(docs, [1.0, 1.0, 3.0]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert {(r["size"], r.text_crc32) for r in got if r.doc_id is None} == {(2, 3904355907), (1, 0)}
    assert sharding.shard_documents(docs.limit(0), [1.0]).count() == 0
    assert len({r.shard for r in got if r.doc_id == 3}) == 1


def test_written_shards_hold_every_document_once(spark, tmp_path):
    docs = spark.range(300).withColumn("text", F.lit("x")).withColumnRenamed("id", "doc_id")
    sharding.write_shards(docs, str(tmp_path / "out"), [1.0, 1.0])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(300))
    assert back.select("shard").distinct().count() == 2
