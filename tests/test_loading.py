"""Clean tables replace each other as a whole, and claims are accepted row by row."""

import logging

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quality import DataQualityError
from ledgerlens.plans import jobs
from ledgerlens.sources import read_table
from ledgerlens.sources.releases import current_tables, release_tables


def test_releases_replace_each_other_only_when_complete(spark, tmp_path):
    folder, one = str(tmp_path / "out"), spark.createDataFrame([(1,)], "x int")
    assert current_tables(spark, folder) == {}
    release_tables(spark, {"a": one, "b": one}, folder)
    release_tables(spark, {"a": one.withColumn("x", F.lit(2))}, folder)
    assert [(n, t.first().x) for n, t in current_tables(spark, folder).items()] == [("a", 2)]
    with pytest.raises(Exception, match="broken"):
        release_tables(spark, {"a": one.withColumn("x", F.lit(3)), "b": one.select(F.raise_error(F.lit("broken")).alias("x"))}, folder)
    assert current_tables(spark, folder)["a"].first().x == 2


def test_a_second_ingest_replaces_the_first_and_a_blocked_one_nothing(spark, sf001, tmp_path, caplog):
    out = str(tmp_path / "out")
    with caplog.at_level(logging.WARNING):
        first = jobs.run_ingest(spark, sf001, out, "warn")
    assert sum("data quality error: " in m for m in caplog.messages) == first.failing > 1
    assert sum("data quality warning: " in m for m in caplog.messages) > 0
    second = jobs.run_ingest(spark, sf001, out, "warn")
    current = current_tables(spark, out)
    assert set(current) == {"claims_clean", "agents_clean", "vendors_clean"}
    assert current["claims_clean"].inputFiles()[0].startswith("file://" + second.written["claims_clean"])
    jobs.run_ingest(spark, sf001, out, "block")
    with pytest.raises(DataQualityError):
        jobs.run_ingest(spark, sf001, out, "raise")
    assert current_tables(spark, out)["claims_clean"].inputFiles() == current["claims_clean"].inputFiles()


def test_staging_lists_the_columns_of_an_empty_table(spark, sf001, tmp_path):
    data = tmp_path / "data"
    for name in ("insurance_claims", "claim_agents", "service_vendors"):
        table = read_table(spark, sf001, name)
        (table.limit(0) if name == "service_vendors" else table).write.parquet(str(data / f"{name}.parquet"))
    rows = jobs.stage_raw_tables(spark, str(data), str(tmp_path / "staged")).where("table = 'vendors'").collect()
    assert len(rows) == 7 and {(r.rows, r.nulls, r.distinct_values) for r in rows} == {(0, 0, 0)}


def test_claims_are_accepted_or_set_aside_with_reasons(spark, sf001, tmp_path):
    claims = read_table(spark, sf001, "insurance_claims")
    found = jobs.claims_quarantine_load(spark, sf001, str(tmp_path / "out"))
    good = claims.join(found.where("accepted").select("transaction_id"), "transaction_id").dropDuplicates().limit(8).persist()
    base = good.first().asDict()
    broken = [
        ({"transaction_id": "TXN1", "age": -1, "claim_amount": None}, ["range:age", "required:claim_amount"]),
        ({"transaction_id": "CLM2", "report_dt": "2023-02-30"}, ["format:transaction_id", "required:report_dt"]),
        ({"transaction_id": "TXN3", "agent_id": "nobody", "vendor_id": None}, ["foreign_key:agent_id"]),
        ({"transaction_id": "TXN4", "loss_dt": "2023-05-02", "report_dt": "2023-05-01", "insurance_type": "motor"},
         ["date_order:report_dt", "domain:insurance_type"]),
        ({"transaction_id": "TXN5", "claim_amount": 1.0}, ["unique:transaction_id"]),
        ({"transaction_id": "TXN5", "claim_amount": 2.0}, ["unique:transaction_id"]),
    ]
    made = spark.createDataFrame([tuple((base | change)[c] for c in claims.columns) for change, _ in broken], claims.schema)
    data = tmp_path / "data"
    good.unionByName(good).unionByName(made).write.parquet(str(data / "insurance_claims.parquet"))
    for name in ("claim_agents", "service_vendors"):
        read_table(spark, sf001, name).write.parquet(str(data / f"{name}.parquet"))
    rows = jobs.claims_quarantine_load(spark, str(data), str(tmp_path / "made")).collect()
    assert sorted((r.transaction_id, r.reasons) for r in rows if not r.accepted) == sorted((c["transaction_id"], why) for c, why in broken)
    assert [r.copies for r in rows if r.accepted] == [2] * good.count()
    tables = current_tables(spark, str(tmp_path / "made"))
    assert tables["claims_clean"].count() == good.count() and len(tables["claims_clean"].columns) == 37
    assert tables["claims_rejected"].count() == 6 and "ssn" not in tables["claims_rejected"].columns

    everything = found.agg(F.sum("copies"), F.count_if("accepted")).first()
    assert everything[0] == claims.count() and everything[1] > 0
