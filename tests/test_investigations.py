"""Exposure, rings, drift and staging on small tables with hand-worked results."""

import datetime as dt
import math

import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources import MissingInputError, write_parquet


def day(n):
    return dt.date(2024, 1, n)


def claims(spark, tmp_path, rows, columns):
    write_parquet(spark.createDataFrame(rows, columns), f"{tmp_path}/insurance_claims.parquet")


def test_staging_replaces_tables_and_names_missing_ones(spark, sf001, tmp_path):
    first = jobs.stage_raw_tables(spark, sf001, f"{tmp_path}/staged").collect()
    again = jobs.stage_raw_tables(spark, sf001, f"{tmp_path}/staged").collect()
    assert sorted(first) == sorted(again) and len(first) == 55
    assert all(r.rows >= r.nulls + r.distinct_values for r in first)
    with pytest.raises(MissingInputError, match="claim_agents"):
        jobs.stage_raw_tables(spark, str(tmp_path), f"{tmp_path}/other")


@pytest.mark.parametrize("gate", ["warn", "block", "raise"])
def test_gates(spark, sf001, tmp_path, gate):
    out = tmp_path / "out"
    if gate == "raise":
        with pytest.raises(Exception, match="check"):
            jobs.claims_ingest_warn(spark, sf001, str(out), gate)
        assert not out.exists()
        return
    rows = jobs.claims_ingest_warn(spark, sf001, str(out), gate).collect()
    assert len(rows) == 3 and sum(r.failing_checks for r in rows) > 0
    assert all(r.written == (gate == "warn") == (r.rows_written > 0) for r in rows)
    assert out.exists() == (gate == "warn")
