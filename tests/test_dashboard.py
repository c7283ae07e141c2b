"""Shortlists, explanations and dashboard tables with hand-worked values."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens.config import INSURANCE, NO_SIGNAL_TEXT
from ledgerlens.operators import ensemble, evaluation
from ledgerlens.sources.tables import write_csv, write_parquet

DAY = datetime.date


@pytest.fixture(scope="module")
def scores(spark):
    """Five claims made up for the tests; the last one lacks whatever may be missing."""
    rows = [
        ("t1", "Motor", "A", "H", "CA", "v1", 100.0, 10.0, 0.9, True, DAY(2021, 1, 1)),
        ("t2", "Motor", "D", "L", "CA", "v1", 300.0, 30.0, 0.5, False, DAY(2021, 1, 4)),
        ("t3", "Motor", "A", "H", "NY", None, 500.0, 20.0, 0.5, True, DAY(2021, 1, 10)),
        ("t4", "Life", "A", "L", "CA", "v2", 50.0, 5.0, 0.1, False, DAY(2021, 2, 1)),
        ("t5", None, None, None, None, None, None, None, None, False, None),
    ]
    return spark.createDataFrame(rows, """transaction_id string, insurance_type string, claim_status string,
        risk_segmentation string, state string, vendor_id string, claim_amount double, premium_amount double,
        ensemble_score double, is_top_100_anomaly boolean, loss_dt date""").persist()


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_shortlist_breaks_ties_by_key(scores):
    assert values(ensemble.top_by_score(scores, 2, "transaction_id"), "transaction_id") == [("t1",), ("t2",)]
    marked = ensemble.mark_top_n(scores, scores, "transaction_id", n=2, out="marked")
    assert sorted(values(marked.where("marked"), "transaction_id")) == [("t1",), ("t2",)]
    assert marked.count() == 5


def test_flag_at_the_interpolated_quantile(spark):
    df = spark.range(101).select((F.col("id") / 100).alias("ensemble_score"))
    flagged = ensemble.ensemble_flag(df).where("ensemble_flag")
    assert flagged.agg(F.count("*"), F.min("ensemble_score")).first()[:] == (6, 0.95)


def test_explanations_name_every_signal(spark):
    df = spark.createDataFrame([
        (True, 3.26, "Motor", True, 0.875, True, True, 12.5, "CA", None),
        (False, 0.0, "Motor", False, 0.1, False, False, 1.0, "CA", "CA")],
        """zscore_flag boolean, zscore double, insurance_type string, iso_flag boolean, iso_score double,
        ratio_rule boolean, state_mismatch_rule boolean, claim_to_premium_ratio double, state string,
        incident_state string""")
    first, second = (r.explanation for r in ensemble.explain(df, INSURANCE).collect())
    parts = first.split("; ")
    assert len(parts) == 4
    for part, value in zip(parts, ("3.3", "0.88", "12.5", "CA")):
        assert value in part
    assert "Motor" in parts[0] and "nan" in parts[3]
    assert second == NO_SIGNAL_TEXT


def test_lift_of_the_shortlist(scores):
    df = scores.withColumn("label", F.when(F.col("transaction_id").isin("t1", "t4"), 1))
    row = evaluation.shortlist_lift(df, df.where("transaction_id in ('t1', 't2')"), "claim_amount", "label").first()
    assert row[:] == (2, 200.0, 237.5, 0.5, 0.4)


def test_runs_match_within_tolerance(spark):
    a = spark.createDataFrame([("lof", 0.5), ("iso", 0.5), ("rule", None)], "method string, f1 double")
    b = spark.createDataFrame([("lof", 0.500001), ("iso", 0.51), ("rule", None)], "method string, f1 double")
    assert values(evaluation.compare_runs(a, b), "method", "match") == [("iso", False), ("lof", True), ("rule", False)]


def test_diagnostics_warn(spark):
    scored = spark.createDataFrame([(False, True, None, True, -2.5), (None, True, False, False, 1.0)],
                                   "zscore_flag boolean, iso_flag boolean, lof_flag boolean, rule_flag boolean, zscore double")
    aucs = spark.createDataFrame([("zscore", 0.5), ("iso", 0.52), ("ensemble", 0.99)], "method string, roc_auc double")
    assert evaluation.detector_diagnostics(scored, aucs).first()[:] == (0, 2, 0, 1, 2.5, pytest.approx(0.51), True, True)


def test_written_tables_are_never_replaced(spark, tmp_path):
    df = spark.createDataFrame([("007", 'say "x", y'), ("NA", None)], "a string, b string")
    path = write_parquet(df, str(tmp_path / "p"))
    with pytest.raises(AnalysisException):
        write_parquet(df.limit(0), path)
    assert sorted(values(spark.read.parquet(path), "a", "b")) == [("007", 'say "x", y'), ("NA", None)]
    report = write_csv(df.limit(1), str(tmp_path / "c"), single_file=True)
    assert values(spark.read.csv(report, header=True, escape='"'), "a", "b") == [("007", 'say "x", y')]
