"""Hand-made edge cases for cleaning, features, profiling, detectors and metrics."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import INSURANCE
from ledgerlens.functions import differs_or_missing, iso_week_key, month_key, number_text, weekday_name
from ledgerlens.operators import cleaning, detectors, ensemble, evaluation, features, profiling, quality
from ledgerlens.sources import read_csv


def test_csv_keeps_leading_zeros_and_na_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-case-")
    path = os.path.join(folder, "v.csv")
    with open(path, "w") as fh:
        fh.write("Postal_Code,Level,Age\n05677,NA,3\n,None,\n")
    schema = T.StructType([T.StructField("postal_code", T.StringType()), T.StructField("level", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    rows = read_csv(spark, path, schema).collect()
    assert (rows[0]["postal_code"], rows[0]["level"], rows[0]["age"]) == ("05677", "NA", 3)
    assert (rows[1]["postal_code"], rows[1]["level"], rows[1]["age"]) == (None, "None", None)


def test_median_imputation_is_fractional(spark):
    df = spark.createDataFrame([(1,), (4,), (None,)], "x int")
    out = cleaning.impute_median(df, ["x"]).df.collect()
    assert [r["x"] for r in out] == [1.0, 4.0, 2.5]


def test_address_merge(spark):
    df = spark.createDataFrame([("1 Main St", None), (None, None), ("  ", " "), (None, "Apt 2")], "address_line1 string, address_line2 string")
    out = [r["address"] for r in cleaning.merge_address(df).collect()]
    assert out == ["1 Main St", None, None, "Apt 2"]


def test_unique_and_foreign_keys(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "transaction_id string")
    assert quality.check_unique(keys, "insurance_claims").first()["violations"] == 2
    claims = spark.createDataFrame([(None, None), ("AGENT9", "VNDR9"), ("AGENT1", None)], "agent_id string, vendor_id string")
    agents = spark.createDataFrame([("AGENT1",)], "agent_id string")
    vendors = spark.createDataFrame([("VNDR1",)], "vendor_id string")
    fk = {r["column"]: r["violations"] for r in quality.dq_foreign_keys(claims, agents, vendors).collect()}
    assert fk == {"agent_id": 2, "vendor_id": 1}


def test_floored_days_and_trailing_count(spark):
    base = dt.datetime(2024, 1, 1, 12, 0)
    gaps = [-1, 23, 25]
    df = spark.createDataFrame([(base + dt.timedelta(hours=h),) for h in gaps] + [(base,)], "ts timestamp_ntz")
    out = features.days_since_start(df, "ts", "d").orderBy("ts").collect()
    start = out[0]["ts"]
    for r in out:
        hours = (r["ts"] - start).total_seconds() / 3600
        assert r["d"] == int(np.floor(hours / 24))
    minutes = [0, 30, 30, 60, 90]
    pay = spark.createDataFrame([(f"P{i}", "A", base + dt.timedelta(minutes=m), 1.0) for i, m in enumerate(minutes)],
                                "transaction_id string, account_id string, txn_datetime timestamp_ntz, transaction_amount double")
    got = features.trailing_count(pay, "account_id", "txn_datetime",
                                  [F.col("transaction_id"), F.col("transaction_amount")], "c")
    assert [r["c"] for r in got.orderBy("txn_datetime", "transaction_id").collect()] == [1, 2, 3, 3, 2]


def test_rules_with_zero_premium_and_missing_states(spark):
    df = spark.createDataFrame([(100.0, 0.0, None, None)],
                               "claim_amount double, premium_amount double, state string, incident_state string")
    df = df.withColumn("claim_to_premium_ratio", F.when(F.col("premium_amount") > 0, F.col("claim_amount") / F.col("premium_amount")))
    r = detectors.rule_columns(df, INSURANCE.rules).first()
    assert r["claim_to_premium_ratio"] is None and r["ratio_rule"] is False
    assert r["state_mismatch_rule"] is True and r["rule_score"] == pytest.approx(0.3)


def test_calendar_keys(spark):
    r = spark.createDataFrame([(dt.date(2021, 1, 1), 13.0), (dt.date(2021, 1, 1), 13.5)], "d date, h double").select(
        month_key("d").alias("m"), weekday_name("d").alias("w"), iso_week_key("d").alias("k"),
        number_text("h").alias("t")).collect()
    assert (r[0]["m"], r[0]["w"], r[0]["k"]) == ("2021-01", "Friday", "2020-W53")
    assert [x["t"] for x in r] == ["13", "13.5"]


def test_summary_skew_kurtosis(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 100]], "claim_amount double")
    r = profiling.summary_stats(df, ["claim_amount"]).first()
    assert r["skew"] == pytest.approx(2.2148) and r["kurtosis"] == pytest.approx(4.9216)
    assert r["p25"] == 2.0
    const = spark.createDataFrame([(5.0,)] * 5, "claim_amount double")
    c = profiling.summary_stats(const, ["claim_amount"]).first()
    assert c["skew"] == 0.0 and c["kurtosis"] == 0.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = profiling.histogram(df, ["v"], bins=4).collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["lo"] == 1.5 and rows[-1]["hi"] == 2.5


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] == pytest.approx(1.0)


@pytest.mark.parametrize("n,sizes", [(4, [1, 1, 2]), (5, [2, 1, 2]), (7, [2, 2, 3])])
def test_tertile_sizes(spark, n, sizes):
    df = spark.createDataFrame([(f"C{i}", float(i)) for i in range(n)], "customer_id string, claim_amount double")
    seg = profiling.customer_segments(df).toPandas()
    got = seg["amount_segment"].value_counts().reindex(["Low", "Medium", "High"]).fillna(0).astype(int).tolist()
    assert got == sizes


def test_zscore_undefined_cases(spark):
    df = spark.createDataFrame([("a", 5.0, "T1"), ("b", 1.0, "T2"), ("c", 1.0, "T2"), ("d", 9.0, None)],
                               "k string, amount double, g string")
    out = {r["k"]: r for r in detectors.group_zscore(df, "amount", "g").collect()}
    for k in "abcd":
        assert out[k]["zscore"] == 0.0 and out[k]["zscore_flag"] is False and out[k]["zscore_score"] == 0.0


def test_ensemble_renormalises(spark):
    df = spark.createDataFrame([(1.0, 0.3)], "zscore_score double, rule_score double")
    r = ensemble.ensemble_score(df, ["zscore", "rule"]).first()
    assert r["ensemble_score"] == pytest.approx(0.766667, abs=1e-6)


def test_classification_metrics_example(spark):
    rows = [(1, True)] * 207 + [(0, True)] * 193 + [(1, False)] * 73 + [(0, False)] * 7527
    df = spark.createDataFrame(rows, "y int, m_flag boolean")
    r = evaluation.classification_metrics(df, "y", ["m"]).first()
    assert r["precision"] == pytest.approx(0.5175) and r["recall"] == pytest.approx(0.739286, abs=1e-6)
    assert r["f1"] == pytest.approx(0.608824, abs=1e-6)


def test_auc_ties_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.3), (1, 0.3), (1, 1.0)], "y int, m_score double")
    assert evaluation.roc_auc(df, "y", ["m"]).first()["roc_auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, m_score double")
    assert evaluation.roc_auc(one, "y", ["m"]).first()["roc_auc"] is None
    curve = evaluation.roc_curve(df, "y", ["m"]).toPandas().sort_values("threshold", ascending=False)
    assert curve.iloc[0]["threshold"] == float("inf") and curve.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0]


def test_differs_or_missing(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "a"), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(differs_or_missing("x", "y")).collect()] == [False, True, True, True]
