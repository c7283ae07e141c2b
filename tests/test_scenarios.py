"""Scenario metrics, their summary and correlation ranks with hand-worked values."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import Rule, ScenarioConfig
from ledgerlens.functions import encode_ordinal
from ledgerlens.operators import profiling
from ledgerlens.plans import jobs, scenarios

CONFIG = ScenarioConfig(
    name="small", key_col="k", amount_col="amount", group_col="kind", iso_features=("amount",), lof_features=("amount",),
    label_col="label", label_type="true",
    rules=(Rule("high", lambda: F.col("amount") > 90, 1.0, lambda: F.lit("high amount")),))


def test_metrics_of_a_rule(spark, tmp_path):
    positive = {0, 1, 2, 10, 11}
    rows = [(f"k{i:02d}", 95.0 if i < 4 else 10.0, "a", int(i in positive)) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, amount double, kind string, label int")
    result = scenarios.run_scenario("small", df, CONFIG, "label", "true", str(tmp_path), methods=("rule",))
    got = {r.method: r for r in result.metrics.collect()}
    row = got["rule"]
    assert (row.scenario, row.label_type, row.tn, row.fp, row.fn, row.tp, row.n_flagged) == ("small", "true", 14, 1, 2, 3, 4)
    assert [row.precision, row.recall, row.f1] == pytest.approx([0.75, 0.6, 2 / 3], abs=1e-4)
    # Of the 75 pairs of a positive and a negative row, 42 are in order and 31 tie.
    assert row.roc_auc == pytest.approx((42 + 31 / 2) / 75, abs=1e-4)
    assert set(got) == {"rule", "ensemble"}
    assert spark.read.parquet(f"{tmp_path}/small_scores").count() == 20


def test_a_failing_scenario_is_skipped(spark, tmp_path, monkeypatch):
    def metrics(name, values):
        rows = [(name, "true", m, 1, 1, 1, 1, p, p, p, 2, 0.5, a) for m, p, a in values]
        return spark.createDataFrame(rows, "scenario string, label_type string, method string, tn long, fp long, fn long, "
                                           "tp long, precision double, recall double, f1 double, n_flagged long, "
                                           "flagged_rate double, roc_auc double")

    def result(name, values):
        return lambda *_: scenarios.ScenarioResult(None, None, metrics(name, values))

    def broken(*_):
        raise ValueError("made to fail")

    insurance = [("zscore", 0.2, 0.6), ("lof", 0.4, None)]
    broken.__name__ = "payments"
    monkeypatch.setattr(jobs, "insurance_scenario_result", result("insurance", insurance))
    monkeypatch.setattr(jobs, "payment_scenario_result", broken)
    monkeypatch.setattr(jobs, "fund_scenario_result", result("funds", [("zscore", 1.0, 1.0)]))
    for runner in ("insurance_scenario_result", "fund_scenario_result"):
        getattr(jobs, runner).__name__ = runner
    monkeypatch.setattr(jobs.claim_queries, "method_comparison", lambda *_: metrics("claims", insurance))
    stacked = jobs.portability_comparison(spark, "", str(tmp_path))
    assert sorted((r.scenario, r.method) for r in stacked.collect()) == [
        ("funds", "zscore"), ("insurance", "lof"), ("insurance", "zscore")]
    summary = [tuple(r) for r in jobs.evaluation.scenario_summary(stacked).collect()]
    assert summary == [("funds", "true", 1.0, 1.0, 1.0, 1.0), ("insurance", "true", 0.3, 0.3, 0.3, 0.6)]


def test_strongest_correlations_first(spark):
    cols = ["c", "a", "b"]
    r = {("c", "a"): -0.9, ("c", "b"): 0.5, ("a", "b"): 0.9}
    rows = [(x, y, 1.0 if x == y else r.get((x, y), r.get((y, x)))) for x in cols for y in cols]
    matrix = spark.createDataFrame(rows, "col_a string, col_b string, r double")
    assert [tuple(x) for x in profiling.top_correlations(matrix, cols, n=2).collect()] == [
        (1, "c", "a", -0.9), (2, "a", "b", 0.9)]


def test_unknown_categories_have_no_code(spark):
    df = spark.createDataFrame([("Low",), ("High",), ("low",), (None,)], "x string")
    assert [r.c for r in df.coalesce(1).select(encode_ordinal("x", {"Low": 1, "High": 3}).alias("c")).collect()] == [
        1, 3, None, None]
