"""Detectors that fail while they run, and what the scorer makes of the rest."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import DETECTORS, ENSEMBLE_WEIGHTS, Rule, ScenarioConfig
from ledgerlens.operators import scoring
from ledgerlens.plans import common
from ledgerlens.session import ensure_checkpoint_dir

CONFIG = ScenarioConfig(
    name="small", key_col="k", amount_col="amount", group_col="kind", iso_features=("amount", "age"),
    lof_features=("amount", "age"), label_col="label", label_type="true", n_trees=5, n_neighbors=3,
    rules=(Rule("high", lambda: F.col("amount") > 90, 1.0, lambda: F.lit("high amount")),))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(f"k{i}", float(i * 7 % 100), "ab"[i % 2], i % 13) for i in range(60)],
                                 "k string, amount double, kind string, age int").persist()


def failing(detector):
    """The detector's own plan with a result that cannot be computed."""
    make = scoring.RUN[detector]

    def run(base, config):
        return make(base, config).withColumn(f"{detector}_score", F.raise_error(F.lit("broken")).cast("double"))
    return run


@pytest.mark.parametrize("broken", DETECTORS)
def test_a_failing_detector_is_left_out(spark, rows, monkeypatch, broken):
    monkeypatch.setitem(scoring.RUN, broken, failing(broken))
    done = scoring.score(rows, CONFIG)
    assert done.present == [d for d in DETECTORS if d != broken]
    got = done.df.collect()
    assert len(got) == 60
    total = sum(ENSEMBLE_WEIGHTS[d] for d in done.present)
    for r in got:
        assert r[f"{broken}_score"] is None and r[f"{broken}_flag"] is None
        want = sum(ENSEMBLE_WEIGHTS[d] * r[f"{d}_score"] for d in done.present) / total
        assert r.ensemble_score == pytest.approx(want)


def test_no_detector_left_is_an_error(rows, monkeypatch):
    for detector in DETECTORS:
        monkeypatch.setitem(scoring.RUN, detector, failing(detector))
    with pytest.raises(RuntimeError, match="no detector"):
        scoring.score(rows, CONFIG)


def test_claims_are_scored_without_columns_that_nobody_reads(spark, sf001):
    got = common.scored_claims(spark, sf001, ("zscore", "rule"), details=["vendor_id"]).df
    assert {"transaction_id", "vendor_id", "state", "proxy_label", "ensemble_score"} <= set(got.columns)
    assert not {"customer_name", "address", "policy_number", "agent_id"} & set(got.columns)
    assert not {"age", "tenure", "days_to_process", "customer_claim_frequency"} & set(got.columns)  # only detectors read them
    assert got.count() == spark.read.parquet(f"{sf001}/insurance_claims.parquet").count()


def test_scored_rows_have_the_columns_to_keep_and_more(rows):
    def double(base):
        return base.select("_rid", (2 * F.col("age")).alias("twice"))

    done = scoring.score(rows.withColumn("old", F.col("age")), CONFIG, ("zscore", "rule"), keep={"k", "old"}, more=double).df
    assert {"k", "old", "twice", "zscore", "rule_flag"} <= set(done.columns) and not {"amount", "age", "kind"} & set(done.columns)
    assert done.where("twice = 2 * old").count() == 60


def test_customer_frequency_by_row(spark):
    claims = spark.createDataFrame([(0, "a"), (1, None), (2, "a"), (3, "b"), (4, None)], "_rid long, customer_id string")
    assert dict(common.customer_frequency(claims).collect()) == {0: 2, 1: 2, 2: 2, 3: 1, 4: 2}


def test_only_the_rows_and_their_scores_stay_on_disk(spark, rows):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    done = scoring.score(rows, CONFIG, ("zscore", "rule")).df
    assert len({f for f in os.listdir(folder) if f.startswith(("stored-", "for-now-"))} - before) == 2
    assert done.count() == 60
