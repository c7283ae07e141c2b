"""Card payment and fund settlement queries, and the three-domain scenarios.

``run_scenario`` is the public, domain-independent entry: one scored frame,
the ensemble flag, one metric row per method, and the explained top 50.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DETECTORS, FUNDS, INSURANCE, PAYMENTS, ScenarioConfig
from ledgerlens.operators import detectors, evaluation, features, inject
from ledgerlens.operators.ensemble import ensemble_flag
from ledgerlens.operators.forest import forest_raw
from ledgerlens.operators.neighbours import ROW_ID, lof_raw, with_row_ids
from ledgerlens.operators.scoring import model_flags, score
from ledgerlens.operators.stats import join_small
from ledgerlens.plans.common import customer_frequency, featured_claims, insurance_inputs, shortlist
from ledgerlens.session import output_dir as default_output_dir
from ledgerlens.sources import read_table, write_parquet

log = logging.getLogger(__name__)

SCENARIO_COLUMNS = ("scenario", "label_type", "method", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
                    "n_flagged", "flagged_rate", "roc_auc")


@dataclass
class ScenarioResult:
    scored: DataFrame
    top: DataFrame
    metrics: DataFrame


def run_scenario(name: str, df: DataFrame, config: ScenarioConfig, label_col: str, label_type: str,
                 output_dir: str | None = None, methods=DETECTORS,
                 more: Callable[[DataFrame], DataFrame] | None = None) -> ScenarioResult:
    """Score any table with a preset and evaluate every method against a label; ``more`` as in :func:`score`."""
    scored = score(df, config, methods, more=more)
    flagged = ensemble_flag(scored.df).persist()
    methods_out = scored.present + ["ensemble"]
    metrics = evaluation.method_comparison(flagged, label_col, methods_out,
                                           flag_cols={"ensemble": "ensemble_flag"},
                                           score_cols={"ensemble": "ensemble_score"})
    metrics = metrics.select(F.lit(name).alias("scenario"), F.lit(label_type).alias("label_type"), "*")
    top = shortlist(flagged, None, config, config.top_n)
    if output_dir:
        write_parquet(flagged.drop(ROW_ID), f"{output_dir}/{name}_scores")
        write_parquet(top.drop(ROW_ID), f"{output_dir}/{name}_top{config.top_n}")
        write_parquet(metrics, f"{output_dir}/{name}_metrics")
    return ScenarioResult(flagged, top, metrics.select(*SCENARIO_COLUMNS))


# -- payments -----------------------------------------------------------------

def card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_payments")


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.payment_features(card_payments(spark, data_dir))


def inject_payment_anomalies(spark: SparkSession, data_dir: str, rate: float = 0.035, seed: int = 42) -> DataFrame:
    return inject.inject_payment_anomalies(card_payments(spark, data_dir), rate=rate, seed=seed)


def payment_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    z = detectors.group_zscore(card_payments(spark, data_dir), "transaction_amount", "merchant_category",
                               PAYMENTS.z_threshold)
    return z.select("transaction_id", "merchant_category", "transaction_amount", "zscore", "zscore_flag",
                    "zscore_score")


def payment_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = detectors.rule_columns(payment_features(spark, data_dir), PAYMENTS.rules)
    return r.select("transaction_id", "amount_to_account_avg_ratio", "amount_spike_rule", "geo_mismatch_rule",
                    "rule_flag", "rule_score")


def _model_query(df: DataFrame, config: ScenarioConfig, prefix: str) -> DataFrame:
    base = with_row_ids(df)
    key = config.key_col
    if prefix == "iso":
        narrow = base.select(ROW_ID, key, *config.iso_features)
        raw = forest_raw(narrow, key, config.iso_features, config.n_trees, config.seed).select(ROW_ID, key, "iso_raw")
    else:
        narrow = base.select(ROW_ID, key, *config.lof_features)
        raw = lof_raw(narrow, key, config.lof_features, config.n_neighbors, config.seed).join(
            narrow.select(ROW_ID, key), ROW_ID)
    raw = raw.persist()
    flag, sc = model_flags(raw, prefix, config.contamination)
    return raw.select(key, f"{prefix}_raw", flag.alias(f"{prefix}_flag"), sc.alias(f"{prefix}_score"))


def payment_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(payment_features(spark, data_dir), PAYMENTS, "lof")


def payment_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(payment_features(spark, data_dir), PAYMENTS, "iso")


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per category from mergeable sketches (one pass)."""
    p = card_payments(spark, data_dir).where(F.col("merchant_category").isNotNull())
    amt = F.col("transaction_amount")
    agg = p.groupBy("merchant_category").agg(
        F.count(amt).alias("rows"),
        F.percentile_approx(amt, [0.05, 0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
    return agg.where(F.col("rows") > 0).select(
        "merchant_category", F.col("rows").cast("bigint"),
        *[F.col("q")[i].alias(n) for i, n in enumerate(("p05", "p25", "p50", "p75", "p95"))])


def approx_iqr_outlier_flags(spark: SparkSession, data_dir: str, accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Category IQR fences from sketches, applied to every payment."""
    p = card_payments(spark, data_dir)
    amt = F.col("transaction_amount")
    fences = (p.where(F.col("merchant_category").isNotNull() & amt.isNotNull())
              .groupBy("merchant_category").agg(F.percentile_approx(amt, [0.25, 0.75], accuracy).alias("q"))
              .select("merchant_category", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
              .withColumn("lf", F.col("q1") - k * (F.col("q3") - F.col("q1")))
              .withColumn("uf", F.col("q3") + k * (F.col("q3") - F.col("q1")))).persist()
    joined = join_small(p, fences, "merchant_category", "left")
    outlier = F.coalesce((amt < F.col("lf")) | (amt > F.col("uf")), F.lit(False))
    return joined.select("transaction_id", "merchant_category", "transaction_amount", outlier.alias("outlier"))


# -- funds --------------------------------------------------------------------

def fund_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_settlements")


def fund_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fund_features(fund_settlements(spark, data_dir))


def inject_fund_anomalies(spark: SparkSession, data_dir: str, rate: float = 0.04, seed: int = 43) -> DataFrame:
    return inject.inject_fund_anomalies(fund_settlements(spark, data_dir), rate=rate, seed=seed)


def fund_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    z = detectors.group_zscore(fund_settlements(spark, data_dir), "settlement_amount", "instrument_type",
                               FUNDS.z_threshold)
    return z.select("settlement_id", "instrument_type", "settlement_amount", "zscore", "zscore_flag", "zscore_score")


def fund_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = detectors.rule_columns(fund_features(spark, data_dir), FUNDS.rules)
    return r.select("settlement_id", "settlement_days", "settlement_delay_rule", "currency_mismatch_rule",
                    "rule_flag", "rule_score")


def fund_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(fund_features(spark, data_dir), FUNDS, "lof")


# -- scenarios ----------------------------------------------------------------

def insurance_scenario_result(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> ScenarioResult:
    prep = insurance_inputs(featured_claims(spark, data_dir, persist=False, customer_counts=False))
    return run_scenario("insurance", prep, INSURANCE, "proxy_label", "proxy", output_dir, more=customer_frequency)


def payment_scenario_result(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> ScenarioResult:
    injected = inject.inject_payment_anomalies(card_payments(spark, data_dir), rate=0.035, seed=42)
    prep = features.payment_features(injected)
    return run_scenario("payments", prep, PAYMENTS, "is_synthetic_anomaly", "true", output_dir)


def fund_scenario_result(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> ScenarioResult:
    injected = inject.inject_fund_anomalies(fund_settlements(spark, data_dir), rate=0.04, seed=43)
    prep = features.fund_features(injected)
    return run_scenario("funds", prep, FUNDS, "is_synthetic_anomaly", "true", output_dir)


def insurance_scenario(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Insurance preset metric rows; writes scores, top 50 and metrics."""
    out = output_dir or default_output_dir(spark, "insurance_scenario")
    return insurance_scenario_result(spark, data_dir, out).metrics


def payment_scenario(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Payment preset metric rows on injected anomalies; writes scores, top 50 and metrics."""
    out = output_dir or default_output_dir(spark, "payment_scenario")
    return payment_scenario_result(spark, data_dir, out).metrics


def fund_scenario(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fund preset metric rows on injected anomalies; writes scores, top 50 and metrics."""
    out = output_dir or default_output_dir(spark, "fund_scenario")
    return fund_scenario_result(spark, data_dir, out).metrics
