"""Named claim queries: cleaning, features, detectors, evaluation and profiling.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a DataFrame with the documented columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import INSURANCE
from ledgerlens.operators import cleaning, detectors, evaluation, profiling, significance
from ledgerlens.operators import ensemble as ens
from ledgerlens.operators.forest import forest_raw, forest_reasons
from ledgerlens.operators.neighbours import ROW_ID, knn as knn_op, lof_raw, with_row_ids
from ledgerlens.operators.scoring import model_flags
from ledgerlens.plans.common import (
    CLAIM_KEY, clean_agent_table, clean_vendor_table, featured_claims, insurance_inputs, scored_claims, shortlist,
    single_pass_claims,
)
from ledgerlens.sources import read_table

log = logging.getLogger(__name__)

DETERMINISTIC = ("zscore", "lof", "rule")
SCORE_COLUMNS = ("transaction_id", "insurance_type", "claim_amount", "zscore", "zscore_flag", "zscore_score",
                 "iso_flag", "iso_score", "lof_flag", "lof_score", "ratio_rule", "state_mismatch_rule",
                 "rule_flag", "rule_score", "ensemble_score", "proxy_label")
TOP_COLUMNS = ("transaction_id", "customer_id", "agent_id", "agent_name", "vendor_id", "insurance_type",
               "claim_amount", "premium_amount", "claim_to_premium_ratio", "incident_severity", "claim_status",
               "state", "incident_state", "zscore_score", "iso_score", "lof_score", "rule_score",
               "ensemble_score", "explanation")


# -- cleaning and features ----------------------------------------------------

def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims cleaned: dates parsed, address merged, sensitive columns dropped, gaps filled."""
    cleaned = cleaning.clean_claims(read_table(spark, data_dir, "insurance_claims"))
    cleaning.log_report(cleaned.report)
    return cleaned.df


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims plus processing delay, claim-to-premium ratio and customer frequency."""
    return featured_claims(spark, data_dir, persist=False)


def clean_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_agent_table(spark, data_dir)


def clean_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_vendor_table(spark, data_dir)


# -- single detectors ---------------------------------------------------------

def claims_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    f = featured_claims(spark, data_dir)
    z = detectors.group_zscore(f, "claim_amount", "insurance_type", INSURANCE.z_threshold)
    return z.select("transaction_id", "insurance_type", "claim_amount", "zscore", "zscore_flag", "zscore_score")


def implied_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    f = featured_claims(spark, data_dir)
    return detectors.implied_thresholds(f, "claim_amount", "insurance_type", INSURANCE.z_threshold)


def _model_output(spark, data_dir, prefix: str) -> DataFrame:
    base = with_row_ids(insurance_inputs(featured_claims(spark, data_dir)))
    cfg = INSURANCE
    if prefix == "iso":
        narrow = base.select(ROW_ID, CLAIM_KEY, *cfg.iso_features)
        raw = forest_raw(narrow, CLAIM_KEY, cfg.iso_features, cfg.n_trees, cfg.seed).select(ROW_ID, CLAIM_KEY, "iso_raw")
    else:
        narrow = base.select(ROW_ID, CLAIM_KEY, *cfg.lof_features)
        raw = lof_raw(narrow, CLAIM_KEY, cfg.lof_features, cfg.n_neighbors, cfg.seed).join(
            narrow.select(ROW_ID, CLAIM_KEY), ROW_ID)
    raw = raw.persist()
    flag, sc = model_flags(raw, prefix, cfg.contamination)
    return raw.select(CLAIM_KEY, f"{prefix}_raw", flag.alias(f"{prefix}_flag"), sc.alias(f"{prefix}_score"))


def claims_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree isolation forest over processing, timing and amount features."""
    return _model_output(spark, data_dir, "iso")


def claims_forest_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features make the isolation forest find a claim unusual, and by how much."""
    rows = insurance_inputs(featured_claims(spark, data_dir))
    return forest_reasons(rows, CLAIM_KEY, INSURANCE.iso_features, INSURANCE.n_trees, INSURANCE.seed)


def claims_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF over 20 exact neighbours in nine standardised features."""
    return _model_output(spark, data_dir, "lof")


def claims_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's 20 nearest other claims in the LOF feature space."""
    f = featured_claims(spark, data_dir)
    return knn_op(f, CLAIM_KEY, INSURANCE.lof_features, k=INSURANCE.n_neighbors, seed=INSURANCE.seed)


def claims_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    f = featured_claims(spark, data_dir)
    r = detectors.rule_columns(f, INSURANCE.rules)
    return r.select("transaction_id", "ratio_rule", "state_mismatch_rule", "rule_flag", "rule_score")


def rule_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = featured_claims(spark, data_dir)
    r = detectors.rule_columns(f, INSURANCE.rules)
    return detectors.rule_base_rates(r, INSURANCE.rules)


# -- the blended score --------------------------------------------------------

def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    return s.df.select("transaction_id", "ensemble_score")


def ensemble_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    return ens.ensemble_flag(s.df.select("transaction_id", "ensemble_score"))


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The 500 highest ensemble scores with agent name and explanation."""
    s = scored_claims(spark, data_dir, details=TOP_COLUMNS)
    return shortlist(s.df, clean_agent_table(spark, data_dir), INSURANCE, n).select(*TOP_COLUMNS)


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_anomalies(spark, data_dir).select("transaction_id", "explanation")


# -- evaluation ---------------------------------------------------------------

def method_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir, methods=DETERMINISTIC)
    return evaluation.classification_metrics(s.df, "proxy_label", list(DETERMINISTIC))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir, methods=DETERMINISTIC)
    return evaluation.roc_auc(s.df, "proxy_label", list(DETERMINISTIC))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir, methods=DETERMINISTIC)
    return evaluation.roc_curve(s.df, "proxy_label", list(DETERMINISTIC))


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    return evaluation.method_comparison(s.df, "proxy_label", s.present)


def detector_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the claim detectors differ in F1 and ROC AUC by more than chance."""
    scored = scored_claims(spark, data_dir)
    return significance.detector_differences(scored.df, "proxy_label", scored.present)


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    return evaluation.pearson_pairs(s.df, ["zscore_score", "iso_score", "lof_score", "rule_score"],
                                    ("score_a", "score_b"), "r")


def shortlist_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    top = shortlist(s.df, None, INSURANCE, 500)
    return evaluation.shortlist_lift(s.df, top, "claim_amount", "proxy_label")


def shortlist_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist counts by type, by severity (all three) and for the top 15 agent names."""
    top = top_anomalies(spark, data_dir).persist()
    by_type = (top.where(F.col("insurance_type").isNotNull()).groupBy(F.col("insurance_type").alias("value"))
               .agg(F.count(F.lit(1)).alias("claims")).withColumn("dimension", F.lit("insurance_type")))
    sev = spark.createDataFrame([(v, i) for i, v in enumerate(profiling.SEVERITIES)], "value string, _o int")
    sev_counts = top.groupBy(F.col("incident_severity").alias("value")).agg(F.count(F.lit(1)).alias("claims"))
    by_sev = (sev.join(sev_counts, "value", "left").orderBy("_o")
              .select("value", F.coalesce("claims", F.lit(0)).alias("claims"))
              .withColumn("dimension", F.lit("incident_severity")))
    names = (top.where(F.col("agent_name").isNotNull()).groupBy(F.col("agent_name").alias("value"))
             .agg(F.count(F.lit(1)).alias("claims")).orderBy(F.col("claims").desc(), "value").limit(15)
             .withColumn("dimension", F.lit("agent_name")))
    out = by_type.unionByName(by_sev).unionByName(names)
    return out.select("dimension", "value", F.col("claims").cast("bigint"))


def detector_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_claims(spark, data_dir)
    comp = evaluation.method_comparison(s.df, "proxy_label", s.present)
    diag = evaluation.detector_diagnostics(s.df, comp)
    evaluation.log_diagnostics(diag)
    return diag


# -- profiling ----------------------------------------------------------------

def claims_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(featured_claims(spark, data_dir))


def claims_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(featured_claims(spark, data_dir))


def claims_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(featured_claims(spark, data_dir))


def claims_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(featured_claims(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_correlations(profiling.correlation_matrix(featured_claims(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.customer_segments(featured_claims(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.segment_summary(profiling.customer_segments(featured_claims(spark, data_dir)))


def insurance_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_insurance_type(featured_claims(spark, data_dir, persist=False))


def severity_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab_share(single_pass_claims(spark, data_dir))


def agent_claim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_agent(featured_claims(spark, data_dir, persist=False), clean_agent_table(spark, data_dir))


def agent_approval_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approval_spread(agent_claim_stats(spark, data_dir))


def top_agents_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = agent_claim_stats(spark, data_dir)
    return profiling.top_groups(stats, "claim_count", "agent_id", 15, ["agent_id", "agent_name", "claim_count"])


def state_claim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_state(featured_claims(spark, data_dir, persist=False))


def state_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.mismatch_rate(single_pass_claims(spark, data_dir))


def temporal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.temporal_counts(single_pass_claims(spark, data_dir, ["incident_hour_of_the_day"]))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.peak_periods(profiling.temporal_counts(single_pass_claims(spark, data_dir, ["incident_hour_of_the_day"])))


def risk_tier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.by_risk_segment(featured_claims(spark, data_dir, persist=False))


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = profiling.iqr_outlier_flags(featured_claims(spark, data_dir))
    return flagged.select("transaction_id", "claim_amount", "claim_to_premium_ratio", "outlier_claim_amount",
                          "outlier_ratio", "is_outlier")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = profiling.iqr_outlier_flags(featured_claims(spark, data_dir)).persist()
    counts = profiling.outlier_counts(flagged).first()
    log.info("IQR outliers: amount=%s ratio=%s combined=%s", counts["amount_outliers"], counts["ratio_outliers"],
             counts["combined_outliers"])
    return profiling.outlier_report(flagged)
