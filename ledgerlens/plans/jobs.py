"""Multi-stage jobs that write their outputs: ingest, explore, score, publish.

Each stage reads the previous stage's written Parquet, so a stage can be rerun
on its own. The clean tables of an ingest replace earlier ones as a whole (see
``ledgerlens.sources.releases``); other outputs need a new folder for each run.
When none is given, a fresh one under the session's shared output folder is used
(see ``ledgerlens.session.output_dir``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import INSURANCE
from ledgerlens.operators import cleaning, evaluation, features, marts, profiling, quality
from ledgerlens.operators.ensemble import mark_top_n
from ledgerlens.operators.neighbours import ROW_ID
from ledgerlens.operators.scoring import score
from ledgerlens.plans import claims as claim_queries
from ledgerlens.plans.common import CUSTOMER_FREQUENCY, customer_frequency, insurance_inputs, shortlist
from ledgerlens.plans.scenarios import (
    SCENARIO_COLUMNS, fund_scenario_result, insurance_scenario_result, payment_scenario_result,
)
from ledgerlens.session import ensure_checkpoint_dir, output_dir as default_output_dir
from ledgerlens.sources.releases import release_tables
from ledgerlens.sources import read_parquet, read_table, stage_tables, write_csv, write_parquet

log = logging.getLogger(__name__)


def _summary(spark: SparkSession, rows: list[tuple[str, str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "stage string, name string, rows bigint, path string")


# -- ingest -------------------------------------------------------------------

@dataclass
class IngestResult:
    report: DataFrame
    failing: int
    written: dict[str, str]


def run_ingest(spark: SparkSession, data_dir: str, output_dir: str, on_error: str = "block",
               date_order_severity: str = "error") -> IngestResult:
    """Clean, derive features, validate, and write the clean tables if allowed.

    ``on_error``: ``"block"`` writes nothing when an error check has
    violations, ``"raise"`` also raises ``DataQualityError``, ``"warn"`` logs
    and writes anyway. Warnings never block. Tables that are written replace
    those of earlier runs in ``output_dir`` as a whole; otherwise these stay.
    """
    c = cleaning.clean_claims(read_table(spark, data_dir, "insurance_claims"))
    a = cleaning.clean_agents(read_table(spark, data_dir, "claim_agents"))
    v = cleaning.clean_vendors(read_table(spark, data_dir, "service_vendors"))
    cleaning.log_report(c.report.unionByName(a.report))
    claims = features.claim_features(c.df).persist()
    agents, vendors = a.df.persist(), v.df.persist()
    report = quality.dq_report(claims, agents, vendors, date_order_severity=date_order_severity).persist()
    if on_error == "raise":
        quality.enforce(report)
    failing = quality.log_findings(report)
    if failing and on_error == "block":
        return IngestResult(report, failing, {})
    written = release_tables(spark, {"claims_clean": claims, "agents_clean": agents, "vendors_clean": vendors}, output_dir)
    return IngestResult(report, failing, written)


def claims_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validation report of the ingest; clean tables are written only without errors."""
    out = output_dir or default_output_dir(spark, "claims_ingest")
    return run_ingest(spark, data_dir, out, on_error="block").report


def claims_ingest_warn(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       gate: str = "warn") -> DataFrame:
    """Ingest behind a chosen gate, and tell per clean table what failed and what was written.

    With failing checks, ``"warn"`` still writes all tables, ``"block"`` writes
    none, and ``"raise"`` writes none and raises.
    """
    if gate not in ("warn", "block", "raise"):
        raise ValueError(f"unknown gate {gate!r}")
    out = output_dir or default_output_dir(spark, "claims_ingest")
    result = run_ingest(spark, data_dir, out, on_error=gate)
    findings = result.report.where("violations > 0").groupBy("table", "severity").count().collect()
    found = {(r["table"], r["severity"]): r["count"] for r in findings}
    rows = []
    for table, clean in (("insurance_claims", "claims_clean"), ("claim_agents", "agents_clean"),
                         ("service_vendors", "vendors_clean")):
        path = result.written.get(clean)
        rows.append((table, gate, found.get((table, "error"), 0), found.get((table, "warning"), 0), path is not None,
                     read_parquet(spark, path).count() if path else 0))
    return spark.createDataFrame(rows, "table string, gate string, failing_checks bigint, warnings bigint, "
                                       "written boolean, rows_written bigint")


def stage_raw_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage agents, vendors and claims as named tables and profile every column of what was staged."""
    out = output_dir or default_output_dir(spark, "staged")
    staged = stage_tables({"agents": read_table(spark, data_dir, "claim_agents"),
                           "vendors": read_table(spark, data_dir, "service_vendors"),
                           "insurance_claims": read_table(spark, data_dir, "insurance_claims")}, out)
    columns = spark.createDataFrame([(name, c, i) for name, df in staged.items() for i, c in enumerate(df.columns, 1)],
                                    "table string, column string, position int")
    profiles = []
    for name, df in staged.items():
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns])).alias("cell")).select("cell.*")
        profiles.append(cells.groupBy("column", "value").agg(F.count("*").alias("n")).groupBy("column").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values")).select(F.lit(name).alias("table"), "*"))
    found = columns.join(reduce(DataFrame.unionByName, profiles), ["table", "column"], "left")  # an empty table has no cells
    return found.select(*columns.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct_values")])


def claims_quarantine_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load claims row by row: those that keep every rule are accepted, the others set aside with their reasons.

    Equal rows are one, counted in ``copies``, and are judged as they were sent,
    before gaps are filled. Writes the accepted claims, cleaned and with features,
    the rejected ones without sensitive columns, and clean agents and vendors.
    """
    out = output_dir or default_output_dir(spark, "claims_quarantine_load")
    ensure_checkpoint_dir(spark)
    raw = read_table(spark, data_dir, "insurance_claims")
    agents = cleaning.clean_agents(read_table(spark, data_dir, "claim_agents")).df
    vendors = cleaning.clean_vendors(read_table(spark, data_dir, "service_vendors")).df
    dates = [*cleaning.CLAIM_DATE_COLS, *cleaning.CLAIM_TIMESTAMP_COLS]
    distinct = (raw.groupBy(*raw.columns).agg(F.count("*").alias("copies")).drop(*cleaning.CLAIM_SENSITIVE_COLS)
                .withColumn("sent", F.struct(*dates)))
    parsed = cleaning.parse_dates(distinct, cleaning.CLAIM_DATE_COLS, cleaning.CLAIM_TIMESTAMP_COLS).checkpoint()
    judged = quality.broken_rules(parsed, agents, vendors).withColumns({c: F.col("sent")[c] for c in dates}).drop("sent")
    judged = judged.withColumn("accepted", F.size("reasons") == 0).checkpoint()
    accepted = cleaning.clean_claims(judged.where("accepted").drop("copies", "accepted", "reasons")).df
    release_tables(spark, {"claims_clean": features.claim_features(accepted), "claims_rejected": judged.where("NOT accepted").drop("accepted"),
                           "agents_clean": agents, "vendors_clean": vendors}, out)
    return judged.select("transaction_id", "claim_amount", "copies", "accepted", "reasons")


# -- exploration --------------------------------------------------------------

def exploration_sections(claims: DataFrame, agents: DataFrame) -> dict[str, DataFrame]:
    """The ten profiling sections of a claims exploration report."""
    flagged = profiling.iqr_outlier_flags(claims).persist()
    agent_stats = profiling.by_agent(claims, agents).persist()
    matrix = profiling.correlation_matrix(claims).persist()
    counts = profiling.temporal_counts(claims).persist()
    segments = profiling.customer_segments(claims).persist()
    return {
        "statistical_summary": profiling.summary_stats(claims),
        "distributions_histogram": profiling.histogram(claims),
        "distributions_box": profiling.box_stats(claims),
        "correlation_matrix": matrix,
        "top_correlations": profiling.top_correlations(matrix),
        "customer_segments": segments,
        "segment_summary": profiling.segment_summary(segments),
        "insurance_types": profiling.by_insurance_type(claims),
        "severity_by_type": profiling.crosstab_share(claims),
        "agent_performance": agent_stats,
        "agent_approval_spread": profiling.approval_spread(agent_stats),
        "top_agents": profiling.top_groups(agent_stats, "claim_count", "agent_id", 15,
                                           ["agent_id", "agent_name", "claim_count"]),
        "geographic_states": profiling.by_state(claims),
        "geographic_mismatch": profiling.mismatch_rate(claims),
        "temporal_counts": counts,
        "temporal_peaks": profiling.peak_periods(counts),
        "risk_segments": profiling.by_risk_segment(claims),
        "outliers": profiling.outlier_report(flagged),
        "outlier_counts": profiling.outlier_counts(flagged),
    }


def run_exploration(spark: SparkSession, claims: DataFrame, agents: DataFrame, output_dir: str) -> DataFrame:
    rows = []
    for name, df in exploration_sections(claims, agents).items():
        path = f"{output_dir}/exploration/{name}"
        write_csv(df, path, single_file=name not in ("customer_segments", "outliers"))
        rows.append(("exploration", name, spark.read.option("header", True).csv(path).count(), path))
    return _summary(spark, rows)


def claims_exploration_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every exploration section as CSV and list them with their row counts."""
    out = output_dir or default_output_dir(spark, "claims_exploration")
    claims = claim_queries.featured_claims(spark, data_dir)
    agents = claim_queries.clean_agent_table(spark, data_dir)
    return run_exploration(spark, claims, agents, out)


# -- scoring ------------------------------------------------------------------

def run_scoring(spark: SparkSession, claims: DataFrame, agents: DataFrame, output_dir: str) -> dict[str, str]:
    """Score, evaluate, shortlist and write; returns the written paths."""
    scored = score(insurance_inputs(claims), INSURANCE, more=None if CUSTOMER_FREQUENCY in claims.columns else customer_frequency)
    comp = evaluation.method_comparison(scored.df, "proxy_label", scored.present).persist()
    diag = evaluation.detector_diagnostics(scored.df, comp)
    evaluation.log_diagnostics(diag)
    top = shortlist(scored.df, agents, INSURANCE, 500).select(*claim_queries.TOP_COLUMNS)
    return {
        "scores": write_parquet(scored.df.drop(ROW_ID), f"{output_dir}/claims_scores"),
        "method_comparison": write_csv(comp, f"{output_dir}/method_comparison", single_file=True),
        "top_anomalies": write_csv(top, f"{output_dir}/top_500_anomalies", single_file=True),
        "top_anomalies_parquet": write_parquet(top, f"{output_dir}/top_500_anomalies_parquet"),
    }


def claims_anomaly_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every clean claim, write scores, metrics and the explained top 500.

    Returns the written scores, one row per claim row.
    """
    out = output_dir or default_output_dir(spark, "claims_anomaly_scoring")
    claims = claim_queries.featured_claims(spark, data_dir, persist=False, customer_counts=False)
    agents = claim_queries.clean_agent_table(spark, data_dir)
    paths = run_scoring(spark, claims, agents, out)
    return read_parquet(spark, paths["scores"]).select(*claim_queries.SCORE_COLUMNS)


# -- publishing ---------------------------------------------------------------

def publish_tables(scores: DataFrame, top: DataFrame, agents: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    marked = mark_top_n(scores, top, "transaction_id", 100)
    return {
        "fact_claims": marts.fact_claims(marked),
        "claims_overview": marts.claims_overview(marked),
        "kpi_summary": marts.kpi_summary(marked, agents, vendors),
        "anomaly_dashboard": marts.anomaly_dashboard(top),
        "agent_performance": marts.agent_performance(marked, agents),
        "vendor_performance": marts.vendor_performance(marked, vendors),
        "geographic_analysis": marts.geographic_analysis(marked),
        "temporal_analysis": marts.temporal_analysis(marked),
        "risk_segmentation": marts.risk_segmentation(marked),
    }


def run_publish(spark: SparkSession, scores_dir: str, top_dir: str, agents: DataFrame, vendors: DataFrame,
                output_dir: str) -> DataFrame:
    scores = read_parquet(spark, scores_dir)
    top = read_parquet(spark, top_dir)
    rows = []
    for name, df in publish_tables(scores, top, agents, vendors).items():
        path = f"{output_dir}/dashboard/{name}"
        write_parquet(df, path)
        rows.append(("publish", name, spark.read.parquet(path).count(), path))
    return _summary(spark, rows)


def dashboard_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the claims, then write the nine dashboard tables and list them."""
    out = output_dir or default_output_dir(spark, "dashboard_publish")
    claims = claim_queries.featured_claims(spark, data_dir, persist=False, customer_counts=False)
    agents = claim_queries.clean_agent_table(spark, data_dir)
    vendors = claim_queries.clean_vendor_table(spark, data_dir)
    paths = run_scoring(spark, claims, agents, out)
    return run_publish(spark, paths["scores"], paths["top_anomalies_parquet"], agents, vendors, out)


# -- end to end ---------------------------------------------------------------

def claims_end_to_end(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      on_error: str = "warn") -> DataFrame:
    """Ingest, explore, score and publish, each stage reading the last one's files.

    ``on_error="warn"`` lets a load with data quality errors continue (the
    errors are logged and listed); ``"block"`` stops after the report.
    """
    out = output_dir or default_output_dir(spark, "claims_end_to_end")
    ingest = run_ingest(spark, data_dir, out, on_error=on_error)
    rows = [("ingest", "dq_report", ingest.report.count(), ""),
            ("ingest", "failing_error_checks", ingest.failing, "")]
    if not ingest.written:
        return _summary(spark, rows)
    claims = read_parquet(spark, ingest.written["claims_clean"])
    agents = read_parquet(spark, ingest.written["agents_clean"])
    vendors = read_parquet(spark, ingest.written["vendors_clean"])
    rows += [("ingest", k, read_parquet(spark, p).count(), p) for k, p in ingest.written.items()]
    explored = run_exploration(spark, claims, agents, out)
    paths = run_scoring(spark, read_parquet(spark, ingest.written["claims_clean"]), agents, out)
    rows += [("score", k, read_parquet(spark, p).count() if k in ("scores", "top_anomalies_parquet") else
              spark.read.option("header", True).csv(p).count(), p) for k, p in paths.items()]
    published = run_publish(spark, paths["scores"], paths["top_anomalies_parquet"], agents, vendors, out)
    return _summary(spark, rows).unionByName(explored).unionByName(published)


# -- portability --------------------------------------------------------------

def portability_comparison(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stack the three scenarios' metric rows; write them, the summary and the cross-check."""
    out = output_dir or default_output_dir(spark, "portability")
    parts = []
    for runner in (insurance_scenario_result, payment_scenario_result, fund_scenario_result):
        try:
            parts.append(runner(spark, data_dir, out).metrics.persist())
        except Exception:
            log.exception("scenario %s failed and is skipped", runner.__name__)
    if not parts:
        raise RuntimeError("every scenario failed")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    stacked = stacked.select(*SCENARIO_COLUMNS)
    write_parquet(stacked, f"{out}/comparison")
    write_csv(evaluation.scenario_summary(stacked), f"{out}/scenario_summary", single_file=True)
    generic = stacked.where(F.col("scenario") == "insurance")
    bespoke = claim_queries.method_comparison(spark, data_dir)
    write_csv(evaluation.compare_runs(bespoke, generic), f"{out}/cross_check", single_file=True)
    return read_parquet(spark, f"{out}/comparison")


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scenario_summary(portability_comparison(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic insurance scenario F1 against the claim scorer's F1, per method."""
    bespoke = claim_queries.method_comparison(spark, data_dir)
    generic = insurance_scenario_result(spark, data_dir).metrics
    return evaluation.compare_runs(bespoke, generic)
