"""Profiling and exploration reports over featured claims.

Grouped reports drop NULL keys and compare values exactly. Quantiles are exact
and interpolated (see ``stats.exact_quantiles``); skewness and kurtosis are
the bias-corrected sample estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import WEEKDAYS, differs_or_missing, month_key, number_text, weekday_name
from ledgerlens.operators.evaluation import pearson_pairs
from ledgerlens.operators.stats import (
    exact_quantiles, exact_quantiles_of_columns, join_small, row_numbers,
)

SUMMARY_COLUMNS = ("claim_amount", "premium_amount", "days_to_process", "claim_to_premium_ratio")
HISTOGRAM_COLUMNS = ("claim_amount", "premium_amount", "days_to_process")
CORRELATION_COLUMNS = ("claim_amount", "premium_amount", "age", "tenure", "no_of_family_members",
                       "days_to_process", "claim_to_premium_ratio", "customer_claim_frequency",
                       "incident_hour_of_the_day", "any_injury", "police_report_available")
TIERS = ("L", "M", "H")
SEGMENT_NAMES = ("Low", "Medium", "High")
SEVERITIES = ("Total Loss", "Major Loss", "Minor Loss")


def _stack(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form (column, value) of numeric columns; NULL values are dropped."""
    return (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_o"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*"))


def _order_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")


def summary_stats(df: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS, decimals: int = 4) -> DataFrame:
    """Per column: count, mean, std, min, five percentiles, max, skew, kurtosis, missing.

    Skew and kurtosis are bias corrected (NULL below 3 and 4 values, 0 for a
    constant column); every double is rounded to ``decimals``.
    """
    long = _stack(df, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"),
        F.stddev_pop("value").alias("sd_pop"))
    q = exact_quantiles_of_columns(df, cols, {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})
    n = F.col("count").cast("double")
    constant = F.col("sd_pop") == 0
    skew = F.when(n >= 3, F.when(constant, F.lit(0.0)).otherwise(
        F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = F.when(n >= 4, F.when(constant, F.lit(0.0)).otherwise(
        ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    out = _order_frame(df, cols).join(moments, "column", "left").join(q, "column", "left")

    def r(c: Column) -> Column:
        return F.bround(c, decimals)

    return out.orderBy("_o").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
        *[r(F.col(p)).alias(p) for p in ("p05", "p25", "p50", "p75", "p95")],
        r(F.col("max")).alias("max"), r(skew).alias("skew"), r(kurt).alias("kurtosis"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"))


def histogram(df: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, bins: int = 40) -> DataFrame:
    """Equal-width bins over [min, max] per column, empty bins included.

    Bin i covers [lo, hi); the last bin also holds the maximum. A constant
    column spans value - 0.5 to value + 0.5.
    """
    long = _stack(df, cols).where(F.col("value").isNotNull())
    rng = long.groupBy("column", "_o").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    rng = (rng.withColumn("lo0", F.when(F.col("vmax") > F.col("vmin"), F.col("vmin")).otherwise(F.col("vmin") - 0.5))
           .withColumn("hi0", F.when(F.col("vmax") > F.col("vmin"), F.col("vmax")).otherwise(F.col("vmax") + 0.5))
           .withColumn("width", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))))
    rng = rng.persist()
    b = F.floor((F.col("value") - F.col("lo0")) / F.col("width")).cast("int")
    # Division can land next to the edges that are reported, so compare with those.
    b = (b + (F.col("value") >= F.col("lo0") + (b + 1) * F.col("width")).cast("int")
         - (F.col("value") < F.col("lo0") + b * F.col("width")).cast("int"))
    counts = (join_small(long, rng, ["column", "_o"], "inner")
              .withColumn("bin", F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("column", "_o", "lo0", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.orderBy("_o", "bin").select(
        "column", "bin", (F.col("lo0") + F.col("bin") * F.col("width")).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within k IQR, count beyond."""
    q = exact_quantiles_of_columns(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}).persist()
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lf", F.col("q1") - k * F.col("iqr")).withColumn("uf", F.col("q3") + k * F.col("iqr"))
    long = _stack(df, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    inner = (join_small(long, q.select("column", "lf", "uf"), "column", "inner")
             .groupBy("column").agg(F.min(F.when(v >= F.col("lf"), v)).alias("lower_whisker"),
                                    F.max(F.when(v <= F.col("uf"), v)).alias("upper_whisker"),
                                    F.count_if((v < F.col("lf")) | (v > F.col("uf"))).alias("n_outside")))
    out = _order_frame(df, cols).join(q, "column", "inner").join(inner, "column", "left")
    return out.orderBy("_o").select("column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                                    F.col("n_outside").cast("bigint"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for all ordered pairs of the columns present, diagonal included."""
    present = [c for c in cols if c in df.columns]
    return pearson_pairs(df, present, ("col_a", "col_b"), "r")


def top_correlations(matrix: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS, n: int = 10) -> DataFrame:
    """Upper-triangle pairs by absolute r descending, ties in column order."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    m = matrix.withColumn("_a", order[F.col("col_a")]).withColumn("_b", order[F.col("col_b")])
    upper = m.where((F.col("_a") < F.col("_b")) & F.col("r").isNotNull())
    top = upper.orderBy(F.abs("r").desc(), "_a", "_b").limit(n).collect()
    spark = matrix.sparkSession
    rows = [(i + 1, r["col_a"], r["col_b"], r["r"]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, col_a string, col_b string, r double")


def _tier(rank: Column, n: Column) -> Column:
    """Tertile 1..3 from a 1-based rank among n: min(3, floor(3 (rank - 1) / (n - 1)) + 1)."""
    t = F.least(F.lit(3), F.floor(F.lit(3) * (rank - 1) / (n - 1)).cast("int") + 1)
    return F.when(n <= 1, F.lit(1)).otherwise(t)


def customer_segments(df: DataFrame) -> DataFrame:
    """Per customer: claim count, total and mean amount, frequency and amount tertiles.

    Ranks are global row numbers (count or total ascending, customer id
    breaking ties) computed without a single-task window.
    """
    per = (df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("claim_count"),
                                         F.sum("claim_amount").alias("total_claim_amount"),
                                         F.avg("claim_amount").alias("avg_claim_amount"))).persist()
    n = per.count()
    names = F.array(*[F.lit(s) for s in SEGMENT_NAMES])
    by_count = row_numbers(per, ["claim_count", "customer_id"], "_rank_count")
    by_total = row_numbers(per.select("customer_id", "total_claim_amount"),
                           [F.col("total_claim_amount").asc_nulls_first(), "customer_id"], "_rank_total")
    joined = by_count.join(by_total.select("customer_id", "_rank_total"), "customer_id", "inner")
    nn = F.lit(n)
    return joined.select(
        "customer_id", F.col("claim_count").cast("bigint"), "total_claim_amount", "avg_claim_amount",
        F.element_at(names, _tier(F.col("_rank_count"), nn)).alias("frequency_segment"),
        F.element_at(names, _tier(F.col("_rank_total"), nn)).alias("amount_segment"))


def segment_summary(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("frequency_segment", "amount_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 F.avg("claim_count").alias("avg_claim_count"),
                 F.avg("total_claim_amount").alias("avg_total_claim_amount")))


def approval_rate(status_col: str = "claim_status") -> Column:
    """Rows with status exactly 'A' over all rows of the group."""
    return F.count_if(F.col(status_col) == "A") / F.count(F.lit(1))


def by_insurance_type(df: DataFrame) -> DataFrame:
    """Count, mean and median claim, mean premium and approval rate per type."""
    base = df.where(F.col("insurance_type").isNotNull())
    agg = base.groupBy("insurance_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"), F.avg("claim_amount").alias("avg_claim_amount"),
        F.avg("premium_amount").alias("avg_premium_amount"), approval_rate().alias("approval_rate"))
    med = exact_quantiles(base, "claim_amount", {"median_claim_amount": 0.5}, by=["insurance_type"])
    return (agg.join(med, "insurance_type", "left")
            .orderBy(F.col("avg_claim_amount").desc_nulls_last(), "insurance_type")
            .select("insurance_type", "claim_count", "avg_claim_amount", "median_claim_amount",
                    "avg_premium_amount", "approval_rate"))


def crosstab_share(df: DataFrame, row: str = "insurance_type", col: str = "incident_severity") -> DataFrame:
    """Share of each ``col`` value within each ``row`` value; empty cells are 0.

    Both values must be non-null; every observed pair of values appears.
    """
    base = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = base.groupBy(row, col).agg(F.count(F.lit(1)).alias("cnt")).persist()
    rows = counts.groupBy(row).agg(F.sum("cnt").alias("total"))
    values = counts.select(col).distinct()
    cells = rows.crossJoin(values)  # every cell of the resulting table
    out = cells.join(counts, [row, col], "left")
    return out.select(row, col, (F.coalesce(F.col("cnt"), F.lit(0)) / F.col("total")).alias("share")).orderBy(row, col)


def by_agent(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent with claims: count, approval rate, mean claim, mean ratio and name."""
    agg = (df.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"), approval_rate().alias("approval_rate"),
        F.avg("claim_amount").alias("avg_claim_amount"),
        F.avg("claim_to_premium_ratio").alias("avg_claim_to_premium_ratio")))
    names = agents.groupBy("agent_id").agg(F.min("agent_name").alias("agent_name"))
    return agg.join(names, "agent_id", "left").select(
        "agent_id", "agent_name", "claim_count", "approval_rate", "avg_claim_amount", "avg_claim_to_premium_ratio")


def approval_spread(agent_stats: DataFrame) -> DataFrame:
    return agent_stats.agg(F.count(F.lit(1)).cast("bigint").alias("agents"),
                           F.avg("approval_rate").alias("mean_rate"),
                           F.stddev_samp("approval_rate").alias("std_rate"),
                           F.min("approval_rate").alias("min_rate"), F.max("approval_rate").alias("max_rate"))


def top_groups(summary: DataFrame, by: str, key: str, n: int, cols: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the largest ``by``, ties by ``key``, ranked 1..n."""
    top = summary.orderBy(F.col(by).desc(), F.col(key).asc()).limit(n).collect()
    schema = T.StructType([T.StructField("rank", T.IntegerType())]
                          + [summary.schema[c] for c in cols])
    rows = [(i + 1, *[r[c] for c in cols]) for i, r in enumerate(top)]
    return summary.sparkSession.createDataFrame(rows, schema)


def by_state(df: DataFrame) -> DataFrame:
    return (df.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).cast("bigint").alias("claim_count"),
                 F.avg("claim_amount").alias("avg_claim_amount"),
                 F.sum("claim_amount").alias("total_claim_amount"))
            .orderBy(F.col("claim_count").desc(), "state"))


def mismatch_rate(df: DataFrame, a: str = "state", b: str = "incident_state") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count_if(differs_or_missing(a, b)).cast("bigint").alias("mismatches")).withColumn(
        "mismatch_rate", F.col("mismatches") / F.col("rows"))


def temporal_counts(df: DataFrame) -> DataFrame:
    """Counts by loss month, loss weekday (all seven, Monday first) and incident hour."""
    periods = F.array(
        F.when(F.col("loss_dt").isNotNull(), F.struct(F.lit("month").alias("t"), F.lit(0).alias("to"),
                                                      month_key("loss_dt").alias("v"))),
        F.when(F.col("loss_dt").isNotNull(), F.struct(F.lit("weekday").alias("t"), F.lit(1).alias("to"),
                                                      weekday_name("loss_dt").alias("v"))),
        F.when(F.col("incident_hour_of_the_day").isNotNull(),
               F.struct(F.lit("hour").alias("t"), F.lit(2).alias("to"),
                        number_text("incident_hour_of_the_day").alias("v"))))
    counts = (df.select(F.explode(periods).alias("p")).where(F.col("p").isNotNull())
              .groupBy(F.col("p.t").alias("period_type"), F.col("p.v").alias("period_value"))
              .agg(F.count(F.lit(1)).alias("claim_count")))
    spark = df.sparkSession
    days = spark.createDataFrame([("weekday", d) for d in WEEKDAYS], "period_type string, period_value string")
    weekdays = days.join(counts.where(F.col("period_type") == "weekday"), ["period_type", "period_value"], "left")
    others = counts.where(F.col("period_type") != "weekday")
    out = others.unionByName(weekdays.select("period_type", "period_value",
                                             F.coalesce("claim_count", F.lit(0)).alias("claim_count")))
    return out.select("period_type", "period_value", F.col("claim_count").cast("bigint"))


def _period_order(period_type: Column, value: Column) -> Column:
    day = F.create_map(*[x for i, d in enumerate(WEEKDAYS) for x in (F.lit(d), F.lit(float(i)))])
    return (F.when(period_type == "weekday", day[value])
            .when(period_type == "hour", value.cast("double")))


def peak_periods(counts: DataFrame) -> DataFrame:
    """Largest count per period type; the earliest month, weekday or hour wins ties."""
    num = F.coalesce(_period_order(F.col("period_type"), F.col("period_value")), F.lit(0.0))
    text = F.when(F.col("period_type") == "month", F.col("period_value")).otherwise(F.lit(""))
    key = F.struct((F.lit(0) - F.col("claim_count")).alias("c"), num.alias("n"), text.alias("t"))
    best = counts.groupBy("period_type").agg(
        F.min_by(F.struct("period_value", "claim_count"), key).alias("b"))
    order = F.create_map(F.lit("month"), F.lit(0), F.lit("weekday"), F.lit(1), F.lit("hour"), F.lit(2))
    return (best.select("period_type", "b.period_value", "b.claim_count")
            .withColumn("_o", order[F.col("period_type")]).orderBy("_o").drop("_o"))


def by_risk_segment(df: DataFrame) -> DataFrame:
    """Count, mean claim, premium and ratio, approval rate for L, M and H always."""
    agg = df.where(F.col("risk_segmentation").isin(*TIERS)).groupBy("risk_segmentation").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"), F.avg("claim_amount").alias("avg_claim_amount"),
        F.avg("premium_amount").alias("avg_premium_amount"),
        F.avg("claim_to_premium_ratio").alias("avg_claim_to_premium_ratio"),
        approval_rate().alias("approval_rate"))
    tiers = df.sparkSession.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "risk_segmentation string, _o int")
    return tiers.join(agg, "risk_segmentation", "left").orderBy("_o").drop("_o")


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Append ``outlier_<col>`` per column: strictly outside [Q1 - k IQR, Q3 + k IQR]."""
    q = {r["column"]: r for r in exact_quantiles_of_columns(df, cols, {"q1": 0.25, "q3": 0.75}).collect()}
    out = {}
    for c in cols:
        if c not in q:
            out[f"outlier_{c}"] = F.lit(False)
            continue
        q1, q3 = q[c]["q1"], q[c]["q3"]
        iqr = q3 - q1
        x = F.col(c).cast("double")
        out[f"outlier_{c}"] = F.coalesce((x < F.lit(q1 - k * iqr)) | (x > F.lit(q3 + k * iqr)), F.lit(False))
    return df.withColumns(out)


def iqr_outlier_flags(df: DataFrame) -> DataFrame:
    """Claim-amount and ratio IQR outlier flags and their OR."""
    flagged = iqr_outliers(df, ["claim_amount", "claim_to_premium_ratio"])
    return flagged.withColumns({
        "outlier_claim_amount": F.col("outlier_claim_amount"),
        "outlier_ratio": F.col("outlier_claim_to_premium_ratio"),
    }).withColumn("is_outlier", F.col("outlier_claim_amount") | F.col("outlier_ratio")).drop(
        "outlier_claim_to_premium_ratio")


OUTLIER_REPORT_COLUMNS = ("transaction_id", "customer_id", "agent_id", "vendor_id", "insurance_type",
                          "claim_amount", "premium_amount", "claim_to_premium_ratio", "claim_status",
                          "incident_severity", "outlier_claim_amount", "outlier_ratio")


def outlier_report(flagged: DataFrame) -> DataFrame:
    """IQR-flagged rows in 12 columns, largest claim first."""
    return (flagged.where(F.col("is_outlier"))
            .orderBy(F.col("claim_amount").desc_nulls_last(), "transaction_id")
            .select(*OUTLIER_REPORT_COLUMNS))


def outlier_counts(flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count_if("outlier_claim_amount").alias("amount_outliers"),
                       F.count_if("outlier_ratio").alias("ratio_outliers"),
                       F.count_if("is_outlier").alias("combined_outliers"))
