"""Row-level detectors: grouped z-score, business rules, contamination flags.

Group statistics are aggregated (partial aggregation on the map side), then
joined back; the group table is small and broadcast after a size check, so a
hot group never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Rule, ScenarioConfig
from ledgerlens.functions import as_double
from ledgerlens.operators.stats import exact_quantiles, join_small, minmax_scale


def group_stats(df: DataFrame, amount_col: str, group_col: str) -> DataFrame:
    """Mean, sample std and count of the non-null amounts per non-null group."""
    return (df.where(F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(F.avg(as_double(amount_col)).alias("group_mean"),
                 F.stddev_samp(as_double(amount_col)).alias("group_std"),
                 F.count(as_double(amount_col)).alias("group_n")))


def group_zscore(df: DataFrame, amount_col: str, group_col: str, threshold: float = 3.0,
                 stats: DataFrame | None = None) -> DataFrame:
    """Append ``zscore``, ``zscore_flag`` and ``zscore_score``, by the table's own groups or given ``stats``.

    ``zscore`` is 0 when undefined (NULL group or amount, a one-row group, a
    zero spread). The flag is ``abs(z) > threshold`` and the score
    ``min(abs(z) / (2 threshold), 1)``.
    """
    if stats is None:
        stats = group_stats(df, amount_col, group_col).persist()
    joined = join_small(df, stats, group_col, "left")
    z = F.try_divide(as_double(amount_col) - F.col("group_mean"),
                     F.when(F.col("group_std") > 0, F.col("group_std")))
    z = F.coalesce(F.when(~F.isnan(z), z), F.lit(0.0))
    out = joined.withColumn("zscore", z)
    out = out.withColumns({
        "zscore_flag": F.abs("zscore") > F.lit(float(threshold)),
        "zscore_score": F.least(F.abs("zscore") / F.lit(2.0 * threshold), F.lit(1.0)),
    })
    return out.drop("group_mean", "group_std", "group_n")


def implied_thresholds(df: DataFrame, amount_col: str, group_col: str, threshold: float = 3.0) -> DataFrame:
    """Per group the amount a z-score of ``threshold`` corresponds to.

    Mean and std are rounded to 2 decimals half to even first, then the
    threshold is rounded again; std and threshold are NULL for one-row groups.
    """
    s = group_stats(df, amount_col, group_col)
    mean = F.bround("group_mean", 2)
    std = F.bround("group_std", 2)
    return s.select(F.col(group_col), mean.alias("group_mean"), std.alias("group_std"),
                    F.bround(mean + F.lit(float(threshold)) * std, 2).alias("implied_threshold"))


def rule_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One boolean column per rule, never NULL, plus ``rule_flag`` and ``rule_score``.

    The flag is the OR of the rules; the score is the weighted sum of fired
    rules as a double, not normalised. A rule without a weight adds 0.
    """
    out = df.withColumns({r.name: F.coalesce(r.condition(), F.lit(False)) for r in rules})
    flag = F.lit(False)
    score = F.lit(0.0)
    for r in rules:
        flag = flag | F.col(r.name)
        if r.weight:
            score = score + F.when(F.col(r.name), F.lit(float(r.weight))).otherwise(F.lit(0.0))
    return out.withColumns({"rule_flag": flag, "rule_score": score.cast("double")})


def rule_base_rates(scored: DataFrame, rules: Sequence[Rule], single_limit: float = 0.5,
                    any_limit: float = 0.9) -> DataFrame:
    """Hits, rows and rate per rule and for their OR (``any``), with saturation."""
    names = [r.name for r in rules]
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(n)).alias(f"h{i}") for i, n in enumerate(names)],
                     F.count_if(F.col("rule_flag")).alias("h_any"))
    items = [F.struct(F.lit(n).alias("rule"), F.col(f"h{i}").alias("hits"), F.lit(single_limit).alias("lim"))
             for i, n in enumerate(names)]
    items.append(F.struct(F.lit("any").alias("rule"), F.col("h_any").alias("hits"), F.lit(any_limit).alias("lim")))
    long = agg.select("rows", F.explode(F.array(*items)).alias("r")).select("r.*", "rows")
    rate = F.col("hits") / F.col("rows")
    return long.select("rule", F.col("hits").cast("bigint"), F.col("rows").cast("bigint"),
                       rate.alias("rate"), (rate > F.col("lim")).alias("saturated"))


def contamination_flag(df: DataFrame, raw_col: str, flag_col: str, rate: float = 0.05) -> DataFrame:
    """True where ``raw_col`` is strictly above its interpolated ``1 - rate`` quantile."""
    cut = exact_quantiles(df, raw_col, {"cut": 1.0 - rate}).first()
    if cut is None:
        return df.withColumn(flag_col, F.lit(False))
    return df.withColumn(flag_col, F.coalesce(F.col(raw_col) > F.lit(cut["cut"]), F.lit(False)))


def finish_model_scores(df: DataFrame, raw_col: str, prefix: str, rate: float) -> DataFrame:
    """Contamination flag and min-max score of a model's raw outlier score."""
    flagged = contamination_flag(df, raw_col, f"{prefix}_flag", rate)
    return minmax_scale(flagged, raw_col, f"{prefix}_score")
