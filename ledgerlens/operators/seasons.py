"""Monthly series without their trend and season, to find months that stand out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_series(df: DataFrame, group: str, day: str, measures: Mapping[str, Column]) -> DataFrame:
    """``(group, measure, month, value)`` for every month from the table's first to its last, 0 where a group has no rows.

    ``month`` is its first day. Rows without a ``day`` don't count.
    """
    monthly = (df.where(F.col(day).isNotNull()).groupBy(group, F.trunc(day, "month").alias("month"))
               .agg(*[m.cast("double").alias(name) for name, m in measures.items()]).persist())
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = F.sequence(F.lit(ends["first"]), F.lit(ends["last"]), F.expr("interval 1 month")) if ends["first"] else F.array()
    empty = monthly.select(group).distinct().select(
        group, F.explode(months.cast("array<date>")).alias("month"), *[F.lit(0.0).alias(name) for name in measures])
    full = monthly.unionByName(empty).groupBy(group, "month").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])
    return full.select(group, "month", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("s")).select(group, "s.measure", "month", "s.value")


def unusual_months(series: DataFrame, keys: Sequence[str], width: float = 3.0, decimals: int = 6) -> DataFrame:
    """Add ``expected``, ``lower``, ``upper`` and ``unusual`` to the months of each series.

    Expected is the least-squares fit of a straight line plus an effect for each
    of the twelve calendar months. Taking the mean of its calendar month from time
    and value alike leaves a line through the origin, whose slope is that of the
    whole fit. The range is ``width`` times the residual deviation on both sides;
    with 13 months or fewer nothing is left to measure it by, and it is NULL.
    """
    series_of, season = Window.partitionBy(*keys), Window.partitionBy(*keys, F.month("month"))
    time = F.months_between("month", F.lit("2000-01-01").cast("date"))
    centred = series.withColumn("_time", time).withColumns({
        "_t": F.col("_time") - F.avg("_time").over(season), "_mean": F.avg("value").over(season)})
    slope = F.coalesce(F.try_divide(F.sum(F.col("_t") * (F.col("value") - F.col("_mean"))).over(series_of),
                                    F.sum(F.col("_t") * F.col("_t")).over(series_of)), F.lit(0.0))
    fitted = centred.withColumn("_fit", F.col("_mean") + slope * F.col("_t"))
    left = F.count("*").over(series_of) - 13
    error = F.sum(F.pow(F.col("value") - F.col("_fit"), 2)).over(series_of)
    fitted = fitted.withColumn("_range", F.lit(width) * F.sqrt(F.when(left > 0, error / left)))
    bounded = fitted.select(*series.columns, F.round("_fit", decimals).alias("expected"),
                            F.round(F.col("_fit") - F.col("_range"), decimals).alias("lower"),
                            F.round(F.col("_fit") + F.col("_range"), decimals).alias("upper"))
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return bounded.withColumn("unusual", F.coalesce(outside, F.lit(False)))
