"""Distributed statistics used by many operators.

- ``exact_quantiles``: exact, linearly interpolated quantiles (the definition
  pandas and DuckDB's ``quantile_cont`` use) without holding a whole group in
  one task. An approximate sketch brackets each wanted rank; values inside the
  brackets are counted by value, so ties collapse before they are shuffled, and
  everything between brackets is counted in bulk.
- ``prefix_sums``: running totals over a global order. Rows are range
  partitioned, each partition's totals are added up in a small table, and the
  offsets are applied partition by partition, so no window runs in one task.
- ``join_small``: broadcast a side only after checking its size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, stored

# Largest table broadcast to every task without further thought.
BROADCAST_MAX_ROWS = 200_000
# Rank error of the bracketing sketch is 1 / SKETCH_ACCURACY of a group's rows.
SKETCH_ACCURACY = 10_000
# Every bracket is cut into so many steps of equal width, which are counted on their own.
BRACKET_STEPS = 1000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it when its row count is bounded.

    ``small`` is counted first (callers pass aggregates, which are cheap to
    count once persisted). Beyond ``max_rows`` the join is left to the planner,
    with adaptive skew handling splitting hot keys.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def beside(a: DataFrame, b: DataFrame) -> DataFrame:
    """Add the columns of the one-row aggregate ``b`` to every row of ``a``."""
    return a.crossJoin(F.broadcast(b))


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``groups`` to the rows with the same keys; null equals null."""
    named = groups.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"_of{k}" for k in keys])


def _values(df: DataFrame, value: str | Column, by: Sequence[str]) -> DataFrame:
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    out = df.select(*[F.col(b) for b in by], v.alias("_v"))
    return out.where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: Mapping[str, float],
                    by: Sequence[str] = (), with_count: bool = False, interpolate: bool = True) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    Returns one row per group that has non-null values, with one double column
    per entry of ``probs`` (name -> probability) and, if asked, ``n``. For n
    values sorted as x[0..n-1] and probability q, h = (n - 1) q and the result
    is x[floor(h)] + (h - floor(h)) (x[floor(h) + 1] - x[floor(h)]). Without
    ``interpolate`` it is the smallest value with at least n q values up to it.

    A step number that never falls as the value grows says where a value lies
    among the brackets. Rows are counted per step, and inside brackets per
    value. The counts per step lead to the steps with the wanted ranks, and only
    their values are put in order.
    """
    names, keys = list(probs), list(by) or ["_g"]
    vals = _values(df, value, list(by))
    if not by:
        vals = vals.withColumn("_g", F.lit(0))
    ensure_checkpoint_dir(df.sparkSession)
    eps = 3.0 / SKETCH_ACCURACY
    ends = [min(1.0, max(0.0, float(p) + d)) for p in probs.values() for d in (-eps, eps)]
    # In a group of few rows a bracket of that width can miss a neighbouring rank; there it spans all values.
    few = F.count("*") < 3 * SKETCH_ACCURACY
    sketch = F.percentile_approx("_v", ends, SKETCH_ACCURACY)
    groups = vals.groupBy(*keys).agg(F.count("*").alias("n"), *[
        F.when(few, end("_v")).otherwise(sketch[2 * i + k]).alias(f"_{side}{i}")
        for i in range(len(names)) for k, (side, end) in enumerate((("lo", F.min), ("hi", F.max)))]).checkpoint()

    def step(i: int) -> Column:
        v, lo, hi = F.col("_v"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inner = F.when(hi > lo, F.floor((v - lo) / (hi - lo) * BRACKET_STEPS)).otherwise(0)
        return F.when(v < lo, -1).when(v > hi, BRACKET_STEPS + 1).otherwise(inner)

    placed = _join_groups(vals, groups, keys)
    bracketed = reduce(or_, [F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i in range(len(names))])
    counts = (placed.select(*keys, reduce(lambda a, b: a + b, map(step, range(len(names)))).cast("long").alias("_step"),
                            F.when(bracketed, F.col("_v")).alias("_v"))
              .groupBy(*keys, "_step", "_v").agg(F.count("*").alias("_c")).checkpoint())
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (counts.groupBy(*keys, "_step").agg(F.sum("_c").alias("_in"))
             .withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0))))
    steps = _join_groups(steps, groups.select(*keys, "n"), keys)
    ranks = {}
    for name in names:
        h = (F.col("n") - 1) * F.lit(float(probs[name]))
        if not interpolate:  # the small allowance keeps 0.7 * 10 at rank 7
            h = F.greatest(F.ceil(F.col("n") * F.lit(float(probs[name])) - F.lit(1e-9)) - 1, F.lit(0))
        ranks[name] = F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1), h - F.floor(h)
    wanted = reduce(or_, [(r >= F.col("_before")) & (r < F.col("_before") + F.col("_in"))
                          for low, high, _ in ranks.values() for r in (low, high)])
    steps = steps.where(wanted).drop("_in")
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_step").orderBy("_v"))
    values = _join_groups(counts, steps, [*keys, "_step"]).withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    out = values.groupBy(*keys).agg(
        *[(at(low) + F.max(part) * (at(high) - at(low))).alias(name) for name, (low, high, part) in ranks.items()],
        *([F.max("n").alias("n")] if with_count else []))
    return out if by else out.drop("_g")


def exact_quantiles_of_columns(df: DataFrame, cols: Sequence[str], probs: Mapping[str, float],
                               with_count: bool = False, interpolate: bool = True) -> DataFrame:
    """Exact quantiles of several columns: one row per column named ``column``.

    The columns are stacked into (column, value) pairs so one pass serves all.
    A column without non-null values has no row.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("s")).select("s.*")
    return exact_quantiles(stacked, "value", probs, by=["column"], with_count=with_count, interpolate=interpolate)


def quantile_scalars(df: DataFrame, cols: Sequence[str], q: float) -> dict[str, float | None]:
    """One exact quantile per column, brought to the driver as plain numbers."""
    rows = exact_quantiles_of_columns(df, cols, {"v": q}).collect()
    found = {r["column"]: r["v"] for r in rows}
    return {c: found.get(c) for c in cols}


def prefix_sums(df: DataFrame, order: Sequence[str | Column], sums: Mapping[str, Column],
                partition_by: Sequence[str] = (), inclusive: bool = True,
                num_partitions: int | None = None) -> DataFrame:
    """Append running totals of ``sums`` over ``order`` within ``partition_by``.

    ``order`` must be a total order for results to be reproducible. Work is
    split by range partitioning on (partition_by, order): each range computes
    its own running totals in a window, and a small table of totals per range
    gives it its offset, so no task holds more than one range.
    """
    spark = df.sparkSession
    part = list(partition_by)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # Each row's range is stored with the row, so the offsets below stay
    # right wherever the frame is later used.
    ranged = stored(df.withColumns({f"_ps_{i}": s.cast("double") for i, s in enumerate(sums.values())})
                    .repartitionByRange(num_partitions, *[F.col(p) for p in part], *order_cols)
                    .withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range", *part).agg(*[F.sum(f"_ps_{i}").alias(f"_t_{i}") for i in range(len(sums))])
               .select("_range", *part, *[
                   F.coalesce(F.sum(f"_t_{i}").over(before), F.lit(0.0)).alias(f"_o_{i}") for i in range(len(sums))]))
    if not part:  # one row for each range
        offsets = F.broadcast(offsets)
    inside = (Window.partitionBy("_range", *part).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = {}
    for i, name in enumerate(sums):
        here = F.coalesce(F.sum(f"_ps_{i}").over(inside), F.lit(0.0)) + F.col(f"_o_{i}")
        totals[name] = here if inclusive else here - F.coalesce(F.col(f"_ps_{i}"), F.lit(0.0))
    return _join_groups(ranged, offsets, ["_range", *part]).withColumns(totals).select(*df.columns, *[n for n in sums if n not in df.columns])


def row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """1-based row numbers over a total ``order``, computed without a global window."""
    out = prefix_sums(df, order, {name: F.lit(1)}, partition_by=partition_by)
    return out.withColumn(name, F.col(name).cast("long"))


def scalar_row(df: DataFrame, *aggs: Column):
    """Run one global aggregate and return its single row."""
    return df.agg(*aggs).first()


def minmax_scale(df: DataFrame, column: str, out: str, eps: float = 1e-12) -> DataFrame:
    """``(x - min) / (max - min)``; all 0.0 when the range is below ``eps``."""
    r = scalar_row(df, F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = r["lo"], r["hi"]
    if lo is None or hi is None or (hi - lo) < eps:
        return df.withColumn(out, F.when(F.col(column).isNotNull(), F.lit(0.0)))
    return df.withColumn(out, (F.col(column) - F.lit(lo)) / F.lit(hi - lo))


def fit_scaling(df: DataFrame, cols: Sequence[str], only_gaps: bool = False) -> dict[str, list[float | None]]:
    """Per column the exact median, and the mean and population deviation once NULLs are filled with it.

    With ``only_gaps``, a column without NULLs has 0 instead of its median, which takes far more work than the rest.
    """
    wanted = list(cols)
    if only_gaps and wanted:
        gaps = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]).first()
        wanted = [c for i, c in enumerate(cols) if gaps[f"n{i}"]]
    found = quantile_scalars(df, wanted, 0.5) if wanted else {}
    medians = {c: found[c] if found.get(c) is not None else 0.0 for c in cols}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in cols]
    stats = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                   *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
    return {c: [medians[c], stats[f"m{i}"], stats[f"s{i}"]] for i, c in enumerate(cols)}


def apply_scaling(df: DataFrame, scaling: Mapping[str, Sequence[float | None]], prefix: str = "_z_") -> tuple[DataFrame, list[str]]:
    """Fill NULLs and standardise as :func:`fit_scaling` found; a constant column becomes 0.

    Returns the frame with new ``prefix + col`` columns and their names.
    """
    out = {}
    for c, (median, mean, std) in scaling.items():
        if mean is None or std is None or std == 0.0 or not math.isfinite(std):
            out[prefix + c] = F.lit(0.0)
        else:
            out[prefix + c] = (F.coalesce(F.col(c).cast("double"), F.lit(median)) - F.lit(mean)) / F.lit(std)
    return df.withColumns(out), list(out)


def impute_and_standardize(df: DataFrame, cols: Sequence[str], prefix: str = "_z_") -> tuple[DataFrame, list[str]]:
    """Fill NULLs with each column's exact median, then standardise, all by the table's own statistics."""
    return apply_scaling(df, fit_scaling(df, cols, only_gaps=True), prefix)
