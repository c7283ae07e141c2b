"""Blending detector scores, flagging, shortlisting and explaining.

Explanations are built from native string expressions only for the rows that
are shortlisted, after the top-k has been taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DETECTORS, ENSEMBLE_WEIGHTS, NO_SIGNAL_TEXT, ScenarioConfig, fixed, z_phrase
from ledgerlens.operators.stats import exact_quantiles


def ensemble_score(df: DataFrame, present: Sequence[str] = DETECTORS,
                   weights: Mapping[str, float] = ENSEMBLE_WEIGHTS, out: str = "ensemble_score") -> DataFrame:
    """Weighted mean of ``<detector>_score`` over the detectors that ran.

    Weights are renormalised over ``present``: with only z (1.0, weight 0.30)
    and rules (0.3, weight 0.15) the result is 0.766667.
    """
    present = [d for d in present if d in weights]
    if not present:
        raise ValueError("no detector produced scores")
    total = sum(weights[d] for d in present)
    expr = F.lit(0.0)
    for d in present:
        expr = expr + F.lit(weights[d]) * F.col(f"{d}_score").cast("double")
    return df.withColumn(out, expr / F.lit(total))


def ensemble_flag(df: DataFrame, score_col: str = "ensemble_score", rate: float = 0.05,
                  out: str = "ensemble_flag") -> DataFrame:
    """True where the score is at or above its interpolated ``1 - rate`` quantile."""
    cut = exact_quantiles(df, score_col, {"cut": 1.0 - rate}).first()
    if cut is None:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, F.coalesce(F.col(score_col) >= F.lit(cut["cut"]), F.lit(False)))


def top_by_score(df: DataFrame, n: int, key_col: str, score_col: str = "ensemble_score") -> DataFrame:
    """The ``n`` highest scores, ties broken by key ascending (a distributed top-k)."""
    return df.orderBy(F.col(score_col).desc_nulls_last(), F.col(key_col).asc_nulls_last()).limit(n)


def explanation(config: ScenarioConfig) -> Column:
    """One phrase per fired signal joined with ``'; '``, or a fixed sentence.

    Order: z-score (1 decimal, names the group), forest (2 decimals), LOF (2
    decimals), then each rule with its values.
    """
    parts = [
        F.when(F.col("zscore_flag"), z_phrase(config)),
        F.when(F.col("iso_flag"), F.concat(F.lit("Isolation Forest anomaly (score "), fixed("iso_score", 2),
                                           F.lit(")"))),
        F.when(F.col("lof_flag"), F.concat(F.lit("LOF density anomaly (score "), fixed("lof_score", 2),
                                           F.lit(")"))),
    ]
    parts += [F.when(F.col(r.name), r.phrase()) for r in config.rules]
    joined = F.concat_ws("; ", *parts)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(NO_SIGNAL_TEXT))


def with_detector_columns(df: DataFrame) -> DataFrame:
    """Add typed NULL flag and score columns for detectors that did not run."""
    missing = {}
    for d in DETECTORS:
        if f"{d}_flag" not in df.columns:
            missing[f"{d}_flag"] = F.lit(None).cast("boolean")
        if f"{d}_score" not in df.columns:
            missing[f"{d}_score"] = F.lit(None).cast("double")
    return df.withColumns(missing) if missing else df


def explain(df: DataFrame, config: ScenarioConfig, out: str = "explanation") -> DataFrame:
    return with_detector_columns(df).withColumn(out, explanation(config))


def mark_top_n(scored: DataFrame, top: DataFrame, key_col: str, n: int = 100,
               out: str = "is_top_100_anomaly") -> DataFrame:
    """Flag rows whose key is among the first ``n`` rows of the shortlist ``top``."""
    keys = (top_by_score(top, n, key_col).select(F.col(key_col).alias("_top_key"))
            .distinct().withColumn("_hit", F.lit(True)))
    joined = scored.join(F.broadcast(keys), scored[key_col] == keys["_top_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_top_key", "_hit")
