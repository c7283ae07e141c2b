"""Evaluation of detector flags and scores against a 0/1 label.

Confusion counts come from one aggregate over all methods. ROC AUC is exact:
scores are grouped into distinct values per method, negatives below each value
come from distributed prefix sums, and ties count half. No binning is used.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.stats import beside, prefix_sums

log = logging.getLogger(__name__)

METRIC_COLUMNS = ("method", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "n_flagged", "flagged_rate")


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, label: str, methods: Sequence[str],
                           flag_cols: dict[str, str] | None = None) -> DataFrame:
    """Confusion counts, precision, recall, F1 and flag rate per method.

    Each ratio is 0 on a zero denominator. ``flag_cols`` maps a method to
    its flag column (default ``<method>_flag``); a NULL flag counts as false.
    """
    flag_cols = flag_cols or {}
    y = F.col(label) == 1
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(methods):
        f = F.coalesce(F.col(flag_cols.get(m, f"{m}_flag")), F.lit(False))
        aggs += [F.count_if(~y & ~f).alias(f"tn{i}"), F.count_if(~y & f).alias(f"fp{i}"),
                 F.count_if(y & ~f).alias(f"fn{i}"), F.count_if(y & f).alias(f"tp{i}")]
    row = df.withColumn(label, F.coalesce(F.col(label), F.lit(0))).agg(*aggs)
    long = row.select("rows", F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.lit(i).alias("_order"), F.col(f"tn{i}").alias("tn"),
                 F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, m in enumerate(methods)])).alias("m")).select("m.*", "rows")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(
        "method", "_order", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), (fp + tp).cast("bigint").alias("n_flagged"),
        _ratio(fp + tp, F.col("rows")).alias("flagged_rate")).orderBy("_order").drop("_order")


def _score_counts(df: DataFrame, label: str, methods: Sequence[str],
                  score_cols: dict[str, str] | None = None) -> DataFrame:
    """(method, score, pos, neg) per distinct non-null score, partially aggregated."""
    score_cols = score_cols or {}
    long = df.select(F.coalesce(F.col(label), F.lit(0)).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(score_cols.get(m, f"{m}_score")).cast("double").alias("score"))
        for m in methods])).alias("s")).select("s.*", "_y").where(F.col("score").isNotNull())
    return long.groupBy("method", "score").agg(F.count_if(F.col("_y") == 1).alias("pos"),
                                               F.count_if(F.col("_y") != 1).alias("neg"))


def roc_auc(df: DataFrame, label: str, methods: Sequence[str],
            score_cols: dict[str, str] | None = None) -> DataFrame:
    """Exact ROC AUC per method: pairs where the positive scores higher, ties half.

    NULL when only one class is present.
    """
    counts = _score_counts(df, label, methods, score_cols)
    below = prefix_sums(counts, ["score"], {"neg_below": F.col("neg")}, partition_by=["method"], inclusive=False)
    auc = below.groupBy("method").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    order = F.create_map(*[x for i, m in enumerate(methods) for x in (F.lit(m), F.lit(i))])
    res = auc.select("method", F.try_divide(F.col("_num"), F.col("_p") * F.col("_n")).alias("roc_auc"))
    present = df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(methods)], "method string, _o int")
    return present.join(res, "method", "left").orderBy("_o").select("method", "roc_auc")


def roc_curve(df: DataFrame, label: str, methods: Sequence[str],
              score_cols: dict[str, str] | None = None) -> DataFrame:
    """(method, threshold, fpr, tpr) per distinct score, from (+inf, 0, 0) down to (1, 1).

    fpr and tpr are the shares of negatives and positives scoring at or above
    the threshold, NULL when that class is absent.
    """
    counts = _score_counts(df, label, methods, score_cols)
    cum = prefix_sums(counts, [F.col("score").desc()], {"cpos": F.col("pos"), "cneg": F.col("neg")},
                      partition_by=["method"], inclusive=True)
    totals = counts.groupBy("method").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    points = cum.join(F.broadcast(totals), "method").select(
        "method", F.col("score").alias("threshold"),
        F.try_divide(F.col("cneg"), F.nullif(F.col("N"), F.lit(0)).cast("double")).alias("fpr"),
        F.try_divide(F.col("cpos"), F.nullif(F.col("P"), F.lit(0)).cast("double")).alias("tpr"))
    start = totals.select("method", F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(points)


def method_comparison(df: DataFrame, label: str, methods: Sequence[str],
                      flag_cols: dict[str, str] | None = None,
                      score_cols: dict[str, str] | None = None) -> DataFrame:
    """Classification metrics and ROC AUC per method in one table."""
    metrics = classification_metrics(df, label, methods, flag_cols)
    auc = roc_auc(df, label, methods, score_cols)
    order = df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(methods)], "method string, _o int")
    return (metrics.join(auc, "method", "left").join(order, "method").orderBy("_o")
            .select(*METRIC_COLUMNS, "roc_auc"))


def pearson_pairs(df: DataFrame, cols: Sequence[str], names: tuple[str, str] = ("col_a", "col_b"),
                  value: str = "r") -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are non-null.

    NULL (never an error) when a side is constant or fewer than two rows pair
    up; r(a, b) equals r(b, a) exactly because both come from one aggregate.
    """
    cols = list(cols)
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [F.regr_sxy(b, a).alias(f"xy{i}_{j}"), F.regr_sxx(b, a).alias(f"xx{i}_{j}"),
                 F.regr_syy(b, a).alias(f"yy{i}_{j}")]
    row = df.agg(*aggs)
    items = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            lo, hi = min(i, j), max(i, j)
            r = F.try_divide(F.col(f"xy{lo}_{hi}"), F.sqrt(F.col(f"xx{lo}_{hi}") * F.col(f"yy{lo}_{hi}")))
            r = F.when(F.col(f"xx{lo}_{hi}") > 0, F.when(F.col(f"yy{lo}_{hi}") > 0, r))
            items.append(F.struct(F.lit(cols[i]).alias(names[0]), F.lit(cols[j]).alias(names[1]),
                                  F.lit(i * len(cols) + j).alias("_o"), r.alias(value)))
    return row.select(F.explode(F.array(*items)).alias("p")).select("p.*").orderBy("_o").drop("_o")


def shortlist_lift(scored: DataFrame, top: DataFrame, amount_col: str, label: str) -> DataFrame:
    """Mean amount and positive rate of the shortlist against all rows."""
    s = top.agg(F.count(F.lit(1)).alias("shortlist_rows"), F.avg(amount_col).alias("shortlist_avg_claim"),
                F.try_divide(F.sum(F.coalesce(F.col(label), F.lit(0))).cast("double"),
                             F.count(F.lit(1)).cast("double")).alias("shortlist_positive_rate"))
    o = scored.agg(F.avg(amount_col).alias("overall_avg_claim"),
                   F.avg(F.coalesce(F.col(label), F.lit(0)).cast("double")).alias("overall_positive_rate"))
    return beside(s, o).select(
        F.col("shortlist_rows").cast("bigint"), "shortlist_avg_claim", "overall_avg_claim",
        "shortlist_positive_rate", "overall_positive_rate")


def scenario_summary(comparison: DataFrame) -> DataFrame:
    """Mean precision, recall, F1 and AUC per scenario and label type, 3 decimals."""
    return (comparison.groupBy("scenario", "label_type")
            .agg(*[F.bround(F.avg(c), 3).alias(c) for c in ("precision", "recall", "f1", "roc_auc")])
            .orderBy("scenario", "label_type"))


def compare_runs(bespoke: DataFrame, generic: DataFrame, on: str = "method", metric: str = "f1",
                 abs_tol: float = 1e-6, rel_tol: float = 1e-5) -> DataFrame:
    """Join two metric tables on ``on``; a match is within ``abs_tol + rel_tol * |bespoke|``.

    Logs a warning, without failing, for every mismatch.
    """
    a = bespoke.select(on, F.col(metric).alias(f"{metric}_bespoke"))
    b = generic.select(on, F.col(metric).alias(f"{metric}_generic"))
    out = a.join(b, on, "inner").withColumn(
        "match", F.abs(F.col(f"{metric}_generic") - F.col(f"{metric}_bespoke"))
        <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(F.col(f"{metric}_bespoke")))
    out = out.withColumn("match", F.coalesce("match", F.lit(False)))
    for r in out.where(~F.col("match")).collect():
        log.warning("generic and bespoke %s differ for %s: %s vs %s", metric, r[on],
                    r[f"{metric}_generic"], r[f"{metric}_bespoke"])
    return out.orderBy(on)


def detector_diagnostics(scored: DataFrame, comparison: DataFrame, low_auc: float = 0.55) -> DataFrame:
    """Flag counts, largest absolute z, mean AUC and the two warnings, as one row."""
    counts = scored.agg(*[F.count_if(F.coalesce(F.col(f"{m}_flag"), F.lit(False))).cast("bigint")
                          .alias(f"{m}_flags") for m in ("zscore", "iso", "lof", "rule")],
                        F.max(F.abs("zscore")).alias("max_abs_z"))
    auc = comparison.where(F.col("method").isin("zscore", "iso", "lof", "rule")).agg(
        F.avg("roc_auc").alias("mean_auc"))
    out = beside(counts, auc).select(
        "zscore_flags", "iso_flags", "lof_flags", "rule_flags", "max_abs_z", "mean_auc",
        (F.col("zscore_flags") == 0).alias("warn_no_z_flags"),
        F.coalesce(F.col("mean_auc") < F.lit(low_auc), F.lit(False)).alias("warn_low_auc"))
    return out


def log_diagnostics(diag: DataFrame) -> None:
    r = diag.first()
    if r is None:
        return
    if r["warn_no_z_flags"]:
        log.warning("z-score flagged no rows (largest |z| = %s)", r["max_abs_z"])
    if r["warn_low_auc"]:
        log.warning("mean detector AUC %.3f is below the warning level", r["mean_auc"] or float("nan"))
