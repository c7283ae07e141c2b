"""Isolation Forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Training needs ``n_trees * m`` rows at most (m = min(256, n)), whatever the
table size. A pool of that many rows is drawn by the smallest seeded hash of
row content, so the choice ignores partitioning. Each tree then draws its m
rows without replacement from the pool with its own seeded generator; trees
are fitted in parallel tasks, collected (at most ``2m - 1`` nodes a tree) and
broadcast, and every row is scored in one vectorised Arrow pass.

A node splits on a random non-constant feature at a uniform point between its
minimum and maximum and stops at one row, identical rows or depth
``ceil(log2 m)``. The path length of a row is its leaf depth plus ``c(size)``
of the leaf, and the raw score is ``2 ** (-mean path / c(m))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.detectors import finish_model_scores
from ledgerlens.operators.stats import apply_scaling, fit_scaling, impute_and_standardize

EULER_GAMMA = 0.5772156649
HASH_SPACE = 2 ** 52
ROWS_AT_ONCE = 128


def average_path(s):
    """c(s): average unsuccessful-search path length in a binary search tree of s rows."""
    s = np.asarray(s, dtype="float64")
    out = np.zeros_like(s)
    out = np.where(s == 2, 1.0, out)
    big = s > 2
    sb = np.where(big, s, 3.0)
    out = np.where(big, 2.0 * (np.log(sb - 1.0) + EULER_GAMMA) - 2.0 * (sb - 1.0) / sb, out)
    return out


def content_hash(seed: int, cols: Sequence[str]):
    """A seeded hash of row content mapped to [0, 1)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(HASH_SPACE)).cast("double") / F.lit(float(HASH_SPACE))


def draw_pool(df: DataFrame, z_cols: Sequence[str], hash_cols: Sequence[str], size: int, n: int,
              seed: int) -> np.ndarray:
    """The ``size`` rows with the smallest seeded content hash, as a matrix.

    A filter on the hash keeps about 1.5 times the pool, so only a bounded
    number of rows ever reaches the driver.
    """
    u = content_hash(seed, hash_cols)
    frac = min(1.0, 1.5 * size / max(n, 1) + 64.0 / max(n, 1))
    while True:
        cand = (df.withColumn("_u", u).where(F.col("_u") < F.lit(frac))
                .select("_u", *hash_cols, *z_cols).toPandas())
        if len(cand) >= size or frac >= 1.0:
            break
        frac = min(1.0, frac * 2)
    cand = cand.sort_values(["_u", *hash_cols], kind="mergesort").head(size)
    return cand[list(z_cols)].to_numpy(dtype="float64")


def fit_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node arrays (feature, threshold, left, right, value).

    The value of a node is the mean path length of the rows of ``X`` that reach it.
    """
    feature, threshold, left, right, value, reached = [], [], [], [], [], {}

    def new_node():
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(X)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size = reached[node] = len(idx)
        if depth >= max_depth or size <= 1:
            value[node] = depth + float(average_path(size))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            value[node] = depth + float(average_path(size))
            continue
        f = int(rng.choice(candidates))
        while True:
            t = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < t
            if 0 < go_left.sum() < size:
                break
        feature[node] = f
        threshold[node] = t
        lnode, rnode = new_node(), new_node()
        left[node], right[node] = lnode, rnode
        stack.append((lnode, idx[go_left], depth + 1))
        stack.append((rnode, idx[~go_left], depth + 1))
    for node in reversed(range(len(feature))):  # children come after their parents
        if feature[node] >= 0:
            value[node] = sum(value[c] * reached[c] for c in (left[node], right[node])) / reached[node]
    return (np.array(feature, dtype="int32"), np.array(threshold), np.array(left, dtype="int32"),
            np.array(right, dtype="int32"), np.array(value))


NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def fit_forest(spark, pool: np.ndarray, n_trees: int, m: int, seed: int) -> dict:
    """Fit ``n_trees`` trees in parallel Spark tasks and return padded node arrays."""
    pool_bc = spark.sparkContext.broadcast(pool)
    max_depth = int(math.ceil(math.log2(max(m, 2))))

    def fit(batches):
        import pandas as pd

        data = pool_bc.value
        for b in batches:
            rows = []
            for tree in b["id"].tolist():
                rng = np.random.default_rng([seed, int(tree)])
                idx = rng.choice(len(data), size=m, replace=False)
                f, t, lft, rgt, v = fit_tree(data[idx], rng, max_depth)
                rows.append(pd.DataFrame({"tree": np.int32(tree), "node": np.arange(len(f), dtype="int32"),
                                          "feature": f, "threshold": t, "left": lft, "right": rgt,
                                          "value": v}))
            if rows:
                yield pd.concat(rows, ignore_index=True)

    slices = max(1, min(n_trees, spark.sparkContext.defaultParallelism * 2))
    nodes = (spark.range(n_trees, numPartitions=slices)
             .mapInPandas(fit, NODE_SCHEMA).toPandas().sort_values(["tree", "node"]))
    width = int(nodes.groupby("tree")["node"].max().max()) + 1
    arrays = {k: np.zeros((n_trees, width), dtype=d) for k, d in
              (("feature", "int32"), ("threshold", "float64"), ("left", "int32"), ("right", "int32"),
               ("value", "float64"))}
    arrays["feature"][:] = -1
    for k in arrays:
        arrays[k][nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[k].to_numpy()
    arrays["max_depth"] = max_depth
    arrays["c_m"] = float(average_path(m))
    pool_bc.unpersist()
    return arrays


def path_lengths(forest: dict, X: np.ndarray) -> np.ndarray:
    """Mean path length of every row of ``X`` over the forest.

    Rows go down all trees together, a few at a time, so that what a step reads
    and writes stays in the processor's cache.
    """
    feat, thr, left, right, val = (forest[k] for k in ("feature", "threshold", "left", "right", "value"))
    n_trees, width = feat.shape
    first = np.arange(n_trees)[:, None] * width
    own = first + np.arange(width)
    inner = feat >= 0
    # Nodes are numbered through all trees. A leaf leads to itself on both sides.
    below = np.stack([np.where(inner, left + first, own), np.where(inner, right + first, own)], axis=-1).ravel()
    feature, threshold = np.where(inner, feat, 0).ravel().astype("int64"), thr.ravel()
    reached = np.empty((n_trees, len(X)))
    for start in range(0, len(X), ROWS_AT_ONCE):
        part = X[start:start + ROWS_AT_ONCE]
        values, row = part.ravel(), np.arange(len(part)) * X.shape[1]
        node = np.repeat(first, len(part), axis=1)
        for _ in range(forest["max_depth"]):
            to_left = values.take(feature.take(node) + row) < threshold.take(node)
            node = below.take(2 * node + 1 - to_left)
        reached[:, start:start + ROWS_AT_ONCE] = val.ravel().take(node)
    return reached.mean(axis=0)


def score_forest(df: DataFrame, forest: dict, z_cols: Sequence[str], out: str = "iso_raw") -> DataFrame:
    """Append the raw isolation score with one Arrow pass over the rows."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(forest)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType(), True)])
    zc = list(z_cols)

    def run(batches):
        fr = bc.value
        for b in batches:
            if b.num_rows == 0:
                yield b.append_column(out, pa.array([], type=pa.float64()))
                continue
            X = np.column_stack([b.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in zc])
            h = path_lengths(fr, X)
            raw = np.power(2.0, -h / fr["c_m"]) if fr["c_m"] > 0 else np.ones(len(h))
            yield b.append_column(out, pa.array(raw, type=pa.float64()))

    return df.mapInArrow(run, schema)


def train_forest(feats: DataFrame, z_cols: Sequence[str], hash_cols: Sequence[str], n_trees: int, seed: int,
                 max_samples: int = 256) -> dict | None:
    """A forest for standardised rows; None for an empty table."""
    n = feats.count()
    if n == 0:
        return None
    m = min(max_samples, n)
    pool = draw_pool(feats, z_cols, hash_cols, min(n, n_trees * m), n, seed)
    return fit_forest(feats.sparkSession, pool, n_trees, m, seed)


def forest_raw(df: DataFrame, key_col: str, feature_cols: Sequence[str], n_trees: int = 200,
               seed: int = 42, max_samples: int = 256) -> DataFrame:
    """Append the raw isolation score ``iso_raw`` to every row of ``df``.

    Features are median-imputed and standardised first; pass a narrow frame
    so only the needed columns travel to the Python workers.
    """
    feats, z_cols = impute_and_standardize(df, feature_cols, prefix="_iz_")
    forest = train_forest(feats, z_cols, [key_col, *feature_cols], n_trees, seed, max_samples)
    if forest is None:
        return df.withColumn("iso_raw", F.lit(None).cast("double"))
    return score_forest(feats, forest, z_cols).drop(*z_cols)


def isolation_forest(df: DataFrame, key_col: str, feature_cols: Sequence[str], contamination: float = 0.05,
                     n_trees: int = 200, seed: int = 42, max_samples: int = 256) -> DataFrame:
    """Append ``iso_raw``, ``iso_flag`` and ``iso_score`` to every row.

    The flag is a raw score strictly above its interpolated
    ``1 - contamination`` quantile; the score is the min-max scaled raw score.
    """
    scored = forest_raw(df, key_col, feature_cols, n_trees, seed, max_samples).persist()
    return finish_model_scores(scored, "iso_raw", "iso", contamination)


def path_credits(forest: dict, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Path length of every row, and by how much each feature shortens it: arrays of (rows) and (rows, features).

    At each split on a row's way down, the feature is credited with the mean path
    length of the node left minus that of the node entered. All credits of a row
    add up to the mean path length of the roots minus its own.
    """
    feat, thr, left, right, val = (forest[k] for k in ("feature", "threshold", "left", "right", "value"))
    trees, rows = np.arange(len(feat))[:, None], np.arange(len(X))[None, :]
    at = np.zeros((len(feat), len(X)), dtype="int64")
    credit = np.zeros((len(feat), len(X), X.shape[1]))
    while ((f := feat[trees, at]) >= 0).any():
        below = X[rows, np.maximum(f, 0)] < thr[trees, at]
        entered = np.where(f >= 0, np.where(below, left[trees, at], right[trees, at]), at)
        credit[trees, rows, np.maximum(f, 0)] += val[trees, at] - val[trees, entered]
        at = entered
    # Adding tree by tree gives equal rows equal sums, whatever stands beside them.
    return sum(val[trees, at]) / len(feat), sum(credit) / len(feat)


def forest_reasons(df: DataFrame, key_col: str, feature_cols: Sequence[str], n_trees: int = 200, seed: int = 42,
                   max_samples: int = 256) -> DataFrame:
    """Why the forest finds a row unusual: one row per row of ``df`` and feature.

    ``contribution`` is what the feature takes off the row's path length, see
    :func:`path_credits`; positive means more unusual. ``feature_value`` is the
    value after filling gaps with the median.
    """
    names = list(feature_cols)
    scaling = fit_scaling(df, names)
    feats, z_cols = apply_scaling(df.select(key_col, *names), scaling)
    forest = train_forest(feats, z_cols, [key_col, *names], n_trees, seed, max_samples)
    shared = df.sparkSession.sparkContext.broadcast(forest)
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(scaling[c][0])) for c in names])
    rows = feats.select(F.col(key_col), values.alias("values"), *z_cols)

    def explain(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                b = whole.slice(start, 1000)
                path, credit = path_credits(shared.value, np.column_stack([b.column(c).to_numpy() for c in z_cols]))
                yield pa.record_batch([b.column(0), b.column(1), pa.array(list(credit), pa.list_(pa.float64())), pa.array(path)],
                                      names=[key_col, "values", "credits", "path_length"])

    explained = rows.mapInArrow(explain, T.StructType([
        *rows.schema.fields[:2], T.StructField("credits", T.ArrayType(T.DoubleType())), T.StructField("path_length", T.DoubleType())]))
    expected = float(forest["value"][:, 0].mean()) if forest else None
    usual = forest["c_m"] if forest else 0.0
    raw = F.pow(F.lit(2.0), -F.col("path_length") / F.lit(usual)) if usual > 0 else F.lit(1.0)
    each = F.explode(F.arrays_zip(F.lit(names).alias("feature"), F.col("values").alias("value"), F.col("credits").alias("credit")))
    return explained.select(key_col, "path_length", each.alias("x")).select(
        key_col, "x.feature", F.col("x.value").alias("feature_value"), F.col("x.credit").alias("contribution"), "path_length",
        F.lit(expected).cast("double").alias("expected_length"), raw.alias("iso_raw"))
