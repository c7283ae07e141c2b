"""kNN, LOF and Isolation Forest against brute force and worked examples."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import neighbours
from ledgerlens.operators.forest import average_path, fit_tree, isolation_forest, path_lengths
from ledgerlens.operators.neighbours import knn_edges, lof, lof_from_edges, with_row_ids
from ledgerlens.operators.stats import impute_and_standardize


def brute_knn(X, keys, k):
    n = len(X)
    out = {}
    for i in range(n):
        d2 = ((X - X[i]) ** 2).sum(axis=1)
        order = sorted((d2[j], keys[j], j) for j in range(n) if j != i)[:k]
        out[i] = [(o[1], np.sqrt(o[0])) for o in order]
    return out


@pytest.mark.parametrize("cell_size", [10_000, 60])
def test_knn_matches_brute_force(spark, monkeypatch, cell_size):
    monkeypatch.setattr(neighbours, "CELL_SIZE", cell_size)
    rng = np.random.default_rng(5)
    X = np.round(rng.normal(size=(400, 3)), 1)  # rounding creates distance ties
    X[10] = X[11]  # an exact copy counts as another row
    keys = [f"K{i % 350:04d}" for i in range(400)]  # repeated keys
    pdf = pd.DataFrame({"key": keys, "a": X[:, 0], "b": X[:, 1], "c": X[:, 2]})
    pdf["_rid"] = np.arange(400)
    df = spark.createDataFrame(pdf).repartition(7)
    edges = knn_edges(df, "key", ["a", "b", "c"], k=5, cell_size=cell_size).toPandas()
    exp = brute_knn(X, keys, 5)
    for rid, grp in edges.groupby("_rid"):
        grp = grp.sort_values("rank")
        want = exp[rid]
        assert [round(d, 9) for d in grp["distance"]] == [round(d, 9) for _, d in want]
        assert [keys[j] for j in grp["nbr_rid"]] == [kk for kk, _ in want]
    assert len(edges) == 400 * 5


def test_lof_worked_example(spark):
    pdf = pd.DataFrame({"key": ["a", "b", "c", "d"], "x": [0.0, 1.0, 2.0, 10.0], "_rid": [0, 1, 2, 3]})
    df = spark.createDataFrame(pdf)
    edges = knn_edges(df, "key", ["x"], k=2)
    raw = lof_from_edges(edges, 2).toPandas().sort_values("_rid")
    assert np.allclose(raw["lof_raw"], [0.875, 1.333333, 0.875, 4.958333], atol=1e-6)


def test_lof_scale_invariant_and_flags(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"key": [f"T{i:05d}" for i in range(300)], "a": rng.normal(size=300),
                        "b": rng.normal(size=300)})
    pdf.loc[3, "a"] = 9.0
    pdf.loc[5, "b"] = None
    base = with_row_ids(spark.createDataFrame(pdf))
    one = lof(base, "key", ["a", "b"], n_neighbors=20).select("_rid", "lof_raw", "lof_flag", "lof_score")
    scaled = lof(base.withColumn("a", F.col("a") * 1000), "key", ["a", "b"], n_neighbors=20)
    m = one.join(scaled.select("_rid", F.col("lof_raw").alias("r2")), "_rid").toPandas()
    assert np.allclose(m["lof_raw"], m["r2"], rtol=1e-9)
    assert m["lof_flag"].sum() == 15  # strictly above the 95th percentile of 300 distinct values
    assert m["lof_score"].between(0, 1).all()
    assert m.loc[m["lof_raw"].idxmax(), "lof_score"] == 1.0


def test_average_path():
    assert average_path(1) == 0 and average_path(2) == 1
    assert abs(float(average_path(256)) - (2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_tree_walk_matches_independent_walk():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(256, 4))
    f, t, lft, rgt, v = fit_tree(X, np.random.default_rng(1), 8)
    forest = {"feature": f[None], "threshold": t[None], "left": lft[None], "right": rgt[None],
              "value": v[None], "max_depth": 8}
    got = path_lengths(forest, X[:50])
    for i in range(50):
        node = 0
        while f[node] >= 0:
            node = lft[node] if X[i, f[node]] < t[node] else rgt[node]
        assert got[i] == v[node]


def test_isolation_forest_ranks_outliers(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"key": [f"T{i:05d}" for i in range(2000)], "a": rng.normal(size=2000),
                        "b": rng.normal(size=2000)})
    pdf.loc[:9, ["a", "b"]] = 12.0 + rng.normal(size=(10, 2))
    out = isolation_forest(spark.createDataFrame(pdf), "key", ["a", "b"], n_trees=50).toPandas()
    assert out["iso_score"].between(0, 1).all()
    assert out.loc[out["key"].isin(pdf["key"][:10]), "iso_flag"].all()
    assert abs(out["iso_flag"].mean() - 0.05) < 0.01


def test_knn_with_a_block_of_equal_points_and_far_outliers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_GROUP", 100)
    rng = np.random.default_rng(8)
    X = np.round(np.concatenate([np.zeros((250, 2)), rng.normal(size=(300, 2)), rng.normal(size=(12, 2)) * 500]), 2)
    keys = [f"K{i * 37 % 562:04d}" for i in range(len(X))]
    df = spark.createDataFrame(pd.DataFrame({"key": keys, "a": X[:, 0], "b": X[:, 1], "_rid": np.arange(len(X))}))
    edges = knn_edges(df, "key", ["a", "b"], k=4, cell_size=12).toPandas().sort_values(["_rid", "rank"])
    want = brute_knn(X, keys, 4)
    for rid, grp in edges.groupby("_rid"):
        assert [(keys[j], round(d, 9)) for j, d in zip(grp["nbr_rid"], grp["distance"])] \
            == [(key, round(d, 9)) for key, d in want[rid]]
    assert len(edges) == 4 * len(X)


def test_cells_are_sent_to_blocks_and_not_single_points_to_cells(spark, capsys):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(400, 2)).round(1)
    df = spark.createDataFrame([(i, f"k{i % 90:02}", float(a), float(b)) for i, (a, b) in enumerate(points)],
                               "_rid long, key string, a double, b double")
    edges = knn_edges(df, "key", ["a", "b"], k=6, cell_size=10)
    edges.explain()
    assert "CoGroups" not in capsys.readouterr().out
    order = np.lexsort((np.arange(400), [f"k{i % 90:02}" for i in range(400)]))
    place = np.argsort(order)
    found = edges.toPandas().sort_values(["_rid", "rank"])["nbr_rid"].to_numpy().reshape(400, 6)
    for i, p in enumerate(points):
        d2 = ((p - points) ** 2).sum(axis=1)
        d2[i] = np.inf
        assert list(found[i]) == list(np.lexsort((place, d2))[:6])


def test_densities_ask_blocks_and_not_single_neighbours(spark, monkeypatch):
    asked, add_up = [], neighbours.add_up
    monkeypatch.setattr(neighbours, "add_up", lambda residents, rows: (asked.append(rows.count()), add_up(residents, rows))[1])
    points = np.random.default_rng(6).normal(size=(900, 2)).round(2)
    df = with_row_ids(spark.createDataFrame([(f"k{i % 400}", float(a), float(b)) for i, (a, b) in enumerate(points)],
                                            "key string, a double, b double"))
    scaled, z_cols = impute_and_standardize(df, ["a", "b"])
    want = lof_from_edges(knn_edges(scaled, "key", z_cols, k=10, cell_size=30), 10).toPandas().set_index("_rid")["lof_raw"]
    monkeypatch.setattr(neighbours, "nearest_by_block", partial(neighbours.nearest_by_block, cell_size=30))
    got = neighbours.lof_raw(df, "key", ["a", "b"], n_neighbors=10).toPandas().set_index("_rid")["lof_raw"]
    assert len(got) == 900 and np.allclose(got.sort_index(), want.sort_index(), rtol=1e-9)
    assert 0 < asked[0] < 900 and 900 <= asked[1] < 2000  # of 9000 neighbours


def test_outlier_factors_do_not_depend_on_the_turns_of_the_search(spark, monkeypatch):
    points = np.random.default_rng(9).normal(size=(700, 2)).round(2)
    df = with_row_ids(spark.createDataFrame([(f"k{i % 300}", float(a), float(b)) for i, (a, b) in enumerate(points)],
                                            "key string, a double, b double"))
    search, searches = neighbours.search_blocks, []
    monkeypatch.setattr(neighbours, "search_blocks", lambda *a: (searches.append(1), search(*a))[1])
    monkeypatch.setattr(neighbours, "nearest_by_block", partial(neighbours.nearest_by_block, cell_size=30))
    once = neighbours.lof_raw(df, "key", ["a", "b"], n_neighbors=10).toPandas().set_index("_rid")["lof_raw"].sort_index()
    assert len(searches) == 1
    monkeypatch.setattr(neighbours, "BLOCKS_PER_TURN", 2)
    turns = neighbours.lof_raw(df, "key", ["a", "b"], n_neighbors=10).toPandas().set_index("_rid")["lof_raw"].sort_index()
    assert len(searches) > 2 and len(turns) == 700 and np.allclose(once, turns, rtol=1e-12)
