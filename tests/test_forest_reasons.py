"""Shares of features in a forest's judgement."""

import numpy as np
import pytest

from ledgerlens.operators.forest import fit_tree, forest_raw, forest_reasons, path_credits, path_lengths


def test_nodes_hold_the_mean_path_of_the_rows_that_reach_them():
    X = np.random.default_rng(0).normal(size=(60, 3))
    feature, threshold, left, right, value = fit_tree(X, np.random.default_rng(1), 6)
    forest = {"feature": feature[None], "threshold": threshold[None], "left": left[None], "right": right[None], "value": value[None],
              "max_depth": 6}
    path, credit = path_credits(forest, X)
    assert path == pytest.approx(path_lengths(forest, X))
    assert value[0] == pytest.approx(path.mean())
    for row in range(60):
        want, node = np.zeros(3), 0
        while feature[node] >= 0:
            below = left[node] if X[row, feature[node]] < threshold[node] else right[node]
            want[feature[node]] += value[node] - value[below]
            node = below
        assert credit[row] == pytest.approx(want)


def test_the_unusual_feature_is_named(spark):
    draw = np.random.default_rng(4)
    rows = [(f"k{i}", float(a), float(b), 1.0) for i, (a, b) in enumerate(draw.normal(size=(300, 2)))]
    rows += [("far", 0.0, 40.0, None), ("far", 0.0, 40.0, None), ("gap", None, 0.1, 1.0)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    got = forest_reasons(df, "id", ["a", "b", "c"], n_trees=40).collect()
    assert len(got) == 3 * len(rows)
    far = [r for r in got if r.id == "far"]
    assert len({(r.feature, r.contribution, r.path_length) for r in far}) == 3
    assert max(far, key=lambda r: r.contribution).feature == "b"
    assert [r.contribution for r in got if r.feature == "c"] == [0] * len(rows)
    assert sum(r.contribution for r in far) / 2 == pytest.approx(far[0].expected_length - far[0].path_length)
    assert next(r for r in got if r.id == "gap" and r.feature == "a").feature_value == pytest.approx(np.median([r[1] for r in rows[:-1]]))
    raw = {r.id: r.iso_raw for r in forest_raw(df, "id", ["a", "b", "c"], n_trees=40).collect()}
    assert all(r.iso_raw == pytest.approx(raw[r.id]) for r in got)
    assert forest_reasons(df.limit(0), "id", ["a", "b"]).count() == 0
