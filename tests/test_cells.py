"""Cells of nearby points: every point has one, and no cell within reach is missed."""

import numpy as np
import pytest

from ledgerlens.operators import cells, neighbours


def boxed(tree, points):
    at = tree.place(points)
    used = np.unique(at)
    tree.set_boxes(used, np.array([points[at == c].min(axis=0) for c in used]), np.array([points[at == c].max(axis=0) for c in used]))
    return at


def test_reach_finds_the_cells_of_all_points_within_the_radius():
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(size=(900, 3)), np.zeros((300, 3)), draw.normal(size=(5, 3)) * 50])
    tree = cells.CellTree.split(points, 5)
    tree.join_cells(1)
    at = boxed(tree, points)
    radius2 = draw.uniform(0, 2, len(points))
    row, cell = tree.within(points, radius2, tree.group[at])
    found = set(zip(row.tolist(), cell.tolist()))
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= radius2[:, None]
    wanted = {(i, int(at[j])) for i, j in zip(*np.nonzero(apart)) if tree.group[at[i]] != tree.group[at[j]]}
    assert wanted <= found
    assert all(tree.group[at[i]] != tree.group[c] for i, c in found)
    assert len(found) < len(points) * len(np.unique(at)) / 2


def test_trees_grow_with_the_rows_below_the_first_levels(spark, monkeypatch):
    monkeypatch.setattr(cells, "TOP_LEVELS", 2)
    points = np.random.default_rng(4).uniform(size=(4000, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "_rid long, a double, b double")
    tree = cells.fit_cells(df, ["a", "b"], 4000, 60, "_rid", 1)
    sizes = np.unique(tree.place(points), return_counts=True)[1]
    assert len(sizes) == 128 and sizes.max() < 200


@pytest.mark.parametrize("cell_size", [8, 1000])
def test_nearest_stored_points_match_a_full_search(spark, cell_size):
    draw = np.random.default_rng(7)
    stored, new = draw.normal(size=(150, 2)).round(1), draw.normal(size=(40, 2)).round(1) * 2
    points = spark.createDataFrame([(i, i, float(a), float(b)) for i, (a, b) in enumerate(stored)], "_rid long, _krank long, a double, b double")
    queries = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(new)], "_rid long, a double, b double")
    tree = cells.fit_cells(points, ["a", "b"], 150, cell_size, "_rid", 1)
    tree.join_cells(0)
    placed = neighbours.place_points(points, tree, ["a", "b"]).checkpoint()
    neighbours.add_boxes(tree, placed, ["a", "b"])
    found = neighbours.nearest_stored(queries, placed, tree, ["a", "b"], 5).collect()
    for i, q in enumerate(new):
        d2 = ((stored - q) ** 2).sum(axis=1)
        got = sorted((r["rank"], r.nbr_rid) for r in found if r._rid == i)
        assert [r for _, r in got] == np.lexsort((np.arange(150), d2))[:5].tolist()


def test_few_far_points_do_not_cut_the_others_into_slices():
    rng = np.random.default_rng(3)
    points = np.column_stack([rng.normal(0, 0.01, 4000), rng.uniform(0, 1, 4000)])
    points[:5, 0] = 100
    tree = cells.CellTree.split(points, 4)
    assert (tree.dim[tree.dim >= 0] == 1).all() and np.bincount(tree.place(points)).max() <= 251


def test_close_points_far_from_zero_are_found_in_one_pass(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.uniform(0, 0.001, (600, 4)) + 50
    alone, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys, axis=-1: (alone.append(1) if keys[0].ndim == 1 else None, lexsort(keys, axis=axis))[1])
    at, d2 = neighbours.knn_block(points, points, np.arange(600), 5, self_cols=np.arange(600))
    assert len(alone) < 6
    exact = ((points[:, None] - points) ** 2).sum(axis=2)
    np.fill_diagonal(exact, np.inf)
    assert (d2 == np.sort(exact, axis=1)[:, :5]).all() and (at == np.argsort(exact, axis=1, kind="stable")[:, :5]).all()
