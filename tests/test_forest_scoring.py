"""Path lengths in the isolation forest."""

import tracemalloc

import numpy as np

from ledgerlens.operators.forest import fit_tree, path_lengths


def _forest(trees: int, features: int) -> dict:
    rng = np.random.default_rng(5)
    grown = [fit_tree(rng.normal(size=(64, features)), rng, 6) for _ in range(trees)]
    width = max(len(t[0]) for t in grown)
    forest = {name: np.stack([np.pad(t[i], (0, width - len(t[i])), constant_values=-1 if name == "feature" else 0) for t in grown])
              for i, name in enumerate(("feature", "threshold", "left", "right", "value"))}
    return forest | {"max_depth": 6}


def test_rows_go_down_every_tree_in_little_memory():
    forest, rows = _forest(20, 3), np.random.default_rng(6).normal(size=(5000, 3))
    rows[::7, 1] = np.nan
    tracemalloc.start()
    found = path_lengths(forest, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * 20 * len(rows) * 8
    for i in (0, 1, 7, 4999):
        ends = []
        for tree in range(20):
            node = 0
            while (f := forest["feature"][tree, node]) >= 0:
                node = forest["left" if rows[i, f] < forest["threshold"][tree, node] else "right"][tree, node]
            ends.append(forest["value"][tree, node])
        assert np.isclose(found[i], np.mean(ends), rtol=1e-12)
