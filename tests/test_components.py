"""Connected components of long paths, hubs and odd edges."""

from ledgerlens.operators.components import connected_components


def test_path_hub_and_odd_edges(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    hub = [(50, i) for i in range(200, 300)]
    edges = path[::2] + path[1::2] + hub + hub[:5] + [(7, 7), (8, None), (120, 119)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 50 for i in [50, *range(200, 300)]}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
