"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    Alternates two contraction steps until the edges stop changing: first each
    node's larger neighbours are linked to the node's smallest neighbour, then
    its smaller neighbours are. Both steps are grouped minima joined back to the
    edges, so a hub with a large share of all edges is pre-aggregated and its
    join can be split; no node's neighbours are ever gathered. The number of
    passes grows with the logarithm of the longest path. Edges are cut from
    their lineage with reliable checkpoints after each pass.

    Rows with a null end or equal ends are ignored, repeated edges count once,
    and an empty table gives an empty result with columns ``node``, ``component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        ends = links.select(F.col("low").alias("node"), "low").unionByName(
            links.select(F.col("high").alias("node"), "low"))
        nearest = ends.groupBy("node").agg(F.min("low").alias("least"))
        raised = (links.join(nearest, links.low == nearest.node)
                  .select("high", F.col("least").alias("low")).distinct())
        lowest = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        links = (raised.join(lowest, raised.high == lowest.node)
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
                 .unionByName(lowest.select(F.col("node").alias("high"), F.col("least").alias("low")))
                 .distinct().checkpoint())
