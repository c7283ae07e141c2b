"""Exact k-nearest neighbours and Local Outlier Factor (Breunig et al., 2000).

The search is exact and never forms all pairs:

1. A split tree puts every point into a cell of nearby points, see
   :mod:`ledgerlens.operators.cells`.
2. Within each group of cells, blocked NumPy distances give every point an upper
   bound on its k-th distance (infinite when the group is too small).
3. Cells are joined to larger blocks, and a point visits the other blocks within
   its bound. Most points have none or few, so little more than the points moves.
4. What they found goes to their own block, which is searched last. The best k by
   (distance, neighbour key, row id) are kept per point.

Candidates are found with a fast dot-product pass, but every reported
distance is recomputed as a direct sum of squared differences and a row is
redone in full whenever the fast pass could have changed its answer, so equal
distances stay equal and ties break on the neighbour key as documented.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.cells import CellTree, columns_of, fit_cells
from ledgerlens.operators.detectors import finish_model_scores
from ledgerlens.operators.stats import impute_and_standardize
from ledgerlens.session import stored, stored_for_now

log = logging.getLogger(__name__)

ROW_ID = "_rid"
CELL_SIZE = 2_048
GROUP_LIFT = 2
# Blocks hold up to 2 ** MAX_BLOCK_LIFT cells, if that leaves 2 ** BLOCKS_LOG2 of them.
MAX_BLOCK_LIFT = 5
BLOCKS_LOG2 = 6
# A search whose results are stored takes so many blocks at least, and all points in so many turns at most.
BLOCKS_PER_TURN = 16
MAX_TURNS = 4
MAX_QUERIES_PER_GROUP = 8_192
BLOCK_ROWS = 512
# The neighbours of a point that are in one block. Every point has a row for its own block, ``_home``, where
# ``reach`` adds up the distances to the neighbours there, each at least as long as that neighbour's own ``kdist``.
FOUND = ("_rid long, _home int, _block int, kdist double, reach double, "
         "rank array<smallint>, nbr_rid array<long>, distance array<double>")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Give every row a unique id and store the rows so the ids never change.

    Repeated rows get different ids; they count as different neighbours.
    """
    return stored(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


# -- NumPy kernels -----------------------------------------------------------

TIE_MARGIN = 8


def _exact_d2(Q: np.ndarray, C: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact squared distances of each query row to its own candidate columns."""
    diff = Q[:, None, :] - C[cols]
    return (diff * diff).sum(axis=2)


def knn_block(Q: np.ndarray, C: np.ndarray, order_rank: np.ndarray, k: int,
              self_cols: np.ndarray | None = None, radius2: np.ndarray | None = None):
    """The k nearest columns of ``C`` for each row of ``Q`` by exact (d2, rank).

    Candidates come from a fast dot-product pass; their distances are then
    recomputed exactly as sums of squared differences and sorted with the
    rank tie-break. A row is redone exactly over all columns whenever the
    fast pass could have left out a closer or tied point, so the result is
    exact. ``self_cols`` excludes each row's own column; ``radius2`` keeps
    only points within that squared distance.

    Returns (column indices, exact squared distances), shape (rows, k),
    padded with -1 / inf.
    """
    rows, cols = Q.shape[0], C.shape[0]
    idx_out = np.full((rows, k), -1, dtype="int64")
    d_out = np.full((rows, k), np.inf)
    if rows == 0 or cols == 0 or k == 0:
        return idx_out, d_out
    # Around their own middle the points have small norms, and so has the fast pass small errors.
    middle = C.mean(axis=0)
    near_q, near_c = Q - middle, C - middle
    qn = (near_q * near_q).sum(axis=1)
    cn = (near_c * near_c).sum(axis=1)
    approx = near_q @ near_c.T
    approx *= -2.0
    approx += qn[:, None]
    approx += cn
    np.maximum(approx, 0.0, out=approx)
    eps = 1e-13 * (qn[:, None] + cn.max())
    if self_cols is not None:
        approx[np.arange(rows), self_cols] = np.inf
    if radius2 is not None:
        approx[approx > radius2[:, None] + eps] = np.inf
    kk = min(k, cols)
    wide = min(cols, kk + TIE_MARGIN)
    if wide < cols:
        part = np.argpartition(approx, wide - 1, axis=1)[:, :wide]
    else:
        part = np.broadcast_to(np.arange(cols), (rows, cols)).copy()
    pa_ = np.take_along_axis(approx, part, axis=1)
    exact = _exact_d2(Q, C, part)
    exact[~np.isfinite(pa_)] = np.inf
    if radius2 is not None:
        exact[exact > radius2[:, None]] = np.inf
    order = np.lexsort((order_rank[part], exact), axis=-1)
    chosen = np.take_along_axis(part, order, axis=1)[:, :kk]
    chosen_d = np.take_along_axis(exact, order, axis=1)[:, :kk]
    if wide < cols:
        # Anything left out has an approximate distance of at least the
        # largest kept one; redo rows where that could still tie or win.
        kept_max = np.where(np.isfinite(pa_), pa_, -np.inf).max(axis=1)
        kth = chosen_d[:, -1]
        limit = kept_max - eps[:, 0]
        finite_left = np.isfinite(approx).sum(axis=1) > wide
        risky = np.flatnonzero(finite_left & ~(kth < limit))
        for r in risky:
            d = ((Q[r][None, :] - C) ** 2).sum(axis=1)
            d[~np.isfinite(approx[r])] = np.inf
            if radius2 is not None:
                d[d > radius2[r]] = np.inf
            o = np.flatnonzero(d <= np.partition(d, kk - 1)[kk - 1])
            o = o[np.lexsort((order_rank[o], d[o]))][:kk]
            chosen[r] = o
            chosen_d[r] = d[o]
    finite = np.isfinite(chosen_d)
    idx_out[:, :kk] = np.where(finite, chosen, -1)
    d_out[:, :kk] = np.where(finite, chosen_d, np.inf)
    return idx_out, d_out


def _col(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return table.column(name).to_numpy().astype(dtype, copy=False)


def knn_edges(points: DataFrame, key_col: str, z_cols: Sequence[str], k: int = 20,
              seed: int = 42, cell_size: int = CELL_SIZE) -> DataFrame:
    """Exact k nearest other rows of every row: ``(_rid, rank, nbr_rid, distance)``; see :func:`nearest_by_block`."""
    found = nearest_by_block(points, key_col, z_cols, k, seed, cell_size)
    each = F.explode(F.arrays_zip("rank", "nbr_rid", "distance")).alias("e")
    return found.select(ROW_ID, each).select(ROW_ID, F.col("e.rank").cast("int").alias("rank"), "e.nbr_rid", "e.distance")


def nearest_by_block(points: DataFrame, key_col: str, z_cols: Sequence[str], k: int = 20,
                     seed: int = 42, cell_size: int = CELL_SIZE, store: Callable[[DataFrame], DataFrame] = stored,
                     store_found: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Exact k nearest other rows of every row, in lists by the block in which they are (:data:`FOUND`).

    ``points`` must hold a unique ``_rid``, the key and non-null feature
    columns. k is ``min(k, n - 1)``; ties at the k-th distance go to the
    smaller neighbour key (then the smaller row id). Keys are replaced by
    numbers in their order first, so every comparison afterwards is numeric.

    ``store`` stores the points with their cells. With ``store_found`` the search is done in turns, each
    for the points of some blocks, and stored by it; so only a part of the search is on disk at a time.
    """
    spark = points.sparkSession
    zc = list(z_cols)
    base = points.select(ROW_ID, F.col(key_col).cast("string").alias("_key"), *zc)
    n = base.count()
    k = min(k, n - 1)
    if k <= 0:
        return spark.createDataFrame([], FOUND)
    # The numbers have gaps between the ranges of keys; closing them would take another shuffle.
    order = [F.col("_key").asc_nulls_first(), F.col(ROW_ID)]
    ranges = base.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    pts = ranges.withColumn("_krank", F.monotonically_increasing_id()).drop("_key")

    # 1. Cells, their groups for the first pass, and the larger blocks for the second.
    tree = fit_cells(base, zc, n, cell_size, ROW_ID, seed)
    levels = int(np.ceil(np.log2(max(1, (tree.dim < 0).sum()))))
    tree.join_cells(min(max(levels - BLOCKS_LOG2, GROUP_LIFT), MAX_BLOCK_LIFT))
    blocks = tree.group
    tree.join_cells(GROUP_LIFT)

    # 2. A bound on the k-th distance of every point, from its own group of cells.
    placed = place_points(pts, tree, zc)
    bounded_schema = T.StructType([*(f for f in placed.schema.fields if f.name != "_group"), T.StructField("_block", T.IntegerType()),
                                   T.StructField("radius2", T.DoubleType())])
    block_of = spark.sparkContext.broadcast(blocks)

    def bound(table: pa.Table) -> pa.Table:
        X = np.column_stack([_col(table, c, "float64") for c in zc])
        rank = _col(table, "_krank", "int64")
        radius = np.full(len(X), np.inf)
        for s0 in range(0, len(X), BLOCK_ROWS):
            e = min(len(X), s0 + BLOCK_ROWS)
            radius[s0:e] = knn_block(X[s0:e], X, rank, k, self_cols=np.arange(s0, e))[1][:, k - 1]
        block = pa.array(block_of.value[_col(table, "_cell", "int64")], pa.int32())
        return table.drop_columns("_group").append_column("_block", block).append_column("radius2", pa.array(radius, pa.float64()))

    bounded = store(placed.groupBy("_group").applyInArrow(bound, bounded_schema))
    add_boxes(tree, bounded, zc)
    homes = np.unique(blocks[tree.dim < 0])
    if store_found is None:
        return search_blocks(bounded, bounded, tree, blocks, zc, k, 2 * len(homes))
    turns = np.array_split(homes, max(1, min(MAX_TURNS, len(homes) // BLOCKS_PER_TURN)))
    return reduce(DataFrame.unionByName, [
        store_found(search_blocks(bounded.where(F.col("_block").between(int(turn[0]), int(turn[-1]))), bounded, tree, blocks, zc, k,
                                  2 * len(turn)))
        for turn in turns])


def search_blocks(queries: DataFrame, points: DataFrame, tree: CellTree, blocks: np.ndarray, zc: Sequence[str], k: int,
                  tasks: int) -> DataFrame:
    """The k nearest other points of every query, see :data:`FOUND`.

    The queries are all points of some blocks. ``points`` have a ``_cell``, its ``_block`` and a ``radius2``
    that holds k others; ``blocks`` has the block of every cell. A query visits the other blocks within its
    radius; what it finds there goes to its own block, where the search ends.
    """
    shared = points.sparkSession.sparkContext.broadcast((tree, blocks))

    def visit(batches):
        for b in batches:
            cells, of = shared.value
            row, cell = cells.within(columns_of(b, zc), b.column("radius2").to_numpy() * (1 + 1e-9), np.full(b.num_rows, -1))
            home = of[b.column("_cell").to_numpy()]
            away = of[cell] != home[row]
            row, block = np.unique(np.column_stack([row[away], of[cell[away]]]), axis=0).T
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in b.columns), pa.array(home[row], pa.int32()),
                                              pa.array(block, pa.int32())], names=[*b.schema.names, "_home", "_block"])

    def nearest(rows: pa.Table) -> Nearest:
        return Nearest(k, columns_of(rows, zc), _col(rows, ROW_ID, "int64"), _col(rows, "radius2", "float64"))

    def look_around(batches):
        block, residents = None, []
        for at, turn, rows in pieces(batches):
            if at != block:
                block, residents = at, []
            if turn == 0:
                residents.append(rows)
                continue
            residents = [pa.concat_tables(residents)]
            found = nearest(rows)
            found.search(residents[0], zc, at)
            some = np.isfinite(found.d2)
            ends = pa.array(np.r_[0, np.cumsum(some.sum(axis=1))], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(c[some])) for c in (found.d2, found.rank, found.found)]
            yield from pa.table([rows["_home"], rows["_block"], rows[ROW_ID], *lists],
                                names=["_block", "_from", ROW_ID, "d2", "nbr_krank", "nbr_rid"]).filter(pa.array(some.any(axis=1))).to_batches()

    def finish(batches):
        block, parts = None, ([], [])
        for at, turn, rows in pieces(batches):
            if at != block and parts[0]:
                yield from finished(block, *parts)
                parts = ([], [])
            block = at
            parts[turn].append(rows)
        if parts[0]:
            yield from finished(block, *parts)

    def finished(block: int, residents: list[pa.Table], seen: list[pa.Table]) -> list[pa.RecordBatch]:
        around = pa.concat_tables(residents)
        found = nearest(around)
        if seen:
            found.add_seen(pa.concat_tables(seen))
        found.search(around, zc, block)
        return found.by_block(block).to_batches(max_chunksize=4 * BLOCK_ROWS)

    def with_column(df: DataFrame, *names: str) -> T.StructType:
        return T.StructType([*df.schema.fields, *(T.StructField(n, T.IntegerType()) for n in names)])

    resident = ["_block", ROW_ID, "_krank", "_cell", *zc]
    travellers = queries.select(ROW_ID, "_cell", "radius2", *zc)
    visitors = travellers.mapInArrow(visit, with_column(travellers, "_home", "_block")).drop("_cell")
    seen = in_turn(points.select(*resident), visitors, 2 * len(np.unique(blocks[tree.dim < 0])), "_cell").mapInArrow(
        look_around, "_block int, _from int, _rid long, d2 array<double>, nbr_krank array<long>, nbr_rid array<long>")
    return in_turn(queries.select(*resident, "radius2"), seen, tasks, "_cell").mapInArrow(finish, FOUND)


def in_turn(first: DataFrame, then: DataFrame, tasks: int, order: str) -> DataFrame:
    """The residents of a block come first, in order, and the others pass by in batches."""
    both = first.withColumn("_turn", F.lit(0)).unionByName(then.withColumn("_turn", F.lit(1)), allowMissingColumns=True)
    return both.repartition(tasks, "_block").sortWithinPartitions("_block", "_turn", order)


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """The rows of each ``_block`` and ``_turn``, in the order in which they come."""
    for b in batches:
        block, turn = b.column("_block").to_numpy(), b.column("_turn").to_numpy()
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (turn[1:] != turn[:-1])]) if b.num_rows else []
        for s0, e in zip(starts, [*starts[1:], b.num_rows]):
            yield int(block[s0]), int(turn[s0]), pa.Table.from_batches([b.slice(s0, e - s0)])


class Nearest:
    """The nearest points found so far for some queries, each within its own limit."""

    def __init__(self, k: int, points: np.ndarray, rid: np.ndarray, limit: np.ndarray):
        self.k, self.points, self.rid, self.limit = k, points, rid, limit.copy()
        shape = (len(rid), k)
        self.d2, self.rank, self.found = np.full(shape, np.inf), np.full(shape, -1), np.full(shape, -1)
        self.block = np.full(shape, -1, dtype="int32")

    def add(self, q: np.ndarray, d2: np.ndarray, rank: np.ndarray, rid: np.ndarray, block: np.ndarray) -> None:
        """Take what was found for the queries ``q``, each named once, in one ``block`` for each."""
        new = (d2, rank, rid, np.broadcast_to(block[:, None], d2.shape))
        both = [np.hstack(c) for c in zip((self.d2[q], self.rank[q], self.found[q], self.block[q]), new)]
        best = np.lexsort((both[1], both[0]), axis=-1)[:, :self.k]
        self.d2[q], self.rank[q], self.found[q], self.block[q] = (np.take_along_axis(c, best, axis=1) for c in both)
        self.limit[q] = np.minimum(self.limit[q], self.d2[q, -1])

    def add_seen(self, seen: pa.Table) -> None:
        """Take what the queries found elsewhere, as lists; a query can have several."""
        seen = seen.sort_by(ROW_ID).combine_chunks()
        order, rid = np.argsort(self.rid), _col(seen, ROW_ID, "int64")
        q = order[np.searchsorted(self.rid, rid, sorter=order)]
        first = np.flatnonzero(np.r_[True, rid[1:] != rid[:-1]])
        turn = np.arange(len(rid)) - np.repeat(first, np.diff(np.r_[first, len(rid)]))
        filled = np.arange(self.k) < pc.list_value_length(seen["d2"]).to_numpy()[:, None]
        wide = []
        for name, empty in (("d2", np.inf), ("nbr_krank", -1), ("nbr_rid", -1)):
            wide.append(np.full(filled.shape, empty))
            wide[-1][filled] = pc.list_flatten(seen[name]).to_numpy()
        wide.append(_col(seen, "_from", "int32"))
        for t in range(turn.max() + 1):
            self.add(q[turn == t], *(c[turn == t] for c in wide))

    def search(self, around: pa.Table, zc: Sequence[str], block: int) -> None:
        """Look through points of a block that are ordered by their cells."""
        cell, points = _col(around, "_cell", "int64"), columns_of(around, zc)
        rid, rank = _col(around, ROW_ID, "int64"), _col(around, "_krank", "int64")
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        for s0, e in zip(starts, [*starts[1:], len(cell)]):
            self.visit(points[s0:e], rid[s0:e], rank[s0:e], block)

    def visit(self, points: np.ndarray, rid: np.ndarray, rank: np.ndarray, block: int) -> None:
        gap = np.maximum(points.min(axis=0) - self.points, self.points - points.max(axis=0))
        np.maximum(gap, 0, out=gap)
        near = np.flatnonzero(np.einsum("ij,ij->i", gap, gap) <= self.limit * (1 + 1e-9))
        for s0 in range(0, len(near), BLOCK_ROWS):
            q = near[s0:s0 + BLOCK_ROWS]
            # One more than wanted, since a query may meet itself.
            at, d2 = knn_block(self.points[q], points, rank, self.k + 1, radius2=self.limit[q])
            d2[(at < 0) | (rid[at] == self.rid[q][:, None])] = np.inf
            some = np.isfinite(d2).any(axis=1)
            self.add(q[some], d2[some], rank[at[some]], rid[at[some]], np.full(some.sum(), block, dtype="int32"))

    def by_block(self, home: int) -> pa.Table:
        """What was found for all points of the block ``home``, as :data:`FOUND`."""
        distance, inside, order = np.sqrt(self.d2), self.block == home, np.argsort(self.rid)
        kdist, reach = distance[:, -1], np.zeros(distance.shape)
        reach[inside] = np.maximum(distance[inside], kdist[order[np.searchsorted(self.rid, self.found[inside], sorter=order)]])

        def rows(of: np.ndarray, block: np.ndarray, ends: np.ndarray, point: np.ndarray, at: np.ndarray) -> pa.Table:
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c))
                     for c in ((at + 1).astype("int16"), self.found[point, at], distance[point, at])]
            return pa.table([self.rid[of], np.full(len(of), home, "int32"), block.astype("int32"), kdist[of], reach.sum(axis=1)[of], *lists],
                            names=[c.split()[0] for c in FOUND.split(", ")])

        near = rows(np.arange(len(inside)), np.full(len(inside), home), np.r_[0, np.cumsum(inside.sum(axis=1))], *np.nonzero(inside))
        point, at = np.nonzero(~inside)
        block = self.block[point, at]
        sort = np.lexsort((at, block, point))
        point, at, block = point[sort], at[sort], block[sort]
        first = np.flatnonzero(np.r_[True, (point[1:] != point[:-1]) | (block[1:] != block[:-1])]) if len(point) else point
        return pa.concat_tables([near, rows(point[first], block[first], np.r_[first, len(point)], point, at)])


EDGE_SCHEMA = T.StructType([
    T.StructField(ROW_ID, T.LongType()), T.StructField("nbr_rid", T.LongType()),
    T.StructField("nbr_krank", T.LongType()), T.StructField("d2", T.DoubleType()),
])


def place_points(points: DataFrame, tree: CellTree, zc: Sequence[str]) -> DataFrame:
    """Add the ``_cell`` and ``_group`` of every point."""
    shared = points.sparkSession.sparkContext.broadcast(tree)
    schema = T.StructType([*points.schema.fields, T.StructField("_cell", T.IntegerType()), T.StructField("_group", T.IntegerType())])

    def place(batches):
        for b in batches:
            cell = shared.value.place(columns_of(b, zc))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell, pa.int32()), pa.array(shared.value.group[cell], pa.int32())],
                                             names=schema.names)

    return points.mapInArrow(place, schema)


def add_boxes(tree: CellTree, placed: DataFrame, zc: Sequence[str]) -> None:
    boxes = placed.groupBy("_cell").agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(zc)],
                                        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(zc)]).toPandas()
    tree.set_boxes(boxes["_cell"].to_numpy(), *(boxes[[f"{side}{i}" for i in range(len(zc))]].to_numpy(dtype="float64")
                                                for side in ("lo", "hi")))


def cells_within(queries: DataFrame, tree: CellTree, zc: Sequence[str]) -> DataFrame:
    """One row for each query and cell within its ``radius2``, but for the cells of the query's own ``_group``."""
    shared = queries.sparkSession.sparkContext.broadcast(tree)
    names = [ROW_ID, "radius2", *zc]
    schema = T.StructType([*(queries.schema[c] for c in names), T.StructField("_target", T.ArrayType(T.IntegerType()))])

    def targets(batches):
        for b in batches:
            row, cell = shared.value.within(columns_of(b, zc), b.column("radius2").to_numpy(zero_copy_only=False),
                                            b.column("_group").to_numpy(zero_copy_only=False))
            ends = np.searchsorted(row, np.arange(b.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in names), lists], names=[*names, "_target"])

    return (queries.select(*names, "_group").mapInArrow(targets, schema)
            .select(*names, F.explode("_target").alias("_cell")))


def search_cells(visits: DataFrame, pts: DataFrame, zc: Sequence[str], k: int) -> DataFrame:
    """Up to k nearest points of the visited cell for every visit (a query, its ``radius2`` and a ``_cell``)."""
    visits = visits.persist()
    if log.isEnabledFor(logging.DEBUG):
        t0 = time.time()
        log.debug("knn: %d cell visits in %.1fs", visits.count(), time.time() - t0)
    load = visits.groupBy("_cell").agg(F.count(F.lit(1)).alias("q"))
    chunks = load.select("_cell", F.greatest(F.lit(1), F.ceil(F.col("q") / MAX_QUERIES_PER_GROUP)).cast("int")
                         .alias("_chunks"))
    chunks = F.broadcast(chunks)
    queries = (visits.join(chunks, "_cell", "inner")
               .withColumn("_chunk", F.pmod(F.xxhash64(ROW_ID), F.col("_chunks")).cast("int"))
               .drop("_chunks"))
    targets_pts = (pts.join(chunks, "_cell", "inner")
                   .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
                   .drop("_chunks"))
    names = EDGE_SCHEMA.names

    def search(qt: pa.Table, ct: pa.Table) -> pa.Table:
        if qt.num_rows == 0 or ct.num_rows == 0:
            return pa.Table.from_arrays([pa.array([], type=pa.int64()), pa.array([], type=pa.int64()),
                                         pa.array([], type=pa.int64()), pa.array([], type=pa.float64())],
                                        names=names)
        Q = np.column_stack([_col(qt, c, "float64") for c in zc])
        C = np.column_stack([_col(ct, c, "float64") for c in zc])
        rids = _col(ct, ROW_ID, "int64")
        rank = _col(ct, "_krank", "int64")
        r2 = _col(qt, "radius2", "float64")
        qrid = _col(qt, ROW_ID, "int64")
        out_q, out_r, out_k, out_d = [], [], [], []
        for s0 in range(0, len(Q), BLOCK_ROWS):
            e = min(len(Q), s0 + BLOCK_ROWS)
            idx, dd = knn_block(Q[s0:e], C, rank, k, radius2=r2[s0:e])
            rr, cc = np.nonzero(idx >= 0)
            out_q.append(qrid[s0 + rr])
            out_r.append(rids[idx[rr, cc]])
            out_k.append(rank[idx[rr, cc]])
            out_d.append(dd[rr, cc])
        return pa.Table.from_arrays([pa.array(np.concatenate(out_q)), pa.array(np.concatenate(out_r)),
                                     pa.array(np.concatenate(out_k)), pa.array(np.concatenate(out_d))],
                                    names=names)

    return (queries.groupBy("_cell", "_chunk")
            .cogroup(targets_pts.groupBy("_cell", "_chunk"))
            .applyInArrow(search, EDGE_SCHEMA))


def nearest_stored(queries: DataFrame, stored: DataFrame, tree: CellTree, zc: Sequence[str], k: int) -> DataFrame:
    """The k nearest stored points of every query: ``(_rid, rank, nbr_rid, distance)``; queries don't see each other.

    ``stored`` holds placed points with their ``_krank``. A query looks into its
    own cell first, and then into the others within the distance found there.
    """
    stored = stored.select(ROW_ID, "_krank", "_cell", *zc)
    placed = place_points(queries.select(ROW_ID, *zc), tree, zc).checkpoint()
    own = search_cells(placed.select(ROW_ID, F.lit(float("inf")).alias("radius2"), *zc, "_cell"), stored, zc, k).checkpoint()
    radius = own.groupBy(ROW_ID).agg(F.when(F.count("*") == k, F.max("d2")).alias("radius2"))
    around = placed.join(radius, ROW_ID, "left").select(
        ROW_ID, F.coalesce("radius2", F.lit(float("inf"))).alias("radius2"), *zc, F.col("_cell").alias("_group"))
    found = own.unionByName(search_cells(cells_within(around, tree, zc), stored, zc, k))
    best = found.groupBy(ROW_ID).agg(F.slice(F.array_sort(F.collect_list(F.struct("d2", "nbr_krank", "nbr_rid"))), 1, k).alias("c"))
    return best.select(ROW_ID, F.posexplode("c").alias("pos", "c")).select(
        ROW_ID, (F.col("pos") + 1).cast("int").alias("rank"), "c.nbr_rid", F.sqrt("c.d2").alias("distance"))


def knn(df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int = 20, seed: int = 42) -> DataFrame:
    """Each row's k nearest other rows in the median-imputed, standardised features.

    Output rows: ``(key, neighbour_id, rank, distance)`` with ``key`` named as
    ``key_col``.
    """
    base = df if ROW_ID in df.columns else with_row_ids(df)
    feats, z_cols = impute_and_standardize(base.select(ROW_ID, key_col, *feature_cols), feature_cols,
                                           prefix="_kz_")
    edges = knn_edges(feats, key_col, z_cols, k=k, seed=seed)
    keys = base.select(ROW_ID, key_col)
    nbr = base.select(F.col(ROW_ID).alias("nbr_rid"), F.col(key_col).alias("neighbour_id"))
    return (edges.join(keys, ROW_ID, "inner").join(nbr, "nbr_rid", "inner")
            .select(F.col(key_col), "neighbour_id", "rank", "distance"))


def densities(edges: DataFrame, k: int) -> DataFrame:
    """``(_rid, kdist, lrd)``: distance to the k-th neighbour and local reachability density.

    reach(p, o) = max(kdist(o), d(p, o)) and lrd(p) = 1 / (mean reach + 1e-10).
    """
    kdist = edges.where(F.col("rank") == k).select(F.col(ROW_ID).alias("nbr_rid"), F.col("distance").alias("kdist"))
    reach = edges.join(kdist, "nbr_rid", "inner").withColumn("reach", F.greatest("kdist", "distance"))
    return reach.groupBy(ROW_ID).agg(F.max(F.when(F.col("rank") == k, F.col("distance"))).alias("kdist"),
                                     (F.lit(1.0) / (F.avg("reach") + F.lit(1e-10))).alias("lrd"))


def lof_from_edges(edges: DataFrame, k: int, lrd: DataFrame | None = None) -> DataFrame:
    """Raw LOF per row from its k-neighbour edges: the mean neighbour lrd over the row's own, see :func:`densities`."""
    if lrd is None:
        lrd = densities(edges, k).persist()
    nbr_lrd = edges.join(lrd.select(F.col(ROW_ID).alias("nbr_rid"), F.col("lrd").alias("nbr_lrd")), "nbr_rid")
    mean_nbr = nbr_lrd.groupBy(ROW_ID).agg(F.avg("nbr_lrd").alias("mean_nbr_lrd"))
    return mean_nbr.join(lrd, ROW_ID).select(ROW_ID, (F.col("mean_nbr_lrd") / F.col("lrd")).alias("lof_raw"))


def lof_raw(df: DataFrame, key_col: str, feature_cols: Sequence[str], n_neighbors: int = 20,
            seed: int = 42) -> DataFrame:
    """``(_rid, lof_raw)`` for every row of ``df``, which must carry ``_rid``."""
    feats, z_cols = impute_and_standardize(df, feature_cols, prefix="_lz_")
    n = df.count()
    k = min(n_neighbors, n - 1)
    if k <= 0:
        return df.select(ROW_ID, F.lit(1.0).alias("lof_raw"))
    away = F.when(F.col("_block") != F.col("_home"), F.col("distance")).alias("distance")
    with stored_for_now(df.sparkSession) as store:
        found = nearest_by_block(feats, key_col, z_cols, k=n_neighbors, seed=seed, store=store, store_found=lambda part: store(
            part.select(ROW_ID, "_home", "_block", "kdist", "reach", "nbr_rid", away)))
        return stored(lof_by_block(found, k, store))


def lof_by_block(found: DataFrame, k: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Raw LOF per row from its neighbours by block (:data:`FOUND`), as :func:`lof_from_edges` has it.

    A row asks each block for all neighbours there at once. Most rows have
    theirs in few blocks, so far fewer rows move than there are neighbours.
    """
    home = F.col("_block") == F.col("_home")
    reach = add_up(found.where(home).select(ROW_ID, "_block", F.col("kdist").alias("value"), F.col("reach").alias("total")),
                   found.where(~home).select(ROW_ID, "_block", "nbr_rid", "distance"))
    lrd = reach.groupBy(ROW_ID).agg(F.max("_block").alias("_block"), (1 / (F.sum("total") / k + F.lit(1e-10))).alias("value"))
    around = add_up(store(lrd).withColumn("total", F.lit(0.0)), found.where(F.size("nbr_rid") > 0).select(ROW_ID, "_block", "nbr_rid"))
    return around.groupBy(ROW_ID).agg((F.sum("total") / k / F.max("value")).alias("lof_raw"))


def add_up(residents: DataFrame, asked: DataFrame) -> DataFrame:
    """The residents of all blocks, and for each row of ``asked`` the ``total`` of its neighbours' values in the block.

    If ``asked`` has distances, a neighbour counts with its distance where that is larger.
    """
    wanted = [ROW_ID, "_block", "value", "total"]

    def look_up(batches):
        block, known = None, []
        for at, turn, rows in pieces(batches):
            if at != block:
                block, known = at, []
            if turn == 0:
                known.append(rows.select([ROW_ID, "value"]))
                yield from rows.select(wanted).to_batches()
                continue
            known = [pa.concat_tables(known).combine_chunks()]
            lists = rows["nbr_rid"].combine_chunks()
            value = _col(known[0], "value", "float64")[np.searchsorted(_col(known[0], ROW_ID, "int64"), lists.flatten().to_numpy())]
            if "distance" in rows.column_names:
                value = np.maximum(value, rows["distance"].combine_chunks().flatten().to_numpy())
            total = np.add.reduceat(value, np.r_[0, np.cumsum(lists.value_lengths().to_numpy())[:-1]])
            nothing = pa.nulls(len(total), pa.float64())
            yield pa.RecordBatch.from_arrays([rows[ROW_ID].combine_chunks(), pa.nulls(len(total), pa.int32()), nothing, pa.array(total)], names=wanted)

    tasks = int(residents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_turn(residents, asked, tasks, ROW_ID).mapInArrow(look_up, "_rid long, _block int, value double, total double")


def lof(df: DataFrame, key_col: str, feature_cols: Sequence[str], contamination: float = 0.05,
        n_neighbors: int = 20, seed: int = 42) -> DataFrame:
    """Append ``lof_raw``, ``lof_flag`` and ``lof_score`` to every row.

    Rows are matched back by a row id, so repeated rows keep their own scores.
    """
    base = df if ROW_ID in df.columns else with_row_ids(df)
    raw = lof_raw(base.select(ROW_ID, key_col, *feature_cols), key_col, feature_cols, n_neighbors, seed)
    out = base.join(raw, ROW_ID, "left").persist()
    scored = finish_model_scores(out, "lof_raw", "lof", contamination)
    return scored if ROW_ID in df.columns else scored.drop(ROW_ID)
