"""Cells of nearby points: a split tree whose size follows the number of points.

The upper levels come from one bounded sample. Regions that need more levels are
split further by tasks of their own, each from a sample of its region, so only
splits, never points, come together. Looking for the cells within a distance
goes down from the root and leaves out every branch whose box is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_LEVELS = 10
TOP_SAMPLE = 50_000
SAMPLE_PER_CELL = 48
ROWS_AT_ONCE = 2_048


@dataclass
class CellTree:
    """Nodes as arrays, parents before children. A node without a split is a cell, known by its place here."""

    dim: np.ndarray     # dimension that the node splits, -1 in a cell
    value: np.ndarray   # points below it go left
    left: np.ndarray
    right: np.ndarray
    group: np.ndarray | None = None  # of each cell, the node a few levels up that holds its neighbours
    low: np.ndarray | None = None    # box around the points of each node; empty nodes are infinitely far
    high: np.ndarray | None = None

    @classmethod
    def split(cls, points: np.ndarray, depth: int) -> CellTree:
        """Halve the points ``depth`` times at the median of the dimension in which most of them lie widest apart."""
        nodes: list[list] = []

        def grow(part: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, -1, -1])
            spread = part.max(axis=0) - part.min(axis=0) if len(part) > 1 else np.zeros(1)
            if level < depth and spread.max() > 0:
                # The middle half of the points decides. By their whole range, a few far points
                # would have one dimension cut into thin slices that every search has to cross.
                middle = np.subtract(*np.percentile(part, [75, 25], axis=0))
                dim = int(np.argmax(middle if middle.max() > 0 else spread))
                column = part[:, dim]
                median = float(np.median(column))
                values = [median, *column[column > median].min(keepdims=True)] if (column > median).any() else [median]
                value = float(min(values, key=lambda v: abs((column < v).mean() - 0.5)))
                below = column < value
                nodes[at] = [dim, value, grow(part[below], level + 1), grow(part[~below], level + 1)]
            return at

        grow(points, 0)
        return cls(*(np.array(c, dtype=t) for c, t in zip(zip(*nodes), (np.int32, np.float64, np.int32, np.int32))))

    def graft(self, cell: int, part: CellTree) -> None:
        """Put another tree in the place of a cell."""
        shift = len(self.dim) - 1  # its root takes the place of the cell, the others follow at the end

        def moved(nodes: np.ndarray) -> np.ndarray:
            return np.where(nodes >= 0, nodes + shift, -1)

        new = (part.dim, part.value, moved(part.left), moved(part.right))
        for name, values in zip(("dim", "value", "left", "right"), new):
            own = getattr(self, name)
            own[cell] = values[0]
            setattr(self, name, np.concatenate([own, values[1:]]).astype(own.dtype))

    def join_cells(self, lift: int) -> None:
        """Set :attr:`group` to the highest node above each cell with at most ``lift`` levels below it."""
        height = np.zeros(len(self.dim), dtype=np.int32)
        self.group = np.full(len(self.dim), -1, dtype=np.int32)
        for i in np.flatnonzero(self.dim >= 0)[::-1]:
            height[i] = 1 + max(height[self.left[i]], height[self.right[i]])
        for i in range(len(self.dim)):
            if self.group[i] < 0 and height[i] <= lift:
                self.group[i] = i
            if self.dim[i] >= 0:
                self.group[[self.left[i], self.right[i]]] = self.group[i]

    def set_boxes(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take the boxes around the points of the cells, and join them upward."""
        self.low = np.full((len(self.dim), low.shape[1]), np.inf)
        self.high = np.full((len(self.dim), low.shape[1]), -np.inf)
        self.low[cells], self.high[cells] = low, high
        for i in np.flatnonzero(self.dim >= 0)[::-1]:
            self.low[i] = np.minimum(self.low[self.left[i]], self.low[self.right[i]])
            self.high[i] = np.maximum(self.high[self.left[i]], self.high[self.right[i]])

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point."""
        at = np.zeros(len(points), dtype=np.int64)
        moving = np.arange(len(points)) if self.dim[0] >= 0 else np.empty(0, np.int64)
        while len(moving):
            node = at[moving]
            below = points[moving, self.dim[node]] < self.value[node]
            at[moving] = np.where(below, self.left[node], self.right[node])
            moving = moving[self.dim[at[moving]] >= 0]
        return at

    def within(self, points: np.ndarray, radius2: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, cell) for all cells whose box is within the squared radius, without those below the node ``skip``."""
        found = []
        for start in range(0, len(points), ROWS_AT_ONCE):
            row = np.arange(start, min(start + ROWS_AT_ONCE, len(points)))
            node = np.zeros(len(row), dtype=np.int64)
            while len(row):
                near = points[row]
                gap = np.maximum(self.low[node] - near, near - self.high[node])
                np.maximum(gap, 0, out=gap)
                keep = (np.einsum("ij,ij->i", gap, gap) <= radius2[row]) & (node != skip[row]) & (self.low[node, 0] < np.inf)
                row, node = row[keep], node[keep]
                cell = self.dim[node] < 0
                found.append((row[cell], node[cell]))
                row, node = row[~cell], node[~cell]
                row, node = np.concatenate([row, row]), np.concatenate([self.left[node], self.right[node]])
        rows, cells = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def columns_of(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch)
                            else batch.column(c).to_numpy() for c in names]).astype("float64", copy=False)


def fit_cells(points: DataFrame, columns: Sequence[str], rows: int, cell_size: int, key: str, seed: int) -> CellTree:
    """A tree with about ``rows / cell_size`` cells; ``key`` names the column whose hash chooses the samples."""
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / cell_size))))
    names = list(columns)

    def sample(wanted: int) -> DataFrame:
        share = min(1.0, wanted / max(rows, 1))
        return points.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))).select(*names)

    top = sample(TOP_SAMPLE).toPandas().to_numpy(dtype="float64")
    tree = CellTree.split(top if len(top) else np.zeros((1, len(names))), min(depth, TOP_LEVELS))
    if depth <= TOP_LEVELS:
        return tree

    def region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("region", pa.array(tree.place(columns_of(batch, names)), pa.int32()))

    def split(table: pa.Table) -> pa.Table:
        part = CellTree.split(columns_of(table, names), depth - TOP_LEVELS)
        return pa.table({"region": table["region"][:1], **{n: pa.array([getattr(part, n)]) for n in ("dim", "value", "left", "right")}})

    placed = sample(SAMPLE_PER_CELL << depth).mapInArrow(region, ", ".join([*(f"`{c}` double" for c in names), "region int"]))
    parts = placed.groupBy("region").applyInArrow(
        split, "region int, dim array<int>, value array<double>, left array<int>, right array<int>").toPandas()
    for part in parts.sort_values("region").itertuples():
        tree.graft(part.region, CellTree(*(np.asarray(c) for c in (part.dim, part.value, part.left, part.right))))
    return tree
