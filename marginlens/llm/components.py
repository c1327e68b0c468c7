"""Distributed connected components using iterative graph contraction.

Each task first reduces its local edges to star graphs. Every node then takes its smallest
neighbour as its parent, the resulting trees are flattened, and edges between different trees carry
over to the next iteration. Every two iterations at least halve the number of nodes with edges.
High-degree nodes are only aggregated, or shuffled where Spark can split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from marginlens.llm import batches
from marginlens.sources import scratch

_BATCHES_PER_CHUNK = 100


@dataclass(frozen=True)
class ConnectedComponents:
    """Maps each non-root `node` to the smallest node (`root`) reachable via the edges so far."""

    roots: DataFrame | None = None

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set `output_col` to the component id of `node_col`. Isolated nodes use their own id."""
        if self.roots is None:
            return df.withColumn(output_col, col(node_col))
        joined = df.join(self.roots.toDF(node_col, "_root"), node_col, "left")
        return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")

    def merged(self, links: DataFrame) -> Self:
        """Return the components after adding the edges (`a`, `b`) in `links`."""
        merged = self
        links = self._between_components(links)
        while not links.isEmpty():
            parents = links.groupBy(col("b").alias("node")).agg(
                F.min("a").alias("root")
            )
            contraction = type(self)(_compress_paths(parents))
            merged = merged._followed_by(contraction)
            links = contraction._between_components(links)
        return merged

    def _between_components(self, links: DataFrame) -> DataFrame:
        edges = self.label(self.label(links, "a", "a"), "b", "b").filter("a <> b")
        ordered = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        rebalanced = ordered.hint("rebalance", "a")
        return scratch.stage(
            batches.map_batches(rebalanced, _to_star_edges, "a long, b long")
        )

    def _followed_by(self, contraction: Self) -> Self:
        if self.roots is None:
            return contraction
        relabeled = contraction.label(self.roots, "root", "root")
        return type(self)(scratch.stage(contraction.roots.unionByName(relabeled)))


def find_min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> np.ndarray:
    """Return the smallest id reachable from each row, then each column, of a bipartite graph."""
    row_roots = row_ids.copy()
    column_roots = column_ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.arange(len(row_ids)) == unvisited.argmax()
        rows = frontier.copy()
        columns = np.zeros(len(column_ids), bool)
        while frontier.any():
            reached = adjacency[frontier].any(axis=0) & ~columns
            frontier = adjacency[:, reached].any(axis=1) & ~rows
            rows, columns = rows | frontier, columns | reached
        row_roots[rows] = column_roots[columns] = min(
            *row_ids[rows], *column_ids[columns]
        )
        unvisited &= ~rows
    return np.concatenate([row_roots, column_roots])


def _to_star_edges(links: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    """Reduce each chunk of edges to one edge per node `b`, to its smallest reachable node `a`."""
    while chunk := list(islice(links, _BATCHES_PER_CHUNK)):
        endpoints = np.array(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while np.not_equal(*roots[endpoints]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_leaf = nodes[roots] != nodes
        yield [nodes[roots][is_leaf], nodes[is_leaf]]


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point each `node` at its root using pointer jumping, halving the depth on each pass."""
    forest = scratch.stage(forest)
    while True:
        with_grandparent = forest.join(forest.toDF("root", "above"), "root", "left")
        if with_grandparent.filter("above IS NOT NULL").isEmpty():
            return forest
        forest = scratch.stage(
            with_grandparent.select("node", coalesce("above", "root").alias("root"))
        )
