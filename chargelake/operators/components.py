"""Connected components of a graph of any size and topology.

Implements the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in few iterations even on long chains. Between iterations, each task also contracts
the edges in its own partition, which resolves most small components immediately. The edges of a high-degree node
are only ever aggregated or joined.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import join_null_safe
from chargelake.runtime import materialize, materialize_to_scratch

EDGES_PER_CONTRACTION = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each node to the smallest node in its component, given a two-column edge list.

    Returns ``node`` and ``component`` columns. The smallest node of each component has no row of its own.
    """
    directed_edges = _orient_edges(edges.toDF("node", "parent"))
    while True:
        directed_edges = materialize_to_scratch(
            _contract_locally(directed_edges.distinct(), edges_per_contraction)
        )
        if _is_star_forest(directed_edges):
            return directed_edges.withColumnRenamed("parent", "component").distinct()
        directed_edges = _small_star(materialize(_large_star(directed_edges)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct every edge from its larger node to its smaller node."""
    return edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    joined = join_null_safe(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined = join_null_safe(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    assignments = edges.union(edges.selectExpr("parent AS node", "parent"))
    return assignments.distinct().groupBy("node").count().filter("count > 1").isEmpty()


def _contract_locally(edges: DataFrame, edges_per_contraction: int) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""

    def build_stars(chunk: pa.Table) -> pa.Table:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(chunk[column], nodes).to_numpy()
                for column in ("node", "parent")
            ]
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def contract_partition(batches):
        buffer, n_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_contraction):
                buffer.append(batch.slice(start, edges_per_contraction))
                n_buffered += buffer[-1].num_rows
                if n_buffered >= edges_per_contraction:
                    yield from build_stars(pa.Table.from_batches(buffer)).to_batches()
                    buffer, n_buffered = [], 0
        if buffer:
            yield from build_stars(pa.Table.from_batches(buffer)).to_batches()

    return edges.mapInArrow(contract_partition, edges.schema)
