"""Connected components of a graph that is too large for one machine.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020)
with a combiner. In each iteration, tasks find the local components of each chunk of edges and map their nodes to the
member with the lowest hash; a node in several chunks takes the lowest-hash candidate. This merges a constant
fraction of the nodes regardless of topology, and far more when related edges are co-located. The iteration count
thus grows with the logarithm of the largest component's size, not its diameter, and each iteration shrinks the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from rentloom.operators.joins import lookup_join
from rentloom.session import checkpoint, scratch_table

# Approximate number of edges a task processes at a time, regardless of partition size.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame, in_python: bool = True) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    With ``in_python=False``, the combiner is skipped: only built-in operators are used, but more iterations are needed.
    """
    contract = _contract_by_chunk if in_python else _contract_two_hops
    edges = scratch_table(
        edges.select(col("a").cast("bigint"), col("b").cast("bigint"))
    )
    mappings = []
    while not edges.isEmpty():
        mapping = scratch_table(contract(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint, other in (("a", "b"), ("b", "a")):
            relabelled = lookup_join(
                edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                [other],
                "inner",
            )
            edges = relabelled.select(col("component").alias(endpoint), other)
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = scratch_table(canonical_edges.where(col("a") != col("b")).distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], ["node"]
        )
        labels = checkpoint(
            labels.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def with_components(
    nodes: DataFrame, node: str, edges: DataFrame, **aggs: Column
) -> DataFrame:
    """Add the aggregates ``aggs``, computed per connected component, to each row of ``nodes``.

    ``node`` names the id column that ``edges`` references. A row without edges forms a singleton component.
    """
    labels = connected_components(edges).withColumnRenamed("node", node)
    members = checkpoint(
        nodes.join(labels, node, "left").withColumn(
            "component", coalesce("component", node)
        )
    )
    summaries = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return lookup_join(
        members, checkpoint(summaries), ["component"], [node], "inner"
    ).select(*nodes.columns, *aggs)


def _hash_node(node: str, seed: int) -> Column:
    # This hash is one-to-one on 64-bit integers, so it also uniquely identifies the node.
    return xxhash64(lit(seed), node)


def _pick_min_hash_component(candidates: DataFrame, seed: int) -> DataFrame:
    return candidates.groupBy("node").agg(
        min_by("offer", _hash_node("offer", seed)).alias("component")
    )


def _contract_by_chunk(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node connected to it within any chunk of edges."""
    chunk_size = EDGES_PER_CHUNK

    def find_local_components(arrays: list[np.ndarray]) -> pa.RecordBatch:
        endpoints, hashes = np.split(np.hstack(arrays), 2)
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (a, b) = endpoints.ravel()[first_indices], node_indices.reshape(
            endpoints.shape
        )
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "offer": nodes[root]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_buffered = [], 0
        for batch in batches:
            chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
            n_buffered += batch.num_rows
            if n_buffered >= chunk_size:
                yield find_local_components(chunk)
                chunk, n_buffered = [], 0
        if chunk:
            yield find_local_components(chunk)

    hashed = edges.select("a", "b", _hash_node("a", seed), _hash_node("b", seed))
    return _pick_min_hash_component(
        hashed.mapInArrow(process_partition, "node bigint, offer bigint"), seed
    )


def _contract_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash ``component`` within two hops, collapsing a star graph in one iteration."""
    arcs = edges.selectExpr(
        "inline(array(struct(a AS node, b AS offer), struct(b AS node, a AS offer)))"
    )
    one_hop = scratch_table(
        _pick_min_hash_component(arcs.union(arcs.select("node", "node")), seed)
    ).toDF("offer", "further")
    two_hop = lookup_join(arcs, one_hop, ["offer"], ["node"], "inner")
    return _pick_min_hash_component(
        two_hop.select("node", col("further").alias("offer")), seed
    )
