"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import HotKeys, salted_join
from starsift.sources.workspace import materialize_counted


def connected_components(
    edge_list: DataFrame, max_in_memory_edges: int = 0
) -> DataFrame:
    """Find the connected components of a two-column edge list. Returns ``node`` and ``component``.

    A component's id is the id of one of its nodes. Nodes with only self-loops are omitted.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    This shrinks any graph, including chains, by a constant factor on average, so the number of
    iterations is logarithmic and each processes less data than the last. Once at most
    ``max_in_memory_edges`` edges remain, a single task finishes the contraction in memory.
    """
    pairs = edge_list.toDF("node", "neighbour")
    edges, edge_count = _materialize_edges(
        pairs.unionByName(pairs.toDF("neighbour", "node"))
    )
    contractions = []
    while edge_count > max_in_memory_edges:
        seed = len(contractions)
        representative = F.least(
            F.min(_hash_order_key("neighbour", seed)), _hash_order_key("node", seed)
        )
        node_mapping = edges.groupBy("node").agg(
            representative["id"].alias("component")
        )
        contractions.append((node_mapping, edge_count))

        # Edges are stored in both directions, so both endpoint columns have the same hot keys.
        hot_keys = HotKeys.find(edges, ["node"], row_count=edge_count)
        for _ in range(2):
            edges = (
                hot_keys.join(edges, node_mapping)
                .select("neighbour", "component")
                .toDF("node", "neighbour")
            )
        edges, edge_count = _materialize_edges(edges)

    labels = (_contract_in_memory(edges) if edge_count else edges.limit(0)).toDF(
        "node", "component"
    )
    for node_mapping, edge_count in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = salted_join(
            node_mapping, final_labels, ["component"], "left", row_count=edge_count
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _contract_in_memory(edges: DataFrame) -> DataFrame:
    """Contract a small graph in a single task, returning one edge from each node to its component's root."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["node"].chunks, *table["neighbour"].chunks]
        ).dictionary_encode()
        node, neighbour = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(endpoints.dictionary))
        while (root[node] != root[neighbour]).any():
            np.minimum.at(root, root[node], root[neighbour])
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "neighbour": endpoints.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(contract, edges.schema)


def _hash_order_key(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("id")
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_counted(
        edges.filter(F.col("node") != F.col("neighbour")).distinct(), "edges"
    )
