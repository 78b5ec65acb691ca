"""Compute connected components by iterative, block-wise graph contraction.

The edges are split into blocks of bounded size, and each task contracts its blocks into trees. A
node that appears in several blocks connects their trees. These cross-block edges form a smaller
graph, which is contracted recursively. Roots are chosen at random, so each level removes a constant
fraction of the nodes, even on a long chain. Every level is materialized, so losing an executor
requires recomputing at most one level.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.shuffles import salted_join, store
from windrow.llm.words import mix64

LINKS_PER_BLOCK = 2**20


def find_connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Return each ``node`` in the graph with the ``root`` that identifies its connected component.

    ``links`` is an undirected edge list with two columns of 64-bit node IDs, in any order.
    """
    with store(links, "links") as stored_edges:
        num_blocks = max(math.ceil(stored_edges.measures["rows"] / LINKS_PER_BLOCK), 1)
        contract_partition = partial(
            _contract_edges, level=level, limit=LINKS_PER_BLOCK
        )
        schema = "node BIGINT, root BIGINT, rank BIGINT"
        local_trees = store(
            stored_edges.rows.coalesce(num_blocks).mapInArrow(
                contract_partition, schema
            ),
            "trees",
        )
    if num_blocks == 1:
        return local_trees.rows.drop("rank")

    with local_trees:
        min_rank_roots_df = local_trees.rows.groupBy("node").agg(
            F.min_by("root", "rank").alias("first")
        )
        joined_df = salted_join(
            local_trees.rows, min_rank_roots_df, ["node"], spread_by=["root"]
        )
        cross_block_edges_df = (
            joined_df.filter(F.col("root") != F.col("first"))
            .select("root", "first")
            .distinct()
        )
        global_roots_df = find_connected_components(
            cross_block_edges_df, level + 1
        ).toDF("first", "root")
        node_roots_df = salted_join(
            min_rank_roots_df, global_roots_df, ["first"], "left", spread_by=["node"]
        )
        return store(
            node_roots_df.select("node", F.coalesce("root", "first").alias("root")),
            "roots",
        ).rows


def _contract_edges(
    batches: Iterable[pa.RecordBatch], level: int, limit: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges > limit:
            yield _find_local_roots(np.hstack(edge_buffer), level)
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _find_local_roots(np.hstack(edge_buffer), level)


def _find_local_roots(links: np.ndarray, level: int) -> pa.RecordBatch:
    """Map each node to its local root, the minimum-rank node reachable within the block."""
    endpoint_hashes = mix64(mix64(links.view(np.uint64)) + np.uint64(level)).view(
        np.int64
    )
    ranks, first_indices, endpoints = np.unique(
        endpoint_hashes.ravel(), return_index=True, return_inverse=True
    )
    nodes = links.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ranks))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
    )
