"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from watchmill.operators.graph import connected_components
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``links`` is a materialized edge list ``(a, b)``. The smallest node of each component has no
    output row. Edges are hash-partitioned on the whole pair, not by node, into one group per
    shuffle partition, or more if needed to limit each group to about ``links_per_task`` edges. Each
    group is contracted to star graphs in memory, and the stars are then merged with joins.
    """
    num_groups = max(
        links.count() // links_per_task + 1, get_shuffle_partitions(links.sparkSession)
    )
    star_edges = materialize(
        links.select("a", "b", pmod(xxhash64("a", "b"), lit(num_groups)).alias("group"))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(_contract_edges, "node bigint, component bigint")
    )
    return connected_components(star_edges.toDF("a", "b"))


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, edges = np.unique(endpoints.ravel(), return_inverse=True)
    edges = edges.reshape(endpoints.shape)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[root]
    return pa.table({"node": nodes[is_non_root], "component": nodes[root][is_non_root]})
