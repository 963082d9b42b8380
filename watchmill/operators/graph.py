"""Path resolution and connected components over edge tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from watchmill.functions.expressions import null_to_zero
from watchmill.operators.lookup import Lookup
from watchmill.workspace import materialize_with_metrics


def resolve_terminal_nodes(edges: DataFrame) -> Lookup:
    """Follow edges from ``node`` to ``target`` until reaching a node with no outgoing edge.

    Each node must have at most one outgoing edge. The result is keyed by ``node`` and holds the
    terminal ``target`` and the number of ``hops`` to it. This uses pointer jumping: each self-join
    doubles the distance covered, so a path of a million edges takes about twenty iterations.
    """
    paths = Lookup(
        edges.select("node", "target", lit(1).cast("long").alias("hops")), "node"
    )
    hop_limit = 1
    while paths.row_count:
        joined = paths.attach(
            paths.rows,
            "target",
            names={"target": "next", "hops": "next_hops"},
            stored=True,
        )
        extended = joined.select(
            "node",
            coalesce("next", "target").alias("target"),
            (col("hops") + null_to_zero("next_hops")).alias("hops"),
        )
        paths = Lookup(extended, "node", longest=F.max("hops"))
        hop_limit *= 2
        if paths.measures["longest"] < hop_limit:
            break
        if hop_limit > paths.row_count:
            raise ValueError("The links form a cycle")
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the smallest node in its component.

    The result has the columns ``node`` and ``component``, and omits each component's smallest node.

    In each iteration every node points to its smallest neighbour, if that is smaller than itself,
    and the resulting trees are contracted to their roots. The number of nodes that still have an
    edge at least halves every two iterations, regardless of path length, and no step collects a
    node's adjacency list.
    """
    merges = [edges.select(col("a").alias("node"), col("b").alias("target")).limit(0)]
    while True:
        directed = edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("node"), least("a", "b").alias("target")
        )
        directed, metrics = materialize_with_metrics(
            directed.distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            break
        roots = resolve_terminal_nodes(
            directed.groupBy("node").agg(F.min("target").alias("target"))
        )
        merges.append(roots.rows.select("node", "target"))
        with_node_root = roots.attach(
            directed, "node", names={"target": "a"}, stored=True
        )
        with_both_roots = roots.attach(with_node_root, "target", names={"target": "b"})
        edges = with_both_roots.select("a", coalesce("b", "target").alias("b"))
    final_roots = resolve_terminal_nodes(reduce(DataFrame.unionByName, merges))
    return final_roots.rows.select("node", col("target").alias("component"))
