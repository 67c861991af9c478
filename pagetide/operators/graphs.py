"""Graph algorithms whose iteration count is logarithmic in the number of hops.

Every iteration is materialized in the shared scratch folder, so query plans stay short and a lost executor
costs at most the current iteration.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.skew import salted_join
from pagetide.schemas import LONG, struct_of
from pagetide.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges (``a``, ``b``) with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the nearby node with the lowest hash, and the edges
    left between merged nodes form the next graph, which is smaller by a constant factor.
    """
    labels_by_iteration = []
    edges = materialize(edges.select("a", "b"), "links")
    for iteration in itertools.count():
        labels = materialize(_compute_local_labels(edges, iteration), "merges")
        labels_by_iteration.append(labels)
        edges = materialize(_contract_edges(edges, labels), "links")
        if edges.isEmpty():
            break
    return reduce(_propagate_labels, reversed(labels_by_iteration))


def resolve_chains(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Resolve every node to the final target of its chain by pointer jumping.

    ``edges`` has one row per ``group_cols`` and ``node``. Its ``target`` is another node in the group, unless
    ``is_final`` marks it as the end of the chain. The result has the same rows with the chain's final
    ``target`` and the number of ``hops`` to it; ``is_final`` stays false if the chain leads into a cycle.

    Each iteration replaces a target with that target's target, doubling the distance covered. Any unresolved
    acyclic chain has a node close enough to resolve in the next iteration, so an iteration that resolves
    nothing leaves only chains with cycles. A resolved node that no unresolved node references is never
    needed again, so it is pruned from later iterations.
    """
    is_final = F.col("is_final")
    current = materialize(
        edges.select(
            *group_cols, "node", "target", is_final, F.lit(1).cast(LONG).alias("hops")
        ),
        "hops",
    )
    resolved = current.filter(is_final)
    unresolved = current.filter(~is_final)
    active = current
    while _is_partially_resolved(current):
        targets = unresolved.select(
            *group_cols, F.col("target").alias("node")
        ).distinct()
        referenced = active.join(targets, ["node", *group_cols], "left_semi")
        next_hops = referenced.select(
            *group_cols,
            F.col("node").alias("target"),
            F.struct("target", "is_final", "hops").alias("onward"),
        )
        advanced = salted_join(unresolved, next_hops, ["target", *group_cols]).select(
            *group_cols,
            "node",
            "onward.target",
            "onward.is_final",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
        )
        resolved_targets = referenced.filter(is_final).withColumn("moved", F.lit(False))
        materialized = materialize(
            advanced.withColumn("moved", F.lit(True)).unionByName(resolved_targets),
            "hops",
        )
        current = materialized.filter("moved").drop("moved")
        active = materialized.drop("moved")
        resolved = resolved.unionByName(current.filter(is_final))
        unresolved = current.filter(~is_final)
    return resolved.unionByName(unresolved)


def _is_partially_resolved(chains: DataFrame) -> bool:
    return bool(chains.agg(F.bool_or("is_final") & ~F.bool_and("is_final")).first()[0])


def _compute_local_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable from it within any single Arrow batch of edges.

    This covers all its direct neighbours and often many more nodes. No task holds more than one batch
    in memory, regardless of node degree.
    """

    def label_batch_components(batches):
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices.to_numpy()] = np.concatenate(
                [batch["lot_a"], batch["lot_b"]]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)
            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "lot": hashes[hash_order][root],
                    "component": nodes.take(root),
                }
            )

    node_type = edges.schema["a"].dataType
    hashed_edges = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(iteration), endpoint).alias(f"lot_{endpoint}")
            for endpoint in "ab"
        ],
    )
    candidates = hashed_edges.mapInArrow(
        label_batch_components, struct_of(node=node_type, lot=LONG, component=node_type)
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("lot", "component"))["component"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its component label, dropping self-loops and duplicate edges."""
    endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    labels_by_edge = salted_join(endpoints, labels, ["node"]).groupBy("a", "b")
    contracted = labels_by_edge.agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    return (
        contracted.filter(F.col("low") != F.col("high"))
        .select("low", "high")
        .toDF("a", "b")
        .distinct()
    )


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate the labels of a later, contracted graph back to the nodes that were merged into it."""
    labels = later.select("node", "component").toDF("component", "label")
    labelled = salted_join(earlier, labels, ["component"], "left")
    return labelled.select("node", F.coalesce("label", "component").alias("component"))
