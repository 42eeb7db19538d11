"""Connected components and transitive closure, computed in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.operators.execution import materialize


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a connected representative (`leader`) in order to contract the graph.

    Each task runs union-find on its own edges and picks the lowest-ranked node of each local component.
    Ranks are hashes seeded with `seed`, so long chains contract quickly regardless of their node IDs.
    """

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = (
            pa.chunked_array(table["a"].chunks + table["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = np.concatenate(
            [table["a_rank"], table["b_rank"]]
        )
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[endpoints.indices.to_numpy()], 2)

        parent = np.arange(len(ranks))
        while (parent[src] != parent[dst]).any():
            roots = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        )

    # Emit each edge in both directions and partition by source node. Rebalancing splits up high-degree nodes.
    return (
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .hint("rebalance", "a")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
        .mapInArrow(find_local_representatives, "node string, leader string, rank long")
        .groupBy("node")
        .agg(expr("min_by(leader, struct(rank, leader)) AS leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` of the undirected edges (`a`, `b`), with its `component` ID.

    Node IDs must be non-null strings. Each iteration contracts nodes into their representatives and
    drops self-loops, until no edges remain. The component ID is the ID of an arbitrary member.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b").distinct())
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _assign_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = materialize(
            edges.join(representatives.toDF("a", "a_leader"), "a")
            .join(representatives.toDF("b", "b_leader"), "b")
            .filter("a_leader != b_leader")
            .selectExpr(
                "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
            )
            .distinct()
        )

    components = mappings[-1].toDF("node", "component")
    for representatives in reversed(mappings[:-1]):
        joined = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return materialize(components) if len(mappings) > 1 else components


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with itself and every `ancestor` reachable through `parent`.

    `nodes` must have one row per node. A null or unknown parent ends a path, and cycles are traversed once.
    """
    self_paths = nodes.selectExpr("node", "node AS ancestor", "0 AS steps")
    parents = nodes.selectExpr("node", "parent AS ancestor", "1 AS steps").filter(
        "node != ancestor"
    )
    paths = self_paths.unionByName(
        parents.join(self_paths.select("ancestor"), "ancestor", "semi")
    )
    max_depth = 1
    while True:
        frontier = paths.filter(col("steps") == max_depth).selectExpr(
            "node", "ancestor AS via"
        )
        extensions = paths.selectExpr(
            "node AS via", "ancestor", f"steps + {max_depth} AS steps"
        )
        extended_paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        paths = materialize(
            extended_paths.groupBy("node", "ancestor").agg(
                F.min("steps").alias("steps")
            )
        )
        max_depth *= 2
        if paths.filter(col("steps") == max_depth).isEmpty():
            return paths.drop("steps")
