"""Root resolution and connected components, with iterations logarithmic in the longest path.

Nodes may be of any orderable type, including structs. Each iteration is staged to shared storage,
which truncates the query plan and lets the job recover from executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve `node` and `parent` rows to `node`, `root` and `depth`.

    Every parent must also appear as a node, and roots have a null parent. Nodes in or below a cycle
    are dropped. Uses pointer jumping: each iteration moves an unresolved node's pointer to its
    ancestor's ancestor, doubling the distance covered.
    """
    is_root = F.isnull("parent")
    current = stage(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            is_root.alias("finished"),
        )
    )
    resolved = current.filter("finished")
    # Depths are contiguous, so once an iteration resolves no nodes, the rest are in or below cycles.
    while not current.filter("finished").isEmpty():
        unresolved = current.filter(~F.col("finished"))
        ancestors = resolved.unionByName(unresolved).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "finished").alias("next"),
        )
        depth = (F.col("depth") + F.col("next.depth")).alias("depth")
        joined = unresolved.join(ancestors, "ancestor")
        current = stage(joined.select("node", "next.ancestor", depth, "next.finished"))
        resolved = resolved.unionByName(current.filter("finished"))
    return resolved.select("node", F.col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to its component's `root` (minimum node).

    The roots themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    edge count.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current = stage(oriented.filter(high != low).distinct())
    while not _is_star_forest(current):
        large_star = current.join(_find_min_neighbours(current, "low"), "low", "left")
        current = stage(
            large_star.select(high, F.coalesce(lowest, low).alias("low")).distinct()
        )
        small_star = current.join(_find_min_neighbours(current, "high"), "high")
        new_high = F.when(low == lowest, high).otherwise(low)
        current = stage(
            small_star.select(new_high.alias("high"), lowest.alias("low")).distinct()
        )
    return current.select(high.alias("node"), low.alias("root"))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return stage(
        edges.groupBy(F.col("high").alias(node_alias)).agg(F.min("low").alias("lowest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
