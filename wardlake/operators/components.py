"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node finds its minimum-hash neighbour and that neighbour's own minimum-hash
neighbour, then merges into whichever has the lower hash. The hash is reseeded each time, so the
graph shrinks by a constant factor regardless of topology: a star takes one iteration and a chain of
n nodes about log n. Fully contracted components are excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import as_lookup
from wardlake.sources import scratch


@scratch.scope()
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, ignoring self-loops.

    The label is one of the component's nodes.
    """
    edges, edge_count = scratch.store_with_metric(
        edges.select("a", "b").where("a <> b"), F.count("*")
    )
    mappings = []
    while edge_count or not mappings:
        representatives_df = as_lookup(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives_df)
        edges, edge_count = scratch.store_with_metric(
            _contract_edges(edges, representatives_df), F.count("*")
        )

    labels_df = mappings.pop()
    while mappings:
        joined_df = mappings.pop().join(
            labels_df.toDF("leader", "final"), "leader", "left"
        )
        labels_df = as_lookup(
            joined_df.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return scratch.promote_to_parent_scope(
        scratch.store(labels_df.withColumnRenamed("leader", "component"))
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    bidirectional_df = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    min_neighbours_df = as_lookup(
        bidirectional_df.groupBy("node").agg(
            F.min(build_sort_key("neighbour")).alias("first")
        )
    )
    two_hop_df = min_neighbours_df.join(
        min_neighbours_df.toDF("via", "second"), F.col("first.node") == F.col("via")
    )
    return two_hop_df.select("node", F.least("first", "second")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives_df: DataFrame) -> DataFrame:
    return (
        edges.join(representatives_df.toDF("a", "new_a"), "a")
        .join(representatives_df.toDF("b", "new_b"), "b")
        .where("new_a <> new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
