"""PageRank over many independent weighted graphs at once.

With uniform teleportation, including from dangling nodes, the scores are proportional to the
solution of `visits = 1 + damping * (visits propagated along the edges)`. The largest change to any
node in one iteration bounds every node's relative error, which gives a rigorous convergence
criterion.

Edges are partitioned by source once. The only shuffle in an iteration sums the visits by target,
which leaves them partitioned for the next iteration's join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import with_group_totals
from wardlake.sources import scratch
from wardlake.sources.frames import bind_to_session

# Iterations to run as one job before materializing the scores and checking convergence.
_ITERATIONS_PER_JOB = 8
_EDGES_PER_PARTITION = 250_000


@scratch.scope()
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute a `score` for each of `nodes` (`graph`, `node`), normalized to sum to 1 per graph.

    `edges` has `graph`, `source`, `target` and a positive `weight`. A score's relative error is at
    most about twice `tolerance`.
    """
    transitions_df = _build_transitions(nodes, edges).persist()
    try:
        initial_df = nodes.select(
            "graph", "node", F.lit(1 / (1 - damping)).alias("visits")
        )
        state_df, max_delta = scratch.store(
            bind_to_session(transitions_df.sparkSession, initial_df)
        ), float("inf")
        while max_delta is not None and max_delta > tolerance:
            checkpoint_df = state_df
            for _ in range(_ITERATIONS_PER_JOB):
                state_df = _run_iteration(transitions_df, state_df, damping)
            state_df, max_delta = scratch.store_with_metric(state_df, F.max("change"))
            scratch.release(checkpoint_df)
    finally:
        transitions_df.unpersist()

    state_df = bind_to_session(nodes.sparkSession, state_df)
    with_totals_df = with_group_totals(
        state_df, ["graph"], F.sum("visits").alias("total")
    )
    scores_df = with_totals_df.select(
        "graph", "node", (F.col("visits") / F.col("total")).alias("score")
    )
    return scratch.promote_to_parent_scope(scratch.store(scores_df))


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize each edge's transition probability (`share`) and repartition by source."""
    # Zero-weight self-loops ensure that every node appears in aggregations over the edges.
    self_loops_df = nodes.select("graph", "node", "node", F.lit(0.0))
    all_edges_df = edges.select(
        "graph", "source", "target", F.col("weight").cast("double")
    ).union(self_loops_df)
    with_outflow_df = with_group_totals(
        all_edges_df, ["graph", "source"], F.sum("weight").alias("outflow")
    )
    probability = F.coalesce(F.try_divide("weight", "outflow"), F.lit(0.0)).alias(
        "share"
    )
    transitions_df, num_edges = scratch.store_with_metric(
        with_outflow_df.select("graph", "source", "target", probability), F.count("*")
    )

    # Iterate in a dedicated session so every shuffle has the same partition count as the edges.
    spark = nodes.sparkSession.newSession()
    spark.conf.set(
        "spark.sql.shuffle.partitions", num_edges // _EDGES_PER_PARTITION + 2
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    return bind_to_session(spark, transitions_df).repartition("graph", "source")


def _run_iteration(
    transitions_df: DataFrame, state_df: DataFrame, damping: float
) -> DataFrame:
    previous_df = state_df.select("graph", "node", "visits").toDF(
        "graph", "source", "previous"
    )
    contributions_df = transitions_df.join(
        previous_df.hint("shuffle_hash"), ["graph", "source"]
    )
    visits = 1 + damping * F.sum(F.col("share") * F.col("previous"))
    previous_visits = F.max(
        F.when(F.col("source") == F.col("target"), F.col("previous"))
    )
    return contributions_df.groupBy("graph", F.col("target").alias("node")).agg(
        visits.alias("visits"), F.abs(visits - previous_visits).alias("change")
    )
