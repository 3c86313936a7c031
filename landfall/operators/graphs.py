"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to shared scratch storage, so query plans stay short and a lost
executor costs at most one iteration. Only the final checkpoint is retained, and only a scalar for
the convergence check is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from landfall.session import CheckpointFn, checkpoint_to_scratch, interim_tables


def resolve_successor_chains(edges: DataFrame) -> DataFrame:
    """Follow `code` -> `successor` edges, at most one per code, to the end of every chain.

    Returns code, `final` and `hops`; the last two are null if the chain reaches a cycle. Pointer
    jumping doubles the distance each iteration, so a chain of n edges takes about log2(n) of them.
    """
    with interim_tables(edges.sparkSession) as checkpoint:
        paths = checkpoint(
            edges.selectExpr(
                "code", "successor AS final", "1L AS hops", "false AS ended"
            )
        )
        previous_count, unresolved_count = None, -1
        # Each iteration resolves at least one code in every unresolved acyclic chain.
        while unresolved_count not in (0, previous_count):
            next_paths = paths.toDF("final", "next_final", "next_hops", "next_ended")
            paths = checkpoint(
                paths.join(next_paths, "final", "left").selectExpr(
                    "code",
                    "coalesce(next_final, final) AS final",
                    "hops + coalesce(next_hops, 0) AS hops",
                    "coalesce(next_ended, true) AS ended",
                )
            )
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter("NOT ended").count(),
            )
        result_exprs = (
            "IF(ended, final, NULL) AS final",
            "IF(ended, hops, NULL) AS hops",
        )
        return checkpoint_to_scratch(paths.selectExpr("code", *result_exprs))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting those root nodes.

    `edges` has two columns of nodes. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of iterations
    grows with the logarithm of a component's size, and the number of edges never grows.
    """
    with interim_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_canonicalize_edges(edges))
        while not _is_star_forest(edges):
            symmetric_edges = edges.selectExpr(
                "stack(2, node, other, other, node) AS (node, other)"
            )
            large_star = _with_min_neighbour(symmetric_edges, checkpoint).filter(
                "other > node"
            )
            edges = large_star.selectExpr("other AS node", "lowest AS other")
            small_star = _with_min_neighbour(edges, checkpoint)
            edges = checkpoint(
                _canonicalize_edges(
                    small_star.selectExpr("IF(other = lowest, node, other)", "lowest")
                )
            )
        return checkpoint_to_scratch(edges.toDF("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the greater `node` to the `other`, dropping duplicates and self-loops."""
    return (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Add `lowest`: the minimum of each edge's `node` and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("lowest")
    )
    # Spark splits a high-degree node's skewed partition only if the other side is materialized.
    return edges.join(keep(min_neighbours), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge, to a node that has none."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("out"), count("*").alias("total")
    )
    return degrees.filter("out > 0 AND total > 1").isEmpty()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute the PageRank `score` of each distinct `node` over edges (source, target, weight).

    Scores sum to 1, and a dangling node distributes its score uniformly. Iteration stops once the
    L1 change from a single step is within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")

    def propagate_scores(current_scores: DataFrame) -> DataFrame:
        joined_df = transitions.join(
            current_scores.withColumnRenamed("place", "source"), "source"
        )
        return joined_df.selectExpr("target AS place", "score * chance AS score")

    def sum_scores(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("place").agg(F.sum("score").alias("score"))

    with interim_tables(nodes.sparkSession) as checkpoint:
        transitions = checkpoint(_build_transitions(nodes, edges, damping))
        scores = transitions.filter("source.is_hub").selectExpr(
            "target AS place", "chance AS score"
        )
        residual = 1.0
        while residual > tolerance:
            for _ in range(checkpoint_interval):
                scores = sum_scores(propagate_scores(scores))
            scores = checkpoint(scores)
            deltas = sum_scores(
                propagate_scores(scores).union(scores.selectExpr("place", "-score"))
            )
            residual = deltas.selectExpr("coalesce(sum(abs(score)), 0.0D)").first()[0]

        scores = scores.filter("NOT place.is_hub")
        total_score = scores.select(F.sum("score")).scalar()
        return checkpoint_to_scratch(
            scores.select("place.node", (col("score") / total_score).alias("score"))
        )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the random surfer's transition probabilities as source, target and chance.

    Teleportation goes through a virtual hub node, which needs 2n transitions instead of n * n and
    preserves the nodes' relative scores. Every node, including the hub, sends at least
    1 - damping to the hub, so convergence is at least as fast as plain power iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    node = col("node")
    hub = lit(None).cast(nodes.schema["node"].dataType)
    node_count = nodes.select(count("*")).scalar()

    def make_transition(source, target, probability):
        endpoints = (
            struct(endpoint.isNull().alias("is_hub"), endpoint.alias("node")).alias(
                name
            )
            for name, endpoint in (("source", source), ("target", target))
        )
        return struct(*endpoints, probability.alias("chance"))

    edge_transition = make_transition(
        col("source"), col("target"), expr("weight / outflow") * damping
    )
    teleports = array(
        make_transition(node, hub, when(isnull("outflow"), 1.0).otherwise(1 - damping)),
        make_transition(hub, node, damping / col("nodes")),
        make_transition(hub, hub, (1 - damping) / col("nodes")),
    )
    return (
        nodes.withColumn("nodes", node_count)
        .join(out_weights.withColumnRenamed("source", "node"), "node", "left")
        .select(inline(teleports))
        .union(
            edges.join(out_weights, "source")
            .select(edge_transition.alias("move"))
            .select("move.*")
        )
    )
