"""Iterative graph algorithms over edge lists.

Every iteration is materialized to shared scratch space, which truncates the lineage and lets the job survive executor
loss. Only the convergence metrics are collected to the driver.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.sets import union_all
from brackish.operators.sizes import repartition_by_key
from brackish.scratch import materialize, materialize_measured

# Nodes above this degree have their edges salted into several parts, so that a hub doesn't end up in a single task.
LINKS_PER_PART = 2**16


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow edges `(node, successor)`, at most one per node, to the terminal node of each chain.

    Returns `(node, last, steps, endless)`; `last` and `steps` are null for a chain that leads into a cycle. Pointer
    jumping doubles the distance covered each iteration, so a chain of n edges takes about log2(n) iterations. Any
    unresolved finite chain resolves at least one node per iteration, so once none resolves, the rest lead into cycles.
    """
    edges = edges.toDF("node", "reached")
    unresolved_df = materialize(
        edges.withColumn("steps", F.lit(1).cast("bigint")), "chains"
    )
    state = unresolved_df.withColumn("ended", F.lit(False))
    n_resolved = 0
    while True:
        successors = state.toDF("reached", "next_reached", "next_steps", "next_ended")
        advanced_df = unresolved_df.join(successors, "reached", "left").select(
            "node",
            F.coalesce("next_reached", "reached").alias("reached"),
            (F.col("steps") + F.zeroifnull("next_steps")).alias("steps"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        state, counts = materialize_measured(
            advanced_df.unionByName(state.filter("ended")).hint("rebalance"),
            "chains",
            ended=F.count_if("ended"),
            nodes=F.count("*"),
        )
        if counts["ended"] in (n_resolved, counts["nodes"]):
            break
        unresolved_df = state.filter("NOT ended").drop("ended")
        n_resolved = counts["ended"]
    return state.selectExpr(
        "node",
        "if(ended, reached, NULL) AS last",
        "if(ended, steps, NULL) AS steps",
        "NOT ended AS endless",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge `(node, other, ...)` in both directions."""
    return edges.select(
        F.expr("stack(2, node, other, other, node) AS (node, other)"),
        *edges.columns[2:]
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node of an undirected graph, labelling components by their smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and a path of n nodes takes about log(n) iterations.
    """
    materialized_edges = materialize(input_edges.toDF("node", "other"), "links")
    edges = materialized_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node != other")
    while True:
        min_neighbours, counts = _find_min_neighbours(edges)
        if not counts["unsettled"]:
            break
        # Large-star: reconnect the larger endpoint of each edge to the minimum neighbour of the smaller endpoint.
        edges = edges.join(
            min_neighbours.toDF("other", "smallest", "settled"), "other"
        ).select("node", "smallest")
        edges = materialize(edges.distinct().toDF("node", "other"), "links")
        # Small-star: reconnect each node and all its smaller neighbours to the smallest of them.
        hubs = materialize(
            edges.groupBy("node").agg(F.min("other").alias("hub")), "hubs"
        )
        reconnected_edges = edges.join(hubs, "node").selectExpr(
            "if(other = hub, node, other) AS node", "hub AS other"
        )
        edges = materialize(reconnected_edges.distinct(), "links")
    self_loops = materialized_edges.filter("node = other").toDF("node", "smallest")
    return (
        min_neighbours.drop("settled")
        .union(self_loops)
        .groupBy("node")
        .agg(F.min("smallest").alias("component"))
    )


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Find the minimum of each node and its neighbours. A node is `settled` if it is the centre or a leaf of a star."""
    min_neighbour = F.min("other")
    max_neighbour = F.max("other")
    summary = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.least(F.col("node"), min_neighbour).alias("smallest"),
            ((F.col("node") < min_neighbour) | (min_neighbour == max_neighbour)).alias(
                "settled"
            ),
        )
    )
    return materialize_measured(
        summary, "neighbours", unsettled=F.count_if(~F.col("settled"))
    )


def weighted_pagerank(
    input_edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over undirected edges `(node, other, weight)`, each listed once.

    Returns `(node, link_weight, score)`. A node's score is `1 - damping` plus `damping` times the contributions of its
    neighbours, each distributing its score by edge weight; the scores average 1. Iteration stops once every score is
    guaranteed to be within the relative `tolerance` of its exact value.

    With undirected edges the iteration matrix has real eigenvalues within `damping` of zero, so Chebyshev acceleration
    applies (Golub and Varga, 1961), roughly halving the number of passes. The edges are partitioned once and cached,
    so a pass shuffles only scores and their partial sums. Lost partitions are recomputed from the materialized edges.
    """
    edges = materialize(
        _symmetrize_edges(input_edges.toDF("node", "other", "weight")), "links"
    )
    n_parts = F.ceil(F.count("*") / LINKS_PER_PART).alias("n_parts")
    nodes, metrics = materialize_measured(
        edges.groupBy("node").agg(F.sum("weight").alias("link_weight"), n_parts),
        "nodes",
        mean=F.avg("link_weight"),
    )
    if metrics["mean"] is None:
        return nodes.drop("n_parts").withColumn("score", F.lit(1.0))

    hubs = materialize(
        nodes.filter("n_parts > 1").selectExpr("node AS other", "n_parts"), "hubs"
    )
    salted_edges = edges.join(hubs, "other", "left").withColumn(
        "part", F.expr("pmod(xxhash64(node), coalesce(n_parts, 1))")
    )
    salted_edges = (
        repartition_by_key(salted_edges.drop("n_parts"), "other", "part")
        .sortWithinPartitions("other", "part")
        .cache()
    )
    try:
        return _iterate_scores(salted_edges, nodes, metrics["mean"], damping, tolerance)
    finally:
        salted_edges.unpersist()


def _iterate_scores(
    edges: DataFrame,
    nodes: DataFrame,
    mean_weight: float,
    damping: float,
    tolerance: float,
) -> DataFrame:
    base_score = 1 - damping
    relative_weight = F.col("link_weight") / mean_weight
    score = F.col("score")
    prev_score = F.col("earlier")
    implied_score = F.col("implied")
    # If every residual is at most misfit * base_score * (1 + relative weight), then every score's error is at most
    # misfit * (exact score + relative weight). `leverage` converts the second term into a fraction of the score.
    convergence_exprs = {
        "misfit": F.max(
            F.abs(implied_score - score) / (base_score * (1 + relative_weight))
        ),
        "leverage": F.max(F.abs(F.try_divide(relative_weight, score))),
    }
    # Aggregate each node's own row together with its neighbours' contributions to avoid a join.
    agg_exprs = [
        *(
            F.max(name).alias(name)
            for name in ("link_weight", "n_parts", "score", "earlier")
        ),
        (base_score + damping * F.sum("passed_on")).alias("implied"),
    ]

    state = nodes.withColumns(
        dict.fromkeys(("score", "earlier"), base_score + damping * relative_weight)
    )
    momentum = 1.0
    for iteration in itertools.count():
        shares = state.selectExpr(
            "node AS other", "score / link_weight AS share", "n_parts"
        )
        shares = shares.withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
        contributions = edges.join(shares, ["other", "part"]).selectExpr(
            "node", "share * weight AS passed_on"
        )
        updated_df = (
            union_all([contributions, state], fill_missing=True)
            .groupBy("node")
            .agg(*agg_exprs)
        )
        state, metrics = materialize_measured(updated_df, "scores", **convergence_exprs)
        if metrics["misfit"] * (1 + metrics["leverage"] * (1 + tolerance)) <= tolerance:
            return state.select("node", "link_weight", implied_score.alias("score"))
        state = state.withColumns(
            {
                "score": prev_score + momentum * (implied_score - prev_score),
                "earlier": score,
            }
        ).drop("implied")
        momentum = 1 / (1 - damping**2 * (momentum if iteration else 2) / 4)
