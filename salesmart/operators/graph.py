"""Iterative graph algorithms: connected components and PageRank."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.functions.measures import total
from salesmart.operators.joins import lookup_join, repeated_lookup
from salesmart.sources.scratch import IterationCheckpointer, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node (``member``) to the minimum id in its connected component (``root``).

    ``links`` is an edge list with columns ``high`` and ``low``, where ``high > low``. Roots get no
    output row. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), so a path of n nodes takes about log n iterations.
    """
    checkpointer = IterationCheckpointer()
    links = checkpointer.advance(links.select("high", "low").distinct())
    steps = itertools.cycle([_large_star, _small_star])
    stable_steps = 0
    while stable_steps < 2:
        updated_links = (
            next(steps)(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        checkpoint_df, num_changed = _checkpoint_iteration(
            checkpointer, updated_links, F.count_if("moved")
        )
        links = checkpoint_df.drop("moved")
        stable_steps = 0 if num_changed else stable_steps + 1
    return links.toDF("member", "root")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, "low", spread_by="high").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id in its neighbourhood."""
    return lookup_join(
        links, _min_neighbours(links), "high", spread_by="low"
    ).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (``node``, ``score``) with a fixed number of iterations.

    ``nodes`` has the column ``node``, and ``links`` has ``source``, ``target`` and ``weight``. The
    scores of dangling nodes (no outgoing links) are redistributed uniformly across all nodes.
    """
    nodes = materialize(nodes)
    links = materialize(links)
    node_count = nodes.count()
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores
    out_weights = materialize(
        links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = lookup_join(links, out_weights, "source", spread_by="target").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming links in every iteration's result.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )

    checkpointer = IterationCheckpointer()
    contrib_sum = F.sum(F.col("share") * F.col("score")).alias("received")
    with repeated_lookup(transitions, "source", "target", node_count) as join_scores:
        for _ in range(iterations):
            contribs = (
                join_scores(scores.toDF("source", "score"))
                .groupBy("target")
                .agg(contrib_sum)
            )
            contribs, total_contrib = _checkpoint_iteration(
                checkpointer, contribs, total("received")
            )
            # Scores sum to 1, so distribute the remaining (teleport and dangling) mass uniformly.
            scores = contribs.select(
                "target", F.col("received") + (1 - total_contrib) / node_count
            )
    return scores.toDF("node", "score")


def _checkpoint_iteration(
    checkpointer: IterationCheckpointer, df: DataFrame, metric: Column
) -> tuple[DataFrame, float]:
    """Checkpoint the next state and collect an aggregate metric in the same pass."""
    observation = Observation()
    checkpoint_df = checkpointer.advance(
        df.observe(observation, metric.alias("figure"))
    )
    return checkpoint_df, observation.get["figure"]
