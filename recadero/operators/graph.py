"""Connected components and PageRank over edge tables with integer node ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)

from recadero.operators.joins import salted_join
from recadero.operators.reshape import grand_total
from recadero.operators.sizing import TableProfile
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import group_min, with_window_aggregates
from recadero.session import materialize

# Number of PageRank iterations run before materializing the scores and checking convergence.
STEPS_PER_CHECK = 8


def edges_by_shared_value(attributes_df: DataFrame, node: str) -> DataFrame:
    """Build edges connecting all nodes with equal values in the other columns of ``attributes_df``.

    Each node is linked to the minimum node id with the same values, giving one edge per row rather
    than per pair. Values are compared by SHA-256 digest to avoid shuffling long strings.
    """
    digest = sha2(to_json(struct(*attributes_df.drop(node).columns)), 256)
    digests = materialize(attributes_df.select(node, digest.alias("digest")).distinct())
    slices = GroupSlices(digests, ["digest"], [node])
    return with_window_aggregates(
        digests, slices, {"lowest": group_min(col(node))}
    ).select(node, "lowest")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``input_edges`` has two id columns. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). They never increase the edge count, and
    the number of iterations grows with the logarithm of the longest path.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), like=edges))
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, "low", "left", spread_by="high")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _get_min_neighbours(edges)
    joined_df = salted_join(
        edges, min_neighbours, "high", spread_by="low", like=like.select("high")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("points"), count("*").alias("degree")
    )
    return nodes.filter((col("points") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each ``node``'s PageRank ``score``, given one edge per ``source`` and ``target``.

    A node distributes its score in proportion to the edges' positive ``weight``, or uniformly to
    all nodes if it has no outgoing edges. The scores sum to 1. Iteration stops when their L1 change
    is below ``tolerance``, which the damping factor guarantees within a known number of iterations.
    """
    if not 0 < damping < 1:
        raise ValueError("the damping must lie between 0 and 1")
    edges = materialize(edges.select("source", "target", col("weight").cast("double")))
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0.0)))
    nodes = materialize(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, virtual_node = nodes.agg(count("*"), F.min("source") - 1).first()
    if num_nodes == 0:
        return nodes.toDF("node", "score")

    transitions = materialize(_build_transitions(edges, nodes, num_nodes, virtual_node))
    source_profile = TableProfile(transitions.select("source"))
    teleport = when(col("source") != virtual_node, (1 - damping) / num_nodes).otherwise(
        0.0
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = salted_join(
            transitions, scores, "source", spread_by="target", like=source_profile
        )
        incoming_score = F.sum(col("share") * col("score")).alias("received")
        totals = contributions.groupBy(col("target").alias("source")).agg(
            incoming_score
        )
        return totals.select(
            "source", (teleport + damping * col("received")).alias("score")
        )

    scores = (
        transitions.filter(col("source") == virtual_node)
        .select("target", "share")
        .toDF("source", "score")
    )
    for _ in range(0, math.ceil(math.log(tolerance / 2, damping)), STEPS_PER_CHECK):
        previous_scores = scores.withColumnRenamed("score", "earlier")
        for _ in range(STEPS_PER_CHECK):
            scores = update_scores(scores)
        scores = materialize(scores)
        l1_delta = F.sum(F.abs(col("score") - col("earlier")))
        if scores.join(previous_scores, "source").agg(l1_delta).first()[0] < tolerance:
            break
    scores = scores.filter(col("source") != virtual_node).toDF("node", "score")
    return scores.withColumn("score", col("score") / grand_total(scores, "score"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, virtual_node: int
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``.

    Dangling nodes link to ``virtual_node``, which links uniformly to all nodes. This preserves the
    score ratios and reduces an iteration to one join and one sum, with no global total to collect.
    """
    normalized_edges = salted_join(edges, nodes, "source", spread_by="target").select(
        "source", "target", (col("weight") / col("outgoing")).alias("share")
    )
    virtual_in_edges = nodes.filter(col("outgoing") == 0).select(
        "source", lit(virtual_node), lit(1.0)
    )
    virtual_out_edges = nodes.select(lit(virtual_node), "source", lit(1 / num_nodes))
    virtual_self_loop = edges.sparkSession.range(1).select(
        lit(virtual_node), lit(virtual_node), lit(0.0)
    )
    return (
        normalized_edges.union(virtual_in_edges)
        .union(virtual_out_edges)
        .union(virtual_self_loop)
    )
