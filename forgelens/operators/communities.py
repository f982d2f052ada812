"""Modularity-based community detection on a bipartite graph of nodes and members.

The objective is bipartite modularity (Barber, "Modularity and community detection in bipartite
networks", 2007): the fraction of intra-community links minus the fraction expected at random.
It is defined directly on the links, so no node-to-node projection is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from forgelens.functions.measures import top_name_by, total
from forgelens.operators.components import compose_labels, relabel_edges
from forgelens.operators.joins import skew_join
from forgelens.scratch import (
    materialize,
    materialize_all,
    materialize_measured,
    release,
)

# Convergence threshold for the modularity gain per step. Modularity itself is at most 1.
TOLERANCE = 0.001


def detect_communities(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign a community `label` to each integer `node`, given distinct (`node`, `member`) rows.

    First merges communities and contracts the graph until the total potential modularity gain is
    at most `tolerance`. Then alternately reassigns members and nodes to their best community until
    an iteration also gains at most `tolerance`.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    input_links, metrics = materialize_measured(
        links.select("node", "member"), links=count("*")
    )
    num_links = max(metrics["links"], 1)
    nodes, links = _with_degrees(input_links)
    release(input_links)
    merged = materialize(
        nodes.join(_merge_communities(links, nodes, num_links, tolerance), "node")
    )
    return _refine_labels(links, merged, num_links, tolerance)


def _with_degrees(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize each node's `degree`, and the links with the degrees of both endpoints.

    Members get integer surrogate keys, which are cheaper to sort and shuffle in later passes.
    """
    degree = count("*").alias("degree")
    nodes, members = materialize_all(
        links.groupBy("node").agg(degree),
        links.groupBy("member")
        .agg(degree)
        .withColumn("number", monotonically_increasing_id()),
    )
    links_with_degrees = materialize(
        links.join(members.withColumnRenamed("degree", "member_degree"), "member")
        .join(nodes.withColumnRenamed("degree", "node_degree"), "node")
        .select("node", col("number").alias("member"), "node_degree", "member_degree")
    )
    release(members)
    return nodes, links_with_degrees


def _merge_communities(
    links: DataFrame, nodes: DataFrame, num_links: int, tolerance: float
) -> DataFrame:
    """Merge communities, starting from singletons, and return each node's final `label`.

    An edge's weight is the number of links between two communities, in either direction. Each
    community tracks the total degree of its nodes (`out`) and of its members (`in`).
    """

    def contract_graph(edges: DataFrame, degrees: DataFrame) -> list[DataFrame]:
        return materialize_all(
            edges.filter(col("a") != col("b"))
            .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .agg(F.sum("links").alias("links")),
            degrees.groupBy(col("label").alias("node")).agg(
                *[total(side).cast("double").alias(side) for side in ("out", "in")]
            ),
        )

    singletons = nodes.withColumn("label", col("node"))
    member_labels, _ = _assign_best_labels(links, "member", singletons, num_links)
    endpoints = col("node").alias("a"), col("label").alias("b")
    edges, degree_totals = contract_graph(
        links.join(member_labels, "member").select(*endpoints, lit(1).alias("links")),
        singletons.select("label", col("degree").alias("out")).unionByName(
            member_labels.select("label", col("degree").alias("in")),
            allowMissingColumns=True,
        ),
    )
    release(member_labels)
    # Doubled because a merge's potential gain is counted for both of its communities.
    gain_threshold = 2 * tolerance * num_links
    contractions: list[DataFrame] = []
    while True:
        gains = _merge_gains(edges, degree_totals, num_links)
        merges, metrics = materialize_measured(
            _choose_merges(gains, degree_totals, seed=len(contractions)),
            gain=F.sum("gain"),
        )
        contractions.append(merges.select("node", "label"))
        # The chosen merges' gain is a lower bound on the potential gain, so check it first.
        if (metrics["gain"] or 0) <= gain_threshold and _total_potential_gain(
            gains
        ) <= gain_threshold:
            release(edges, degree_totals)
            return compose_labels(contractions)
        previous_graph = edges, degree_totals
        edges, degree_totals = contract_graph(
            relabel_edges(edges, contractions[-1]), merges
        )
        release(*previous_graph)


def _refine_labels(
    links: DataFrame, node_labels: DataFrame, num_links: int, tolerance: float
) -> DataFrame:
    member_labels, previous_modularity = _assign_best_labels(
        links, "member", node_labels, num_links
    )
    while True:
        node_labels, _ = _assign_best_labels(links, "node", member_labels, num_links)
        release(member_labels)
        member_labels, modularity = _assign_best_labels(
            links, "member", node_labels, num_links
        )
        if modularity - previous_modularity <= tolerance:
            release(member_labels)
            return node_labels.select("node", "label")
        previous_modularity = modularity
        release(node_labels)


def _assign_best_labels(
    links: DataFrame, side: str, other_labels: DataFrame, num_links: int
) -> tuple[DataFrame, float]:
    """Assign each vertex on `side` to its best community, holding the other side's labels fixed.

    The assignments are independent, so all are made in one pass. Returns the materialized labels
    and degrees, and the resulting modularity.
    """
    other_side = "member" if side == "node" else "node"
    votes = (
        links.join(other_labels.select(other_side, "label"), other_side)
        .groupBy(side, col(f"{side}_degree").alias("degree"), "label")
        .agg(count("*").alias("votes"))
    )
    volumes = other_labels.groupBy("label").agg(
        (F.sum("degree") / num_links).alias("volume")
    )
    gain = col("votes") - col("degree") * col("volume")
    labels, metrics = materialize_measured(
        skew_join(votes, volumes, "label")
        .groupBy(side)
        .agg(
            top_name_by("label", by=gain).alias("label"),
            F.max("degree").alias("degree"),
            F.max(gain).alias("gain"),
        ),
        gain=F.sum("gain"),
    )
    return labels, (metrics["gain"] or 0) / num_links


def _merge_gains(
    edges: DataFrame, degree_totals: DataFrame, num_links: int
) -> DataFrame:
    """Return the pairs of adjacent communities whose merge has a positive `gain`."""
    expected_links = (
        col("a_out") * col("b_in") + col("a_in") * col("b_out")
    ) / num_links
    return (
        edges.join(degree_totals.toDF("a", "a_out", "a_in"), "a")
        .join(degree_totals.toDF("b", "b_out", "b_in"), "b")
        .select("a", "b", (col("links") - expected_links).alias("gain"))
        .filter(col("gain") > 0)
    )


def _total_potential_gain(gains: DataFrame) -> float:
    """Sum the gain of each community's best merge."""
    endpoints = gains.select(explode(array("a", "b")).alias("node"), "gain")
    return (
        endpoints.groupBy("node")
        .agg(F.max("gain").alias("gain"))
        .agg(total("gain"))
        .first()[0]
    )


def _choose_merges(gains: DataFrame, degree_totals: DataFrame, seed: int) -> DataFrame:
    """Split communities into sources and targets by hash, and pick each source's best target.

    Targets, and sources with no positive-gain merge, keep their own label.
    """

    def is_target(community_col: str) -> Column:
        return xxhash64(lit(seed), community_col) < 0

    best_merges = (
        gains.filter(is_target("a") != is_target("b"))
        .withColumn("node", when(is_target("a"), col("b")).otherwise(col("a")))
        .withColumn("partner", when(is_target("a"), col("a")).otherwise(col("b")))
        .groupBy("node")
        .agg(F.max(struct("gain", "partner")).alias("best"))
    )
    return degree_totals.join(best_merges, "node", "left").select(
        *degree_totals.columns,
        coalesce("best.partner", "node").alias("label"),
        "best.gain",
    )
