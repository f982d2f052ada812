"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forgelens.operators.joins import skew_join
from forgelens.scratch import materialize, materialize_measured, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each integer node of the undirected edges (`a`, `b`).

    Each iteration labels every node with its minimum-hash neighbor, itself included, and contracts
    nodes that share a label. This removes a constant fraction of the nodes in expectation, so even
    a long path takes a logarithmic number of progressively cheaper iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Nodes that have only self-loops are omitted.
    """
    contractions: list[DataFrame] = []
    edges, metrics = materialize_measured(_canonicalize_edges(edges), edges=count("*"))
    while metrics["edges"]:
        # Reusing a seed for two iterations collapses a star graph of any size.
        labels = materialize(
            _label_by_min_hash_neighbor(edges, seed=len(contractions) // 2)
        )
        contractions.append(labels)
        previous_edges = edges
        contracted = _canonicalize_edges(relabel_edges(edges, labels))
        edges, metrics = materialize_measured(contracted, edges=count("*"))
        release(previous_edges)
    return compose_labels(contractions) if contractions else edges.toDF("node", "label")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their `label`. Unlabeled nodes are unchanged."""
    columns = edges.columns
    for endpoint in ("a", "b"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint, "left")
            .withColumn(endpoint, coalesce("label", endpoint))
            .select(columns)
        )
    return edges


def compose_labels(contractions: Sequence[DataFrame]) -> DataFrame:
    """Compose the contractions to map each `node` of the first one to its final `label`.

    Composing in reverse order joins the small tables first, and the largest only once.
    """
    *earlier, labels = contractions
    for mapping in reversed(earlier):
        labels = skew_join(
            mapping, labels.toDF("label", "final"), "label", "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _label_by_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_node("a") < hash_node("b"), col("a"))
        .otherwise(col("b"))
        .alias("first"),
    )
    return endpoints.groupBy("node").agg(
        min_by("first", hash_node("first")).alias("label")
    )
