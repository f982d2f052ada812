"""Find root nodes in parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from forgelens.scratch import materialize_measured, release


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root` and `depth` of each unique node in `node_col`.

    A root is a node with a null parent or no row of its own. Both columns are null for nodes whose
    ancestor chain leads to a cycle.

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor, so a chain of
    n edges takes about log2(n) iterations. If an iteration resolves no new nodes, all remaining
    nodes lead to cycles.
    """
    has_parent = col(parent_col).isNotNull()
    pointers = edges.select(
        col(node_col).alias("node"),
        coalesce(parent_col, node_col).alias("ancestor"),
        has_parent.cast("bigint").alias("steps"),
        (~has_parent).alias("at_root"),
    )
    at_root = col("at_root")
    previous_pending = None
    pointers, counts = materialize_measured(pointers, pending=count_if(~at_root))
    while counts["pending"] not in (0, previous_pending):
        previous_pointers = pointers
        previous_pending = counts["pending"]
        next_pointers = pointers.filter(at_root).unionByName(_jump_pointers(pointers))
        pointers, counts = materialize_measured(
            next_pointers, pending=count_if(~at_root)
        )
        release(previous_pointers)
    return pointers.select(
        col("node").alias(node_col),
        when(at_root, col("ancestor")).alias("root"),
        when(at_root, col("steps")).cast("int").alias("depth"),
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its ancestor's current ancestor."""
    ancestor_pointers = pointers.toDF(
        "ancestor", "next_ancestor", "next_steps", "next_at_root"
    )
    # Both join sides are plain scans, so AQE can split partitions skewed by a high-fan-out ancestor.
    return (
        pointers.filter("NOT at_root")
        .join(ancestor_pointers, "ancestor", "left")
        .select(
            "node",
            coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
            coalesce("next_at_root", lit(True)).alias("at_root"),
        )
    )
