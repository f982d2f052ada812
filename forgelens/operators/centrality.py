"""PageRank on a bipartite graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
)

from forgelens.concurrency import run_concurrently
from forgelens.operators.joins import skew_join
from forgelens.scratch import materialize, materialize_measured, release

# Nodes with a higher degree are salted to spread their edges across multiple tasks.
EDGES_PER_TASK = 1_000_000
STEPS_PER_CHECKPOINT = 4


def bipartite_pagerank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the `degree` and PageRank `score` of each node in `ranked_col`.

    `edges` must be distinct and are treated as undirected. All scores start at 1. A node's next
    score depends only on the opposite side, so each iteration updates just the side that feeds the
    final result. Edges are partitioned once per direction, after which only scores are shuffled.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(edges.select(ranked_col, other_col))
    directions = [(other_col, ranked_col), (ranked_col, other_col)]
    incoming, outgoing = run_concurrently(
        edges.sparkSession,
        [
            partial(_PartitionedEdges, edges, *endpoints, edges_per_task)
            for endpoints in directions
        ],
    )
    checkpoints: list[DataFrame] = []
    try:
        scores = (incoming if iterations % 2 else outgoing).degrees.withColumn(
            "score", lit(1.0)
        )
        for remaining in reversed(range(iterations)):
            scores = (outgoing if remaining % 2 else incoming).pass_on(scores, damping)
            if remaining % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
                release(*checkpoints)
                checkpoints = [scores]
    finally:
        incoming.edges.unpersist()
        outgoing.edges.unpersist()
    return scores.withColumnRenamed("node", ranked_col)


class _PartitionedEdges:
    """Directed edges, partitioned by the join keys and cached for reuse across iterations."""

    def __init__(
        self, edges: DataFrame, source_col: str, target_col: str, edges_per_task: int
    ) -> None:
        directed = edges.select(
            col(source_col).alias("node"), col(target_col).alias("target")
        )
        self.degrees, metrics = materialize_measured(
            directed.groupBy("node").agg(count("*").alias("degree")),
            hubs=count_if(col("degree") > edges_per_task),
        )
        self._salts = ceil(col("degree") / edges_per_task).cast("int")
        # Salting adds a second shuffle to every iteration, so only salt if the graph has hubs.
        self._keys = ["node", "salt"] if metrics["hubs"] else ["node"]
        if metrics["hubs"]:
            salt = pmod(F.hash("target"), self._salts).alias("salt")
            directed = skew_join(directed, self.degrees, "node").select(
                "node", salt, "target"
            )
        self.edges = (
            directed.repartition(*self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def pass_on(self, scores: DataFrame, damping: float) -> DataFrame:
        """Propagate source scores and return each target's `degree` and updated `score`."""
        contribs = scores.withColumn("share", col("score") / col("degree"))
        if "salt" in self._keys:
            contribs = contribs.withColumn(
                "salt", explode(sequence(lit(0), self._salts - 1))
            )
        score = 1 - damping + damping * F.sum("share")
        return (
            self.edges.join(contribs.hint("merge"), self._keys)
            .groupBy(col("target").alias("node"))
            .agg(count("*").alias("degree"), score.alias("score"))
        )
