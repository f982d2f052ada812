"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into a single node with a copy count.
2. Nodes are shuffled by band hash. Each bucket is identified by its minimum node id, the leader.
3. Buckets with the same leader form a cell. Similar texts collide in many bands but have few
   distinct leaders, so a text is shuffled to a few cells instead of to every bucket or candidate.
4. Texts in an oversized cell are first compared with its leader. Those within half the maximum
   distance form a core, where the triangle inequality links every pair without verification.
5. Each cell is split into blocks of bounded size, and each task verifies one block pair on the
   full n-gram sets. A candidate pair is verified only in the cell of its first shared band.
6. Tasks return link counts and a spanning forest, whose connected components are the clusters.

Buckets are not capped and the pair list is never materialized. A group of close duplicates takes
linear time. Only its texts outside the core are compared with all others, block by block.

Every row counts as a document, even if its id is null or duplicated. Identical texts are always
linked, including empty ones. A text with fewer than n words is treated as a single n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from forgelens.llm.columns import text_or_empty, sanitize_utf8, row_key
from forgelens.llm.frames import join_wide_rows, extend_schema, map_rows, store
from forgelens.llm.minhash import LshBanding, ngram_hashes
from forgelens.llm.set_overlap import find_component_roots, jaccard_matrix
from forgelens.operators.components import connected_components
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k

# Minimum size counted per text, so that a block's byte limit also bounds its row count.
_LEAST_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for the similarity join.

    `recall` is the probability of finding a pair exactly at `threshold`; it is higher for more
    similar pairs. `block_bytes` bounds per-task memory and does not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_bytes: int = 2 << 20

    def banding(self) -> LshBanding:
        """Return the LSH band and row counts for the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`.

    `n_links` counts the other rows whose similarity to this row meets the threshold. Transitively
    linked rows form a cluster, whose `class_id` is its minimum `doc_id` (nulls first).
    """
    # The epsilon above the midpoint keeps rounding from admitting a pair just below the threshold.
    clusters = _cluster_documents(
        docs, config, core_similarity=(1 + config.threshold) / 2 + 1e-12
    )
    return skew_join(docs.select("doc_id", _text_digest()), clusters, "digest").select(
        "doc_id", col("first.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's row with the minimum `doc_id` unchanged, breaking ties arbitrarily."""
    # Link counts are not needed here, so a core can include every node linked to its leader.
    clusters = _cluster_documents(docs, config, core_similarity=config.threshold)
    representatives = clusters.filter(col("key") == col("first")).select("key")
    return _lookup_documents(docs, representatives).select("row.*")


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _lookup_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each `key` in `keys` to its document, deduplicating repeated rows."""
    return top_k(
        join_wide_rows(docs, row_key(), keys, "inner"), ["key"], ["key"], 1, "copy"
    ).drop("copy")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, core_similarity: float
) -> DataFrame:
    """Return each text's `digest`, minimum `key`, `n_links` and its cluster's `first` key."""
    nodes = store(_build_nodes(docs, config))
    members = store(
        _lookup_documents(
            docs.select("doc_id", "text"), _find_candidate_nodes(nodes, config)
        )
        .withColumn("text", sanitize_utf8("row.text"))
        .drop("key", "row")
    )
    cores = store(_assign_cores(members, config, core_similarity))
    verified = store(
        _count_core_links(cores).unionByName(_verify_candidates(members, cores, config))
    )
    labels = connected_components(verified.select("node", "root").toDF("a", "b"))
    linked_nodes = store(
        verified.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(labels, "node")
        .join(nodes.select("node", "key"), "node")
    )
    representatives = linked_nodes.groupBy("label").agg(F.min("key").alias("first"))
    assignments = skew_join(linked_nodes.drop("key"), representatives, "label")
    return nodes.join(assignments, "node", "left").select(
        "digest",
        "key",
        coalesce("first", "key").alias("first"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def _build_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with `node` ids increasing in digest order."""
    banding, ngram = config.banding(), config.ngram

    def compute_band_hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *passthrough, text in rows:
            yield *passthrough, banding.band_hashes(ngram_hashes(text, ngram))

    text_bytes = greatest(octet_length("text"), lit(_LEAST_BYTES))
    texts = docs.select(
        _text_digest(),
        row_key().alias("key"),
        least(text_bytes, lit(config.block_bytes)).alias("bytes"),
        sanitize_utf8(),
    )
    schema = extend_schema(texts, ["digest", "key", "bytes"], "bands array<bigint>")
    return (
        map_rows(texts, compute_band_hashes, schema)
        .groupBy("digest", "bytes")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .orderBy("digest")
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their per-band `leaders`.

    In a band with no collision, a node gets a negative placeholder leader unique to that node.
    """
    band_entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    shared_buckets = (
        band_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    leaders = transform(
        sequence(lit(0), lit(config.banding().bands - 1)),
        lambda band: coalesce(try_element_at("led", band), -1 - col("node")),
    )
    return (
        skew_join(band_entries, shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("band", "leader"))).alias("led"))
        .join(nodes, "node")
        .select("node", "key", "copies", "bytes", leaders.alias("leaders"))
    )


def _explode_cells(members: DataFrame) -> DataFrame:
    cells = array_distinct(F.filter("leaders", lambda leader: leader >= 0))
    return members.select("node", "bytes", explode(cells).alias("cell"))


def _assign_cores(
    members: DataFrame, config: SimilarityConfig, core_similarity: float
) -> DataFrame:
    """Return the nodes similar enough to the leader (`core`) of their largest oversized cell."""
    ngram = config.ngram

    def filter_core_members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (core, leader_text), group in groupby(rows, itemgetter(0, 1)):
            leader_ngrams = _ngram_set(leader_text, ngram)
            for *_, node, copies, text in group:
                node_ngrams = _ngram_set(text, ngram)
                overlap = len(
                    np.intersect1d(node_ngrams, leader_ngrams, assume_unique=True)
                )
                if (
                    overlap / (len(node_ngrams) + len(leader_ngrams) - overlap)
                    >= core_similarity
                ):
                    yield node, core, copies

    node_cells = _explode_cells(members)
    cell_sizes = node_cells.groupBy("cell").agg(F.sum("bytes").alias("size"))
    oversized = cell_sizes.filter(col("size") > config.block_bytes)
    largest_cells = (
        skew_join(node_cells, oversized, "cell")
        .groupBy("node")
        .agg(F.max(struct("size", "cell"))["cell"].alias("core"))
    )
    leaders = members.select(col("node").alias("cell"), "text").join(
        oversized, "cell", "semi"
    )
    pairs = skew_join(
        members.join(largest_cells, "node"), leaders.toDF("core", "center"), "core"
    )
    schema = "node bigint, core bigint, copies bigint"
    return map_rows(
        pairs.select("core", "center", "node", "copies", "text"),
        filter_core_members,
        schema,
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    links = (col("size") - col("copies")).alias("links")
    return skew_join(cores, core_sizes, "core").select(
        "node", col("core").alias("root"), links
    )


def _verify_candidates(
    members: DataFrame, cores: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each `node` with its `links` count and local component `root`, per block pair."""
    tiles = (
        members.join(_routes(members, cores, config.block_bytes), "node")
        .select("node", "core", "copies", "leaders", "text", inline("route"))
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config)

    schema = "node bigint, root bigint, links bigint"
    return tiles.groupBy("cell", "low", "high").applyInArrow(verify, schema)


def _routes(members: DataFrame, cores: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node a `block` per `cell`, with the number of blocks to compare (`partners`).

    The cell's largest core occupies the last blocks, which are not compared with each other. A
    node that belongs to no core gets a unique negative `core` id.
    """
    core = col("core")
    node_cells = _explode_cells(members).join(cores, "node", "left")
    node_cells = node_cells.withColumn("core", coalesce(core, -1 - col("node")))
    main_core_bytes = coalesce("main.bytes", lit(0))
    cells = (
        node_cells.groupBy("cell", greatest(core, lit(-1)).alias("core"))
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("cell")
        .agg(
            F.max(when(core >= 0, struct("bytes", core))).alias("main"),
            F.sum("bytes").alias("bytes"),
        )
        .select(
            "cell",
            col("main.core").alias("main"),
            ceil(main_core_bytes / block_bytes).alias("inner"),
            ceil((col("bytes") - main_core_bytes) / block_bytes).alias("outer"),
        )
    )
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    in_main_core = core == col("main")
    block = when(in_main_core, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    return (
        skew_join(node_cells, cells.filter(n_outer > 0), "cell")
        .withColumn(
            "partners", when(in_main_core, n_outer).otherwise(n_outer + n_inner)
        )
        .groupBy("node", core)
        .agg(
            collect_list(struct("cell", block.alias("block"), "partners")).alias(
                "route"
            )
        )
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, cores, copies, block = map(
        np.asarray, tile.select(["node", "core", "copies", "block"])
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    collisions = leaders[left, None] == leaders[None, right]
    first_leader = np.take_along_axis(leaders[left], collisions.argmax(axis=2), axis=1)
    is_candidate = (
        collisions.any(axis=2)
        & (first_leader == cell)
        & (cores[left, None] != cores[right])
    )

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    if is_candidate.any():
        ngram_sets = [
            _ngram_set(text, config.ngram) for text in tile["text"].to_pylist()
        ]
        is_similar = jaccard_matrix(ngram_sets, left, right) >= config.threshold
        adjacency[np.ix_(left, right)] = is_candidate & is_similar
        adjacency |= adjacency.T
    link_counts = adjacency @ copies
    columns = {
        "node": nodes,
        "root": nodes[find_component_roots(adjacency)],
        "links": link_counts,
    }
    return pa.table({name: values[link_counts > 0] for name, values in columns.items()})


def _ngram_set(text: str, size: int) -> np.ndarray:
    hashes = np.sort(ngram_hashes(text, size))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
