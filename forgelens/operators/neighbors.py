"""Exact k-nearest neighbors by Jaccard similarity, avoiding pair explosion on high-degree members.

Items are self-joined directly only on low-degree members. The remaining members are hubs, and pairs
that share only hubs are found in three steps that never drop a true nearest neighbor:

1. Group items with identical hub sets into equivalence classes, each with one representative. The
   smallest items of a class are the most similar to any other item, so only the first k + 1 are
   neighbor candidates.
2. Compare each class with a few likely matches to get a lower bound on each item's k-th highest
   similarity.
3. Compare other classes only if upper bounds on their overlap can reach that threshold. Each hub's
   classes are split into blocks, so a task checks a pair of blocks rather than an entire hub.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import row_numbers, top_k
from forgelens.scratch import materialize, materialize_measured

# Members linked to more items than this are hubs. Affects performance only, not results.
HUB_DEGREE_THRESHOLD = 256

_PAIR_COLUMNS = ("item", "size", "other", "other_size")
_ITEM_ATTRIBUTES = ("size", "hubs", "bits")
_NUM_MINHASHES = 8
_NUM_BITMAPS = 4


def find_jaccard_neighbors(
    links: DataFrame,
    k: int,
    min_shared: int = 1,
    hub_threshold: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Find each item's `k` nearest neighbors, given distinct (`item`, `member`) rows.

    Returns `item`, `other`, `shared`, `similarity` and `rank` for pairs that share at least
    `min_shared` members. Ties are broken by `other` in ascending order.
    """

    def select_nearest(pairs: DataFrame) -> DataFrame:
        scored = pairs.filter(
            (col("item") != col("other")) & (col("shared") >= min_shared)
        )
        scored = scored.withColumn("similarity", _jaccard_similarity(col("shared")))
        return top_k(scored, ["item"], [desc("similarity"), "other"], k, "rank")

    def merge_candidates(current: DataFrame, candidates: DataFrame) -> DataFrame:
        # Candidates count only shared hubs, so the maximum count per pair is the true overlap.
        combined = candidates.unionByName(current.select(candidates.columns))
        return select_nearest(
            combined.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))
        )

    links = materialize(links.select("item", "member"))
    sizes = links.groupBy("item").agg(count("*").alias("size"))
    links = skew_join(links, sizes.filter(col("size") >= min_shared), "item")
    is_hub = col("reach") > hub_threshold
    links, metrics = materialize_measured(
        _with_reach(links), hub_links=count_if(is_hub)
    )

    pairs = _count_shared_members(links.filter(~is_hub))
    if metrics["hub_links"]:
        classes = HubClasses(links.filter(is_hub), k, min_shared, hub_threshold)
        nearest = select_nearest(
            _symmetrize_pairs(_add_shared_hub_counts(pairs, links.filter(is_hub)))
        )
        nearest = materialize(
            merge_candidates(nearest, classes.offers(classes.alike_pairs()))
        )
        nearest = merge_candidates(
            nearest, classes.offers(classes.promising_pairs(nearest))
        )
    else:
        nearest = select_nearest(_symmetrize_pairs(pairs))
    return nearest.drop("size", "other_size")


class HubClasses:
    """Items linked to hubs, grouped into equivalence classes by hub set."""

    def __init__(
        self, hub_links: DataFrame, k: int, min_shared: int, block_size: int
    ) -> None:
        self.k = k
        self.min_shared = min_shared
        self.block_size = block_size
        hashes = [xxhash64(lit(seed), "member") for seed in range(_NUM_MINHASHES)]
        self.items = materialize(
            hub_links.groupBy("item", "size")
            .agg(
                # A 128-bit fingerprint of the hub set. XOR allows partial aggregation.
                struct(*map(bit_xor, hashes[:2])).alias("class"),
                count("*").alias("hubs"),
                array(*map(F.min, hashes)).alias("look"),
                array(
                    *[bit_xor(_bit_mask(value)) for value in hashes[:_NUM_BITMAPS]]
                ).alias("bits"),
            )
            .filter(col("hubs") >= min_shared)
        )
        self.smallest = materialize(
            top_k(self.items, ["class"], ["size", "item"], k + 1, "place")
        )
        self.stand_ins = self.smallest.filter(col("place") == 1).drop("place")
        representative_links = hub_links.select("item", "member").join(
            self.stand_ins, "item", "semi"
        )
        self.links = materialize(_with_reach(representative_links))

    def alike_pairs(self) -> DataFrame:
        """Pair each class representative with itself and the likeliest matches in its block.

        Blocks are formed by sorting the representatives by MinHash signature.
        """
        numbered = row_numbers(self.stand_ins, [], ["look", "item"], "seat")
        blocked = numbered.withColumn("block", ceil(col("seat") / self.block_size))
        pairs = blocked.join(
            blocked.select("block", *_alias_as_other(_ITEM_ATTRIBUTES)), "block"
        )
        order = [
            col("item") != col("other"),
            _jaccard_similarity(_bitmap_bound()).desc(),
            "other",
        ]
        return top_k(pairs, ["item"], order, 2 * self.k + 1, "place")

    def promising_pairs(self, nearest: DataFrame) -> DataFrame:
        """Return the pairs of class representatives whose items could still improve `nearest`.

        Uses prefix and positional filtering (Xiao et al., 2008): with hubs in a global order, two
        items share at most as many hubs as either has remaining from their first common one.
        """
        kth_best = nearest.filter(col("rank") == self.k).select("item", "similarity")
        thresholds = (
            self.items.join(kth_best, "item", "left")
            .groupBy("class")
            .agg(F.min(coalesce("similarity", lit(0.0))).alias("floor"))
        )
        num_blocks = ceil(col("reach") / self.block_size)
        postings = materialize(
            row_numbers(self.links, ["item"], [desc("reach"), "member"], "left")
            .filter(col("left") >= self.min_shared)
            .transform(skew_join, self.stand_ins.join(thresholds, "class"), "item")
            .drop("class", "look")
        )
        item_block = pmod(xxhash64("item"), num_blocks)
        all_blocks = explode(sequence(lit(0), num_blocks - 1))
        attributes = [*_ITEM_ATTRIBUTES, "left"]
        probes = postings.filter(col("left") / col("size") >= col("floor")).select(
            "member",
            item_block.alias("row"),
            all_blocks.alias("column"),
            "item",
            "floor",
            *attributes,
        )
        candidates = postings.select(
            "member",
            all_blocks.alias("row"),
            item_block.alias("column"),
            *_alias_as_other(attributes),
        )
        max_overlap = least("left", "other_left", _bitmap_bound())
        return (
            # A broadcast join would run all blocks in the few tasks that read the small input.
            probes.join(candidates.hint("merge"), ["member", "row", "column"])
            .filter(
                (max_overlap >= self.min_shared)
                & (_jaccard_similarity(max_overlap) >= col("floor"))
            )
            .select(*_PAIR_COLUMNS)
            .distinct()
        )

    def offers(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of class representatives into the top neighbor candidates for each item."""
        class_lookup = self.stand_ins.select("item", "class")
        class_pairs = (
            _add_shared_hub_counts(
                pairs.select(*_PAIR_COLUMNS, lit(0).alias("shared")), self.links
            )
            .filter(col("shared") >= self.min_shared)
            .join(class_lookup, "item")
            .join(class_lookup.toDF("other", "other_class"), "other")
            .select("class", "other_class", "shared")
        )
        smallest_items = self.smallest.select("class", "item", "size")
        candidates = class_pairs.join(
            smallest_items.toDF("other_class", "other", "other_size"), "other_class"
        )
        top_candidates = top_k(
            candidates,
            ["class", "shared"],
            ["other_size", "other"],
            self.k + 1,
            "place",
        )
        return skew_join(self.items, top_candidates, "class").select(
            *_PAIR_COLUMNS, "shared"
        )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _alias_as_other(columns: Sequence[str]) -> list[Column]:
    return [
        col("item").alias("other"),
        *[col(name).alias(f"other_{name}") for name in columns],
    ]


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def _bitmap_bound() -> Column:
    """Return the bitmap filter's upper bound on shared hubs (Sandes et al., 2017).

    Each differing bit implies a hub that only one of the two items has.
    """
    bits = col("bits")
    other_bits = col("other_bits")
    hamming_distances = [
        bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(_NUM_BITMAPS)
    ]
    return shiftright(col("hubs") + col("other_hubs") - greatest(*hamming_distances), 1)


def _with_reach(links: DataFrame) -> DataFrame:
    return skew_join(
        links, links.groupBy("member").agg(count("*").alias("reach")), "member"
    )


def _count_shared_members(links: DataFrame) -> DataFrame:
    """Count the shared members for each pair of items, with the smaller item first."""
    postings = links.select("member", "item", "size")
    return (
        postings.join(postings.toDF("member", "other", "other_size"), "member")
        .filter(struct("size", "item") < struct("other_size", "other"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = [
        col(a).alias(b)
        for a, b in zip(
            _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS, strict=True
        )
    ]
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), struct(*swapped))), "shared"
    )


def _add_shared_hub_counts(pairs: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Add each pair's common hubs to `shared` by semi-joining the hubs of `item` and `other`."""
    hub_links = hub_links.select("item", "member")
    matches = pairs.join(hub_links, "item").join(
        hub_links.toDF("other", "member"), ["other", "member"], "semi"
    )
    return (
        pairs.unionByName(matches.select(*_PAIR_COLUMNS, lit(1).alias("shared")))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
