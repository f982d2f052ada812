"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is 13 consecutive words of a benchmark item, or the entire item if it is shorter. For each
word sequence of that length, both the corpus and the benchmark keep only the k-gram with the
minimum hash. Identical sequences select the same fingerprint, so joining on it has no false
negatives. Each candidate hit is then expanded to its surrounding windows and verified exactly.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. Rows are
evaluated independently, so ids may be null or duplicated. Items without words match nothing.
Rows sharing an `item_id` count as one item; an item with a null id produces hits but is not listed.

Only built-in Spark functions are used. The corpus is scanned once, and only the words around a hit
are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forgelens.llm.columns import ascii_lower, let, text_or_empty, row_key, total
from forgelens.llm.frames import join_wide_rows, store, materialize_with_metrics
from forgelens.operators.joins import skew_join

WINDOW = 13
MAX_HIT_PERCENT = 5

# The regex is faster with characters listed individually than with ranges.
_SEPARATORS = "[{}]+".format(
    "".join(rf"\x{n:02x}" for n in range(128) if not chr(n).isalnum())
)

# Documents are split into overlapping passages to bound row size regardless of document length.
_PASSAGE_WORDS = 512
# Word sequences winnowed per row. Unrolled expressions support Spark codegen, unlike lambdas.
_RUNS_PER_ROW = 16
# A k-gram's position in its passage is packed into the low bits of its hash, so min returns both.
_PLACE_BITS = 10
_MAX_WINDOW = (1 << _PLACE_BITS) - _PASSAGE_WORDS
# Maximum number of 64-bit slots in the Bloom filter, regardless of benchmark size.
_FILTER_SLOTS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: float = MAX_HIT_PERCENT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated`.

    `spans` are the merged word ranges [`start`, `end`) that match a benchmark window, and `n_hit`
    is their total length. A document is contaminated if it has at least one match and the matches
    cover at least `max_hit_percent` of its words.
    """
    windows, stretches = _build_benchmark_windows(benchmark, window)
    word_counts, candidates = _find_candidate_hits(docs, windows, stretches, window)
    occurrences = store(_find_occurrences(candidates, windows))
    window_items = windows.select("window", "item_id").distinct()
    matched_items = (
        skew_join(
            occurrences.select("key", "window").distinct(), window_items, "window"
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = _merge_hit_spans(occurrences).drop("n_words").join(matched_items, "key")
    return (
        skew_join(word_counts, hits, "key", "left")
        .select(
            col("key.id").alias("doc_id"),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(max_hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: float = MAX_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    windows, stretches = _build_benchmark_windows(benchmark, window)
    _, candidates = _find_candidate_hits(docs, windows, stretches, window)
    hits = _merge_hit_spans(_find_occurrences(candidates, windows))
    contaminated_keys = hits.filter(_is_contaminated(max_hit_percent)).select("key")
    return join_wide_rows(docs, row_key(), contaminated_keys, "left_anti").select(
        "row.*"
    )


def winnow(
    words: Column, window_length: int, start_index: Column, num_windows: int
) -> Column:
    """Return the distinct fingerprints of `num_windows` sliding windows from `start_index`.

    Each fingerprint is packed with its position. Windows that extend past the last word may add
    extra fingerprints, which match nothing.
    """
    kgram_size = -(-3 * window_length // 5)
    kgrams_per_window = window_length - kgram_size + 1
    packed_hashes = [
        shiftleft(xxhash64(F.slice(words, pos + 1, kgram_size)), _PLACE_BITS).bitwiseOR(
            pos
        )
        for pos in (start_index + i for i in range(num_windows + kgrams_per_window - 1))
    ]
    minima = [
        reduce(least, packed_hashes[i : i + kgrams_per_window])
        for i in range(num_windows)
    ]
    return array_distinct(array(*minima))


def _extract_fingerprint(packed_hash: Column) -> Column:
    return shiftrightunsigned(packed_hash, _PLACE_BITS)


def _place(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")


def _normalized_words() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), _SEPARATORS), "")


def _is_contaminated(max_hit_percent: float) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= max_hit_percent * col("n_words"))


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into `spans` and count the covered words as `n_hit`.

    Starts and ends are sorted independently. A new span begins where a start exceeds the previous
    end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        span_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < get(starts, i + 1))
        )
        return arrays_zip(span_starts.alias("start"), span_ends.alias("end"))

    bounds = struct(
        sort_array("found.start").alias("starts"), sort_array("found.end").alias("ends")
    )
    return (
        occurrences.groupBy("key", "n_words")
        .agg(collect_set(struct("start", "end")).alias("found"))
        .select("key", "n_words", let(bounds, merge_intervals).alias("spans"))
        .withColumn(
            "n_hit", total(transform("spans", lambda span: span["end"] - span["start"]))
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark windows and the distinct winnowing lengths they use.

    Each window has a `fingerprint` located `lead` words from its start. Short items are winnowed
    with their length rounded down to a power of two. The lengths are returned so that the corpus
    is winnowed only for those in use.
    """
    if not 0 < window <= _MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {_MAX_WINDOW}")
    lengths = [
        window,
        *(1 << power for power in reversed(range((window - 1).bit_length()))),
    ]
    words, size = col("words"), F.size("words")

    def build_sliding_windows(item_words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(item_words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(item_words, start, window))

    item_windows = let(_normalized_words(), build_sliding_windows)
    packed_hash = coalesce(
        *[
            when(size >= length, winnow(words, length, lit(0), 1)[0])
            for length in lengths
        ]
    )
    winnow_length = coalesce(*[when(size >= length, length) for length in lengths])
    windows, metrics = materialize_with_metrics(
        benchmark.select("item_id", explode(item_windows).alias("words"))
        .filter(size > 0)
        .withColumn("placed", packed_hash)
        .select(
            "item_id",
            concat_ws(" ", words).alias("window"),
            size.alias("length"),
            winnow_length.alias("stretch"),
            _extract_fingerprint(col("placed")).alias("fingerprint"),
            _place(col("placed")).alias("lead"),
        ),
        stretches=collect_set("stretch"),
    )
    return windows, sorted(metrics["stretches"]) or [window]


def _find_candidate_hits(
    docs: DataFrame, windows: DataFrame, stretches: Sequence[int], window: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `n_words`, and the candidate fingerprints with their surrounding words."""
    is_count_row = col("fingerprint").isNull()
    position = _place(col("placed"))
    start = greatest(position - (window - 1), lit(0))
    scanned = store(
        _with_bloom_filter_flag(
            _fingerprint_documents(docs, stretches, window), windows
        )
        .filter(is_count_row | col("maybe_known"))
        .select(
            "key",
            "n_words",
            "fingerprint",
            (col("offset") + start).alias("offset"),
            (position - start).alias("place"),
            when(~is_count_row, F.slice("words", start + 1, 2 * window - 1)).alias(
                "words"
            ),
        )
    )
    return scanned.filter(is_count_row).select("key", "n_words"), scanned.filter(
        ~is_count_row
    )


def _find_occurrences(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `key`, `n_words`, `window`, `start` and `end` per match, possibly with duplicates."""
    window_offsets = windows.select("fingerprint", "lead", "length").distinct()
    start = col("place") - col("lead")
    window_words = F.slice("words", greatest(start, lit(0)) + 1, col("length"))
    candidate_windows = (
        skew_join(candidates, window_offsets, "fingerprint")
        .filter((start >= 0) & (start + col("length") <= F.size("words")))
        .select(
            "key",
            "n_words",
            concat_ws(" ", window_words).alias("window"),
            (col("offset") + start).alias("start"),
            (col("offset") + start + col("length")).alias("end"),
        )
    )
    return skew_join(candidate_windows, windows.select("window").distinct(), "window")


def _fingerprint_documents(
    docs: DataFrame, stretches: Sequence[int], window: int
) -> DataFrame:
    """Return the corpus fingerprints, each with the `words` and `offset` of its passage.

    Each document also gets one row with a null fingerprint, which carries its word count.
    """

    def split_passages(words: Column) -> Column:
        return transform(
            sequence(lit(0), F.size(words), lit(_PASSAGE_WORDS)),
            lambda offset: struct(
                F.size(words).cast("bigint").alias("n_words"),
                offset.alias("offset"),
                F.slice(words, offset + 1, _PASSAGE_WORDS + window - 1).alias("words"),
            ),
        )

    start = col("first")
    max_start = least(F.size("words"), lit(_PASSAGE_WORDS - 1))
    sentinel = array_repeat(
        lit(None).cast("bigint"), (col("offset") + start == 0).cast("int")
    )
    winnowed = [
        winnow(col("words"), length, start, _RUNS_PER_ROW) for length in stretches
    ]
    return (
        docs.select(row_key().alias("key"), "text")
        .select("key", inline(let(_normalized_words(), split_passages)))
        .withColumn("first", explode(sequence(lit(0), max_start, lit(_RUNS_PER_ROW))))
        .withColumn("winnowed", concat(sentinel, *winnowed))
        # With a plain explode, Spark would infer a filter that evaluates the winnowing twice.
        .select(
            "key",
            "n_words",
            "offset",
            "words",
            explode_outer("winnowed").alias("placed"),
        )
        .withColumn("fingerprint", _extract_fingerprint(col("placed")))
    )


def _with_bloom_filter_flag(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Add a `maybe_known` flag by probing a size-bounded broadcast Bloom filter.

    If the benchmark saturates the filter, the only effect is that more rows reach the exact join.
    """
    fingerprint = col("fingerprint")
    slot = pmod(shiftright(fingerprint, 12), lit(_FILTER_SLOTS))
    bitmask = expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    )
    bloom_filter = windows.groupBy(slot.alias("slot")).agg(
        bit_or(bitmask).alias("bits")
    )
    probed = fingerprints.join(broadcast(bloom_filter), slot == col("slot"), "left")
    return probed.withColumn("maybe_known", col("bits").bitwiseAND(bitmask) == bitmask)
