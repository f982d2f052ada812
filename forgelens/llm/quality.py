"""Text quality rules: a table of thresholds compiled into a single projection.

Uses only built-in functions and needs no shuffle. Words are split on ASCII whitespace, and blank
lines are ignored. Each row is evaluated independently, so ids may be null or duplicated. An empty
text has no words and fails. Evaluating a text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forgelens.llm.columns import (
    ASCII_WHITESPACE,
    let,
    text_or_empty,
    rolling_reduce,
    total,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Base rules, which apply regardless of the configured thresholds.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most common function words in each supported language.
_FUNCTION_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}
DEFAULT_STOP_WORDS = frozenset(" ".join(_FUNCTION_WORDS.values()).split())

# Metrics available to thresholds, as (numerator, denominator). Plain counts have no denominator.
QUALITY_METRICS = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on one of the `QUALITY_METRICS`. A ratio with a zero denominator is 0."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"{self.measure!r} is not among the measures {sorted(QUALITY_METRICS)}"
            )

    def holds(self, counts: Column) -> Column:
        """Return whether the metric computed from `counts` is within the bounds."""
        count, divisor = QUALITY_METRICS[self.measure]
        value = (
            counts[count] / greatest(counts[divisor], lit(1))
            if divisor
            else counts[count]
        )
        return value.between(self.at_least, self.at_most)


DEFAULT_THRESHOLDS = (
    Threshold("word_length", at_least=3, at_most=12),
    Threshold("symbol_ratio", at_most=0.2),
    Threshold("stop_word_ratio", at_least=0.03),
    Threshold("stutter_ratio", at_most=0.3),
    Threshold("line_length", at_least=3),
    Threshold("duplicate_line_ratio", at_most=0.5),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id` and the fields produced by `build_quality_struct`."""
    assessed = docs.select(
        "doc_id",
        build_quality_struct(text_or_empty(), thresholds, stop_words).alias("found"),
    )
    return assessed.select("doc_id", "found.*")


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Keep only the rows whose text passes the base rules and every threshold."""
    return docs.filter(
        build_quality_struct(text_or_empty(), thresholds, stop_words)["kept"]
    )


def build_quality_struct(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Compile the rules into one struct: all counts, `base_failed`, `kept` and `failed_rules`.

    `failed_rules` is a comma-separated list of the metrics that are out of bounds.
    """

    def apply_rules(counts: Column) -> Column:
        base_failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        violations = [when(~rule.holds(counts), rule.measure) for rule in thresholds]
        failed_rules = concat_ws(",", *violations)
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (failed_rules == ""))
            .withField("failed_rules", failed_rules)
        )

    words = array_remove(split(text, f"[{ASCII_WHITESPACE}]+"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    counts = let(
        struct(words.alias("words"), lines.alias("lines")),
        lambda parts: _compute_text_counts(
            text, parts["words"], parts["lines"], stop_words
        ),
    )
    return let(counts, apply_rules)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, _has_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _has_bullet(line: Column) -> Column:
    return substring(btrim(line, lit(ASCII_WHITESPACE)), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        btrim(line, lit(ASCII_WHITESPACE)),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once, compared by 64-bit hash."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    def count_repeated_words(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        starts = let(sort_array(windows), find_duplicate_starts)
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    word_hashes = transform(words, lambda word: xxhash64(word))
    return let(
        rolling_reduce(word_hashes, REPEAT_WINDOW, xxhash64), count_repeated_words
    )
