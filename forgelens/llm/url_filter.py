"""URL allowlist and blocklist filtering by longest matching rule.

The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased, and
the path from there to "?" or "#". Both are empty if the URL is null or has no "://". A rule matches
its host and all subdomains when its path is a prefix of the URL's. Ties in rule length go to the
longer host, then to the block rule. Each row is classified independently, including duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from forgelens.llm.columns import ascii_lower, text_or_empty, sanitize_utf8
from forgelens.llm.frames import extend_schema, map_rows, store
from forgelens.llm.url_trie import build_trie, longest_match
from forgelens.operators.joins import skew_join

VERDICTS = ("allow", "block")
# Roughly 100,000 rules, for which the trie uses about 100 MB per worker.
MAX_TRIE_BYTES = 2 << 20

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, best matching `rule` (or null) and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A null path is treated as empty; a missing
    host or unknown verdict raises ValueError. Rules totalling at most `max_trie_bytes` are
    broadcast as a trie to avoid shuffling pages. Larger rule sets are joined on host suffixes,
    with the same result.
    """
    rules = rules.select(
        ascii_lower(text_or_empty("host")).alias("rule_host"),
        text_or_empty("path").alias("rule_path"),
        when(col("verdict").isin(*VERDICTS), col("verdict") == "block").alias("blocks"),
    )
    total_bytes, n_invalid, max_labels, max_segments = rules.agg(
        F.sum(octet_length(concat("rule_host", "rule_path"))),
        count_if(col("blocks").isNull() | (col("rule_host") == "")),
        F.max(size(split("rule_host", r"\."))),
        F.max(size(split("rule_path", "/"))),
    ).first()
    if n_invalid or default not in VERDICTS:
        raise ValueError(
            f"every rule needs a host, and every verdict must be one of {VERDICTS}"
        )

    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(sanitize_utf8("url"), _HOST_PATH_PATTERN, 1)).alias(
            "host"
        ),
        regexp_extract(sanitize_utf8("url"), _HOST_PATH_PATTERN, 2).alias("path"),
    )
    if (total_bytes or 0) <= max_trie_bytes:
        matched = _match_in_trie(urls, rules)
    else:
        matched = _match_by_join(urls, rules, max_labels, max_segments)
    verdict = (
        when(col("blocks"), "block").when(~col("blocks"), "allow").otherwise(default)
    )
    return matched.select(*urls.columns, "rule", verdict.alias("verdict"))


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    trie = urls.sparkSession.sparkContext.broadcast(build_trie(rules.collect()))

    def match_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, host, path in rows:
            yield page_id, host, path, *longest_match(trie.value, host, path)

    return map_rows(
        urls,
        match_rows,
        extend_schema(urls, urls.columns, "rule string, blocks boolean"),
    )


def _match_by_join(
    urls: DataFrame, rules: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Match rules by joining on each host suffix and path prefix, up to the maximum rule depth."""

    def levels(col_name: str, separator: str, max_depth: int) -> Column:
        return sequence(lit(1), least(size(split(col_name, separator)), lit(max_depth)))

    def path_prefix(col_name: str, level: Column) -> Column:
        return F.slice(split(col_name, "/"), 1, level - 1)

    host_suffixes = transform(
        levels("host", r"\.", max_labels),
        lambda level: array_join(F.slice(split("host", r"\."), -level, level), "."),
    )
    path_prefixes = transform(
        levels("path", "/", max_segments), lambda level: path_prefix("path", level)
    )
    urls = store(urls)
    lookup_keys = (
        urls.select("host", "path")
        .distinct()
        .withColumn("rule_host", explode(host_suffixes))
        .withColumn("folder", explode(path_prefixes))
    )
    keyed_rules = rules.distinct().withColumn(
        "folder", path_prefix("rule_path", size(split("rule_path", "/")))
    )
    rule = concat("rule_host", "rule_path")
    precedence = struct(length(rule), length("rule_host"), "blocks", rule.alias("rule"))
    best_matches = (
        skew_join(lookup_keys, keyed_rules, ["rule_host", "folder"])
        .filter(col("path").startswith(col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.blocks")
    )
    return skew_join(urls, best_matches, ["host", "path"], "left")
