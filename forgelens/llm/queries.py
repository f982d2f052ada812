"""Predefined queries, each applying one operator to a whole table in a corpus folder.

They return counts and digests instead of full texts. The `*_SQL` constants are the equivalent
DuckDB queries, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    inline,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from forgelens.llm.corpus import Corpus
from forgelens.llm.decontamination import find_contamination
from forgelens.llm.jaccard_join import jaccard_join
from forgelens.llm.license_scan import scan_licenses
from forgelens.llm.line_dedup import dedup_lines
from forgelens.llm.packing import pack_documents
from forgelens.llm.quality import DEFAULT_STOP_WORDS, assess_quality
from forgelens.llm.substring_dedup import remove_duplicate_substrings
from forgelens.llm.toxicity import train_toxicity
from forgelens.llm.url_filter import classify_urls
from forgelens.llm.warc_reader import list_captures, read_warc
from forgelens.llm.warc_writer import write_warc
from forgelens.scratch import new_scratch_path

# URL allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out about 20% of the labels from training."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents()
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    model = train_toxicity(docs, corpus.labels().filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").cast("bigint").alias("n_passages"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return jaccard_join(Corpus(spark, folder).documents())


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and hash each document's remaining text."""
    return remove_duplicate_substrings(Corpus(spark, folder).documents()).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's capture metadata."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(Corpus(spark, folder).pages(), warc_path)
    return list_captures(read_warc(spark, warc_path)).drop("url", "n_segments")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(Corpus(spark, folder).pages(), rules)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that preserve the corpus's source mixture."""
    return with_checksums(pack_documents(Corpus(spark, folder).documents())).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids."""
    piece_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*piece_cols, "sequence_id", "offset", "source", "ids")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses detected in each document and count the words changed in their notices."""
    changes = flatten(concat("notices.missing", "notices.added"))
    return scan_licenses(Corpus(spark, folder).documents()).select(
        "doc_id",
        nullif(array_join("licenses", ","), lit("")).alias("licenses"),
        size("notices").cast("bigint").alias("n_notices"),
        size(changes).cast("bigint").alias("n_changed_words"),
        array_max("notices.saving").alias("best_saving"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(Corpus(spark, folder).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    corpus = Corpus(spark, folder)
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and hash each remaining text."""
    return dedup_lines(Corpus(spark, folder).documents()).select(
        "row.doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


QUERIES = (
    toxicity_scores,
    near_duplicate_classes,
    repeated_substrings,
    warc_round_trip,
    url_verdicts,
    packed_pieces,
    license_notices,
    quality_verdicts,
    benchmark_contamination,
    deduplicated_lines,
)


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM referring
"""

URL_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_STOP_WORDS_SQL = str(
    sorted({*DEFAULT_STOP_WORDS, *map(str.capitalize, DEFAULT_STOP_WORDS)})
)

QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps (step) GROUP BY 1
), by_word AS (
    SELECT doc_id, avg(coalesce(run[1] = run[2], false)::INT) AS stutter_ratio,
        avg((run[1] IN {_STOP_WORDS_SQL})::INT) AS stop_ratio
    FROM windows GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            if(word_chars / greatest(n_words, 1) BETWEEN 3 AND 12, NULL, 'word_length'),
            if(5 * n_symbols <= n_words, NULL, 'symbol_ratio'),
            if(stop_ratio >= 0.03, NULL, 'stop_word_ratio'),
            if(stutter_ratio > 0.3, 'stutter_ratio', NULL),
            if(n_words >= 3 * greatest(len(lines), 1), NULL, 'line_length'),
            if(2 * n_dup_lines <= len(lines), NULL, 'duplicate_line_ratio'),
            if(10 * len([1 FOR line IN lines
                    IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•] .*[^\x20\x09-\x0D]')])
                <= 9 * len(lines), NULL, 'bullet_line_ratio'),
            if(2 * len([1 FOR line IN lines
                    IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')])
                <= len(lines), NULL, 'ellipsis_line_ratio')
        ) AS failed_rules
    FROM parts LEFT JOIN covered USING (doc_id) LEFT JOIN by_word USING (doc_id)
)
SELECT * EXCLUDE failed_rules, NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM measured
"""

_WORDS_SQL = rf"""regexp_extract_all(
    {_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place:place + 12] AS run
    FROM items, unnest(generate_series(1, greatest(len(words) - 12, 1))) places (place)
    WHERE len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), runs AS (
    SELECT doc_id, place, words[:size] AS run
    FROM ahead, (SELECT DISTINCT len(run) AS size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM runs JOIN windows USING (run), unnest(range(len(run))) steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace(
        {_ascii_lower_sql("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM placed
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
        AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
