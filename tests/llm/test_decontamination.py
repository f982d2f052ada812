"""Tests for benchmark decontamination."""

import random
import re

from pyspark.sql.functions import col, explode, inline, lit, split

from forgelens.llm import decontamination
from forgelens.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.builders import values
from tests.llm.texts import (
    to_sorted_tuples,
    documents,
    create_documents_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 13)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_find_matches(text, items):
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def test_matches_brute_force_for_all_item_lengths(spark, monkeypatch):
    # An undersized filter must not affect the results.
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", 2)
    rng = random.Random(3)

    def generate_random_text(num_words):
        return "".join(
            rng.choices(["a ", "A, ", "b_", "é\n", "É ", "7-", "x\xa0y "], k=num_words)
        )

    items = [(size, generate_random_text(size)) for size in range(3, 30)]
    items += [
        (40, "lonely"),
        (41, "?!"),
        (42, None),
        (None, "b b"),
        items[9],
        (43, "a " * 40),
    ]
    rows = []
    for doc_id in range(80):
        excerpt = (rng.choice(items)[1] or "")[rng.choice([0, 0, 4]) :]
        rows.append(
            (
                doc_id,
                f"{generate_random_text(rng.choice([0, 3, 30]))}{excerpt} {generate_random_text(doc_id % 9)}",
            )
        )
    rows += [rows[5], (5, "Lonely."), (None, items[20][1]), (None, None), (90, "")]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    expected = [(doc_id, *reference_find_matches(text, items)) for doc_id, text in rows]
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_sorted_tuples(expected)


def test_finds_matches_across_chunk_boundaries_in_long_text(spark):
    starts = [*range(495, 516), 100_000]
    docs_df = create_documents_df(
        spark, [f"{generate_text(0, start)} {QUESTION} {QUESTION}" for start in starts]
    )
    result_df = find_contamination(
        docs_df, documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    spans = values(result_df.select(inline("spans")), "start", "end")
    assert spans == [(start, start + 26) for start in starts]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    partial_question = QUESTION.rsplit(" ", 1)[0]
    clean_rows = [
        (1, f"{QUESTION} {generate_text(0, 248)}"),
        (2, partial_question),
        (2, partial_question),
        (None, None),
        (3, ""),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, f"{QUESTION} {generate_text(0, 247)}"),
            (None, QUESTION.upper()),
        ],
    )
    result_df = drop_contaminated(
        docs_df, documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(documents(spark, clean_rows))


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [QUESTION]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_winnowing_keeps_about_two_in_seven_hashes(spark):
    fingerprints = winnow(
        split(lit(generate_text(0, 1012)), " "), 13, col("id").cast("int"), 10
    )
    assert (
        250
        < spark.range(0, 1000, 10).select(explode(fingerprints)).distinct().count()
        < 320
    )
