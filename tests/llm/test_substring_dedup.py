"""Tests for substring deduplication."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, strategies

from forgelens.llm.corpus import Corpus
from forgelens.llm.substring_dedup import remove_duplicate_substrings
from forgelens.llm.suffix_buckets import find_anchor_runs, sort_suffixes
from tests.builders import values
from tests.llm.texts import to_sorted_tuples, documents, generate_text

SMALL_ALPHABET_BYTES = strategies.lists(
    strategies.sampled_from(b"aab\xff"), max_size=120
).map(bytes)


def assert_matches_brute_force(docs_df, size=200, **options):
    rows = [
        (doc_id, (text or "").encode())
        for doc_id, text in values(docs_df, "doc_id", "text")
    ]
    substring_counts = Counter(
        text[offset : offset + size]
        for _, text in rows
        for offset in range(len(text) - size + 1)
    )
    expected = []
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - size + 1):
            if substring_counts[text[offset : offset + size]] > 1:
                duplicate_mask[offset : offset + size] = b"x" * size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_duplicate_substrings(docs_df, size, **options).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@given(SMALL_ALPHABET_BYTES, strategies.integers(1, 40))
def test_sorts_and_groups_suffixes_up_to_depth(text, depth):
    suffixes, pointers = sort_suffixes(text, depth)
    prefixes = sorted(text[offset : offset + depth] for offset in range(len(text)))
    assert [text[offset : offset + depth] for offset in suffixes] == prefixes
    assert list(pointers) == [
        prefixes.index(text[offset : offset + depth]) for offset in range(len(text))
    ]


@given(SMALL_ALPHABET_BYTES, strategies.integers(1, 40))
def test_suffix_anchor_is_position_independent(text, depth):
    if len(text) >= depth:
        starts, anchors = find_anchor_runs(text, depth)
        for offset in range(len(text) - depth + 1):
            assert (
                anchors[starts <= offset][-1]
                == find_anchor_runs(text[offset : offset + depth], depth)[1][0]
            )


@pytest.mark.parametrize(
    ("size", "max_bucket_pieces"), [(200, 8192), (200, 2), (11, 3)]
)
def test_edge_cases_match_brute_force_regardless_of_bucket_splits(
    spark, size, max_bucket_pieces
):
    rng = random.Random(5)
    shared_text = generate_text("common", 150).replace("e", "é")
    excerpts = [
        shared_text[rng.randrange(400) :][: rng.randrange(150, 400)] for _ in range(60)
    ]
    texts = [
        f"{generate_text(n, n % 7)}{excerpt}{generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    exact_text, short_text, split_text = (
        generate_text(seed, 80)[:300] for seed in ("exact", "short", "halved")
    )
    texts += [
        exact_text[:200],
        f"<{exact_text[:200]}>",
        f"[{short_text[:199]}]",
        f"({short_text[:199]})",
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        generate_text("self", 50) * 2,
    ]
    texts += ["y" * 200, "z" * 201, "ab" * 101, "\0" * 300, "", None]
    rows = [
        *enumerate(texts),
        *[(500, generate_text("twin", 60))] * 2,
        (None, shared_text),
        (3, generate_text(0, 90)),
    ]
    assert_matches_brute_force(
        documents(spark, rows), size, max_bucket_pieces=max_bucket_pieces
    )


def test_very_long_texts_match_brute_force(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        (1, long_text),
        (2, long_text[65_400:65_700]),
        (3, long_text[100_000:200_000]),
        (4, "word " * 30_000),
    ]
    assert_matches_brute_force(documents(spark, rows))


def test_sample_corpus_matches_brute_force(spark, medium):
    assert_matches_brute_force(Corpus(spark, medium).documents())
