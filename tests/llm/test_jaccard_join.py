"""Tests for the n-gram Jaccard similarity join."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from forgelens.llm import jaccard_join as module
from forgelens.llm.corpus import Corpus
from forgelens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from forgelens.llm.minhash import LshBanding, ngram_hashes
from tests.builders import values
from tests.llm.texts import (
    to_sorted_tuples,
    documents,
    create_documents_df,
    generate_text,
)


def reference_jaccard_join(rows):
    ngram_sets, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        ngram_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        )
        for ngram in ngram_sets[-1]:
            inverted_index[ngram].append(row_index)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    link_counts = Counter()
    components = [{row_index} for row_index in range(len(rows))]
    for (left, right), overlap in overlap_counts.items():
        if 5 * overlap >= 4 * (
            len(ngram_sets[left]) + len(ngram_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            merged = components[left] | components[right]
            for row_index in merged:
                components[row_index] = merged
    return [
        (
            doc_id,
            min(rows[member][0] for member in components[row_index]),
            link_counts[row_index],
        )
        for row_index, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize("block_bytes", [2 << 20, 30_000])
def test_classes_and_links_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(4)
    texts = [generate_text(seed, 100) for seed in range(6)]
    for step in range(150):
        words = rng.choice(texts).split()
        words[rng.randrange(100)] = f"edit{step % 40}"
        texts.append(" ".join(words))
    texts += [
        texts[9],
        texts[9],
        texts[9].upper(),
        None,
        "",
        " \n",
        "one two",
        "One  two",
        "one",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [rows[20], (rows[0][0], texts[1])]
    docs_df = documents(spark, rows)
    config = SimilarityConfig(block_bytes=block_bytes)
    expected = reference_jaccard_join(rows)
    assert to_sorted_tuples(jaccard_join(docs_df, config)) == to_sorted_tuples(expected)
    retained_ids = values(drop_near_duplicates(docs_df, config), "doc_id")
    assert set(retained_ids) == {class_id for _, class_id, _ in expected}


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    def spy_routes(*args):
        captured_routes.append(original_routes(*args))
        return captured_routes[-1]

    original_routes = module._routes
    captured_routes = []
    base_text = generate_text("page", 100)
    monkeypatch.setattr(module, "_routes", spy_routes)
    texts = [f"{base_text} visitor{n}" for n in range(3000)] + [
        f"{base_text} {generate_text(0, 15)}"
    ]
    result_df = jaccard_join(
        create_documents_df(spark, texts), SimilarityConfig(block_bytes=100_000)
    )
    assert set(values(result_df, "class_id", "n_links")) == {(0, 3000)}
    (total_partners,) = (
        captured_routes[0].select(inline("route")).agg(F.sum("partners")).first()
    )
    assert total_partners < 3 * len(texts)


def test_sample_corpus_matches_brute_force(spark, medium):
    docs_df = Corpus(spark, medium).documents()
    assert to_sorted_tuples(jaccard_join(docs_df)) == to_sorted_tuples(
        reference_jaccard_join(values(docs_df, "doc_id", "text"))
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    prefix = generate_text("long", 60_000)
    texts = [
        generate_text(0, 104),
        generate_text(0, 84),
        generate_text(1, 104),
        generate_text(1, 83),
    ]
    texts += [
        f"{prefix} {generate_text(num_words, num_words)}"
        for num_words in (5000, 5001, 20_000)
    ]
    actual = values(
        jaccard_join(create_documents_df(spark, texts)), "doc_id", "class_id"
    )
    assert [class_id for _, class_id in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_class(spark):
    canonical_rows = [
        (1, generate_text(0, 100)),
        (None, generate_text(1, 100)),
        (None, generate_text(2, 100)),
        (1, "x"),
        (7, None),
    ]
    duplicate_rows = [
        canonical_rows[0],
        (2, generate_text(0, 99)),
        (0, generate_text(1, 98)),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, canonical_rows + duplicate_rows)
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, canonical_rows)
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1, 0.9)]
)
def test_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = LshBanding.for_recall(threshold, recall)
    smaller_banding = LshBanding(banding.bands - 1, banding.rows)
    assert smaller_banding.recall(threshold) < recall <= banding.recall(threshold)


def test_band_collision_rate_matches_theoretical_probability():
    banding = SimilarityConfig().banding()
    collisions = [
        np.equal(
            *(
                banding.band_hashes(ngram_hashes(generate_text(seed, n), 5))
                for n in (104, 84)
            )
        )
        for seed in range(1500)
    ]
    assert np.mean(collisions) == pytest.approx(0.8**banding.rows, rel=0.04)
    assert np.any(collisions, axis=1).mean() > 0.998
