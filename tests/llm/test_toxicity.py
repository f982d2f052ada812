"""Tests for toxic passage detection. The toxic terms are synthetic."""

import sys

import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col, crc32, inline, when

from forgelens.llm.corpus import Corpus
from forgelens.llm.lexicon import lower_preserving_offsets, scan
from forgelens.llm.queries import toxicity_scores
from forgelens.llm.segments import find_maximal_segments
from forgelens.llm.toxicity import ToxicityModel, TrainingConfig, train_toxicity
from tests.builders import create_df, values
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, create_documents_df, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXT = "vyle Zyxwat and quuxhead"


def reference_find_segments(scores, offset=0):
    """Find the maximum-sum segment (earliest and shortest on ties), then recurse on both sides."""
    spans = [
        (start, end) for end in range(len(scores) + 1) for start in reversed(range(end))
    ]
    start, end = max(spans, key=lambda span: sum(scores[slice(*span)]), default=(0, 0))
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_find_segments(scores[:start], offset),
        best_segment,
        *reference_find_segments(scores[end:], best_segment[1]),
    ]


@given(strategies.lists(strategies.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, -1) == reference_find_segments(scores)


def test_lowercasing_preserves_length():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert len(lower_preserving_offsets(all_chars)) == len(all_chars)


@given(
    strategies.lists(strategies.sampled_from(["İzmir", "a", "é", "Zyx"]), max_size=30)
)
def test_segment_word_and_character_offsets_agree(words):
    text = "🚀, ".join(words)
    _, segments = scan(text, {"zyx": 2.5}, -1)
    for start, end, start_char, end_char, _ in segments:
        assert text[start_char:end_char] == "🚀, ".join(words[start:end])
    assert sum(
        words[start:end].count("Zyx") for start, end, *_ in segments
    ) == words.count("Zyx")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 40)} {TOXIC_TEXT if n < 20 else ''}" for n in range(120)
    ] + [None, ""]
    texts += [f"{generate_text('viral', 200)} {TOXIC_TEXT} share{n}" for n in range(60)]
    labels = [(n, int(TOXIC_TEXT in (text or ""))) for n, text in enumerate(texts)]
    labels += [(0, 0), (0, 1), (30, None), (None, 1), (9999, 1)]
    return train_toxicity(
        create_documents_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_finds_all_toxic_passages_in_very_long_text(spark, model):
    text = f"{generate_text('a', 50_000)} {TOXIC_TEXT} {generate_text('b', 50_000)} {TOXIC_TEXT} {TOXIC_TEXT}"
    scored_df = model.score(create_documents_df(spark, [text]))
    passages = values(scored_df.select(inline("passages")), "start", "end")
    assert passages == [(50_000, 50_004), (100_004, 100_012)]
    assert scored_df.first().score > 0.5
    excerpts = [
        text[passage.start_char : passage.end_char]
        for passage in scored_df.first().passages
    ]
    assert excerpts == [TOXIC_TEXT, f"{TOXIC_TEXT} {TOXIC_TEXT}"]


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    untrained_model = ToxicityModel(
        ({}, -1.0), model.tail, model.intercept, model.slope
    )
    for name, original_model in {
        "trained": model,
        "untrained": untrained_model,
    }.items():
        original_model.save(spark, f"{tmp_path}/{name}")
        assert ToxicityModel.load(spark, f"{tmp_path}/{name}") == original_model


def test_scores_depend_only_on_text(spark, model):
    toxic_rows = [
        (None, f"{generate_text('c', 30)} zyxwats, QUUXHEADED!"),
        *[(1, TOXIC_TEXT)] * 2,
    ]
    non_toxic_rows = [(1, generate_text("viral", 200)), (2, ""), (3, None)]
    scored_df = model.score(documents(spark, toxic_rows + non_toxic_rows))
    assert values(scored_df.where("score >= 0.5 AND score <= 1"), "doc_id") == [
        None,
        1,
        1,
    ]
    assert values(scored_df.where("score >= 0 AND score < 0.5"), "doc_id") == [1, 2, 3]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = create_documents_df(spark, [TOXIC_TEXT, generate_text(0, 30)])
    model = train_toxicity(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), TrainingConfig(max_examples=1)
    )
    assert max(values(model.score(docs_df), "score")) < 0.5


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large):
    labeled_pdf = (
        toxicity_scores(spark, large)
        .join(Corpus(spark, large).labels(), "doc_id")
        .toPandas()
    )
    positive_rates = labeled_pdf[labeled_pdf.held_out].groupby("toxic").predicted.mean()
    # About 1 in 15 documents labeled toxic contains no toxic terms.
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, medium, monkeypatch):
    baseline_scores = toxicity_scores(spark, medium).toArrow()
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = Corpus(spark, medium).labels().withColumn("toxic", flipped_label)
    monkeypatch.setattr(Corpus, "labels", lambda _: labels_df)
    assert_same_rows(toxicity_scores(spark, medium), baseline_scores)
