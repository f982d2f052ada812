"""Tests for document quality rules."""

import random
import re
from collections import Counter

import pytest

from forgelens.llm.corpus import Corpus
from forgelens.llm.quality import Threshold, assess_quality, filter_by_quality
from tests.builders import values
from tests.llm.texts import (
    to_sorted_tuples,
    documents,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "é\xa0#",
        "🚀\x0b",
        "\x1c|",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(150)] + [
        "",
        None,
    ]
    expected = [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(
            assess_quality(create_documents_df(spark, texts)),
            "doc_id",
            *BASE_COUNT_COLUMNS,
        )
        == expected
    )


def test_base_rules_at_boundary_values(spark):
    repeated_text = (
        f"{generate_text('twice', 15)} first {generate_text('twice', 15)} second"
    )
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        f"{repeated_text} {generate_text(1, 67)}",
        f"{repeated_text} {generate_text(1, 68)}",
    ]
    actual = values(
        assess_quality(create_documents_df(spark, texts), ()),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_reports_each_violated_threshold_in_failed_rules(spark):
    def build_text(line_template):
        return "\n".join(
            line_template.format(generate_text(seed, 8)) for seed in range(12)
        )

    text_by_failed_rule = {
        "": build_text("{}"),
        "word_length": build_text("{} " + "x" * 90),
        "symbol_ratio": build_text("{} ###"),
        "stop_word_ratio": build_text("{}").upper(),
        "stutter_ratio": build_text("{}" + " again" * 7),
        "line_length": re.sub(r"(\w{6}) (\w{6})", r"\1\n\2", build_text("{}")),
        "duplicate_line_ratio": build_text("{}\nclick here now\nclick here now"),
        "bullet_line_ratio": build_text(" - {}"),
        "ellipsis_line_ratio": build_text("{}… "),
    }
    actual = values(
        assess_quality(create_documents_df(spark, text_by_failed_rule.values())),
        "doc_id",
        "failed_rules",
    )
    assert actual == list(enumerate(text_by_failed_rule))


def test_thresholds_are_configurable(spark):
    docs_df = create_documents_df(spark, [generate_text(0, 30), generate_text(0, 31)])
    assert values(
        filter_by_quality(docs_df, [Threshold("length", at_most=30)]), "doc_id"
    ) == [0]
    with pytest.raises(ValueError, match="beauty"):
        Threshold("beauty")


def test_filter_preserves_valid_rows_with_null_or_duplicate_ids(spark):
    valid_rows = [
        (None, generate_text(0, 40)),
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
    ]
    docs_df = documents(spark, [*valid_rows, (1, "too short"), (2, None), (3, "")])
    assert to_sorted_tuples(filter_by_quality(docs_df)) == to_sorted_tuples(
        documents(spark, valid_rows)
    )


def test_counts_repetition_in_very_long_text(spark):
    docs_df = create_documents_df(spark, [f"{generate_text(0, 10)}\n" * 20_000])
    assert values(assess_quality(docs_df), "n_dup_lines", "n_repeat_words") == [
        (19_999, 200_000)
    ]


def test_filter_decisions_agree_with_labels(spark, large):
    corpus = Corpus(spark, large)
    labeled_pdf = (
        assess_quality(corpus.documents()).join(corpus.labels(), "doc_id").toPandas()
    )
    pass_rates = labeled_pdf[labeled_pdf.n_words >= 20].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_plan_is_projection_only_and_splits_words_once(spark, small):
    plan = get_physical_plan(assess_quality(Corpus(spark, small).documents()))
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert plan.count("array_remove(split(") == 1
