"""Tests for license scanning. The modified notices are synthetic."""

import textwrap

import pytest

from forgelens.llm.corpus import Corpus
from forgelens.llm.license_scan import LicenseScanner, scan_licenses
from forgelens.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.builders import values
from tests.llm.texts import to_sorted_tuples, documents, generate_text

MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner(TEMPLATES).scan


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_template_regardless_of_surrounding_text(scan, template):
    comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
    for seed in range(20):
        (notice,) = scan(
            f"{generate_text(seed, 13 * seed)}\n{comment}\n{generate_text(-seed, 9 * seed)}"
        )
        assert (notice.license, notice.missing, notice.added) == (
            template.license,
            [],
            [],
        )


def test_modified_notice_reports_missing_and_added_words(scan):
    modified_text = MIT_TEXT.replace("any person", "any good person").replace(
        "merge, ", ""
    )
    text = f"İİ {generate_text(0, 50)} {modified_text} {generate_text(1, 50)}"
    (notice,) = scan(text)
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["merge"],
        ["good"],
    )
    assert text[notice.start : notice.end] == modified_text.rstrip(".")


@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 3.0.",
        MIT_TEXT.replace("is hereby granted", "is not hereby granted"),
        MIT_TEXT[:200],
        "The table was reserved, and a fishing licence hung on the wall.",
    ],
)
def test_near_misses_do_not_match(scan, text):
    assert scan(text) == []


def test_finds_multiple_notices_in_order(scan):
    text = "\n".join([*STATEMENTS.values(), MIT_TEXT] * 30)
    assert [notice.license for notice in scan(text)] == [*STATEMENTS, "MIT"] * 30


def test_prefers_full_notice_over_prefix_match(scan):
    bsd_3_clause_text = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    for distance in range(0, 300, 7):
        (notice,) = scan(f"Copyright {generate_text(0, distance)} {bsd_3_clause_text}")
        assert notice.license == "BSD-3-Clause"


def test_license_keywords_alone_do_not_match(scan):
    assert scan("copyright license " * 50_000) == []


def test_sample_corpus_licenses_agree_with_substring_search(spark, large):
    docs_df = Corpus(spark, large).documents()
    licenses_by_doc = dict(values(scan_licenses(docs_df), "doc_id", "licenses"))
    for doc_id, text in values(docs_df, "doc_id", "text"):
        assert {
            name for name, statement in STATEMENTS.items() if statement in text
        } <= set(licenses_by_doc[doc_id])
        assert (
            not licenses_by_doc[doc_id]
            or "licen" in text.lower()
            or "reserved" in text.lower()
        )


def test_returns_one_result_per_input_row(spark):
    long_text = f"{generate_text(0, 200_000)} {STATEMENTS['MIT']}"
    docs_df = documents(
        spark, [(None, long_text), (1, None), (1, ""), *[(2, MIT_TEXT)] * 2]
    )
    expected = [(None, ["MIT"]), (1, []), (1, []), (2, ["MIT"]), (2, ["MIT"])]
    assert to_sorted_tuples(
        scan_licenses(docs_df).select("doc_id", "licenses")
    ) == to_sorted_tuples(expected)


def test_rejects_unmatchable_template(spark):
    with pytest.raises(ValueError, match="Beerware"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Beerware", "buy me a beer")]
        )
