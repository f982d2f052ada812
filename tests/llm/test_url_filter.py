"""Tests for URL allowlists and blocklists. All URLs are synthetic."""

import random

import pytest

from forgelens.llm.__main__ import main
from forgelens.llm.queries import URL_RULES
from forgelens.llm.url_filter import MAX_TRIE_BYTES, classify_urls
from tests.builders import create_df, values
from tests.llm.texts import to_sorted_tuples, documents

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"

parametrize_trie_and_join = pytest.mark.parametrize(
    "max_trie_bytes", [MAX_TRIE_BYTES, 0], ids=["trie", "join"]
)


@parametrize_trie_and_join
def test_example_urls_yield_expected_host_path_and_rule(spark, max_trie_bytes):
    cases = {
        "https://WWW.Example.com/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#/x": ("m.example.com", "/en/", "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://É.net/es/\n?u=http://a.com/": ("É.net", "/es/\n", "net/es/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = documents(spark, enumerate(cases), PAGES_SCHEMA)
    rules_df = create_df(spark, URL_RULES, RULES_SCHEMA)
    result_df = classify_urls(pages_df, rules_df, max_trie_bytes=max_trie_bytes)
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert values(result_df, "page_id", "host", "path", "rule") == expected


@parametrize_trie_and_join
def test_random_rules_match_brute_force(spark, max_trie_bytes):
    rng = random.Random(6)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(depth)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    rules += [("ab", "/x", "allow"), ("ab", "/x", "block")]
    urls = [(rng.choice([None, 1, 2]), *generate_host_and_path(5)) for _ in range(400)]
    urls.append((3, "a." * 5000 + "ab", "/x" * 5000))
    expected = []
    for page_id, host, path in urls:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = documents(
        spark, [(n, f"http://{host}{path}") for n, host, path in urls], PAGES_SCHEMA
    )
    result_df = classify_urls(
        pages_df, create_df(spark, rules, RULES_SCHEMA), "block", max_trie_bytes
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = classify_urls(
        documents(spark, [(1, "http://a.com/")], PAGES_SCHEMA),
        create_df(spark, [], RULES_SCHEMA),
    )
    assert values(result_df, "rule", "verdict") == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("com", "/", "deny"), ("com", "/", None)]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="every rule"):
        classify_urls(
            documents(spark, [], PAGES_SCHEMA), create_df(spark, [rule], RULES_SCHEMA)
        )


def test_cli_writes_verdicts(spark, tmp_path):
    create_df(spark, [(1, "http://a.net/fr/")], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    main(["url_verdicts", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert values(spark.read.parquet(f"{tmp_path}/out"), "verdict") == ["block"]
