"""Tests for URL rules: indexed versus brute-force matching, and index token selection. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stakelens.llm import url_filter
from stakelens.llm.jobs import filter_urls
from tests.llm.support import create_corpus_dir, run_reference_query
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    get_sample_dir,
)

PAGE = "page_id long, url string"
RULE = "verdict string, host string, path string"

URL_FILTER_CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/1?q=/x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://É.net/x.com/de/?u=a://b.com/de/", "É.net", "/x.com/de/", None, "allow"),
    ("http://a.net/.com\t/de/", "a.net", "/.com\t/de/", None, "allow"),
    ("http://a\n.com/de/\n", "a\n.com", "/de/\n", "com/de/", "block"),
    ("http://poker-room.com/fr/", "poker-room.com", "/fr/", "com/fr/", "allow"),
    ("http://poker-room.com", "poker-room.com", "", None, "block"),
    ("http://roads.net/poker", "roads.net", "/poker", None, "allow"),
    (
        "http://a.com/de/" + "x/" * 100_000,
        "a.com",
        "/de/" + "x/" * 100_000,
        "com/de/",
        "block",
    ),
]


def test_example_urls_get_expected_verdicts(spark, tmp_path):
    data_dir = create_corpus_dir(
        tmp_path,
        pages=create_df(
            spark,
            PAGE,
            [(page_id, case[0]) for page_id, case in enumerate(URL_FILTER_CASES)],
        ),
    )
    result_df = filter_urls(spark, data_dir)
    assert_rows_equal(
        result_df.drop("pattern"),
        [(page_id, *case[1:]) for page_id, case in enumerate(URL_FILTER_CASES)],
    )
    assert_tables_equal(result_df, run_reference_query("filter_urls", data_dir))


def test_job_matches_reference_query_on_sample(spark):
    assert_tables_equal(
        filter_urls(spark, get_sample_dir("sf0.1")),
        run_reference_query("filter_urls", get_sample_dir("sf0.1")),
    )


def matches_pattern(pattern: str, text: str, pos: int = 0) -> bool:
    if not pattern:
        return pos == len(text)
    if pattern[0] == "*":
        return any(
            matches_pattern(pattern[1:], text, next_pos)
            for next_pos in range(pos, len(text) + 1)
        )
    if pattern[0] == "^":
        return not (
            pos and re.match("[A-Za-z0-9]{2}", text[pos - 1 :])
        ) and matches_pattern(pattern[1:], text, pos)
    return text[pos : pos + 1] == pattern[0] and matches_pattern(
        pattern[1:], text, pos + 1
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_index_lookup_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def generate_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    host_parts = ["a", "b", "ab", ".", "-"]
    path_parts = ["a", "B", "/", "(", "\\", "$"]
    urls = [
        (generate_string(host_parts, 5), "/" + generate_string(path_parts, 4))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_string([*host_parts, "*", "*", "^"], 4),
            generate_string([*path_parts, "*", "*", "^"], 4),
        )
        for _ in range(400)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), verdict, f"{h} {p}")
            for verdict, h, p in rules
            if matches_pattern(h, host) and matches_pattern(p, path)
        ]
        expected.append((page_id, *max(matching_rules, default=[None] * 3)[1:]))
    assert len({rule for *_, rule in expected}) > 10

    pages_df = create_df(
        spark,
        PAGE,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    result_df = url_filter.with_url_rule(
        pages_df, url_filter.compile_pattern_rules(create_df(spark, RULE, rules))
    )
    assert_rows_equal(
        result_df["page_id", "url_rule.verdict", "url_rule.rule"], expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls = [
        "http://shop.com/sale",
        "http://shop.com/news",
        "http://blog.com/sale",
        "http://shop.org/",
    ]
    patterns = [
        ("block", "shop.com", "/sale"),
        ("block", "*log.com", "/new*"),
        ("block", "*sho*", None),
    ]
    rules_df = url_filter.compile_pattern_rules(create_df(spark, RULE, patterns))
    rules_df = rules_df.union(
        url_filter.compile_site_rules(
            create_df(spark, RULE, [("allow", "shop.com", "/news")])
        )
    )
    index_df = url_filter.build_rule_index(
        rules_df, create_df(spark, PAGE, list(enumerate(urls)))
    )
    expected = [
        ("shop.com /sale", "sale"),
        ("*log.com /new*", "com"),
        ("*sho* *", ""),
        ("shop.com/news", "shop"),
    ]
    assert_rows_equal(index_df["rule", "token"], expected)


def test_handles_ties_duplicates_column_collisions_and_empty_input(spark):
    site_rules = [("allow", "A.com", None), (None, "a.com", "/"), ("allow", None)] + [
        ("block", "a.com", "")
    ] * 2
    rules_df = url_filter.compile_site_rules(create_df(spark, RULE, site_rules))
    pages_df = create_df(spark, PAGE, [(None, "http://a.com/")] * 2)
    pages_df = pages_df.withColumns(
        {
            name: F.lit(1)
            for name in ("subject", "token", "url_rule", "url_rule_subject")
        }
    )
    result_df = url_filter.with_url_rule(pages_df, rules_df)
    assert sorted(result_df.columns) == sorted(pages_df.columns)
    assert_rows_equal(
        result_df["url_rule.verdict", "url_rule_subject"], [("block", 1)] * 2
    )
    assert_rows_equal(
        url_filter.with_url_rule(pages_df, rules_df.limit(0)).select("url_rule"),
        [(None,)] * 2,
    )
    assert url_filter.with_url_rule(create_df(spark, PAGE, []), rules_df).isEmpty()
