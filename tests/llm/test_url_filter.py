"""Compare the range join of URLs and rules with brute-force matching of every rule to every URL."""

import random

import pytest

from loginlens.llm.jobs import URL_RULES
from loginlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns


def run_url_filter(spark, pages, rules, **options):
    pages = with_clashing_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    rules = spark.createDataFrame(rules, RULE_SCHEMA)
    return to_sorted_tuples(evaluate_url_rules(pages, rules, **options).collect())


def test_range_join_matches_brute_force_with_nested_rules_and_skewed_hosts(
    spark, either_way
):
    rng = random.Random(21)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "y"], k=rng.randint(0, 3)))

    rules = [
        (
            generate_host(),
            rng.choice(["", "/"]) + generate_path(),
            rng.choice([ALLOW, BLOCK]),
        )
        for _ in range(150)
    ]
    url_parts = [
        (
            i,
            rng.choice(["b.a", generate_host(), generate_host()]),
            "/" + generate_path(),
        )
        for i in range(900)
    ]

    def find_best_match(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules, default=(0, 0, BLOCK, None))[:1:-1]

    pages = [(i, f"https://{host}{path}?q=/x") for i, host, path in url_parts]
    expected = [
        (i, host, path, *find_best_match(host, path)) for i, host, path in url_parts
    ]
    assert run_url_filter(spark, pages, rules, default=BLOCK) == to_sorted_tuples(
        expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (1, None, "", "", None, ALLOW),
        (2, "example.net/de/", "", "", None, ALLOW),
        (
            3,
            "HTTP://M.Example.NET/en/a#/de/",
            "m.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        (4, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (5, "http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (6, "http://example.net?next=http://a.org/fr/", "example.net", "", None, ALLOW),
        (7, "http://internet/", "internet", "/", None, ALLOW),
        (8, "://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", ALLOW),
        (
            9,
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        *[(None, "ftp://net/", "net", "/", "net/", BLOCK)] * 2,
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("NET", "/", ALLOW),
        (None, "/", BLOCK),
        ("org", None, None),
    ]
    expected = [(page_id, *outcome) for page_id, _, *outcome in cases]
    assert run_url_filter(
        spark, [case[:2] for case in cases], rules
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("pages", "rules"), [([], URL_RULES), ([(1, "x://net/")], [])])
def test_handles_empty_pages_or_rules(spark, pages, rules):
    assert run_url_filter(spark, pages, rules) == [(1, "net", "/", None, ALLOW)] * len(
        pages
    )
