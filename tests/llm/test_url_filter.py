"""Test URL filtering against brute-force matching of every page with every rule. All URLs are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, url_filter
from starloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from starloom.session import create_local_dataframe
from tests.llm.support import sql_rows
from tests.support import as_multiset


def run_url_filter(spark, urls, rules=queries.URL_RULES, **options):
    pages = create_local_dataframe(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    )


def test_url_filter_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert as_multiset(queries.url_verdicts(spark, sample_dir)) == as_multiset(
        sql_rows(sample_dir, "url_verdicts")
    )


def test_url_filter_on_edge_cases(spark):
    long_path = "/en/" + "x/" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://Ä.EXAMPLE.com/en/A#/x",
            "Ä.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://a.www.example.com/en/\n1",
            "a.www.example.com",
            "/en/\n1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("://net/fr/x://com/", "net", "/fr/x://com/", "net/fr/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        (
            f"x://.example.com{long_path}",
            ".example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    assert as_multiset(
        run_url_filter(spark, [row[0] for row in expected])
    ) == as_multiset(expected)


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_applies_longest_matching_rule_despite_prefix_collisions(
    spark, cluster_like, monkeypatch, prefix_bytes
):
    monkeypatch.setattr(url_filter, "_PREFIX_BYTES", prefix_bytes)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product("abc", repeat=count)
    ]
    paths = ["", "/", "/p", "/p/", "/pq", "/p/q"]
    addresses = list(product(hosts, paths))
    rules = [
        (*address, ("allow", "block")[index % 2])
        for index, address in enumerate(addresses[3::5])
    ]

    def expected_row(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            *((longest[0] + longest[1], longest[2]) if longest else (None, "block")),
        )

    result = run_url_filter(
        spark,
        [f"http://{host}{path}" for host, path in addresses],
        rules,
        default="block",
    )
    assert as_multiset(result.drop("url")) == as_multiset(
        expected_row(*address) for address in addresses
    )


def test_conflicting_and_incomplete_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "allow"),
        ("a.org", "/", None),
    ]
    assert run_url_filter(spark, ["http://a.org/"], rules).first()[-2:] == (
        "a.org",
        "block",
    )
    assert run_url_filter(spark, ["http://a.org/"], []).first()[-2:] == (None, "allow")


def test_empty_input_and_column_name_collisions(spark):
    assert run_url_filter(spark, []).count() == 0
    pages = spark.range(1).select(
        *[
            F.lit("x://a.com/").alias(name)
            for name in ("url", "address", "page", "host")
        ]
    )
    result = apply_url_rules(
        pages, create_local_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    assert result.columns == [
        "url",
        "address",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert result.first() == ("x://a.com/",) * 3 + ("a.com", "/", "com/", "allow")
