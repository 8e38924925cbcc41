from __future__ import annotations

import random

from feedvitals.llm import queries
from feedvitals.llm.sql import URL_VERDICTS_SQL
from feedvitals.llm.url_filters import apply_url_rules, create_rules_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    preserves_colliding_columns,
    uses_python_workers,
    table,
    with_colliding_columns,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://A.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://É.example.com/de/\nü": (
        "É.example.com",
        "/de/\nü",
        "example.com/de/",
        "block",
    ),
    "x://example.org/fr/http://example.net/": (
        "example.org",
        "/fr/http://example.net/",
        "org/fr/",
        "allow",
    ),
    "file:///net/": ("", "/net/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 50_000}net{'/b' * 50_000}": (
        f"{'a.' * 50_000}net",
        "/b" * 50_000,
        "net/",
        "block",
    ),
}


def test_report_matches_reference_sql_and_uses_no_python_workers(
    spark, sample_dir, sample_sql
):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert not uses_python_workers(verdicts)
    assert_same_rows(verdicts, sample_sql.sql(URL_VERDICTS_SQL))


def test_handles_edge_case_urls_in_duplicate_rows_with_null_ids(spark):
    pages = with_colliding_columns(
        table(spark, [(None, url) for url in CASES] * 2, PAGES),
        "host",
        "Verdict",
        "digest",
    )
    verdicts = apply_url_rules(
        pages, create_rules_table(spark, queries.URL_RULES)
    ).collect()
    assert len(verdicts) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in verdicts
    } == CASES
    assert preserves_colliding_columns(verdicts)


def test_colliding_hash_prefixes_and_ties_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        path = "".join(rng.choices("ab/", k=rng.randint(0, max_path_chars)))
        return ".".join(rng.choices("pqrst", k=rng.randint(1, max_labels))), rng.choice(
            ["/" + path] * 9 + [""]
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    urls = [generate_host_and_path(4, 5) for _ in range(800)]

    def reference_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "block")
        )

    pages = table(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    verdicts = apply_url_rules(
        pages, table(spark, rules, RULES), default="block", prefix_bytes=1
    ).orderBy("page_id")
    assert verdicts.select("rule", "verdict").collect() == [
        reference_verdict(*url) for url in urls
    ]


def test_invalid_rules_are_ignored_and_null_path_matches_entire_host(spark):
    rules = [
        (None, "/", "block"),
        ("a.te", "st/", "block"),
        ("a.test", "/", None),
        ("B.test", None, "block"),
    ]
    pages = table(spark, [(1, "http://a.test/"), (2, "http://b.test")], PAGES)
    verdicts = apply_url_rules(pages, table(spark, rules, RULES))
    assert sorted(verdicts.select("page_id", "rule", "verdict").collect()) == [
        (1, None, "allow"),
        (2, "b.test", "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES), create_rules_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            table(spark, [(1, "http://a.test/")], PAGES), create_rules_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
