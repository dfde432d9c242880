"""Test the hash-prefix join against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from searchlens.llm import frames
from searchlens.llm.queries import URL_RULES
from searchlens.llm.url_filter import classify_urls
from tests.llm.building import create_df, assign_ids, collect_row_counts


def run_url_filter(spark, rows, rules, **options):
    pages = create_df(spark, rows, page_id=pa.int64(), url=pa.string())
    rules = create_df(
        spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    return classify_urls(pages, rules, **options)


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "ws://A.Example.ORG/en/12?/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/y://z": ("com", "/de/y://z", "com/de/", "block"),
        "ftp://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = (
        run_url_filter(spark, assign_ids(expected), URL_RULES)
        .orderBy("page_id")
        .drop("page_id")
    )
    assert [tuple(row) for row in result.collect()] == list(expected.values())


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_hash_prefix_collisions_do_not_affect_verdicts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(17)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(400)] + [
        ("a." * 5000 + "b", "/x" * 50_000)
    ]
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[page_id, *max(matching_rules, default=(0, 0, "review", None))[2:]] += 1
    urls = assign_ids(f"http://{host}{path}" for host, path in url_parts)
    result = run_url_filter(spark, urls, rules, prefix_bytes=1, default="review")
    assert collect_row_counts(result, "page_id", "verdict", "rule") == expected


def test_handles_edge_case_rows_and_rules(spark):
    rows = [
        (1, "a://b.c"),
        (1, "a://b.c"),
        (1, "a://cx/"),
        (None, "a://c/"),
        (None, None),
    ]
    rules = [
        ("C", None, "block"),
        (None, "/", "block"),
        ("c", "x", "block"),
        ("cx", "/", None),
    ]
    assert collect_row_counts(
        run_url_filter(spark, rows, rules), "page_id", "rule"
    ) == Counter([(1, "c"), (1, "c"), (1, None), (None, "c"), (None, None)])


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    assert run_url_filter(spark, [(1, "a://b/c")], []).collect() == [
        (1, "b", "/c", None, "allow")
    ]
