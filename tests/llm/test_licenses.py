"""Test the filtered license join against a brute-force comparison of blocks and templates."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import array_join

from searchlens.llm.licenses import scan_licenses
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    assign_ids,
    generate_text,
    collect_row_counts,
)


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1.0"])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = Random(9)
    templates = {
        f"t{n}": [generate_text(rng, rng.randrange(2, 9), 4)] for n in range(12)
    }
    templates["tie"] = templates["t0"]
    rows = assign_ids(generate_text(rng, rng.randrange(70), 5) for _ in range(150))
    expected = set()
    for doc_id, text in rows:
        tokens = tokenize_license(text)
        for start in range(0, len(tokens), 8):
            for label, (template,) in templates.items():
                bigrams = set(pairwise(template.split()))
                containment = Fraction(
                    len(bigrams & set(pairwise(tokens[start : start + 16]))),
                    len(bigrams),
                )
                if containment >= Fraction(threshold):
                    expected.add((doc_id, start, label, float(containment)))
    docs = create_documents_df(spark, rows)
    result = scan_licenses(
        docs, templates, {}, threshold=float(threshold), block_words=16
    )
    assert {
        (row.doc_id, *match) for row in result.collect() for match in row.matches
    } == expected
    assert expected


def test_labels_license_phrases_and_notices(spark):
    filler = generate_text(Random(10), 60_000)
    texts = [
        "CC-BY, cc by; cc\nBY. All Rights_Reserved",
        "general license public, cc byé, accc by, all rights, the MIT under",
        f"{filler} Licensed under the Apache\nLicense, Version 2.0. {filler}",
        "This work is licensed under the GNU General Public License, version 3.",
        "Permission is granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files",
    ]
    result = scan_licenses(create_documents_df(spark, assign_ids(texts))).orderBy(
        "doc_id"
    )
    assert [tuple(row) for row in result.drop("doc_id", "matches").collect()] == [
        (9, 4, 0, 6, ["cc-by", "reserved"], ["cc-by", "reserved"], 1.0),
        (12, 0, None, None, [], [], 0.0),
        (120_008, 0, None, None, [], ["apache-2.0"], 1.0),
        (12, 1, 7, 7, ["gpl"], ["gpl", "gpl-3.0"], 1.0),
        (19, 0, None, None, [], ["mit"], 17 / 19),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS + [(None, "cc by")] * 2])
def test_handles_edge_cases_and_empty_input(spark, rows):
    expected = Counter(
        (i, len(tokenize_license(text)), float(text == "cc by")) for i, text in rows
    )
    assert (
        collect_row_counts(
            scan_licenses(create_documents_df(spark, rows)),
            "doc_id",
            "n_words",
            "score",
        )
        == expected
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = list(map(chr, [*range(0x180), 0x2003, 0x212A, 0xFFFF, 0x1F600, 0x10FFFF]))
    rows = assign_ids(f"{char}CC{char}by{char} É x{char}Libre" for char in chars)
    result = scan_licenses(create_documents_df(spark, rows), {"libre": ["É X libre"]})
    expected = Counter()
    for (doc_id, text), char in zip(rows, chars):
        labels = "cc-by,libre" if char.isascii() and not char.isalnum() else ""
        expected[doc_id, len(tokenize_license(text)), labels] += 1
    assert (
        collect_row_counts(result, "doc_id", "n_words", array_join("labels", ","))
        == expected
    )


def test_plan_avoids_regex_ranges_and_prefilters_bigrams(spark, written_plans):
    scan_licenses(
        create_documents_df(spark, [(1, "free to use")]), {"free": ["free to use"]}, {}
    )
    (plan,) = written_plans
    (delimiters,) = set(re.findall(r"\[\^(.*?)\]\+", plan))
    assert "-" not in delimiters
    assert re.search(r"IN \(free,to\) AND concat\(", plan)


def test_rejects_template_longer_than_half_a_block(spark):
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(create_documents_df(spark, []), {"long": ["word " * 33]})
