"""Test text signals against a Python reference, and cutoffs against the binomial distribution."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from searchlens.llm import binomial
from searchlens.llm.quality import Rule, calibrate, judge_quality, compute_text_signals
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    assign_ids,
    generate_text,
    collect_row_counts,
    words,
)

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def get_stratum_a_proof(spark, rows):
    holdout = create_df(
        spark, rows, stratum=pa.string(), good=pa.bool_(), value=pa.float64()
    )
    calibrations = calibrate(holdout, [Rule("high", "value", 8, 1)], 0.05, 0.05)
    return calibrations.where("stratum = 'a'").first()


def exact_binomial_cdf(events, trials, rate):
    success_weight = rate.numerator
    failure_weight = rate.denominator - rate.numerator
    terms = (
        math.comb(trials, k) * success_weight**k * failure_weight ** (trials - k)
        for k in range(events + 1)
    )
    return sum(terms) / rate.denominator**trials


def test_signals_match_reference(spark):
    rng = Random(1)
    texts = [generate_text(rng, length, 6) for length in (1, 2, 3, 4, 30, 49, 50, 200)]
    texts += [
        "a a a a",
        "a b c\n \n \na b c\na b c\r\n#*$%&|<>",
        generate_text(rng, 100_000, 150),
    ]
    half_repeated = " ".join(["x"] * 25 + [f"u{n}" for n in range(25)])
    rows = assign_ids([*texts, half_repeated, "x " + half_repeated]) + EDGE_CASE_ROWS
    expected = Counter((doc_id, *reference_signals(text)) for doc_id, text in rows)
    signals = compute_text_signals(create_documents_df(spark, rows), stratum_col="a.b")
    assert collect_row_counts(signals, "doc_id", *SIGNAL_COLUMNS) == expected


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 90), (3, 200), (7, 7), (4100, 8400)]
)
def test_binomial_tails_and_bounds_are_exact(spark, events, trials):
    result = spark.range(1).select(
        binomial.log_cdf(lit(events), lit(trials), lit(0.5)),
        binomial.upper_bound(lit(min(events, 3)), lit(min(trials, 200)), 0.01),
    )
    log_cdf, bound = result.first()
    assert math.exp(log_cdf) == pytest.approx(
        exact_binomial_cdf(events, trials, Fraction(1, 2)), rel=1e-8
    )
    cdf_at_bound = exact_binomial_cdf(min(events, 3), min(trials, 200), Fraction(bound))
    assert cdf_at_bound == pytest.approx(0.01, rel=1e-5)


@pytest.mark.parametrize(("strata", "needed"), [(1, 59), (3, 80)])
def test_required_sample_size_grows_with_stratum_count(spark, strata, needed):
    assert 0.95**needed <= 0.05 / strata < 0.95 ** (needed - 1)
    for n_good, expect_cutoff in ((needed - 1, False), (needed, True)):
        rows = [("a", True, 0.0)] * n_good + [("a", False, 9.0)]
        rows += [(f"other {n}", True, 0.0) for n in range(strata - 1)]
        calibration = get_stratum_a_proof(spark, rows)
        assert (calibration.cutoffs["high"] is not None) == expect_cutoff
        assert not expect_cutoff or calibration.risk_bound <= 0.05


def test_cutoff_is_limited_by_false_rejection_rate(spark):
    good_rows = [("a", True, 0.0)] * 180 + [("a", True, 2.0)] * 20
    bad_rows = [("a", False, 2.0)] * 500 + [("a", False, 5.0)] * 5
    calibration = get_stratum_a_proof(spark, good_rows + bad_rows)
    assert 2.0 <= calibration.cutoffs["high"] < 2.3


def test_redundant_rule_stays_disabled(spark):
    rows = [("a", True, 0.0)] * 100 + [("a", False, 9.0)] * 5
    holdout = create_df(
        spark, rows, stratum=pa.string(), good=pa.bool_(), value=pa.float64()
    )
    rules = [Rule("early", "value", 8, 1), Rule("late", "value", 80, 1)]
    assert calibrate(holdout, rules, 0.05, 0.05).first().cutoffs == {
        "early": 1,
        "late": None,
    }


def test_calibrates_cutoffs_per_stratum(spark):
    rng, rows, labels = Random(2), [], []

    def add_document(lang, with_symbols, label):
        text = generate_text(rng, 60)
        rows.append(
            (len(rows), text.replace(" ", "$ ") if with_symbols else text, lang)
        )
        labels.append((rows[-1][0], label))
        return rows[-1][0]

    for _ in range(120):
        add_document(None, False, 1)
        add_document("code", True, 1)
    for lang in (None, "code", "rare"):
        for _ in range(10):
            add_document(lang, True, 0)
    expected_unlabelled = {
        add_document(lang, True, None): True for lang in ("code", "rare", "unseen")
    }
    expected_unlabelled |= {
        add_document(None, True, None): False,
        add_document(None, False, None): True,
    }
    verdicts = judge_quality(
        create_documents_df(spark, rows, "lang"), create_labels_df(spark, labels)
    ).collect()
    assert {
        row.doc_id: row.kept for row in verdicts if row.doc_id in expected_unlabelled
    } == expected_unlabelled
    assert {tuple(row.failed_rules) for row in verdicts if not row.kept} == {
        ("symbols",)
    }


def test_returns_one_verdict_per_row_for_edge_case_rows_and_labels(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, generate_text(Random(3), 80), "en")
    ] * 2
    labels = create_labels_df(
        spark, [(9005, 1), (9005, 0), (None, 1), (9001, None), (77, 0)]
    )
    verdicts = judge_quality(create_documents_df(spark, rows, "lang"), labels)
    expected = Counter((doc_id, lang == "en") for doc_id, _, lang in rows)
    assert collect_row_counts(verdicts, "doc_id", "kept") == expected


def test_handles_empty_input(spark):
    assert (
        judge_quality(
            create_documents_df(spark, [], "lang"), create_labels_df(spark, [])
        ).count()
        == 0
    )
