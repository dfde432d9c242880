"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlens.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from searchlens.llm.mixing import (
    MixSettings,
    build_mixed_documents,
    plan_mix,
    cycle_weights,
)
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    words,
)

SETTINGS = MixSettings(budget=1.5, block_words=10, shard_words=1000)


@pytest.fixture(scope="module")
def corpus():
    """Return sources of 1,000, 20,000, 2,000 and 17,000 words in code point order, nulls last."""
    rng, rows = Random(11), []
    for source, count in (("Z", 10), ("a", 200), ("é", 20), (None, 70)):
        for length in (30, 70) * count:
            rows.append((len(rows), generate_text(rng, length, 10**9), source))
    return [*rows, (len(rows), generate_text(rng, 10_000, 10**9), None)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 120),
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40)), max_size=6),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(seats, parties):
    votes, limits = ([party[i] for party in parties] for i in (0, 1))
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            p for p in range(len(parties)) if votes[p] and allocated[p] < limits[p]
        ]:
            allocated[
                max(eligible, key=lambda p: Fraction(votes[p], 2 * allocated[p] + 1))
            ] += 1
    assert allocate_sainte_lague(seats, votes, limits) == allocated


def test_allocation_handles_large_totals_and_cascading_caps():
    assert allocate_sainte_lague(6 * 10**12, [1, 2, 3], [10**13] * 3) == [
        10**12,
        2 * 10**12,
        3 * 10**12,
    ]
    assert allocate_capped_shares(90, [1, 1, 1, 0], [10, 35, 99, 99]) == [10, 35, 45, 0]


def test_sources_meet_their_targets_in_whole_blocks(spark, corpus):
    plan = plan_mix(
        create_documents_df(spark, corpus, "source"), cycle_weights(3, 1, 2), SETTINGS
    ).collect()
    # Z, é and then null are capped at twice their size, leaving 20,000 of 60,000 words for "a".
    targets = {"Z": 2000, "a": 20_000, "é": 4000, None: 34_000}
    assert {row.source: row.target for row in plan} == targets
    for source, target in targets.items():
        assert sum(row.taken for row in plan if row.source == source) == target
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    quotas = {row.shard: row.quota for row in plan if row.source == "a"}
    assert len(quotas) > 10
    for shard, quota in quotas.items():
        assert sum(row.taken for row in plan if row.shard == shard) == 10 * quota


def test_mix_matches_plan_and_is_deterministic_per_seed(spark, corpus):
    docs = create_documents_df(spark, corpus, "source")
    weights = {"a": 1, None: 2}
    reduced_settings = replace(SETTINGS, budget=0.75)

    def collect_mix(df, mix_settings):
        return collect_row_counts(
            build_mixed_documents(plan_mix(df, weights, mix_settings)), "source", "text"
        )

    mixed = collect_mix(docs, reduced_settings)
    word_counts = Counter(
        (source, word) for source, text in mixed.elements() for word in words(text)
    )
    assert Counter(source for source, _ in word_counts.elements()) == {
        "a": 10_000,
        None: 20_000,
    }
    repeats = {(source, count) for (source, _), count in word_counts.items()}
    assert repeats == {("a", 1), (None, 1), (None, 2)}
    assert (
        mixed
        == collect_mix(docs.repartition(7), reduced_settings)
        != collect_mix(docs, replace(reduced_settings, seed=1))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], EDGE_CASE_ROWS])
def test_handles_edge_cases_and_empty_input(spark, rows):
    docs = create_documents_df(spark, [(*row, None) for row in rows], "source")
    plan = plan_mix(docs, cycle_weights(1), replace(SETTINGS, budget=5))
    assert collect_row_counts(plan, "doc_id", "taken") == Counter(
        (i, 2 * len(words(text))) for i, text in rows
    )
    mixed = build_mixed_documents(plan)
    assert mixed.columns == docs.columns
    assert collect_row_counts(mixed, "doc_id", "text") == Counter(
        2 * [row for row in rows if words(row[1])]
    )
