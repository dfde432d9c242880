"""Test the distributed suffix tree model against a dict-based reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from searchlens.llm import language_model
from searchlens.llm.branches import Branches
from searchlens.llm.language_model import SuffixTreeModel, TreeSettings
from searchlens.llm.word_shards import (
    WordNodeCounts,
    pack,
    pack_runs,
    unpack,
    unpack_runs,
)
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    assign_ids,
    generate_text,
    words,
)


class ReferenceContextTree:
    """In-memory model. Contexts are token tuples, oldest first, and ``None`` is the end token."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.next = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.next[context[start:]][token] += 1
        self.total = {
            context: token_counts.total() for context, token_counts in self.next.items()
        }
        min_count = settings.min_count
        selected = [
            c
            for c in self.next
            if c and self.total[c] >= min_count and self.diverges(c)
        ]
        self.retained = {(), *(c[start:] for c in selected for start in range(len(c)))}

    def steps(self, text):
        tokens = [None, *words(lowercase_ascii(text)), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i]

    def chance(self, context, token, held_out=0):
        count = self.next[context][token] - held_out
        total = self.total[context] - held_out
        if not context:
            return (count + 1) / (total + len(self.next[()]) + 1)
        num_types = len(self.next[context]) - (held_out and not count)
        discount = self.settings.discount
        prior = self.settings.trust_in_suffix * max(num_types, 1)
        backoff_mass = (discount * num_types + prior) * self.chance(
            context[1:], token, held_out
        )
        return (max(count - discount, 0) + backoff_mass) / (total + prior)

    def diverges(self, context):
        gain = sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.next[context].items()
        )
        return gain > self.settings.min_divergence * self.total[context]

    def state(self, context):
        return context if context in self.retained else self.state(context[1:])

    def score(self, text):
        steps = list(self.steps(text))
        return (
            len(steps),
            sum(token in self.next[()] for _, token in steps),
            sum(math.log10(self.chance((), token)) for _, token in steps),
            sum(
                math.log10(self.chance(self.state(context), token))
                for context, token in steps
            ),
        )


def generate_phrases(rng, count):
    """Generate text where the word before "of the" predicts the next, and a third is "the"."""
    phrases = [
        "Top of the hill",
        "end of the road",
        "the the",
        f"w{rng.randrange(400)}",
    ]
    return " ".join(rng.choice(phrases) for _ in range(count))


def sort_by_id(rows):
    return sorted(
        map(tuple, rows), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )


def count_contexts_by_depth(model):
    """Count the retained contexts at each depth across the trunk and branches."""
    trunk = model.nodes.tree
    depth_counts = Counter(trunk.depth[model.nodes.retained].tolist())
    for row in model.branches.collect():
        branches = Branches.read(row.asDict(), model.routing)
        depth_counts.update(
            (trunk.depth[branches.stems] + branches.tree.depth)[1:].tolist()
        )
    return depth_counts


def assert_same_scores(spark, model, reference, rows):
    expected = sort_by_id((doc_id, *reference.score(text)) for doc_id, text in rows)
    actual = sort_by_id(model.score(create_documents_df(spark, rows)).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, n_tokens, _, base_score, score), (*_, expected_base, expected_score) in zip(
        actual, expected
    ):
        assert base_score == pytest.approx(expected_base, rel=1e-10)
        # Each token's log probability is rounded to a multiple of 2 ** -26.
        assert score == pytest.approx(expected_score, rel=0, abs=n_tokens * 2**-27)


@pytest.fixture(scope="module")
def training():
    rng = Random(12)
    return (
        assign_ids(generate_phrases(rng, rng.randrange(40)) for _ in range(150))
        + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return SuffixTreeModel.fit(
        create_documents_df(spark, training), TreeSettings(shards=20)
    )


def test_scores_match_reference_tree(spark, training, model):
    rng = Random(13)
    rows = training + [
        (500, generate_phrases(rng, 20_000)),
        (501, generate_text(rng, 50, 10**6)),
    ]
    reference = ReferenceContextTree([text for _, text in training], TreeSettings())
    assert_same_scores(spark, model, reference, rows)
    depth_counts = Counter(model.nodes.tree.depth[model.nodes.retained].tolist())
    assert depth_counts == Counter(map(len, reference.retained))
    assert {("top", "of", "the"), ("end", "of", "the")} <= reference.retained
    assert model.nodes.retained.sum() < len(model.nodes.tree) / 4


def test_min_share_is_independent_of_partitioning(spark, training):
    settings = TreeSettings(min_share=0.02)
    docs_df = create_documents_df(spark, training).repartition(16)
    model = SuffixTreeModel.fit(docs_df, settings)
    reference = ReferenceContextTree([text for _, text in training], settings)
    assert count_contexts_by_depth(model) == Counter(map(len, reference.retained))
    assert len(model.nodes.tree) <= 1 + 2 * settings.max_depth / settings.min_share


def test_rare_context_predicts_next_word_in_large_corpus(spark):
    texts = ["a b " * 5000] * 50 + ["rare bird"] * 8
    model = SuffixTreeModel.fit(create_documents_df(spark, assign_ids(texts)))
    assert 8 < TreeSettings().min_share * model.train_tokens
    rows = assign_ids(["rare bird", "a rare bird", "rare a"])
    assert_same_scores(spark, model, ReferenceContextTree(texts, TreeSettings()), rows)


@pytest.mark.parametrize("min_share", [0.01, 0.2, 1])
def test_contexts_below_min_share_are_retained_and_scored(
    spark, training, monkeypatch, min_share
):
    monkeypatch.setattr(language_model, "_CODEBOOK_WORDS", 5)
    monkeypatch.setattr(language_model, "_BRANCH_SHARD_TOKENS", 2000)
    monkeypatch.setattr(language_model, "_PORTION_TOKENS", 8000)
    rng = Random(14)
    settings = TreeSettings(min_share=min_share, shards=3)
    training = (
        training
        + [(600, generate_text(rng, 30))] * 8
        + [(601, generate_text(rng, 30))] * 7
    )
    model = SuffixTreeModel.fit(create_documents_df(spark, training), settings)
    reference = ReferenceContextTree([text for _, text in training], settings)
    unseen_rows = [
        (500, generate_phrases(rng, 2000)),
        (501, generate_text(rng, 50, 10**6)),
    ]
    assert_same_scores(spark, model, reference, training + unseen_rows)
    assert count_contexts_by_depth(model) == Counter(map(len, reference.retained))
    assert model.nodes.retained.sum() < len(reference.retained) / 2


def test_state_probabilities_sum_to_one_and_hot_word_is_replicated(model):
    counts = WordNodeCounts.merge(
        WordNodeCounts.read(row.asDict()) for row in model.counts.collect()
    )
    word_ids_with_oov = np.arange(-1, len(counts.words))
    for state in np.flatnonzero(model.nodes.retained):
        states = np.full(len(word_ids_with_oov), state)
        probabilities = model.nodes.probabilities(counts, word_ids_with_oov, states)
        assert probabilities.sum() == pytest.approx(1)
    assert np.bincount(model.nodes.sharding.extra).max() >= 4


def test_handles_empty_input(spark, model):
    empty_df = create_documents_df(spark, [])
    assert model.score(empty_df).count() == 0
    scores_df = SuffixTreeModel.fit(empty_df).score(
        create_documents_df(spark, [(1, "a b")])
    )
    assert scores_df.collect() == [(1, 3, 0, 0, 0)]


@pytest.mark.parametrize("numbers", [[0], [255, 256], [-1, 2**63 - 1, -(2**63)]])
def test_packed_numbers_round_trip(numbers):
    assert unpack(pack(np.array(numbers))).tolist() == numbers


@pytest.mark.parametrize("numbers", [[], [0], [3, 3, 70_000, 2, 2, 2, 3]])
def test_noisy_packing_and_run_length_encoding_round_trip(numbers):
    values = np.array(numbers, np.uint32)
    assert unpack(pack(values, noisy=3)).tolist() == numbers
    assert np.repeat(*unpack_runs(pack_runs(values))).tolist() == numbers
