"""Test per-text score aggregation and its underlying array operations. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from searchlens.llm import batches, language_model, queries
from searchlens.llm.branches import tokens_in
from searchlens.llm.context_tree import Tokens
from searchlens.llm.language_model import SuffixTreeModel, TreeSettings
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_ids,
    generate_text,
)
from tests.llm.test_language_model import (
    ReferenceContextTree,
    assert_same_scores,
    sort_by_id,
)

SETTINGS = TreeSettings(min_share=0.05, shards=3)


def generate_markov_text(rng, count):
    """Generate text from 300 words with three successors each, occasionally inserting "the"."""
    parts, state = [], 0
    for _ in range(count):
        state = (state * 7 + rng.randrange(3)) % 300
        parts.append(f"w{state}" + " the" * (rng.random() < 0.2))
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    rng = Random(18)
    return [generate_markov_text(rng, 8000) for _ in range(3)]


@pytest.fixture(scope="module")
def model(spark, texts):
    return SuffixTreeModel.fit(create_documents_df(spark, assign_ids(texts)), SETTINGS)


def intercept_map_groups(monkeypatch, transform):
    def map_groups(df, key, *args, **kwargs):
        return batches.map_groups(
            transform(df) if key == "slice" else df, key, *args, **kwargs
        )

    monkeypatch.setattr(language_model, "map_groups", map_groups)


def test_shard_result_size_does_not_grow_with_text_length(
    spark, texts, model, monkeypatch
):
    sizes = []
    reference = ReferenceContextTree(texts, SETTINGS)

    def record_payload_size(shard_results):
        values = (value for row in shard_results.collect() for value in row)
        sizes.append(
            sum(len(value) for value in values if isinstance(value, bytes | bytearray))
        )
        return shard_results

    intercept_map_groups(monkeypatch, record_payload_size)
    for count in (500, 20_000):
        assert_same_scores(
            spark, model, reference, [(1, generate_markov_text(Random(19), count))]
        )
    assert 0 < sizes[1] <= sizes[0]


def test_duplicate_texts_get_identical_scores(spark, texts, model):
    rows = [
        (doc_id, texts[0][:3000] + " unheard-of")
        for doc_id in [*range(20), 1, None, None]
    ]
    scores = model.score(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len({row[1:] for row in scores}) == 1


def test_missing_shard_result_raises(spark, texts, model, monkeypatch):
    intercept_map_groups(
        monkeypatch, lambda shard_results: shard_results.where("part != 1")
    )
    with pytest.raises(Exception, match="changed while they were being scored"):
        model.score(create_documents_df(spark, [(1, texts[0])]))


def test_each_token_is_shuffled_to_its_branch_at_most_once(
    spark, data_dir, monkeypatch
):
    rng, shuffled_counts = Random(20), []
    docs = create_documents_df(
        spark, assign_ids(generate_markov_text(rng, 200) for _ in range(40))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")

    def map_groups(df, *args, **kwargs):
        if "reach" in df.columns:
            shuffled_counts.extend(
                map(tokens_in, df.where("reach is not null").collect())
            )
        return batches.map_groups(df, *args, **kwargs)

    monkeypatch.setattr(language_model, "map_groups", map_groups)
    # Simulate a large corpus, where most contexts fall below the trunk's frequency threshold.
    monkeypatch.setattr(
        SuffixTreeModel, "fit", partial(SuffixTreeModel.fit, settings=SETTINGS)
    )
    n_tokens = sum(
        row.n_tokens for row in queries.language_model_scores(spark, data_dir).collect()
    )
    assert n_tokens / 2 < sum(shuffled_counts) <= n_tokens


@pytest.mark.parametrize("min_share", [1e-5, 0.002, 1])
def test_marking_rows_as_trained_preserves_scores(spark, min_share):
    rng = Random(21)
    corpus = [generate_markov_text(rng, 100) for _ in range(50)] + [
        generate_text(rng, 300, 12) for _ in range(20)
    ]
    # The last text fills a slice with tokens that are not counted in any branch.
    corpus += [generate_text(rng, 30)] * 8 + [generate_text(rng, 3000, 10**9)]
    docs = create_documents_df(
        spark,
        assign_ids(corpus) + EDGE_CASE_ROWS + [(None, corpus[0]), (1, corpus[2])] * 2,
    )
    is_training_row = ~(col("doc_id") % 4).eqNullSafe(0)
    model = SuffixTreeModel.fit(
        docs.where(is_training_row), TreeSettings(min_share=min_share, shards=3)
    )
    expected = model.score(docs)
    # The second predicate excludes some training rows and evaluates to null for null IDs.
    for predicate in (is_training_row, col("doc_id") % 4 == 1):
        actual = model.score(docs, trained=predicate)
        assert actual.schema == expected.schema
        for row, expected_row in zip(
            sort_by_id(actual.collect()), sort_by_id(expected.collect()), strict=True
        ):
            assert row[:3] == expected_row[:3]
            assert row[3:] == pytest.approx(expected_row[3:], rel=1e-13)


def test_empty_input_can_be_marked_as_trained(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        SuffixTreeModel.fit(empty_df).score(empty_df, trained=lit(True)).collect() == []
    )


def test_unseen_row_marked_as_trained_raises(spark, texts, model):
    with pytest.raises(Exception, match="was not fitted on it"):
        model.score(
            create_documents_df(spark, [(0, texts[1])]), trained=lit(True)
        ).collect()


@pytest.mark.parametrize("min_share", [1e-5, 5e-4, 0.01])
def test_finds_all_frequent_contexts(texts, min_share):
    texts = [
        *texts,
        *(text or "" for _, text in EDGE_CASE_ROWS),
        *["", "a", "a b c d e"] * 30,
    ]
    tokens = Tokens(pa.array(texts))
    reference = ReferenceContextTree(texts, SETTINGS)
    actual = tokens.frequent_contexts(SETTINGS.max_depth, min_share)
    min_count = min_share * len(tokens)
    expected = [
        (len(context), count)
        for context, count in reference.total.items()
        if count >= min_count
    ]
    assert sorted(zip(actual["depth"], actual["count"])) == sorted(expected)
