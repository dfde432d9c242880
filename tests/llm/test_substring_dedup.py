"""Test substring deduplication against a reference that indexes every sliding window."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from searchlens.llm.substring_dedup import remove_repeated_passages
from tests.comparing import get_final_plan
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_ids,
    generate_text,
    collect_row_counts,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window_words):
    def enumerate_windows(text):
        tokens = words(text)
        return enumerate(zip(*(tokens[offset:] for offset in range(window_words))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in enumerate_windows(text):
            min_doc_ids.setdefault(window, doc_id)
    expected = Counter()
    for doc_id, text in rows:
        starts = [
            i
            for i, w in enumerate_windows(text)
            if doc_id is not None and min_doc_ids[w] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_words)
        }
        retained_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        expected[
            doc_id, len(words(text)), len(removed_positions), " ".join(retained_words)
        ] += 1
    return expected


def test_removes_only_passages_of_at_least_fifty_words(spark):
    shared_words = [f"s{n}" for n in range(50)]
    texts = [
        " ".join(shared_words),
        "a b\n" + "\t".join(shared_words) + " c",
        " ".join(shared_words[:49]) + " S49",
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, assign_ids(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 50, 0]
    assert (result[1].kept_text, result[1].removed_spans) == ("a b c", [(2, 52)])


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket"), [(1, 1, 3), (3, 3, 256), (6, 2, 2), (9, 3, 256)]
)
def test_matches_reference_regardless_of_partitioning(spark, window, minimiser, bucket):
    rng = Random(window)
    rows = [
        (rng.randrange(150), generate_text(rng, rng.randrange(200), 3))
        for _ in range(200)
    ]
    rows += EDGE_CASE_ROWS + [(9007, "a text without an id"), (None, rows[0][1])]
    result = remove_repeated_passages(
        create_documents_df(spark, rows),
        window_words=window,
        minimiser_words=minimiser,
        bucket_size=bucket,
    )
    assert collect_row_counts(result, *RESULT_COLUMNS) == reference_substring_dedup(
        rows, window
    )


def test_handles_skewed_duplicate_periodic_and_long_texts(spark):
    rng = Random(6)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 40_000)
    texts = [
        f"{generate_text(rng, 30, 2)} {passage} {generate_text(rng, 30, 2)}"
        for _ in range(400)
    ]
    texts += [generate_text(rng, 80)] * 300 + [
        "la " * 3000,
        "la " * 70,
        long_text,
        long_text[999:],
    ]
    rng.shuffle(texts)
    rows = assign_ids(texts)
    result = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_row_counts(result, *RESULT_COLUMNS) == reference_substring_dedup(
        rows, 50
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_final_plan(remove_repeated_passages(docs))
    assert plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    result = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_row_counts(result, *RESULT_COLUMNS) == reference_substring_dedup(
        rows, 50
    )
