"""Test the corpus pipeline stages in isolation and end to end."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    generate_text,
    collect_row_counts,
)


@pytest.fixture
def corpus_dir(spark, data_dir):
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(105)]
    labels = create_df(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_pipeline_resumes_after_failure_and_applies_all_stages(
    spark, corpus_dir, tmp_path
):
    rng = Random(18)
    texts = [generate_text(rng, 64) for _ in range(100)]
    texts += [generate_text(rng, 64).replace(" ", "### ") for _ in range(10)]
    texts += [None, "too short", texts[0].replace(" ", "  "), texts[1].upper()]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    create_documents_df(spark, rows, "lang", "source").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    with patch.object(corpus_pipeline, "plan_mix", side_effect=OSError), pytest.raises(
        OSError
    ):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
    with patch.object(
        corpus_pipeline, "judge_quality", side_effect=AssertionError("ran again")
    ):
        tokenized_rows = corpus_pipeline.run(
            spark, corpus_dir, str(tmp_path / "out")
        ).collect()
    doc_counts = Counter(row.doc_id for row in tokenized_rows)
    assert doc_counts.keys() == {*range(1, 100), 112}
    assert Counter(doc_counts.values()) == {1: 50, 2: 50}
    assert all(row.n_tokens == len(row.token_ids) >= 64 for row in tokenized_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, stage):
    long_row = (None, generate_text(Random(19), 30_000))
    rows = [*EDGE_CASE_ROWS, long_row, long_row]
    docs = create_documents_df(
        spark, [(*row, None, None) for row in rows], "lang", "source"
    )
    result = stage(spark, docs, corpus_dir)
    distinct_rows = set(rows)
    assert (
        stage(
            spark, create_documents_df(spark, [], "lang", "source"), corpus_dir
        ).count()
        == 0
    )
    if stage is corpus_pipeline.tokenize:
        assert result.count() == len(rows)
        return
    assert result.columns == docs.columns
    actual = collect_row_counts(result, "doc_id", "text")
    blank_rows = {(9001, None), (9002, ""), EDGE_CASE_ROWS[2], (None, None)}
    if stage is corpus_pipeline.filter_quality:
        assert actual == {long_row: 2}
    elif stage is corpus_pipeline.drop_exact_copies:
        assert actual == Counter(distinct_rows - blank_rows | {EDGE_CASE_ROWS[2]})
    elif stage is corpus_pipeline.drop_near_copies:
        assert actual == Counter(distinct_rows - blank_rows | {(9001, None)})
    else:
        assert actual >= Counter(row for row in rows if row not in blank_rows)
