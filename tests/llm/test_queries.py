"""Test the operators on the sample corpus using their production parameters."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from searchlens.llm import queries
from searchlens.llm.__main__ import main
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import create_documents_df, uses_python_execution


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.substring_dedup, queries.url_verdicts]
)
def test_results_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(queries.get_reference_sql(query.__name__))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.license_scan, queries.url_verdicts]
)
def test_native_operators_avoid_python_execution(
    spark, sample_dir, written_plans, tmp_path, query
):
    query(spark, sample_dir).write.parquet(str(tmp_path / "result"))
    assert written_plans and not uses_python_execution(written_plans)


def test_quality_rules_reject_bad_and_keep_good_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    verdicts = queries.quality_rules(spark, sample_dir).join(labels, "doc_id")
    calibrated_verdicts = verdicts.where("NOT base_failed AND risk_bound IS NOT NULL")
    keep_rates = dict(
        calibrated_verdicts.groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.VOCABULARY_FILE))
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert collect_sorted_rows(queries.bpe_tokens(spark, sample_dir)) == sort_rows(
        expected
    )


def test_tree_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out) > 0
    n_train_tokens = sum(row.n_tokens for row in scores if not row.held_out)
    assert {row.train_tokens for row in scores} == {n_train_tokens}


def test_spans_and_fingerprints_are_formatted_as_strings(spark, data_dir):
    # The address and SSN are synthetic.
    rows = [(1, "é 1.2.3.4@b.c SSN 123-45-6789"), (2, None)]
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    base_spans = "email:2:13,ip:2:9"
    assert collect_sorted_rows(queries.personal_data(spark, data_dir)) == [
        (1, 1, 1, 0, 0, digest(base_spans), f"{base_spans},ssn:18:29"),
        (2, 0, 0, 0, 0, digest(""), ""),
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, data_dir))[1] == (
        2,
        "0" * 16,
        2,
    )


def test_each_mixed_source_is_within_one_block_of_target(spark, sample_dir):
    sources = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source_size", "target")
        .sum("taken")
    )
    assert all(
        abs(n_sampled - target) <= 64 for _, target, n_sampled in sources.collect()
    )


def test_cli_writes_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("searchlens.llm.__main__.build_session", lambda: spark)
    main(["personal_data", "--data", sample_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == queries.read_table(spark, sample_dir).count()
