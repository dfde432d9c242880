"""Queries that run each operator with its production parameters on a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Long outputs
are reported as SHA-256 digests so that runs can be compared without storing the full values.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from searchlens.llm import bpe
from searchlens.llm.exact_dedup import find_exact_duplicates
from searchlens.llm.language_model import SuffixTreeModel
from searchlens.llm.licenses import scan_licenses
from searchlens.llm.mixing import MixSettings, plan_mix, cycle_weights
from searchlens.llm.pii import detect_pii
from searchlens.llm.pii_recognizers import RECOGNIZERS
from searchlens.llm.quality import judge_quality
from searchlens.llm.simhash import find_near_duplicates
from searchlens.llm.substring_dedup import remove_repeated_passages
from searchlens.llm.url_filter import ALLOW, BLOCK, classify_urls
from searchlens.sources.literals import create_literal_df

__all__ = [
    "quality_rules",
    "bpe_tokens",
    "substring_dedup",
    "exact_dedup",
    "license_scan",
    "personal_data",
    "source_mix",
    "language_model_scores",
    "simhash_dedup",
    "url_verdicts",
]

VOCABULARY_FILE = "word_bpe_49k.json"
MIX_WEIGHTS = cycle_weights(3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_repeats=2)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and filter result, with cutoffs calibrated by language."""
    results = judge_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
        "risk_bound",
    )


def bpe_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``bpe_tokens`` columns plus token ids. The directory defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(docs, bpe.Vocabulary(path), with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return counts and a text digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir), window_words=50
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("text_hash")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and templates detected in each document."""
    labels = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return (
        scan_licenses(read_table(spark, data_dir)).withColumns(labels).drop("matches")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sampled words per document for a mix of 150% of the corpus, cycling weights 3, 1, 2."""
    plan = plan_mix(read_table(spark, data_dir), MIX_WEIGHTS, MIX_SETTINGS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "shard", "quota"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = SuffixTreeModel.fit(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long")
    return model.score(docs, trained=~held_out).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(train_tokens.alias("train_tokens"), "base_score", "score"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 2.
    """
    components = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def get_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for ``exact_dedup``, ``substring_dedup`` or ``url_verdicts``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
