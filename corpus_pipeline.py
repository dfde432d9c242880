"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except
the last preserve their input columns, including any extra ones. No stage truncates long texts on
read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from searchlens.llm.exact_dedup import find_exact_duplicates
from searchlens.llm.frames import semi_join_documents
from searchlens.llm.mixing import build_mixed_documents, plan_mix
from searchlens.llm.quality import judge_quality
from searchlens.llm.queries import (
    MIX_SETTINGS,
    MIX_WEIGHTS,
    read_table,
    tokenize_documents,
)
from searchlens.llm.simhash import find_near_duplicates
from searchlens.session import new_checkpoint_path
from searchlens.sources.files import HadoopFileSystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Rows with the same id and text are all kept if any of them passes. Null and empty texts are
    dropped. A null language is a separate stratum, and a null id is treated as unlabelled.
    """
    quality_results = judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return semi_join_documents(docs, quality_results.where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts form one group. Null ids sort last, and identical rows are kept once.
    """
    return semi_join_documents(
        docs, find_exact_duplicates(docs).where("kept"), drop_repeats=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash cluster.

    Clusters are connected components of fingerprints within Hamming distance 2. Null, empty and
    blank texts form one cluster. Null ids sort last, and identical rows are kept once.
    """
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return semi_join_documents(docs, clusters.where("kept"), drop_repeats=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per occurrence with the original id.

    A document on the boundary of a shard's selected blocks is truncated to the words inside them.
    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows and rows with a null id each count as a document.
    """
    mixed = build_mixed_documents(plan_mix(docs, MIX_WEIGHTS, MIX_SETTINGS))
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    Null and empty texts have no tokens. Null ids and duplicate rows are preserved.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Output defaults to a new directory under ``spark.checkpoint.dir``. If ``output_dir`` is set,
    stages already completed there are skipped, so use a separate directory for each corpus.
    """
    base_dir = output_dir or new_checkpoint_path(spark)
    docs = read_table(spark, sf_dir)
    fs = HadoopFileSystem(spark, base_dir)
    for name, stage in STAGES:
        if not fs.exists(f"{base_dir}/{name}"):
            with fs.scratch(f"{base_dir}/_drafts") as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                fs.move(staging_path, f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
