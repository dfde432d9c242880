"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source is hash-partitioned into shards. Within a shard, documents are concatenated in a seeded
random order and split into blocks. The highest-quotient method allocates blocks to sources by
target, then to each source's shards by size. A shard fills its quota with as many full passes as
fit, followed by a contiguous range of blocks from a seeded offset. Because the order is already
random, that range is an unbiased sample, and it splits at most two documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from searchlens.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from searchlens.llm.batches import Columns, Record, records_to_columns, map_groups
from searchlens.llm.frames import (
    column,
    join_lookup,
    materialize,
    select_texts,
    row_as_struct,
)
from searchlens.llm.text import WHITESPACE_PATTERN, WORD_PATTERN, extract_words

MAX_SOURCES = 100_000
MAX_SHARDS_PER_SOURCE = 1 << 16

Weights = Mapping[str | None, float]
WeightRule = Callable[[list[str | None]], Weights]

_SOURCES = pa.schema(
    [
        ("source", pa.string()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("source_blocks", pa.int64()),
        ("first_shard", pa.int64()),
        ("shards", pa.int64()),
    ]
)
_QUOTAS = pa.schema(
    [("shard", pa.int64()), ("shard_size", pa.int64()), ("quota", pa.int64())]
)


@dataclass(frozen=True)
class MixSettings:
    """Sampling budget and granularity for a data mix.

    Attributes:
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_repeats: Maximum number of times a word can be sampled.
        block_words: Words per block. Each source meets its target to within about one block.
        shard_words: Target shard size in words.
        seed: Seed for shard assignment, document order and each shard's sampling offset.
    """

    budget: float = 1.0
    max_repeats: int = 2
    block_words: int = 64
    shard_words: int = 1 << 15
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_words) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and other sizes must be positive"
            )


def cycle_weights(*weights: float) -> WeightRule:
    """Return a rule that cycles these weights over the sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | WeightRule,
    settings: MixSettings = MixSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build a deterministic plan of which words to sample from each document, and how many times.

    The budget is split across sources by weight; sources without a weight are not sampled. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed.
    Weights are resolved on the driver, so more than ``MAX_SOURCES`` sources raises an error.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` and ``source_size`` in words,
    the source's ``target``, the ``shard`` and its block ``quota``, the sampled word ranges in
    ``pieces``, their word count in ``taken``, and the full input ``row``, which is shuffled only if
    that column is selected. Null and empty texts have size 0 and are not sampled. Null is treated
    as its own source. Duplicate rows and rows with a null id each count as a document. Empty input
    returns no rows. Very long texts span multiple blocks, and quotient ties favour the earlier
    source or shard. Other columns are preserved inside ``row`` regardless of their names.
    """
    source = column(source_col).cast("string").alias("source")
    sampling_hash = xxhash64(lit(settings.seed), "doc_id", "text_hash")
    hashed_docs = select_texts(
        docs, id_col, text_col, source, row_as_struct(docs)
    ).select(
        "doc_id",
        "source",
        "row",
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
        sampling_hash.alias("draw"),
        pmod(sampling_hash, lit(MAX_SHARDS_PER_SOURCE)).alias("slot"),
    )
    slot_sizes = materialize(
        hashed_docs.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    )
    sources = _apportion_to_sources(slot_sizes, weights, settings)

    def assign_shards(df: DataFrame) -> DataFrame:
        shard = col("first_shard") + col("slot") % col("shards")
        return join_lookup(df, sources, "source", "slot").withColumn("shard", shard)

    quotas = _apportion_to_shards(assign_shards(slot_sizes), settings)
    shard_window = Window.partitionBy("shard").orderBy("draw", "doc_id", "size")
    cumulative_words = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_sampled = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, p: acc + p["end"] - p["start"]
    )
    return (
        assign_shards(hashed_docs)
        .join(quotas.hint("shuffle_hash"), "shard", "left")
        .withColumn("offset", cumulative_words - col("size"))
        .withColumn("pieces", _pieces(settings))
        .withColumn("taken", n_sampled)
        .select(
            *("doc_id", "source", "size", "source_size", "target"),
            *("shard", "quota", "pieces", "taken", "row"),
        )
    )


def build_mixed_documents(plan: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Return one row per sampled range with the input columns. Fully sampled text is unchanged."""
    start = col("start")
    end = col("end")
    text = col("row")[text_col]
    spaced_words = F.slice(
        extract_words(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        start + 1,
        end - start,
    )
    sampled_text = when(end - start == col("size"), text).otherwise(
        array_join(spaced_words, "")
    )
    columns = plan.schema["row"].dataType.names
    return plan.select("row", "size", inline("pieces")).select(
        *(
            (sampled_text if name == text_col else col("row")[name]).alias(name)
            for name in columns
        )
    )


def _apportion_to_sources(
    slot_sizes: DataFrame, weights: Weights | WeightRule, settings: MixSettings
) -> DataFrame:
    size_by_source = dict(
        slot_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    limits = [settings.max_repeats * size for size in sizes]
    budget = Fraction(str(settings.budget)) * sum(sizes)
    targets = allocate_capped_shares(
        budget, _weights_to_fractions(names, weights), limits
    )

    # Capped sources contribute their full capacity, so only allocate blocks among the rest.
    uncapped_targets = [
        target if target < limit else 0 for target, limit in zip(targets, limits)
    ]
    n_blocks = round(Fraction(sum(uncapped_targets), settings.block_words))
    blocks = allocate_sainte_lague(
        n_blocks,
        uncapped_targets,
        [_capacity_in_blocks(size, settings) for size in sizes],
    )
    columns = {
        "source": names,
        "source_size": sizes,
        "target": [float(target) for target in targets],
        "source_blocks": [
            n if t < limit else None for n, t, limit in zip(blocks, targets, limits)
        ],
        "first_shard": [index * MAX_SHARDS_PER_SOURCE for index in range(len(names))],
        "shards": [
            min(size // settings.shard_words + 1, MAX_SHARDS_PER_SOURCE)
            for size in sizes
        ],
    }
    return slot_sizes.sparkSession.createDataFrame(
        pa.Table.from_pydict(columns, _SOURCES)
    )


def _weights_to_fractions(
    names: list[str | None], weights: Weights | WeightRule
) -> Sequence[Fraction]:
    weight_by_source = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weight_by_source.values()):
        raise ValueError("weights must not be negative")
    return [Fraction(str(weight_by_source.get(name, 0))) for name in names]


def _apportion_to_shards(slot_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each shard's block quota. A null ``source_blocks`` fills every shard to capacity."""

    def apportion(_: int, records: Iterator[Record]) -> Iterator[Columns]:
        shards = list(records)
        sizes = [shard["shard_size"] for shard in shards]
        n_blocks = shards[0]["source_blocks"]
        limits = [_capacity_in_blocks(size, settings) for size in sizes]
        quotas = (
            limits
            if n_blocks is None
            else allocate_sainte_lague(n_blocks, sizes, limits)
        )
        yield records_to_columns(shards, _QUOTAS) | {"quota": quotas}

    shards = slot_sizes.groupBy("first_shard", "source_blocks", "shard")
    shards = shards.agg(F.sum("size").alias("shard_size"))
    return map_groups(shards, "first_shard", apportion, _QUOTAS, col("shard"))


def _capacity_in_blocks(n_words: int, settings: MixSettings) -> int:
    """Count the blocks in ``max_repeats`` passes over ``n_words``; only the last may be partial."""
    return -(-n_words * settings.max_repeats // settings.block_words)


def _pieces(settings: MixSettings) -> Column:
    """Return a document's word ranges from its shard's full passes and wraparound partial pass."""
    doc_size = col("size")
    shard_size = greatest("shard_size", lit(1))
    block_size = settings.block_words
    word_quota = least(col("quota") * block_size, settings.max_repeats * shard_size)
    first_block = pmod(
        xxhash64(lit(settings.seed), "shard"), ceil(shard_size / block_size)
    )

    def clip_range(start: Column, length: Column) -> Column:
        clipped_start = greatest(start, lit(0))
        clipped_end = least(start + length, doc_size)
        return struct(
            clipped_start.cast("int").alias("start"),
            clipped_end.cast("int").alias("end"),
        )

    def get_overlap(start: Column, length: Column) -> Column:
        return when(
            (start < doc_size) & (start + length > 0), clip_range(start, length)
        )

    partial_start = first_block * block_size - col("offset")
    full_passes = array_repeat(
        clip_range(lit(0), doc_size), floor(word_quota / shard_size).cast("int")
    )
    partial_pass = array(
        get_overlap(partial_start - shard_size, word_quota % shard_size),
        get_overlap(partial_start, word_quota % shard_size),
    )
    return F.filter(
        concat(full_passes, partial_pass), lambda piece: piece["end"] > piece["start"]
    )
