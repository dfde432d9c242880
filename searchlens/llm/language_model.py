"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is a candidate if it meets a minimum count, and is retained if its next-token distribution
diverges from that of its suffix. A token's state is the longest retained context preceding it. The
token is scored by interpolating that context's counts with those of its suffixes, down to add-one
smoothed unigram frequencies.

Frequent contexts form a trunk of at most ``2 * max_depth / min_share`` nodes, which is broadcast.
The vocabulary and the trunk's next-word counts are stored in a table sharded by word. The remaining
contexts, unbounded in number, are stored with their counts in a branch table sharded by context.

A token's log probability is its trunk log probability plus the gain from its branch. Each slice of
texts therefore sends its tokens to both word and branch shards, and each shard responds with a
single aggregate per text. Common words in the empty context are scored map-side from their
broadcast counts.

Tokens and their contexts dominate the shuffle volume. Training tokens already reach the branch
shards during fitting, so their gains are computed then to avoid shuffling them a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from searchlens.llm.batches import (
    Columns,
    Record,
    broadcast,
    records_to_columns,
    map_batches,
    map_groups,
    map_texts,
    lengths_to_offsets,
    iter_records,
    find_run_starts,
    slice_text_batches,
)
from searchlens.llm.branches import (
    BRANCHES,
    CODED_WORDS,
    LOG_UNIT,
    WINDOWS,
    Branches,
    Routing,
    tokens_in,
)
from searchlens.llm.codebook import COMMON_WORDS, Codebook
from searchlens.llm.context_tree import ROOT, CONTEXT_COUNTS_SCHEMA, ContextTree, Tokens
from searchlens.llm.frames import materialize, select_texts
from searchlens.llm.lookups import NOT_FOUND, HashIndex
from searchlens.llm.word_shards import (
    COUNTS_SCHEMA,
    WordNodeCounts,
    Sharding,
    downcast,
    pack,
    pack_floats,
    pack_runs,
    pack_words,
    estimate_shard_count,
    unpack,
    unpack_floats,
    unpack_runs,
    unpack_words,
)
from searchlens.session import new_checkpoint_path
from searchlens.sources.files import HadoopFileSystem

# Tuning constants that trade off memory, disk and runtime. They do not affect scores.
_BRANCH_SHARD_TOKENS = 1 << 21
_CODEBOOK_WORDS = 1 << 18
_PORTION_TOKENS = 1 << 23
_MAX_CHUNKS = 2
_TOKENS_PER_RESPONSE_BATCH = 1 << 16
_RESPONSES_PER_BATCH = 64

_SHUFFLE_CONFIG_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)

_ADDRESS = pa.schema(
    [
        ("origin", pa.int64()),
        ("slice", pa.binary()),
        ("part", pa.int64()),
        ("parts", pa.int64()),
    ]
)
# A response holds either all of these sums or only the last, with one value per text for each.
_SUM_COLUMNS = ("n_known", "base_score", "score")
_RESPONSES = pa.schema(
    [*_ADDRESS, *((name, pa.list_(pa.int64())) for name in ("doc_ids", "train_keys"))]
    + [(name, pa.binary()) for name in ("lengths", "texts", "sums")]
)
_PAYLOADS = pa.schema([*_RESPONSES, *WINDOWS])
_REQUESTS = pa.schema(
    [*_PAYLOADS, *map(COUNTS_SCHEMA.field, ("slot", "words", "nodes"))]
)
# In these two schemas, a row holds a slice part if `slice` is set, otherwise a shard's branches.
_PRUNED_BRANCHES = pa.schema([*BRANCHES, *_RESPONSES])
_GROWN_BRANCHES = pa.schema(
    [
        *_PRUNED_BRANCHES,
        *((name, pa.list_(pa.int32())) for name in ("entries", "per_text")),
    ]
)
_STEM_ADDRESS = [("shard", pa.int64()), ("part", pa.int64())]
_STEM_REQUESTS = pa.schema(
    [*_STEM_ADDRESS, *CODED_WORDS, *map(COUNTS_SCHEMA.field, ("slot", "runs", "nodes"))]
)
_STEM_RESPONSES = pa.schema(
    [*_STEM_ADDRESS, ("chances", pa.binary()), ("costs", pa.binary())]
)
_SCORES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "train_key", "n_tokens", "n_known")]
    + [(name, pa.float64()) for name in ("base_score", "score")]
)


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing settings for the suffix tree.

    Attributes:
        max_depth: Maximum context length in tokens.
        min_share: Fraction of corpus tokens a context must precede to guarantee it is broadcast.
            Affects only where a context is stored, not whether it is retained.
        min_count: Minimum number of tokens a context must precede.
        min_divergence: Required improvement of a context over its suffix, in nats per token.
        discount: Absolute discount taken from each count and assigned to the suffix distribution.
        trust_in_suffix: Pseudocounts added to the suffix distribution per distinct next word.
        shards: Number of count shards, each of which must fit in one task's memory. Derived from
            the corpus size by default. Does not affect scores.
    """

    max_depth: int = 4
    min_share: float = 2e-5
    min_count: int = 8
    min_divergence: float = 0.01
    discount: float = 0.75
    trust_in_suffix: float = 2.0
    shards: int | None = None

    def __post_init__(self) -> None:
        if not (
            self.min_share > 0 and 0 <= self.discount <= 1 and self.trust_in_suffix > 0
        ):
            raise ValueError(
                "min_share and trust_in_suffix must be positive, and discount 0 to 1"
            )


@dataclass(frozen=True)
class TrunkNodes:
    """Model trunk with each node's token count, distinct next-word count and retention flag."""

    settings: TreeSettings
    sharding: Sharding
    tree: ContextTree
    tokens: np.ndarray
    types: np.ndarray
    retained: np.ndarray

    def base(self, count: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return add-one smoothed unigram probabilities. All unknown words share one count."""
        return (count + 1) / (self.tokens[ROOT] - left_out + self.types[ROOT] + 1)

    def smoothed(
        self,
        count: np.ndarray,
        tokens: np.ndarray,
        types: np.ndarray,
        suffix_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each word's probability in its context, interpolated with that in the suffix."""
        discount = self.settings.discount
        prior = self.settings.trust_in_suffix * np.maximum(types, 1)
        discounted = np.maximum(count - discount, 0)
        return (discounted + (discount * types + prior) * suffix_probs) / (
            tokens + prior
        )

    def probabilities(
        self, counts: WordNodeCounts, word: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each word given its state."""
        return self._from_root(
            counts, word, state, self.base(counts.in_root.take(word))
        )

    def _from_root(
        self,
        counts: WordNodeCounts,
        word: np.ndarray,
        state: np.ndarray,
        probs: np.ndarray,
    ) -> np.ndarray:
        """Convert unigram probabilities in place to probabilities conditioned on each state."""
        non_root = np.flatnonzero(state != ROOT)
        if len(non_root):
            word, node = word[non_root], state[non_root]
            suffix_probs = self._from_root(
                counts, word, self.tree.parent.take(node), probs[non_root]
            )
            tokens = self.tokens.take(node)
            types = self.types.take(node)
            probs[non_root] = self.smoothed(
                counts.count_of(word, node), tokens, types, suffix_probs
            )
        return probs

    def divergences(self, counts: WordNodeCounts) -> np.ndarray:
        """Return each entry's leave-one-out contribution to ``tokens * KL(context || suffix)``.

        Most words are rare, so raw relative frequencies would make every context look informative.
        """
        probs, suffix_probs = self.chances(counts, left_out=1)
        return counts.counts * np.log(probs / suffix_probs)

    def chances(
        self, counts: WordNodeCounts, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's context and suffix probabilities, holding out ``left_out`` tokens."""
        suffix_probs = self.base(counts.in_root - left_out, left_out).take(counts.word)
        probs = suffix_probs.copy()
        depths = downcast(self.tree.depth).take(counts.node)
        for depth in self.tree.depths:
            idx = np.flatnonzero(depths == depth)
            if depth > 1:
                suffix_probs[idx] = probs[counts.places_in_suffix(idx, self.tree)]
            node = counts.node.take(idx)
            remaining = counts.counts.take(idx) - left_out
            tokens = self.tokens.take(node) - left_out
            types = self.types.take(node) - (remaining == 0)
            probs[idx] = self.smoothed(remaining, tokens, types, suffix_probs.take(idx))
        return probs, suffix_probs


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted trunk with materialized count and branch tables, each with one row per shard.

    ``gains`` holds the branches' contribution to the score of each distinct training row.
    """

    nodes: TrunkNodes
    counts: DataFrame
    routing: Routing
    branches: DataFrame
    gains: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> SuffixTreeModel:
        """Fit the model on every token of every row, including duplicate rows.

        Tokens are ASCII-lowercased words followed by an end token. A null or empty text has only
        the end token. A model fitted on empty input assigns probability 1 to every token. Texts are
        never truncated, and other columns are ignored regardless of their names.
        """
        spark = docs.sparkSession
        texts = _select_salted_texts(docs, id_col, text_col, lit(True))
        with _override_shuffle_config(spark):
            tree, sharding = _find_candidate_contexts(texts, settings)
            counts = materialize(_count_words_by_context(texts, tree, sharding))
            nodes = _test_trunk_divergence(counts, tree, sharding, settings)
            routing = _build_routing(counts, nodes)
            nodes_bc = broadcast(spark, nodes)
            routing_bc = broadcast(spark, routing)
            candidates = _grow_branches(
                texts, routing_bc, settings.min_count, sharding.shards
            )
            with _materialize_temporarily(candidates) as unpruned:
                replicas = _replicate_counts(counts, sharding)
                pruned = materialize(
                    _prune_branches(unpruned, replicas, nodes_bc, routing_bc)
                )
            branches = _select_branches(pruned)
            retained = tree.with_suffixes(nodes.retained | _is_stem(branches, tree))
        return cls(
            replace(nodes, retained=retained),
            counts,
            routing,
            branches,
            _compute_training_gains(pruned),
        )

    @property
    def train_tokens(self) -> int:
        return int(self.nodes.tokens[ROOT])

    def score(
        self,
        docs: DataFrame,
        *,
        trained: Column | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each text.

        ``score`` uses the suffix tree, and ``base_score`` only the add-one smoothed unigram model.
        Returns one row per input row, so duplicates and null ids are preserved and empty input
        gives empty output. A null or empty text is scored on its end token. Texts are never
        truncated, and other columns are ignored regardless of their names.

        Shard requests and responses use several times the disk space of the texts. A large model
        therefore scores in two chunks and reads ``docs`` once per chunk, so it must not change
        between reads.

        If most rows were in the training set, pass a predicate selecting them as ``trained``. They
        get the same scores with far fewer requests, so a single chunk is enough. Scoring fails if
        the predicate matches a row that was not in the training set.
        """
        if trained is None:
            texts = _select_salted_texts(docs, id_col, text_col, lit(False))
            n_chunks = min(self.train_tokens // _PORTION_TOKENS + 1, _MAX_CHUNKS)
            return self._score_portions(texts, n_chunks).drop("train_key")
        texts = _select_salted_texts(docs, id_col, text_col, trained)
        return self._with_gains(self._score_portions(texts, 1))

    def _with_gains(self, scores: DataFrame) -> DataFrame:
        """Add the precomputed branch gains to the trunk-only scores of training rows.

        Both join sides are materialized so that AQE can handle skew from heavily duplicated rows.
        """
        unseen_error = raise_error(
            "a row is marked as trained, but the model was not fitted on it"
        )
        gain = when(col("train_key").isNull(), 0.0).otherwise(
            coalesce("gain", unseen_error)
        )
        return (
            scores.withColumn("row", struct("doc_id", "train_key"))
            .join(materialize(self.gains), "row", "left")
            .withColumn("score", col("score") + gain)
            .drop("row", "train_key", "gain")
        )

    def _score_portions(self, texts: DataFrame, n_chunks: int) -> DataFrame:
        spark = texts.sparkSession
        nodes_bc = broadcast(spark, self.nodes)
        routing_bc = broadcast(spark, self.routing)
        chunks = (
            texts.where(pmod(xxhash64("salt"), n_chunks) == i) for i in range(n_chunks)
        )
        with _override_shuffle_config(spark):
            scores = [
                self._score_portion(chunk, nodes_bc, routing_bc) for chunk in chunks
            ]
        return _union_by_name(*scores)

    def _score_portion(
        self, texts: DataFrame, nodes_bc: Broadcast, routing_bc: Broadcast
    ) -> DataFrame:
        emit_requests = partial(
            _emit_requests,
            lambda batch: _build_slice_parts(nodes_bc.value, routing_bc.value, batch),
        )
        requests = map_batches(texts, emit_requests, _REQUESTS)
        n_slots = self.nodes.sharding.shards + len(self.nodes.sharding.extra)
        # A slice's base part has no shard, so route it through a task that runs anyway.
        routing_key = coalesce(
            "slot", col("shard") + n_slots, -1 - col("origin") % n_slots
        )
        rows = _union_by_name(
            requests, _replicate_counts(self.counts, self.nodes.sharding), self.branches
        )
        responses = map_groups(
            rows.withColumn("recipient", routing_key),
            "recipient",
            lambda _, records: _process_requests(
                nodes_bc.value, routing_bc.value, records
            ),
            _RESPONSES,
            col("counts").isNull(),
            task=F.abs("recipient"),
        )
        return materialize(_aggregate_text_scores(responses))


@contextmanager
def _override_shuffle_config(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files when a query ends instead of at a later garbage collection.

    Also rerun downstream stages if a retried task packs its shuffle output differently.
    """
    original_conf = {key: spark.conf.get(key) for key in _SHUFFLE_CONFIG_KEYS}
    for key in original_conf:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def _materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but write to a dedicated temporary directory, deleted on exit."""
    spark = rows.sparkSession
    parent_dir = new_checkpoint_path(spark)
    with HadoopFileSystem(spark, parent_dir).scratch(parent_dir) as temp_dir:
        # Cardinality is too high for dictionary encoding to help.
        rows.write.option("parquet.enable.dictionary", False).parquet(
            temp_dir, compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(temp_dir)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_salted_texts(
    docs: DataFrame, id_col: str, text_col: str, trained: Column
) -> DataFrame:
    """Select texts with a salt for replica assignment that is stable across task retries.

    Training rows also carry the salt as ``train_key``, a join key for looking up their gains.
    """
    salt = xxhash64("doc_id", "text_hash")
    return select_texts(docs, id_col, text_col, trained.alias("trained")).select(
        "doc_id",
        salt.alias("salt"),
        when(col("trained"), salt).alias("train_key"),
        "text",
    )


def _find_candidate_contexts(
    texts: DataFrame, settings: TreeSettings
) -> tuple[ContextTree, Sharding]:
    """Find a bounded superset of the contexts that meet ``min_share`` in a single pass.

    Each slice reports contexts whose local frequency is at least ``min_share / 2``. Unreported
    occurrences therefore total less than half the threshold, so any context that meets it globally
    has at least the other half reported.
    """
    half_share = settings.min_share / 2

    def count_contexts(batch: pa.RecordBatch) -> Columns:
        return Tokens(batch["text"]).frequent_contexts(settings.max_depth, half_share)

    counts = map_texts(texts.select("text"), count_contexts, CONTEXT_COUNTS_SCHEMA)
    counts = counts.groupBy("depth", "context", "suffix").agg(
        F.sum("count").alias("count")
    )
    counts = materialize(counts)
    total = counts.where("depth = 0").agg(F.sum("count")).first()[0] or 0
    candidates = counts.where(
        (col("depth") > 0) & (col("count") >= half_share * total)
    ).toArrow()

    # A single-token context has the same hash and frequency as its word.
    words = candidates.filter(candidates["depth"].to_numpy() == 1)
    shards = settings.shards or estimate_shard_count(total)
    sharding = Sharding.of(
        shards, total, words["context"].to_numpy(), words["count"].to_numpy()
    )
    return ContextTree.of(candidates), sharding


def _count_words_by_context(
    texts: DataFrame, tree: ContextTree, sharding: Sharding
) -> DataFrame:
    """Count words by context, aggregating per slice, then per replica, then per shard."""
    tree_bc = broadcast(texts.sparkSession, tree)

    def count_slice(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["text"])
        slot_counts = sharding.deal(
            tokens, batch["salt"].to_numpy(), tree_bc.value.states(tokens)
        )
        return records_to_columns(
            (counts.record(slot) for slot, counts in slot_counts.items()), COUNTS_SCHEMA
        )

    def merge_replica(slot: int, records: Iterator[Record]) -> Iterator[Columns]:
        merged = WordNodeCounts.merge(map(WordNodeCounts.read, records))
        yield records_to_columns(
            [merged.record(sharding.shard_of(slot))], COUNTS_SCHEMA
        )

    def merge_shard(shard: int, records: Iterator[Record]) -> Iterator[Columns]:
        merged = WordNodeCounts.merge(map(WordNodeCounts.read, records))
        yield records_to_columns(
            [merged.with_suffixes(tree_bc.value).record(shard)], COUNTS_SCHEMA
        )

    partial_counts = map_texts(texts, count_slice, COUNTS_SCHEMA)
    replicas = map_groups(
        partial_counts, "slot", merge_replica, COUNTS_SCHEMA, task=col("slot")
    )
    return map_groups(replicas, "slot", merge_shard, COUNTS_SCHEMA, task=col("slot"))


def _sum_by_node(
    counts: DataFrame,
    tree: ContextTree,
    measure_fn: Callable[[WordNodeCounts], tuple[np.ndarray, ...]],
    n_measures: int,
) -> np.ndarray:
    """Sum per-entry measures by node, returning an array with one row per measure."""
    measure_cols = [f"measure_{i}" for i in range(n_measures)]

    def sum_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in map(WordNodeCounts.read, iter_records(batches)):
            nodes = np.flatnonzero(np.bincount(shard.node))
            sums = (
                np.bincount(shard.node, values)[nodes] for values in measure_fn(shard)
            )
            yield {"node": nodes, **dict(zip(measure_cols, sums))}

    schema = pa.schema(
        [("node", pa.int64()), *((name, pa.float64()) for name in measure_cols)]
    )
    table = (
        map_batches(counts, sum_per_shard, schema)
        .groupBy("node")
        .sum(*measure_cols)
        .toArrow()
    )
    sums = np.zeros((n_measures, len(tree)))
    sums[:, table["node"].to_numpy()] = [
        values.to_numpy() for values in table.columns[1:]
    ]
    return sums


def _test_trunk_divergence(
    counts: DataFrame, tree: ContextTree, sharding: Sharding, settings: TreeSettings
) -> TrunkNodes:
    """Build the trunk, marking as retained only contexts that directly pass the divergence test."""
    tokens, types = _sum_by_node(
        counts, tree, lambda c: (c.counts, np.ones(len(c.keys))), 2
    )
    is_frequent = tokens >= settings.min_count
    nodes = TrunkNodes(settings, sharding, tree, tokens, types, is_frequent)
    nodes_bc = broadcast(counts.sparkSession, nodes)
    (divergence,) = _sum_by_node(
        counts, tree, lambda c: (nodes_bc.value.divergences(c),), 1
    )
    return replace(
        nodes, retained=is_frequent & (divergence > settings.min_divergence * tokens)
    )


def _build_routing(counts: DataFrame, nodes: TrunkNodes) -> Routing:
    """Size branch shards to fit in one task each and assign short codes to common words."""
    words_per_shard = -(-_CODEBOOK_WORDS // nodes.sharding.shards)

    def select_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in map(WordNodeCounts.read, iter_records(batches)):
            top_idx = np.argsort(shard.in_root[:-1])[-words_per_shard:]
            yield dict(
                zip(
                    COMMON_WORDS.names,
                    [*shard.words[top_idx].T, shard.in_root[top_idx]],
                )
            )

    codebook = Codebook.of(
        map_batches(counts, select_top_words, COMMON_WORDS).toArrow()
    )
    shards = max(
        nodes.sharding.shards, int(nodes.tokens[ROOT]) // _BRANCH_SHARD_TOKENS + 1
    )
    return Routing(nodes.tree, nodes.settings.max_depth, shards, codebook)


def _get_word_hashes(counts: WordNodeCounts) -> np.ndarray:
    return np.ascontiguousarray(counts.words[:, 0])


def _grow_branches(
    texts: DataFrame, routing_bc: Broadcast, min_count: int, n_word_shards: int
) -> DataFrame:
    """Find all contexts outside the trunk that meet ``min_count``, with their next-word counts.

    For each payload, also emit the ``entries`` its tokens were counted in and their count per text.
    """

    def build_payloads(batch: pa.RecordBatch) -> list[Record]:
        routing = routing_bc.value
        tokens = Tokens(batch["text"])
        stems = routing.trunk.states(tokens)
        codes = routing.codebook.codes_of(tokens.hashes)
        base_part = _build_base_part(
            batch, tokens, np.zeros((len(_SUM_COLUMNS), len(batch)))
        )
        return [
            base_part,
            *routing.deal(tokens, stems, codes, _token_text_indices(tokens.lengths)),
        ]

    def grow_shard(shard: int, records: Iterator[Record]) -> Iterator[Record]:
        routing, payloads = routing_bc.value, list(records)
        windows = routing.windows(payloads)
        payloads = [
            {name: record[name] for name in (*_ADDRESS.names, "texts")}
            for record in payloads
        ]
        branches, entries = Branches.grow(
            windows, routing.trunk, min_count, n_word_shards
        )
        del windows
        yield branches.record(shard, routing)
        for payload, payload_entries in zip(payloads, entries):
            text_idx = np.repeat(*unpack_runs(payload.pop("texts")))
            yield {
                **payload,
                "shard": shard,
                **_group_entries_by_text(payload_entries, text_idx),
            }

    payloads = map_batches(texts, partial(_emit_requests, build_payloads), _PAYLOADS)
    return _map_branch_shards(
        payloads, routing_bc.value.shards, grow_shard, _GROWN_BRANCHES
    )


def _group_entries_by_text(entries: np.ndarray, texts: np.ndarray) -> Record:
    """Return entries ordered by text and their count per text, skipping tokens with no entry."""
    matched_idx = np.flatnonzero(entries != NOT_FOUND)
    matched_idx = matched_idx[np.argsort(texts[matched_idx], kind="stable")]
    return {
        "entries": entries[matched_idx],
        "per_text": np.bincount(texts[matched_idx]).astype(np.int32),
    }


def _prune_branches(
    unpruned: DataFrame, replicas: DataFrame, nodes_bc: Broadcast, routing_bc: Broadcast
) -> DataFrame:
    """Prune branches by divergence, using stem probabilities fetched from the word shards.

    Also emit a response with the per-text gains for each payload the branches were built from.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for record in iter_records(batches):
            requests = _build_stem_requests(
                nodes_bc.value.sharding, routing_bc.value, record
            )
            yield records_to_columns(requests, _STEM_REQUESTS)

    def process_requests(records: Iterator[Record]) -> Iterator[Columns]:
        shard = WordNodeCounts.read(next(records))
        vocab_index, (probs, _) = HashIndex(
            _get_word_hashes(shard)
        ), nodes_bc.value.chances(shard, left_out=1)
        costs = downcast(
            _probabilities_to_costs(nodes_bc.value.chances(shard)[0]).astype(np.int64)
        )
        for record in records:
            word = np.repeat(
                vocab_index.find(routing_bc.value.decode(record)),
                unpack(record["runs"]),
            )
            idx = shard.place_of(word, unpack(record["nodes"]))
            response = {
                "chances": pack_floats(probs[idx]),
                "costs": pack(costs[idx], noisy=3),
            }
            yield records_to_columns([record | response], _STEM_RESPONSES)

    def prune_shard(shard: int, records: Iterator[Record]) -> Iterator[Record]:
        nodes = nodes_bc.value
        branches = Branches.read(next(records), routing_bc.value)
        responses, payloads = [], []
        for record in records:
            (payloads if record["slice"] else responses).append(record)
        probs = np.concatenate(
            [[], *(unpack_floats(response["chances"]) for response in responses)]
        )
        costs = np.concatenate(
            [branches.costs, *(unpack(response["costs"]) for response in responses)]
        )
        pruned = branches.pruned(
            probs, costs, nodes.smoothed, nodes.settings.min_divergence
        )
        yield pruned.record(shard, routing_bc.value)
        is_retained = np.isin(branches.tree.context, pruned.tree.context)
        del responses, probs, pruned
        gains = branches.entry_gains(is_retained, costs, nodes.smoothed)
        for payload in payloads:
            texts = np.flatnonzero(payload["per_text"])
            sums = _sum_runs_by_text(
                gains.take(payload["entries"]), texts, payload["per_text"][texts]
            )
            yield payload | _pack_nonzero_sums(sums)

    responses = map_groups(
        _union_by_name(
            map_batches(_select_branches(unpruned), emit_requests, _STEM_REQUESTS),
            replicas,
        ),
        "slot",
        lambda _, records: process_requests(records),
        _STEM_RESPONSES,
        col("counts").isNull(),
        task=col("slot"),
    )
    rows = _union_by_name(unpruned, responses)
    order = col("part").asc_nulls_first()
    return _map_branch_shards(
        rows, routing_bc.value.shards, prune_shard, _PRUNED_BRANCHES, order
    )


def _map_branch_shards(
    rows: DataFrame,
    shards: int,
    shard_fn: Callable[[int, Iterator[Record]], Iterator[Record]],
    schema: pa.Schema,
    *order: Column,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard's records. Base parts have no shard and pass through."""

    def process_shard(
        shard: int | None, records: Iterator[Record]
    ) -> Iterator[Columns]:
        results = records if shard is None else shard_fn(shard, records)
        return (
            records_to_columns(batch, schema)
            for batch in batched(results, _RESPONSES_PER_BATCH)
        )

    partition_key = coalesce("shard", col("origin") % shards)
    return map_groups(rows, "shard", process_shard, schema, *order, task=partition_key)


def _select_branches(rows: DataFrame) -> DataFrame:
    return rows.where(col("slice").isNull()).select(*BRANCHES.names)


def _compute_training_gains(pruned: DataFrame) -> DataFrame:
    """Return the ``gain`` of each distinct training ``row``. Duplicates have identical gains."""
    sums = _aggregate_text_scores(
        pruned.where(col("slice").isNotNull()).select(*_RESPONSES.names)
    )
    row_key = struct("doc_id", "train_key").alias("row")
    return sums.groupBy(row_key).agg(F.min("score").alias("gain"))


def _build_stem_requests(
    sharding: Sharding, routing: Routing, record: Record
) -> Iterator[Record]:
    """Group a branch shard's (word, stem) pairs into one request per word shard."""
    pairs = Branches.read(record, routing).stem_pairs
    word_shard = pairs.words % sharding.shards
    stems = pairs.node
    runs = np.bincount(pairs.word)
    offsets = lengths_to_offsets(runs)
    for part, (start, end) in enumerate(
        pairwise([*find_run_starts(word_shard), len(runs)])
    ):
        slots = sharding.slots_of(word_shard[start])
        yield {
            "shard": record["shard"],
            "part": part,
            "slot": slots[record["shard"] % len(slots)],
            **routing.encode(pairs.words[start:end]),
            "runs": pack(runs[start:end]),
            "nodes": pack(stems[offsets[start] : offsets[end]]),
        }


def _is_stem(branches: DataFrame, tree: ContextTree) -> np.ndarray:
    """Return a boolean mask of the trunk nodes that have a branch."""

    def extract_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"stem": np.unique(unpack(record["stems"]))}
            for record in iter_records(batches)
        )

    stems = map_batches(
        branches.select("stems"), extract_stems, pa.schema({"stem": pa.int64()})
    )
    return np.isin(np.arange(len(tree)), stems.distinct().toArrow()["stem"].to_numpy())


def _replicate_counts(counts: DataFrame, sharding: Sharding) -> DataFrame:
    """Replicate each shard's counts to all of its slots."""
    extra_slots = transform(
        lit(sharding.extra.tolist()).cast("array<bigint>"),
        lambda shard, i: when(shard == col("slot"), i + sharding.shards),
    )
    slots = array_prepend(array_compact(extra_slots).cast("array<bigint>"), col("slot"))
    return counts.withColumn("slot", explode(slots))


def _probabilities_to_costs(chances: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(chances) / LOG_UNIT)


def _emit_requests(
    parts_of: Callable[[pa.RecordBatch], list[Record]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each slice's numbered parts with a slice id that is stable across task retries."""
    partition_id = TaskContext.get().partitionId()
    for i, batch in enumerate(slice_text_batches(batches)):
        slice_id = xxhash.xxh3_128_digest(
            np.append(batch["salt"], [partition_id, i]).tobytes()
        )
        parts = parts_of(batch)
        address = {"origin": partition_id, "slice": slice_id, "parts": len(parts)}
        records = (
            {**address, "part": part, **record} for part, record in enumerate(parts)
        )
        yield records_to_columns(records, _REQUESTS)


def _build_slice_parts(
    nodes: TrunkNodes, routing: Routing, batch: pa.RecordBatch
) -> list[Record]:
    """Build a slice's base part, with partial sums from the codebook, and its shard requests."""
    tokens = Tokens(batch["text"])
    codebook = routing.codebook
    stems = nodes.tree.states(tokens)
    codes = codebook.codes_of(tokens.hashes)
    texts = _token_text_indices(tokens.lengths)
    is_trained = batch["train_key"].is_valid().to_numpy(zero_copy_only=False)
    requests = routing.deal(
        tokens, stems, codes, texts, np.repeat(is_trained, tokens.lengths)
    )

    # Unlike branches, the trunk identifies words by both hash and tail.
    codes *= codebook.tails.take(codes) == tokens.tails
    states = downcast(nodes.tree.longest_marked(nodes.retained)).take(stems)
    is_local = (codes != 0) & (states == ROOT)
    remote_idx = np.flatnonzero(~is_local)
    remote_codes = downcast(codes.take(remote_idx))
    states = states.take(remote_idx)
    texts = texts.take(remote_idx)
    salts = batch["salt"].to_numpy().astype(np.uint32).take(texts)
    for slot, idx in nodes.sharding.places_by_slot(
        tokens.hashes.take(remote_idx), salts
    ):
        slot_codes = remote_codes.take(idx)
        uncoded = remote_idx.take(idx[slot_codes == 0])
        words = pack_words(
            np.column_stack([tokens.hashes[uncoded], tokens.tails[uncoded]])
        )
        request = {"slot": slot, "codes": pack(slot_codes, noisy=1), "words": words}
        requests.append(
            request | {"nodes": pack(states[idx]), "texts": pack_runs(texts[idx])}
        )

    starts = lengths_to_offsets(tokens.lengths)[:-1]
    base_log_probs = np.log10(nodes.base(codebook.counts)) * (codebook.counts > 0)
    costs = np.rint(base_log_probs / LOG_UNIT).astype(np.uint32).take(codes) * is_local
    sums = (
        np.add.reduceat(codes != 0, starts, dtype=float),
        np.add.reduceat(base_log_probs.take(codes), starts),
        np.add.reduceat(costs, starts, dtype=float) * LOG_UNIT,
    )
    return [_build_base_part(batch, tokens, np.array(sums)), *requests]


def _token_text_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(downcast(np.arange(len(lengths))), lengths)


def _build_base_part(batch: pa.RecordBatch, tokens: Tokens, sums: np.ndarray) -> Record:
    """Build a record of a slice's row metadata and the initial sums that responses are added to."""
    record = {"doc_ids": batch["doc_id"].to_pylist(), "lengths": pack(tokens.lengths)}
    record["train_keys"] = batch["train_key"].to_pylist()
    return record | {"sums": np.array(sums, "<f8").tobytes()}


def _process_requests(
    nodes: TrunkNodes, routing: Routing, records: Iterator[Record]
) -> Iterator[Columns]:
    """Process a shard's requests, which follow its counts, if any. Other parts pass through."""
    first = next(records)
    shard_record = None if first["counts"] is None else first
    requests = records if shard_record else chain([first], records)
    if first["slot"] is not None:
        responses = _score_trunk_requests(
            nodes, routing.codebook, shard_record, requests
        )
    elif first["shard"] is not None and shard_record:
        responses = _score_branch_requests(
            nodes, routing, Branches.read(shard_record, routing), requests
        )
    else:
        responses = requests
    return (
        records_to_columns(batch, _RESPONSES)
        for batch in batched(responses, _RESPONSES_PER_BATCH)
    )


def _score_trunk_requests(
    nodes: TrunkNodes,
    codebook: Codebook,
    shard_record: Record | None,
    requests: Iterator[Record],
) -> Iterator[Record]:
    """Yield per-text trunk scores for the requested tokens, plus base scores for uncoded tokens."""
    empty_counts = WordNodeCounts(
        np.empty((0, 2), np.int64), *np.empty((2, 0), np.int64)
    )
    counts = WordNodeCounts.read(shard_record) if shard_record else empty_counts
    vocab_index = HashIndex(*counts.words.T)
    code_to_word = vocab_index.find(codebook.hashes, codebook.tails)
    for request in requests:
        codes, (texts, runs) = unpack(request["codes"]), unpack_runs(request["texts"])
        word = code_to_word.take(codes)
        uncoded = np.flatnonzero(codes == 0)
        word[uncoded] = vocab_index.find(*unpack_words(request["words"]).T)
        costs = _probabilities_to_costs(
            nodes.probabilities(counts, word, unpack(request["nodes"]))
        )
        score = _sum_runs_by_text(costs, texts, runs) * LOG_UNIT
        word_counts = counts.in_root[word[uncoded]]
        uncoded_texts = np.repeat(texts, runs)[uncoded]
        n_known = np.bincount(uncoded_texts, word_counts > 0, len(score))
        base_score = np.bincount(
            uncoded_texts, np.log10(nodes.base(word_counts)), len(score)
        )
        yield request | _pack_nonzero_sums(n_known, base_score, score)


def _score_branch_requests(
    nodes: TrunkNodes, routing: Routing, branches: Branches, requests: Iterator[Record]
) -> Iterator[Record]:
    """Yield per-text branch gains for the requested tokens."""

    def score_batch(payloads: list[Record]) -> Iterator[Record]:
        windows = routing.windows(payloads)
        gains = branches.gains(windows, nodes.tree, nodes.smoothed)
        for payload, payload_gains in zip(
            payloads, np.split(gains, windows.offsets[1:-1])
        ):
            yield payload | _pack_nonzero_sums(
                _sum_runs_by_text(payload_gains, *unpack_runs(payload["texts"]))
            )

    pending, n_tokens = [], 0
    for request in requests:
        pending.append(request)
        n_tokens += tokens_in(request)
        if n_tokens >= _TOKENS_PER_RESPONSE_BATCH:
            yield from score_batch(pending)
            pending, n_tokens = [], 0
    if pending:
        yield from score_batch(pending)


def _sum_runs_by_text(
    values: np.ndarray, texts: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Sum values by text index, given run-length encoded text indices."""
    return np.bincount(texts, np.add.reduceat(values, lengths_to_offsets(runs)[:-1]))


def _pack_nonzero_sums(*sums: np.ndarray) -> Record:
    """Pack the delta-encoded indices and the sums of texts with at least one nonzero sum."""
    table = np.array(sums, "<f8")
    texts = np.flatnonzero(table.any(axis=0))
    return {
        "texts": pack(np.diff(texts, prepend=0)),
        "sums": table.take(texts, axis=1).tobytes(),
    }


def _aggregate_text_scores(responses: DataFrame) -> DataFrame:
    return map_groups(
        responses,
        "slice",
        lambda _, records: _sum_slice_responses(records),
        _SCORES,
        col("part"),
        task=col("origin"),
    )


def _sum_slice_responses(records: Iterator[Record]) -> Iterator[Columns]:
    """Compute per-text totals from a slice's base part and the shard responses that follow it."""
    base_part, *responses = records
    if len(responses) + 1 != base_part["parts"]:
        raise RuntimeError("the documents changed while they were being scored")
    lengths = unpack(base_part["lengths"])
    totals = (
        np.frombuffer(base_part["sums"], "<f8").reshape(len(_SUM_COLUMNS), -1).copy()
    )
    for response in filter(itemgetter("sums"), responses):
        texts = np.cumsum(unpack(response["texts"]))
        partial_sums = np.frombuffer(response["sums"], "<f8").reshape(-1, len(texts))
        for sums, values in zip(totals[-len(partial_sums) :], partial_sums):
            sums[texts] += values
    columns = {
        "doc_id": base_part["doc_ids"],
        "n_tokens": lengths,
        **dict(zip(_SUM_COLUMNS, totals)),
    }
    yield columns | {
        "train_key": base_part["train_keys"],
        "n_known": columns["n_known"].astype(np.int64),
    }
