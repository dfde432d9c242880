"""Detect license notices with an exact set-similarity join between text blocks and templates.

The join tokens are word bigrams, which distinguish a notice from text that merely shares its
vocabulary. Containment is the fraction of a template's distinct tokens that appear in a block. Both
sides sort their tokens by ascending corpus frequency and are joined on a short prefix only. Length
and positional filters then prune most candidates, and the rest are verified (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). None of the filters introduces
false negatives.

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from searchlens.llm.frames import join_lookup, materialize_with_row_ids, select_texts
from searchlens.llm.license_templates import PHRASES, TEMPLATES
from searchlens.llm.text import lower_ascii, evaluate_once, extract_words
from searchlens.sources.literals import create_literal_df

# List separator characters individually. Java's regex engine matches those with a single table
# lookup, whereas ranges require a chain of calls for every input character.
_SEPARATOR_CODES = [
    code for code in range(128) if chr(code) not in ascii_lowercase + digits
]
WORD = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATOR_CODES) + "]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.85,
    block_words: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each text with the license phrases and templates it matches.

    Blocks overlap by 50%, so any passage up to half a block long falls entirely within one block.

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``, the phrase match count;
    ``first_word`` and ``last_word``, the start offsets of the first and last phrase matches;
    ``base_labels``, the phrase labels; ``matches``, the block start offset, label and containment
    of each template match; all ``labels``; and ``score``, which is 1 if a phrase matches, otherwise
    the highest containment among the matches, or 0 if there are none.

    Null and empty texts have no words or labels. Null ids and duplicate rows are preserved, tied
    templates all match, and empty input gives empty output. Texts are never truncated, and other
    columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    tokenized = [
        (label, _words(text)) for label, texts in templates.items() for text in texts
    ]
    if not tokenized or not all(
        1 < len(words) <= block_words // 2 for _, words in tokenized
    ):
        raise ValueError("there must be templates, each of two words to half a block")
    bigram_sets = [
        (label, set(map(" ".join, pairwise(words)))) for label, words in tokenized
    ]
    vocabulary = sorted({token for _, tokens in bigram_sets for token in tokens})

    texts = select_texts(docs, id_col, text_col)
    scanned = materialize_with_row_ids(_scan(texts, phrases, vocabulary, block_words))
    blocks = scanned.select("row", posexplode("blocks").alias("block", "tokens"))
    matches = _find_contained_templates(
        blocks, bigram_sets, _sort_tokens_by_frequency(blocks, vocabulary), threshold
    )
    match = struct(
        (col("block") * (block_words // 2)).alias("start"), "label", "containment"
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_set(match)).alias("matches")
    )

    base_labels = array_sort(array_distinct("places.label"))
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return (
        scanned.join(matches_by_row, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(
            "doc_id",
            "n_words",
            size("places").cast("long").alias("n_base"),
            array_min("places.start").cast("long").alias("first_word"),
            array_max("places.start").cast("long").alias("last_word"),
            base_labels.alias("base_labels"),
            "matches",
            array_sort(array_union(base_labels, "matches.label")).alias("labels"),
            when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _scan(
    texts: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: list[str],
    block_words: int,
) -> DataFrame:
    """Scan the texts in one pass. Blocks keep only template bigrams, since no others can match."""
    words = col("words")
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def match_bigram(word: Column, next_word: Column) -> Column:
        token = concat(word, lit(" "), next_word)
        return when(word.isin(first_words) & token.isin(vocabulary), token)

    def split_into_blocks(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens), lit(1)), lit(block_words // 2))
        blocks = transform(
            starts, lambda start: F.slice(tokens, start, block_words - 1)
        )
        return transform(blocks, lambda block: array_compact(array_distinct(block)))

    phrase_matches = [
        _places(words, _words(phrase), label) for phrase, label in phrases.items()
    ]
    empty_matches = array().cast("array<struct<start:int,label:string>>")
    return (
        texts.select(
            "doc_id", extract_words(lower_ascii(col("text")), WORD).alias("words")
        )
        .withColumn("n_words", size(words).cast("long"))
        .withColumn("places", concat(empty_matches, *phrase_matches))
        .withColumn(
            "known", zip_with(words, F.slice(words, 2, size(words)), match_bigram)
        )
        .withColumn("blocks", evaluate_once(col("known"), split_into_blocks))
        .drop("words", "known")
    )


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Return each phrase match's offset and label. Skip texts without the phrase's first word."""

    def find_starts(text_words: Column) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            is_full_match = F.slice(text_words, pos + 1, len(phrase)) == lit(phrase)
            return when((word == phrase[0]) & is_full_match, pos)

        return array_compact(transform(text_words, match_at))

    starts = when(
        array_contains(words, phrase[0]), evaluate_once(words, find_starts)
    ).otherwise(array())
    return transform(
        starts, lambda pos: struct(pos.alias("start"), lit(label).alias("label"))
    )


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template tokens by ascending block frequency, collecting only one count per token."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _find_contained_templates(
    blocks: DataFrame,
    templates: list[tuple[str, set[str]]],
    token_order: list[str],
    threshold: float,
) -> DataFrame:
    """Return block-template pairs that meet the containment threshold, comparing tokens by rank."""
    token_rank = {token: rank for rank, token in enumerate(token_order, 1)}
    ranked = [
        (label, sorted(map(token_rank.get, template))) for label, template in templates
    ]
    rows = [
        (label, token_ids, math.ceil(Fraction(str(threshold)) * len(token_ids)))
        for label, token_ids in ranked
    ]
    global_min_overlap = min(min_overlap for _, _, min_overlap in rows)
    tokens = col("tokens")
    template_tokens = col("own")
    min_overlap = col("needed")

    # Prefix filter: two sorted sets sharing k tokens still overlap after each drops its last k - 1.
    template_prefix = F.slice(
        template_tokens, 1, size(template_tokens) - min_overlap + 1
    )
    block_prefix = F.slice(tokens, 1, size(tokens) - global_min_overlap + 1)
    inverted_index = (
        create_literal_df(
            blocks.sparkSession, rows, "label string, own array<int>, needed int"
        )
        .select("*", posexplode(template_prefix).alias("own_at", "token"))
        .groupBy("token")
        .agg(
            collect_list(struct("label", "own", "needed", "own_at")).alias("templates")
        )
    )
    ranks = transform(
        tokens, lambda token: array_position(lit(token_order), token).cast("int")
    )
    probes = (
        blocks.where(size(tokens) >= global_min_overlap)
        .select("row", "block", sort_array(ranks).alias("tokens"))
        .select("*", posexplode(block_prefix).alias("at", "token"))
    )
    length_filter = size(tokens) >= min_overlap
    positional_filter = (
        least(size(tokens) - col("at"), size(template_tokens) - col("own_at"))
        >= min_overlap
    )
    overlap = size(array_intersect(tokens, template_tokens))
    return (
        join_lookup(probes, inverted_index, "token", "row")
        .select("row", "block", "tokens", "at", inline("templates"))
        .where(length_filter & positional_filter & (overlap >= min_overlap))
        .select(
            "row",
            "block",
            "label",
            (overlap / size(template_tokens)).alias("containment"),
        )
    )
