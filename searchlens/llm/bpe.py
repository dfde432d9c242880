"""Byte-pair encoding (BPE) and decoding of texts with a ``tokenizer.json`` vocabulary.

Texts are split into pieces by the file's own normalizer and pre-tokenizer, so Unicode handling
matches other users of the vocabulary. ``merge_trees`` applies the merges. Within a slice of
documents, each distinct word is split once and each distinct piece merged once, with no shuffle.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from searchlens.llm.batches import (
    Columns,
    WordBatch,
    broadcast,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from searchlens.llm.frames import column, select_texts
from searchlens.llm.merge_trees import GAP, MergeTable

_ID = pa.field("doc_id", pa.int64())
_TOKEN_IDS = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED = pa.field("decoded", pa.string())
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_MATCH_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary:
    """A BPE vocabulary, loaded on the driver.

    It is broadcast because its size depends only on the vocabulary file, not on the corpus.
    """

    def __init__(self, path: str) -> None:
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        _check_supported(spec)
        token_to_id = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            [
                (token_to_id[a], token_to_id[b], token_to_id[a + b])
                for a, b in merge_pairs
            ]
        )
        self._inner_symbols = _build_symbol_ids(token_to_id, "")
        self._last_symbols = _build_symbol_ids(token_to_id, suffix)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_space = list(self._pieces(" a\t.\n.\x0b1\x0c1\ra a ")) == list(
            "a..11aa"
        )

        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._decodes_bytes = spec["decoder"] is not None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens or truncating."""
        segments = (
            WordBatch.of(texts)
            if self._drops_space
            else WordBatch(texts, np.arange(len(texts) + 1))
        )
        dict_encoded = segments.flat.dictionary_encode()
        counter = count()
        piece_to_index = defaultdict(
            counter.__next__, zip(self._special.values(), counter)
        )
        piece_indices, offsets = [], [0]
        for segment in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
            piece_indices.extend(map(piece_to_index.__getitem__, self._pieces(segment)))
            offsets.append(len(piece_indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], _TOKEN_IDS.type
        )
        merged_ids = self._merge(list(islice(piece_to_index, len(special_ids), None)))
        ids_by_piece = pa.concat_arrays([special_ids, merged_ids])
        ids_by_segment = _gather(
            ids_by_piece, pa.array(piece_indices, pa.int32()), offsets
        )
        return _gather(ids_by_segment, dict_encoded.indices, segments.offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        tokens = WordBatch(
            tokens, lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        )
        if tokens.flat.null_count:
            tokens = tokens.where(tokens.flat.is_valid().to_numpy(zero_copy_only=False))
        if not self._decodes_bytes:
            return tokens.joined(" ")
        byte_decoder = _build_byte_decoder()
        raw_texts = (
            text.translate(byte_decoder).encode("latin-1")
            for text in tokens.joined("").to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _pieces(self, text: str) -> Iterator[str | int]:
        """Pre-tokenize ``text``, yielding the pieces to merge and the ids of any special tokens."""
        for part in self._at_special.split(text):
            if part in self._special:
                yield self._special[part]
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    yield piece

    def _merge(self, pieces: list[str]) -> pa.ListArray:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._inner_symbols[code_points]
        symbols[last_indices] = self._last_symbols[code_points[last_indices]]
        tokens, offsets = self._merges.merge(symbols, lengths)
        return pa.ListArray.from_arrays(offsets, tokens)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``token_ids`` and optionally ``decoded``.

    Returns one row per input row, so duplicates and null ids are preserved and empty input gives
    empty output. A null or empty text has no tokens. An n-byte word takes O(n log n) time. Pairs of
    equal rank merge leftmost first. Other columns are ignored regardless of their names.
    """
    broadcast_vocab = broadcast(docs.sparkSession, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_vocab.value.encode(batch["text"])
        decoded = {"decoded": broadcast_vocab.value.decode(ids)} if with_decoded else {}
        return {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}

    schema = pa.schema([_ID, _TOKEN_IDS, *[_DECODED] * with_decoded])
    return map_texts(
        select_texts(docs, id_col, text_col).drop("text_hash"), encode_batch, schema
    )


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` per row. Null lists and null or unknown ids add no text."""
    broadcast_vocab = broadcast(encoded_df.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_vocab.value.decode(batch["token_ids"]),
            }

    ids = coalesce(column(ids_col), array()).cast("array<int>").alias("token_ids")
    token_ids_df = encoded_df.select(column(id_col).cast("long").alias("doc_id"), ids)
    return map_batches(token_ids_df, decode_batches, pa.schema([_ID, _DECODED]))


def _gather(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate those between consecutive ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.to_numpy()[offsets], selected.values
    )


def _build_symbol_ids(token_to_id: dict[str, int], suffix: str) -> np.ndarray:
    """Return the token id of each byte-level character plus ``suffix``, indexed by code point."""
    byte_decoder = _build_byte_decoder()
    symbol_ids = np.full(max(byte_decoder) + 1, GAP)
    symbol_ids[list(byte_decoder)] = [
        token_to_id[chr(code_point) + suffix] for code_point in byte_decoder
    ]
    return symbol_ids


def _build_byte_decoder() -> dict[int, int]:
    """Map code points to bytes. Visible Latin-1 maps to itself; other bytes start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    other_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {byte: byte for byte in visible_bytes} | dict(enumerate(other_bytes, 256))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(token[option] for token in added_tokens for option in _MATCH_OPTIONS)
        or (spec["normalizer"] and any(token["normalized"] for token in added_tokens))
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
