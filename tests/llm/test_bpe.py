"""Test BPE encoding and decoding against ``tokenizers``, and merge trees against a naive merge."""

from __future__ import annotations

import json
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchlens.llm import bpe
from searchlens.llm.merge_trees import MergeTable
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    assign_ids,
    generate_text,
    collect_row_counts,
)

EDGE_CASE_TEXTS = [
    "It's THEY'RE don't 'LL x'd 12345 3.14!!! aaaaaaa",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|> <|endoftext",
    "e\u0301 \u0301e 한국어 \u1112\u1161\u11ab 日本語のテキスト 👩\u200d👩\u200d👧 \ufeff </w>",
    "ab" * 20_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def reference_bpe_merge(symbols, merges):
    merge_by_pair = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (*merge_by_pair[p], i)
        for i, p in enumerate(pairwise(symbols))
        if p in merge_by_pair
    ]:
        _, merged_id, i = min(candidates)
        symbols = [*symbols[:i], merged_id, *symbols[i + 2 :]]
    return symbols


def test_merges_leftmost_lowest_rank_pair_first():
    rng = Random(4)
    merges = [
        (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
        for merged_id in range(2, 30)
    ]
    rng.shuffle(merges)
    lengths = [*range(1, 40), *range(1, 40), 64, 511, 512, 700]
    pieces = [[rng.randrange(2) for _ in range(length)] for length in lengths]
    tokens, offsets = MergeTable(merges).merge(
        np.concatenate(pieces), np.array(lengths)
    )
    expected = [reference_bpe_merge(piece, merges) for piece in pieces]
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected
    assert len(tokens) < sum(lengths)


def test_dataframe_encode_and_decode_match_reference_tokenizer(spark, both):
    vocabulary, reference = both
    rows = (
        assign_ids([*EDGE_CASE_TEXTS, generate_text(Random(5), 50_000)])
        + EDGE_CASE_ROWS
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, with_decoded=True
    )
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in encoded_df.collect()
    )
    assert actual == Counter(
        zip((row[0] for row in rows), map(tuple, expected_ids), expected_texts)
    )
    assert collect_row_counts(bpe.decode(encoded_df, vocabulary), "decoded") == Counter(
        zip(expected_texts)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAs' \n.1é<|>Σ"), min_size=1, max_size=5))
def test_encoding_arbitrary_text_matches_reference_tokenizer(both, texts):
    vocabulary, reference = both
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_vocabulary_round_trips(tokenizer_dir):
    vocabulary = bpe.Vocabulary(str(tokenizer_dir / "byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS, *(text or "" for _, text in EDGE_CASE_ROWS)]
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))).to_pylist() == texts


def test_decode_skips_null_and_unknown_token_ids(spark, both):
    vocabulary, reference = both
    rows = [(1, None), (2, []), (3, [None, 400, -5, 10**6, 500])]
    encoded_df = create_df(
        spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int64())
    )
    decoded = dict(bpe.decode(encoded_df, vocabulary).collect())
    assert decoded == {1: "", 2: "", 3: reference.decode([400, 500])}


def test_handles_empty_input(spark, both):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), both[0]), both[0]).count()
        == 0
    )


def test_rejects_unsupported_vocabulary(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(str(tmp_path / "dropout.json"))
