"""Test integer token keys and key lookups against a Python reference. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from searchlens.llm import token_keys
from searchlens.llm.context_tree import Tokens
from searchlens.llm.lookups import NOT_FOUND, HashIndex, factorize_keys
from searchlens.llm.word_shards import factorize_pairs, encode_pair_keys
from tests.llm.building import EDGE_CASE_ROWS, lowercase_ascii, words


def test_calls_xxhash_only_for_long_words(monkeypatch):
    hash_spies = [
        Mock(wraps=xxhash.xxh3_64_intdigest),
        Mock(wraps=xxhash.xxh3_128_digest),
    ]
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", hash_spies[0])
    monkeypatch.setattr(xxhash, "xxh3_128_digest", hash_spies[1])
    tokens = Tokens(pa.array([" ".join(f"word{n}" for n in range(5000)), "x" * 16]))
    assert len(tokens) == 5003
    assert sum(spy.call_count for spy in hash_spies) == 1


@pytest.mark.parametrize("block_bytes", [1, 500, 1 << 18])
def test_distinct_tokens_map_one_to_one_to_keys(monkeypatch, block_bytes):
    monkeypatch.setattr(token_keys, "_BLOCK_BYTES", block_bytes)
    rng = Random(15)
    similar_words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "aAb\x00\x08\x0e\x1f!é"
    ]
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    texts += [
        separator.join(rng.sample(similar_words, 300))
        for separator in " \t\n\x0b\x0c\r" * 10
    ]
    tokens = Tokens(pa.array(["left out", *texts])[1:])
    expected_tokens = [[*words(lowercase_ascii(text)), None] for text in texts]
    assert tokens.lengths.tolist() == list(map(len, expected_tokens))
    flat_tokens = sum(expected_tokens, [])
    keys = list(zip(tokens.hashes.tolist(), tokens.tails.tolist()))
    assert (
        len(set(flat_tokens))
        == len(set(tokens.hashes))
        == len(set(zip(flat_tokens, keys, strict=True)))
    )


@pytest.mark.parametrize("size", [0, 1, 100_000])
def test_distinguishes_composite_keys_that_match_in_one_column(size):
    rng = np.random.default_rng(16)
    values = np.append(rng.integers(-(2**63), 2**63, 400), [0, -1, -(2**63), 2**63 - 1])
    build_keys = rng.choice(values, (2, size))
    probe_keys = rng.choice(values, (2, 100_000))
    codes, unique_indices = factorize_keys(*build_keys)
    unique_keys = build_keys[:, unique_indices]
    reference_index = {key: i for i, key in enumerate(zip(*unique_keys.tolist()))}
    assert len(reference_index) == len(unique_indices)
    assert np.array_equal(unique_keys[:, codes], build_keys)
    expected = [
        reference_index.get(key, NOT_FOUND) for key in zip(*probe_keys.tolist())
    ]
    assert HashIndex(*unique_keys).find(*probe_keys).tolist() == expected
    assert np.array_equal(
        build_keys[:, HashIndex(*build_keys).find(*build_keys)], build_keys
    )


@pytest.mark.parametrize("step", [1, 1 << 26])
def test_counts_pairs_with_small_and_large_ids(step):
    word_ids, node_ids = np.random.default_rng(17).integers(0, 20, (2, 1000)) * step
    keys, counts, codes = factorize_pairs(word_ids, node_ids)
    assert list(zip(keys, counts)) == sorted(
        Counter(encode_pair_keys(word_ids, node_ids)).items()
    )
    assert np.array_equal(keys[codes], encode_pair_keys(word_ids, node_ids))
