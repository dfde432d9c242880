"""Test SimHash fingerprints, the grid join and connected components against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
import xxhash

from searchlens.llm.components import find_component_roots
from searchlens.llm.simhash import find_similar_pairs, find_near_duplicates
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    lowercase_ascii,
    assign_ids,
    generate_text,
    collect_row_counts,
    words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    tokens = words(lowercase_ascii(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(14)
    mutated_words = words(generate_text(rng, 300))
    texts = []
    for _ in range(60):
        mutated_words[rng.randrange(300)] = generate_text(rng, 1)
        texts.append(" ".join(mutated_words))
    texts += [
        "One",
        "one two",
        "ONE\tTWO",
        "a b c d",
        generate_text(rng, 40_000),
        *["hot copy"] * 300,
    ]
    rng.shuffle(texts)
    rows = assign_ids(texts) + EDGE_CASE_ROWS
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints,
        (p for p in combinations(set(fingerprints), 2) if hamming_distance(*p) <= 2),
    )
    assert any(
        hamming_distance(*p) > 2
        for component in components.values()
        for p in combinations(component, 2)
    )
    expected = Counter()
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and i is not None
        ]
        expected[
            doc_id,
            fingerprint,
            min(ids, default=None),
            doc_id == min(ids, default=None),
        ] += 1
    result = find_near_duplicates(create_documents_df(spark, rows))
    assert (
        collect_row_counts(result, "doc_id", "fingerprint", "component_id", "kept")
        == expected
    )


@pytest.mark.parametrize(
    ("bits", "segments"), [(0, 32), (1, 32), (2, 32), (2, 2), (3, 16), (4, 8)]
)
def test_grid_join_finds_all_similar_pairs(spark, bits, segments):
    rng, fingerprints = Random(15), set()
    for centre in (0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)):
        fingerprints |= {to_signed_int64(centre ^ 1 << bit) for bit in range(64)}
        for _ in range(100):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 7, 8, 31, 32, 33, 61, 62, 63], rng.randrange(6)
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    expected = {
        (max(p), min(p))
        for p in combinations(fingerprints, 2)
        if hamming_distance(*p) <= bits
    }
    pairs = find_similar_pairs(
        create_df(spark, list(zip(fingerprints)), fingerprint=pa.int64()),
        bits,
        segments,
    )
    assert set(collect_row_counts(pairs.distinct(), "high", "low")) == expected


def test_chain_and_star_graphs_each_form_one_component(spark):
    rng = Random(16)
    chain = rng.sample(range(-500, 500), 200)
    edges = [*pairwise(chain), *((9999, leaf) for leaf in range(1000, 1500))]
    edges_df = create_df(
        spark, [(max(p), min(p)) for p in edges], high=pa.int64(), low=pa.int64()
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert collect_row_counts(
        find_component_roots(edges_df), "node", "root"
    ) == Counter(expected.items())


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
