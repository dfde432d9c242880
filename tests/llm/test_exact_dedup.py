"""Test the cuckoo filter and content index, and check deduplication against a simple group-by."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from searchlens.llm import exact_dedup
from searchlens.llm.cuckoo import CuckooFilter
from searchlens.llm.exact_dedup import ContentIndex, find_exact_duplicates
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_ids,
    generate_text,
    collect_row_counts,
    words,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


@pytest.fixture(params=["distinct digests", "colliding digests"])
def any_digests(request, monkeypatch):
    if request.param == "colliding digests":
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda content: xxhash64(content) % 2
        )


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_cuckoo_filter_resizes_from_stored_digests_and_supports_deletion():
    rng, stored_digests, cuckoo_filter = Random(7), set(), CuckooFilter()
    initial_size = len(bytes(cuckoo_filter))
    digests = [rng.getrandbits(64) - 2**63 for _ in range(20_000)]
    for digest in digests[:10_000]:
        stored_digests.add(digest)
        cuckoo_filter.insert(digest, stored_digests)
    assert initial_size < len(bytes(cuckoo_filter)) <= 8 * len(stored_digests)
    for digest in digests[:5000]:
        cuckoo_filter.delete(digest)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(digest in cuckoo_filter for digest in digests[5000:10_000])
    assert (
        sum(digest in cuckoo_filter for digest in digests[:5000] + digests[10_000:])
        < 10
    )
    with pytest.raises(KeyError):
        CuckooFilter().delete(1)


def test_duplicate_groups_match_reference(spark, any_digests):
    rng = Random(8)
    long_text = generate_text(rng, 200_000)
    texts = [
        "a b",
        "ab",
        "a\tb",
        "a  b",
        " a b",
        "A b",
        "a\u00a0b",
        "😀 x",
        "😀x ",
        long_text,
    ]
    texts += [
        long_text + "\n",
        *["hot"] * 500,
        *(generate_text(rng, 2, 30) for _ in range(800)),
    ]
    rows = assign_ids(texts) + EDGE_CASE_ROWS + [(None, "hot")]
    assert collect_row_counts(
        find_exact_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_exact_dedup(rows)


def test_index_lookup_reflects_inserts_and_deletes(spark, tmp_path, any_digests):
    texts = [f"text {n}" for n in range(1200)]
    probe_df = create_documents_df(
        spark, [(5000 + n, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    )

    def lookup_keep_ids(index):
        return {
            row.doc_id - 5000: row.keep_id for row in index.lookup(probe_df).collect()
        }

    initial_index = ContentIndex.build(
        create_documents_df(spark, assign_ids(texts[:100])), buckets=2
    )
    updated_index = initial_index.insert(
        create_documents_df(spark, [(-n, texts[n]) for n in range(50, 1000)])
    )
    updated_index.delete(
        create_documents_df(spark, assign_ids(texts[:20] + texts[900:] + [None]))
    ).save(str(tmp_path))
    assert lookup_keep_ids(initial_index) == {n: n for n in range(100)}
    assert lookup_keep_ids(ContentIndex.load(spark, str(tmp_path))) == {
        n: n if n < 100 else -n for n in range(20, 900)
    }


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "a")])
    assert find_exact_duplicates(empty_df).count() == 0
    assert ContentIndex.build(empty_df).lookup(single_doc_df).count() == 0
