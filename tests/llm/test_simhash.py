"""Test SimHash against a reference implementation, and tree search against an all-pairs scan."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from homefeed.llm.queries import near_duplicate_groups
from homefeed.llm.simhash import SimHash
from homefeed.llm.vantage_tree import route_to_leaves, build_tree
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = clusters[a] | clusters[b]
            for idx in merged:
                clusters[idx] = merged
    for (doc_id, _), doc_fingerprint, cluster in zip(rows, fingerprints, clusters):
        yield doc_id, doc_fingerprint, min(
            {rows[idx][0] for idx in cluster} - {None}, default=None
        )


@pytest.fixture(scope="module")
def prints():
    """Return random fingerprints, near-duplicate chains derived from them, and a dense cluster."""
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2_000))]
    for _ in range(2_000):
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    fingerprints += [fingerprints[9] ^ rng.getrandbits(14) for _ in range(2_000)]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_finds_every_pair_exactly_once(spark, prints, distance):
    signed = np.sort(prints.view(np.int64))
    hamming_distances = np.bitwise_count((signed[:, None] ^ signed).view(np.uint64))
    expected = signed[np.argwhere(np.triu(hamming_distances <= distance, 1))]
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in signed.tolist() * 2]
    )
    pairs_df = SimHash(max_distance=distance, shard_size=300).pairs(fingerprints_df)
    assert collect_sorted_rows(pairs_df) == list(map(tuple, expected.tolist()))


def test_dense_cluster_is_split_across_leaves(prints):
    tree = build_tree(prints[::6], leaf_size=50)
    assert (
        max(len(branch.residents) for _, branch in route_to_leaves(tree, prints, 2))
        < len(prints) / 10
    )


def test_edge_cases_and_near_duplicate_chains_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (200 - n, generate_text(1, 600 + 3 * n)) for n in range(40)
    ]
    groups = (
        SimHash().groups(with_conflicting_columns(documents(spark, rows))).collect()
    )
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(actual, brute_force_clusters(rows))
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 5


def test_deduplicate_keeps_one_row_per_group(spark, any_route):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + [(9, generate_text(9, 40))] * 20)
    )
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert SimHash().deduplicate(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(docs["doc_id"], docs["text"])))
    actual = collect_sorted_rows(near_duplicate_groups(spark, data_dir))
    assert actual == sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
