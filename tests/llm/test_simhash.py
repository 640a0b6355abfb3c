"""Tests for SimHash near-duplicate grouping against a bit-by-bit, all-pairs reference implementation."""

import random
from itertools import combinations

import pytest
import xxhash

from seatgauge.llm import frames, queries
from seatgauge.llm.components import find_connected_components
from seatgauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.made_up import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    split_into_words,
)


def reference_fingerprint(text):
    words = split_into_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def plain_groups(rows):
    """Return the expected near-duplicate groups as lists of (id, fingerprint, text), with the retained row first."""
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_component_roots(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 2)
    )
    groups = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        groups.setdefault(roots[fingerprint], []).append((row[0], fingerprint, row[1]))
    return list(groups.values())


def test_edge_case_groups_match_all_pairs_reference(odd_documents):
    expected = [
        (doc_id, fingerprint, group[0][0], len(group), rank == 0)
        for group in plain_groups(make_edge_case_rows())
        for rank, (doc_id, fingerprint, _) in enumerate(group)
    ]
    actual = near_duplicate_groups(odd_documents).collect()
    assert to_multiset(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_deduplication_keeps_one_complete_row_per_group(
    odd_documents, monkeypatch, spark_conf, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(group[0][::2] for group in plain_groups(make_edge_case_rows()))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_are_within_hamming_distance_and_preserve_components(spark, distance):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    edges = fingerprint_links(
        make_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    expected = find_near_duplicate_pairs(sorted(fingerprints), distance)
    assert len(set(edges)) == len(edges) and set(edges) <= set(expected)
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, expected
    )


def test_component_root_is_min_node_for_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        make_df(spark, edges, "left long, right long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_empty_input_has_no_groups(no_documents):
    assert (
        near_duplicate_groups(no_documents).count()
        == drop_near_duplicates(no_documents).count()
        == 0
    )


def test_query_returns_hex_fingerprints_for_sample_corpus(spark, tiny_dir):
    groups = plain_groups(queries.read_documents(spark, tiny_dir).collect())
    expected = [
        (doc_id, f"{fingerprint:016x}", group[0][0])
        for group in groups
        for doc_id, fingerprint, _ in group
    ]
    assert to_multiset(
        row[:3] for row in queries.near_duplicates(spark, tiny_dir).collect()
    ) == to_multiset(expected)
