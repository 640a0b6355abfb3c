"""Tests for Merkle manifests: comparison with a pure-Python reference tree and audits of modified datasets."""

import hashlib

import pytest
from pyspark.sql import functions as F

from seatgauge.llm import merkle
from tests.llm.made_up import to_multiset, make_df, make_edge_case_rows

FIELDS = ("doc_id", "text", "lang", "source")


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // fanout], position % fanout
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(leaves, fanout):
    """Return each (doc_id, source, leaf) row with its subroot, root and proof appended."""
    sources = sorted(
        {row[1] for row in leaves},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_leaves = sorted(
        leaves, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    )
    source_groups = [
        [row for row in sorted_leaves if row[1] == source] for source in sources
    ]
    subtrees = [
        reference_merkle_tree([row[2] for row in rows], fanout)
        for rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (*row, subroot, root, (*proof, *subroot_proof))
        for rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]


def assert_manifest_matches_reference(documents_df, rows, fanout):
    manifest_df = merkle.build_manifest(documents_df, FIELDS, fanout)
    actual = manifest_df.select(
        "*", merkle.root_from_proof("leaf").alias("folded"), merkle.proof_digest()
    ).collect()
    expected = reference_manifest(
        [(row[0], row[3], reference_leaf_hash(row)) for row in rows], fanout
    )
    assert to_multiset(
        (*row[:5], tuple(map(tuple, row.proof))) for row in actual
    ) == to_multiset(expected)
    assert all(
        row.folded == row.root and row[-1] == sha256_hex(*map("".join, row.proof))
        for row in actual
    )


def test_edge_case_proofs_match_reference_tree(odd_documents):
    assert_manifest_matches_reference(odd_documents, make_edge_case_rows(), fanout=3)


@pytest.mark.parametrize("sizes", [[1], [1, 2, 15, 16, 17, 256, 257, *[1] * 10]])
def test_handles_single_leaf_trees_and_trailing_singleton_groups(spark, sizes):
    sources = [None, "", "é", "\uffee", "😀", *"ZabcdefghijK"]
    rows = [
        (doc_id, "text", None, source)
        for source, size in zip(sources, sizes)
        for doc_id in range(size)
    ]
    assert_manifest_matches_reference(make_df(spark, rows), rows, fanout=16)


def test_skewed_source_is_distributed_across_partitions(spark, spark_conf):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    leaves_df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 9, 'rare', 'hot') AS source", "string(id) AS leaf"
    )
    manifest_df = merkle.with_proofs(
        leaves_df.withColumns({"root": F.lit("old"), "size": F.lit("kept")})
    )
    assert manifest_df.columns == [
        "doc_id",
        "source",
        "leaf",
        "size",
        "subroot",
        "root",
        "proof",
    ]
    rows = manifest_df.select(F.spark_partition_id(), F.size("proof"), "size").collect()
    assert max(to_multiset(rows).values()) < 1000 and {row[1:] for row in rows} == {
        (2, "kept"),
        (4, "kept"),
    }


def test_audit_reports_document_status_and_trusts_only_the_root(spark):
    rows = [(doc_id, f"text {doc_id}", "ka", "site") for doc_id in range(6)]
    manifest_df = merkle.build_manifest(make_df(spark, rows), FIELDS).checkpoint()
    forged_row = (4, "forged", "ka", "site")
    forged_manifest_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 4, reference_leaf_hash(forged_row)).otherwise(
            F.col("leaf")
        ),
    )
    modified_df = make_df(
        spark,
        [
            rows[0],
            (1, "Text 1", "ka", "site"),
            rows[3],
            rows[3],
            forged_row,
            rows[5],
            (None,) * 4,
        ],
    )
    statuses = dict(
        merkle.audit_documents(
            modified_df, forged_manifest_df, manifest_df.first().root, FIELDS
        ).collect()
    )
    expected = ["intact", "altered", "missing", "altered", "unlisted", "intact"]
    assert statuses == {**dict(enumerate(expected)), None: "unlisted"}


def test_empty_input_produces_empty_manifest(no_documents):
    assert merkle.build_manifest(no_documents, FIELDS).collect() == []


def test_incremental_manifest_update_matches_full_rebuild(spark):
    schema = "doc_id long, text string, lang string, source string"
    unchanged_rows = [
        (doc_id, f"text {doc_id}", "ka", f"site {doc_id % 3}") for doc_id in range(40)
    ]
    stale_rows = [
        (50, "erased", "ka", "lone"),
        (51, "old", None, None),
        (51, "old", None, None),
        (None, "old", "ka", ""),
    ]
    upsert_rows = [
        (51, "new", None, "site 1"),
        (None, None, "ka", ""),
        (-1, "", "sv", "fresh"),
    ]
    manifest_df = merkle.build_manifest(
        make_df(spark, unchanged_rows + stale_rows, schema), FIELDS, 4
    )
    deleted_ids_df = make_df(spark, [(50,), (50,), (51,), (99,)], "doc_id long")
    actual = merkle.update_manifest(
        manifest_df, make_df(spark, upsert_rows, schema), deleted_ids_df, FIELDS, 4
    ).collect()
    expected = reference_manifest(
        [
            (row[0], row[3], reference_leaf_hash(row))
            for row in unchanged_rows + upsert_rows
        ],
        4,
    )
    assert to_multiset(
        (*row[:5], tuple(map(tuple, row.proof))) for row in actual
    ) == to_multiset(expected)
