"""Build a Merkle manifest: a root digest that commits to the whole corpus, and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the sources' *subroots* into the *root*. At
each level, a group of consecutive siblings shares a parent. Every node gets its siblings through fixed-offset lag and
lead, and the group's first row computes the parent hash. A task handles one sibling group at a time, even under skew.

Digests are lower-case hex SHA-256 strings and are hashed in that text form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.frames import build_id_splitter
from seatgauge.operators.ranking import add_range_slices, add_running_totals
from seatgauge.runtime import materialize

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_SCHEMA = "array<struct<left string, right string>>"


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash ``fields`` into a leaf digest. Each field is encoded as '<byte length>:<text>', or as '-' if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return _digest(*[F.coalesce(value, F.lit("-")) for value in length_prefixed])


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fanout: int = FANOUT
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``leaf`` digest of ``fields`` and ``with_proofs`` columns.

    Texts are read once and never shuffled. Null and empty values hash differently, and other columns are ignored.
    """
    return with_proofs(
        documents.select("doc_id", "source", leaf_digest(fields).alias("leaf")), fanout
    )


def update_manifest(
    manifest: DataFrame,
    upserts: DataFrame,
    deletes: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = FANOUT,
) -> DataFrame:
    """Apply ``upserts`` (new or changed documents) and ``deletes`` to a stored manifest and return the new manifest.

    Upserts replace all entries with the same id. Entries with an id in ``deletes`` are dropped, e.g. for an erasure
    request. An id present in both is upserted, and id matching is null-safe. Only the upserted texts are read.
    """
    new_leaves = materialize(
        upserts.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
    )
    stale_ids = (
        new_leaves.select("doc_id")
        if deletes is None
        else new_leaves.select("doc_id").union(deletes.select("doc_id"))
    )
    _, unchanged = build_id_splitter(materialize(stale_ids.distinct()))(
        manifest.select(*new_leaves.columns)
    )
    return with_proofs(unchanged.union(new_leaves), fanout)


def with_proofs(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a narrow DataFrame with ``doc_id``, ``source`` and ``leaf``.

    A proof has one step per level, bottom-up, holding the ``left`` and ``right`` siblings. A source's only leaf is its
    subroot, and a single subroot is the root. Leaves are sorted by id and sources bytewise, ascending with nulls first.
    Ties on id are broken by leaf, and duplicate rows each get their own position. Empty input gives no rows or root.
    """
    if fanout < 2:
        raise ValueError("a node must have room for at least two children")
    entries = leaves.drop("subroot", "root", "proof")
    tree_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    source_levels = _levels(
        _build_leaf_level(entries, tree_key, F.struct("doc_id", "leaf"), "leaf"), fanout
    )
    corpus_levels = _levels(
        _build_leaf_level(source_levels[-1], F.lit(""), F.col("tree"), "node"), fanout
    )

    root_df = corpus_levels[-1].select(
        "tree",
        "index",
        F.col("node").alias("root"),
        F.array().cast(PROOF_SCHEMA).alias("proof"),
    )
    subroots = _propagate_proofs(corpus_levels, root_df, fanout).selectExpr(
        "item.tree", "item.index", "node AS subroot", "root", "proof"
    )
    return _propagate_proofs(source_levels, subroots, fanout).select(
        "item.*", "subroot", "root", "proof"
    )


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It equals the manifest's root only if the leaf is authentic."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        )
    )


def audit_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Verify a corpus copy against its manifest and the published ``root``, returning one ``status`` per ``doc_id``.

    Entries whose proofs do not verify against that root are ignored. An id is 'unlisted' if it has no entry, 'missing'
    if it has no document, 'altered' if the two differ in content or row count, and 'intact' otherwise. Id matching is
    null-safe. Only ids and leaf digests are shuffled.
    """
    expected = manifest.where(root_from_proof("leaf") == root).select(
        "doc_id", "leaf", F.lit(True).alias("is_entry")
    )
    actual = documents.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(False).alias("is_entry")
    )
    counts = F.count_if("is_entry").alias("entries"), F.count_if(
        ~F.col("is_entry")
    ).alias("copies")
    status = (
        F.when(F.sum("entries") == 0, "unlisted")
        .when(F.sum("copies") == 0, "missing")
        .when(F.bool_or(F.col("entries") != F.col("copies")), "altered")
        .otherwise("intact")
    )
    return (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(*counts)
        .groupBy("doc_id")
        .agg(status.alias("status"))
    )


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _build_leaf_level(
    items: DataFrame, tree_key: Column, sort_key: Column, digest_col: str
) -> DataFrame:
    """Convert each ``item`` to a leaf ``node`` with its ``tree``, its ``index`` in it and the level's ``size``."""
    rank = F.struct(
        sort_key.alias("order"), F.monotonically_increasing_id().alias("row")
    ).alias("rank")
    nodes = materialize(
        items.select(
            tree_key.alias("tree"),
            rank,
            F.col(digest_col).alias("node"),
            F.struct("*").alias("item"),
        )
    )
    sliced = add_range_slices(nodes, ["tree"], ["rank"]).withColumn("nodes", F.lit(1))
    with_totals = add_running_totals(sliced, ["tree"], ["rank"], "nodes")
    return materialize(
        with_totals.selectExpr(
            "tree", "nodes_before AS index", "nodes_total AS size", "node", "item"
        )
    )


def _with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``parent`` index, its ``slot`` under that parent, and its ``left`` and ``right`` siblings."""
    with_slots = level.withColumns(
        {"parent": F.expr(f"index div {fanout}"), "slot": F.col("index") % fanout}
    )
    slot = F.col("slot")
    group_size = F.least(F.col("size") - F.col("parent") * fanout, F.lit(fanout))
    sibling_window = Window.partitionBy("parent", "tree").orderBy("slot")
    offsets = range(1, fanout)
    left = [
        F.when(offset <= slot, F.lag("node", offset).over(sibling_window))
        for offset in reversed(offsets)
    ]
    right = [
        F.when(slot + offset < group_size, F.lead("node", offset).over(sibling_window))
        for offset in offsets
    ]
    return with_slots.withColumns(
        {"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}
    )


def _levels(leaf_level: DataFrame, fanout: int) -> list[DataFrame]:
    """Materialize all levels without sibling columns. Roots are promoted unchanged, so the last level has them all."""
    levels = [leaf_level]
    max_leaves = leaf_level.agg(F.max("size")).first()[0] or 0
    parent_node = (
        F.when(F.col("size") > 1, _digest("node", "right"))
        .otherwise(F.col("node"))
        .alias("node")
    )
    parent_level_size = F.expr(f"(size - 1) div {fanout} + 1").alias("size")
    while fanout ** (len(levels) - 1) < max_leaves:
        first_children = _with_siblings(levels[-1], fanout).where("slot = 0")
        levels.append(
            materialize(
                first_children.select(
                    "tree",
                    F.col("parent").alias("index"),
                    parent_level_size,
                    parent_node,
                )
            )
        )
    return levels


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Propagate each root's columns down to its leaves, prepending one step to ``proof`` per level.

    The join to the parents reuses the window's partitioning, so a proof is shuffled per sibling group, not per leaf.
    """
    inherited_columns = roots.drop("tree", "index").columns
    step = F.array(F.struct("left", "right"))
    proof = F.when(F.col("size") > 1, F.concat(step, "proof")).otherwise(F.col("proof"))
    nodes_with_proofs = levels[-1].join(roots, ["index", "tree"])
    for level in reversed(levels[:-1]):
        parents = nodes_with_proofs.select(
            F.col("index").alias("parent"), "tree", *inherited_columns
        ).hint("merge")
        nodes_with_proofs = (
            _with_siblings(level, fanout)
            .join(parents, ["parent", "tree"])
            .withColumn("proof", proof)
        )
    return nodes_with_proofs
