"""Merkle manifest of a corpus: a single root that commits to every row, plus an inclusion proof for each row.

Each language has a tree over its documents in id order, and the subroots form a top-level tree. Proofs are generated
per partition of leaves. Each partition computes the minimal set of nodes it needs, fetches them in one join, derives
the nodes its leaves share, and builds each leaf's proof locally. Nodes near the root, which appear in every proof,
are therefore shuffled once per partition rather than once per document.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.functions.generic import integer_divide
from medweave.functions.text import sha256
from medweave.llm.merkle_tree import (
    TOP_TREE_ID,
    Multiproof,
    NodePosition,
    height,
    find_proof_positions,
    parent_digest,
)
from medweave.operators.ordered import with_global_position
from medweave.operators.skew import (
    skew_join,
    repartition_by_load,
    tagged_union,
    union_all,
)
from medweave.sources.scratch import materialize, release
from medweave.sources.tables import load_table, save_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Number of tree levels a task hashes per pass. Proofs are generated in batches of 2**LEVELS_PER_PASS leaves.
LEVELS_PER_PASS = 12

_NODE_KEYS = ["tree", "level", "index"]
_NODE_SCHEMA = pa.schema(
    {name: pa.int64() for name in (*_NODE_KEYS, "size")} | {"digest": pa.string()}
)
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_SCHEMA = pa.schema(
    {"subroot": pa.string(), "root": pa.string(), "proof": pa.list_(_PROOF_STEP_TYPE)}
)


class Manifest(NamedTuple):
    """The tables ``leaves(doc_id, lang, leaf, tree, index, size, trees)`` and ``nodes(tree, level, index, size, digest)``.

    ``size`` is the number of leaves in a tree, and ``trees`` is the number of languages.
    """

    leaves: DataFrame
    nodes: DataFrame

    def root(self) -> str | None:
        """Return the root digest to publish, or ``None`` for an empty corpus."""
        return (
            self.nodes.where(F.col("tree") == TOP_TREE_ID)
            .agg(F.max_by("digest", "level"))
            .first()[0]
        )

    def save(self, folder: str) -> Self:
        """Write both tables to ``folder`` and return a manifest backed by the saved tables."""
        return self._make(
            save_table(df, folder, name) for name, df in self._asdict().items()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest written by ``save``."""
        return cls._make(load_table(spark, folder, name) for name in cls._fields)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in values
    )
    return sha256(F.concat(*encoded))


def _index_by_position(nodes: pa.Table) -> dict[NodePosition, str]:
    return dict(
        zip(
            zip(*(nodes[name].to_pylist() for name in _NODE_KEYS)),
            nodes["digest"].to_pylist(),
        )
    )


def _trees(leaves: DataFrame, max_height: int, levels_at_once: int) -> DataFrame:
    """Build all tree nodes from the leaves. Each stage hashes whole subtrees, and the next starts from their roots."""

    def hash_subtree(subtree: pa.Table) -> pa.Table:
        nodes, new_nodes = _index_by_position(subtree), []
        tree, base_level, size = (
            subtree[name][0].as_py() for name in ("tree", "level", "size")
        )
        first, last = min(nodes)[2], max(nodes)[2]
        for level in range(
            base_level + 1, min(base_level + levels_at_once, height(size)) + 1
        ):
            for index in range(
                first >> level - base_level, (last >> level - base_level) + 1
            ):
                nodes[tree, level, index] = digest = parent_digest(
                    nodes, tree, level, index
                )
                new_nodes.append(
                    {
                        "tree": tree,
                        "level": level,
                        "index": index,
                        "size": size,
                        "digest": digest,
                    }
                )
        return pa.Table.from_pylist(new_nodes, _NODE_SCHEMA)

    stages = [leaves.withColumn("level", F.lit(0)).to(from_arrow_schema(_NODE_SCHEMA))]
    for base_level in range(0, max_height, levels_at_once):
        base_nodes = stages[-1].where(
            (F.col("level") == base_level) & (F.col("size") > 2**base_level)
        )
        subtrees = repartition_by_load(
            base_nodes.withColumn("subtree", F.shiftright("index", levels_at_once)),
            "tree",
            "subtree",
        )
        stages.append(
            materialize(
                subtrees.groupBy("tree", "subtree").applyInArrow(
                    hash_subtree, from_arrow_schema(_NODE_SCHEMA)
                )
            )
        )
    return union_all(stages)


def _hash_documents(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select("doc_id", "lang", leaf_digest(fields).alias("leaf"))


def _build_manifest_from_hashes(hashed: DataFrame, levels_at_once: int) -> Manifest:
    hashed = materialize(hashed)
    ordered = with_global_position(hashed, "lang", "doc_id", "leaf")
    lang_ranges = ordered.groupBy("lang").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    languages = with_global_position(lang_ranges, "first").withColumnRenamed(
        "position", "tree"
    )
    num_trees, max_size = languages.agg(F.count("*"), F.max("size")).first()
    index = F.col("position") - F.col("first")
    num_trees_col = F.lit(num_trees).cast("long")
    indexed = skew_join(ordered, languages, "lang").withColumns(
        {"index": index, "trees": num_trees_col}
    )
    leaves = materialize(
        indexed.select(*hashed.columns, "tree", "index", "size", "trees")
    )
    release(hashed)

    nodes = _trees(
        leaves.withColumnRenamed("leaf", "digest"),
        height(max_size or 1),
        levels_at_once,
    )
    subroots = nodes.where("shiftleft(1L, int(level)) >= size").select(
        F.col("tree").alias("index"), "digest"
    )
    top_nodes = _trees(
        subroots.withColumns({"tree": F.lit(TOP_TREE_ID), "size": num_trees_col}),
        height(num_trees or 1),
        levels_at_once,
    )
    return Manifest(leaves, nodes.unionByName(top_nodes))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    levels_at_once: int = LEVELS_PER_PASS,
) -> Manifest:
    """Build a manifest with one leaf per row of ``docs``, grouped by ``lang`` and ordered by ``doc_id``.

    Null languages and ids sort first, and rows with the same id are ordered by digest. Duplicate rows become separate
    leaves. Null and empty fields hash differently, and texts are never truncated. Columns other than ``fields`` are
    ignored. Empty input produces a manifest with no leaves and no root.
    """
    return _build_manifest_from_hashes(_hash_documents(docs, fields), levels_at_once)


def update_manifest(
    manifest: Manifest,
    upserts: DataFrame,
    deletes: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    levels_at_once: int = LEVELS_PER_PASS,
) -> Manifest:
    """Apply upserts and deletes to a manifest without reading unchanged documents.

    Leaves whose ``doc_id`` is in ``upserts`` or ``deletes`` are removed, and every row of ``upserts`` becomes a leaf.
    The result equals ``build_manifest`` on the updated corpus. ``fields`` must match those of the original manifest.
    Ids are compared null-safely, deleting an unknown id is a no-op, and an empty change set leaves the root unchanged.
    """
    affected_ids = union_all(
        df.select("doc_id") for df in (upserts, deletes)
    ).distinct()
    unchanged = skew_join(
        manifest.leaves.select("doc_id", "lang", "leaf"),
        affected_ids,
        "doc_id",
        "left_anti",
    )
    return _build_manifest_from_hashes(
        unchanged.unionByName(_hash_documents(upserts, fields)), levels_at_once
    )


def _index_leaves(leaves: pa.Table) -> tuple[dict[NodePosition, str], dict[int, int]]:
    """Return a partition's leaf digests keyed by position, and the sizes of their trees."""
    trees, indexes, digests, sizes = (
        leaves[name].to_pylist() for name in ("tree", "index", "leaf", "size")
    )
    positions = ((tree, 0, index) for tree, index in zip(trees, indexes))
    return dict(zip(positions, digests)), dict(zip(trees, sizes)) | {
        TOP_TREE_ID: leaves["trees"][0].as_py()
    }


def with_proofs(
    leaves: DataFrame, manifest: Manifest, levels_at_once: int = LEVELS_PER_PASS
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to any subset of the manifest's leaves.

    ``leaves`` may contain duplicates or extra columns. A proof lists the sibling digests ``before`` and ``after`` the
    leaf's ancestor at each level; see ``compute_root_from_proof``. Existing columns with these three names are
    overwritten, and any named ``position`` or ``partition`` are dropped.
    """
    request_schema = pa.schema(
        {name: pa.int64() for name in ("partition", *_NODE_KEYS)}
    )

    def list_required_nodes(partition: pa.Table) -> pa.Table:
        required = [
            (partition["partition"][0].as_py(), *position)
            for position in find_proof_positions(*_index_leaves(partition))
        ]
        return pa.Table.from_pylist(
            [dict(zip(request_schema.names, row)) for row in required], request_schema
        )

    def build_proofs(partition: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        leaf_digests, sizes = _index_leaves(partition)
        multiproof = Multiproof(leaf_digests, _index_by_position(proof_nodes), sizes)
        trees = partition["tree"].to_pylist()
        indexes = partition["index"].to_pylist()
        proof_columns = (
            list(map(multiproof.root, trees)),
            [multiproof.root()] * len(trees),
            list(map(multiproof.proof, trees, indexes)),
        )
        for field, values in zip(_PROOF_SCHEMA, proof_columns):
            partition = partition.append_column(field, pa.array(values, field.type))
        return partition

    numbered = with_global_position(leaves.drop(*_PROOF_SCHEMA.names), "tree", "index")
    partitioned = numbered.withColumn(
        "partition", integer_divide(F.col("position"), 2**levels_at_once)
    ).drop("position")
    leaf_groups = repartition_by_load(partitioned, "partition").groupBy("partition")
    requests = materialize(
        leaf_groups.applyInArrow(list_required_nodes, from_arrow_schema(request_schema))
    )
    node_groups = repartition_by_load(
        skew_join(requests, manifest.nodes.drop("size"), _NODE_KEYS), "partition"
    ).groupBy("partition")
    schema = f"{partitioned.schema.toDDL()}, {from_arrow_schema(_PROOF_SCHEMA).toDDL()}"
    return (
        leaf_groups.cogroup(node_groups)
        .applyInArrow(build_proofs, schema)
        .drop("partition")
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. No other input is needed, so anyone can verify a document."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: sha256(F.concat(step["before"], digest, step["after"])),
    )


def audit_corpus(
    docs: DataFrame,
    manifest: Manifest,
    fields: Sequence[str] = LEAF_FIELDS,
    levels_at_once: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Verify each row of a corpus copy against the manifest.

    Returns ``(doc_id, leaf, subroot, root, proof, folded_root, verified)``. The first five columns are the manifest's
    values for the row's id. ``folded_root`` is recomputed from the row's current contents and that proof, and
    ``verified`` is true if it equals the root. If an id (including null) occurs more than once in the manifest, the
    row is compared with the first leaf that matches its digest, falling back to the first leaf for that id. A row
    whose id is not in the manifest gets nulls and is not verified. Duplicate rows each get a result, other columns
    are ignored, and empty input returns an empty result.
    """

    def first_leaf_by(*keys: str) -> DataFrame:
        return manifest.leaves.groupBy(*keys).agg(
            F.min(F.struct("tree", "index", "size", "trees", "leaf"))
        )

    doc_digests = docs.select("doc_id", leaf_digest(fields).alias("presented"))
    leaves_by_digest = first_leaf_by("doc_id", "leaf").toDF(
        "doc_id", "presented", "equal"
    )
    matched = skew_join(doc_digests, leaves_by_digest, ["doc_id", "presented"], "left")
    matched = skew_join(
        matched, first_leaf_by("doc_id").toDF("doc_id", "any"), "doc_id", "left"
    )
    entries = materialize(
        matched.withColumn("entry", F.coalesce("equal", "any")).select(
            *doc_digests.columns, "entry.*"
        )
    )
    entries_with_proofs = with_proofs(
        entries.where("leaf IS NOT NULL"), manifest, levels_at_once
    )
    all_entries = entries_with_proofs.unionByName(
        entries.where("leaf IS NULL"), allowMissingColumns=True
    )
    computed_root = compute_root_from_proof(F.col("presented"), F.col("proof")).alias(
        "folded_root"
    )
    result = all_entries.select("doc_id", "leaf", *_PROOF_SCHEMA.names, computed_root)
    return result.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))


def find_discrepancies(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``(doc_id, leaf, in_manifest, in_copy)`` for each leaf whose count differs between manifest and copy.

    A proof only shows inclusion, so a copy with missing or duplicated rows still passes ``audit_corpus``. This result
    is empty if and only if the copy matches the full corpus. A modified row yields two rows: its old leaf and its new
    one. Ids are compared null-safely, texts are never truncated, and other columns are ignored. For an empty copy,
    every leaf is reported as missing.
    """
    sides = {True: manifest.leaves, False: _hash_documents(docs, fields)}
    count_exprs = F.count_if("listed").alias("in_manifest"), F.count_if(
        ~F.col("listed")
    ).alias("in_copy")
    leaf_counts = (
        tagged_union(sides, "listed", "doc_id", "leaf")
        .groupBy("doc_id", "leaf")
        .agg(*count_exprs)
    )
    return leaf_counts.where("in_manifest != in_copy")
