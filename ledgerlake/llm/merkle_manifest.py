"""A hash manifest of a dataset: one tree of digests per group, and a witness for every row.

A row's witness holds the sibling digests on the way from its leaf to the root. With it, anyone can
check one row against the published root without the other rows.

Leaves are appended in order. Subtrees that still wait for their sibling stay open, and each of their
leaves holds a partial witness; when the sibling is complete, both sides extend their witnesses by the
other's digest. One task appends a block of 4,096 leaves. The roots of the blocks are then appended in
the same way, so a group of any size needs a few passes and no task sees more than a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.texts import read_table
from ledgerlake.operators.ranges import running_sums, store_once

#: Levels of the tree that one task builds; a block has 2 ** LEVELS leaves.
LEVELS = 12


def parent(*children: bytes) -> bytes:
    """Digest of the children's digests, concatenated as lowercase hexadecimal text."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


def append_leaves(digests: Sequence[bytes], height: int | None) -> tuple[bytes, list[list[bytes | None]]]:
    """Append leaves to an empty tree; return its root and each leaf's siblings from the leaf upwards.

    A sibling is None where the last node of a level stands alone and is hashed by itself. The root
    stands at ``height``, or where one node is left if that is None.
    """
    witnesses: list[list[bytes | None]] = [[] for _ in digests]
    opened: list[tuple[int, int, bytes]] = []  # level, first leaf and digest of subtrees without a sibling

    def join(left: tuple[int, int, bytes], right: tuple[int, int, bytes], end: int) -> tuple[int, int, bytes]:
        for witness in witnesses[left[1] : right[1]]:
            witness.append(right[2])
        for witness in witnesses[right[1] : end]:
            witness.append(left[2])
        return left[0] + 1, left[1], parent(left[2], right[2])

    for leaf, digest in enumerate(digests):
        node = (0, leaf, digest)
        while opened and opened[-1][0] == node[0]:
            node = join(opened.pop(), node, leaf + 1)
        opened.append(node)
    node = opened.pop()
    while opened or (height is not None and node[0] < height):
        if opened and opened[-1][0] == node[0]:
            node = join(opened.pop(), node, len(digests))
        else:
            for witness in witnesses[node[1] :]:
                witness.append(None)
            node = (node[0] + 1, node[1], parent(node[2]))
    return node[2], witnesses


def fold(digest: bytes, place: int, siblings: Sequence[bytes | None]) -> bytes:
    """The root that follows from a leaf's digest, its place among the leaves and its siblings."""
    for sibling in siblings:
        if sibling is None:
            digest = parent(digest)
        else:
            digest = parent(sibling, digest) if place & 1 else parent(digest, sibling)
        place >>= 1
    return digest


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns), F.lit(True))


def _witnessed(nodes: DataFrame, tree: Sequence[str], levels: int) -> DataFrame:
    """Add ``siblings`` and ``root`` to nodes that have a ``digest`` and a gapless ``place`` in their tree."""
    added = StructType.fromDDL("block long, siblings array<binary>, root binary")
    schema = StructType([*nodes.schema, *added])

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        alone = table["block"][0].as_py() == 0 and table.num_rows < 1 << levels
        root, siblings = append_leaves(table["digest"].to_pylist(), None if alone else levels)
        columns = [*table.columns, pa.array(siblings, pa.list_(pa.binary())), pa.array([root] * table.num_rows, pa.binary())]
        return pa.table(columns, [*table.column_names, "siblings", "root"])

    blocks = nodes.withColumn("block", F.shiftright("place", levels))
    appended = store_once(blocks.groupBy(*tree, "block").applyInArrow(append, schema), "witnesses")
    if not appended.agg(F.max("block")).first()[0]:
        return appended.drop("block")
    roots = appended.where(F.col("place") == F.shiftleft("block", levels)).select(*tree, F.col("block").alias("place"), F.col("root").alias("digest"))
    above = _witnessed(roots, tree, levels)
    met = _same("low", "above", tree) & (F.col("low.block") == F.col("above.place"))
    return appended.alias("low").join(above.alias("above"), met).select(
        *(F.col(f"low.{c}") for c in nodes.columns), F.concat("low.siblings", "above.siblings").alias("siblings"), "above.root"
    )


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def build_manifest(
    docs: DataFrame, fields: Sequence[str], key: str = "doc_id", tree: str = "lang",
    keep: Mapping[str, Column] | None = None, levels: int = LEVELS,
) -> DataFrame:
    """One row per row of ``docs`` with its leaf digest, its witness and the roots above it.

    Rows with the same ``tree`` value form a tree, in ascending order of ``key`` (null first; rows with
    equal keys in order of their digests). The trees' roots, in order of their values (null first, then
    bytewise), are the leaves of the whole dataset's tree.

    Returns the columns named in ``keep`` (default: the key), then ``leaf``, ``place`` (from 0) and
    ``siblings`` in the row's tree, its ``subroot``, ``tree_place`` and ``tree_siblings`` of that root in
    the dataset's tree, and ``root``. Digests are binary. A kept column of such a name is left out.
    Equal rows get leaves of their own. No field is cut, however long. An empty table gives no rows.
    """
    added = ["leaf", "place", "siblings", "subroot", "tree_place", "tree_siblings", "root"]
    keep = {name: c for name, c in (keep or {key: F.col(f"`{key}`")}).items() if name.lower() not in added}
    leaves = docs.select(
        F.col(f"`{tree}`").alias("tree"),
        F.col(f"`{key}`").alias("key"),
        leaf_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
        F.struct(*(c.alias(name) for name, c in keep.items()), F.lit(None).cast("int").alias("__none")).alias("row"),
    )

    def numbered(nodes: DataFrame, order: Sequence[str], within: Sequence[str]) -> DataFrame:
        counted = running_sums(nodes, [F.col(c) for c in order], {"place": F.lit(1)}, within)
        return counted.withColumn("place", F.col("place") - 1)

    placed = numbered(store_once(leaves, "leaves"), ["key", "digest"], ["tree"])
    rows = _witnessed(placed, ["tree"], levels).alias("rows")
    subroots = rows.where("place = 0").select("tree", F.col("root").alias("digest"))
    trees = _witnessed(numbered(subroots, ["tree"], []), [], levels).alias("trees")
    return rows.join(trees, _same("rows", "trees", ["tree"])).select(
        *(F.col("rows.row").getField(name).alias(name) for name in keep),
        F.col("rows.digest").alias("leaf"), "rows.place", "rows.siblings", F.col("rows.root").alias("subroot"),
        F.col("trees.place").alias("tree_place"), F.col("trees.siblings").alias("tree_siblings"), "trees.root",
    )


def verify(manifest: DataFrame, digest: str) -> DataFrame:
    """Add what the witnesses give for the leaf digests in column ``digest``, and digests of the witnesses.

    ``folded_root`` equals ``root`` exactly where the digest is that of the row the manifest was built
    from. ``proof_sha256`` is the parent digest of the row's siblings from its leaf to the root.
    """
    names = [digest, "place", "siblings", "tree_place", "tree_siblings"]

    def run(batches):
        for batch in batches:
            folded, proofs = [], []
            for leaf, place, low, tree_place, high in zip(*(batch[n].to_pylist() for n in names), strict=True):
                folded.append(fold(fold(leaf, place, low), tree_place, high))
                proofs.append(parent(*(s for s in (*low, *high) if s is not None)))
            columns = [*batch.columns, pa.array(folded, pa.binary()), pa.array(proofs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "folded_root", "proof_sha256"])

    added = StructType.fromDDL("folded_root binary, proof_sha256 binary")
    return manifest.mapInArrow(run, StructType([*manifest.schema, *added]))


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents' manifest, and a trial: the change of one field in every seventh row or so is noticed."""
    docs = read_table(spark, root, "documents")
    more = {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1}
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    suspect = F.when(changed, leaf_digest([more.get(f, F.col(f)) for f in FIELDS]))
    checked = verify(
        build_manifest(docs, FIELDS, keep={"doc_id": F.col("doc_id"), "suspect": suspect}).withColumn("suspect", F.coalesce("suspect", "leaf")),
        "suspect",
    )
    digests = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return checked.select("doc_id", *(F.lower(F.hex(c)).alias(c) for c in digests), (F.col("folded_root") == F.col("root")).alias("verified"))
