"""The manifest against a plain recomputation of every tree, with small blocks to cross their borders."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.merkle_manifest import build_manifest, leaf_digest, manifest_of_documents, verify

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, place string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*values)


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and siblings per leaf, level by level."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, a in enumerate(at):
            if a ^ 1 < len(level):
                proofs[i].append(level[a ^ 1])
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [a // 2 for a in at]
    return level[0], proofs


def expected(rows) -> list[tuple]:
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {v: sorted((r for r in rows if r[1] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))) for v in langs}
    trees = {v: tree([leaf(r[:3]) for r in g]) for v, g in groups.items()}
    root, above = tree([trees[v][0] for v in langs])
    out = []
    for v, higher in zip(langs, above, strict=True):
        for r, lower in zip(groups[v], trees[v][1], strict=True):
            out.append((r[0], leaf(r[:3]), trees[v][0], root, digest(*lower, *higher)))
    return out


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_plain_trees(spark, levels):
    rows = [(i * 3, "en", f"text {i}", "x") for i in range(21)]
    rows += [(1, None, None, None), (None, "de", "", "x"), (2, "de", "é", "x"), (2, "de", "é", "x"), (7, "", "long " * 20_000, "x")]
    rows += [(i, "fr", None, "x") for i in range(8)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    made = build_manifest(docs, FIELDS, keep={"doc_id": F.col("doc_id"), "place": F.col("place")}, levels=levels)
    shown = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "proof_sha256")]
    found = verify(made, "leaf").where("folded_root = root").select("doc_id", *shown).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)


def test_any_change_is_noticed(spark):
    docs = spark.createDataFrame([(i, "en", f"t{i}", None) for i in range(9)], SCHEMA)
    changed = leaf_digest([F.col("doc_id"), F.col("lang"), F.concat("text", F.lit(" "))])
    made = build_manifest(docs, FIELDS, keep={"changed": changed}, levels=2)
    assert verify(made, "changed").where("folded_root = root").count() == 0


def test_without_rows(spark):
    assert verify(build_manifest(spark.createDataFrame([], SCHEMA), FIELDS), "leaf").collect() == []


def test_whole_table(spark, sf0001):
    rows = manifest_of_documents(spark, sf0001).collect()
    assert len({r.root for r in rows}) == 1 and len({r.doc_id for r in rows}) == len(rows)
    changed = spark.read.parquet(f"{sf0001}/documents.parquet").where("crc32(string(doc_id)) % 7 = 0 and n_chars is not null")
    assert {r.doc_id for r in rows if not r.verified} == {r.doc_id for r in changed.select("doc_id").collect()}
