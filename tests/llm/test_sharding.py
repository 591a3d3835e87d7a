"""Jump hashing: stability, balance and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm.sharding import shard_documents, shard_manifest, shard_of


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).select("id", *(shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 7, 8, 60, 61)))
    rows = keys.collect()
    for few, more in ((1, 2), (7, 8), (60, 61)):
        moved = [r for r in rows if r[f"s{few}"] != r[f"s{more}"]]
        assert all(r[f"s{more}"] == few for r in moved)
        assert 0.6 * 3000 / more < len(moved) < 1.5 * 3000 / more
    assert set(r.s8 for r in rows) == set(range(8)) and {r.s1 for r in rows} == {0}
    assert max(Counter(r.s8 for r in rows).values()) < 1.25 * 3000 / 8


def test_manifest_of_odd_rows(spark):
    texts = [None, "", "é", "same", "same"] + [f"text {i}" for i in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, "text 2", 1)] * 500 + [(None, "x", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = shard_manifest(shard_documents(docs, 5)).collect()
    sizes = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == sizes
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) and r.law == "key" for r in found)
    assert len({r.shard for r in found if r.doc_id == 7}) == 1
    assert shard_manifest(shard_documents(docs.limit(0), 5)).collect() == []


def test_shards_hold_whole_documents(spark):
    rows = [(i % 50 or None, f"text {i}", ["x", str(i)]) for i in range(400)] + [(7, "same", None)] * 600
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags array<string>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(setting, "false")  # so that this small shard is split like a large one
        sharded = shard_documents(docs, 3)
    finally:
        spark.conf.unset(setting)
    found = sharded.collect()
    assert Counter((r.doc_id, r.text, str(r.tags)) for r in found) == Counter((i, t, str(tags)) for i, t, tags in rows)
    for shard in range(3):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    full = next(r.shard for r in found if r.doc_id == 7)
    files = [f for f in sharded.inputFiles() if f"/shard={full}/" in f]
    assert len(files) > 1
    assert sorted(r.text for r in spark.read.parquet(*files).collect()) == sorted(r.text for r in found if r.shard == full)


def test_jumps_equal_a_plain_walk(spark):
    def walk(key, shards):
        shard = ahead = 0
        while ahead < shards:
            shard = ahead
            seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
            draw = xxhash.xxh64_intdigest(ahead.to_bytes(8, "little"), seed)
            ahead = int((ahead + 1) / (((draw >> 11) + 1) / 2.0**53))
        return shard

    rows = spark.range(500).select("id", shard_of(F.col("id"), 24).alias("shard")).collect()
    assert [r.shard for r in rows] == [walk(r.id, 24) for r in rows]
