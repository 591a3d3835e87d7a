"""Token counts across block borders, against a plain split of each file."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlake.llm.token_files import read_token_files, token_counts

END = 9


def plain_counts(tokens):
    out, first = [], 0
    for i, t in enumerate(tokens):
        if t == END:
            out.append((len(out), first, i - first, True))
            first = i + 1
    return out + ([(len(out), first, len(tokens) - first, False)] if first < len(tokens) else [])


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_raw_files(spark, tmp_path, kind):
    rng = random.Random(1)
    files = {
        "a.bin": [rng.choice([1, 2, 3, 4, END]) for _ in range(500)],
        "b.bin": [END, END, *[5] * 200, END],
        "c.bin": [7] * 90,
        "d.bin": [END],
        "e.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, kind).tobytes())
    rows = token_counts(read_token_files(spark, str(tmp_path), 64), END, kind).collect()
    for name, tokens in files.items():
        found = sorted((r.document, r.first_token, r.n_tokens, r.ended) for r in rows if r.file.endswith(name))
        assert found == plain_counts(tokens)


def test_file_over_two_gigabytes(spark, tmp_path):
    size, ends = (1 << 31) + 1000, [5, (1 << 30) + 7, (1 << 30) + 90]
    with open(tmp_path / "large file.bin", "wb") as file:  # all zeros, which take no disk, but for the separators
        for end in ends:
            file.seek(2 * end)
            file.write(np.array([END], "<u2").tobytes())
        file.truncate(size)
    rows = token_counts(read_token_files(spark, str(tmp_path), 8 << 20), END).collect()
    starts = [0, *(end + 1 for end in ends)]
    want = [(i, a, b - a, i < 3) for i, (a, b) in enumerate(zip(starts, [*ends, size // 2], strict=True))]
    assert sorted((r.document, r.first_token, r.n_tokens, r.ended) for r in rows) == want


def test_odd_blocks(spark):
    one = np.array([1, END, 2], "<u2").tobytes()
    rows = [("f", 0, one, 0), ("f", 4, None, 0), ("f", 5, b"", 0), ("f", 7, one, 0), (None, 0, one, 0)]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary, size int")
    found = sorted((r.file or "", r.document, r.n_tokens, r.ended) for r in token_counts(blocks, END).collect())
    assert found == [("", 0, 1, True), ("", 1, 1, False), ("f", 0, 1, True), ("f", 1, 2, True), ("f", 2, 1, False)]
    assert token_counts(blocks.limit(0), END).collect() == []


def test_a_trailing_half_token_is_left_out(spark):
    blocks = spark.createDataFrame([("f", 0, bytearray(b"\x05\x00\x00\x00\x07\x00\x09"))], "file string, block long, tokens binary")
    assert sorted((r.n_tokens, r.ended) for r in token_counts(blocks, 0).collect()) == [(1, False), (1, True)]
