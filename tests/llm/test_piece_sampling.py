"""Sampled segmentations: exact round trips, repeatability and the law of the draws."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.piece_sampling import Vocabulary, decode_pieces, default_model, encode_sampled

TEXTS = [None, "", " ", "   two  gaps ", "line\n\nline\r\n\ttab", "Émile ▁ 東京 🎉🎉 ñ", "x" * 5000, "word " * 3000, "\u0000  odd", "a", "a"]


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_round_trip_and_repeatability(spark, documents, model):
    docs = documents(TEXTS).withColumn("pieces", F.lit("old"))
    encoded = encode_sampled(docs, model)
    found = {r.doc_id: r for r in decode_pieces(encoded, model).collect()}
    assert [found[i].decoded for i in range(len(TEXTS))] == TEXTS
    assert found[0].pieces is None and found[1].pieces == []
    assert {r.doc_id: r.text for r in encode_sampled(docs, model, decoded="text").collect()} == dict(enumerate(TEXTS))
    alone = encode_sampled(docs.where("doc_id in (5, 7)").repartition(1), model).collect()
    assert all(r.pieces == found[r.doc_id].pieces for r in alone)
    other = encode_sampled(docs, model, seed=1).where("doc_id = 7").first()
    assert other.pieces != found[7].pieces
    processor = SentencePieceProcessor(model_proto=model)
    assert processor.decode([processor.piece_to_id("▁"), *found[5].pieces]).strip() == TEXTS[5]


def test_draws_follow_the_weights_of_whole_paths(model):
    vocabulary = Vocabulary(model)
    number = {p: i for i, p in enumerate(vocabulary.bytes_of) if i > 258}

    def paths(text):
        if not text:
            return {(): 1.0}
        out = {}
        for n in range(1, len(text) + 1):
            if text[:n] in number:
                i = number[text[:n]]
                out |= {(i, *rest): w / (i + 3.0) for rest, w in paths(text[n:]).items()}
        return out

    want = paths(b" then")
    n = 200_000
    pieces, lengths = vocabulary.sample([" then"] * n, np.arange(n, dtype=np.uint64) << np.uint64(20))
    found = Counter(tuple(x.tolist()) for x in np.split(pieces, np.cumsum(lengths)[:-1]))
    assert set(found) <= set(want) and len(want) > 5
    for path, weight in want.items():
        assert abs(found[path] / n - weight / sum(want.values())) < 0.006


def test_without_rows(documents, model):
    assert decode_pieces(encode_sampled(documents([]), model), model).collect() == []
