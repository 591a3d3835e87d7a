"""The corpus stages on a small made-up corpus, one after another and resumed."""

from __future__ import annotations

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, n_words string, matches string, n_chars long, source string"


@pytest.fixture
def corpus(spark, prose, tmp_path):
    shared = prose(45, 1)
    texts = {
        1: prose(120, 2), 2: prose(120, 3) + "\n\n" + shared + "\n" + prose(20, 4), 3: prose(90, 5) + "\n" + shared, 4: prose(150, 6),
        5: prose(150, 6), 6: "too short", 7: None, 8: "", 9: prose(60, 7) + " " + prose(30, 8) + " " + prose(60, 9), 10: "again and again " * 60,
    }
    rows = [(i, t, f"own {i}", None, len(t or ""), "web" if i < 6 else None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 6), 0) for i in (1, 2, 3, 4, 6, 10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(30, 8))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts, shared


def test_stages(spark, corpus):
    root, texts, shared = corpus
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == ["doc_id", "text", "n_words", "matches", "n_chars", "source"]
        assert all(r.n_words == f"own {r.doc_id}" and r.matches is None for r in docs.collect())
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not {6, 7, 8, 10} & kept[0].keys() and {1, 2, 3, 4, 5, 9} == kept[0].keys()
    assert len({4, 5} & kept[1].keys()) == 1 and {1, 2, 3, 9} <= kept[1].keys()
    assert kept[2][2] == texts[2].replace(shared + "\n", "") and kept[2][3] == texts[3].replace(shared, "") and kept[2][1] == texts[1]
    assert kept[2].keys() - kept[3].keys() == {9}


def test_run_resumes_after_the_last_stage(spark, corpus, tmp_path, monkeypatch):
    stages = [*corpus_pipeline.STAGES[:4], ("last", lambda spark, docs, root: docs.select("doc_id", "text", "source"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    folder = str(tmp_path / "run")
    first = corpus_pipeline.run(spark, corpus[0], folder).collect()
    unused = [(name, None) for name, _ in stages[:4]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*unused, ("encoded", lambda spark, docs, root: docs.select("doc_id", "text"))])
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus[0], folder).collect()} == {r.doc_id for r in first}
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    report = {(r.source, r.stage): r for r in corpus_pipeline.report_by_source(spark, corpus[0], folder).collect()}
    assert len(report) == 2 * 6 and report["web", "input"].documents == 5 and report["web", "input"].removed_documents is None
    assert report["web", "simhash_near_dedup"].documents == 4 and report["web", "simhash_near_dedup"].removed_documents == pytest.approx(0.2)
    assert (report[None, "quality_rules"].documents, report[None, "last"].documents, report[None, "last"].words) == (1, 0, 0)
