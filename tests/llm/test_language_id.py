"""Languages of held-out made-up texts, and texts without letters."""

from __future__ import annotations

import random

from ledgerlake.llm.language_id import identify_languages, language_prototypes

SYLLABLES = {"aa": ["the", "ing", "and", "er", "wh"], "bb": ["sch", "ung", "ein", "ö", "cht"], "cc": ["при", "вет", "ста", "ого"]}


def invented(lang, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    train = [(lang, invented(lang, 60, i)) for i in range(20) for lang in SYLLABLES]
    train += [(None, "the"), ("dd", None), ("dd", "123"), ("aa", "")]
    languages, prototypes = language_prototypes(spark.createDataFrame(train, "lang string, text string"))
    assert languages == ["aa", "bb", "cc"]
    texts = [(lang, invented(lang, 12, 900 + i).upper()) for i in range(15) for lang in SYLLABLES]
    texts += [("und", t) for t in (None, "", "12 .. 3", "🎉")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "want string, text string, score int")
    rows = identify_languages(docs, languages, prototypes).collect()
    assert len(rows) == len(texts) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in rows)


def test_without_labels(spark, documents):
    languages, prototypes = language_prototypes(spark.createDataFrame([], "lang string, text string"))
    assert languages == []
    assert identify_languages(documents(["words"]), languages, prototypes).first().lang_pred == "und"
    assert identify_languages(documents([]), ["aa"], prototypes).collect() == []
