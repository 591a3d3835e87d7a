"""Quality rules: fixed limits on rule statistics, then an isolation forest over the same statistics.

The forest isolates a document by random splits of its statistics; the fewer splits it takes, the more
the document stands apart from ordinary prose. The forest is grown from documents labelled good, and
the score above which a document is rejected comes from those labels too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, with_text_columns

SYMBOLS = b"#*$%&|<>"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
REPEAT_WIDTH = 5
STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,"
    " n_upper long"
)


def rule_statistics(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` for one text; all zero for null.

    A repeated line is a line with a word that equals an earlier line. Repeated words are those inside
    five-word windows found at least twice in the text, the first one included.
    """
    if not text:
        return (0,) * 7
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeated = 0
    windows = list(zip(*(words[i:] for i in range(REPEAT_WIDTH)), strict=False))
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        marked = bytearray(len(words))
        for i, w in enumerate(windows):
            j = first.setdefault(w, i)
            if j != i:
                marked[i : i + REPEAT_WIDTH] = marked[j : j + REPEAT_WIDTH] = b"\1" * REPEAT_WIDTH
        repeated = sum(marked)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(text) - len(text.translate(None, UPPER_CASE)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a text's length; short texts are drawn towards ordinary values.

    Square roots spread small shares, so that random splits often fall between none and a few.
    """
    n_words, chars, symbols, dup_lines, repeats, lines, upper = counts.T.astype(float)
    words = n_words + 20
    shares = np.column_stack([symbols / words, dup_lines / (lines + 5), repeats / words, upper / (chars + 100)])
    return np.column_stack([(chars + 100) / words, np.sqrt(np.minimum(shares, 1))])


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random binary tree of n items."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random trees as arrays: per tree and node a feature, a split value, a child and a path length."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, others: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Each tree splits its own random sample of ``rows`` at random values of random features.

        Split values are drawn from the space that ``rows`` and ``others`` take up together. A feature
        that is constant in ordinary documents can therefore still set others apart.
        """
        rng = np.random.default_rng(seed)
        size = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1)
        feature, left = np.zeros((trees, nodes), np.int32), np.zeros((trees, nodes), np.int32)
        split, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        space = np.concatenate([rows, others])
        for t in range(trees):
            part = rows[rng.choice(len(rows), size, replace=False)]
            open_nodes, used = [(0, part, space.min(0), space.max(0), 0)], 1
            while open_nodes:
                node, part, low, high, level = open_nodes.pop()
                wide = np.flatnonzero(high > low)
                if level == depth or len(part) < 2 or not len(wide):
                    left[t, node], path[t, node] = node, level + _usual_path(len(part))
                    continue
                f = rng.choice(wide)
                value = rng.uniform(low[f], high[f])
                feature[t, node], split[t, node], left[t, node] = f, value, used
                below, middle = part[:, f] <= value, np.arange(len(low)) == f
                open_nodes.append((used, part[below], low, np.where(middle, value, high), level + 1))
                open_nodes.append((used + 1, part[~below], np.where(middle, value, low), high, level + 1))
                used += 2
        return cls(feature, split, left, path, depth, max(_usual_path(size), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 (ordinary) to 1 (isolated after few splits)."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, left, path in zip(self.feature, self.split, self.left, self.path, strict=True):
            node = np.zeros(len(rows), np.int32)
            for _ in range(self.depth):
                child = left[node]
                node = np.where(child == node, node, child + (rows[at, feature[node]] > split[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def base_failed(n_words, n_repeat_words):
    """The fixed limits: under ten words, or over a fifth of the words repeated."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def fit_forest(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 4096, rejected: float = 0.002
) -> tuple[IsolationForest, float] | None:
    """Grow the forest and set its threshold from labelled documents.

    At most ``max_rows`` labelled documents of each quality are used, those with the smallest key hash,
    so the fit costs the same whatever the size of the corpus. Where many documents share a labelled key,
    ``4 * max_rows`` of them are used, in key order. Good ones that pass the fixed limits
    grow the forest. The threshold lies halfway between the score that only the share ``rejected`` of
    good documents exceeds and the next higher one of a bad document, if there is one. None without good
    labelled documents.
    """
    chosen = None
    for quality in (0, 1):
        part = labels.where(F.col("quality") == quality).select(F.col(key).alias("__key"), "quality").where("__key is not null")
        part = part.orderBy(F.xxhash64("__key"), "__key").limit(max_rows)
        chosen = part if chosen is None else chosen.union(part)
    sample = docs.join(F.broadcast(chosen), F.col(f"`{key}`") == F.col("__key")).select("__key", "quality", F.col(f"`{text}`").alias("text"))
    rows = with_text_columns(
        sample, lambda texts: list(zip(*map(rule_statistics, texts), strict=True)) or [[]] * 7, STATISTICS, keep=["__key", "quality"]
    )
    found = rows.orderBy("__key", *rows.columns[2:]).limit(4 * max_rows).toPandas()
    counts, good = found.iloc[:, 2:].to_numpy(np.int64).reshape(-1, 7), found["quality"].to_numpy() == 1
    passed = ~base_failed(counts[:, 0], counts[:, 4])
    return calibrate(features(counts[good & passed]), features(counts[~good & passed]), rejected)


def calibrate(good: np.ndarray, bad: np.ndarray, rejected: float) -> tuple[IsolationForest, float] | None:
    """A forest grown on good documents and its threshold; None without good documents."""
    if not len(good):
        return None
    forest = IsolationForest.grow(good, bad)
    limit = float(np.quantile(forest.scores(good), 1 - rejected))
    beyond = forest.scores(bad) if len(bad) else np.empty(0)
    beyond = beyond[beyond > limit]
    return forest, (limit + float(beyond.min())) / 2 if len(beyond) else (limit + 1) / 2


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` with the rule statistics, ``base_failed``, ``anomaly`` and ``kept``.

    A null or empty text has no words, fails the fixed limits and is not kept. Without labelled
    documents only the fixed limits decide. Rows keep their number; columns of ``docs`` that have the
    name of an added one are replaced.
    """
    fitted = fit_forest(docs, labels, key, text)

    def compute(texts):
        counts = np.array([rule_statistics(t) for t in texts], np.int64).reshape(-1, 7)
        failed = base_failed(counts[:, 0], counts[:, 4])
        anomaly = fitted[0].scores(features(counts)) if fitted else np.zeros(len(counts))
        return [*counts.T, failed, anomaly, ~failed & (anomaly <= (fitted[1] if fitted else 1))]

    return with_text_columns(docs, compute, f"{STATISTICS}, base_failed boolean, anomaly double, kept boolean", text)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict for every document, calibrated on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )
