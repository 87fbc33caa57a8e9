"""Quality scores by co-training a text classifier and a metadata classifier.

The two classifiers see different views of a document: one its words and
characters, the other where it comes from and how it is laid out. In each
round, each labels the unlabelled documents that it is surest about, and both
learn from all labels so far. At the end both views are calibrated on labelled
documents that neither learned from, and combined.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import bounded_sample, held_out, read_table
from crimpstat.llm.linear import logistic, ngram_shares, sigmoid, standard

NGRAMS = 256
SOURCES = 32
#: Labelled and unlabelled documents that the classifiers are fitted on.
TRAINING_ROWS = 6000
POOL_ROWS = 6000
ROUNDS = 4
SCORES = "doc_id long, held_out boolean, text_score double, metadata_score double, score double, predicted int"


def text_view(text: str | None) -> np.ndarray:
    """Hashed n-grams and counts over the words of one whole text."""
    text = text or ""
    data, words = text.encode(), text.split()
    size, n = max(1, len(data)), max(1, len(words))
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    lines = [x for x in text.split("\n") if x]
    measures = [share(bytes(range(65, 91))), share(b"0123456789"), share(b"#*$%&|<>@"), share(b"!?"), share(b".,;:"),
                len(set(words)) / n, len(set(zip(words, words[1:]))) / n, len(set(lines)) / max(1, len(lines)),
                math.log1p(n), sum(map(len, words)) / n]
    return np.concatenate([np.sqrt(ngram_shares(text, NGRAMS)), measures])


def metadata_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Source and language as hashed indicators, and the layout of the page."""
    view = np.zeros(SOURCES + 8 + 4)
    view[zlib.crc32((source or "").encode()) % SOURCES] = 1
    view[SOURCES + zlib.crc32((lang or "").encode()) % 8] = 1
    lines = (text or "").split("\n")
    lengths = np.array([len(x) for x in lines])
    view[-4:] = math.log1p(lengths.sum()), math.log1p(len(lines)), math.log1p(lengths.max()), math.log1p(lengths.std())
    return view


@dataclass
class View:
    """One classifier with the scaling of its features and the calibration of its scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    slope: float = 1.0
    shift: float = 0.0

    def fit(self, features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> None:
        self.weights = logistic((features - self.mean) / self.spread, labels, 20.0, importance)

    def margin(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.slope, self.shift = logistic(self.margin(features)[:, None], labels, 0.1)

    def calibrated(self, features: np.ndarray) -> np.ndarray:
        return self.slope * self.margin(features) + self.shift


@dataclass
class QualityModel:
    views: list[View]
    combine: np.ndarray

    def scores(self, features: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of good quality by each view, and by both."""
        margins = [v.calibrated(x) for v, x in zip(self.views, features)]
        return [*map(sigmoid, margins), sigmoid(np.column_stack(margins) @ self.combine[:-1] + self.combine[-1])]


def co_train(labelled: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS,
             sure: float = 0.95, share: float = 0.1) -> QualityModel | None:
    """Fit both views; None if the labels do not hold both classes.

    In each round a view passes on at most ``share`` of the pool, its surest
    documents with a probability of ``sure`` or more, split as the labels are.
    """
    if len(set(labels)) < 2 or min(np.bincount(labels.astype(int))) < 6:
        return None
    rest = np.arange(len(labels)) % 4 == 3  # for calibration only
    views = [View(*standard(np.vstack([x, p]) if len(p) else x)) for x, p in zip(labelled, pool)]
    given = np.full(len(pool[0]), -1)
    good = labels[~rest].mean()
    for turn in range(rounds + 1):
        marked = given >= 0
        for view, x, p in zip(views, labelled, pool):
            view.fit(np.vstack([x[~rest], p[marked]]), np.concatenate([labels[~rest], given[marked]]),
                     np.concatenate([np.ones((~rest).sum()), np.full(marked.sum(), 0.3)]))
        if turn == rounds or not len(given):
            break
        for view, p in zip(views, pool):
            chance = sigmoid(view.margin(p))
            for value, surety, part in ((1, chance, good), (0, 1 - chance, 1 - good)):
                order = np.argsort(-surety, kind="stable")
                order = order[(surety[order] >= sure) & (given[order] < 0)]
                given[order[:int(share * part * len(given))]] = value
    for view, x in zip(views, labelled):
        view.calibrate(x[rest], labels[rest])
    margins = np.column_stack([v.calibrated(x[rest]) for v, x in zip(views, labelled)])
    return QualityModel(views, logistic(margins, labels[rest], 0.1))


def _rows(docs: DataFrame, doc_id: str, text: str, source: str, lang: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"))


def _views(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.vstack([text_view(t) for t in batch["text"]]),
            np.vstack([metadata_view(*x) for x in zip(batch["source"], batch["lang"], batch["text"])])]


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
          lang: str = "lang", label: str = "quality") -> QualityModel | None:
    """Fit on about TRAINING_ROWS labelled and POOL_ROWS unlabelled documents at most, none held out."""
    marks = (labels.where(F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min(F.col(label).cast("double")).alias("label")))
    rows = _rows(docs, doc_id, text, source, lang).where(~held_out(F.col("doc_id"), 4))
    known = bounded_sample(rows.join(marks, "doc_id"), "doc_id", TRAINING_ROWS)
    others = bounded_sample(rows.join(marks, "doc_id", "left_anti"), "doc_id", POOL_ROWS).withColumn("label", F.lit(-1.0))

    def measure(batches):
        for batch in batches:
            if len(batch):
                views = [x.astype(np.float32) for x in _views(batch)]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                    "text": [x.tobytes() for x in views[0]], "metadata": [x.tobytes() for x in views[1]]})

    found = (known.unionByName(others).mapInPandas(measure, "doc_id long, label double, text binary, metadata binary")
             .toPandas().sort_values(["doc_id", "label"]))
    if not len(found):
        return None
    both = [np.vstack([np.frombuffer(x, np.float32) for x in found[c]]).astype(float) for c in ("text", "metadata")]
    marked = found["label"].to_numpy() >= 0
    return co_train([x[marked] for x in both], found["label"].to_numpy()[marked], [x[~marked] for x in both])


def score(docs: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text",
          source: str = "source", lang: str = "lang") -> DataFrame:
    """Quality of every document by each view and by both; predicted is 1 from a score of 0.5.

    Null and empty texts, sources and languages are scored like any other
    value. Without a trained model every score is 0.5. Repeated rows are each
    returned.
    """

    def predict(batches):
        for batch in batches:
            if not len(batch):
                continue
            scores = model.scores(_views(batch)) if model else [np.full(len(batch), 0.5)] * 3
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "text_score": scores[0],
                                "metadata_score": scores[1], "score": scores[2],
                                "predicted": (scores[2] >= 0.5).astype(np.int32)})

    return (_rows(docs, doc_id, text, source, lang).withColumn("held_out", held_out(F.col("doc_id"), 4))
            .mapInPandas(predict, SCORES))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))
