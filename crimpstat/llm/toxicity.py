"""Toxicity scores by boosted trees over a few dense text features.

The features are how dense abusive words are, how near they stand to a second
person, and how much of a text is in capitals, punctuation or disguised
spelling. Abusive words are those of a short English list and those that the
labelled documents of any language use almost only where they are toxic. The
trees' scores are calibrated by isotonic regression on rows that the trees did
not see.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import bounded_sample, held_out, lookup, read_table, saved

#: English abuse, known without any labels; words of all languages are learned besides.
ABUSE = ("idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "scum", "trash", "garbage",
         "worthless", "pathetic", "disgusting", "clown", "clowns", "fool", "fools", "jerk", "creep", "freak",
         "filth", "vermin", "imbecile", "cretin", "bastard", "bitch", "asshole", "crap", "shit", "fuck", "fucking",
         "ugly", "retard", "retarded", "whore", "slut", "pig", "pigs", "coward", "liar")
SECOND_PERSON = ("you", "your", "yours", "youre", "yourself", "u", "ur")
#: Distinct toxic texts that must hold a learned word, and how many there must be for each clean one.
TOXIC_TEXTS, TOXIC_PER_CLEAN = 4, 4
NEAR = 5
FEATURES = ("abuse_share", "abuse_count", "distinct_abuse", "near_person", "capitals", "punctuation", "exclamation",
            "disguised", "disguised_share", "digits", "length")
#: Labelled documents that the trees are fitted on, and distinct labelled texts that words are learned from.
TRAINING_ROWS, WORD_TEXTS = 20_000, 50_000
THRESHOLD = 0.3


LETTERS, UPPER = bytes(range(97, 123)), bytes(range(65, 91))
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TO_WORDS = bytes.maketrans(UPPER + MARKS + b"0123456789", LETTERS + b" " * (len(MARKS) + 10))
UNDISGUISE = bytes.maketrans(UPPER + b"013457@$!|", LETTERS + b"oieastasii")


def text_features(text: str | None, abuse: frozenset, person: frozenset) -> tuple[float, ...]:
    """The features of one whole text, in the order of FEATURES."""
    data = (text or "").encode()
    size = max(1, len(data))
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    words = data.translate(TO_WORDS).split()
    at = [i for i, w in enumerate(words) if w in abuse]
    near = sum(not person.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    plain = sum(w in abuse for w in data.translate(UNDISGUISE, b".-_*'\",;:?()").split())
    hidden = max(0, plain - len(at))
    n = max(1, len(words))
    return (len(at) / n, float(min(len(at), 50)), float(len({words[i] for i in at})), near / n, share(UPPER), share(MARKS),
            share(b"!"), float(min(hidden, 50)), hidden / n, share(b"0123456789"), float(min(n, 100_000)))


def toxic_words(docs: DataFrame, marks: DataFrame, doc_id: str, text: str, limit: int = WORD_TEXTS) -> list[str]:
    """Words that occur almost only in toxic texts, from about ``limit`` labelled texts at most; equal texts count once.

    That also bounds the list, as each word must be in ``TOXIC_TEXTS`` of these texts. Only the packed distinct
    words of a text are shuffled, never the text.
    """

    def pack(batches):
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"], "words": [
                zlib.compress(b" ".join(sorted(set(t.encode().translate(TO_WORDS).split())))) for t in batch["text"]]})

    def unpack(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "words": [
                zlib.decompress(w).decode().split(" ") for w in batch["words"]]})

    rows = (docs.where(F.col(text).isNotNull() & ~held_out(F.col(doc_id), 4))
            .select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text")))
    labels = rows.select("doc_id", "text_key").join(marks, "doc_id").groupBy("text_key").agg(F.max("label").alias("label"))
    labels = saved(bounded_sample(saved(labels, "labelled-texts"), "text_key", limit), "word-texts")
    packed = rows.select("text_key", "text").join(lookup(labels.select("text_key")), "text_key").mapInPandas(pack, "text_key long, words binary")
    texts = packed.groupBy("text_key").agg(F.first("words").alias("words")).join(labels, "text_key")
    counts = (texts.select("label", "words").mapInPandas(unpack, "label double, words array<string>")
              .select("label", F.explode("words").alias("word")).where("word != ''")
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    found = counts.where((F.col("toxic") >= TOXIC_TEXTS) & (F.col("toxic") >= TOXIC_PER_CLEAN * F.col("clean")))
    return sorted(r["word"] for r in found.select("word").collect())


def with_features(docs: DataFrame, doc_id: str, text: str, abuse=ABUSE, person=SECOND_PERSON) -> DataFrame:
    abusive, addressed = (frozenset(w.encode() for w in words) for words in (abuse, person))

    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [
                text_features(t, abusive, addressed) for t in batch["text"]]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(measure, "doc_id long, features array<double>")


def score(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", limit: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every document: held_out, score (0 to 1) and predicted (score of 0.3 or more).

    Both words and trees are learned from bounded samples of the labelled
    documents that are not held out, the trees from about ``limit``. Null labels are ignored; null and empty texts are scored as texts
    without words. If the labels hold one class only, its share is the score
    of all. Repeated rows are each returned.
    """
    marks = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), 4))
             .groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("label")))
    abuse = (*ABUSE, *toxic_words(docs, marks, doc_id, text))
    features = saved(with_features(docs, doc_id, text, abuse), "toxicity-features")
    known = saved(bounded_sample(features.join(marks, "doc_id"), "doc_id", limit)
                  .select("doc_id", "label", array_to_vector("features").alias("features")).coalesce(2), "toxicity-training")
    seen = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    out = features.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"),
                          array_to_vector("features").alias("features"))
    if len(seen) < 2 or min(seen.values()) < 10:
        constant = seen.get(1.0, 0) / max(1, sum(seen.values()))
        scored = out.withColumn("score", F.lit(float(constant)))
    else:
        calibration = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
        trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=1,
                              minInstancesPerNode=5).fit(known.where(~calibration))
        raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
        steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="fitted").fit(
            raw(known.where(calibration)).select("raw", "label"))
        # A small part of the trees' own score orders texts within one step.
        scored = steps.transform(raw(out)).withColumn(
            "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("fitted") + 0.02 * F.col("raw"))))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
