"""Prepare the documents table for training: five stages, each a table of its own.

Unreadable languages, near duplicates and documents that hold benchmark
passages go, personal data is masked, and what is left is packed into
sequences. Each stage reads only what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm import languages, near_duplicates, packing, phrase_index, private_data
from crimpstat.llm.common import read_table, saved, without


#: Documents that a Python worker takes at a time. Whole texts are long, and workers live through all stages.
DOCUMENTS_AT_A_TIME = 1000
#: Words whose token ids a worker remembers, beside what earlier stages left in its executor.
KEPT_WORDS = 200_000


def in_small_batches(docs: DataFrame) -> DataFrame:
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_A_TIME)
    return docs


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter and texts that fit none of the known languages.

    If no document names its language, none is known and all texts with a letter stay.
    """
    found = languages.identify(in_small_batches(docs), languages.train(docs))
    return without(docs, found.where("not fits").select("row_key"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    return near_duplicates.one_of_each(in_small_batches(docs))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = phrase_index.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.where(F.size("spans") > 0).select("doc_key"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that would reveal it."""
    masked = private_data.sanitise(in_small_batches(docs), private_data.find_private_data(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return packing.pack(in_small_batches(docs), kept_words=KEPT_WORDS)


STAGES = [
    ("language identification", identified_languages),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written table of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
