"""Find benchmark passages in training documents with a positional inverted index.

Each benchmark window is looked up by its two rarest terms, which a count over
all documents finds. The index holds one posting (term, document, position) for
every occurrence of such a term. The two posting lists of a window, shifted by
the terms' offsets in it, meet where the phrase may start. Lists that meet exactly are compared with the
document's words. Lists that meet within a few words are proximity matches.

A window of which any term is missing from the corpus is never looked up, and
frequent terms are looked up only where a window has nothing rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.llm.common import lookup, read_table, saved
from crimpstat.llm.expressions import covered, let, lower_ascii, split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10


def phrase_words(text: Column) -> Column:
    """Words of digits, ASCII letters in lower case and all other characters beyond ASCII."""
    return split_words(lower_ascii(text), SEPARATORS)


def document_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def postings(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (term, doc_key, pos) of ``terms`` in all documents."""
    words = docs.select(document_key(doc_id, text).alias("doc_key"),
                        F.posexplode(phrase_words(F.col(text))).alias("pos", "word"))
    return words.select(F.xxhash64("word").alias("term"), "doc_key", "pos").join(lookup(terms), "term")


def windows_of(items: DataFrame, frequency: DataFrame) -> DataFrame:
    """Every distinct benchmark window with its phrase, its items and its two rarest terms.

    Windows with a term of frequency 0 are left out.
    """
    placed = items.select("item_id", F.posexplode("words").alias("pos", "word")).withColumn("term", F.xxhash64("word"))
    rated = (placed.join(frequency, "term", "left")
             .groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct(
                 "pos", F.coalesce("n", F.lit(0)).alias("n"), "term", "word"))).alias("terms")))
    length = F.least(F.lit(WINDOW), F.size("terms"))
    each = F.transform(F.sequence(F.lit(0), F.size("terms") - length), lambda at: let(
        F.slice("terms", at + 1, length), lambda own: let(
            F.sort_array(F.transform(own, lambda t: F.struct(t.n, t.pos - at, t.term))), lambda by_n: F.struct(
                F.array_join(F.transform(own, lambda t: t.word), " ").alias("phrase"),
                F.size(own).alias("length"), by_n[0].alias("rare"), F.get(by_n, F.lit(1)).alias("next")))))
    one = saved(rated, "benchmark-terms").select("item_id", F.explode(each).alias("w"))
    return (one.where(F.col("w.rare.n") > 0).groupBy("w.phrase")
            .agg(F.first("w.length").alias("length"), F.first("w.rare").alias("rare"), F.first("w.next").alias("next"),
                 F.collect_set("item_id").alias("items"))
            .withColumn("window", F.xxhash64("phrase")))


def meetings(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Where the shifted lists of a window's two rarest terms meet: exactly, or within ``slop`` words."""
    probe = lambda field, which: windows.where(F.col(field).isNotNull()).select(
        F.col(f"{field}.term").alias("term"), "window", F.col(f"{field}.col2").alias("shift"),
        F.lit(which).alias("which"), F.col("next").isNull().alias("alone"))
    probes = saved(probe("rare", 0).unionByName(probe("next", 1)), "probes")
    starts = index.join(lookup(probes), "term").select(
        "doc_key", "window", (F.col("pos") - F.col("shift")).alias("at"), "which", "alone").distinct()
    order = Window.partitionBy("doc_key", "window").orderBy("at", "which")
    gap = F.when(F.lag("which").over(order) != F.col("which"), F.col("at") - F.lag("at").over(order))
    return (starts.withColumn("gap", F.when(F.col("alone"), 0).otherwise(gap))
            .where(F.col("gap") <= slop).select("doc_key", "window", "at", "gap"))


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", slop: int = 3) -> DataFrame:
    """One row per document with the benchmark passages found in it.

    Columns: doc_id, doc_key, n_words, spans (start and length of every exact
    window, in words), items (ids with an exact window, sorted as strings), near
    (how many windows have their two rarest terms within ``slop`` words of
    their places, but no exact match there).

    Documents and items without words match nothing. Repeated rows are each
    returned. Empty tables and clashing or extra columns are fine.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"),
                             phrase_words(F.col(item_text)).alias("words")).where(F.size("words") > 0).distinct()
    items = saved(items.groupBy("words").agg(F.collect_set("item_id").alias("ids"))
                  .select(F.xxhash64("words").alias("item_id"), "ids", "words"), "benchmark-items")
    terms = items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    frequency = postings(docs, saved(terms, "benchmark-vocabulary"), doc_id, text).groupBy("term").agg(F.count("*").alias("n"))
    windows = saved(windows_of(items, saved(frequency, "term-frequency")), "benchmark-windows")
    rarest = windows.select(F.explode(F.array("rare.term", "next.term")).alias("term")).where("term is not null").distinct()
    index = saved(postings(docs, saved(rarest, "rarest-terms"), doc_id, text), "postings")
    found = meetings(index, windows, slop).join(lookup(windows.select("window", "phrase", "length")), "window")
    by_doc = found.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.when(F.col("gap") == 0, F.struct(
            F.col("at").cast("long").alias("start"), F.col("length").cast("long").alias("length"), "phrase", "window"))))
        .alias("candidates"), F.collect_set("window").alias("met"))
    exact = let(phrase_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.filter(F.coalesce(F.col("candidates"), F.array()), lambda c: (c.start >= 0) & (
            F.array_join(F.slice(words, F.greatest(c.start, F.lit(0)).cast("int") + 1, c.length.cast("int")), " ") == c.phrase)).alias("spans")))
    checked = saved(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), document_key(doc_id, text).alias("doc_key"))
        .join(by_doc, "doc_key", "left").select("doc_id", "doc_key", exact.alias("e"), "met")
        .select("doc_id", "doc_key", F.coalesce(F.size(F.array_except("met", F.transform("e.spans", lambda s: s.window))), F.lit(0)).cast("long").alias("near"),
                F.col("e.n_words").alias("n_words"), F.transform(
            "e.spans", lambda s: F.struct(s.start.alias("start"), s.length.alias("length"), s.window.alias("window"))).alias("spans")),
        "passages")
    ids = windows.select("window", F.explode("items").alias("item_id")).join(items.select("item_id", "ids"), "item_id")
    hit = (checked.select("doc_key", F.explode("spans.window").alias("window")).distinct()
           .join(ids, "window").select("doc_key", F.explode("ids").alias("id"))
           .groupBy("doc_key").agg(F.sort_array(F.collect_set("id")).alias("items")))
    return checked.join(hit, "doc_key", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside 10-word benchmark windows, and from which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = covered(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.col("near").alias("n_near"))
