"""Quality rules from words and from lines that many documents of a host repeat.

Lines are compared by a hash of their trimmed text with A-Z in lower case. A line found in more than a share of a host's distinct texts is taken
for boilerplate and removed. A document that keeps too little of its text is
rejected, as are documents that fail the rules on their own words.

Counts run over all documents. A line that a third of all documents hold is
added up before the shuffle, and joined back as one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import lookup, read_table, saved
from crimpstat.llm.expressions import let, lower_ascii, split_words, total

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column as a generated row of one, so that its many later uses share one computation."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def window_hashes(words: Column) -> Column:
    """Hashes of all runs of five word hashes, built from runs of two and four."""
    n = F.size(words)
    joined = lambda a, b, shift: F.zip_with(a, F.slice(b, shift + 1, n), lambda x, y: F.xxhash64(x, y))
    runs = let(joined(words, words, 1), lambda two: joined(joined(two, two, 2), words, 4))
    return F.slice(runs, 1, F.greatest(n - WINDOW + 1, F.lit(0)))  # the last ones are short


def repeated_words(found: Column) -> Column:
    """Words inside any 5-word window that the document holds at least twice."""
    n = F.size(found)
    placed = F.sort_array(F.zip_with(found, F.sequence(F.lit(1), n), lambda h, p: F.struct(h.alias("h"), p.alias("p"))))
    covered = let(placed, lambda s: let(
        F.zip_with(s, F.slice(s, 2, n), lambda a, b: F.coalesce(a.h == b.h, F.lit(False))),
        lambda same: let(
            F.sort_array(F.filter(F.zip_with(
                F.zip_with(s, same, lambda a, e: F.struct(a.p.alias("p"), e.alias("e"))),
                F.concat(F.array(F.lit(False)), same),
                lambda a, before: F.when(a.e | before, a.p)), lambda p: p.isNotNull())),
            lambda at: total(F.zip_with(at, F.slice(at, 2, n), lambda a, b: F.least(
                F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))).cast("array<long>")))))
    return F.when(F.size(F.array_distinct(found)) == n, F.lit(0).cast("long")).otherwise(covered)


def text_measures(docs: DataFrame, text: str) -> DataFrame:
    """Add the word and line counts of a text column."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = _with(docs, "_words", split_words(whole, SPACE))
    counted = _with(counted, "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    counted = _with(counted, "_runs", window_hashes(F.col("_hashes")))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_runs"))}).drop("_words", "_hashes", "_runs")


def line_hashes(text: Column) -> Column:
    """Per line of ``text`` its normalised hash and its length; null hash for blank lines."""
    return F.transform(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n"), lambda line: let(
        F.trim(line), lambda plain: F.struct(F.when(plain != "", F.xxhash64(plain)).alias("hash"),
                                             F.length(line).cast("long").alias("length"))))


def row_key(doc_id: str, text: str, host: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(host).cast("string"), F.lit("")), F.col(text))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          max_documents: int = 5, least_left: float = 0.3, max_share: float = 0.05) -> DataFrame:
    """Measures and verdict of every document, with the hashes of its frequent lines.

    A line is removed if more than ``max_share`` of a host's documents hold it,
    and more than ``max_documents``; documents with equal texts count as one.
    ``least_left`` is the share of characters a document must keep.
    ``base_failed`` marks fewer than 10 words, or over 20 % repeated words.

    Null and empty texts have no words and fail. Documents without a host form
    one host. Repeated rows are each returned. Other columns are ignored; an
    empty table gives no rows.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), row_key(doc_id, text, host).alias("row_key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    measured = saved(text_measures(rows, "text").withColumn("lines", line_hashes(F.col("text"))).drop("text"),
                     "line-measures")
    distinct = F.array_distinct(F.filter(F.transform("lines", lambda s: s.hash), lambda h: h.isNotNull()))
    lines = measured.select("host", "row_key", F.explode(distinct).alias("hash"))
    texts = measured.select("host", "text_key", distinct.alias("hashes")).distinct()
    # Hosts with fewer texts are held to max_documents alone.
    large = saved(texts.groupBy("host").agg((max_share * F.count("*")).alias("limit"))
                  .where(F.col("limit") > max_documents), "large-hosts")
    frequent = (texts.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("documents"))
                .where(F.col("documents") > max_documents).join(lookup(large), "host", "left")
                .where(F.col("documents") > F.coalesce("limit", F.lit(0.0))).select("host", "hash"))
    removed = (lines.join(frequent, ["host", "hash"]).groupBy("row_key")
               .agg(F.collect_set("hash").alias("frequent")))
    gone = total(F.transform(F.filter("lines", lambda s: F.array_contains("frequent", s.hash)), lambda s: s.length))
    size = total(F.transform("lines", lambda s: s.length))
    judged = measured.join(removed, "row_key", "left").select(
        "*",
        F.when(F.col("frequent").isNull(), 1.0)
        .otherwise((size - gone) / F.greatest(size, F.lit(1))).alias("share_left"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & (F.col("share_left") >= least_left)})


def clean(docs: DataFrame, judged: DataFrame, doc_id: str = "doc_id", text: str = "text",
          host: str = "source") -> DataFrame:
    """The kept documents without their frequent lines, with all columns of ``docs``."""
    verdict = judged.where("kept").select(F.col("row_key").alias("_key"), F.col("frequent").alias("_frequent")).dropDuplicates(["_key"])
    left = F.array_join(F.transform(F.filter(
        F.arrays_zip(F.split(F.col(text), "\n").alias("line"), line_hashes(F.col(text)).alias("key")),
        lambda z: ~F.coalesce(F.array_contains("_frequent", z.key.hash), F.lit(False))), lambda z: z.line), "\n")
    return (docs.withColumn("_key", row_key(doc_id, text, host)).join(verdict, "_key")
            .withColumn(text, F.when(F.col("_frequent").isNull(), F.col(text)).otherwise(left)).select(docs.columns))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of all documents, and which of them the rules keep."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "share_left")
