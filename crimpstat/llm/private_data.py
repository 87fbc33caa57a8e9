"""Find personal data and the words that would still reveal it.

Patterns find e-mail addresses, network addresses, card and phone numbers.
Masking these alone can leave words in the same text that point to the same
person just as well. How strongly a word reveals an entity is estimated from the
corpus: their pointwise mutual information, as a share of the information that
the entity itself carries. Words above one limit are generalised, above a
higher one removed.

Every long text holds words that no other text has, and most of them say nothing
about an entity that happens to stand there. So a word must also meet an entity
more often than chance explains: in several texts of the entity, or right beside
it. Addresses of one mailbox name or of one domain count as an entity too, so that
a person's or a company's name is seen in several texts.

Copies of one text count once, so that a text that was copied often is no
evidence by itself. Word counts cover all documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import lookup, read_table, saved

KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "general", "removed"
#: Texts that are taken to hold a word besides those counted, with the entity as often as any text has it.
UNSEEN = 0.5
GENERALISE_AT, REMOVE_AT = 0.9, 0.95
#: Words on either side of an entity that count as beside it.
BESIDE = 2
#: Words of an entity's texts that may meet it as often by chance; links that more would reach are no evidence.
CHANCE_WORDS = 0.5
FOUND = ("doc_id long, row_key long, text_key long, spans array<struct<start:int,end:int,kind:string>>, "
         "entities array<string>, words array<struct<term:string,start:int,end:int,beside:boolean>>")
TERM = r"[^\W\d_]{3,}"


def _emails(text: str):
    """Spans of addresses, found from each @ so that long words cost no repeated scans."""
    local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
    domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    end, at = 0, text.find("@")
    while at >= 0:
        if match := domain.match(text, at):
            start = at
            while start > end and text[start - 1] in local:
                start -= 1
            if start < at:
                end = match.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data as (start, end, kind) by start, then kind; per kind, no two overlap."""
    found = [(*s, "email") for s in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        for m in re.finditer(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
                if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                    found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def words_outside(text: str, spans) -> list[tuple[str, int, int, bool]]:
    """All words of a text that overlap no entity, and whether they stand beside one."""
    out, i, reach = [], 0, 0
    for m in re.finditer(TERM, text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][1])
            i += 1
        if m.start() >= reach:
            out.append((m[0].lower(), *m.span()))
    starts, beside = [w[1] for w in out], set()
    for span in spans:
        at = bisect_left(starts, span[0])
        beside.update(range(at - BESIDE, at + BESIDE))
    return [(*w, i in beside) for i, w in enumerate(out)]


def entities_of(text: str, spans) -> list[str]:
    """The distinct entities of a text; an address also stands for its mailbox name and its domain."""
    found = set()
    for a, b, kind in spans:
        value = text[a:b].lower()
        found.add(f"{kind}:{value}")
        if kind == "email":
            name, domain = value.split("@")
            found |= {f"{name}@", f"@{domain}"}
    return sorted(found)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pattern spans, and all other words of texts that have any, one row per document, written once."""

    def search(batches):
        for batch in batches:
            spans = [find_spans(t) if t else [] for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"], "text_key": batch["text_key"],
                "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans],
                "entities": [entities_of(t, s) for t, s in zip(batch["text"], spans)],
                "words": [[dict(zip(("term", "start", "end", "beside"), w)) for w in words_outside(t, s)] if s else []
                          for t, s in zip(batch["text"], spans)]})

    return saved(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"),
                             F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
                 .mapInPandas(search, FOUND), "personal-data")


def word_counts(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """In how many distinct texts of all documents each word occurs; each of n copies counts as 1/n."""
    copies = saved(found.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    words = (docs.select(F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text")).join(lookup(copies), "text_key", "left")
             .select("copies", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term")))
    return (words.groupBy(F.xxhash64("term").alias("term_key"))
            .agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("n_term")))


def disclosure(n_both: Column, n_term: Column, n_entity: Column, n: int) -> Column:
    """Mutual information of a word and an entity, as a share of the entity's own.

    Most entities occur in one text only. ``UNSEEN`` lowers the share of words
    that were seen as rarely, the more so the fewer texts there are in all.
    """
    chance = n_entity / F.lit(float(max(1, n)))
    given = (n_both + UNSEEN * chance) / (F.greatest(n_term, n_both) + UNSEEN)
    return F.when(chance < 1, 1 - F.log2(given) / F.log2(chance))


def met_by_chance(n_both: Column, n_words: Column, n_entity: Column, n: int) -> Column:
    """How many of the ``n_words`` in an entity's texts would be in ``n_both`` of these texts by chance.

    A word that is in one of them anyway meets the entity again with the entity's own frequency. So for a
    single meeting this is all of the words.
    """
    return n_words * F.pow(n_entity / F.lit(float(max(1, n))), n_both - 1)


def revealing_terms(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """Words that reveal an entity in the same text: text_key, term_key, action.

    Their disclosure must reach a limit, and they must stand beside the entity
    or meet it more often than by chance.
    Entities that occur in the same texts have the same counts and are judged as one.
    """
    rows = found.where(F.size("spans") > 0)
    held = rows.select("text_key", F.size("words").alias("n_words"), F.explode("entities").alias("entity")).distinct()
    alike = held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.sum("n_words").alias("n_words"), *[
        f("text_key").alias(f.__name__) for f in (F.bit_xor, F.min, F.max)])
    units = saved(held.drop("n_words").join(alike, "entity").select(
        "text_key", "n_entity", "n_words", F.xxhash64("n_entity", "bit_xor", "min", "max").alias("unit")).distinct(), "entities")
    n = found.agg(F.count_distinct("text_key")).first()[0]
    words = (rows.select("text_key", F.explode("words").alias("w"))
             .groupBy("text_key", F.xxhash64("w.term").alias("term_key")).agg(F.max("w.beside").alias("beside")))
    # Words too frequent to reveal an entity, even if all its texts held them, need no counting of pairs.
    most = F.least("n_entity", "n_term")
    pairs = (words.join(word_counts(docs, found, text), "term_key").join(units, "text_key")
             .where(disclosure(most, F.col("n_term"), F.col("n_entity"), n) >= GENERALISE_AT)
             .groupBy("unit", "term_key", "n_entity", "n_words", "n_term")
             .agg(F.count("*").alias("n_both"), F.max("beside").alias("beside")))
    linked = F.col("beside") | (met_by_chance(F.col("n_both"), F.col("n_words"), F.col("n_entity"), n) <= CHANCE_WORDS)
    share = disclosure(F.col("n_both"), F.col("n_term"), F.col("n_entity"), n)
    revealing = pairs.withColumn("share", share).where((F.col("share") >= GENERALISE_AT) & linked).select(
        "unit", "term_key", F.when(F.col("share") >= REMOVE_AT, REMOVED).otherwise(GENERALISED).alias("action"))
    return saved(units.join(revealing, "unit").groupBy("text_key", "term_key").agg(F.max("action").alias("action")), "revealing-words")


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, row_key, base (pattern spans) and spans (with the revealing words).

    Null and empty texts have no spans. Repeated rows are each returned.
    """
    found = scan(docs, doc_id, text)
    added = (found.select("row_key", "text_key", F.explode("words").alias("w"))
             .select("row_key", "text_key", F.xxhash64("w.term").alias("term_key"), "w.start", "w.end")
             .join(lookup(revealing_terms(docs, found, text)), ["text_key", "term_key"])
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "end", F.col("action").alias("kind"))).alias("added")))
    return found.join(added, "row_key", "left").select("doc_id", "row_key", F.col("spans").alias("base"), in_order(
        F.concat("spans", F.coalesce("added", F.array().cast("array<struct<start:int,end:int,kind:string>>")))).alias("spans"))


def in_order(spans):
    """Spans by start, then kind as listed, added kinds last."""
    rank = F.create_map(*[x for i, k in enumerate((*KINDS, GENERALISED, REMOVED)) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s.start.alias("start"), rank[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))


def sanitise(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span replaced: entities by their kind, general words by [WORD], removed ones by nothing."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value, own):
            if value is None or own is None or not len(own):
                return value
            parts, end = [], 0
            for s in own:
                if s["start"] >= end:
                    name = {GENERALISED: "[WORD]", REMOVED: ""}.get(s["kind"], f"[{s['kind'].upper()}]")
                    parts += [value[end:s["start"]], name]
                end = max(end, s["end"])
            return "".join(parts) + value[end:]
        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = found.where(F.size("spans") > 0).select(F.col("row_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    keyed = docs.withColumn("_key", F.xxhash64(F.col(doc_id), F.col(text))).join(spans, "_key", "left")
    return keyed.withColumn(text, masked(F.col(text), F.col("_spans"))).select(docs.columns)


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, checksum and places of personal data in every document."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    counts = [of_kind(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
