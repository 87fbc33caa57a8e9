"""Finds short license notices in texts, also with a few letters wrong, missing or added.

Texts and notices are compared as lower-case words with one space between. A
notice that may have ``k`` wrong letters is cut into ``k + 1`` pieces: however
the errors fall, one piece is left whole. An exact search for the pieces finds
the few places worth a look, and a bounded-error match there decides and gives
the span. Words that tell licenses apart must be right to the letter, so
"under the bit license" is no MIT notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import read_table


class Notice(NamedTuple):
    """A phrase that names a license; ``errors`` letters may differ, but not in the words of ``core``."""
    label: str
    phrase: str
    errors: int = 0
    core: str = ""


#: The phrases that are looked for to the letter, then notices that tolerate errors.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = PHRASES + (
    Notice("mit", "released under the mit license", 3, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 8),
    Notice("apache-2", "licensed under the apache license version 2", 4, "apache 2"),
    Notice("gpl", "licensed under the gnu general public license", 4, "gnu general"),
    Notice("gpl", "under the terms of the gnu general public license", 4, "gnu general"),
    Notice("lgpl", "gnu lesser general public license", 3, "lesser"),
    Notice("agpl", "gnu affero general public license", 3, "affero"),
    Notice("mpl-2", "mozilla public license version 2", 3, "mozilla 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("cc-by-nc", "licensed under cc by nc", 2, "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4, "creative"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3, "creative"),
    Notice("all-rights-reserved", "all rights reserved", 1, "all"),
)

#: A-Z in lower case; all ASCII characters but letters and digits part words.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class NoticeFinder:
    def __init__(self, notices):
        import regex

        self.notices = []
        pieces: dict[bytes, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            phrase = f" {notice.phrase} ".encode()
            n = notice.errors + 1
            cuts = [len(phrase) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(phrase[a:b], []).append((number, a))
            fuzzy = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(phrase.strip(), literal_spaces=True), notice.errors))
            self.notices.append((phrase, notice, fuzzy, [f" {w} ".encode() for w in notice.core.split()]))
        self.pieces = list(pieces.items())

    def _verified(self, text: bytes, number: int, start: int) -> tuple[int, int, int] | None:
        """Start, end and errors of the notice where its first letter is expected near ``start``."""
        phrase, notice, fuzzy, core = self.notices[number]
        if text.startswith(phrase, max(start, 0)) and start >= 0:
            return start + 1, start + len(phrase) - 1, 0
        if not notice.errors:
            return None
        begin = max(0, start - notice.errors)
        found = fuzzy.search(text, begin, start + len(phrase) + notice.errors)
        if not found:
            return None
        # Whole words around the match; its own words must hold the core.
        a, b = text.rfind(b" ", 0, found.start() + 1) + 1, text.find(b" ", found.end())
        span = text[a - 1:b + 1]
        return (a, b, sum(found.fuzzy_counts)) if all(w in span for w in core) else None

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """Word count, and (label, first word, words, errors, phrase number) of each notice."""
        words = (text or "").encode().translate(TO_WORDS).split()
        data = b" %s " % b" ".join(words)
        places: dict[tuple[int, int], int] = {}
        for piece, uses in self.pieces:
            at = data.find(piece)
            while at >= 0:
                for number, offset in uses:
                    if found := self._verified(data, number, at - offset):
                        a, b, errors = found
                        places[number, a, b] = errors
                at = data.find(piece, at + 1)
        found, last = [], {}
        for (number, a, b), errors in sorted(places.items(), key=lambda p: (p[0][0], p[1], p[0][1])):
            # Spans of one notice that overlap are one place, the one with the fewest errors.
            if errors and any(a < end and begin < b for begin, end in last.get(number, ())):
                continue
            last.setdefault(number, []).append((a, b))
            found.append((self.notices[number][1].label, data.count(b" ", 0, a) - 1, data.count(b" ", a, b) + 1, errors, number))
        return len(words), sorted(found, key=lambda f: (f[1], f[4]))


def find_notices(docs: DataFrame, notices=NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of words and its license notices.

    A notice has its label, first word (counted from 0), number of words,
    number of wrong letters, and its position in ``notices``.

    Null and empty texts have no words. Repeated rows are each returned, null
    ids stay null, other columns are ignored; an empty table gives no rows.
    """
    notices = tuple(notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            found = [finder.find(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found], "notices": [
                [dict(zip(("label", "word", "words", "errors", "notice"), f)) for f in places] for _, places in found]})

    # Ids travel as text, as pandas would round large whole numbers beside a null.
    kind = docs.schema[doc_id].dataType
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(scan, "doc_id string, n_words long, notices array<struct<"
                            "label: string, word: long, words: long, errors: int, notice: int>>").withColumn(
        "doc_id", F.col("doc_id").cast(kind))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents: exact phrases with their places, and labels of inexact ones too.

    ``score`` is the share of right letters in the best notice, 0 without any.
    """
    exact = F.filter("notices", lambda p: p.notice < len(PHRASES))
    starts = F.transform("exact", lambda p: p.word)
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    lengths = F.array(*[F.lit(len(n.phrase)) for n in NOTICES])
    rightness = F.transform("notices", lambda p: 1.0 - p.errors / F.get(lengths, p.notice))
    return find_notices(read_table(spark, data_dir, "documents")).withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names("exact").alias("base_labels"), names("notices").alias("labels"),
        F.coalesce(F.array_max(rightness), F.lit(0.0)).alias("score"))
