"""Periodic runs against a search that tries every period. All texts are made up."""

import random

from crimpstat.llm.periodic_runs import find_runs


def plain_runs(words, least=12):
    """Every stretch that a period cannot prolong; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(7)
    texts = [None, "", " \n", "a", "a " * 12, "a " * 11, "a b " * 6 + "a", "a b " * 20, "x " * 5000, "a a b " * 700 + "a a a",
             "one two three four five six one two three four five six", "é ß " * 9 + "\x1f é ß"]
    for _ in range(250):
        text = [draw.choice("ab" if draw.random() < 0.5 else "abcdef") for _ in range(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            part = [draw.choice("abc") for _ in range(draw.randint(1, 9))]
            text += part * draw.randint(1, 6) + part[:draw.randint(0, len(part))]
        texts.append(draw.choice([" ", "\n", "  "]).join(text))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(2**60 + i if i else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for together in (docs.repartition(3), docs.where("length(text) < 400").coalesce(1)):
        got = together.join(docs.select("doc_id"), "doc_id", "left_semi").count()
        rows = {(r["doc_id"] or 2**60) - 2**60: r for r in find_runs(together).collect()}
        assert len(rows) >= got
        for i, row in rows.items():
            words = (texts[i] or "").encode().split()
            runs = plain_runs(words)
            assert [tuple(r) for r in row["runs"]] == runs, texts[i]
            dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
            assert row["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def test_copies_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "pay now " * 30)] * 3, "doc_id long, text string")
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(docs).collect()] == [(1, [(0, 60, 2)], "pay now")] * 3
    assert find_runs(docs.limit(0)).count() == 0
