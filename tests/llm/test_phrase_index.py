"""Benchmark passages against a plain search over made-up texts."""

import random
import re

from pyspark.sql import functions as F

from crimpstat.llm.expressions import covered
from crimpstat.llm.phrase_index import find_passages


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items):
    words, hit, ids = words_of(text), set(), set()
    for key, item in items:
        own = words_of(item)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(str(key))
    return len(words), len(hit), sorted(ids)


def run(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, phrase string, n int")
    bench = spark.createDataFrame([(k, t, 5) for k, t in items], "item_id int, text string, window int")
    rows = find_passages(docs, bench).withColumn("n_hit", covered(F.col("spans"))).collect()
    return {r["doc_id"]: r for r in rows}, len(rows)


def test_matches_a_plain_search(spark):
    draw = random.Random(2)
    some = lambda n, of="abcdé": " ".join(draw.choice(of) for _ in range(n))
    items = [(i, some(draw.randint(8, 25))) for i in range(12)]
    items += [(20, "a B"), (21, "é"), (22, None), (23, "..."), (24, items[0][1]), (24, items[0][1]), (25, "not there at all"),
              (26, "a a a a a a a a a a a a")]
    texts = [None, "", "!", "É é-é", "A b a,B", "a " * 400]
    texts += [some(draw.randint(1, 80)) for _ in range(40)]
    texts += [some(5) + ", " + items[draw.randrange(12)][1].upper().replace("É", "é") + "! " + some(9) for _ in range(30)]
    got, n = run(spark, texts, items)
    assert n == len(texts)
    for i, text in enumerate(texts):
        want = plain(text, items)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == want, (text, want)


def test_proximity_matches(spark):
    item = "one two three four five six seven eight nine ten"
    got, _ = run(spark, [item, item.replace("two", "and two"), "ten one", item.replace("three", "3")], [(1, item)])
    assert [got[i]["n_hit"] for i in range(4)] == [10, 0, 0, 0]
    assert got[0]["near"] == 0 and got[1]["near"] == 1 and got[2]["near"] == 0


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")])[1] == 0
    got, n = run(spark, ["a b"], [])
    assert n == 1 and got[0]["n_hit"] == 0 and got[0]["items"] == []
