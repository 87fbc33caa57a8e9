"""The similarity join against all pairs of made-up texts."""

import random

from crimpstat.llm import near_duplicates


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [runs(t) for _, t in rows]
    links = {i: [j for j in range(len(rows)) if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9] for i in range(len(rows))}
    out = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := [j for j in links[todo.pop()] if j not in seen])
            seen.update(new)
        out[rows[i][0]] = (min(rows[j][0] for j in seen), len(links[i]))
    return out


def texts(draw):
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    base = [[word() for _ in range(draw.randint(3, 120))] for _ in range(25)]
    out = [None, "", " \n", "one two", "One  two", "one two three", "same", "same"]
    for words in base:
        for _ in range(draw.randint(1, 9)):
            own = list(words)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = word()
            out.append(" ".join(own))
    return out


def test_links_match_all_pairs(spark, monkeypatch):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts(random.Random(6)))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, root string").repartition(3)
    want = brute(rows)
    for block in (1000, 4):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.join_similar(docs).collect()}
        assert got == want


def test_empty_table(spark):
    assert near_duplicates.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
