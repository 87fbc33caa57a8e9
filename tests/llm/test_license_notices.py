"""License notices against a plain word search and hand-made misspellings. All texts are made up."""

import random
import re

from crimpstat.llm.license_notices import NOTICES, PHRASES, document_licenses, find_notices


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, p.label) for p in PHRASES for i in range(len(words)) if words[i:i + len(p.phrase.split())] == p.phrase.split()]
    return len(words), sorted(places)


def run(spark, texts):
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string").repartition(3)
    return {r["doc_id"] or 0: r for r in find_notices(docs).collect()}


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(3)
    texts = ["", None, "Under THE\nMIT-License", "under the mit licenses", "xunder the mit license", "CC-BY-NC cc by nc",
             "cc by cc by nc by nc", "Kunder the mit licenseé", "Apache License, Version 2.0",
             "under the under the mit license under the mit license", "word " * 30000 + "under the mit license"]
    parts = ["under", "the", "mit", "license", "cc", "by", "nc", "apache", "version", "2", "ä", "Cc", "under the mit license"]
    texts += [draw.choice([" ", "-"]).join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(300)]
    got = run(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        exact = [(p["word"], p["label"]) for p in got[i]["notices"] if p["notice"] < len(PHRASES)]
        assert (got[i]["n_words"], sorted(exact)) == plain(text), repr(text)


def test_misspelt_notices(spark):
    long_ones = [n for n in NOTICES if n.errors >= 3]
    draw, texts, want = random.Random(4), ["nothing here"], [None]
    for notice in long_ones * 6:
        letters = list(notice.phrase)
        core = {i for w in notice.core.split() for m in re.finditer(rf"\b{w}\b", notice.phrase) for i in range(m.start() - 1, m.end() + 1)}
        free = [i for i in range(len(letters)) if i not in core and letters[i] != " "]
        for i in draw.sample(free, notice.errors):
            letters[i] = draw.choice(["", "q", letters[i] + "q"])
        texts.append("some words before, " + "".join(letters) + ". And after")
        want.append(notice.label)
    got = run(spark, texts)
    assert not got[0]["notices"]
    for i, label in enumerate(want[1:], 1):
        assert label in {p["label"] for p in got[i]["notices"]}, texts[i]


def test_words_that_tell_licenses_apart_must_be_right(spark):
    got = run(spark, ["Released under the bit license.", "Released under the MIT licence.", "call rights reserves",
                      "licensed under the gnu generic public license"])
    assert [[p["label"] for p in got[i]["notices"]] for i in range(4)] == [[], ["mit"], [], []]
    assert (got[1]["notices"][0]["word"], got[1]["notices"][0]["words"], got[1]["notices"][0]["errors"]) == (0, 5, 1)


def test_query_and_empty_table(spark, small_dir):
    rows = document_licenses(spark, small_dir).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    for r in rows:
        n, places = plain(docs[r["doc_id"]])
        assert (r["n_words"], r["n_base"]) == (n, len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places})) and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
