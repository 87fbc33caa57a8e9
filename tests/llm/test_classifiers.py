"""Language, toxicity and quality models by their accuracy on held-out, made-up documents."""

import random
import zlib

import numpy as np
import pytest

from crimpstat.llm import cotraining, languages, toxicity
from crimpstat.llm.common import bounded_sample

DOCS = "doc_id long, text string, lang string, source string, label int, score string"
SYLLABLES = {"xx": ["ka", "mo", "ri", "tu"], "yy": ["ßen", "äu", "cht", "ung"], "zz": ["lle", "ión", "ñ", "que"]}


def held(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts in three invented languages; a third insults the reader, a fifth is junk."""
    draw = random.Random(9)
    docs, labels = [], []
    for i in range(600):
        lang = draw.choice(sorted(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(8, 60))]
        toxic, junk = i % 3 == 0, i % 5 == 0
        if toxic:
            words[3:3] = ["you", "stupid", "idiot"]
        if junk:
            words = [w.upper() + "###" for w in words]
        docs.append((i, " ".join(words), lang, f"site{i % 4}", 1, "x"))
        labels.append((i, int(not junk), int(toxic)))
    odd = [(1000, None, None, None), (1001, "", "xx", ""), (1002, "12 .. 34", "xx", None), (1003, "ka" * 50_000, "xx", "s"), (0, *docs[0][1:4])]
    docs += [(*o, None, None) for o in odd]
    return (spark.createDataFrame(docs, DOCS).repartition(4).cache(),
            spark.createDataFrame([*labels, (5, None, None), (9999, 1, 1)], "doc_id long, quality int, toxic int"), docs)


def test_languages(corpus):
    docs, _, rows = corpus
    got = languages.identify(docs, languages.train(docs)).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["score"] == 0 for i in (1000, 1001, 1002))
    tested = [r for r in rows if r[0] < 600 and held(r[0])]
    assert all(by_id[r[0]]["held_out"] for r in tested)
    assert np.mean([by_id[r[0]]["lang_pred"] == r[2] for r in tested]) > 0.97


def test_every_language_is_learned_from_few_rows_of_a_large_table(spark):
    draw = random.Random(5)
    sizes = {"xx": 3000, "yy": 400, "zz": 12}
    rows = [(i, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(20)), lang)
            for lang, n in sizes.items() for i in range(n)] + [(7, "ka mo", "xx")] * 2000
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = {r["lang"]: r["count"] for r in bounded_sample(docs, ["doc_id", "text"], 300, by="lang").groupBy("lang").count().collect()}
    assert got["zz"] == 12 and 60 < got["yy"] < 140 and 30 < got["xx"] < 140
    assert 250 < bounded_sample(docs.where("lang != 'xx' or text != 'ka mo'"), ["doc_id", "text"], 300).count() < 350


def test_texts_in_letters_of_no_language_do_not_fit(corpus):
    docs, _, _ = corpus
    model = languages.train(docs)
    other = docs.sparkSession.createDataFrame([(1, "мама мыла раму"), (2, "天地玄黃 宇宙洪荒"), (3, "katu mori 天")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identify(other, model).collect()}
    assert [got[i]["fits"] for i in (1, 2, 3)] == [False, False, True]
    assert all(r["lang_pred"] in SYLLABLES for r in got.values())


def test_codewords_differ():
    for n in (1, 2, 3, 5, 12, 40):
        codes = languages.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_toxicity(corpus):
    docs, labels, rows = corpus
    got = toxicity.score(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    tested = [r for r in got if r["held_out"] and r["doc_id"] < 600]
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in tested]) > 0.95


def test_toxic_words_of_any_language(spark):
    """The insults are made up for the test and on no list; each toxic text holds one of them."""
    draw = random.Random(3)
    rows = []
    for i in range(800):
        words = ["".join(draw.choices(SYLLABLES["yy"], k=draw.randint(1, 3))) for _ in range(draw.randint(8, 60))]
        if i % 4 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(["Wüffelkopf", "snürz", "grobßak"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    got = [r for r in toxicity.score(docs.drop("toxic"), docs.drop("text")).collect() if r["held_out"]]
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in got]) > 0.95


def test_quality(corpus):
    docs, labels, rows = corpus
    got = cotraining.score(docs, cotraining.train(docs, labels)).collect()
    assert len(got) == len(rows)
    tested = [r for r in got if r["held_out"] and r["doc_id"] < 600]
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 != 0) for r in tested]) > 0.95


def test_empty_tables(corpus):
    docs, labels, _ = corpus
    none = docs.limit(0)
    assert languages.identify(none, languages.train(none)).count() == 0
    assert toxicity.score(none, labels).count() == 0 and toxicity.score(docs.limit(3), labels.limit(0)).count() == 3
    assert cotraining.train(docs, labels.limit(0)) is None and cotraining.score(docs.limit(3), None).count() == 3
