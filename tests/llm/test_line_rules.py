"""Quality rules against a plain loop over made-up texts."""

import random
import re

from crimpstat.llm.line_rules import clean, judge


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def test_measures_match_a_plain_loop(spark):
    draw = random.Random(1)
    texts = [None, "", "\n \n", "a b c d e a b c d e", "x y\x1fz é😀 #|", "a a a a a a a", "a b c d",
             "one\none\n one\n\n", "w " * 3000]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "<d> ", "\t"]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, None if i % 7 == 0 else "h", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, frequent int").repartition(4)
    got = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, repr(text)
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] == (not r["base_failed"])


def test_lines_of_many_documents_go(spark):
    own = "alpha{0} beta{0} gamma{0} delta{0} eps{0} zeta{0} eta{0} theta{0} iota{0} kappa{0} lambda{0}"
    note = "Subscribe to our newsletter and never miss any of these stories again, dear reader"
    rows = [(i, own.format(i) + "\n" + (note if i % 2 else note.upper() + " "), "h") for i in range(6)]
    rows += [(10, note + "\nyes", "h"), (11, note + "\nyes", "other"), (0, rows[0][1], "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge(docs, max_documents=6)
    got = {r["doc_id"]: r for r in judged.collect()}
    assert got[1]["kept"] and not got[10]["kept"] and not got[10]["base_failed"] and got[11]["kept"]
    texts = {r["doc_id"]: r["text"] for r in clean(docs, judged).collect()}
    assert texts[1] == own.format(1) and 10 not in texts and texts[11] == note + "\nyes"


def test_limit_follows_the_size_of_a_host(spark):
    own = "alpha{0} beta{0} gamma{0} delta{0} eps{0} zeta{0} eta{0} theta{0} iota{0} kappa{0} lambda{0}"
    note = "All rights reserved by the publisher of this page"
    rows = [(i, own.format(i) + "\n" + note, "small") for i in range(20)]
    rows += [(100 + i, own.format("x"), "copies") for i in range(150)]
    rows += [(300 + i, own.format(i) + ("\n" + note if i < 8 else ""), "large") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge(docs)
    texts = {r["doc_id"]: r["text"] for r in clean(docs, judged).collect()}
    assert len(texts) == len(rows)
    assert all(texts[i] == (own.format(i) if host == "small" else text) for i, text, host in rows)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
