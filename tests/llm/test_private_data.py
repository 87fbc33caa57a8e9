"""Personal data against the plain patterns. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from crimpstat.llm.private_data import KINDS, document_private_data, find_private_data, find_spans, sanitise


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}
    out = [(*m.span(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def test_spans_match_the_plain_patterns():
    draw = random.Random(4)
    texts = ["a@b.cc_x@d.ee", "a@b.cc@d.ee", "@x.y", "1.2.3.4.5.6.7.8", "256.1.1.1 1.1.1.0255", "4111 1111 1111 1111",
             "+1 (555) 010-0199.", "é ann@example.org, 10.0.0.1", "4111-1111-1111-1111-" * 3]
    texts += ["".join(draw.choice(["a", "@", ".", "1", "4111111111111111", "+4", " ", "-", "25", "(", "b.c"])
                      for _ in range(draw.randint(3, 40))) for _ in range(3000)]
    for text in texts:
        assert find_spans(text) == plain(text), text


def test_long_words_are_quick():
    assert find_spans("a" * 300_000 + " " + "1" * 300_000 + "@") == []


def test_words_that_reveal_an_entity(spark):
    filler = "some other plain words about weather number {} here".format
    rows = [(i, f"{filler(i)} please write to captain Vandermolen ann@example.org today {i}") for i in range(4)]
    rows += [(10 + i, f"{filler(i)} please write to captain somebody today {i}") for i in range(40)]
    rows += [(100, None), (101, ""), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, term int").repartition(3)
    found = find_private_data(docs)
    assert found.count() == len(rows)
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, found).collect()}
    assert clean[1] == f"{filler(1)} please write to captain  [EMAIL] today 1"
    assert clean[12] == dict(rows)[12] and clean[100] is None and clean[101] == ""


def test_revealing_words_go_wherever_they_stand(spark):
    far = "some other plain words about the weather in this part of the country " * 5
    rows = [(i, f"Vandermolen {far}{i} ann@example.org {far} vandermolen") for i in range(4)]
    rows += [(10 + i, f"{far}{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, find_private_data(docs)).collect()}
    assert clean[1] == f" {far}1 [EMAIL] {far} " and clean[12] == rows[6][1]


def test_a_name_beside_an_address_of_one_text_goes(spark):
    filler = "some other plain words about the weather here"
    rows = [(i, f"{filler} {i}") for i in range(100)] + [(200, f"{filler} from Vandermolen ann@example.org")]
    rows += [(300 + i, f"from {filler} {i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, find_private_data(docs)).collect()}
    assert clean.pop(200) == f"{filler} from [WORD] [EMAIL]"
    assert clean == {i: t for i, t in rows if i != 200}


def test_ordinary_unique_words_stay(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    unique = lambda i, part: " ".join(f"{part}{letters(i)}x{letters(k)}" for k in range(40))
    common = "some plain words here"
    text = lambda i, middle: f"{unique(i, 'left')} {common} {middle} {common} {unique(i, 'right')}"
    rows = [(i, text(i, "nothing")) for i in range(100)]
    rows += [(200, text(200, "from Vandermolen ann@example.org"))]
    # Addresses differ, but the company's name is in all texts with its domain.
    rows += [(300 + i, text(300 + i, f"mail{letters(i)}@brackwater.example") + " Brackwater") for i in range(3)]
    rows += [(400 + i, f"from {common} {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, find_private_data(docs)).collect()}
    assert clean.pop(200) == text(200, "from [WORD] [EMAIL]")
    for i in range(300, 303):
        assert clean.pop(i) == text(i, "[EMAIL]") + " "
    assert clean == {i: t for i, t in rows if i in clean}


def test_empty_table(spark):
    assert find_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_published_columns(spark, tmp_path):
    texts = [None, "", "ann@example.org or 10.0.0.1", "card 4111 1111 1111 1111, phone +1 555 010 0199"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in document_private_data(spark, str(tmp_path)).collect():
        spans = plain(texts[r["doc_id"]] or "")
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[2] == k for s in spans) for k in KINDS]
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and r["spans"] == listed
