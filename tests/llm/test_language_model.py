"""The language model against plain counts, and as a probability, on made-up texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crimpstat.llm import language_model

SCHEMA = "doc_id long, text string, kind int, chunk string"


def sample_rows():
    draw = random.Random(8)
    follow = {w: draw.sample(["Red", "blue", "green", "été", "sea", "sky"], 2) for w in ["red", "blue", "green", "été", "sea", "sky"]}
    rows = [(0, None), (1, ""), (2, "only once\x0bhere"), (3, "unseen words\x1fonly")]
    for i in range(4, 400):
        words = ["sea"]
        for _ in range(draw.randint(1, 30)):
            words.append(draw.choice(follow[words[-1].lower()]))
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("bucket", [2_000_000, 1500])
def test_counts_and_scores(spark, monkeypatch, bucket):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket)
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in language_model.score(docs).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    count = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n = sum(count.values())
    assert len(got) == len(rows)
    for i, ws in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(ws), sum(w in count for w in ws), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in ws))
    # The texts' source: two equally likely followers of each word, and an end after 1 to 30 more words.
    tested = [i for i in got if held[i] and i > 3]
    source = sum(math.log10(0.5) * (len(tokens[i]) - 2) + math.log10(1 / 30) for i in tested)
    scores, base = (sum(got[i][c] for i in tested) for c in ("score", "base_score"))
    assert base < 1.15 * scores and 1.15 * source < scores < source


def test_chances_of_one_word_texts_add_up(spark):
    """Texts "a" to "d" are all texts seen; they leave little for all others, and never exceed 1."""
    rows = [(i, "abcd"[i % 4]) for i in range(400)]
    scores = {r["doc_id"]: r["score"] for r in language_model.score(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 0.9 < sum(10 ** scores[i] for i in range(4)) <= 1


def reseat(draw, tables, weight, discount):
    """Take one customer of a dish from its tables and seat it again; return the change in tables."""
    before = len(tables)
    at = draw.choices(range(before), tables)[0]
    tables[at] -= 1
    if not tables[at]:
        del tables[at]
    at = draw.choices(range(len(tables) + 1), [n - discount for n in tables] + [weight(len(tables) - before)])[0]
    tables[at:at + 1] = [tables[at] + 1] if at < len(tables) else [1]
    return len(tables) - before


def plain_sampler(texts, tested, sweeps=150):
    """Mean log10 probability of each tested text by a sampler that moves one customer at a time."""
    draw, pairs = random.Random(3), Counter()
    for words in texts:
        pairs.update(zip(["<start>", *words], [*words, None]))
    counts = Counter()
    for (_, w), n in pairs.items():
        counts[w] += n
    discounts = []
    for c in (counts, pairs):
        once, twice = (sum(n == k for n in c.values()) for k in (1, 2))
        discounts.append((once + 50) / (once + 2 * twice + 100))
    top, low = discounts
    unknown, size = 1 / (len(counts) + 1), Counter()
    for (u, _), n in pairs.items():
        size[u] += n
    seats = {pair: [n] for pair, n in pairs.items()}
    opened, arrived = Counter(u for u, _ in pairs), Counter(w for _, w in pairs)
    parent = {w: [n] for w, n in arrived.items()}
    total = Counter()

    def back_off(w):
        return ((max(0, arrived[w] - top * len(parent.get(w, ()))) + (1 + top * sum(map(len, parent.values()))) * unknown)
                / (1 + sum(arrived.values())))

    for sweep in range(sweeps):
        for (u, w), tables in seats.items():
            for _ in range(min(sum(tables), 10)):
                chance = back_off(w)
                change = reseat(draw, tables, lambda gone: (1 + low * (opened[u] + gone)) * chance, low)
                opened[u] += change
                arrived[w] += change
                if change > 0:
                    parent[w].append(1)
                elif change < 0:
                    at = draw.choices(range(len(parent[w])), parent[w])[0]
                    parent[w][at] -= 1
                    parent[w] = [n for n in parent[w] if n]
        for tables in parent.values():
            for _ in range(sum(tables)):
                others = sum(map(len, parent.values()))
                reseat(draw, tables, lambda gone: (1 + top * (others + gone)) * unknown, top)
        if sweep >= 50:
            for pair in {p for words in tested for p in zip(["<start>", *words], [*words, None])}:
                u, w = pair
                total[pair] += (pairs[pair] - low * len(seats.get(pair, ())) + (1 + low * opened[u]) * back_off(w)) / (1 + size[u])
    return [sum(math.log10(total[p] / (sweeps - 50)) for p in zip(["<start>", *words], [*words, None])) for words in tested]


def test_scores_agree_with_a_sampler_that_moves_single_customers(spark):
    draw = random.Random(5)
    names = [f"w{i}" for i in range(40)]
    texts = [draw.choices(names, [1 / (i + 1) for i in range(40)], k=draw.randint(1, 12)) for _ in range(150)]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(150)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score(docs).collect()}
    want = plain_sampler([t for t, h in zip(texts, held) if not h], texts)
    assert [got[i] for i in range(150)] == pytest.approx(want, rel=0.05)
    assert sum(got.values()) == pytest.approx(sum(want), rel=0.01)


@pytest.mark.parametrize("customers, weight", [(2, 0.1), (5, 0.5), (30, 1.0), (1024, 50.0), (5000, 1e-3)])
def test_drawn_tables_have_the_exact_mean(customers, weight):
    discount, chances = 0.6, np.ones(1)
    for c in range(1, customers):
        chances = np.append(chances * (c - discount * np.arange(1, len(chances) + 1)), 0) + np.append(0, chances)
        chances = (chances / chances.max())[:400]
    chances = chances[chances > 0]
    tables = np.arange(1, len(chances) + 1)
    chances = np.log(chances) + tables * math.log(weight)
    chances = np.exp(chances - chances.max())
    keys = language_model.mixed(np.arange(200_000, dtype=np.uint64))
    got = language_model.TableCounts(discount).draw(keys, 1, np.full(len(keys), customers), np.full(len(keys), weight))
    assert got.mean() == pytest.approx((tables * chances).sum() / chances.sum(), rel=0.02)


def test_empty_table(spark):
    assert language_model.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
