"""Token ids, record files and packing, against the plain tokenizer and exact round trips."""

import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from crimpstat.llm import packing, record_files
from crimpstat.llm.tokens import TextEncoder, tokenizer_path

ODD = [None, "", " ", "a", "  two  spaces", "line\n break \n\n x", "tab\t\tx  \n", "it's don't 'll", " lead",
       "trail ", "été ça — 中文 字\u00a0x \u2003y", "x" * 5000, "1 22  333 +1 (2)", "same words", "same words",
       "end<|endoftext|> here", "\x1c a \x1d b", "a\r\n b"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i * 3, t, "x", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(5)


def as_ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_cached_words_give_the_ids_of_the_whole_text(plain):
    encoder = TextEncoder(tokenizer_path(), keep=20)
    draw = random.Random(5)
    for text in ODD + ["".join(draw.choice(["a", "Bc", " ", " ", "\n", "1", ".", "é", "'s"])
                               for _ in range(60)) for _ in range(300)]:
        assert as_ids(encoder.encode(text)) == plain(text), repr(text)


def test_records_round_trip(spark, odd_docs, plain, tmp_path):
    index = record_files.write_records(odd_docs, str(tmp_path))
    rows = record_files.read_records(index, str(tmp_path)).join(record_files.file_starts(index), "part").collect()
    got = sorted((r["doc_id"], r["file_start"] + r["start_in_file"], as_ids(r["ids"])) for r in rows)
    start = 0
    for (key, at, ids), text in zip(got, ODD, strict=True):
        assert ids == plain(text) + [0] and at == start
        start += len(ids)
    shuffled = record_files.read_shuffled(index, str(tmp_path), seed=1).collect()
    assert sorted((r["doc_id"], as_ids(r["ids"])) for r in shuffled) == [(k, i) for k, _, i in got]


def test_records_of_an_empty_table(spark, odd_docs, tmp_path):
    index = record_files.write_records(odd_docs.limit(0), str(tmp_path))
    assert record_files.read_records(index, str(tmp_path)).count() == 0


def test_damaged_record_is_refused(tmp_path):
    good = record_files.frame(b"payload")
    for at in (0, 9, 14, len(good) - 1):
        bad = bytearray(good)
        bad[at] ^= 1
        (tmp_path / "f").write_bytes(bad)
        with open(tmp_path / "f", "rb") as stream, pytest.raises(ValueError):
            record_files.read_frame(stream)


def test_packing_places_every_token_once(spark, odd_docs, plain):
    rows = packing.pack(odd_docs, capacity=16).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        own = sorted(by_doc[i * 3], key=lambda r: r["piece"])
        assert sum((as_ids(r["ids"]) for r in own), []) == plain(text) + [2]
        assert [r["length"] for r in own[1:]] == [16] * (len(own) - 1)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16


def test_packing_an_empty_table(odd_docs):
    assert packing.pack(odd_docs.limit(0)).count() == 0


def test_fullest_matches_all_subsets():
    from itertools import combinations

    draw = random.Random(3)
    for _ in range(200):
        items = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        counts = {n: items.count(n) for n in items}
        chosen = packing.fullest(counts, 30)
        longest = max(items)
        rest = list(items)
        rest.remove(longest)
        best = max(longest + sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k)
                   if longest + sum(c) <= 30)
        assert sum(n * c for n, c in chosen) == best
        assert all(c <= counts[n] for n, c in chosen)
