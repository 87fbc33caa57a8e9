"""Finds stretches of text that repeat with a fixed period, such as a line pasted over and over.

A run is a stretch of consecutive words in which words ``q`` apart are equal,
for the smallest such ``q``, and that cannot be made longer on either side.

The words of each text get a suffix array with the lengths of the prefixes
that neighbours share (LCP). An LCP interval of depth ``d`` holds all places
where the same ``d`` words stand. If the interval holds the places ``i`` and
``i + d``, these words stand twice in a row: a square. Testing only the places
outside an interval's largest child finds every square whose next word breaks
the period, with about n log n tests. Moving such a square to the left while
the words still agree gives its run.

The suffix arrays of many texts are built together, by doubling the compared
length, as arrays of numbers. Only texts that repeat enough words for a run
of the least length are searched for intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose suffix arrays are built together; longer texts are handled on their own.
TOGETHER = 200_000


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array, its inverse, and per round ``k`` ranks that are equal where 2**k words are.

    Each text in ``words`` must end with a number that occurs nowhere else.
    """
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    slots = np.arange(len(words))
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.empty(len(words), np.int32)
    rank[order] = slots[new][np.cumsum(new) - 1]
    rounds, length = [rank], 1
    while True:
        # Only suffixes that still share their rank with another one are sorted on.
        shared = ~(new & np.r_[new[1:], True])
        slots, new = slots[shared], new[shared]
        if not len(slots):
            break
        at = order[slots]
        key = rank[at].astype(np.int64) * len(words) + rank[at + length]
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[slots] = at
        new = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[at] = slots[new][np.cumsum(new) - 1]
        rounds.append(rank)
        length *= 2
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return order, place, rounds


def shared_prefixes(order: np.ndarray, rounds: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``."""
    shared = np.zeros(len(order), np.int64)
    at = np.flatnonzero(rounds[0][order[1:]] == rounds[0][order[:-1]]) + 1
    a, b, n = order[at - 1], order[at], np.zeros(len(at), np.int64)
    for k in reversed(range(len(rounds))):
        same = (rounds[k][a] == rounds[k][b]).astype(np.int64) << k
        a, b, n = a + same, b + same, n + same
    shared[at] = n
    return shared


def lcp_intervals(shared: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Depth of every LCP interval, and where its children begin, followed by its end."""
    open_ones: list[tuple[int, list[int]]] = []
    for k in range(1, len(shared) + 1):
        depth = shared[k] if k < len(shared) else 0
        left = k - 1
        while open_ones and open_ones[-1][0] > depth:
            ended, begins = open_ones.pop()
            begins.append(k)
            yield ended, begins
            left = begins[0]
        if depth:
            if open_ones and open_ones[-1][0] == depth:
                open_ones[-1][1].append(k)
            else:
                open_ones.append((depth, [left, k]))


def closing_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """(end, period) of all squares that the next word breaks, sorted. Arguments cover one text."""
    small = [(a, b, begins[0], begins[-1], depth) for depth, begins in lcp_intervals(shared.tolist())
             for largest in [max(range(len(begins) - 1), key=lambda c: begins[c + 1] - begins[c])]
             for c, (a, b) in enumerate(zip(begins, begins[1:])) if c != largest]
    if not small:
        return np.empty((0, 2), np.int64)
    table = np.array(small, np.int64)
    size = table[:, 1] - table[:, 0]
    row = np.repeat(np.arange(len(table)), size)
    a, b, first, last, depth = table[row].T
    i = order[a + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)]
    found = []
    for other, start in ((i + depth, i), (i - depth, i - depth)):
        inside = (other >= 0) & (other < len(order))
        slot = place[np.where(inside, other, 0)]
        inside &= (slot >= first) & (slot < last) & ~((slot >= a) & (slot < b))
        found.append(np.stack([start[inside] + 2 * depth[inside], depth[inside]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def first_of_run(words: np.ndarray, start: int, period: int) -> int:
    """Move ``start`` to the left while words ``period`` apart are equal."""
    step = 16
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return start


def runs_of_text(words: np.ndarray, squares: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least`` words, by start, then period."""
    runs, ended, here = [], -1, []
    for end, period in squares.tolist():
        if end != ended:
            ended, here = end, []
        # Periods ascend: a square inside a run that ends with it only repeats a shorter period.
        if any(start <= end - 2 * period for start in here):
            continue
        start = first_of_run(words, end - 2 * period, period)
        here.append(start)
        if end - start >= least:
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]], least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.empty(ends[-1], np.int64)
    at = 0
    for t, end in zip(texts, ends.tolist()):
        words[at:end - 1] = [numbers.setdefault(w, len(numbers)) for w in t]
        at = end
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    words[ends - 1] = len(numbers)
    # Numbered apart, the words of different texts are never equal, and each text's suffixes stay together.
    order, place, rounds = suffix_order(words + text * (len(numbers) + 1))
    shared = shared_prefixes(order, rounds)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # In a run of n words, two or more periods long, some n / 2 words stand twice.
    for t in np.unique(text[order[np.flatnonzero(shared >= (least + 1) // 2)]]).tolist():
        a, b = int(ends[t]) - len(texts[t]) - 1, int(ends[t])
        squares = closing_squares(order[a:b] - a, place[a:b] - a, shared[a:b])
        runs[t] = runs_of_text(words[a:b], squares, least)
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words of each run after its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Each document's periodic runs of at least ``least`` words, and its text with them collapsed.

    Words are parted by ASCII white space and numbered from 0. ``runs`` is
    ordered by start, then period. ``collapsed`` keeps the first period of each
    run and joins the words by single spaces.

    Null and empty texts have no runs and collapse to an empty text. Repeated
    rows are each returned, null ids stay null, other columns are ignored; an
    empty table gives no rows.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            runs = runs_of_texts(texts, least)
            return pa.RecordBatch.from_arrays([
                ids.slice(done, len(texts)),
                pa.array([[dict(start=s, length=n, period=p) for s, n, p in r] for r in runs], pa.list_(run)),
                pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

        for batch in batches:
            ids, done, texts, size = batch.column(0), 0, [], 0
            for value in batch.column(1):
                texts.append((value.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield finished()
                    done, texts, size = done + len(texts), [], 0
            if texts:
                yield finished()

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
