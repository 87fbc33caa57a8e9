"""Repairs the structure of conversations: a system turn at most, then user and assistant in turn.

Blank and repeated turns must go, turns may be dropped, given the other role,
or kept, and empty turns may be put in. The repair with the least cost is an
edit distance between the turns and the allowed orders of roles, which four
states describe (nothing yet, after system, after user, after assistant).

Turns become letters (role and fault). Working back from the end, each state
has the cost of finishing from there. Only the differences between the four
costs matter, and few occur, so the change that every block of letters makes
to every set of differences is looked up in a table made beforehand. To name
the edits, each block is opened again, from its end back, which gives the
costs between its letters; going forward, the first edit in the alphabet that
keeps the least cost is the right one, however many repairs cost the same.

A conversation may be of any length: it is cut into chunks by turn number.
Chunks are costed for every state they could end in and traced from every
state they could begin in, all in parallel. Between those steps only a few
numbers per chunk are joined up along a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimpstat.llm.common import saved

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NOT_BLANK, CLOSED = r"[^ \t-\r]", r"[.!?][ \t-\r]*\z"

#: Letters number roles (system, user, assistant, other), then faults.
ROLES, FAULTS = "sua", ("", "truncated", "duplicate", "blank")
LETTERS = 16
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The state after a user or assistant turn that is allowed here.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
NEVER = 1 << 30
BLOCK = 3
#: Turn numbers a chunk spans.
CHUNK_TURNS = 1024


def after_keeping(state: int, role: int) -> int | None:
    """The state after a turn that keeps its role, or None where that role may not stand."""
    if role == 0:
        return AFTER_SYSTEM if state == START else None
    return NEXT[state] if role < 3 and NEXT[state] == role + 1 else None


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of finishing if empty turns may be put in first."""
    costs = list(costs)
    for _ in range(3):
        costs = [min(c, costs[NEXT[s]] + INSERT_COST) for s, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


def edits_of(state: int, letter: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what may be done with a turn, in alphabetical order of the edits."""
    role, fault = divmod(letter, 4)
    edits = [(DELETE, DELETE_COST, state)]
    if fault < 2:
        extra = TRUNCATED_COST if fault else 0
        kept = after_keeping(state, role)
        edits += [(KEEP, extra, kept)] if kept is not None else []
        edits.append((REROLE, REROLE_COST + extra, NEXT[state]))
    return edits


def before(letter: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from before a turn, given those from behind it."""
    return with_inserts([min(cost + costs[to] for _, cost, to in edits_of(s, letter)) for s in range(4)])


#: Costs of finishing at the end of a conversation: it may be empty, or end with the assistant.
END = with_inserts([0, NEVER, NEVER, 0])


class BlockTables:
    """What each letter, and each block of letters, does to each set of cost differences."""

    def __init__(self):
        self.numbers: dict[tuple[int, ...], int] = {}
        self.differences: list[tuple[int, ...]] = []
        units = [tuple(0 if s == t else NEVER for s in range(4)) for t in range(4)]
        for costs in (END, *units):
            self.number(costs)
        to, add = [], []
        for costs in self.differences:  # grows while new differences turn up
            found = [self.number(before(letter, costs)) for letter in range(LETTERS)]
            to.append([n for n, _ in found])
            add.append([a for _, a in found])
        self.to, self.add = np.array(to), np.array(add)
        # Blocks are numbered by their letters from the front, and applied from the back.
        self.block_to, self.block_add = np.arange(len(to))[:, None], np.zeros((len(to), 1), np.int64)
        for _ in range(BLOCK):
            # The new letter stands before the block so far: it is applied last.
            self.block_add = np.concatenate([self.block_add + self.add[self.block_to, x] for x in range(LETTERS)], axis=1)
            self.block_to = np.concatenate([self.to[self.block_to, x] for x in range(LETTERS)], axis=1)
        self.block_to, self.block_add = self.block_to.tolist(), self.block_add.tolist()

    def number(self, costs: tuple[int, ...]) -> tuple[int, int]:
        """Number of the differences between ``costs``, and the least cost."""
        least = min(costs)
        plain = tuple(NEVER if c >= NEVER else c - least for c in costs)
        if plain not in self.numbers:
            self.numbers[plain] = len(self.differences)
            self.differences.append(plain)
        return self.numbers[plain], least

    def back(self, letters: bytes, costs: tuple[int, ...]) -> tuple[list[int], tuple[int, ...]]:
        """Differences behind each block, last block first, and the costs before all letters."""
        at, total = self.number(costs)
        behind = []
        for i in range(len(letters), 0, -BLOCK):
            behind.append(at)
            block = letters[max(0, i - BLOCK):i]
            if len(block) == BLOCK:
                n = (block[0] * LETTERS + block[1]) * LETTERS + block[2]
                total += self.block_add[at][n]
                at = self.block_to[at][n]
            else:
                for x in reversed(block):
                    total += int(self.add[at, x])
                    at = int(self.to[at, x])
        return behind, tuple(NEVER if c >= NEVER else c + total for c in self.differences[at])

    def trace(self, letters: bytes, behind: list[int], state: int, last: bool) -> tuple[str, int]:
        """The alphabetically least of the cheapest edits from ``state`` on, and the state after them."""
        edits = []
        begin = 0
        for number in reversed(behind):
            end = begin + ((len(letters) - begin - 1) % BLOCK + 1)
            costs = [self.differences[number]]
            for x in reversed(letters[begin:end]):
                costs.append(before(x, costs[-1]))
            costs.reverse()
            for i, x in enumerate(letters[begin:end]):
                here, then = costs[i], costs[i + 1]
                while True:
                    ways = [(e, to) for e, cost, to in edits_of(state, x) if then[to] < NEVER and cost + then[to] == here[state]]
                    if here[NEXT[state]] + INSERT_COST == here[state] and (not ways or ways[0][0] > INSERT):
                        edits.append(INSERT)
                        state = NEXT[state]
                        continue
                    edits.append(ways[0][0])
                    state = ways[0][1]
                    break
            begin = end
        while last and END[state]:
            edits.append(INSERT)
            state = NEXT[state]
        return "".join(edits), state


def _along(df: DataFrame, descending: bool, step: Callable, schema: str) -> DataFrame:
    """Pass the chunks of each conversation to ``step`` in order, with what it returned for the one before.

    ``step(row, carried)`` gives the new row and what to carry on; nothing is
    carried into a conversation's first chunk. Rows stream by, so a long
    conversation is never held in memory.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, carried = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.conv_key != conversation:
                    conversation, carried = row.conv_key, None
                new, carried = step(row, carried)
                rows.append(new)
            yield pd.DataFrame(rows, columns=names)

    names = [part.split(" ")[0] for part in schema.split(", ")]
    order = F.col("chunk").desc() if descending else F.col("chunk").asc()
    return df.repartition("conv_key").sortWithinPartitions("conv_key", order).mapInPandas(walk, schema)


def letter(role: Column, text: Column, repeated: Column) -> Column:
    """A turn's letter, as a hexadecimal digit."""
    roles = F.when(F.substring(role, 1, 1) == "", 3)
    for i, initial in enumerate(ROLES):
        roles = roles.when(F.substring(role, 1, 1) == initial, i)
    fault = (F.when(~text.rlike(NOT_BLANK), 3).when(repeated, 2).when(~text.rlike(CLOSED), 1).otherwise(0))
    return F.lower(F.hex((roles.otherwise(3) * 4 + fault).cast("long")))


def conversation_chunks(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Conversations in written chunks: their turns in order, and the letters of these."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text")).orderBy("turn")
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return saved(
        marked.select("conv_id", F.floor(F.coalesce("turn", F.lit(-1 << 62)) / chunk_turns).alias("chunk"), F.struct(
            "turn", "role", "text", "repeated", letter(F.col("role"), F.col("text"), F.col("repeated")).alias("letter")).alias("row"))
        .groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv_key"), "conv_id", "chunk", "rows",
                F.array_join(F.transform("rows", lambda r: r.letter), "").alias("letters")), "conversation-chunks")


def chunk_edits(chunks: DataFrame) -> DataFrame:
    """The cheapest edits of each chunk, and the state in which it begins."""
    def numbers(letters: str) -> bytes:
        return bytes(int(x, 16) for x in letters)

    def costs(batches):
        tables = BlockTables()
        units = [tuple(0 if s == t else NEVER for s in range(4)) for t in range(4)]
        for batch in batches:
            batch["costs"] = [[c for unit in units for c in tables.back(numbers(x), unit)[1]] for x in batch["letters"]]
            yield batch

    def behind(row, after):
        """The costs behind a chunk, and those before it."""
        last = after is None
        after = END if last else after
        here = [min(row.costs[4 * t + s] + after[t] for t in range(4)) for s in range(4)]
        return (row.conv_key, row.chunk, row.letters, list(after), last), with_inserts(here)

    def traces(batches):
        tables = BlockTables()
        for batch in batches:
            found = []
            for letters, after, last in zip(map(numbers, batch["letters"]), batch["after"], batch["last"]):
                blocks, _ = tables.back(letters, tuple(int(c) for c in after))
                found.append([tables.trace(letters, blocks, s, last) for s in range(4)])
            yield pd.DataFrame({"conv_key": batch["conv_key"], "chunk": batch["chunk"], "letters": batch["letters"],
                                "edits": [[e for e, _ in f] for f in found], "ends": [[s for _, s in f] for f in found]})

    def chosen(row, state):
        state = START if state is None else state
        return (row.conv_key, row.chunk, row.letters, row.edits[state], state), row.ends[state]

    key = "conv_key string, chunk long, "
    costed = chunks.select("conv_key", "chunk", "letters").mapInPandas(costs, key + "letters string, costs array<long>")
    ended = _along(costed, True, behind, key + "letters string, after array<long>, last boolean")
    traced = ended.repartition("conv_key", "chunk").mapInPandas(traces, key + "letters string, edits array<string>, ends array<int>")
    return _along(traced, False, chosen, key + "letters string, edits string, state int")


def repair(chunks: DataFrame) -> DataFrame:
    """Chunks with their edits and ``repaired`` turns (role and text).

    Takes the chunks of :func:`conversation_chunks`. Turns stand in order of
    their number, null first, then role and text. Null roles and texts count
    as one space, null conversation ids as one conversation. An empty table
    gives no rows.
    """
    def plan(batches):
        """Per repaired turn its place among the chunk's turns (none: put in), and its new role, if any."""
        for batch in batches:
            places, roles = [], []
            for letters, edits, state in zip(batch["letters"], batch["edits"], batch["state"]):
                at, place, role = 0, [], []
                for edit in edits:
                    if edit != INSERT:
                        at += 1
                    if edit == DELETE:
                        continue
                    kept = int(letters[at - 1], 16) // 4 if edit == KEEP else None
                    state = after_keeping(state, kept) if edit == KEEP else NEXT[state]
                    place.append(-1 if edit == INSERT else at - 1)
                    role.append(None if edit == KEEP else "user" if state == AFTER_USER else "assistant")
                places.append(place)
                roles.append(role)
            yield pd.DataFrame({"conv_key": batch["conv_key"], "chunk": batch["chunk"], "edits": batch["edits"],
                                "places": places, "roles": roles})

    planned = chunk_edits(chunks).mapInPandas(plan, "conv_key string, chunk long, edits string, places array<int>, roles array<string>")
    return chunks.join(planned, ["conv_key", "chunk"]).withColumn("repaired", F.zip_with("places", "roles", lambda p, r: F.struct(
        F.coalesce(r, F.get("rows", p).role).alias("role"), F.coalesce(F.get("rows", p).text, F.lit("")).alias("text")))) \
        .drop("places", "roles")


def repaired_turns(turns: DataFrame, **columns) -> DataFrame:
    """The repaired conversations, one row per turn, numbered in order within (conv_id, chunk)."""
    return repair(conversation_chunks(turns, **columns)).select("conv_id", "chunk", F.posexplode("repaired").alias("number", "row")) \
        .select("conv_id", "chunk", "number", "row.role", "row.text")


def repair_report(turns: DataFrame, **columns) -> DataFrame:
    """Per conversation its gaps and faults, the edits, their cost, and a digest of the repaired text."""
    costs = {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}
    names = ("conv_id", "least", "most", "turns", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def report(batches):
        """Add up the chunks of each conversation, which stream by in order."""
        def rows():
            for batch in batches:
                yield from batch.itertuples(index=False)

        def totals(chunks) -> tuple:
            digest, begun, role = hashlib.sha256(), False, None
            seen, illegal, cost, audit, least, most, turns, conv_id = [0] * 4, 0, 0, [], [], [], 0, None
            for c in chunks:
                conv_id, turns = c.conv_id, turns + c.turns
                least += [] if pd.isna(c.least) else [int(c.least)]
                most += [] if pd.isna(c.most) else [int(c.most)]
                for x in c.letters:
                    now, fault = divmod(int(x, 16), 4)
                    seen[fault] += 1
                    illegal += role is not None and (role, now) not in ((0, 1), (1, 2), (2, 1))
                    role = now
                left = iter(c.letters)
                for edit in c.edits:
                    fault = int(next(left), 16) % 4 if edit != INSERT else 0
                    cost += costs[edit] + (TRUNCATED_COST if fault == 1 and edit != DELETE else 0)
                audit.append(c.edits)
                if c.lines:
                    digest.update((("\n" if begun else "") + c.text).encode())
                    begun = True
            return (conv_id, min(least, default=None), max(most, default=None), turns, seen[3], seen[2], seen[1], illegal, cost,
                    "".join(audit), digest.hexdigest())

        done = []
        for _, chunks in groupby(rows(), key=lambda r: r.conv_key):
            done.append(totals(chunks))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=names)
                done = []
        yield pd.DataFrame(done, columns=names)

    numbers = F.transform("rows", lambda r: r.turn)
    lines = F.transform("repaired", lambda r: F.concat(r.role, F.lit(":"), r.text))
    parts = repair(conversation_chunks(turns, **columns)).select(
        "conv_key", F.col("conv_id").cast("string").alias("conv_id"), "chunk", "letters", "edits",
        F.array_min(numbers).alias("least"), F.array_max(numbers).alias("most"),
        F.size(F.array_distinct(F.array_compact(numbers))).alias("turns"), F.size("repaired").alias("lines"), F.array_join(lines, "\n").alias("text"))
    kind = turns.schema[columns.get("conv_id", "conv_id")].dataType
    added = parts.repartition("conv_key").sortWithinPartitions("conv_key", "chunk").mapInPandas(
        report, "conv_id string, least long, most long, turns long, blank long, duplicate long, truncated long, illegal long, "
                "cost long, audit string, repaired_sha256 string")
    return added.select(F.col("conv_id").cast(kind).alias("conv_id"),
                        F.coalesce(F.col("most") - F.col("least") + 1 - F.col("turns"), F.lit(0)).alias("gaps"), *names[4:])
