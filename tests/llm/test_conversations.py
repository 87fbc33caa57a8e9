"""Conversation repair against a search through all edits. All turns are made up."""

import functools
import hashlib
import random
import re

import pytest

from crimpstat.llm.conversations import BlockTables, repair_report, repaired_turns


def plain_report(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of (turn, role, text) rows."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    numbers = {t for t, _, _ in turns} - {None}
    seen, faults = set(), []
    for _, role, text in turns:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    @functools.cache
    def best(i, last, inserts):
        """Least (cost, edits, repaired roles and places) from turn i on, after a turn with initial ``last``."""
        ways = []
        if i == len(turns) and last in ("", "a"):
            ways.append((0, "", ()))
        due = "assistant" if last == "u" else "user"

        def add(cost, edit, rest, *row):
            ways.append((cost + rest[0], edit + rest[1], row + rest[2]))
        if inserts < 3:
            add(2, "I", best(i, due[0], inserts + 1), (due, None))
        if i < len(turns):
            add(3, "D", best(i + 1, last, 0))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                add(2 + extra, "R", best(i + 1, due[0], 0), (due, i))
                if initials[i] == due[0] or (last == "" and initials[i] == "s"):
                    add(extra, "K", best(i + 1, initials[i], 0), (turns[i][1], i))
        return min(ways, default=(10**9, "", ()))

    cost, audit, rows = best(0, "", 0)
    text = "\n".join(f"{role}:{'' if i is None else turns[i][2]}" for role, i in rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up_conversations(n=400):
    draw = random.Random(11)
    rows = []
    for conv in range(n):
        turn = draw.choice([0, 0, -3, 5])
        for _ in range(draw.randint(1, draw.choice([3, 8, 25]))):
            turn += draw.choice([1, 1, 1, 0, 4])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", "Why?", "well", "and é ", " \n", "", None, f"Number {turn}.", f"Number {turn}.", f"Number {turn}"])
            rows.append((conv, turn if draw.random() > 0.05 else None, role, text))
    return rows


@pytest.mark.parametrize("chunk_turns", [3, 1024])
def test_reports_match_a_search_through_all_edits(spark, chunk_turns):
    rows = made_up_conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("turn", "n").selectExpr(
        "*", "'x' as chunk", "1 as letters").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, turn="n", chunk_turns=chunk_turns).collect()}
    assert len(got) == 400
    for conv in got:
        mine = [r[1:] for r in rows if r[0] == conv]
        assert got[conv] == plain_report(mine), mine


def test_a_long_conversation_is_cut_into_chunks(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5000) if i != 2501]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = repair_report(turns, chunk_turns=100).collect()
    assert [(r["gaps"], r["illegal"], r["cost"], r["audit"]) for r in report] == [(1, 1, 2, "K" * 2501 + "I" + "K" * 2498)]
    fixed = repaired_turns(turns, chunk_turns=100).orderBy("chunk", "number").collect()
    assert [r["role"] for r in fixed] == ["user", "assistant"] * 2500 and fixed[2501]["text"] == ""


def test_few_cost_differences_and_an_empty_table(spark):
    assert len(BlockTables().differences) < 200
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
