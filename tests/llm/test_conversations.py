"""Conversation repair against a search through all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from linkrank.llm import conversations, jobs

SCHEMA = "conv_id long, turn long, role string, text string"
MOVES = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def repaired(turns):
    """Faults, cost, audit and lines of the cheapest repair, by trying edits from cheap to dear."""
    seen, faults = set(), []
    for _, role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else
                      "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, stage, lines = heapq.heappop(waiting)
        if (at, stage) in done:
            continue
        done.add((at, stage))
        if at == len(turns) and stage in (0, 3):
            break
        steps = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, stage, lines))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                steps += [(more, "K", 1, role, text)] + [(2 + more, "R", 1, new, text) for new in ("user", "assistant")]
        for price, edit, taken, role, text in steps:
            if (role[:1], stage) in MOVES:
                heapq.heappush(waiting, (cost + price, audit + edit, at + taken, MOVES[role[:1], stage], (*lines, f"{role}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def _check(spark, scratch, talks):
    rows = [(key, *turn) for key, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/turns")
    turns = spark.read.parquet(f"{scratch}/turns")
    found = {row[0]: tuple(row[1:]) for row in jobs.repair_turns(turns, turns).collect()}
    place = lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    blanks = lambda turn: (turn[0], *(" " if value is None else value for value in turn[1:]))
    assert found == {key: repaired(sorted(map(blanks, turns), key=place)) for key, turns in talks.items()}


def _talk(chance, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " \n", "Ends so? ", None, "é", "two\nlines."]
    return [(chance.choice([None, *range(size)]), chance.choice(roles), chance.choice(texts)) for _ in range(size)]


def test_repairs_match_a_search_through_all_edits(spark, scratch):
    chance = random.Random(4)
    _check(spark, scratch, {key: _talk(chance, 1 + key % 9) for key in range(300)} | {None: _talk(chance, 5)})


@pytest.mark.parametrize("bits", [2, 12])
def test_long_conversations_are_parsed_in_blocks(spark, scratch, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    monkeypatch.setattr(conversations, "JOINED", 4)
    monkeypatch.setattr(conversations, "SENT", 7)
    chance = random.Random(5)
    _check(spark, scratch, {1: _talk(chance, 500), 2: _talk(chance, 3), 3: [(k, "user", f"{k}.") for k in range(90)]})


def test_conversations_without_turns_have_an_empty_repair(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jobs.repair_turns(none, none).count() == 0
    row = jobs.repair_turns(none, spark.createDataFrame([(7, 1, "user", "Hi.")], SCHEMA)).first()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_carry_roles_and_texts(spark, scratch):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Still there?"),
                                   (1, 4, "assistant", "Yes.")], SCHEMA)
    report, fixed = conversations.repair_conversations(turns)
    assert report.first()["audit"] == "KKIKK" and report.first()["gaps"] == 1
    assert [(r.role, r.text) for r in fixed.orderBy("place").collect()] == [
        ("system", "Be kind."), ("user", "Hello?"), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes.")]
