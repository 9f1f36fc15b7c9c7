"""Conversation repair against a search of all repairs. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from regiopanel.llm import conversations


def expected(turns):
    """The same report by Dijkstra's search over (cost, edits) for one conversation, in order of turn, role and text."""
    turns = sorted(((t, *(" " if v is None else v for v in rest)) for t, *rest in turns),
                   key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2].encode()))
    seen, faults = set(), []
    for _, role, text in turns:
        last = re.findall("[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in kept)
        state = (at, initials if len(initials) < 2 else initials[-1])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            text = "\n".join(f"{role}:{text}" for role, text in kept)
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return (gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
        if state in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, kept))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, (*kept, (new, text))))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for conv in range(250):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 8, 12])):
            role = rng.choices(["user" if turn % 2 else "assistant", "user", "assistant", "system", "tool", None, ""], [12, 2, 2, 1, 1, 1, 1])[0]
            text = rng.choices([f"Made up {turn}.", "Same again!", "cut of", " \n", "", None, f"é {turn}? \t\n"], [8, 2, 2, 1, 1, 1, 2])[0]
            row = (conv, rng.choices([turn, turn + 1, None], [12, 1, 1])[0], role, text)
            out += [row] * rng.choices([1, 2], [12, 1])[0]
    out += [(None, 0, "user", "No id?"), (None, 1, "assistant", "None.")]
    long = [(1000, i, rng.choice(["user", "assistant", "assistant", "system"]), f"Long {i}" + rng.choice(["", ".", "."])) for i in range(300)]
    return [*out, *long, *((1001, i, ("user", "assistant")[i % 2], f"Fine {i}.") for i in range(2000))]


@pytest.fixture(scope="module")
def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string, fault int, id string"
    return spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def truth(rows):
    grouped = defaultdict(list)
    for conv, *turn in rows:
        grouped[conv].append(turn)
    return {conv: expected(turns) for conv, turns in grouped.items()}


def test_finds_the_cheapest_repair(turns, truth):
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(turns).collect()}
    assert got == truth


def test_blocks_change_nothing():
    rng = random.Random(3)
    for _ in range(300):
        letters = "".join(rng.choices("uauasoxUA", k=rng.randint(0, 14)))
        at = rng.randint(0, len(letters))
        halves = [(a[0] + b[0], a[1] + b[1]) for end in range(4) if (a := conversations.search(letters[:at], ends=(end,)))
                  and (b := conversations.search(letters[at:], end))]
        assert conversations.search(letters) == min(halves)


def test_repaired_turns_match_their_digest(turns, truth):
    found = conversations.repaired_turns(turns, conversations.repair(turns)).collect()
    texts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.position):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, report in truth.items():
        assert hashlib.sha256("\n".join(texts[conv]).encode()).hexdigest() == report[-1]


def test_conversations_without_turns(spark, turns):
    ids = spark.createDataFrame([(5,), (5,), (7000,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(turns, ids=ids).collect()}
    assert set(got) == {5, 7000, None} and got[7000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair(turns.limit(0)).collect() == []
    assert conversations.repaired_turns(turns.limit(0), conversations.repair(turns.limit(0))).collect() == []
