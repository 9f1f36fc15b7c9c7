"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by turns of user and assistant in
alternation. Turns can be kept, given another role or deleted, and empty turns can be inserted. The
cheapest edits are found by depth-first branch and bound: prefixes of edits wait on an explicit stack,
lower bounds on what the remaining turns cost rule them out against the best repair found so far, and
a table of the cheapest way to each place drops prefixes that are no better. What remains is proved to
be the best repair; of equally cheap ones it is the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns searched at once. A longer conversation is read in blocks, with the best repair for each way to leave a block.
BLOCK = 256
#: What a repaired conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (EMPTY, ASSISTANT)
DELETE, ROLE, INSERT, TRUNCATED = 3, 2, 2, 1

_NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_SOUND = {"su", "ua", "au"}


def _bounds(turns: str, ends: tuple[int, ...]) -> list[tuple[int, int]]:
    """Least cost from each turn on, when a user or an assistant turn is due, if system turns could stand anywhere."""
    user = 0 if any(e != USER for e in ends) else INSERT
    assistant = 0 if USER in ends else INSERT
    out = [(user, assistant)]
    for turn in reversed(turns):
        after_user, after_assistant = user, assistant
        user, assistant = after_user + DELETE, after_assistant + DELETE
        if turn != "x":
            extra, role = TRUNCATED if turn.isupper() else 0, turn.lower()
            user = min(user, extra + after_assistant + (0 if role == "u" else ROLE), *([extra + after_user] if role == "s" else []))
            assistant = min(assistant, extra + after_user + (0 if role == "a" else ROLE), *([extra + after_assistant] if role == "s" else []))
        user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
        out.append((user, assistant))
    return out[::-1]


@lru_cache(maxsize=100_000)
def search(turns: str, start: int = EMPTY, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of ``ends``, or None.

    ``turns`` has a letter for each turn: the initial of its role (``o`` for other roles), in upper case if
    the text is truncated, or ``x`` if the turn has to go.
    """
    bounds = _bounds(turns, ends)
    best: tuple[int, str] | None = None
    cheapest: dict[tuple[int, int], int] = {}

    def steps(at: int, state: int) -> list[tuple[str, int, int, int]]:
        """Edits in alphabetical order that can still reach an end: (initial, cost, turns passed, new state)."""
        turn = turns[at] if at < len(turns) else ""
        extra, role = TRUNCATED if turn.isupper() else 0, "a" if state == USER else "u"
        out = [("D", DELETE, 1, state)] if turn else []
        out.append(("I", INSERT, 0, _NEXT[state, role]))
        if turn and turn != "x":
            if (state, turn.lower()) in _NEXT:
                out.append(("K", extra, 1, _NEXT[state, turn.lower()]))
            out.append(("R", ROLE + extra, 1, _NEXT[state, role]))
        return [step for step in out if min(step[3], USER) <= max(ends)]

    def bound(at: int, state: int) -> int:
        return bounds[at][state == USER]

    # A first repair: always the step that promises the least.
    at, state, cost, edits = 0, start, 0, ""
    while len(edits) <= 2 * len(turns) + 4:
        if at == len(turns) and state in ends:
            best = (cost, edits)
            break
        promising = sorted(steps(at, state), key=lambda s: (s[1] + bound(at + s[2], s[3]), -s[2]))
        if not promising:
            break
        edit, more, passed, state = promising[0]
        at, cost, edits = at + passed, cost + more, edits + edit

    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if cheapest.get((at, state), cost + 1) <= cost or (best and cost + bound(at, state) > best[0]):
            continue
        cheapest[at, state] = cost
        if at == len(turns) and state in ends:
            best = min(best, (cost, edits)) if best else (cost, edits)
        stack += [(at + passed, new, cost + more, edits + edit) for edit, more, passed, new in reversed(steps(at, state))]
    return best


class _Conversation:
    """One conversation, read turn by turn; holds a block of turns and, for each way it can stand, the best repair."""

    def __init__(self, key: tuple):
        self.key = key
        self.turns, self.rows = [], []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.numbers, self.first, self.last = 0, None, None
        self.role = None
        #: Per state: cost, edits, digest of the repaired text so far, and whether there is any.
        self.repairs = {EMPTY: (0, "", hashlib.sha256(), False)}

    def add(self, number: int | None, role: str, text: str, fault: str) -> None:
        if len(self.turns) == BLOCK:
            self._close_block([(end,) for end in range(4)])
        if number is not None and number != self.last:
            self.numbers += 1
            self.first = number if self.first is None else self.first
            self.last = number
        if self.role is not None and self.role[:1] + role[:1] not in _SOUND:
            self.illegal += 1
        self.role = role
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.turns.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        self.rows.append((role, text))

    def _close_block(self, exits: list[tuple[int, ...]]) -> None:
        turns, repairs = "".join(self.turns), {}
        for ends in exits:
            found = []
            for start, (cost, edits, *_) in self.repairs.items():
                more = search(turns, start, ends)
                if more:
                    found.append((cost + more[0], edits + more[1], start, more[1]))
            if found:
                cost, edits, start, block = min(found)
                state, digest, any_text = self._apply(block, start)
                repairs[state] = (cost, edits, digest, any_text)
        self.repairs, self.turns, self.rows = repairs, [], []

    def _apply(self, edits: str, state: int):
        """Where a block's edits lead, with the digest of the repaired turns up to there."""
        digest, any_text = self.repairs[state][2].copy(), self.repairs[state][3]
        rows = iter(self.rows)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else "a" if state == USER else "u"
            if edit != "K":
                role = "assistant" if initial == "a" else "user"
            digest.update(f"{chr(10) if any_text else ''}{role}:{text}".encode("utf-8"))
            state, any_text = _NEXT[state, initial], True
        return state, digest, any_text

    def report(self) -> tuple:
        self._close_block([ENDS])
        cost, edits, digest, _ = min(self.repairs.values(), key=lambda r: r[:2])
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (*self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits, digest.hexdigest())


def faults(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``turns`` with null roles and texts as one space, and ``fault``: what is first wrong with each turn, or empty.

    ``blank`` texts hold nothing but white space, a ``duplicate`` has the role and text of an earlier turn, and a
    ``truncated`` text does not end in ``.``, ``!`` or ``?``. ``copy`` numbers turns of one role and text.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    written = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = (F.when(written == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.repartition("id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repair(turns: DataFrame, id_col: str = "conv_id", ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``; other columns are not used. Turns are taken by number,
    nulls first, and equal numbers by role and text. Keeping a turn is free, giving it the role of user or
    assistant costs 2, inserting an empty turn 2, deleting one 3, and each truncated turn that stays 1. Blank and
    duplicate turns have to go, and turns with an empty or unknown role need another. ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles can't follow each
    other, ``audit`` has the initials of the edits in order, and ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines. Turns with a null id form one conversation. With ``ids``, a table with ``id_col``,
    exactly its conversations are reported, those without turns as empty and sound.

    The digest of a conversation needs its turns in order, so one task reads each conversation; it holds
    ``BLOCK`` turns at a time, however long the conversation is.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    order = [F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    # Ids and turns travel as text: pandas would turn longs beside nulls into doubles and round them.
    rows = faults(turns, id_col).sortWithinPartitions(*order).select(F.col("id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
    columns = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for key, turn, role, text, fault in zip(*(batch[c].tolist() for c in ("id", "turn", "role", "text", "fault"))):
                if current is None or current.key != (key,):
                    if current is not None:
                        done.append(current.report())
                    current = _Conversation((key,))
                current.add(None if turn is None else int(turn), role, text, fault)
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([current.report()], columns=columns)

    longs = ", ".join(f"{c} long" for c in columns[1:7])
    found = rows.mapInPandas(run, f"id string, {longs}, audit string, repaired_sha256 string")
    found = found.withColumn("id", F.col("id").cast(kind))
    if ids is not None:
        wanted = ids.select(F.col(id_col).alias("wanted")).distinct()
        found = wanted.join(found, F.col("wanted").eqNullSafe(F.col("id")), "left").select(
            F.col("wanted").alias("id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in columns[1:7]),
            F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    return found.withColumnRenamed("id", id_col)


def repaired_turns(turns: DataFrame, reports: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``id_col``, ``position`` from 0, ``role``, ``text`` and ``edit``.

    ``reports`` are the results of ``repair`` for the same turns.
    """
    edits = reports.select(F.col(id_col).alias("id"), F.posexplode(F.split("audit", "")).alias("at", "edit")).filter("edit != ''")
    by_edit = Window.partitionBy("id").orderBy("at")
    by_turn = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "copy")
    edits = edits.withColumn("n", F.when(F.col("edit") != "I", F.sum((F.col("edit") != "I").cast("long")).over(by_edit)))
    given = faults(turns, id_col).withColumn("n", F.row_number().over(by_turn).cast("long"))
    both = edits.alias("e").join(given.alias("g"), F.col("e.id").eqNullSafe(F.col("g.id")) & (F.col("e.n") == F.col("g.n")), "left").filter("edit != 'D'").select(
        "e.id", "e.at", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    placed = both.withColumn("position", F.row_number().over(by_edit) - 1).withColumn(
        "system", F.first(F.col("role").startswith("s") & (F.col("edit") == "K")).over(by_edit))
    due = F.when((F.col("position") - F.coalesce(F.col("system"), F.lit(False)).cast("int")) % 2 == 0, "user").otherwise("assistant")
    return placed.select(F.col("id").alias(id_col), "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"), "text", "edit")
