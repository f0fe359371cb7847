"""Repairs conversations whose turns got lost, repeated, emptied or cut off.

A sound conversation is an optional system turn, then user and assistant in
turns, the assistant last; an empty one is sound too.  The turns are aligned to
sound role sequences of each feasible length with the Wagner-Fischer algorithm.
Keeping a turn costs 0, giving it another role 3, deleting it 4 and inserting an
empty one 3; a blank or repeated turn must go, and one that was cut off costs 3
more where it stays.  The best cost so far bounds how far an alignment may stray
from the diagonal (Ukkonen's band) and which lengths are feasible.  Of equally cheap
repairs the one whose edits come first in ASCII order counts.

Long conversations are aligned in blocks of turns, once for each role that may
have spoken before a block, and the blocks' repairs are chained; the result is
that of one large alignment, in time that grows with the turns.

Defined results for odd rows: null roles and texts are empty; turns with equal or
null numbers are ordered by role and text, nulls first; rows with a null
conversation are one conversation.  A conversation is one row of the result, so
one task holds its turns.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3

#: Turns that are aligned in one go.
BLOCK_TURNS = 32
SOUND_PAIRS = {"su", "ua", "au"}
_NEVER = 1 << 40

REPAIRED = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def _role_after(last: str) -> str:
    return "assistant" if last == "u" else "user"


def _targets(last: str, length: int) -> Iterator[str]:
    """Role initials of ``length`` turns that may follow a turn of role ``last``, which is empty at the start."""
    turns = ("au" if last == "u" else "ua") * (length // 2 + 1)
    yield turns[:length]
    if not last and length:
        yield "s" + turns[: length - 1]


def _align(block: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits, first in ASCII order, from a block of turns to a role sequence, if they cost at most ``limit``.

    Each turn is one character: its role's initial or ``?``, in upper case or ``!``
    if it was cut off, or ``x`` if it must go.
    """
    n, m = len(block), len(target)
    slack = limit - (INSERT_COST * (m - n) if m > n else DELETE_COST * (n - m))
    if slack < 0:
        return None
    reach = slack // (INSERT_COST + DELETE_COST)
    low, high = min(0, m - n) - reach, max(0, m - n) + reach
    rest = [[_NEVER] * (m + 2) for _ in range(n + 2)]

    def stay(i: int, j: int) -> tuple[int, str]:
        turn, role = block[i], target[j]
        if turn == "x":
            return _NEVER, KEEP
        cut_off = CUT_OFF_COST if turn == "!" or turn.isupper() else 0
        if turn.lower() == role:
            return cut_off, KEEP
        return (_NEVER if role == "s" else REROLE_COST + cut_off), REROLE

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                rest[i][j] = 0
                continue
            best = DELETE_COST + rest[i + 1][j]
            if j < m:
                if target[j] != "s":
                    best = min(best, INSERT_COST + rest[i][j + 1])
                if i < n:
                    best = min(best, stay(i, j)[0] + rest[i + 1][j + 1])
            rest[i][j] = best
    if rest[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and rest[i][j] == DELETE_COST + rest[i + 1][j]:
            edits.append(DELETE)
            i += 1
        elif j < m and target[j] != "s" and rest[i][j] == INSERT_COST + rest[i][j + 1]:
            edits.append(INSERT)
            j += 1
        else:
            edits.append(stay(i, j)[1])
            i, j = i + 1, j + 1
    return rest[0][0], "".join(edits)


@functools.lru_cache(1 << 14)
def _repair_block(block: str, last: str) -> dict[str, tuple[int, str]]:
    """Per role that can speak last in a repaired block: the cheapest edits that lead there."""
    best: dict[str, tuple[int, str]] = {}
    kept = sum(turn != "x" for turn in block)
    everything = DELETE_COST * len(block) + 2 * INSERT_COST  # delete all turns, then insert up to two
    for length in sorted(range(len(block) + everything // INSERT_COST + 1), key=lambda x: abs(x - kept)):
        for target in _targets(last, length):
            end = target[-1] if target else last
            found = _align(block, target, best[end][0] if end in best else everything)
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that make a sequence of turns, written as in a block, sound."""
    paths = {"": (0, "")}
    for k in range(0, len(turns), BLOCK_TURNS):
        reached: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in paths.items():
            for end, (more, edits) in _repair_block(turns[k : k + BLOCK_TURNS], last).items():
                path = (cost + more, audit + edits)
                reached[end] = min(reached.get(end, path), path)
        paths = reached
    return min(paths[end] for end in ("", "a") if end in paths)


@dataclass
class _Conversation:
    """Faults and turns of the conversation that is being read, in order."""

    key: int | str | None
    turns: list[tuple[str, str]] = field(default_factory=list)
    marks: list[str] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    numbers: list[int] = field(default_factory=lambda: [0, 0, 0])
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            first, last, distinct = self.numbers
            self.numbers = [turn if not distinct else first, turn, distinct + (not distinct or turn != last)]
        if self.turns and self.turns[-1][0][:1] + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        said = text.rstrip(SPACE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        mark = role[:1] if role[:1] in ("s", "u", "a") else "?"
        if not said:
            self.blank += 1
            mark = "x"
        elif digest in self.seen:
            self.duplicate += 1
            mark = "x"
        elif said[-1] not in ".!?":
            self.truncated += 1
            mark = "!" if mark == "?" else mark.upper()
        self.seen.add(digest)
        self.turns.append((role, text))
        self.marks.append(mark)

    def repaired(self) -> tuple:
        cost, audit = cheapest_edits("".join(self.marks))
        turns, last, old = [], "", iter(self.turns)
        for edit in audit:
            role, text = ("", "") if edit == INSERT else next(old)
            if edit == DELETE:
                continue
            role = role if edit == KEEP else _role_after(last)
            turns.append({"role": role, "text": text})
            last = role[0]
        first, final, distinct = self.numbers
        gaps = final - first + 1 - distinct if distinct else 0
        return self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, turns


def _repair(schema: pa.Schema):
    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.repaired())
                    current = _Conversation(key)
                current.add(turn, role, text)
            if done:
                yield written(done)
        if current is not None:
            yield written([current.repaired()])

    return run


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and its repaired ``turns``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``gaps``
    counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns by their first fault, and ``illegal`` the neighbours whose roles don't follow
    each other.  ``audit`` has a letter per edit: Keep, Rerole, Delete, Insert.
    """
    clean = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", F.col("turn").cast("long"), *clean)
    key = conversations.schema["conv_id"].dataType
    ids = {"string": pa.string(), "int": pa.int32()}.get(key.simpleString(), pa.int64())
    numbers = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([pa.field("conv_id", ids), *numbers, pa.field("audit", pa.string()), pa.field("turns", said)])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair(schema), REPAIRED.format(id=key.simpleString()))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The faults and edits of ``repair_conversations``, with a digest in place of the repaired turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
