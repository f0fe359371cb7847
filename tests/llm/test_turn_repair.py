"""Conversation repair against a search over all edits; all chat turns here are made up for the test."""

import heapq
import random
import re

import pytest

from lineworks.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(turns: str) -> tuple[int, str]:
    """Uniform-cost search over all edit sequences, each with the roles that it leads to."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, k, roles = heapq.heappop(heap)
        if k == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (k, roles) in done:
            continue
        done.add((k, roles))
        steps = [(3, "I", k, r) for r in "ua"]
        if k < len(turns):
            steps.append((4, "D", k + 1, ""))
            if turns[k] != "x":
                cut_off = 3 * (turns[k] in "SUA!")
                role = turns[k].lower().replace("!", "?")
                steps += [(cut_off, "K", k + 1, role)] + [(cut_off + 3, "R", k + 1, r) for r in "ua"]
        for more, edit, at, role in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, audit + edit, at, roles + role))
    raise AssertionError("every conversation can be repaired")


def test_edits_are_the_cheapest_and_first_of_all():
    pick = random.Random(5)
    for _ in range(1500):
        turns = "".join(pick.choices("suaSUA?!x", weights=[1, 4, 4, 1, 2, 2, 1, 1, 2], k=pick.randrange(8)))
        assert cheapest_edits(turns) == cheapest_by_search(turns), turns


def test_blocks_chain_to_the_result_of_one_alignment(monkeypatch):
    pick = random.Random(6)
    cases = ["".join(pick.choices("suaUAx?", weights=[1, 5, 5, 1, 1, 2, 1], k=20)) for _ in range(60)]
    whole = [cheapest_edits(c) for c in cases]
    for size in (1, 3, 7):
        monkeypatch.setattr("lineworks.llm.turn_repair.BLOCK_TURNS", size)
        assert [cheapest_edits(c) for c in cases] == whole


def test_long_conversations_are_repaired():
    cost, audit = cheapest_edits("ua" * 20000 + "a")
    assert (cost, audit.count("I"), len(audit)) == (3, 1, 40002)


def said(row) -> list[tuple[str, str]]:
    return [tuple(t) for t in row["turns"]]


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "What is it?"), (2, 0, "user", "What is it?"), (2, 3, "assistant", "It is a pump."), (2, 4, "user", " \n"),
        (3, 5, "user", "Tell me more"), (3, None, None, None),
        (4, 1, "assistant", "So it is."),
        (None, 1, "user", "Is it on?"), (None, 2, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert (got[1].cost, got[1].audit, len(said(got[1]))) == (0, "KKK", 3)
    assert (got[2].gaps, got[2].duplicate, got[2].blank, got[2].illegal) == (2, 1, 1, 1)
    assert (got[2].audit, said(got[2])) == ("KDKD", [("user", "What is it?"), ("assistant", "It is a pump.")])
    assert (got[3].blank, got[3].truncated, got[3].audit, said(got[3])) == (1, 1, "DD", [])
    assert (got[4].audit, said(got[4])) == ("IK", [("user", ""), ("assistant", "So it is.")])
    assert got[None].audit == "KK"


@pytest.mark.parametrize("kind", ["long", "int", "string"])
def test_empty_table_and_key_types(spark, kind):
    schema = f"conv_id {kind}, turn long, role string, text string, audit string, cost long"
    assert repair_digests(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(7 if kind != "string" else "7", 1, "user", "Go.", "x", 1)], schema)
    one = repair_digests(rows)
    assert one.schema["conv_id"].dataType == rows.schema["conv_id"].dataType
    assert one.first().audit == "KI"
