"""Conversation repair against a uniform-cost search over whole edit strings."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from chatframes.llm.conversation_repair import audit, conversation_digests, repair_audits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_audit(turns: str) -> tuple[int, str]:
    """Edits in order of cost and then alphabet, until the roles are sound."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        key = (at, roles[-1:])
        if key in seen:
            continue
        seen.add(key)
        options = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            options.append((4, "D", at + 1, ""))
            if turn != "x":
                cut = 3 * turn.isupper()
                options += [(cut, "K", at + 1, turn.lower()), *((3 + cut, "R", at + 1, r) for r in "ua")]
        for price, edit, place, role in options:
            if re.fullmatch("s?(ua)*u?", roles[-1:].replace("a", "ua") + role):
                heapq.heappush(heap, (cost + price, edits + edit, place, roles + role))


def test_edits_are_the_cheapest_and_first_by_alphabet():
    draw = random.Random(2)
    for _ in range(400):
        turns = "".join(draw.choice("suauauauaoSUAOx") for _ in range(draw.randint(1, 40)))
        assert audit(turns) == plain_audit(turns), turns


def test_a_very_long_conversation():
    cost, edits = audit("ua" * 30_000 + "u" + "ua" * 30_000)
    assert cost == 3 and len(edits) == 120_002 and edits.count("I") == 1


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 2, "assistant", "Hello.", None),
    (2, 0, "user", "One?", None), (2, 1, "user", "One?", None), (2, 3, "assistant", "Cut o", None), (2, 4, "user", " \n", None),
    (3, 5, "assistant", "Sure. ", None), (4, None, None, None, None), (4, None, "user", "Late.", None), (4, 7, "tool", "7!", None),
    (5, 1, "user", "", None)]


def mended(turns):
    audits = repair_audits(turns)
    return audits, repaired_turns(turns, audits)


def test_faults_edits_and_repaired_turns(spark):
    audits, repaired = mended(spark.createDataFrame(TURNS, SCHEMA).repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (1, 1, 1, 1, 2 - 1, 4 + 3 + 4, "KDKD")
    assert got[3] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[4][:5] == (0, 1, 0, 0, 2) and got[4][5] == 4 + 3
    assert got[5] == (0, 1, 0, 0, 0, 4, "D")
    lines: dict[int, list] = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello."]
    assert lines[2] == ["user:One?", "assistant:Cut o"] and lines[3] == ["user:", "assistant:Sure. "]
    assert lines[4] == ["user:Late.", "assistant:7!"] and 5 not in lines
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}


@pytest.mark.parametrize("rows", [[], TURNS * 2])
def test_empty_table_and_repeated_rows(spark, rows):
    audits, repaired = mended(spark.createDataFrame(rows, SCHEMA))
    assert audits.count() == (5 if rows else 0)
    assert repaired.count() == (9 if rows else 0)
    if rows:
        assert {r.conv_id: r.duplicate for r in audits.collect()}[1] == 3


def test_a_long_conversation_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = [(9, n, ("user", "assistant")[n % 2], f"Line {n}.", None) for n in range(9001)]
        audits, repaired = mended(spark.createDataFrame(turns, SCHEMA))
        row = audits.first()
        assert (row.cost, row.audit) == (3, "K" * 9001 + "I")
        text = "\n".join([*(f"{r}:{t}" for _, _, r, t, _ in turns), "assistant:"])
        assert conversation_digests(repaired).first().repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
