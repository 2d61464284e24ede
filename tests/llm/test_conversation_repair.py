"""Repairs against a search of all paths, and faults worked out by hand."""

from __future__ import annotations

import random
from heapq import heappop, heappush

from tollgate.llm.conversation_repair import cheapest_repair, repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(rows: str) -> tuple[int, str]:
    """The cheapest edits of rows, least letters first, by trying paths in the order of their cost and letters."""
    paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, row, last = heappop(paths)
        if (row, last) in seen:
            continue
        seen.add((row, last))
        if row == len(rows) and last in ("", "a"):
            return cost, edits
        heappush(paths, (cost + 2, edits + "I", row, FOLLOWS[last]))
        if row < len(rows):
            role, cut = rows[row].lower(), rows[row].isupper()
            heappush(paths, (cost + 3, edits + "D", row + 1, last))
            if role != "-":
                heappush(paths, (cost + 2 + cut, edits + "R", row + 1, FOLLOWS[last]))
                if role == FOLLOWS[last] or role == "s" and last == "":
                    heappush(paths, (cost + cut, edits + "K", row + 1, role))


def test_repairs_match_a_search_of_all_paths():
    rng = random.Random(3)
    rows = [""] + [symbol for symbol in "suaxSUAX-"] + [
        "".join(rng.choices("suaxSUAX-", weights=(1, 6, 6, 1, 1, 3, 3, 1, 3), k=rng.randint(1, 40))) for _ in range(3000)]
    for own in rows:
        assert cheapest_repair(own)[:2] == searched(own), own


def test_faults_and_repaired_turns(spark):
    # Invented chat turns.
    rows = [
        (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 1, "user", "What"), (2, 4, "user", " \n"), (2, 4, "user", "What"), (2, None, "system", "Be brief. "),
        (3, 1, None, None), (4, 7, "assistant", "Sure."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    table = spark.createDataFrame([(*row, 9, "x") for row in rows],
                                  "conv_id long, turn long, role string, text string, cost int, audit string")
    got = {row.conv_id: tuple(row)[1:-1] + ([tuple(turn) for turn in row.turns],) for row in repair_conversations(table).collect()}
    assert got == {
        1: (0, 0, 1, 0, 1, 3, "KDK", [("user", "Hello."), ("assistant", "Hi!")]),
        2: (2, 1, 1, 1, 2, 9, "KKDDI", [("system", "Be brief. "), ("user", "What"), ("assistant", "")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Sure.")]),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Who?"), ("assistant", "Me.")]),
    }


def test_long_conversations_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    long = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "concat('Turn ', id, '.') as text")
    row = repair_conversations(long).first()
    assert (row.cost, len(row.turns)) == (20_000, 20_000) and row.audit == "KR" * 10_000
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
