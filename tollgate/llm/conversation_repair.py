"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or alternates between user and assistant, beginning with the one and ending with the other;
a system turn may precede it. Its repair is a shortest path: each row is kept, given another role or deleted, and turns
can be inserted. What a repair still costs from a row on depends only on the role before it, so these costs form a short
vector. Less its least number, it takes few values. For each of them and each block of rows there is a table entry
(as in the method of the Four Russians) with the vector before the block. Rows are thus read from the last to the first
in blocks; the path is traced from the first, and only there are blocks expanded row by row.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tollgate.llm.common import SPACE

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1   # what the edits cost, and what it costs to leave a row that is cut off

START, SYSTEM, USER, ASSISTANT = range(4)      # the last turn so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", START): SYSTEM} | {("u" if after == USER else "a", before): after for before, after in NEXT.items()}

# A row is written as the initial of its role (x: another role), in upper case if it is cut off; - marks rows that must go.
# Spaces fill the first block.
SYMBOLS = "suaxSUAX- "
BLOCK = 4   # rows in a block


class Repairs:
    """Tables of the costs ahead, by the vector after a row or block."""

    def __init__(self) -> None:
        self.vectors = [self._with_inserts([0, np.inf, np.inf, 0])]
        self.steps: list[list[tuple[int, int]]] = []   # by vector and symbol: the vector before the row, and what it costs more
        for vector in self.vectors:   # grows as new vectors are found
            self.steps.append([self._before(vector, symbol) for symbol in SYMBOLS])

    @staticmethod
    def _with_inserts(costs: list) -> tuple:
        for _ in NEXT:
            costs = [min(own, INSERT + costs[NEXT[state]]) for state, own in enumerate(costs)]
        return tuple(int(cost) for cost in costs)

    @staticmethod
    def _edits(symbol: str, state: int):
        """What can be done with a row: (letter, cost, state after it)."""
        if symbol == " ":
            yield "", 0, state
            return
        yield "D", DELETE, state
        if symbol != "-":
            kept = KEPT.get((symbol.lower(), state))
            if kept is not None:
                yield "K", CUT_OFF * symbol.isupper(), kept
            yield "R", REROLE + CUT_OFF * symbol.isupper(), NEXT[state]

    def _costs_before(self, vector: tuple, symbol: str) -> tuple:
        return self._with_inserts([min(cost + vector[after] for _, cost, after in self._edits(symbol, state)) for state in NEXT])

    def _before(self, vector: tuple, symbol: str) -> tuple[int, int]:
        costs = self._costs_before(vector, symbol)
        least = min(costs)
        normal = tuple(cost - least for cost in costs)
        if normal not in self.vectors:
            self.vectors.append(normal)
        return self.vectors.index(normal), least

    @cached_property
    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """By vector and block: the vector before the block, and what it costs more."""
        step, more = np.array(self.steps).transpose(2, 0, 1)
        jump, gain = step, more
        for _ in range(BLOCK - 1):   # each round puts one more row before the block
            gain = (gain[:, None, :] + more[jump].transpose(0, 2, 1)).reshape(len(step), -1)
            jump = step[jump].transpose(0, 2, 1).reshape(len(step), -1)
        return jump, gain

    @lru_cache(maxsize=None)
    def trace(self, vector: int, symbol: str, state: int) -> tuple[str, int]:
        """The least letters among the cheapest edits up to and with a row, and the state after it."""
        ahead, costs = self.vectors[vector], self._costs_before(self.vectors[vector], symbol)
        letters = ""
        while True:
            edits = [*self._edits(symbol, state), ("I", INSERT, NEXT[state])]
            letter, _, after = min(edit for edit in edits if edit[1] + (costs if edit[0] == "I" else ahead)[edit[2]] == costs[state])
            letters, state = letters + letter, after
            if letter != "I":
                return letters, state

    def repair(self, rows: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of rows, written in SYMBOLS; of equally cheap ones the least in ASCII."""
        jump, gain = self.blocks
        padded = rows.rjust(-(-len(rows) // BLOCK) * BLOCK)
        blocks = np.array([SYMBOLS.index(symbol) for symbol in padded], np.int64).reshape(-1, BLOCK)
        behind, cost, vector = [], 0, 0
        for number in (blocks @ len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1))[::-1]:
            behind.append(vector)
            vector, cost = jump[vector, number], cost + gain[vector, number]
        cost += self.vectors[vector][START]

        edits, state = [], START
        for block, vector in zip(blocks, behind[::-1]):
            expanded = []
            for code in block[::-1]:
                expanded.append(vector)
                vector = self.steps[vector][code][0]
            for code, vector in zip(block, expanded[::-1]):
                letters, state = self.trace(int(vector), SYMBOLS[code], state)
                edits.append(letters)
        while state not in (START, ASSISTANT):
            edits.append("I")
            state = NEXT[state]
        return int(cost), "".join(edits)


@lru_cache(maxsize=100_000)
def cheapest_repair(rows: str) -> tuple[int, str, list[int | None], list[str | None]]:
    """Cost and edits of a repair, and for each turn that it leaves: its row (none if inserted) and new role (none if kept)."""
    cost, edits = _tables().repair(rows)
    row, state, left, roles = 0, START, [], []
    for edit in edits:
        if edit != "D":
            after = KEPT[rows[row].lower(), state] if edit == "K" else NEXT[state]
            left.append(None if edit == "I" else row)
            roles.append(None if edit == "K" else ROLES[after])
            state = after
        row += edit != "I"
    return cost, edits, left, roles


@lru_cache(maxsize=1)
def _tables() -> Repairs:
    return Repairs()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The faults of each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), and its cheapest repair.

    A row is blank, or else a duplicate (its role and text stand in an earlier row), or else truncated (it does not end in
    ``.``, ``!`` or ``?``). Blank rows and duplicates must go. Returns ``conv_id``; ``gaps``, the turn numbers missing between the
    first and the last; how many rows are ``blank``, ``duplicate`` and ``truncated``; ``illegal``, the neighbouring rows whose
    roles may not follow each other; the repair's ``cost``; its ``audit``, a letter for each edit (Keep, Rerole, Delete,
    Insert); and the repaired ``turns`` (``role``, ``text``).

    Rows are ordered by ``turn``, nulls first, then by role and text. Null roles and texts are empty. Rows without a
    ``conv_id`` form one conversation. A whole conversation has to fit into one row.
    """
    @F.pandas_udf("cost long, audit string, rows array<int>, roles array<string>")
    def repair(written: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_repair(own) for own in written], columns=["cost", "audit", "rows", "roles"])

    rows = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.btrim("text", F.lit(SPACE))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.substr(said, F.lit(-1)).isin(".", "!", "?"), "truncated")
    initial = F.substr("role", F.lit(1), F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))

    turns = rows.select("*", F.row_number().over(copies).alias("copy")).select("*", fault.alias("fault")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", symbol.otherwise(known).alias("symbol")))).alias("turns"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        (F.max("turn") - F.min("turn") + 1).alias("span"))
    numbers = F.array_size(F.array_distinct(F.array_compact("turns.turn")))
    initials = F.transform("turns.role", lambda role: F.substr(role, F.lit(1), F.lit(1)))
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns") - 1),
                       lambda first, second: F.concat(first, second))
    repaired = turns.select(
        "*", F.coalesce(F.col("span") - numbers, F.lit(0)).alias("gaps"), F.size(F.filter(
            pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        repair(F.array_join("turns.symbol", "")).alias("repair"))
    left = F.transform(F.arrays_zip("repair.rows", "repair.roles"), lambda turn: F.struct(
        F.coalesce(turn["roles"], F.get("turns", turn["rows"])["role"]).alias("role"),
        F.coalesce(F.get("turns", turn["rows"])["text"], F.lit("")).alias("text")))
    return repaired.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                           left.alias("turns"))


def repair_digests(rows: DataFrame) -> DataFrame:
    """As ``repair_conversations``, with a digest in place of the repaired turns."""
    written = F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text))
    return repair_conversations(rows).select("*", F.sha2(F.array_join(written, "\n"), 256).alias("repaired_sha256")).drop("turns")
