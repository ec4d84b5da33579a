"""Repair of conversations whose messages are missing, repeated, cut off or under the wrong role.

A sound conversation may open with a system message and then alternates between user
and assistant, ending with the assistant. The cheapest edits that give such an order are
found with precomputed tables: a message is one of a few symbols, and what the rest of a
conversation costs, seen from each place of the order, is a vector that takes few different
forms once its minimum is taken off. So one table holds, for every vector and every block of
``BLOCK`` symbols, the vector before the block. A conversation is crossed from its end by
one lookup a block. Then the blocks are opened in the other direction, which meets the
choices in reading order, so that ties can be settled by the first edit that differs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4
SPACE = " \t\n\x0b\x0c\r"

# Places in the order: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a message of each role leads from each place; what is not listed is out of order.
LEADS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
# The role that a new or renamed message takes at each place.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

# Symbols: no message (fills the last block), one to delete, and each role's initial, whole or cut off.
FILLER, FAULTY = 0, 1
INITIALS = ("s", "u", "a", "")
SYMBOLS = 2 + 2 * len(INITIALS)


def _next(place: int) -> int:
    return LEADS[place, WANTED[place][0]]


def _edits(symbol: int, place: int) -> list[tuple[str, int, int]]:
    """What can be done with a message at ``place``: (edit, cost, place after it)."""
    found = [("D", DELETE, place)]
    if symbol != FAULTY:
        initial, extra = INITIALS[(symbol - 2) // 2], TRUNCATED * (symbol % 2)
        if (place, initial) in LEADS:
            found.append(("K", extra, LEADS[place, initial]))
        found.append(("R", REROLE + extra, _next(place)))
    return found


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(cost, INSERT + costs[_next(place)]) for place, cost in enumerate(costs)]
    return tuple(costs)


class Tables:
    """Cost vectors of the rest of a conversation, and how messages and blocks of messages change them."""

    def __init__(self) -> None:
        far = 99
        self.vectors = [_with_inserts([0, far, far, 0])]
        known, step, added = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows while new vectors appear
            row = []
            for symbol in range(SYMBOLS):
                costs = list(vector)
                if symbol != FILLER:
                    costs = [min(cost + vector[to] for _, cost, to in _edits(symbol, place)) for place in range(4)]
                costs = _with_inserts(costs)
                low = min(costs)
                form = tuple(cost - low for cost in costs)
                if form not in known:
                    known[form] = len(known)
                    self.vectors.append(form)
                row.append((known[form], low))
            step.append([form for form, _ in row])
            added.append([low for _, low in row])
        self.step, self.added = np.array(step), np.array(added)
        at, cost = np.arange(len(step))[:, None], np.zeros((len(step), 1), int)
        for _ in range(BLOCK):  # puts each symbol before all blocks so far
            cost = (cost[:, None, :] + self.added[at].transpose(0, 2, 1)).reshape(len(step), -1)
            at = self.step[at].transpose(0, 2, 1).reshape(len(step), -1)
        self.block_step, self.block_cost = at, cost

    @cache
    def choose(self, after: int, symbol: int, place: int) -> tuple[str, int]:
        """The least edits of a message, and of new ones before it, that cost no more than they must; and the place after them."""
        rest, here = self.vectors[after], self.vectors[self.step[after, symbol]]
        least = here[place] + self.added[after, symbol]
        options = [(edit, "", to) for edit, cost, to in _edits(symbol, place) if cost + rest[to] == least]
        if INSERT + here[_next(place)] == here[place]:
            options.append(("I", *self.choose(after, symbol, _next(place))))
        edit, more, to = min(options)
        return edit + more, to

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """Cost and edits of a conversation: K keep, R rename the role, D delete, I insert; the ASCII-least of the cheapest."""
        filled = np.zeros(-(-len(symbols) // BLOCK) * BLOCK, int)
        filled[: len(symbols)] = symbols
        blocks = filled.reshape(-1, BLOCK)
        codes = blocks @ (SYMBOLS ** np.arange(BLOCK)[::-1])
        ends, cost = [0], 0
        for code in codes[::-1]:
            cost += int(self.block_cost[ends[-1], code])
            ends.append(int(self.block_step[ends[-1], code]))
        cost += self.vectors[ends.pop()][START]
        edits, place = [], START
        for block in blocks:
            after = [ends.pop()]
            for symbol in block[:0:-1]:
                after.append(self.step[after[-1], symbol])
            for symbol, rest in zip(block.tolist(), after[::-1], strict=True):
                if symbol != FILLER:
                    made, place = self.choose(int(rest), symbol, place)
                    edits.append(made)
        while self.vectors[0][place]:
            edits.append("I")
            place = _next(place)
        return cost, "".join(edits)


@cache
def tables() -> Tables:
    return Tables()


def _repaired(edits: str, initials: np.ndarray) -> list[dict]:
    """The messages that stay or are new: ``row`` of the source (null for a new one) and ``role`` where it changes."""
    parts, row, place = [], 0, START
    for edit in edits:
        if edit in "KR":
            parts.append({"row": row, "role": None if edit == "K" else WANTED[place]})
        elif edit == "I":
            parts.append({"row": None, "role": WANTED[place]})
        if edit != "D":
            place = LEADS[place, initials[row]] if edit == "K" else _next(place)
        row += edit != "I"
    return parts


REPAIR = "blank long, duplicate long, truncated long, cost long, edits string, parts array<struct<row: int, role: string>>"


def _repair(states: pd.Series, initials: pd.Series, digests: pd.Series) -> pd.DataFrame:
    results = []
    for state, initial, digest in zip(states, initials, digests, strict=True):
        blank, cut = state == 0, state == 1
        first = np.zeros(len(state), bool)
        first[np.unique(digest, return_index=True)[1]] = True
        duplicate = ~first & ~blank
        cut &= ~duplicate
        role = np.array([INITIALS.index(i) if i in INITIALS else len(INITIALS) - 1 for i in initial], int)
        symbols = np.where(blank | duplicate, FAULTY, 2 + 2 * role + cut)
        cost, edits = tables().repair(symbols)
        results.append((blank.sum(), duplicate.sum(), cut.sum(), cost, edits, _repaired(edits, initial)))
    return pd.DataFrame(results, columns=["blank", "duplicate", "truncated", "cost", "edits", "parts"])


def _state(text: Column) -> Column:
    """0 for a text without visible characters, 1 for one that does not end like a sentence, else 2."""
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(end == "", 0).when(~end.isin(".", "!", "?"), 1).otherwise(2)


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation in ``messages`` (conv_id, turn, role, text), and its cheapest repair.

    Messages are taken by turn, nulls first, then role and text. The first fault of each counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no sentence end). ``gaps`` are missing turns
    and ``illegal`` neighbours whose roles are out of order. Blank and repeated messages are deleted. ``edits`` has
    a letter an edit, ``cost`` what they cost, and ``messages`` what they give: a list of role and text.

    A null role or text is read as one space. Rows without conv_id are one conversation. One row for each
    conversation, also for those of ``conversations`` (conv_id) that have no message left; an empty table gives none. A
    conversation is one value of the result, so its texts have to fit into a task.
    """
    space = F.lit(" ")
    row = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    grouped = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    if conversations is not None:
        lost = conversations.select("conv_id").distinct().join(messages.select("conv_id"), "conv_id", "left_anti")
        grouped = grouped.unionByName(lost.withColumn("rows", F.array().cast(grouped.schema["rows"].dataType)))
    initials = F.transform("rows", lambda r: F.left(r["role"], F.lit(1)))
    found = grouped.select(
        "conv_id",
        "rows",
        F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull())).alias("turns"),
        initials.alias("initials"),
        F.pandas_udf(_repair, REPAIR)(
            F.transform("rows", lambda r: _state(r["text"])), initials, F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"]))
        ).alias("r"),
    )
    pairs = F.zip_with("initials", F.slice("initials", 2, F.greatest(F.size("initials"), F.lit(1))), lambda a, b: F.concat(a, b))
    message = lambda p: F.struct(
        F.coalesce(p["role"], F.get("rows", p["row"])["role"]).alias("role"),
        F.coalesce(F.get("rows", p["row"])["text"], F.lit("")).alias("text"),
    )
    return found.select(
        "conv_id",
        F.when(F.size("turns") > 0, F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns")).otherwise(0).alias("gaps"),
        "r.blank",
        "r.duplicate",
        "r.truncated",
        # The last message has no neighbour, so its pair is null.
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "r.cost",
        "r.edits",
        F.transform("r.parts", message).alias("messages"),
    )
