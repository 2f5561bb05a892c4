"""Repair the turn structure of conversations with the cheapest edits.

A conversation becomes a sequence of symbols, one per row, for the row's role and fault. Re-Pair gives a
pair of symbols that occurs often a rule of its own, again and again, over all conversations of a batch.
The cheapest edits over a stretch of rows depend only on what came before it (nothing, a system
message, an open question or a full exchange), so every rule has a small matrix of costs from state to
state, each with the edits that reach it. A rule's matrix is the min-plus product of those of its two
symbols; it is computed once and serves every conversation that holds the rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# Small letters are roles by their initial (o: any other), capitals the same with a truncated text; x has to go.
SYMBOLS = "suaoSUAOx"
MUST_GO = "x"
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
WHITE = " \t\n\x0b\f\r"
ROPE_LETTERS = 64

# A stretch's edits: a string, or a pair of ropes if it is long.
Rope = str | tuple
Entry = tuple[int, Rope] | None
Matrix = list[list[Entry]]


def letters(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        else:
            stack += (node[1], node[0])
    return "".join(out)


def joined(left: Rope, right: Rope) -> Rope:
    if not left or not right:
        return left or right
    short = isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= ROPE_LETTERS
    return left + right if short else (left, right)


def better(new: tuple[int, Rope], old: Entry) -> bool:
    """Cheaper, or equally cheap with edits that come first in ASCII order.

    Of two equally cheap edits of the same rows neither begins with the other, so the
    choice also holds when more edits follow.
    """
    return old is None or new[0] < old[0] or new[0] == old[0] and new[1] != old[1] and letters(new[1]) < letters(old[1])


def product(left: Matrix, right: Matrix) -> Matrix:
    out: Matrix = [[None] * 4 for _ in range(4)]
    for row, into in zip(left, out):
        for first, onward in zip(row, right):
            if first:
                for state, second in enumerate(onward):
                    if second and (into[state] is None or first[0] + second[0] <= into[state][0]):
                        entry = first[0] + second[0], joined(first[1], second[1])
                        if better(entry, into[state]):
                            into[state] = entry
    return out


def insertions() -> Matrix:
    """Any number of inserted messages, which are never system messages."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        reached, at = 0, state
        while out[state][at] is None:
            out[state][at] = reached * INSERT_COST, INSERT * reached
            reached, at = reached + 1, ANSWERED if at == ASKED else ASKED
    return out


def row_matrix(symbol: str) -> Matrix:
    """Insertions before a row, then what may happen to it."""
    edits: Matrix = [[None] * 4 for _ in range(4)]

    def offer(state: int, to: int | None, cost: int, edit: str) -> None:
        if to is not None and better((cost, edit), edits[state][to]):
            edits[state][to] = cost, edit

    extra = TRUNCATED_COST if symbol.isupper() else 0
    for state in range(4):
        offer(state, state, DELETE_COST, DELETE)
        if symbol != MUST_GO:
            offer(state, NEXT.get(symbol.lower(), {}).get(state), extra, KEEP)
            for role in "ua":
                offer(state, NEXT[role].get(state), extra + REROLE_COST, REROLE)
    return product(insertions(), edits)


def compress(sequences: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: the rules, numbered after the first symbols, and the sequences written with them.

    Each round replaces the most frequent pairs, leaving out those that share a symbol with a more
    frequent one, until no pair occurs twice.
    """
    flat = np.concatenate([part for sequence in sequences for part in (sequence, [-1])]).astype(np.int64) if sequences else np.empty(0, np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        left, right = flat[:-1], flat[1:]
        inside = np.flatnonzero((left >= 0) & (right >= 0))
        pairs = left[inside] << 32 | right[inside]
        values, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts > 1)
        often = often[np.lexsort((values[often], -counts[often]))]
        used: set[int] = set()
        chosen = {}
        for value in values[often].tolist():
            pair = value >> 32, value & 0xFFFFFFFF
            if used.isdisjoint(pair):
                used.update(pair)
                chosen[value] = pair
        if not chosen:
            break
        gone = np.zeros(len(flat), dtype=bool)
        replaced = False
        order = np.argsort(pairs, kind="stable")
        for value, (a, b) in chosen.items():
            at = inside[order[slice(*np.searchsorted(pairs, [value, value + 1], sorter=order))]]
            if a == b:  # in a run of one symbol every other pair counts
                run = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            if len(at) > 1:
                flat[at], gone[at + 1], replaced = len(SYMBOLS) + len(rules), True, True
                rules.append((a, b))
        if not replaced:
            break
        flat = flat[~gone]
    ends = np.flatnonzero(flat < 0)
    return rules, [flat[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends)]


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits, one letter each, that give every sequence an order of roles that a chat may have."""
    distinct = dict.fromkeys(sequences)
    rules, written = compress([np.array([SYMBOLS.index(s) for s in sequence], dtype=np.int64) for sequence in distinct])
    matrices = [row_matrix(symbol) for symbol in SYMBOLS]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    last = insertions()
    for sequence, symbols in zip(distinct, written):
        level = [matrices[s] for s in symbols] or [last]
        while len(level) > 1:  # halve the number of factors, so that ropes stay shallow
            level = [product(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        ends = product(level[0], last)[START]
        best = ends[START]
        if ends[ANSWERED] and better(ends[ANSWERED], best):
            best = ends[ANSWERED]
        distinct[sequence] = best[0], letters(best[1])
    return [distinct[sequence] for sequence in sequences]


def places(symbols: str, edits: str) -> list[int]:
    """Where the repaired messages come from: 4 * row, plus 1 or 2 for a new role of user or assistant; -1 and -2 are inserted."""
    out, row, state = [], 0, START
    for edit in edits:
        if edit != DELETE:
            role = symbols[row].lower() if edit == KEEP else "a" if state == ASKED else "u"
            state = NEXT[role][state]
            new = 2 if role == "a" else 1
            out.append(-new if edit == INSERT else 4 * row + (edit == REROLE) * new)
        row += edit != INSERT
    return out


def repaired(symbols: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in symbols:
        found = cheapest_edits(batch.tolist())
        yield pd.DataFrame({"cost": [cost for cost, _ in found], "audit": [edits for _, edits in found],
                            "places": [places(sequence, edits) for sequence, (_, edits) in zip(batch, found)]})


def repair_conversations(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Give every conversation an optional system message, then questions and answers in turn; one row each.

    A row is ``blank`` without anything but white space, else ``duplicate`` if its role and text came
    before, else ``truncated`` if it does not end with a full stop, exclamation or question mark. Blank and
    duplicate rows are deleted. The other edits are those that cost least: a new role 1, a deletion 2, an
    inserted empty message 5, and 5 for each truncated row that stays.

    Returns the conversation's id, the number of rows with each fault, ``gaps`` (missing turn numbers),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit`` (K keep, R new role,
    D delete, I insert; the first in ASCII order of equally cheap ones) and the repaired ``messages``.

    Rows are ordered by turn, those without a turn first, then by role and text. Null roles and texts
    count as empty; rows without an id are one conversation. Other columns are not read. An empty table
    gives no rows.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    rows = conversations.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = (F.when(said == "", "blank").when(F.col("again") > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    marked = rows.select(
        "*", F.row_number().over(in_order).alias("position"), F.concat(F.lag(initial).over(in_order), initial).alias("pair"),
        F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))).alias("again")
    ).withColumn("fault", fault)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = lambda condition: F.count_if(condition).cast("long")
    gathered = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("pair").isNotNull() & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("position", symbol.alias("symbol"), "role", "text"))).alias("rows"))
    repair = pandas_udf(repaired, "cost long, audit string, places array<int>")
    solved = gathered.withColumn("repair", repair(F.array_join("rows.symbol", "")))
    return solved.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                         F.transform("repair.places", repaired_message).alias("messages"))


def repaired_message(place: Column) -> Column:
    row = F.get("rows", F.floor(place / 4).cast("int"))
    new = F.when(place < 0, -place).otherwise(place % 4)
    return F.struct(F.when(new == 1, "user").when(new == 2, "assistant").otherwise(row["role"]).alias("role"),
                    F.when(place < 0, "").otherwise(row["text"]).alias("text"))
