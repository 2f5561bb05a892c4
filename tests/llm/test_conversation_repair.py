"""Repairs equal the cheapest of all possible edits; all conversations are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from cinesync.llm.conversation_repair import SYMBOLS, cheapest_edits, compress, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")
INSERTED = [(5 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]


def plain_repair(symbols: str) -> tuple[int, str]:
    """Try every edit of every row, with up to two inserted messages around each."""
    choices = []
    for s in symbols:
        extra = 5 if s.isupper() else 0
        stay = [] if s == "x" else [(extra, "K", s.lower()), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        choices += [INSERTED, [(2, "D", ""), *stay]]
    tried = itertools.product(*choices, INSERTED)
    return min((sum(c for c, _, _ in t), "".join(e for _, e, _ in t)) for t in tried if LEGAL.fullmatch("".join(r for _, _, r in t)))


def test_edits_equal_those_of_a_full_search():
    sequences = ["".join(s) for n in range(3) for s in itertools.product(SYMBOLS, repeat=n)]
    chance = random.Random(2)
    sequences += ["".join(chance.choices(SYMBOLS, k=3)) for _ in range(60)]
    assert cheapest_edits(sequences) == [plain_repair(s) for s in sequences]


def test_edits_do_not_depend_on_what_else_is_in_the_batch():
    chance = random.Random(3)
    sequences = ["".join(chance.choices("suaoUAx", weights=[1, 9, 9, 1, 2, 2, 2], k=chance.choice([0, 1, 5, 9, 700]))) for _ in range(200)]
    together = cheapest_edits(sequences)
    assert together == [cheapest_edits([s])[0] for s in sequences]


def test_rules_spell_out_the_sequences_and_leave_no_pair_twice():
    chance = random.Random(4)
    sequences = [np.array(chance.choices(range(3), k=chance.randint(0, 60))) for _ in range(40)] + [np.zeros(33, dtype=int)]
    rules, written = compress(sequences)

    def spelled(symbol: int) -> list[int]:
        return [symbol] if symbol < len(SYMBOLS) else [t for s in rules[symbol - len(SYMBOLS)] for t in spelled(s)]

    assert [[t for s in w.tolist() for t in spelled(s)] for w in written] == [s.tolist() for s in sequences]
    assert sum(map(len, written)) < sum(map(len, sequences)) / 3


def test_each_fault_is_counted_and_mended(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 2, "user", "Yes."), (2, 5, "assistant", "cut o"), (2, 6, "assistant", "\t \n"),
        (3, None, "tool", "Why?"), (3, 1, "user", "So."), (4, 1, "user", None), (4, None, None, "x."), (None, 3, "assistant", "No. "),
        (5, 0, "user", "One."), (5, 1, "user", "Two."), (5, 2, "user", "Three."), (5, 3, "assistant", "Four."),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, cost int")
    got = {r[0]: (*r[1:8], [tuple(m) for m in r.messages]) for r in repair_conversations(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]),
        2: (3, 1, 1, 1, 3, 7, "KDRDD", [("user", "Hi?"), ("assistant", "Yes.")]),
        3: (0, 0, 0, 0, 1, 2, "RR", [("user", "Why?"), ("assistant", "So.")]),
        4: (0, 1, 0, 0, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "D", []),
        5: (0, 0, 0, 0, 2, 1, "KRKK", [("user", "One."), ("assistant", "Two."), ("user", "Three."), ("assistant", "Four.")]),
    }
    assert repair_conversations(table.where("conv_id = 9")).count() == 0
