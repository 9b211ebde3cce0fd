"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random

import pytest

from scrutin.llm import conversation_repair as repair

NAMES = {"u": "user", "a": "assistant", "s": "system", "o": "tool"}


def well_formed(roles: str) -> bool:
    roles = roles.removeprefix("s") if len(roles) > 1 else roles
    return roles == "ua" * (len(roles) // 2)


def cheapest(turns: str) -> tuple[int, str]:
    """The best repair of up to four turns, by enumeration with up to two insertions before each and at the end."""
    options = []
    for role, state in zip(turns[::2], turns[1::2]):
        more = 5 if state == "t" else 0
        own = [(2, "D", "")]
        if state != "x":
            own += [(1 + more, "R", "u"), (1 + more, "R", "a")] + ([(more, "K", role)] if role != "o" else [])
        options.append(own)
    gaps = [(5 * len(r), "I" * len(r), r) for r in ("", "u", "a", "ua", "au")]
    steps = [gaps, *itertools.chain.from_iterable((o, gaps) for o in options)]
    tried = (functools.reduce(lambda x, y: (x[0] + y[0], x[1] + y[1], x[2] + y[2]), edits) for edits in itertools.product(*steps))
    return min((cost, audit) for cost, audit, roles in tried if well_formed(roles))


@pytest.mark.parametrize("size", [1, 2, 3])
def test_cells_hold_the_cheapest_edits(size):
    every = ["".join(t) for t in itertools.product(*["suao", ".tx"] * size)]
    for turns in random.Random(1).sample(every, min(len(every), 150)):
        cell = repair.parse(turns)
        cost, edits = min(cell[s] for s in repair.WHOLE if s in cell)
        assert (cost, edits.translate(str.maketrans("JS", "IR"))) == cheapest(turns)


def test_every_split_gives_the_same_cell():
    turns = "s.u.u.atu.uxa.otu.a.axu."
    whole = repair.parse(turns)
    for cut in range(2, len(turns), 2):
        assert repair.join_spans(repair.parse(turns[:cut]), repair.parse(turns[cut:])) == whole


@pytest.mark.parametrize("block", [4096, 2])
def test_repairs_a_table(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    # Made-up conversations with every fault; extra and clashing columns.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"), (1, 2, "assistant", "Yes?"), (1, 5, "user", " \n"), (1, 6, "user", "Bye."),
        (2, None, "system", "Be kind."), (2, 1, "user", "Why"), (2, 2, "assistant", "So."),
        (3, None, None, None),
        (4, 1, "tool", "Ran it."), (4, 2, "assistant", "Done!"),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    repairs, turns = repair.find_repairs(df)
    assert sorted(map(tuple, repairs.collect())) == [
        (1, 2, 1, 1, 0, 2, 6, "KKDDD"),
        (2, 0, 0, 0, 1, 0, 3, "RDK"),
        (3, 0, 1, 0, 0, 0, 2, "D"),
        (4, 0, 0, 0, 0, 1, 1, "RK"),
    ]
    texts = {1: "user:Hi.\nassistant:Yes?", 2: "user:Be kind.\nassistant:So.", 4: "user:Ran it.\nassistant:Done!"}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(turns).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_no_turns(spark):
    repairs, turns = repair.find_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repairs.count() == turns.count() == repair.conversation_digests(turns).count() == 0
