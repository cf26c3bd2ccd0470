"""Repairs of conversations against trying every repair.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from strata.llm import conversations as c

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def every_repair(roles, faults):
    """The cheapest legal repair, by trying all edits of all turns with up to one insertion between them."""
    best = None
    per_turn = []
    for role, fault in zip(roles, faults):
        options = [("D", "", 2)]
        if fault not in "bd":
            extra = 5 if fault == "t" else 0
            options += [("K", role, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        per_turn.append(options)
    inserts = [("", "", 0), ("I", "u", 5), ("I", "a", 5)]
    for choice in itertools.product(*per_turn):
        for gaps in itertools.product(inserts, repeat=len(roles) + 1):
            parts = [gaps[0]]
            for edit, gap in zip(choice, gaps[1:]):
                parts += [edit, gap]
            if LEGAL.match("".join(p[1] for p in parts)):
                found = (sum(p[2] for p in parts), "".join(p[0] for p in parts))
                best = found if best is None else min(best, found)
    return best


def test_cheapest_repair_equals_trying_all():
    rng = random.Random(5)
    for _ in range(250):
        n = rng.randint(1, 4)
        roles = "".join(rng.choice("suuaa?") for _ in range(n))
        faults = "".join(rng.choice("---tbd") for _ in range(n))
        cost, edits, made = c.finish(c.survivors(roles, faults))
        assert (cost, "".join(edits)) == every_repair(roles, faults), (roles, faults)
        assert LEGAL.match("".join(made).replace("-", ""))


def test_blocks_give_the_repair_of_the_whole():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randint(2, 40)
        roles = "".join(rng.choice("suuaaa?") for _ in range(n))
        faults = "".join(rng.choice("----tbd") for _ in range(n))
        cuts = sorted({0, n, *(rng.randint(1, n - 1) for _ in range(rng.randint(1, 6)))})
        blocks = [(roles[a:b], faults[a:b]) for a, b in zip(cuts, cuts[1:])]
        borders = c.border_states([c.summarise(*b) for b in blocks])
        parts = [c.decide(*b, *border, i == len(blocks) - 1) for i, (b, border) in enumerate(zip(blocks, borders))]
        _, edits, made = c.finish(c.survivors(roles, faults))
        assert " ".join(p[0] for p in parts) == " ".join(edits)
        assert " ".join(p[1] for p in parts) == " ".join(made)


def test_decided_turns_leave_memory(monkeypatch):
    held = {"now": 0, "most": 0}

    class Counted(c.Node):
        __slots__ = ()

        def __init__(self, *args):
            super().__init__(*args)
            held["now"] += 1
            held["most"] = max(held["most"], held["now"])

        def __del__(self):
            held["now"] -= 1

    monkeypatch.setattr(c, "Node", Counted)
    found = c.survivors("ua" * 20_000, "-" * 40_000)
    assert found[c.ASSISTANT][0] == 0 and set(found[c.ASSISTANT][1]) == {"K"}
    assert held["most"] < 50


def rows_of(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, fault int")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief.", 0),
        (1, 1, "user", "Hello.", 0),
        (1, 2, "user", "Hello.", 0),
        (1, 4, "assistant", "Hi!\n", 0),
        (2, None, None, None, 0),
        (2, None, "user", "", 0),
        (3, 7, "assistant", "Only this.", 0),
        (3, 7, "assistant", "Only this.", 0),
        (4, 0, "user", "One?", 0),
        (4, 1, "", "Two.", 0),
        (5, 0, "user", "cut off", 0),
        (5, 1, "assistant", "Fine.", 0),
        (None, 1, "assistant", "Yes.", 0),
        (None, 0, "user", "Well?", 0),
    ]
    found = {r["conv_id"]: r.asDict() for r in c.report(c.repair(rows_of(spark, turns))).collect()}
    one = found[1]
    assert (one["gaps"], one["duplicate"], one["illegal"], one["cost"], one["audit"]) == (1, 1, 1, 2, "KKDK")
    assert one["repaired_sha256"] == digest("system:Be brief.", "user:Hello.", "assistant:Hi!\n")
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["repaired_sha256"]) == (0, 2, "DD", digest(""))
    assert (found[3]["duplicate"], found[3]["audit"], found[3]["cost"]) == (1, "DD", 4)
    assert (found[4]["audit"], found[4]["repaired_sha256"]) == ("KR", digest("user:One?", "assistant:Two."))
    assert (found[5]["truncated"], found[5]["audit"], found[5]["cost"]) == (1, "DD", 4)
    assert found[None]["audit"] == "KK"
    assert c.report(c.repair(rows_of(spark, []))).count() == 0


def test_long_conversation_is_cut_and_joined(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_BITS", 3)
    rng = random.Random(7)
    turns = []
    for conversation in range(6):
        for turn in range(rng.randint(1, 120)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system"])
            text = rng.choice(["", "same.", f"new {turn}.", f"new {turn}", f"more {turn}?"])
            turns.append((conversation, turn, role, text, 0))
    seen, roles, faults = set(), {}, {}
    for conversation, _, role, text, _ in turns:
        fault = "b" if not text else "d" if (conversation, role, text) in seen else "-" if text[-1] in ".?" else "t"
        seen.add((conversation, role, text))
        roles[conversation] = roles.get(conversation, "") + role[0]
        faults[conversation] = faults.get(conversation, "") + fault
    rng.shuffle(turns)
    for row in c.report(c.repair(rows_of(spark, turns))).collect():
        cost, edits, _ = c.finish(c.survivors(roles[row.conv_id], faults[row.conv_id]))
        assert (row.cost, row.audit) == (cost, "".join(edits))
        assert row.duplicate == faults[row.conv_id].count("d")
