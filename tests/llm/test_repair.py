"""Conversation repair against a search over all edit sequences."""

import hashlib
import random
from itertools import product

from rowmill.llm import repair


def cheapest_by_trying_all(rows, max_inserts=2):
    """Lowest (cost, audit) over every way to edit ``rows`` (initial, fault) with few inserted messages."""
    best = None
    for edits in product("KRD", repeat=len(rows)):
        for gaps in product(range(max_inserts + 1), repeat=len(rows) + 1):
            if sum(gaps) > max_inserts:
                continue
            audit, cost, roles = "I" * gaps[0], 5 * sum(gaps), ["?"] * gaps[0]
            for (initial, fault), edit, after in zip(rows, edits, gaps[1:]):
                if edit != "D":
                    roles.append(initial if edit == "K" else "?")
                    cost += 5 * (fault == "truncated") + (edit == "R")
                    cost += 10**6 * (fault in ("blank", "duplicate"))
                else:
                    cost += 2
                audit += edit + "I" * after
                roles += ["?"] * after
            body = roles[1:] if roles[:1] == ["s"] else roles
            # Free roles take whatever the alternation asks for.
            fits = len(body) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
            if fits and (body or not roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_agenda_finds_the_cheapest_edits():
    rng = random.Random(5)
    for _ in range(150):
        rows = [(rng.choice("suax "), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 4))]
        (found,) = repair.lightest_derivations(rows).values()
        assert found == cheapest_by_trying_all(rows), rows


# Made-up conversations, damaged in several ways.
TURNS = [
    (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."),
    (2, 0, "system", "Be brief."), (2, 1, "user", "And then"), (2, 1, "user", "And then"), (2, 3, "assistant", "Done."),
    (3, None, None, None), (3, 0, "assistant", " \t"),
    (None, 0, "user", "Whose is this?"),
    *[(4, i, "user" if i % 3 else "assistant", f"Line {i % 7}." if i % 5 else "cut") for i in range(40)],
]


def test_parts_give_the_same_repair(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    whole = {r.conv_id: r for r in repair.repair_summary(repair.repair_conversations(turns)).collect()}
    assert set(whole) == {1, 2, 3, 4}
    for part_rows, part_bytes in ((1, 10**9), (3, 10**9), (1000, 20)):
        mended = repair.repair_conversations(turns, part_rows=part_rows, part_bytes=part_bytes)
        parts = {r.conv_id: r for r in repair.repair_summary(mended).collect()}
        assert {c: r.asDict() for c, r in parts.items()} == {c: r.asDict() for c, r in whole.items()}
    assert (whole[1].audit, whole[1].cost) == ("KK", 0)
    assert (whole[2].gaps, whole[2].duplicate, whole[2].truncated) == (1, 1, 1)
    assert (whole[3].audit, whole[3].blank, whole[3].repaired_sha256) == ("DD", 2, hashlib.sha256(b"").hexdigest())


def test_messages_after_repair(spark):
    turns = spark.createDataFrame([(1, 0, "user", "One."), (1, 1, "user", "Two."), (1, 2, "user", "Two.")], "conv_id long, turn long, role string, text string")
    row = repair.repair_conversations(turns).first()
    assert row.audit == "KRD"
    assert [(m.role, m.text) for m in row.messages] == [("user", "One."), ("assistant", "Two.")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_summary(repair.repair_conversations(turns)).count() == 0
