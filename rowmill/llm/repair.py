"""Repairing the structure of conversations by the lightest derivation.

A training conversation is an optional system message followed by user and assistant
messages in turn. Damaged ones are mended by edits: keep a message, change its role,
delete it, or insert an empty one. Which edits are cheapest is a weighted deduction: an
item says that the first ``i`` messages are mended and which role came last, and each
deduction joins an item with one edit. Items wait on an agenda ordered by cost, messages
covered and audit (the edits' initials). No deduction makes an item lighter and none
changes the order of two items for the same messages, so an item is final once it is
popped, and the first final goal is the best repair.

Conversations of ordinary size are mended whole in one task. Longer ones are cut into
parts, each part is derived for every role before and after it, and deductions that join
neighbouring parts choose among them. The result does not depend on the cut.

Defined results: messages stand in the order of ``turn`` (nulls first), then role and text;
null roles and texts count as empty; rows without ``conv_id`` belong to no conversation and
are left out; repeated rows are duplicates; a conversation of which nothing is left has no
messages; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.operators.ranking import with_positions
from rowmill.session import work_root

PART_ROWS = 1024
PART_BYTES = 32 * 1024 * 1024
BATCH_CHARS = 1_000_000

# What may follow each role (by its initial); the empty string is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_WHITE = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
_PART_SCHEMA = (
    "conv_id long, part long, cost long, audit string, blank long, duplicate long, truncated long, illegal long, "
    "turns long, first_turn long, last_turn long, first_role string, last_role string, "
    "messages array<struct<role:string,text:string>>"
)


def fault(role: str, text: str, seen: set) -> str:
    """The first fault of a message: ``blank``, ``duplicate``, ``truncated`` or none; notes it as seen."""
    body = text.strip(_WHITE)
    repeated = (role, text) in seen
    seen.add((role, text))
    return "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else ""


def lightest_derivations(rows: list[tuple[str, str]], before: str = "", goals: tuple = COMPLETE, every: bool = False) -> dict:
    """Cost and audit of the cheapest repair of ``rows`` (initial of the role, fault), by the last role it leaves.

    ``before`` is the role in front. Only the lightest goal is derived unless ``every`` is set.
    """
    agenda, final, found = [(0, 0, "", before)], set(), {}
    while agenda:
        cost, i, audit, last = heappop(agenda)
        if (i, last) in final:
            continue
        final.add((i, last))
        if i == len(rows) and last in goals:
            found[last] = cost, audit
            if not every:
                break
        for role in FOLLOWS[last]:
            if role != "s":
                heappush(agenda, (cost + INSERT, i, audit + "I", role))
        if i == len(rows):
            continue
        initial, wrong = rows[i]
        heappush(agenda, (cost + DELETE, i + 1, audit + "D", last))
        if wrong not in ("blank", "duplicate"):
            cost += TRUNCATED if wrong else 0
            for role in FOLLOWS[last]:
                if role == initial:
                    heappush(agenda, (cost, i + 1, audit + "K", role))
                if role != "s":
                    heappush(agenda, (cost + REROLE, i + 1, audit + "R", role))
    return found


def apply_edits(messages: list[tuple[str, str]], audit: str, before: str = "") -> list[dict]:
    """``messages`` (role, text) after the edits of ``audit``."""
    kept, waiting, last = [], iter(messages), before
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(waiting)
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else "a" if last == "u" else "u"
        kept.append({"role": role if edit == "K" else _ROLES[last], "text": text})
    return kept


def _groups(batches, keys: int):
    """Rows of sorted Arrow ``batches``, as one list per value of the first ``keys`` columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, lambda row: row[:keys]):
        yield key, group


def _faults(group) -> tuple[list, list, list]:
    """Turns, messages and (initial, fault) of rows that end in ``repeated, turn, role, text``."""
    seen, turns, messages, rows = set(), [], [], []
    for *_, repeated, turn, role, text in group:
        if repeated:
            seen.add((role, text))
        rows.append((role[:1], fault(role, text, seen)))
        turns.append(turn)
        messages.append((role, text))
    return turns, messages, rows


def _repair(batches):
    """Mend each part; rows start with ``conv_id, part, before, after``."""
    mended, waiting = [], 0
    for (conv, part, before, after), group in _groups(batches, 4):
        turns, messages, rows = _faults(group)
        goals = COMPLETE if after is None else (after,)
        ((cost, audit),) = lightest_derivations(rows, before, goals).values()
        faults, initials = [f for _, f in rows], [i for i, _ in rows]
        known = [t for t in turns if t is not None]
        mended.append({
            "conv_id": conv, "part": part, "cost": cost, "audit": audit,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "turns": len(set(known)), "first_turn": min(known, default=None), "last_turn": max(known, default=None),
            "first_role": initials[0], "last_role": initials[-1], "messages": apply_edits(messages, audit, before),
        })
        waiting += sum(len(text) + 50 for _, text in messages)
        if waiting >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(mended, schema=_ARROW_PARTS)
            mended, waiting = [], 0
    yield pa.RecordBatch.from_pylist(mended, schema=_ARROW_PARTS)


_ARROW_PARTS = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]
    + [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn")]
    + [("first_role", pa.string()), ("last_role", pa.string())]
    + [("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def _derive_parts(batches):
    """Cost and audit of each part for every role before and after it."""
    for (conv, part), group in _groups(batches, 2):
        rows = _faults(group)[2]
        found = [
            {"conv_id": conv, "part": part, "before": before, "after": after, "cost": cost, "audit": audit}
            for before in FOLLOWS
            for after, (cost, audit) in lightest_derivations(rows, before, tuple(FOLLOWS), every=True).items()
        ]
        yield pa.RecordBatch.from_pylist(found)


def _join_parts(derived):
    """The roles between the parts of one conversation that give the lightest repair."""
    best = {"": (0, "", ("",))}
    for _, part in derived.sort_values("part").groupby("part"):
        longer = {}
        for row in part.itertuples():
            if row.before in best:
                cost, audit, path = best[row.before]
                item = cost + row.cost, audit + row.audit, (*path, row.after)
                longer[row.after] = min(item, longer.get(row.after, item))
        best = longer
    path = min(best[role] for role in COMPLETE if role in best)[2]
    parts = sorted(derived["part"].unique())
    return type(derived)({"conv_id": derived["conv_id"].iloc[0], "part": parts, "before": path[:-1], "after": path[1:]})


def _sorted_groups(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def _long_parts(turns: DataFrame, long: DataFrame) -> DataFrame:
    """Rows of long conversations in parts, with the roles before and after each part."""
    rows = join_lookup(turns, long, "conv_id")
    # Equal messages may fill many tasks: a last, arbitrary key lets them be split.
    order = ["conv_id", "turn", "role", "text", "_rm_any"]
    rows = rows.withColumn("_rm_any", F.xxhash64(F.monotonically_increasing_id()))
    rows = with_positions(rows, [F.col(c) for c in order], group=["conv_id"], name="_rm_pos")
    said = F.sha2(F.concat_ws("\0", F.col("conv_id").cast("string"), "role", "text"), 256)
    rows = rows.withColumn("part", F.floor((F.col("_rm_pos") - 1) / F.col("part_rows"))).withColumn("_rm_said", said).checkpoint()
    firsts = rows.groupBy("_rm_said").agg(F.min("_rm_pos").alias("_rm_first"), F.count("_rm_pos").alias("_rm_n"))
    rows = join_lookup(rows, firsts.where("_rm_n > 1").drop("_rm_n"), "_rm_said", "left")
    rows = rows.withColumn("repeated", F.coalesce(F.col("_rm_first") < F.col("_rm_pos"), F.lit(False)))
    parted = _sorted_groups(rows, ["conv_id", "part"], ["_rm_pos"])
    derived = parted.select("conv_id", "part", "repeated", "turn", "role", "text").mapInArrow(
        _derive_parts, "conv_id long, part long, before string, after string, cost long, audit string"
    )
    paths = derived.groupBy("conv_id").applyInPandas(_join_parts, "conv_id long, part long, before string, after string")
    return _sorted_groups(rows.join(paths, ["conv_id", "part"]), ["conv_id", "part"], ["_rm_pos"])


def repair_conversations(turns: DataFrame, *, part_rows: int = PART_ROWS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Mend every conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns one row per conversation with its ``messages`` after repair, the ``audit`` and
    ``cost`` of the edits and the number of messages with each fault. A conversation of more
    than ``part_rows`` messages or ``part_bytes`` bytes has one row per ``part``, numbered
    from 0; in all others ``part`` is null.
    """
    work_root(turns.sparkSession)
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    sizes = turns.groupBy("conv_id").agg(F.count("role").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    rows = F.greatest(F.lit(1), F.least(F.lit(part_rows), F.floor(F.lit(part_bytes) * F.col("n") / F.col("bytes"))))
    long = sizes.where((F.col("n") > part_rows) | (F.col("bytes") > part_bytes)).select("conv_id", rows.alias("part_rows"))
    long = long.checkpoint()
    columns = ["conv_id", "part", "before", "after", "repeated", "turn", "role", "text"]
    whole = turns if long.isEmpty() else join_lookup(turns, long.select("conv_id"), "conv_id", "left_anti")
    whole = _sorted_groups(whole, ["conv_id"], ["turn", "role", "text"]).select(
        "conv_id", F.lit(None).cast("long").alias("part"), F.lit("").alias("before"),
        F.lit(None).cast("string").alias("after"), F.lit(False).alias("repeated"), "turn", "role", "text",
    )
    # Stating what ``part`` can be lets a filter on it skip one of the two branches.
    mended = whole.mapInArrow(_repair, _PART_SCHEMA).withColumn("part", F.lit(None).cast("long"))
    if long.isEmpty():
        return mended
    parts = _long_parts(turns, long).select(columns).mapInArrow(_repair, _PART_SCHEMA)
    return mended.union(parts.withColumn("part", F.coalesce("part", F.lit(0))))


def _joined_summary(batches):
    """Add up the parts of each conversation and hash its messages as they pass by."""
    names = ("cost", "blank", "duplicate", "truncated", "illegal")
    for (conv,), group in _groups(batches, 1):
        sums, audit, turns, first, last, role = dict.fromkeys(names, 0), [], 0, None, None, None
        digest, empty = hashlib.sha256(), True
        for _, _, edits, n_turns, first_turn, last_turn, first_role, last_role, messages, *counts in group:
            for name, count in zip(names, counts):
                sums[name] += count
            audit.append(edits)
            sums["illegal"] += role is not None and role + first_role not in LEGAL_PAIRS
            role = last_role
            if first_turn is not None:
                turns += n_turns - (first_turn == last)
                first, last = first_turn if first is None else first, last_turn
            for message in messages:
                digest.update(f"{'' if empty else chr(10)}{message['role']}:{message['text']}".encode())
                empty = False
        gaps = 0 if first is None else last - first + 1 - turns
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv, "gaps": gaps, **sums, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}]
        )


def repair_summary(mended: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, edits and a digest of the repaired messages.

    ``gaps`` counts the turn numbers missing between the first and the last one. The digest
    is that of ``role:text`` lines; long conversations are hashed part by part.
    """
    counts = ["cost", "blank", "duplicate", "truncated", "illegal"]
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0))
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    single = mended.where("part is null").select(
        "conv_id", gaps.alias("gaps"), *counts, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    )
    parts = mended.where("part is not null").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    parts = parts.select(
        "conv_id", "part", "audit", "turns", "first_turn", "last_turn", "first_role", "last_role", "messages", *counts
    )
    return single.union(parts.mapInArrow(_joined_summary, single.schema))
