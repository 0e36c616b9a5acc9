"""Tool calls of chat records: linked to their results, ordered, checked and written as canonical JSON.

Calls and results meet in an equality join on conversation and call id. A call
that needs another's result comes after it. Arguments are checked against the
tool's schema; the record keeps its errors instead of being dropped. In the JSON
text, keys are sorted and no blank is left between tokens, so equal records are
equal texts.

Defined results: a call without a result is ``unanswered`` and a result without
a call ``orphan``; calls that need each other in a circle are ``circular`` and
come last; of several results for one call the first turn's counts; of several
calls with one id each row is kept; null ids match nothing; empty tables give an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.operators.ranking import with_positions
from rowmill.session import work_root

_CALL = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step, circular`` for calls that need others (``after``, an array of call ids).

    ``step`` is the length of the longest chain of calls that must come before.
    Every round removes the calls that wait for nothing any more.
    """
    known = calls.select(*_CALL).distinct()
    waits = calls.select(*_CALL, F.explode("after").alias("other")).distinct()
    named = known.withColumnRenamed("call_id", "other")
    waits, count, rounds = waits.join(named, ["conv_id", "other"], "left_semi").checkpoint(), -1, None
    while (left := waits.count()) and left != count:
        waiting = waits.select(*_CALL).distinct()
        rounds = waiting if rounds is None else rounds.union(waiting)
        count = left
        waits = waits.join(waiting.withColumnRenamed("call_id", "other"), ["conv_id", "other"], "left_semi").checkpoint()
    if rounds is None:
        return known.where("false").select(*_CALL, F.lit(0).alias("step"), F.lit(False).alias("circular"))
    circular = waits.select(*_CALL, F.lit(True).alias("circular")).distinct()
    steps = rounds.groupBy(*_CALL).agg(F.count(F.lit(1)).cast("int").alias("step"))
    return steps.join(circular, _CALL, "left").withColumn("circular", F.coalesce("circular", F.lit(False)))


def _argument_errors(arguments: Column, fields: Column) -> Column:
    """What is wrong with parsed ``arguments``; ``fields`` holds the name, type and need of each parameter."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    missing = F.filter(fields, lambda f: f["required"] & F.element_at(given, f["name"]).isNull())

    def has_wrong_type(f: Column) -> Column:
        value = F.element_at(given, f["name"])
        return value.isNotNull() & (F.regexp_replace(F.schema_of_variant(value), r"[(<].*", "") != f["type"])

    wrong = F.filter(fields, has_wrong_type)
    unknown = F.filter(F.map_keys(given), lambda k: ~F.exists(fields, lambda f: f["name"] == k))
    return (
        F.when(fields.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(
            F.array_sort(
                F.concat(
                    F.transform(missing, lambda f: F.concat(F.lit("missing "), f["name"])),
                    F.transform(wrong, lambda f: F.concat(F.lit("wrong type of "), f["name"])),
                    F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k)),
                )
            )
        )
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and per orphan result, in the order in which each conversation needs them.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text) and ``after``;
    ``results``: ``conv_id, turn, call_id, content``; ``schemas``: ``name`` and
    ``fields``, an array of (``name``, ``type`` as Spark names it, ``required``).
    Returns ``conv_id, position, step, call_id, status, errors, record``.
    """
    work_root(calls.sparkSession)
    first = results.groupBy(*_CALL).agg(F.min(F.struct("turn", "content")).alias("result"))
    linked = calls.select(*_CALL, "turn", "name", "arguments", "after").withColumn("called", F.lit(True))
    linked = linked.join(first, _CALL, "full_outer").join(call_steps(calls), _CALL, "left")
    linked = join_lookup(linked, schemas.select("name", "fields"), "name", "left")
    status = (
        F.when(F.col("called").isNull(), "orphan")
        .when(F.col("circular"), "circular")
        .when(F.col("result").isNull(), "unanswered")
        .otherwise("linked")
    )
    parsed = F.try_parse_json("arguments")
    errors = F.when(F.col("called"), _argument_errors(parsed, F.col("fields"))).otherwise(F.array().cast("array<string>"))
    linked = linked.select(
        "conv_id", "call_id", "name", status.alias("status"), errors.alias("errors"), parsed.alias("arguments"),
        F.col("result.content").alias("content"), F.coalesce("turn", "result.turn").alias("turn"), F.coalesce("step", F.lit(0)).alias("step"),
    )
    record = F.to_json(F.struct("arguments", "call_id", "errors", "name", F.col("content").alias("result"), "status"))
    rows = linked.select("conv_id", "step", "turn", "call_id", "status", "errors", record.alias("record"))
    last = (F.col("status") == "circular").alias("last")
    rows = rows.select("*", last)
    order = [F.col(c) for c in ("conv_id", "last", "step", "turn", "call_id", "record")]
    placed = with_positions(rows, order, group=["conv_id"], name="position")
    return placed.select("conv_id", "position", "step", "call_id", "status", "errors", "record")
