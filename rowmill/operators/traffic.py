"""Mobile traffic logs: positional parsing, validation and per-phone totals.

A log line holds tab-separated fields ``seq, phone, event time, ip, [host],
up, down, status``. Because ``host`` may be missing, ``up`` and ``down`` are
read from the end: the third and second fields after empty trailing fields are
dropped. Totals are 64-bit. A hot phone is harmless here: sums combine inside
each task before the shuffle, so every task sends at most one row per phone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.text import parse_long, parse_utc_seconds, split_fields, with_parsed
from rowmill.operators.ranking import top_n, with_positions

PHONE_LENGTH = 11
# Phone prefixes of buckets 0 to 3; every other phone goes to bucket 4.
PREFIX_BUCKETS = {"135": 0, "136": 1, "137": 2, "138": 3}
OTHER_BUCKET = 4


def traffic_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields: phone, ip, up, down, total, event_time and status.

    status is 'malformed' (under 3 fields, or up/down not a 64-bit integer),
    'bad_phone' (phone not exactly 11 characters) or 'ok'.
    """
    split = with_parsed(lines, _f=split_fields(line_col, "\t"))
    n = F.size("_f")
    time_text = F.try_element_at("_f", F.lit(3))
    out = with_parsed(
        split,
        phone=F.try_element_at("_f", F.lit(2)),
        up=F.when(n >= 3, parse_long(F.try_element_at("_f", F.lit(-3)))),
        down=F.when(n >= 3, parse_long(F.try_element_at("_f", F.lit(-2)))),
        ip=F.try_element_at("_f", F.lit(4)),
        event_time=parse_utc_seconds(time_text),
        _time_text=time_text,
    ).drop("_f")
    status = (
        F.when(F.col("up").isNull() | F.col("down").isNull(), "malformed")
        .when(F.length("phone") != PHONE_LENGTH, "bad_phone")
        .otherwise("ok")
    )
    return (
        out.withColumn("status", status)
        .withColumn("total", F.col("up") + F.col("down"))
        .withColumn(
            "day",
            F.when(F.col("event_time").isNotNull(), F.to_date(F.substring("_time_text", 1, 10))),
        )
        .drop("_time_text")
    )


def traffic_records(lines: DataFrame) -> DataFrame:
    """Kept lines only (status 'ok'), with every input column plus phone, up, down, total, event_time, day."""
    return traffic_fields(lines).where(F.col("status") == "ok")


def validate_traffic(lines: DataFrame) -> DataFrame:
    """(path, line_no, status) for every input row."""
    return traffic_fields(lines).select("path", "line_no", "status")


def phone_totals(records: DataFrame) -> DataFrame:
    """(phone, up, down, total) summed per phone over kept records."""
    return (
        records.groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def _seconds(time: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def _sessions(records: DataFrame, keys: list[str], sums: list[str], gap_minutes: int) -> DataFrame:
    """(keys, session_start, session_end, sums) per stretch of records at most ``gap_minutes`` apart.

    Records of one clock slot of that length always share a session, so they
    are summed first: a key then has at most one row per slot to put in order,
    however busy it is.
    """
    totals = [F.sum(c).alias(c) for c in sums]
    slots = (
        records.where("event_time is not null")
        .select(*keys, "event_time", *sums, F.floor(_seconds("event_time") / (60 * gap_minutes)).alias("slot"))
        .groupBy(*keys, "slot")
        .agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"), *totals)
    )
    in_order = Window.partitionBy(*keys).orderBy("slot")
    pause = F.col("start") - F.lag("end").over(in_order)
    starts = F.when(pause <= F.expr(f"INTERVAL '{gap_minutes}' MINUTE"), 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    sessions = numbered.groupBy(*keys, "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), *totals
    )
    return sessions.drop("session")


def phone_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(phone, session_start, session_end, lines, up, down, total) per stretch of traffic.

    A record more than ``gap_minutes`` after its phone's previous one starts a session.
    """
    sessions = _sessions(records.withColumn("lines", F.lit(1)), ["phone"], ["lines", "up", "down"], gap_minutes)
    return sessions.withColumn("total", F.col("up") + F.col("down"))


def phone_addresses(lines: DataFrame) -> DataFrame:
    """``lines`` with ``phone`` and ``ip``, where the phone number is full and there is an address."""
    split = with_parsed(lines, _f=split_fields("line", "\t"))
    parsed = with_parsed(split, phone=F.try_element_at("_f", F.lit(2)), ip=F.try_element_at("_f", F.lit(4))).drop("_f")
    return parsed.where((F.length("phone") == PHONE_LENGTH) & (F.col("ip") != ""))


def phone_moments(lines: DataFrame) -> DataFrame:
    """(path, line_no, phone, event_time, ip) of lines with a full phone number, a real time and an address.

    Traffic amounts are not looked at, so lines that are malformed behind the address count too.
    """
    split = with_parsed(lines.select("path", "line_no", "line"), _f=split_fields("line", "\t"))
    field = [F.try_element_at("_f", F.lit(i)) for i in (2, 3, 4)]
    parsed = with_parsed(split, phone=field[0], event_time=parse_utc_seconds(field[1]), ip=field[2])
    usable = (F.length("phone") == PHONE_LENGTH) & F.col("event_time").isNotNull() & (F.col("ip") != "")
    return parsed.where(usable).select("path", "line_no", "phone", "event_time", "ip")


def previous_addresses(moments: DataFrame) -> DataFrame:
    """``moments`` with ``previous_time`` and ``previous_ip``: the phone's latest strictly earlier use of an address.

    Of several lines at that time, the one last in (path, line_no) order gives the address.
    A phone's seconds are put in order day by day, and the last one of each day is carried to
    the phone's next day. A phone with a large part of all traffic so fills many tasks, none
    of which holds more than a day of its seconds.
    """
    last = F.max_by("ip", F.struct("path", "line_no")).alias("ip")
    times = moments.groupBy("phone", "event_time").agg(last).withColumn("_day", F.to_date("event_time"))
    use = F.struct(F.col("event_time").alias("time"), "ip")
    days = times.groupBy("phone", "_day").agg(F.max(use).alias("_last"))
    carried = days.select("phone", "_day", F.lag("_last").over(Window.partitionBy("phone").orderBy("_day")).alias("_carried"))
    same_day = F.lag(use).over(Window.partitionBy("phone", "_day").orderBy("event_time"))
    before = times.withColumn("_same_day", same_day).join(carried, ["phone", "_day"])
    before = before.select("phone", "event_time", F.coalesce("_same_day", "_carried").alias("_before"))
    return moments.join(before, ["phone", "event_time"]).select(
        *moments.columns, F.col("_before.time").alias("previous_time"), F.col("_before.ip").alias("previous_ip")
    )


def network_overlaps(moments: DataFrame, active_minutes: int = 30) -> DataFrame:
    """(network, phone_a, phone_b, overlaps, seconds): how often and how long two phones shared a network.

    A line makes its phone active in its network (the address without its last part) for
    ``active_minutes``; active times that overlap or touch are one session. Each session is
    entered for every hour that it lasts and looked up in the hour in which another one
    starts, so a pair of sessions meets once and only sessions of one hour are compared.
    """
    networks = moments.where("ip like '%.%'").withColumn("network", F.regexp_extract("ip", r"(?s)\A(.*)\.", 1))
    sessions = _sessions(networks, ["network", "phone"], [], active_minutes).select(
        "network", "phone", _seconds("session_start").alias("start"), (_seconds("session_end") + 60 * active_minutes).alias("end")
    )
    hour = F.floor(F.col("start") / 3600)
    lasting = sessions.withColumn("hour", F.explode(F.sequence(hour, F.floor((F.col("end") - 1) / 3600))))
    a, b = lasting.alias("a"), sessions.withColumn("hour", hour).alias("b")
    earlier = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.phone") < F.col("b.phone")))
    meet = (
        (F.col("a.network") == F.col("b.network")) & (F.col("a.hour") == F.col("b.hour"))
        & (F.col("a.phone") != F.col("b.phone")) & earlier & (F.col("b.start") < F.col("a.end"))
    )
    shared = F.least("a.end", "b.end") - F.col("b.start")
    pairs = a.join(b, meet).select(
        "a.network", F.least("a.phone", "b.phone").alias("phone_a"), F.greatest("a.phone", "b.phone").alias("phone_b"), shared.alias("shared")
    )
    return pairs.groupBy("network", "phone_a", "phone_b").agg(F.count("shared").alias("overlaps"), F.sum("shared").alias("seconds"))


def traffic_cube(records: DataFrame) -> DataFrame:
    """(day, gateway, bucket, lines, phones, up, down, total) for every combination and every subtotal.

    A phone counts once in each subtotal, so records are summed per phone for each choice of day
    and gateway, each time from finer sums. A phone has one bucket: subtotals over all buckets
    are sums of the few rows that the report has by then.
    """
    gateway = F.regexp_replace(F.substring_index("path", "/", -1), r"\.log\z", "")
    rows = records.where("day is not null").select("day", gateway.alias("gateway"), "phone", "up", "down", F.lit(1).alias("lines"))
    sums = [F.sum(c).alias(c) for c in ("lines", "up", "down")]
    finest = rows.groupBy("day", "gateway", "phone").agg(*sums)
    by_day = finest.groupBy("day", "phone").agg(*sums)
    by_gateway = finest.groupBy("gateway", "phone").agg(*sums)
    levels = finest
    for coarser in (by_day, by_gateway, by_day.groupBy("phone").agg(*sums)):
        levels = levels.unionByName(coarser, allowMissingColumns=True)
    report = levels.groupBy("day", "gateway", prefix_bucket("phone").alias("bucket")).agg(F.count("phone").alias("phones"), *sums)
    keys = ["day", "gateway", "bucket"]
    report = report.groupingSets([keys, keys[:2]], *keys).agg(F.sum("phones").alias("phones"), *sums)
    return report.select(*keys, "lines", "phones", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def watched_traffic(records: DataFrame, watched: DataFrame) -> DataFrame:
    """(ip, phone, lines, up, down, total) of traffic on the addresses in ``watched`` (``line``).

    Traffic is summed per address and phone before the join, so busy addresses
    meet the list as few rows. Addresses match as exact text; an empty one never does.
    """
    sums = records.where("ip <> ''").groupBy("ip", "phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    addresses = watched.select(F.col("line").alias("ip")).distinct()
    return sums.join(addresses, "ip", "left_semi").withColumn("total", F.col("up") + F.col("down"))


def daily_phone_totals(records: DataFrame) -> DataFrame:
    """(day, phone, lines, up, down, total) by the UTC day of each record's own event time."""
    return (
        records.where(F.col("day").isNotNull())
        .groupBy("day", "phone")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
        )
        .withColumn("total", F.col("up") + F.col("down"))
    )


def prefix_bucket(phone: Column | str = "phone", rules: dict[str, int] | None = None,
                  other: int = OTHER_BUCKET, buckets: int = 5) -> Column:
    """Bucket number from the phone's first three characters; rules outside 0..buckets-1 are rejected."""
    rules = PREFIX_BUCKETS if rules is None else rules
    for prefix, b in {**rules, "<other>": other}.items():
        if not 0 <= b < buckets:
            raise ValueError(f"bucket {b} for {prefix!r} is outside 0..{buckets - 1}")
    head = F.substring(F.col(phone) if isinstance(phone, str) else phone, 1, 3)
    expr = None
    for prefix, b in rules.items():
        expr = F.when(head == prefix, b) if expr is None else expr.when(head == prefix, b)
    return (expr.otherwise(other) if expr is not None else F.lit(other)).cast("int")


def report_order() -> list[Column]:
    """Total descending, then upload ascending, then phone ascending."""
    return [F.col("total").desc(), F.col("up").asc(), F.col("phone").asc()]


def sorted_report(totals: DataFrame) -> DataFrame:
    """Totals with pos, their 1-based place in :func:`report_order`; all rows kept."""
    return with_positions(totals, report_order())


def bucketed_report(totals: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """Totals with bucket and pos, the place inside the bucket in :func:`report_order`."""
    with_bucket = totals.withColumn("bucket", prefix_bucket("phone", rules))
    return with_positions(with_bucket, [F.col("bucket").asc(), *report_order()], group=["bucket"])


def top_phones(totals: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` phones in :func:`report_order`, with pos 1..n."""
    return top_n(totals, report_order(), n).select("phone", "up", "down", "total", "pos")


def prefix_totals(records: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """(bucket, phones, up, down, total) per phone-prefix bucket that has kept lines.

    Per-phone sums come first, so the distinct-phone count needs no second
    pass over the lines.
    """
    per_phone = records.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return (
        per_phone.withColumn("bucket", prefix_bucket("phone", rules))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("phones"),
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
        )
        .withColumn("total", F.col("up") + F.col("down"))
    )


def late_lines(lines: DataFrame, max_delay_minutes: int = 30) -> DataFrame:
    """Lines whose event time is more than ``max_delay_minutes`` before ``arrived``.

    Returns (path, line_no, event_time, arrived, delay_minutes), the delay in
    whole minutes rounded down.
    """
    split = with_parsed(
        lines.select("path", "line_no", "arrived", "line"),
        _time_text=F.try_element_at(split_fields("line", "\t"), F.lit(3)),
    )
    parsed = with_parsed(split, event_time=parse_utc_seconds("_time_text"))
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, arrived)")
    return parsed.where(delay_us > max_delay_minutes * 60_000_000).select(
        "path",
        "line_no",
        "event_time",
        "arrived",
        F.floor(delay_us / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"),
    )


def per_phone_quantiles(totals: DataFrame, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row with approximate quantiles of per-phone ``total`` (actual values; rank error 1/accuracy)."""
    q = F.percentile_approx("total", quantiles, accuracy)
    return totals.select(q.alias("_q")).select(
        *[F.col("_q")[i].cast("bigint").alias(f"p{round(p * 100)}") for i, p in enumerate(quantiles)]
    )
