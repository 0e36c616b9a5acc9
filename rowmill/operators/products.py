"""Orders and products: parsing raw lines, building the product table and joining to it.

Product ids match as exact text ('000123' never equals '123'). A product id
may appear on several product lines; the lookup table keeps one name per id,
either the last line (lookup join) or the first (shuffle join), in the order
(path, line_no). A joined order line is never multiplied by repeated ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.text import parse_decimal_amount, split_fields, with_parsed
from rowmill.operators.joins import join_lookup
from rowmill.operators.ranking import with_positions
from rowmill.session import work_root

PRODUCT_FILE_MARK = "product"


def order_fields(lines: DataFrame) -> DataFrame:
    """Add order_id, pid, amount ('' when absent) and n_fields to raw order lines."""
    split = with_parsed(lines, _f=split_fields("line", "\t"))
    return with_parsed(
        split,
        n_fields=F.size("_f"),
        order_id=F.try_element_at("_f", F.lit(1)),
        pid=F.try_element_at("_f", F.lit(2)),
        amount=F.coalesce(F.try_element_at("_f", F.lit(3)), F.lit("")),
    ).drop("_f")


def order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with at least 2 fields: input columns plus order_id, pid, amount."""
    return order_fields(lines).where(F.col("n_fields") >= 2).drop("n_fields")


def product_lines(lines: DataFrame) -> DataFrame:
    """Non-empty product lines: (path, line_no, pid, name), name '' when absent."""
    split = with_parsed(lines.where(F.col("line") != ""), _f=split_fields("line", "\t"))
    return split.where(F.size("_f") >= 1).select(
        "path",
        "line_no",
        F.element_at("_f", 1).alias("pid"),
        F.coalesce(F.try_element_at("_f", F.lit(2)), F.lit("")).alias("name"),
    )


def product_table(products: DataFrame, keep: str = "last") -> DataFrame:
    """(pid, name): one name per product id, from its ``last`` or ``first`` line in (path, line_no) order."""
    seq = F.struct("path", "line_no")
    pick = F.max_by("name", seq) if keep == "last" else F.min_by("name", seq)
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    return products.groupBy("pid").agg(pick.alias("name"))


def duplicate_keys(products: DataFrame) -> DataFrame:
    """(pid, lines, names, first_name, last_name) for ids on two or more product lines."""
    seq = F.struct("path", "line_no")
    grouped = products.groupBy("pid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list(F.struct(seq.alias("s"), F.col("name").alias("n")))).alias("_all"),
        F.min_by("name", seq).alias("first_name"),
        F.max_by("name", seq).alias("last_name"),
    )
    return grouped.where(F.col("lines") > 1).select(
        "pid", "lines", F.transform("_all", lambda x: x["n"]).alias("names"), "first_name", "last_name"
    )


def _dup_candidates(products: DataFrame) -> DataFrame:
    """Only the product lines whose id repeats, so names are gathered just for those ids."""
    repeated = products.groupBy("pid").count().where(F.col("count") > 1).select("pid")
    return products.join(repeated, "pid", "left_semi")


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """:func:`duplicate_keys`, collecting names only for repeated ids."""
    return duplicate_keys(_dup_candidates(products))


def lookup_join(orders: DataFrame, table: DataFrame, **kw) -> DataFrame:
    """Orders with a ``name`` column from ``table`` (unique pid); orders without a product are dropped."""
    return join_lookup(orders, table, "pid", "inner", **kw)


def orphan_orders(orders: DataFrame, products: DataFrame, **kw) -> DataFrame:
    """Order lines whose pid is on no product line."""
    ids = products.select("pid").distinct()
    return join_lookup(orders, ids, "pid", "left_anti", **kw)


def order_totals(orders: DataFrame, table: DataFrame) -> DataFrame:
    """(pid, name, orders, amount_total) for products with orders.

    Orders are aggregated per pid before the join, so a hot product is one
    row by the time it meets the product table. Amounts that are digits with
    an optional fraction add up exactly as decimals, ones too long for that as
    floating point numbers; others add nothing.
    """
    exact = parse_decimal_amount("amount")
    too_long = F.when(exact.isNull() & F.col("amount").rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), F.col("amount").try_cast("double"))
    per_pid = orders.groupBy("pid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(exact), F.lit(0)).alias("_amt"),
        F.coalesce(F.sum(too_long), F.lit(0.0)).alias("_long"),
    )
    return per_pid.join(table, "pid", "inner").select(
        "pid", "name", "orders", (F.col("_amt").cast("double") + F.col("_long")).alias("amount_total")
    )


def order_counts(orders: DataFrame) -> DataFrame:
    """(pid, orders, share, pos): order lines per pid, share of all lines, place by orders desc then pid."""
    counts = orders.groupBy("pid").agg(F.count(F.lit(1)).alias("orders"))
    total = orders.select(F.count(F.lit(1))).scalar()
    ranked = with_positions(counts, [F.col("orders").desc(), F.col("pid").asc()])
    return ranked.select(
        "pid", "orders", (F.col("orders") / total).cast("double").alias("share"), "pos"
    )


def validate_orders(lines: DataFrame, product_ids: DataFrame, **kw) -> DataFrame:
    """(path, line_no, line, status): malformed, bad_amount, unknown_product or ok."""
    f = order_fields(lines)
    ids = product_ids.select("pid").distinct().withColumn("_known", F.lit(True))
    joined = join_lookup(f, ids, "pid", "left", **kw)
    status = (
        F.when(F.col("n_fields") < 2, "malformed")
        .when((F.col("n_fields") < 3) | ~F.col("amount").rlike(r"\A[0-9]+\z"), "bad_amount")
        .when(F.col("_known").isNull(), "unknown_product")
        .otherwise("ok")
    )
    return joined.select("path", "line_no", "line", status.alias("status"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, first_line_no, line) of each line that an equal line of its file precedes.

    Equal lines are found by digest. The table of digests that repeat is stored and
    looked up where the lines are read, so their text is shuffled only if that table
    is too large to broadcast.
    """
    work_root(lines.sparkSession)
    keyed = lines.select("path", "line_no", "line", F.sha2("line", 256).alias("_digest"))
    firsts = keyed.groupBy("path", "_digest").agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("_last"))
    firsts = firsts.where("_last > first_line_no").drop("_last").checkpoint()
    both = join_lookup(keyed, firsts, ["path", "_digest"]).where("line_no > first_line_no")
    return both.select("path", "line_no", "first_line_no", "line")


def latest_by_order_id(orders: DataFrame) -> DataFrame:
    """(order_id, pid, amount, path, line_no): the last line per order_id in (path, line_no) order."""
    seq = F.struct("path", "line_no")
    last = F.max_by(F.struct("pid", "amount", "path", "line_no"), seq)
    return orders.groupBy("order_id").agg(last.alias("_w")).select("order_id", "_w.*")


def sample_per_product(orders: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """(pid, pos, lines, path, line_no, line): ``k`` random order lines of every product, all if it has fewer.

    Each line gets a random rank from its place and the seed, and the lowest ranks are drawn:
    the draw does not depend on how lines are ordered or divided. Every task passes on at most
    ``k`` lines of a product, so a product with a large part of all lines is no burden.
    """
    rank = F.xxhash64(F.lit(seed), "path", "line_no")
    by_rank = Window.partitionBy("pid").orderBy("_rank", "path", "line_no")
    drawn = orders.select("pid", "path", "line_no", "line", rank.alias("_rank")).withColumn("pos", F.row_number().over(by_rank))
    counts = orders.groupBy("pid").agg(F.count("pid").alias("lines"))
    return drawn.where(F.col("pos") <= k).join(counts, "pid").select("pid", "pos", "lines", "path", "line_no", "line")


def similar_names(table: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """(pid_a, pid_b, name_a, name_b, similarity): products whose names share over ``min_similarity`` of their words.

    Similarity is the share of common words among all distinct words of both names, in lower
    case. Names are compared as distinct sets of words. Two sets that are similar enough
    must share one of the rarest words of each, so only those words are joined on.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("name"), r"[\x09-\x0D\x20]+"), lambda w: w != ""))
    names = table.withColumn("words", F.array_sort(words)).where("size(words) > 0")
    sets = names.groupBy("words").agg(F.min("pid").alias("set"))
    word_sets = sets.select("set", F.size("words").alias("n"), F.explode("words").alias("word"))
    counts = word_sets.groupBy("word").agg(F.count("set").alias("sets"))
    rare_first = word_sets.join(counts, "word").groupBy("set", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("words"))
    # A similar set holds more than this share of the words, so it cannot miss all of the others.
    rarest = F.slice("words", 1, (F.col("n") - F.floor(F.col("n") * min_similarity)).cast("int"))
    entries = rare_first.select("set", "n", F.explode(F.transform(rarest, lambda w: w["word"])).alias("word"))
    a, b = entries.alias("a"), entries.alias("b")
    sizes = F.least("a.n", "b.n") > min_similarity * F.greatest("a.n", "b.n")
    near = (F.col("a.word") == F.col("b.word")) & (F.col("a.set") < F.col("b.set")) & sizes
    pairs = a.join(b, near).select(F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")).distinct()
    of = [sets.select(F.col("set").alias(f"set_{s}"), F.col("words").alias(f"words_{s}")) for s in "ab"]
    pairs = pairs.join(of[0], "set_a").join(of[1], "set_b")
    similarity = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    pairs = pairs.select("words_a", "words_b", similarity.alias("similarity")).where(F.col("similarity") > min_similarity)
    same = sets.select(F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity"))
    found = pairs.union(same)
    for s in "ab":
        found = found.join(names.select(F.col("words").alias(f"words_{s}"), F.col("pid").alias(f"_pid_{s}"), F.col("name").alias(f"_name_{s}")), f"words_{s}")
    # Two products with equal word sets meet in both orders and stay in one.
    found = found.where((F.col("words_a") != F.col("words_b")) | (F.col("_pid_a") < F.col("_pid_b")))
    swap = F.col("_pid_a") > F.col("_pid_b")
    return found.select(
        F.least("_pid_a", "_pid_b").alias("pid_a"), F.greatest("_pid_a", "_pid_b").alias("pid_b"),
        F.when(swap, F.col("_name_b")).otherwise(F.col("_name_a")).alias("name_a"),
        F.when(swap, F.col("_name_a")).otherwise(F.col("_name_b")).alias("name_b"), "similarity",
    )
