"""Line-level text jobs: de-duplication, whitespace to tabs, regex splitting and whole-file grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import with_parsed
from rowmill.operators.joins import join_lookup
from rowmill.session import work_root

# Default split pattern: one or more whitespace, ASCII or full-width comma or semicolon characters.
DEFAULT_SPLIT_PATTERN = r"[\s,;，；]+"

# A run of space, tab, vertical tab or form feed.
_BLANK_RUN = r"[ \t\x0B\f]+"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once, compared as exact text."""
    return lines.select("line").distinct()


def first_occurrences(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """(line, first_*): for each distinct line, the columns of its earliest row in ``order_cols`` order."""
    first = F.min_by(F.struct(*order_cols), F.struct(*order_cols))
    return lines.groupBy("line").agg(first.alias("_f")).select(
        "line", *[F.col(f"_f.{c}").alias(f"first_{c}") for c in order_cols]
    )


def blanks_to_tabs(lines: DataFrame) -> DataFrame:
    """Replace every run of space, tab, VT or FF (leading and trailing too) by one tab."""
    return lines.withColumn("line", F.regexp_replace("line", _BLANK_RUN, "\t"))


def split_to_rows(lines: DataFrame, pattern: str = DEFAULT_SPLIT_PATTERN, limit: int | None = None) -> DataFrame:
    """(keys..., pos, piece): each line split at ``pattern`` into numbered pieces.

    Without a limit, empty pieces at the end are dropped, but an empty line
    gives one empty piece. With ``limit`` k > 0, at most k pieces are made and
    the last holds the rest of the line, empty pieces kept.
    """
    keys = [c for c in lines.columns if c != "line"]
    if limit is not None and limit > 0:
        return lines.select(*keys, F.posexplode(F.split("line", pattern, limit)).alias("pos", "piece")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    parts = with_parsed(lines, _parts=F.split("line", pattern, -1))
    last_nonempty = F.array_position(F.reverse(F.transform("_parts", lambda p: p != "")), F.lit(True))
    pieces = (
        F.when(F.col("line") == "", F.array(F.lit("")))
        .when(last_nonempty == 0, F.array().cast("array<string>"))
        .otherwise(F.slice("_parts", 1, F.size("_parts") - last_nonempty + 1))
    )
    return parts.select(*keys, F.posexplode(pieces).alias("pos", "piece")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def distinct_contents(files: DataFrame) -> DataFrame:
    """(content, n_files) per distinct non-empty content of ``files`` (``path``, unique, and ``content``).

    Files are grouped by digest and length first. Then each content is taken where
    its first file is read, so contents of copies do not cross a shuffle; all stay in
    place as long as the list of copied files can be broadcast.
    """
    files = files.where("content <> ''").select("path", "content")
    same = ["_digest", "_bytes"]
    keys = files.select("path", F.sha2("content", 256).alias("_digest"), F.octet_length("content").alias("_bytes"))
    work_root(files.sparkSession)
    keys = keys.checkpoint()
    groups = keys.groupBy(*same).agg(F.min("path").alias("_first"), F.count("path").alias("_n")).where("_n > 1")
    copies = join_lookup(keys, groups, same)
    copies = copies.select("path", F.when(F.col("path") == F.col("_first"), F.col("_n")).otherwise(0).alias("_n"))
    counted = join_lookup(files, copies, "path", "left").withColumn("n_files", F.coalesce("_n", F.lit(1)))
    return counted.where("n_files > 0").select("content", "n_files")


def duplicate_groups(files: DataFrame) -> DataFrame:
    """(first_path, paths, files, chars) for each content held by two or more files.

    Files are grouped by the SHA-256 digest and length of their content, read
    once, so only the digest and path of a file cross the shuffle.
    """
    digest, chars = F.sha2("content", 256).alias("_digest"), F.length("content").cast("bigint").alias("chars")
    groups = files.select("path", digest, chars).groupBy("_digest", "chars")
    groups = groups.agg(F.sort_array(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("files"))
    return groups.where("files > 1").select(F.get("paths", F.lit(0)).alias("first_path"), "paths", "files", "chars")
