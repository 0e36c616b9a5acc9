"""Course score sheets: parsing, per-line means, pooled truncated means and rankings.

A sheet line is ``course, student, score, score, ...`` separated by commas.
Two means exist on purpose: a line's own floating-point mean (for ranking
lines within a course) and the pooled mean of all a student's scores in a
course, truncated toward zero (for pass/fail).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.text import parse_int, split_fields, trim_control, with_parsed
from rowmill.operators.ranking import with_positions

PASS_MARK = 60


def score_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add course, student (as written), scores ARRAY<INT>, n_fields and status.

    status is 'malformed' (under 2 fields, or a score that is not an integer),
    'no_scores' (exactly 2 fields) or 'ok'.
    """
    split = with_parsed(lines, _f=split_fields(line_col, ","))
    n = F.size("_f")
    raw_scores = F.slice("_f", 3, F.greatest(n - 2, F.lit(0)))
    parsed = with_parsed(
        split,
        n_fields=n,
        course=F.try_element_at("_f", F.lit(1)),
        student=F.try_element_at("_f", F.lit(2)),
        scores=F.when(n >= 2, F.transform(raw_scores, parse_int)),
    ).drop("_f")
    bad = F.col("scores").isNull() | F.exists("scores", lambda s: s.isNull())
    status = F.when(bad, "malformed").when(F.col("n_fields") == 2, "no_scores").otherwise("ok")
    return parsed.withColumn("status", status)


def score_lines(lines: DataFrame) -> DataFrame:
    """Kept lines (not malformed) with course and student trimmed and the line's own mean.

    mean = sum / count as a double, NULL for a line without scores.
    """
    return typed_scores(score_fields(lines).where(F.col("status") != "malformed")).select(
        *lines.columns, "course", "student", "scores", "mean"
    )


def typed_scores(fields: DataFrame) -> DataFrame:
    """:func:`score_fields` with course and student trimmed and ``mean`` added."""
    total = F.aggregate("scores", F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    return fields.withColumns(
        {
            "course": trim_control("course"),
            "student": trim_control("student"),
            "mean": F.when(F.size("scores") > 0, total.cast("double") / F.size("scores")),
        }
    )


def validate_scores(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, status, scores): scores is the number of score fields, 0 when malformed."""
    f = score_fields(lines)
    return f.select(
        "path",
        "line_no",
        "line",
        "status",
        F.when(F.col("status") == "malformed", 0).otherwise(F.size("scores")).cast("int").alias("scores"),
    )


def _best_first():
    return [
        F.col("course").asc(),
        F.col("mean").desc_nulls_last(),
        F.col("student").asc(),
    ]


def ranked_in_course(means: DataFrame) -> DataFrame:
    """(course, student, mean, pos): every line, best mean first inside its course, NULL last."""
    return with_positions(
        means.select("course", "student", "mean"), _best_first(), group=["course"]
    )


def top_line_per_course(means: DataFrame) -> DataFrame:
    """(course, student, mean) of each course's best line: highest mean, then smallest student.

    A grouped min_by combines inside each task before the shuffle, so a
    course with many lines never gathers them in one task.
    """
    key = F.struct(
        F.col("mean").isNull().alias("no_mean"),
        (-F.col("mean")).alias("neg_mean"),
        F.col("student").alias("student"),
    )
    best = F.min_by(F.struct("student", "mean"), key)
    return means.groupBy("course").agg(best.alias("_b")).select(
        "course", F.col("_b.student").alias("student"), F.col("_b.mean").alias("mean")
    )


def pooled_truncated_means(lines: DataFrame) -> DataFrame:
    """(course, student, mean, route) per untrimmed (course, student) with at least one score.

    All scores of all kept lines are pooled; mean = sum div count (truncated
    toward zero) as a double; route is 'pass' when mean >= 60, else 'fail'.
    """
    f = score_fields(lines).where(F.col("status") != "malformed")
    flat = f.select("course", "student", F.explode("scores").alias("score"))
    pooled = flat.groupBy("course", "student").agg(
        F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    mean = F.expr("_sum div _n").cast("double")
    return pooled.select(
        "course",
        "student",
        mean.alias("mean"),
        F.when(mean >= PASS_MARK, "pass").otherwise("fail").alias("route"),
    )


def course_pass_counts(pooled: DataFrame) -> DataFrame:
    """(course, passed, failed, students) from pooled means."""
    return (
        pooled.groupBy("course")
        .agg(
            F.sum(F.when(F.col("route") == "pass", 1).otherwise(0)).cast("bigint").alias("passed"),
            F.sum(F.when(F.col("route") == "fail", 1).otherwise(0)).cast("bigint").alias("failed"),
        )
        .withColumn("students", F.col("passed") + F.col("failed"))
    )


def student_terms(lines: DataFrame) -> DataFrame:
    """(student, term, scores, mean, previous_mean, change) per student and term with a score.

    The term is the third folder of a sheet's path, '' if there is none. ``scores`` is the number
    of scores over all courses and ``previous_mean`` the mean of the student's latest earlier term.
    """
    kept = score_fields(lines).where(F.col("status") == "ok")
    total = F.aggregate("scores", F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    term = F.coalesce(F.regexp_extract("path", "^(?:[^/]*/){3}([^/]*)/", 1), F.lit(""))
    sums = (
        kept.groupBy(trim_control("student").alias("student"), term.alias("term"))
        .agg(F.sum(F.size("scores")).alias("scores"), F.sum(total).alias("_sum"))
        .select("student", "term", "scores", (F.col("_sum") / F.col("scores")).alias("mean"))
    )
    # One row per term is left by now, however many lines a student has.
    before = F.lag("mean").over(Window.partitionBy("student").orderBy("term"))
    return sums.withColumn("previous_mean", before).withColumn("change", F.col("mean") - F.col("previous_mean"))
