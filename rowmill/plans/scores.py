"""Score sheet queries and jobs over the ``score_sheets`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import scores as S
from rowmill.plans.common import job_dir, materialize, write_by_status
from rowmill.sources.sinks import write_routed_text, write_text
from rowmill.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_sheets")


def _malformed_text() -> Column:
    return F.when(F.col("status") == "malformed", F.col("line"))


def score_lines_parsed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed score lines with the line's own mean; malformed lines are kept whole in a folder of their own."""
    columns = ["path", "line_no", "course", "student", "scores", "mean"]
    typed = S.typed_scores(S.score_fields(_lines(spark, tables_dir)))
    rows = typed.select(*columns, _malformed_text().alias("line"), "status")
    return write_by_status(rows, job_dir(spark, "score_lines_parsed", out)).where("status != 'malformed'").select(*columns)


def scores_ranked_in_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line ranked inside its course, best mean first."""
    return S.ranked_in_course(S.score_lines(_lines(spark, tables_dir)))


def course_top_student_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Best line per course, written as course, student, mean in descending course order."""
    best = materialize(S.top_line_per_course(S.score_lines(_lines(spark, tables_dir))))
    write_text(
        best.orderBy(F.col("course").desc()),
        job_dir(spark, "course_top_student_job", out),
        "course",
        "student",
        "mean",
    )
    return best


def score_pass_fail_route_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pooled truncated means routed to pass and fail outputs in one pass."""
    pooled = materialize(S.pooled_truncated_means(_lines(spark, tables_dir)))
    write_routed_text(pooled, job_dir(spark, "score_pass_fail_route_job", out), "route", "course", "student", "mean")
    return pooled


def score_sheet_validate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(path, line_no, status, scores) per line; malformed lines are kept whole in ``status=malformed``."""
    checked = S.validate_scores(_lines(spark, tables_dir)).withColumn("line", _malformed_text())
    return write_by_status(checked, job_dir(spark, "score_sheet_validate", out)).select("path", "line_no", "status", "scores")


def course_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students passing and failing per course by pooled truncated mean."""
    return S.course_pass_counts(S.pooled_truncated_means(_lines(spark, tables_dir)))


def student_term_report_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each student's mean score per term and its change since their previous term, written as a table."""
    out = job_dir(spark, "student_term_report_job", out)
    S.student_terms(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


# Expected-result SQL (DuckDB, over a view named score_sheets) stating what the
# queries above return, used to test them.

# Every line split at ',' without trailing empty fields; scores parsed as integers.
SCORE_FIELDS_SQL = r"""
SELECT path, line_no, line, len(f) AS n_fields, f[1] AS course, f[2] AS student,
       list_transform(f[3:], lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *')
                                       THEN TRY_CAST(trim(x) AS INTEGER) END) AS scores
FROM (SELECT *, CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM score_sheets)
"""

SCORE_KEPT_SQL = f"""
SELECT * FROM ({SCORE_FIELDS_SQL})
WHERE n_fields >= 2 AND len(list_filter(scores, lambda x: x IS NULL)) = 0
"""

SCORE_LINES_SQL = f"""
SELECT path, line_no,
       regexp_replace(course, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS course,
       regexp_replace(student, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS student,
       scores,
       CASE WHEN len(scores) > 0 THEN CAST(list_sum(scores) AS DOUBLE) / len(scores) END AS mean
FROM ({SCORE_KEPT_SQL})
"""

RANKED_IN_COURSE_SQL = f"""
SELECT course, student, mean,
       row_number() OVER (PARTITION BY course ORDER BY mean DESC NULLS LAST, student) AS pos
FROM ({SCORE_LINES_SQL})
"""

TOP_LINE_PER_COURSE_SQL = f"SELECT course, student, mean FROM ({RANKED_IN_COURSE_SQL}) WHERE pos = 1"

POOLED_MEANS_SQL = f"""
SELECT course, student, mean, CASE WHEN mean >= 60 THEN 'pass' ELSE 'fail' END AS route FROM (
  SELECT course, student, CAST(sum(score) // count(*) AS DOUBLE) AS mean
  FROM (SELECT course, student, unnest(scores) AS score FROM ({SCORE_KEPT_SQL})) GROUP BY 1, 2)
"""

PASS_COUNTS_SQL = f"""
SELECT course, count(*) FILTER (WHERE route = 'pass') AS passed,
       count(*) FILTER (WHERE route = 'fail') AS failed, count(*) AS students
FROM ({POOLED_MEANS_SQL}) GROUP BY course
"""

SCORE_STATUS_SQL = f"""
SELECT path, line_no,
       CASE WHEN n_fields < 2 OR len(list_filter(scores, lambda x: x IS NULL)) > 0 THEN 'malformed'
            WHEN n_fields = 2 THEN 'no_scores' ELSE 'ok' END AS status,
       CAST(CASE WHEN n_fields < 2 OR len(list_filter(scores, lambda x: x IS NULL)) > 0 THEN 0
                 ELSE len(scores) END AS INTEGER) AS scores
FROM ({SCORE_FIELDS_SQL})
"""

STUDENT_TERMS_SQL = f"""
WITH s AS (SELECT regexp_replace(student, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS student,
                  CASE WHEN len(string_split(path, '/')) > 4 THEN string_split(path, '/')[4] ELSE '' END AS term, unnest(scores) AS score
           FROM ({SCORE_KEPT_SQL})),
     m AS (SELECT student, term, count(*) AS scores, CAST(sum(score) AS DOUBLE) / count(*) AS mean FROM s GROUP BY 1, 2)
SELECT *, lag(mean) OVER w AS previous_mean, mean - lag(mean) OVER w AS change FROM m WINDOW w AS (PARTITION BY student ORDER BY term)
"""
