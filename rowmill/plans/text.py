"""Text corpus queries and jobs over the ``text_files`` table (one row per whole file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import lines as L
from rowmill.operators import words as W
from rowmill.plans.common import job_dir, materialize, read_lines, read_tsv
from rowmill.sources.sinks import copy_text_if_absent, write_bucketed_text, write_text
from rowmill.sources.tables import read_table
from rowmill.sources.text import SPLIT_BYTES, file_lines, packing_session, read_text_lines

SMALL_SPLIT_BYTES = 4 * 1024 * 1024
# What opening a file counts as when a copy is dealt out: a task opens about 2,000 files at most.
COPY_OPEN_BYTES = 64 * 1024


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_lines(_files(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over all files."""
    return W.count_words(W.words_of_files(_files(spark, tables_dir)))


def wordcount_initial_buckets_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count words and write three outputs by first character, each sorted by word."""
    counts = materialize(word_counts(spark, tables_dir).withColumn("bucket", W.initial_bucket("word")))
    write_bucketed_text(counts, job_dir(spark, "wordcount_initial_buckets_job", out), "bucket", 3, ["word"], "word", "n")
    return counts


def small_files_wordcount_job(spark: SparkSession, input_path: str, out: str | None = None) -> DataFrame:
    """Count words over many small text files packed into reads of about 4 MiB.

    Writes 'word<TAB>n' lines in ascending word order and returns the counts.
    """
    lines = read_text_lines(packing_session(spark, SMALL_SPLIT_BYTES), input_path)
    counts = materialize(W.count_words(W.words_of_lines(lines)))
    path = job_dir(spark, "small_files_wordcount_job", out)
    write_text(counts.orderBy("word"), path, "word", "n")
    return read_tsv(spark, path, [("word", "string"), ("n", "bigint")])


def word_frequency_report_job(spark: SparkSession, counts_path: str, out: str | None = None) -> DataFrame:
    """Read 'word<TAB>n' lines and write them by count descending, then word."""
    counts = read_tsv(spark, counts_path, [("word", "string"), ("n", "string")])
    typed = counts.select("word", F.trim("n").cast("bigint").alias("n"))
    ranked = materialize(W.rank_by_frequency(typed))
    write_text(ranked.orderBy("pos"), job_dir(spark, "word_frequency_report_job", out), "word", "n")
    return ranked


def compressed_space_wordcount_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count space-separated tokens and write the counts bzip2-compressed."""
    counts = materialize(W.count_words(W.space_tokens_of_files(_files(spark, tables_dir))))
    write_text(counts, job_dir(spark, "compressed_space_wordcount_job", out), "word", "n", compression="bzip2")
    return counts


def distinct_lines_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each distinct line once."""
    path = job_dir(spark, "distinct_lines_job", out)
    write_text(L.distinct_lines(_lines(spark, tables_dir)), path, "line")
    return read_lines(spark, path)


def whitespace_to_tsv_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace every blank run by one tab in each line; the target is replaced if it exists.

    Each written line starts with its file's path and its number there, two fields that
    tell the joined files apart. The result is read from the written text.
    """
    path = job_dir(spark, "whitespace_to_tsv_job", out)
    write_text(L.blanks_to_tabs(_lines(spark, tables_dir)), path, "path", "line_no", "line", mode="overwrite")
    fields = F.split("line", "\t", 3)
    return read_lines(spark, path).select(
        fields[0].alias("path"), fields[1].cast("bigint").alias("line_no"), fields[2].alias("line")
    )


def distinct_file_contents_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each distinct non-empty whole-file content once, with its number of files."""
    path = job_dir(spark, "distinct_file_contents_job", out)
    L.distinct_contents(_files(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def text_copy_if_absent_job(spark: SparkSession, source_path: str, out: str | None = None) -> DataFrame:
    """Copy a text dataset to ``out`` unless that exists; returns the lines found there afterwards.

    Each task writes one file, so small files are packed into few tasks and the copy is quick to read.
    """
    out = job_dir(spark, "text_copy_if_absent_job", out)
    copy_text_if_absent(read_text_lines(packing_session(spark, SPLIT_BYTES, COPY_OPEN_BYTES), source_path), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def compact_small_text_files(spark: SparkSession, input_path: str, target_bytes: int = SMALL_SPLIT_BYTES, out: str | None = None) -> DataFrame:
    """Rewrite a text dataset into files of at most about ``target_bytes``; returns the rewritten lines.

    Each task reads a pack of input of that size and writes it as one file, so
    nothing is shuffled and no text is read twice.
    """
    path = job_dir(spark, "compact_small_text_files", out)
    write_text(read_text_lines(packing_session(spark, target_bytes, fill=True), input_path), path, "line")
    return read_lines(spark, path)


def split_to_rows(spark: SparkSession, tables_dir: str, pattern: str = L.DEFAULT_SPLIT_PATTERN, limit: int | None = None) -> DataFrame:
    """Each line split at ``pattern`` into numbered pieces."""
    return L.split_to_rows(_lines(spark, tables_dir), pattern, limit).select("path", "line_no", "pos", "piece")


def duplicate_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of files with identical content."""
    return L.duplicate_groups(_files(spark, tables_dir))


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and number of files per word."""
    return W.word_file_counts(W.words_of_files(_files(spark, tables_dir), keep=["path"]))


def inverted_index_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a search index, sorted by word and file; fails if ``out`` exists."""
    path = job_dir(spark, "inverted_index_job", out)
    W.word_index(_lines(spark, tables_dir)).orderBy("word", "path").write.parquet(path)
    return spark.read.parquet(path)


def ranked_text_search(spark: SparkSession, index_path: str, queries: DataFrame) -> DataFrame:
    """The ten best files for each of ``queries``, from an index that :func:`inverted_index_job` wrote."""
    return W.ranked_search(spark.read.parquet(index_path), queries)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that stand together at least ten times as often as by chance."""
    return W.collocations(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return W.top_words(word_counts(spark, tables_dir), 20)


def folder_of(path: str = "path"):
    """The text between the third and fourth '/' of a path, or ''."""
    parts = F.split(F.col(path), "/")
    return F.when(F.size(parts) >= 5, F.element_at(parts, 4)).otherwise(F.lit(""))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per folder and, as folder '*', for the whole corpus.

    One HyperLogLog sketch per folder is built in a single pass; the corpus
    estimate is the union of the folder sketches, so words are read once.
    """
    words = W.words_of_files(_files(spark, tables_dir).withColumn("folder", folder_of()), keep=["folder"])
    sketches = materialize(words.groupBy("folder").agg(F.hll_sketch_agg("word", 16).alias("sk")))
    per_folder = sketches.select("folder", F.hll_sketch_estimate("sk").cast("double").alias("words_est"))
    corpus = sketches.agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit("*").alias("folder"), F.hll_sketch_estimate("sk").cast("double").alias("words_est")
    )
    return per_folder.unionByName(corpus)


# Expected-result SQL (DuckDB, over a view named text_files) stating what the
# queries above return, used to test them.

FILE_LINES_SQL = r"""
SELECT path, modified, unnest(arr) AS line, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no
FROM (SELECT path, modified,
             CASE WHEN content = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS arr
      FROM text_files)
"""

WORDS_SQL = f"""
SELECT path, line_no, word FROM (
  SELECT path, line_no, unnest(regexp_split_to_array(
           regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[ \\t\\n\\x0B\\f\\r;,.!’]')) AS word
  FROM ({FILE_LINES_SQL}))
WHERE regexp_full_match(word, '[A-Za-z0-9_]+')
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word"

WORD_INDEX_SQL = f"""
SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM ({WORDS_SQL}) GROUP BY word, path
"""

INITIAL_BUCKETS_SQL = f"""
SELECT word, n, CAST(CASE WHEN substr(word, 1, 1) BETWEEN 'A' AND 'G' THEN 0
                          WHEN substr(word, 1, 1) BETWEEN 'H' AND 'N' THEN 1 ELSE 2 END AS INTEGER) AS bucket
FROM ({WORD_COUNTS_SQL})
"""

FREQUENCY_REPORT_SQL = f"SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM ({WORD_COUNTS_SQL})"

TOP_WORDS_SQL = f"SELECT * FROM ({FREQUENCY_REPORT_SQL}) WHERE pos <= 20"

WORD_FILE_COUNTS_SQL = f"SELECT word, count(*) AS n, count(DISTINCT path) AS files FROM ({WORDS_SQL}) GROUP BY word"

SPACE_TOKEN_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM ({FILE_LINES_SQL})
  WHERE line = '' OR rtrim(line, ' ') <> '')
GROUP BY word
"""

DISTINCT_LINES_SQL = f"SELECT DISTINCT line FROM ({FILE_LINES_SQL})"

ALL_LINES_SQL = f"SELECT line FROM ({FILE_LINES_SQL})"

BLANKS_TO_TABS_SQL = f"""
SELECT path, line_no, regexp_replace(line, '[ \\t\\x0B\\f]+', chr(9), 'g') AS line FROM ({FILE_LINES_SQL})
"""

DISTINCT_CONTENTS_SQL = "SELECT content, count(*) AS n_files FROM text_files WHERE content <> '' GROUP BY content"

DUPLICATE_GROUPS_SQL = """
SELECT min(path) AS first_path, list(path ORDER BY path) AS paths, count(*) AS files,
       CAST(length(content) AS BIGINT) AS chars
FROM text_files GROUP BY content HAVING count(*) > 1
"""

# Default split: runs of whitespace, ASCII or full-width comma or semicolon.
SPLIT_ROWS_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos, unnest(pieces) AS piece
FROM (SELECT path, line_no,
             CASE WHEN line = '' THEN ['']
                  WHEN regexp_replace(line, '[ \\t\\n\\x0B\\f\\r,;，；]+$', '') = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r,;，；]+$', ''),
                                             '[ \\t\\n\\x0B\\f\\r,;，；]+') END AS pieces
      FROM ({FILE_LINES_SQL}))
"""

FIRST_LINES_SQL = f"""
SELECT line, first_path, first_line_no FROM (
  SELECT line, path AS first_path, line_no AS first_line_no,
         row_number() OVER (PARTITION BY line ORDER BY modified, path, line_no) AS r
  FROM ({FILE_LINES_SQL})) WHERE r = 1
"""

COLLOCATIONS_SQL = f"""
WITH w AS (SELECT path, line_no, regexp_split_to_array(
             regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[ \\t\\n\\x0B\\f\\r;,.!’]') AS parts
           FROM ({FILE_LINES_SQL})),
     k AS (SELECT list_filter(parts, lambda x: regexp_full_match(x, '[A-Za-z0-9_]+')) AS words FROM w),
     p AS (SELECT unnest(words[:-2]) AS first, unnest(words[2:]) AS second FROM k WHERE len(words) > 1),
     c AS (SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2)
SELECT *, n * (SELECT count(*) FROM p)::DOUBLE / (n_first * n_second::DOUBLE) AS lift
FROM (SELECT first, second, n, CAST(sum(n) OVER (PARTITION BY first) AS BIGINT) AS n_first,
             CAST(sum(n) OVER (PARTITION BY second) AS BIGINT) AS n_second FROM c)
WHERE n >= 5 AND n * (SELECT count(*) FROM p)::DOUBLE / (n_first * n_second::DOUBLE) >= 10
"""
