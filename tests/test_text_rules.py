"""Hand-sized cases for the text rules, words, lines and splitting."""

from pyspark.sql import functions as F

from rowmill.functions import text as T
from rowmill.operators import lines as L


def _lines(spark, *lines):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_no long, line string")


def test_distinct_lines_exact_text(spark):
    df = _lines(spark, "a", "a", "A", "a ", "", "")
    assert sorted(r.line for r in L.distinct_lines(df).collect()) == ["", "A", "a", "a "]


def test_blanks_to_tabs_idempotent(spark):
    df = _lines(spark, "  a \t b ", "x\x0b\x0cy", "")
    once = L.blanks_to_tabs(df)
    assert [r.line for r in once.orderBy("line_no").collect()] == ["\ta\tb\t", "x\ty", ""]
    assert sorted(once.collect()) == sorted(L.blanks_to_tabs(once).collect())


def test_split_to_rows_cases(spark):
    df = _lines(spark, "red/green/blue")
    assert [r.piece for r in L.split_to_rows(df, "/").orderBy("pos").collect()] == ["red", "green", "blue"]
    assert [r.piece for r in L.split_to_rows(df, "/", 2).orderBy("pos").collect()] == ["red", "green/blue"]
    either = _lines(spark, "7 plus 3 minus 2")
    assert [r.piece for r in L.split_to_rows(either, "plus|minus").orderBy("pos").collect()] == ["7 ", " 3 ", " 2"]
    fruit = _lines(spark, "kiwi fig，lime；plum,date;pear")
    assert [r.piece for r in L.split_to_rows(fruit).orderBy("pos").collect()] == ["kiwi", "fig", "lime", "plum", "date", "pear"]
    edge = _lines(spark, "", ",,", ",a,,")
    got = sorted((r.line_no, r.pos, r.piece) for r in L.split_to_rows(edge).collect())
    assert got == [(1, 0, ""), (3, 0, ""), (3, 1, "a")]
    kept = sorted((r.pos, r.piece) for r in L.split_to_rows(_lines(spark, "a,,"), ",", 5).collect())
    assert kept == [(0, "a"), (1, ""), (2, "")]


def test_distinct_contents_and_duplicate_groups(spark):
    files = spark.createDataFrame(
        [("a", "x\ny\n"), ("b", "x\ny\n"), ("c", "x\ny"), ("d", ""), ("e", "")],
        "path string, content string",
    )
    got = sorted((r.content, r.n_files) for r in L.distinct_contents(files).collect())
    assert got == [("x\ny", 1), ("x\ny\n", 2)]
    groups = sorted(
        (r.first_path, tuple(r.paths), r.files, r.chars) for r in L.duplicate_groups(files).collect()
    )
    assert groups == [("a", ("a", "b"), 2, 4), ("d", ("d", "e"), 2, 0)]


def test_long_runs_of_blanks_and_separators_stay_cheap(spark):
    run = 1_000_000
    df = spark.createDataFrame([("a" + " " * run + "b", "a" + "," * run + "b", "a" + "\t" * run + "b" + "," * 9)], "x string, y string, z string")
    row = df.select(
        F.size(T.content_words("x")), F.length(T.trim_control("x")), F.size(T.split_fields("y", ",")), F.size(T.split_fields("z", ","))
    ).first()
    assert tuple(row) == (2, run + 2, run + 1, 1)
