"""Exact text rules as Spark Column expressions.

All functions return JVM-side expressions (regex, split, cast), so they stay
inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, CR or LF. Beginning with one character class, it passes over other characters quickly.
LINE_BREAK = r"[\r\n](?:(?<=\r)\n)?"

# Characters U+0000 to U+0020, removed from both ends of a line before splitting words.
# Inside a text, a run is tried from its first character only, which keeps long runs cheap.
_TRIM_EDGES = r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]+\z"

# Characters that separate words: space, tab, LF, VT, FF, CR, ';', ',', '.', '!' and U+2019.
WORD_SEPARATORS = " \t\n\x0b\f\r;,.!’"

# A word is made entirely of ASCII letters, digits and '_'.
_WORD = r"\A[A-Za-z0-9_]+\z"

# Splitting a whole file into words in one pass: a run of U+0000-U+0020 that holds a
# line break (the trimmed ends of two lines), the trimmed ends of the file, or one
# separator character inside a line. These are tried only at a character that can begin one.
_CONTENT_WORD_SPLIT = (
    r"(?=[\x00-\x20;,.!’])(?:\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]+\z"
    r"|(?<![\x00-\x20])[\x00-\x20]*[\r\n][\x00-\x20]*|[ \t\x0B\f;,.!’])"
)
_LINE_WORD_SPLIT = r"[ \t\n\x0B\f\r;,.!’]"

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(_col(c), _TRIM_EDGES, "")


def split_fields(c: Column | str, separator: str) -> Column:
    """Split at a literal separator and drop empty fields at the end.

    An empty input gives one empty field and an input made only of separators
    gives none, as a limit-less split in Java does.
    """
    c = _col(c)
    sep = re.escape(separator)
    # Trimming one character is several times faster than a regex that looks for the end of every line.
    body = F.rtrim(c, F.lit(separator)) if len(separator) == 1 else F.regexp_replace(c, f"(?<!{sep})(?:{sep})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(body == "", _empty_strings())
        .otherwise(F.split(body, sep, -1))
    )


def parse_long(c: Column | str) -> Column:
    """A decimal 64-bit integer, surrounding spaces allowed; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(r"\A *[+-]?[0-9]+ *\z"), F.trim(c).try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """A decimal 32-bit integer, surrounding spaces allowed; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(r"\A *[+-]?[0-9]+ *\z"), F.trim(c).try_cast("int"))


def parse_decimal_amount(c: Column | str) -> Column:
    """Digits with an optional fraction, as an exact decimal; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), c.try_cast("decimal(38,9)"))


def parse_utc_seconds(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' (UTC) as a TIMESTAMP_NTZ; NULL if malformed or not a real time.

    Built from the digits, so the session time zone never shifts the value.
    """
    c = _col(c)

    def part(start: int, n: int) -> Column:
        return F.substring(c, start, n).cast("int")

    return F.when(
        c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )


def content_lines(c: Column | str) -> Column:
    """The lines of a whole file: split at CR LF, CR or LF; a final terminator starts no line."""
    c = _col(c)
    body = F.regexp_replace(c, f"(?:{LINE_BREAK})\\z", "")
    return F.when(c == "", _empty_strings()).otherwise(F.split(body, LINE_BREAK, -1))


def content_words(c: Column | str) -> Column:
    """All words of a whole file, in order, without first building its lines.

    Equal to trimming every line of the file, splitting it at the word
    separators and keeping pieces of ASCII letters, digits and '_'.
    """
    return F.filter(F.split(_col(c), _CONTENT_WORD_SPLIT, -1), lambda w: w.rlike(_WORD))


def line_words(c: Column | str) -> Column:
    """The words of one line: trim, split at the word separators, keep whole ASCII words."""
    return F.filter(F.split(trim_control(c), _LINE_WORD_SPLIT, -1), lambda w: w.rlike(_WORD))


def is_plain_ipv4(c: Column | str) -> Column:
    """True for four decimal numbers 0-255 joined by '.', without leading zeros or spaces."""
    octet = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
    return _col(c).rlike(rf"\A{octet}\.{octet}\.{octet}\.{octet}\z")


def with_parsed(df, **columns: Column):
    """Add ``columns`` to ``df``, each computed once per row.

    The values pass through a one-row ``inline`` generator. Filters on them
    are then applied after it, instead of being pushed below with every use
    of an expensive expression (a regex split, say) copied into the condition.
    """
    parsed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(parsed)))
