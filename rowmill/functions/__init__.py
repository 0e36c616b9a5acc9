"""Column expressions with exact text rules (trimming, splitting, number parsing)."""

from rowmill.functions.text import (
    LINE_BREAK,
    WORD_SEPARATORS,
    content_lines,
    content_words,
    is_plain_ipv4,
    line_words,
    parse_decimal_amount,
    parse_int,
    parse_long,
    parse_utc_seconds,
    split_fields,
    trim_control,
    with_parsed,
)

__all__ = [
    "LINE_BREAK",
    "WORD_SEPARATORS",
    "content_lines",
    "content_words",
    "is_plain_ipv4",
    "line_words",
    "parse_decimal_amount",
    "parse_int",
    "parse_long",
    "parse_utc_seconds",
    "split_fields",
    "trim_control",
    "with_parsed",
]
