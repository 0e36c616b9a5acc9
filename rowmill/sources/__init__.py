"""Readers and writers at the edges of a job: Parquet tables, text files and text outputs."""

from rowmill.sources.tables import read_table
from rowmill.sources.sinks import (
    copy_text_if_absent,
    tab_joined,
    write_bucketed_text,
    write_routed_text,
    write_text,
)

__all__ = [
    "copy_text_if_absent",
    "read_table",
    "tab_joined",
    "write_bucketed_text",
    "write_routed_text",
    "write_text",
]
