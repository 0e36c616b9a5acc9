"""Removing passages that repeat, found by content-defined chunks of lines.

Copies of a passage are often wrapped anew or pasted into the middle of a sentence, so
lines are cut by content: one starts wherever a pair of words has a smaller hash than
those around it. A rolling hash over two neighbouring lines chooses chunks in the same
way, the smallest of three in a row. Both choices depend on nearby words only, so a
passage of 50 words holds a chunk of its own wherever it stands.

Each later place of a chunk is laid beside its first one, by ``doc_id`` and place. What
is equal there, character by character, is cut to the ends of the passage.

Defined results: null texts stay null; fewer than ``PASSAGE_WORDS`` equal words are
removed only as whole sentences or lines, and fewer than ``min_words`` (a heading, a
greeting) never; rows of one ``doc_id`` count as one document read twice and keep
their first copy of a passage both times; rows without an id keep everything; a text
that consists of repeats becomes empty. Texts are compared whole, however long; one task
must hold a text and the places that it shares with others.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.session import new_work_dir

MIN_WORDS = 10
# Equal words that count as a passage even if they are no whole sentences.
PASSAGE_WORDS = 25
# Words on either side that a line start is compared with, rolling hashes that one is chosen
# from, and lines around a chunk in which its passage ends or has another chunk.
_NEAR_WORDS, _WINDOW, _REACH = 2, 3, 7
# Documents whose chunks are held at once.
_DOCS_AT_ONCE = 500
_BORDER = re.compile(r"\n\s*|[.!?]\s+")
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
_FACTORS = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word."""
    blank = _BLANK[np.minimum(codes, len(_BLANK) - 1)]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(codes) else np.zeros(0, int)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    letters = np.where(blank, 0, codes + np.uint32(1)).astype(np.uint64)[starts[0] :] * _FACTORS[place % 64]
    return starts, _mixed(np.add.reduceat(letters, starts - starts[0]))


def line_starts(words: np.ndarray) -> np.ndarray:
    """Numbers of the words that start a line: those whose pair with the next word hashes lowest nearby."""
    pairs = _mixed(words[:-1] * _FACTORS[0] + words[1:] * _FACTORS[1])
    edge = np.full(_NEAR_WORDS, np.iinfo(np.uint64).max)
    near = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, pairs, edge]), 2 * _NEAR_WORDS + 1)
    return np.flatnonzero(near.argmin(axis=1) == _NEAR_WORDS)


def line_chunks(text: str) -> tuple[np.ndarray, ...]:
    """``digest, start, low, high`` of each chunk; its passage ends, or has another chunk, from ``low`` to ``high``."""
    codes = _codes(text)
    starts, words = _word_hashes(codes)
    lines = line_starts(words) if len(words) > 2 * _NEAR_WORDS else starts[:0]
    if len(lines) < 3:
        return (np.zeros(0, np.int64),) * 4
    place = np.arange(lines[0], lines[-1]) - np.repeat(lines[:-1], np.diff(lines))
    hashes = _mixed(np.add.reduceat(words[lines[0] : lines[-1]] * _FACTORS[place % 64], lines[:-1] - lines[0]))
    rolling = _mixed(hashes[:-1] * _FACTORS[0] + hashes[1:] * _FACTORS[1])
    windows = np.lib.stride_tricks.sliding_window_view(rolling, min(_WINDOW, len(rolling)))
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # Lines repeated over and over give one chunk again and again; it counts once.
    new = np.flatnonzero(np.concatenate([[True], np.diff(rolling[chosen]) != 0]))
    first, last = chosen[new], chosen[np.append(new[1:], len(chosen)) - 1]
    edges = np.concatenate([np.zeros(_REACH, int), starts[lines], np.full(_REACH + 2, len(codes))])
    return rolling[first].view(np.int64), starts[lines[first]], edges[first], edges[last + 2 * _REACH]


def _known(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")


def _chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, start, low, high`` of all chunks, stored, as they are needed twice."""

    def find(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                part = batch.slice(at, _DOCS_AT_ONCE)
                found = [line_chunks(text.as_py()) for text in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found])
                places = [np.concatenate(c).astype(np.int32) for c in list(zip(*found))[1:]]
                columns = [ids, np.concatenate([f[0] for f in found]), *places]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "digest", "start", "low", "high"])

    chunks = _known(docs).mapInArrow(find, "doc_id long, digest long, start int, low int, high int")
    path = new_work_dir(docs.sparkSession, "line-chunks")
    chunks.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def earlier_places(docs: DataFrame) -> DataFrame:
    """``doc_id, shift, begin, source``: text from earlier on that may stand in ``doc_id`` again.

    ``source`` starts at ``begin`` of its own document; the same words are ``shift`` characters on in ``doc_id``.
    """
    places = _chunks(docs)
    # Most chunks occur once, so this shuffle is nearly as large as their table: a count takes less room than a last place.
    firsts = places.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("digest").alias("n")).where("n > 1")
    firsts = firsts.select("digest", F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("first_start"))
    later = join_lookup(places, firsts.checkpoint(), "digest").where("doc_id > first_id or start > first_start")
    # Chunks that lie equally far apart in both documents belong to one stretch of text.
    later = later.groupBy("doc_id", "first_id", (F.col("start") - F.col("first_start")).alias("shift"))
    later = later.agg(F.min("low").alias("low"), F.max("high").alias("high")).checkpoint()
    sources = join_lookup(_known(docs).withColumnRenamed("doc_id", "first_id"), later.select("first_id").distinct(), "first_id", "left_semi")
    sources = sources.groupBy("first_id").agg(F.min("text").alias("source"))
    begin = F.greatest(F.col("low") - F.col("shift"), F.lit(0))
    source = F.col("source").substr(begin + 1, F.col("high") - F.col("shift") - begin)
    return join_lookup(later, sources, "first_id").select("doc_id", "shift", begin.alias("begin"), source.alias("source"))


def equal_passages(text: str, source: str, at: int, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Start and end in ``text`` of every passage that equals ``source``, laid beside it from ``at`` on."""
    if at < 0:
        source, at = source[-at:], 0
    size = min(len(text) - at, len(source))
    same = np.concatenate([[False], _codes(text[at : at + size]) == _codes(source[:size]), [False]])
    found = []
    for low, high in np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).tolist():
        start, end = at + low, at + high
        # Words that are equal only in part stay.
        if text[start - 1 : start].strip() or source[low - 1 : low].strip():
            while start < end and not text[start].isspace():
                start += 1
            while start < end and text[start].isspace():
                start += 1
        if text[end : end + 1].strip() or source[high : high + 1].strip():
            while start < end and not text[end - 1].isspace():
                end -= 1
        if len(text[start:end].split(None, PASSAGE_WORDS - 1)) < PASSAGE_WORDS:
            start, end = _whole_lines(text, start, end)
            if len(text[start:end].split(None, min_words - 1)) < min_words:
                continue
        found.append((start, end))
    return found


def _whole_lines(text: str, start: int, end: int) -> tuple[int, int]:
    """The part of ``start`` to ``end`` that consists of whole lines and sentences."""
    borders = [b for m in _BORDER.finditer(text, max(start - 2, 0), end) if (b := m.end()) >= start]
    if start == 0:
        borders.insert(0, 0)
    if end == len(text) or text[end - 1] in ".!?" and text[end].isspace():
        borders.append(end)
    return (borders[0], borders[-1]) if borders else (end, end)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeat of a passage cut out of ``text``; all other columns stay as they are."""
    places = earlier_places(docs).groupBy(F.col("doc_id").alias("_rm_id"))
    places = places.agg(F.collect_list(F.struct("shift", "begin", "source")).alias("_rm_places"))
    joined = docs.join(places, docs["doc_id"] == places["_rm_id"], "left").select(*[docs[c] for c in docs.columns], "_rm_places")

    # Texts and their sources stay in Arrow's memory but for the one at hand, and only places come back.
    @F.arrow_udf("array<struct<start int, size int>>")
    def kept(texts: pa.Array, places: pa.Array) -> pa.Array:
        parts = (kept_parts(t.as_py(), p.as_py(), min_words) if p.is_valid and t.is_valid else None for t, p in zip(texts, places))
        return pa.array(parts, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())])))

    has_places = F.col("_rm_places").isNotNull()
    joined = joined.withColumn("_rm_kept", kept(F.when(has_places, F.col("text")), F.col("_rm_places")))
    pieces = F.transform("_rm_kept", lambda p: F.substring(F.col("text"), p["start"] + 1, p["size"]))
    shortened = F.when(F.col("_rm_kept").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return joined.withColumn("text", shortened).drop("_rm_places", "_rm_kept")


def kept_parts(text: str, places: list[dict], min_words: int = MIN_WORDS) -> list[dict] | None:
    """Start and size of the parts of ``text`` that repeat nothing from ``places``; None if that is all of it."""
    cuts = []
    for place in places:
        cuts += equal_passages(text, place["source"], place["begin"] + place["shift"], min_words)
    if not cuts:
        return None
    kept, at = [], 0
    for start, end in [*sorted(cuts), (len(text), len(text))]:
        if start > at:
            kept.append({"start": at, "size": start - at})
        at = max(at, end)
    return kept
