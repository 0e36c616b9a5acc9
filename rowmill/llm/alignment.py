"""Aligning two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes, so every token is an interval of byte offsets.
All intervals are sorted by start; a group ends where a start reaches the largest end
seen so far, which is where both tokenizers end a token. Inside a group every token
of one side is linked with every token of the other. How many documents hold a link
then tells regular matches from chance ones.

Work inside a task is done on whole batches of texts with numpy. Links leave it summed
up by document, so a long run of one token gives one row and not the square of its length.

Defined results: a text that is null or empty, or whose tokens do not give its bytes
back (a tokenizer normalised it), has no tokens and all its numbers are zero; repeated
rows are aligned and counted once each; an empty table gives an empty result; other
columns are ignored. A text is aligned whole, however long; one task must hold it.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.session import new_work_dir

CHUNK_CHARS = 400_000
_ID_BITS = 32
# How byte-level vocabularies split a text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level vocabulary (``tokenizers`` JSON file) and the bytes of each id."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        alphabet, vocabulary = _byte_level_alphabet(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(map(alphabet.__getitem__, token))
        self.lengths = np.array([len(t) for t in self.bytes])
        self.ranked = self._ranked(json.loads(self.tokenizer.to_str()))

    def _ranked(self, file: dict):
        """An encoder that gives the same ids faster; None unless ids follow the order of the merges."""
        model, split = file["model"], file["pre_tokenizer"] or {}
        ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not plain or file["normalizer"] or model["ignore_merges"] or ids != sorted(ids) or ids[0] < 256:
            return None
        from tiktoken import Encoding

        ranks = {self.bytes[i]: i for i in model["vocab"].values()}
        return Encoding("ranked", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def _is_simple(self, text: str) -> bool:
        """Whether both encoders surely split ``text`` alike: Western letters, no endless run of spaces."""
        try:
            return self.ranked is not None and len(text) <= 50_000 and text.encode("latin-1") is not None
        except UnicodeEncodeError:
            return False

    def encode(self, texts: list[str]) -> list[list[int]]:
        simple = [self._is_simple(t) for t in texts]
        others = [f" {t}" for t, s in zip(texts, simple) if not s]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [self.ranked.encode_ordinary(f" {t}") if s else next(encoded).ids for t, s in zip(texts, simple)]


class PieceTokens:
    """A sentence-piece vocabulary, which puts a space before each text, and the bytes of each id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, self.processor.id_to_piece(list(ids)))
        ]
        self.lengths = np.array([len(t) for t in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> ByteLevelTokens | PieceTokens:
    return ByteLevelTokens(path) if path.endswith(".json") else PieceTokens(path)


@lru_cache(maxsize=2)
def _written_ids(n_a: int, n_b: int) -> list[str]:
    """Ids as text with what follows them: a comma, or the end of a group's first or second side."""
    a, b = [str(i) for i in range(n_a)], [str(i) for i in range(n_b)]
    return [f"{i}," for i in a + b] + [f"{i}|" for i in a] + [f"{i};" for i in b]


def token_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group, from 0, of each interval; intervals that overlap share one."""
    order = np.lexsort((starts,))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.concatenate(([0], starts[order][1:] >= reach[:-1]))
    groups = np.empty(len(starts), dtype=np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


def _sums(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, sorted, and the sum of ``amounts`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(amounts[order], first)


def _linked_ids(group_a, ids_a, group_b, ids_b, size_a: int, size_b: int):
    """Group, both ids and number of links of each distinct id pair that a group links."""
    a, n_a = _sums(group_a * size_a + ids_a, np.ones(len(ids_a), dtype=np.int64))
    b, n_b = _sums(group_b * size_b + ids_b, np.ones(len(ids_b), dtype=np.int64))
    in_group = np.bincount(b // size_b)
    first = np.cumsum(in_group) - in_group
    group = a // size_a
    times = in_group[group]
    left = np.repeat(np.arange(len(a)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[group[left]]
    return group[left], a[left] % size_a, b[right] % size_b, n_a[left] * n_b[right]


def align_texts(texts: list[str | None], a: ByteLevelTokens | PieceTokens, b: ByteLevelTokens | PieceTokens) -> dict:
    """Columns of :func:`align_tokenizers` for ``texts``: counts and groups per text, links as lists."""
    plain = [t or "" for t in texts]
    tokens_a, tokens_b = a.encode(plain), b.encode(plain)
    for i, text in enumerate(plain):
        whole = f" {text}".encode()
        same = text and all(b"".join(map(v.bytes.__getitem__, t[i])) == whole for v, t in ((a, tokens_a), (b, tokens_b)))
        if not same:
            tokens_a[i], tokens_b[i] = [], []
    docs = np.arange(len(texts))
    n_a, n_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (tokens_a, tokens_b))
    counts = {"n_a": n_a, "n_b": n_b}
    if not n_a.any():
        nothing = np.zeros(len(texts), dtype=np.int64)
        return counts | {
            "n_groups": nothing, "n_links": nothing, "groups": [""] * len(texts),
            "link_offsets": np.zeros(len(texts) + 1, dtype=np.int64), "pair": nothing[:0], "times": nothing[:0],
        }
    ids_a, ids_b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (tokens_a, tokens_b))
    # Both sides cover the same bytes of every text, so offsets run on through the whole batch.
    sizes = [a.lengths[ids_a], b.lengths[ids_b]]
    ends = [np.cumsum(s) for s in sizes]
    groups = token_groups(np.concatenate([e - s for e, s in zip(ends, sizes)]), np.concatenate(ends))
    group_a, group_b = groups[: len(ids_a)], groups[len(ids_a) :]
    doc_a = np.repeat(docs, n_a)
    n_all = int(group_a[-1]) + 1
    doc_of_group = np.empty(n_all, dtype=np.int64)
    doc_of_group[group_a] = doc_a

    # Tokens written out in the order of their groups, the first side before the second.
    size_a, size_b = len(a.bytes), len(b.bytes)
    last_a = np.append(group_a[1:] != group_a[:-1], True)
    last_b = np.append(group_b[1:] != group_b[:-1], True)
    before_b = np.cumsum(np.bincount(group_b, minlength=n_all)) - np.bincount(group_b, minlength=n_all)
    upto_a = np.cumsum(np.bincount(group_a, minlength=n_all))
    written = np.empty(len(groups), dtype=np.int64)
    written[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + last_a * (size_a + size_b)
    written[np.arange(len(ids_b)) + upto_a[group_b]] = ids_b + size_a + last_b * (size_a + size_b)
    words = _written_ids(size_a, size_b)
    bounds = [0, *accumulate((n_a + n_b).tolist())]
    texts_of_groups = ["".join(map(words.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:])]

    group, id_a, id_b, times = _linked_ids(group_a, ids_a, group_b, ids_b, size_a, size_b)
    keys, times = _sums((doc_of_group[group] * size_a + id_a) * size_b + id_b, times)
    doc, id_a, id_b = keys // (size_a * size_b), keys // size_b % size_a, keys % size_b
    return counts | {
        "n_groups": np.bincount(doc_of_group, minlength=len(texts)),
        "n_links": np.bincount(doc, weights=times, minlength=len(texts)).astype(np.int64),
        "groups": texts_of_groups,
        "link_offsets": np.searchsorted(doc, np.arange(len(texts) + 1)),
        "pair": id_a << _ID_BITS | id_b,
        "times": times,
    }


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id, text``) under two tokenizers.

    Files ending in ``.json`` are read as byte-level vocabularies, others as sentence-piece
    models; both must be readable at their path on every worker. Returns ``doc_id, n_a, n_b,
    n_groups, n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``links``, how often
    each pair of ids is linked. ``pair`` holds the first id in its upper 32 bits.
    """

    def run(batches):
        a, b = _vocabulary(a_file), _vocabulary(b_file)
        for batch in batches:
            texts, at = batch.column(1).to_pylist(), 0
            while at < len(texts):
                end, chars = at + 1, len(texts[at] or "")
                while end < len(texts) and chars + len(texts[end] or "") <= CHUNK_CHARS:
                    chars += len(texts[end] or "")
                    end += 1
                found = align_texts(texts[at:end], a, b)
                links = pa.StructArray.from_arrays([pa.array(found["pair"]), pa.array(found["times"])], ["pair", "times"])
                columns = [pa.array(found[c]) for c in ("n_a", "n_b", "n_groups", "n_links", "groups")]
                offsets = pa.array(found["link_offsets"].astype(np.int32))
                columns = [batch.column(0).slice(at, end - at), *columns, pa.ListArray.from_arrays(offsets, links)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                at = end

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<struct<pair:long,times:long>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: how many rows of ``links`` hold a pair, and whether no pair of its first id has more."""
    counts = links.groupBy("pair").agg(F.count("pair").alias("n_docs"))
    # One first id has at most as many pairs as the second vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pair", _ID_BITS))
    return counts.select("pair", "n_docs", (F.col("n_docs") == F.max("n_docs").over(of_first)).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` of aligned documents by how common they are in all of them.

    ``count_sum`` adds up, over a document's links, the number of documents that hold the
    same pair; ``n_best`` counts the links that are the most common one of their first id.
    """
    spark = aligned.sparkSession
    path = new_work_dir(spark, "aligned-tokens")
    aligned.withColumn("_rm_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("_rm_row", F.inline("links"))
    counts = link_counts(links).checkpoint()
    scores = join_lookup(links, counts, "pair").groupBy("_rm_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    return aligned.drop("links").join(scores, "_rm_row", "left").drop("_rm_row").fillna(0, ["n_best", "count_sum"])
