"""Packing tokenized documents into fixed-length training sequences.

Each text is tokenized once, next to where it is read, and only piece lengths
move on. A piece as long as a sequence is one by itself. The others, at most one
a document, are dealt evenly over tasks and every task packs its own share:
a sequence is filled greedily, then its smallest piece is replaced by two
waiting pieces that fill the widened gap more tightly. A task's last sequences
may stay part empty, so shares are kept large enough for that not to matter.

Defined results: a null text counts as empty and gives one piece holding only
the end token; repeated rows are packed once each; rows without an id are packed
too; an empty table gives none. Texts are tokenized whole, however long.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_PER_TASK = 16_384
_CACHED_WORDS = 500_000


def _plain(word: str) -> str:
    """``word`` in lower case without the punctuation behind it; empty if more is in it than letters.

    The two letters whose lower case depends on more than themselves are left alone.
    """
    core = word.rstrip(punctuation)
    return core.lower() if core.isalpha() and "Σ" not in core and "İ" not in core else ""


class _WordIds(dict):
    """Token ids, as little-endian bytes, of each run of characters without a space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def learn(self, words: set[str]) -> None:
        """Encode the plain forms of new ``words`` in one call."""
        if len(self) >= _CACHED_WORDS:
            self.clear()
        plain = [w for w in {_plain(w) for w in words} if w and w not in self]
        ids = self._encode(" ".join(plain))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            packed = ids.tobytes()
            self.update(zip(plain, (packed[4 * a : 4 * b] for a, b in zip([0, *ends], ends))))

    def __missing__(self, word: str) -> bytes:
        plain = _plain(word)
        if plain and plain != word:
            behind = word[len(word.rstrip(punctuation)) :]
            ids = self[plain] + (self[behind] if behind else b"")
        else:
            ids = self._encode(word).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> _WordIds:
    return _WordIds(tokenizer_file)


def encode_words(text: str, tokenizer_file: str) -> bytes:
    """Ids of ``text`` as little-endian 32-bit integers.

    Valid for tokenizers that ignore case and split words from punctuation and
    white space: the ids of a text are then those of its space-separated parts,
    most of which repeat.
    """
    known = _word_ids(tokenizer_file)
    words = text.replace("\n", " ").split(" ")
    if new := {w for w in words if w not in known}:
        known.learn(new)
    return b"".join(map(known.__getitem__, words))


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``max_tokens``.

    ``tokenizer_file`` must be readable at that path on every worker.
    Returns ``id_col, piece, start, length, ids_crc32``.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode_words(text, tokenizer_file) + end if text else end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns or [pa.array([], t) for t in types], [id_col, "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = f"`{id_col}` long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, schema)


def fill_sequences(lengths: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by best-two-fit.

    Waiting pieces are kept as one stack per length; a bit mask of the lengths
    that still wait finds the longest one that fits a gap.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable")[::-1]:
        waiting[int(lengths[i])].append(int(i))
    mask = sum(1 << n for n in waiting)
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)

    def take(n: int) -> int:
        nonlocal mask
        i = waiting[n].pop()
        if not waiting[n]:
            mask ^= 1 << n
        return i

    def longest(gap: int) -> int:
        return (mask & ((2 << gap) - 1)).bit_length() - 1

    number = 0
    while mask:
        gap, bin_ = max_tokens, []
        while mask and (n := longest(gap)) > 0:
            bin_.append((n, take(n)))
            gap -= n
        if gap and mask and len(bin_) > 1:
            n, i = bin_[-1]
            if pair := _two_for_gap(waiting, mask, n, n + gap):
                bin_.pop()
                bin_ += [(m, take(m)) for m in pair]
                waiting[n].append(i)
                mask |= 1 << n
        at = 0
        for n, i in bin_:
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def _two_for_gap(waiting: dict[int, list[int]], mask: int, less: int, gap: int) -> tuple[int, int] | None:
    """Two waiting lengths whose sum is the largest one over ``less`` and at most ``gap``."""
    best, pair = less, None
    low = mask & ((2 << (gap // 2)) - 1)
    while low and best < gap:
        a = low.bit_length() - 1
        low ^= 1 << a
        b = (mask & ((2 << (gap - a)) - 1)).bit_length() - 1
        if b == a and len(waiting[a]) < 2:
            b = (mask & ((1 << a) - 1)).bit_length() - 1
        if b > 0 and a + b > best:
            best, pair = a + b, (a, b)
    return pair


def pack_sequences(pieces: DataFrame, shares: int, *, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``max_tokens``.

    Rows are dealt in turn, not by a key, so no source or document can swell a
    share. Full pieces pass through; a task holds the others of its share. Sequence
    numbers are unique across tasks, not consecutive.
    """

    def placed(rows: pa.RecordBatch | pa.Table, sequence: np.ndarray, offset: np.ndarray):
        columns = [*rows.columns, pa.array(sequence), pa.array(offset)]
        return pa.Table.from_arrays(columns, [*rows.schema.names, "sequence_id", "offset"]).to_batches()

    def pack(batches):
        number, share = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            full = np.asarray(batch.column("length")) == max_tokens
            share.append(batch.filter(pa.array(~full)))
            n = int(full.sum())
            yield from placed(batch.filter(pa.array(full)), number + np.arange(n), np.zeros(n, np.int64))
            number += n
        if share:
            rows = pa.Table.from_batches(share)
            sequence, offset = fill_sequences(np.asarray(rows.column("length")), max_tokens)
            yield from placed(rows, number + sequence, offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(max(1, shares)).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and pack them into sequences of ``max_tokens``."""
    shares = -(-docs.count() // PIECES_PER_TASK)
    pieces = tokenized_pieces(docs, tokenizer_file, max_tokens=max_tokens, end_id=end_id)
    return pack_sequences(pieces, shares, max_tokens=max_tokens)
