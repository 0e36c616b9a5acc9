"""Packing: exact round trip of token ids, gapless sequences, few of them."""

import os
import zlib

import numpy as np
import pytest

from rowmill.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")


def test_sequences_are_gapless_and_few():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 2049, 5000), rng.integers(900, 1100, 301), np.array([2048, 1, 1]), np.array([5])):
        sequence, offset = packing.fill_sequences(lengths, 2048)
        for s in np.unique(sequence):
            rows = np.argsort(offset[sequence == s])
            sizes = lengths[sequence == s][rows]
            assert (offset[sequence == s][rows] == np.concatenate(([0], np.cumsum(sizes)[:-1]))).all()
            assert sizes.sum() <= 2048
    lengths = rng.integers(1, 1200, 5000)
    sequence, _ = packing.fill_sequences(lengths, 2048)
    assert sequence.max() + 1 <= lengths.sum() / 2048 * 1.005 + 1


@needs_vocabulary
@pytest.mark.parametrize(
    "text",
    ["", " ", "It's THE end, isn't it?!", "ΑΣ ΣΑΣ, ß İx.", "été á.", "<|endoftext|> x<|startoftext|>", "a\x85b c\r\n\td..", "x1,y 2. 'S, 'll.", "NO!! way### it's's. a' b<| <|endoftext|>!! é́!"],
)
def test_ids_match_the_tokenizer(text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.encode_words(text, TOKENIZER), "<u4").tolist() == ids


@needs_vocabulary
def test_pieces_of_odd_rows(spark):
    rows = [(1, "hello " * 5000, 1), (2, None, 2), (2, None, 2), (None, "a b", 3), (4, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack_documents(docs, TOKENIZER).collect()
    long = sorted((r for r in got if r.doc_id == 1), key=lambda r: r.piece)
    assert [(r.piece, r.start, r.length) for r in long] == [(0, 0, 2048), (1, 2048, 2048), (2, 4096, 905)]
    end = zlib.crc32(b"\0\0\0\0")
    assert sorted((r.doc_id, r.length, r.ids_crc32) for r in got if r.doc_id in (2, 4)) == [(2, 1, end), (2, 1, end), (4, 1, end)]
    assert len(got) == 7 and len({r.sequence_id for r in got}) == 3
    assert packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0


@needs_vocabulary
def test_large_ids_stay_exact_beside_missing_ones(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "c")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack_documents(docs, TOKENIZER).collect()} == {large, None}
