"""Token alignment against groups found by comparing the ends of both tokenizations."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from rowmill.llm import alignment

# Made-up texts: odd spaces, scripts, control characters, special tokens as plain text, one long run.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tabs\tand\n\nlines", "Ünïcödé ½ ﬁ 日本語 🙂", "<|endoftext|> <s> <0x41>",
    "\x00\x01", "▁", "the same text", "the same text", "x" * 3000, "word " * 2000,
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def groups_by_ends(text, a, b):
    """Groups of token ids between the byte offsets where both tokenizers end a token."""
    sides = [v.encode([text or ""])[0] for v in (a, b)]
    if not text or any(b"".join(v.bytes[i] for i in ids) != f" {text}".encode() for v, ids in zip((a, b), sides)):
        return []
    ends = [list(accumulate(len(v.bytes[i]) for i in ids)) for v, ids in zip((a, b), sides)]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip(sides, ends)])
        start = end
    return groups


def test_alignment_matches_common_ends(spark, vocabularies):
    a, b = alignment.ByteLevelTokens(vocabularies[0]), alignment.PieceTokens(vocabularies[1])
    rows = [(2**60 + i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id.", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string")
    groups = {i: groups_by_ends(t, a, b) for i, t, _ in rows}
    links = {i: Counter((x, y) for ga, gb in g for x in ga for y in gb) for i, g in groups.items()}
    n_docs = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (x, _), n in n_docs.items():
        most[x] = max(most[x], n)
    found = alignment.align_tokenizers(docs, *vocabularies)
    texts = {r.doc_id: r.groups for r in found.collect()}
    scored = alignment.score_links(found).collect()
    assert len(scored) == len(rows)
    for r in scored:
        g, pairs = groups[r.doc_id], links[r.doc_id]
        assert texts[r.doc_id] == ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert r.n_links == sum(pairs.values())
        assert r.count_sum == sum(n_docs[p] * n for p, n in pairs.items())
        assert r.n_best == sum(n for p, n in pairs.items() if n_docs[p] == most[p[0]])


def test_both_encoders_give_the_same_ids(vocabularies):
    a, rng = alignment.ByteLevelTokens(vocabularies[0]), random.Random(3)
    odd = "  \n\t\v\f\r\x85\xa0\x1c'sdtlmrev1²½ªµéx."
    texts = ["".join(rng.choice(odd if i % 2 else [chr(c) for c in range(256)]) for _ in range(40)) for i in range(500)]
    texts.append(" \n" * 25_000)
    expected = [e.ids for e in a.tokenizer.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
    assert a.ranked is not None and all(map(a._is_simple, texts))
    assert a.encode(texts) == expected


def test_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokenizers(docs, *vocabularies)).count() == 0
