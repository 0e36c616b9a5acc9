"""Repeated passages: cuts against a plain search for repeats, and odd rows."""

import random

from rowmill.llm import lines


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def text(rng, n):
    return "".join(words(rng, rng.randrange(6, 14)) + rng.choice([". ", ".\n", "\n", "! "]) for _ in range(n))


def chunk_texts(t):
    """What stands at each chunk's start, for as long as two lines last at least."""
    digests, starts, *_ = lines.line_chunks(t)
    return {(int(d), " ".join(t[s : s + 200].split()[:6])) for d, s in zip(digests, starts)}


def test_chunks_move_with_their_passage():
    rng = random.Random(1)
    passage = text(rng, 40)
    own = chunk_texts(passage)
    moved = chunk_texts(text(rng, 7) + "some words in front " + passage.replace("\n", " ") + text(rng, 5))
    assert len(own) > 20 and len(own & moved) >= len(own) - 4


def test_every_passage_of_fifty_words_holds_a_chunk_of_its_own():
    rng = random.Random(6)
    for _ in range(300):
        passage = words(rng, 50)
        there = [chunk_texts(f"{words(rng, 30)} {passage} {words(rng, 30)}") for _ in range(2)]
        assert there[0] & there[1]


def repeated_words(texts, n):
    """Places (text, word) covered by a run of ``n`` words that stands in an earlier text or earlier in the same one."""
    seen, found = set(), set()
    for i, t in enumerate(texts):
        parts = t.split()
        for at in range(len(parts) - n + 1):
            run = tuple(parts[at : at + n])
            if run in seen:
                found |= {(i, k) for k in range(at, at + n)}
            seen.add(run)
    return found


def test_cuts_agree_with_a_search_for_all_repeats(spark):
    # Texts made up for the test: passages of 50 to 120 words pasted anywhere, also twice into one text.
    rng = random.Random(8)
    passages = [words(rng, rng.randint(50, 120)) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [words(rng, rng.randint(0, 60))]
        for passage in rng.sample(passages, rng.choice([0, 0, 1, 2])):
            for _ in range(rng.choice([1, 1, 1, 2])):
                parts += [passage, words(rng, rng.randint(1, 40))]
        texts.append(" ".join(parts).strip())
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    repeated = repeated_words(texts, 50)
    for i, t in enumerate(texts):
        assert got[i].split() == [w for k, w in enumerate(t.split()) if (i, k) not in repeated], i


def test_only_later_copies_of_passages_go(spark):
    # Texts made up for the test.
    rng = random.Random(2)
    passage = text(rng, 12)
    plain = [text(rng, 15) for _ in range(30)]
    rows = [(i, t + (passage + text(rng, 4) if i % 3 == 0 else "")) for i, t in enumerate(plain)]
    rows += [(100, rows[1][1]), (101, passage + text(rng, 3) + passage)]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = dict(rows)
    assert got[0] == before[0]
    assert all(got[i] == before[i] for i in range(30) if i % 3)
    for i in range(3, 30, 3):
        assert got[i].startswith(plain[i][:-200]) and len(before[i]) - len(got[i]) > len(passage) * 0.5
    assert got[100] == ""
    assert len(got[101]) < len(before[101]) - len(passage)


def test_short_passages_go_whole(spark):
    # Texts made up for the test: 50 words in few sentences or one, pasted between or inside sentences.
    rng = random.Random(4)
    rows, expected = [], {}
    for i in range(40):
        sizes = [[50], [25, 25], [17, 17, 16], [13, 13, 12, 12]][i % 4]
        passage = "".join(words(rng, n) + ". " for n in sizes)
        cut = rng.choice([". ", " "])
        parts = [text(rng, 6) + words(rng, 5) + cut for _ in range(2)], [words(rng, 5) + ". " + text(rng, 6) for _ in range(2)]
        rows += [(i, parts[0][0] + passage + parts[1][0]), (100 + i, parts[0][1] + passage + parts[1][1])]
        expected[100 + i] = (parts[0][1] + parts[1][1]).split()
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == t for i, t in rows if i < 100)
    assert {i: got[i].split() for i in expected} == expected


def test_odd_rows(spark):
    # Made up for the test: nulls, empty, repeated rows, short headings, one huge line, clashing columns.
    rng = random.Random(3)
    same = text(rng, 9)
    rows = [(1, same, 1), (1, same, 1), (None, same, 2), (2, None, 3), (3, "", 4), (4, "Chapter one.\n", 5), (5, "Chapter one.\n", 6), (6, "x " * 300_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    out = lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_only_the_places_of_kept_parts_are_returned():
    text = "One. " + "the same words again " * 10 + "two."
    place = {"source": "the same words again " * 10, "begin": 0, "shift": 5}
    assert lines.kept_parts(text, [place]) == [{"start": 0, "size": 5}, {"start": len(text) - 4, "size": 4}]
    assert lines.kept_parts(text, []) is None
