"""Language identification by accuracy on held-out made-up texts."""

import random

from rowmill.llm import language

# Syllables of three made-up languages.
SOUNDS = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schr", "ung", "pfe", "öl"], "xc": ["жи", "ра", "по", "ны"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(list(SOUNDS), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 300"), sample_texts=150)
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    held = [r for r in rows if r[0] >= 300]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.99 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].rejected for i, _, _ in held) <= 3
    assert model.predict("ωψφ ωψφ ξζ " * 50)[2]


def test_odd_rows(spark):
    # Made up for the test.
    rows = [(1, "kalo mitu " * 20, "xa", 1), (1, "kalo mitu " * 20, "xa", 1), (None, "tu ka lo", None, 2), (3, None, "xa", 3), (4, "12 !?", "xa", 4), (5, "", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.train_language_model(docs)
    got = sorted((r.doc_id or 0, r.lang_pred) for r in language.identify_languages(docs, model).collect())
    assert got == [(0, "xa"), (1, "xa"), (1, "xa"), (3, "und"), (4, "und"), (5, "und")]
    kept = language.drop_unidentified(docs, model)
    assert kept.schema == docs.schema
    assert sorted(r.score for r in kept.collect()) == [1, 1, 2]
    large = spark.createDataFrame([(2**60 + 1, "kalo mitu " * 20, None), (None, "tu ka lo", 2**60 + 3)], "doc_id long, text string, n_chars long")
    assert {r.doc_id for r in language.identify_languages(large.coalesce(1), model).collect()} == {2**60 + 1, None}
    assert {(r.doc_id, r.n_chars) for r in language.drop_unidentified(large.coalesce(1), model).collect()} == {(2**60 + 1, None), (None, 2**60 + 3)}
    nothing = language.train_language_model(docs.where("false"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
