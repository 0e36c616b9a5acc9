"""Document fingerprints: equal for equal texts, close after an edit, far between texts."""

import random

from pyspark.sql import functions as F

from rowmill.llm import imatch


def test_fingerprints_follow_edits(spark):
    # Texts made up for the test.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([60, 200, 900])))) for i in range(400)]
    rows += [(1000 + i, t[: len(t) * 4 // 5] + " other end") for i, t in rows[:100]]
    rows += [(2000, rows[0][1]), (2001, None), (2002, ""), (2003, "of"), (2004, "x " * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, term int")
    lexicon = imatch.middle_lexicon(docs, most_share=0.2)
    found = imatch.fingerprint_texts(docs, lexicon, ["doc_id"]).checkpoint()
    got = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(got) == len(rows)
    assert got[0] == got[2000] and got[2001] == got[2002] != got[2003]
    a = found.where("doc_id < 100").select("doc_id", F.col("fingerprint").alias("a"))
    b = found.select((F.col("doc_id") - 1000).alias("doc_id"), F.col("fingerprint").alias("b"))
    c = found.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("c"))
    near = a.join(b, "doc_id").join(c, "doc_id").select(imatch.likeness(F.col("a"), F.col("b")), imatch.likeness(F.col("a"), F.col("c"))).collect()
    assert len(near) == 100 and all(0 <= x <= 1 for r in near for x in r)
    assert sum(r[0] > r[1] for r in near) >= 97
    nothing = docs.where("false")
    assert imatch.fingerprint_texts(nothing, imatch.middle_lexicon(nothing), ["doc_id"]).count() == 0


def test_near_copies_of_a_third_of_all_rows_stay_alike(spark):
    # Texts made up for the test: copies that differ in one word, among other texts.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(4000)]
    copied = rng.choices(words, k=200)
    rows = [(i, " ".join(rng.choices(words, k=200))) for i in range(800)]
    for i in range(400):
        copied_once = list(copied)
        copied_once[rng.randrange(200)] = "new"
        rows.append((1000 + i, " ".join(copied_once)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = imatch.fingerprint_texts(docs, imatch.middle_lexicon(docs), ["doc_id"]).checkpoint()
    first = found.where("doc_id = 1000").first().fingerprint
    alike = found.select("doc_id", imatch.likeness(F.col("fingerprint"), F.lit(first)).alias("alike")).collect()
    copies, others = ([r.alike for r in alike if (r.doc_id >= 1000) == c] for c in (True, False))
    assert min(copies) >= 0.6 and sum(copies) / len(copies) > 0.8
    assert max(others) < 0.3
