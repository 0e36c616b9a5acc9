"""Text statistics against plain Python, and verdicts on made-up good and bad texts."""

import random

from rowmill.llm import quality

BLANKS = " \t\n\x0b\x0c\r"


def split(text):
    return [w for w in "".join(" " if c in BLANKS else c for c in text).split(" ") if w]


def plain(text):
    words = split(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_statistics_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\x0by\x1cz é ü 😀 #|<\n\nq\nq \nq", "w " * 5000]
    texts += ["".join(rng.choice(["ab ", "c ", "d\n", "é# ", "f\t"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in quality.text_statistics(docs).collect():
        assert tuple(r[1:6]) == plain(texts[r.doc_id]), texts[r.doc_id]


def test_accuracies_are_recovered():
    rng = random.Random(2)
    # How often each rule accuses a good and a bad document; it abstains from a fifth of all.
    truth, counts = [(0.001, 0.5), (0.001, 0.3), (0.0005, 0.7), (0.0008, 0.25)], {}
    for _ in range(60_000):
        good = rng.random() < 0.8
        votes = tuple(0 if rng.random() < 0.2 else -1 if rng.random() < t[not good] else 1 for t in truth)
        counts[votes] = counts.get(votes, 0) + 1
    prior, chances = quality.estimate_accuracies(sorted(counts.items()))
    assert abs(prior - 0.8) < 0.03
    for chance, (good, bad) in zip(chances, truth):
        assert abs(chance[-1][0] - good) < 0.004 and abs(chance[-1][1] - bad) < 0.08


def test_weak_rules_are_outvoted():
    rng, counts = random.Random(5), {}
    # The last rule accuses good documents nearly as often as bad ones.
    for _ in range(50_000):
        good = rng.random() < 0.85
        votes = tuple(-1 if rng.random() < a[not good] else 1 for a in [(0.01, 0.8), (0.01, 0.7), (0.02, 0.8), (0.1, 0.15)])
        counts[votes] = counts.get(votes, 0) + 1
    prior, chances = quality.estimate_accuracies(sorted(counts.items()))
    kept = {votes: quality._log_odds(votes, prior, chances) > 0 for votes in counts}
    assert kept[1, 1, 1, -1] and kept[-1, 1, 1, 1] and not kept[-1, -1, 1, 1] and not kept[-1, 1, -1, -1]


def test_verdicts_and_odd_rows(spark):
    # Texts made up for the test.
    rng = random.Random(3)

    def prose():
        return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(12)) for _ in range(12))

    rows = [(i, prose()) for i in range(60)] + [(100 + i, prose().upper().replace(" ", "!! ")) for i in range(6)]
    rows += [(200 + i, "BUY $$$ NOW ### " * 40) for i in range(6)] + [(300, None), (300, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.good) for r in quality.judge_quality(docs).collect()]
    assert len(got) == len(rows)
    assert all(good == (i < 100) for i, good in got if i is not None and i < 300)
    assert quality.judge_quality(docs.where("false")).count() == 0
