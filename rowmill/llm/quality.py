"""Document quality by weak supervision: several rough rules vote, none decides alone.

Every rule says good, bad or nothing. How far each can be trusted is not set by
hand: expectation-maximisation finds, from how the rules agree over the whole
corpus, how often each is right about good and about bad documents, and what
share is good. A document is kept if it is then more likely good than bad. Each
kind of bad text should trip several rules; a single bad vote of a rule that is
often wrong is outvoted.

Defined results: a null text counts as empty; repeated rows vote each; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import with_parsed
from rowmill.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and repeated three-word windows of ``text``."""
    text = F.coalesce("text", F.lit(""))
    docs = with_parsed(docs.select("doc_id", text.alias("text")), words=F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    docs = with_parsed(docs, windows=F.when(F.size("words") >= 3, window), lines=lines)
    # Sorted with their places, equal windows are neighbours; texts without any skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = with_parsed(docs, placed=F.when(repeats, placed))
    again = F.filter(
        "placed", lambda w, k: (w["h"] == F.get("placed", k - 1)["h"]) | F.coalesce(w["h"] == F.get("placed", k + 1)["h"], F.lit(False))
    )
    docs = with_parsed(docs, again=F.sort_array(F.transform(again, lambda w: w["i"])))
    covered = F.aggregate(
        "again",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")),
    )["n"]

    def without(chars: str) -> Column:
        return F.char_length(F.translate("text", chars, ""))

    def matches(pattern: str) -> Column:
        return F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": without(_BLANKS),
        "n_symbols": F.char_length("text") - without(_SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_capitals": matches(r"\p{Lu}+"),
        "n_letters": matches(r"\p{L}+"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_marked_words": F.size(F.filter("words", lambda w: F.translate(w, _SYMBOLS, "") != w)),
        "n_exclaimed": F.char_length("text") - without("!"),
    }
    return docs.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def quality_votes() -> dict[str, Column]:
    """One vote each on the columns of :func:`text_statistics`: 1 good, -1 bad, 0 no opinion."""
    length = _share("word_chars", "n_words")
    richness = F.col("n_distinct_words") / F.sqrt(F.greatest("n_words", F.lit(1)))
    return {
        "usual_words": _vote(length.between(3, 9), (length < 2.5) | (length > 14)),
        "few_symbols": _vote(_share("n_symbols", "n_words") < 0.02, _share("n_symbols", "n_words") > 0.1),
        "own_lines": _vote(_share("n_dup_lines", "n_lines") < 0.1, (F.col("n_dup_lines") > 2) & (_share("n_dup_lines", "n_lines") > 0.3)),
        "own_phrases": _vote(_share("n_repeat_words", "n_words") < 0.15, _share("n_repeat_words", "n_words") > 0.3),
        "quiet": _vote(_share("n_capitals", "word_chars") < 0.2, _share("n_capitals", "word_chars") > 0.4),
        "calm": _vote(_share("n_exclaimed", "n_words") < 0.02, _share("n_exclaimed", "n_words") > 0.2),
        "mostly_letters": _vote(_share("n_letters", "word_chars") > 0.9, _share("n_letters", "word_chars") < 0.8),
        "plain_words": _vote(_share("n_marked_words", "n_words") < 0.02, _share("n_marked_words", "n_words") > 0.1),
        # Distinct words grow about as the root of a text's length.
        "rich_words": _vote(richness > 3, (F.col("n_words") >= 50) & (richness < 1.5)),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote patterns and how many documents cast each.

    Returns the share of good documents and, per rule, the chance that it votes 1 or -1
    on a good and on a bad document if it votes at all. The estimate starts from the
    rules' majority and is otherwise free; of the two kinds of documents that it finds, the
    good one is that on which the rules vote good more often.
    """
    p_good = [(1 + votes.count(1)) / (2 + len(votes) - votes.count(0)) for votes, _ in patterns]
    total, rules = sum(n for _, n in patterns), range(len(patterns[0][0]) if patterns else 0)
    for _ in range(rounds):
        prior = (1 + sum(n * p for (_, n), p in zip(patterns, p_good))) / (total + 2)
        chances = []
        for j in rules:
            cast = {v: [1.0, 1.0] for v in (-1, 1)}
            for (votes, n), p in zip(patterns, p_good):
                if votes[j]:
                    cast[votes[j]][0] += n * p
                    cast[votes[j]][1] += n * (1 - p)
            chances.append({v: tuple(cast[v][y] / (cast[-1][y] + cast[1][y]) for y in (0, 1)) for v in (-1, 1)})
        p_good = [1 / (1 + math.exp(-_log_odds(votes, prior, chances))) for votes, _ in patterns]
    if sum(c[1][0] - c[1][1] for c in chances) < 0:
        return 1 - prior, [{v: pair[::-1] for v, pair in c.items()} for c in chances]
    return prior, chances


def _log_odds(votes: tuple[int, ...], prior: float, chances: list[dict[int, tuple[float, float]]]) -> float:
    odds = math.log(prior / (1 - prior)) + sum(math.log(c[v][0] / c[v][1]) for v, c in zip(votes, chances) if v)
    return max(-500.0, min(500.0, odds))


def judge_quality(docs: DataFrame, *, least: float = 0.5) -> DataFrame:
    """The statistics of every row of ``docs`` (``doc_id, text``), its votes, ``p_good`` and ``good``."""
    work_root(docs.sparkSession)
    votes = quality_votes()
    voted = text_statistics(docs).withColumns({f"vote_{k}": v for k, v in votes.items()}).checkpoint()
    names = [f"vote_{k}" for k in votes]
    # At most three to the power of the number of rules, whatever the corpus.
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    prior, chances = estimate_accuracies(sorted(patterns))
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, chance in zip(names, chances):
        weight = {v: math.log(good / bad) for v, (good, bad) in chance.items()}
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("good", F.col("p_good") >= least)
