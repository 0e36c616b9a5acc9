"""Document fingerprints that survive edits, by I-Match over random parts of a lexicon.

The lexicon holds the terms of middling document frequency: very common terms
say nothing about a document and rare ones are often errors. Near copies count
once for it, so that a large group of them keeps its own terms. Each of many
random parts of it yields one hash, that of the document's distinct terms in
that part, sorted. An edit changes only the parts that hold a term it touches.
Parts come in several sizes, as a long text needs smaller ones than a short text
for some to escape an edit.

Defined results: a null text counts as empty; texts without any lexicon term
are fingerprinted by their whole text; repeated rows each get a fingerprint, all
equal; an empty table gives an empty result. Texts are read whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import with_parsed
from rowmill.operators.joins import join_lookup
from rowmill.session import work_root

LEAST_SHARE, MOST_SHARE = 0.001, 0.02
# The lexicon is split at random into 16, 64 and 256 parts; of each split, 16 parts are used.
PART_BITS = (4, 6, 8)
PARTS_PER_SPLIT = 16
_WIDTH = 4
_NOTHING = "0" * _WIDTH


def _terms(text: Column) -> Column:
    """The distinct words of letters and digits in ``text``, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def _with_sketch(texts: DataFrame) -> DataFrame:
    """``text, sketch``: the smallest hash of four neighbouring words, which nearly all near copies share."""
    words = F.split(F.coalesce("text", F.lit("")), " ")
    rows = with_parsed(texts.select("text"), words=words)
    windows = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in (1, 2, 3)]))
    return rows.select("text", F.array_min(windows).alias("sketch"))


def middle_lexicon(texts: DataFrame, *, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """``term`` (hash) of the words that stand in ``least_share`` or more of ``texts``, two at least, and are not too common.

    Too common are words in over ``most_share`` of all texts, where a large group of near
    copies counts as one text: however many copies a text has, its words stay in the
    lexicon. The lexicon's size is bounded whatever the corpus: at most the mean number of
    distinct words of a text, divided by ``least_share``.
    """
    work_root(texts.sparkSession)
    total = texts.count()
    rows = _with_sketch(texts)
    large = rows.groupBy("sketch").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > max(1, least_share * total)).checkpoint()
    surplus = large.select(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).scalar()
    # At most 1 / least_share groups are that large.
    rows = rows.join(F.broadcast(large), "sketch", "left").withColumn("_weight", F.coalesce(1 / F.col("_copies"), F.lit(1.0)))
    words = rows.select("_weight", F.explode(_terms(F.col("text"))).alias("word")).groupBy(F.hash("word").alias("term"))
    counts = words.agg(F.count("_weight").alias("rows"), F.sum("_weight").alias("texts"))
    common = F.greatest(F.lit(2.0), most_share * (total - surplus)) + 1e-6
    return counts.where((F.col("rows") >= max(2, least_share * total)) & (F.col("texts") <= common)).select("term")


def _part_hashes(terms: Column) -> Column:
    """One hash for each lexicon part, of the sorted ``terms`` that fall into it; a fixed one if none does."""

    def hash_of(low: int, bits: int):
        def one(n: Column) -> Column:
            inside = F.filter(terms, lambda t: F.shiftrightunsigned(t, low).bitwiseAND(F.lit((1 << bits) - 1)) == n)
            padded = F.concat(F.lit(_NOTHING), F.hex(F.xxhash64(inside)))
            return F.when(F.size(inside) == 0, _NOTHING).otherwise(F.right(padded, F.lit(_WIDTH)))

        return one

    numbers = F.sequence(F.lit(0), F.lit(PARTS_PER_SPLIT - 1))
    # Each split reads bits of the term's hash that no other one reads.
    hashes = [F.transform(numbers, hash_of(sum(PART_BITS[:i]), bits)) for i, bits in enumerate(PART_BITS)]
    return F.lower(F.array_join(F.concat(*hashes), ""))


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``fingerprint`` and ``sha256`` of each row of ``texts``; ``key`` tells different texts apart."""
    text = F.coalesce("text", F.lit(""))
    # The checksum travels as one more word, which no lexicon holds.
    words = F.array_append(_terms(text), F.concat(F.lit("\0"), F.sha2(text.cast("binary"), 256)))
    words = texts.select(*key, F.explode(words).alias("_word")).withColumn("_term", F.hash("_word"))
    lexicon = lexicon.select(F.col("term").alias("_term"), F.lit(True).alias("_known"))
    words = join_lookup(words, lexicon, "_term", "left").where(F.col("_known") | F.col("_word").startswith("\0"))
    found = words.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("_known"), F.col("_term")))).alias("_terms"), F.max(F.when(F.col("_known").isNull(), F.col("_word"))).alias("_sum")
    )
    checksum = F.substring("_sum", 2, 64)
    parts = F.when(F.size("_terms") > 0, _part_hashes(F.col("_terms"))).otherwise(checksum)
    return found.select(*key, parts.alias("fingerprint"), checksum.alias("sha256"))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints agree, from 0 to 1.

    For each part size, the share of parts with a term of either text in which
    both agree; the best size counts, as the larger parts of a long text change
    with any edit. Sizes with hardly a term count for less.
    """
    shares = []
    for size in range(len(PART_BITS)):
        starts = F.sequence(F.lit(1 + size * PARTS_PER_SPLIT * _WIDTH), F.lit((size + 1) * PARTS_PER_SPLIT * _WIDTH), F.lit(_WIDTH))
        pairs = F.transform(starts, lambda i: F.struct(a.substr(i, F.lit(_WIDTH)).alias("a"), b.substr(i, F.lit(_WIDTH)).alias("b")))
        used = F.filter(pairs, lambda p: (p["a"] != _NOTHING) | (p["b"] != _NOTHING))
        shares.append(F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.greatest(F.size(used), F.lit(4)))
    whole = F.lit(len(PART_BITS) * PARTS_PER_SPLIT * _WIDTH)
    both = (F.length(a) == whole) & (F.length(b) == whole)
    return F.when(a == b, 1.0).when(both, F.greatest(*shares)).otherwise(0.0)
