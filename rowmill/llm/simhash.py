"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Candidate search. A 64-bit fingerprint is cut into two halves. If two
fingerprints differ in at most three bits, one of the halves differs in at most
one, so each half is indexed as it is and once with each single bit left out.
An equality join on these signatures finds every pair, and a bit count on the
whole fingerprints verifies it. Equal fingerprints are one row throughout. A half
that very many fingerprints share is indexed together with signatures of the
quarters of the other half, which must likewise agree up to one bit.

Defined results: a text without words (null included) has fingerprint zero and
is linked like any other; rows without an id take part but never name a group;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.components import connected_components
from rowmill.operators.joins import join_lookup
from rowmill.session import work_root

SEED = 42
CROWDED = 256

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of ``text`` as a signed 64-bit integer: each bit is that of most shingle hashes."""
    import xxhash

    # On bytes, lower() and split() know ASCII letters and white space only.
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(s, SEED) for s in shingles], dtype="<u8")
    byte_counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (byte_counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every row of ``docs`` (``doc_id, text``)."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signatures(value: Column, width: int) -> Column:
    """An array of (name, side): ``value`` whole, then with each of its ``width`` bits left out.

    Two values that differ in one bit share one name, on opposite sides; equal
    values share the first name only, with no side.
    """

    def without(i: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), i)
        place = F.call_function("shiftleft", (i + 1).cast("long"), F.lit(width))
        return F.struct(
            value.bitwiseAND(F.bitwise_not(bit)).bitwiseOR(place).alias("name"),
            (value.bitwiseAND(bit) != 0).alias("side"),
        )

    whole = F.struct(value.alias("name"), F.lit(None).cast("boolean").alias("side"))
    return F.concat(F.array(whole), F.transform(F.sequence(F.lit(0), F.lit(width - 1)), without))


def _part(fp: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _halves(fps: DataFrame) -> DataFrame:
    parts = [F.struct(F.lit(h).alias("half"), _part(F.col("fp"), 32 * h, 32).alias("value")) for h in (0, 1)]
    return fps.select("fp", F.inline(F.array(*parts)))


def _half_signatures(halves: DataFrame) -> DataFrame:
    rows = halves.select("*", F.inline(_signatures(F.col("value"), 32)))
    # The name holds 32 bits of the half, 6 for the bit left out and 1 for which half it is.
    return rows.withColumn("name", F.col("name").bitwiseOR(F.shiftleft(F.col("half").cast("long"), 40)))


def _crowded_names(fps: DataFrame, crowded: int) -> DataFrame:
    """Signatures of halves that more than ``crowded`` fingerprints share."""
    shared = _halves(fps).groupBy("half", "value").count().where(F.col("count") > crowded)
    return _half_signatures(shared).select("name").distinct()


def _pairs(index: DataFrame, keys: list[str], sides: list[str], max_bits: int) -> DataFrame:
    a, b = index.alias("a"), index.alias("b")
    meets = F.col("a.fp") < F.col("b.fp")
    for k in keys:
        meets = meets & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    for side in sides:
        # A left-out bit joins only its two sides; values equal in it meet under the whole value.
        meets = meets & (F.col(f"a.{side}").isNull() | (F.col(f"a.{side}") != F.col(f"b.{side}")))
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return a.join(b, meets & near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def linked_fingerprints(fps: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find pairs of up to 3 differing bits")
    index = _half_signatures(_halves(fps)).select("fp", "half", "name", "side")
    crowds = _crowded_names(fps, crowded).checkpoint()
    if crowds.isEmpty():
        return _pairs(index, ["name"], ["side"], max_bits).distinct()
    marked = join_lookup(index, crowds.withColumn("crowd", F.lit(True)), "name", "left")
    sparse = _pairs(marked.where(F.col("crowd").isNull()), ["name"], ["side"], max_bits)
    other = F.when(F.col("half") == 0, _part(F.col("fp"), 32, 32)).otherwise(_part(F.col("fp"), 0, 32))
    quarters = [F.struct(F.lit(q).alias("quarter"), _part(other, 16 * q, 16).alias("value")) for q in (0, 1)]
    dense = marked.where("crowd").select("fp", "name", "side", F.inline(F.array(*quarters)))
    finer = F.inline(_signatures(F.col("value"), 16)).alias("finer", "finer_side")
    dense = dense.select("fp", "name", "side", "quarter", finer)
    return sparse.union(_pairs(dense, ["name", "quarter", "finer"], ["side", "finer_side"], max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.
    """
    work_root(docs.sparkSession)
    found = fingerprints(docs, shingle_words).checkpoint()
    classes = found.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(classes.select("fp"), max_bits)
    roots = connected_components(links)
    classes = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(firsts, "root").select(F.col("fp").alias("fingerprint"), "component_id")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest ``doc_id``.

    Repeated rows of one ``doc_id`` are one document. Rows without an id are
    dropped only if another row without an id has the same text.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_rm_dropped")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["_rm_dropped"], "left_anti")
    no_id = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"]))
    return kept.withColumn("_rm_no_id", no_id).dropDuplicates(["doc_id", "_rm_no_id"]).drop("_rm_no_id")
