"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed to a
fixed number of places. Training clusters a bounded sample of labelled texts of
each language into a few centroids, so that different kinds of text of one
language do not blur into one average. A text takes the language of the
centroid with the largest cosine; one that is much farther from it than nearly
all training texts of that language is rejected.

Defined results: a text that is null or has no letter is ``und`` with score 0
and is rejected; rows without a label are never trained on; without any
labelled text everything is ``und``. Texts are read whole, however long.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 4096
LONG_TEXT = 400
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space otherwise."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] == "L":
            table[code] = code
    return table


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the letter pairs and triples of ``text`` by hashed place; None without a letter.

    Everything between two words counts as one space.
    """
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.concatenate(([32], _letters()[codes], [32])).astype(np.uint32)
    blank = codes == 32
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    if len(codes) < 3:
        return None
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    shift = np.uint32(33 - PLACES.bit_length())
    places = np.concatenate((pairs * np.uint32(0xC2B2AE35) >> shift, triples * np.uint32(0x27D4EB2F) >> shift))
    return np.bincount(places, minlength=PLACES)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids with the language and the smallest accepted cosine of each."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too far to accept."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ _weigh(counts, self.idf)
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.least[best] * _reach(counts))


def _reach(counts: np.ndarray) -> np.ndarray:
    """How close to a centroid a text of so many n-grams can come, relative to a long one."""
    return np.minimum(1.0, np.sqrt(counts.sum(axis=-1) / LONG_TEXT))


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.sqrt(counts, dtype=np.float32) * idf
    return vector / np.maximum(np.linalg.norm(vector, axis=-1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centroids of spherical k-means, started from vectors far from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(clusters, len(vectors)):
        farthest = np.argmin((vectors @ centroids.T).max(axis=1))
        centroids = np.vstack((centroids, vectors[farthest]))
    for _ in range(10):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def train_language_model(
    labelled: DataFrame, *, sample_texts: int = 2000, clusters: int = 4, margin: float = 0.8, outliers: float = 0.01
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``).

    About ``sample_texts`` texts are used, in equal parts for each language,
    chosen by a hash of ``doc_id``; that bounds what the driver receives at any
    corpus size. A text is rejected if its cosine is below ``margin`` times that
    of the language's training texts, its ``outliers`` (the farthest share) left
    aside; a short text, whose few n-grams keep it away from any centroid, needs
    proportionally less.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, PLACES)), np.zeros(0), np.ones(PLACES, np.float32))
    each = max(1, sample_texts // len(sizes))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, min(1.0, each / n)) for lang, n in sizes.items()], "lang string, _share double"
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("_share"))

    def vectors(batches):
        for batch in batches:
            counts = [ngram_counts(t) for t in batch.column(2).to_pylist()]
            packed = pa.array([None if c is None else c.astype("<u4").tobytes() for c in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["lang", "doc_id", "counts"])

    rows = sample.select("lang", F.col("doc_id").cast("long"), "text").mapInArrow(vectors, "lang string, doc_id long, counts binary")
    rows = sorted((r for r in rows.collect() if r["counts"] is not None), key=lambda r: (r["lang"], r["doc_id"] or 0))
    if not rows:
        return LanguageModel([], np.zeros((0, PLACES)), np.zeros(0), np.ones(PLACES, np.float32))
    counts = np.stack([np.frombuffer(r["counts"], "<u4") for r in rows])
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    found = _weigh(counts, idf)
    names = np.array([r["lang"] for r in rows])
    languages, centroids, least = [], [], []
    for lang in np.unique(names):
        own = found[names == lang]
        centres = _cluster(own, clusters)
        languages += [str(lang)] * len(centres)
        centroids.append(centres)
        closest = (own @ centres.T).max(axis=1) / _reach(counts[names == lang])
        least += [margin * float(np.quantile(closest, outliers))] * len(centres)
    return LanguageModel(languages, np.vstack(centroids).astype(np.float32), np.array(least), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches):
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text ``model`` rejects; other columns are kept as they are."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([not model.predict(t.as_py())[2] for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
