"""Corpus jobs over a folder of named Parquet tables, each a function ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm import alignment, language, lines, mixing, packing, quality, sharding, simhash, surrogates
from rowmill.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("times")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def is_held_out(doc_id: str = "doc_id"):
    """A fixed third of the documents, kept from training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(~is_held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.char_length("text").alias("chars_before"))
    return lines.drop_repeated_lines(docs)


def without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data.

    ``SURROGATE_KEY`` in the driver's environment keeps others from repeating the replacement
    and gives the same surrogates in every run. Without it, each run draws a key of its own.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt at random into 24 shards whose row counts differ by one at most."""
    records = sharding.document_records(read_table(spark, tables_dir, "documents"))
    placed = sharding.shuffle_into_shards(records, 24, key=["doc_id", "text_crc32"])
    # Row counts stay exact only if a further shard makes rows move between all of them.
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth training on."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = alignment.align_tokenizers(docs, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links")
    return alignment.score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
