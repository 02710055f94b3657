"""Named queries of this package over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import personal_data, secret_scan
from tallystream.llm.mixing import mix_sources
from tallystream.llm.phrases import collocations
from tallystream.llm.quality import apply_rules
from tallystream.llm.sentence_pieces import encode_and_decode
from tallystream.llm.sharding import assign_shards
from tallystream.llm.similarity_join import similar_texts
from tallystream.llm.spans import count_base, joined
from tallystream.llm.token_counts import count_tokens
from tallystream.llm.token_links import link_tokens
from tallystream.llm.toxicity import fit, score_toxicity
from tallystream.sources.tables import table_path

SHARDS = 24
TOKEN_LIMIT = 1024
TOXIC_SCORE = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24, with row counts that differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return encode_and_decode(documents(spark, data_dir).select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", (F.col("decoded") == F.col("text")).alias("round_trip"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document over links of 85 % similarity in four-word shingles."""
    return similar_texts(documents(spark, data_dir), width=4, percent=85)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans."""
    found = personal_data.scan_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_base("spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(joined("spans", base_only=True), 256).alias("base_sha256"), joined("spans").alias("spans"))


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether it passes all rules."""
    return apply_rules(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        "kept", "failed_rules")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 1,024 tokens."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return count_tokens(documents(spark, data_dir), definition).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_base("spans", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(joined("spans", base_only=True), 256).alias("base_sha256"), joined("spans").alias("spans"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that damps large sources."""
    return mix_sources(documents(spark, data_dir).select("doc_id", "source"))


def align_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common their links are in the corpus."""
    return link_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode(),
                       tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    # By key at every size: a broadcast would grow with the labels.
    learned = docs.where(~held_out).select("doc_id", "text", "lang").join(labels.hint("merge"), "doc_id")
    return score_toxicity(docs, fit(learned)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.col("toxic").alias("toxic_for_language"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases."""
    return collocations(documents(spark, data_dir))
