"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe, lexical_search, license_scan, line_dedup, minhash_dedup, mixing, piece_bpe, quality_classifier,
    quality_rules, sharding, surrogates, vector_search, whitening,
)
from shelfwise.plans.storage import stager


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 24 with nearly equal bytes, and its place in it."""
    docs = read(spark, folder, "documents").select("doc_id", "text", F.crc32("text").alias("text_crc32"))
    sharded = sharding.shard_documents(docs, stager(spark, "llm/shards"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the base and the full policy."""
    ledger = quality_rules.rule_ledger(read(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(1).alias("base_failed"), (~quality_rules.fails(2)).alias("kept"), "failed",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with sources at most doubled."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"), stager(spark, "llm/mix"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of four fifths of the documents."""
    features = stager(spark, "llm/quality")(
        quality_classifier.with_statistics(read(spark, folder, "documents"))
        .select("doc_id", "features", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    )
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(features.where("not held_out").join(labels, "doc_id"))
    return features.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, with digests of its ids and of the text they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence notices: where they stand and what they are."""
    return license_scan.scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best other vectors for every 50th vector, by integer inner product."""
    vectors = stager(spark, "llm/vectors")(vector_search.integer_vectors(read(spark, folder, "embeddings")))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first four whitening components of the distinct vectors."""
    vectors = vector_search.integer_vectors(read(spark, folder, "embeddings"))
    whitened = whitening.whiten(vectors, stager(spark, "llm/whitening"), k=4)
    return whitened.select(
        "vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error",
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, by its terms."""
    return lexical_search.search(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), stager(spark, "llm/search"), k=10
    )


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's count of SentencePiece ids, with digests of the ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_bpe.encode_documents(read(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies (similarity 0.85 or more), of which the first is kept."""
    found = minhash_dedup.near_duplicates(read(spark, folder, "documents"), stager(spark, "llm/near"), similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier document or line already has."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, stager(spark, "llm/lines"))


def surrogate_texts(spark: SparkSession, folder: str, key: bytes = b"shelfwise") -> DataFrame:
    """Each document with its personal data replaced. Pass a secret key to keep the originals from being guessed."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key, stager(spark, "llm/surrogates"))
