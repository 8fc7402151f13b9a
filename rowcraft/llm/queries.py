"""Jobs over a folder of Parquet tables, one for each operator of this package.

Each takes (spark, folder) and returns a DataFrame with digests or decisions
for every row of its table.  The tokenizer files are looked up in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm import (byte_bpe, decontamination, exact_dedup, language_id, language_model, passages, phrases,
                          quality, secrets, sharding, similar_documents)
from rowcraft.sources import table_path


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def _remainder(by: int) -> Column:
    """The part of ``by`` equal ones that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def text_probability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every text by a model of nine tenths of the documents; the rest is held out."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(docs.filter(_remainder(10) != 0))
    return language_model.score_texts(docs, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def predicted_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text, learnt from two thirds of the labelled documents; the rest is held out."""
    docs = read(spark, base_dir, "documents")
    samples = language_id.language_samples(docs.filter(_remainder(3) != 1))
    return language_id.identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every text, learnt from labels of two thirds of the documents; the rest is held out."""
    docs, known = read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "labels")
    model = quality.train_quality_model(*quality.labelled_sample(docs, known.filter(_remainder(3) != 1)))
    return quality.score_quality(docs, model, score_col="score").select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with every text's digest."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2(exact_dedup.single_spaced("text"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def balanced_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"))
    return sharding.balanced_shards(docs, 24, "doc_id", "text_key", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.benchmark_overlaps(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with at least 85 per cent of their four-word shingles in common."""
    return similar_documents.similar_documents(read(spark, base_dir, "documents"), words=4, percent=85)


def token_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every text and the bytes they decode to, as digests."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(read(spark, base_dir, "documents").select("doc_id", "text"), tokens)
    decoded = byte_bpe.decode_ids(encoded.drop("text"), tokens)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left of every document without passages of 35 words that occur again."""
    kept = passages.remove_repeated_passages(read(spark, base_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets: by pattern alone, and with random strings."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    kinds = [k.kind for k in (*secrets.PATTERNS, *secrets.RANDOM_STRINGS)]
    found = secrets.find_secrets(docs).withColumn("order", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")))
    per_text = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.coalesce("found", F.array())
    by_pattern = F.filter(spans, lambda s: s["order"] <= len(secrets.PATTERNS))
    of_kind = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, k.kind))).cast("long").alias(f"n_{k.kind}") for k in secrets.PATTERNS]
    return docs.select("doc_id").join(per_text, "doc_id", "left").select(
        "doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(spans).alias("spans"))


def phrases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur a hundred times or more."""
    return phrases.mine_phrases(read(spark, base_dir, "documents"))
