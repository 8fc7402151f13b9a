"""From raw documents to token ids: rate, deduplicate, decontaminate, encode.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame;
``run`` writes every stage's result as Parquet to the cluster's shared folder
and hands it to the next.  All stages but the last return the columns of
``documents``.  Documents with a null id can't be matched with others and pass
the stages that compare documents; a null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm import byte_bpe, decontamination, exact_dedup, quality, similar_documents
from rowcraft.llm.shared_tables import stored
from rowcraft.sources import table_path

#: Documents that score lower are rejected.  It lies under 0.5, so that doubtful ones stay.
LEAST_QUALITY = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a network trained on the labelled ones rates as bad."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    model = quality.train_quality_model(*quality.labelled_sample(docs, labels))
    return quality.score_quality(docs, model).filter(F.col("quality_score") >= LEAST_QUALITY).drop("quality_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares 80 per cent of its five-word shingles."""
    return similar_documents.drop_similar_documents(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of what is left, in place of the text."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, tokens).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
