"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by length and a hash of their first
characters.  Only texts that still share a group are hashed whole.  Every step
counts with pre-aggregation and joins on a second hash of its key, so that
both sides are dealt out for the join and Spark can split a group of copies of
any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored

PREFIX_CHARS = 64


def single_spaced(text: str | Column) -> Column:
    """The text with one space for each run of ASCII white space; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` and whether it is ``kept``.

    Texts are equal if they are after ``single_spaced``; null equals empty.  Of
    equal texts the one with the least id stays.  Documents without an id are
    compared with nothing and stay.  Ids are taken to be unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(text_col).alias("text")).filter("id IS NOT NULL")
    length, prefix = F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")
    keys = stored(texts.select(length, prefix), "exact_dedup")
    lengths = keys.groupBy("length").count().filter("count > 1").select(F.xxhash64("length").alias("key"))
    groups = (keys.withColumn("key", F.xxhash64("length")).join(lengths, "key", "left_semi")
              .groupBy("length", "prefix").count().filter("count > 1")
              .select(F.xxhash64("length", "prefix").alias("key")))
    whole = stored(texts.withColumn("key", F.xxhash64(length, prefix)).join(groups, "key", "left_semi")
                   .select("id", F.unhex(F.sha2("text", 256)).alias("digest")), "exact_dedup")
    copies = (whole.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1").select(F.xxhash64("digest").alias("key"), "digest", "keep_id", "group_size"))
    found = (whole.withColumn("key", F.xxhash64("digest")).join(copies, ["key", "digest"])
             .select("id", "keep_id", "group_size"))
    return (docs.select(F.col(id_col).alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies; all columns stay."""
    gone = exact_duplicates(docs, id_col, text_col).filter("NOT kept").select(id_col)
    return docs.join(gone, id_col, "left_anti")
