"""Finding benchmark items in documents, words replaced included.

Spaced seeds hash a few words at fixed places of a short window and ignore the
others, so a replaced word spoils only the seeds that use it.  Documents and
items take seeds at every word.  Where seeds meet, the whole item is laid
against the document at that offset and equal words are counted.

Documents are never shuffled: the items' seeds are broadcast, in blocks of at
most ``BLOCK_SEEDS`` if there are more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the words that each seed uses, within a window of eight.
SEEDS = ((0, 2, 3), (0, 5, 6), (0, 4, 7))
SPAN = 8
BLOCK_SEEDS = 400_000


def _word_hashes(text: str) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(lengths: list[int]) -> Column:
    """Hashes of the words from ``place`` on: one for each of ``SEEDS``, then one for each length in full.

    Past the last word a hash covers the words that are left.
    """
    places = [*SEEDS, *[range(length) for length in lengths]]
    return F.array(*[F.xxhash64(F.lit(n), *[F.get("hashes", F.col("place") + p) for p in used])
                     for n, used in enumerate(places)])


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", enough_words: int = 13,
                       enough_share: float = 0.6) -> DataFrame:
    """Pairs of a document and an item that it holds, with ``matched_words`` of ``item_words``.

    An item counts as held if ``enough_words`` of its words, or
    ``enough_share`` of them if that is fewer, stand in the document at the
    same distances.  Items of fewer than eight words must stand there
    in full.  Case and punctuation don't count.  Texts without words, null ones
    included, match nothing.  Repeated rows give one pair.
    """
    items = items.select(F.col(item_col).alias("item"), _word_hashes(item_text_col).alias("hashes"))
    items = items.withColumn("length", F.size("hashes"))
    words, lengths = items.agg(F.coalesce(F.sum("length"), F.lit(0)), F.collect_set(
        F.when(F.col("length").between(1, SPAN - 1), F.col("length")))).first()
    lengths.sort()
    blocks = -(-words * len(SEEDS) // BLOCK_SEEDS) or 1
    whole = F.array_position(F.lit(lengths).cast("array<int>"), F.col("length")) + len(SEEDS) - 1
    seeds = (items.select("item", "length", "hashes", F.posexplode("hashes").alias("place", "word"))
             .select("item", "length", "place", F.posexplode(_seeds(lengths)).alias("kind", "seed"))
             .filter(F.when(F.col("length") < SPAN, (F.col("place") == 0) & (F.col("kind") == whole))
                     .otherwise(F.col("kind") < len(SEEDS)))
             .select("item", "length", "seed", F.col("place").alias("item_place")))
    # the hashes are an own column before they are exploded, and cut to the item's length before they are compared:
    # otherwise each word's row would carry the whole text.  "outer" keeps Spark from splitting texts twice.
    at_words = (docs.select(F.col(id_col).alias("id"), _word_hashes(text_col).alias("hashes"))
                .select("id", "hashes", F.posexplode_outer("hashes").alias("place", "word"))
                .select("id", "hashes", "place", F.explode(_seeds(lengths)).alias("seed")))
    found = []
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        offset = F.col("place") - F.col("item_place")
        met = (at_words.join(F.broadcast(seeds.filter(own)), "seed")
               .select("id", "item", offset.alias("offset"),
                       F.slice("hashes", F.greatest(offset, F.lit(0)) + 1, F.col("length")).alias("passage"))
               .join(F.broadcast(items.filter(own)), "item"))
        equal = F.zip_with("passage", F.slice("hashes", F.greatest(-F.col("offset"), F.lit(0)) + 1, F.col("length")),
                           lambda a, b: a == b)
        found.append(met.select("id", "item", "length", F.size(F.filter(equal, lambda e: e)).alias("matched")))
    enough = F.when(F.col("length") < SPAN, F.col("length")).otherwise(
        F.least(F.lit(enough_words), F.col("length") * enough_share))
    return (reduce(DataFrame.union, found).filter(F.col("matched") >= enough)
            .groupBy("id", "item").agg(F.max("matched").alias("matched_words"), F.max("length").alias("item_words"))
            .withColumnsRenamed({"id": id_col, "item": item_col}))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    return docs.join(benchmark_overlaps(docs, items, id_col, text_col).select(id_col).distinct(), id_col, "left_anti")
