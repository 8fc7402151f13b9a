"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key.  A size-weighted sample of keys gives quantile
boundaries, which cut the order into ``RANGES`` ranges per shard; a key that
outweighs a range gets one for itself.  Ranges are then measured in full and
dealt to the shards, largest first.  Only a key with more than half a shard is
subdivided, by a hash of the record's id; all other records with equal keys
stay together.

What reaches Spark's driver is bounded by the number of shards: the sample and
a few numbers per range.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.llm.shared_tables import stored

RANGES = 64
SAMPLE_PER_RANGE = 8
#: Boundaries per step of the two-step search for a key's range.
_STRIDE = 40


def balanced_shards(records: DataFrame, shards: int, id_col: str, key_col: str, size_col: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless number from 0 within the shard.

    ``key_col`` must hold longs.  Null keys sort first and null sizes weigh
    nothing.  Records that share an id get different slots.  Earlier columns
    named ``shard`` or ``slot`` are replaced; all others stay.
    """
    lowest = -(1 << 63)
    records = stored(records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns if c.lower() not in ("shard", "slot")]).alias("record"),
        F.coalesce(key_col, F.lit(lowest)).alias("key"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, key_col), 1).alias("part")), "sharding")
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    step = max(total, 1) / (shards * RANGES * SAMPLE_PER_RANGE)
    drawn = defaultdict(float)
    for key, weight in (records.filter(F.pmod(F.xxhash64("part"), F.lit(1 << 30)) < F.col("size") * ((1 << 30) / step))
                        .select("key", F.greatest("size", F.lit(step))).collect()):
        drawn[key] += weight
    splitters, reached, enough = set(), 0.0, step * SAMPLE_PER_RANGE
    for key, weight in sorted(drawn.items()):
        if weight >= enough:
            splitters |= {key, key + 1}
        elif (reached + weight) // enough > reached // enough:
            splitters.add(key)
        reached += weight
    bounds = sorted({lowest, *(k for k in splitters if k < 1 << 63)})
    fine, coarse = F.lit(bounds), F.lit(bounds[::_STRIDE])
    below = lambda keys: F.size(F.filter(keys, lambda b: b <= F.col("key")))
    placed = records.withColumn("coarse", below(coarse) - 1).withColumn(
        "range", F.col("coarse") * _STRIDE + below(F.slice(fine, F.col("coarse") * _STRIDE + 1, _STRIDE)) - 1)

    # blocks: a range, or a part of one that has many bytes (parts may then go to different shards) or many rows
    spark, half = records.sparkSession, max(total, 1) / shards / 2
    most_rows = max(rows / (shards * RANGES // 2), 1)
    sizes = placed.groupBy("range").agg(F.sum("size"), F.count("*"), F.min("key") == F.max("key")).collect()
    parts = {r: max(-(-size // half), -(-count // most_rows)) for r, size, count, _ in sizes}
    overfull = {r for r, size, _, one_key in sizes if one_key and size > half}
    split = spark.createDataFrame([(r, int(n)) for r, n in parts.items()] or [(0, 1)], "range int, parts int")
    placed = placed.join(F.broadcast(split), "range").withColumn("block", F.pmod("part", F.col("parts")).cast("int"))
    blocks = placed.groupBy("range", "block").agg(F.sum("size"), F.count("*")).collect()
    groups = defaultdict(list)
    for r, block, size, count in sorted(blocks):
        groups[r, block if r in overfull else 0].append((r, block, size, count))
    loads, filled, layout = [(0, 0, s) for s in range(shards)], [0] * shards, []
    for group in sorted(groups.values(), key=lambda g: (-sum(b[2] for b in g), g[0])):
        load, count, shard = heapq.heappop(loads)
        for r, block, size, n in group:
            layout.append((r, block, shard, filled[shard]))
            filled[shard] += n
            load, count = load + size, count + n
        heapq.heappush(loads, (load, count, shard))
    where = spark.createDataFrame(layout or [(0, 0, 0, 0)], "range int, block int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("range", "block").orderBy("key", F.col("record")[id_col]))
    return (placed.withColumn("place", place).join(F.broadcast(where), ["range", "block"])
            .select("record.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
