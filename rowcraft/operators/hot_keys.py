"""Exact parallel admission for keys too large for one task.

Admission is a sequential scan per key, so a key holding a large share of all
requests would be one long task.  The rows of such keys are range-partitioned
by key and full order; each partition holds about as many rows as the next,
however times or ids are spread, and is one chunk, handled in parallel:

1. Per chunk, the running sum of all its amounts gives a provable range for
   the total at the chunk's start.  The total never exceeds
   max(opening, cap).  From below: if nothing was rejected yet, the total is
   opening + P (P = sum of all earlier amounts); otherwise the last rejection
   left it above cap - H (H = the key's largest amount), and everything since
   was accepted, so it is at least cap - H + P - M (M = the highest earlier
   running sum).  The range is therefore about H plus the current drawdown of
   the running sum: a few hundred values on real data, whatever the chunk
   size.
2. Each chunk tabulates its exit total for every entry in that range with
   vectorized numpy, merging entries whose totals have coalesced.
3. Per key, the tables are folded in chunk order from the opening total,
   giving every chunk's exact entry total.
4. The normal scan then decides each chunk independently from its entry.

A key whose range is wider than ``MAX_ENTRY_RANGE`` for some chunk is left
whole and scanned in one task, which is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.session import cut_lineage

CHUNK_ROWS = 2_000_000
MAX_ENTRY_RANGE = 8192
CHUNK = "_chunk"

# Largest number of rows we are willing to broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize ``df`` and mark it for broadcasting if it has at most ``row_limit`` rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= row_limit else df


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(df: DataFrame, key: str | Sequence[str], chunk_rows: int,
             amount: str | None = None) -> DataFrame | None:
    """Keys with more than ``chunk_rows`` rows, with their row count ``_n``.

    One row per hot key, so the table has at most total_rows / chunk_rows
    rows; None when there is no hot key.  NULL key values count as a key.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if amount is not None:
        aggs.append(F.max(amount).cast("long").alias("_hmax"))
    hot = cut_lineage(df.groupBy(*_keys(key)).agg(*aggs).filter(F.col("_n") > F.lit(chunk_rows)))
    return None if hot.isEmpty() else hot


def assign_chunks(df: DataFrame, hot: DataFrame | None, key: str | Sequence[str],
                  order_by: Sequence[str], chunk_rows: int) -> DataFrame:
    """Add ``_chunk`` and ``_hot`` (whether the row's key is hot).

    Hot keys' rows are range-partitioned by key and ``order_by`` (a total
    order) into parts of about ``chunk_rows``, and stored so that a retried
    task finds them in the same part; a row's part is its chunk.  The chunks of
    a key rise with its order.  Rows of ordinary keys stay where they are, in
    chunk 0.
    """
    if hot is None:
        return df.withColumn(CHUNK, F.lit(0)).withColumn("_hot", F.lit(False))
    keys = _keys(key)
    names = broadcast_if_small(hot.select(*[F.col(k).alias(f"_h_{i}") for i, k in enumerate(keys)]))
    cond = [df[k].eqNullSafe(names[f"_h_{i}"]) for i, k in enumerate(keys)]
    parts = -(-hot.agg(F.sum("_n")).first()[0] // chunk_rows)
    cut = (df.join(names, cond, "left_semi").repartitionByRange(parts, *keys, *order_by)
           .withColumn(CHUNK, F.spark_partition_id()).withColumn("_hot", F.lit(True)))
    rest = df.join(names, cond, "left_anti").withColumn(CHUNK, F.lit(0)).withColumn("_hot", F.lit(False))
    return rest.unionByName(cut_lineage(cut))


def chunk_offsets(chunked: DataFrame, key: str | Sequence[str], value: Column) -> DataFrame:
    """Per hot chunk: the sum of ``value`` over all earlier chunks of its key.

    Only hot keys' chunks are listed, so the table is bounded by the number of
    hot chunks; ordinary keys have offset 0.
    """
    keys = _keys(key)
    sums = (chunked.filter(F.col("_hot")).groupBy(*keys, CHUNK)
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("_s")))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*keys, CHUNK, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"))


def with_chunk_offsets(chunked: DataFrame, key: str | Sequence[str], value: Column) -> DataFrame:
    """Add ``_offset`` (see ``chunk_offsets``) to every row; 0 outside hot keys."""
    keys = _keys(key)
    offsets = chunk_offsets(chunked, keys, value)
    offsets = broadcast_if_small(offsets.select(*[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
                             F.col(CHUNK).alias("_o_chunk"), "_offset"))
    cond = [chunked[k].eqNullSafe(offsets[f"_o_{i}"]) for i, k in enumerate(keys)]
    cond.append(chunked[CHUNK] == offsets["_o_chunk"])
    return (chunked.join(offsets, cond, "left")
            .withColumn("_offset", F.coalesce(F.col("_offset"), F.lit(0)))
            .drop(*[f"_o_{i}" for i in range(len(keys))], "_o_chunk"))


def _added(add: str, gate: str | None) -> Column:
    amount = F.col(add).cast("long")
    return amount if gate is None else F.when(F.col(gate), amount)


def entry_ranges(hot_rows: DataFrame, hot: DataFrame, opening: DataFrame, key: str, add: str,
                 order_by: Sequence[str], cap: int, gate: str | None = None) -> DataFrame:
    """Per hot chunk: the provable range [_lo, _hi] of the total at its start.

    ``add`` is what a passing step adds (only where ``gate`` holds); the key's
    largest checked amount comes from ``hot._hmax``.
    """
    within = (Window.partitionBy(key, CHUNK).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunks = (hot_rows.withColumn("_prefix", F.sum(_added(add, gate)).over(within))
              .groupBy(key, CHUNK)
              .agg(F.coalesce(F.sum(_added(add, gate)), F.lit(0)).alias("_sum"),
                   F.greatest(F.lit(0), F.coalesce(F.max("_prefix"), F.lit(0))).cast("long").alias("_mp")))
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    first = Window.partitionBy(key).orderBy(CHUNK)
    chunks = (chunks.withColumn("_p", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .withColumn("_peak", F.col("_p") + F.col("_mp"))
              .withColumn("_m", F.greatest(F.lit(0), F.coalesce(F.max("_peak").over(before), F.lit(0))))
              .withColumn("_first", F.row_number().over(first) == 1)
              .join(hot.select(key, "_hmax"), key)
              .join(opening, key, "left")
              .withColumn("_open", F.coalesce(F.col("_opening"), F.lit(0))))
    h = F.greatest(F.lit(0), F.coalesce(F.col("_hmax"), F.lit(0)))
    lo = F.least(F.col("_open") + F.col("_p"), F.lit(cap) - h + F.col("_p") - F.col("_m"))
    hi = F.greatest(F.col("_open"), F.lit(cap))
    return chunks.select(key, CHUNK,
                         F.when(F.col("_first"), F.col("_open")).otherwise(lo).cast("long").alias("_lo"),
                         F.when(F.col("_first"), F.col("_open")).otherwise(hi).cast("long").alias("_hi"))


def _tabulate(order_by: Sequence[str], check: str, add: str, gate: str | None, cap: int):
    def tabulate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(order_by), kind="stable")
        lo, hi = int(rows["_lo"].iloc[0]), int(rows["_hi"].iloc[0])
        totals = np.arange(lo, hi + 1, dtype=np.int64)
        label = np.arange(len(totals))
        gates = rows[gate].tolist() if gate is not None else [True] * len(rows)
        for step, (c, a, g) in enumerate(zip(rows[check].tolist(), rows[add].tolist(), gates)):
            if not g:
                continue
            a = 0 if a is None or a != a else int(a)  # NULL amounts arrive as None or NaN
            if c is None or c != c:
                totals = totals + a
            else:
                totals = np.where(totals + int(c) <= cap, totals + a, totals)
            if step % 256 == 255 and len(totals) > 1:
                totals, inverse = np.unique(totals, return_inverse=True)
                label = inverse[label]
        exits = totals[label]
        return pd.DataFrame({"_k": [rows["_k"].iloc[0]], CHUNK: [int(rows[CHUNK].iloc[0])],
                             "_lo": [lo], "_exits": [exits.tolist()]})
    return tabulate


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(CHUNK)
    total = int(rows["_lo"].iloc[0])
    entries = []
    for lo, exits in zip(rows["_lo"].tolist(), rows["_exits"].tolist()):
        entries.append(total)
        offset = total - int(lo)
        if not 0 <= offset < len(exits):
            raise ValueError("entry total outside its proven range")
        total = int(exits[offset])
    return pd.DataFrame({"_k": rows["_k"].iloc[0], CHUNK: rows[CHUNK].astype("int32").tolist(),
                         "_opening": entries})


def chunk_entries(known: DataFrame, opening: DataFrame, key: str, amount: str,
                  order_by: Sequence[str], cap: int, chunk_rows: int = CHUNK_ROWS,
                  max_range: int = MAX_ENTRY_RANGE, add: str | None = None,
                  gate: str | None = None, hot: DataFrame | None | bool = True
                  ) -> tuple[DataFrame, DataFrame | None]:
    """(rows with ``_chunk``, entry totals per hot chunk or None).

    Each row is a step: it passes when total + ``amount`` <= cap (always, for a
    NULL amount) and then adds ``add`` (default ``amount``) if ``gate`` (a
    boolean column, default true) holds.  ``hot`` may pass the result of
    ``hot_keys`` computed earlier for the same keys (None: no hot key); by
    default it is computed here.  Entry totals have columns key, _chunk,
    _opening.
    """
    add = add or amount
    if hot is True:
        hot = hot_keys(known, key, chunk_rows, amount)
    if hot is None:
        return known.withColumn(CHUNK, F.lit(0)), None
    chunked = assign_chunks(known, hot, key, order_by, chunk_rows)
    hot_rows = chunked.filter(F.col("_hot"))
    chunked = chunked.drop("_hot")
    ranges = cut_lineage(entry_ranges(hot_rows, hot, opening, key, add, order_by, cap, gate))
    wide = [r[0] for r in ranges.filter(F.col("_hi") - F.col("_lo") + 1 > F.lit(max_range))
            .select(key).distinct().collect()]  # at most one value per hot key
    if wide:
        chunked = chunked.withColumn(CHUNK, F.when(F.col(key).isin(wide), F.lit(0)).otherwise(F.col(CHUNK)))
        ranges = ranges.filter(~F.col(key).isin(wide))
        hot_rows = hot_rows.filter(~F.col(key).isin(wide))
    key_type = known.schema[key].dataType
    tables = (hot_rows.join(ranges, [key, CHUNK])
              .select(F.col(key).alias("_k"), CHUNK, "_lo", "_hi",
                      *sorted({amount, add} | ({gate} if gate else set())), *order_by)
              .groupBy("_k", CHUNK)
              .applyInPandas(_tabulate(order_by, amount, add, gate, cap),
                             T.StructType([T.StructField("_k", key_type), T.StructField(CHUNK, T.IntegerType()),
                                           T.StructField("_lo", T.LongType()),
                                           T.StructField("_exits", T.ArrayType(T.LongType()))])))
    entries = tables.groupBy("_k").applyInPandas(
        _fold, T.StructType([T.StructField("_k", key_type), T.StructField(CHUNK, T.IntegerType()),
                             T.StructField("_opening", T.LongType())]))
    return chunked, cut_lineage(entries.withColumnRenamed("_k", key))
