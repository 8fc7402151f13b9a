"""Running totals and first-of-group selection that hold up under key skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one hot key (a location or parcel holding a large share of all rows) becomes
one huge task.  The operators here shuffle an aggregate instead of the rows
wherever the semantics allow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.operators.hot_keys import (
    BROADCAST_ROW_LIMIT,
    CHUNK,
    CHUNK_ROWS,
    assign_chunks,
    broadcast_if_small,
    hot_keys,
    with_chunk_offsets,
)


def running_total(df: DataFrame, value: str, partition_by: Sequence[str],
                  order_by: Sequence[str], out: str,
                  broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``out`` = cumulative SUM(``value``) per ``partition_by`` up to this row's
    ``order_by`` value, with SQL's default RANGE frame.

    Rows that tie on the order key share one total that includes all of them;
    NULL values add nothing, and the total stays NULL until the first non-NULL
    value.  This equals ``SUM(value) OVER (PARTITION BY p ORDER BY o)``.

    Plan: the rows are first reduced to one step per (partition, order) value
    with a partial (map-side) aggregation, the window runs over those steps,
    and the totals are joined back.  Only the step table is ever shuffled by
    the partition key, so a hot key costs as many rows as it has distinct
    order values, not as many as it has input rows.  The step table is
    materialized and counted; it is broadcast when it has at most
    ``broadcast_row_limit`` rows, which leaves the input rows where they are,
    and joined with a shuffle join otherwise.
    """
    keys = list(partition_by) + list(order_by)
    steps = df.groupBy(*keys).agg(F.sum(value).alias("_step"))
    frame = (Window.partitionBy(*partition_by).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = steps.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          F.sum("_step").over(frame).alias(out))
    totals = broadcast_if_small(totals, broadcast_row_limit)
    cond = [df[k].eqNullSafe(totals[f"_k_{k}"]) for k in keys]
    return df.join(totals, cond, "inner").select(*[df[c] for c in df.columns], totals[out])


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row of each group of equal ``keys`` (NULLs grouping
    together) by ascending ``order_by``; all columns pass through.

    Written as ``row_number() = 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most one
    row per group, so a group holding many copies never lands whole on one
    reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def number_within_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                        out: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of equal ``keys`` (NULLs grouping
    together) by ``order_by``, a total order.

    Groups with more than ``chunk_rows`` rows are cut into ranges of about
    that many rows; each range is numbered in its own window partition and
    shifted by the row count of the group's earlier ranges, so no group is
    ever numbered by a single task.
    """
    hot = hot_keys(df, keys, chunk_rows)
    if hot is None:
        w = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    chunked = with_chunk_offsets(assign_chunks(df, hot, keys, order_by, chunk_rows), keys, F.lit(1))
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_by)
    return (chunked.withColumn(out, (F.row_number().over(w) + F.col("_offset")).cast("long"))
            .drop(CHUNK, "_hot", "_offset"))
