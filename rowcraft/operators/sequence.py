"""Dense, gap-free ids in a global order, without a single-partition window.

``row_number()`` over a window with no partition key would move every row to
one task.  Instead the rows are range-partitioned by the order key (a normal,
parallel sort), each row gets its position inside its partition, and each
partition's offset is the number of rows in all earlier partitions.  The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.session import cut_lineage

_PART_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index


def assign_sequence_ids(df: DataFrame, order_by: Sequence[str | Column], out: str,
                        start: int | Column = 0) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique column) for the
    ids to be reproducible.  The sorted rows are checkpointed once so the
    positions the offsets are computed from are the positions that are read.
    """
    ordered = df.orderBy(*order_by).withColumn("_pos", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part = F.shiftright("_pos", _PART_BITS).alias("_part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    mask = (1 << _PART_BITS) - 1
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ordered.withColumn("_part", F.shiftright("_pos", _PART_BITS))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (start_col + F.col("_off") + (F.col("_pos").bitwiseAND(F.lit(mask))) + 1)
                        .cast("long"))
            .drop("_part", "_off", "_pos"))
