"""Shared pieces of the streaming jobs: bucketed tables and query running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKETS = 64
BUCKET = "_bucket"


def bucket_of(*cols: str, buckets: int = BUCKETS) -> Column:
    """Stable hash bucket of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def overwrite_buckets(df: DataFrame, table: str) -> None:
    """Replace exactly the buckets present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(table))


def touched_buckets(df: DataFrame) -> list[int]:
    """The (at most BUCKETS) bucket numbers present in a micro-batch."""
    return [r[0] for r in df.select(BUCKET).distinct().collect()]


def run_stream(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    With ``available_now`` the query processes everything present at start
    (in as many micro-batches as the source's rate limit gives) and stops;
    otherwise it keeps running and the caller manages it.
    """
    writer = (stream.writeStream.foreachBatch(handle_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
