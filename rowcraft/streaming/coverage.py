"""Vaccination coverage kept current while daily rows arrive as a stream.

Running totals are per location and ordered by date, so a batch whose rows
all come after everything received for their location only extends that
location's series: each new row's total is the location's carried total plus
the running total within the batch.  Each batch therefore carries forward a
small table with one row per location (last date received and total so far,
``<coverage>/_last``) and reads no history for in-order rows.

A late row (dated on or before the last date received for its location)
changes the totals of every later row of that location.  Locations are
hashed into buckets, and a bucket holding a late row is rebuilt from all rows
received for it (received rows are sorted by bucket within each batch, so
Parquet row-group statistics let the scan skip other buckets' data).  The
rebuild is recorded in ``<coverage>/_rebuilt``, and readers take each
bucket's rows from its latest rebuild onward.

The received rows and the coverage table get one folder per batch id, the
carried tables too; each is written once per batch id, so a replayed batch
leaves the output as it was.  The result never depends on how rows are
split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions import percent
from rowcraft.plans.exploration import (
    COVERAGE_COLUMNS,
    country_rows,
    vaccination_coverage,
    with_rolling_vaccinations,
)
from rowcraft.sources import SCHEMAS, read_table_stream
from rowcraft.sources.sinks import append_batch, batch_folder, latest_batch_before, path_exists
from rowcraft.streaming.common import BUCKET, bucket_of, run_stream

COVERAGE_OUTPUT = ["continent", "location", "date", "population", "new_vaccinations",
                   "rolling_people_vaccinated", "percentage_people_vaccinated"]
BATCH = "batch_id"


def _rebuilds(spark: SparkSession, coverage: str) -> DataFrame | None:
    """Per bucket, the batch id of its latest rebuild (at most one row per bucket)."""
    root = f"{coverage.rstrip('/')}/_rebuilt"
    if not path_exists(root):
        return None
    return spark.read.parquet(root).groupBy(BUCKET).agg(F.max(BATCH).alias("_from"))


def keep_coverage_current(spark: SparkSession, source: str, received: str, coverage: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Stream daily rows from the Parquet folder ``source`` into the coverage table
    ``coverage`` (one folder per batch, rows tagged with their location bucket),
    keeping received rows in ``received``."""
    last_root = f"{coverage.rstrip('/')}/_last"
    rebuilt_root = f"{coverage.rstrip('/')}/_rebuilt"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = country_rows(batch).select(*COVERAGE_COLUMNS).withColumn(BUCKET, bucket_of("location"))
        append_batch(rows.sortWithinPartitions(BUCKET), received, batch_id)
        arrived = spark.read.parquet(batch_folder(received, batch_id))
        prev = latest_batch_before(last_root, batch_id)
        carried = None if prev is None else spark.read.parquet(batch_folder(last_root, prev))
        spans = arrived.groupBy(BUCKET, "location").agg(
            F.min("date").alias("_first"), F.max("date").alias("last_date"),
            F.sum("new_vaccinations").alias("total"))
        if carried is None:
            flagged = spans.withColumn("_late", F.lit(False))
        else:
            seen = carried.select("location", F.col("last_date").alias("_seen"))
            flagged = spans.join(seen, "location", "left").withColumn(
                "_late", F.coalesce(F.col("_first") <= F.col("_seen"), F.lit(False)))
        # One row per touched bucket, so at most BUCKETS rows reach the driver.
        buckets = flagged.groupBy(BUCKET).agg(F.max("_late").alias("_late")).collect()
        if not buckets:
            return
        late = sorted(r[0] for r in buckets if r[1])
        parts = []
        if len(late) < len(buckets):
            fresh = arrived.filter(~F.col(BUCKET).isin(late)) if late else arrived
            extended = with_rolling_vaccinations(fresh.drop(BUCKET))
            if carried is not None:
                before = carried.select("location", F.col("total").alias("_carried"))
                within = F.col("rolling_people_vaccinated")
                extended = (extended.join(before, "location", "left")
                            .withColumn("rolling_people_vaccinated",
                                        F.coalesce(within + F.col("_carried"), within, F.col("_carried")))
                            .drop("_carried"))
            parts.append(extended.withColumn("percentage_people_vaccinated",
                                             percent("rolling_people_vaccinated", "population")))
        if late:
            history = spark.read.parquet(received).filter(F.col(BUCKET).isin(late)).drop(BATCH, BUCKET)
            parts.append(vaccination_coverage(history))
        output = parts[0].select(*COVERAGE_OUTPUT)
        for part in parts[1:]:
            output = output.unionByName(part.select(*COVERAGE_OUTPUT))
        append_batch(output.withColumn(BUCKET, bucket_of("location")), coverage, batch_id)
        if late:
            append_batch(spark.createDataFrame([(b, batch_id) for b in late], f"{BUCKET} int, {BATCH} int"),
                         rebuilt_root, batch_id)
        spans = spans.select("location", "last_date", "total")
        merged = spans if carried is None else carried.unionByName(spans)
        append_batch(merged.groupBy("location").agg(F.max("last_date").alias("last_date"),
                                                     F.sum("total").alias("total")),
                     last_root, batch_id)

    stream = read_table_stream(spark, source, "daily_metrics", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def read_coverage(spark: SparkSession, coverage: str) -> DataFrame:
    """The coverage table's current content: for each bucket, the rows written
    since its latest rebuild."""
    if not path_exists(coverage):
        empty = vaccination_coverage(spark.createDataFrame([], SCHEMAS["daily_metrics"]))
        return empty.select(*COVERAGE_OUTPUT)
    table = spark.read.parquet(coverage)
    marks = _rebuilds(spark, coverage)
    if marks is not None:  # one row per bucket
        table = (table.join(F.broadcast(marks), BUCKET, "left")
                 .filter(F.col("_from").isNull() | (F.col(BATCH) >= F.col("_from"))))
    return table.select(*COVERAGE_OUTPUT)
