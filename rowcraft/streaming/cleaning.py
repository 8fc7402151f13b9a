"""The cleaned sales table kept current as raw sales arrive in batches.

Filling and deduplication both work within one parcel (the parcel is part of
the duplicate key), so parcels are hashed into buckets and each micro-batch
re-cleans only the buckets its rows fall in, from all rows received so far,
replacing those buckets in the cleaned table.  A newly arrived lower-id row
can therefore become a fill donor or displace an earlier dedup survivor, and
after all rows have arrived the table equals one clean over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcraft.plans.cleaning import clean_property_sales
from rowcraft.sources import SCHEMAS, read_table_stream
from rowcraft.sources.sinks import append_batch, batch_folder, path_exists
from rowcraft.streaming.common import BUCKET, bucket_of, overwrite_buckets, run_stream, touched_buckets


def _received_schema() -> T.StructType:
    return T.StructType(SCHEMAS["property_sales"].fields + [T.StructField(BUCKET, T.IntegerType())])


def keep_sales_clean(spark: SparkSession, source: str, received: str, cleaned: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge raw sales arriving in ``source`` into the cleaned table ``cleaned``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn(BUCKET, bucket_of("parcel_id")), received, batch_id)
        buckets = touched_buckets(spark.read.parquet(batch_folder(received, batch_id)))
        if not buckets:
            return
        history = (spark.read.schema(_received_schema()).option("recursiveFileLookup", "true")
                   .parquet(received).filter(F.col(BUCKET).isin(buckets)).drop(BUCKET))
        refreshed = clean_property_sales(history).withColumn(BUCKET, bucket_of("parcel_id"))
        overwrite_buckets(refreshed, cleaned)

    stream = read_table_stream(spark, source, "property_sales", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def read_clean_sales(spark: SparkSession, cleaned: str) -> DataFrame:
    """The cleaned table's current content, without its bucket column."""
    if not path_exists(cleaned):
        return clean_property_sales(spark.createDataFrame([], SCHEMAS["property_sales"]))
    return spark.read.parquet(cleaned).drop(BUCKET)
