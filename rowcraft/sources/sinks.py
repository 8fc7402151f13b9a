"""Writers: tables written once, batch-keyed appends, typed tables and views.

Tables are folders of Parquet files.  An append goes into its own
``batch_id=<id>`` sub-folder of the table and is written with overwrite
semantics on that sub-folder only, so re-running a batch after a failure
replaces that batch's partial output instead of adding rows twice.  Readers
use ``read_appendable``, which reads the table folder recursively.

Whether a file exists is asked of the Hadoop file system that Spark itself
uses for the path, so any store that Spark can write to will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _filesystem(path: str):
    """Spark's own file system for ``path``, and the path as it takes it."""
    context = SparkSession.builder.getOrCreate().sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, in whichever store Spark uses for the path."""
    filesystem, hadoop_path = _filesystem(path)
    return filesystem.exists(hadoop_path)


def is_committed(table: str) -> bool:
    """Whether a Spark write to ``table`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(table.rstrip("/") + "/_SUCCESS")


def write_once(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to a new location (failing if it exists) and read it back."""
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def batch_folder(table: str, batch_id: str | int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def latest_batch_before(table: str, batch_id: int) -> int | None:
    """The highest batch id below ``batch_id`` whose ``batch_id=<id>`` folder under
    ``table`` finished writing, or None.

    Stream batches are numbered consecutively, so the previous id is checked
    first; the folder is listed (one level) only when it is missing.
    """
    if batch_id > 0 and is_committed(batch_folder(table, batch_id - 1)):
        return batch_id - 1
    filesystem, hadoop_path = _filesystem(table)
    entries = filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    found = [e.getPath().getName() for e in entries
             if e.isDirectory() and e.getPath().getName().startswith("batch_id=")]
    for b in sorted((int(name[len("batch_id="):]) for name in found), reverse=True):
        if b < batch_id and is_committed(batch_folder(table, b)):
            return b
    return None


def append_batch(df: DataFrame, table: str, batch_id: str | int) -> None:
    """Append ``df`` to ``table`` as batch ``batch_id``; idempotent per batch id.

    A batch whose write finished is left alone.  A batch folder without its
    completion marker can only be the partial output of an interrupted
    attempt at this same batch, which the new attempt replaces.
    """
    folder = batch_folder(table, batch_id)
    if not is_committed(folder):
        df.write.mode("overwrite").parquet(folder)


def start_from(stored: DataFrame, table: str) -> None:
    """Give ``table`` the rows stored so far, once, before batches are appended to it.

    A table that was started before keeps its rows, so a later run can append
    to the output of an earlier one.
    """
    append_batch(stored, table, "stored")


def read_appendable(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a table folder including its batch sub-folders; empty if it does not exist."""
    if not path_exists(table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)


def create_typed_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty table with declared column types unless it already exists."""
    if not path_exists(table):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table)


def replace_catalog_table(spark: SparkSession, name: str, location: str) -> None:
    """Point catalog table ``name`` at ``location``, replacing an earlier table of that name.

    The earlier table is unregistered (it is external, so its files stay where
    they are) and a new external table is registered over the new location.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a catalog view defined by ``sql``; reading it re-runs the query."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)
