"""Session helpers: where jobs write, and how lineage is cut.

Jobs never pick a machine-local temporary folder.  Everything they write goes
under the shared folder the cluster names in ``spark.checkpoint.dir``; only
when that setting is absent (a laptop or a test) do we fall back to the
warehouse directory, and we then register it so ``DataFrame.checkpoint()``
works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "rowcraft"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir``.  If the session has none, uses
    ``<spark.sql.warehouse.dir>/_checkpoints`` and sets it as the
    SparkContext checkpoint directory; only in local mode, since on a cluster
    that folder may be on one machine's disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, honouring the cluster setting."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/" + _SUBDIR + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share output."""
    return f"{shared_dir(spark)}/{_SUBDIR}/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and return a DataFrame that reads it back.

    Uses ``DataFrame.checkpoint()`` (written to the shared checkpoint folder,
    so it survives executor loss) rather than ``localCheckpoint()``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_python_code() -> None:
    """Let Python tasks run this package's functions without it being installed
    on the executors: functions from ``rowcraft`` are pickled by value.

    Called by operators that run Python in tasks (``mapInPandas`` and
    ``applyInPandasWithState``); harmless where the package is installed.
    """
    import rowcraft
    from pyspark import cloudpickle

    if rowcraft.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(rowcraft)
