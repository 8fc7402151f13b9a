"""Intermediate tables of the text operators, on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowcraft.session import new_run_dir
from rowcraft.sources.sinks import write_once


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's checkpoint folder and read back.

    It cuts lineage: a lost executor costs no recomputation of what came before.
    """
    return write_once(df, new_run_dir(df.sparkSession, name))
