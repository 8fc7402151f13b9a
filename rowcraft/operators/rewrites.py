"""Table rewrites as DataFrame-to-DataFrame steps.

In-place changes to a stored table (add, assign or drop a column, delete rows
by id) become steps of one lazy plan that ends in a single write to a new
location.  Most are one built-in call; these helpers add the checks that the
built-ins leave out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_column(df: DataFrame, name: str, data_type: T.DataType | str) -> DataFrame:
    """Append an all-NULL column of a declared type; fails if the name is taken."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_column(df: DataFrame, name: str, value: Column, where: Column | None = None) -> DataFrame:
    """Assign ``value`` to an existing column (on rows matching ``where``, if
    given); the column keeps its type."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    kept = df.schema[name].dataType
    new = value if where is None else F.when(where, value).otherwise(F.col(name))
    return df.withColumn(name, new.cast(kept))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns, failing on unknown names (``DataFrame.drop`` ignores them)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)


def delete_where_in(df: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Remove rows whose ``on`` value appears in ``ids``; rows with a NULL id stay.

    An anti join, never ``NOT IN`` (which turns every row unknown once the
    id list holds a NULL).
    """
    return df.join(ids.select(on).filter(F.col(on).isNotNull()).distinct(), on, "left_anti")
