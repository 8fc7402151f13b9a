"""Adding a column computed by an Arrow function in tasks, whatever the table holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rowcraft.session import ship_python_code


def map_column(df: DataFrame, source: str, target: str, kind: T.DataType,
               compute: Callable[[pa.Array], Iterator[pa.Array]]) -> DataFrame:
    """``df`` with ``compute`` of column ``source`` as ``target`` (replacing one of that name).

    ``compute`` gets a column of an Arrow batch and yields arrays that together
    have one value for each of its rows, so large batches can leave in parts.
    """
    ship_python_code()
    kept = [f for f in df.schema.fields if f.name.lower() != target.lower()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, columns = 0, [batch.column(df_names.index(n)) for n in names]
            for part in compute(batch.column(df_names.index(source))):
                rows = [c.slice(done, len(part)) for c in columns]
                yield pa.RecordBatch.from_arrays([*rows, part], names=[*names, target])
                done += len(part)

    df_names = df.columns
    return df.mapInArrow(run, T.StructType([*kept, T.StructField(target, kind, True)]))
