"""Column profiles: heavy hitters with error bounds, and distinct-count estimates.

Heavy hitters use Misra-Gries summaries.  Each partition keeps at most
``counters`` counters, so the shuffle carries ``counters`` rows per partition
whatever the column's cardinality; summed across partitions, each value's
estimate undercounts its true count by at most N / (counters + 1), where N is
the number of non-NULL values (the summaries are mergeable by addition).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.session import ship_python_code


def _misra_gries(values: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    counts: dict[str, int] = {}
    limit = 2 * counters
    for batch in values:
        col = batch["value"].dropna()
        for value, n in col.value_counts(sort=False).items():
            counts[value] = counts.get(value, 0) + int(n)
        if len(counts) > limit:
            counts = _shrink(counts, counters)
    if len(counts) > counters:
        counts = _shrink(counts, counters)
    if counts:
        yield pd.DataFrame({"value": list(counts.keys()),
                            "approx_count": pd.Series(list(counts.values()), dtype="int64")})


def _shrink(counts: dict[str, int], counters: int) -> dict[str, int]:
    """Subtract the (counters+1)-th largest count from every counter, keeping positives."""
    cut = sorted(counts.values(), reverse=True)[counters]
    return {v: n - cut for v, n in counts.items() if n > cut}


def heavy_hitters(df: DataFrame, column: str, report_fraction: float = 0.001,
                  error_fraction: float = 0.0002) -> DataFrame:
    """Values of ``column`` whose share of the non-NULL values is at least
    ``report_fraction``, each with an estimated count.

    Guarantees: every value with true count >= report_fraction * N appears;
    each estimate is within error_fraction * N below the true count; no value
    with true count < (report_fraction - error_fraction) * N appears.  NULL is
    never reported.
    """
    counters = int(1.0 / error_fraction)  # error <= N / (counters + 1) < error_fraction * N
    values = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    n = values.count()
    ship_python_code()
    summaries = values.mapInPandas(lambda it: _misra_gries(it, counters),
                                   "value string, approx_count long")
    threshold = (report_fraction - error_fraction) * n
    return (summaries.groupBy("value").agg(F.sum("approx_count").alias("approx_count"))
            .filter(F.col("approx_count") >= F.lit(threshold)))


def distinct_profile(df: DataFrame, columns: Sequence[str] | None = None,
                     relative_error: float = 0.01) -> DataFrame:
    """One row per column: exact non-NULL count and HyperLogLog++ distinct estimate.

    The columns are unpivoted into (column_name, value-as-text) pairs inside
    one scan and aggregated per column name, so each column gets one
    fixed-size sketch in a narrow, code-generated hash aggregation (a single
    wide aggregate with one sketch per column compiles poorly).  Text keeps
    distinct numbers distinct, and adding 0.0 makes -0.0 read as 0.0, so
    numbers are still counted by value.
    """
    cols = list(columns or df.columns)
    fractions = {f.name for f in df.schema if f.dataType.typeName() in ("double", "float")}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) + 0.0 if c in fractions else F.col(c)).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs))
    return (long.groupBy("column_name")
            .agg(F.count("value").alias("non_null_count"),
                 F.approx_count_distinct("value", relative_error).cast("long").alias("approx_distinct")))
