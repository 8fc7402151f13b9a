"""Exact medians and quartiles of groups of any size.

All rows are sorted once, by group and value, in parallel.  A row's place in that
order, less the place of its group's first row, is its rank, so no group has to
fit in one task, and no sketch is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.operators.hot_keys import broadcast_if_small
from rowcraft.operators.sequence import assign_sequence_ids


def values_at_ranks(df: DataFrame, groups: Sequence[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group, its number of non-NULL values ``n`` and the values at some ranks.

    ``ranks`` gives each result column's rank, from 0, as a function of ``n``.
    NULL groups form one group; groups without values are left out.
    """
    placed = assign_sequence_ids(df.filter(F.col(value).isNotNull()).select(*groups, value), [*groups, value], "_place")
    bounds = broadcast_if_small(placed.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)])
                                .agg(F.min("_place").alias("_first"), F.count("*").alias("n")))
    same = [placed[g].eqNullSafe(bounds[f"_g{i}"]) for i, g in enumerate(groups)]
    wanted = {name: F.col("_place") - F.col("_first") == rank(F.col("n")) for name, rank in ranks.items()}
    is_wanted = F.lit(False)
    for here in wanted.values():
        is_wanted = is_wanted | here
    return (placed.join(bounds, same).filter(is_wanted).groupBy(*groups, "n")
            .agg(*[F.max(F.when(here, F.col(value))).alias(name) for name, here in wanted.items()]))


def medians(df: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group, ``n`` and the median as ``out``: the middle value, or the mean of the two middle ones."""
    middle = values_at_ranks(df, groups, value, {
        "_low": lambda n: F.floor((n - 1) / 2), "_high": lambda n: F.floor(n / 2)})
    return middle.select(*groups, "n", ((F.col("_low").cast("double") + F.col("_high").cast("double")) / 2).alias(out))
