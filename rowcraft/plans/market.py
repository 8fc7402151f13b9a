"""Studies of the property market, from the cleaned sales.

All take the raw sales export and clean it first, so repeated records count once
and dates are dates.  Sales without a positive price are left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcraft.functions import after_last
from rowcraft.operators.hot_keys import broadcast_if_small
from rowcraft.operators.quantiles import medians
from rowcraft.operators.windows import number_within_group
from rowcraft.plans.cleaning import clean_property_sales, merge_sales
from rowcraft.session import cut_lineage
from rowcraft.sources import read_table


def city_price_trends(sales: DataFrame) -> DataFrame:
    """Median price per city and year, and its ratio to the year before.

    A city is what follows the last comma of the filled address, whatever its
    case and outer spaces; sales without one are left out.  The ratio is NULL if
    the city has no sale in the year before.
    """
    city = F.upper(F.trim(after_last("property_address")))
    placed = (merge_sales(sales).filter((F.col("sale_price") > 0) & F.col("sale_date_converted").isNotNull()
                                        & F.col("property_address").contains(","))
              .select(city.alias("city"), F.year("sale_date_converted").alias("sale_year"), "sale_price").filter("city <> ''"))
    yearly = medians(placed, ["city", "sale_year"], "sale_price", "median_price")
    years = Window.partitionBy("city").orderBy("sale_year")
    before = F.when(F.lag("sale_year").over(years) == F.col("sale_year") - 1, F.lag("median_price").over(years))
    return yearly.select("city", "sale_year", F.col("n").alias("sales"), "median_price",
                         (F.col("median_price") / before).alias("yearly_ratio"))


def assessment_ratio_study(sales: DataFrame) -> DataFrame:
    """How assessed values compare with prices, per land use.

    A sale's ratio is its assessed value by its price.  ``dispersion`` is the
    mean distance of ratios from their median, in per cent of it;
    ``price_differential`` the mean ratio by the ratio of the sums, above 1 if
    dear properties are assessed lower than cheap ones.
    """
    rated = cut_lineage(clean_property_sales(sales).filter("sale_price > 0 AND total_value > 0").select(
        "land_use", "sale_price", "total_value", (F.col("total_value") / F.col("sale_price")).alias("ratio")))
    typical = broadcast_if_small(medians(rated, ["land_use"], "ratio", "median_ratio").toDF("use", "sales", "median_ratio"))
    return (rated.join(typical, F.col("land_use").eqNullSafe(F.col("use"))).groupBy("land_use", "sales", "median_ratio")
            .agg(F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("spread"), F.avg("ratio").alias("mean_ratio"),
                 (F.sum("total_value") / F.sum("sale_price")).alias("whole_ratio"))
            .select("land_use", "sales", "median_ratio", (100 * F.col("spread") / F.col("median_ratio")).alias("dispersion"),
                    (F.col("mean_ratio") / F.col("whole_ratio")).alias("price_differential")))


def price_levels(changes: list[tuple]) -> dict:
    """Least-squares level of each quarter, from (earlier quarter, later quarter, pairs, summed change).

    The earliest quarter has level 0.  Quarters that no chain of pairs links to
    it are left out.
    """
    quarters = sorted({q for change in changes for q in change[:2]})
    place = {q: i for i, q in enumerate(quarters)}
    normal, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for earlier, later, pairs, change in changes:
        a, b = place[earlier], place[later]
        normal[[a, b], [a, b]] += pairs
        normal[[a, b], [b, a]] -= pairs
        right[b] += change
        right[a] -= change
    linked = np.arange(len(quarters)) == 0
    while (more := linked | (normal[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    others = np.flatnonzero(linked)[1:]
    levels = np.linalg.solve(normal[np.ix_(others, others)], right[others])
    return dict(zip(quarters[:1], [0.0])) | {quarters[i]: float(level) for i, level in zip(others, levels)}


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Quarterly price index from parcels that sold more than once, 100 in the first quarter.

    Each sale and the next one of its parcel tell how prices moved between their
    quarters, whatever kind of property it is.  The index fits all these changes
    best, by least squares of their logarithms.  Spark adds them up for every two
    quarters; only that table, whose size the calendar bounds, reaches the driver.
    """
    sold = clean_property_sales(sales).filter("parcel_id IS NOT NULL AND sale_date_converted IS NOT NULL AND sale_price > 0")
    order = ["sale_date_converted", "unique_id"]
    sold = cut_lineage(number_within_group(sold.select("parcel_id", *order, "sale_price"), ["parcel_id"], order, "turn").select(
        "parcel_id", "turn", F.trunc("sale_date_converted", "quarter").alias("quarter"), "sale_price"))
    after = sold.select("parcel_id", (F.col("turn") - 1).alias("turn"), F.col("quarter").alias("later"), F.col("sale_price").alias("price"))
    changes = (sold.join(after, ["parcel_id", "turn"]).filter("quarter < later").groupBy("quarter", "later")
               .agg(F.count("*").alias("pairs"), F.sum(F.log(F.col("price") / F.col("sale_price"))).alias("change")).collect())
    levels = price_levels([tuple(c) for c in changes])
    pairs: dict = {}
    for earlier, later, n, _ in changes:
        pairs[earlier], pairs[later] = pairs.get(earlier, 0) + n, pairs.get(later, 0) + n
    rows = [(q, n, 100 * float(np.exp(levels[q])) if q in levels else None) for q, n in sorted(pairs.items())]
    return sales.sparkSession.createDataFrame(rows, "quarter date, pairs long, price_index double")


def city_price_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_price_trends(read_table(spark, base_dir, "property_sales"))


def assessment_ratio_study_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assessment_ratio_study(read_table(spark, base_dir, "property_sales"))


def repeat_sales_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_sales_index(read_table(spark, base_dir, "property_sales"))
