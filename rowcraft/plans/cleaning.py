"""Cleaning of the county sales export (table ``property_sales``).

The full clean runs, in order: parse the text sale date, fill missing
property addresses from another sale of the same parcel, split the property
and owner addresses at their commas, recode the vacancy flag, and remove
repeated sales keeping the lowest row id.  Order matters: the filled address
is part of the duplicate key, so filling first exposes copies that only
differed by a missing address.

Keys compare text exactly (case and spaces matter) and group NULL with NULL.
Nothing is trimmed: split fields keep the space after a comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions import (
    after_last,
    before_first,
    fail_if_longer,
    field_or_last,
    parse_long_date,
    recode_yes_no,
)
from rowcraft.operators.hot_keys import broadcast_if_small
from rowcraft.operators.profiling import distinct_profile, heavy_hitters
from rowcraft.operators.quantiles import values_at_ranks
from rowcraft.operators.rewrites import drop_columns
from rowcraft.operators.windows import first_per_group, number_within_group
from rowcraft.session import new_run_dir
from rowcraft.sources import read_table, read_table_with_extras

ID, PARCEL, ADDRESS = "unique_id", "parcel_id", "property_address"
DEDUP_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
SOURCE_COLUMNS_DROPPED = ["owner_address", "tax_district", "property_address", "sale_date"]
SPLIT_COLUMNS = ["property_split_address", "property_split_city",
                 "owner_split_address", "owner_split_city", "owner_split_state"]
MAX_SPLIT_LENGTH = 255
FENCE_MULTIPLIER = 1.5  # Tukey's fences: quartile -/+ 1.5 x interquartile range


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "property_sales")


def standardize_sale_date(sales: DataFrame) -> DataFrame:
    """Add ``sale_date_converted``: the text date as a DATE, NULL when it does not parse."""
    return sales.withColumn("sale_date_converted", parse_long_date("sale_date"))


def unparsed_sale_dates(sales: DataFrame) -> DataFrame:
    """Sales whose date text does not parse, for review before cleaning."""
    return (sales.filter(parse_long_date("sale_date").isNull())
            .select(ID, PARCEL, "sale_date"))


def address_donors(sales: DataFrame) -> DataFrame:
    """Per parcel: the address of its lowest-id sale that has one.

    An aggregation, computed partially on the map side, so a parcel with a
    huge number of sales is reduced before it is shuffled.
    """
    return (sales.filter(F.col(PARCEL).isNotNull() & F.col(ADDRESS).isNotNull())
            .groupBy(PARCEL).agg(F.min_by(ADDRESS, ID).alias("_donor")))


def _needs_fill() -> Column:
    return F.col(ADDRESS).isNull() & F.col(PARCEL).isNotNull()


def fill_property_address(sales: DataFrame) -> DataFrame:
    """Fill NULL property addresses from the lowest-id sale of the same parcel
    that has an address; every other value and the row count stay as they were.

    Only the rows that need a fill (NULL address, known parcel) are joined
    with the per-parcel donors; all other rows pass straight through without
    a shuffle.
    """
    columns = sales.columns
    keep = sales.filter(~_needs_fill())
    filled = (sales.filter(_needs_fill())
              .join(address_donors(sales), PARCEL, "left")
              .withColumn(ADDRESS, F.col("_donor"))
              .select(*columns))
    return keep.unionByName(filled)


def unfillable_addresses(sales: DataFrame) -> DataFrame:
    """Sales whose address is still NULL after the fill, with the reason."""
    no_parcel = (sales.filter(F.col(ADDRESS).isNull() & F.col(PARCEL).isNull())
                 .select(ID, PARCEL, F.lit("no parcel").alias("reason")))
    no_donor = (sales.filter(_needs_fill()).select(ID, PARCEL)
                .join(address_donors(sales).select(PARCEL), PARCEL, "left_anti")
                .select(ID, PARCEL, F.lit("no donor").alias("reason")))
    return no_parcel.unionByName(no_donor)


def fill_candidates(sales: DataFrame) -> DataFrame:
    """Every pair (a, b) of different sales of the same known parcel where a has
    no address, with the address a could take from b.

    The pairs are the report itself, so the output grows with the number of
    address-less sales times the parcel's size; the join is an equi-join on
    the parcel (adaptive execution splits skewed parcels).
    """
    a = sales.filter(_needs_fill()).select(
        F.col(ID).alias("a_unique_id"), F.col(PARCEL).alias("a_parcel_id"),
        F.col(ADDRESS).alias("a_property_address"))
    b = sales.filter(F.col(PARCEL).isNotNull()).select(
        F.col(ID).alias("b_unique_id"), F.col(PARCEL).alias("b_parcel_id"),
        F.col(ADDRESS).alias("b_property_address"))
    pairs = a.join(b, (F.col("a_parcel_id") == F.col("b_parcel_id"))
                   & (F.col("a_unique_id") != F.col("b_unique_id")))
    return pairs.withColumn("proposed_address",
                            F.coalesce(F.col("a_property_address"), F.col("b_property_address")))


def conflicting_parcel_addresses(sales: DataFrame) -> DataFrame:
    """Parcels whose sales carry two or more different addresses, with the
    address the fill would use."""
    per_address = (sales.filter(F.col(PARCEL).isNotNull())
                   .groupBy(PARCEL, ADDRESS)
                   .agg(F.count(F.lit(1)).alias("_rows"), F.min(ID).alias("_first_id")))
    known = F.col(ADDRESS).isNotNull()
    return (per_address.groupBy(PARCEL)
            .agg(F.sum("_rows").alias("sale_rows"),
                 F.count(ADDRESS).alias("distinct_addresses"),
                 F.min_by(ADDRESS, F.when(known, F.col("_first_id"))).alias("donor_address"))
            .filter(F.col("distinct_addresses") >= 2)
            .orderBy(F.desc("distinct_addresses"), PARCEL))


def split_property_address(sales: DataFrame) -> DataFrame:
    """Add street (before the first comma) and city (after the last comma)."""
    return sales.withColumns({
        "property_split_address": before_first(ADDRESS),
        "property_split_city": after_last(ADDRESS),
    })


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Add street (first field), city (second field, or the last if fewer) and
    state (after the last comma) of the owner address."""
    return sales.withColumns({
        "owner_split_address": before_first("owner_address"),
        "owner_split_city": field_or_last("owner_address", 2),
        "owner_split_state": after_last("owner_address"),
    })


def recode_sold_as_vacant(sales: DataFrame) -> DataFrame:
    """``Y``/``y`` become ``Yes`` and ``N``/``n`` become ``No``; nothing is trimmed."""
    return sales.withColumn("sold_as_vacant", recode_yes_no("sold_as_vacant"))


def value_frequencies(sales: DataFrame, column: str = "sold_as_vacant") -> DataFrame:
    """Each distinct value with its number of non-NULL occurrences, rarest first
    (the NULL group therefore shows 0)."""
    return (sales.groupBy(column).agg(F.count(column).alias("value_count"))
            .orderBy("value_count"))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the lowest-id row of each group of identical duplicate keys."""
    return first_per_group(sales, DEDUP_KEYS, [ID])


def remaining_duplicates(sales: DataFrame) -> DataFrame:
    """The rows a dedup pass would delete, with their position in their group."""
    return (number_within_group(sales, DEDUP_KEYS, [ID], "row_num")
            .filter(F.col("row_num") >= 2))


def merge_sales(sales: DataFrame) -> DataFrame:
    """The full clean with its source columns, such as the filled address, still there."""
    return (sales.transform(standardize_sale_date)
            .transform(fill_property_address)
            .transform(split_property_address)
            .transform(split_owner_address)
            .transform(recode_sold_as_vacant)
            .withColumns({c: fail_if_longer(c, MAX_SPLIT_LENGTH, c) for c in SPLIT_COLUMNS})
            .transform(deduplicate_sales))


def clean_property_sales(sales: DataFrame) -> DataFrame:
    """The full clean as one lazy plan: parse, fill, split, recode, dedup, drop.

    Split values longer than 255 characters fail the job instead of being
    truncated, also on rows that are then removed as duplicates.  Columns that
    the clean doesn't know pass through.
    """
    dropped = drop_columns(merge_sales(sales), SOURCE_COLUMNS_DROPPED)
    kept = [c for c in dropped.columns if c not in SPLIT_COLUMNS and c != "sale_date_converted"]
    return dropped.select(*kept, "sale_date_converted", *SPLIT_COLUMNS)


def write_clean_property_sales(sales: DataFrame, target: str) -> DataFrame:
    """Run the full clean, write it once to ``target`` (which must not exist yet)
    and return the table as written."""
    clean_property_sales(sales).write.mode("errorifexists").parquet(target)
    return sales.sparkSession.read.parquet(target)


def sales_price_outliers(sales: DataFrame, group: str = "land_use", multiplier: float = FENCE_MULTIPLIER) -> DataFrame:
    """Sales whose price lies outside Tukey's fences of their ``group``, to review
    before the clean: below Q1 - m * IQR (``low``) or above Q3 + m * IQR (``high``).

    Quartiles are the values at rank ceil(p * n) of the group's non-NULL prices,
    exact for groups of any size.  The fences (one row per group) are broadcast
    after their row count is checked, otherwise shuffle-joined.  NULL prices are
    not judged; NULL groups form one group.
    """
    priced = sales.filter(F.col("sale_price").isNotNull())
    quartiles = values_at_ranks(priced, [group], "sale_price", {
        "_q1": lambda n: F.ceil(n * 0.25) - 1, "median_price": lambda n: F.ceil(n * 0.5) - 1, "_q3": lambda n: F.ceil(n * 0.75) - 1})
    spread = F.col("_q3") - F.col("_q1")
    fences = broadcast_if_small(quartiles.select(
        F.col(group).alias("_group"), "median_price", (F.col("_q1") - F.lit(multiplier) * spread).alias("low_fence"),
        (F.col("_q3") + F.lit(multiplier) * spread).alias("high_fence")))
    price = F.col("sale_price")
    return (priced.join(fences, priced[group].eqNullSafe(fences["_group"]))
            .withColumn("direction", F.when(price < F.col("low_fence"), F.lit("low"))
                        .when(price > F.col("high_fence"), F.lit("high")))
            .filter(F.col("direction").isNotNull())
            .select(ID, PARCEL, group, "sale_price", "median_price", "low_fence", "high_fence", "direction")
            .orderBy(group, ID))


def approx_value_frequencies(sales: DataFrame, column: str = "parcel_id") -> DataFrame:
    """Heavy-hitter profile: values holding at least 0.1% of the non-NULL values,
    each with a count accurate to 0.02% of them."""
    return heavy_hitters(sales, column, report_fraction=0.001, error_fraction=0.0002)


def approx_distinct_per_column(sales: DataFrame) -> DataFrame:
    """Per column: exact non-NULL count and a distinct-count estimate within 5%."""
    return distinct_profile(sales, relative_error=0.01)


# --- jobs -----------------------------------------------------------------

def standardize_sale_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardize_sale_date(_sales(spark, base_dir))


def unparsed_sale_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unparsed_sale_dates(_sales(spark, base_dir))


def fill_property_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_property_address(_sales(spark, base_dir))


def unfillable_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unfillable_addresses(_sales(spark, base_dir))


def fill_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_candidates(_sales(spark, base_dir))


def conflicting_parcel_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conflicting_parcel_addresses(_sales(spark, base_dir))


def split_property_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_property_address(_sales(spark, base_dir))


def split_owner_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_owner_address(_sales(spark, base_dir))


def recode_sold_as_vacant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recode_sold_as_vacant(_sales(spark, base_dir))


def value_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_frequencies(_sales(spark, base_dir))


def deduplicate_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return deduplicate_sales(_sales(spark, base_dir))


def remaining_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return remaining_duplicates(_sales(spark, base_dir))


def clean_property_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    target = new_run_dir(spark, "clean_property_sales") + "/property_sales_clean"
    return write_clean_property_sales(read_table_with_extras(spark, base_dir, "property_sales"), target)


def sales_price_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_price_outliers(_sales(spark, base_dir))


def approx_value_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_value_frequencies(_sales(spark, base_dir))


def approx_distinct_per_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_per_column(_sales(spark, base_dir))
