"""Publishing coverage results: a typed staging table and a live catalog view.

The staging table is a snapshot: its rows are computed once, checked against
their declared types and written; later changes to the source do not move
it.  The view is live: it stores the query, and every read runs it again over
whatever the source holds then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions import fail_if_longer, percent
from rowcraft.plans.exploration import COVERAGE_COLUMNS, with_rolling_vaccinations
from rowcraft.session import new_run_dir
from rowcraft.sources import read_table, table_path
from rowcraft.sources.sinks import publish_view, replace_catalog_table

STAGE_TABLE = "coverage_stage"
COVERAGE_VIEW = "percent_population_vaccinated_view"
MAX_NAME_LENGTH = 255
DECIMAL_LIMIT = 10 ** 10  # decimal(10, 0) holds magnitudes below 10^10


def _as_decimal(name: str) -> Column:
    """Cast to decimal(10,0), failing (not nulling) on values of 10^10 or more."""
    value = F.col(name)
    return (F.when(F.abs(value) >= F.lit(DECIMAL_LIMIT),
                   F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(10,0): "),
                                          value.cast("string"))))
            .otherwise(value.cast("decimal(10,0)")).alias(name))


def staged_rows(daily: DataFrame) -> DataFrame:
    """Every row, roll-ups included, in the staging table's declared types."""
    rolled = with_rolling_vaccinations(daily.select(*COVERAGE_COLUMNS))
    return rolled.select(
        fail_if_longer("continent", MAX_NAME_LENGTH, "continent").alias("continent"),
        fail_if_longer("location", MAX_NAME_LENGTH, "location").alias("location"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        _as_decimal("population"), _as_decimal("new_vaccinations"),
        _as_decimal("rolling_people_vaccinated"))


def stage_coverage(spark: SparkSession, daily: DataFrame, location: str,
                   table: str = STAGE_TABLE) -> DataFrame:
    """Write the typed staging table to ``location`` (a new folder), register it
    as ``table`` (replacing an earlier one) and report coverage from it."""
    staged_rows(daily).write.mode("errorifexists").parquet(location)
    replace_catalog_table(spark, table, location)
    stage = spark.table(table)
    return stage.withColumn("percentage_people_vaccinated",
                            percent("rolling_people_vaccinated", "population"))


def coverage_view_sql(daily_location: str) -> str:
    """The live view's query over the daily table at ``daily_location``.

    The running sum goes over one row per location and date, so a location with
    a large share of all rows is added up before it meets in one window.
    """
    country_rows = f"FROM parquet.`{daily_location}` WHERE continent IS NOT NULL"
    return f"""
        SELECT continent, daily.location, daily.date, population, new_vaccinations, rolling_people_vaccinated
        FROM (SELECT * {country_rows}) daily
        JOIN (SELECT location, date, SUM(SUM(new_vaccinations)) OVER (PARTITION BY location ORDER BY date)
                       AS rolling_people_vaccinated
              {country_rows} GROUP BY location, date) totals
          ON daily.location <=> totals.location AND daily.date <=> totals.date"""


def publish_coverage_view(spark: SparkSession, daily_location: str,
                          name: str = COVERAGE_VIEW) -> DataFrame:
    """Create or replace the live coverage view over the daily table's files."""
    return publish_view(spark, name, coverage_view_sql(daily_location))


# --- jobs -----------------------------------------------------------------

def staged_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    location = new_run_dir(spark, "staged_coverage") + "/" + STAGE_TABLE
    return stage_coverage(spark, read_table(spark, base_dir, "daily_metrics"), location)


def coverage_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_coverage_view(spark, table_path(base_dir, "daily_metrics"))
