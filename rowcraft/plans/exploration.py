"""Exploration of the daily per-location health feed (table ``daily_metrics``).

"Country rows" are rows whose continent is not NULL; rows with a NULL
continent are the feed's own roll-ups (continents, World, income bands) and
are left out unless a job says otherwise.  Ratios are fractions unless the
column says percentage, and every division is NULL-safe: a NULL operand or a
zero divisor gives NULL, never an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions import percent, safe_divide
from rowcraft.operators.windows import running_total
from rowcraft.sources import read_table

# Location pattern of the fatality-ratio report; % matches any run of characters.
DEFAULT_LOCATION_PATTERN = "%rgentina%"

COVERAGE_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations"]


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_metrics")


def country_rows(daily: DataFrame) -> DataFrame:
    """Rows that belong to a country: continent is not NULL (blank still counts)."""
    return daily.filter(F.col("continent").isNotNull())


def country_rows_sorted(daily: DataFrame) -> DataFrame:
    """All columns of the country rows, ordered by location, then date."""
    return country_rows(daily).orderBy("location", "date")


def core_series(daily: DataFrame) -> DataFrame:
    """Location, date, case and death totals, new cases and population of country rows."""
    return (country_rows(daily)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


def fatality_ratio(daily: DataFrame, pattern: str = DEFAULT_LOCATION_PATTERN) -> DataFrame:
    """Deaths as a fraction of cases per day, for country rows whose location
    matches ``pattern`` ignoring letter case."""
    return (country_rows(daily)
            .filter(F.col("location").ilike(pattern))
            .select("location", "date", "total_cases", "total_deaths",
                    safe_divide("total_deaths", "total_cases").alias("death_percentage"))
            .orderBy("location", "date"))


def daily_infection_rate(daily: DataFrame) -> DataFrame:
    """Per country row, cumulative cases as a fraction of population."""
    return (country_rows(daily)
            .select("location", "date", "total_cases", "population",
                    safe_divide("total_cases", "population").alias("percent_population_infected"))
            .orderBy("location", "date"))


def peak_infection_rate(daily: DataFrame) -> DataFrame:
    """Per (location, population), roll-ups included: the highest case total and
    the highest share of the population infected, largest share first."""
    return (daily.groupBy("location", "population")
            .agg(F.max("total_cases").alias("highest_infection_count"),
                 F.max(safe_divide("total_cases", "population")).alias("percent_population_infected"))
            .orderBy(F.desc_nulls_last("percent_population_infected")))


def peak_deaths_by_location(daily: DataFrame) -> DataFrame:
    """Highest cumulative death count per location over country rows."""
    return (country_rows(daily).groupBy("location")
            .agg(F.max("total_deaths").alias("total_death_count"))
            .orderBy(F.desc_nulls_last("total_death_count")))


def peak_deaths_by_continent(daily: DataFrame) -> DataFrame:
    """Per continent, the largest cumulative death count of any single row
    (the worst location on its worst day, not a sum)."""
    return (country_rows(daily).groupBy("continent")
            .agg(F.max("total_deaths").alias("total_death_count"))
            .orderBy(F.desc_nulls_last("total_death_count")))


def global_totals(daily: DataFrame) -> DataFrame:
    """One row: summed new cases and new deaths over country rows and their ratio."""
    sums = country_rows(daily).agg(F.sum("new_cases").alias("total_cases"),
                                   F.sum("new_deaths").alias("total_deaths"))
    return sums.withColumn("death_percentage", safe_divide("total_deaths", "total_cases"))


def daily_global_totals(daily: DataFrame) -> DataFrame:
    """Per date: summed new cases and deaths over country rows and their ratio."""
    return (country_rows(daily).groupBy("date")
            .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
            .withColumn("death_percentage", safe_divide("total_deaths", "total_cases"))
            .orderBy("date"))


def continent_totals(daily: DataFrame) -> DataFrame:
    """Per continent: summed new cases and deaths, their ratio, the largest
    single death total and the number of distinct locations."""
    return (country_rows(daily).groupBy("continent")
            .agg(F.sum("new_cases").alias("total_cases"),
                 F.sum("new_deaths").alias("total_deaths"),
                 F.max("total_deaths").alias("total_death_count"),
                 F.count_distinct("location").alias("locations"))
            .select("continent", "total_cases", "total_deaths",
                    safe_divide("total_deaths", "total_cases").alias("death_percentage"),
                    "total_death_count", "locations")
            .orderBy(F.desc_nulls_last("total_death_count")))


def with_rolling_vaccinations(rows: DataFrame) -> DataFrame:
    """Add ``rolling_people_vaccinated``: the running sum of new vaccinations per
    location (exact text) up to and including the row's date."""
    return running_total(rows.select(*COVERAGE_COLUMNS), "new_vaccinations",
                         ["location"], ["date"], "rolling_people_vaccinated")


def rolling_vaccinations(daily: DataFrame) -> DataFrame:
    """Country rows with their daily vaccinations and the running total per location."""
    return with_rolling_vaccinations(country_rows(daily)).orderBy("location", "date")


def vaccination_coverage(daily: DataFrame) -> DataFrame:
    """Running vaccinations per location as a percentage of population, for
    every country row; not capped at 100 since doses, not people, are counted."""
    rolled = with_rolling_vaccinations(country_rows(daily))
    return rolled.withColumn("percentage_people_vaccinated",
                             percent("rolling_people_vaccinated", "population"))


def location_summary(daily: DataFrame) -> DataFrame:
    """One row per country (continent, location): reporting span, peaks, doses
    given and the peak vaccination coverage percentage."""
    rows = country_rows(daily).select(*COVERAGE_COLUMNS, "total_cases", "total_deaths")
    rolled = running_total(rows, "new_vaccinations", ["location"], ["date"], "_rolling")
    return (rolled.groupBy("continent", "location")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.max("total_cases").alias("highest_infection_count"),
                 F.max("total_deaths").alias("total_death_count"),
                 F.sum("new_vaccinations").alias("people_vaccinated"),
                 F.max(percent("_rolling", "population")).alias("max_percentage_people_vaccinated"))
            .orderBy("location"))


def repeated_daily_rows(daily: DataFrame) -> DataFrame:
    """Location-days held more than once, with the number of rows and of
    distinct versions (all columns compared, NULL equal to NULL).

    Two aggregations instead of a COUNT(DISTINCT): identical rows collapse in
    the first (map-side, so heavy repetition never piles up in one task) and
    the second counts versions per location-day.
    """
    versions = daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("location", "date")
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
            .filter(F.col("row_count") > 1)
            .orderBy("location", "date"))


def distinct_daily_rows(daily: DataFrame) -> DataFrame:
    """The feed with exact repeated rows removed; revisions are all kept."""
    return daily.distinct()


def latest_daily_revision(daily: DataFrame) -> DataFrame:
    """One row per (location, date): the version with the greatest ``reported_at``.

    ``max_by`` is an aggregate, so it is computed partially on the map side
    and a location-day with many versions is reduced before the shuffle.
    Versions that share ``reported_at`` are identical copies, so which copy
    wins does not matter.
    """
    latest = daily.groupBy("location", "date").agg(
        F.max_by(F.struct(*daily.columns), "reported_at").alias("_row"))
    return latest.select("_row.*")


def revised_vaccination_coverage(daily: DataFrame) -> DataFrame:
    """Vaccination coverage over the latest revision of each location-day.

    The feed repeats rows and republishes revised counts, and the plain
    coverage sums every copy and every version.  Here each location-day is
    first reduced to its most recent version (an aggregate, partial on the
    map side), then the country rows of those versions are rolled up as in
    ``vaccination_coverage``: one row per country location-day.
    """
    # Only the coverage columns ride in the latest-version struct, so the scan and the
    # shuffle carry six columns instead of the whole row.
    return vaccination_coverage(latest_daily_revision(daily.select(*COVERAGE_COLUMNS, "reported_at")))


REVISED_COUNTS = ["population", "total_cases", "new_cases", "total_deaths", "new_deaths", "new_vaccinations"]


def location_revision_drift(daily: DataFrame) -> DataFrame:
    """Per location, how far the feed's first-published figures can be trusted.

    For each location-day the first-published and the latest version are
    taken (``min_by`` / ``max_by`` over ``reported_at``, aggregates computed
    partially on the map side, so a day with many copies is reduced before the
    shuffle; versions published at the same time are identical copies).  A
    day is revised when the two differ in any count, NULL equal to NULL.  Per
    location: days reported, revised days and their share, and the largest
    change in new cases and in new deaths over the revised days (NULL when
    none).  Most revised first.
    """
    counts = F.struct(*REVISED_COUNTS)
    days = daily.groupBy("location", "date").agg(F.min_by(counts, "reported_at").alias("_first"),
                                                 F.max_by(counts, "reported_at").alias("_last"))
    revised = F.lit(False)
    for c in REVISED_COUNTS:
        revised = revised | ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))

    def change(c: str) -> Column:
        return F.max(F.when(F.col("_revised"), F.abs(F.col(f"_last.{c}") - F.col(f"_first.{c}"))))

    return (days.withColumn("_revised", revised).groupBy("location")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(F.col("_revised"), 1)).alias("revised_days"),
                 change("new_cases").alias("max_new_cases_change"),
                 change("new_deaths").alias("max_new_deaths_change"))
            .select("location", "days", "revised_days",
                    (F.col("revised_days") / F.col("days")).alias("revised_share"),
                    "max_new_cases_change", "max_new_deaths_change")
            .orderBy(F.desc("revised_days"), "location"))


# --- jobs -----------------------------------------------------------------

def country_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_rows_sorted(_daily(spark, base_dir))


def core_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_series(_daily(spark, base_dir))


def fatality_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fatality_ratio(_daily(spark, base_dir))


def daily_infection_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_infection_rate(_daily(spark, base_dir))


def peak_infection_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_infection_rate(_daily(spark, base_dir))


def peak_deaths_by_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths_by_location(_daily(spark, base_dir))


def peak_deaths_by_continent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths_by_continent(_daily(spark, base_dir))


def global_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_totals(_daily(spark, base_dir))


def daily_global_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_global_totals(_daily(spark, base_dir))


def continent_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return continent_totals(_daily(spark, base_dir))


def rolling_vaccinations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_vaccinations(_daily(spark, base_dir))


def vaccination_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vaccination_coverage(_daily(spark, base_dir))


def location_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_summary(_daily(spark, base_dir))


def repeated_daily_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_daily_rows(_daily(spark, base_dir))


def distinct_daily_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_daily_rows(_daily(spark, base_dir))


def latest_daily_revision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_daily_revision(_daily(spark, base_dir))


def revised_vaccination_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revised_vaccination_coverage(_daily(spark, base_dir))


def location_revision_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_revision_drift(_daily(spark, base_dir))
