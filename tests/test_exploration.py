import datetime as dt

import pytest

from rowcraft.operators.windows import running_total
from rowcraft.plans import exploration as X
from rowcraft.sources import SCHEMAS
from tests.support import data_dir, is_sorted, physical_plan

JOBS = ["country_rows", "core_series", "fatality_ratio", "daily_infection_rate", "peak_infection_rate",
        "peak_deaths_by_location", "peak_deaths_by_continent", "global_totals", "daily_global_totals",
        "continent_totals", "rolling_vaccinations", "vaccination_coverage", "location_summary",
        "repeated_daily_rows", "distinct_daily_rows", "latest_daily_revision", "revised_vaccination_coverage",
        "location_revision_drift"]


def test_running_total_ties_and_nulls(spark):
    rows = [("L", 1, None), ("L", 2, 5), ("L", 2, 7), ("L", 3, None), ("L", 4, -2), ("M", 1, None)]
    df = spark.createDataFrame(rows, "loc string, day int, inc bigint")
    got = sorted(tuple(r) for r in running_total(df, "inc", ["loc"], ["day"], "total").collect())
    assert got == [("L", 1, None, None), ("L", 2, 5, 12), ("L", 2, 7, 12), ("L", 3, None, 12),
                   ("L", 4, -2, 10), ("M", 1, None, None)]


def test_running_total_groups_null_keys_together(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 2, 2), ("a", 1, 5)], "k string, o int, v bigint")
    got = sorted(running_total(df, "v", ["k"], ["o"], "t").collect(), key=lambda r: (str(r.k), r.o))
    assert [r.t for r in got] == [1, 3, 5]


def test_sorted_outputs(spark):
    base = data_dir("sf0.01")
    rows = X.country_rows_job(spark, base).select("location", "date").collect()
    assert is_sorted([(r.location, r.date) for r in rows])
    peaks = [r.percent_population_infected for r in X.peak_infection_rate_job(spark, base).collect()]
    known = [p for p in peaks if p is not None]
    assert known == sorted(known, reverse=True) and peaks[:len(known)] == known


def test_global_totals_one_row_on_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMAS["daily_metrics"])
    rows = X.global_totals(empty).collect()
    assert len(rows) == 1 and tuple(rows[0]) == (None, None, None)


def test_fatality_ratio_pattern_ignores_case(spark):
    # Daily rows made up for the test.
    rows = [("X", "c", "Val Rgentina", dt.date(2021, 1, 1), 1, 10, 1, 2, 0, None, dt.datetime(2021, 1, 2)),
            ("X", "c", "MARGENTINA", dt.date(2021, 1, 1), 1, 0, 1, 2, 0, None, dt.datetime(2021, 1, 2)),
            ("X", None, "Argentina", dt.date(2021, 1, 1), 1, 10, 1, 2, 0, None, dt.datetime(2021, 1, 2)),
            ("X", "c", "Chile", dt.date(2021, 1, 1), 1, 10, 1, 2, 0, None, dt.datetime(2021, 1, 2))]
    df = spark.createDataFrame(rows, SCHEMAS["daily_metrics"])
    got = [(r.location, r.death_percentage) for r in X.fatality_ratio(df).collect()]
    assert got == [("MARGENTINA", None), ("Val Rgentina", 0.2)]


def test_latest_revision_keeps_one_row_per_day(spark):
    # Daily rows made up for the test: one day published twice, once as a repeat.
    t1, t2 = dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 5)
    d = dt.date(2021, 1, 1)
    rows = [("X", "c", "A", d, 1, 5, 5, 0, 0, None, t1), ("X", "c", "A", d, 1, 6, 6, 0, 0, None, t2),
            ("X", "c", "A", d, 1, 6, 6, 0, 0, None, t2), ("X", None, "World", d, 1, 9, 9, 0, 0, None, t1)]
    df = spark.createDataFrame(rows, SCHEMAS["daily_metrics"])
    got = sorted((r.location, r.total_cases) for r in X.latest_daily_revision(df).collect())
    assert got == [("A", 6), ("World", 9)]
    reps = [tuple(r) for r in X.repeated_daily_rows(df).collect()]
    assert reps == [("A", d, 3, 2)]


def test_exploration_plans_stay_in_the_jvm(spark):
    base = data_dir("sf0.01")
    for name in JOBS:
        plan = physical_plan(getattr(X, name + "_job")(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_revised_coverage_counts_each_location_day_once(spark):
    # Made-up feed: day 2 of Alpha is published twice (a copy) and revised once.
    t = dt.datetime(2021, 3, 1)
    rows = [("XX", "Europe", "Alpha", dt.date(2021, 1, 1), 100, None, None, None, None, 10, t),
            ("XX", "Europe", "Alpha", dt.date(2021, 1, 2), 100, None, None, None, None, 5, t),
            ("XX", "Europe", "Alpha", dt.date(2021, 1, 2), 100, None, None, None, None, 5, t),
            ("XX", "Europe", "Alpha", dt.date(2021, 1, 2), 100, None, None, None, None, 8,
             t + dt.timedelta(days=1)),
            ("XX", "Europe", "Alpha", dt.date(2021, 1, 3), 100, None, None, None, None, None, t)]
    daily = spark.createDataFrame(rows, SCHEMAS["daily_metrics"])
    got = sorted((r.date.day, r.rolling_people_vaccinated, r.percentage_people_vaccinated)
                 for r in X.revised_vaccination_coverage(daily).collect())
    assert got == [(1, 10, 10.0), (2, 18, 18.0), (3, 18, 18.0)]


def test_revision_drift_compares_first_and_latest_versions(spark):
    # Made-up feed: Alpha day 1 is copied (not revised), day 2 is revised twice, and day 3 only
    # changes a NULL death count to 0; Beta has one unrevised day.
    t = dt.datetime(2021, 3, 1)

    def row(location, day, cases, deaths, hours):
        return ("XX", "Europe", location, dt.date(2021, 1, day), 100, None, cases, None, deaths, None,
                t + dt.timedelta(hours=hours))
    rows = [row("Alpha", 1, 5, 1, 0), row("Alpha", 1, 5, 1, 0),
            row("Alpha", 2, 10, 2, 0), row("Alpha", 2, 4, 2, 5), row("Alpha", 2, 13, 3, 9),
            row("Alpha", 3, 7, None, 0), row("Alpha", 3, 7, 0, 1),
            row("Beta", 1, 1, None, 0)]
    got = [tuple(r) for r in X.location_revision_drift(spark.createDataFrame(rows, SCHEMAS["daily_metrics"]))
           .collect()]
    assert got == [("Alpha", 3, 2, 2 / 3, 3, 1), ("Beta", 1, 0, 0.0, None, None)]
