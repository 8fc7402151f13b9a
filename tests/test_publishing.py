"""The staged snapshot and the live view of vaccination coverage."""

import datetime as dt

import pytest

from rowcraft.plans import publishing
from rowcraft.plans.result_sql import result_sql
from rowcraft.sources import SCHEMAS
from rowcraft.sources.sinks import create_typed_table
from tests.support import assert_same_rows, data_dir, normalized


def daily_rows(spark, location="Somewhere", population=1000, doses=10):
    """One daily row made up for the test."""
    return spark.createDataFrame([("X", "C", location, dt.date(2021, 1, 1), population, 1, 1, 1, 1, doses, dt.datetime(2021, 1, 2))],
                                 SCHEMAS["daily_metrics"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["staged_coverage", "coverage_view"])
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    assert_same_rows(getattr(publishing, name + "_job")(spark, base), base, result_sql(name))


def test_stage_is_a_snapshot_that_the_next_one_replaces(spark, scratch):
    source = scratch + "/daily"
    daily_rows(spark, doses=10).write.parquet(source)
    publishing.stage_coverage(spark, spark.read.parquet(source), scratch + "/first", "stage_test")
    daily_rows(spark, doses=20).write.mode("append").parquet(source)
    doses = lambda: sorted(r.new_vaccinations for r in spark.table("stage_test").collect())
    assert doses() == [10]
    publishing.stage_coverage(spark, spark.read.parquet(source), scratch + "/second", "stage_test")
    assert doses() == [10, 20]
    assert spark.read.parquet(scratch + "/first").count() == 1
    types = {f.name: f.dataType.simpleString() for f in spark.table("stage_test").schema}
    assert types == {"continent": "string", "location": "string", "date": "timestamp_ntz", "population": "decimal(10,0)",
                     "new_vaccinations": "decimal(10,0)", "rolling_people_vaccinated": "decimal(10,0)"}
    spark.sql("DROP TABLE stage_test")


@pytest.mark.parametrize("row, message", [({"population": 10**10}, "population does not fit"), ({"doses": -(10**10)}, "does not fit"),
                                          ({"location": "x" * 256}, "location is longer than 255")])
def test_values_that_do_not_fit_stop_the_stage(spark, scratch, row, message):
    with pytest.raises(Exception, match=message):
        publishing.stage_coverage(spark, daily_rows(spark, **row), scratch + "/stage", "stage_test")


def test_largest_values_fit_the_stage(spark):
    row = publishing.staged_rows(daily_rows(spark, "x" * 255, 10**10 - 1, 10**10 - 1)).first()
    assert (len(row.location), row.population, row.rolling_people_vaccinated) == (255, 10**10 - 1, 10**10 - 1)


def test_view_reads_the_table_anew(spark, scratch):
    source = scratch + "/daily"
    daily_rows(spark, doses=10).write.parquet(source)
    publishing.publish_coverage_view(spark, source, "view_test")
    totals = lambda: sorted(r.rolling_people_vaccinated for r in spark.table("view_test").collect())
    assert totals() == [10]
    daily_rows(spark, doses=20).write.mode("append").parquet(source)
    spark.catalog.refreshByPath(source)
    assert totals() == [30, 30]
    spark.sql("DROP VIEW view_test")


def test_typed_table_is_created_once(spark, scratch):
    table = scratch + "/assignments"
    create_typed_table(spark, table, SCHEMAS["assignments"])
    found = spark.read.parquet(table)
    assert found.schema == SCHEMAS["assignments"] and found.count() == 0
    spark.createDataFrame([(1, 2, 3)], SCHEMAS["assignments"]).write.mode("append").parquet(table)
    create_typed_table(spark, table, SCHEMAS["assignments"])
    assert normalized(map(tuple, spark.read.parquet(table).collect())) == normalized([(1, 2, 3)])
