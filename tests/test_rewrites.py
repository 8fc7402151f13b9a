import pytest
from pyspark.sql import functions as F

from rowcraft.functions import statement_time
from rowcraft.operators.rewrites import add_column, delete_where_in, drop_columns, update_column
from rowcraft.plans import cleaning as C
from rowcraft.sources import read_table
from tests.support import data_dir


def test_add_update_drop(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    added = add_column(df, "d", "date")
    assert dict(added.dtypes)["d"] == "date" and added.filter(F.col("d").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        add_column(df, "v", "string")
    updated = update_column(df, "id", F.col("id") * 10, where=F.col("v") == "b")
    assert [r.id for r in updated.orderBy("v").collect()] == [1, 20]
    assert dict(updated.dtypes)["id"] == "bigint"
    assert drop_columns(df, ["v"]).columns == ["id"]
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])


def test_delete_where_in_keeps_null_ids(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    ids = spark.createDataFrame([(2,), (None,)], "id long")
    assert sorted(r.id for r in delete_where_in(df, ids, "id").collect() if r.id is not None) == [1]
    assert delete_where_in(df, ids, "id").filter(F.col("id").isNull()).count() == 1


def test_delete_by_duplicate_ids_equals_keep_first(spark):
    sales = read_table(spark, data_dir("sf0.01"), "property_sales")
    doomed = C.remaining_duplicates(sales).select("unique_id")
    by_delete = delete_where_in(sales, doomed, "unique_id")
    assert sorted(r.unique_id for r in by_delete.collect()) == \
        sorted(r.unique_id for r in C.deduplicate_sales(sales).collect())


def test_statement_time_is_one_whole_second_value(spark):
    rows = spark.range(5).select(statement_time().alias("t")).distinct().collect()
    assert len(rows) == 1 and rows[0].t.microsecond == 0
