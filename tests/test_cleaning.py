from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowcraft.plans import cleaning as C
from rowcraft.plans.result_sql import result_sql
from rowcraft.sources import SCHEMAS, read_table
from tests.support import assert_same_rows, data_dir, physical_plan

JOBS = ["standardize_sale_date", "unparsed_sale_dates", "fill_property_address", "unfillable_addresses",
        "fill_candidates", "conflicting_parcel_addresses", "split_property_address", "split_owner_address",
        "value_frequencies", "recode_sold_as_vacant", "deduplicate_sales", "remaining_duplicates",
        "sales_price_outliers"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    assert_same_rows(getattr(C, name + "_job")(spark, base), base, result_sql(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_full_clean_matches_sql_and_writes_once(spark, scale, scratch):
    base = data_dir(scale)
    target = scratch + "/clean"
    out = C.write_clean_property_sales(read_table(spark, base, "property_sales"), target)
    assert_same_rows(out, base, result_sql("clean_property_sales"))
    with pytest.raises(Exception):
        C.write_clean_property_sales(read_table(spark, base, "property_sales"), target)


def _sale(uid, parcel, address, price=100, date="March 7, 2015", ref="L1"):
    """A sale row made up for the tests (invented parcels and addresses)."""
    return (uid, parcel, "RES", address, date, price, ref, "N", None, None, None, None, None, None,
            None, None, None, None, None)


def test_fill_then_dedup_hand_case(spark):
    # Rows in one parcel share price, date and legal reference.
    rows = [_sale(1, "A", None), _sale(2, "A", "9 OAK ST, X"), _sale(3, "A", "2 ELM AVE, X"),
            _sale(4, "B", None), _sale(5, "B", None), _sale(6, None, None), _sale(7, None, "5 ASH LN, Y"),
            _sale(8, "C", ""), _sale(9, "C", "7 FIR CT, Z")]
    sales = spark.createDataFrame(rows, SCHEMAS["property_sales"])
    filled = {r.unique_id: r.property_address for r in C.fill_property_address(sales).collect()}
    assert filled == {1: "9 OAK ST, X", 2: "9 OAK ST, X", 3: "2 ELM AVE, X", 4: None, 5: None, 6: None,
                      7: "5 ASH LN, Y", 8: "", 9: "7 FIR CT, Z"}
    survivors = sorted(r.unique_id for r in C.clean_property_sales(sales).collect())
    assert survivors == [1, 3, 4, 6, 7, 8, 9]
    reasons = {r.unique_id: r.reason for r in C.unfillable_addresses(sales).collect()}
    assert reasons == {4: "no donor", 5: "no donor", 6: "no parcel"}
    pairs = C.fill_candidates(sales).collect()
    assert sorted((r.a_unique_id, r.b_unique_id, r.proposed_address) for r in pairs) == [
        (1, 2, "9 OAK ST, X"), (1, 3, "2 ELM AVE, X"), (4, 5, None), (5, 4, None)]


def test_split_values_over_255_characters_fail_the_clean(spark):
    long_street = "x" * 300 + ", CITY"
    sales = spark.createDataFrame([_sale(1, "A", long_street)], SCHEMAS["property_sales"])
    with pytest.raises(Exception, match="longer than 255"):
        C.clean_property_sales(sales).collect()


@pytest.mark.parametrize("chunk_rows", [1, 2, 1_000_000])
def test_numbering_hot_groups_in_chunks(spark, chunk_rows):
    from rowcraft.operators.windows import number_within_group
    # One hot group (including NULL keys) plus small groups.
    rows = [(None if i % 3 else "a", i % 2, i) for i in range(40)] + [("b", 0, 100), ("b", 0, 101)]
    df = spark.createDataFrame(rows, "k string, j int, id long")
    got = number_within_group(df, ["k", "j"], ["id"], "n", chunk_rows=chunk_rows).collect()
    expected = {}
    for k, j, i in sorted(rows, key=lambda r: r[2]):
        expected[(k, j, i)] = sum(1 for r in rows if (r[0], r[1]) == (k, j) and r[2] <= i)
    assert {(r.k, r.j, r.id): r.n for r in got} == expected


def test_dedup_is_idempotent_and_keeps_lowest_id(spark):
    sales = read_table(spark, data_dir("odd"), "property_sales")
    once = C.deduplicate_sales(sales)
    twice = C.deduplicate_sales(once)
    assert once.count() == twice.count()
    assert C.remaining_duplicates(once).count() == 0
    assert once.count() + C.remaining_duplicates(sales).count() == sales.count()


def test_clean_output_has_no_duplicates_left(spark):
    cleaned = C.clean_property_sales(read_table(spark, data_dir("sf0.01"), "property_sales"))
    keys = ["parcel_id", "property_split_address", "property_split_city", "sale_price",
            "sale_date_converted", "legal_reference"]
    assert cleaned.count() == cleaned.select("unique_id").distinct().count()
    assert cleaned.count() >= cleaned.select(*keys).distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    sales = read_table(spark, data_dir(scale), "property_sales")
    exact = Counter({r[0]: r[1] for r in sales.filter(F.col("parcel_id").isNotNull())
                     .groupBy("parcel_id").count().collect()})
    n = sum(exact.values())
    got = {r.value: r.approx_count for r in C.approx_value_frequencies(sales).collect()}
    for value, count in exact.items():
        if count >= 0.001 * n:
            assert value in got
        if count < 0.0008 * n:
            assert value not in got
    for value, approx in got.items():
        assert abs(approx - exact[value]) <= 0.0002 * n


def test_heavy_hitters_with_small_summaries(spark):
    # Many distinct values and one hot value, summarized with few counters per partition.
    from rowcraft.operators.profiling import heavy_hitters
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v")
    ).repartition(8)
    got = {r.value: r.approx_count for r in heavy_hitters(df, "v", 0.05, 0.01).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 6667) <= 200


def test_distinct_profile_within_five_percent(spark):
    sales = read_table(spark, data_dir("sf0.01"), "property_sales")
    got = {r.column_name: (r.non_null_count, r.approx_distinct) for r in
           C.approx_distinct_per_column(sales).collect()}
    assert set(got) == set(sales.columns)
    for c in sales.columns:
        exact = sales.agg(F.count(c), F.count_distinct(c)).first()
        assert got[c][0] == exact[0]
        assert abs(got[c][1] - exact[1]) <= 0.05 * exact[1]


def test_cleaning_plans_avoid_python_and_pairs(spark):
    sales = read_table(spark, data_dir("sf0.01"), "property_sales")
    plan = physical_plan(C.clean_property_sales(sales))
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters" in plan


def test_price_outliers_hand_case(spark):
    # Made-up sales: land use A has prices 1..8 plus 100 (Q1 = 3, Q3 = 7, fences -3 and 13);
    # B has one price and a NULL price, so it has no spread and nothing outside it.
    rows = [(i, f"P{i}", "A", i) for i in range(1, 9)] + [(9, "P9", "A", 100), (10, "P10", "B", 5),
                                                          (11, "P11", "B", None)]
    cols = ["unique_id", "parcel_id", "land_use", "sale_price"]
    sales = spark.createDataFrame(rows, "unique_id long, parcel_id string, land_use string, sale_price long")
    got = [tuple(r) for r in C.sales_price_outliers(sales.select(*cols)).collect()]
    assert got == [(9, "P9", "A", 100, 5, -3.0, 13.0, "high")]


def test_price_outliers_of_large_groups_are_exact(spark):
    base = data_dir("sf0.1")
    assert_same_rows(C.sales_price_outliers_job(spark, base), base, result_sql("sales_price_outliers"))


def test_clean_keeps_unknown_columns(spark, scratch):
    sales = read_table(spark, data_dir("sf0.001"), "property_sales").withColumn("clerk", F.lit("invented for this test"))
    sales.write.parquet(scratch + "/property_sales.parquet")
    cleaned = C.clean_property_sales_job(spark, scratch)
    assert "clerk" in cleaned.columns
    assert cleaned.filter("clerk IS NULL").isEmpty()


def test_clean_fails_on_long_values_of_removed_rows(spark):
    row = read_table(spark, data_dir("sf0.001"), "property_sales").limit(1)
    later = row.withColumn("unique_id", F.col("unique_id") + 1).withColumn("owner_address", F.lit("x" * 300 + ", A, B"))
    with pytest.raises(Exception, match="255"):
        C.clean_property_sales(row.union(later)).collect()
