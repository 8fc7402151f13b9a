"""Market studies: against SQL, and the price index against a plain least-squares fit."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowcraft.operators.quantiles import medians, values_at_ranks
from rowcraft.plans import market
from rowcraft.plans.cleaning import clean_property_sales
from rowcraft.plans.result_sql import result_sql
from rowcraft.sources import SCHEMAS, read_table
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["assessment_ratio_study", "city_price_trends"])
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    assert_same_rows(getattr(market, name + "_job")(spark, base), base, result_sql(name))


def fitted(sales):
    """{quarter: (pairs, index)} from one least-squares problem with a row for every pair."""
    parcels, pairs = defaultdict(list), []
    for r in sales:
        if r["parcel_id"] is not None and r["sale_date_converted"] and (r["sale_price"] or 0) > 0:
            day = r["sale_date_converted"]
            parcels[r["parcel_id"]].append((day, r["unique_id"], dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1), r["sale_price"]))
    for sold in parcels.values():
        sold.sort()
        pairs += [(a[2], b[2], math.log(b[3] / a[3])) for a, b in zip(sold, sold[1:]) if a[2] != b[2]]
    linked = {min((p[0] for p in pairs), default=None)}
    while more := {q for p in pairs if linked & set(p[:2]) for q in p[:2]} - linked:
        linked |= more
    quarters = sorted(q for q in linked if q)
    matrix = np.zeros((len(pairs), len(quarters)))
    change = np.zeros(len(pairs))
    for row, (a, b, y) in enumerate(pairs):
        if a in linked:
            matrix[row, quarters.index(a)], matrix[row, quarters.index(b)], change[row] = -1, 1, y
    levels = np.append(0, np.linalg.lstsq(matrix[:, 1:], change, rcond=None)[0]) if quarters else []
    index = {q: 100 * math.exp(level) for q, level in zip(quarters, levels)}
    return {q: (n, index.get(q)) for q, n in Counter(q for p in pairs for q in p[:2]).items()}


def same_index(found, expected):
    assert {r["quarter"]: r["pairs"] for r in found} == {q: n for q, (n, _) in expected.items()}
    assert {r["quarter"]: r["price_index"] for r in found} == {q: pytest.approx(i, rel=1e-9) for q, (_, i) in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_index_equals_a_plain_fit(spark, scale):
    cleaned = clean_property_sales(read_table(spark, data_dir(scale), "property_sales")).collect()
    same_index(market.repeat_sales_index_job(spark, data_dir(scale)).collect(), fitted(cleaned))


def sales_of(spark, rows):
    """Sales made up for the test: (id, parcel, date text, price)."""
    blank = dict.fromkeys(SCHEMAS["property_sales"].names)
    return spark.createDataFrame([{**blank, "unique_id": i, "parcel_id": p, "sale_date": d, "sale_price": price} for i, p, d, price in rows],
                                 SCHEMAS["property_sales"])


def test_quarters_without_a_link_to_the_first_have_no_index(spark):
    rows = [(1, "a", "March 1, 2015", 100), (2, "a", "May 1, 2015", 110), (3, "b", "July 1, 2016", 50), (4, "b", "December 1, 2016", 75),
            (5, "c", "May 2, 2015", 10), (6, "c", "June 2, 2015", 900), (7, None, "May 2, 2015", 10), (8, None, "May 2, 2016", 10)]
    found = {str(r["quarter"]): (r["pairs"], r["price_index"]) for r in market.repeat_sales_index(sales_of(spark, rows)).collect()}
    assert found == {"2015-01-01": (1, 100.0), "2015-04-01": (1, pytest.approx(110)), "2016-07-01": (1, None), "2016-10-01": (1, None)}
    assert market.repeat_sales_index(sales_of(spark, [])).collect() == []


def test_medians_and_ranks(spark):
    rows = [("a", 3), ("a", 1), ("a", None), ("a", 3), ("a", 8), (None, 5), ("empty", None), *[("big", i) for i in range(101)]]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    assert {tuple(r) for r in medians(df, ["g"], "v", "m").collect()} == {("a", 4, 3.0), (None, 1, 5.0), ("big", 101, 50.0)}
    ends = values_at_ranks(df, ["g"], "v", {"low": lambda n: n - n, "high": lambda n: n - 1})
    assert {tuple(r) for r in ends.collect()} == {("a", 4, 1, 8), (None, 1, 5, 5), ("big", 101, 0, 100)}
