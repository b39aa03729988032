"""Corrections, drift and range summaries with values worked out by hand; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.functions.columns import date_of_day
from tillcast.operators import corrections, drift, summaries
from tillcast.operators.staging import SALES_ID_COLUMNS

NAN = float("nan")


def wide(spark, rows, days):
    ids = ", ".join(f"{c} string" for c in SALES_ID_COLUMNS)
    cells = ", ".join(f"d_{i}" + " long" for i in range(1, days + 1))
    return spark.createDataFrame([(i, "a", "D_1", "D", s, "CA", *cells[:days]) for i, s, cells in rows],
                                 f"{ids}, {cells}")


def deliveries():
    old = [0] * 60
    return [("same", "s", old), ("fixed", "s", old), ("gone", "s", [1, None] + [2] * 58), ("same", "s", old)], [
        ("same", "s", old + [7]), ("fixed", "s", old[:29] + [5, None] + old[31:] + [3]),
        ("fixed", "s", old[:29] + [5, None] + old[31:] + [3]), ("new", "s", [None] * 59 + [4, 4]),
        ("later", "s", [None] * 60 + [9])]


def test_corrections_between_deliveries(spark, tmp_path):
    old, new = deliveries()
    root = str(tmp_path / "sales")
    assert corrections.keep_delivery(spark, wide(spark, old, 60), root).count() == 0
    got = {tuple(r) for r in corrections.keep_delivery(
        spark, wide(spark, new, 61).select(*reversed(wide(spark, new, 61).columns)), root).collect()}
    first = dt.date(2011, 1, 29)
    assert got == {
        ("fixed", "corrected", 2, first + dt.timedelta(29), 0.0, 5.0),
        ("gone", "removed", 59, first, 117.0, 0.0),
        ("new", "added", 1, first + dt.timedelta(59), 0.0, 4.0), ("later", "added", 0, None, 0.0, 0.0)}
    assert corrections.keep_delivery(spark, wide(spark, new, 61), root).count() == 0
    back = {(r.id, r.change, r.old_units, r.new_units) for r in corrections.keep_delivery(
        spark, wide(spark, old, 60), root).collect()}
    swap = {"added": "removed", "removed": "added", "corrected": "corrected"}
    assert back == {(i, swap[c], b, a) for i, c, _, _, a, b in got}


def test_drift_of_loads(spark):
    rows = [("price", "s", 1, 1.0, 3), ("price", "s", 1, 2.0, 1), ("price", "s", 2, 1.0, 1),
            ("price", "s", 2, 2.0, 1), ("price", "s", 2, None, 5), ("price", "s", 4, None, 2),
            ("price", "s", 5, None, 1), ("price", "s", 6, NAN, 1), ("price", "s", 7, 9.0, 9),
            ("price", "s", 7, NAN, 1), ("price", "t", 3, 1.0, 1)]
    df = spark.createDataFrame(rows, "measure string, store_id string, wm_yr_wk long, value double, n long")
    got = {(r.wm_yr_wk, r.n_values, r.n_null, round(r.distance, 9), r.drifted)
           for r in drift.load_drift(df).collect()}
    assert got == {(2, 2, 5, 0.25, True), (4, 0, 2, 1.0, True), (5, 0, 1, 0.0, False),
                   (6, 1, 0, 1.0, True), (7, 10, 0, 0.9, True)}
    assert drift.load_drift(df.limit(0)).count() == 0


def test_profiles_count_every_cell(spark):
    sales = wide(spark, [("x", "s", [1, None, 1] + [0] * 1910), ("x", "s", [1, 2, 3] + [0] * 1910)], 1913)
    calendar = spark.range(1, 4).where("id != 2").select(
        date_of_day(F.col("id")).alias("calendar_date"), F.lit(11101).cast("long").alias("wm_yr_wk"),
        F.lit("d").alias("day_id"))
    prices = spark.createDataFrame([("s", "a", 11101, None), ("s", "a", 11101, None)],
                                   "store_id string, item_id string, wm_yr_wk long, sell_price double")
    got = {tuple(r) for r in drift.load_profiles(sales, calendar, prices).collect()}
    assert got == {("sales", "s", 11101, 1.0, 3), ("sales", "s", 11101, 3.0, 1),
                   ("sell_price", "s", 11101, None, 2)}


def test_ranges_from_daily_summaries(spark):
    day = lambda m, d: dt.date(2012, m, d)
    rows = [("CA", day(1, 5), "a", "1", 2.0), ("CA", day(1, 5), "a", "1", 2.0), ("CA", day(1, 9), "b", "1", 0.0),
            ("CA", day(3, 1), "b", "1", 1.0), ("CA", day(3, 1), "a", "1", 1.0), ("CA", None, "z", "1", 50.0),
            (None, day(2, 1), "a", "1", 0.0)]
    fact = spark.createDataFrame(rows, "state_id string, calendar_date date, item_id string, "
                                       "store_id string, sales double")
    stored = summaries.daily_summaries(fact)
    got = {tuple(r) for r in summaries.month_range_kpis(stored).collect()}
    a, b, c = day(1, 1), day(2, 1), day(3, 1)
    assert got == {("CA", a, a, 4.0, 1.0), ("CA", a, c, 6.0, 2.0), ("CA", c, c, 2.0, 2.0), (None, b, b, 0.0, 0.0)}
    days = {tuple(r) for r in summaries.range_kpis(stored, "2012-01-06", "2012-03-01").collect()}
    assert days == {("CA", 2.0, 2.0), (None, 0.0, 0.0)}


def test_ranges_that_begin_without_sales(spark):
    rows = [("CA", dt.date(2012, m, 1), "a", "1", units) for m, units in ((1, 0.0), (2, 3.0), (3, 0.0))]
    fact = spark.createDataFrame(rows, "state_id string, calendar_date date, item_id string, "
                                       "store_id string, sales double")
    got = {(r.first_month.month, r.last_month.month): r.active_series
           for r in summaries.month_range_kpis(summaries.daily_summaries(fact)).collect()}
    assert got == {(1, 1): 0.0, (1, 2): 1.0, (1, 3): 1.0, (2, 2): 1.0, (2, 3): 1.0, (3, 3): 0.0}


def test_estimates_stay_close(spark):
    fact = spark.range(30_000).selectExpr(
        "'CA' AS state_id", "date_add(DATE '2012-01-01', CAST(id % 90 AS INT)) AS calendar_date",
        "CAST(id % 20000 AS STRING) AS item_id", "'1' AS store_id", "1.0D AS sales")
    rows = summaries.month_range_kpis(summaries.daily_summaries(fact)).collect()
    exact = {(a, b): fact.where(F.trunc("calendar_date", "month").between(F.lit(a), F.lit(b)))
             .select("item_id").distinct().count() for a, b in {(r.first_month, r.last_month) for r in rows}}
    assert all(r.active_series == pytest.approx(exact[r.first_month, r.last_month], rel=0.05) for r in rows)
