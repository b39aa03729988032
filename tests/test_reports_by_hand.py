"""Reports over a few fact rows, against values worked out by hand."""

import datetime as dt
import math

import pytest

from tillcast.operators import reports

FACT = ("item_id string, dept_id string, store_id string, state_id string, day_id string, "
        "calendar_date date, sales double, sell_price double, temperature_max double, "
        "precipitation_sum double")
DAY = [dt.date(2020, 1, d) for d in range(1, 5)]


def row(item="a", state="CA", day=0, sales=1.0, price=None, temp=None, rain=None, dept="D", store="S"):
    date = None if day is None else DAY[day]
    return item, dept, store, state, None if day is None else f"d_{day + 1}", date, sales, price, temp, rain


def test_product_performance(spark):
    fact = spark.createDataFrame([
        row(sales=2.0, price=3.0), row(sales=2.0, price=3.0),  # a repeated row counts twice
        row(day=1, sales=5.0), row(item="a ", sales=4.0, price=0.5, store="T"),
        row(item=None, dept=None, sales=0.0, price=9.0)], FACT)
    got = {(r.level, r.key): (r.units, r.mean_daily, r.revenue)
           for r in reports.product_performance(fact).collect()}
    assert got == {
        ("item", "a"): (9, 3, 12), ("item", "a "): (4, 4, 2), ("item", None): (0, 0, 0),
        ("dept", "D"): (13, 3.25, 14), ("dept", None): (0, 0, 0),
        ("store", "S"): (9, 2.25, 12), ("store", "T"): (4, 4, 2)}


def test_weather_correlation(spark):
    fact = spark.createDataFrame([
        # CA sells 1 + 2, 4 and 8 units on days of 10, 20 and 30 degrees, with constant rain
        row(sales=1.0, temp=9.0, rain=1.0), row(item="b", sales=2.0, temp=11.0, rain=1.0),
        row(day=1, sales=4.0, temp=20.0, rain=1.0), row(day=2, sales=8.0, temp=30.0),
        row(day=3, sales=99.0), row(day=None, sales=99.0, temp=0.0), row(state=None, temp=0.0),
        row(state="TX", temp=5.0), row(state="NY")], FACT)
    got = {r.state_id: (r.n_temp, r.r_temp, r.n_precip, r.r_precip)
           for r in reports.weather_correlation(fact).collect()}
    # units 3, 4, 8 lie -2, -1, 3 from their mean; temperatures -10, 0, 10
    assert got.pop("CA") == (3, pytest.approx(50 / math.sqrt(14 * 200)), 2, None)
    assert got == {"TX": (1, None, 0, None), "NY": (0, None, 0, None)}
