"""Forecast scores and the shared demand model on small series with known answers."""

import datetime as dt
import math

import numpy as np
import pytest

from tillcast.operators.forecast import models, scores
from tillcast.plans import jobs

FIRST = dt.date(2020, 1, 1)
SALES = "item_id string, store_id string, calendar_date date, sales double"


def test_backtest_ignores_held_out_values_across_a_gap(spark):
    def scored(held_out):
        days = [i for i in range(200) if not 165 <= i < 172]
        rows = [("a", "s", FIRST + dt.timedelta(i), held_out if i >= 172 else 10.0 + i % 7)
                for i in days]
        return models.backtest_models(spark.createDataFrame(rows, SALES)).first()

    # the last week on record is days 158 to 164, whatever is sold later
    week = np.array([10.0 + (158 + (d - 165) % 7) % 7 for d in range(172, 200)])
    for held_out in (0.0, 500.0):
        row = scored(held_out)
        assert row.actual_units == 28 * held_out
        assert math.isclose(row.naive_mae, np.mean(np.abs(week - held_out)))


def test_accuracy_adds_up_errors_per_department_and_store(spark):
    tests = spark.createDataFrame(
        [("a", "s", 28, 100.0, 1.0, 2.0), ("b", "s", 28, 40.0, 0.5, 0.5), ("c", "s", 28, 0.0, 1.0, 1.0)],
        "item_id string, store_id string, n_test long, actual_units double, mae double, naive_mae double")
    sales = spark.createDataFrame([("a", "s", "P"), ("b", "s", "P"), ("c", "s", "P"), ("c", "s", "Q")],
                                  "item_id string, store_id string, dept_id string")
    got = {r.dept_id: r for r in models.forecast_accuracy(tests, sales).collect()}
    assert got["P"].n_series == 2 and got["P"].actual_units == 140
    assert got["P"].wape == pytest.approx(42 / 140)
    assert got["P"].naive_wape == pytest.approx(70 / 140)
    assert got["unknown"].wape is None and got["unknown"].naive_wape is None


def test_hierarchy_score_matches_a_direct_calculation(spark):
    n_days, horizon = 70, 28
    start = n_days - horizon
    rng = np.random.default_rng(3)
    sales = {(i, s): rng.poisson(3, n_days).astype(float) for i in "ab" for s in ("CA_1", "TX_1")}
    sales["a", "CA_1"][:9] = 0
    ahead = {k: rng.uniform(0, 6, horizon) for k in sales}
    price = {"a": 2.0, "b": 5.0}
    rows = [(f"{i}_{s}", i, "D_1", "D", s, s[:2],
             [None if i == "b" and d == 20 else float(v) for d, v in enumerate(cells)])
            for (i, s), cells in sales.items()]
    for s in ("CA_1", "TX_1"):
        sales["b", s][20] = 0
    table = spark.createDataFrame(rows + rows[:1], "id string, item_id string, dept_id string, "
                                  "cat_id string, store_id string, state_id string, cells array<double>")
    calendar = spark.createDataFrame([(d + 1, d // 7) for d in range(n_days)],
                                     "day_num int, wm_yr_wk long")
    prices = spark.createDataFrame(
        [(s, i, w, p + extra) for i, p in price.items() for s in ("CA_1", "TX_1")
         for w in range(10) for extra in (0.0, 1.0)],
        "store_id string, item_id string, wm_yr_wk long, sell_price double")
    forecasts = spark.createDataFrame(
        [(i, s, FIRST + dt.timedelta(start + h), float(v)) for (i, s), f in ahead.items()
         for h, v in enumerate(f)],
        "item_id string, store_id string, calendar_date date, forecast_value double")
    got = {r.level: r for r in scores.hierarchy_forecast_score(
        table, calendar, prices, forecasts, horizon, n_days, FIRST.isoformat()).collect()}

    def score(groups):
        parts = []
        for members in groups:
            x = sum(sales[m] for m in members)
            first = np.flatnonzero(x[:start] > 0)[0]
            scale = np.mean(np.diff(x[first:start]) ** 2)
            weight = sum(price[m[0]] * sales[m][start - horizon:start].sum() for m in members)
            naive = np.tile(x[start - 7:start], 4)
            parts.append([weight] + [weight * np.sqrt(np.mean((f - x[start:]) ** 2) / scale)
                                     for f in (sum(ahead[m] for m in members), naive)])
        weight, model, naive = np.sum(parts, axis=0)
        return len(groups), model / weight, naive / weight

    for level, groups in {"total": [list(sales)], "item_store": [[m] for m in sales],
                          "item": [[m for m in sales if m[0] == i] for i in "ab"]}.items():
        r = got[level]
        assert (r.n_keys, r.score, r.naive_score) == pytest.approx(score(groups)), level
    assert len(got) == 12


def test_dashboard_tables_agree_with_each_other_and_with_the_forecasts(spark, small_dir):
    pages = {r.table_name: r.n_rows for r in jobs.publish_dashboard(spark, small_dir).collect()}
    root = jobs.output_dir(spark, small_dir, "dashboard")
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in pages}
    assert len(pages) == 7 and all(tables[n].count() == rows for n, rows in pages.items())
    total = tables["sales_kpis"].first().total_units
    dated = "calendar_date IS NOT NULL"
    for name, column, rows in [("sales_trend", "units", "true"), ("daily_sales_by_state", "units", dated),
                               ("feature_trends", "sum_sales", dated),
                               ("actuals_with_forecast", "units", "kind = 'actual'")]:
        assert tables[name].where(rows).agg({column: "sum"}).first()[0] == pytest.approx(total), name
    ahead = tables["actuals_with_forecast"].where("kind = 'forecast'").agg({"units": "sum"}).first()[0]
    stored = jobs.generate_forecasts(spark, small_dir).agg({"forecast_value": "sum"}).first()[0]
    assert ahead == pytest.approx(stored)
    assert tables["product_performance"].count() == jobs.product_performance(spark, small_dir).count()
