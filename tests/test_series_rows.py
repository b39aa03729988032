"""Forecasting from one row per series equals forecasting from one row per day."""

import datetime as dt

import numpy as np
import pytest

from tillcast.operators import facts
from tillcast.operators.forecast import models, prepare

FIRST = dt.date(2020, 1, 1)
N = 120


@pytest.fixture(scope="module")
def inputs(spark):
    ids = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
    rng = np.random.default_rng(3)
    cells = [[int(v) for v in rng.poisson(4, N)] for _ in range(4)]
    cells[1][:100] = [None] * 100
    cells[1][105] = None
    cells[3] = [None] * N
    # the second and third rows belong to one series, the last one has no sales at all
    keys = [("a", "s"), ("b", "s"), ("b", "s"), ("c", "s")]
    wide = spark.createDataFrame(
        [(f"{i}", item, "D", "C", store, "CA", *row)
         for i, ((item, store), row) in enumerate(zip(keys, cells))],
        ", ".join([f"{c} string" for c in ids] + [f"d_{i + 1} long" for i in range(N)]))
    calendar = spark.createDataFrame(
        [(FIRST + dt.timedelta(i), f"d_{i + 1}") for i in range(N) if i != 50],
        "calendar_date date, day_id string")
    epoch = FIRST.isoformat()
    return (facts.series_sales(wide, calendar, epoch, N).cache(),
            facts.dated_sales(wide, calendar, epoch, N).where("calendar_date IS NOT NULL").cache())


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_grid_frequency_and_last_week(inputs):
    packed, daily = inputs
    grid = prepare.regularize_series(daily)
    assert rows(models.regular_history(packed)) == rows(grid)
    assert rows(models.series_frequency(packed)) == rows(prepare.infer_frequency(daily))
    last_week = {(r.item_id, r.calendar_date): r.value for r in grid.collect()}
    for r in models.seasonal_naive_forecast(models.regular_history(packed)).collect():
        weeks = (r.horizon + 6) // 7
        assert r.forecast_value == last_week[r.item_id, r.forecast_date - dt.timedelta(7 * weeks)]


@pytest.mark.parametrize("step", [
    models.train_models, models.backtest_models, models.seasonality_tests,
    lambda sales: models.prepared_history(sales, "calendar_date", "adjusted", "step_delta"),
    lambda sales: models.forecast_window(sales, "2020-04-20", 5)])
def test_models_and_history(inputs, step):
    packed, daily = inputs
    got = rows(step(packed))
    assert got and got == rows(step(daily))
