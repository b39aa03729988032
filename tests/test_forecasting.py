"""Forecast preparation, fitting and prediction on planted series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators.forecast import models, prepare

START = dt.date(2015, 1, 1)


def _frame(spark, series: dict, start=START, step=1):
    rows = [(item, "S_1", start + dt.timedelta(days=i * step), float(v))
            for item, values in series.items() for i, v in enumerate(values)
            if v is not None]
    return spark.createDataFrame(rows, "item_id string, store_id string, calendar_date date, "
                                       "sales double")


def test_regularize_averages_and_interpolates(spark):
    rows = [("I", "S", START, 1.0), ("I", "S", START, 3.0),
            ("I", "S", START + dt.timedelta(days=3), 8.0)]
    df = spark.createDataFrame(rows, "item_id string, store_id string, calendar_date date, "
                                     "sales double")
    got = sorted((r.calendar_date, r.value, r.imputed)
                 for r in prepare.regularize_series(df).collect())
    assert [(v, imp) for _, v, imp in got] == [(2.0, False), (4.0, True), (6.0, True),
                                              (8.0, False)]


def test_frequency_classes(spark):
    df = _frame(spark, {"D": [1] * 20}).unionByName(_frame(spark, {"W": [1] * 20}, step=7))
    months = [("M", "S_1", dt.date(2015 + i // 12, i % 12 + 1, 1), 1.0) for i in range(24)]
    df = df.unionByName(spark.createDataFrame(months, df.schema))
    got = {r.item_id: (r.frequency, r.n_dates) for r in prepare.infer_frequency(df).collect()}
    assert got == {"D": ("daily", 20), "W": ("weekly", 20), "M": ("monthly", 24)}


def test_spike_is_flagged_and_sparse_sales_survive(spark):
    rng = np.random.default_rng(3)
    noise = list(10 + rng.normal(size=200))
    noise[100] += 50
    sparse = [float(rng.integers(1, 4)) if rng.random() < 0.2 else 0.0 for _ in range(200)]
    reg = prepare.regularize_series(_frame(spark, {"N": noise, "Z": sparse}))
    out = prepare.clean_spikes(reg).collect()
    spikes = [(r.item_id, (r.calendar_date - START).days) for r in out if r.spike]
    assert ("N", 100) in spikes
    assert not [s for s in spikes if s[0] == "Z"]


def test_step_is_found_at_its_date(spark):
    rng = np.random.default_rng(5)
    values = list(rng.normal(size=200) + np.where(np.arange(200) >= 100, 20.0, 0.0))
    reg = prepare.regularize_series(_frame(spark, {"S": values}))
    out = prepare.adjust_steps(prepare.clean_spikes(reg)).collect()
    steps = [(r.calendar_date - START).days for r in out if r.step]
    assert steps == [100]
    before = [r.adjusted for r in out if (r.calendar_date - START).days < 100]
    assert abs(np.mean(before) - 20) < 1


def test_weekly_cycle_is_detected_and_components_add_up(spark):
    rng = np.random.default_rng(7)
    n = 400
    values = list(50 + 0.05 * np.arange(n) + 8 * np.sin(2 * np.pi * np.arange(n) / 7)
                  + rng.normal(size=n))
    reg = prepare.regularize_series(_frame(spark, {"W": values}))
    stepped = prepare.adjust_steps(prepare.clean_spikes(reg), keep_value=True)
    season = prepare.detect_seasonality(stepped)
    flags = {r.period: r.seasonal for r in season.collect()}
    assert flags == {7: True, 365: False}
    parts = prepare.decompose_series(stepped, season).collect()
    for r in parts:
        total = r.trend + r.seasonal_7 + r.seasonal_365 + r.spike + r.step + r.residual
        assert total == pytest.approx(r.value, abs=1e-9)


def test_fallbacks_forecast_the_mean_without_nan(spark):
    df = _frame(spark, {"ZERO": [0] * 60, "FIVE": [5] * 60, "ONE": [7]})
    reg = prepare.regularize_series(df)
    observed = reg.select("item_id", "store_id", "calendar_date", F.col("value").alias("sales"))
    fitted = models.fit_models(models.prepare_history(reg), prepare.infer_frequency(observed))
    status = {r.item_id: r.status for r in fitted.collect()}
    assert status == {"ZERO": "constant", "FIVE": "constant", "ONE": "too_short"}
    fc = models.forecast_models(fitted).collect()
    assert len(fc) == 3 * 28
    for r in fc:
        assert all(math.isfinite(v) for v in (r.forecast_value, r.prediction_interval_lower_bound,
                                               r.prediction_interval_upper_bound))
    flat = {r.item_id: r.forecast_value for r in fc}
    assert flat == {"ZERO": 0.0, "FIVE": 5.0, "ONE": 7.0}


def test_forecasts_are_sorted_bounded_and_start_after_last_date(spark):
    rng = np.random.default_rng(13)
    series = {f"I{i}": list(20 + rng.normal(size=300).cumsum() * 0.1) for i in range(4)}
    reg = prepare.regularize_series(_frame(spark, series))
    observed = reg.select("item_id", "store_id", "calendar_date", F.col("value").alias("sales"))
    fitted = models.fit_models(models.prepare_history(reg), prepare.infer_frequency(observed))
    rows = models.forecast_models(fitted).collect()
    keys = [(r.item_id, r.store_id, r.forecast_timestamp) for r in rows]
    assert keys == sorted(keys) and len(rows) == 4 * 28
    last = START + dt.timedelta(days=299)
    first_ts = min(r.forecast_timestamp for r in rows)
    assert first_ts.date() == last + dt.timedelta(days=1) and first_ts.hour == 0
    assert all(r.prediction_interval_lower_bound <= r.forecast_value
               <= r.prediction_interval_upper_bound for r in rows)


def test_backtest_on_gaussian_series(spark):
    rng = np.random.default_rng(17)
    series = {}
    for i in range(200):
        e = rng.normal(size=240)
        y = np.zeros(240)
        for t in range(1, 240):
            y[t] = 0.5 * y[t - 1] + e[t]
        series[f"G{i:03d}"] = list(10 + y)
    df = _frame(spark, series)
    rows = {r.item_id: r for r in models.backtest_models(df).collect()}
    assert len(rows) == 200 and all(r.n_test == 28 for r in rows.values())
    coverage = np.mean([r.coverage for r in rows.values()])
    assert 0.85 <= coverage <= 0.95
    assert np.mean([r.mae for r in rows.values()]) < np.mean([r.naive_mae for r in rows.values()])
    # Brute force for one series: MASE scale is the mean absolute 7-day difference
    # of the earlier days, and the naive forecast repeats the last earlier week.
    y = np.array(series["G000"])
    train, test = y[:-28], y[-28:]
    naive = np.array([train[-7:][h % 7] for h in range(28)])
    r = rows["G000"]
    assert r.naive_mae == pytest.approx(np.mean(np.abs(naive - test)))
    assert r.mase == pytest.approx(r.mae / np.mean(np.abs(train[7:] - train[:-7])))
