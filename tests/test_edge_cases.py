"""Hand-built inputs for the semantics that are easy to get wrong."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillcast.functions.columns import SALES_EPOCH
from tillcast.operators import facts, staging
from tillcast.sources.raw import CALENDAR_SCHEMA, PRICES_SCHEMA, sales_wide_schema

D = dt.date.fromisoformat


def _wide(spark):
    rows = [("A_CA_1", "A", "D0", "C0", "CA_1", "CA", 3, 0, 5),
            ("B_TX_1", "B", "D1", "C1", "TX_1", "TX", None, 2, 1),
            ("C_NY_1", "C", "D1", "C1", "NY_1", "NY", 4, None, None)]
    return spark.createDataFrame(rows, sales_wide_schema(3))


def _calendar(spark):
    rows = [("2011-01-29", 11101, "Saturday", 1, 1, 2011, "d_1", "Fair", "Cultural", None, None,
             1, 0, 0),
            ("2011-01-30", 11101, "Sunday", 2, 1, 2011, "d_999", None, None, "Derby", "Sporting",
             0, 1, 0)]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def _prices(spark):
    return spark.createDataFrame([("CA_1", "A", 11101, 2.5), ("TX_1", "B", 11102, 4.0)],
                                 PRICES_SCHEMA)


def _weather(spark):
    payload = {"time": ["2011-01-29", "2011-01-30", "2011-01-31"],
               "temperature_2m_max": [15.5, None, 17.0], "precipitation_sum": [0.0, "1.25"]}
    return spark.createDataFrame([("e1", 1000, json.dumps(payload), "CA")],
                                 "_airbyte_ab_id string, _airbyte_emitted_at bigint, "
                                 "_airbyte_data string, feed_state string")


def test_features_from_the_four_examples(spark):
    cal = staging.stage_calendar(_calendar(spark))
    wx = staging.stage_weather(_weather(spark))
    assert wx.count() == 2
    fact = facts.daily_sales_fact(_wide(spark), cal, staging.stage_sell_prices(_prices(spark)),
                                  wx, epoch=SALES_EPOCH, n_days=3)
    feat = facts.demand_features(fact)
    got = {(r.item_id, r.day_id): (r.calendar_date, r.sales, r.sell_price, r.temperature_max,
                                   r.precipitation_sum, r.has_event, r.snap_applicable)
           for r in feat.collect()}
    want = {
        ("A", "d_1"): (D("2011-01-29"), 3.0, 2.5, 15.5, 0.0, 1, 1),
        ("A", "d_2"): (D("2011-01-30"), 0.0, 2.5, None, 1.25, 0, 0),
        ("A", "d_3"): (None, 5.0, None, None, None, 0, None),
        ("B", "d_2"): (D("2011-01-30"), 2.0, None, None, None, 0, 1),
        ("B", "d_3"): (None, 1.0, None, None, None, 0, None),
        ("C", "d_1"): (D("2011-01-29"), 4.0, None, None, None, 1, 0),
    }
    assert got == want
    assert feat.count() == 6


def test_window_fixture_counts_rows_and_keeps_series_apart(spark):
    rows = [("S1", "X", "CA_1", "CA", D(SALES_EPOCH) + dt.timedelta(days=i), float(i + 1))
            for i in range(30) if i != 2]
    rows += [("S2", "X", "CA_2", "CA", D(SALES_EPOCH) + dt.timedelta(days=i), 100.0)
             for i in range(10)]
    fact = spark.createDataFrame(rows, "sale_id string, item_id string, store_id string, "
                                       "state_id string, calendar_date date, sales double")
    for c in facts.FEATURE_COLUMNS[:20]:
        if c not in fact.columns:
            fact = fact.withColumn(c, F.lit(None).cast("string" if c.endswith("_id") or
                                                        c.startswith("event") else "double"))
    feat = {(r.store_id, r.sales): r for r in facts.demand_features(fact).collect()}
    # Day 3 is missing, so day 8 is only the 7th row: lag 7 is null there and
    # reaches day 1 on day 9.
    assert feat[("CA_1", 8.0)].sales_lag_7 is None
    assert feat[("CA_1", 9.0)].sales_lag_7 == 1.0
    assert feat[("CA_1", 1.0)].rolling_std_28d is None
    assert feat[("CA_1", 2.0)].rolling_avg_7d == pytest.approx(1.5)
    assert all(r.sales_lag_7 in (None, 100.0) for k, r in feat.items() if k[0] == "CA_2")


def test_window_values_on_consecutive_days(spark):
    rows = [("S", "X", "CA_1", "CA", D(SALES_EPOCH) + dt.timedelta(days=i), float(i + 1))
            for i in range(30)]
    fact = spark.createDataFrame(rows, "sale_id string, item_id string, store_id string, "
                                       "state_id string, calendar_date date, sales double")
    for c in facts.FEATURE_COLUMNS[:20]:
        if c not in fact.columns:
            fact = fact.withColumn(c, F.lit(None).cast("string" if c.endswith("_id") or
                                                        c.startswith("event") else "double"))
    by_day = {int(r.sales): r for r in facts.demand_features(fact).collect()}
    expect = {  # day: lag7, lag14, lag28, avg7, avg28, std28
        1: (None, None, None, 1.0, 1.0, None),
        2: (None, None, None, 1.5, 1.5, 0.707107),
        8: (1.0, None, None, 5.0, 4.5, 2.449490),
        15: (8.0, 1.0, None, 12.0, 8.0, 4.472136),
        29: (22.0, 15.0, 1.0, 26.0, 15.5, 8.225975),
    }
    for day, (l7, l14, l28, a7, a28, s28) in expect.items():
        r = by_day[day]
        assert (r.sales_lag_7, r.sales_lag_14, r.sales_lag_28) == (l7, l14, l28)
        assert r.rolling_avg_7d == pytest.approx(a7)
        assert r.rolling_avg_28d == pytest.approx(a28)
        assert (r.rolling_std_28d is None) if s28 is None else \
            r.rolling_std_28d == pytest.approx(s28, abs=1e-6)


@pytest.mark.parametrize("bad", ["x", "2011", "2011-13-01"])
def test_malformed_calendar_date_fails(spark, bad):
    raw = _calendar(spark).withColumn("date", F.lit(bad))
    with pytest.raises(Exception, match="malformed calendar date"):
        staging.stage_calendar(raw).collect()


def test_missing_day_column_fails_and_extra_is_ignored(spark):
    wide = _wide(spark)
    with pytest.raises(ValueError, match="d_3"):
        staging.unpivot_sales(wide.drop("d_3"), n_days=3)
    extra = wide.withColumn("d_4", F.lit(99))
    assert staging.unpivot_sales(extra, n_days=3).count() == 6
    shuffled = wide.select(*reversed(wide.columns))
    assert sorted(staging.unpivot_sales(shuffled, n_days=3).collect()) == \
        sorted(staging.unpivot_sales(wide, n_days=3).collect())


def test_weather_arrays_missing_or_empty_give_no_rows(spark):
    payloads = [{"time": ["2011-01-29"], "precipitation_sum": [1.0]},
                {"time": [], "temperature_2m_max": [], "precipitation_sum": []},
                {"time": ["2011-01-29", "2011-01-30"], "temperature_2m_max": ["3.5", 4],
                 "precipitation_sum": [None, 2]}]
    raw = spark.createDataFrame([(f"e{i}", i, json.dumps(p), "TX") for i, p in
                                 enumerate(payloads)],
                                "_airbyte_ab_id string, _airbyte_emitted_at bigint, "
                                "_airbyte_data string, feed_state string")
    rows = sorted(staging.stage_weather(raw).collect())
    assert [(r.weather_date, r.temperature_max, r.precipitation_sum) for r in rows] == [
        (D("2011-01-29"), 3.5, None), (D("2011-01-30"), 4.0, 2.0)]


def test_latest_weather_emission_wins(spark):
    def env(rid, at, temp):
        return (rid, at, json.dumps({"time": ["2012-05-01"], "temperature_2m_max": [temp],
                                     "precipitation_sum": [0.0]}), "WI")
    raw = spark.createDataFrame(
        [env("a", 1, 10.0), env("b", 5, None), env("b", 5, None), env("c", 3, 30.0)],
        "_airbyte_ab_id string, _airbyte_emitted_at bigint, _airbyte_data string, "
        "feed_state string")
    (row,) = staging.stage_weather_latest(raw).collect()
    assert (row.temperature_max, row.emitted_at) == (None, 5)
    assert staging.stage_weather(raw).count() == 4
