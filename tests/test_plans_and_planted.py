"""Physical plans, and reports on planted series with known answers."""

import datetime as dt
import math

import pytest

from tillcast.operators import facts, reports, staging
from tillcast.operators.forecast import models
from tillcast.plans import jobs


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_days_are_not_shuffled_once_exploded(spark, small_dir, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    raw = jobs.raw_inputs(spark, small_dir)
    cal = staging.stage_calendar(raw.calendar_days)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
        if limit == "-1":  # prices too large to broadcast; the calendar still fits
            raw.sell_prices = raw.sell_prices.hint("merge")
        features = facts.demand_features(facts.daily_sales_fact(
            raw.sales_wide, cal, staging.stage_sell_prices(raw.sell_prices),
            staging.stage_weather(raw.weather_raw)))
        plan = features._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    explode = next(i for i, x in enumerate(lines) if "Generate posexplode" in x)
    assert not [x for x in lines[:explode] if "Exchange hashpartitioning" in x], plan[:3000]


def test_backtest_scores_the_right_days_after_a_gap(spark):
    first = dt.date(2020, 1, 1)
    error = {}
    for missing in (0, 3):
        days = [i for i in range(200) if not 200 - 28 - missing <= i < 200 - 28]
        rows = [("a", "s", first + dt.timedelta(i), 10.0 + 5 * i) for i in days]
        table = spark.createDataFrame(rows, "item_id string, store_id string, "
                                            "calendar_date date, sales double")
        error[missing] = models.backtest_models(table).first().mae
    # sales rise by 5 a day, so days compared out of place would add 15
    assert error[3] < error[0] + 5, error


def test_elasticity_returns_the_planted_slope(spark):
    n_days, weeks = 70, 10
    price = {w: 1.0 + 0.25 * (w % 4) for w in range(weeks)}
    cells = [round(1000 * price[d // 7] ** -1.5) * 1.0 for d in range(n_days)]
    row = ("i_s", "i", "D_1", "D", "s", "CA", cells)
    table = spark.createDataFrame([row, row], "id string, item_id string, dept_id string, "
                                  "cat_id string, store_id string, state_id string, cells array<double>")
    calendar = spark.createDataFrame([(d + 1, 100 + d // 7) for d in range(n_days)],
                                     "day_num int, wm_yr_wk long")
    prices = spark.createDataFrame([("s", "i", 100 + w, p) for w, p in price.items()] * 2,
                                   "store_id string, item_id string, wm_yr_wk long, sell_price double")
    weekly = reports.weekly_units_and_prices(table, calendar, prices)
    assert weekly.agg({"units": "sum"}).first()[0] == sum(cells)
    assert math.isclose(reports.price_elasticity(weekly).first().elasticity, -1.5, abs_tol=0.01)


def test_hierarchy_levels_add_up_to_the_total(spark):
    rows = [("CA", "CA_1", "P", "P_1", "x", 1, 2.0), ("CA", "CA_2", "P", "P_1", "x", 1, 3.0),
            (None, "NV_1", "Q", "Q_1", "y", 1, 4.0), ("", "NV_1", "Q", "Q_1", "y", 1, 1.0)]
    table = spark.createDataFrame(rows, "state_id string, store_id string, cat_id string, "
                                        "dept_id string, item_id string, day_num int, sales double")
    got = reports.hierarchy_daily_totals(table).collect()
    sums = {}
    for r in got:
        sums[r.level] = sums.get(r.level, 0) + r.units
    assert len(sums) == 12 and set(sums.values()) == {10.0}
    assert len({(r.level, r.key, r.calendar_date) for r in got}) == len(got)
