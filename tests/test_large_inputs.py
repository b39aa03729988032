"""Plans and inputs that matter once tables are large."""

import os
import re

from tillcast.operators import facts, prices, reports, staging
from tillcast.operators.forecast import scores
from tillcast.streaming import weather_feed


def test_price_dips_never_send_the_packed_sales_to_every_task(spark, small_dir):
    def table(name):
        return spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))

    lift = prices.promotion_lift(
        facts.by_series(staging.sales_cells(table("sales_wide"))),
        facts.keyed_calendar(staging.stage_calendar(table("calendar_days"))),
        staging.stage_sell_prices(table("sell_prices")))
    plan = lift._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "item_id" in line]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]


def test_feed_files_may_lie_in_a_folder(spark, tmp_path):
    # A record made up for the test.
    record = ("a1", 5, '{"time": ["2020-01-01"], "temperature_2m_max": [3.5], '
                       '"precipitation_sum": [0]}', "CA")
    spark.createDataFrame([record], weather_feed.WEATHER_RAW_SCHEMA).write.parquet(
        str(tmp_path / "in" / "weather_raw.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "in" / "other.parquet"))
    got = weather_feed.upsert_weather_revisions(
        spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c"),
        file_pattern="weather_raw*")
    assert [(r.state_id, str(r.weather_date), r.temperature_max, r.precipitation_sum,
             r.emitted_at) for r in got.collect()] == [("CA", "2020-01-01", 3.5, 0.0, 5)]


def test_hierarchy_of_packed_rows_equals_that_of_single_days(spark):
    cells = spark.createDataFrame(
        [("CA", "CA_1", "P", "P_1", "x", [1.0, None, 0.0]), (None, "CA_1", "P", "P_1", "x", [2.0, None, 3.0]),
         ("CA", "CA_2", "Q", "Q_1", "y", [None, None, 5.5]), ("CA", "CA_1", "P", "P_1", "x", [1.0, None, 0.0])],
        "state_id string, store_id string, cat_id string, dept_id string, item_id string, "
        "cells array<double>").repartition(3)
    packed = reports.hierarchy_daily_totals(cells)
    days = reports.hierarchy_daily_totals(staging.explode_cells(cells))
    assert sorted(packed.collect()) == sorted(days.collect())
    assert "posexplode" not in reports.hierarchy_cells(cells)._jdf.queryExecution().toString()


def test_forecast_scores_never_shuffle_single_days(spark):
    cells = spark.createDataFrame(
        [("x_CA_1", "x", "P_1", "P", "CA_1", "CA", [1.0, 2.0] * 35)],
        "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, "
        "cells array<double>")
    score = scores.hierarchy_forecast_score(
        cells, spark.createDataFrame([(40, 6)], "day_num int, wm_yr_wk long"),
        spark.createDataFrame([("CA_1", "x", 6, 2.0)],
                              "store_id string, item_id string, wm_yr_wk long, sell_price double"),
        spark.sql("SELECT 'x' AS item_id, 'CA_1' AS store_id, DATE '2020-03-01' AS calendar_date, "
                  "1.0D AS forecast_value"), n_days=70, epoch="2020-01-01")
    shuffles = re.findall(r"hashpartitioning\((.*)", score._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not [keys for keys in shuffles if re.search(r"\bday#", keys)]


def test_weekly_units_shuffle_packed_sales_once(spark):
    cells = spark.createDataFrame(
        [("x_CA_1", "x", "CA_1", "P_1", [1.0, 2.0])] * 2 + [("y_CA_1", "y", "CA_1", "P_1", [5.0, None])],
        "id string, item_id string, store_id string, dept_id string, cells array<double>")
    weekly = reports.weekly_units_and_prices(
        facts.by_series(cells), spark.createDataFrame([(1, 6), (2, 6)], "day_num int, wm_yr_wk long"),
        spark.createDataFrame([("CA_1", "x", 6, 2.0)],
                              "store_id string, item_id string, wm_yr_wk long, sell_price double"))
    assert {(r.item_id, r.units, r.min_price) for r in weekly.collect()} == {("x", 3.0, 2.0), ("y", 5.0, None)}
    plan = weekly._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_id" in plan and "hashpartitioning(id" not in plan


def test_day_cells_are_packed_once(spark):
    wide = spark.createDataFrame(
        [("a", "i", "d", "c", "s", "CA", 1, None), ("b", "j", "d", "c", "s", "CA", None, None)],
        "id string, item_id string, dept_id string, cat_id string, store_id string, "
        "state_id string, d_1 long, d_2 long")
    long = staging.unpivot_sales(wide, 2)
    assert long._jdf.queryExecution().optimizedPlan().toString().count("array(cast(d_1") == 1
    assert [(r.id, r.day, r.sales) for r in long.collect()] == [("a", "d_1", 1.0)]


def test_more_series_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "SERIES_PER_TASK", 5)
    cells = spark.range(100).selectExpr("concat('i', id) AS item_id", "'s' AS store_id",
                                        "array(1D) AS cells")
    assert facts.by_series(cells).rdd.getNumPartitions() == 20
    assert facts.by_series(cells.limit(10)).rdd.getNumPartitions() == 8
