"""Shifted distributions between one weekly load and the next.

A load's profile counts how often each value occurs, per store.  Profiles of parts of a load
add up, and comparing two loads needs their profiles only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import SALES_EPOCH
from tillcast.operators.facts import keyed_calendar
from tillcast.operators.staging import sales_cells

#: Distance from which a load counts as shifted, and what rounding may add to it.
LIMIT, SLACK = 0.1, 1e-9


def load_profiles(sales_wide: DataFrame, calendar: DataFrame, prices: DataFrame,
                  epoch: str = SALES_EPOCH) -> DataFrame:
    """``(measure, store_id, wm_yr_wk, value, n)`` of all shelf prices and sales cells.

    Null is a value of its own.  Repeated rows count each time; days that the calendar lacks
    belong to no load.
    """
    week = keyed_calendar(calendar, epoch).select("day_num", "wm_yr_wk")
    cells = sales_cells(sales_wide).select("store_id", F.posexplode("cells").alias("pos", "value"))
    daily = cells.groupBy("store_id", (F.col("pos") + 1).alias("day_num"), "value").agg(
        F.count("*").alias("n")).join(week, "day_num")
    counted = lambda df, measure, n: df.where("wm_yr_wk IS NOT NULL").groupBy(
        F.lit(measure).alias("measure"), "store_id", "wm_yr_wk", "value").agg(n.alias("n"))
    return counted(daily, "sales", F.sum("n")).union(counted(
        prices.withColumnRenamed("sell_price", "value"), "sell_price", F.count("*")))


def load_drift(profiles: DataFrame) -> DataFrame:
    """Each load of a store against its latest earlier one.

    ``distance`` is the largest difference between the two loads' shares of values up to any
    one value: 0 if neither has values, 1 if only one has.  NaN ranks above all numbers.
    """
    store = ["measure", "store_id"]
    load = [*store, "wm_yr_wk"]
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    totals = profiles.groupBy(*load).agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("n_values"),
        (F.sum("n") - F.coalesce(F.sum(known), F.lit(0))).alias("n_null"))
    order = Window.partitionBy(*store).orderBy("wm_yr_wk")
    totals = totals.select("*", F.lag("n_values").over(order).alias("before"),
                           F.lead("wm_yr_wk").over(order).alias("next"))

    values = profiles.where("value IS NOT NULL").join(totals.select(*load, "n_values", "next"), load)
    share = F.col("n") / F.col("n_values")
    both = values.select(*load, "value", share.alias("share")).union(
        values.where("next IS NOT NULL").select(*store, "next", "value", -share))
    steps = both.groupBy(*load, "value").agg(F.sum("share").alias("step"))
    apart = F.abs(F.sum("step").over(Window.partitionBy(*load).orderBy("value")))
    widest = steps.select(*load, apart.alias("apart")).groupBy(*load).agg(F.max("apart").alias("apart"))
    neither = (F.col("n_values") == 0) & (F.col("before") == 0)
    distance = F.when(neither, 0.0).when((F.col("n_values") == 0) | (F.col("before") == 0), 1.0).otherwise(
        F.col("apart"))
    return totals.where("before IS NOT NULL").join(widest, load, "left").select(
        *load, "n_values", "n_null", distance.alias("distance"),
        (distance > LIMIT + SLACK).alias("drifted"))
