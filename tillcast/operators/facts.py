"""The item x store x day fact, its demand features and the training frame.

Physical plan of :func:`daily_sales_fact`
-----------------------------------------
The logical definition is "unpivot the sales, then left-join calendar, weekly
price and state weather".  Executed literally, every long fact row would be
shuffled once for the price join and once more for the per-series windows of
:func:`demand_features`.  Instead:

1. prices are hash-partitioned by series and folded into one row per series:
   ``price_weeks`` (its retail weeks, sorted) and ``price_lists`` (the prices
   given for each of those weeks, so a repeated price key still multiplies
   fact rows exactly as a join would);
2. the *wide* sales rows (day cells packed in one array) are dealt out by
   ``(item_id, store_id)`` and joined to those rows - the only shuffle of sales,
   and it moves one compact row per series rather than one row per day;
3. cells are exploded after the join; the calendar (a small dimension, which
   Spark broadcasts by its own size limit) supplies date and week, and the week's price
   list is found with ``array_position`` (compiled code) and exploded with
   ``explode_outer``;
4. weather, also a small dimension, is joined on state and date.

The output stays hash-partitioned by ``(item_id, store_id)``, so the series
window in :func:`demand_features` runs without another exchange.  The long
fact is never shuffled.  A series holds at most one row per day times the
copies of its keys, so no partition can be dominated by one huge key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    HISTORY_DAYS, SALES_EPOCH, SERIES_KEYS, day_number, event_flag,
    snap_flag)
from tillcast.operators.staging import (
    STAGE_CALENDAR_SQL, STAGE_SELL_PRICES_SQL, STAGE_WEATHER_SQL, UNPIVOT_SALES_SQL,
    explode_cells, sales_cells)

FACT_COLUMNS = [
    "sale_id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "day_id", "sales",
    "calendar_date", "wm_yr_wk", "weekday", "wday", "month", "year",
    "event_name_1", "event_type_1", "event_name_2", "event_type_2",
    "snap_ca", "snap_tx", "snap_wi", "sell_price", "temperature_max", "precipitation_sum",
]

FEATURE_COLUMNS = [
    "sale_id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "calendar_date",
    "day_id", "sales", "sell_price", "temperature_max", "precipitation_sum",
    "event_name_1", "event_type_1", "snap_ca", "snap_tx", "snap_wi", "month", "year", "wday",
    "sales_lag_7", "sales_lag_14", "sales_lag_28", "rolling_avg_7d", "rolling_avg_28d",
    "rolling_std_28d", "has_event", "snap_applicable",
]

TRAINING_COLUMNS = ["calendar_date", "item_id", "store_id", "sales"]


#: Series rows that one task handles at most, on average: about a million fact rows.
SERIES_PER_TASK = 500


def series_partitions(spark: SparkSession, n_series: int) -> int:
    """Number of partitions for packed series rows: the session's own, or more for many
    series, so that a task's memory does not grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               -(-n_series // SERIES_PER_TASK))


def by_series(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal packed series rows out by series, before their days are exploded.

    The number of partitions is given, because the compact rows would otherwise be
    merged into few partitions and their days exploded in as few tasks.  By default the
    rows are counted for it (see :func:`series_partitions`).
    """
    if partitions is None:
        partitions = series_partitions(cells.sparkSession, cells.count())
    return cells.repartition(partitions, *SERIES_KEYS)


def keyed_calendar(calendar: DataFrame, epoch: str = SALES_EPOCH) -> DataFrame:
    """Staged calendar keyed by the day number computed from its date.

    The calendar's own ``day_id`` is ignored: a wrong label cannot misplace a
    day.
    """
    return (calendar.drop("day_id")
            .withColumn("day_num", day_number(F.col("calendar_date"), epoch))
            .where(F.col("day_num").isNotNull()))


def series_price_lists(prices: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (item_id, store_id) with its weeks and each week's prices.

    ``price_weeks`` is the sorted array of the series' distinct retail weeks
    and ``price_lists`` holds, at the same position, the list of price rows of
    that week (a null price is a row too).  With the ``partitions`` of :func:`by_series`
    the rows join packed sales without another shuffle.
    """
    keyed = prices.select("item_id", "store_id", "wm_yr_wk", "sell_price").repartition(
        *([partitions] if partitions else []), *SERIES_KEYS)
    weekly = keyed.groupBy(*SERIES_KEYS, "wm_yr_wk").agg(
        F.collect_list(F.struct("sell_price")).alias("prices"))
    series = weekly.groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("wm_yr_wk", "prices"))).alias("weeks"))
    return series.select(*SERIES_KEYS, F.col("weeks.wm_yr_wk").alias("price_weeks"),
                         F.col("weeks.prices").alias("price_lists"))


def daily_sales_fact(sales_wide: DataFrame, calendar: DataFrame, prices: DataFrame,
                     weather: DataFrame, epoch: str = SALES_EPOCH,
                     n_days: int = HISTORY_DAYS, n_series: int | None = None) -> DataFrame:
    """Item-store-day fact: unpivoted sales left-joined to calendar, price and weather.

    ``calendar``, ``prices`` and ``weather`` are the staged relations.  Keys
    compare exactly (case and blanks matter).  Every match gives a row, so a
    repeated price or weather key multiplies fact rows; an unmatched row keeps
    nulls in the joined columns.  ``n_series`` is the number of sales rows, if it is known;
    otherwise they are counted.  See the module docstring for the plan.
    """
    cells = sales_cells(sales_wide, n_days)
    partitions = series_partitions(cells.sparkSession,
                                   cells.count() if n_series is None else n_series)
    return fact_of_cells(by_series(cells, partitions), calendar,
                         series_price_lists(prices, partitions), weather, epoch)


def fact_of_cells(cells: DataFrame, calendar: DataFrame, price_lists: DataFrame,
                  weather: DataFrame, epoch: str = SALES_EPOCH, first_day: Column | None = None,
                  more: tuple[str, ...] = ()) -> DataFrame:
    """The fact over packed sales rows and :func:`series_price_lists`.

    ``cells`` may hold a part of each history that begins with ``first_day``; its columns
    named in ``more`` are carried along.
    """
    cal = keyed_calendar(calendar, epoch)
    long = explode_cells(cells.join(price_lists, list(SERIES_KEYS), "left"), first_day=first_day)
    dated = long.join(cal, "day_num", "left")
    slot = F.nullif(F.array_position("price_weeks", F.col("wm_yr_wk")), F.lit(0)).cast("int")
    keep = [c for c in dated.columns if c not in ("price_weeks", "price_lists")]
    with_list = dated.select(*keep, F.try_element_at("price_lists", slot).alias("price_list"))
    priced = with_list.select(
        "*", F.explode_outer("price_list.sell_price").alias("sell_price"))
    wx = weather.select(F.col("state_id").alias("w_state"), "weather_date",
                        "temperature_max", "precipitation_sum")
    full = priced.join(
        wx,
        (F.col("state_id") == F.col("w_state")) & (F.col("calendar_date") == F.col("weather_date")),
        "left")
    return full.select(
        F.col("id").alias("sale_id"), "item_id", "dept_id", "cat_id", "store_id", "state_id",
        F.concat(F.lit("d_"), F.col("day_num").cast("string")).alias("day_id"),
        *FACT_COLUMNS[7:], *more)


def dated_sales(sales_wide: DataFrame, calendar: DataFrame, epoch: str = SALES_EPOCH,
                n_days: int = HISTORY_DAYS) -> DataFrame:
    """``calendar_date, item_id, store_id, sales`` for every non-null sales cell.

    This is the forecasting input without the price and weather joins.  Those
    joins only repeat a fact row (with its sales unchanged) for every matching
    price or weather row, and every series and date gets the same repeat
    factor, so the per-date average the models use is exactly the one of
    :func:`training_frame` - at the cost of one broadcast join instead of the
    price shuffle.
    """
    long = explode_cells(by_series(sales_cells(sales_wide, n_days)), ["item_id", "store_id"])
    cal = keyed_calendar(calendar, epoch).select("day_num", "calendar_date")
    return long.join(cal, "day_num", "left").select(
        *TRAINING_COLUMNS)


def series_sales(sales_wide: DataFrame, calendar: DataFrame, epoch: str = SALES_EPOCH,
                 n_days: int = HISTORY_DAYS) -> DataFrame:
    """The sales of :func:`dated_sales` with one row per series, as forecasting reads them.

    ``days`` holds the date of each day cell as days since 1970-01-01, null where the
    calendar lacks it, and ``sales`` an array of day cells for each sales row of the series.
    Single days are neither shuffled nor sorted.
    """
    cells = by_series(sales_cells(sales_wide, n_days).select(*SERIES_KEYS, "cells"))
    first = F.unix_date(F.lit(epoch).cast("date")) - 1
    days = keyed_calendar(calendar, epoch).agg(F.collect_set("day_num").alias("known")).select(
        F.transform(F.sequence(F.lit(1), F.lit(n_days)),
                    lambda n: F.when(F.array_contains("known", n), n + first)).alias("days"))
    return cells.groupBy(*SERIES_KEYS).agg(F.collect_list("cells").alias("sales")).join(
        F.broadcast(days)).select(*SERIES_KEYS, "days", "sales")


def series_window() -> Window:
    """Rows of one series in date order (null dates first)."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.col("calendar_date").asc_nulls_first())


def demand_features(fact: DataFrame) -> DataFrame:
    """Lags, rolling statistics and calendar flags per fact row.

    A series is ``(item_id, store_id)`` in date order.  Lags are 7, 14 and 28
    *rows* back; the rolling mean and sample deviation cover this row and up
    to 6 or 27 rows before it.  Windows count rows, not days, and they include
    the current row - so used as predictors for the same day they leak the
    target.  ``has_event`` looks at the first event only; ``snap_applicable``
    is the benefit flag of the row's own state (0 for other states).  All six
    window columns share one partitioning and ordering, so Spark evaluates
    them in a single window operator.
    """
    return fact.select(*FEATURE_COLUMNS[:20], *feature_expressions())


def feature_expressions() -> list[Column]:
    """The last eight feature columns, computed from the fact's columns."""
    w = series_window()
    sales = F.col("sales")
    return [
        F.lag(sales, 7).over(w).alias("sales_lag_7"),
        F.lag(sales, 14).over(w).alias("sales_lag_14"),
        F.lag(sales, 28).over(w).alias("sales_lag_28"),
        F.avg(sales).over(w.rowsBetween(-6, 0)).alias("rolling_avg_7d"),
        F.avg(sales).over(w.rowsBetween(-27, 0)).alias("rolling_avg_28d"),
        F.stddev_samp(sales).over(w.rowsBetween(-27, 0)).alias("rolling_std_28d"),
        event_flag(F.col("event_name_1")).alias("has_event"),
        snap_flag(F.col("state_id"), {"CA": F.col("snap_ca"), "TX": F.col("snap_tx"),
                                      "WI": F.col("snap_wi")}).alias("snap_applicable"),
    ]


def training_frame(features: DataFrame) -> DataFrame:
    """Date, keys and sales of the feature rows with known sales.

    Rows with a null date are kept and rows repeated by the fact's joins stay
    repeated; the forecasting steps decide what to do with them.
    """
    return features.where(F.col("sales").isNotNull()).select(*TRAINING_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the fact
# and feature functions above.  Each constant computes what its name says.

DAILY_SALES_FACT_SQL = f"""
WITH s AS ({UNPIVOT_SALES_SQL}), c AS ({STAGE_CALENDAR_SQL}),
     p AS ({STAGE_SELL_PRICES_SQL}), w AS ({STAGE_WEATHER_SQL})
SELECT s.id AS sale_id, s.item_id, s.dept_id, s.cat_id, s.store_id, s.state_id,
       s.day AS day_id, s.sales, c.calendar_date, c.wm_yr_wk, c.weekday, c.wday, c.month,
       c.year, c.event_name_1, c.event_type_1, c.event_name_2, c.event_type_2,
       c.snap_ca, c.snap_tx, c.snap_wi, p.sell_price, w.temperature_max, w.precipitation_sum
FROM s
LEFT JOIN c ON s.day = 'd_' || CAST(date_diff('day', DATE '2011-01-29', c.calendar_date) + 1
                                    AS VARCHAR)
LEFT JOIN p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk
LEFT JOIN w ON w.state_id = s.state_id AND w.weather_date = c.calendar_date
"""

DEMAND_FEATURES_SQL = f"""
WITH f AS ({DAILY_SALES_FACT_SQL})
SELECT sale_id, item_id, dept_id, cat_id, store_id, state_id, calendar_date, day_id, sales,
       sell_price, temperature_max, precipitation_sum, event_name_1, event_type_1,
       snap_ca, snap_tx, snap_wi, month, year, wday,
       lag(sales, 7) OVER w AS sales_lag_7,
       lag(sales, 14) OVER w AS sales_lag_14,
       lag(sales, 28) OVER w AS sales_lag_28,
       avg(sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d,
       avg(sales) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_avg_28d,
       stddev_samp(sales) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
           AS rolling_std_28d,
       CAST(CASE WHEN event_name_1 IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS has_event,
       CAST(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx
                          WHEN 'WI' THEN snap_wi ELSE 0 END AS BIGINT) AS snap_applicable
FROM f
WINDOW w AS (PARTITION BY item_id, store_id ORDER BY calendar_date NULLS FIRST)
"""

TRAINING_FRAME_SQL = f"""
SELECT calendar_date, item_id, store_id, sales FROM ({DEMAND_FEATURES_SQL})
WHERE sales IS NOT NULL
"""
