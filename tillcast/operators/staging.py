"""Staging: typed, reshaped versions of the raw inputs.

* :func:`stage_calendar`     typed calendar, one row per day
* :func:`stage_sell_prices`  typed weekly prices, one row per input row
* :func:`sales_cells`        wide sales with the day columns packed in one array
* :func:`unpivot_sales`      one row per series and day with a value
* :func:`stage_weather`      one row per state and day from the weather envelopes
* :func:`stage_weather_latest`  one row per state and day, latest emission wins
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.columns import HISTORY_DAYS, strict_date
from tillcast.sources.raw import SALES_ID_COLUMNS

CALENDAR_COLUMNS = [
    "calendar_date", "wm_yr_wk", "weekday", "wday", "month", "year", "day_id",
    "event_name_1", "event_type_1", "event_name_2", "event_type_2",
    "snap_ca", "snap_tx", "snap_wi",
]

WEATHER_COLUMNS = ["state_id", "weather_date", "temperature_max", "precipitation_sum"]

# The three parallel arrays read from the top level of each weather payload.
_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.StringType())),
    T.StructField("precipitation_sum", T.ArrayType(T.StringType())),
])


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Typed calendar.

    ``date`` is parsed strictly as ``yyyy-MM-dd`` (anything else fails the
    job) and renamed ``calendar_date``; ``d`` becomes ``day_id``; whole-number
    columns become bigint and the benefit flags are lower-cased.  Text columns
    are copied unchanged.
    """
    c = F.col
    return raw.select(
        strict_date(c("date").cast("string"), what="calendar date").alias("calendar_date"),
        c("wm_yr_wk").cast("long").alias("wm_yr_wk"),
        c("weekday").cast("string").alias("weekday"),
        c("wday").cast("long").alias("wday"),
        c("month").cast("long").alias("month"),
        c("year").cast("long").alias("year"),
        c("d").cast("string").alias("day_id"),
        c("event_name_1").cast("string").alias("event_name_1"),
        c("event_type_1").cast("string").alias("event_type_1"),
        c("event_name_2").cast("string").alias("event_name_2"),
        c("event_type_2").cast("string").alias("event_type_2"),
        c("snap_CA").cast("long").alias("snap_ca"),
        c("snap_TX").cast("long").alias("snap_tx"),
        c("snap_WI").cast("long").alias("snap_wi"),
    )


def stage_sell_prices(raw: DataFrame) -> DataFrame:
    """Typed weekly prices; every input row is kept, repeated keys included."""
    c = F.col
    return raw.select(
        c("store_id").cast("string").alias("store_id"),
        c("item_id").cast("string").alias("item_id"),
        c("wm_yr_wk").cast("long").alias("wm_yr_wk"),
        c("sell_price").cast("double").alias("sell_price"),
    )


def day_columns(n_days: int = HISTORY_DAYS) -> list[str]:
    return [f"d_{i}" for i in range(1, n_days + 1)]


def sales_cells(wide: DataFrame, n_days: int = HISTORY_DAYS) -> DataFrame:
    """The six id columns plus ``cells``: days d_1..d_n as one double array.

    Columns are looked up by name, so their order in the input does not matter;
    columns past d_n are ignored and a missing one fails with a clear error.
    Position i of ``cells`` (0-based) is day d_(i+1).
    """
    present = set(wide.columns)
    missing = [c for c in SALES_ID_COLUMNS + day_columns(n_days) if c not in present]
    if missing:
        shown = ", ".join(missing[:10]) + (" ..." if len(missing) > 10 else "")
        raise ValueError(f"wide sales table lacks {len(missing)} required columns: {shown}")
    # One SQL expression for the whole array: building thousands of Column
    # objects one by one from Python costs seconds before Spark does any work.
    cells = "array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in day_columns(n_days)) + ")"
    return wide.select(
        *[F.col(c).cast("string").alias(c) for c in SALES_ID_COLUMNS],
        F.expr(cells).alias("cells"),
    )


def explode_cells(cells: DataFrame, keep: list[str] | None = None,
                  first_day: Column | None = None) -> DataFrame:
    """One row per non-null cell with ``day_num`` and ``sales``.

    The first cell is day 1, or ``first_day`` where ``cells`` holds a part of the history.
    """
    # The outer form: for the plain one Spark would build each array once more, before it,
    # to leave out empty ones.
    first_day = F.lit(1) if first_day is None else first_day
    keep = keep if keep is not None else [c for c in cells.columns if c != "cells"]
    return (cells.select(*keep, first_day.alias("_first"),
                         F.posexplode_outer("cells").alias("pos", "sales"))
            .where(F.col("sales").isNotNull())
            .select(*keep, (F.col("pos") + F.col("_first")).alias("day_num"), "sales"))


def unpivot_sales(wide: DataFrame, n_days: int = HISTORY_DAYS) -> DataFrame:
    """One row per series and day with a non-null value.

    Zeros are kept and null cells give no row, so per input row the sum of
    ``sales`` equals the sum of its day cells.
    """
    long = explode_cells(sales_cells(wide, n_days), SALES_ID_COLUMNS)
    return long.select(*SALES_ID_COLUMNS,
                       F.concat(F.lit("d_"), F.col("day_num").cast("string")).alias("day"),
                       "sales")


def _array_length(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def weather_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpack each envelope's parallel arrays into one row per position.

    The payload's top-level arrays ``time``, ``temperature_2m_max`` and
    ``precipitation_sum`` are read element by element as text, so a quoted
    number still parses and one bad element cannot null the whole array.  The
    arrays are zipped and cut to the shortest one; a missing or empty array
    yields no rows.  ``keep`` names envelope columns to carry along.
    """
    keep = keep or []
    payload = F.from_json(F.col("_airbyte_data"), _PAYLOAD_SCHEMA)
    t, a, b = payload["time"], payload["temperature_2m_max"], payload["precipitation_sum"]
    shortest = F.least(_array_length(t), _array_length(a), _array_length(b))
    zipped = F.slice(F.arrays_zip(t.alias("t"), a.alias("a"), b.alias("b")), 1, shortest)
    rows = raw.select(F.col("feed_state").alias("state_id"), *keep,
                      F.explode(zipped).alias("e"))
    return rows.select(
        "state_id",
        F.try_to_date(F.col("e.t"), "yyyy-MM-dd").alias("weather_date"),
        F.col("e.a").try_cast("double").alias("temperature_max"),
        F.col("e.b").try_cast("double").alias("precipitation_sum"),
        *keep,
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """Staged weather, one row per envelope position, without deduplication.

    Overlapping or re-sent envelopes give several rows for one state and date;
    that is deliberate, and :func:`stage_weather_latest` is the deduplicated
    form.
    """
    return weather_rows(raw).select(*WEATHER_COLUMNS)


def tagged_weather(raw: DataFrame) -> DataFrame:
    """Staged weather rows tagged with their record id and emission time.

    A record landed twice (same id) counts once.
    """
    records = raw.dropDuplicates(["_airbyte_ab_id", "_airbyte_emitted_at", "_airbyte_data",
                                  "feed_state"])
    return weather_rows(records, ["_airbyte_emitted_at", "_airbyte_ab_id"])


def latest_by_key(tagged: DataFrame) -> DataFrame:
    """Keep, per state and date, the values of the latest emitted record.

    The latest record has the greatest emission time, the greatest record id
    breaking ties; its measures are taken as they are, nulls included.
    """
    best = F.max(F.struct(
        F.col("_airbyte_emitted_at").alias("emitted_at"),
        F.col("_airbyte_ab_id").alias("ab_id"),
        F.col("temperature_max").alias("temperature_max"),
        F.col("precipitation_sum").alias("precipitation_sum"),
    )).alias("best")
    return (tagged.where(F.col("weather_date").isNotNull())
            .groupBy("state_id", "weather_date").agg(best)
            .select("state_id", "weather_date", "best.temperature_max",
                    "best.precipitation_sum", F.col("best.emitted_at").alias("emitted_at")))


def stage_weather_latest(raw: DataFrame) -> DataFrame:
    """One staged weather row per state and date from the latest emission."""
    return latest_by_key(tagged_weather(raw))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# staging functions above.  Each constant computes what its name says.

STAGE_CALENDAR_SQL = """
SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS calendar_date,
       CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk, weekday, CAST(wday AS BIGINT) AS wday,
       CAST(month AS BIGINT) AS month, CAST(year AS BIGINT) AS year, d AS day_id,
       event_name_1, event_type_1, event_name_2, event_type_2,
       CAST(snap_CA AS BIGINT) AS snap_ca, CAST(snap_TX AS BIGINT) AS snap_tx,
       CAST(snap_WI AS BIGINT) AS snap_wi
FROM calendar_days
"""

STAGE_SELL_PRICES_SQL = """
SELECT store_id, item_id, CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk,
       CAST(sell_price AS DOUBLE) AS sell_price
FROM sell_prices
"""

UNPIVOT_SALES_SQL = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, CAST(sales AS DOUBLE) AS sales
FROM (UNPIVOT (SELECT id, item_id, dept_id, cat_id, store_id, state_id,
                      COLUMNS('^d_[0-9]+$') FROM sales_wide)
      ON COLUMNS('^d_[0-9]+$') INTO NAME day VALUE sales)
"""

TAGGED_WEATHER_SQL = """
WITH env AS (
  SELECT DISTINCT feed_state AS state_id, _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data
  FROM weather_raw),
arr AS (
  SELECT state_id, _airbyte_ab_id, _airbyte_emitted_at,
         json_extract_string(_airbyte_data, '$.time[*]') AS t,
         json_extract_string(_airbyte_data, '$.temperature_2m_max[*]') AS a,
         json_extract_string(_airbyte_data, '$.precipitation_sum[*]') AS b
  FROM env)
SELECT state_id, TRY_CAST(t[i] AS DATE) AS weather_date,
       TRY_CAST(a[i] AS DOUBLE) AS temperature_max,
       TRY_CAST(b[i] AS DOUBLE) AS precipitation_sum, _airbyte_emitted_at, _airbyte_ab_id
FROM arr, range(1, LEAST(COALESCE(len(t), 0), COALESCE(len(a), 0), COALESCE(len(b), 0)) + 1) r(i)
"""

STAGE_WEATHER_SQL = """
WITH arr AS (
  SELECT feed_state AS state_id,
         json_extract_string(_airbyte_data, '$.time[*]') AS t,
         json_extract_string(_airbyte_data, '$.temperature_2m_max[*]') AS a,
         json_extract_string(_airbyte_data, '$.precipitation_sum[*]') AS b
  FROM weather_raw)
SELECT state_id, TRY_CAST(t[i] AS DATE) AS weather_date,
       TRY_CAST(a[i] AS DOUBLE) AS temperature_max,
       TRY_CAST(b[i] AS DOUBLE) AS precipitation_sum
FROM arr, range(1, LEAST(COALESCE(len(t), 0), COALESCE(len(a), 0), COALESCE(len(b), 0)) + 1) r(i)
"""

STAGE_WEATHER_LATEST_SQL = f"""
WITH tagged AS ({TAGGED_WEATHER_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state_id, weather_date
      ORDER BY _airbyte_emitted_at DESC, _airbyte_ab_id DESC,
               temperature_max DESC NULLS LAST, precipitation_sum DESC NULLS LAST) AS rn
  FROM tagged WHERE weather_date IS NOT NULL)
SELECT state_id, weather_date, temperature_max, precipitation_sum,
       _airbyte_emitted_at AS emitted_at
FROM ranked WHERE rn = 1
"""
