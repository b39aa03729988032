"""Published layers: staged (silver) and fact (gold) relations.

Views are registered in the session catalog and hold no data: each read
re-runs the plan over the raw inputs.  :func:`materialize_gold_tables` is the
stored alternative - Parquet tables partitioned by state and year, fully
refreshed on each run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import SALES_EPOCH
from tillcast.operators import facts, staging
from tillcast.sources import storage
from tillcast.sources.raw import RAW_TABLES

SILVER_VIEWS = ("stg_calendar", "stg_sell_prices", "stg_sales", "stg_weather")
GOLD_VIEWS = ("fct_daily_sales", "fct_demand_features")
GOLD_PARTITIONS = ["state_id", "year"]


@dataclass
class RawInputs:
    """The four raw relations, however they were read."""
    sales_wide: DataFrame
    calendar_days: DataFrame
    sell_prices: DataFrame
    weather_raw: DataFrame


# Definitions of the views in Spark SQL.  They name the folders of the raw tables, so each
# read finds the files that are there at that time.  The rows are those of the functions in
# tillcast.operators.staging and tillcast.operators.facts.

_STG_CALENDAR = """
SELECT CASE WHEN date IS NOT NULL AND try_to_date(date, 'yyyy-MM-dd') IS NULL
            THEN CAST(raise_error(concat('malformed calendar date: ', date)) AS DATE)
            ELSE try_to_date(date, 'yyyy-MM-dd') END AS calendar_date,
       CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk, weekday, CAST(wday AS BIGINT) AS wday,
       CAST(month AS BIGINT) AS month, CAST(year AS BIGINT) AS year, d AS day_id,
       event_name_1, event_type_1, event_name_2, event_type_2,
       CAST(snap_CA AS BIGINT) AS snap_ca, CAST(snap_TX AS BIGINT) AS snap_tx,
       CAST(snap_WI AS BIGINT) AS snap_wi
FROM {calendar_days}
"""

_STG_SELL_PRICES = """
SELECT store_id, item_id, CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk,
       CAST(sell_price AS DOUBLE) AS sell_price
FROM {sell_prices}
"""

_STG_SALES = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, concat('d_', pos + 1) AS day, sales
FROM (SELECT id, item_id, dept_id, cat_id, store_id, state_id,
             posexplode_outer(array({day_cells})) AS (pos, sales) FROM {sales_wide})
WHERE sales IS NOT NULL
"""

_STG_WEATHER = """
SELECT state_id, try_to_date(e.time, 'yyyy-MM-dd') AS weather_date,
       try_cast(e.temperature_2m_max AS DOUBLE) AS temperature_max,
       try_cast(e.precipitation_sum AS DOUBLE) AS precipitation_sum
FROM (SELECT state_id, explode(slice(
               arrays_zip(p.time, p.temperature_2m_max, p.precipitation_sum), 1,
               least(coalesce(array_size(p.time), 0), coalesce(array_size(p.temperature_2m_max), 0),
                     coalesce(array_size(p.precipitation_sum), 0)))) AS e
      FROM (SELECT feed_state AS state_id, from_json(_airbyte_data,
              'time ARRAY<STRING>, temperature_2m_max ARRAY<STRING>, precipitation_sum ARRAY<STRING>')
              AS p FROM {weather_raw}))
"""

# Each series' weekly prices join its packed row, before its days are exploded.
_FCT_DAILY_SALES = """
WITH prices AS (
  SELECT item_id, store_id, map_from_entries(collect_list(struct(wm_yr_wk, list))) AS by_week
  FROM (SELECT item_id, store_id, wm_yr_wk, collect_list(struct(sell_price)) AS list
        FROM stg_sell_prices WHERE wm_yr_wk IS NOT NULL GROUP BY item_id, store_id, wm_yr_wk)
  GROUP BY item_id, store_id),
series AS (
  SELECT /*+ REPARTITION({partitions}, item_id, store_id) */
         id, item_id, dept_id, cat_id, store_id, state_id, array({day_cells}) AS cells
  FROM {sales_wide}),
days AS (
  SELECT s.* EXCEPT (cells), p.by_week, posexplode_outer(s.cells) AS (pos, sales)
  FROM series s LEFT JOIN prices p ON p.item_id = s.item_id AND p.store_id = s.store_id),
priced AS (
  SELECT d.* EXCEPT (by_week), c.* EXCEPT (day_id),
         explode_outer(try_element_at(d.by_week, c.wm_yr_wk)) AS price
  FROM days d LEFT JOIN stg_calendar c ON datediff(c.calendar_date, DATE '{epoch}') = d.pos
  WHERE d.sales IS NOT NULL)
SELECT f.id AS sale_id, f.item_id, f.dept_id, f.cat_id, f.store_id, f.state_id,
       concat('d_', f.pos + 1) AS day_id, f.sales, f.calendar_date, f.wm_yr_wk, f.weekday,
       f.wday, f.month, f.year, f.event_name_1, f.event_type_1, f.event_name_2, f.event_type_2,
       f.snap_ca, f.snap_tx, f.snap_wi, f.price.sell_price AS sell_price,
       w.temperature_max, w.precipitation_sum
FROM priced f LEFT JOIN stg_weather w
  ON w.state_id = f.state_id AND w.weather_date = f.calendar_date
"""

_FCT_DEMAND_FEATURES = """
SELECT sale_id, item_id, dept_id, cat_id, store_id, state_id, calendar_date, day_id, sales,
       sell_price, temperature_max, precipitation_sum, event_name_1, event_type_1,
       snap_ca, snap_tx, snap_wi, month, year, wday,
       lag(sales, 7) OVER w AS sales_lag_7, lag(sales, 14) OVER w AS sales_lag_14,
       lag(sales, 28) OVER w AS sales_lag_28,
       avg(sales) OVER (PARTITION BY item_id, store_id ORDER BY calendar_date NULLS FIRST
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d,
       avg(sales) OVER (PARTITION BY item_id, store_id ORDER BY calendar_date NULLS FIRST
                        ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_avg_28d,
       stddev_samp(sales) OVER (PARTITION BY item_id, store_id ORDER BY calendar_date NULLS FIRST
                                ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_std_28d,
       CAST(event_name_1 IS NOT NULL AS BIGINT) AS has_event,
       CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi
                     ELSE 0 END AS snap_applicable
FROM fct_daily_sales
WINDOW w AS (PARTITION BY item_id, store_id ORDER BY calendar_date NULLS FIRST)
"""


def _publish(spark: SparkSession, source_dir: str, views: dict[str, str]) -> None:
    names = {name: storage.sql_relation(source_dir, name) for name in RAW_TABLES}
    cells = ", ".join(f"CAST({day} AS DOUBLE)" for day in staging.day_columns())
    partitions = facts.series_partitions(
        spark, spark.sql("SELECT 1 FROM {sales_wide}".format(**names)).count())
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS " + query.format(
            day_cells=cells, partitions=partitions, epoch=SALES_EPOCH, **names))


# Dates that a count alone would never parse.
_PARSED = {"stg_calendar": "calendar_date", "stg_weather": "weather_date"}


def _counts(spark: SparkSession, names) -> DataFrame:
    rows = [(name, spark.table(name).agg(
        F.count(F.lit(1)), F.max(_PARSED.get(name, "item_id"))).first()[0]) for name in names]
    return spark.createDataFrame(rows, "view_name string, n_rows bigint")


def publish_silver(spark: SparkSession, source_dir: str) -> None:
    """Register the four staged relations as temporary views over the raw folders."""
    _publish(spark, source_dir, {
        "stg_calendar": _STG_CALENDAR, "stg_sell_prices": _STG_SELL_PRICES,
        "stg_sales": _STG_SALES, "stg_weather": _STG_WEATHER})


def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged views and report the rows each yields when read.

    Counting reads every view, so a malformed calendar date or a missing day
    column fails here.
    """
    publish_silver(spark, source_dir)
    return _counts(spark, SILVER_VIEWS)


def publish_gold(spark: SparkSession, source_dir: str) -> None:
    """Register the staged views, then the fact view, then the features that read it."""
    publish_silver(spark, source_dir)
    _publish(spark, source_dir, {"fct_daily_sales": _FCT_DAILY_SALES,
                                 "fct_demand_features": _FCT_DEMAND_FEATURES})


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``fct_daily_sales`` then ``fct_demand_features`` and count their rows."""
    publish_gold(spark, source_dir)
    return _counts(spark, GOLD_VIEWS)


def materialize_gold_tables(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Store the fact and the features as Parquet tables partitioned by state and year.

    Each run replaces all earlier contents.  The feature table is computed
    from the stored fact, so the fact's joins run once.  Returns the rows per
    written partition, read back from the stored tables.
    """
    cal = staging.stage_calendar(raw.calendar_days)
    fact = facts.daily_sales_fact(raw.sales_wide, cal, staging.stage_sell_prices(raw.sell_prices),
                                  staging.stage_weather(raw.weather_raw))
    fact_path, feat_path = f"{root}/fct_daily_sales", f"{root}/fct_demand_features"
    storage.write_table(fact, fact_path, GOLD_PARTITIONS)
    stored_fact = storage.read_table_like(spark, fact_path, fact.schema)
    features = facts.demand_features(stored_fact)
    storage.write_table(features, feat_path, GOLD_PARTITIONS)
    return storage.partition_counts(spark, "fct_daily_sales", fact_path, fact.schema,
                                    GOLD_PARTITIONS).unionByName(
        storage.partition_counts(spark, "fct_demand_features", feat_path, features.schema,
                                 GOLD_PARTITIONS)).select(
        "table_name", "state_id", F.col("year").cast("long").alias("year"), "n_rows")
