"""Weather feed coverage and revision reports.

Staged weather is small (states x days x revisions), and every aggregation
here groups by state and date or by state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import HISTORY_DAYS, SALES_EPOCH, history_end
from tillcast.operators.staging import STAGE_WEATHER_SQL, TAGGED_WEATHER_SQL


def weather_coverage(weather: DataFrame, start: str = SALES_EPOCH,
                     end: str | None = None) -> DataFrame:
    """Per state: rows, distinct dates, span, repeated dates, missing days, null measures.

    ``n_missing`` counts days from ``start`` to ``end`` (the sales history by
    default) without any weather row.
    """
    end = end or history_end(SALES_EPOCH, HISTORY_DAYS)
    span_days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    per_date = weather.where(F.col("weather_date").isNotNull()).groupBy(
        "state_id", "weather_date").agg(F.count(F.lit(1)).alias("n"))
    date_stats = per_date.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("n") > 1).alias("n_repeated_dates"),
        F.count_if(F.col("weather_date").between(F.lit(start).cast("date"),
                                                 F.lit(end).cast("date"))).alias("in_span"))
    row_stats = weather.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("weather_date").alias("first_date"), F.max("weather_date").alias("last_date"),
        F.count_if(F.col("temperature_max").isNull()).alias("n_null_temp"),
        F.count_if(F.col("precipitation_sum").isNull()).alias("n_null_precip"))
    joined = row_stats.join(date_stats, row_stats["state_id"].eqNullSafe(date_stats["state_id"]),
                            "left").drop(date_stats["state_id"])
    return joined.select(
        "state_id", "n_rows", F.coalesce(F.col("n_dates"), F.lit(0)).alias("n_dates"),
        "first_date", "last_date",
        F.coalesce(F.col("n_repeated_dates"), F.lit(0)).alias("n_repeated_dates"),
        (span_days - F.coalesce(F.col("in_span"), F.lit(0))).cast("long").alias("n_missing"),
        "n_null_temp", "n_null_precip")


def weather_revision_audit(tagged: DataFrame) -> DataFrame:
    """State-days delivered by at least two distinct weather records.

    ``tagged`` is staged weather with ``_airbyte_ab_id`` and
    ``_airbyte_emitted_at`` (records landed twice already collapsed).  The
    latest value belongs to the greatest emission time, the greatest record id
    breaking ties.
    """
    latest = F.max_by(F.col("temperature_max"),
                      F.struct("_airbyte_emitted_at", "_airbyte_ab_id"))
    agg = (tagged.where(F.col("weather_date").isNotNull())
           .groupBy("state_id", "weather_date").agg(
               F.count_distinct("_airbyte_ab_id").alias("n_records"),
               F.min("temperature_max").alias("min_temp"),
               F.max("temperature_max").alias("max_temp"),
               F.max("_airbyte_emitted_at").alias("latest_emitted_at"),
               latest.alias("latest_temp")))
    return agg.where(F.col("n_records") >= 2).select(
        "state_id", "weather_date", "n_records", "min_temp", "max_temp",
        (F.col("max_temp") - F.col("min_temp")).alias("temp_spread"),
        "latest_emitted_at", "latest_temp")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# weather reports above.  Each constant computes what its name says.

WEATHER_COVERAGE_SQL = f"""
WITH w AS ({STAGE_WEATHER_SQL}),
pd AS (SELECT state_id, weather_date, count(*) AS n FROM w WHERE weather_date IS NOT NULL
       GROUP BY 1, 2),
ds AS (SELECT state_id, count(*) AS n_dates, count(*) FILTER (WHERE n > 1) AS n_rep,
              count(*) FILTER (WHERE weather_date BETWEEN DATE '2011-01-29'
                                                      AND DATE '2016-04-24') AS in_span
       FROM pd GROUP BY state_id),
rs AS (SELECT state_id, count(*) AS n_rows, MIN(weather_date) AS first_date,
              MAX(weather_date) AS last_date,
              count(*) FILTER (WHERE temperature_max IS NULL) AS n_null_temp,
              count(*) FILTER (WHERE precipitation_sum IS NULL) AS n_null_precip
       FROM w GROUP BY state_id)
SELECT rs.state_id, n_rows, COALESCE(n_dates, 0) AS n_dates, first_date, last_date,
       COALESCE(n_rep, 0) AS n_repeated_dates, 1913 - COALESCE(in_span, 0) AS n_missing,
       n_null_temp, n_null_precip
FROM rs LEFT JOIN ds ON rs.state_id IS NOT DISTINCT FROM ds.state_id
"""

WEATHER_REVISION_AUDIT_SQL = f"""
WITH t AS ({TAGGED_WEATHER_SQL}),
g AS (SELECT state_id, weather_date, count(DISTINCT _airbyte_ab_id) AS n_records,
             MIN(temperature_max) AS min_temp, MAX(temperature_max) AS max_temp,
             MAX(_airbyte_emitted_at) AS latest_emitted_at
      FROM t WHERE weather_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT state_id, weather_date, temperature_max AS latest_temp,
             row_number() OVER (PARTITION BY state_id, weather_date
                 ORDER BY _airbyte_emitted_at DESC, _airbyte_ab_id DESC,
                          temperature_max DESC NULLS FIRST) AS rn
      FROM t WHERE weather_date IS NOT NULL)
SELECT g.state_id, g.weather_date, n_records, min_temp, max_temp,
       max_temp - min_temp AS temp_spread, latest_emitted_at, l.latest_temp
FROM g JOIN l ON g.state_id = l.state_id AND g.weather_date = l.weather_date AND l.rn = 1
WHERE n_records >= 2
"""
