"""Scans of the raw inputs.

The raw layer has four datasets:

* ``sales_wide``     one row per item x store series, one column per day
* ``calendar_days``  one row per day
* ``sell_prices``    weekly shelf price per store, item and retail week
* ``weather_raw``    landed JSON envelopes of the daily weather feeds

They usually sit as Parquet under one folder (``<folder>/<name>.parquet``).
The CSV and JSONL scans below read the same data as it arrives from the
upstream exports, with declared schemas so no inference pass is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("wm_yr_wk", T.LongType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("wday", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("d", T.StringType()),
    T.StructField("event_name_1", T.StringType()),
    T.StructField("event_type_1", T.StringType()),
    T.StructField("event_name_2", T.StringType()),
    T.StructField("event_type_2", T.StringType()),
    T.StructField("snap_CA", T.LongType()),
    T.StructField("snap_TX", T.LongType()),
    T.StructField("snap_WI", T.LongType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("wm_yr_wk", T.LongType()),
    T.StructField("sell_price", T.DoubleType()),
])

WEATHER_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("_airbyte_ab_id", T.StringType()),
    T.StructField("_airbyte_emitted_at", T.LongType()),
    T.StructField("_airbyte_data", T.StringType()),
])

WEATHER_RAW_SCHEMA = T.StructType(
    WEATHER_ENVELOPE_SCHEMA.fields + [T.StructField("feed_state", T.StringType())])

RAW_TABLES = ("sales_wide", "calendar_days", "sell_prices", "weather_raw")


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table by name."""
    return spark.read.parquet(table_path(source_dir, name))


def sales_wide_schema(n_days: int = 1913) -> T.StructType:
    """Declared schema of the wide sales export: six ids, then d_1..d_n."""
    fields = [T.StructField(c, T.StringType()) for c in SALES_ID_COLUMNS]
    fields += [T.StructField(f"d_{i}", T.LongType()) for i in range(1, n_days + 1)]
    return T.StructType(fields)


def _needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file must be parsed from its start: when a line has an unpaired quote,
    so that a quoted field may go on in the next line, or holds nothing but blanks, which
    line by line would be skipped.  Plain lines are checked in parallel."""
    line = F.col("value")
    unpaired = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    return bool(spark.read.text(path).agg(
        F.bool_or(unpaired | line.rlike(r"^[\x00-\x20]+$"))).first()[0])


def _scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Strict CSV scan: every field of every line is parsed, whatever columns a query
    uses, and a malformed line fails the job.

    Quoted fields may hold line breaks.  Where none does, large files are split and parsed
    by many tasks; a file with line breaks is parsed by one.
    """
    rows = spark.read.schema(schema).options(
        header=True, mode="FAILFAST", escape='"', multiLine=_needs_whole_files(spark, path),
        enforceSchema=False, columnPruning=False).csv(path)
    # Spark converts only the fields that a query uses; this always true condition uses all
    # fields that may fail to convert.
    typed = [f"`{f.name}`" for f in schema if f.dataType != T.StringType()]
    return rows.where(f"size(array({', '.join(typed)})) = {len(typed)}")


def scan_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Calendar CSV with one header row, read with its declared schema."""
    return _scan_csv(spark, path, CALENDAR_SCHEMA)


def scan_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Weekly price CSV with one header row, read with its declared schema."""
    return _scan_csv(spark, path, PRICES_SCHEMA)


def scan_sales_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide sales CSV.

    The export declares no schema, so the header line is read first (a
    one-line read, not an inference pass over the data) and a schema is
    generated from it: the six id columns as strings and every other column as
    a whole number.  The header's own order is kept.
    """
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise ValueError(f"no header line in {path}")
    names = [n.strip().strip('"') for n in header[0][0].split(",")]
    fields = [T.StructField(n, T.StringType() if n in SALES_ID_COLUMNS else T.LongType())
              for n in names]
    return _scan_csv(spark, path, T.StructType(fields))


def scan_weather_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather envelopes (JSON lines) from one folder ``feed_state=<code>`` per feed.

    The payload is kept as its JSON text so that staging can read the arrays
    element by element.  A line of invalid JSON fails the job.
    """
    return spark.read.schema(T.StructType([
        T.StructField("_airbyte_ab_id", T.StringType()),
        T.StructField("_airbyte_emitted_at", T.LongType()),
        T.StructField("_airbyte_data", T.StringType()),
        T.StructField("feed_state", T.StringType()),
    ])).json(path, mode="FAILFAST")
