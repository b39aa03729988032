"""One job per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that persist
data write below the session's shared storage folder
(:func:`tillcast.session.storage_root`), in a sub-folder keyed by the source
folder so two sources never overwrite each other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import (approx, drift, facts, prices, quality, reports, series, staging,
                                stock, summaries, weather)
from tillcast.functions.columns import HISTORY_DAYS, history_end
from tillcast.operators.forecast import drivers, models, reconcile, scores
from tillcast.plans import dashboard, layers, refresh
from tillcast.session import storage_path
from tillcast.sources import storage
from tillcast.sources.raw import (read_table, scan_calendar_csv, scan_prices_csv,
                                  scan_sales_wide_csv, scan_weather_jsonl)
from tillcast.streaming import feed_alerts, weather_feed


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Shared-storage folder for outputs derived from ``source_dir``."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage_path(spark, "tillcast", key, *parts)


def raw_inputs(spark: SparkSession, source_dir: str) -> layers.RawInputs:
    return layers.RawInputs(*[read_table(spark, source_dir, n) for n in
                              ("sales_wide", "calendar_days", "sell_prices", "weather_raw")])


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_inputs(spark, source_dir)
    return facts.daily_sales_fact(
        raw.sales_wide, staging.stage_calendar(raw.calendar_days),
        staging.stage_sell_prices(raw.sell_prices), staging.stage_weather(raw.weather_raw))


def fact_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fact straight from raw files: ``sales_wide``, ``calendar_days`` and
    ``sell_prices`` as CSV with a header line, ``weather_raw`` as JSON lines with one
    folder per feed.  A malformed line in any of them fails the job."""
    return facts.daily_sales_fact(
        scan_sales_wide_csv(spark, f"{folder}/sales_wide"),
        staging.stage_calendar(scan_calendar_csv(spark, f"{folder}/calendar_days")),
        staging.stage_sell_prices(scan_prices_csv(spark, f"{folder}/sell_prices")),
        staging.stage_weather(scan_weather_jsonl(spark, f"{folder}/weather_raw")),
        # Counting lines is far cheaper than counting rows, which parses every field.
        n_series=spark.read.text(f"{folder}/sales_wide").count())


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.demand_features(_fact(spark, source_dir))


def _training(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.training_frame(_features(spark, source_dir))


def _series_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_inputs(spark, source_dir)
    return facts.series_sales(raw.sales_wide, staging.stage_calendar(raw.calendar_days))


def _long_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.explode_cells(staging.sales_cells(read_table(spark, source_dir, "sales_wide")))


# Staging -----------------------------------------------------------------

def stage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_calendar(read_table(spark, source_dir, "calendar_days"))


def stage_sell_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_sell_prices(read_table(spark, source_dir, "sell_prices"))


def unpivot_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.unpivot_sales(read_table(spark, source_dir, "sales_wide"))


def stage_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_weather(read_table(spark, source_dir, "weather_raw"))


def stage_weather_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_weather_latest(read_table(spark, source_dir, "weather_raw"))


def calendar_events_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.calendar_events_long(stage_calendar(spark, source_dir))


# Facts and features ------------------------------------------------------

def daily_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item-store-day fact, published as the view ``fct_daily_sales``."""
    _fact(spark, source_dir).createOrReplaceTempView("fct_daily_sales")
    return spark.table("fct_daily_sales")


def demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand features, published as the view ``fct_demand_features``."""
    _features(spark, source_dir).createOrReplaceTempView("fct_demand_features")
    return spark.table("fct_demand_features")


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return _training(spark, source_dir)


# Reports -----------------------------------------------------------------

def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_kpis(_fact(spark, source_dir))


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_trend(_fact(spark, source_dir))


def daily_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales_by_state(_fact(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_performance(_fact(spark, source_dir))


def weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weather_correlation(_fact(spark, source_dir))


def feature_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.feature_trends(_features(spark, source_dir))


def hierarchy_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hierarchy_daily_totals(
        staging.sales_cells(read_table(spark, source_dir, "sales_wide")))


def weekly_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_store_revenue(_fact(spark, source_dir))


def weekly_series_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_series_sales(_fact(spark, source_dir))


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department, log-log slope of weekly units on shelf price within pairs."""
    raw = raw_inputs(spark, source_dir)
    return reports.price_elasticity(reports.weekly_units_and_prices(
        facts.by_series(staging.sales_cells(raw.sales_wide)),
        facts.keyed_calendar(staging.stage_calendar(raw.calendar_days)),
        staging.stage_sell_prices(raw.sell_prices)))


def store_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_yoy_growth(weekly_store_revenue(spark, source_dir))


def state_rolling_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_rolling_units(daily_sales_by_state(spark, source_dir))


def top_items_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_items_by_revenue(_fact(spark, source_dir))


def price_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_coverage(_fact(spark, source_dir))


def weekday_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_month_profile(_fact(spark, source_dir))


def event_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.event_uplift(_fact(spark, source_dir))


def snap_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.snap_uplift(_features(spark, source_dir))


def approx_active_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_active_series(_fact(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles(_long_sales(spark, source_dir))


# Per-series profiles -----------------------------------------------------

def series_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.series_profile(read_table(spark, source_dir, "sales_wide"))


def demand_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.demand_classification(read_table(spark, source_dir, "sales_wide"))


def stockout_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.stockout_runs(read_table(spark, source_dir, "sales_wide"))


def dormant_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.dormant_series(read_table(spark, source_dir, "sales_wide"))


def lost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue that likely stock-outs cost, per department and store."""
    raw = raw_inputs(spark, source_dir)
    return stock.lost_sales(staging.sales_cells(raw.sales_wide),
                            facts.keyed_calendar(staging.stage_calendar(raw.calendar_days)),
                            staging.stage_sell_prices(raw.sell_prices))


def stock_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units that cover a week's demand of each series with 95% probability."""
    return stock.stock_targets(staging.sales_cells(read_table(spark, source_dir, "sales_wide")))


# Prices and weather ------------------------------------------------------

def price_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_change_log(stage_sell_prices(spark, source_dir))


def price_index_by_dept(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_index_by_dept(stage_sell_prices(spark, source_dir),
                                      read_table(spark, source_dir, "sales_wide"))


def promotion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold in one-week price dips against the weeks around them."""
    raw = raw_inputs(spark, source_dir)
    return prices.promotion_lift(
        facts.by_series(staging.sales_cells(raw.sales_wide)),
        facts.keyed_calendar(staging.stage_calendar(raw.calendar_days)),
        staging.stage_sell_prices(raw.sell_prices))


def weather_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_coverage(stage_weather(spark, source_dir))


def weather_revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_revision_audit(
        staging.tagged_weather(read_table(spark, source_dir, "weather_raw")))


# Quality -----------------------------------------------------------------

def quality_report(spark: SparkSession, source_dir: str, blocking: tuple = ()) -> DataFrame:
    """Rule violations, written to the output folder; blocking rules fail the run."""
    raw = raw_inputs(spark, source_dir)
    report = quality.quality_report(_fact(spark, source_dir), raw.sales_wide,
                                    staging.stage_weather(raw.weather_raw), raw.sell_prices)
    path = output_dir(spark, source_dir, "quality_report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    quality.enforce_quality(stored, blocking)
    return stored


def validate_sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined wide sales rows; they and the passed rows are written to the output
    folder, as ``quarantine/sales_wide`` and ``passed/sales_wide``."""
    sales = read_table(spark, source_dir, "sales_wide")
    path = output_dir(spark, source_dir, "quarantine", "sales_wide")
    quality.quarantine_sales_wide(sales).write.mode("overwrite").parquet(path)
    quarantined = spark.read.parquet(path)
    quality.passed_sales_wide(sales, quarantined).write.mode("overwrite").parquet(
        output_dir(spark, source_dir, "passed", "sales_wide"))
    return quarantined


def validate_sell_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined weekly price rows; they and the passed rows are written to the output
    folder, as ``quarantine/sell_prices`` and ``passed/sell_prices``."""
    passed, quarantined = quality.validate_sell_prices(
        *[read_table(spark, source_dir, n) for n in ("sell_prices", "calendar_days", "sales_wide")],
        output_dir(spark, source_dir, "tagged", "sell_prices"))
    passed.write.mode("overwrite").parquet(output_dir(spark, source_dir, "passed", "sell_prices"))
    path = output_dir(spark, source_dir, "quarantine", "sell_prices")
    quarantined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Forecast preparation ----------------------------------------------------

def _regular(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.regular_history(_series_sales(spark, source_dir))


def infer_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.series_frequency(_series_sales(spark, source_dir))


def regularize_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return _regular(spark, source_dir)


def clean_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.prepared_history(_series_sales(spark, source_dir),
                                   "calendar_date", "value", "cleaned", "spike")


def adjust_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.prepared_history(_series_sales(spark, source_dir), "calendar_date", "cleaned",
                                   "adjusted", "step", "step_delta")


def detect_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.seasonality_tests(_series_sales(spark, source_dir))


def decompose_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.decomposition(models.prepared_history(_series_sales(spark, source_dir)))


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.seasonal_naive_forecast(_regular(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.backtest_models(_series_sales(spark, source_dir)).select(
        *models.BACKTEST_COLUMNS)


def series_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest errors per department and store, against the repeated last week."""
    return models.forecast_accuracy(models.backtest_models(_series_sales(spark, source_dir)),
                                    read_table(spark, source_dir, "sales_wide"))


def hierarchy_forecast_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of forecasts for the last 28 days of history at every hierarchy level."""
    raw = raw_inputs(spark, source_dir)
    calendar = staging.stage_calendar(raw.calendar_days)
    held_out_from = history_end(n_days=HISTORY_DAYS - models.HORIZON + 1)
    return scores.hierarchy_forecast_score(
        staging.sales_cells(raw.sales_wide), facts.keyed_calendar(calendar),
        staging.stage_sell_prices(raw.sell_prices),
        models.forecast_window(facts.series_sales(raw.sales_wide, calendar), held_out_from))


def reconciled_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """28-day forecasts with intervals that add up over all hierarchy levels."""
    path = output_dir(spark, source_dir, "window_forecasts")
    reconcile.window_forecasts(staging.sales_cells(read_table(
        spark, source_dir, "sales_wide"))).write.mode("overwrite").parquet(path)
    return reconcile.reconciled_forecasts(spark.read.parquet(path))


# Models and forecasts ----------------------------------------------------

def model_dir(spark: SparkSession, source_dir: str) -> str:
    return output_dir(spark, source_dir, "models", "demand_arima")


def fit_and_store_models(spark: SparkSession, training: DataFrame, path: str) -> DataFrame:
    """Prepare, fit and store the model table at ``path`` (replacing it)."""
    models.train_models(training).write.mode("overwrite").parquet(path)
    return storage.read_table_like(spark, path, models.MODEL_SCHEMA)


def train_forecast_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit one model per series, store the model table and return its summary."""
    stored = fit_and_store_models(spark, _series_sales(spark, source_dir),
                                  model_dir(spark, source_dir))
    return stored.select(*models.MODEL_COLUMNS)


def stored_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored model table; trained first when none is stored for this source."""
    path = model_dir(spark, source_dir)
    table = storage.try_read_parquet(spark, path, models.MODEL_SCHEMA)
    if table is None:
        table = fit_and_store_models(spark, _series_sales(spark, source_dir), path)
    return table


def generate_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """28 daily forecasts with 90% intervals per series from the stored model, sorted."""
    return models.forecast_models(stored_models(spark, source_dir))


def driver_based_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """28-day forecasts by one model of prices, events and benefit days for all series:
    for the last 28 days of history and for the 28 days after it.  The model is stored,
    replacing the previous one."""
    path = output_dir(spark, source_dir, "models", "demand_drivers")
    drivers.daily_history(_features(spark, source_dir)).write.mode("overwrite").parquet(
        f"{path}/history")
    history = spark.read.parquet(f"{path}/history")
    calendar = stage_calendar(spark, source_dir)
    weekly = stage_sell_prices(spark, source_dir)
    held_out = history_end(n_days=HISTORY_DAYS - drivers.WINDOW_DAYS + 1)
    model = drivers.train_driver_model(history, calendar, weekly, held_out)
    model.write().overwrite().save(f"{path}/model")
    return drivers.driver_based_forecast(model, history, calendar, weekly, {
        "holdout": held_out, "future": history_end(n_days=HISTORY_DAYS + 1)})


def select_arima_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.select_arima_order(stored_models(spark, source_dir))


def forecast_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.forecast_rollup(
        models.forecast_models(stored_models(spark, source_dir), sort=False),
        read_table(spark, source_dir, "sales_wide"))


def actuals_with_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.actuals_with_forecast(
        _fact(spark, source_dir),
        models.forecast_models(stored_models(spark, source_dir), sort=False))


# Loading, publishing and storing -----------------------------------------

def land_raw_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.land_raw_datasets(spark, source_dir, output_dir(spark, source_dir, "landing"))


def register_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.register_raw_tables(spark, source_dir)


def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.build_silver_layer(spark, source_dir)


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.build_gold_layer(spark, source_dir)


def materialize_gold_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.materialize_gold_tables(spark, raw_inputs(spark, source_dir),
                                          output_dir(spark, source_dir, "gold"))


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the datasets of all dashboard pages, from one state of the data."""
    return dashboard.publish_dashboard(spark, _features(spark, source_dir),
                                       output_dir(spark, source_dir, "dashboard"),
                                       model_dir(spark, source_dir))


def sync_weather_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain newly arrived weather envelopes from ``source_dir`` into the raw store."""
    out = output_dir(spark, source_dir, "weather_feed")
    return weather_feed.sync_weather_feed(
        spark, source_dir, f"{out}/table", f"{out}/checkpoint", file_pattern="weather_raw*")


def upsert_weather_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arriving weather envelopes into the keyed latest-value table."""
    out = output_dir(spark, source_dir, "weather_latest")
    return weather_feed.upsert_weather_revisions(
        spark, source_dir, f"{out}/table", f"{out}/checkpoint", file_pattern="weather_raw*")


def weather_feed_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for every time that a weather feed delivered nothing for over 14 days."""
    out = output_dir(spark, source_dir, "feed_alerts")
    return feed_alerts.watch_feeds(spark, source_dir, f"{out}/tables", f"{out}/checkpoint",
                                   file_pattern="weather_raw*")


def weekly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the views, then store every stage from staged tables to forecasts."""
    layers.publish_gold(spark, source_dir)
    return refresh.weekly_refresh(
        spark, raw_inputs(spark, source_dir), output_dir(spark, source_dir, "refresh"),
        models_path=model_dir(spark, source_dir))


def kpis_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and active series of every range of months, from stored daily summaries."""
    path = output_dir(spark, source_dir, "daily_summaries")
    summaries.daily_summaries(_fact(spark, source_dir)).write.mode("overwrite").parquet(path)
    return summaries.month_range_kpis(spark.read.parquet(path))


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and sales distributions of each store's weekly loads against the load before."""
    raw, path = raw_inputs(spark, source_dir), output_dir(spark, source_dir, "load_profiles")
    profiles = drift.load_profiles(raw.sales_wide, staging.stage_calendar(raw.calendar_days),
                                   staging.stage_sell_prices(raw.sell_prices))
    profiles.write.mode("overwrite").parquet(path)
    return drift.load_drift(spark.read.parquet(path))
