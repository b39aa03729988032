"""Model fitting, stored models and forecasts as Spark jobs.

* :func:`prepare_history` runs the DataFrame preparation steps (regular grid,
  spike cleaning, level shifts, seasonality, decomposition) for all series;
* :func:`fit_models` fits one automatic ARIMA per series with
  ``groupBy(series).applyInPandas`` - the prepared rows are already hash
  partitioned by series, so the fit adds no shuffle and each Python task
  handles its share of series one at a time;
* :func:`forecast_models` turns stored model rows into forecasts with
  ``mapInPandas`` - a narrow map over the model table that needs no history;
* :func:`train_models` and :func:`backtest_models` run preparation and fitting per
  series in one pass (see :mod:`kernel`);
* :func:`seasonal_naive_forecast` and :func:`forecast_rollup` build on those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.functions.columns import SERIES_KEYS
from tillcast.operators.forecast import arima, kernel
from tillcast.operators.forecast.prepare import (
    REGULARIZE_SERIES_SQL, adjust_steps, clean_spikes, decompose_series, detect_seasonality)

KEYS = list(SERIES_KEYS)
HORIZON = 28
CONFIDENCE_Z = {0.9: 1.6448536269514722}  # standard normal quantile of (1 + level) / 2

MODEL_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("horizon", T.LongType()),
    T.StructField("p", T.LongType()),
    T.StructField("d", T.LongType()),
    T.StructField("q", T.LongType()),
    T.StructField("constant", T.DoubleType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("tail_values", T.ArrayType(T.DoubleType())),
    T.StructField("tail_residuals", T.ArrayType(T.DoubleType())),
    T.StructField("future_seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
])

MODEL_COLUMNS = ["item_id", "store_id", "frequency", "last_date", "n_obs", "horizon", "p", "d",
                 "q", "sigma2", "aic", "status"]

STEP_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
])

FORECAST_COLUMNS = ["item_id", "store_id", "forecast_timestamp", "forecast_value",
                    "prediction_interval_lower_bound", "prediction_interval_upper_bound"]


def prepare_history(regular: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Decomposed history of every regular series, ready for fitting.

    The level-adjusted series feeds two branches (the seasonality test and the
    decomposition), so it is checkpointed to the session's reliable checkpoint
    folder first: the branches read it instead of recomputing the chain, and a
    lost executor does not replay the whole lineage.
    """
    stepped = adjust_steps(clean_spikes(regular), keep_value=True)
    if checkpoint:
        stepped = stepped.checkpoint()
    seasonality = detect_seasonality(stepped)
    return decompose_series(stepped, seasonality)


def _future_seasonal(s7: np.ndarray, s365: np.ndarray, horizon: int) -> list[float]:
    """Seasonal parts continued past the end: each step reuses the latest
    historical row of the same phase."""
    n = len(s7)
    out = []
    for h in range(1, horizon + 1):
        pos = n - 1 + h
        v = 0.0
        for comp, period in ((s7, 7), (s365, 365)):
            j = pos - period * ((h + period - 1) // period)
            if 0 <= j < n:
                v += float(comp[j])
        out.append(v)
    return out


def _fit_group(horizon: int, max_order: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("calendar_date")
        s7 = pdf["seasonal_7"].to_numpy(dtype=float)
        s365 = pdf["seasonal_365"].to_numpy(dtype=float)
        y = pdf["adjusted"].to_numpy(dtype=float) - s7 - s365
        try:
            model = arima.fit_arima(y, max_order=max_order)
        except Exception:  # a single bad series must not fail the job
            model = arima.mean_model(y, "failed_fit")
        if model.status != "ok":
            # Fallbacks forecast the mean of the observed history.
            model = arima.mean_model(pdf["value"].to_numpy(dtype=float), model.status)
            future = [0.0] * horizon
        else:
            future = _future_seasonal(s7, s365, horizon)
        first = pdf.iloc[-1]
        return pd.DataFrame([{
            "item_id": first["item_id"], "store_id": first["store_id"],
            "frequency": first["frequency"], "last_date": first["calendar_date"],
            "n_obs": int(first["n_obs"]), "horizon": horizon, "p": model.p, "d": model.d,
            "q": model.q, "constant": model.constant, "ar": model.ar, "ma": model.ma,
            "sigma2": model.sigma2, "aic": model.aic, "tail_values": model.tail_values,
            "tail_residuals": model.tail_residuals, "future_seasonal": future,
            "status": model.status,
        }])
    return fit


def fit_models(prepared: DataFrame, frequency: DataFrame, horizon: int = HORIZON,
               max_order: int = 5) -> DataFrame:
    """One automatic ARIMA per series; returns the full model table.

    ``prepared`` is :func:`prepare_history` output and ``frequency`` is
    :func:`infer_frequency` output (``frequency``, ``n_dates``).  A constant,
    very short or failing series gets a mean model and says so in ``status``;
    it never fails the job.
    """
    rows = prepared.select(*KEYS, "calendar_date", "value", "adjusted", "seasonal_7",
                           "seasonal_365").join(
        frequency.select(*KEYS, "frequency", F.col("n_dates").alias("n_obs")), KEYS, "left")
    rows = rows.withColumn("frequency", F.coalesce(F.col("frequency"), F.lit("daily"))) \
        .withColumn("n_obs", F.coalesce(F.col("n_obs"), F.lit(0)).cast("long"))
    return rows.groupBy(*KEYS).applyInPandas(_fit_group(horizon, max_order), MODEL_SCHEMA)


BACKTEST_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("actual_units", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("coverage", T.DoubleType()),
    T.StructField("naive_mae", T.DoubleType()),
    T.StructField("mase", T.DoubleType()),
])

BACKTEST_COLUMNS = [c for c in BACKTEST_SCHEMA.names if c != "actual_units"]

_EPOCH_DAY = np.datetime64("1970-01-01", "D")


def _days_of(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates).to_numpy().astype("datetime64[D]") - _EPOCH_DAY).astype(
        np.int64)


def _model_row(prepared: kernel.PreparedSeries, y_days, horizon: int, max_order: int):
    """Fit one prepared series and return its model-table row without its keys."""
    s7, s365 = prepared.seasonal_7[:len(y_days)], prepared.seasonal_365[:len(y_days)]
    y = prepared.adjusted[:len(y_days)] - s7 - s365
    try:
        model = arima.fit_arima(y, max_order=max_order)
    except Exception:  # a single bad series must not fail the job
        model = arima.mean_model(y, "failed_fit")
    if model.status != "ok":
        # Fallbacks forecast the mean of the regular history.
        model = arima.mean_model(prepared.value[:len(y_days)], model.status)
        future = [0.0] * horizon
    else:
        future = _future_seasonal(s7, s365, horizon)
    return {
        "frequency": prepared.frequency,
        "last_date": (_EPOCH_DAY + int(y_days[-1])).astype(object),
        "n_obs": int(prepared.n_obs), "horizon": horizon, "p": model.p, "d": model.d,
        "q": model.q, "constant": model.constant, "ar": model.ar, "ma": model.ma,
        "sigma2": model.sigma2, "aic": model.aic, "tail_values": model.tail_values,
        "tail_residuals": model.tail_residuals, "future_seasonal": future,
        "status": model.status,
    }


def _by_series(training: DataFrame) -> DataFrame:
    """One row per series with its dates and sales, as in :func:`facts.series_sales`."""
    if "days" in training.columns:
        return training.select(*KEYS, "days", "sales")
    day = F.struct(F.unix_date("calendar_date").alias("day"), F.col("sales").cast("double"))
    series = training.where(F.col("calendar_date").isNotNull()).groupBy(*KEYS).agg(
        F.collect_list(day.cast("struct<day:int,sales:double>")).alias("rows"))
    return series.select(*KEYS, F.col("rows.day").alias("days"),
                         F.array("rows.sales").alias("sales"))


def _each_series(training: DataFrame, work, schema: T.StructType,
                 rows_at_once: int = 50_000) -> DataFrame:
    """Run ``work(days, sales)`` on the known days of every series.

    It returns the columns of ``schema`` after the keys, as arrays or lists of one length,
    or None for a series without rows.  ``training`` has a row per day, or per series.
    """
    def run(batches):
        import pyarrow as pa

        types = to_arrow_schema(schema)

        def rows(keys, found):
            lengths = [len(columns[schema.names[2]]) for columns in found]
            at = pa.array(np.repeat(np.arange(len(found)), lengths))
            arrays = [pa.array(key, pa.string()).take(at) for key in zip(*keys)]
            for name in schema.names[2:]:
                parts = [columns[name] for columns in found]
                values = (np.concatenate(parts) if isinstance(parts[0], np.ndarray)
                          else [v for part in parts for v in part])
                arrays.append(pa.array(values, types.field(name).type, from_pandas=True))
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        for batch in batches:
            keys, found, n_rows = [], [], 0
            for item, store, days, sales in zip(*batch.columns):
                days = days.values.to_numpy(zero_copy_only=False).astype(float)
                sales = sales.values.flatten().to_numpy(zero_copy_only=False).astype(float)
                days = np.tile(days, len(sales) // max(len(days), 1))
                known = ~(np.isnan(days) | np.isnan(sales))
                columns = work(days[known].astype(np.int64), sales[known]) if known.any() else None
                if columns is None:
                    continue
                keys.append((item.as_py(), store.as_py()))
                found.append(columns)
                n_rows += len(columns[schema.names[2]])
                if n_rows >= rows_at_once:
                    yield rows(keys, found)
                    keys, found, n_rows = [], [], 0
            if found:
                yield rows(keys, found)

    return _by_series(training).mapInArrow(run, schema)


def _one_row(values: dict) -> dict:
    return {name: [value] for name, value in values.items()}


def train_models(training: DataFrame, horizon: int = HORIZON, max_order: int = 5) -> DataFrame:
    """Prepare and fit every series in one pass; returns the full model table.

    ``training`` has ``item_id, store_id, calendar_date, sales`` (rows with a
    null date are ignored, repeated dates averaged) or is the output of
    :func:`facts.series_sales`.  A series (bounded by its number of days)
    is regularized, cleaned, level-adjusted, tested for seasonality, decomposed
    and fitted in its task with :mod:`kernel` and :mod:`arima`, following the
    same definitions as the DataFrame steps in :mod:`prepare`.
    """
    def train(days: np.ndarray, sales: np.ndarray) -> dict:
        prepared = kernel.prepare_series(days, sales)
        return _one_row(_model_row(prepared, prepared.days, horizon, max_order))

    return _each_series(training, train, MODEL_SCHEMA)


def _forecast_days(prepared: kernel.PreparedSeries, first_day: int, n_days: int,
                   max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit one prepared series and forecast ``n_days`` from ``first_day`` on: values and
    standard errors.  Days between its last sale record and ``first_day`` are forecast
    too and dropped."""
    gap = int(first_day - 1 - prepared.days[-1])
    row = _model_row(prepared, prepared.days, gap + n_days, max_order)
    model = arima.ArimaModel(
        p=row["p"], d=row["d"], q=row["q"], constant=row["constant"], ar=row["ar"],
        ma=row["ma"], sigma2=row["sigma2"], tail_values=row["tail_values"],
        tail_residuals=row["tail_residuals"], status=row["status"])
    point, se = arima.forecast(model, gap + n_days)
    return (point + np.asarray(row["future_seasonal"]))[gap:], se[gap:]


def _repeated_week(prepared: kernel.PreparedSeries, first_day: int, n_days: int) -> np.ndarray:
    """The last known week repeated over the same days; NaN before the first known day."""
    last = int(prepared.days[-1])
    source = last - 6 + (np.arange(first_day, first_day + n_days) - last - 1) % 7
    at = source - int(prepared.days[0])
    return np.where(at >= 0, prepared.value[np.maximum(at, 0)], np.nan)


def _backtest_group(holdout: int, min_dates: int, confidence: float, max_order: int):
    from statistics import NormalDist

    z = CONFIDENCE_Z.get(confidence) or NormalDist().inv_cdf((1 + confidence) / 2)

    def score(days: np.ndarray, sales: np.ndarray) -> dict | None:
        grid, value, imputed, _ = kernel.regularize(days, sales)
        if len(grid) < min_dates:
            return None
        train_days, train_values = grid[:-holdout], value[:-holdout]
        actual = value[-holdout:]
        # Earlier days without a record were interpolated towards held-out values:
        # both forecasts see recorded days only.
        observed = ~imputed[:-holdout]
        prepared = kernel.prepare_series(train_days[observed], train_values[observed])
        first_day = int(grid[-holdout])
        point, se = _forecast_days(prepared, first_day, holdout, max_order)
        err = point - actual
        inside = (actual >= point - z * se) & (actual <= point + z * se)
        naive_err = np.abs(_repeated_week(prepared, first_day, holdout) - actual)
        known = naive_err[~np.isnan(naive_err)]
        seasonal_diff = train_values[7:] - train_values[:-7]
        scale = float(np.mean(np.abs(seasonal_diff))) if len(seasonal_diff) else 0.0
        mae = float(np.mean(np.abs(err)))
        return _one_row({
            "n_test": holdout,
            "actual_units": float(np.sum(actual)), "mae": mae,
            "rmse": float(np.sqrt(np.mean(err ** 2))), "coverage": float(np.mean(inside)),
            "naive_mae": float(np.mean(known)) if len(known) else None,
            "mase": mae / scale if scale > 0 else None,
        })
    return score


def backtest_models(training: DataFrame, holdout: int = HORIZON, min_dates: int = 84,
                    confidence: float = 0.9, max_order: int = 5) -> DataFrame:
    """Hold out each series' last ``holdout`` grid days, refit, forecast and score.

    Only series whose regular grid has at least ``min_dates`` days are
    scored.  The model is the one :func:`train_models` builds, refitted with
    the whole preparation rerun on the earlier days; ``naive_mae`` scores the
    last observed week repeated (over the days for which it has a value), and
    ``mase`` scales ``mae`` by the mean absolute 7-day difference of the earlier
    days.  ``actual_units`` adds up the held-out values.
    """
    return _each_series(training, _backtest_group(holdout, min_dates, confidence, max_order),
                        BACKTEST_SCHEMA)


WINDOW_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("forecast_value", T.DoubleType()),
])


def forecast_window(training: DataFrame, first_date: str, n_days: int = HORIZON,
                    max_order: int = 5) -> DataFrame:
    """Forecast every series for ``n_days`` from ``first_date`` on, by the models of
    :func:`train_models` fitted on earlier sales only.  Series without earlier sales
    have no rows."""
    start = int((np.datetime64(first_date, "D") - _EPOCH_DAY).astype(int))

    def forecast(days: np.ndarray, sales: np.ndarray) -> dict | None:
        earlier = days < start
        if not earlier.any():
            return None
        prepared = kernel.prepare_series(days[earlier], sales[earlier])
        values, _ = _forecast_days(prepared, start, n_days, max_order)
        return {"calendar_date": _EPOCH_DAY + np.arange(start, start + n_days),
                "forecast_value": values}

    return _each_series(training, forecast, WINDOW_SCHEMA)


PREPARED_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("imputed", T.BooleanType()),
    T.StructField("cleaned", T.DoubleType()),
    T.StructField("spike", T.BooleanType()),
    T.StructField("adjusted", T.DoubleType()),
    T.StructField("step", T.BooleanType()),
    T.StructField("step_delta", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("seasonal_7", T.DoubleType()),
    T.StructField("seasonal_365", T.DoubleType()),
])

SEASONALITY_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("period", T.LongType()),
    T.StructField("n_used", T.LongType()),
    T.StructField("f_ratio", T.DoubleType()),
    T.StructField("seasonal", T.BooleanType()),
])


FREQUENCY_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("n_dates", T.LongType()),
])


def regular_history(training: DataFrame) -> DataFrame:
    """Every series on its regular grid, as :func:`prepare.regularize_series` defines it."""
    def regularize(days: np.ndarray, sales: np.ndarray) -> dict:
        grid, value, imputed, _ = kernel.regularize(days, sales)
        return {"calendar_date": _EPOCH_DAY + grid, "value": value, "imputed": imputed}

    return _each_series(training, regularize, T.StructType(PREPARED_SCHEMA.fields[:5]))


def series_frequency(training: DataFrame) -> DataFrame:
    """Spacing and number of dates per series, as :func:`prepare.infer_frequency` defines
    them."""
    def infer(days: np.ndarray, sales: np.ndarray) -> dict:
        dates = np.unique(days)
        return _one_row({"frequency": kernel.frequency_of(dates), "n_dates": len(dates)})

    return _each_series(training, infer, FREQUENCY_SCHEMA)


def prepared_history(training: DataFrame, *columns: str) -> DataFrame:
    """Every series on its regular grid with the preparation columns named (by default
    all), per row.

    One shuffle of the model input by series and one pass over each; the
    definitions are those of the DataFrame steps in :mod:`prepare`.  Steps after the
    spike cleaning run only if one of their columns is named.
    """
    schema = T.StructType([f for f in PREPARED_SCHEMA
                           if not columns or f.name in (*KEYS, *columns)])

    cleaned_only = {"calendar_date", "value", "imputed", "cleaned", "spike"}.issuperset(
        schema.names[2:])

    def prepare(days: np.ndarray, sales: np.ndarray) -> dict:
        if cleaned_only:
            found = kernel.cleaned_series(days, sales)
            return {name: _EPOCH_DAY + found["days"] if name == "calendar_date" else found[name]
                    for name in schema.names[2:]}
        p = kernel.prepare_series(days, sales)
        return {name: _EPOCH_DAY + p.days if name == "calendar_date" else
                p.trend() if name == "trend" else getattr(p, name) for name in schema.names[2:]}

    return _each_series(training, prepare, schema)


def seasonality_tests(training: DataFrame) -> DataFrame:
    """Per series and candidate period: rows used, variance ratio, seasonal flag."""
    def test(days: np.ndarray, sales: np.ndarray) -> dict:
        found = sorted(kernel.prepare_series(days, sales).seasonal.items())
        return {"period": [period for period, _ in found],
                "n_used": [n_used for _, (_, _, n_used) in found],
                "f_ratio": [f for _, (f, _, _) in found],
                "seasonal": [flag for _, (_, flag, _) in found]}

    return _each_series(training, test, SEASONALITY_SCHEMA)


def decomposition(prepared: DataFrame) -> DataFrame:
    """Trend, weekly and yearly seasonal parts, spikes, steps and residual per row.

    ``value = trend + seasonal_7 + seasonal_365 + spike + step + residual``.
    """
    return prepared.select(
        *KEYS, "calendar_date", "value", "trend", "seasonal_7", "seasonal_365",
        (F.col("value") - F.col("cleaned")).alias("spike"),
        (F.col("cleaned") - F.col("adjusted")).alias("step"),
        (F.col("adjusted") - F.col("trend") - F.col("seasonal_7") - F.col("seasonal_365"))
        .alias("residual"))


def _forecast_batches(horizon: int):
    def run(batches):
        ahead = np.arange(1, horizon + 1)
        for pdf in batches:
            if pdf.empty:
                continue
            if horizon > pdf["horizon"].min():
                raise ValueError(
                    f"horizon {horizon} exceeds the trained horizon {pdf['horizon'].min()}")
            values, errors = [], []
            for rec in pdf.itertuples(index=False):
                model = arima.ArimaModel(
                    p=int(rec.p), d=int(rec.d), q=int(rec.q), constant=float(rec.constant),
                    ar=list(rec.ar), ma=list(rec.ma), sigma2=float(rec.sigma2),
                    tail_values=list(rec.tail_values), tail_residuals=list(rec.tail_residuals),
                    status=rec.status)
                point, se = arima.forecast(model, horizon)
                values.append(point + np.asarray(rec.future_seasonal)[:horizon])
                errors.append(se)
            last = _days_of(pdf["last_date"])
            yield pd.DataFrame({
                "item_id": np.repeat(pdf["item_id"].to_numpy(), horizon),
                "store_id": np.repeat(pdf["store_id"].to_numpy(), horizon),
                "step": np.tile(ahead, len(pdf)),
                "forecast_date": (_EPOCH_DAY + (last[:, None] + ahead).ravel()).astype(object),
                "forecast_value": np.concatenate(values),
                "standard_error": np.concatenate(errors)})
    return run


def forecast_steps(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Point forecasts and standard errors per series and step (narrow map)."""
    cols = [f.name for f in MODEL_SCHEMA.fields]
    return models.select(*cols).mapInPandas(_forecast_batches(horizon), STEP_SCHEMA)


def forecast_models(models: DataFrame, horizon: int = HORIZON, confidence: float = 0.9,
                    sort: bool = True) -> DataFrame:
    """Daily forecasts with prediction intervals from a model table.

    ``forecast_timestamp`` is midnight UTC of each forecast day.  Bounds are
    the value plus or minus ``z * standard_error`` with ``z`` the normal
    quantile of ``(1 + confidence) / 2``.  Negative values are not clipped.
    """
    from statistics import NormalDist

    z = CONFIDENCE_Z.get(confidence) or NormalDist().inv_cdf((1 + confidence) / 2)
    steps = forecast_steps(models, horizon)
    ts = F.timestamp_seconds(F.unix_date("forecast_date").cast("long") * 86400)
    half = F.lit(z) * F.col("standard_error")
    out = steps.select(*KEYS, ts.alias("forecast_timestamp"), "forecast_value",
                       (F.col("forecast_value") - half).alias("prediction_interval_lower_bound"),
                       (F.col("forecast_value") + half).alias("prediction_interval_upper_bound"))
    return out.orderBy(*KEYS, "forecast_timestamp") if sort else out


def seasonal_naive_forecast(regular: DataFrame, horizon: int = HORIZON,
                            season: int = 7) -> DataFrame:
    """Repeat each series' last observed week over the horizon.

    Step h takes the value on ``L - season + ((h - 1) mod season) + 1`` where
    ``L`` is the last date; imputed days count as observed, and a source day
    before the series' first date gives null.
    """
    # The latest date of each phase is the last season: few rows per series are shuffled.
    phases = regular.groupBy(
        *KEYS, F.pmod(F.unix_date("calendar_date"), F.lit(season)).alias("phase")).agg(
        F.max("calendar_date").alias("date"), F.max_by("value", "calendar_date").alias("value"))
    last = phases.groupBy(*KEYS).agg(
        F.max("date").alias("last_date"),
        F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("known"))
    steps = last.select(*KEYS, "last_date", "known", F.explode(
        F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    source = F.date_add("last_date", (F.lit(1 - season) + (F.col("horizon") - 1) % season)
                        .cast("int"))
    return steps.select(*KEYS, F.col("horizon").cast("long").alias("horizon"),
                        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
                        F.try_element_at("known", source).alias("forecast_value"))


def series_attributes(sales_wide: DataFrame, *columns: str) -> DataFrame:
    """One row per item and store with the value of each column in its sales rows;
    ``'unknown'`` where that is null or the rows disagree."""
    def single(col: str):
        ok = ((F.min(col) == F.max(col)) & (F.count_if(F.col(col).isNull()) == 0))
        return F.when(ok, F.min(col)).otherwise(F.lit("unknown")).alias(col)

    return sales_wide.groupBy(*KEYS).agg(*[single(c) for c in columns])


def forecast_accuracy(backtest: DataFrame, sales_wide: DataFrame) -> DataFrame:
    """Backtest errors per department and store as shares of the units sold.

    ``wape`` adds up the absolute errors of all held-out days and divides them by the
    units of those days; ``naive_wape`` does so for the repeated last week.
    """
    rows = backtest.join(series_attributes(sales_wide, "dept_id"), KEYS, "left").groupBy(
        F.coalesce("dept_id", F.lit("unknown")).alias("dept_id"), "store_id").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("actual_units").alias("actual_units"),
        F.sum(F.col("mae") * F.col("n_test")).alias("missed"),
        F.sum(F.col("naive_mae") * F.col("n_test")).alias("naive_missed"))
    units = F.nullif(F.col("actual_units"), F.lit(0.0))
    return rows.select("dept_id", "store_id", "n_series", "actual_units",
                       (F.col("missed") / units).alias("wape"),
                       (F.col("naive_missed") / units).alias("naive_wape"))


def forecast_rollup(forecast: DataFrame, sales_wide: DataFrame) -> DataFrame:
    """Bottom-up sums of point forecasts to store, state, department and total.

    A series' state and department come from its wide sales rows (exact
    ``item_id`` and ``store_id`` match); a missing, null or conflicting value
    becomes ``'unknown'``.  Interval bounds are not summed - they do not add.
    """
    attrs = series_attributes(sales_wide, "state_id", "dept_id")
    rows = forecast.join(attrs, KEYS, "left").select(
        "forecast_timestamp", "forecast_value",
        F.coalesce("state_id", F.lit("unknown")).alias("state_id"),
        F.coalesce("dept_id", F.lit("unknown")).alias("dept_id"), "store_id")
    levels = F.array(
        F.struct(F.lit("total").alias("level"), F.lit("all").alias("key")),
        F.struct(F.lit("state").alias("level"), F.col("state_id").alias("key")),
        F.struct(F.lit("store").alias("level"), F.col("store_id").alias("key")),
        F.struct(F.lit("dept").alias("level"), F.col("dept_id").alias("key")))
    stacked = rows.select("forecast_timestamp", "forecast_value", F.explode(levels).alias("l"))
    return stacked.groupBy(F.col("l.level").alias("level"), F.col("l.key").alias("key"),
                           "forecast_timestamp").agg(F.sum("forecast_value").alias(
                               "forecast_value"))


def select_arima_order(models: DataFrame) -> DataFrame:
    """The order chosen per series: p, d, q, whether a drift term is used, AIC."""
    drift = (F.col("d") == 1) & (F.col("constant") != 0)
    return models.select(*KEYS, "p", "d", "q", drift.alias("drift"), "aic", "sigma2", "status")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# baseline forecast above.

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH r AS ({REGULARIZE_SERIES_SQL}),
l AS (SELECT item_id, store_id, MAX(calendar_date) AS last_date FROM r GROUP BY 1, 2),
h AS (SELECT l.*, CAST(t.h AS BIGINT) AS horizon FROM l, range(1, 29) t(h))
SELECT h.item_id, h.store_id, h.horizon,
       CAST(h.last_date + CAST(h.horizon AS INTEGER) AS DATE) AS forecast_date,
       r.value AS forecast_value
FROM h LEFT JOIN r ON r.item_id = h.item_id AND r.store_id = h.store_id
  AND r.calendar_date = CAST(h.last_date - 6 + CAST((h.horizon - 1) % 7 AS INTEGER) AS DATE)
"""
