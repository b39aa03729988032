"""Series preparation before model fitting, as DataFrame window jobs.

The steps follow the usual automatic-forecasting recipe: infer the spacing,
put each series on a regular daily grid, clean isolated spikes, remove level
shifts, test for weekly and yearly cycles and split the history into trend,
seasonal parts and residual.

All steps work per series ``(item_id, store_id)``.  The input is hash
partitioned by series once (:func:`regularize_series`); every later window,
per-phase aggregate and per-series join is clustered on a superset of those
keys, so Spark reuses that partitioning and only re-sorts.

Wide frames are never evaluated as sliding aggregates (Spark re-aggregates
the whole frame per row).  Window sums come from running sums: the sum of rows
a..b is ``S[b] - S[a-1]`` with ``S`` the running sum, read through ``lead`` and
``lag``.  The 29-row median reads its neighbours with offset functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import SERIES_KEYS
from tillcast.operators.facts import TRAINING_FRAME_SQL

KEYS = list(SERIES_KEYS)

# Gap classes (days between neighbouring dates), finest first.
FREQUENCY_GAPS = [
    ("daily", 1, 1), ("weekly", 7, 7), ("monthly", 28, 31), ("quarterly", 89, 92),
    ("yearly", 365, 366),
]
# Candidate seasonal periods per frequency.
SEASONAL_PERIODS = {"daily": [7, 365], "weekly": [52], "monthly": [12], "quarterly": [4],
                    "yearly": []}


def _by_date(*extra: str) -> Window:
    return Window.partitionBy(*KEYS, *extra).orderBy("calendar_date")


def _series(*extra: str) -> Window:
    return Window.partitionBy(*KEYS, *extra)


def by_series(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by series; every later step reuses this layout."""
    if partitions:
        return df.repartition(partitions, *KEYS)
    return df.repartition(*KEYS)


def infer_frequency(training: DataFrame) -> DataFrame:
    """Observation spacing per series from the gaps between its distinct dates.

    A gap of 1 day is daily, 7 weekly, 28-31 monthly, 89-92 quarterly and
    365-366 yearly; the class with most gaps wins, ties going to the finer
    one, and a series with no classified gap is daily.
    """
    dates = training.where(F.col("calendar_date").isNotNull()).select(
        *KEYS, "calendar_date").distinct()
    gap = F.datediff("calendar_date", F.lag("calendar_date").over(_by_date()))
    gaps = dates.withColumn("gap", gap)
    counts = [F.count_if(F.col("gap").between(lo, hi)).alias(f"n_{name}")
              for name, lo, hi in FREQUENCY_GAPS]
    per = gaps.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_dates"), *counts)
    best = F.greatest(*[F.struct(F.col(f"n_{name}").alias("n"), F.lit(-rank).alias("r"),
                                 F.lit(name).alias("name"))
                        for rank, (name, _, _) in enumerate(FREQUENCY_GAPS)])
    return per.select(*KEYS, best["name"].alias("frequency"), "n_dates")


def regularize_series(training: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each series on a gap-free daily grid from its first to its last date.

    Repeated dates are averaged (``imputed`` false); a missing day takes the
    linear interpolation in time between the nearest observed days on either
    side (``imputed`` true).  Zero is an observation, not a gap.  Missing days
    are generated from each observed day up to the next one, so no join with
    a calendar is needed.
    """
    observed = (by_series(training.where(F.col("calendar_date").isNotNull()), partitions)
                .groupBy(*KEYS, "calendar_date").agg(F.avg("sales").alias("value")))
    w = _by_date()
    nxt = observed.select(*KEYS, F.col("calendar_date").alias("d0"), F.col("value").alias("v0"),
                          F.lead("calendar_date").over(w).alias("d1"),
                          F.lead("value").over(w).alias("v1"))
    span = F.when(F.col("d1").isNull(), F.array(F.col("d0"))).otherwise(
        F.sequence(F.col("d0"), F.date_sub(F.col("d1"), 1)))
    grid = nxt.select(*KEYS, "d0", "v0", "d1", "v1", F.explode(span).alias("calendar_date"))
    frac = F.datediff("calendar_date", "d0") / F.datediff("d1", "d0")
    value = F.when(F.col("calendar_date") == F.col("d0"), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * frac)
    return grid.select(*KEYS, "calendar_date", value.alias("value"),
                       (F.col("calendar_date") != F.col("d0")).alias("imputed"))


def _median_of(values: list[Column]) -> Column:
    """Median of the non-null values (mean of the middle two for an even count)."""
    arr = F.array_sort(F.array_compact(F.array(*values)))
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    return (lo + hi) / 2


def clean_spikes(regular: DataFrame, half_width: int = 14, threshold: float = 5.0) -> DataFrame:
    """Flag isolated spikes and dips and replace them with the local median.

    ``med`` is the median of the values from ``half_width`` rows before to
    ``half_width`` rows after (those that exist).  A row is a spike when the
    series' median absolute residual (MAD) is positive and the row's residual
    exceeds ``threshold * 1.4826 * MAD``.  With a MAD of 0 nothing is flagged,
    so a mostly-zero series keeps its sales.
    """
    w = _by_date()
    v = F.col("value")
    around = ([F.lag(v, k).over(w) for k in range(half_width, 0, -1)] + [v]
              + [F.lead(v, k).over(w) for k in range(1, half_width + 1)])
    with_med = regular.select(*KEYS, "calendar_date", "value", _median_of(around).alias("med"))
    resid = F.col("value") - F.col("med")
    mad = F.percentile(F.abs(resid), 0.5).over(_series())
    flagged = with_med.withColumn("mad", mad)
    spike = (F.col("mad") > 0) & (F.abs(resid) > F.lit(threshold * 1.4826) * F.col("mad"))
    return flagged.select(*KEYS, "calendar_date", "value",
                          F.when(spike, F.col("med")).otherwise(F.col("value")).alias("cleaned"),
                          spike.alias("spike"))


def _window_sum(running: str, start: int, end: int, w: Window) -> Column:
    """Sum of rows ``start..end`` relative to the current row from a running sum.

    Rows outside the series contribute 0 at the lower end; the caller checks
    that the upper end exists.
    """
    upper = F.col(running) if end == 0 else (
        F.lead(running, end).over(w) if end > 0 else F.lag(running, -end).over(w))
    lower = F.lag(running, 1 - start, 0.0).over(w) if start <= 0 else F.lead(
        running, start - 1).over(w)
    return upper - lower


def adjust_steps(cleaned: DataFrame, width: int = 28, threshold: float = 6.0,
                 keep_value: bool = False) -> DataFrame:
    """Find abrupt level changes and shift earlier history to the latest level.

    For a row with ``width`` rows before it and ``width - 1`` after it,
    ``delta`` is the mean of the ``width`` rows starting there minus the mean
    of the ``width`` rows before, and ``se`` the standard error from their
    sample variances.  A candidate has ``se > 0`` and ``|delta| > threshold *
    se``; a step is a candidate whose ``|delta|`` is the largest among the
    candidates within ``width`` rows either side, the earliest winning ties.
    ``adjusted`` adds every later step's delta, so history is expressed at the
    latest level.

    Candidates are rare, so the neighbourhood comparison runs on the candidate
    rows only, and each series' steps come back as a short list joined on the
    series key (both sides share the series partitioning).
    """
    w = _by_date()
    x = F.col("cleaned")
    base = cleaned.select(
        *KEYS, "calendar_date", "value", "cleaned",
        F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(_series()).alias("cnt"),
        F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s1"),
        F.sum(x * x).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s2"))
    n = float(width)
    sum_a = _window_sum("s1", 0, width - 1, w)
    sum_b = _window_sum("s1", -width, -1, w)
    sq_a = _window_sum("s2", 0, width - 1, w)
    sq_b = _window_sum("s2", -width, -1, w)
    stats = base.select(
        *KEYS, "calendar_date", "value", "cleaned", "rn", "cnt",
        (sum_a / n - sum_b / n).alias("delta"),
        F.greatest((sq_a - sum_a * sum_a / n) / (n - 1), F.lit(0.0)).alias("var_a"),
        F.greatest((sq_b - sum_b * sum_b / n) / (n - 1), F.lit(0.0)).alias("var_b"))
    se = F.sqrt((F.col("var_a") + F.col("var_b")) / n)
    eligible = (F.col("rn") > width) & (F.col("cnt") - F.col("rn") >= width - 1)
    cand = stats.where(eligible & (se > 0) & (F.abs(F.col("delta")) > threshold * se))
    cw = Window.partitionBy(*KEYS).orderBy("rn")
    mag = F.abs(F.col("delta"))
    ranked = cand.select(
        *KEYS, "rn", "delta",
        F.max(mag).over(cw.rangeBetween(-width, width)).alias("near_max"),
        F.max(mag).over(cw.rangeBetween(-width, -1)).alias("before_max"))
    steps = ranked.where((mag >= F.col("near_max"))
                         & (F.col("before_max").isNull() | (F.col("before_max") < mag)))
    per_series = steps.groupBy(*KEYS).agg(
        F.collect_list(F.struct("rn", "delta")).alias("steps"))
    joined = stats.join(per_series, KEYS, "left")
    here = F.filter(F.coalesce(F.col("steps"), F.array()), lambda s: s["rn"] == F.col("rn"))
    later = F.filter(F.coalesce(F.col("steps"), F.array()), lambda s: s["rn"] > F.col("rn"))
    shift = F.aggregate(later, F.lit(0.0), lambda acc, s: acc + s["delta"])
    return joined.select(
        *KEYS, "calendar_date", *(["value"] if keep_value else []),
        "cleaned", (F.col("cleaned") + shift).alias("adjusted"),
        (F.size(here) > 0).alias("step"),
        F.try_element_at(here, F.lit(1))["delta"].alias("step_delta"))


def _centred_bounds(period: int) -> tuple[int, int]:
    """Row offsets of a centred window of ``period`` rows."""
    if period % 2:
        h = (period - 1) // 2
        return -h, h
    return -(period // 2), period // 2 - 1


ALL_PERIODS = sorted({p for ps in SEASONAL_PERIODS.values() for p in ps})


def _candidate_periods(frequency: Column) -> Column:
    """Array of candidate periods for a frequency name (daily when unknown)."""
    expr = None
    for name, ps in SEASONAL_PERIODS.items():
        arr = F.array(*[F.lit(p) for p in ps]) if ps else F.array().cast("array<int>")
        expr = F.when(frequency == name, arr) if expr is None else expr.when(frequency == name, arr)
    return expr.otherwise(F.array(*[F.lit(p) for p in SEASONAL_PERIODS["daily"]]))


def _detrended(rows: DataFrame, value: str, periods: list[int]) -> DataFrame:
    """Add ``rn``, ``cnt`` and, per period p, ``x_p``: value minus the centred
    mean of p rows (null without a full window).  One window pass serves all
    periods."""
    w = _by_date()
    base = rows.select(
        "*", F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(_series()).alias("cnt"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    cols = []
    for p in periods:
        lo, hi = _centred_bounds(p)
        full = (F.col("rn") + lo >= 1) & (F.col("rn") + hi <= F.col("cnt"))
        cols.append(F.when(full, F.col(value) - _window_sum("_run", lo, hi, w) / p)
                    .alias(f"x_{p}"))
    return base.select("*", *cols).drop("_run")


def detect_seasonality(adjusted: DataFrame, frequency: DataFrame | None = None,
                       ratio: float = 3.0) -> DataFrame:
    """Phase variance-ratio test per series and candidate period.

    ``adjusted`` carries ``adjusted`` values per series and date; ``frequency``
    (from :func:`infer_frequency`) selects the candidate periods (7 and 365
    for daily series, 52 weekly, 12 monthly, 4 quarterly; daily when absent).
    With fewer than three cycles of rows the period is not seasonal.
    Otherwise values are detrended by a centred mean of one period, rows
    without a full window are dropped (``n_used`` rows remain), and
    ``f_ratio`` is the between-phase mean square over the within-phase one;
    ``seasonal`` is ``f_ratio > ratio``.
    """
    rows = adjusted.select(*KEYS, "calendar_date", "adjusted")
    if frequency is not None:
        rows = rows.join(frequency.select(*KEYS, "frequency"), KEYS, "left")
    else:
        rows = rows.withColumn("frequency", F.lit("daily"))
    d = _detrended(rows, "adjusted", ALL_PERIODS)
    pairs = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"x_{p}").alias("x"))
                      for p in ALL_PERIODS])
    wanted = _candidate_periods(F.col("frequency"))
    stacked = d.select(*KEYS, "rn", "cnt", F.explode(
        F.filter(pairs, lambda e: F.array_contains(wanted, e["period"]))).alias("e"))
    stacked = stacked.select(*KEYS, "rn", "cnt", F.col("e.period").alias("period"),
                             F.col("e.x").alias("x"))
    phase = ((F.col("rn") - 1) % F.col("period")).alias("phase")
    per_phase = stacked.groupBy(*KEYS, "period", phase).agg(
        F.max("cnt").alias("cnt"), F.count("x").alias("n_k"), F.sum("x").alias("s_k"),
        F.sum(F.col("x") * F.col("x")).alias("q_k"))
    stats = per_phase.groupBy(*KEYS, "period").agg(
        F.max("cnt").alias("cnt"), F.sum("n_k").alias("n_used"), F.sum("s_k").alias("s"),
        F.sum(F.when(F.col("n_k") > 0, F.col("s_k") * F.col("s_k") / F.col("n_k")))
        .alias("ss_k"), F.sum("q_k").alias("q"))
    period = F.col("period")
    between = F.try_divide(F.col("ss_k") - F.try_divide(F.col("s") * F.col("s"),
                                                        F.col("n_used")), period - 1)
    within = F.try_divide(F.col("q") - F.col("ss_k"), F.col("n_used") - period)
    enough = (F.col("cnt") >= 3 * period) & (F.col("n_used") > period)
    f_ratio = F.when(enough & (within > 0), between / within)
    return stats.select(*KEYS, period.cast("long").alias("period"),
                        F.col("n_used").cast("long").alias("n_used"), f_ratio.alias("f_ratio"),
                        F.coalesce(f_ratio > ratio, F.lit(False)).alias("seasonal"))


def _seasonal_component(rows: DataFrame, value: str, period: int, flag: str,
                        out: str) -> DataFrame:
    """Add column ``out``: the centred phase means of ``value`` for ``period``
    on series where ``flag`` is true, 0 elsewhere."""
    d = _detrended(rows, value, [period]).withColumnRenamed(f"x_{period}", "_x")
    d = d.withColumn("_phase", (F.col("rn") - 1) % period)
    d = d.withColumn("_m", F.avg("_x").over(_series("_phase"))).withColumn(
        "_n", F.count("_x").over(_series("_phase")))
    mean_of_means = F.sum(F.when(F.col("_x").isNotNull(), F.col("_m") / F.col("_n"))).over(
        _series()) / period
    comp = F.when(F.col(flag) & F.col("_m").isNotNull(), F.col("_m") - mean_of_means).otherwise(
        F.lit(0.0))
    return d.withColumn(out, comp).drop("_x", "rn", "cnt", "_phase", "_m", "_n")


def decompose_series(stepped: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Split each history into trend, weekly and yearly seasonal parts, spikes, steps, residual.

    ``stepped`` is :func:`adjust_steps` output with the raw ``value`` kept
    (``keep_value=True``) and ``seasonality`` :func:`detect_seasonality`
    output.  Seasonal periods marked seasonal are removed shortest first; the
    trend is the centred 7-row mean of what remains.  By construction
    ``value = trend + seasonal_7 + seasonal_365 + spike + step + residual``.
    """
    flags = seasonality.groupBy(*KEYS).agg(
        F.max(F.when(F.col("period") == 7, F.col("seasonal"))).alias("is_7"),
        F.max(F.when(F.col("period") == 365, F.col("seasonal"))).alias("is_365"))
    rows = (stepped.join(flags, KEYS, "left")
            .withColumn("is_7", F.coalesce(F.col("is_7"), F.lit(False)))
            .withColumn("is_365", F.coalesce(F.col("is_365"), F.lit(False))))
    s7 = _seasonal_component(rows, "adjusted", 7, "is_7", "seasonal_7")
    s7 = s7.withColumn("_r1", F.col("adjusted") - F.col("seasonal_7"))
    s365 = _seasonal_component(s7, "_r1", 365, "is_365", "seasonal_365")
    r2 = F.col("_r1") - F.col("seasonal_365")
    trend = F.avg(r2).over(_by_date().rowsBetween(-3, 3))
    done = s365.withColumn("trend", trend)
    return done.select(
        *KEYS, "calendar_date", "value", "trend", "seasonal_7", "seasonal_365",
        (F.col("value") - F.col("cleaned")).alias("spike"),
        (F.col("cleaned") - F.col("adjusted")).alias("step"),
        (F.col("adjusted") - F.col("trend") - F.col("seasonal_7") - F.col("seasonal_365"))
        .alias("residual"),
        "adjusted")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the steps
# above.  Each constant computes what its name says.

INFER_FREQUENCY_SQL = f"""
WITH d AS (SELECT DISTINCT item_id, store_id, calendar_date FROM ({TRAINING_FRAME_SQL})
           WHERE calendar_date IS NOT NULL),
g AS (SELECT *, date_diff('day', lag(calendar_date) OVER (PARTITION BY item_id, store_id
                                                          ORDER BY calendar_date),
                          calendar_date) AS gap FROM d),
c AS (SELECT item_id, store_id, count(*) AS n_dates,
             count(*) FILTER (WHERE gap = 1) AS n1, count(*) FILTER (WHERE gap = 7) AS n7,
             count(*) FILTER (WHERE gap BETWEEN 28 AND 31) AS n30,
             count(*) FILTER (WHERE gap BETWEEN 89 AND 92) AS n90,
             count(*) FILTER (WHERE gap BETWEEN 365 AND 366) AS n365
      FROM g GROUP BY item_id, store_id)
SELECT item_id, store_id,
       CASE WHEN n1 >= n7 AND n1 >= n30 AND n1 >= n90 AND n1 >= n365 THEN 'daily'
            WHEN n7 >= n30 AND n7 >= n90 AND n7 >= n365 THEN 'weekly'
            WHEN n30 >= n90 AND n30 >= n365 THEN 'monthly'
            WHEN n90 >= n365 THEN 'quarterly' ELSE 'yearly' END AS frequency,
       n_dates
FROM c
"""

REGULARIZE_SERIES_SQL = f"""
WITH o AS (SELECT item_id, store_id, calendar_date, AVG(sales) AS value
           FROM ({TRAINING_FRAME_SQL}) WHERE calendar_date IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, lead(calendar_date) OVER w AS d1, lead(value) OVER w AS v1 FROM o
      WINDOW w AS (PARTITION BY item_id, store_id ORDER BY calendar_date)),
g AS (SELECT item_id, store_id, calendar_date AS d0, value AS v0, d1, v1,
             CAST(unnest(generate_series(calendar_date, COALESCE(d1 - 1, calendar_date),
                                         INTERVAL 1 DAY)) AS DATE) AS calendar_date
      FROM n)
SELECT item_id, store_id, calendar_date,
       CASE WHEN calendar_date = d0 THEN v0
            ELSE v0 + (v1 - v0) * (date_diff('day', d0, calendar_date)
                                   / date_diff('day', d0, d1)) END AS value,
       calendar_date <> d0 AS imputed
FROM g
"""

CLEAN_SPIKES_SQL = f"""
WITH r AS ({REGULARIZE_SERIES_SQL}),
m AS (SELECT *, median(value) OVER (PARTITION BY item_id, store_id ORDER BY calendar_date
                                    ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING) AS med
      FROM r),
a AS (SELECT *, median(abs(value - med)) OVER (PARTITION BY item_id, store_id) AS mad FROM m),
s AS (SELECT *, COALESCE(mad > 0 AND abs(value - med) > 7.413 * mad, false) AS spike FROM a)
SELECT item_id, store_id, calendar_date, value,
       CASE WHEN spike THEN med ELSE value END AS cleaned, spike
FROM s
"""

ADJUST_STEPS_SQL = f"""
WITH c AS ({CLEAN_SPIKES_SQL}),
s AS (SELECT *, row_number() OVER w AS rn,
             count(*) OVER (PARTITION BY item_id, store_id) AS cnt,
             avg(cleaned) OVER (w ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING) AS ma,
             avg(cleaned) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mb,
             var_samp(cleaned) OVER (w ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING) AS va,
             var_samp(cleaned) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS vb
      FROM c WINDOW w AS (PARTITION BY item_id, store_id ORDER BY calendar_date)),
k AS (SELECT *, ma - mb AS delta, sqrt((va + vb) / 28) AS se FROM s),
cand AS (SELECT *, COALESCE(rn > 28 AND cnt - rn >= 27 AND se > 0 AND abs(delta) > 6 * se,
                            false) AS is_c FROM k),
m AS (SELECT *,
        max(CASE WHEN is_c THEN abs(delta) END) OVER (w ROWS BETWEEN 28 PRECEDING
                                                        AND 28 FOLLOWING) AS near_max,
        max(CASE WHEN is_c THEN abs(delta) END) OVER (w ROWS BETWEEN 28 PRECEDING
                                                        AND 1 PRECEDING) AS before_max
      FROM cand WINDOW w AS (PARTITION BY item_id, store_id ORDER BY calendar_date)),
st AS (SELECT *, is_c AND abs(delta) >= near_max
                 AND (before_max IS NULL OR before_max < abs(delta)) AS step FROM m)
SELECT item_id, store_id, calendar_date, cleaned,
       cleaned + COALESCE(SUM(CASE WHEN step THEN delta END) OVER (
           PARTITION BY item_id, store_id ORDER BY calendar_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adjusted,
       step, CASE WHEN step THEN delta END AS step_delta
FROM st
"""
