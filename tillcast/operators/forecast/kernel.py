"""Per-series preparation in NumPy for the fitting tasks.

Model fitting already runs per series in a Python worker (see
:mod:`tillcast.operators.forecast.models`).  Running the preparation steps in
the same task - on the series' own ~2,000 rows - saves the chain of window
sorts that the DataFrame versions in :mod:`tillcast.operators.forecast.prepare`
need, so training shuffles the four-column training frame once and does all
per-series work in one pass.

The definitions are exactly those of ``prepare.py`` (same windows, same running
sum formulas and thresholds); a test keeps the two paths equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.operators.forecast.prepare import FREQUENCY_GAPS, SEASONAL_PERIODS


@dataclass
class PreparedSeries:
    days: np.ndarray          # grid days (days since 1970-01-01), consecutive
    value: np.ndarray         # regular values (averaged or interpolated)
    imputed: np.ndarray
    cleaned: np.ndarray
    spike: np.ndarray
    adjusted: np.ndarray
    step: np.ndarray
    seasonal: dict            # period -> (f_ratio or None, is_seasonal, n_used)
    seasonal_7: np.ndarray
    seasonal_365: np.ndarray
    frequency: str
    n_obs: int
    step_delta: np.ndarray = None

    def trend(self, half_width: int = 3) -> np.ndarray:
        """Mean of what remains after the seasonal parts over the centred
        ``2 * half_width + 1`` rows that exist."""
        r = self.adjusted - self.seasonal_7 - self.seasonal_365
        n = len(r)
        s = np.concatenate([[0.0], np.cumsum(r)])
        idx = np.arange(n)
        lo = np.maximum(idx - half_width, 0)
        hi = np.minimum(idx + half_width, n - 1)
        return (s[hi + 1] - s[lo]) / (hi - lo + 1)


def regularize(days: np.ndarray, sales: np.ndarray):
    """Average repeated days, then interpolate missing days linearly."""
    order = np.argsort(days, kind="stable")
    obs_days, obs = days[order].astype(np.int64), sales[order].astype(float)
    if np.any(obs_days[1:] == obs_days[:-1]):
        means = pd.Series(obs).groupby(obs_days).mean()
        obs_days, obs = means.index.to_numpy(dtype=np.int64), means.to_numpy()
    grid = np.arange(obs_days[0], obs_days[-1] + 1, dtype=np.int64)
    if len(grid) == len(obs_days):
        return grid, obs, np.zeros(len(grid), dtype=bool), obs_days
    pos = np.searchsorted(obs_days, grid, side="right") - 1
    d0, v0 = obs_days[pos], obs[pos]
    nxt = np.minimum(pos + 1, len(obs_days) - 1)
    d1, v1 = obs_days[nxt], obs[nxt]
    exact = grid == d0
    with np.errstate(invalid="ignore", divide="ignore"):
        frac = (grid - d0) / np.where(d1 == d0, 1, d1 - d0)
    value = np.where(exact, v0, v0 + (v1 - v0) * frac)
    return grid, value, ~exact, obs_days


def frequency_of(obs_days: np.ndarray) -> str:
    gaps = np.diff(obs_days)
    counts = [(int(np.sum((gaps >= lo) & (gaps <= hi))), -rank, name)
              for rank, (name, lo, hi) in enumerate(FREQUENCY_GAPS)]
    return max(counts)[2]


def _window_medians(value: np.ndarray, half_width: int) -> np.ndarray:
    """Median of the rows from ``half_width`` before to ``half_width`` after each row that
    exist."""
    n = len(value)
    padded = np.full(n + 2 * half_width, np.inf)
    padded[half_width:half_width + n] = value
    windows = np.sort(sliding_window_view(padded, 2 * half_width + 1), axis=1)
    # Missing rows sort to the end, so a window's own rows come first.
    rows = np.arange(n)
    size = np.minimum(rows + half_width, n - 1) - np.maximum(rows - half_width, 0) + 1
    return (windows[rows, (size - 1) // 2] + windows[rows, size // 2]) / 2


def clean_spikes(value: np.ndarray, half_width: int = 14, threshold: float = 5.0):
    med = _window_medians(value, half_width)
    resid = value - med
    mad = float(np.median(np.abs(resid)))
    spike = (mad > 0) & (np.abs(resid) > threshold * 1.4826 * mad)
    return np.where(spike, med, value), spike


def _running(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(x)])


def adjust_steps(cleaned: np.ndarray, width: int = 28, threshold: float = 6.0):
    """Adjusted values, step flags and the delta of each step (NaN elsewhere)."""
    x = cleaned
    n = len(x)
    adjusted, step = x.copy(), np.zeros(n, dtype=bool)
    step_delta = np.full(n, np.nan)
    if n < 2 * width:
        return adjusted, step, step_delta
    s, q = _running(x), _running(x * x)
    i = np.arange(width, n - width + 1)
    w = float(width)
    sum_a, sum_b = s[i + width] - s[i], s[i] - s[i - width]
    sq_a, sq_b = q[i + width] - q[i], q[i] - q[i - width]
    delta = sum_a / w - sum_b / w
    var_a = np.maximum((sq_a - sum_a * sum_a / w) / (w - 1), 0.0)
    var_b = np.maximum((sq_b - sum_b * sum_b / w) / (w - 1), 0.0)
    se = np.sqrt((var_a + var_b) / w)
    cand = (se > 0) & (np.abs(delta) > threshold * se)
    ci, cd = i[cand], delta[cand]
    mags = np.abs(cd)
    shift = np.zeros(n)
    for k, (pos, d) in enumerate(zip(ci, cd)):
        near = np.abs(ci - pos) <= width
        before = (ci < pos) & (ci >= pos - width)
        if mags[k] >= mags[near].max() and not np.any(mags[before] >= mags[k]):
            step[pos] = True
            step_delta[pos] = d
            shift[:pos] += d
    return x + shift, step, step_delta


def _bounds(period: int) -> tuple[int, int]:
    if period % 2:
        h = (period - 1) // 2
        return -h, h
    return -(period // 2), period // 2 - 1


def detrended(x: np.ndarray, period: int) -> np.ndarray:
    """x minus its centred mean of ``period`` rows; NaN without a full window."""
    n = len(x)
    lo, hi = _bounds(period)
    out = np.full(n, np.nan)
    idx = np.arange(n)
    full = (idx + lo >= 0) & (idx + hi <= n - 1)
    s = _running(x)
    k = idx[full]
    out[full] = x[full] - (s[k + hi + 1] - s[k + lo]) / period
    return out


def seasonality_test(x: np.ndarray, period: int, ratio: float = 3.0):
    d = detrended(x, period)
    ok = ~np.isnan(d)
    n_used = int(ok.sum())
    if len(x) < 3 * period or n_used <= period:
        return None, False, n_used
    phase = np.arange(len(x)) % period
    xs, ph = d[ok], phase[ok]
    n_k = np.bincount(ph, minlength=period).astype(float)
    s_k = np.bincount(ph, weights=xs, minlength=period)
    q = float(np.sum(xs * xs))
    has = n_k > 0
    ss_k = float(np.sum(s_k[has] ** 2 / n_k[has]))
    s = float(s_k.sum())
    between = (ss_k - s * s / n_used) / (period - 1)
    within = (q - ss_k) / (n_used - period)
    if within <= 0:
        return None, False, n_used
    f = between / within
    return f, bool(f > ratio), n_used


def seasonal_component(r: np.ndarray, period: int) -> np.ndarray:
    d = detrended(r, period)
    ok = ~np.isnan(d)
    phase = np.arange(len(r)) % period
    n_k = np.bincount(phase[ok], minlength=period).astype(float)
    s_k = np.bincount(phase[ok], weights=d[ok], minlength=period)
    with np.errstate(invalid="ignore", divide="ignore"):
        m_k = np.where(n_k > 0, s_k / np.where(n_k > 0, n_k, 1), np.nan)
    centred = m_k - np.nansum(m_k) / period
    comp = centred[phase]
    return np.where(np.isnan(comp), 0.0, comp)


def cleaned_series(days: np.ndarray, sales: np.ndarray) -> dict[str, np.ndarray]:
    """The first steps of :func:`prepare_series` alone: regular grid and spike cleaning."""
    grid, value, imputed, _ = regularize(days, sales)
    cleaned, spike = clean_spikes(value)
    return {"days": grid, "value": value, "imputed": imputed, "cleaned": cleaned, "spike": spike}


def prepare_series(days: np.ndarray, sales: np.ndarray) -> PreparedSeries:
    """Regular grid, spike cleaning, level shifts, seasonality and seasonal parts."""
    grid, value, imputed, obs_days = regularize(days, sales)
    freq = frequency_of(obs_days)
    cleaned, spike = clean_spikes(value)
    adjusted, step, step_delta = adjust_steps(cleaned)
    seasonal = {p: seasonality_test(adjusted, p) for p in SEASONAL_PERIODS.get(freq, [7, 365])}
    s7 = seasonal_component(adjusted, 7) if seasonal.get(7, (None, False))[1] else \
        np.zeros(len(adjusted))
    r1 = adjusted - s7
    s365 = seasonal_component(r1, 365) if seasonal.get(365, (None, False))[1] else \
        np.zeros(len(adjusted))
    return PreparedSeries(grid, value, imputed, cleaned, spike, adjusted, step, seasonal, s7,
                          s365, freq, len(obs_days), step_delta)
