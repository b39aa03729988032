"""The per-series NumPy preparation equals the DataFrame preparation."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators.forecast import kernel, prepare
from tillcast.plans import jobs

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(scope="module")
def frames(spark, small_dir):
    training = jobs.training_frame(spark, small_dir).where(F.col("calendar_date").isNotNull())
    regular = prepare.regularize_series(training)
    stepped = prepare.adjust_steps(prepare.clean_spikes(regular), keep_value=True)
    season = prepare.detect_seasonality(stepped, prepare.infer_frequency(training))
    decomposed = prepare.decompose_series(stepped, season)
    return training.collect(), stepped.collect(), season.collect(), decomposed.collect()


def _by_series(rows):
    out = {}
    for r in rows:
        out.setdefault((r.item_id, r.store_id), []).append(r)
    return out


def test_kernel_matches_dataframe_steps(frames):
    training, stepped, season, decomposed = frames
    steps_by, season_by, dec_by = _by_series(stepped), _by_series(season), _by_series(decomposed)
    for key, rows in _by_series(training).items():
        days = np.array([(r.calendar_date - EPOCH).days for r in rows])
        prepared = kernel.prepare_series(days, np.array([r.sales for r in rows], dtype=float))
        ref = sorted(steps_by[key], key=lambda r: r.calendar_date)
        assert len(ref) == len(prepared.days)
        assert np.allclose([r.cleaned for r in ref], prepared.cleaned, atol=1e-9)
        assert np.allclose([r.adjusted for r in ref], prepared.adjusted, atol=1e-6)
        assert [r.step for r in ref] == list(prepared.step)
        flags = {r.period: r.seasonal for r in season_by[key]}
        assert flags == {p: v[1] for p, v in prepared.seasonal.items()}
        dec = sorted(dec_by[key], key=lambda r: r.calendar_date)
        assert np.allclose([r.seasonal_7 for r in dec], prepared.seasonal_7, atol=1e-6)
        assert np.allclose([r.seasonal_365 for r in dec], prepared.seasonal_365, atol=1e-6)


def test_decomposition_and_seasonality_jobs_match_dataframe_steps(spark, small_dir, frames):
    _, _, season, decomposed = frames
    got = {(r.item_id, r.store_id, r.calendar_date): r
           for r in jobs.decompose_series(spark, small_dir).collect()}
    assert len(got) == len(decomposed)
    for r in decomposed:
        g = got[(r.item_id, r.store_id, r.calendar_date)]
        for c in ("value", "trend", "seasonal_7", "seasonal_365", "spike", "step", "residual"):
            assert getattr(g, c) == pytest.approx(getattr(r, c), abs=1e-6), c
    tests = {(r.item_id, r.store_id, r.period): r
             for r in jobs.detect_seasonality(spark, small_dir).collect()}
    assert len(tests) == len(season)
    for r in season:
        g = tests[(r.item_id, r.store_id, r.period)]
        assert (g.n_used, g.seasonal) == (r.n_used, r.seasonal)
        assert (g.f_ratio is None) == (r.f_ratio is None)
        if r.f_ratio is not None:
            assert g.f_ratio == pytest.approx(r.f_ratio, rel=1e-6)


def test_cleaning_alone_equals_the_first_steps_of_preparation():
    days = np.delete(np.arange(15000, 15400), [5, 77])
    sales = np.arange(len(days)) % 7 + np.where(days == 15200, 90.0, 0.0)
    alone, whole = kernel.cleaned_series(days, sales), kernel.prepare_series(days, sales)
    assert alone["spike"].any() and alone["imputed"].sum() == 2
    for name, values in alone.items():
        np.testing.assert_array_equal(values, getattr(whole, name))
