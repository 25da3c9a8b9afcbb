"""The residual estimator recovers known coefficients and forecasts from its stored state."""

import sys

import numpy as np
import pytest

from roadcast.operators.sarima import SarimaOrder, _polys, css_residuals, difference, fit_css, forecast_state


def _arma(n, phi, theta, seed, sigma=1.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 200)
    y = np.zeros(n + 200)
    for t in range(1, n + 200):
        y[t] = phi * y[t - 1] + e[t] + theta * e[t - 1]
    return y[200:]


def test_ar1_matches_least_squares():
    y = _arma(3000, 0.6, 0.0, seed=7)
    res = fit_css(y, SarimaOrder.of((1, 0, 0)))
    exact = float(np.dot(y[1:], y[:-1]) / np.dot(y[:-1], y[:-1]))
    assert res["params"][0] == pytest.approx(exact, abs=1e-6)
    fc = forecast_state(SarimaOrder.of((1, 0, 0)), res["params"], res["w_tail"], res["e_tail"], res["y_tail"], 3)
    assert fc == pytest.approx([exact * y[-1], exact ** 2 * y[-1], exact ** 3 * y[-1]])


def test_arma11_recovers_coefficients():
    y = _arma(5000, 0.5, 0.3, seed=3)
    res = fit_css(y, SarimaOrder.of((1, 0, 1)))
    assert res["params"][0] == pytest.approx(0.5, abs=0.06)
    assert res["params"][1] == pytest.approx(0.3, abs=0.06)
    assert res["sigma2"] == pytest.approx(1.0, abs=0.08)


def test_seasonal_difference_and_forecast_continue_pattern():
    s = 24
    t = np.arange(24 * 30)
    y = 10 * np.sin(2 * np.pi * t / s) + 0.01 * t
    order = SarimaOrder.of((0, 1, 0), (0, 1, 0, s))
    w = difference(y, order)
    assert len(w) == len(y) - s - 1 and np.allclose(w, 0, atol=1e-9)
    res = fit_css(y, order)
    fc = forecast_state(order, res["params"], res["w_tail"], res["e_tail"], res["y_tail"], 5)
    future = np.arange(len(y), len(y) + 5)
    assert fc == pytest.approx(10 * np.sin(2 * np.pi * future / s) + 0.01 * future, abs=1e-6)


def test_short_series_fails_cleanly():
    with pytest.raises(ValueError):
        fit_css(np.ones(105), SarimaOrder.of((1, 1, 1), (1, 1, 1, 96)))
    with pytest.raises(ValueError):
        fit_css(np.array([]), SarimaOrder.of((1, 0, 1)))


def test_seasonal_model_fits_and_forecasts_finite():
    rng = np.random.default_rng(11)
    s = 96
    t = np.arange(s * 21)
    y = 5 * np.sin(2 * np.pi * t / s) + rng.normal(0, 1, len(t))
    order = SarimaOrder.of((1, 1, 1), (1, 1, 1, s))
    res = fit_css(y, order)
    assert np.all(np.abs(res["params"]) < 1)
    fc = forecast_state(order, res["params"], res["w_tail"], res["e_tail"], res["y_tail"], 8)
    assert np.all(np.isfinite(fc)) and np.max(np.abs(fc)) < 20


def test_one_step_residuals_per_slot(spark):
    from roadcast.operators.sarima import model_residuals

    y = _arma(400, 0.6, 0.0, seed=5)
    rows = [("r", "15m", 900 * i, float(v)) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "road_id string, granularity string, slot long, residual double")
    order = SarimaOrder.of((1, 0, 0))
    phi = fit_css(y, order)["params"][0]
    got = model_residuals(df, {"15m": order}).orderBy("slot").collect()
    assert len(got) == 400 and got[0].residual == pytest.approx(y[0])
    for r in got[1:5] + got[-5:]:
        i = r.slot // 900
        assert r.residual == pytest.approx(y[i] - phi * y[i - 1])
        assert r.fitted + r.residual == pytest.approx(y[i])


def test_errors_solve_the_model_equation_without_a_loop_over_slots():
    """A fit of a three-week minute series runs fewer lines of Python than it has slots."""
    draw = np.random.default_rng(6)
    for order in (SarimaOrder.of((1, 1, 1), (1, 1, 1, 96)), SarimaOrder.of((1, 0, 1)), SarimaOrder.of((2, 0, 2))):
        w, x = draw.normal(size=400), draw.uniform(-0.5, 0.5, order.n_params)
        ar, ma = _polys(order, x)
        e = css_residuals(w, order, x)
        np.testing.assert_allclose(np.convolve(e, ma)[:400], np.convolve(w, ar)[:400], atol=1e-12)
    y, lines = np.cumsum(draw.normal(size=30_241)) * 0.1 + draw.normal(size=30_241), 0

    def count(frame, event, arg):
        nonlocal lines
        lines += event == "line"
        return count

    before = sys.gettrace()
    sys.settrace(count)
    try:
        fit_css(y, SarimaOrder.of((1, 0, 1)))
    finally:
        sys.settrace(before)
    assert lines < len(y)
