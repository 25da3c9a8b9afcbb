"""Seasonal ARIMA residual model, fitted per series on executors.

MLlib has no ARIMA, so each series is fitted inside ``applyInPandas``: Spark
groups the baseline residuals by series and ships one bounded series (at most
a history window of slots) to one Python worker as an Arrow batch.  The
estimator minimises the conditional sum of squares (Box and Jenkins) with
Levenberg-Marquardt steps; seasonal polynomials are multiplied out so only
their non-zero lags are evaluated.  There is no trend term and no regressor.

A fitted model is one row: its orders, coefficients, the value and error tails
needed to forecast, and summary statistics of its one-step residuals.
Forecasting (``forecast_models``) reads only those rows, so a stored model can
forecast again without refitting.  Failures never raise out of a group; they
are reported in the ``error`` column so the series can fall back on its own.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

MODEL_SCHEMA = StructType([
    StructField("road_id", StringType()), StructField("granularity", StringType()),
    StructField("order", ArrayType(IntegerType())), StructField("params", ArrayType(DoubleType())),
    StructField("sigma2", DoubleType()), StructField("aic", DoubleType()),
    StructField("n_obs", LongType()), StructField("n_resid", LongType()),
    StructField("w_tail", ArrayType(DoubleType())), StructField("e_tail", ArrayType(DoubleType())),
    StructField("y_tail", ArrayType(DoubleType())),
    StructField("bias", DoubleType()), StructField("q_lo", DoubleType()), StructField("q_hi", DoubleType()),
    StructField("resid_std", DoubleType()), StructField("error", StringType()),
])

RESIDUAL_SCHEMA = StructType([
    StructField("road_id", StringType()), StructField("granularity", StringType()),
    StructField("slot", LongType()), StructField("fitted", DoubleType()), StructField("residual", DoubleType()),
])

FORECAST_SCHEMA = StructType([
    StructField("road_id", StringType()), StructField("granularity", StringType()),
    StructField("k", IntegerType()), StructField("residual_forecast", DoubleType()),
    StructField("error", StringType()),
])

_BOUND = 0.995


def _ship_by_value() -> None:
    """Send this module's code with the task, so workers need no installed copy of the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SarimaOrder:
    """(p, d, q) x (P, D, Q, s); only p, q, P, Q in {0, 1, ...} and d, D >= 0."""
    p: int
    d: int
    q: int
    P: int = 0
    D: int = 0
    Q: int = 0
    s: int = 0

    @classmethod
    def of(cls, order, seasonal=(0, 0, 0, 0)) -> "SarimaOrder":
        p, d, q = (int(x) for x in order)
        P, D, Q, s = (int(x) for x in seasonal)
        if s <= 1:
            P = D = Q = s = 0
        return cls(p, d, q, P, D, Q, s)

    def as_list(self) -> list[int]:
        return [self.p, self.d, self.q, self.P, self.D, self.Q, self.s]

    @property
    def n_params(self) -> int:
        return self.p + self.q + self.P + self.Q


def _lag_poly(coefs, step: int, sign: float) -> np.ndarray:
    """1 + sign * (c1 B^step + c2 B^(2 step) + ...) as a coefficient vector."""
    out = np.zeros(len(coefs) * step + 1)
    out[0] = 1.0
    for i, c in enumerate(coefs, start=1):
        out[i * step] = sign * c
    return out


def _polys(order: SarimaOrder, x: np.ndarray):
    i = 0
    ar = x[i:i + order.p]; i += order.p
    ma = x[i:i + order.q]; i += order.q
    sar = x[i:i + order.P]; i += order.P
    sma = x[i:i + order.Q]
    ar_poly = np.convolve(_lag_poly(ar, 1, -1.0), _lag_poly(sar, order.s or 1, -1.0) if order.P else [1.0])
    ma_poly = np.convolve(_lag_poly(ma, 1, 1.0), _lag_poly(sma, order.s or 1, 1.0) if order.Q else [1.0])
    return ar_poly, ma_poly


def _diff_poly(order: SarimaOrder) -> np.ndarray:
    poly = np.array([1.0])
    for _ in range(order.d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(order.D):
        seasonal = np.zeros(order.s + 1)
        seasonal[0], seasonal[-1] = 1.0, -1.0
        poly = np.convolve(poly, seasonal)
    return poly


def difference(y: np.ndarray, order: SarimaOrder) -> np.ndarray:
    poly = _diff_poly(order)
    m = len(poly) - 1
    if len(y) <= m:
        return np.zeros(0)
    return np.convolve(y, poly, mode="valid") if m else y.copy()


def _divide(x: np.ndarray, coefs, step: int) -> np.ndarray:
    """Solve e[t] + c1 e[t - step] + c2 e[t - 2 step] + ... = x[t], with e zero before the start.

    With one coefficient, 1 / (1 - a B) = (1 + a B)(1 + a^2 B^2)(1 + a^4 B^4)..., so a
    few passes over the whole series do instead of a loop over its slots.
    """
    if len(coefs) == 1:
        a, e = -float(coefs[0]), x.copy()
        while step < len(e) and abs(a) > 1e-30:
            e[step:] += a * e[:-step]
            a, step = a * a, 2 * step
        return e
    if not len(coefs):
        return x
    lags = [(i * step, float(c)) for i, c in enumerate(coefs, start=1)]
    e = x.tolist()
    for t, v in enumerate(e):
        for j, c in lags:
            if t >= j:
                v -= c * e[t - j]
        e[t] = v
    return np.asarray(e)


def css_residuals(w: np.ndarray, order: SarimaOrder, x: np.ndarray) -> np.ndarray:
    """One-step errors of every slot with coefficients ``x``, with values and errors before the start taken as zero."""
    if not len(w):
        return np.zeros(0)
    at = order.p + order.q + order.P
    e = np.zeros(len(w))
    for k, c in enumerate(_polys(order, x)[0]):
        if c and k < len(w):
            e[k:] += c * w[:len(w) - k]
    return _divide(_divide(e, x[at:], order.s or 1), x[order.p:order.p + order.q], 1)


def _start_values(w: np.ndarray, order: SarimaOrder) -> np.ndarray:
    def acf(lag):
        if lag <= 0 or len(w) <= lag + 1:
            return 0.0
        a, b = w[lag:] - w.mean(), w[:-lag] - w.mean()
        den = float(np.dot(w - w.mean(), w - w.mean()))
        return float(np.dot(a, b) / den) if den > 0 else 0.0

    x = np.zeros(order.n_params)
    if order.p:
        x[0] = acf(1)
    if order.P:
        x[order.p + order.q] = acf(order.s)
    return np.clip(x, -0.9, 0.9)


def fit_css(y: np.ndarray, order: SarimaOrder, max_iter: int = 50, tol: float = 1e-9) -> dict:
    """Fit by conditional sum of squares; returns coefficients, residuals and forecast state."""
    y = np.asarray(y, dtype=float)
    if len(y) == 0:
        raise ValueError("empty series")
    if not np.all(np.isfinite(y)):
        raise ValueError("non-finite input")
    w = difference(y, order)
    k = order.n_params
    x = _start_values(w, order)

    def resid(params):
        return css_residuals(w, order, params)

    e = resid(x)
    if len(e) < max(10, 3 * (k + 1)):
        raise ValueError("series too short for this order")
    sse = float(np.dot(e, e))
    lam = 1e-3
    for _ in range(max_iter if k else 0):
        jac = np.empty((len(e), k))
        for i in range(k):
            h = 1e-6 * max(1.0, abs(x[i]))
            xp = x.copy()
            xp[i] += h
            jac[:, i] = (resid(xp) - e) / h
        jtj = jac.T @ jac
        g = jac.T @ e
        improved = False
        for _ in range(12):
            a = jtj + lam * np.diag(np.diag(jtj) + 1e-12)
            try:
                delta = np.linalg.solve(a, -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            xn = np.clip(x + delta, -_BOUND, _BOUND)
            en = resid(xn)
            ssen = float(np.dot(en, en))
            if np.isfinite(ssen) and ssen < sse:
                rel = (sse - ssen) / max(sse, 1e-300)
                x, e, sse = xn, en, ssen
                lam = max(lam / 10, 1e-12)
                improved = True
                break
            lam *= 10
        if not improved or rel < tol:
            break
    if not np.isfinite(sse):
        raise ValueError("fit diverged")
    return _state(y, w, e, order, x)


def apply_params(y: np.ndarray, order: SarimaOrder, params) -> dict:
    """What ``fit_css`` returns, for coefficients that are already known: the series is filtered, nothing is fitted."""
    y, x = np.asarray(y, dtype=float), np.asarray(params, dtype=float)
    w = difference(y, order)
    if not len(w) or not np.all(np.isfinite(w)):
        raise ValueError("series too short or not finite")
    return _state(y, w, css_residuals(w, order, x), order, x)


def _state(y: np.ndarray, w: np.ndarray, e: np.ndarray, order: SarimaOrder, x: np.ndarray) -> dict:
    """Fit statistics, and the ends of the series from which forecasts continue."""
    ar_poly, ma_poly = _polys(order, x)
    n_e = len(e)
    sigma2 = float(np.dot(e, e)) / n_e
    aic = n_e * (math.log(2 * math.pi * max(sigma2, 1e-300)) + 1) + 2 * (order.n_params + 1)
    m = len(_diff_poly(order)) - 1
    return {
        "params": x, "sigma2": sigma2, "aic": aic, "resid": e,
        # e[i] is the one-step error of y[start + i]
        "start": len(y) - len(e),
        "w_tail": w[len(w) - (len(ar_poly) - 1):] if len(ar_poly) > 1 else w[:0],
        "e_tail": e[len(e) - (len(ma_poly) - 1):] if len(ma_poly) > 1 else e[:0],
        "y_tail": y[len(y) - m:] if m else y[:0],
    }


def forecast_state(order: SarimaOrder, params, w_tail, e_tail, y_tail, steps: int) -> np.ndarray:
    """Multi-step forecast from a model's tails, future errors taken as zero."""
    if steps <= 0:
        return np.zeros(0)
    ar_poly, ma_poly = _polys(order, np.asarray(params, dtype=float))
    dpoly = _diff_poly(order)
    w = list(w_tail)
    e = list(e_tail)
    y = list(y_tail)
    out = []
    for _ in range(steps):
        v = 0.0
        for k in range(1, len(ar_poly)):
            v -= ar_poly[k] * w[-k]
        for j in range(1, len(ma_poly)):
            v += ma_poly[j] * e[-j]
        w.append(v)
        e.append(0.0)
        yv = v
        for k in range(1, len(dpoly)):
            yv -= dpoly[k] * y[-k]
        y.append(yv)
        out.append(yv)
    return np.asarray(out)


def _model_row(pdf: pd.DataFrame, order: SarimaOrder, run, bias_points: dict, quantiles: tuple[float, float]) -> pd.DataFrame:
    """The model row that ``run`` (values, order) gives for one series; a series that fails has only its error."""
    pdf = pdf.sort_values("slot")
    road, gran = pdf["road_id"].iloc[0], pdf["granularity"].iloc[0]
    row = {"road_id": road, "granularity": gran, "order": order.as_list(), "params": None,
           "sigma2": None, "aic": None, "n_obs": int(len(pdf)), "n_resid": 0, "w_tail": None,
           "e_tail": None, "y_tail": None, "bias": None, "q_lo": None, "q_hi": None,
           "resid_std": None, "error": None}
    try:
        res = run(pdf["residual"].to_numpy(dtype=float), order)
        e = res["resid"]
        tail = e[-bias_points[gran]:]
        row.update({
            "params": [float(v) for v in res["params"]], "sigma2": float(res["sigma2"]),
            "aic": float(res["aic"]), "n_resid": int(len(e)),
            "w_tail": [float(v) for v in res["w_tail"]], "e_tail": [float(v) for v in res["e_tail"]],
            "y_tail": [float(v) for v in res["y_tail"]],
            "bias": float(np.mean(tail)) if len(tail) and np.all(np.isfinite(tail)) else 0.0,
            "q_lo": float(np.quantile(e, quantiles[0])) if len(e) else None,
            "q_hi": float(np.quantile(e, quantiles[1])) if len(e) else None,
            "resid_std": float(np.std(e, ddof=1)) if len(e) > 1 else None,
        })
    except Exception as exc:  # a failing series falls back alone
        row["error"] = f"{type(exc).__name__}: {exc}"
    return pd.DataFrame([row])


def fit_models(residuals: DataFrame, specs: dict, bias_points: dict,
               quantiles: tuple[float, float] = (0.10, 0.90)) -> DataFrame:
    """One fitted model row per series of ``residuals`` (road_id, granularity, slot, residual).

    ``specs`` maps a granularity to its ``SarimaOrder``; ``bias_points`` to the
    number of trailing one-step residuals averaged into the bias.
    """
    _ship_by_value()
    # An explicit partition count keeps adaptive execution from merging the fits into a
    # few tasks: each series is one bounded group, and the fits are the costly part.
    parts = int(residuals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (residuals.select("road_id", "granularity", "slot", "residual")
            .repartition(parts, "road_id", "granularity")
            .groupBy("road_id", "granularity")
            .applyInPandas(lambda pdf: _model_row(pdf, specs[pdf["granularity"].iloc[0]], fit_css, bias_points, quantiles),
                           MODEL_SCHEMA))


def update_models(residuals: DataFrame, models: DataFrame, bias_points: dict,
                  quantiles: tuple[float, float] = (0.10, 0.90)) -> DataFrame:
    """Bring stored ``models`` up to date with ``residuals`` that reach further, keeping their coefficients.

    One row per series that has both; its state, bias and quantiles are those of
    the whole series of residuals.
    """
    _ship_by_value()
    parts = int(residuals.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(series: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if series.empty or model.empty:
            return pd.DataFrame(columns=MODEL_SCHEMA.fieldNames())
        known = model.iloc[0]
        return _model_row(series, SarimaOrder(*[int(v) for v in known["order"]]),
                          lambda y, order: apply_params(y, order, known["params"]), bias_points, quantiles)

    keys = ("road_id", "granularity")
    return (residuals.select(*keys, "slot", "residual").repartition(parts, *keys).groupBy(*keys)
            .cogroup(models.select(*keys, "order", "params").repartition(parts, *keys).groupBy(*keys))
            .applyInPandas(run, MODEL_SCHEMA))


def _residual_group(specs: dict):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("slot")
        cols = [f.name for f in RESIDUAL_SCHEMA.fields]
        try:
            y = pdf["residual"].to_numpy(dtype=float)
            res = fit_css(y, specs[pdf["granularity"].iloc[0]])
        except Exception:
            return pd.DataFrame([], columns=cols)
        e, start = res["resid"], res["start"]
        out = pdf.iloc[start:][["road_id", "granularity", "slot"]].copy()
        out["fitted"] = y[start:] - e
        out["residual"] = e
        return out[cols]

    return run


def model_residuals(residuals: DataFrame, specs: dict) -> DataFrame:
    """One-step residuals and fitted values of each series' model, per slot after its start-up slots.

    Series whose fit fails give no rows (their model row carries the error).
    """
    _ship_by_value()
    parts = int(residuals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (residuals.select("road_id", "granularity", "slot", "residual")
            .repartition(parts, "road_id", "granularity")
            .groupBy("road_id", "granularity")
            .applyInPandas(_residual_group(specs), RESIDUAL_SCHEMA))


def forecast_models(models: DataFrame, steps: dict) -> DataFrame:
    """Residual forecasts for k = 1..steps per model row, computed from the stored tails only."""
    steps = dict(steps)
    _ship_by_value()

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                n = int(steps.get(r.granularity, 0))
                if r.error is not None or r.params is None or n <= 0:
                    continue
                order = SarimaOrder(*[int(v) for v in r.order])
                try:
                    fc = forecast_state(order, r.params, r.w_tail, r.e_tail, r.y_tail, n)
                    err = None if np.all(np.isfinite(fc)) else "non-finite forecast"
                except Exception as exc:
                    fc, err = np.full(n, np.nan), f"{type(exc).__name__}: {exc}"
                for k in range(n):
                    v = float(fc[k])
                    out.append((r.road_id, r.granularity, k + 1, v if math.isfinite(v) else None, err))
            yield pd.DataFrame(out, columns=[f.name for f in FORECAST_SCHEMA.fields])

    return models.mapInPandas(run, FORECAST_SCHEMA)
