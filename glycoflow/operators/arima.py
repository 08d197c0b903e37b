"""ARIMA per subject: Hannan-Rissanen estimation, conditional-sum-of-squares residuals, AIC search.

Each subject's five-minute glucose series goes to one task (``applyInPandas``).
Coefficients come from two least-squares stages (a long autoregression gives
residual estimates; the series is then regressed on its own lags and lagged
residuals), so no iterative optimiser is needed. The differencing order of the
search is chosen first by a KPSS level-stationarity test.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# KPSS 5% critical value for level stationarity.
KPSS_CRITICAL_5PCT = 0.463
FORECAST_STEPS = 12
STEP_SECONDS = 300


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - j : len(x) - j] for j in range(1, lags + 1)]) if lags else np.zeros((len(x) - start, 0))


def hannan_rissanen(w: np.ndarray, p: int, q: int, const: bool, long_order: int | None = None):
    """ARMA(p, q) coefficients ``(c, phi, theta)`` of a (differenced) series, or None if too short.

    ``long_order`` is the order of the autoregression that estimates the residuals
    when ``q`` is not 0. By default it is 20, for fewer than 80 values a quarter of
    their number, and ``p + q`` at least.
    """
    n = len(w)
    m = (max(p + q, min(20, n // 4)) if long_order is None else long_order) if q else 0
    if n <= max(max(p, m + q) + p + q + 2, 2 * m + 1):
        return None
    e = np.zeros(n)
    if q:
        Z = np.column_stack([np.ones(n - m), _lagmat(w, m, m)])
        b = np.linalg.lstsq(Z, w[m:], rcond=None)[0]
        e[m:] = w[m:] - Z @ b
    start = max(p, m + q)
    cols = []
    if const:
        cols.append(np.ones(n - start))
    if p:
        cols.append(_lagmat(w, p, start))
    if q:
        cols.append(_lagmat(e, q, start))
    if not cols:
        return 0.0, np.zeros(0), np.zeros(0)
    A = np.column_stack(cols)
    b = np.linalg.lstsq(A, w[start:], rcond=None)[0]
    c = float(b[0]) if const else 0.0
    off = 1 if const else 0
    return c, b[off : off + p], b[off + p : off + p + q]


def css_residuals(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """One-step residuals with pre-sample values of the series and residuals at zero."""
    rest = w - c
    for i, weight in enumerate(phi, 1):
        rest[i:] -= weight * w[:-i]
    if not len(theta):
        return rest
    weights, recent, out = theta.tolist(), [0.0] * len(theta), []  # latest residual first
    for value in rest.tolist():
        value -= sum(t * r for t, r in zip(weights, recent))
        recent = [value, *recent[:-1]]
        out.append(value)
    return np.array(out)


def _fit(y: np.ndarray, p: int, d: int, q: int, skip: int = 0, long_order: int | None = None):
    """Estimate one order; its AIC leaves out the first ``skip`` rows, at least those without all lags."""
    w = np.diff(y, n=d) if d else y.astype("float64")
    est = hannan_rissanen(w, p, q, const=(d == 0), long_order=long_order)
    if est is None:
        return None
    c, phi, theta = est
    e = css_residuals(w, c, phi, theta)
    burn = max(p, q, skip)
    resid = e[burn:]
    sigma2 = float(np.mean(resid * resid)) if len(resid) else float("nan")
    k = p + q + (1 if d == 0 else 0) + 1
    aic = len(resid) * math.log(sigma2) + 2 * k if sigma2 > 0 else float("-inf")
    return {"c": c, "phi": phi, "theta": theta, "w": w, "e": e, "sigma2": sigma2, "aic": aic, "n": len(resid)}


def _forecast(y: np.ndarray, d: int, fit: dict, steps: int) -> np.ndarray:
    w, e = list(fit["w"]), list(fit["e"])
    phi, theta, c = fit["phi"], fit["theta"], fit["c"]
    out = []
    for _ in range(steps):
        pred = c + sum(phi[i] * w[-1 - i] for i in range(len(phi)) if len(w) > i)
        pred += sum(theta[j] * e[-1 - j] for j in range(len(theta)) if len(e) > j)
        w.append(pred)
        e.append(0.0)
        out.append(pred)
    fc = np.array(out)
    if d == 0:
        return fc
    level = y.astype("float64")
    # Integrate once per difference, starting from the last observed values.
    hist = [np.diff(level, n=k)[-1] for k in range(d)]
    for k in reversed(range(d)):
        fc = hist[k] + np.cumsum(fc)
    return fc


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4 * (n / 100) ** 0.25))
    lrv = float(e @ e) / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * float(e[k:] @ e[:-k]) / n
    return float((s @ s) / (n * n * lrv)) if lrv > 0 else 0.0


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    x = y.astype("float64")
    while d < max_d and len(x) > 10 and kpss_statistic(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _series(pdf: pd.DataFrame):
    pdf = pdf.sort_values("ts", kind="mergesort")
    return pdf, pdf["glucose"].to_numpy(dtype="float64")


def arima_fit_forecast(series: DataFrame, orders=((4, 1, 2), (1, 0, 0)), steps: int = FORECAST_STEPS, long_order: int | None = None) -> DataFrame:
    """Per subject and order: in-sample one-step fitted values and ``steps`` forecasts after the end.

    An order that a series is too short for has one row, null but for subject and
    order. ``long_order`` is that of ``hannan_rissanen``.
    """
    schema = "subject_id long, order string, kind string, step int, ts timestamp_ntz, glucose double, value double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf)
        sid = int(pdf["subject_id"].iloc[0])
        ts = pdf["ts"].to_numpy()
        rows = []
        for p, d, q in orders:
            name = f"({p},{d},{q})"
            f = _fit(y, p, d, q, long_order=long_order)
            if f is None:
                rows.append((sid, name, None, None, None, None, None))
                continue
            w_hat = f["w"] - f["e"]
            fitted = w_hat if d == 0 else None
            if d == 1:
                fitted = y[:-1] + w_hat
            elif d > 1:
                fitted = None
            if fitted is not None:
                off = len(y) - len(fitted)
                for i, v in enumerate(fitted):
                    rows.append((sid, name, "fitted", off + i + 1, ts[off + i], y[off + i], float(v)))
            last = pd.Timestamp(ts[-1])
            for i, v in enumerate(_forecast(y, d, f, steps)):
                rows.append((sid, name, "forecast", len(y) + i + 1, last + pd.Timedelta(seconds=STEP_SECONDS * (i + 1)), None, float(v)))
        return pd.DataFrame(rows, columns=["subject_id", "order", "kind", "step", "ts", "glucose", "value"]).astype({"step": "Int32", "ts": "datetime64[ns]"})

    return series.groupBy("subject_id").applyInPandas(run, schema)


def arima_order_search(series: DataFrame, max_p: int = 3, max_q: int = 3) -> DataFrame:
    """Per subject: ``d`` by KPSS, then the ``(p, q)`` with the lowest AIC (ties: fewer terms, lower p)."""
    schema = "subject_id long, p int, d int, q int, aic double, sigma2 double, n long, candidates int"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, y = _series(pdf)
        sid = int(pdf["subject_id"].iloc[0])
        d = choose_d(y)
        best, tried = None, 0
        for p in range(max_p + 1):
            for q in range(max_q + 1):
                f = _fit(y, p, d, q, skip=max(max_p, max_q))  # all orders on the same rows
                if f is None or not np.isfinite(f["aic"]):
                    continue
                tried += 1
                key = (f["aic"], p + q, p)
                if best is None or key < best[0]:
                    best = (key, p, q, f)
        if best is None:
            return pd.DataFrame([(sid, None, d, None, None, None, len(y), 0)], columns=schema_cols)
        _, p, q, f = best
        return pd.DataFrame([(sid, p, d, q, f["aic"], f["sigma2"], f["n"], tried)], columns=schema_cols)

    schema_cols = ["subject_id", "p", "d", "q", "aic", "sigma2", "n", "candidates"]
    return series.groupBy("subject_id").applyInPandas(run, schema)
