"""Many-series forecasting as grouped Spark jobs.

Series arrive long: (key, period, y[, regressors]). Heavy data work (building
monthly series from facts) is done with Spark aggregates before this point, so
every group handed to ``applyInPandas`` is one short aggregated series. The
kernels are small numpy implementations of classical methods:

* Holt-Winters and Holt exponential smoothing (Winters 1960), weights fitted
  by least squared one-step errors;
* seasonal ARIMA fitted by conditional sum of squares, orders searched by AIC
  (Hyndman and Khandakar 2008, simplified);
* trend + Fourier seasonality + regressors by ridge least squares
  (in the spirit of Taylor and Letham 2018);
* drift: last value plus the recent least-squares slope;
* classical decomposition and the augmented Dickey-Fuller test.

A series that fails to fit gets a status instead of failing the job.
"""

from __future__ import annotations

import math
from typing import Callable

import numpy as np
import pandas as pd

Z95 = 1.959963984540054


# --------------------------------------------------------------------------- optimiser

def nelder_mead(f: Callable[[np.ndarray], float], x0, step=0.1, iters: int = 400, tol: float = 1e-9):
    """Minimise ``f`` with the Nelder-Mead simplex method (no external solver)."""
    x0 = np.asarray(x0, dtype=float)
    n = len(x0)
    simplex = [x0] + [x0 + np.eye(n)[i] * step for i in range(n)]
    values = [f(x) for x in simplex]
    for _ in range(iters):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        xr = centroid + (centroid - simplex[-1])
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2 * (centroid - simplex[-1])
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best + 0.5 * (x - best) for x in simplex]
                values = [f(x) for x in simplex]
    i = int(np.argmin(values))
    return simplex[i], values[i]


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


# --------------------------------------------------------------------------- smoothing

def _hw_filter(y, alpha, beta, gamma, m, seasonal: bool, damped: float = 1.0):
    n = len(y)
    if seasonal:
        level = float(np.mean(y[:m]))
        trend = float((np.mean(y[m:2 * m]) - np.mean(y[:m])) / m) if n >= 2 * m else 0.0
        season = list(y[:m] - level)
    else:
        level = float(y[0])
        trend = float(y[1] - y[0]) if n > 1 else 0.0
        season = [0.0] * max(m, 1)
    fitted = np.empty(n)
    for t in range(n):
        s = season[t % m] if seasonal else 0.0
        fitted[t] = level + damped * trend + s
        prev_level = level
        level = alpha * (y[t] - s) + (1 - alpha) * (prev_level + damped * trend)
        trend = beta * (level - prev_level) + (1 - beta) * damped * trend
        if seasonal:
            season[t % m] = gamma * (y[t] - level) + (1 - gamma) * s
    return fitted, level, trend, season


def fit_smoothing(y: np.ndarray, m: int = 12, seasonal: bool | None = None, h: int = 5):
    """Holt-Winters additive (when >= 2 seasons) or Holt linear trend.

    Returns dict(model, fitted, forecast, resid_sd).
    """
    y = np.asarray(y, dtype=float)
    seasonal = (len(y) >= 2 * m) if seasonal is None else seasonal
    k = 3 if seasonal else 2

    def sse(params):
        a, b = _logistic(params[0]), _logistic(params[1])
        g = _logistic(params[2]) if seasonal else 0.0
        fitted, *_ = _hw_filter(y, a, b, g, m, seasonal)
        start = m if seasonal else 1
        return float(np.sum((y[start:] - fitted[start:]) ** 2))

    best, _ = nelder_mead(sse, np.zeros(k) - 1.0, step=1.0)
    a, b = _logistic(best[0]), _logistic(best[1])
    g = _logistic(best[2]) if seasonal else 0.0
    fitted, level, trend, season = _hw_filter(y, a, b, g, m, seasonal)
    n = len(y)
    fc = np.array([level + (i + 1) * trend + (season[(n + i) % m] if seasonal else 0.0) for i in range(h)])
    start = m if seasonal else 1
    resid = y[start:] - fitted[start:]
    return {"model": "holt_winters_additive" if seasonal else "holt_linear", "fitted": fitted,
            "forecast": fc, "resid_sd": float(np.std(resid, ddof=1)) if len(resid) > 1 else 0.0}


# --------------------------------------------------------------------------- ARIMA

def _difference(y, d, D, m):
    z = np.asarray(y, dtype=float)
    for _ in range(D):
        z = z[m:] - z[:-m]
    for _ in range(d):
        z = z[1:] - z[:-1]
    return z


def _arma_css(z, ar, ma, mean=0.0):
    """Residuals of an ARMA filter with polynomial coefficient arrays (lag -> coef)."""
    n = len(z)
    e = np.zeros(n)
    p = max(ar) if ar else 0
    q = max(ma) if ma else 0
    start = p
    for t in range(n):
        pred = mean
        for lag, c in ar.items():
            if t - lag >= 0:
                pred += c * (z[t - lag] - mean)
        for lag, c in ma.items():
            if t - lag >= 0:
                pred += c * e[t - lag]
        e[t] = z[t] - pred if t >= start else 0.0
    return e, start


def _expand(p_coefs, P_coefs, m):
    """Multiply non-seasonal and seasonal lag polynomials (1 - sum) form -> lag dict."""
    base = {0: 1.0}
    for i, c in enumerate(p_coefs, 1):
        base[i] = base.get(i, 0.0) - c
    seas = {0: 1.0}
    for i, c in enumerate(P_coefs, 1):
        seas[i * m] = seas.get(i * m, 0.0) - c
    prod: dict[int, float] = {}
    for a, ca in base.items():
        for b, cb in seas.items():
            prod[a + b] = prod.get(a + b, 0.0) + ca * cb
    return {lag: -c for lag, c in prod.items() if lag > 0 and c != 0.0}


def _expand_ma(q_coefs, Q_coefs, m):
    base = {0: 1.0}
    for i, c in enumerate(q_coefs, 1):
        base[i] = base.get(i, 0.0) + c
    seas = {0: 1.0}
    for i, c in enumerate(Q_coefs, 1):
        seas[i * m] = seas.get(i * m, 0.0) + c
    prod: dict[int, float] = {}
    for a, ca in base.items():
        for b, cb in seas.items():
            prod[a + b] = prod.get(a + b, 0.0) + ca * cb
    return {lag: c for lag, c in prod.items() if lag > 0 and c != 0.0}


def fit_sarima(y, order=(0, 1, 1), seasonal=(0, 1, 1), m: int = 12, h: int = 12):
    """Seasonal ARIMA by conditional sum of squares; forecasts with psi-weight bounds."""
    y = np.asarray(y, dtype=float)
    p, d, q = order
    P, D, Q = seasonal
    centre = float(y.mean()) if d + D == 0 else 0.0  # only a series that is not differenced has a mean to return to
    z = _difference(y, d, D, m) - centre
    if len(z) < max(p + q + P + Q + 3, 6):
        raise ValueError("series too short")
    k = p + q + P + Q

    def unpack(x):
        xs = np.tanh(x)  # keep coefficients inside (-1, 1)
        return xs[:p], xs[p:p + q], xs[p + q:p + q + P], xs[p + q + P:]

    def css(x):
        a, b, A, B = unpack(x)
        e, start = _arma_css(z, _expand(a, A, m), _expand_ma(b, B, m))
        return float(np.sum(e[start:] ** 2))

    if k:
        best, val = nelder_mead(css, np.zeros(k), step=0.3)
    else:
        best, val = np.zeros(0), css(np.zeros(0))
    a, b, A, B = unpack(best)
    ar, ma = _expand(a, A, m), _expand_ma(b, B, m)
    e, start = _arma_css(z, ar, ma)
    n_eff = len(z) - start
    sigma2 = val / max(n_eff, 1)
    aic = n_eff * math.log(max(sigma2, 1e-300)) + 2 * (k + 1)
    # forecast the differenced series, then integrate back
    zf = list(z)
    ef = list(e)
    for _ in range(h):
        t = len(zf)
        pred = sum(c * zf[t - lag] for lag, c in ar.items() if t - lag >= 0)
        pred += sum(c * ef[t - lag] for lag, c in ma.items() if t - lag >= 0)
        zf.append(pred)
        ef.append(0.0)
    dz = np.array(zf[len(z):]) + centre
    # integrate: build full series of the differenced-level chain
    levels = [y.copy()]
    for _ in range(D):
        levels.append(levels[-1][m:] - levels[-1][:-m])
    for _ in range(d):
        levels.append(levels[-1][1:] - levels[-1][:-1])
    cur = dz
    stages = [("D", m)] * D + [("d", 1)] * d
    for idx in range(len(stages) - 1, -1, -1):
        _, lag = stages[idx]
        hist = list(levels[idx])
        out = []
        for v in cur:
            nxt = v + hist[len(hist) - lag]
            hist.append(nxt)
            out.append(nxt)
        cur = np.array(out)
    forecast = cur
    # psi weights of the full (integrated) model for bound widths
    phi_full = {lag: c for lag, c in ar.items()}
    diff_poly = {0: 1.0}
    for _ in range(d):
        new = {}
        for lag, c in diff_poly.items():
            new[lag] = new.get(lag, 0.0) + c
            new[lag + 1] = new.get(lag + 1, 0.0) - c
        diff_poly = new
    for _ in range(D):
        new = {}
        for lag, c in diff_poly.items():
            new[lag] = new.get(lag, 0.0) + c
            new[lag + m] = new.get(lag + m, 0.0) - c
        diff_poly = new
    ar_poly = {0: 1.0}
    for lag, c in phi_full.items():
        ar_poly[lag] = ar_poly.get(lag, 0.0) - c
    total = {}
    for a_, ca in ar_poly.items():
        for b_, cb in diff_poly.items():
            total[a_ + b_] = total.get(a_ + b_, 0.0) + ca * cb
    psi = [1.0]
    for j in range(1, h):
        v = ma.get(j, 0.0)
        for lag, c in total.items():
            if 0 < lag <= j:
                v -= c * psi[j - lag]
        psi.append(v)
    se = np.sqrt(sigma2 * np.cumsum(np.square(psi)))
    # a one-step error of the differenced series is one of the series itself; the first months have none
    fitted = np.full(len(y), np.nan)
    lost = len(y) - len(z)
    fitted[lost + start:] = y[lost + start:] - e[start:]
    resid_sd = math.sqrt(sigma2)
    return {"model": f"sarima{order}{seasonal}{m}", "forecast": forecast, "se": se, "aic": aic,
            "resid_sd": resid_sd, "fitted": fitted}


#: Orders that are tried, as ((p, d, q), (P, D, Q)).
SARIMA_ORDERS = (((0, 1, 1), (0, 1, 1)), ((1, 1, 0), (0, 1, 1)), ((1, 0, 0), (0, 1, 1)), ((0, 1, 1), (1, 0, 0)),
                 ((0, 1, 1), (0, 0, 0)), ((1, 1, 1), (0, 0, 0)), ((1, 0, 0), (0, 0, 0)), ((1, 0, 1), (0, 0, 0)),
                 ((1, 0, 0), (1, 0, 0)), ((0, 0, 0), (0, 0, 0)))


def auto_sarima(y, m: int = 12, h: int = 12):
    """The seasonal ARIMA model of ``SARIMA_ORDERS`` with the least AIC.

    One-step errors of differently differenced series are all errors of ``y``
    itself, so models are compared by those of the months for which every model
    has one. Falls back on (0,1,1)(0,0,0) when nothing can be fitted.
    """
    y = np.asarray(y, dtype=float)
    fits = []
    for order, seasonal in SARIMA_ORDERS:
        if seasonal[1] and len(y) < 2 * m + 6:
            continue
        try:
            fits.append((sum(order) + sum(seasonal) - order[1] - seasonal[1] + (order[1] + seasonal[1] == 0),
                         fit_sarima(y, order, seasonal, m, h)))
        except (ValueError, FloatingPointError, OverflowError):
            continue
    if not fits:
        return fit_sarima(y, (0, 1, 1), (0, 0, 0), m, h)
    errors = np.array([y - fit["fitted"] for _, fit in fits])
    shared = np.isfinite(errors).all(axis=0)
    if not shared.any():
        return fits[0][1]
    n, power = int(shared.sum()), np.square(errors[:, shared]).mean(axis=1)
    scores = [n * math.log(max(p, 1e-300)) + 2 * (k + 1) for p, (k, _) in zip(power, fits)]
    return fits[int(np.argmin(scores))][1]


# --------------------------------------------------------------------------- regression

def design(t, months, n_changepoints: int, t_cuts, fourier_order: int, regs=None):
    cols = [np.ones_like(t), t]
    for c in t_cuts[:n_changepoints]:
        cols.append(np.maximum(0.0, t - c))
    for k in range(1, fourier_order + 1):
        cols.append(np.sin(2 * np.pi * k * months / 12.0))
        cols.append(np.cos(2 * np.pi * k * months / 12.0))
    if regs is not None:
        for r in regs.T:
            cols.append(r)
    return np.column_stack(cols)


def fit_trend_seasonal(y, months, regs=None, future_months=None, future_regs=None,
                       fourier_order: int = 3, n_changepoints: int = 5, ridge: float = 1.0,
                       multiplicative: bool = False, at=None, future_at=None):
    """Piecewise-linear trend + yearly Fourier terms + regressors, ridge least squares.

    ``at`` and ``future_at`` number the periods of ``y`` and of the forecast on one
    scale, so that gaps count; without them both follow each other without a gap.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if multiplicative and np.all(y > 0):
        target = np.log(y)
    else:
        multiplicative = False
        target = y
    at = np.arange(n, dtype=float) if at is None else np.asarray(at, dtype=float)
    span = max(at[-1] - at[0], 1.0)
    t = (at - at[0]) / span
    cuts = list(np.quantile(t[: max(int(0.8 * n), 2)], np.linspace(0.1, 0.9, n_changepoints)))
    reg_mu = reg_sd = None
    if regs is not None:
        regs = np.asarray(regs, dtype=float)
        reg_mu = regs.mean(axis=0)
        reg_sd = regs.std(axis=0)
        reg_sd[reg_sd == 0] = 1.0
        regs = (regs - reg_mu) / reg_sd
    X = design(t, np.asarray(months, float), n_changepoints, cuts, fourier_order, regs)
    penalty = np.eye(X.shape[1]) * ridge
    penalty[0, 0] = penalty[1, 1] = 0.0
    beta = np.linalg.solve(X.T @ X + penalty, X.T @ target)
    fitted = X @ beta
    resid = target - fitted
    out = {"fitted": np.exp(fitted) if multiplicative else fitted,
           "resid_sd": float(np.std(resid, ddof=1)) if n > 1 else 0.0, "multiplicative": multiplicative}
    if future_months is not None:
        hf = len(future_months)
        ahead = np.arange(1, hf + 1, dtype=float) if future_at is None else np.asarray(future_at, dtype=float) - at[-1]
        tf = (at[-1] + ahead - at[0]) / span
        fr = None
        if regs is not None and future_regs is not None:
            fr = (np.asarray(future_regs, dtype=float) - reg_mu) / reg_sd
        Xf = design(tf, np.asarray(future_months, float), n_changepoints, cuts, fourier_order, fr)
        pred = Xf @ beta
        se = out["resid_sd"] * np.sqrt(1 + np.maximum(ahead, 0.0) / max(n, 1))
        if multiplicative:
            out["forecast"] = np.exp(pred)
            out["lower"] = np.exp(pred - Z95 * se)
            out["upper"] = np.exp(pred + Z95 * se)
        else:
            out["forecast"] = pred
            out["lower"] = pred - Z95 * se
            out["upper"] = pred + Z95 * se
    return out


# --------------------------------------------------------------------------- drift and metrics

def drift_forecast(y, h: int, window: int = 12):
    """Last value + slope of the last ``window`` points x step, floored at 0."""
    y = np.asarray(y, dtype=float)
    tail = y[-window:]
    if len(tail) >= 2:
        x = np.arange(len(tail), dtype=float)
        slope = float(np.polyfit(x, tail, 1)[0])
    else:
        slope = 0.0
    return np.maximum(0.0, y[-1] + slope * np.arange(1, h + 1))


def drift_fitted(y, window: int = 12) -> np.ndarray:
    """One-step values of the drift forecaster: the value before plus the slope of the last ``window`` points."""
    y = np.asarray(y, dtype=float)
    slope = float(np.polyfit(np.arange(len(y[-window:])), y[-window:], 1)[0]) if len(y) > 1 else 0.0
    return np.concatenate([[np.nan], np.maximum(0.0, y[:-1] + slope)])


def error_metrics(actual, forecast, train) -> dict:
    """RMSE, MAE, MAPE (zero actuals skipped), sMAPE (0/0 skipped), R2, MASE (lag 1 on train)."""
    a, f, tr = (np.asarray(v, dtype=float) for v in (actual, forecast, train))
    e = a - f
    out = {"rmse": float(np.sqrt(np.mean(e ** 2))), "mae": float(np.mean(np.abs(e)))}
    nz = a != 0
    out["mape"] = float(100 * np.mean(np.abs(e[nz]) / np.abs(a[nz]))) if nz.any() else float("nan")
    den = np.abs(a) + np.abs(f)
    ok = den != 0
    out["smape"] = float(100 * np.mean(2 * np.abs(e[ok]) / den[ok])) if ok.any() else float("nan")
    sst = float(np.sum((a - a.mean()) ** 2))
    out["r2"] = 1 - float(np.sum(e ** 2)) / sst if sst > 0 else float("nan")
    scale = float(np.mean(np.abs(np.diff(tr)))) if len(tr) > 1 else float("nan")
    out["mase"] = out["mae"] / scale if scale and not math.isnan(scale) else float("nan")
    return out


def composite_score(m: dict, sd: float) -> float:
    """.2 RMSE/sd + .2 MAE/sd + .3 MAPE/20 + .2 sMAPE/20 + .1 MASE/2, each ratio capped at 1."""
    def cap(v):
        return 1.0 if v is None or not math.isfinite(v) else min(v, 1.0)
    sd = sd if sd and sd > 0 else float("nan")
    return (0.2 * cap(m["rmse"] / sd) + 0.2 * cap(m["mae"] / sd) + 0.3 * cap(m["mape"] / 20)
            + 0.2 * cap(m["smape"] / 20) + 0.1 * cap(m["mase"] / 2))


def expanding_folds(n: int, folds: int = 3, test: int = 6, min_train: int = 24):
    """(train_end, test_end) index pairs; fold f's test ends at n - test*(folds - f)."""
    out = []
    for f in range(1, folds + 1):
        end = n - test * (folds - f)
        start = end - test
        if start >= min_train and end <= n:
            out.append((start, end))
    return out


# --------------------------------------------------------------------------- decomposition, ADF

def classical_decompose(y, m: int = 12):
    """Centred 2 x m moving-average trend, seasonal means, residuals; model chosen as specified."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    w = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.full(n, np.nan)
    half = m // 2
    for t in range(half, n - half):
        trend[t] = float(np.dot(w, y[t - half:t + half + 1]))
    results = {}
    for model in ("additive", "multiplicative"):
        if model == "multiplicative" and np.any(y <= 0):
            continue
        det = y - trend if model == "additive" else y / trend
        seas = np.array([np.nanmean(det[i::m]) for i in range(m)])
        if model == "additive":
            seas = seas - seas.mean()
            s_full = np.array([seas[t % m] for t in range(n)])
            resid = y - trend - s_full
        else:
            seas = seas / seas.mean()
            s_full = np.array([seas[t % m] for t in range(n)])
            resid = y / (trend * s_full)
        results[model] = (s_full, resid)
    if "multiplicative" not in results:
        chosen = "additive"
    else:
        # the form whose residuals have the smaller (population) sd, as computed
        sd_add = float(np.nanstd(results["additive"][1]))
        sd_mul = float(np.nanstd(results["multiplicative"][1]))
        chosen = "additive" if sd_add < sd_mul else "multiplicative"
    s_full, resid = results[chosen]
    return chosen, trend, s_full, resid


# MacKinnon (2010) response-surface critical values, constant-only regression.
ADF_CRITICAL_CONSTANT = {0.01: (-3.43035, -6.5393, -16.786, -79.433),
                         0.05: (-2.86154, -2.8903, -4.234, -40.040),
                         0.10: (-2.56677, -1.5384, -2.809, 0.0)}


def adf_test(y, max_lag: int | None = None):
    """Augmented Dickey-Fuller (constant), lag order by AIC; returns stat, lag, critical values."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    max_lag = max_lag if max_lag is not None else int(12 * (n / 100.0) ** 0.25)
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)
    best = None
    for lag in range(max_lag + 1):
        rows = len(dy) - max_lag
        if rows <= lag + 3:
            continue
        yt = dy[max_lag:]
        X = [np.ones(rows), y[max_lag:-1]]
        for j in range(1, lag + 1):
            X.append(dy[max_lag - j:len(dy) - j])
        X = np.column_stack(X)
        beta, *_ = np.linalg.lstsq(X, yt, rcond=None)
        resid = yt - X @ beta
        k = X.shape[1]
        sigma2 = float(resid @ resid) / (rows - k)
        aic = rows * math.log(max(float(resid @ resid) / rows, 1e-300)) + 2 * k
        cov = sigma2 * np.linalg.pinv(X.T @ X)
        stat = float(beta[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")
        if best is None or aic < best[0]:
            best = (aic, lag, stat, rows)
    if best is None:
        return {"stat": float("nan"), "lag": 0, "crit5": float("nan"), "crit1": float("nan"),
                "crit10": float("nan"), "nobs": 0}
    _, lag, stat, rows = best
    crit = {p: c[0] + c[1] / rows + c[2] / rows ** 2 + c[3] / rows ** 3 for p, c in ADF_CRITICAL_CONSTANT.items()}
    return {"stat": stat, "lag": lag, "crit1": crit[0.01], "crit5": crit[0.05], "crit10": crit[0.10], "nobs": rows}


def adf_pvalue_band(res: dict) -> float:
    """Coarse p-value from the critical values (interpolated between 1%, 5%, 10%)."""
    s = res["stat"]
    if not math.isfinite(s):
        return float("nan")
    pts = [(res["crit1"], 0.01), (res["crit5"], 0.05), (res["crit10"], 0.10)]
    if s <= pts[0][0]:
        return 0.01
    for (c0, p0), (c1, p1) in zip(pts, pts[1:]):
        if s <= c1:
            return p0 + (p1 - p0) * (s - c0) / (c1 - c0)
    return min(1.0, 0.10 + 0.9 * (s - pts[-1][0]) / (abs(pts[-1][0]) + 1e-9))


def month_range(start: pd.Timestamp, count: int) -> list:
    return [(start + pd.DateOffset(months=i)).date() for i in range(count)]


def backtest_composite(y, forecaster, folds: int = 3, test: int = 6, min_train: int = 24) -> float:
    """Composite score of ``forecaster(train, h)`` over expanding folds; raises ``ValueError`` without a fold."""
    y = np.asarray(y, dtype=float)
    rows = [error_metrics(y[start:end], forecaster(y[:start], end - start), y[:start])
            for start, end in expanding_folds(len(y), folds, test, min_train)]
    if not rows:
        raise ValueError("series too short for a fold")
    finite = {k: [r[k] for r in rows if math.isfinite(r[k])] for k in rows[0]}
    return composite_score({k: float(np.mean(v)) if v else float("nan") for k, v in finite.items()},
                           float(np.std(y, ddof=1)))
