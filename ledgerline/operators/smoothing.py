"""Exponential smoothing in all its forms, searched per series as one Spark task for each series and form.

A form has an additive, multiplicative or no trend, the same choice of
seasonality, and a trend may be damped. Smoothing weights, damping and starting
values (level, trend and one season) are fitted together: they minimise the
squared one-step errors by damped Gauss-Newton steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import timeseries as ts

KINDS = ("add", "mul", "none")
#: (trend, seasonal, damped) in the order that settles ties.
FORMS = [(t, s, d) for t, s, d in product(KINDS, KINDS, (True, False)) if t != "none" or not d]
#: Starting points of the weights for level, trend and season.
_STARTS = ((0.3, 0.1, 0.1), (0.8, 0.2, 0.3))
_ROUNDS = 80


@dataclass
class SmoothingFit:
    """Fitted one-step values, the forecast after the series, and the squared error."""

    fitted: np.ndarray
    forecast: np.ndarray
    sse: float


class _Recursion:
    """One form over one series; runs many parameter vectors (columns) side by side."""

    def __init__(self, y: np.ndarray, trend: str, seasonal: str, damped: bool, period: int):
        self.y, self.trend, self.seasonal, self.damped, self.period = y, trend, seasonal, damped, period
        self.weights = 1 + (trend != "none") + (seasonal != "none") + damped

    def start(self, weights: tuple[float, float, float]) -> np.ndarray:
        """Weights as log-odds, then level, trend and season as the first cycles show them."""
        y, m = self.y, self.period
        first, second = y[:m], y[m:2 * m]
        level = first.mean()
        chosen = [weights[0], *([weights[1]] if self.trend != "none" else []),
                  *([weights[2]] if self.seasonal != "none" else []), *([0.9] if self.damped else [])]
        states = [level]
        step = (second.mean() - level) / m if len(second) else 0.0
        if self.trend == "add":
            states.append(step)
        elif self.trend == "mul":
            states.append(max(0.5, 1 + step / level) if level else 1.0)
        if self.seasonal == "add":
            states += list(first - level)
        elif self.seasonal == "mul":
            states += list(first / level)
        return np.array([*np.log(np.array(chosen) / (1 - np.array(chosen))), *states])

    def run(self, x: np.ndarray, h: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """One-step values (time by column) and forecasts for the parameter vectors in the columns of ``x``."""
        weights = iter(1 / (1 + np.exp(-np.clip(x[:self.weights], -30, 30))))
        alpha = next(weights)
        beta = next(weights) if self.trend != "none" else 0.0
        gamma = next(weights) if self.seasonal != "none" else 0.0
        phi = next(weights) if self.damped else 1.0
        states = iter(x[self.weights:])
        level = next(states)
        slope = next(states) if self.trend != "none" else None
        season = list(states)
        out, m = np.empty((len(self.y), x.shape[1])), self.period

        def ahead(damping):
            if self.trend == "add":
                return level + damping * slope
            return level * slope ** damping if self.trend == "mul" else level

        def with_season(base, s):
            return base if s is None else base + s if self.seasonal == "add" else base * s

        for t, value in enumerate(self.y):
            s, base = season[t % m] if season else None, ahead(phi)
            out[t] = with_season(base, s)
            bare = value if s is None else value - s if self.seasonal == "add" else value / s
            new = alpha * bare + (1 - alpha) * base
            if self.trend == "add":
                slope = beta * (new - level) + (1 - beta) * phi * slope
            elif self.trend == "mul":
                slope = beta * new / level + (1 - beta) * slope ** phi
            if s is not None:
                season[t % m] = gamma * (value - base if self.seasonal == "add" else value / base) + (1 - gamma) * s
            level = new
        later, damping = np.empty((h, x.shape[1])), 0.0
        for k in range(h):
            damping = damping + phi ** (k + 1)
            later[k] = with_season(ahead(damping), season[(len(self.y) + k) % m] if season else None)
        return out, later


def _errors(model: _Recursion, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    residuals = model.y[:, None] - model.run(x)[0]
    sse = np.square(residuals).sum(axis=0)
    return residuals, np.where(np.isfinite(sse), sse, np.inf)


def fit_form(y, trend: str, seasonal: str, damped: bool = False, period: int = 12, h: int = 0) -> SmoothingFit:
    """Fit one form to ``y``; raises ``ValueError`` when it can't be fitted.

    A multiplicative season is fitted as an additive one when a value is 0 or
    less.
    """
    y = np.asarray(y, dtype=float)
    if seasonal == "mul" and (y <= 0).any():
        seasonal = "add"
    if len(y) < (period if seasonal != "none" else 2) or not np.isfinite(y).all():
        raise ValueError("too few values, or one that is no number")
    scale = np.abs(y).mean() or 1.0
    model = _Recursion(y / scale, trend, seasonal, damped, period)
    best, least = None, np.inf
    with np.errstate(all="ignore"):
        for weights in _STARTS:
            x = model.start(weights)
            residuals, sse = _errors(model, x[:, None])
            residuals, sse, damping = residuals[:, 0], sse[0], 1e-2
            for _ in range(_ROUNDS):
                if not np.isfinite(sse) or sse < 1e-18:
                    break
                step = 1e-6 * np.maximum(1.0, np.abs(x))
                slopes = (_errors(model, x[:, None] + np.diag(step))[0] - residuals[:, None]) / step
                if not np.isfinite(slopes).all():
                    break
                square, gradient = slopes.T @ slopes, slopes.T @ residuals
                tried = damping * 10.0 ** np.arange(-2, 5)
                moves = [x - np.linalg.solve(square + d * np.diag(np.diag(square) + 1e-9), gradient) for d in tried]
                errors, sums = _errors(model, np.column_stack(moves))
                k = int(np.argmin(sums))
                gain = sse - sums[k]
                if gain <= 0:
                    break
                x, residuals, sse, damping = moves[k], errors[:, k], sums[k], max(tried[k], 1e-9)
                if gain < 1e-8 * (sse + 1e-12):
                    break
            if sse < least:
                best, least = x, sse
        if best is None:
            raise ValueError("the recursion leaves the numbers")
        fitted, later = model.run(best[:, None], h)
    if not (np.isfinite(fitted).all() and np.isfinite(later).all()):
        raise ValueError("the forecast leaves the numbers")
    return SmoothingFit(fitted[:, 0] * scale, later[:, 0] * scale, float(least * scale ** 2))


def smoothing_search(series: DataFrame, key: str, period: str, y: str) -> DataFrame:
    """Backtest every form on every series: ``key, trend, seasonal, damped, composite, selected, status``.

    Null values of ``y`` are skipped. ``composite`` is the score of
    :func:`timeseries.backtest_composite`. A form that can't be fitted is
    ``failed``, a series without a fold ``short``; both have no composite. The
    lowest composite of a series is selected, the first in ``FORMS`` on a tie.
    """
    forms = F.array(*[F.struct(F.lit(i).alias("form"), F.lit(t).alias("trend"), F.lit(s).alias("seasonal"),
                               F.lit(d).alias("damped")) for i, (t, s, d) in enumerate(FORMS)])
    schema = f"{key} string, form int, trend string, seasonal string, damped boolean, composite double, status string"
    names = [field.split()[0] for field in schema.split(", ")]

    def score(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values(period)[y].dropna().to_numpy(dtype=float)
        trend, seasonal, damped = FORMS[group[1]]
        composite, status = None, "short"
        if ts.expanding_folds(len(values)):
            try:
                composite = ts.backtest_composite(
                    values, lambda train, h: fit_form(train, trend, seasonal, damped, h=h).forecast)
                status = "ok"
            except (ValueError, np.linalg.LinAlgError):
                status = "failed"
        return pd.DataFrame([(group[0], group[1], trend, seasonal, damped, composite, status)], columns=names)

    scored = (series.select(key, period, y, F.explode(forms).alias("f")).select(key, period, y, "f.form")
              .groupBy(key, "form").applyInPandas(score, schema))
    best = Window.partitionBy(key).orderBy(F.col("composite").asc_nulls_last(), "form")  # one row per form
    return scored.select(key, "trend", "seasonal", "damped", "composite",
                         (F.col("composite").isNotNull() & (F.row_number().over(best) == 1)).alias("selected"), "status")


def refit_selected(series: DataFrame, search: DataFrame, key: str, period: str, y: str, h: int = 12) -> DataFrame:
    """The selected form of each series fitted to all of it: ``fitted`` for its months, ``forecast`` for ``h`` more."""
    schema = f"{key} string, {period} date, trend string, seasonal string, damped boolean, fitted double, forecast double"

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna(subset=[y]).sort_values(period)
        trend, seasonal, damped = rows[["trend", "seasonal", "damped"]].iloc[0]
        found = fit_form(rows[y], trend, seasonal, bool(damped), h=h)
        later = ts.month_range(pd.Timestamp(rows[period].iloc[-1]) + pd.DateOffset(months=1), h)
        none = [None] * len(rows)
        return pd.DataFrame({key: rows[key].iloc[0], period: [*rows[period], *later], "trend": trend,
                             "seasonal": seasonal, "damped": damped, "fitted": [*found.fitted, *[None] * h],
                             "forecast": [*none, *found.forecast]})

    chosen = search.filter("selected").select(key, "trend", "seasonal", "damped")
    return series.select(key, period, y).join(chosen, key).groupBy(key).applyInPandas(fit, schema)
