"""Additive daily forecast: piecewise-linear trend plus Fourier seasonality.

The model follows the usual decomposable form ``y = trend + yearly + weekly``:

* trend: intercept and slope plus a hinge at each of up to 25 changepoints,
  placed evenly over the first 80% of the observed days;
* yearly seasonality of Fourier order 10 when the history spans two years,
  weekly of order 3 when it spans two weeks;
* a penalised least-squares fit: hinge rates are shrunk towards zero (a
  sparse-change prior with scale 0.05 on the scaled series) and seasonal
  terms lightly (scale 10), with the noise level taken from an unpenalised
  first fit;
* an 80% band: around observed days as wide as 80% of them need (in short series
  the nearest share that whole days allow); around later days as wide as the
  errors were when earlier months were forecast from the days before them.

Spark aggregates the trades into one ``(ds, y)`` row per series and day, so a
series holds at most one row per calendar day of its history, however many
trades feed it; each series is fitted in its own task by ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.shipping import ship_by_value

ship_by_value(__name__)

HORIZON = 30
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
INTERVAL = 0.8
REHEARSALS = 12  # earlier forecasts whose errors set the width of the band
LEAST_HISTORY = 60  # observed days that a rehearsal needs


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])


def band_width(resid: np.ndarray) -> float:
    """Half width of a band around the fit that holds about 80% of the observed days.

    The width lies between two neighbouring errors, so that rounding cannot move
    a day over the edge. Among the counts of days within 10 points of 80%, the
    nearest one whose neighbours differ is taken.
    """
    size, n = np.sort(np.abs(resid)), len(resid)
    counts = np.arange(np.ceil((INTERVAL - 0.1) * n - 1e-9), np.floor((INTERVAL + 0.1) * n + 1e-9) + 1).astype(int)
    for k in sorted(counts, key=lambda k: (abs(k - INTERVAL * n), k)):
        if 0 < k < n and size[k] - size[k - 1] > 1e-9 * (1.0 + size[k]):
            return float(size[k - 1] + size[k]) / 2
    return float(np.quantile(size, INTERVAL))


def fit_parts(hist_ds: np.ndarray, y_hist: np.ndarray, all_ds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, yearly and weekly part on ``all_ds`` (the observed days first) of the model fitted to the observed days."""
    n_hist = len(hist_ds)
    epoch_days = (all_ds.astype("datetime64[D]").astype(np.int64)).astype(float)
    start, end = epoch_days[0], epoch_days[n_hist - 1]
    span = max(end - start, 1.0)
    t = (epoch_days - start) / span

    n_cp = min(N_CHANGEPOINTS, max(int(np.floor(n_hist * CHANGEPOINT_RANGE)) - 1, 0))
    if n_cp > 0:
        hist_size = int(np.floor(n_hist * CHANGEPOINT_RANGE))
        idx = np.linspace(0, hist_size - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.array([])

    trend_cols = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in cps]
    trend_x = np.column_stack(trend_cols)
    yearly_x = _fourier(epoch_days, 365.25, YEARLY_ORDER) if (end - start) >= 730 else np.zeros((len(t), 0))
    weekly_x = _fourier(epoch_days, 7.0, WEEKLY_ORDER) if (end - start) >= 14 else np.zeros((len(t), 0))
    x = np.hstack([trend_x, yearly_x, weekly_x])

    scale = float(np.max(np.abs(y_hist))) or 1.0
    ys = y_hist / scale
    xh = x[:n_hist]

    # Noise level from an (almost) unpenalised fit, then the prior-weighted solve. Short
    # series fit exactly at first, so some of their variance always counts as noise.
    gram = xh.T @ xh
    rhs = xh.T @ ys
    ridge = np.full(x.shape[1], 1e-8)
    theta0 = np.linalg.solve(gram + np.diag(ridge), rhs)
    sigma2 = max(float(np.mean((ys - xh @ theta0) ** 2)), 1e-3 * float(np.var(ys)), 1e-12)
    penalty = np.zeros(x.shape[1])
    n_trend = trend_x.shape[1]
    penalty[2:n_trend] = sigma2 / CHANGEPOINT_SCALE**2
    penalty[n_trend:] = sigma2 / SEASONALITY_SCALE**2
    theta = np.linalg.solve(gram + np.diag(penalty + 1e-10), rhs)

    n_year = yearly_x.shape[1]
    trend = trend_x @ theta[:n_trend] * scale
    yearly = yearly_x @ theta[n_trend:n_trend + n_year] * scale
    weekly = weekly_x @ theta[n_trend + n_year:] * scale
    return trend, yearly, weekly


def rehearsed_width(hist_ds: np.ndarray, y_hist: np.ndarray, horizon: int) -> float:
    """Half width that would have held 80% of the days after each of several earlier points; 0 without enough history."""
    errors: list[float] = []
    for i in range(1, REHEARSALS + 1):
        cut = hist_ds[-1] - np.timedelta64(i * horizon, "D")
        known = int(np.searchsorted(hist_ds, cut, side="right"))
        unseen = int(np.searchsorted(hist_ds, cut + np.timedelta64(horizon, "D"), side="right"))
        if known < LEAST_HISTORY:
            break
        forecast = sum(fit_parts(hist_ds[:known], y_hist[:known], hist_ds[:unseen]))[known:]
        errors += np.abs(y_hist[known:unseen] - forecast).tolist()
    return float(np.quantile(errors, INTERVAL)) if errors else 0.0


def fit_predict(ds: pd.Series, y: pd.Series, horizon: int = HORIZON, start: dt.date | None = None) -> pd.DataFrame:
    """Fit one series and predict its observed days plus ``horizon`` days after the last (or from ``start``).

    Returns ``ds, is_future, trend, yearly, weekly, yhat, yhat_lower, yhat_upper``.
    """
    frame = pd.DataFrame({"ds": pd.to_datetime(ds), "y": y.astype(float)}).sort_values("ds")
    hist_ds, y_hist = frame["ds"].to_numpy(), frame["y"].to_numpy()
    first = frame["ds"].iloc[-1] + pd.Timedelta(days=1) if start is None else pd.Timestamp(start)
    future = pd.date_range(first, periods=horizon, freq="D")
    all_ds = np.concatenate([hist_ds, future.to_numpy()])
    trend, yearly, weekly = fit_parts(hist_ds, y_hist, all_ds)
    yhat = trend + yearly + weekly
    is_future = np.arange(len(all_ds)) >= len(frame)
    width = band_width(y_hist - yhat[: len(frame)])
    width = np.where(is_future, max(width, rehearsed_width(hist_ds, y_hist, horizon)), width)
    return pd.DataFrame(
        {
            "ds": pd.to_datetime(all_ds).date,
            "is_future": is_future,
            "trend": trend,
            "yearly": yearly,
            "weekly": weekly,
            "yhat": yhat,
            "yhat_lower": yhat - width,
            "yhat_upper": yhat + width,
        }
    )


OUTPUT_FIELDS = [
    ("ds", T.DateType()),
    ("is_future", T.BooleanType()),
    ("trend", T.DoubleType()),
    ("yearly", T.DoubleType()),
    ("weekly", T.DoubleType()),
    ("yhat", T.DoubleType()),
    ("yhat_lower", T.DoubleType()),
    ("yhat_upper", T.DoubleType()),
]


def forecast_series(series: DataFrame, keys: list[str], horizon: int = HORIZON, min_days: int = 1) -> DataFrame:
    """Forecast every ``(keys..., ds, y)`` series; one task per series.

    ``series`` holds one row per key and day (the trades are already
    aggregated), so a group is bounded by the length of its calendar.
    """
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in OUTPUT_FIELDS])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_days:
            return pd.DataFrame(columns=schema.fieldNames())
        out = fit_predict(pdf["ds"], pdf["y"], horizon)
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.fieldNames()]

    if keys:
        return series.groupBy(*keys).applyInPandas(fit, schema)
    tagged = series.withColumn("_series", F.lit(0))
    schema_tagged = T.StructType([T.StructField("_series", T.IntegerType())] + list(schema.fields))

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_predict(pdf["ds"], pdf["y"], horizon)
        out.insert(0, "_series", 0)
        return out[schema_tagged.fieldNames()]

    return tagged.groupBy("_series").applyInPandas(fit_one, schema_tagged).drop("_series")
