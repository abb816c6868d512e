"""Statistical fits as grouped Spark jobs.

Spark reduces events to per-series rows or sufficient statistics; each series
or model is then fitted in parallel, either with native regression aggregates
(linear trends) or with a small NumPy routine inside ``applyInPandas`` (local
regression, seasonal decomposition, least squares). Each group is one series
of period counts or one model's sufficient statistics, whose size is bounded
by the number of periods or terms, never by the number of events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.stats import student_t_quantile, student_t_two_sided_p

# Residuals below this share of a series' variation are rounding noise of an exact fit.
EXACT_FIT = 1e-12

# ---------------------------------------------------------------- linear trend


def linear_trend(series: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series, with inference on the slope.

    Uses Spark's regression aggregates, so each series reduces map-side to a
    handful of moments. se, statistic and p_value are null when n < 3 or the
    residual is zero; every value but n is null when Sxx is zero.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    m = series.groupBy(key).agg(
        F.regr_count(yy, xx).cast("long").alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"), F.regr_sxy(yy, xx).alias("sxy"), F.regr_syy(yy, xx).alias("syy"),
        F.regr_avgx(yy, xx).alias("mx"), F.regr_avgy(yy, xx).alias("my"),
    )
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    resid = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    infer = ok & (F.col("n") >= 3) & (resid > EXACT_FIT * F.col("syy"))
    se = F.when(infer, F.sqrt(resid / ((F.col("n") - 2) * F.col("sxx"))))
    out = m.select(
        key, "n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        se.alias("std_error"), (slope / se).alias("statistic"),
        F.when(ok, F.col("n") - 2).cast("long").alias("df"),
    )
    return out.withColumn("p_value", F.when(F.col("std_error").isNotNull(),
                                            student_t_two_sided_p(F.col("statistic"), F.col("df"))))


# ---------------------------------------------------------------- local regression


def _tricube(d: np.ndarray, span: float, q: int) -> np.ndarray:
    """Weights of points at distances ``d``."""
    dmax = np.sort(d)[min(q, len(d)) - 1] if span <= 1 else span * d.max()
    if dmax <= 0:
        return (d == 0).astype(float)
    return np.where(d < dmax, (1 - (d / dmax) ** 3) ** 3, 0.0)


def loess_values(x: np.ndarray, y: np.ndarray, at: np.ndarray, span: float = 0.75, degree: int = 2, prior: np.ndarray | None = None) -> np.ndarray:
    """Direct local regression with tricube weights, evaluated at each point of ``at``.

    For span <= 1 the bandwidth at x0 is the distance to its q-th nearest point,
    q = floor(span * n); above 1 it is span times the largest distance. Points
    with a null ``y`` are left out of every fit. ``prior`` weighs the points beforehand.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    keep = ~np.isnan(y) & ~np.isnan(x)
    xs, ys = x[keep], y[keep]
    n = len(xs)
    out = np.full(len(at), np.nan)
    if n == 0:
        return out
    q = max(int(np.floor(span * n)), 1)
    for i, x0 in enumerate(np.asarray(at, dtype=float)):
        w = _tricube(np.abs(xs - x0), span, q)
        if prior is not None and (w * prior[keep] > 0).any():
            w = w * prior[keep]
        sel = w > 0
        if not sel.any():
            continue
        deg = min(degree, int(sel.sum()) - 1) if sel.sum() > 1 else 0
        X = np.vander(xs[sel] - x0, deg + 1, increasing=True)
        sw = np.sqrt(w[sel])
        beta, *_ = np.linalg.lstsq(X * sw[:, None], ys[sel] * sw, rcond=None)
        out[i] = beta[0]
    return out


def loess_band(x: np.ndarray, y: np.ndarray, span: float = 0.75, level: float = 0.95) -> tuple[np.ndarray, ...]:
    """Local quadratic fit at every point with its standard error and confidence bounds.

    A fit is a weighted sum of all ``y``, so the fits have a matrix with as many
    rows and columns as the series has points. Residual variance and degrees of
    freedom follow from it.
    """
    smoother, q = np.zeros((len(x), len(x))), max(int(np.floor(span * len(x))), 1)
    for i, x0 in enumerate(x):
        root = np.sqrt(_tricube(np.abs(x - x0), span, q))
        degree = min(2, np.count_nonzero(root) - 1)
        design = np.vander(x - x0, degree + 1, increasing=True) * root[:, None]
        smoother[i] = np.linalg.pinv(design, rcond=len(x) * np.finfo(float).eps)[0] * root
    fitted = smoother @ y
    rest = np.eye(len(x)) - smoother
    spread = rest @ rest.T
    first, second = np.trace(spread), np.trace(spread @ spread)
    error = np.sqrt((smoother ** 2).sum(axis=1) * ((y - fitted) ** 2).sum() / first)
    reach = student_t_quantile((1 + level) / 2, first ** 2 / second) * error
    return fitted, error, fitted - reach, fitted + reach


def loess_by_group(df: DataFrame, keys: list[str], x: str, y: str, out_col: str = "fitted",
                   span: float = 0.75, degree: int = 2) -> DataFrame:
    """Add loess fitted values per group with ``applyInPandas``; one row out per row in."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        xv = pdf[x].astype(float).to_numpy()
        yv = pd.to_numeric(pdf[y], errors="coerce").astype(float).to_numpy()
        pdf[out_col] = loess_values(xv, yv, xv, span, degree)
        return pdf

    return df.groupBy(*keys).applyInPandas(fit, schema)


# ---------------------------------------------------------------- seasonal decomposition


def line_beside_season(y: np.ndarray, period: int, weights: np.ndarray) -> np.ndarray:
    """Straight line through ``y``, fitted together with a free level for each position in the season."""
    t = np.arange(len(y), dtype=float)
    position = np.arange(len(y)) % period
    total = np.maximum(np.bincount(position, weights), 1e-12)
    x, z = (v - (np.bincount(position, weights * v) / total)[position] for v in (t, y))
    return t * np.sum(weights * x * z) / max(np.sum(weights * x * x), 1e-12)


def rough_remainder(y: np.ndarray, period: int) -> np.ndarray:
    """What medians over one season, and then over each position in the season, leave of ``y``.

    No single value can bend these medians, so outliers stand out before anything is fitted to them.
    """
    level = np.empty(len(y))
    middle, half = np.median(np.lib.stride_tricks.sliding_window_view(y, period), axis=1), period // 2
    end = half + len(middle)
    level[half:end] = middle
    rise = np.median(y[period:] - y[:-period])
    for k in range(half - 1, -1, -1):
        level[k] = level[k + period] - rise
    for k in range(end, len(y)):
        level[k] = level[k - period] + rise
    rest = y - level
    for k in range(period):
        rest[k::period] -= np.median(rest[k::period])
    return rest


def bisquare_weights(remainder: np.ndarray, scale: float) -> np.ndarray:
    """Weights that fall to zero at six median absolute remainders; rounding noise keeps its weight."""
    h = max(6 * np.median(np.abs(remainder)), 1e-9 * scale, 1e-300)
    return np.maximum(1 - (remainder / h) ** 2, 0) ** 2 * (np.abs(remainder) < h)


def stl_decompose(y: np.ndarray, period: int, trend_span: float | None = None,
                  inner: int = 3, outer: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seasonal-trend decomposition by loess with a periodic season (Cleveland et al., 1990).

    Returns (season, trend, remainder). Each pass starts from a straight line, so
    that a steady rise is not taken for a part of the season. With fewer than two full seasons the
    season is zero and the trend is a loess smooth of the series.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    t = np.arange(n, dtype=float)
    if n < 2 * period or period < 2:
        trend = loess_values(t, y, t, span=0.75, degree=1) if n >= 3 else y.copy()
        season = np.zeros(n)
        return season, trend, y - season - trend
    nt = trend_span or min(1.0, (1.5 * period / (1 - 1.5 / (10 * n + 1))) / n)
    scale = np.abs(y).max()
    weights = bisquare_weights(rough_remainder(y, period), scale)
    for _ in range(outer):
        trend = line_beside_season(y, period, weights)
        for _ in range(inner):
            detr = y - trend
            cyc = np.zeros(n)
            for k in range(period):
                idx = np.arange(k, n, period)
                w = weights[idx]
                cyc[idx] = np.average(detr[idx], weights=w) if w.sum() > 1e-6 else np.median(detr[idx])
            season = cyc - np.mean(cyc[:period])
            trend = loess_values(t, y - season, t, span=nt, degree=1, prior=weights)
        weights = bisquare_weights(y - season - trend, scale)
    return season, trend, y - season - trend


def iqr_fences(remainder: np.ndarray, factor: float = 3.0, scale: float = 0.0) -> tuple[float, float]:
    """Fences [Q1 - f IQR, Q3 + f IQR] of remainders.

    They are at least a millionth of ``scale``, the size of the series, away from
    the quartiles, so that rounding noise around a perfect fit stays inside.
    """
    if not len(remainder):
        return np.nan, np.nan
    q1, q3 = np.percentile(remainder, [25, 75])
    width = max(factor * (q3 - q1), 1e-6 * scale)
    return q1 - width, q3 + width


# ---------------------------------------------------------------- least squares


def ols_from_moments(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int
                     ) -> tuple[np.ndarray, np.ndarray, int]:
    """Coefficients and standard errors from XᵀX, Xᵀy and yᵀy.

    Terms are taken in order; a term that adds no rank (an empty level or a
    collinear indicator) is left out and reported as NaN, as a pivoting QR
    would. Returns (estimates, standard errors, residual degrees of freedom).
    """
    p = xtx.shape[0]
    used: list[int] = []
    for j in range(p):
        trial = used + [j]
        sub = xtx[np.ix_(trial, trial)]
        if np.linalg.matrix_rank(sub, tol=1e-9 * max(1.0, np.abs(sub).max())) == len(trial):
            used = trial
    est = np.full(p, np.nan)
    se = np.full(p, np.nan)
    dof = n - len(used)
    if not used:
        return est, se, dof
    a = xtx[np.ix_(used, used)]
    b = xty[used]
    beta = np.linalg.solve(a, b)
    est[used] = beta
    rss = float(yty - 2 * beta @ b + beta @ a @ beta)
    if dof > 0:
        sigma2 = max(rss, 0.0) / dof
        cov = sigma2 * np.linalg.inv(a)
        se[used] = np.sqrt(np.clip(np.diag(cov), 0, None))
    return est, se, dof


def with_t_inference(df: DataFrame, estimate: str = "estimate", se: str = "std_error", dof: str = "df") -> DataFrame:
    stat = F.when(F.col(se) > 0, F.col(estimate) / F.col(se))
    return df.withColumn("statistic", stat).withColumn(
        "p_value", F.when(F.col("statistic").isNotNull(), student_t_two_sided_p(F.col("statistic"), F.col(dof))))


def months_since(period: Column, first: Column) -> Column:
    return ((F.year(period) - F.year(first)) * 12 + F.month(period) - F.month(first)).cast("double")
