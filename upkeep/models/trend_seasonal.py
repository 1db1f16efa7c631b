"""Additive piecewise-linear trend with daily and weekly seasonality, fit per series.

The model follows Taylor and Letham, *Forecasting at Scale* (2018): time is
scaled to [0, 1] and ``y`` by its largest magnitude; 25 potential changepoints
sit evenly over the first 80% of the rows, with a Laplace(0, 0.05) prior on the
slope changes; daily (order 4) and weekly (order 3) Fourier terms carry a
Normal(0, 10) prior; no holidays.  The fit is the posterior mode, found by
Newton steps on the small normal equations.  This is the
same model family as the published one; its numbers are not claimed to match
any particular implementation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0
DAILY_ORDER = 4
WEEKLY_ORDER = 3
# A fit has settled when a step moves no fitted value by more than this share of the largest.
SETTLED = 1e-8
MOST_STEPS = 20_000
# Slope changes and variances below these count as none; misfits this close are equal; a step is not cut to less than this share.
NEAR_ZERO, LEAST_VARIANCE, ROUNDING, SHORTEST = 1e-8, 1e-12, 1e-9, 1e-4


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        x = 2.0 * np.pi * n * days / period
        cols.append(np.sin(x))
        cols.append(np.cos(x))
    return np.column_stack(cols)


def _seasonal(days: np.ndarray) -> np.ndarray:
    return np.hstack([_fourier(days, 1.0, DAILY_ORDER), _fourier(days, 7.0, WEEKLY_ORDER)])


def fit(hours: np.ndarray, y: np.ndarray, epoch_days: np.ndarray, flexibility: float = CHANGEPOINT_SCALE) -> dict:
    """Fit one series.  ``hours`` are hours since the first row, ``epoch_days`` the days since the epoch.

    ``flexibility`` is the scale of the Laplace prior on slope changes.
    """
    return fitter(hours, y, epoch_days)(flexibility)


def fitter(hours: np.ndarray, y: np.ndarray, epoch_days: np.ndarray) -> Callable[[float], dict]:
    """A function that fits one series with a given flexibility; all that does not depend on it is worked out once."""
    order = np.argsort(hours)
    hours, y, epoch_days = hours[order], y[order], epoch_days[order]
    n = len(y)
    span = float(hours[-1] - hours[0]) if n > 1 else 1.0
    span = span if span > 0 else 1.0
    t = (hours - hours[0]) / span
    scale = float(np.max(np.abs(y))) if n else 1.0
    scale = scale if scale > 0 else 1.0
    ys = y / scale
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        cp_idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[cp_idx]
    else:
        cps = np.zeros(0)
    X = np.hstack([np.ones((n, 1)), t[:, None], np.maximum(t[:, None] - cps[None, :], 0.0), _seasonal(epoch_days)])
    p = X.shape[1]
    n_trend = 2 + len(cps)
    others = np.zeros(p)
    others[0:2] = 1.0 / TREND_SCALE ** 2
    others[n_trend:] = 1.0 / SEASONALITY_SCALE ** 2
    bends = slice(2, n_trend)
    # With X = QR, all sums over the rows follow from the few rows of R.  A last column for y gives its part within X and the rest.
    triangle = np.linalg.qr(np.column_stack([X, ys]), mode="r")
    R, inside, outside = triangle[:p, :p], triangle[:p, p], float(np.sum(triangle[p:, p] ** 2))
    gram, moment = R.T @ R, R.T @ inside
    start = np.linalg.lstsq(R, inside, rcond=np.finfo(float).eps * max(X.shape))[0]

    def variance(w: np.ndarray) -> float:
        miss = inside - R @ w
        return max((float(miss @ miss) + outside) / n, LEAST_VARIANCE)

    def misfit(w: np.ndarray, flexibility: float) -> float:
        """The negative log posterior, up to a constant."""
        size = np.abs(w[bends])
        return (0.5 * n * np.log(variance(w)) + 0.5 * float(others @ w ** 2)
                + float(np.sum(size - NEAR_ZERO * np.log1p(size / NEAR_ZERO))) / flexibility)

    def settle(flexibility: float) -> dict:
        w, least, prior = start, misfit(start, flexibility), others.copy()
        # The pull of the Laplace prior on each slope change, from -1 to 1.  With none a step is one of reweighted ridge regression;
        # carried from step to step, it makes them Newton steps, of which a few dozen suffice.
        pull = np.zeros(n_cp)
        for _ in range(MOST_STEPS):
            sigma2, size = variance(w), np.abs(w[bends]) + NEAR_ZERO
            prior[bends] = 1.0 / (flexibility * size)
            bent, free = prior.copy(), 1.0 - pull * np.sign(w[bends])
            bent[bends] *= free
            system, aim = gram + np.diag(sigma2 * bent), moment + sigma2 * (bent - prior) * w
            # First let the variance follow the step; where that leads uphill, hold it and shorten the step until it leads down.
            follows = np.outer(prior * w, gram @ w - moment) * (2.0 / n) if sigma2 > LEAST_VARIANCE else np.zeros_like(gram)
            move, share = np.linalg.solve(system + follows, aim + follows @ w) - w, 1.0
            reached = misfit(w + move, flexibility)
            if not reached <= least + ROUNDING:
                move = np.linalg.solve(system, aim) - w
                while not (reached := misfit(w + share * move, flexibility)) <= least + ROUNDING and share > SHORTEST:
                    share /= 2
            pull = np.clip((w[bends] + free * move[bends]) / size, -1.0, 1.0)
            w, least = w + share * move, reached
            moved = float(np.max(np.abs(X @ move)))
            if moved < SETTLED:
                break
        else:
            raise ValueError(f"the fit has not settled after {MOST_STEPS} steps; fitted values still move by {moved:.1e}")
        fitted = X @ w
        resid = ys - fitted
        return {
            "scale": scale, "hour0": float(hours[0]), "span": span,
            "changepoints": (cps * span).tolist(),
            "intercept": float(w[0]), "slope": float(w[1]),
            "deltas": w[2:n_trend].tolist(), "betas": w[n_trend:].tolist(),
            "sigma": float(np.sqrt(np.mean(resid ** 2))) * scale if n else 0.0,
            "n": int(n),
        }

    return settle


def predict(model: dict, hours: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
    """Point forecast at ``hours`` (same origin as the fit) and matching ``epoch_days``."""
    span = model["span"]
    t = (hours - model["hour0"]) / span
    cps = np.asarray(model["changepoints"], dtype=float) / span
    A = (t[:, None] >= cps[None, :]).astype(float)
    trend = model["intercept"] + model["slope"] * t
    if len(cps):
        trend = trend + (A * (t[:, None] - cps[None, :])) @ np.asarray(model["deltas"])
    season = _seasonal(epoch_days) @ np.asarray(model["betas"])
    return (trend + season) * model["scale"]


def epoch_days(ds: np.ndarray) -> np.ndarray:
    """Days since the epoch of time stamps."""
    return ds.astype("datetime64[us]").astype("int64") / 86_400_000_000.0


def fit_frame(train: pd.DataFrame, flexibility: float = CHANGEPOINT_SCALE) -> dict:
    """Fit from a frame with ``idx``, ``ds`` and ``y`` columns, ignoring null ``y``."""
    return frame_fitter(train)(flexibility)


def frame_fitter(train: pd.DataFrame) -> Callable[[float], dict]:
    """The :func:`fitter` of a frame with ``idx``, ``ds`` and ``y`` columns, ignoring null ``y``."""
    y = train["y"].to_numpy(dtype=float)
    known = ~np.isnan(y)
    return fitter(train["idx"].to_numpy(dtype=float)[known], y[known], epoch_days(train["ds"].to_numpy())[known])


def predict_frame(model: dict, future: pd.DataFrame) -> np.ndarray:
    """Predict for a frame with ``idx`` (on the training axis) and ``ds``."""
    return predict(model, future["idx"].to_numpy(dtype=float), epoch_days(future["ds"].to_numpy()))
