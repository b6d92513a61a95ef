"""Binomial logistic trend fit, vectorised across many series.

Each series is a set of days t with y successes out of n = y + f trials. The model is
logit(p) = b0 + b1 * t, fitted by maximum likelihood (intercept, no penalty,
dispersion 1) with iteratively reweighted least squares (Nelder and Wedderburn, 1972).
All series of a batch iterate together: every sum is a ``bincount`` over the series
index, so a batch of thousands of short series costs a few dozen array passes.

This runs inside Spark tasks (``mapInPandas``); it never sees more than one Arrow
batch.
"""

from __future__ import annotations

import math

import numpy as np

OK, TOO_FEW_DAYS, NOT_CONVERGED = "ok", "too_few_days", "not_converged"

MAX_ITER = 200
MAX_HALVINGS = 60
# Largest change of any day's log-odds in one step; beyond it weights would vanish.
MAX_CHANGE = 30.0
# A Newton step this small leaves an error of about its square.
TOL = 1e-9


def _sums(seg, weights, n_seg):
    return np.bincount(seg, weights=weights, minlength=n_seg)


def fit_series(t: np.ndarray, y: np.ndarray, f: np.ndarray, lengths: np.ndarray):
    """Fit every series of a flat batch.

    ``t``, ``y`` and ``f`` hold the concatenated days, successes and failures of all
    series; ``lengths`` the number of rows of each. Returns a dict of per-series
    arrays: coef_intercept, coef_time, se_time, rse_time, p_value_time, fit_status.
    Statistics are NaN unless the status is ``ok``.
    """
    n_seg = len(lengths)
    out = {k: np.full(n_seg, np.nan) for k in ("coef_intercept", "coef_time", "se_time", "rse_time", "p_value_time")}
    status = np.full(n_seg, OK, dtype=object)
    if n_seg == 0:
        out["fit_status"] = status
        return out
    seg = np.repeat(np.arange(n_seg), lengths)
    t = t.astype(np.float64)
    y = y.astype(np.float64)
    n = y + f.astype(np.float64)

    t_min = np.full(n_seg, np.inf)
    t_max = np.full(n_seg, -np.inf)
    np.minimum.at(t_min, seg, t)
    np.maximum.at(t_max, seg, t)
    distinct_days = t_max > t_min

    # A finite maximum exists only when the days with successes and those with failures
    # overlap by more than one day at an end; otherwise a day separates them.
    def first_and_last_day(some):
        low, high = np.full(n_seg, np.inf), np.full(n_seg, -np.inf)
        np.minimum.at(low, seg[some], t[some])
        np.maximum.at(high, seg[some], t[some])
        return low, high

    fail_lo, fail_hi = first_and_last_day(f > 0)
    hit_lo, hit_hi = first_and_last_day(y > 0)
    separated = (fail_hi <= hit_lo) | (fail_lo >= hit_hi)

    status[~distinct_days] = TOO_FEW_DAYS
    status[distinct_days & separated] = NOT_CONVERGED
    fit = status == OK
    if not fit.any():
        out["fit_status"] = status
        return out

    rows = fit[seg]
    keep = np.flatnonzero(fit)
    remap = np.full(n_seg, -1)
    remap[keep] = np.arange(len(keep))
    s = remap[seg[rows]]
    k = len(keep)
    tt, yy, nn = t[rows], y[rows], n[rows]

    # Centre time per series: better conditioned, fewer iterations; shift back at the end.
    centre = _sums(s, tt, k) / np.bincount(s, minlength=k)
    tc = tt - centre[s]

    def likelihood(b0, b1):
        """Log-likelihood of every series; large values of ``eta`` do not overflow."""
        eta = b0[s] + b1[s] * tc
        return _sums(s, yy * eta - nn * np.logaddexp(0.0, eta), k)

    def weighted_days(w):
        """Total weight, weighted mean day and weighted spread around it, free of cancellation."""
        total = _sums(s, w, k)
        middle = _sums(s, w * tc, k) / total
        return total, middle, _sums(s, w * (tc - middle[s]) ** 2, k)

    # Newton steps from the flat line; a step that lowers the likelihood is halved until it
    # does not, so every series with a finite maximum reaches it.
    total_y, total_n = _sums(s, yy, k), _sums(s, nn, k)
    b0, b1 = np.log(total_y / (total_n - total_y)), np.zeros(k)
    best = likelihood(b0, b1)
    active = np.ones(k, dtype=bool)
    for _ in range(MAX_ITER):
        mu = 1.0 / (1.0 + np.exp(-(b0[s] + b1[s] * tc)))
        w, r = nn * mu * (1.0 - mu), yy - nn * mu
        total, middle, spread = weighted_days(w)
        with np.errstate(divide="ignore", invalid="ignore"):
            d1 = np.where(active, _sums(s, r * (tc - middle[s]), k) / spread, 0.0)
            d0 = np.where(active, _sums(s, r, k) / total, 0.0) - d1 * middle
        reach = np.zeros(k)
        np.maximum.at(reach, s, np.abs(d0[s] + d1[s] * tc))
        within = MAX_CHANGE / np.maximum(reach, MAX_CHANGE)
        d0, d1 = d0 * within, d1 * within
        step = np.maximum(np.abs(d0) / (1.0 + np.abs(b0)), np.abs(d1) / (1.0 + np.abs(b1)))
        slack = 1e-12 * np.abs(best)
        for _ in range(MAX_HALVINGS):
            reached = likelihood(b0 + d0, b1 + d1)
            worse = active & ~(reached >= best - slack)
            if not worse.any():
                break
            d0[worse] /= 2.0
            d1[worse] /= 2.0
        b0, b1, best = b0 + d0, b1 + d1, np.maximum(best, reached)
        active &= ~(step <= TOL)
        if not active.any():
            break
    mu = 1.0 / (1.0 + np.exp(-(b0[s] + b1[s] * tc)))

    w = nn * mu * (1.0 - mu)
    _, _, spread = weighted_days(w)
    with np.errstate(divide="ignore", invalid="ignore"):
        se = np.sqrt(1.0 / spread)
        rse = se / np.abs(b1)
    finite = np.isfinite(b0) & np.isfinite(b1) & np.isfinite(se) & (spread > 0) & ~active
    intercept = b0 - b1 * centre
    z = np.abs(b1) / (se * math.sqrt(2.0))
    p = np.array([math.erfc(v) if np.isfinite(v) else np.nan for v in z])

    idx_ok = keep[finite]
    idx_bad = keep[~finite]
    status[idx_bad] = NOT_CONVERGED
    out["coef_intercept"][idx_ok] = intercept[finite]
    out["coef_time"][idx_ok] = b1[finite]
    out["se_time"][idx_ok] = se[finite]
    out["rse_time"][idx_ok] = rse[finite]
    out["p_value_time"][idx_ok] = p[finite]
    out["fit_status"] = status
    return out
