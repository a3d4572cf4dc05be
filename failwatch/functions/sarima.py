"""Seasonal ARIMA (1,1,1)(1,0,1)[s] without constant, for many short series side by side.

The model is (1 - phi B)(1 - Phi B^s)(1 - B) y_t = (1 + theta B)(1 + Theta B^s) e_t
with Gaussian e_t. It is cast in state-space form with the differencing
inside the state (Harvey, 1989; Durbin and Koopman, 2012): the state holds
y_{t-1} and the ARMA state of the differences. The filter starts from an
approximately diffuse state (variance 1e6), the first ``k_states``
innovations are left out of the likelihood, and the innovation variance is
concentrated out. Parameters are found by Nelder-Mead, without stationarity
or invertibility limits.

Each step of the filter and of the search is one array operation over all series,
the last axis, which is many times faster than one series after the other. This
kernel runs inside Spark tasks on a bounded number of series; their length is
bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

DIFFUSE = 1e6
# Likelihood evaluations of the last search; it usually settles within 350.
MAX_EVALS = 1000
# What the searches take for the value of parameters under which a series explodes.
HOPELESS = 1e300


class NotConverged(ArithmeticError):
    """The search for the parameters ended before it settled."""


def _coefficients(params: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Autoregressive coefficients and disturbance loadings of the ARMA state, (s + 2) x series."""
    phi, sphi, theta, stheta = params.T
    ar = np.zeros((s + 2, len(params)))
    ar[0] += phi
    ar[s - 1] += sphi
    ar[s] -= phi * sphi
    ma = np.zeros((s + 2, len(params)))
    ma[0] = 1.0
    ma[1] += theta
    ma[s] += stheta
    ma[s + 1] += theta * stheta
    return ar, ma


def _total(rows: np.ndarray) -> np.ndarray:
    """Sum over time, always in the same order, so that a series' result does not depend on those beside it."""
    return np.cumsum(rows, axis=0)[-1]


class Panel:
    """Series of any lengths, the longest first, as the columns of one table; ``order`` gives their places in the input."""

    def __init__(self, series: list[np.ndarray], s: int):
        self.order = np.argsort([-len(y) for y in series], kind="stable")
        self.s = s
        self.lengths = np.array([len(series[i]) for i in self.order])
        self.y = np.zeros((self.lengths[0], len(series)))
        for lane, i in enumerate(self.order):
            self.y[:len(series[i]), lane] = series[i]
        self.present = np.arange(len(self.y))[:, None] < self.lengths
        self.w = np.where(self.present[1:], np.diff(self.y, axis=0), 0.0)

    def kalman(self, params: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Innovations v, their variances F, and each series' last ARMA state and its covariance, in unit-variance terms.

        ``lanes`` are ascending numbers of series, with one row of ``params`` each. Past the first point the
        last value and difference are known exactly, so the covariance follows from that of the other states alone.
        """
        ar, ma = _coefficients(params, self.s)
        w, active = self.w[:, lanes], self.present[:, lanes].sum(axis=1)
        r = self.s + 2
        v, f = np.zeros((len(w) + 1, len(lanes))), np.ones((len(w) + 1, len(lanes)))
        v[0], f[0] = self.y[0, lanes], 2 * DIFFUSE
        q = ma[:, None] * ma
        a = ar * v[0] / 2
        p = ar[:, None] * ar * (DIFFUSE / 2) + q
        p[np.arange(r - 1), np.arange(r - 1)] += DIFFUSE
        change = np.empty((r - 1, r - 1, len(lanes)))
        for i, m in enumerate(active[1:].tolist()):
            if i == 0 or m < active[i]:  # series that have ended keep their last state
                a_now, p_now, q_now, ar_now, c = a[:, :m], p[..., :m], q[..., :m], ar[:, :m], change[..., :m]
                rest, shifted, inner, edge, first = a_now[1:], p_now[1:, 1:], p_now[:-1, :-1], p_now[0, 1:], p_now[0, 0]
                q_inner, q_edge = q_now[:-1, :-1], q_now[-1]
            seen = w[i, :m]
            error = np.subtract(seen, a_now[0], out=v[i + 1, :m])
            f[i + 1, :m] = first
            gain = edge / first
            next_a = ar_now * seen
            next_a[:-1] += rest + gain * error
            a_now[:] = next_a
            np.multiply(gain[:, None], edge, out=c)
            np.subtract(shifted, c, out=c)
            np.add(c, q_inner, out=inner)
            if i == 0:
                p_now[-1] = p_now[:, -1] = q_edge
        return v, f, a, p

    def neg_loglike(self, params: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        burn = self.s + 3
        with np.errstate(all="ignore"):
            v, f, _, _ = self.kalman(params, lanes)
            n = self.lengths[lanes] - burn
            ssq = _total(v[burn:] ** 2 / f[burn:])
            value = 0.5 * (n * (math.log(2 * math.pi) + 1.0 + np.log(ssq / n)) + _total(np.log(f[burn:])))
            good = (n > 0) & (ssq > 0.0) & np.isfinite(value) & (f > 0.0).all(axis=0)
        return np.where(good, value, HOPELESS)

    def css(self, params: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """Conditional sum of squares of the differenced series (pre-sample zeros)."""
        s, w = self.s, self.w[:, lanes]
        phi, sphi, theta, stheta = params.T
        both = theta * stheta
        # Row t + s + 1 belongs to difference t.
        e = np.zeros((len(w) + s + 1, len(lanes)))
        u = e[s + 1:]
        u += w
        u[1:] -= phi * w[:-1]
        u[s:] -= sphi * w[:-s]
        u[s + 1:] += phi * sphi * w[:-s - 1]
        with np.errstate(all="ignore"):
            for t in range(s + 1, len(e)):
                e[t] -= theta * e[t - 1] + stheta * e[t - s] + both * e[t - s - 1]
            u = np.where(self.present[1:, lanes], u, 0.0)
            total = _total(u[s + 1:] ** 2)
            return np.where((np.abs(u) < 1e150).all(axis=0), total, HOPELESS)


def nelder_mead(fun: Callable[[np.ndarray, np.ndarray], np.ndarray], x0: np.ndarray, step: float = 0.2, max_evals: int = 1200,
                tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``fun`` from each row of ``x0`` with the standard simplex moves.

    ``fun`` takes points and the numbers of the rows they belong to. Returns each row's point and whether its search settled.
    """
    n = x0.shape[1]
    lanes = np.arange(len(x0))
    found, settled = x0.astype(float), np.zeros(len(x0), bool)
    pts = np.repeat(found[:, None], n + 1, axis=1)
    pts[:, 1:] += step * np.eye(n)
    vals = np.stack([fun(pts[:, i], lanes) for i in range(n + 1)], axis=1)
    evals = np.full(len(x0), n + 1)
    while True:
        order = np.argsort(vals, axis=1, kind="stable")
        pts, vals = np.take_along_axis(pts, order[:, :, None], axis=1), np.take_along_axis(vals, order, axis=1)
        flat = ((np.abs(vals[:, -1] - vals[:, 0]) <= tol * (np.abs(vals[:, 0]) + 1e-12))
                & (np.abs(pts[:, 1:] - pts[:, :1]).max(axis=(1, 2)) < 1e-7))
        done = flat | (evals >= max_evals)
        if done.any():
            found[lanes[done]], settled[lanes[done]] = pts[done, 0], (flat & (evals < max_evals))[done]
            lanes, pts, vals, evals = (x[~done] for x in (lanes, pts, vals, evals))
            if not len(lanes):
                return found, settled
        centroid, worst = pts[:, :-1].mean(axis=1), pts[:, -1]
        xr = centroid + (centroid - worst)
        fr = fun(xr, lanes)
        best = fr < vals[:, 0]
        poor = fr >= vals[:, -2]
        toward = np.where((fr < vals[:, -1])[:, None], xr, worst)
        second = np.where(best[:, None], centroid + 2.0 * (centroid - worst), centroid + 0.5 * (toward - centroid))
        tried = best | poor
        fs = np.full(len(lanes), np.inf)
        fs[tried] = fun(second[tried], lanes[tried])
        evals += 1 + tried
        better = fs < np.where(best, fr, np.minimum(fr, vals[:, -1]))
        moved = better | ~poor
        pts[moved, -1] = np.where(better[:, None], second, xr)[moved]
        vals[moved, -1] = np.where(better, fs, fr)[moved]
        if not moved.all():
            shrunk = pts[~moved, :1] + 0.5 * (pts[~moved, 1:] - pts[~moved, :1])
            pts[~moved, 1:] = shrunk
            vals[~moved, 1:] = fun(shrunk.reshape(-1, n), np.repeat(lanes[~moved], n)).reshape(-1, n)
            evals[~moved] += n


STARTS = np.array([[0.0, 0.0, 0.0, 0.0], [0.0, 0.0, -0.8, 0.0], [0.3, 0.1, -0.9, -0.1], [-0.3, 0.0, -0.5, 0.0]])


def _best(fun, candidates: list[np.ndarray], lanes: np.ndarray) -> np.ndarray:
    """The candidate with the smallest value, for each series."""
    choice = np.argmin([fun(c, lanes) for c in candidates], axis=0)
    return np.stack(candidates)[choice, lanes]


def fit(y: np.ndarray | list[np.ndarray], s: int = 5, max_evals: int = MAX_EVALS) -> np.ndarray:
    """Maximum-likelihood (phi, Phi, theta, Theta) of a series, or one row of them for each series of a list.

    A conditional-sum-of-squares fit, which is cheap, gives the start; the
    exact likelihood then refines it. In a list, a series that takes more than ``max_evals`` evaluations gets
    NaN; :class:`NotConverged` is raised if no series settles.
    """
    panel = Panel(y if isinstance(y, list) else [y], s)
    lanes = np.arange(len(panel.order))
    starts = [np.tile(x, (len(lanes), 1)) for x in STARTS]
    start, _ = nelder_mead(panel.css, _best(panel.css, starts, lanes), max_evals=800)
    best = _best(panel.neg_loglike, [start, _best(panel.neg_loglike, starts, lanes)], lanes)
    found, settled = nelder_mead(panel.neg_loglike, best, step=0.05, max_evals=max_evals)
    if not settled.any():
        raise NotConverged(f"no maximum found in {max_evals} evaluations")
    params = np.empty_like(found)
    params[panel.order] = np.where(settled[:, None], found, np.nan)
    return params if isinstance(y, list) else params[0]


def forecast(y: np.ndarray | list[np.ndarray], params: np.ndarray, steps: int, s: int = 5, z: float = 1.6448536269514722):
    """Fitted one-step predictions, and (mean, lower, upper) for ``steps`` ahead; a list of these for a list of series."""
    panel = Panel(y if isinstance(y, list) else [y], s)
    count, k, burn = len(panel.order), s + 3, s + 3
    params = np.atleast_2d(params)[panel.order]
    with np.errstate(all="ignore"):
        v, f, arma, covariance = panel.kalman(params, np.arange(count))
        sigma2 = _total(v[burn:] ** 2 / f[burn:]) / (panel.lengths - burn)
        # The whole state: the last value, which is known, and the ARMA state.
        ar, ma = _coefficients(params, s)
        t = np.zeros((count, k, k))
        t[:, 0, :2] = 1.0
        t[:, 1:, 1] = ar.T
        t[:, np.arange(1, k - 1), np.arange(2, k)] += 1.0
        a, p, q = np.zeros((count, k, 1)), np.zeros((count, k, k)), np.zeros((count, k, k))
        a[:, 0, 0], a[:, 1:, 0] = panel.y[panel.lengths - 1, np.arange(count)], arma.T
        p[:, 1:, 1:], q[:, 1:, 1:] = np.moveaxis(covariance, -1, 0), ma.T[:, :, None] * ma.T[:, None]
        mean, sd = np.empty((count, steps)), np.empty((count, steps))
        for h in range(steps):
            mean[:, h] = a[:, 0, 0] + a[:, 1, 0]
            sd[:, h] = np.sqrt(np.maximum(p[:, 0, 0] + 2.0 * p[:, 0, 1] + p[:, 1, 1], 0.0) * sigma2)
            a, p = t @ a, t @ p @ t.transpose(0, 2, 1) + q
        fitted = panel.y - v
    out = [None] * count
    for lane, i in enumerate(panel.order):
        out[i] = fitted[:panel.lengths[lane], lane], mean[lane], mean[lane] - z * sd[lane], mean[lane] + z * sd[lane]
    return out if isinstance(y, list) else out[0]
