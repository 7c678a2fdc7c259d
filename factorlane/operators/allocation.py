"""Weights across strategies, learned from the last year of their returns.

On every rebalance date the returns of the last ``SPAN`` sessions give means and
covariances, and two rules turn them into weights that sum to 1: *risk parity*, where
every strategy adds the same to the portfolio's variance, and *mean variance*, which
weighs mean return against variance and allows no negative weight.

A rebalance date's span has a fixed number of sessions, so the spans are groups of bounded
size, and Spark works them out side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 252
RISK_AVERSION = 5.0
#: Smallest eigenvalue of the correlations at which a covariance matrix counts as regular.
TOLERANCE = 1e-10
WEIGHTS = "rebalance_date date, scheme string, factor string, weight double, risk_share double"


def risk_parity(cov: np.ndarray) -> np.ndarray:
    """The positive weights, summing to 1, whose shares in the portfolio's variance are equal.

    They are the scaled minimum of ``x'Cx / 2 - sum(log x)``, a convex function; Newton steps
    are shortened until they stay positive and go down.
    """
    std = np.sqrt(np.diag(cov))
    corr = cov / np.outer(std, std)

    def height(x: np.ndarray) -> float:
        return x @ corr @ x / 2 - np.log(x).sum()

    x = np.full(len(cov), 1 / np.sqrt(corr.sum() / len(cov)))
    for _ in range(200):
        slope = corr @ x - 1 / x
        if np.abs(slope * x).max() < 1e-12:
            break
        step, size = np.linalg.solve(corr + np.diag(x**-2), slope), 1.0
        while (x <= size * step).any() or height(x - size * step) > height(x) + 1e-14:
            size /= 2
            if size < 1e-12:
                break
        x = x - size * step
    weights = x / std
    return weights / weights.sum()


def mean_variance(mean: np.ndarray, cov: np.ndarray, risk_aversion: float = RISK_AVERSION) -> np.ndarray:
    """The weights of at least 0, summing to 1, with the highest ``w'm - risk_aversion / 2 * w'Cw``.

    An active-set search: solve for the weights in use, leave out the first that would become
    negative on the way there, and take in the one that promises most until none does.
    """
    k = len(mean)
    w = np.zeros(k)
    w[np.argmax(mean - risk_aversion / 2 * np.diag(cov))] = 1.0
    used = w > 0
    for _ in range(50 * k):
        at = np.flatnonzero(used)
        system = np.ones((len(at) + 1, len(at) + 1))
        system[:-1, :-1], system[-1, -1] = risk_aversion * cov[np.ix_(at, at)], 0
        *target, price = np.linalg.solve(system, np.r_[mean[at], 1.0])
        step = np.array(target) - w[at]
        if (np.array(target) < 0).any():
            falling = np.flatnonzero(step < 0)
            room = w[at][falling] / -step[falling]
            nearest = np.argmin(room)
            w[at] += min(room[nearest], 1.0) * step
            w[at[falling[nearest]]] = 0.0
            used[at[falling[nearest]]] = False
            continue
        w[at] = target
        promise = np.where(used, 0.0, mean - risk_aversion * cov @ w - price)
        if promise.max() <= 1e-12 * max(np.abs(mean).max(), 1e-300):
            break
        used[np.argmax(promise)] = True
    return w


def span_weights(returns: pd.DataFrame, risk_aversion: float) -> list[tuple[str, str, float, float]]:
    """(scheme, factor, weight, risk share) from one span; columns are strategies, rows its ``SPAN`` sessions.

    Strategies with a missing return or only equal ones take no part.  A singular covariance
    matrix gives no weights.
    """
    returns = returns.loc[:, returns.notna().all() & (returns.nunique() > 1)]
    if returns.empty or len(returns) < 2:
        return []
    cov = np.atleast_2d(np.cov(returns.to_numpy(), rowvar=False))
    std = np.sqrt(np.diag(cov))
    if np.linalg.eigvalsh(cov / np.outer(std, std))[0] <= TOLERANCE:
        return []
    found = []
    for scheme, w in (
        ("risk_parity", risk_parity(cov)),
        ("mean_variance", mean_variance(returns.mean().to_numpy(), cov, risk_aversion)),
    ):
        share = w * (cov @ w) / (w @ cov @ w)
        found += zip([scheme] * len(w), returns.columns, w.tolist(), share.tolist())
    return found


def factor_allocation(
    returns: DataFrame, calendar: DataFrame, schedule: DataFrame, span: int = SPAN, risk_aversion: float = RISK_AVERSION
) -> DataFrame:
    """``(rebalance_date, scheme, factor, weight, risk_share)`` for each date of ``schedule`` with a full span.

    ``returns`` is ``(factor, date, ls_return)``, ``calendar`` the sessions.  Both calendar and
    schedule have at most one row per session and are broadcast.
    """
    numbered = calendar.select("date", F.row_number().over(Window.orderBy("date")).alias("number"))
    ends = schedule.join(numbered, schedule["rebalance_date"] == numbered["date"]).where(F.col("number") >= span)
    spans = ends.select("rebalance_date", F.explode(F.sequence(F.col("number") - span + 1, "number")).alias("number"))
    spans = spans.join(numbered, "number").select("rebalance_date", "date")

    def weigh(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wide = rows.pivot(index="date", columns="factor", values="ls_return").sort_index(axis=1)
        wide = wide.loc[:, wide.notna().sum() == span]
        found = span_weights(wide, risk_aversion)
        return pd.DataFrame([(*key, *row) for row in found], columns=[c.split()[0] for c in WEIGHTS.split(", ")])

    held = returns.select("factor", "date", "ls_return").join(F.broadcast(spans), "date")
    return held.groupBy("rebalance_date").applyInPandas(weigh, WEIGHTS)
