"""Cutting a series of shares into runs within which the share stays the same."""

from __future__ import annotations

import numpy as np


def _misfit(total: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of ``hits`` among ``total`` at their own share; 0 for shares of 0 and 1."""
    rest = total - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        return -2 * (np.where(hits > 0, hits * np.log(hits / total), 0) + np.where(rest > 0, rest * np.log(rest / total), 0))


def steady_runs(total: np.ndarray, hits: np.ndarray, penalty: float = 3.0) -> list[tuple[int, int]]:
    """First and last position of each run of the cheapest cut of the series.

    A run costs its misfit plus ``penalty`` times the logarithm of all trials, so a
    new run must explain more than chance does.  The cut is exact: the cheapest cut
    of every tail of the series is found from the back.  Of equally cheap cuts the
    one with fewer runs counts, then the one whose runs end earlier.  Time grows with
    the square of the number of positions, memory with the number.
    """
    n, z = (np.concatenate([[0], np.cumsum(np.asarray(x, dtype="int64"))]) for x in (total, hits))
    size = len(n) - 1
    cost, runs, following = np.zeros(size + 1), np.zeros(size + 1, dtype="int64"), np.zeros(size + 1, dtype="int64")
    for start in range(size - 1, -1, -1):
        costs = _misfit(n[start + 1:] - n[start], z[start + 1:] - z[start]) + penalty * np.log(n[-1]) + cost[start + 1:]
        equal = np.flatnonzero(costs <= costs.min() + 1e-7)  # equal but for rounding
        best = equal[np.argmin(runs[start + 1:][equal])]
        cost[start], runs[start], following[start] = costs[best], runs[start + 1 + best] + 1, start + 1 + best
    cut, start = [], 0
    while start < size:
        cut.append((start, int(following[start]) - 1))
        start = int(following[start])
    return cut
