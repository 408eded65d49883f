"""Curves compared and divided: phases of steady growth, and time-warped distances between series."""

from __future__ import annotations

import numpy as np


def phases(y: np.ndarray, shortest: int, penalty: float) -> tuple[float, list[tuple[int, int, float]]]:
    """The cheapest division of ``y`` into phases of at least ``shortest`` points: its cost, and
    ``(first, last, slope)`` of each.

    A phase costs the squared residuals of its least-squares line, and each break ``penalty``. Costs are found from
    left to right. A start that is no cheaper than a break at some point can't win later on, and is dropped once a
    phase fits behind that point."""
    n = len(y)
    x, y = np.arange(n) - (n - 1) / 2, y - y.mean()
    sums = np.zeros((n + 1, 5))
    np.cumsum(np.column_stack([x, y, x * x, x * y, y * y]), axis=0, out=sums[1:])

    def line(starts: np.ndarray | int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared residuals and slope of the line through the points from each start to ``end``."""
        size = end - starts
        sx, sy, sxx, sxy, syy = (sums[end] - sums[starts]).T
        slope = (sxy - sx * sy / size) / (sxx - sx * sx / size)
        return np.maximum(syy - sy * sy / size - slope * (sxy - sx * sy / size), 0), slope

    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    useless_from = np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        starts = np.flatnonzero((useless_from[: end - shortest + 1] > end) & np.isfinite(best[: end - shortest + 1]))
        costs = best[starts] + line(starts, end)[0]
        least = costs.argmin()
        best[end], before[end] = costs[least] + penalty, starts[least]
        dropped = starts[costs > best[end] + 1e-9]
        useless_from[dropped] = np.minimum(useless_from[dropped], end + shortest)
    found, end = [], n
    while end:
        start = int(before[end])
        found.append((start, end - 1, float(line(start, end)[1])))
        end = start
    return float(best[n]), found[::-1]


def warped_distances(a: np.ndarray, others: np.ndarray, band: int) -> np.ndarray:
    """The time-warped distance of ``a`` to each row of ``others``: the root of the least sum of squared differences
    over all paths through both curves that stay within ``band`` steps of each other.

    Worked out along anti-diagonals, all cells and all rows of one at a time."""
    n, far = len(a), np.inf
    older, last = (np.full((len(others), 2 * band + 3), far) for _ in range(2))
    for total in range(2 * n - 1):
        lag = np.arange(-band + (total + band) % 2, band + 1, 2)  # i - j, as even or odd as i + j
        i, j = (total + lag) // 2, (total - lag) // 2
        inside = (i >= 0) & (j >= 0) & (i < n) & (j < n)
        lag, i, j = lag[inside], i[inside], j[inside]
        at = lag + band + 1
        reached = np.minimum(np.minimum(last[:, at - 1], last[:, at + 1]), older[:, at]) if total else 0
        new = np.full_like(last, far)
        new[:, at] = (a[i] - others[:, j]) ** 2 + reached
        older, last = last, new
    return np.sqrt(last[:, band + 1])


def nearest_curves(a: np.ndarray, others: np.ndarray, k: int, band: int, batch: int = 64) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and distances of the rows of ``others`` that can be among the ``k`` nearest to ``a`` (all ties
    included), and how many rows were compared in full.

    No warped path leaves the band's envelope, so the distance to the envelope is a lower bound. Rows are
    compared in its order, until it passes the k-th distance found."""
    padded = np.pad(others, ((0, 0), (band, band)), mode="edge")
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * band + 1, axis=1)
    outside = np.maximum(np.maximum(a - windows.max(2), windows.min(2) - a), 0)
    bound = np.sqrt((outside**2).sum(1))
    order = np.argsort(bound, kind="stable")
    done, distance = 0, np.zeros(0)
    while done < len(order):
        limit = np.partition(distance, k - 1)[k - 1] if done >= k else np.inf
        part = order[done : done + batch]
        part = part[bound[part] <= limit + 1e-3]  # distances are compared rounded
        if not len(part):
            break
        distance = np.concatenate([distance, warped_distances(a, others[part], band)])
        done += len(part)
    return order[:done], distance, done
