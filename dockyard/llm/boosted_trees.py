"""Small gradient-boosted trees in numpy, flattened into node arrays.

Training takes a bounded sample; scoring is a few array lookups per tree level for all
rows and trees at once.  A feature with constraint +1 (or -1) can only raise (or lower)
the score as it grows, whatever the other features are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # go right if the value is greater
    value: np.ndarray  # (trees, leaves)
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        n_trees, inner = self.feature.shape
        node = np.zeros((len(rows), n_trees), np.int64)
        tree, row = np.arange(n_trees), np.arange(len(rows))[:, None]
        while inner and node.size and node[0, 0] < inner:
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return self.base + self.value[tree, node - inner].sum(1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -50, 50)))


def _best_split(g, h, bins, cuts, monotone, low, high, l2, least):
    """(gain, feature, bin, left value, right value) of a node's best allowed split."""
    value = lambda gs, hs: np.clip(-gs / (hs + l2), low, high)
    score = lambda gs, hs, v: -(gs * v + 0.5 * (hs + l2) * v * v)
    total_g, total_h = g.sum(), h.sum()
    whole = score(total_g, total_h, value(total_g, total_h))
    best = (1e-6, -1, 0, 0.0, 0.0)
    for f in range(bins.shape[1]):
        n = len(cuts[f]) + 1
        if n < 2:
            continue
        gl = np.cumsum(np.bincount(bins[:, f], g, n))[:-1]
        hl = np.cumsum(np.bincount(bins[:, f], h, n))[:-1]
        gr, hr = total_g - gl, total_h - hl
        vl, vr = value(gl, hl), value(gr, hr)
        gain = score(gl, hl, vl) + score(gr, hr, vr) - whole
        gain[(hl < least) | (hr < least) | (monotone[f] * (vr - vl) < 0)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (float(gain[k]), f, k, float(vl[k]), float(vr[k]))
    return best


def train(
    rows: np.ndarray, good: np.ndarray, monotone: np.ndarray, *,
    trees: int = 40, depth: int = 3, rate: float = 0.2, max_bins: int = 64, l2: float = 1.0, least: float = 1.0,
) -> Trees:
    """Boost the logistic loss of ``good`` (0 or 1) over feature ``rows``."""
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, max_bins + 1)[1:-1])) for x in rows.T]
    cuts = [c[c < x.max()] for c, x in zip(cuts, rows.T, strict=True)]
    bins = np.column_stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T, strict=True)])
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    margin = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - good, p * (1 - p)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        values = {0: float(-g.sum() / (h.sum() + l2))}
        for node in range(inner):
            own, (low, high) = members[node], bounds[node]
            gain, f, k, vl, vr = _best_split(g[own], h[own], bins[own], cuts, monotone, low, high, l2, least)
            left, right = 2 * node + 1, 2 * node + 2
            if f < 0:  # all rows go left; the threshold stays infinite
                members[left], members[right] = own, own[:0]
                bounds[left] = bounds[right] = (low, high)
                values[left] = values[right] = values[node]
                continue
            feature[t, node], threshold[t, node] = f, cuts[f][k]
            to_right = bins[own, f] > k
            members[left], members[right] = own[~to_right], own[to_right]
            values[left], values[right] = vl, vr
            bounds[left] = bounds[right] = (low, high)
            if monotone[f]:  # keep both sides apart all the way down
                middle = (vl + vr) / 2
                below, above = (low, middle), (middle, high)
                bounds[left], bounds[right] = (below, above) if monotone[f] > 0 else (above, below)
        for leaf in range(inner + 1):
            leaves[t, leaf] = rate * values[inner + leaf]
            margin[members[inner + leaf]] += leaves[t, leaf]
    return Trees(feature, threshold, leaves, base)
