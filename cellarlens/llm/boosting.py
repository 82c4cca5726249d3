"""Gradient-boosted trees for yes/no decisions, trained and scored with numpy.

Training takes a bounded sample that fits in memory. The trees are flattened into node
arrays, so a whole batch of rows walks down all trees with a few array operations. A
feature can be held monotonic: raising it then never raises (or never lowers) the score.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarlens.llm.common import ship_by_value

ship_by_value(sys.modules[__name__])

BINS = 64
SMOOTHING = 1.0


@dataclass
class Trees:
    """Flat node arrays: inner nodes have a feature, leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of 'yes' for each line of features."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        lines = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[lines, self.feature[at]] > self.threshold[at]
            at = self.children[at, right.astype(int)]
        return 1 / (1 + np.exp(-self.value[at].sum(axis=1)))


def fit_trees(
    rows: np.ndarray, yes: np.ndarray, directions: Sequence[int], n_trees: int = 60, depth: int = 3, rate: float = 0.2
) -> Trees:
    """Fit trees to the labelled rows; `directions` has 1, -1 or 0 for each feature.

    With labels of one kind only, or none, every row gets that kind's share as its score
    (one half without labels).
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for column in rows.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    share = (yes.sum() + 0.5) / (len(yes) + 1)
    nodes.append([0, np.inf, 0, 0, np.log(share / (1 - share))])
    roots, score = [0], np.full(len(rows), nodes[0][4])

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the subtree of these rows; its leaf values stay between low and high."""
        me = len(nodes)
        g, h = slope[members], curve[members]
        value = float(np.clip(-g.sum() / (h.sum() + SMOOTHING), low, high))
        nodes.append([0, np.inf, me, me, rate * value])
        best = (1e-6, -1, 0, 0.0, 0.0)
        for f, e in enumerate(edges if level and len(members) > 1 else []):
            if not len(e):
                continue
            left_g, left_h = (np.cumsum(np.bincount(codes[members, f], x, BINS))[: len(e)] for x in (g, h))
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            lefts, rights = (np.clip(-a / (b + SMOOTHING), low, high) for a, b in ((left_g, left_h), (right_g, right_h)))
            gain = left_g**2 / (left_h + SMOOTHING) + right_g**2 / (right_h + SMOOTHING) - g.sum() ** 2 / (h.sum() + SMOOTHING)
            gain[(left_h < 1e-3) | (right_h < 1e-3) | (directions[f] * (rights - lefts) < 0)] = 0
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(lefts[k]), float(rights[k]))
        _, f, k, left, right = best
        if f >= 0:
            middle, turn = (left + right) / 2, directions[f]
            goes_right = codes[members, f] > k
            below = grow(members[~goes_right], level - 1, middle if turn < 0 else low, middle if turn > 0 else high)
            above = grow(members[goes_right], level - 1, middle if turn > 0 else low, middle if turn < 0 else high)
            nodes[me][:4] = [f, edges[f][k], below, above]
        else:
            score[members] += rate * value
        return me

    for _ in range(n_trees if 0 < yes.sum() < len(yes) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = chance - yes, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), depth, -4.0, 4.0))
    flat = np.array(nodes)
    return Trees(flat[:, 0].astype(int), flat[:, 1], flat[:, 2:4].astype(int), flat[:, 4], np.array(roots), depth)


def score_column(trees: Trees) -> Callable[[Column], Column]:
    """A column function from an array of features to the trees' chance of 'yes'."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            yield pa.array(trees.probability(rows) if len(batch) else [], pa.float64())

    return F.arrow_udf(compute, "double").asNondeterministic()
