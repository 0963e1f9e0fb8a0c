"""Gradient histograms and split finding for log loss (Chen and Guestrin, 2016).

Each gradient and its Hessian are packed into the real and imaginary parts of a complex number, so
that a single scatter-add accumulates both.
"""

from __future__ import annotations

from itertools import accumulate, product

import numpy as np

from loginlens.models.trees import NO_SPLIT, Router, Trees, level_slice
from loginlens.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

# A columnar block of rows: bins (feature by row), targets, weights, margins (output by row).
# A length-1 targets or weights array applies to every row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_MIN_GAIN = 1e-6
_MAX_ROUTES = 2**10

# Gradients are quantized to this step size, so their sums do not depend on row order.
_GRID = 2.0**-28


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins (class by row) to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def update_margins(block: Block, trees: Trees) -> Block:
    """Return the block with the predictions of the finished ``trees`` added to its margins."""
    bins, targets, weights, margins = block
    return bins, targets, weights, margins + trees.totals(bins, len(margins))


def gradient_histograms(
    block: Block,
    trees_by_level: dict[int, Trees],
    widths: list[int],
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Sum the block's gradients by output, node and bin, concatenating the bins of all features.

    ``trees_by_level`` maps each level to the trees to split there, one per output. Each row is
    weighted by its entry in ``counts``. Rows are aggregated by route, the combination of nodes they
    reach across several of those trees, so a single scan covers all of those levels.
    """
    bins, targets, weights, margins = block
    router = Router(bins)
    gradients = _compute_gradients(targets, weights, margins, counts)
    histograms = np.zeros(
        (len(margins), level_slice(max(trees_by_level)).stop, sum(widths)), complex
    )
    for output, levels in product(
        range(len(margins)), _group_levels(sorted(trees_by_level))
    ):
        routes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** sum(levels)))
        for level in levels:
            routes = routes * 2**level + router.places(
                trees_by_level[level], output, level
            )
        used_routes, sums = _histograms_by_route(
            router, routes.astype(np.intp), gradients[output], widths
        )
        positions = np.transpose(
            np.unravel_index(used_routes, [2**level for level in levels])
        )
        for nodes, route_sums in zip(
            positions + [level_slice(level).start for level in levels], sums
        ):
            histograms[output, nodes] += route_sums
    return histograms


def best_splits(
    histograms: np.ndarray, widths: list[int], l2_penalty: float, min_weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split per output and node: feature, last left bin and both child sums."""
    per_feature = np.split(histograms, np.cumsum(widths)[:-1], axis=-1)
    left = np.concatenate([hist.cumsum(axis=-1) for hist in per_feature], axis=-1)
    total = left[..., -1:]
    right = total - left

    def loss_reduction(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + l2_penalty)

    gain = loss_reduction(left) + loss_reduction(right) - loss_reduction(total)
    gain[np.minimum(left.imag, right.imag) < max(min_weight, _GRID)] = 0
    gain[..., np.cumsum(widths) - 1] = 0
    best = gain.argmax(axis=-1)
    has_gain = gain.max(axis=-1) > _MIN_GAIN

    feature_ids = np.repeat(np.arange(len(widths)), widths)
    bin_ids = np.concatenate([np.arange(width) for width in widths])
    best_left = np.where(
        has_gain[..., None], np.take_along_axis(left, best[..., None], -1), total
    )
    child_sums = np.concatenate([best_left, total - best_left], axis=-1).reshape(
        len(histograms), -1
    )
    return (
        np.where(has_gain, feature_ids[best], 0),
        np.where(has_gain, bin_ids[best], NO_SPLIT),
        child_sums,
    )


def _group_levels(levels: list[int]) -> list[list[int]]:
    """Group consecutive levels, starting a new group when routes would exceed ``_MAX_ROUTES``."""
    groups = [levels[:1]]
    for level in levels[1:]:
        if 2 ** (sum(groups[-1]) + level) > _MAX_ROUTES:
            groups.append([])
        groups[-1].append(level)
    return groups


def _histograms_by_route(
    router: Router, routes: np.ndarray, values: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct routes and the per-bin sums of ``values`` for each."""
    totals = np.zeros(routes.max() + 1, complex)
    np.add.at(totals, routes, values)
    is_used = np.zeros(len(totals), bool)
    is_used[routes] = True
    sums = np.zeros((is_used.sum(), sum(widths)), complex)
    flat_sums = sums.ravel()
    route_offsets = ((is_used.cumsum() - 1) * sums.shape[1]).take(routes)
    features = zip(
        accumulate(widths, initial=0), router.columns, router.low, router.high
    )
    for first_bin, feature_bins, low, high in features:
        if low == high:
            sums[:, first_bin + low] = totals[is_used]
        else:
            np.add.at(flat_sums[first_bin:], route_offsets + feature_bins, values)
    return np.flatnonzero(is_used), sums


def _compute_gradients(
    targets: np.ndarray,
    weights: np.ndarray,
    margins: np.ndarray,
    counts: np.ndarray | int,
) -> np.ndarray:
    if len(margins) == 1:
        probability = 1 / (1 + np.exp(-margins))
        gradient = probability - targets
        hessian = probability * (1 - probability)
    else:
        # All classes are updated at once, so double the Hessian to avoid overshooting.
        probability = softmax(margins)
        classes = np.arange(len(margins))[:, None]
        gradient = probability - (targets == classes)
        hessian = 2 * probability * (1 - probability)
    scale = weights / _GRID
    unit = counts * _GRID
    packed = np.empty(margins.shape, complex)
    for part, values in ((packed.real, gradient), (packed.imag, hessian)):
        values *= scale
        np.multiply(np.rint(values, out=values), unit, out=part)
    return packed
