"""Nearest-centroid search over a codebook with adaptive distance bounds (Drake and Hamerly, 2012).

Each subvector tracks its ``b`` closest centroids. The first is its assigned centroid. The rest have lower bounds on
their distances, in ascending order, and one outer bound covers all untracked centroids. When centroids move, the bounds
decrease by the drift. A centroid whose bound still exceeds the distance to the assigned one cannot be closer or tie, so
its distance is not computed. Bounds are rounded down and used only for pruning. Assignments use integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

# Exceeds the combined relative error of a square root, a subtraction and converting a squared distance to float.
_ROUNDING_MARGIN = 1e-12


class Bounds(NamedTuple):
    """Distance bounds for a batch of subvectors in one subspace.

    ``lower[:, j]`` bounds the distance to ``closest[:, j + 1]``, and the last column is the outer bound.
    """

    closest: np.ndarray
    lower: np.ndarray

    def narrowed(self, width: int) -> "Bounds":
        """Truncate to ``width`` centroids. Bounds are ascending, so the last one kept covers all dropped centroids."""
        return Bounds(self.closest[:, :width], self.lower[:, :width])


def squared_distances(parts: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    diffs = parts - centroids
    return np.einsum("...i,...i->...", diffs, diffs)


def search_codebook(parts: np.ndarray, codebook: np.ndarray, width: int) -> Bounds:
    """Compute bounds by exhaustive search of the codebook, breaking ties by lowest index."""
    distances = squared_distances(parts[:, None], codebook)
    sort_order = np.argsort(distances, axis=1, kind="stable")[:, : width + 1]
    lower = np.full((len(parts), width), np.inf)
    lower[:, : sort_order.shape[1] - 1] = _distance_lower_bound(
        np.take_along_axis(distances, sort_order[:, 1:], axis=1)
    )
    return Bounds(sort_order[:, :width], lower)


def follow(
    parts: np.ndarray, old: Bounds, earlier: np.ndarray, codebook: np.ndarray
) -> tuple[Bounds, np.ndarray]:
    """Update the bounds after the centroids move from ``earlier`` to ``codebook``.

    Returns the new bounds and the number of failed bounds per subvector. If none fail, only the distance to the
    assigned centroid is computed. If all fail, the whole codebook is searched.
    """
    drift = _distance_upper_bound(squared_distances(earlier, codebook))
    closest = old.closest.copy()
    width = old.closest.shape[1]
    lower = old.lower * (1 - _ROUNDING_MARGIN) - np.column_stack(
        [drift[closest[:, 1:]], np.full(len(parts), drift.max())]
    )
    lower = _suffix_minimum(lower)
    failed = (
        lower
        <= _distance_upper_bound(squared_distances(parts, codebook[closest[:, 0]]))[
            :, None
        ]
    ).sum(axis=1)

    for num_failed in range(1, width):
        rows = np.flatnonzero(failed == num_failed)
        candidates = np.sort(closest[rows, : num_failed + 1], axis=1)
        distances = squared_distances(parts[rows, None], codebook[candidates])
        sort_order = np.argsort(distances, axis=1, kind="stable")
        closest[rows, : num_failed + 1] = np.take_along_axis(
            candidates, sort_order, axis=1
        )
        lower[rows, :num_failed] = _distance_lower_bound(
            np.take_along_axis(distances, sort_order[:, 1:], axis=1)
        )
    closest[failed == width], lower[failed == width] = search_codebook(
        parts[failed == width], codebook, width
    )
    return Bounds(closest, _suffix_minimum(lower)), failed


def choose_bound_width(
    failure_counts: np.ndarray, min_width: int, coverage: float = 0.99
) -> int:
    """Return the smallest width that retains a ``coverage`` fraction of the full searches currently avoided.

    The result is at least ``min_width``. ``failure_counts[j]`` is the number of subvectors with ``j`` failed bounds.
    """
    searches_avoided = np.cumsum(failure_counts[:-1])
    return max(
        min_width,
        int(np.searchsorted(searches_avoided, coverage * searches_avoided[-1])) + 1,
    )


def to_half_precision(lower: np.ndarray) -> np.ndarray:
    """Convert lower bounds to float16, always rounding down."""
    lower = lower.clip(0, float(np.finfo(np.float16).max))
    rounded = lower.astype(np.float16)
    return np.where(rounded > lower, np.nextafter(rounded, np.float16(0)), rounded)


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def _distance_lower_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared) * (1 - _ROUNDING_MARGIN)


def _distance_upper_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared) * (1 + _ROUNDING_MARGIN)
