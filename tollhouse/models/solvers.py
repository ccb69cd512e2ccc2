"""Numerical solvers that run inside Spark tasks on aggregates of bounded size."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors only need numpy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_coefficient(
    outcome: np.ndarray, predictor: np.ndarray, controls: np.ndarray
) -> tuple[float | None, float | None]:
    """Return a predictor's OLS coefficient, adjusted for the controls, and its classical standard error.

    The controls are partialled out of both sides first (Frisch-Waugh-Lovell), so collinear controls are safe.
    If they fully explain the predictor, the coefficient is not identifiable and both values are None.
    """
    targets = np.column_stack([predictor, outcome]).astype(float)
    control_coefs, _, rank, _ = np.linalg.lstsq(controls, targets, rcond=1e-10)
    x, y = (targets - controls @ control_coefs).T
    x_sum_squares = x @ x
    if x_sum_squares < 1e-10:
        return None, None
    effect = (x @ y) / x_sum_squares
    residuals = y - effect * x
    dof = len(outcome) - rank - 1
    return effect, (
        np.sqrt(residuals @ residuals / dof / x_sum_squares) if dof > 0 else None
    )


def page_rank(
    origin: np.ndarray,
    destination: np.ndarray,
    weights: np.ndarray,
    num_nodes: int,
    damping: float,
    iterations: int,
) -> np.ndarray:
    """Compute weighted PageRank. Dangling nodes distribute their score evenly across all nodes."""
    out_weights = np.bincount(origin, weights, num_nodes)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        contributions = np.bincount(
            destination, scores[origin] * weights / out_weights[origin], num_nodes
        )
        scores = (1 - damping) / num_nodes + damping * (
            contributions + scores[out_weights == 0].sum() / num_nodes
        )
    return scores


def k_means(
    points: np.ndarray, k: int, n_init: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster label and centroid distance from the best of ``n_init`` converged, seeded runs.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    """
    unique_points, inverse, counts = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    k = min(k, len(unique_points))
    rng = np.random.default_rng(0)
    runs = [
        _lloyd(unique_points, counts, rng.choice(unique_points, k, replace=False))
        for _ in range(n_init)
    ]
    labels, distances = min(runs, key=lambda run: counts @ run[1] ** 2)
    return labels[inverse], distances[inverse]


def _lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    point_indices = np.arange(len(points))
    clusters = range(len(centroids))
    labels = None
    while True:
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        if labels is not None and np.all(
            distances[point_indices, labels] <= distances.min(axis=1) + 1e-12
        ):
            return labels, distances[point_indices, labels]
        labels = distances.argmin(axis=1)
        for empty_cluster in set(clusters) - set(labels):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[
                np.where(can_reassign, distances[point_indices, labels], -1).argmax()
            ] = empty_cluster
        centroids = np.array(
            [
                np.average(points[labels == c], axis=0, weights=weights[labels == c])
                for c in clusters
            ]
        )
