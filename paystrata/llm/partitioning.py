"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions that keep neighbours together. A classifier trained on
the partition labels then assigns a partition to any vector.
"""

import numpy as np

from paystrata.llm.learning import SoftmaxRegression, fit_softmax

_ROWS_PER_BATCH = 256


def fit_router(
    sample: np.ndarray, num_partitions: int, num_neighbours: int = 10
) -> SoftmaxRegression:
    """Fit the routing classifier on soft labels, smoothing boundaries by averaging over a point and its neighbours."""
    neighbours = build_knn_graph(sample, num_neighbours)
    labels = refine_balanced_partition(
        neighbours, _bisect_recursively(sample, num_partitions), num_partitions
    )
    knn_labels = labels[np.column_stack([np.arange(len(sample)), neighbours])]
    point_indices = np.repeat(np.arange(len(sample)), knn_labels.shape[1])
    return fit_softmax(
        sample,
        _count_labels(point_indices, knn_labels.ravel(), len(sample), num_partitions)
        / knn_labels.shape[1],
        1e-4,
        steps=100,
    )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's `k` nearest neighbours, or of all other points if there are fewer."""
    k = min(k, len(points) - 1)
    squared_norms = (points**2).sum(axis=1)
    results = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        reduced_distances = (
            squared_norms - 2 * points[start : start + _ROWS_PER_BATCH] @ points.T
        )
        np.fill_diagonal(reduced_distances[:, start:], np.inf)
        results.append(np.argpartition(reduced_distances, k, axis=1)[:, :k].copy())
    return np.concatenate(results)


def refine_balanced_partition(
    neighbours: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    max_imbalance: float = 0.1,
) -> np.ndarray:
    """Refine balanced `labels` by greedily moving each point to the partition it has the most edges to.

    Partition sizes stay within `max_imbalance` of the mean. Every move reduces the edge cut, so the loop terminates.
    """
    labels, num_points = labels.copy(), len(labels)
    sources = np.repeat(np.arange(num_points), neighbours.shape[1])
    targets = neighbours.ravel()
    edge_src = np.concatenate([sources, targets])
    edge_dst = np.concatenate([targets, sources])
    adjacency = np.split(
        edge_dst[np.argsort(edge_src, kind="stable")],
        np.cumsum(np.bincount(edge_src, minlength=num_points))[:-1],
    )
    sizes = np.bincount(labels, minlength=num_partitions)
    min_size = np.floor(num_points / num_partitions * (1 - max_imbalance))
    max_size = np.ceil(num_points / num_partitions * (1 + max_imbalance))
    moved = True
    while moved:
        moved = False
        edge_counts = _count_labels(
            edge_src, labels[edge_dst], num_points, num_partitions
        )
        for point in np.flatnonzero(
            edge_counts.max(axis=1) > edge_counts[np.arange(num_points), labels]
        ):
            current = labels[point]
            votes = np.bincount(labels[adjacency[point]], minlength=num_partitions)
            eligible_votes = np.where(sizes < max_size, votes, 0)
            best = eligible_votes.argmax()
            if eligible_votes[best] > votes[current] and sizes[current] > min_size:
                labels[point], moved = best, True
                sizes[current] -= 1
                sizes[best] += 1
    return labels


def _bisect_recursively(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Build an initial balanced partitioning by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        left, right = np.split(
            order, [len(points) * (num_partitions // 2) // num_partitions]
        )
        labels[left] = _bisect_recursively(points[left], num_partitions // 2)
        labels[right] = num_partitions // 2 + _bisect_recursively(
            points[right], num_partitions - num_partitions // 2
        )
    return labels


def _count_labels(
    point_indices: np.ndarray, labels: np.ndarray, num_points: int, num_partitions: int
) -> np.ndarray:
    return np.bincount(
        point_indices * num_partitions + labels, minlength=num_points * num_partitions
    ).reshape(num_points, num_partitions)
