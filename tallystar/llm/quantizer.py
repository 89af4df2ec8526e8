"""IVF-PQ: an inverted file with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 8
_CODEWORDS = 256
_RESIDUALS_PER_CODEWORD = 32
_ITERATIONS = 8
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse `centroids` (list, component) and `codebooks` (subspace, codeword, component).

    Vectors of a different dimension are truncated or zero-padded. Neither increases a distance, so
    distance bounds remain valid.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "ProductQuantizer":
        """Train the centroids and codebooks with k-means. The sample must be in random order."""
        sample = _resize_vectors(
            sample, -(-sample.shape[1] // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        centroids = _k_means(sample, lists)
        sample = sample[: _CODEWORDS * _RESIDUALS_PER_CODEWORD]
        subspaces = _split_subspaces(
            sample - centroids[_nearest_centres(sample, centroids)]
        )
        return cls(
            centroids,
            np.array([_k_means(subvectors, _CODEWORDS) for subvectors in subspaces]),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, PQ code (one byte per subspace) and reconstruction error."""
        vectors = _resize_vectors(vectors, self.centroids.shape[1])
        list_ids = _nearest_centres(vectors, self.centroids)
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.array(
            [
                _nearest_centres(subvectors, codebook)
                for subvectors, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def probes(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return a (vector, list) mask of the inverted lists to probe.

        A list is probed if its boundary with the vector's own list is within `radius` of the vector.
        """
        distances = _squared_distances(
            _resize_vectors(vectors, self.centroids.shape[1]), self.centroids
        )
        nearest_centroids = self.centroids[distances.argmin(axis=1)]
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(nearest_centroids, self.centroids), 0)
        )
        return (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from unquantized queries to one list's codes by table lookup."""
        residuals = (
            _resize_vectors(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subcodes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            squared += _squared_distances(codebook, subvectors)[subcodes]
        return np.sqrt(np.maximum(squared.T, 0))


def _resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    resized = np.zeros((len(vectors), width), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :width]
    return resized


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * others.T)
    distances += np.square(points).sum(axis=1)[:, None]
    distances += np.square(others).sum(axis=1)
    return distances


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (
        points[start : start + _BATCH_ROWS]
        for start in range(0, len(points), _BATCH_ROWS)
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, cluster_count: int) -> np.ndarray:
    centroids = points[:cluster_count].copy()
    for _ in range(_ITERATIONS):
        labels = _nearest_centres(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        sums = np.array(
            [np.bincount(labels, values, len(centroids)) for values in points.T]
        ).T
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
