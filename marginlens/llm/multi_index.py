"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the two codes identify a cell in the
product grid. A query probes cells in order of distance using the multi-sequence algorithm.

The grid cannot partition a dense cluster of nearly identical vectors, so each such cluster gets a
dedicated cell: a *ball* whose radius is half the angular match threshold. All vectors in a ball
are guaranteed to match each other and need no pairwise comparison.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

MIN_CODES = 8
MAX_CODES = 1024
STRIP_CELLS = 32

_KMEANS_STEPS = 10
_ROWS_PER_STEP = 2048
_CALIBRATION_VECTORS = 2048
_MIN_BALL_SAMPLES = 8
_ANGLE_MARGIN = 1e-6


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """An index defined by two codebooks, ball centres, an angular threshold and a probe count."""

    codebooks: tuple[np.ndarray, np.ndarray]
    balls: np.ndarray
    angle: float
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_rows: int,
        rows_per_cell: int,
        min_cosine: float,
        target_recall: float,
    ) -> Self:
        """Fit an index for `n_rows` vectors from a randomly ordered `sample` of unit vectors.

        Cells hold about `rows_per_cell` vectors. The probe count is calibrated to reach
        `target_recall` for pairs at the match threshold; closer pairs have higher recall.
        """
        n_codes = min(
            max(round(math.sqrt(n_rows / rows_per_cell)), MIN_CODES),
            MAX_CODES,
            len(sample),
        )
        calibration_sample = sample[:_CALIBRATION_VECTORS]
        angle = math.acos(min_cosine)
        min_samples = max(
            _MIN_BALL_SAMPLES, rows_per_cell * len(calibration_sample) / n_rows
        )
        index = cls(
            tuple(
                _fit_k_means(subvectors, n_codes)
                for subvectors in _split_subvectors(sample)
            ),
            _find_ball_centres(calibration_sample, angle / 2, min_samples),
            angle,
        )
        return replace(
            index, probes=index._probes_for(calibration_sample, target_recall)
        )

    @property
    def grid_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def widened(self) -> Self:
        """Return a copy with twice the probe count, capped at the number of grid cells."""
        return replace(self, probes=min(2 * self.probes, self.grid_cells))

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's assigned cell and the cells it probes, padded with -1.

        Ball ids start at `grid_cells`. A vector probes every ball that could contain a match,
        except the one it is assigned to.
        """
        nearest = self.nearest_cells(vectors, self.probes)
        if not len(self.balls):
            return nearest[:, 0], nearest
        angles = np.arccos((vectors @ self.balls.T).clip(-1, 1))
        in_ball = angles.min(axis=1) < self.angle / 2 - _ANGLE_MARGIN
        assigned_cells = np.where(
            in_ball, self.grid_cells + angles.argmin(axis=1), nearest[:, 0]
        )
        ball_ids = self.grid_cells + np.arange(len(self.balls))
        should_probe = (angles <= 1.5 * self.angle + _ANGLE_MARGIN) & (
            ball_ids != assigned_cells[:, None]
        )
        return assigned_cells, np.hstack(
            [nearest, np.where(should_probe, ball_ids, -1)]
        )

    def strips_of(self, cells: np.ndarray) -> np.ndarray:
        """Map each cell to the first cell of its strip.

        A strip is up to `STRIP_CELLS` consecutive cells of a grid row, or a single ball.
        """
        offsets = cells % len(self.codebooks[1]) % STRIP_CELLS
        return np.where(cells < self.grid_cells, cells - offsets, cells)

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the `n_cells` nearest grid cells for each vector, closest first.

        Uses the multi-sequence algorithm: with both subvectors' codes sorted by distance, the next
        cell is always the first unvisited cell of some row. This frontier is advanced for all
        vectors at once.
        """
        distances = [
            _shifted_squared_distances(*pair)
            for pair in zip(_split_subvectors(vectors), self.codebooks)
        ]
        codes = [
            np.argsort(dists, axis=1, kind="stable")[:, :n_cells] for dists in distances
        ]
        row_dists, column_dists = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, codes)
        )
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        indices = np.arange(len(vectors))
        next_column = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        cells = np.empty((len(vectors), n_cells), np.int64)
        for rank in range(n_cells):
            row = frontier.argmin(axis=1)
            column = next_column[indices, row]
            cells[:, rank] = (
                codes[0][indices, row] * len(self.codebooks[1])
                + codes[1][indices, column]
            )
            next_column[indices, row] += 1
            frontier[indices, row] = (
                row_dists[indices, row] + column_dists[indices, column + 1]
            )
        return cells

    def _probes_for(self, vectors: np.ndarray, target_recall: float) -> int:
        """Return the smallest probe count that reaches `target_recall` at the match threshold.

        A pair counts as found if either vector probes the other's cell.
        """
        rotated, n_probes = _rotate_randomly(vectors, self.angle), 1
        while n_probes < self.grid_cells:
            n_probes = min(4 * n_probes, self.grid_cells)
            cells, rotated_cells = (
                self.nearest_cells(side, n_probes) for side in (vectors, rotated)
            )
            hits_at_k = np.logical_or.accumulate(
                (cells == rotated_cells[:, :1]) | (rotated_cells == cells[:, :1]), 1
            )
            meets_target = hits_at_k.mean(axis=0) >= target_recall
            if meets_target.any():
                return int(meets_target.argmax()) + 1
        return n_probes


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    chunks = np.array_split(points, -(-len(points) // _ROWS_PER_STEP))
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [
                _shifted_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _find_ball_centres(
    vectors: np.ndarray, radius: float, min_samples: float
) -> np.ndarray:
    """Return the normalized centroid of each dense cluster.

    A dense cluster has at least `min_samples` vectors within `radius` of a seed vector.
    """
    is_neighbour = vectors @ vectors.T > math.cos(radius)
    centres = []
    while (
        cluster_mask := is_neighbour[is_neighbour.sum(axis=1).argmax()].copy()
    ).sum() >= min_samples:
        centres.append(vectors[cluster_mask].mean(axis=0))
        is_neighbour[:, cluster_mask] = False
    return normalize_rows(np.reshape(centres, (-1, vectors.shape[1])))


def _rotate_randomly(vectors: np.ndarray, angle: float) -> np.ndarray:
    """Rotate each unit vector by `angle` in a random direction."""
    tangents = np.random.default_rng(0).normal(size=vectors.shape)
    tangents -= (tangents * vectors).sum(axis=1, keepdims=True) * vectors
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return math.cos(angle) * vectors + math.sin(angle) * tangents
