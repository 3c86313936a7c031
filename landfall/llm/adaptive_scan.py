"""Top-k vector search that scans dimensions in blocks and prunes candidates early.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
a Beta(d / 2, (D - d) / 2) distribution. A partial distance therefore tests the hypothesis that a
candidate is close enough to enter a query's top k (Gao and Long, "High-Dimensional Approximate
Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023).

Distances are computed between unit vectors. To reach an inner product s, a candidate x must lie
within a squared distance of 2 - 2 s / (|q| |x|) of the query q, so inputs need not be normalized.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import concat_ranges, run_starts

# Limits the vector components held in memory at once across query-candidate pairs.
_COMPONENTS_PER_BATCH = 1 << 22
# Rotated unit vectors are float32; this tolerance keeps rounding error from pruning a candidate.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """Vectors with their ids, norms and rotated unit vectors of shape [block, row, column]."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    @classmethod
    def rotated(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> "Vectors":
        """Normalize the vectors and apply a rotation from `random_rotation`."""
        norms = np.maximum(np.linalg.norm(originals, axis=1), np.finfo(float).tiny)
        blocks = (originals / norms[:, None]) @ rotation
        return cls(ids, originals, norms, blocks.astype(np.float32))


def random_rotation(dimensions: int, block_width: int, seed: int) -> np.ndarray:
    """Return a random isometry of shape [block, dimension, column], padded to whole blocks."""
    size = -(-dimensions // block_width) * block_width
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (
        basis[:dimensions]
        .reshape(dimensions, -1, block_width)
        .transpose(1, 0, 2)
        .copy()
    )


def compute_pruning_ratios(
    num_blocks: int, block_width: int, significance: float
) -> np.ndarray:
    """Return the 1 - `significance` quantile of the squared distance fraction after each block."""
    grid = np.linspace(0, 1, 10_001)[1:-1]
    ratios = np.ones(num_blocks)
    for num_scanned in range(1, num_blocks if significance else 0):
        alpha = num_scanned * block_width / 2
        beta = (num_blocks - num_scanned) * block_width / 2
        log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
        cdf = np.exp(log_density - log_density.max()).cumsum()
        ratios[num_scanned - 1] = grid[cdf.searchsorted(cdf[-1] * (1 - significance))]
    return ratios


class TopKScanner:
    """Track the top `count` candidates for each query across the lists scanned so far.

    `scores` and `ids` have one row per query, sorted by descending score; empty slots score -inf.
    `blocks_compared` counts block comparisons across all query-candidate pairs.
    """

    def __init__(self, queries: Vectors, count: int, pruning_ratios: np.ndarray):
        self.queries = queries
        self.shares = pruning_ratios
        self.scores = np.full((len(queries.ids), count), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.blocks_compared = 0

    def probe(self, query_rows: np.ndarray, candidates: Vectors) -> None:
        """Scan one candidate list and update the top k for the queries in `query_rows`."""
        batch_size = max(1, _COMPONENTS_PER_BATCH // candidates.originals.size)
        for start in range(0, len(query_rows), batch_size):
            rows, cols = self._survivors(
                query_rows[start : start + batch_size], candidates
            )
            # Sum in dimension order so that identical vectors get exactly equal scores.
            products = self.queries.originals[rows] * candidates.originals[cols]
            scores = products.cumsum(axis=1, out=products)[:, -1]
            qualifies = scores >= self.scores[rows, -1]
            self._admit(
                rows[qualifies], candidates.ids[cols[qualifies]], scores[qualifies]
            )

    def _survivors(
        self, query_rows: np.ndarray, candidates: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs not pruned at any block."""
        queries = self.queries
        min_cosines = (self.scores[query_rows, -1] / queries.norms[query_rows])[
            :, None
        ] / candidates.norms
        thresholds = 2 - 2 * min_cosines + _TOLERANCE

        query_block = queries.blocks[0, query_rows]
        candidate_block = candidates.blocks[0]
        distances = (
            _squared_norms(query_block)[:, None]
            + _squared_norms(candidate_block)
            - 2 * query_block @ candidate_block.T
        )
        is_not_self = queries.ids[query_rows, None] != candidates.ids
        unpruned = is_not_self & (distances <= thresholds * self.shares[0])
        self.blocks_compared += unpruned.size
        rows, cols = np.nonzero(unpruned)
        rows, distances, thresholds = (
            query_rows[rows],
            distances[unpruned],
            thresholds[unpruned],
        )

        for query_block, candidate_block, ratio in zip(
            queries.blocks[1:], candidates.blocks[1:], self.shares[1:]
        ):
            self.blocks_compared += len(rows)
            distances += _squared_norms(
                query_block.take(rows, axis=0) - candidate_block.take(cols, axis=0)
            )
            unpruned = np.flatnonzero(distances <= thresholds * ratio)
            rows, cols, distances, thresholds = (
                x[unpruned] for x in (rows, cols, distances, thresholds)
            )
        return rows, cols

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(rows)
        count = self.scores.shape[1]
        rows = np.append(rows, affected.repeat(count))
        ids = np.append(ids, self.ids[affected])
        scores = np.append(scores, self.scores[affected])
        order = np.lexsort([ids, -scores, rows])
        top_k = order[
            concat_ranges(run_starts(rows[order]), np.full(len(affected), count))
        ]
        top_k = top_k.reshape(-1, count)
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
