"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of element-wise minimum weights divided by the sum of element-wise maximums.
"""

import numpy as np

from landfall.llm.arrays import mix64

# The algorithm needs three random numbers per feature and sample. Each comes from its own pool of
# 2**_POOL_BITS rows, indexed by a different bit range of the feature's hash.
_POOL_BITS = 13
_FEATURES_PER_BATCH = 1024


class WeightedSampler:
    """Draws `num_samples` consistent samples from a weighted set, deterministically per seed."""

    def __init__(self, num_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (1 << _POOL_BITS, num_samples)
        self._steps = rng.standard_gamma(2, shape, np.float32)
        self._log_scales = np.log(rng.standard_gamma(2, shape, np.float32))
        self._phases = rng.random(shape, np.float32)

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per sample, given 64-bit feature hashes and positive weights."""
        features, columns = features.astype(np.uint64), np.arange(self._steps.shape[1])
        log_weights = np.log(weights).astype(np.float32)[:, None]
        min_ranks = np.full(len(columns), np.inf)
        samples = np.zeros(len(columns), np.uint64)

        for start in range(0, len(features), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            step, log_scale, phase = (
                pool[
                    features[batch].view(np.int64) >> pool_index * _POOL_BITS
                    & len(pool) - 1
                ]
                for pool_index, pool in enumerate(
                    [self._steps, self._log_scales, self._phases]
                )
            )
            level = np.floor(log_weights[batch] / step + phase)
            ranks = log_scale - step * (level - phase + 1)
            min_rows = ranks.argmin(axis=0)
            selected_levels = level[min_rows, columns].astype(np.int64).view(np.uint64)
            is_new_min = ranks[min_rows, columns] < min_ranks
            min_ranks[is_new_min] = ranks[min_rows, columns][is_new_min]
            samples[is_new_min] = mix64(features[batch][min_rows] + selected_levels)[
                is_new_min
            ]
        return samples


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band. Signatures that agree on a band share its key."""
    positional_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
