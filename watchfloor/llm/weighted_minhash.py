"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np

from watchfloor.llm import arrays

# Keeps the arrays of random draws within the CPU cache, regardless of set size.
_ELEMENTS_PER_BATCH = 256


class WeightedMinHashSampler:
    """Draws ``bands * rows`` samples from a weighted set, deterministically across tasks."""

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        self._bands = bands
        shape = (5, 1, bands * rows)
        self._multipliers = (
            np.random.RandomState(seed).randint(2**32, size=shape, dtype="u4") | 1
        )

    def samples(self, names: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: a hash of each sample's element and weight level."""
        sample_idx = np.arange(self._multipliers.shape[-1])
        min_draws = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(names), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            uniform = self._uniforms(names[batch])
            # In the paper's notation these are r and c, both from Gamma(2, 1), then beta, t and ln a.
            step = -np.log(uniform[0] * uniform[1])
            scale = -np.log(uniform[2] * uniform[3])
            phase = uniform[4]
            level = np.floor(np.log(weights[batch, None]) / step + phase)
            draws = np.log(scale) - step * (level - phase + 1)

            min_idx = draws.argmin(axis=0)
            is_new_min = draws[min_idx, sample_idx] < min_draws
            hashes = names[batch][min_idx] + level[min_idx, sample_idx].astype(
                np.int64
            ).view(np.uint64)
            min_draws[is_new_min], signature[is_new_min] = (
                draws[min_idx, sample_idx][is_new_min],
                hashes[is_new_min],
            )
        return signature

    def buckets(self, names: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, hashed from the band's index and samples."""
        buckets = np.arange(self._bands, dtype=np.uint64)
        for row in self.samples(names, weights).reshape(-1, self._bands):
            buckets = arrays.mix_hashes(buckets) + row
        return buckets.view(np.int64)

    def _uniforms(self, names: np.ndarray) -> np.ndarray:
        """Return five uniform values in the open interval (0, 1) for each element and sample."""
        keys = arrays.mix_hashes(names + np.arange(5, dtype=np.uint64)[:, None]).astype(
            np.uint32
        )
        bits = keys[:, :, None] * self._multipliers >> 8 | 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
