"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity. The method needs
two Gamma(2) variates and one uniform variate per (element, sample) pair. All three are derived from one hash of the
pair, so results are consistent across tasks without shared state.
"""

from __future__ import annotations

import numpy as np

from showlake.llm.arrays import mix_bits64

_LEVELS = 1 << 16
_ELEMENT_BATCH_SIZE = 256


class WeightedMinHasher:
    """Hashes a weighted set into ``bands`` LSH bands of ``band_rows`` samples each."""

    def __init__(self, bands: int, band_rows: int) -> None:
        self._bands = bands
        self._seeds = mix_bits64(np.arange(1, bands * band_rows + 1, dtype=np.uint64))
        grid = np.linspace(0, 20, 200_001)
        self._gamma = np.interp(
            (np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + grid) * np.exp(-grid), grid
        ).astype("f")
        self._log_gamma = np.log(self._gamma)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one hash per sampled (element, quantized weight) pair. Weights must be positive."""
        sample_idx = np.arange(len(self._seeds))
        min_cost = np.full(len(sample_idx), np.inf)
        signature = self._seeds
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            hashes = mix_bits64(elements[batch, None].view(np.uint64) ^ self._seeds)
            draws = hashes.view(np.uint16).reshape(*hashes.shape, 4)
            step = self._gamma.take(draws[..., 0])
            phase = draws[..., 1] / np.float32(_LEVELS)
            level = np.floor(np.log(weights[batch, None]).astype("f") / step + phase)
            cost = self._log_gamma.take(draws[..., 2]) - step * (level - phase + 1)
            min_idx = cost.argmin(axis=0), sample_idx
            batch_signature = mix_bits64(
                hashes[min_idx] + level[min_idx].astype(np.int64).view(np.uint64)
            )
            signature = np.where(cost[min_idx] < min_cost, batch_signature, signature)
            min_cost = np.minimum(cost[min_idx], min_cost)
        return signature

    def band_hashes(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band. Two sets share a band hash if all samples in that band match."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1, dtype=np.uint64)
            .view(np.int64)
        )
