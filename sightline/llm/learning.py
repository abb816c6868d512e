"""What the trained operators share: which rows may teach, and the optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key: Column) -> Column:
    """Whether a row is kept from training: a fifth of the rows, by the checksum of the key's digits."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


class Adam:
    """Adam steps on a dictionary of weights, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.weights[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)).astype(self.weights[k].dtype)
