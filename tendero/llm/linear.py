"""Shared pieces of the models trained on labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties, one column per output."""

    def __init__(self, features: int, outputs: int, rate: float = 0.5, l1: float = 0.02,
                 l2: float = 0.02):
        self.gradients = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The current weights of some features; those under the L1 penalty are zero."""
        z, n = self.gradients[rows], self.squares[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, rows: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take one example's gradient into account; `rows` holds no feature twice."""
        n = self.squares[rows]
        step = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate
        self.gradients[rows] += gradient - step * weights
        self.squares[rows] = n + gradient**2


def steady_sample(rows: DataFrame, key: str, fraction: float) -> DataFrame:
    """About a fraction of the rows, always the same ones for the same keys."""
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(min(fraction, 1) * 1_000_000))
