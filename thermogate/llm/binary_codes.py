"""Binary quantisation of unit vectors with an error bound (Gao and Long, "RaBitQ", 2024).

Each vector is randomly rotated and encoded as the signs of its components. Its correction factor is
the inner product of the vector with its own code. The inner product of the code with a query
vector, divided by that factor, is an unbiased estimate of the two vectors' inner product. The
query vector is quantised to four bits per component, using stochastic rounding to avoid bias.
"""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Zero point that makes the 16 quantisation levels symmetric around zero.
_MIDDLE_LEVEL = 7.5


class Codes(NamedTuple):
    """Quantised vectors: packed sign bits, correction factors, packed 4-bit levels and step sizes."""

    signs: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    steps: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Return the codes at the given indices."""
        return Codes(*(values[indices] for values in self))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Rows must be finite and non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantiser:
    """RaBitQ encoder with codes of at least 128 bits. A dimension and seed give the same rotation in every task."""

    def __init__(self, dimension: int, seed: int):
        self.dimension, self.seed = dimension, seed
        self.bits = max(128, -(-dimension // 64) * 64)

    @cached_property
    def _rotation(self) -> np.ndarray:
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(self.bits, self.dimension))
        )
        return (q * np.sign(np.diag(r))).T.astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Quantise unit vectors into the codes used to estimate inner products."""
        rotated = unit_vectors.astype(np.float32) @ self._rotation
        steps = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        dither = np.random.default_rng(self.seed).random(self.bits)
        levels = np.clip(
            rotated / steps[:, None] + _MIDDLE_LEVEL + dither, 0, 15
        ).astype(np.uint8)
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        return Codes(
            np.packbits(rotated > 0, axis=1),
            factors,
            high_nibbles << 4 | low_nibbles,
            steps,
        )

    def estimate(self, row_codes: Codes, column_codes: Codes) -> np.ndarray:
        """Return unbiased pairwise inner product estimates from the row sign bits and column 4-bit levels."""
        scales = 1 / (row_codes.factors[:, None] * math.sqrt(self.bits))
        levels = np.hstack([column_codes.levels >> 4, column_codes.levels & 15]).astype(
            np.float32
        )
        scaled_signs = np.where(np.unpackbits(row_codes.signs, axis=1), scales, -scales)
        return scaled_signs @ ((levels - _MIDDLE_LEVEL) * column_codes.steps[:, None]).T

    def deviation(
        self, row_codes: Codes, column_codes: Codes, min_cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of each row's estimates for pairs with similarity at least ``min_cosine``."""
        sign_variance = (
            (1 - min_cosine**2)
            * np.maximum(1 - row_codes.factors**2, 0)
            / (self.bits - 1)
        )
        return (
            np.sqrt(sign_variance + column_codes.steps.max(initial=0) ** 2 / 4)
            / row_codes.factors
        )
