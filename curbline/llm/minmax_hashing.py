"""Text shingling and banded min-max hash signatures (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash", 2013)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinMaxHashing:
    """Configuration for near-duplicate detection and LSH candidate generation.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace, and only A-Z are lowercased.
            A text with fewer words produces a single shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to count as near duplicates.
        band_size: Number of signature values per band. All must match for two texts to share a bucket.
        miss_chance: Maximum false negative probability, i.e. that a pair exactly at the threshold shares no bucket.
            Determines the number of permutations.
        seed: Random seed for the permutations.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.band_size < 1:
            raise ValueError("shingle_words and band_size must be at least 1")
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")

    @property
    def permutations(self) -> int:
        """Number of permutations: half as many as standard MinHash, since each feeds a min band and a max band."""
        band_miss_prob = 1 - self.threshold**self.band_size
        n_bands = (
            math.log(self.miss_chance) / math.log(band_miss_prob)
            if band_miss_prob
            else 1
        )
        return math.ceil(n_bands / 2) * self.band_size

    @property
    def link_factors(self) -> tuple[int, int]:
        """Integers (p, q) such that sets A and B meet the threshold when p * len(A ^ B) <= q * (len(A) + len(B))."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            threshold.denominator + threshold.numerator,
            threshold.denominator - threshold.numerator,
        )

    def shingle_set(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in a UTF-8 text."""
        words = bytes(text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        shingles = np.sort(
            _combine_hashes([hashes[start : start + count] for start in range(width)])
        )
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return odd multipliers and offsets, where each pair defines a permutation of the 32-bit integers."""
        samples = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.permutations, 1), dtype=np.uint32
        )
        return samples[0] | 1, samples[1]

    def shingles(self, text: Column) -> Column:
        """Return the `shingle_set` of each text as an array column."""

        @pandas_udf("array<long>")
        def shingle_udf(texts: pd.Series) -> pd.Series:
            return pd.Series(
                [self.shingle_set(text).view(np.int64) for text in texts], dtype=object
            )

        return shingle_udf(text.cast("binary"))

    def sketch(self, text: Column) -> Column:
        """Return a struct column of `n_shingles`, a `digest` of the shingle set, and LSH `buckets` (one per band)."""
        multipliers, offsets = self.coefficients()
        band_ids = np.arange(2 * self.permutations // self.band_size, dtype=np.uint64)

        def compute_sketch(text: bytes | None) -> tuple[int, bytes, np.ndarray]:
            shingles = self.shingle_set(text)
            bands = compute_signature(shingles, multipliers, offsets).reshape(
                -1, self.band_size
            )
            buckets = _combine_hashes([band_ids, *bands.T])
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                buckets.view(np.int64),
            )

        @pandas_udf("n_shingles long, digest binary, buckets array<long>")
        def sketch_udf(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                map(compute_sketch, texts), columns=["n_shingles", "digest", "buckets"]
            )

        return sketch_udf(text.cast("binary"))


def compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the minimum hash under each permutation, followed by the maximum hashes.

    The probability that two sets match at any given position equals their Jaccard similarity.
    """
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    max_hashes = np.zeros(len(multipliers), np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
        permuted += offsets
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return np.concatenate([min_hashes, max_hashes])


def _combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    combined = hashes[0]
    for next_hash in hashes[1:]:
        combined = combined * _HASH_MULTIPLIER + next_hash
    return combined
