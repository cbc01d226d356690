"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is hashed into one of ``REGISTERS`` buckets. Each bucket stores its minimum hash as a
16-bit floating-point number: the position of the first set bit and the next ``MANTISSA_BITS``
bits. 0 marks an empty bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    sorted_unique,
    split_words,
    chunk_texts,
)

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_VALUE_BITS = 52


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent``. A pair exactly at the threshold shares no LSH band with probability at
    most ``miss_chance``, and this false negative rate drops steeply above the threshold.
    """

    words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a similarity of 1 to 100 percent"
            )

    @property
    def band_width(self) -> int:
        """Maximum registers per band that satisfy ``miss_chance``, or 1 if no width does."""
        threshold = self.percent / 100
        widths = range(1, REGISTERS + 1)
        valid_widths = (
            n
            for n in widths
            if (1 - threshold**n) ** (REGISTERS // n) <= self.miss_chance
        )
        return max(valid_widths, default=1)

    @property
    def least_estimate(self) -> float:
        """Lower cutoff for Jaccard estimates, six standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - 6 * math.sqrt(threshold * (1 - threshold) / REGISTERS)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    hash_sets = []
    for chunk in chunk_texts(texts):
        text_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts[chunk]))
        lengths = np.bincount(text_indices, minlength=chunk.stop - chunk.start)
        # Zero-pad each text so that shingles never span texts and short texts fill one shingle.
        padded = np.zeros(len(word_ids) + shingle_size * (len(lengths) + 1), np.uint64)
        padded[np.arange(len(word_ids)) + shingle_size * text_indices] = hash_strings(
            vocabulary
        )[word_ids]
        hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
        hashes, start = mix64(hashes), 0
        for length in lengths.tolist():
            hash_sets.append(
                sorted_unique(
                    hashes[
                        start : start + max(length - shingle_size + 1, min(length, 1))
                    ]
                )
            )
            start += length + shingle_size
    return hash_sets


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of HyperMinHash registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = set_indices * REGISTERS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    values = (
        hashes[min_positions] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    )
    fractions, exponents = np.frexp(values.astype(np.float64))
    mantissas = (fractions * (2 << MANTISSA_BITS)).astype(np.int64) % (
        1 << MANTISSA_BITS
    )
    registers = np.zeros(len(hash_sets) * REGISTERS, "<u2")
    registers[register_indices[min_positions]] = (
        _VALUE_BITS + 1 - exponents
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(len(hash_sets), REGISTERS)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``width`` registers.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    fixed random probe order, so short texts collide as often as long texts of the same similarity
    (Shrivastava, 2017).
    """
    tagged = registers.astype(np.uint64) | np.arange(
        REGISTERS, dtype=np.uint64
    ) << np.uint64(16)
    rows, buckets = np.nonzero(registers == 0)
    for probe_targets in _densification_order():
        if not len(rows):
            break
        source_buckets = probe_targets[buckets]
        is_filled = registers[rows, source_buckets] != 0
        tagged[rows[is_filled], buckets[is_filled]] = tagged[
            rows[is_filled], source_buckets[is_filled]
        ]
        rows = rows[~is_filled]
        buckets = buckets[~is_filled]
    num_bands = REGISTERS // width
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for offset in range(width):
        keys = mix64(
            keys * GOLDEN_RATIO_64 + tagged[:, offset : num_bands * width : width]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches, correcting for chance collisions."""
    num_nonempty = np.count_nonzero(left | right, axis=1)
    num_matching = np.count_nonzero(left == right, axis=1) - (REGISTERS - num_nonempty)
    return (num_matching - expected_collisions(left_sizes, right_sizes)) / np.maximum(
        num_nonempty, 1
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between disjoint sets of the given positive sizes.

    A bucket's minimum hash is approximately exponentially distributed, with a rate equal to the
    number of shingles per bucket. The mantissa splits each range ``[2 ** -i, 2 ** (1 - i))`` into
    equal-width bins, and two minima collide if they fall in the same bin.
    """
    totals, inverse = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 2.0 ** -np.arange(1, _VALUE_BITS + 1)
    tail_probs = np.exp(-totals[:, None] / REGISTERS * lower_bounds)
    bin_width = (tail_probs - tail_probs**2) @ lower_bounds / (1 << MANTISSA_BITS)
    return left_sizes * (right_sizes / totals[inverse]) * bin_width[inverse]


@cache
def _densification_order() -> np.ndarray:
    """Return the probe order: row ``t`` holds the bucket that each bucket probes on attempt ``t``."""
    random_keys = mix64(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        REGISTERS, REGISTERS
    )
    return np.argsort(random_keys, axis=0)
