"""Shingle sets, MinHash signatures, LSH band keys, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes each MinHash value to a bit and flips it. Values shared by two documents cancel when their
sketches are XORed, so the remaining set bits estimate how many values differ. Collisions become rarer as similarity
increases: a 64-byte sketch estimates high similarities almost as accurately as the full 1,024-byte signature.
"""

from itertools import pairwise
from math import comb

import numpy as np

from comeback.llm.texts import GOLDEN, Texts, mix64, hash_ngrams, is_run_start

BANDS, BAND_SAMPLES = 64, 4
NUM_PERMUTATIONS = BANDS * BAND_SAMPLES
SKETCH_BITS = 512

# Allowed probability that each filter (shared bands, Hamming distance) misses a pair exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN)
MULTIPLIERS = SEEDS.astype(np.uint32) | 1
SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than `shingle_size` words form one shingle."""
    words = texts.lower().words()
    hashes = words.hashes()
    text_indices = words.owners()
    shingles, shingle_text_indices = hash_ngrams(hashes, text_indices, shingle_size)
    shingles_by_text = np.split(
        shingles, np.searchsorted(shingle_text_indices, np.arange(1, len(texts)))
    )
    sets = []
    for text_shingles, (start, end) in zip(shingles_by_text, pairwise(words.offsets)):
        if 0 < end - start < shingle_size:
            text_shingles, _ = hash_ngrams(
                hashes[start:end], text_indices[start:end], end - start
            )
        text_shingles = np.sort(text_shingles)
        sets.append(text_shingles[is_run_start(text_shingles)])
    return sets


def minhash_samples(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's MinHash signature: its minimum under each of `NUM_PERMUTATIONS` permutations."""
    signatures = np.full((len(sets), NUM_PERMUTATIONS), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + SHINGLE_BATCH_SIZE, None] * MULTIPLIERS
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one 64-bit key per LSH band of each signature. Bands are seeded separately so that their keys differ."""
    return (
        mix64(signatures + SEEDS)
        .reshape(-1, BANDS, BAND_SAMPLES)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return each signature's odd sketch: `SKETCH_BITS` parity bits packed into 64-bit words."""
    bits = (mix64(signatures + SEEDS) % SKETCH_BITS).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = np.bincount(bits.ravel(), minlength=len(signatures) * SKETCH_BITS) & 1
    return np.packbits(parities).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def hamming_distance(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=-1)


def shared_band_threshold(similarity: float) -> int:
    """Return the minimum shared band count at this similarity, allowing for `MAX_FALSE_NEGATIVE_RATE`; at least 1."""
    return max(
        1,
        int(
            np.searchsorted(
                np.cumsum(_binomial_pmf(BANDS, similarity**BAND_SAMPLES)),
                MAX_FALSE_NEGATIVE_RATE,
            )
        ),
    )


def max_hamming_distance(similarity: float) -> int:
    """Return the maximum Hamming distance between sketches at this similarity, allowing for `MAX_FALSE_NEGATIVE_RATE`.

    Each differing MinHash value flips two random bits of the XOR, so the distribution is computed one flip at a time.
    """
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    conditional_pmf = (set_bit_fraction == 0).astype(float)
    distance_pmf = np.zeros(SKETCH_BITS + 1)
    for probability in _binomial_pmf(NUM_PERMUTATIONS, 1 - similarity):
        distance_pmf += probability * conditional_pmf
        for _ in range(2):
            conditional_pmf = np.roll(
                conditional_pmf * (1 - set_bit_fraction), 1
            ) + np.roll(conditional_pmf * set_bit_fraction, -1)
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - MAX_FALSE_NEGATIVE_RATE))


def _binomial_pmf(n: int, p: float) -> list[float]:
    return [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
