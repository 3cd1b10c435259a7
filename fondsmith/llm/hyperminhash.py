"""HyperMinHash sketches of word shingles.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020). Shingle hashes are partitioned
into buckets, and each bucket stores its minimum as a small floating-point number. A register has 16
bits: 10 for the mantissa, 5 for the leading-zero count, and a densification flag. The flag marks an
empty bucket filled from another bucket's register, so LSH banding also works on short texts; see
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
"""

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

REGISTER_TYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    A text shorter than `words_per_shingle` yields one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(words_per_shingle, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        for factor in _MIX_FACTORS:
            hashes *= factor
            hashes ^= hashes >> 31
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def build_sketch(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Build the sketch registers from a non-empty `hash_shingles` result."""
    width = 2**64 // buckets + 1
    bucket_ids, offsets = np.divmod(shingles, np.uint64(width))
    is_bucket_min = np.append(True, bucket_ids[1:] != bucket_ids[:-1])
    filled = bucket_ids[is_bucket_min].astype(np.int64)
    fraction, exponent = np.frexp((offsets[is_bucket_min] + 0.5) / width)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    minima = (
        np.clip(-exponent, 0, _MAX_LEADING_ZEROS) << _MANTISSA_BITS | mantissa
    ).astype(REGISTER_TYPE)
    if len(minima) == buckets:
        return minima
    registers = (
        minima[_densification_order(buckets)[filled].argmin(axis=0)] | _DENSIFIED_FLAG
    )
    registers[filled] = minima
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates of one set against several others, and the bucket count for each."""
    is_filled = registers < _DENSIFIED_FLAG
    matches = ((other_registers == registers) & is_filled).sum(axis=1)
    num_filled = ((other_registers < _DENSIFIED_FLAG) | is_filled).sum(axis=1)
    collisions = expected_collisions(size, other_sizes, len(registers))
    return (matches - collisions) / (num_filled - collisions), num_filled


def expected_collisions(size: int, other_sizes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    Collisions come from the truncated mantissa. A bucket's minimum is roughly exponentially
    distributed, and a register near `x` covers an interval of `x / (2 ln 2) / 2 ** bits` on
    average. The result is the integral over `x`.
    """
    load = (size + other_sizes) / buckets
    balance = size / (size + other_sizes) * other_sizes / (size + other_sizes)
    within_bucket = 1 - np.exp(-load) * (1 + load)
    return buckets * balance * within_bucket / (2 * np.log(2) * (1 << _MANTISSA_BITS))


@cache
def _densification_order(buckets: int) -> np.ndarray:
    """Return a fixed pseudorandom rank for each (source, target) pair of buckets.

    An empty bucket copies the register of its lowest-ranked filled source.
    """
    hashes = [
        xxh3_64_intdigest(index.to_bytes(8)) for index in range(buckets * buckets)
    ]
    return (
        np.array(hashes, np.uint64)
        .reshape(buckets, buckets)
        .argsort(axis=0)
        .astype(np.uint16)
    )
