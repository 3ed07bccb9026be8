"""Vectorized 64-bit hashing of byte ranges."""

import numpy as np
import xxhash

# Matches the seed of Spark's xxhash64, so Spark SQL produces the same hashes.
SEED = 42

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range.

    Most words and shingles are shorter than one stripe, where the overhead of a library call
    exceeds the cost of hashing. These are vectorized in NumPy; only longer ranges use ``xxhash``.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    state = lengths.astype(np.uint64) + (_PRIME_5 + SEED)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = (
            _rotate_left(uint64_view[starts[indices] + offset] * _PRIME_2, 31)
            * _PRIME_1
        )
        state[indices] = _rotate_left(state[indices] ^ lane, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[starts + (lengths & ~7)]
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = (tail[indices] & 0xFFFFFFFF) * _PRIME_1
    state[indices] = _rotate_left(state[indices] ^ lane, 23) * _PRIME_2 + _PRIME_3
    tail[indices] >>= 32
    for byte_index in range(3):
        indices = np.flatnonzero(lengths & 3 > byte_index)
        lane = (tail[indices] >> 8 * byte_index & 0xFF) * _PRIME_5
        state[indices] = _rotate_left(state[indices] ^ lane, 11) * _PRIME_1
    hashes = mix_bits(state)

    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    view = memoryview(padded)
    ranges = zip(
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
        strict=True,
    )
    digests = (xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in ranges)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a bijection in which each input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 33) * _PRIME_2
    values = (values ^ values >> 29) * _PRIME_3
    return values ^ values >> 32


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into one hash per position."""
    state = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        state = mix_bits(state + values.astype(np.uint64) + _PRIME_5)
    return state


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    state = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        state *= _PRIME_1
        state += hashes[offset : offset + num_windows]
    return mix_bits(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
