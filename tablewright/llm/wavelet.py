"""A wavelet matrix: an integer sequence stored as bit planes that can be queried without decoding.

Each plane holds one bit of every value, most significant first. Between planes the values are
stably partitioned by that bit, zeros before ones. A position can then be mapped down through the
planes with rank queries and back up with select queries. See Claude, Navarro
and Ordóñez, "The wavelet matrix", Information Systems 47, 2015.
"""

from collections.abc import Sequence

import numpy as np

_BLOCK_BITS = 512
# Row ``n`` is a mask selecting the first ``n`` bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)
# Full sequences are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A packed bit vector with one 32-bit prefix count per 512-bit block for rank and select."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_BITS // 64)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.uint32)
        self._ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0")
        )

    def bits(self, size: int) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=size, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(self._blocks[block] & _PREFIX_MASKS[offset])
        ones = self._ones_before[block] + popcounts.sum(axis=-1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of ``size`` values, each encoded as its index in ``alphabet``.

    The alphabet contains only the values that occur, in descending order of frequency. This
    minimizes the number of planes and keeps the upper ones sparse, so they compress well on disk.
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: Sequence[BitPlane]):
        self.size = size
        self.alphabet = alphabet
        self.planes = planes
        self._levels = [
            (len(planes) - 1 - depth, plane, int(plane.rank(0, np.int64(size))))
            for depth, plane in enumerate(planes)
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from small non-negative integers, such as token ids."""
        chunks = _chunk_slices(len(values))
        counts = np.zeros(int(values.max(initial=0)) + 1, np.int64)
        for chunk in chunks:
            counts += np.bincount(values[chunk], minlength=len(counts))
        by_frequency = np.argsort(-counts, kind="stable")
        num_distinct = np.count_nonzero(counts)
        codes = np.argsort(by_frequency).astype(np.min_scalar_type(num_distinct))[
            values
        ]
        planes = []
        for shift in reversed(range(int(max(num_distinct - 1, 0)).bit_length())):
            bits = codes & 1 << shift > 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate(
                [
                    codes[part].compress(mask[part])
                    for mask in (~bits, bits)
                    for part in chunks
                ]
            )
        return cls(
            len(values), by_frequency[:num_distinct].astype(values.dtype), planes
        )

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from the lowest up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane, num_zeros in reversed(self._levels):
            codes[num_zeros:] |= 1 << shift
            bits = plane.bits(self.size)
            restored_codes = np.empty_like(codes)
            offset = 0
            for mask in (~bits, bits):
                for chunk in _chunk_slices(self.size):
                    indices = np.flatnonzero(mask[chunk])
                    restored_codes[chunk][indices] = codes[
                        offset : offset + len(indices)
                    ]
                    offset += len(indices)
            codes = restored_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for shift, plane, num_zeros in self._levels:
            bits = plane.access(positions)
            codes |= bits << shift
            positions = bits * num_zeros + plane.rank(bits, positions)
        return self.alphabet[codes]

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` before each position."""
        if value not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(value, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, value: int) -> int:
        return int(self.rank(value, np.array([self.size]))[0])

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``value`` at each zero-based rank."""
        code = self._code(value)
        positions = self._descend(value, np.zeros(1, np.int64)) + ranks
        for shift, plane, num_zeros in reversed(self._levels):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def _code(self, value: int) -> int:
        return int(np.flatnonzero(self.alphabet == value)[0])

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        code = self._code(value)
        for shift, plane, num_zeros in self._levels:
            bit = code >> shift & 1
            positions = bit * num_zeros + plane.rank(bit, positions)
        return positions


def _chunk_slices(size: int) -> list[slice]:
    return [slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE)]
