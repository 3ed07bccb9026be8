"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, and every bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its probe sequence, which is the same for all documents
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Only the lowest
bits of each bin are stored, and ``likeness`` corrects for the resulting random collisions.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import to_binary_array
from tablewright.llm.batches import apply_text_udf
from tablewright.llm.hashing import combine_hashes
from tablewright.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Computes ``bins * bits``-bit fingerprints of lowercased shingles of ``shingle_words`` words.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins * self.bits % 32:
            raise ConfigError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )
        if self.shingle_words < 1 or self.bins < 1:
            raise ConfigError("shingle_words and bins must be positive")

    def fingerprint(
        self, docs: DataFrame, output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add each text's fingerprint as the binary column ``output_col``, replacing it if present.

        Rows are processed independently without a shuffle, so ids, duplicates and other columns
        have no effect, and identical texts get identical fingerprints. A text shorter than the
        shingle size is treated as one shingle. Null and empty texts share a fingerprint that is
        dissimilar to all others.
        """
        return docs.withColumn(
            output_col, apply_text_udf(docs, self.of_texts, pa.binary())
        )

    def likeness(self, left_col: Column, right_col: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def xor_hex_words(left: Column, right: Column) -> Column:
            left, right = (
                F.conv(digits, 16, 10).cast("bigint") for digits in (left, right)
            )
            return left.bitwiseXOR(right)

        def add_mismatches(acc: Column, diff_bits: Column) -> Column:
            shifted = (F.shiftright(diff_bits, shift) for shift in range(self.bits))
            folded = functools.reduce(
                lambda left, right: left.bitwiseOR(right), shifted
            )
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        # Inside a lambda, Spark would resolve a column name as an alias in the caller's select.
        hex_words = [
            F.regexp_extract_all(F.hex(col), F.lit("(.{8})"))
            for col in (left_col, right_col)
        ]
        mismatches = F.aggregate(
            F.zip_with(*hex_words, xor_hex_words), F.lit(0), add_mismatches
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        words = Words(pc.utf8_lower(texts))
        shingles = words.windows(self.shingle_words)
        short_ids = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_hashes = words.phrase_hashes(
            words.text_bounds[short_ids], words.text_bounds[short_ids + 1]
        )
        text_ids = np.append(shingles.texts, short_ids)
        hashes = np.append(shingles.hashes, short_hashes)

        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        bin_ids = ((hashes >> 32) * self.bins >> 32).astype(np.int64)
        np.minimum.at(min_hashes, text_ids * self.bins + bin_ids, hashes)
        self._densify(min_hashes.reshape(-1, self.bins))

        # Rehash with the bin index so that densified copies of a value collide independently.
        rehashed = combine_hashes(min_hashes, np.tile(np.arange(self.bins), len(texts)))
        low_bits = (
            rehashed.astype(np.uint8).reshape(-1, 8 // self.bits) & (1 << self.bits) - 1
        )
        packed = sum(low_bits[:, i] << i * self.bits for i in range(8 // self.bits))
        return to_binary_array(
            packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
        )

    def _densify(self, min_hashes: np.ndarray) -> None:
        attempts = _compute_first_probe_attempts(self.bins)
        for row in min_hashes:
            empty = np.flatnonzero(row == _EMPTY_BIN)
            filled = np.flatnonzero(row != _EMPTY_BIN)
            if len(empty) and len(filled):
                row[empty] = row[
                    filled[attempts[empty].take(filled, axis=1).argmin(axis=1)]
                ]


@functools.lru_cache(maxsize=4)
def _compute_first_probe_attempts(bins: int) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the first attempt at which bin ``i`` probes bin ``j``."""
    sentinel = np.iinfo(np.int32).max
    bin_ids = np.arange(bins)
    attempts = np.full((bins, bins), sentinel, np.int32)
    attempt = 0
    remaining = bins * bins
    while remaining:
        probed = (combine_hashes(bin_ids, np.full(bins, attempt)) % bins).astype(
            np.int64
        )
        is_new = attempts[bin_ids, probed] == sentinel
        attempts[bin_ids[is_new], probed[is_new]] = attempt
        attempt = attempt + 1
        remaining = remaining - np.count_nonzero(is_new)
    return attempts
