"""Whitespace tokenization of text into words."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    lengths_to_offsets,
    flatten,
    segment_ids_and_positions,
    to_binary_array,
)
from tablewright.llm.hashing import sliding_hashes, xxh64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


def word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


class WordWindows(NamedTuple):
    """Word n-grams as parallel arrays: text index, start in the text, start in the batch, hash."""

    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    spaced       the bytes of all words, each followed by one space
    byte_bounds  byte offsets of each word in ``spaced``, including its trailing space
    text_bounds  word offsets of each text
    counts       the number of words in each text
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, offsets = flatten(texts, b" ")
        in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        in_word[ends] = True
        self.spaced = data[in_word]
        self.byte_bounds = lengths_to_offsets(ends - starts + 1)
        self.spaced[self.byte_bounds[1:] - 1] = SPACE
        self.text_bounds = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.text_bounds)

    def __len__(self) -> int:
        return len(self.byte_bounds) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.byte_bounds) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        return xxh64(self.spaced, self.byte_bounds[:-1], self.lengths)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids, comparable only within this batch."""
        return (
            to_binary_array(self.spaced, self.byte_bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def windows(self, width: int) -> WordWindows:
        """Return all n-grams of ``width`` words that do not cross a text boundary."""
        text_ids, positions = segment_ids_and_positions(
            np.maximum(self.counts - width + 1, 0)
        )
        starts = self.text_bounds[text_ids] + positions
        return WordWindows(
            text_ids, positions, starts, sliding_hashes(self.hashes, width)[starts]
        )

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of each non-empty span of words, joined by single spaces."""
        byte_starts = self.byte_bounds[starts]
        return xxh64(self.spaced, byte_starts, self.byte_bounds[ends] - byte_starts - 1)

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        data = self.spaced[np.repeat(mask, self.lengths + 1)]
        offsets = lengths_to_offsets(mask * (self.lengths + 1))[self.text_bounds]
        return pc.ascii_rtrim(to_binary_array(data, offsets).view(pa.string()), " ")
