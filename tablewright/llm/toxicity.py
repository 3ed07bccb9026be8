"""Toxicity scoring with a linear classifier over character n-grams.

Features are the n-grams within a text's lowercased words, including the surrounding spaces, with
sublinear (log) term frequency. Each is scaled by its naive Bayes log-count ratio and passed to a
logistic regression (Wang and Manning, "Baselines and bigrams", 2012), so regularization penalizes
informative n-grams less than noisy ones. The sum of all features is added as an extra feature, so
that with few labels the weights shrink towards naive Bayes rather than zero.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import lengths_to_offsets, find_run_offsets
from tablewright.llm.batches import (
    Batches,
    select_id_and_text,
    slice_batches,
    map_batches,
    apply_text_udf,
)
from tablewright.llm.logistic import fit_logistic, sigmoid
from tablewright.llm.words import SPACE, Words

# Width of an n-gram hash. The remaining bits of a 32-bit key hold the text's index in its batch.
_HASH_BITS = 22
_TEXTS_PER_BATCH = 1 << 32 - _HASH_BITS
# The FNV prime and the Fibonacci hashing multiplier.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)

# The count table is split into this many chunks, each aggregated by a single task.
_NUM_CHUNKS = 256
_CHUNK_SHAPE = ((1 << _HASH_BITS) // _NUM_CHUNKS, 2)
_COUNTS_SCHEMA = pa.schema({"part": pa.int32(), "counts": pa.binary()})
_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.int32()),
        "repeats": pa.list_(pa.int32()),
        "log_size": pa.float64(),
    }
)

# Pseudocount added to every n-gram, split between the classes in proportion to their sizes.
_SMOOTHING = 2
# Critical value of the G-test at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Penalty for the non-n-gram columns. Keeps the intercept finite when all labels are the same.
_WEAK_REGULARIZATION = 0.01


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """The hashes and log-count ratios of the n-grams selected for the classifier."""

    sizes: Sequence[int]
    hashes: np.ndarray
    ratios: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << _HASH_BITS, -1, np.int32)
        columns[self.hashes] = np.arange(len(self))
        return columns

    def of_texts(self, texts: pa.Array) -> pa.StructArray:
        """Extract each text's feature counts, plus its log size as long texts match more by chance."""
        text_idx, hashes, frequencies = _hash_ngrams(texts, self.sizes)
        columns = self._columns[hashes]
        selected_idx = np.flatnonzero(columns >= 0)
        offsets = lengths_to_offsets(
            np.bincount(text_idx[selected_idx], minlength=len(texts))
        )
        log_size = np.log((np.bincount(text_idx, minlength=len(texts)) + 100) / 1000)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values[selected_idx])
            for values in (columns, frequencies)
        ]
        return pa.StructArray.from_arrays([*list_columns, log_size], type=_EXAMPLE_TYPE)

    def matrix(
        self, examples: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the design matrix in COO format: features, their sum, log size and an intercept."""
        features = examples.field("features")
        row_idx = np.arange(len(examples))
        num_features = len(self)
        rows = np.repeat(row_idx, features.value_lengths())
        columns = features.flatten().to_numpy()
        values = self.ratios[columns] * (
            1 + np.log(examples.field("repeats").flatten().to_numpy())
        )
        naive_bayes = np.bincount(rows, values, len(row_idx)) / np.sqrt(
            max(num_features, 1)
        )
        dense = [naive_bayes, examples.field("log_size"), np.ones(len(row_idx))]
        return (
            np.concatenate([rows, np.tile(row_idx, len(dense))]),
            np.concatenate(
                [columns, np.repeat(num_features + np.arange(len(dense)), len(row_idx))]
            ),
            np.concatenate([values, *dense]),
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sizes: Sequence[int] = (4, 6, 8),
        max_labels: int = 1_000_000,
        max_features: int = 1 << 14,
        max_examples: int = 30_000,
        penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Train the model on ``labels``, which has columns ``doc_id`` and ``toxic`` (1 or 0).

        At most ``max_labels`` labelled documents are sampled by id hash, so that the labels can be
        broadcast and no text is shuffled. The executors count all n-grams in the sample, and the
        ``max_features`` most informative are selected. The regression is fitted on the features of
        at most ``max_examples`` of those documents.

        Null labels and ids are dropped, and a document with conflicting labels is treated as toxic.
        If there are no labels, every text scores 0.5.
        """
        if (
            min(sizes, default=0) < 2
            or min(max_labels, max_features, max_examples, penalty) <= 0
        ):
            raise ConfigError(
                "n-grams need at least 2 characters, and the limits must be positive"
            )
        valid_labels = (
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        )
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))

        def sample_labelled_docs(limit: int) -> DataFrame:
            sampled_labels = (
                valid_labels.filter(sample_key < limit)
                .orderBy(sample_key, "doc_id")
                .limit(limit)
            )
            return select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")

        counts = _count_ngrams(sample_labelled_docs(max_labels), sizes)
        features = NgramFeatures(
            sizes, *_select_informative_ngrams(counts, max_features)
        )

        train_docs = sample_labelled_docs(min(max_examples, max_labels))
        example_col = apply_text_udf(
            train_docs, features.of_texts, _EXAMPLE_TYPE
        ).alias("example")
        sample = train_docs.select(sample_key.alias("lot"), "toxic", example_col)
        sample = sample.orderBy(*sample.columns).limit(max_examples).toArrow()
        penalties = np.append(
            np.full(len(features), penalty), [_WEAK_REGULARIZATION] * 3
        )
        matrix = features.matrix(sample["example"].combine_chunks())
        return cls(
            features, fit_logistic(*matrix, sample["toxic"].to_numpy(), penalties)
        )

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add each text's toxicity probability as ``output_col``, replacing it if it exists.

        The score depends only on the text and requires no shuffle. A null text is scored as an
        empty string, which has no n-gram features.
        """
        return docs.withColumn(
            output_col, apply_text_udf(docs, self.of_texts, pa.float64())
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.matrix(self.features.of_texts(texts))
        return pa.array(
            sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))
        )


def _hash_ngrams(
    texts: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and frequency of each distinct n-gram in each text."""
    text_idx, hashes, frequencies = [], [], []
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        words = Words(
            pc.utf8_lower(texts[batch_start : batch_start + _TEXTS_PER_BATCH])
        )
        code_points = np.frombuffer(
            f" {words.spaced.tobytes().decode()}".encode("utf-32-le"), "<u4"
        )
        in_word = code_points != SPACE
        text_lengths = np.diff(np.flatnonzero(~in_word)[words.text_bounds])
        key_prefixes = np.repeat(
            np.arange(len(text_lengths), dtype=np.uint32) << _HASH_BITS, text_lengths
        )

        rolling_hashes = code_points
        is_single_word = np.ones(len(code_points) - 1, bool)
        key_arrays = []
        for size in range(2, max(sizes) + 1):
            rolling_hashes = rolling_hashes[:-1] * _ROLL + code_points[size - 1 :]
            if size in sizes:
                keys = (
                    key_prefixes[: len(rolling_hashes)]
                    | rolling_hashes * _SPREAD >> 32 - _HASH_BITS
                )
                key_arrays.append(keys.compress(is_single_word))
            is_single_word = is_single_word[:-1] & in_word[size - 1 : -1]
        sorted_keys = np.sort(np.concatenate(key_arrays))
        run_offsets = find_run_offsets(sorted_keys)
        keys = sorted_keys[run_offsets[:-1]].astype(np.int64)
        text_idx.append(batch_start + (keys >> _HASH_BITS))
        hashes.append(keys & (1 << _HASH_BITS) - 1)
        frequencies.append(np.diff(run_offsets).astype(np.int32))
    return np.concatenate(text_idx), np.concatenate(hashes), np.concatenate(frequencies)


def _count_ngrams(labelled_docs: DataFrame, sizes: Sequence[int]) -> np.ndarray:
    """Return a fixed-size table of each hash's document frequency by class (non-toxic, toxic)."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2 << _HASH_BITS, np.int64)
        for batch in slice_batches(batches):
            text_idx, hashes, _ = _hash_ngrams(batch["text"], sizes)
            np.add.at(counts, 2 * hashes + np.asarray(batch["toxic"])[text_idx], 1)
        return _serialize_counts(enumerate(counts.reshape(_NUM_CHUNKS, -1)))

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for chunk_id, compressed in zip(
                batch["part"], batch["counts"], strict=True
            ):
                totals[chunk_id.as_py()] += _deserialize_counts(compressed.as_buffer())
        return _serialize_counts(totals.items())

    partial_counts = map_batches(
        labelled_docs.select("text", "toxic"), count_partition, _COUNTS_SCHEMA
    )
    table = np.zeros((_NUM_CHUNKS, *_CHUNK_SHAPE), np.int64)
    for chunk_id, compressed in map_batches(
        partial_counts.repartition("part"), merge_counts, _COUNTS_SCHEMA
    ).collect():
        table[chunk_id] = _deserialize_counts(compressed)
    return table.reshape(-1, 2)


def _serialize_counts(chunks: Iterable[tuple[int, np.ndarray]]) -> Batches:
    rows = [
        {"part": chunk_id, "counts": pa.compress(counts, "zstd", asbytes=True)}
        for chunk_id, counts in chunks
        if counts.any()
    ]
    yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


def _deserialize_counts(compressed: bytes) -> np.ndarray:
    counts = pa.decompress(compressed, 8 * np.prod(_CHUNK_SHAPE), "zstd")
    return np.frombuffer(counts, np.int64).reshape(_CHUNK_SHAPE)


def _select_informative_ngrams(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-count ratios of the most significant n-grams by G-test."""
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)

    def compute_g_statistic(observed: np.ndarray) -> np.ndarray:
        expected = np.maximum(observed.sum(axis=1, keepdims=True), 1) * class_priors
        return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=1)

    g_scores = np.concatenate(
        [compute_g_statistic(chunk) for chunk in np.split(counts, _NUM_CHUNKS)]
    )
    significant = np.flatnonzero(g_scores >= _SIGNIFICANCE_THRESHOLD)
    hashes = significant[
        np.argsort(-g_scores[significant], kind="stable")[:max_features]
    ]
    log_non_toxic, log_toxic = np.log(counts[hashes] / class_priors + _SMOOTHING).T
    return hashes, log_toxic - log_non_toxic
