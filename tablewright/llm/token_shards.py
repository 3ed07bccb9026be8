"""Store a tokenized corpus as wavelet matrices that serve as both training data and an index.

``<folder>/shards`` contains one compressed file per shard: a single Parquet row with the shard's
alphabet, bit planes, document ids and document offsets. Documents never span shards. Spark's writer
commits the files, so any storage backend works and task retries leave no orphaned files.
``<folder>/manifest`` records each shard's token range in the corpus and is written last.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.arrays import lengths_to_offsets, to_binary_array
from tablewright.llm.batches import Batches, select_id_and_text, map_batches
from tablewright.llm.tokens import TOKEN_ID_DTYPE, EncodedBatch, map_encoded
from tablewright.llm.wavelet import BitPlane, WaveletMatrix
from tablewright.operators.ordering import running_total

_LOOKUPS_PER_BATCH = 1 << 16
_DOCUMENTS_PER_BATCH = 1 << 10

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "bounds": pa.list_(pa.int64()),
        "alphabet": pa.binary(),
        "planes": pa.list_(pa.binary()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})
_COUNTS_SCHEMA = pa.schema({"token_id": pa.int64(), "occurrences": pa.int64()})
_OCCURRENCES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "place": pa.int64(), "position": pa.int64()}
)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix


class TokenShards:
    """Token shards stored in a folder. A ``position`` is a 0-based token offset in the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_token_id: int,
        shard_tokens: int = 1 << 23,
    ) -> "TokenShards":
        """Tokenize documents, append ``eos_token_id`` to each, and write them in ``doc_id`` order.

        A shard ends with the document that brings it to ``shard_tokens``. Existing shards are never
        overwritten. A null or empty text is stored as just the EOS token. Every row is stored: null
        ids sort last, and rows with the same id are ordered by text hash. Other columns are
        ignored, and empty input produces no shards.
        """
        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        texts = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

        def build_shards(batches: Iterable[EncodedBatch]) -> Batches:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, shard_batches in enumerate(
                _group_into_shards(batches, shard_tokens), first_shard_id
            ):
                yield _serialize_shard(shard_id, shard_batches)

        shards = cls(docs.sparkSession, folder)
        writer = map_encoded(
            texts, tokenizer_file, eos_token_id, build_shards, _SHARD_SCHEMA
        ).write
        writer.option("maxRecordsPerFile", 1).parquet(
            f"{folder}/shards", compression="zstd"
        )
        shard_sizes = shards._files().select("shard", "n_tokens")
        end_offsets = running_total(shard_sizes, "n_tokens", "shard", "end")
        manifest = end_offsets.selectExpr("shard", "end - n_tokens AS start", "end")
        manifest.write.parquet(f"{folder}/manifest")
        return shards

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``.

        ``ids`` contains little-endian unsigned 32-bit integers, including the EOS token.
        """

        def decode_documents(shard: _Shard) -> Iterator[list]:
            ids = to_binary_array(shard.tokens.values(), shard.bounds)
            columns = [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                ids,
            ]
            for batch_start in range(0, len(ids), _DOCUMENTS_PER_BATCH):
                yield [
                    values[batch_start : batch_start + _DOCUMENTS_PER_BATCH]
                    for values in columns
                ]

        return self._per_shard(decode_documents, _DOCUMENTS_SCHEMA)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``position`` and ``token_id`` of each token in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> Iterator[list]:
            local_start = max(start - shard.start, 0)
            local_end = min(end - shard.start, shard.tokens.size)
            for offsets in _iter_index_batches(local_start, local_end):
                yield [
                    shard.start + offsets,
                    shard.tokens.access(offsets).astype(np.int64),
                ]

        return self._per_shard(
            read_tokens, _TOKENS_SCHEMA, (F.col("start") < end) & (F.col("end") > start)
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` using only rank queries."""
        token_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[list]:
            yield [token_ids, [shard.tokens.count(token_id) for token_id in token_ids]]

        counts = self._per_shard(count_tokens, _COUNTS_SCHEMA)
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, token_id: int) -> DataFrame:
        """Find a token's occurrences: ``doc_id``, ``place`` (offset in the document), ``position``."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            for ranks in _iter_index_batches(0, shard.tokens.count(token_id)):
                offsets_in_shard = shard.tokens.select(token_id, ranks)
                doc_idx = np.searchsorted(shard.bounds, offsets_in_shard, "right") - 1
                offsets_in_doc = offsets_in_shard - shard.bounds[doc_idx]
                yield [
                    shard.doc_ids.take(doc_idx),
                    offsets_in_doc,
                    shard.start + offsets_in_shard,
                ]

        return self._per_shard(find_occurrences, _OCCURRENCES_SCHEMA)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self.folder}/shards"
        )

    def _per_shard(
        self,
        func: Callable[[_Shard], Iterable[list]],
        schema: pa.Schema,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        def process_shards(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    for columns in func(_deserialize_shard(row)):
                        yield pa.record_batch(columns, schema=schema)

        manifest = self.spark.read.parquet(f"{self.folder}/manifest").where(
            shard_filter
        )
        return map_batches(
            self._files().join(manifest, "shard"), process_shards, schema
        )


def _group_into_shards(
    batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[list[EncodedBatch]]:
    """Regroup encoded batches into one list per shard, splitting at document boundaries."""
    shard_batches = []
    remaining_capacity = shard_tokens
    for doc_ids, tokens, offsets in batches:
        while len(doc_ids):
            num_docs = min(
                int(np.searchsorted(offsets, remaining_capacity)), len(doc_ids)
            )
            num_tokens = offsets[num_docs]
            shard_batches.append(
                EncodedBatch(
                    doc_ids[:num_docs], tokens[:num_tokens], offsets[: num_docs + 1]
                )
            )
            doc_ids = doc_ids[num_docs:]
            tokens = tokens[num_tokens:]
            offsets = offsets[num_docs:] - num_tokens
            remaining_capacity -= num_tokens
            if remaining_capacity <= 0:
                yield shard_batches
                shard_batches = []
                remaining_capacity = shard_tokens
    if shard_batches:
        yield shard_batches


def _serialize_shard(shard_id: int, batches: Sequence[EncodedBatch]) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate([batch.tokens for batch in batches]))
    row = {
        "shard": shard_id,
        "n_tokens": matrix.size,
        "doc_ids": [
            doc_id for batch in batches for doc_id in batch.doc_ids.to_pylist()
        ],
        "bounds": lengths_to_offsets(
            np.concatenate([np.diff(batch.bounds) for batch in batches])
        ),
        "alphabet": matrix.alphabet.tobytes(),
        "planes": [plane.packed for plane in matrix.planes],
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def _deserialize_shard(row: pa.StructScalar) -> _Shard:
    alphabet = np.frombuffer(row["alphabet"].as_py(), TOKEN_ID_DTYPE)
    planes = [BitPlane(packed) for packed in row["planes"].as_py()]
    tokens = WaveletMatrix(row["n_tokens"].as_py(), alphabet, planes)
    offsets = row["bounds"].values.to_numpy()
    return _Shard(row["start"].as_py(), row["doc_ids"].values, offsets, tokens)


def _iter_index_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _LOOKUPS_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + _LOOKUPS_PER_BATCH, end))
