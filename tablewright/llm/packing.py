"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

A chunk longer than half the capacity starts its own sequence. The others are placed in rounds:

1. Pending chunks and gaps (the free space in each sequence) are range-partitioned and sorted
   together by descending size.
2. Each range is swept by one task. A chunk's best fit, the smallest gap that holds it, is the
   nearest preceding open gap. The task derives which gaps are still open at the start of its range
   from the row counts per size, so tasks run independently.
3. Chunks competing for a gap are assigned in rank order, and the rest overflow to the next gap. A
   chunk whose best fit is a residual gap created in this round is deferred.
4. Gaps shrink by the size of their assigned chunks and are re-sorted in the next round.

The result is as tight as sequential best-fit decreasing. A gap accepts chunks until less than half
of it remains, so a few rounds suffice even if all chunks are tiny.
"""

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    lengths_to_offsets,
    segment_ids_and_positions,
    to_binary_array,
)
from tablewright.llm.batches import Batches, select_id_and_text, map_batches
from tablewright.llm.rows import unwrap_row, wrap_row
from tablewright.llm.staging import Scratch, compute_num_partitions, stage
from tablewright.llm.tokens import EncodedBatch, map_encoded
from tablewright.operators.ordering import RANGE_POSITION, RANGE_ID, sort_into_ranges
from tablewright.operators.rows import union_by_name

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SWEEP_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "size": pa.int64(),
        "is_piece": pa.bool_(),
        "gap": pa.int64(),
        "offset": pa.int64(),
    }
)

# Row counts keyed by (size, is_piece), where is_piece is True for chunks and False for gaps.
RunCounts = Counter[tuple[int, bool]]


class _GapRun(NamedTuple):
    """Equal-sized gaps with consecutive ranks. ``is_ready`` is False if usable only next round."""

    room: int
    first: int
    rows: int
    is_ready: bool


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).

    A null or empty text produces one chunk containing only the EOS token. Rows are chunked
    independently, including those with duplicate or null ids. Other columns are ignored, and empty
    input produces no chunks.
    """
    if capacity < 1:
        raise ConfigError("capacity must be positive")

    def split_into_chunks(encoded_batches: Iterable[EncodedBatch]) -> Batches:
        for doc_ids, tokens, bounds in encoded_batches:
            counts = -(-np.diff(bounds) // capacity)
            doc_idx, chunk_idx = segment_ids_and_positions(counts)
            offsets = np.append(
                0, bounds[doc_idx + 1] - (counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            columns = [
                chunk_idx.astype(np.int32),
                offsets[:-1] - bounds[doc_idx],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [doc_ids.take(doc_idx), *columns, to_binary_array(tokens, offsets)],
                schema=_CHUNK_SCHEMA,
            )

    return map_encoded(
        select_id_and_text(docs),
        tokenizer_file,
        eos_id,
        split_into_chunks,
        _CHUNK_SCHEMA,
    )


def pack_best_fit(
    chunks: DataFrame, capacity: int, *, rows_per_range: int = 1 << 20
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` using best-fit bin packing.

    Each row's ``length`` must be between 1 and ``capacity``. Sequences are filled contiguously from
    offset 0 and have arbitrary ids. Every row is placed exactly once, including duplicates. Input
    columns are preserved unless an output column replaces them, and bypass the packing rounds.
    """
    spark, size = chunks.sparkSession, F.col("size")
    keyed = stage(
        chunks.select(
            F.monotonically_increasing_id().alias("key"),
            F.col("length").cast("bigint").alias("size"),
            wrap_row(chunks),
        )
    )
    num_rows, num_valid = keyed.agg(
        F.count("*"), F.count_if(size.between(1, capacity))
    ).first()
    if num_valid < num_rows:
        raise ConfigError(
            f"{num_rows - num_valid} piece(s) have no length from 1 to {capacity}"
        )

    is_short = size <= capacity // 2
    chunk_or_gap_size = F.when(is_short, size).otherwise(capacity - size).alias("size")
    state = keyed.filter(size < capacity).select(
        "key", chunk_or_gap_size, is_short.alias("is_piece")
    )
    num_ranges = max(
        compute_num_partitions(num_rows, rows_per_range),
        spark.sparkContext.defaultParallelism,
    )
    with Scratch(spark) as scratch:
        placements = stage(
            union_by_name(_iter_packing_rounds(state, capacity, num_ranges, scratch))
        )
    long_chunks = keyed.filter(~is_short).selectExpr(
        "*", "key AS sequence_id", "0L AS offset"
    )
    placed = long_chunks.unionByName(keyed.filter(is_short).join(placements, "key"))
    return unwrap_row(
        placed, {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")}
    )


def _iter_packing_rounds(
    state: DataFrame, capacity: int, num_ranges: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield each round's placements. A gap shares the ``key`` of its sequence's first chunk."""
    gap_window = Window.partitionBy("gap")
    has_sequence_key = ~F.col("is_piece") | (F.col("offset") == 0)
    remaining_capacity = capacity - F.max(F.col("offset") + F.col("size")).over(
        gap_window
    )
    result_columns = {
        "sequence_id": F.max(F.when(has_sequence_key, F.col("key"))).over(gap_window),
        "room": F.coalesce(remaining_capacity, "size"),
    }
    while True:
        swept = scratch.stage(
            _sweep(state, capacity, num_ranges).withColumns(result_columns)
        )
        yield swept.filter("offset IS NOT NULL").select("key", "sequence_id", "offset")
        pending = swept.filter("is_piece AND offset IS NULL").select(
            "key", "size", "is_piece"
        )
        if pending.isEmpty():
            return
        gaps = swept.filter(
            has_sequence_key & (F.col("room") >= pending.agg(F.min("size")).scalar())
        )
        state = pending.union(gaps.select("key", "room", F.lit(False)))


def _sweep(state: DataFrame, capacity: int, num_ranges: int) -> DataFrame:
    """Assign each placeable chunk the rank of its ``gap`` and its ``offset`` in the sequence.

    All other rows get their own rank and a null offset. The driver collects one count per run and
    range, at most ``2 * capacity + num_ranges`` in total.
    """
    descending = state.withColumn("order", -F.col("size"))
    ordered = sort_into_ranges(descending, ("order", "is_piece", "key"), num_ranges)
    range_counts = np.zeros(ordered.rdd.getNumPartitions(), np.int64)
    runs = Counter()
    for range_id, size, is_chunk, count in (
        ordered.groupBy(RANGE_ID, "size", "is_piece").count().collect()
    ):
        range_counts[range_id] += count
        runs[size, is_chunk] += count
    sweep = functools.partial(
        _sweep_range, lengths_to_offsets(range_counts), runs, capacity
    )
    return map_batches(ordered, sweep, _SWEEP_SCHEMA)


def _sweep_range(
    range_starts: np.ndarray, runs: RunCounts, capacity: int, batches: Batches
) -> Batches:
    matches = _match_chunks_to_gaps(runs, capacity)
    seen_matches = [(-1, 0, 0, capacity)]
    for batch in filter(len, batches):
        ranks = (
            range_starts[batch[RANGE_ID].to_numpy()] + batch[RANGE_POSITION].to_numpy()
        )
        last_rank = ranks.max()
        sizes = batch["size"].to_numpy()
        while seen_matches[-1][0] < last_rank and (match := next(matches, None)):
            seen_matches.append(match)
        table = np.array(seen_matches)
        first_chunk, num_assigned, first_gap, gap_size = table[
            table[:, 0].searchsorted(ranks, "right") - 1
        ].T
        is_unassigned = ranks - first_chunk >= num_assigned
        gap_idx, slot = np.divmod(ranks - first_chunk, np.maximum(gap_size // sizes, 1))
        gaps = np.where(is_unassigned, ranks, first_gap + gap_idx)
        offsets = pa.array(capacity - gap_size + slot * sizes, mask=is_unassigned)
        columns = [batch["key"], sizes, batch["is_piece"], gaps, offsets]
        yield pa.record_batch(columns, schema=_SWEEP_SCHEMA)


def _match_chunks_to_gaps(
    runs: RunCounts, capacity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Match chunks to gaps by descending size, using a stack of open gaps with the smallest on top.

    Yields ``(first_chunk, num_assigned, first_gap, gap_size)``: ``num_assigned`` chunks starting at
    rank ``first_chunk`` fill consecutive gaps of ``gap_size`` starting at rank ``first_gap``. Chunks
    that fit no gap start new sequences, which get negative ranks.
    """
    open_gaps: list[_GapRun] = []
    residual_counts, num_opened, end = Counter(), 0, 0
    for size in range(capacity - 1, 0, -1):
        residual = _GapRun(size, 0, residual_counts[size], is_ready=False)
        existing = _GapRun(size, end, runs[size, False], is_ready=True)
        open_gaps += [gaps for gaps in (residual, existing) if gaps.rows]
        rank = end + existing.rows
        end = rank + runs[size, True]
        while rank < end:
            if not open_gaps:
                num_needed = -(-(end - rank) // (capacity // size))
                num_opened += num_needed
                open_gaps.append(
                    _GapRun(capacity, -num_opened, num_needed, is_ready=True)
                )
            gap_size, first_gap, num_gaps, is_ready = open_gaps.pop()
            num_assigned = min(end - rank, num_gaps * (gap_size // size))
            if is_ready:
                yield rank, num_assigned, first_gap, gap_size
            rank += num_assigned
            num_filled, chunks_in_last = divmod(num_assigned, gap_size // size)
            residual_counts[gap_size % size] += num_filled
            if (num_used := num_filled + (chunks_in_last > 0)) < num_gaps:
                open_gaps.append(
                    _GapRun(
                        gap_size, first_gap + num_used, num_gaps - num_used, is_ready
                    )
                )
            if chunks_in_last:
                open_gaps.append(
                    _GapRun(
                        gap_size - chunks_in_last * size,
                        first_gap + num_filled,
                        1,
                        is_ready,
                    )
                )
