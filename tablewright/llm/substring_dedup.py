"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own reference and is split into blocks of a few lines. Each document is
greedily factorized against the preceding blocks, and its long factors are the duplicate spans.

1. Index every block by the hashes of its sliding windows. The index is hash-partitioned and maps
   each document to the earlier blocks that can yield a long factor. No other block can, so pruning
   them is lossless and keeps the work linear in the corpus size.
2. Partition the documents into groups of bounded size. Each group receives one copy of each block
   it requires, regardless of how many of its documents reference that block.
3. Parse each group's documents against those blocks and the group's own text. Hashes only identify
   candidates: each factor is verified by comparing its words with the reference.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    first_occurrence_indices,
    find_run_offsets,
    sum_segments,
)
from tablewright.llm.batches import (
    ROW_BYTES,
    Batches,
    select_id_and_text,
    slice_batches,
    map_batches,
    map_cogroups,
    map_groups,
)
from tablewright.llm.hashing import combine_hashes, mix_bits
from tablewright.llm.rows import repeat_rows
from tablewright.llm.staging import compute_num_partitions, releasing_shuffles, stage
from tablewright.llm.words import Words
from tablewright.operators.joins import join_on_condition
from tablewright.operators.ordering import add_row_numbers
from tablewright.sizes import is_file_scan

# An index entry packs a window hash (high 48 bits) and a block number (low 16 bits). Bucketing uses
# the full 64-bit hash and bucket size is bounded, so collisions barely increase with corpus size.
_BLOCK_BITS = 16
_BLOCK_MODULUS = 1 << _BLOCK_BITS
# Size of an index bucket, measured in groups' worth of text.
_GROUPS_PER_BUCKET = 3
_MAX_ID_SENTINEL = np.iinfo(np.int64).max

_INT64_LIST_TYPE = pa.list_(pa.int64())
_INDEX_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "entries": _INT64_LIST_TYPE, "holders": _INT64_LIST_TYPE}
)
_BLOCK_REQUEST_SCHEMA = pa.schema(
    {"reader": pa.int64(), "rank": pa.int64(), "block": pa.int64()}
)
_PACKED_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        **dict.fromkeys(_BLOCK_REQUEST_SCHEMA.names, _INT64_LIST_TYPE),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {"rank": pa.int64(), "block": pa.int64(), "start": pa.int64(), "text": pa.string()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
        "copies": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    *,
    block_words: int = 128,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts at a smaller offset in the same text.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (0-based word offsets, end exclusive) and ``text``, the remaining words joined by single spaces.

    Nothing is removed from null, empty or too-short texts. Null ids sort last, and texts with the
    same id are ordered by SHA-256. Rows with the same id and text are treated as one document and
    all get the same result. Other columns are ignored, and empty input produces an empty result.
    ``block_words`` and ``group_bytes`` only affect how the work is partitioned.
    """
    if min(min_words, block_words, group_bytes) < 1:
        raise ConfigError("min_words, block_words and group_bytes must be positive")
    texts = select_id_and_text(docs).withColumn(
        "rank", F.coalesce("doc_id", F.lit(_MAX_ID_SENTINEL))
    )
    total_bytes, max_rows_per_rank = _measure_size_and_skew(texts)
    texts = (
        _assign_unique_ranks(texts)
        if max_rows_per_rank > 1
        else texts.selectExpr("*", "1L AS copies")
    )
    num_groups = compute_num_partitions(total_bytes, group_bytes)

    def assign_group(rank_col: str) -> Column:
        return F.pmod(F.xxhash64(rank_col), F.lit(num_groups))

    required_blocks = _find_required_blocks(
        texts, min_words, block_words, group_bytes, num_groups
    )
    with releasing_shuffles(docs.sparkSession):
        requests = stage(
            required_blocks.select(
                assign_group("reader").alias("group"), "rank", "block"
            )
            .filter(F.col("group") != assign_group("rank"))
            .distinct()
        )

    grouped = texts.withColumn("group", assign_group("rank"))
    block_keys = (
        requests.select("rank", "block")
        .distinct()
        .withColumn("group", assign_group("rank"))
    )
    extract = functools.partial(
        _extract_blocks, min_words=min_words, block_words=block_words
    )
    blocks = map_cogroups(grouped, block_keys, "group", extract, _BLOCK_SCHEMA)
    reference_blocks = join_on_condition(
        requests, blocks, ("rank", "block"), F.lit(True)
    )
    factorize = functools.partial(_factorize_group, min_words=min_words)
    return repeat_rows(
        map_cogroups(grouped, reference_blocks, "group", factorize, _RESULT_SCHEMA),
        max_rows_per_rank,
    )


def _measure_size_and_skew(texts: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the maximum row count per ``rank``."""
    size = F.sum(F.octet_length("text") + ROW_BYTES).alias("size")
    rank_stats = texts.groupBy("rank").agg(size, F.count("*").alias("rows"))
    return rank_stats.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("rows"))
    ).first()


def _assign_unique_ranks(texts: DataFrame) -> DataFrame:
    """Assign a unique ``rank`` to each distinct row so that duplicate ids cannot skew a group."""
    distinct = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    with_sort_keys = distinct.withColumns(
        {"is_null": F.isnull("doc_id"), "digest": F.sha2("text", 256)}
    )
    return add_row_numbers(
        with_sort_keys, ("is_null", "doc_id", "digest"), "rank"
    ).drop("is_null", "digest")


def _find_required_blocks(
    texts: DataFrame,
    min_words: int,
    block_words: int,
    slice_bytes: int,
    num_groups: int,
) -> DataFrame:
    """For each ``reader``, find blocks covering every window it shares with earlier documents."""
    num_buckets = compute_num_partitions(num_groups, _GROUPS_PER_BUCKET)

    def build_index(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes):
            yield _index_blocks(
                batch.sort_by("rank"), min_words, block_words, num_buckets
            )

    # A retried task must produce the same slices, so the row order must be deterministic.
    ordered = texts if is_file_scan(texts) else texts.sortWithinPartitions("rank")
    entries = map_batches(ordered.select("rank", "text"), build_index, _INDEX_SCHEMA)
    resolve = functools.partial(_resolve_earliest_blocks, buckets=num_buckets)
    # A block's windows span many buckets, so requests repeat. Regroup by reader to deduplicate.
    requests = map_groups(entries, "bucket", resolve, _PACKED_REQUEST_SCHEMA)
    return map_groups(
        requests,
        "bucket",
        lambda own: _deduplicate_rows(_unpack_bucket(own)),
        _BLOCK_REQUEST_SCHEMA,
    )


def _index_blocks(
    batch: pa.RecordBatch, min_words: int, block_words: int, buckets: int
) -> pa.RecordBatch:
    """Build the index entries for a batch of documents sorted by id, one row per bucket.

    Only a window's first occurrence in the batch is indexed, so very common passages cannot skew a
    bucket. Each later document is linked to that block by a hash of the (document, block) pair.
    """
    windows = Words(batch["text"]).windows(min_words)
    doc_ranks = batch["rank"].to_numpy()[windows.texts]
    blocks = windows.places // block_words
    first_idx = first_occurrence_indices(windows.hashes)
    unique_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
    duplicate_idx = np.flatnonzero(doc_ranks != doc_ranks[first_idx])
    pair_hashes = combine_hashes(
        doc_ranks[duplicate_idx],
        doc_ranks[first_idx[duplicate_idx]],
        blocks[first_idx[duplicate_idx]],
    )
    pair_hashes, pair_idx = np.unique(pair_hashes, return_index=True)

    hashes = np.concatenate([windows.hashes[unique_idx], pair_hashes, pair_hashes])
    window_idx = np.concatenate(
        [unique_idx, duplicate_idx[pair_idx], first_idx[duplicate_idx[pair_idx]]]
    )
    entries = (
        hashes.view(np.int64) << _BLOCK_BITS | blocks[window_idx] & _BLOCK_MODULUS - 1
    )
    return _pack_by_bucket(
        hashes, buckets, [entries, doc_ranks[window_idx]], _INDEX_SCHEMA
    )


def _resolve_earliest_blocks(bucket: pa.Table, buckets: int) -> pa.Table:
    """Map each document that repeats a window to its block in the earliest matching document."""
    entries, doc_ranks = (
        values.to_numpy() for values in _unpack_bucket(bucket).columns
    )
    order = np.argsort(entries)
    run_lengths = np.diff(find_run_offsets(entries[order] >> _BLOCK_BITS))
    shared_idx = order[np.repeat(run_lengths > 1, run_lengths)]
    run_lengths = run_lengths[run_lengths > 1]
    readers = doc_ranks[shared_idx]
    run_starts = lengths_to_offsets(run_lengths)[:-1]

    sources = np.repeat(np.minimum.reduceat(readers, run_starts), run_lengths)
    source_blocks = np.where(
        readers == sources, entries[shared_idx] & _BLOCK_MODULUS - 1, _BLOCK_MODULUS
    )
    blocks = np.repeat(np.minimum.reduceat(source_blocks, run_starts), run_lengths)
    requests = pa.table(
        [readers, sources, blocks], schema=_BLOCK_REQUEST_SCHEMA
    ).filter(readers != sources)
    columns = [
        values.to_numpy()
        for values in _deduplicate_rows(requests).sort_by("reader").columns
    ]
    return pa.Table.from_batches(
        [_pack_by_bucket(columns[0], buckets, columns, _PACKED_REQUEST_SCHEMA)]
    )


def _pack_by_bucket(
    keys: np.ndarray, buckets: int, columns: Sequence[np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    """Pack values into one row of lists per bucket, far cheaper to shuffle than a row per key."""
    bucket_ids = (mix_bits(keys) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in columns
    ]
    return pa.record_batch(
        [bucket_ids[order[offsets[:-1]]].astype(np.int64), *list_columns], schema=schema
    )


def _unpack_bucket(bucket: pa.Table) -> pa.Table:
    packed = bucket.drop_columns("bucket")
    return pa.table(
        [pc.list_flatten(values) for values in packed.columns], packed.column_names
    )


def _deduplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _extract_blocks(
    own: pa.Table, wanted: pa.Table, min_words: int, block_words: int
) -> pa.Table:
    """Extract the text of a group's requested blocks, each extended to the end of its last window.

    If a text is long enough for block numbers to wrap around, all matching blocks are returned.
    """
    own = own.filter(pc.is_in(own["rank"], wanted["rank"]))
    words = Words(own["text"])
    doc_bounds = pa.table(
        {
            "rank": own["rank"],
            "first": words.text_bounds[:-1],
            "end": words.text_bounds[1:],
        }
    )
    blocks = []
    for request in wanted.join(
        doc_bounds, "rank", join_type="inner", use_threads=False
    ).to_pylist():
        doc_start = request["first"]
        doc_end = request["end"]
        for start in range(
            doc_start + request["block"] * block_words,
            doc_end,
            _BLOCK_MODULUS * block_words,
        ):
            stop = min(start + block_words + min_words - 1, doc_end)
            text = words.spaced[
                words.byte_bounds[start] : words.byte_bounds[stop]
            ].tobytes()
            blocks.append({**request, "start": start - doc_start, "text": text})
    return pa.Table.from_pylist(blocks, _BLOCK_SCHEMA)


def _factorize_group(own: pa.Table, blocks: pa.Table, min_words: int) -> pa.Table:
    """Factorize a group's documents against its reference blocks and against each other."""
    words = Words(
        pa.concat_tables([own.select(["text"]), blocks.select(["text"])])["text"]
    )
    ranks = np.concatenate([own["rank"].to_numpy(), blocks["rank"].to_numpy()])
    offsets = np.concatenate([np.zeros(len(own), np.int64), blocks["start"].to_numpy()])
    text_positions = np.unique(ranks, return_inverse=True)[1] << 32 | offsets
    factors = np.array(
        list(_find_long_factors(words, text_positions, len(own), min_words)), np.int64
    )
    text_idx, starts, ends = factors.reshape(-1, 3).T

    is_removed = spans_to_mask(starts, ends, len(words))
    columns = [
        words.counts,
        sum_segments(is_removed, words.text_bounds),
        _merge_spans(text_idx, starts, ends, words.text_bounds),
        words.joined(~is_removed),
    ]
    doc_columns = [values[: len(own)] for values in columns]
    return pa.table([own["doc_id"], *doc_columns, own["copies"]], schema=_RESULT_SCHEMA)


def _find_long_factors(
    words: Words, text_positions: np.ndarray, num_docs: int, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily parse the first ``num_docs`` texts, yielding (text index, start, end) per long factor.

    ``text_positions`` gives the corpus order of each text's first word. A factor starts at a window
    whose hash occurs earlier and extends while the words match. A match from another source may
    overlap its end, so parsing resumes at the first window that crosses that boundary.
    """
    windows = words.windows(min_words)
    word_ids = words.numbers()
    positions = text_positions[windows.texts] + windows.places
    order = np.argsort(positions, kind="stable")
    earliest_idx = np.empty_like(order)
    earliest_idx[order] = order[first_occurrence_indices(windows.hashes[order])]

    candidates = np.flatnonzero(
        (positions[earliest_idx] < positions) & (windows.texts < num_docs)
    )
    remaining_words = words.text_bounds[1:][windows.texts] - windows.starts
    starts = windows.starts[candidates]
    source_starts = windows.starts[earliest_idx[candidates]]
    max_lengths = np.minimum(
        remaining_words[candidates], remaining_words[earliest_idx[candidates]]
    )
    i = 0
    while i < len(candidates):
        start = starts[i]
        length = _match_length(word_ids, start, source_starts[i], max_lengths[i])
        if length >= min_words:
            yield windows.texts[candidates[i]], start, start + length
        i = max(i + 1, starts.searchsorted(start + length - min_words + 1))


def _match_length(
    word_ids: np.ndarray, start: int, source_start: int, max_length: int
) -> int:
    """Return the match length, doubling the step so cost scales with the match, not the text."""
    length, step = 0, 256
    while length < max_length:
        end = min(length + step, max_length)
        mismatches = (
            word_ids[start + length : start + end]
            != word_ids[source_start + length : source_start + end]
        )
        if mismatches[first_mismatch := mismatches.argmax()]:
            return length + first_mismatch
        length, step = end, 2 * step
    return max_length


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> pa.ListArray:
    """Return each text's spans, merging overlapping or adjacent factors."""
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    span_text_idx = text_idx[is_boundary[:-1]]
    endpoints = [
        starts[is_boundary[:-1]] - text_bounds[span_text_idx],
        ends[is_boundary[1:]] - text_bounds[span_text_idx],
    ]
    offsets = np.searchsorted(span_text_idx, np.arange(len(text_bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, type=_SPAN_TYPE)
    )
