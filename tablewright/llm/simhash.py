"""SimHash near-duplicate detection, using anchor points to bucket similar fingerprints.

The anchors are the codewords of a Hamming code with covering radius 1: every value has a home
anchor at most one bit away. Each value is replicated to all anchors within that radius plus the
threshold, so it is guaranteed to probe the home bucket of every value within the threshold.
Fingerprints are compared only within an anchor's bucket.

Using all 64 bits at threshold 3 would take roughly ten thousand anchors per fingerprint. However,
two fingerprints within Hamming distance 3 differ by at most 1 bit in one of their halves. Each half
(band) is therefore bucketed independently at threshold 1, which takes at most 34 of 2**28 anchors
and has no false negatives. Larger distances use more, narrower bands in the same way.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import lengths_to_offsets, segment_ids_and_positions
from tablewright.llm.batches import Batches, map_batches, apply_text_udf
from tablewright.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from tablewright.llm.rows import ROW_HASH, row_hash, resample_rows
from tablewright.llm.staging import (
    Scratch,
    compute_num_partitions,
    avoid_broadcast_if_large,
    stage,
)
from tablewright.llm.words import Words
from tablewright.operators.joins import lookup, join_on_condition

_FINGERPRINTS_PER_TASK = 1 << 15
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BUCKET_ASSIGNMENT_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "fingerprint": pa.int64(), "is_home": pa.bool_()}
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_side: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. ASCII letters are case-insensitive. A text with fewer
    than ``shingle_words`` words is a single shingle; a null or empty text has fingerprint 0.

    Each row is clustered by its own text, even if its id is duplicated or null. A component with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input produces
    an empty result.
    """
    members = _assign_components(docs, [], shingle_words, max_distance, tile_side)
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("n")
    )
    # Singleton components use their own doc_id, so exclude them from the lookup table.
    component_ids = stage(components.filter("n > 1").drop("n"))
    labeled = lookup(
        members, avoid_broadcast_if_large(component_ids, component_ids.count()), "root"
    )
    return labeled.select(
        "doc_id", "fingerprint", F.coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_side: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster (see ``cluster_near_duplicates``).

    The row with the smallest id is kept, with nulls last. Ties are broken by the row hash.
    """
    members = _assign_components(
        docs, [row_hash(docs)], shingle_words, max_distance, tile_side
    )
    min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW_HASH)).alias("first")
    representatives = (
        members.groupBy("root").agg(min_key).select("first.doc_id", f"first.{ROW_HASH}")
    )
    return resample_rows(docs, representatives.withColumn("copies", F.lit(1)))


def compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    text_idx, positions = segment_ids_and_positions(counts)
    starts = words.text_bounds[text_idx] + positions
    ends = np.minimum(starts + shingle_words, words.text_bounds[1:][text_idx])
    hashes = words.phrase_hashes(starts, ends)

    # Count eight bit positions at once, one per byte lane. Blocks of 255 hashes cannot overflow.
    block_counts = -(-counts // 255)
    text_idx, positions = segment_ids_and_positions(block_counts)
    block_starts = lengths_to_offsets(counts)[text_idx] + 255 * positions
    sums = [
        np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, block_starts)
        for bit in range(8)
    ]
    bit_counts = np.stack([lanes.view(np.uint8) for lanes in sums], axis=-1).reshape(
        -1, 64
    )
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), np.cumsum(bit_counts, axis=0, dtype=np.int64)]
    )
    majority = (
        2 * np.diff(prefix_sums[lengths_to_offsets(block_counts)], axis=0)
        > counts[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return ``(node, root)`` edges connecting all distinct fingerprints within ``max_distance``.

    Each bucket's home fingerprints (``residents``) are compared with all fingerprints that probe it
    (``visitors``). In a skewed bucket, both sides are split into blocks of about ``tile_side``, and
    each pair of blocks (a tile) is an independent unit of work. Only enough edges to connect the
    matches are emitted, never all pairs.
    """
    assign_buckets = functools.partial(
        _assign_buckets, width=_compute_band_width(max_distance)
    )
    assignments = map_batches(
        fingerprints.select("fingerprint"), assign_buckets, _BUCKET_ASSIGNMENT_SCHEMA
    )
    bucket_sizes = (
        assignments.groupBy("anchor")
        .agg(F.count_if("is_home").alias("residents"), F.count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
    )

    def assign_tiles(side: str, other_side: str) -> Column:
        block = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col(side) / tile_side))

        def build_tile(other_block: Column) -> Column:
            blocks = {side: block, other_side: other_block}
            tile_id = F.shiftleft(blocks["residents"], 32) + blocks["visitors"]
            return F.struct(
                tile_id.alias("tile"), F.lit(side == "residents").alias("resides")
            )

        last_block = F.ceil(F.col(other_side) / tile_side) - 1
        return F.transform(F.sequence(F.lit(0).cast("bigint"), last_block), build_tile)

    probe_tiles = assign_tiles("visitors", "residents")
    home_tiles = assign_tiles("residents", "visitors")
    row_tiles = F.when(F.col("is_home"), F.concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    # Force a sort-merge join: Spark's estimate ignores the fan-out, so it would broadcast a side.
    tiles = (
        join_on_condition(
            assignments, bucket_sizes.hint("merge"), "anchor", F.lit(True)
        )
        .select("anchor", "fingerprint", F.inline(row_tiles))
        .groupBy("anchor", "tile")
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE resides) AS residents"),
            F.expr("collect_list(fingerprint) FILTER (WHERE NOT resides) AS visitors"),
        )
    )
    return map_batches(
        tiles,
        lambda batches: contract_to_stars(_compare_tiles(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _assign_components(
    docs: DataFrame,
    extra_columns: list[Column],
    shingle_words: int,
    max_distance: int,
    tile_side: int,
) -> DataFrame:
    """Return each row's id, fingerprint and ``root``, the minimum fingerprint in its component."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ConfigError(
            "shingle_words must be positive and max_distance from 0 to 15"
        )
    fingerprint = apply_text_udf(
        docs, lambda texts: compute_simhashes(texts, shingle_words), pa.int64()
    )
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    with Scratch(docs.sparkSession) as scratch:
        hashed = scratch.stage(
            docs.select(doc_id, fingerprint.alias("fingerprint"), *extra_columns)
        )
        # Deduplicate fingerprints so that exact duplicates are bucketed only once.
        distinct = hashed.select("fingerprint").distinct()
        # Spark would size partitions by the small input, ignoring the fan-out into buckets.
        num_partitions = compute_num_partitions(hashed.count(), _FINGERPRINTS_PER_TASK)
        repartitioned = distinct.repartition(num_partitions, F.xxhash64("fingerprint"))
        edges = link_similar_fingerprints(repartitioned, max_distance, tile_side)
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        with_roots = lookup(
            hashed, avoid_broadcast_if_large(roots, roots.count()), "fingerprint"
        )
        return stage(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_band_width(max_distance: int) -> int:
    """Return the largest band width that guarantees some band differs by at most one bit."""
    return 64 >> (max_distance // 2).bit_length()


def _assign_buckets(batches: Batches, width: int) -> Batches:
    """Assign each band of each fingerprint to all codewords within Hamming distance 2.

    A value's syndrome is the XOR of its set bit positions, and is 0 for a codeword. Flipping the bit
    indexed by the syndrome gives the home anchor. Flipping any two bits whose positions XOR to the
    syndrome also gives a codeword.
    """
    bits = np.uint64(1) << np.arange(width, dtype=np.uint64)
    positions = np.arange(width)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for band in range(64 // width):
            values = fingerprints.view(np.uint64) >> band * width & (1 << width) - 1
            syndromes = np.bitwise_xor.reduce(
                (values[:, None] & bits > 0) * positions, axis=1
            )
            paired_positions = syndromes[:, None] ^ positions
            rows, first_positions = np.nonzero(positions < paired_positions)
            codeword_rows = np.flatnonzero(syndromes == 0)
            anchors = [
                values ^ np.where(syndromes > 0, bits[syndromes], 0),
                values[rows]
                ^ bits[first_positions]
                ^ bits[paired_positions[rows, first_positions]],
                values[codeword_rows] ^ bits[0],
            ]
            keys = (np.concatenate(anchors) | np.uint64(band << width)).view(np.int64)
            replicas = np.concatenate(
                [fingerprints, fingerprints[rows], fingerprints[codeword_rows]]
            )
            yield pa.record_batch(
                [keys, replicas, np.arange(len(keys)) < len(batch)],
                schema=_BUCKET_ASSIGNMENT_SCHEMA,
            )


def _compare_tiles(tiles: Batches, max_distance: int) -> Iterator[np.ndarray]:
    for batch in tiles:
        for home_block, probe_block in zip(
            batch["residents"], batch["visitors"], strict=True
        ):
            left = home_block.values.to_numpy()
            right = probe_block.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(left_idx):
                yield np.stack([left[left_idx], right[right_idx]])
