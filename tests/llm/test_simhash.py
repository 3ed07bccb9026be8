import random

import numpy as np
import pytest
import xxhash

from tablewright.llm import jobs
from tablewright.llm.components import connected_components
from tablewright.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents, generate_prose
from tests.support import as_multiset, data_dir, final_plan


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in starts]
    set_bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * set_bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_roots(fingerprints, max_distance):
    """Map each fingerprint to the minimum of its connected component by comparing all pairs."""
    roots = {}
    fingerprints = sorted(set(fingerprints))
    for root in fingerprints:
        frontier = [root] if roots.setdefault(root, root) == root else []
        for current in frontier:
            for candidate in fingerprints:
                if (
                    candidate not in roots
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    roots[candidate] = root
                    frontier.append(candidate)
    return roots


def reference_groups(rows):
    fingerprints = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows
    ]
    roots = reference_roots([value for _, value in fingerprints], 3)
    component_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        component_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, component_ids.get(roots[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    "distance, tile_side", [(0, 9), (1, 9), (3, 1024), (3, 7), (6, 50), (9, 50)]
)
def test_connects_all_fingerprints_within_hamming_distance(frame, distance, tile_side):
    rng, fingerprints = random.Random(distance), {0, 1, 3, -1}
    for _ in range(300):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
        fingerprints |= {
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints |= {rng.getrandbits(64) & 0x0F0000F0_00F000FF for _ in range(200)}
    fingerprints_df = frame("fingerprint bigint", *[(value,) for value in fingerprints])
    components_df = connected_components(
        link_similar_fingerprints(fingerprints_df, distance, tile_side)
    )
    expected = [
        pair
        for pair in reference_roots(fingerprints, distance).items()
        if pair[0] != pair[1]
    ]
    assert as_multiset(components_df) == as_multiset(expected)


def test_dense_cluster_has_bounded_edge_count(spark):
    fingerprints_df = spark.range(2048).toDF("fingerprint")
    assert link_similar_fingerprints(fingerprints_df, 3, 1024).count() < 20 * 2048


def test_linking_small_fingerprint_table_avoids_broadcast(spark):
    fingerprints_df = spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    assert "BroadcastExchange" not in final_plan(
        link_similar_fingerprints(fingerprints_df, 3, 1024)
    )


def test_components_are_merged_across_tasks(frame):
    path = random.Random(0).sample(range(150), 150)
    pairs = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(200, 300)]]
    edges_df = frame(
        "node bigint, root bigint", *[(max(pair), min(pair)) for pair in pairs]
    )
    expected = {
        **dict.fromkeys(range(1, 150), 0),
        **dict.fromkeys([*range(201, 300), 999], 200),
    }
    assert as_multiset(
        connected_components(edges_df, links_per_task=40)
    ) == as_multiset([*expected.items()])


def test_large_component_id_mapping_is_not_broadcast(spark):
    component_id_expr = "if(id < 140000, id - id % 2, id)"
    docs_df = spark.range(141_000).selectExpr(
        "id AS doc_id", f"string({component_id_expr}) AS text"
    )
    clusters_df = cluster_near_duplicates(docs_df).select("doc_id", "component_id")
    assert "BroadcastExchange" not in final_plan(clusters_df)
    assert as_multiset(clusters_df) == as_multiset(
        docs_df.selectExpr("doc_id", "bigint(text)")
    )


def test_edge_case_documents(odd_docs):
    assert as_multiset(cluster_near_duplicates(odd_docs)) == as_multiset(
        reference_groups(edge_case_documents())
    )


def test_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [1, 4, 5, 6, 7, 8, 9, 10, 10, None, -(2**63)]
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        [(doc_id,) for doc_id in expected]
    )


def test_drops_near_duplicates_and_keeps_distinct_texts(frame):
    text = generate_prose(0, 3000)
    rows = [
        (1, generate_prose(1, 3000)),
        (2, f"{text} edited"),
        *[(n, text.title()) for n in range(3, 90)],
    ]
    expected_ids = {component_id for _, _, component_id in reference_groups(rows)}
    assert {
        row.doc_id for row in drop_near_duplicates(frame(TEXTS_SCHEMA, *rows)).collect()
    } == expected_ids


def test_empty_input(frame):
    assert cluster_near_duplicates(frame(TEXTS_SCHEMA)).isEmpty()


def test_near_duplicate_report_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in reference_groups(docs)
    ]
    assert as_multiset(jobs.near_duplicate_components(spark, input_dir)) == as_multiset(
        expected
    )
