import hashlib
import random

import pytest

from tablewright.llm import jobs
from tablewright.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    TEXTS_SCHEMA,
    max_rows_per_task,
    edge_case_documents,
    generate_prose,
    reference_words,
)
from tests.support import (
    assert_matches_sql,
    as_multiset,
    data_dir,
    final_plan,
    settings,
)


def brute_force_dedup(rows, width):
    def iter_windows(doc_id, text):
        words = reference_words(text)
        digest = hashlib.sha256((text or "").encode()).digest()
        for start in range(len(words) - width + 1):
            yield tuple(words[start : start + width]), (
                doc_id is None,
                doc_id or 0,
                digest,
                start,
            )

    first_occurrence, results = {}, []
    for doc_id, text in rows:
        for window, sort_key in iter_windows(doc_id, text):
            first_occurrence[window] = min(
                first_occurrence.get(window, sort_key), sort_key
            )
    for doc_id, text in rows:
        words = reference_words(text)
        duplicate_starts = [
            sort_key[-1]
            for window, sort_key in iter_windows(doc_id, text)
            if first_occurrence[window] < sort_key
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return as_multiset(results)


@pytest.mark.parametrize(
    "width, vocabulary, block_words, group_bytes",
    [(4, 4, 3, 1000), (8, 2, 16, 3000), (1, 900, 5, 2000), (5, 3, 128, 1 << 20)],
)
def test_removes_overlapping_duplicates_across_documents(
    frame, width, vocabulary, block_words, group_bytes
):
    rng = random.Random(width)
    rows = [
        (
            doc_id,
            " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(40))),
        )
        for doc_id in rng.choices(range(-100, 100), k=60)
    ]
    result_df = remove_repeated_passages(
        frame(TEXTS_SCHEMA, *rows),
        width,
        block_words=block_words,
        group_bytes=group_bytes,
    )
    assert as_multiset(result_df.drop("spans")) == brute_force_dedup(rows, width)


def test_detects_duplicate_across_factor_boundary(frame):
    docs_df = frame(
        TEXTS_SCHEMA, (1, "a b c d e"), (2, "d e f g"), (3, "x a b c d e f g y a b c d")
    )
    last_doc = (
        remove_repeated_passages(docs_df, 4, group_bytes=100)
        .filter("doc_id = 3")
        .first()
    )
    assert (last_doc.text, [tuple(span) for span in last_doc.spans]) == (
        "x y",
        [(1, 8), (9, 13)],
    )


def test_shared_passage_is_kept_only_in_first_document(frame):
    passage = generate_prose(1000, 55)
    rows = [
        (n, f"{generate_prose(n, 30)} {passage} {generate_prose(n + 500, 9)}")
        for n in range(300, 0, -1)
    ]
    result_df = remove_repeated_passages(frame(TEXTS_SCHEMA, *rows), group_bytes=20_000)
    assert as_multiset(result_df.drop("spans")) == brute_force_dedup(rows, 20)
    assert "ReusedExchange" in final_plan(result_df)


@pytest.mark.parametrize("crowded_id", [7, None])
def test_rows_with_skewed_id_are_spread_across_tasks(spark, frame, crowded_id):
    passage = generate_prose(1000, 25)
    rows = [
        (crowded_id if n % 3 else n, f"{generate_prose(n % 280, 9)} {passage}")
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = remove_repeated_passages(
            frame(TEXTS_SCHEMA, *rows), group_bytes=3000
        )
        assert as_multiset(result_df.drop("spans")) == brute_force_dedup(rows, 20)
        assert max_rows_per_task(result_df) < 100


def test_handles_block_number_wraparound(frame):
    words = [f"w{number}" for number in range(70_000)]
    excerpt_rows = [(n, " ".join(words[68_000 + 9 * n :][:5])) for n in range(2, 8)]
    rows = [(1, " ".join(words)), *excerpt_rows]
    result_df = remove_repeated_passages(
        frame(TEXTS_SCHEMA, *rows), 3, block_words=1, group_bytes=50_000
    )
    assert as_multiset(result_df.drop("spans")) == brute_force_dedup(rows, 3)


def test_edge_case_documents(odd_docs):
    result_df = remove_repeated_passages(odd_docs, group_bytes=50_000)
    assert as_multiset(result_df.drop("spans")) == brute_force_dedup(
        edge_case_documents(), 20
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(frame, rows):
    assert as_multiset(
        remove_repeated_passages(frame(TEXTS_SCHEMA, *rows)).drop("spans")
    ) == brute_force_dedup(rows, 20)


def test_passages_report_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        jobs.passages_removed, jobs.passages_removed(spark, input_dir), input_dir
    )
