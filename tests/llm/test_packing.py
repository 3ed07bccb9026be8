import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tablewright import ConfigError
from tablewright.llm import jobs
from tablewright.llm.packing import pack_best_fit, tokenize_and_chunk
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents, with_clashing_columns
from tests.support import as_multiset, data_dir

RNG = random.Random(0)
LENGTHS = {
    "uniform": [RNG.randint(1, 1024) for _ in range(3000)],
    "mostly short": [
        min(1024, 1 + int(RNG.lognormvariate(5, 0.8))) for _ in range(3000)
    ],
    "no fillers": [RNG.randint(100, 400) for _ in range(3000)],
    "thirds": [RNG.randint(250, 520) for _ in range(1500)],
    "a flood of single tokens": [1] * 20_000 + [600] * 10,
    "all different and tiny": list(range(1, 45)),
    "exact halves": [512] * 7,
    "nothing to place": [1024, 1000, 513],
}


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def reference_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = encode(text)
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("case", LENGTHS)
def test_uses_no_more_sequences_than_sequential_best_fit(frame, case):
    chunks_df = frame("id int, length int", *enumerate(LENGTHS[case]))
    rows = pack_best_fit(chunks_df, 1024, rows_per_range=2000).collect()
    assert as_multiset([row[:2] for row in rows]) == as_multiset(chunks_df)
    assert validate_and_count_sequences(rows, 1024) <= sequential_best_fit(
        LENGTHS[case], 1024
    )


def test_assigns_best_fit_to_longest_chunk_first(frame):
    rows = pack_best_fit(
        frame("length int", (60,), (70,), (80,), (29,), (28,)), 100
    ).collect()
    sequence_ids = {row.length: row.sequence_id for row in rows}
    assert (sequence_ids[29], sequence_ids[28]) == (sequence_ids[70], sequence_ids[60])


def test_handles_edge_case_documents(odd_docs, tokenizer_file, plain_ids):
    chunks_df = with_clashing_columns(
        tokenize_and_chunk(odd_docs, tokenizer_file, 100, jobs.EOS_TOKEN_ID)
    )
    rows = pack_best_fit(chunks_df, 100).collect()
    assert as_multiset([row[:5] for row in rows]) == as_multiset(
        [*reference_pieces(edge_case_documents(), plain_ids, 100)]
    )
    assert validate_and_count_sequences(rows, 100) and {
        row["size"] for row in rows
    } == {"extra"}


def test_handles_empty_input(frame, tokenizer_file):
    assert pack_best_fit(
        tokenize_and_chunk(frame(TEXTS_SCHEMA), tokenizer_file, 8, jobs.EOS_TOKEN_ID), 8
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ConfigError, match="no length from 1 to 8"):
        pack_best_fit(frame("length int", (length,)), 8)


def test_packed_pieces_job_matches_reference(spark, plain_ids):
    input_dir = data_dir("sf0.01")
    rows = jobs.packed_pieces(spark, input_dir).collect()
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_pieces(docs, plain_ids, 1024)
    ]
    assert as_multiset([row[:5] for row in rows]) == as_multiset(expected)
    reference_count = sequential_best_fit([row.length for row in rows], 1024)
    assert validate_and_count_sequences(rows, 1024) <= reference_count
