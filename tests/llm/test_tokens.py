import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tablewright.llm import jobs, tokens
from tablewright.llm.token_shards import TokenShards
from tablewright.llm.tokens import Encoder, tokenizer_path
from tablewright.llm.wavelet import WaveletMatrix
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents, generate_prose
from tests.support import as_multiset, data_dir

FRAGMENTS = [
    *"  \n\t\r.,'a1é漢😀<\x00\x1c\x85\u00a0\u1680\u2003\u3000",
    "the",
    "'ll",
    "...",
    "\n\n",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts), 2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize(
    "size, kinds", [(0, 1), (9, 1), (511, 2), (512, 3), (5000, 256), (140_000, 90_000)]
)
def test_wavelet_matrix_queries_match_source_array(size, kinds):
    values = (np.random.default_rng(size).integers(0, kinds, size) * 3).astype("<u4")
    matrix = WaveletMatrix.of(values)
    all_positions = np.arange(size + 1)
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(all_positions[:-1]), values)
    assert matrix.count(1) == 0
    for value in values[:3]:
        match_positions = np.flatnonzero(values == value)
        assert np.array_equal(
            matrix.rank(value, all_positions),
            match_positions.searchsorted(all_positions),
        )
        assert np.array_equal(
            matrix.select(value, np.arange(len(match_positions))), match_positions
        )


def test_shards_are_read_and_searched_in_id_order(
    frame, tmp_path, tokenizer_file, plain_ids
):
    rows = [(37 * n % 101, generate_prose(n, n * 7 % 60)) for n in range(101)]
    docs_df = frame(TEXTS_SCHEMA, *rows)
    shards = TokenShards.write(
        docs_df, str(tmp_path), tokenizer_file, jobs.EOS_TOKEN_ID, shard_tokens=700
    )
    corpus = [
        (doc_id, offset, token)
        for doc_id, text in sorted(rows)
        for offset, token in enumerate(plain_ids(text))
    ]
    target_token = plain_ids(" the")[0]
    expected_matches = [
        (*row[:2], position)
        for position, row in enumerate(corpus)
        if row[2] == target_token
    ]

    assert len(list(tmp_path.glob("shards/*.parquet"))) > 5
    assert as_multiset(shards.tokens(650, 2100)) == as_multiset(
        [(n, corpus[n][2]) for n in range(650, 2100)]
    )
    assert as_multiset(shards.find(target_token)) == as_multiset(expected_matches)
    assert shards.find(50_000).isEmpty()
    counts = dict(shards.count([target_token, jobs.EOS_TOKEN_ID, 50_000]).collect())
    assert counts == {
        target_token: len(expected_matches),
        jobs.EOS_TOKEN_ID: 101,
        50_000: 0,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenShards.write(docs_df, str(tmp_path), tokenizer_file, jobs.EOS_TOKEN_ID)


def test_edge_case_documents_round_trip(odd_docs, tmp_path, tokenizer_file, plain_ids):
    shards = TokenShards.write(
        odd_docs, str(tmp_path), tokenizer_file, jobs.EOS_TOKEN_ID, 5000
    )
    rows = shards.documents().orderBy("start").collect()
    expected = [
        (doc_id, np.array(plain_ids(text), "<u4").tobytes())
        for doc_id, text in edge_case_documents()
    ]
    assert as_multiset([(row.doc_id, row.ids) for row in rows]) == as_multiset(expected)
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))


def test_empty_input(frame, tmp_path, tokenizer_file):
    assert (
        TokenShards.write(frame(TEXTS_SCHEMA), str(tmp_path), tokenizer_file, 2)
        .documents()
        .isEmpty()
    )


def test_token_report_matches_reference(spark, plain_ids):
    input_dir = data_dir("sf0.001")
    expected = []
    start = 0
    for doc in read_table(spark, input_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(plain_ids(doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(jobs.stored_tokens(spark, input_dir)) == as_multiset(expected)
