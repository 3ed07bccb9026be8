import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.batches import slice_batches, apply_text_udf
from tablewright.llm.hashing import xxh64
from tablewright.llm.words import Words, word_count
from tests.llm.support import edge_case_documents, reference_words


def test_xxh64_matches_xxhash_library_across_lengths():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    lengths = np.arange(100)
    starts = len(data) - lengths - lengths % 7
    expected = [
        xxhash.xxh64_intdigest(data[start : start + length], 42)
        for start, length in zip(starts, lengths)
    ]
    assert xxh64(data, starts, lengths).tolist() == expected


@settings(max_examples=300)
@given(st.lists(st.text("ab é\t\n\v\f\r\x00\x1c\u00a0😀"), min_size=1))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == [len(reference_words(text)) for text in texts]
    joined = words.joined(np.ones(len(words), bool)).to_pylist()
    assert joined == [" ".join(reference_words(text)) for text in texts]


def test_sql_word_count_matches_reference(odd_docs):
    counts = [
        count for (count,) in odd_docs.select(word_count(F.col("text"))).collect()
    ]
    assert counts == [len(reference_words(text)) for _, text in edge_case_documents()]


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = ["a" * size for size in (0, 5000, 10, 10, 900, 0, 900, 900)]
    batch = pa.record_batch({"text": texts})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], 1500)]
    assert sum(slices, []) == texts
    assert all(sum(map(len, part[1:])) <= 1500 for part in slices)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(unhex('61FF62')) AS text")
    assert (
        docs_df.select(
            apply_text_udf(docs_df, lambda texts: texts, pa.string())
        ).first()[0]
        == "a\ufffdb"
    )
