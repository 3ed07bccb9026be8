import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.hashing import combine_hashes
from tablewright.llm.minhash import MinHash
from tablewright.llm.words import Words
from tests.llm.support import TEXTS_SCHEMA, generate_prose
from tests.support import final_plan


def test_empty_bins_are_densified_by_probe_sequence():
    def hash_ints(*numbers):
        return int(
            combine_hashes(*[np.array([number], np.uint64) for number in numbers])[0]
        )

    texts = pa.array([generate_prose(0, 14)])
    min_hashes = {}
    for shingle_hash in sorted(Words(texts).windows(5).hashes.tolist()):
        min_hashes.setdefault(shingle_hash * 32 >> 64, shingle_hash)
    expected = []
    for bin_index in range(32):
        probes = itertools.chain(
            [bin_index], (hash_ints(bin_index, n) % 32 for n in itertools.count())
        )
        expected.append(
            hash_ints(min_hashes[next(n for n in probes if n in min_hashes)], bin_index)
            % 256
        )
    assert MinHash(bins=32, bits=8).of_texts(texts).to_pylist() == [bytes(expected)]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words, shared", [(12, 8), (12, 0), (2000, 1800), (2000, 700)])
def test_jaccard_similarity_estimate_is_unbiased(frame, bits, words, shared):
    def generate_texts(side):
        labels = ["both" if position < shared else side for position in range(words)]
        return pa.array(
            [
                " ".join(f"{n}{label}{i}" for i, label in enumerate(labels))
                for n in range(200)
            ]
        )

    minhash = MinHash(bits=bits)
    shared_shingles = max(shared - 4, 0)
    fingerprints = [
        minhash.of_texts(generate_texts(side)).to_pylist() for side in ("left", "right")
    ]
    pairs_df = frame("one binary, other binary", *zip(*fingerprints))
    estimates = np.array(
        pairs_df.select(minhash.likeness(pairs_df.one, pairs_df.other)).collect()
    )
    assert estimates.mean() == pytest.approx(
        shared_shingles / (2 * (words - 4) - shared_shingles), abs=0.03
    )
    assert estimates.std() < 0.08 and 0 <= estimates.min() and estimates.max() <= 1


def test_similarity_ignores_lateral_column_alias(frame):
    (fingerprint,) = MinHash().of_texts(pa.array([generate_prose(0, 50)])).to_pylist()
    similarity = MinHash().likeness(F.col("one"), F.col("other"))
    pair_df = frame("one binary, other binary", (fingerprint, fingerprint))
    assert pair_df.select(F.hex("one").alias("one"), similarity).first()[1] == 1


def test_handles_edge_case_documents(odd_docs):
    result_df = MinHash().fingerprint(odd_docs)
    rows = result_df.select("text", "fingerprint").collect()
    assert result_df.columns == odd_docs.columns and "Exchange" not in final_plan(
        result_df
    )
    assert {len(row.fingerprint) for row in rows} == {128}
    for left, right in itertools.combinations(rows, 2):
        same_words = (left.text or "").split() == (right.text or "").split()
        assert (left.fingerprint == right.fingerprint) == same_words
    fingerprint_col = F.col("fingerprint")
    assert result_df.select(
        MinHash().likeness(fingerprint_col, fingerprint_col)
    ).distinct().collect() == [(1.0,)]


def test_handles_empty_input(frame):
    assert MinHash().fingerprint(frame(TEXTS_SCHEMA)).collect() == []
