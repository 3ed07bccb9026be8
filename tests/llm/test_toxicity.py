from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, toxicity
from tablewright.llm.logistic import fit_logistic, sigmoid
from tablewright.llm.toxicity import ToxicityModel
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, generate_prose, reference_words
from tests.support import as_multiset, data_dir, final_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_synthetic_text(seed):
    """Generate prose, appending a made-up insult when the seed is a multiple of five."""
    return generate_prose(seed, 80) + (" you GRÜMBLEFOOT" if seed % 5 == 0 else "")


@pytest.fixture(scope="module")
def model(frame):
    docs_df = frame(
        TEXTS_SCHEMA,
        *[(n, generate_synthetic_text(n)) for n in range(200)],
        (200, None),
        (None, "x"),
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_labels = [(0, 0), (1, 0), (2, None), (200, 0), (None, 1), (999, 1)]
    return ToxicityModel.fit(
        docs_df, frame(LABELS_SCHEMA, *labels, *edge_case_labels), max_examples=150
    )


def test_counts_character_ngrams_within_word_boundaries():
    texts = ["Añb añb  CDEFG", "", "a", "😀😀😀😀😀"] * 300
    doc_indices, _, ngram_counts = toxicity._hash_ngrams(pa.array(texts), (3, 5))
    padded_words = [
        [f" {word} " for word in reference_words(text.lower())] for text in texts
    ]
    expected = [
        Counter(
            w[n : n + k] for w in words for k in (3, 5) for n in range(len(w) - k + 1)
        )
        for words in padded_words
    ]
    for doc_index, expected_counts in enumerate(expected):
        assert sorted(ngram_counts[doc_indices == doc_index]) == sorted(
            expected_counts.values()
        )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(30_000, 3))
    labels = rng.random(30_000) < sigmoid(features @ true_weights)
    weights = fit_logistic(*features.nonzero(), features.ravel(), labels, np.ones(3))
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_unseen_texts(frame, model):
    scored_df = model.score(
        frame(
            TEXTS_SCHEMA,
            *[(n, generate_synthetic_text(n).lower()) for n in range(500, 560)],
        )
    )
    assert all(
        (row.toxicity >= 0.3) == (row.doc_id % 5 == 0) for row in scored_df.collect()
    )
    assert "Exchange" not in final_plan(scored_df)


def test_repeated_insult_increases_score(model):
    texts = [
        generate_synthetic_text(501) + " grümblefoot" * repetitions
        for repetitions in (1, 4)
    ]
    single_score, repeated_score = model.of_texts(pa.array(texts)).to_pylist()
    assert single_score < repeated_score


def test_edge_case_documents(odd_docs, model):
    rows = model.score(odd_docs, "size").collect()
    assert all(0 <= row["size"] <= 1 for row in rows)
    assert len({row["size"] for row in rows if not reference_words(row.text)}) == 1
    labels_df = odd_docs.select("doc_id", F.lit(0).alias("toxic"))
    assert (
        ToxicityModel.fit(odd_docs, labels_df)
        .score(odd_docs)
        .filter("toxicity > 0.3")
        .isEmpty()
    )


def test_empty_training_set_gives_neutral_score(frame):
    model = ToxicityModel.fit(frame(TEXTS_SCHEMA), frame(LABELS_SCHEMA))
    assert model.score(frame(TEXTS_SCHEMA)).collect() == []
    assert model.score(frame(TEXTS_SCHEMA, (1, "anything"))).first().toxicity == 0.5


def test_precision_and_recall_on_held_out_labels(spark):
    input_dir = data_dir("sf0.1")
    scored_df = jobs.toxicity_scores(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion_matrix = as_multiset(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
