from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.quality import (
    LabelModel,
    score_quality,
    filter_by_quality,
    measure,
)
from tablewright.sources.tables import read_table
from tests.llm.support import (
    TEXTS_SCHEMA,
    edge_case_documents,
    generate_prose,
    reference_words,
)
from tests.support import as_multiset, data_dir, final_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(["a ", "é ", "#", "\n", "\r", "😀"])), min_size=1)
)
def test_counts_match_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = [
        tuple(row[name] for name in COUNT_COLUMNS)
        for row in measure(pa.array(texts)).to_pylist()
    ]
    assert actual == [reference_counts(text) for text in texts]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.9, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_rejects_low_quality_text_but_tolerates_one_negative_vote(frame):
    clean_texts = [generate_prose(n, 200) for n in range(60)]
    # Synthetic low-quality documents.
    symbol_texts = [
        text.replace(" ", separator)
        for text in clean_texts[:6]
        for separator in ("### ", "|||| ")
    ]
    uppercase_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:4]]
    texts = [clean_texts[0].upper(), *clean_texts, *symbol_texts, *uppercase_texts]
    rows = (
        score_quality(frame(TEXTS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].votes.count(-1) == 1 and not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 61 + [False] * 16


def test_filter_keeps_all_clean_documents(frame):
    filtered_df = filter_by_quality(
        frame(TEXTS_SCHEMA, *[(n, generate_prose(n, 50 + n)) for n in range(300)])
    )
    assert filtered_df.count() == 300 and "Exchange" not in final_plan(filtered_df)


def test_edge_case_documents(odd_docs):
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in edge_case_documents()
    ]
    assert as_multiset(
        score_quality(odd_docs).select("doc_id", *COUNT_COLUMNS)
    ) == as_multiset(expected)
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [7, 10, 10, 10, None, -(2**63), 2**63 - 2]
    )


def test_empty_input(frame):
    assert score_quality(frame(TEXTS_SCHEMA)).collect() == []


def test_quality_report_agrees_with_held_out_labels(spark):
    input_dir = data_dir("sf0.1")
    labels_df = read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    verdicts_df = (
        jobs.quality_verdicts(spark, input_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = as_multiset(verdicts_df.select("good", "kept"))
    assert confusion_matrix[True, False] <= 0.002 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
