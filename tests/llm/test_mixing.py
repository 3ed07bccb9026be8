import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.mixing import mix_sources, plan_mix
from tests.llm.support import edge_case_documents, reference_words
from tests.support import as_multiset, data_dir, final_plan

SOURCED_TEXTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_plan(plan_rows):
    source_sizes = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row["size"]
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / max(source_sizes[source], 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row.copies in (
                (math.floor(sampling_rate), math.ceil(sampling_rate))
                if row["size"]
                else (0,)
            )
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


@pytest.fixture(scope="module")
def docs(frame):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["Zed", "é", "\uffff", "😀", "", None, None, None]
    sizes = [rng.choice([0, 5, 5, n % 97]) for n in range(3000)]
    rows = [(n, "w " * size, rng.choice(sources)) for n, size in enumerate(sizes)]
    return frame(SOURCED_TEXTS_SCHEMA, *rows, (3000, None, "silent"))


def test_each_source_is_within_one_document_of_target(docs):
    plan_df = plan_mix(docs, **jobs.MIX_PARAMS)
    assert_valid_plan(plan_df.collect())
    assert "Python" not in final_plan(plan_df) and "Arrow" not in final_plan(plan_df)


def test_sampling_depends_on_seed_not_partitioning(docs):
    baseline = as_multiset(plan_mix(docs, **jobs.MIX_PARAMS))
    assert baseline == as_multiset(plan_mix(docs.repartition(5), **jobs.MIX_PARAMS))
    assert baseline != as_multiset(plan_mix(docs, **jobs.MIX_PARAMS, seed=1))


def test_named_weights_respect_max_repeats_when_budget_is_unreachable(frame):
    docs_df = frame(
        SOURCED_TEXTS_SCHEMA,
        *[(n, "a b", source) for n, source in enumerate(["x", None, "unnamed"])]
    )
    mixed_df = mix_sources(docs_df, {"x": 1, None: 5}, total=10, max_repeats=3)
    assert as_multiset(mixed_df.select("source")) == {("x",): 3, (None,): 3}


def test_handles_edge_case_documents(odd_docs):
    docs_df = odd_docs.withColumn("source", F.when(F.col("doc_id") > 7, "late"))
    plan_rows = plan_mix(docs_df, **jobs.MIX_PARAMS).collect()
    mixed_df = mix_sources(docs_df, **jobs.MIX_PARAMS)
    assert_valid_plan(plan_rows)
    expected_sizes = [
        (doc_id, len(reference_words(text))) for doc_id, text in edge_case_documents()
    ]
    assert as_multiset([(row.doc_id, row["size"]) for row in plan_rows]) == as_multiset(
        expected_sizes
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected_rows = [
        (row.doc_id, row["size"]) for row in plan_rows for _ in range(row.copies)
    ]
    assert as_multiset(
        [(row.doc_id, len(reference_words(row.text))) for row in mixed_df.collect()]
    ) == as_multiset(expected_rows)


def test_handles_empty_input(frame):
    assert mix_sources(frame(SOURCED_TEXTS_SCHEMA), **jobs.MIX_PARAMS).collect() == []


def test_source_mix_job_returns_valid_plan(spark):
    rows = jobs.source_mix(spark, data_dir("sf0.01")).collect()
    assert_valid_plan(rows)
    assert all(row.taken == row["size"] * row.copies for row in rows)
