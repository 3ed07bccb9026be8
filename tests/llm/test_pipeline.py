from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.secret_scan import find_secrets
from tablewright.sources.tables import read_table
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents, with_clashing_columns
from tests.support import as_multiset, data_dir


def read_stage_tables(spark, input_dir, output_dir):
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    docs_df = read_table(spark, data_dir("sf0.01"), "documents")
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = read_stage_tables(
        spark, data_dir("sf0.01"), tmp_path
    )
    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert (
        docs_df.count()
        > filtered_df.count()
        > deduped_df.count()
        == deduped_df.select("text").distinct().count()
    )
    assert as_multiset(deduped_df) <= as_multiset(filtered_df) <= as_multiset(docs_df)

    assert not find_secrets(deduped_df).filter("size(secrets) > 0").isEmpty()
    assert (
        find_secrets(redacted_df)
        .filter("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    assert as_multiset(redacted_df.select("doc_id")) == as_multiset(
        deduped_df.select("doc_id")
    )
    assert as_multiset(mixed_df).keys() <= as_multiset(redacted_df).keys() and set(
        as_multiset(mixed_df).values()
    ) == {1, 2}

    tokens = np.frombuffer(b"".join(row.ids for row in packed_df.collect()), "<u4")
    expected = [token for row in mixed_df.collect() for token in plain_ids(row.text)]
    assert Counter(tokens.tolist()) == Counter(expected)


@pytest.mark.parametrize(
    "rows, survivors", [(edge_case_documents(), {7, 10, None, -(2**63)}), ([], set())]
)
def test_handles_edge_case_and_empty_inputs(spark, frame, tmp_path, rows, survivors):
    docs_df = with_clashing_columns(frame(TEXTS_SCHEMA, *rows)).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    *stage_dfs, packed_df = read_stage_tables(spark, tmp_path, tmp_path / "out")
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert as_multiset(packed_df.filter("piece = 0").select("doc_id")) == as_multiset(
        stage_dfs[-1].select("doc_id")
    )
    assert {row.doc_id for row in packed_df.collect()} == survivors
