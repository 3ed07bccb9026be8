from pyspark.sql import functions as F

from tablewright.llm.rows import row_hash, resample_rows
from tests.llm.support import TEXTS_SCHEMA, max_rows_per_task
from tests.support import as_multiset, final_plan, settings


def test_distinguishes_rows_with_same_id_using_one_shuffle_per_side(spark, frame):
    docs_df = frame(TEXTS_SCHEMA, (0, "a"), (None, "a"), (0, "b"), (0, "b"), (0, None))
    copies = F.expr(
        "CASE WHEN doc_id IS NULL THEN 3 WHEN text = 'b' THEN 2 ELSE 0 END AS copies"
    )
    resampled_df = resample_rows(
        docs_df, docs_df.select("doc_id", row_hash(docs_df), copies)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert final_plan(resampled_df).count("Exchange hashpartitioning") == 2
    assert as_multiset(resampled_df) == {(None, "a"): 3, (0, "b"): 4}


def test_large_sampling_plan_in_small_files_is_not_broadcast(spark):
    docs_df = spark.range(100_000).toDF("doc_id")
    resampled_df = resample_rows(
        docs_df, docs_df.select("doc_id", row_hash(docs_df), F.lit(1).alias("copies"))
    )
    assert "BroadcastExchange" not in final_plan(resampled_df)
    assert as_multiset(resampled_df) == as_multiset(docs_df)


def test_copies_of_heavily_duplicated_row_are_spread_across_tasks(spark):
    docs_df = spark.range(150_000).selectExpr(
        "if(id < 3, id, 7) AS doc_id", "map('k', 1) AS tags"
    )
    resampled_df = resample_rows(
        docs_df, docs_df.select("doc_id", row_hash(docs_df), F.lit(2).alias("copies"))
    )
    assert dict(resampled_df.groupBy("doc_id").count().collect()) == {
        0: 2,
        1: 2,
        2: 2,
        7: 299_994,
    }
    assert max_rows_per_task(resampled_df) < 60_000
