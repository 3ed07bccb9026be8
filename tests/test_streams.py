"""Streams give the same tables however their input is cut, ordered and repeated."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablewright import ConfigError
from tablewright.jobs.streams import feeds
from tablewright.sizes import LARGE_TABLE_SETTING
from tablewright.streaming.sinks import (
    AccumulateCounters,
    AppendOnce,
    catch_up,
    start_stream,
)
from tests.support import (
    INJECTED_FAULT_MESSAGE,
    assert_matches_sql,
    as_multiset,
    settings,
)

STREAMED_TABLES = {
    feeds.landed_changes: "order_updates",
    feeds.latest_order_states: "order_updates",
    feeds.daily_change_metrics: "order_updates",
    feeds.observed_contact_history: "user_extracts",
    feeds.payment_fault_counters: "raw_payments",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_survives_shuffled_pieces_and_stops(
    spark, warehouse, odd_dir, tmp_path, monkeypatch, job
):
    def stop_before_the_commit(stream, target, sink):
        def write_then_stop(*micro_batch):
            sink(*micro_batch)
            raise RuntimeError(INJECTED_FAULT_MESSAGE)

        catch_up(stream, target, write_then_stop)

    table = pq.read_table(f"{odd_dir}/{STREAMED_TABLES[job]}.parquet")
    order = random.Random(0).sample(range(len(table)), len(table))
    inbox = tmp_path / f"{STREAMED_TABLES[job]}.parquet"
    inbox.mkdir()
    pq.write_table(
        pq.read_table(f"{odd_dir}/raw_orders.parquet"), tmp_path / "raw_orders.parquet"
    )

    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        for piece in range(3):
            pq.write_table(
                table.take(order[piece::3]), inbox / f"piece_{piece}.parquet"
            )
            if piece == 1:
                with monkeypatch.context() as patched, pytest.raises(
                    Exception, match=INJECTED_FAULT_MESSAGE
                ):
                    patched.setattr(feeds, "catch_up", stop_before_the_commit)
                    job(spark, str(tmp_path), warehouse)
            else:
                result = job(spark, str(tmp_path), warehouse)
                assert_matches_sql(job, result, str(tmp_path))
    assert_matches_sql(job, result, odd_dir)


def test_changes_without_an_id_are_kept_once(spark, warehouse, odd_dir):
    feeds.latest_order_states(spark, odd_dir, warehouse)
    set_aside = warehouse["latest_order_states_set_aside"].read()
    changes = spark.read.parquet(f"{odd_dir}/order_updates.parquet")
    without_id = changes.filter("id IS NULL").select(set_aside.columns).distinct()
    assert as_multiset(set_aside) == as_multiset(without_id) != as_multiset([])


def test_a_stream_without_files_gives_an_empty_table(spark, warehouse, tmp_path):
    stream = spark.readStream.schema("id int").parquet(str(tmp_path))
    assert catch_up(stream, warehouse["landed"], AppendOnce("id")).collect() == []
    assert (
        Path(urlparse(warehouse.location()).path) / "_checkpoints" / "landed"
    ).is_dir()


def test_a_running_stream_takes_files_as_they_arrive(spark, warehouse, frame, tmp_path):
    table = warehouse["landed"]
    stream = spark.readStream.schema("id int").parquet(str(tmp_path))
    query = start_stream(stream, table, AppendOnce("id"), every="100 milliseconds")
    try:
        for ids in [(1, 2), (2, 3)]:
            frame("id int", *zip(ids)).write.mode("append").parquet(str(tmp_path))
            query.processAllAvailable()
    finally:
        query.stop()
    assert as_multiset(catch_up(stream, table, AppendOnce("id"))) == as_multiset(
        [(1,), (2,), (3,)]
    )


def test_counters_refuse_a_stream_that_starts_over(warehouse, frame):
    sink = AccumulateCounters("id", lambda rows: rows.groupBy("id").count())
    sink(warehouse["counters"], frame("id int", (1,)), 5)
    with pytest.raises(ConfigError, match="ahead"):
        sink(warehouse["counters"], frame("id int", (1,)), 0)
