"""Tests that tables and views stay consistent across rebuilds, failed writes and crashes."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright import ConfigError, Warehouse, monthly, ranges
from tablewright.sizes import is_large
from tests.support import (
    INJECTED_FAULT_MESSAGE,
    as_multiset,
    with_failing_column,
    crash_at_every_step,
)

DATED_SCHEMA = "id int, day date"
SIX_MONTH_ROWS = [(month, date(2024, month, 1)) for month in range(1, 7)] + [(7, None)]


@pytest.mark.parametrize(
    "layout", [(), monthly("day"), ranges("id", 2)], ids=["whole", "month", "id"]
)
def test_table_can_be_rebuilt_from_its_own_rows(warehouse, frame, layout):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), layout)
    assert as_multiset(
        table.store(table.read().filter("id > 1"), layout)
    ) == as_multiset(SIX_MONTH_ROWS[1:])
    assert warehouse.all_names() == ["events"]


def test_failed_rebuild_preserves_table_and_drops_staging_tables(warehouse, frame):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS))
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        table.store(with_failing_column(table.read(), "id"))
    assert as_multiset(table.read()) == as_multiset(SIX_MONTH_ROWS)
    assert warehouse.all_names() == ["events"]


@pytest.mark.parametrize("layout", [(), monthly("day")], ids=["whole", "partitioned"])
def test_interrupted_rebuild_recovers_to_old_or_new_version(spark, frame, layout):
    def create_table():
        table = Warehouse.scratch(spark)["events"]
        table.store(
            frame(DATED_SCHEMA, *SIX_MONTH_ROWS[:2]), layout, {"edition": "old"}
        )
        return table

    def rebuild(table):
        table.store(
            frame(DATED_SCHEMA, *SIX_MONTH_ROWS[1:3]), layout, {"edition": "new"}
        )

    def recover_and_verify(table):
        rows_before_recovery = as_multiset(table.read())
        version = table.recover().properties["edition"]
        assert as_multiset(table.read()) == as_multiset(
            SIX_MONTH_ROWS[:2] if version == "old" else SIX_MONTH_ROWS[1:3]
        )
        assert as_multiset(table.read()) == rows_before_recovery
        assert table.warehouse.all_names() == ["events"]
        return version

    assert crash_at_every_step(create_table, rebuild, recover_and_verify) == {
        "old",
        "new",
    }


def test_failed_rename_restores_previous_table(spark, warehouse, frame, monkeypatch):
    def fail_on_staging_rename(statement, *args, original_sql=spark.sql):
        if "__tw_build_" in statement and "RENAME TO" in statement:
            raise OSError(INJECTED_FAULT_MESSAGE)
        return original_sql(statement, *args)

    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
    monkeypatch.setitem(vars(spark), "sql", fail_on_staging_rename)
    with pytest.raises(OSError, match=INJECTED_FAULT_MESSAGE):
        table.store(frame(DATED_SCHEMA))
    assert as_multiset(table.read()) == as_multiset(SIX_MONTH_ROWS)
    assert warehouse.all_names() == ["events"]


def test_interrupted_partition_rewrite_is_atomic(spark, frame):
    moved_rows = [(1, date(2024, 2, 9)), (7, date(2025, 1, 1))]

    def create_table():
        table = Warehouse.scratch(spark)["events"]
        table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
        return table

    def move_two_rows(table):
        table.rewrite(
            lambda df: df.filter("id NOT IN (1, 7)").union(
                frame(DATED_SCHEMA, *moved_rows)
            ),
            lambda df: df.filter("id IN (1, 7)"),
            {"moved": "yes"},
        )

    def recover_and_verify(table):
        rows_before_recovery = as_multiset(table.read())
        is_committed = "moved" in table.recover().properties
        assert as_multiset(table.read()) == rows_before_recovery
        assert as_multiset(table.read()) == as_multiset(
            SIX_MONTH_ROWS[1:6] + moved_rows if is_committed else SIX_MONTH_ROWS
        )
        assert table.warehouse.all_names() == ["events"]
        return is_committed

    assert crash_at_every_step(create_table, move_two_rows, recover_and_verify) == {
        False,
        True,
    }


def test_interrupted_multi_file_append_is_atomic(spark, frame):
    def create_table():
        table = Warehouse.scratch(spark)["events"]
        table.store(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0]))
        return table

    def append(table):
        table.append(
            frame(DATED_SCHEMA, *SIX_MONTH_ROWS[1:3]).repartitionByRange(2, "id"),
            {"added": "yes"},
        )

    def recover_and_verify(table):
        rows_before_recovery = as_multiset(table.read())
        is_committed = "added" in table.recover().properties
        assert as_multiset(table.read()) == rows_before_recovery
        assert as_multiset(table.read()) == as_multiset(
            SIX_MONTH_ROWS[: 3 if is_committed else 1]
        )
        assert table.warehouse.all_names() == ["events"]
        return is_committed

    assert crash_at_every_step(create_table, append, recover_and_verify) == {
        False,
        True,
    }


def test_warehouse_path_supports_special_characters(spark, frame, tmp_path):
    table = Warehouse.open(spark, "awkward_place", str(tmp_path / "our tables é"))[
        "events"
    ]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS[:2]), monthly("day"))
    table.append(frame(DATED_SCHEMA, *SIX_MONTH_ROWS[1:3]))
    table.compact()
    assert as_multiset(table.read()) == as_multiset(
        SIX_MONTH_ROWS[:2] + SIX_MONTH_ROWS[1:3]
    )


def test_recovery_preserves_staging_tables_of_other_relations(warehouse, frame):
    other_warehouse = Warehouse(warehouse.spark, warehouse.schema)
    with other_warehouse["events_archive"].staged(
        frame(DATED_SCHEMA, *SIX_MONTH_ROWS)
    ) as staged_df:
        warehouse["events"].store(frame(DATED_SCHEMA))
        assert as_multiset(staged_df) == as_multiset(SIX_MONTH_ROWS)
        assert warehouse.names() == ["events"]


def test_recovery_preserves_user_created_backup(warehouse, frame):
    warehouse["events__backup"].store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS))
    warehouse["events"].store(frame(DATED_SCHEMA))
    assert warehouse.names() == ["events", "events__backup"]


def test_rewrite_preserves_rows_appended_by_another_session(spark, warehouse, frame):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0])).collect()
    other_session_table = Warehouse(spark.newSession(), warehouse.schema)["events"]
    other_session_table.append(other_session_table.read())
    table.compact()
    assert as_multiset(table.read()) == as_multiset([SIX_MONTH_ROWS[0]] * 2)


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, warehouse, frame
):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), "day")
    unaffected_files = {
        path
        for path in table.read().inputFiles()
        if "2024-0" in path and "-06-" not in path
    }
    table.overwrite_partitions(
        frame("day date, id int", (date(2024, 6, 1), 60), (None, 70))
    )
    assert as_multiset(table.read()) == as_multiset(
        [*SIX_MONTH_ROWS[:5], (60, date(2024, 6, 1)), (70, None)]
    )
    assert len(unaffected_files) == 5 and unaffected_files < set(
        table.read().inputFiles()
    )
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_partition_values_allow_special_characters_but_not_empty_strings(
    warehouse, frame
):
    schema = "id int, `the shop` string, till int"
    rows = [
        (1, "a/b='c' %\\", 1),
        (2, None, 1),
        (3, "x", None),
        (4, "x", 2),
        (5, "x", 2),
    ]
    table = warehouse["sales"]
    table.store(frame(schema, *rows), ["the shop", "till"])
    table.rewrite(lambda df: df.filter("id > 2"), lambda df: df.filter("id <= 2"))
    assert as_multiset(table.read()) == as_multiset(rows[2:])
    with pytest.raises(Exception, match="holds empty text"):
        table.append(frame(schema, (6, "", 1)))


@pytest.mark.parametrize("layout", [(), monthly("day")], ids=["whole", "partitioned"])
def test_compaction_merges_files_and_preserves_rows_and_properties(
    warehouse, frame, layout
):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0]), layout)
    table.append(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0]), {"batch": "2"})
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert as_multiset(table.read()) == as_multiset([SIX_MONTH_ROWS[0]] * 2)
    assert table.describe().properties == {"batch": "2"}


def test_file_lookup_has_size_estimate_for_partitioned_table(warehouse, frame):
    def filter_february(stored_df):
        assert not is_large(stored_df)
        return stored_df.filter("id = 2")

    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
    (file,) = table.files_holding(filter_february)
    assert as_multiset(table.read_files([file])) == as_multiset([SIX_MONTH_ROWS[1]])


def test_read_near_prunes_unmatched_partitions(warehouse, frame):
    table = warehouse["events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
    pruned_df = table.read_near(frame("day date", (date(2024, 2, 20),), (None,)))
    assert as_multiset(pruned_df) == as_multiset([SIX_MONTH_ROWS[1], SIX_MONTH_ROWS[6]])
    assert len(pruned_df.inputFiles()) == 2
    assert table.read_near(frame("id int", (1,))).count() == 7
    assert table.read_near(frame("day date")).count() == 0


def test_append_ignores_orphaned_files_from_killed_append(warehouse, frame):
    table = warehouse["events"]
    (file_uri,) = table.store(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0])).inputFiles()
    data_file = Path(urlparse(file_uri).path)
    committed_task_dir = (
        data_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    (committed_task_dir / "part-left-behind.parquet").write_bytes(
        data_file.read_bytes()
    )
    table.append(frame(DATED_SCHEMA, SIX_MONTH_ROWS[1]))
    assert as_multiset(table.read()) == as_multiset(SIX_MONTH_ROWS[:2])


def test_view_reflects_table_appends_and_rebuilds(warehouse, frame):
    table = warehouse["events"]
    view = warehouse["late_events"]
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS[:3]), monthly("day"))
    view.store_view(f"SELECT * FROM {table.sql_rows()} WHERE id > :least", {"least": 2})
    table.append(frame(DATED_SCHEMA, SIX_MONTH_ROWS[3]))
    assert as_multiset(view.read()) == as_multiset(SIX_MONTH_ROWS[2:4])
    table.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
    assert as_multiset(view.read()) == as_multiset(SIX_MONTH_ROWS[2:])


def test_relation_switches_between_view_and_table_unless_query_is_invalid(
    warehouse, frame
):
    relation = warehouse["Model"]
    relation.store_view("SELECT 1 AS id")
    relation.store(frame(DATED_SCHEMA, *SIX_MONTH_ROWS), monthly("day"))
    with pytest.raises(AnalysisException):
        relation.store_view("SELECT * FROM nowhere")
    assert relation.describe().kind == "table" and as_multiset(
        relation.read()
    ) == as_multiset(SIX_MONTH_ROWS)
    relation.store_view("SELECT 2 AS id")
    assert relation.describe().kind == "view" and warehouse.all_names() == ["model"]


def test_staged_rows_are_evaluated_once_and_then_removed(spark, warehouse):
    nondeterministic_df = spark.range(50).select(
        F.expr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    assert as_multiset(nondeterministic_df.select("*")) != as_multiset(
        nondeterministic_df.select("*")
    )
    with warehouse["tokens"].staged(nondeterministic_df) as staged_df:
        assert as_multiset(warehouse["tokens"].store(staged_df)) == as_multiset(
            staged_df
        )
    assert warehouse.all_names() == ["tokens"]


def test_external_files_are_preserved_after_table_is_dropped(
    spark, warehouse, frame, tmp_path
):
    path = str(tmp_path / "events")
    frame(DATED_SCHEMA, *SIX_MONTH_ROWS).write.partitionBy("day").parquet(path)
    warehouse["events"].attach(path)
    assert as_multiset(warehouse["events"].read()) == as_multiset(SIX_MONTH_ROWS)
    with pytest.raises(ConfigError, match="not a stored table"):
        warehouse["events"].append(frame(DATED_SCHEMA, SIX_MONTH_ROWS[0]))
    warehouse["events"].store(frame(DATED_SCHEMA))
    with pytest.raises(ConfigError, match="already the name of a table"):
        warehouse["events"].attach(path)
    warehouse["events"].drop()
    assert as_multiset(spark.read.parquet(path)) == as_multiset(SIX_MONTH_ROWS)


def test_scratch_schemas_have_distinct_locations_under_checkpoint_dir(spark, warehouse):
    assert spark.conf.get("spark.checkpoint.dir") in warehouse.location()
    assert Warehouse.scratch(spark).location() != warehouse.location()


def test_range_partition_count_is_bounded_for_sparse_ids(spark, warehouse):
    hashed_df = spark.range(200).selectExpr("xxhash64(id) AS id")
    assert (
        len(
            warehouse["events"]
            .store(hashed_df, ranges("id", 1000, most=8))
            .inputFiles()
        )
        == 8
    )


def test_compaction_replaces_many_files_at_once(spark, warehouse):
    table = warehouse["events"]
    table.store(spark.range(0, 150, 1, 150))
    table.compact()
    assert len(table.read().inputFiles()) == 1 and as_multiset(
        table.read()
    ) == as_multiset(spark.range(150))


def test_invalid_usage_raises_config_error(warehouse, frame):
    with pytest.raises(ConfigError, match="letters, digits"):
        warehouse["a; DROP TABLE b"]
    with pytest.raises(ConfigError, match="not a stored table"):
        warehouse["missing"].append(frame(DATED_SCHEMA))
    with pytest.raises(ConfigError, match="unknown partition column"):
        warehouse["events"].store(frame(DATED_SCHEMA), monthly("absent"))
