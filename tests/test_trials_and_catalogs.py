"""Tests for cross-schema trial builds and catalogs, and for grouped pandas transforms."""

from unittest.mock import patch

import pytest

from tablewright import (
    BuildFailed,
    ConfigError,
    Ephemeral,
    Model,
    Project,
    View,
    Warehouse,
    build,
    try_changes,
)
from tablewright.jobs.projects.shop import build_shop_from_csv
from tablewright.operators.python_steps import map_groups
from tablewright.plans.catalog import catalog, catalog_of_schemas
from tablewright.session import checkpoint
from tests.support import INJECTED_FAULT_MESSAGE, as_multiset, final_plan, settings

# With AQE enabled, each subquery appears twice in the printed plan.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def test_trial_rebuilds_only_changed_and_downstream_models(warehouse):
    project = Project(
        [
            Model("numbers", "SELECT id FROM range(6)"),
            Model("chosen", "SELECT * FROM {numbers} WHERE id < 4", Ephemeral()),
            Model("shown", "SELECT * FROM {chosen}", View()),
            Model("total", "SELECT sum(id) AS total FROM {shown}"),
            Model("unrelated", "SELECT * FROM {numbers}"),
        ]
    )
    build(project, warehouse).raise_on_failure()
    changed_models = [
        Model(
            "chosen",
            "SELECT *, nullif(id, 3) AS more FROM {numbers} WHERE id > 2",
            Ephemeral(),
        ),
        Model("added", "SELECT * FROM {numbers}"),
    ]
    trial_warehouse = warehouse.sibling("trial")
    assert as_multiset(
        try_changes(project, changed_models, warehouse, trial_warehouse)
    ) == as_multiset(
        [("shown", 4, 3, 3, 2), ("total", 1, 1, 1, 1), ("added", 0, 6, 0, 6)]
    )
    assert trial_warehouse.names() == ["added", "shown", "total"]
    assert as_multiset(warehouse["total"].read()) == as_multiset([(6,)])
    with pytest.raises(ConfigError, match="schema of its own"):
        try_changes(project, changed_models, warehouse, warehouse)


def test_catalog_distinguishes_schemas_and_skips_missing_ones(spark, warehouse, frame):
    other_warehouse = warehouse.sibling("other")
    missing_warehouse = Warehouse(spark, "never_created")
    assert catalog_of_schemas([warehouse, missing_warehouse]).collect() == []
    warehouse["pets"].store(frame("id int", (1,), (None,)))
    other_warehouse["pets"].store(frame("name string"))
    catalog_df = catalog_of_schemas([warehouse, other_warehouse, missing_warehouse])
    assert as_multiset(
        catalog_df.select("table_schema", "column_name", "row_count", "null_count")
    ) == as_multiset(
        [(warehouse.schema, "id", 2, 1), (other_warehouse.schema, "name", 0, 0)]
    )


def test_table_and_projection_view_are_cataloged_in_one_scan(spark, warehouse, frame):
    pets = warehouse["pets"]
    pets.store(frame("id int", (1,), (1,), (2,), (None,)))
    warehouse["masked"].store_view(f"SELECT nullif(id, 1) AS code FROM {pets.sql_name}")
    warehouse["few"].store_view(f"SELECT id FROM {pets.sql_name} WHERE id > 1")
    counts_df = catalog(warehouse).select("table_name", "row_count", "null_count")
    assert as_multiset(counts_df) == as_multiset(
        [("pets", 4, 1), ("masked", 4, 3), ("few", 1, 0)]
    )
    with settings(spark, AQE_DISABLED_CONF):
        assert final_plan(catalog(warehouse, ["pets", "masked"])).count("FileScan") == 1


def test_shop_catalog_and_totals_use_one_scan_per_table(spark, warehouse, tmp_path):
    # These CSV exports are synthetic test data.
    csv_exports = {
        "raw_customers": "id,first_name,last_name\n",
        "raw_orders": "id,user_id,order_date,status\n1,7,,placed\n1,7,,placed\n,,,\n",
        "raw_payments": "id,order_id,payment_method,amount\n1,1,coupon,250\n2,,,50\n2,1,,\n",
    }
    for name, text in csv_exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with patch(
        "tablewright.plans.catalog.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        report_df = build_shop_from_csv(warehouse, str(tmp_path))
    assert as_multiset(report_df) == as_multiset(
        [
            ("raw_customers", "table", 0, None),
            ("stg_customers", "view", 0, None),
            ("raw_orders", "table", 3, None),
            ("stg_orders", "view", 3, None),
            ("raw_payments", "table", 3, 3.0),
            ("stg_payments", "view", 3, 3.0),
            ("orders", "table", 3, 5.0),
            ("customers", "table", 0, None),
        ]
    )
    relation_names = [row.relation_name for row in report_df.collect()]
    assert as_multiset(warehouse["column_catalog"].read()) == as_multiset(
        catalog(warehouse, relation_names)
    )
    assert "FileScan" not in final_plan(report_df)
    with settings(spark, AQE_DISABLED_CONF):
        assert (
            final_plan(checkpoint_spy.call_args.args[0].select("*")).count("FileScan")
            == 5
        )


def test_map_groups_allows_any_output_row_count_and_failure_preserves_table(
    warehouse, frame
):
    source_df = frame(
        "shop bigint, times int", (2**62 + 1, 2), (None, 1), (None, 1), (3, 0)
    )

    def build_model(transform):
        model = Model(
            "repeated", lambda: map_groups(source_df, "shop", transform, "times int")
        )
        build(Project([model]), warehouse).raise_on_failure()

    def fail(_):
        raise ValueError(INJECTED_FAULT_MESSAGE)

    build_model(lambda group: group.loc[group.index.repeat(group["times"])])
    with pytest.raises(BuildFailed):
        build_model(fail)
    assert as_multiset(warehouse["repeated"].read()) == {
        (2**62 + 1, 2): 2,
        (None, 1): 2,
    }
