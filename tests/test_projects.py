"""Tests for declaring and building projects in Python, from a directory and through the CLI."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright import (
    BuildFailed,
    ConfigError,
    Ephemeral,
    Incremental,
    Macro,
    Model,
    NotNull,
    Project,
    Snapshot,
    Source,
    Unique,
    View,
    Warehouse,
    build,
    load_project,
    monthly,
)
from tablewright.cli import main
from tablewright.jobs.projects.shop import order_mart
from tests.support import INJECTED_FAULT_MESSAGE, assert_matches_sql, as_multiset

CHAIN = Project(
    [
        Model("base", "SELECT 1 AS id", tags=["daily"]),
        Model("middle", "SELECT * FROM {base}", Ephemeral()),
        Model("top", "SELECT * FROM {middle}"),
        Model("apart", "SELECT 2 AS id"),
    ]
)


def statuses(result):
    return {name: outcome.status for name, outcome in result.outcomes.items()}


@pytest.mark.parametrize(
    ("selector", "names"),
    [
        ("middle", {"middle"}),
        ("middle+", {"middle", "top"}),
        ("+middle", {"base", "middle"}),
        ("tag:daily+", {"base", "middle", "top"}),
    ],
)
def test_selectors_follow_dependencies(selector, names):
    assert CHAIN.select([selector]) == names


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Project([Model("a", "SELECT * FROM {b}")]), "does not declare"),
        (lambda: Project([], [Unique("a", "id")]), "does not declare"),
        (
            lambda: Project([Model("a", lambda b: b), Model("b", "TABLE {a}")]),
            "read each other",
        ),
        (
            lambda: Project([Model("a", "SELECT 1"), Source("a", "/data")]),
            "already taken",
        ),
        (lambda: Model("a", lambda: None, View()), "view cannot hold"),
        (lambda: Source("a"), "exactly one"),
        (lambda: CHAIN.select(["bottom"]), "nothing in the project"),
    ],
)
def test_invalid_project_raises_config_error_before_build(declare, complaint):
    with pytest.raises(ConfigError, match=complaint):
        declare()


def test_braces_in_literals_and_comments_are_not_interpolated(spark, warehouse):
    query = (
        "SELECT '{a}' AS `{b}`, :word AS word, id /* {c} */ FROM {inner_step} -- {d}"
    )
    nodes = [Model("inner_step", "SELECT 1 AS id;\n", Ephemeral())]
    nodes += [Model("as_table", query), Model("as_view", query, View())]
    result = build(
        Project(nodes, variables={"word": "o'clock"}), warehouse
    ).raise_on_failure()
    for name in ("as_table", "as_view"):
        assert as_multiset(result.read(name)) == as_multiset([("{a}", "o'clock", 1)])
    assert warehouse.all_names() == ["as_table", "as_view"]
    assert not any(table.isTemporary for table in spark.catalog.listTables())


def test_macros_support_arguments_nested_calls_and_model_references(warehouse):
    nodes = [
        Model(
            "prices",
            "SELECT * FROM VALUES (150, 'a'), (900, 'o''clock') AS t(cents, word)",
        ),
        Macro("units", "(cents INT) RETURNS DOUBLE RETURN cents / 100"),
        Macro(
            "priced",
            "(wanted STRING) RETURNS TABLE "
            "RETURN SELECT {units}(cents) AS price FROM {prices} WHERE word = wanted",
        ),
        Model("as_view", "SELECT {units}(cents) AS price FROM {prices}", View()),
        Model("as_table", "SELECT * FROM {priced}(:word)"),
    ]
    result = build(
        Project(nodes, variables={"word": "o'clock"}), warehouse
    ).raise_on_failure()
    assert as_multiset(result.read("as_view")) == as_multiset([(1.5,), (9.0,)])
    assert as_multiset(result.read("as_table")) == as_multiset([(9.0,)])


def test_sql_model_can_call_digest_without_setup(spark, warehouse):
    project = Project([Model("hashed", "SELECT digest('sha1', 'é') AS value")])
    result = build(
        project, Warehouse(spark.newSession(), warehouse.schema)
    ).raise_on_failure()
    assert result.read("hashed").first().value == hashlib.sha1("é".encode()).hexdigest()


def test_model_failure_skips_only_downstream_nodes(warehouse):
    def failing_model(spark):
        raise RuntimeError(INJECTED_FAULT_MESSAGE)

    build(CHAIN, warehouse)
    other_nodes = [node for name, node in CHAIN.nodes.items() if name != "base"]
    project = Project(
        [Model("base", failing_model), *other_nodes],
        [Unique("top", "id"), Unique("apart", "id")],
    )
    result = build(project, warehouse, threads=1)
    assert statuses(result) == {"base": "failed", "top": "skipped", "apart": "built"}
    assert as_multiset(result.read("base")) == as_multiset([(1,)])
    assert as_multiset(
        result.check_results.select("model_name", "verdict")
    ) == as_multiset([("apart", "pass")])
    with pytest.raises(BuildFailed, match="base"):
        result.raise_on_failure()


def test_unselected_models_are_read_from_warehouse(warehouse):
    warehouse["base"].store_view("SELECT 7 AS id")
    result = build(CHAIN, warehouse, select=["base+"], exclude=["base"])
    assert statuses(result) == {"top": "built"}
    assert as_multiset(result.read("top")) == as_multiset([(7,)])


def test_incremental_models_read_target_table_except_on_full_refresh(warehouse, frame):
    def select_new_rows(feed, this):
        return feed if this is None else feed.join(this, "id", "left_anti")

    def run_build(run_at, *ids, **options):
        nodes = [
            Source(
                "feed",
                rows=frame("id int", *zip(ids)).withColumn(
                    "day", F.lit(date(2024, 1, 1))
                ),
            ),
            Model(
                "in_python", select_new_rows, Incremental(partition_by=monthly("day"))
            ),
            Model(
                "in_sql",
                "TABLE {feed}",
                Incremental(),
                "id > (SELECT max(id) FROM {this})",
            ),
            Model("history", "TABLE {feed}", Snapshot("id", check="all")),
        ]
        result = build(
            Project(nodes), warehouse, run_at=run_at, **options
        ).raise_on_failure()
        return [
            sorted(row.id for row in result.read(node.name).collect())
            for node in nodes[1:]
        ]

    assert run_build("2024-01-01", 2) == [[2], [2], [2]]
    assert run_build("2024-01-02", 1, 2, 3) == [[1, 2, 3], [2, 3], [1, 2, 3]]
    assert run_build(datetime(2024, 1, 3), 0, full_refresh=True) == [
        [0],
        [0],
        [0, 1, 2, 3],
    ]


def test_view_cannot_reference_session_scoped_source(warehouse, frame):
    project = Project(
        [Source("feed", rows=frame("id int")), Model("v", "TABLE {feed}", View())]
    )
    assert "only in this session" in str(build(project, warehouse).outcomes["v"].error)


def test_failed_checks_are_reported_without_rollback(warehouse):
    project = Project([Model("a", "SELECT int(NULL) AS id")], [NotNull("a", "id")])
    report_df = build(project, warehouse).raise_on_failure().report()
    assert as_multiset(report_df) == as_multiset(
        [("a", "table", "built", 1), ("a.id.not_null", "check", "error", 1)]
    )


@pytest.fixture
def folder(tmp_path):
    files = {
        "project.toml": """
            [variables]
            least = 1
            [models.large]
            materialized = "incremental"
            key = "id"
            partition_by = { ranges = "id", width = 10 }
            checks = [{ kind = "unique", column = "id" }]
            [models.retired]
            enabled = false
        """,
        "seeds/sizes.csv": "id,size\n1,5\n2,50\n",
        "models/large.sql": "SELECT * FROM {sizes} WHERE size >= :least",
        "models/retired.sql": "SELECT * FROM {gone}",
        "models/more/doubled.py": "def model(large):\n    return large.union(large)\n",
        "tests/nothing_small.sql": "SELECT * FROM {large} WHERE size < 10",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


def test_cli_runs_build_diff_test_and_catalog_commands(
    spark, warehouse, folder, capsys
):
    project_args = [str(folder), "--schema", warehouse.schema]
    schema = warehouse.schema
    assert main(["build", *project_args, "--var", "least=10"], spark) == 0
    assert as_multiset(warehouse["doubled"].read()) == as_multiset([(2, 50), (2, 50)])
    assert main(["diff", f"{schema}.large", f"{schema}.sizes"], spark) == 1
    assert (
        main(["build", *project_args, "--select", "large", "--no-checks"], spark) == 0
    )
    assert main(["diff", f"{schema}.large", f"{schema}.sizes"], spark) == 0
    capsys.readouterr()
    assert main(["test", *project_args], spark) == 1
    assert "nothing_small.singular check error 1" in " ".join(
        capsys.readouterr().out.split()
    )
    assert main(["catalog", schema], spark) == 0
    assert "sizes table size 2 int 2 2 0 2" in " ".join(capsys.readouterr().out.split())
    assert main(["build", *project_args, "--select", "nothing"], spark) == 2


def test_cli_lists_and_runs_jobs(spark, warehouse, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert f"order_mart {order_mart.__doc__}" in " ".join(
        capsys.readouterr().out.split()
    )
    output_path = str(tmp_path / "mart")
    options = ["--schema", warehouse.schema, "--output", output_path]
    assert main(["run", "order_mart", odd_dir, *options], spark) == 0
    assert_matches_sql(order_mart, spark.read.parquet(output_path), odd_dir)
    assert "orders" in warehouse.names()
    assert main(["run", "nothing", odd_dir], spark) == 2


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ("[models", "cannot read"),
        ("[model.large]", "unknown section"),
        ("[models.absent]", "models.absent"),
        ("[models.large]\nmaterialized = 'cube'", "cube"),
        ("[models.large]\nunique_key = 'id'", "unique_key"),
    ],
)
def test_invalid_settings_raise_descriptive_config_error(folder, settings, complaint):
    (folder / "project.toml").write_text(settings)
    with pytest.raises(ConfigError, match=complaint):
        load_project(folder)
