"""Projects built on the user account table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.materializations.incremental import Incremental
from tablewright.operators.checks import NotNull, Unique
from tablewright.operators.rows import union_with_label
from tablewright.plans import Ephemeral, Model, Project, Source, Table, View, build
from tablewright.sources.batches import Batch, pending_batches
from tablewright.sources.tables import read_table, table_path
from tablewright.warehouse import Warehouse

MATERIALIZATIONS = {
    "table": Table(),
    "view": View(),
    "ephemeral": Ephemeral(),
    "incremental": Incremental(high_water_mark="id"),
}


def gender_counts_by_materialization(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each user extract into four materializations and log the gender counts of each.

    The log shows how far the incremental copy, which only appends IDs above its high-water mark,
    drifts from the three that are fully refreshed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    log_table = warehouse["summary_log"]
    extracts = read_table(spark, data_dir, "user_extracts")
    for extract in pending_batches(extracts, "extracted_at", log_table):
        build(_create_materialization_project(extract), warehouse).raise_on_failure()
        log_table.set_properties(extract.progress)
    return log_table.read()


def gender_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and test the pipeline that aggregates live accounts into counts by gender."""
    project = Project(
        [
            Source("raw_users", table_path(data_dir, "raw_users")),
            Model("base_users", "SELECT * FROM {raw_users}", Ephemeral()),
            Model("emails", "SELECT DISTINCT email FROM {base_users}", Ephemeral()),
            Model("users", "SELECT * FROM {base_users}", Table()),
            Model("emails_alt", "SELECT DISTINCT email FROM {users}", View()),
            Model("users_rollup", _build_gender_count_sql("users"), View()),
            Model("users_rollup_dependency", "SELECT * FROM {users_rollup}", Table()),
        ],
        [
            Unique("users", "id"),
            Unique("users_rollup", "gender"),
            NotNull("emails", "email", severity="warn"),
        ],
    )
    build_result = build(
        project, warehouse or Warehouse.scratch(spark)
    ).raise_on_failure()
    return build_result.read("users_rollup_dependency")


def _build_gender_count_sql(model: str) -> str:
    return f"SELECT gender, count(*) AS ct FROM {{{model}}} GROUP BY gender"


def _create_materialization_project(extract: Batch) -> Project:
    def summary_log(
        table_summary: DataFrame,
        view_summary: DataFrame,
        ephemeral_summary: DataFrame,
        incremental_summary: DataFrame,
    ) -> DataFrame:
        summaries = (
            table_summary,
            view_summary,
            ephemeral_summary,
            incremental_summary,
        )
        combined_df = union_with_label(
            "materialization", dict(zip(MATERIALIZATIONS, summaries, strict=True))
        )
        return combined_df.select(extract.value.alias("extracted_at"), "*")

    nodes = [
        Source("extract", rows=extract.rows.drop("extracted_at")),
        Model("users", "SELECT * FROM {extract}", Table()),
        Model("summary_log", summary_log, Incremental(high_water_mark="extracted_at")),
    ]
    for name, materialization in MATERIALIZATIONS.items():
        summary_materialization = (
            materialization if isinstance(materialization, View) else Table()
        )
        nodes.append(Model(f"{name}_copy", "SELECT * FROM {users}", materialization))
        nodes.append(
            Model(
                f"{name}_summary",
                _build_gender_count_sql(f"{name}_copy"),
                summary_materialization,
            )
        )
    return Project(nodes)
