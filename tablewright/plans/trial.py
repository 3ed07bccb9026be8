"""Build changed models in a trial schema and compare them with the live ones before release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.operators.diff import count_differences
from tablewright.operators.rows import union_with_label
from tablewright.plans.build import build
from tablewright.plans.project import Model, Project
from tablewright.warehouse import Warehouse


def try_changes(
    project: Project, changed_models: Sequence[Model], live: Warehouse, trial: Warehouse
) -> DataFrame:
    """Build changed models and their dependents in ``trial``, reading the rest from ``live``.

    Compares each rebuilt relation with the live one as a multiset of rows and returns
    relation_name, live_rows, trial_rows, only_in_live and only_in_trial. A column missing from one
    side is treated as null there, and a new relation is treated as empty in ``live``.
    """
    if trial.schema.lower() == live.schema.lower():
        raise ConfigError("a trial needs a schema of its own")
    nodes = {**project.nodes, **{model.name: model for model in changed_models}}
    trial_project = Project(nodes.values(), project.checks, project.variables)
    selectors = [f"{model.name}+" for model in changed_models]
    result = build(
        trial_project, trial, select=selectors, full_refresh=True, defer_to=live
    )
    names = result.raise_on_failure().outcomes
    if not names:
        raise ConfigError("the change reaches nothing that is stored")
    return union_with_label(
        "relation_name", {name: _compare_with_live(live, trial, name) for name in names}
    )


def _compare_with_live(live: Warehouse, trial: Warehouse, name: str) -> DataFrame:
    trial_df = trial[name].read()
    live_df = live[name].read() if live[name].describe() else trial_df.limit(0)
    live_df = live_df.unionByName(trial_df.limit(0), allowMissingColumns=True)
    trial_df = live_df.limit(0).unionByName(trial_df, allowMissingColumns=True)
    return (
        count_differences(live_df, trial_df)
        .withColumn("trial_rows", trial_df.agg(F.count("*")).scalar())
        .selectExpr(
            "trial_rows + row_count_difference AS live_rows",
            "trial_rows",
            "only_in_left AS only_in_live",
            "only_in_right AS only_in_trial",
        )
    )
