"""Tests for job results that cannot be expressed in SQL and for warehouse side effects."""

import hashlib
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.jobs.history import snapshots
from tablewright.jobs.loads import seeds, tables
from tablewright.jobs.models import metrics, python, relational, staging
from tablewright.jobs.projects import custom, shop, users
from tablewright.jobs.projects.shop_models import RAW_TABLES
from tablewright.jobs.quality import audits
from tablewright.sources.csv import write_csv
from tablewright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    as_multiset,
    data_dir,
    connect_duckdb,
    schema_string,
)


@pytest.fixture(params=["shop tables", "odd rows"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir("sf0.01")


def records(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def get_relation_kinds(warehouse):
    return {name: warehouse[name].describe().kind for name in warehouse.all_names()}


def log_loss(labels, probs):
    return -np.mean(np.log(np.where(labels == 1, probs, 1 - probs)))


def best_logistic_loss(features, labels):
    """Return the minimum logistic loss, using full-batch Newton's method with step halving."""
    design = np.column_stack(
        [np.ones(len(labels)), features / np.abs(features).max(axis=0)]
    )

    def loss(weights):
        return np.mean(np.logaddexp(0, design @ weights) - labels * (design @ weights))

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        step = np.linalg.pinv(hessian, rcond=1e-30) @ design.T @ (labels - probs)
        weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
    return loss(weights)


def test_tokens_join_payload_and_receipt_one_to_one(spark, warehouse, folder):
    matched_df = tables.tokenized_changes(spark, folder, warehouse)
    changes_df = read_table(spark, folder, "order_updates").select(
        matched_df.columns[1:]
    )
    assert as_multiset(matched_df.drop("token")) == as_multiset(changes_df)
    assert matched_df.agg(F.count_distinct("token")).first()[0] == changes_df.count()
    assert warehouse.all_names() == ["change_payload", "change_receipt"]


def test_email_digests_match_hashlib(spark, folder):
    expected = [
        (
            user["id"],
            algorithm,
            (
                email
                if email is None
                else hashlib.new(algorithm, email.encode()).hexdigest()
            ),
        )
        for user in records(folder, "raw_users")
        for email in [user["email"]]
        for algorithm in ("md5", "sha1", "sha256", "sha3_256")
    ]
    assert as_multiset(staging.email_digests(spark, folder)) == as_multiset(expected)


def test_all_accounts_share_one_run_timestamp(spark, folder):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    rows = staging.accounts_stamped_now(spark, folder).collect()
    (checked_at,) = {row.checked_at for row in rows}
    assert started_at <= checked_at <= datetime.now(UTC).replace(tzinfo=None)
    assert as_multiset(rows) == as_multiset(
        [
            (
                u["id"],
                u["updated_at"],
                u["updated_at"] and u["updated_at"] > checked_at,
                checked_at,
            )
            for u in records(folder, "raw_users")
        ]
    )


def test_distinct_estimates_are_close_to_exact_counts(spark, folder):
    rows_by_table = {name: records(folder, name) for name in audits.LARGE_TABLES}
    estimates = audits.distinct_value_estimates(spark, folder).collect()
    assert len(estimates) == sum(len(rows[0]) for rows in rows_by_table.values())
    for table, column, value_count, estimate in estimates:
        values = [
            row[column] for row in rows_by_table[table] if row[column] is not None
        ]
        assert 0 <= estimate <= value_count == len(values)
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approximate_percentiles_are_within_rank_tolerance(spark, folder):
    amounts_by_method = defaultdict(list)
    for payment in records(folder, "raw_payments"):
        if payment["amount"] is not None:
            amounts_by_method[payment["payment_method"]].append(payment["amount"])
    estimates = metrics.payment_percentiles(spark, folder).collect()
    assert {row.payment_method: row.amount_count for row in estimates} == {
        method: len(amounts) for method, amounts in amounts_by_method.items()
    }
    for row in estimates:
        ranked = list(enumerate(sorted(amounts_by_method[row.payment_method]), start=1))
        for name, quantile in metrics.PERCENTILES.items():
            tolerance = 0.002 * len(ranked) + 1
            assert row[name] in {
                amount
                for rank, amount in ranked
                if abs(rank - quantile * len(ranked)) <= tolerance
            }


def test_return_risk_log_loss_is_close_to_logistic_optimum(spark, folder):
    scores_df = python.return_risk_scores(spark, folder)
    assert as_multiset(scores_df.select("id")) == as_multiset(
        [(order["id"],) for order in records(folder, "raw_orders")]
    )
    scores = scores_df.drop("id").toArrow().to_pandas()
    assert scores.risk.between(0, 1).all()
    assert (scores.groupby(list(python.RISK_FEATURES)).risk.nunique() == 1).all()
    labeled = scores.dropna()
    features = labeled[list(python.RISK_FEATURES)].to_numpy(float)
    labels = labeled.label.to_numpy()
    assert (
        log_loss(labels, labeled.risk) <= best_logistic_loss(features, labels) + 0.003
    )


def test_return_risk_beats_base_rate_on_held_out_orders(spark):
    orders_df = python.order_features(
        read_table(spark, data_dir("sf0.01"), "raw_orders")
    )
    train_df, test_df = orders_df.where("label IS NOT NULL").randomSplit(
        [0.7, 0.3], seed=1
    )
    scores = (
        python.return_risk(test_df, python.order_segments(train_df))
        .toArrow()
        .to_pandas()
    )
    assert (
        log_loss(scores.label, scores.risk)
        < log_loss(scores.label, scores.label.mean()) - 0.005
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_return_risk_handles_single_class_or_unlabeled_data(frame, label):
    orders_df = frame(
        "item_total int, has_coupon boolean, is_online boolean, label int",
        (1, True, True, label),
    )
    assert (
        0
        < python.return_risk(orders_df, python.order_segments(orders_df)).first().risk
        < 1
    )


def test_empty_preview_preserves_schema(spark, odd_dir):
    preview_df = relational.largest_payments(spark, odd_dir, limit=0)
    assert preview_df.collect() == []
    assert preview_df.schema == read_table(spark, odd_dir, "raw_payments").schema


def test_shop_is_built_tested_and_cataloged_from_csv(
    spark, warehouse, odd_dir, tmp_path
):
    for name, column_types in RAW_TABLES.items():
        write_csv(
            read_table(spark, odd_dir, name).select(*column_types),
            f"{tmp_path}/{name}.csv",
        )
    totals = shop.build_shop_from_csv(warehouse, str(tmp_path)).collect()
    built_kinds = {row.relation_name: row.kind for row in totals}
    assert sorted(built_kinds.values()) == ["table"] * 5 + ["view"] * 3
    assert get_relation_kinds(warehouse) == {
        **built_kinds,
        "check_results": "table",
        "column_catalog": "table",
    }
    assert warehouse["check_results"].read().count() == 20
    catalog_df = (
        warehouse["column_catalog"].read().select("table_name", "row_count").distinct()
    )
    assert as_multiset(catalog_df) == as_multiset(
        [(row.relation_name, row.row_count) for row in totals]
    )
    assert as_multiset(
        shop.build_shop_from_csv(warehouse, str(tmp_path))
    ) == as_multiset(totals)


def test_reporting_pipeline_does_not_materialize_ephemeral_models(
    spark, warehouse, odd_dir
):
    assert_matches_sql(
        users.gender_rollup, users.gender_rollup(spark, odd_dir, warehouse), odd_dir
    )
    assert get_relation_kinds(warehouse) == {
        "users": "table",
        "emails_alt": "view",
        "users_rollup": "view",
        "users_rollup_dependency": "table",
        "check_results": "table",
    }
    verdicts_df = warehouse["check_results"].read().select("model_name", "verdict")
    assert dict(verdicts_df.collect()) == {
        "users": "pass",
        "users_rollup": "pass",
        "emails": "warn",
    }


def test_every_csv_line_is_loaded_or_quarantined(spark, warehouse, odd_dir):
    loaded_df = seeds.accounts_table(spark, odd_dir, warehouse)
    lines_by_id = {
        r["line_id"]: r["csv_text"]
        for r in records(odd_dir, "csv_lines")
        if r["file_name"] == "accounts"
    }
    rejects = warehouse["accounts_rejects"].read().collect()
    assert loaded_df.count() + len(rejects) == len(lines_by_id)
    assert all(lines_by_id[reject.line_id] == reject.raw_text for reject in rejects)
    assert schema_string(warehouse["accounts"].read()) == (
        "Account_Id bigint, branch code string, Seats bigint, rate decimal(28,6), Opened date, "
        "is_active boolean, flag boolean, fiscal_year string, quota string, "
        "last_seen timestamp_ntz, spare string"
    )


def test_orders_with_null_key_or_timestamp_are_quarantined(spark, warehouse, odd_dir):
    snapshots.order_status_history(spark, odd_dir, warehouse)
    rows = records(odd_dir, "raw_orders") + records(odd_dir, "order_updates")
    assert as_multiset(warehouse["order_status_set_aside"].read()) == as_multiset(
        [
            (r["id"], r["status"], r["updated_at"], r.get("batch_no"))
            for r in rows
            if None in (r["id"], r["updated_at"])
        ]
    )


def test_example_project_supports_full_and_partial_builds(spark, warehouse):
    input_dir = data_dir("sf0.001")
    report = custom.project_folder_report(spark, input_dir, warehouse).collect()
    assert {row.kind for row in report} == {
        "seed",
        "table",
        "view",
        "incremental",
        "snapshot",
        "check",
    }
    assert {row.status for row in report} == {"built", "pass", "warn"}
    with connect_duckdb(input_dir) as connection:
        ((customer_count,),) = connection.sql(
            "SELECT count(DISTINCT id) FROM raw_customers"
        ).fetchall()
    partial_df = custom.project_folder_report(
        spark, input_dir, warehouse, select=["members+"]
    )
    assert dict(
        partial_df.where("kind != 'check'").select("step", "row_count").collect()
    ) == {
        "members": customer_count,
        "tier_history": customer_count,
        "tier_sizes": 3,
    }
