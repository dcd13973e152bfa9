"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.folders import day
from tests.model.parsing import group_rows
from tests.model.state import ReferenceState
from tidemark.analytics import models, spend
from tidemark.audits.stored import stored_field_profile
from tidemark.resources import ALL_RESOURCES, PO_LINES, VEHICLES
from tidemark.statements import load_statement

LINES = f"({load_statement('current_lines')})"
CURRENT_VEHICLES = f"({load_statement('current_vehicles')})"
IS_TRAINING_LINE = (
    "coalesce(ata_code IS NOT NULL AND repair_date < '2025-03-01', false)"
)


@pytest.fixture(scope="module")
def large_state(samples):
    return ReferenceState(samples / "sf0.1")


@pytest.fixture(params=["large_state", "odd_state"])
def state(request):
    return request.getfixturevalue(request.param)


def test_field_profile(spark, state):
    profile = group_rows(
        collect_rows(stored_field_profile(spark, state.folder)), "table_name", "field"
    )
    assert set(profile) == {
        (r.table, name) for r in ALL_RESOURCES for name in r.columns
    }
    for (table, field), (actual,) in profile.items():
        counts_sql = (
            f"SELECT count(*), count({field}), count(DISTINCT {field}) FROM {table}"
        )
        row_count, non_null_count, distinct_count = state.query(counts_sql)[0].values()
        assert (actual["row_count"], actual["null_count"]) == (
            row_count,
            row_count - non_null_count,
        )
        assert actual["approx_distinct"] == pytest.approx(distinct_count, rel=0.1)


def test_cost_quantiles(spark, state):
    lines_sql = (
        f"SELECT ata_code[:2] AS part, type_, cost FROM {LINES} WHERE isfinite(cost)"
    )
    groups = group_rows(state.query(lines_sql), "part", "type_")
    actual = collect_rows(spend.approx_cost_quantiles(spark, state.folder))
    assert len(actual) == len(groups)
    for row in actual:
        costs = np.array(
            [line["cost"] for line in groups[row["repair_system"], row["type_"]]]
        )
        assert row["line_count"] == len(costs)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in costs
            assert np.mean(costs < row[column]) <= quantile + 0.005
            assert np.mean(costs <= row[column]) >= quantile - 0.005


def test_vendor_reach(spark, state):
    expected = state.query("""
        SELECT vendor_id, quarter_start, count(*) AS row_count,
            count(DISTINCT (account_id, vehicle_number)) AS vehicles
        FROM (SELECT *, date_trunc('quarter', repair_date)::DATE AS quarter_start FROM po_lines)
        WHERE vendor_id IS NOT NULL AND vehicle_number IS NOT NULL AND repair_date IS NOT NULL
        GROUP BY vendor_id, ROLLUP (quarter_start)
    """)
    result_df = spend.approx_vendor_reach(spark, state.folder)
    assert_same_rows(result_df, expected, ignore=["approx_vehicles"])
    for estimate, exact in group_rows(
        collect_rows(result_df) + expected, "vendor_id", "quarter_start"
    ).values():
        assert estimate["approx_vehicles"] == pytest.approx(exact["vehicles"], rel=0.05)


def test_resale_model_scores_every_vehicle(spark, state):
    result_df = models.resale_value_model(spark, state.folder)
    expected = state.query(f"""
        SELECT *,
            CASE WHEN status_code = 3 AND sold_date IS NOT NULL AND isfinite(sold_amount)
                AND sold_amount > 0 THEN sold_amount END AS actual_amount,
            CASE WHEN actual_amount IS NULL THEN 'score'
                WHEN sold_date < '2025-05-01' THEN 'train' ELSE 'test' END AS split
        FROM {CURRENT_VEHICLES}
    """)
    assert_same_rows(result_df, expected, ignore=["predicted_amount"])
    assert all(0 <= row.predicted_amount < math.inf for row in result_df.collect())


def test_resale_model_outperforms_median_baseline_on_holdout(spark, large_state):
    splits = group_rows(
        collect_rows(models.resale_value_model(spark, large_state.folder)), "split"
    )
    median = statistics.median(row["actual_amount"] for row in splits["train",])
    model_error = sum(
        abs(row["actual_amount"] - row["predicted_amount"]) for row in splits["test",]
    )
    assert len(splits["test",]) >= 100
    assert model_error <= 0.3 * sum(
        abs(row["actual_amount"] - median) for row in splits["test",]
    )


def test_repair_classifier_predicts_known_labels_for_non_training_lines(spark, state):
    lines_sql = (
        f"SELECT account_id, po_details_id, ata_code[:2] AS actual_system FROM {LINES}"
    )
    training_labels = {
        row["actual_system"]
        for row in state.query(f"{lines_sql} WHERE {IS_TRAINING_LINE}")
    }
    result_df = models.repair_system_classifier(spark, state.folder)
    non_training_rows = state.query(f"{lines_sql} WHERE NOT {IS_TRAINING_LINE}")
    assert_same_rows(result_df, non_training_rows, ignore=["predicted_system"])
    assert {row.predicted_system for row in result_df.collect()} <= training_labels


def test_repair_classifier_outperforms_majority_class_baseline_on_holdout(
    spark, large_state
):
    (majority_class,) = large_state.query(
        f"SELECT mode(ata_code[:2]) AS system FROM {LINES} WHERE {IS_TRAINING_LINE}"
    )
    result_df = models.repair_system_classifier(spark, large_state.folder)
    labeled_rows = result_df.filter("actual_system IS NOT NULL").collect()
    accuracy = np.mean(
        [row.predicted_system == row.actual_system for row in labeled_rows]
    )
    assert accuracy >= 0.4 + np.mean(
        [row.actual_system == majority_class["system"] for row in labeled_rows]
    )


def test_usage_features_match_reference(spark, state):
    expected = state.query(f"""
        SELECT account_id, vehicle_number, months_in_service,
            odometer / months_in_service AS miles_per_month,
            greatest(spend, 0)::DOUBLE AS total_amount
        FROM {CURRENT_VEHICLES}
        LEFT JOIN (
            SELECT account_id, vehicle_number, sum(amount) AS spend FROM {LINES} GROUP BY ALL
        ) USING (account_id, vehicle_number)
        WHERE months_in_service > 0 AND odometer > 0
    """)
    result_df = models.vehicle_usage_clusters(spark, state.folder)
    assert_same_rows(result_df, expected, ignore=["cluster_id"])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_usage_clusters_have_low_within_cluster_variance(spark, samples, size):
    rows = models.vehicle_usage_clusters(spark, samples / size).collect()
    features = np.log1p(
        [(r.months_in_service, r.miles_per_month, r.total_amount) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert sorted(Counter(labels)) == [0, 1, 2, 3, 4]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_labels == labels) >= 0.97
    assert np.sum((features - centroids[labels]) ** 2) <= 0.45 * np.sum(features**2)


def test_models_handle_empty_training_data(spark, folder):
    assert models.vehicle_usage_clusters(spark, folder.write()).isEmpty()
    folder.store(1, VEHICLES, [{"vehicle_number": "1"}])
    folder.store(1, PO_LINES, [{"po_details_id": 1}])
    assert (
        models.resale_value_model(spark, folder.write()).first().predicted_amount
        is None
    )
    assert (
        models.repair_system_classifier(spark, folder.path).first().predicted_system
        is None
    )


def test_models_handle_single_training_example(spark, folder):
    sale = {"status_code": 3, "sold_date": day(1), "sold_amount": 900.0}
    folder.store(
        1, VEHICLES, [dict(sale, vehicle_number="1", months_in_service=1, odometer=1)]
    )
    labeled_line = {"po_details_id": 1, "ata_code": "13001", "repair_date": day(1)}
    folder.store(
        1, PO_LINES, [labeled_line, {"po_details_id": 2, "complaint": "never seen"}]
    )
    predicted = (
        models.resale_value_model(spark, folder.write()).first().predicted_amount
    )
    assert predicted == pytest.approx(900)
    assert (
        models.repair_system_classifier(spark, folder.path).first().predicted_system
        == "13"
    )
    assert models.vehicle_usage_clusters(spark, folder.path).first().cluster_id == 0


@pytest.mark.parametrize("cost", [0.01, 1e12])
def test_resale_model_handles_extreme_costs_and_prices(spark, folder, cost):
    sale = {"status_code": 3, "sold_date": day(1)}
    for number, cap_cost in enumerate([cost, cost * 10] * 5):
        vehicle = {
            "vehicle_number": str(number),
            "cap_cost": cap_cost,
            "sold_amount": cap_cost / 2,
        }
        folder.store(1, VEHICLES, [sale | vehicle])
    folder.store(
        1,
        VEHICLES,
        [{"vehicle_number": "typo", "cap_cost": 1e308, "odometer": -(2**63)}],
    )
    for row in models.resale_value_model(spark, folder.write()).collect():
        assert 0 <= row.predicted_amount < float("inf")
        assert row.actual_amount in (
            None,
            pytest.approx(row.predicted_amount, rel=0.05),
        )
