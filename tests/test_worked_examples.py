"""Tests of the analytics and audit jobs on small synthetic datasets with hand-computed results."""

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.folders import day
from tidemark.catalog import JOBS
from tidemark.resources import CONTACTS, ENGINE_HOURS, ODOMETER, PO_LINES, VEHICLES


def result(spark, folder, job_name, *columns):
    """Run a job and return the given columns as a set of tuples, asserting no duplicates."""
    result_df = JOBS[job_name](spark, folder.write()).select(*columns)
    rows = [tuple(row.values()) for row in collect_rows(result_df)]
    assert len(rows) == len(set(rows))
    return set(rows)


def store(folder, resource, columns, *rows, account_id=1, **common_fields):
    records = (
        dict(zip(columns.split(), row, strict=True), **common_fields) for row in rows
    )
    folder.store(account_id, resource, records)


def test_po_rollup_uses_latest_version_of_each_line(spark, folder):
    columns = "po_details_id last_change_date po_number type_ po_total_line_cost vehicle_number"
    superseded = (1, day(1), 7, "L", 999.0, "c")
    lines = [(1, day(2), 7, "L", 10.005, "a"), (2, day(3), 7, "P", -4.0, "a")]
    lines += [(3, None, 7, "F", None, None), (4, day(9), None, "P", 1.0, "b")]
    store(folder, PO_LINES, columns, superseded, *lines)
    assert result(spark, folder, "po_rollup", "*") == {
        (1, 7, 3, 6.01, 10.01, 1, None, day(3))
    }


def test_duplicate_invoices_ignores_case_and_punctuation(spark, folder):
    columns = "po_details_id vendor_id po_number invoice_number po_total_line_cost"
    lines = [
        (1, "v", 5, "ab-1", 1.0),
        (2, "v", 5, "AB 1", 2.0),
        (3, "v", 6, "Ab1", 4.0),
    ]
    store(
        folder,
        PO_LINES,
        columns,
        *lines,
        (4, "v", 7, "ab01", 8.0),
        (5, "w", 8, "ab1", 16.0)
    )
    assert result(spark, folder, "duplicate_invoices", "*") == {
        (1, "v", "AB1", 2, 5, 7.0, 4.0)
    }


def test_orphan_report_does_not_match_vehicles_across_accounts(spark, folder):
    store(folder, VEHICLES, "vehicle_number", ("a",), ("a",))
    store(folder, VEHICLES, "vehicle_number", ("b",), account_id=2)
    store(folder, PO_LINES, "vehicle_number", ("a",), ("b",), ("b",), ("c",), (None,))
    assert result(spark, folder, "orphan_report", "*") == {("po_lines", 1, 5, 1, 3, 2)}


def test_price_outliers_exceed_three_times_median_with_at_least_five_peers(
    spark, folder
):
    costs = [("13", cost) for cost in (0.0, 1.0, 2.0, 3.0, 5.0, 12.0, 12.5)]
    costs += [("14", cost) for cost in (1.0, 1.0, 1.0, 99.0)]
    lines = ((line_id, *line) for line_id, line in enumerate(costs))
    store(folder, PO_LINES, "po_details_id ata_code cost", *lines, type_="P")
    actual = result(
        spark, folder, "line_price_outliers", "cost", "peer_count", "median_cost"
    )
    assert actual == {(12.5, 6, 4.0)}


def test_cost_per_mile_period_excludes_start_and_includes_end(spark, folder):
    readings = [
        ("a", day(1), 100),
        ("a", day(5), 9999),
        ("a", day(9), 300),
        ("b", day(1), 5),
    ]
    store(folder, ODOMETER, "vehicle_number odometer_date odometer", *readings)
    repairs = [
        (1, day(1), 1.0),
        (2, day(2), 20.0),
        (3, day(9), 30.0),
        (4, day(10), 400.0),
    ]
    columns = "po_details_id repair_date po_total_line_cost"
    store(folder, PO_LINES, columns, *repairs, vehicle_number="a")
    assert result(spark, folder, "vehicle_cost_per_mile", "*") == {
        (1, "a", None, day(1), day(9), 200, 50.0, 0.25)
    }


def test_odometer_anomalies_allows_1500_miles_per_full_or_partial_day(spark, folder):
    readings = [
        (day(1), 0),
        (day(1, hours=1), 1500),
        (day(2, hours=1), 3001),
        (day(3), 3000),
    ]
    store(
        folder,
        ODOMETER,
        "odometer_date odometer",
        *readings,
        (day(4), 3000),
        vehicle_number="a"
    )
    actual = result(
        spark, folder, "odometer_anomalies", "previous_odometer", "odometer", "anomaly"
    )
    assert actual == {(1500, 3001, "jump"), (3001, 3000, "rollback")}


def test_latest_readings_returns_most_recent_value_even_if_lower(spark, folder):
    readings = [(day(1), 500, 9), (day(2), 0, 2), (day(2), 600, 1), (day(3), None, 3)]
    columns = "odometer_date odometer odometer_history_id"
    store(folder, ODOMETER, columns, *readings, vehicle_number="a")
    store(
        folder,
        ENGINE_HOURS,
        "vehicle_number hour_meter_date hour_meter",
        ("b", day(1), 8),
    )
    actual = result(
        spark, folder, "latest_readings", "vehicle_number", "odometer", "hour_meter"
    )
    assert actual == {("a", 0, None), ("b", None, 8)}


def test_subtotals_count_distinct_orders_per_level(spark, folder):
    columns = "po_details_id ata_code po_total_line_cost"
    store(folder, PO_LINES, columns, (1, "13001", 1.0), (2, "14", 2.0), po_number=7)
    store(folder, PO_LINES, columns, (1, None, 4.0), po_number=7, account_id=2)
    metrics = ("line_count", "order_count", "total_amount")
    keys = ("level", "account_id", "repair_system")
    assert result(spark, folder, "maintenance_spend_subtotals", *keys, *metrics) == {
        ("system", 1, "13", 1, 1, 1.0),
        ("system", 1, "14", 1, 1, 2.0),
        *((level, 1, None, 2, 1, 3.0) for level in ("month", "account")),
        *((level, 2, None, 1, 1, 4.0) for level in ("system", "month", "account")),
        ("total", None, None, 3, 2, 7.0),
    }


def test_active_vehicles_join_latest_contact_by_email(spark, folder):
    vehicles = [
        ("a", 1, " ANN@example.com"),
        ("b", 1, None),
        ("c", 3, "ann@example.com"),
    ]
    store(folder, VEHICLES, "vehicle_number status_code email", *vehicles)
    columns = "employee_id email last_change_date termination_date"
    contacts = [
        ("1", "Ann@example.com", day(2), day(1)),
        ("2", "ann@example.com", day(1), None),
    ]
    store(folder, CONTACTS, columns, *contacts, ("3", None, day(3), None))
    assert result(spark, folder, "vehicle_driver_contacts", "*") == {
        (1, "a", "ann@example.com", 2, "1", None, None, True),
        (1, "b", None, 0, None, None, None, None),
    }


def test_run_history_compares_with_previous_valid_run(spark, folder):
    later_timestamps = {
        "run_started_utc": day(150, minutes=3),
        "run_completed_utc": day(150, minutes=4),
    }
    folder.run(1, CONTACTS, day(9), run_id=1, record_count=10)
    folder.run(1, CONTACTS, day(1), run_id=2, record_count=-1)
    folder.run(1, CONTACTS, day(8), run_id=3, record_count=7, **later_timestamps)
    columns = (
        "run_id",
        "previous_run_id",
        "count_change",
        "idle_seconds",
        "watermark_move",
    )
    assert result(spark, folder, "run_history_changes", *columns, "is_latest") == {
        (1, None, None, None, None, False),
        (3, 1, -3, 120, "backward", True),
    }


def test_monthly_usage_is_prorated_and_fills_missing_months(spark, folder):
    store(folder, VEHICLES, "vehicle_number", ("a",))
    # Ten miles per day from 22 January to 1 March, followed by an odometer rollback.
    readings = [(day(22), 100), (day(60), 480), (day(70), 50)]
    store(folder, ODOMETER, "odometer_date odometer", *readings, vehicle_number="a")
    columns = "po_details_id repair_date po_total_line_cost"
    store(folder, PO_LINES, columns, (1, day(125), 9.5), vehicle_number="a")
    metrics = ("miles", "hours", "line_count", "total_amount")
    assert result(
        spark, folder, "vehicle_monthly_usage", F.month("month_start"), *metrics
    ) == {
        (1, 100.0, None, 0, 0.0),
        (2, 280.0, None, 0, 0.0),
        (3, None, None, 0, 0.0),
        (4, None, None, 0, 0.0),
        (5, None, None, 1, 9.5),
    }
