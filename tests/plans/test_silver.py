import logging

import pytest

from cartlake import INVENTORY, ORDERS, SESSIONS, Extract, Table
from cartlake.errors import CartlakeError, ChecksFailed, StepsFailed
from cartlake.plans import silver
from cartlake.quality.inspection import layer_report
from tests.support.compare import assert_matches_spec, collect_sorted_rows
from tests.support.faults import failing
from tests.support.shop import make_dataframe, make_bronze_rows, write_extract
from tests.support.spark import count_rows_read


@pytest.fixture
def bronze(spark, odd_dir):
    return Extract(spark, odd_dir).bronze


def is_orders(*arguments):
    return arguments[-1] is ORDERS


def test_rebuild_overwrites_table_and_reports_row_counts(bronze, lake, odd_dir, caplog):
    caplog.set_level(logging.INFO, "cartlake")
    first_audit = silver.rebuild_table(bronze[ORDERS], lake.silver[ORDERS], ORDERS)
    second_audit = silver.rebuild_table(bronze[ORDERS], lake.silver[ORDERS], ORDERS)
    silver_df = lake.silver[ORDERS].read()

    assert (
        first_audit
        == second_audit
        == silver.CleaningAudit(bronze[ORDERS].read().count(), silver_df.count())
    )
    assert f"{first_audit.rows_removed} removed" in caplog.text
    assert_matches_spec(silver_df, "silver_orders", odd_dir, ["processed_timestamp"])
    ((processed_at,),) = collect_sorted_rows(
        silver_df.select("processed_timestamp").distinct()
    )
    assert processed_at is not None


def orders(*ids):
    """Build synthetic bronze order rows, which are valid unless their ID is null."""
    return make_bronze_rows(
        (order_id, "u", "p", 1.0, "placed", None) for order_id in ids
    )


def test_rebuild_scans_bronze_once(spark, lake, tmp_path):
    rows = orders(*map(str, range(1000)))
    table = Extract(spark, write_extract(tmp_path, {ORDERS: rows})).bronze[ORDERS]
    rows_read = count_rows_read(
        spark, lambda: silver.rebuild_table(table, lake.silver[ORDERS], ORDERS)
    )
    assert len(rows) <= rows_read < 1.1 * len(rows)


@pytest.mark.parametrize(
    ("ids", "kept"), [([], 0), ([None, None], 0), (["a", "a", "", None, "b"], 3)]
)
def test_audit_counts_include_duplicates_and_null_ids(spark, lake, tmp_path, ids, kept):
    table = Extract(spark, write_extract(tmp_path, {ORDERS: orders(*ids) * 2})).bronze[
        ORDERS
    ]
    audit = silver.rebuild_table(table, lake.silver[ORDERS], ORDERS)
    assert audit == silver.CleaningAudit(2 * len(ids), kept)
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize("step", ["read_for_counting", "overwrite"])
def test_rows_appended_during_rebuild_are_not_counted(spark, lake, monkeypatch, step):
    table = lake.bronze[ORDERS]
    original_method = getattr(Table, step)
    table.append(make_dataframe(spark, ORDERS.bronze_schema, orders("a", "a", "b")))

    def append_late_row_then_call(*arguments):
        table.append(make_dataframe(spark, ORDERS.bronze_schema, orders("late")))
        return original_method(*arguments)

    monkeypatch.setattr(Table, step, append_late_row_then_call)
    assert silver.rebuild_table(
        table, lake.silver[ORDERS], ORDERS
    ) == silver.CleaningAudit(3, 2)


def test_rebuild_refuses_to_overwrite_source_table(lake):
    with pytest.raises(CartlakeError, match="would overwrite the bronze table"):
        silver.rebuild_table(lake.bronze[ORDERS], Table(lake.spark, lake.root), ORDERS)


def test_failed_rebuild_is_retried_once(bronze, lake, odd_dir):
    with failing(silver, "rebuild_table", when=is_orders, times=1) as failed_calls:
        report = silver.refresh_layer(bronze, lake)
    assert len(failed_calls) == 1
    assert_matches_spec(report, "refresh_silver", odd_dir)


def test_failed_retry_aborts_refresh_after_other_rebuilds_finish(bronze, lake):
    with (
        failing(silver, "rebuild_table", when=is_orders) as rebuild_calls,
        failing(silver, "verify_table", when=lambda *_: True) as verify_calls,
        pytest.raises(StepsFailed, match="silver rebuild failed for orders"),
    ):
        silver.refresh_layer(bronze, lake)
    assert (len(rebuild_calls), len(verify_calls)) == (2, 0)
    assert lake.silver[SESSIONS].exists() and lake.silver[INVENTORY].exists()


def test_verify_table_detects_duplicate_ids_and_schema_mismatch(bronze, lake):
    table = lake.silver[ORDERS]
    silver.rebuild_table(bronze[ORDERS], table, ORDERS)
    table.append(table.read().limit(1))
    with pytest.raises(ChecksFailed, match="order_id unique: 1 failures"):
        silver.verify_table(table, ORDERS)
    with pytest.raises(ChecksFailed, match="expected struct<session_id"):
        silver.verify_table(table, SESSIONS)


def test_layer_report_error_identifies_unreadable_bronze_table(spark, bronze, lake):
    with pytest.raises(StepsFailed, match="failed for sessions\n"):
        layer_report(spark, {**bronze, SESSIONS: lake.bronze[SESSIONS]})
