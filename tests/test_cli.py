"""CLI tests, run against a shared lake in typical workflow order."""

from dataclasses import replace

import pytest

from cartlake import FEEDS, ORDERS, Extract, Lake
from cartlake.cli import MERGED_TABLES, main
from cartlake.sources.bucketed import BucketedTable
from tests.support.compare import (
    assert_matches_spec,
    assert_same_rows,
    collect_sorted_rows,
    select,
)
from tests.support.faults import InjectedFailure, failing
from tests.support.shop import read_messages, write_messages


@pytest.fixture(scope="module")
def built_lake(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    for feed in FEEDS:
        write_messages(
            root / "topics" / feed.topic / "0.parquet", read_messages(odd_dir, feed)
        )
    lake = Lake(spark, str(root), database="shop")
    assert run(lake, "run-all") == 0
    return lake


def run(lake, *args):
    return main(["--lake", lake.root, "--database", lake.database, *args], lake.spark)


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("verify", "order_id, user_id, product_id"),
        ("inspect sessions", "total_rows"),
        ("register", "processed_timestamp"),
        ("describe", "Clean orders: the first arrival"),
        ("rebuild", "orders_covered"),
        ("quarantine", "not_positive"),
        ("catch-up orders", "distinct_offsets"),
        ("merge current_orders --load-history", "outcome"),
        ("report consumer_lag", "pending_messages"),
        ("report user_rfm_scores --as-of 2026-03-01", "m_score"),
    ],
)
def test_command_prints_result(built_lake, capsys, command, shown):
    assert run(built_lake, *command.split()) == 0
    assert shown in capsys.readouterr().out


def test_check_validates_models_built_by_another_session(built_lake):
    assert run(replace(built_lake, database="another_session"), "check") == 0


def test_snapshot_publishes_live_table_to_catalog(spark, built_lake, odd_dir):
    for command in ("live", "snapshot"):
        assert run(built_lake, command, "quality_monitor") == 0
    snapshot_df = spark.table("shop.snapshot_quality_monitor")
    assert_matches_spec(snapshot_df, "stream_quality_monitor", odd_dir)


def test_clean_writes_table_to_custom_output_path(spark, built_lake, tmp_path):
    assert run(built_lake, "clean", "orders", "--output", str(tmp_path / "orders")) == 0
    cleaned_df = spark.read.parquet(str(tmp_path / "orders"))
    assert cleaned_df.count() == built_lake.silver[ORDERS].read().count()


def test_failure_is_logged_and_sets_exit_code(lake, caplog):
    assert run(lake, "refresh", "--retry-seconds", "0") == 1
    assert "silver rebuild failed for orders, sessions, inventory" in caplog.text


@pytest.mark.parametrize("name", MERGED_TABLES)
def test_merge_with_history_is_retryable_and_idempotent(
    spark, lake, odd_dir, tmp_path, name
):
    table_type, feeds = MERGED_TABLES[name]
    for feed in feeds:
        lake.bronze[feed].overwrite(Extract(spark, odd_dir).bronze[feed].read())
        write_messages(
            tmp_path / feed.topic / "0.parquet", read_messages(odd_dir, feed)
        )
    command = ("--topic-folder", str(tmp_path), "merge", name, "--load-history")

    def is_final_history_write(table, *_):
        return any(
            part in table.path for part in ("rejected", "/days/", "/users/", "current")
        )

    with failing(BucketedTable, "write", when=is_final_history_write), pytest.raises(
        InjectedFailure
    ):
        run(lake, *command)
    assert run(lake, *command) == 0
    merged_rows = collect_sorted_rows(table_type(lake).read())
    assert run(lake, *command) == 0
    assert_same_rows(table_type(lake).read(), merged_rows)

    expected_source = {
        "current_orders": "upsert_current_orders",
        "dim_users": "update_dim_users",
    }.get(
        name,
        f"raw_events WHERE feed = '{feeds[0].name}' AND place_overall = 1 AND is_valid",
    )
    assert select(f"SELECT count(*) FROM {expected_source}", odd_dir) == [
        (len(merged_rows),)
    ]
