"""Test table maintenance on a live lake: schema evolution and user data erasure."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake import ORDERS, SESSIONS, Extract, FolderTopic, Lake, Table
from cartlake.errors import CartlakeError, StepsFailed
from cartlake.plans import gold, retention
from cartlake.plans.evolution import create_bronze_lake
from cartlake.plans.rebuild import rebuild_tables
from cartlake.sources.added_fields import get_evolved_bronze, widen_bronze
from cartlake.streaming.ingest import run_ingests
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import failing
from tests.support.shop import (
    at,
    make_dataframe,
    make_bronze_rows,
    message,
    write_extract,
    write_messages,
)
from tests.support.spark import count_rows_read


def test_schema_evolution_preserves_files_and_ingests_exactly_once(
    spark, lake, tmp_path
):
    def publish_and_ingest(offset, **fields):
        value = json.dumps(
            {"order_id": f"o{offset}", **fields, "status": "placed"}
        ).encode()
        write_messages(
            tmp_path / f"{offset}.parquet", [(offset, 0, at("2026-04-01"), value)]
        )
        run_ingests({ORDERS: FolderTopic(spark, str(tmp_path))}, lake)

    history = make_bronze_rows([("old", "u", "p", 1.0, "placed", None)])
    lake.bronze[ORDERS].overwrite(make_dataframe(spark, ORDERS.bronze_schema, history))
    files_before = set(lake.bronze[ORDERS].read().inputFiles())
    widen_bronze(lake, ORDERS, "tags array<int>")
    publish_and_ingest(1, tags=[3, 1], gift=True)
    for invalid_schema in (
        "gift boolean",
        "tags array<string>",
        "tags array<int>, Amount string",
    ):
        with pytest.raises(
            CartlakeError, match="drop or retype tags|declare amount again"
        ):
            widen_bronze(lake, ORDERS, invalid_schema)
    widen_bronze(lake, ORDERS, "tags array<int>, gift boolean")
    publish_and_ingest(2, tags={"mistyped": [{}]}, gift=False)

    evolved_df = get_evolved_bronze(lake, ORDERS).read()
    assert files_before < set(evolved_df.inputFiles())
    assert collect_sorted_rows(
        evolved_df.select("order_id", "status", "tags", "gift")
    ) == [
        ("o1", "placed", [3, 1], None),
        ("o2", "placed", None, False),
        ("old", "placed", None, None),
    ]


def test_erasure_retry_purges_all_copies_and_ingest_resumes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "erasure")
    cutoff_date = date(2026, 1, 1)
    topics = {
        feed: FolderTopic(spark, str(tmp_path / feed.name))
        for feed in (ORDERS, SESSIONS)
    }
    time_by_user = {"gone": "2025-12-31T23:59"} | dict.fromkeys(
        ["", "viewer", None], "2025-06-01"
    )
    orders = [
        message(ORDERS, n, time, (f"o{n}", user, "p", 1.0, "placed", "2026-05-05"))
        for n, (user, time) in enumerate(time_by_user.items())
    ]
    invalid_view = message(
        SESSIONS, 0, "2026-01-01", (None, "viewer", None, None, None, None)
    )
    write_messages(tmp_path / "orders" / "0.parquet", orders)
    write_messages(tmp_path / "sessions" / "0.parquet", [invalid_view])
    run_ingests(topics, lake, landed_at=F.col("msg_timestamp"))
    for _ in range(2):
        bronze = {feed: lake.bronze[feed] for feed in topics}
        rebuild_tables(bronze, lake, [gold.FACT_ORDERS, gold.DIM_USERS])

    with failing(Table, "swap_in", when=lambda table, _: table == lake.bronze[ORDERS]):
        with pytest.raises(StepsFailed, match="erasure failed for bronze_orders"):
            retention.erase_users_inactive_since(lake, cutoff_date)
    report = retention.erase_users_inactive_since(lake, cutoff_date).collect()
    assert [row.rows_after for row in report] == [1, 0, 1, 1, 2, 1]
    files = Path(lake.root).rglob("part-*.parquet")
    remaining_users = {
        user for file in files for user in pq.read_table(file)["user_id"].to_pylist()
    }
    assert remaining_users == {"viewer", None}

    new_message = message(
        ORDERS, 9, "2026-02-01", ("o9", "newcomer", "p", 1.0, "placed", None)
    )
    write_messages(tmp_path / "orders" / "1.parquet", [new_message])
    run_ingests(topics, lake)
    assert_same_rows(
        lake.bronze[ORDERS].read().select("order_id"), [("o2",), ("o3",), ("o9",)]
    )


def create_lake_with_users(spark, extract_dir, orders, views):
    """Build every table that holds user IDs from synthetic (id, user, ingestion time) rows."""

    def make_history(rows, *fields):
        return [
            (*row[:2], *fields, None, 0, n, at(row[2])) for n, row in enumerate(rows)
        ]

    bronze = {
        ORDERS: make_history(orders, "p", 1.0, "placed"),
        SESSIONS: make_history(views, "home", 1, "mobile"),
    }
    lake = create_bronze_lake(
        Extract(spark, write_extract(extract_dir, bronze)), *bronze
    )
    marts = [gold.FACT_ORDERS, gold.DIM_USERS]
    rebuild_tables({feed: lake.bronze[feed] for feed in bronze}, lake, marts)
    return lake


def test_erasure_scans_bronze_once_each_to_find_erase_and_verify(spark, tmp_path):
    rows = [("a", "gone", "2025-06-01")] + [("b", "active", "2026-02-01")] * 1000
    lake = create_lake_with_users(spark, tmp_path, rows, rows)
    rows_read = count_rows_read(
        spark, lambda: retention.erase_users_inactive_since(lake, date(2026, 1, 1))
    )
    assert round(rows_read / (2 * len(rows))) == 3


def test_erasure_handles_null_users_duplicates_and_single_feed_users(spark, tmp_path):
    before_cutoff = "2025-12-31T23:59:59"
    at_cutoff = "2026-01-01"
    orders = [("a", "buyer", before_cutoff)] * 2 + [
        ("b", None, before_cutoff),
        ("c", "back", before_cutoff),
        (None, "", before_cutoff),
    ]
    views = [
        ("a", "viewer", before_cutoff),
        ("b", "", before_cutoff),
        (None, "back", at_cutoff),
        ("c", "fresh", at_cutoff),
    ]
    lake = create_lake_with_users(spark, tmp_path, orders, views)
    expected = [
        ("bronze_orders", 5, 3, 2, 2, 1),
        ("bronze_sessions", 4, 2, 2, 2, 2),
        ("silver_orders", 2, 1, 1, 1, 1),
        ("silver_sessions", 3, 2, 1, 2, 1),
        ("fact_orders", 2, 1, 1, 1, 1),
        ("dim_users", 5, 3, 2, 3, 2),
    ]
    assert_same_rows(
        retention.erase_users_inactive_since(lake, date(2026, 1, 1)), expected
    )

    files_before = set(lake.bronze[ORDERS].read().inputFiles())
    expected_on_rerun = [
        (name, row_count, 0, row_count, 0, user_count)
        for name, _, _, row_count, _, user_count in expected
    ]
    assert_same_rows(
        retention.erase_users_inactive_since(lake, date(2026, 1, 1)), expected_on_rerun
    )
    assert set(lake.bronze[ORDERS].read().inputFiles()) == files_before
