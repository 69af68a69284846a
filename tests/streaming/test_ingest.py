import json
import os
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlake import INVENTORY, ORDERS, SESSIONS, Extract, FolderTopic
from cartlake.errors import StepsFailed
from cartlake.streaming.ingest import catch_up, run_ingests, start_ingest
from cartlake.streaming.preview import start_preview
from cartlake.streaming.progress import ProgressRecorder, run_recorded_ingests
from tests.support.compare import assert_matches_spec, assert_same_rows
from tests.support.shop import make_dataframe, message, write_messages


def orders(offsets):
    payloads = {n: (f"o{n}", "u", "p", 1.5, "placed", "2026-04-01") for n in offsets}
    return [
        message(ORDERS, n, "2026-04-01", payload) for n, payload in payloads.items()
    ]


def test_restart_ingests_only_new_messages(spark, lake, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    write_messages(tmp_path / "1.parquet", orders(range(3)))
    assert_same_rows(catch_up(topic, lake, ORDERS), [(0, 3, 3, 3, 2)])
    files_before = set(lake.bronze[ORDERS].read().inputFiles())

    write_messages(tmp_path / "2.parquet", orders(range(3, 5)))
    assert_same_rows(catch_up(topic, lake, ORDERS), [(0, 2, 5, 5, 4)])
    assert_same_rows(catch_up(topic, lake, ORDERS), [(0, 0, 5, 5, 4)])
    assert files_before < set(lake.bronze[ORDERS].read().inputFiles())


def test_restart_after_mid_batch_failure_writes_no_duplicates(spark, lake, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for n in range(4):
        write_messages(tmp_path / f"{n}.parquet", orders([n]))
    failing_expr = F.when(F.col("kafka_offset") == 3, F.raise_error("power cut"))
    with pytest.raises(StepsFailed, match="power cut"):
        run_ingests(
            {ORDERS: topic},
            lake,
            landed_at=failing_expr.otherwise(F.col("msg_timestamp")),
        )
    assert_same_rows(catch_up(topic, lake, ORDERS), [(0, 4, 4, 4, 3)])


def test_failed_feed_is_isolated_and_restarts_independently(spark, lake, odd_dir):
    topics = Extract(spark, odd_dir).topics
    with pytest.raises(StepsFailed) as exc_info:
        run_ingests(
            {**topics, SESSIONS: FolderTopic(spark, lake.path("missing"))}, lake
        )
    assert list(exc_info.value.failures) == ["sessions"]

    run_ingests({SESSIONS: topics[SESSIONS]}, lake)
    for feed in (SESSIONS, INVENTORY):
        bronze_df = lake.bronze[feed].read().where(F.isnotnull("ingestion_timestamp"))
        assert_matches_spec(
            bronze_df, f"ingest_{feed.name}", odd_dir, ["ingestion_timestamp"]
        )


def test_ingest_with_trigger_interval_runs_until_stopped(spark, lake, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    query = start_ingest(topic, lake, ORDERS, every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            topic.publish(make_dataframe(spark, "msg_value binary", [(b"{}",)]))
            query.processAllAvailable()
            assert (
                query.isActive and lake.bronze[ORDERS].read().count() == expected_count
            )
    finally:
        query.stop()


def test_preview_skips_backlog_and_prints_untruncated_rows(spark, tmp_path, capsys):
    topic = FolderTopic(spark, str(tmp_path))
    write_messages(tmp_path / "backlog.parquet", orders(range(3)))
    payload = dict.fromkeys(ORDERS.columns) | {"order_id": "x" * 5000}
    query = start_preview(topic, ORDERS)
    try:
        topic.publish(
            make_dataframe(spark, "msg_value binary", [(json.dumps(payload).encode(),)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        payload
    ]


def test_progress_reports_decreasing_backlog_per_batch(spark, lake, tmp_path):
    topics = {ORDERS: FolderTopic(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})}
    write_messages(tmp_path / "0.parquet", orders([0]))
    run_recorded_ingests(topics, lake)
    for n in (1, 3):
        write_messages(tmp_path / f"{n}.parquet", orders([n, n + 1]))
    progress_df = run_recorded_ingests(topics, lake).where(
        "duration_ms > 0 AND rows_per_second > 0"
    )

    batches_df = progress_df.select(
        "batch_id", "input_rows", "backlog_messages", "falling_behind"
    )
    assert_same_rows(batches_df, [(0, 1, 0, False), (1, 2, 2, False), (2, 2, 0, False)])


def test_progress_detects_growing_backlog_when_recorded_late(spark, lake, tmp_path):
    recorder = ProgressRecorder(FolderTopic(spark, str(tmp_path)), lake, ORDERS)
    batch_times = [datetime(2026, 4, 1, 10, minute, tzinfo=UTC) for minute in range(4)]
    for batch_time, message_count in zip(batch_times, (2, 5, 9, 1), strict=True):
        file = tmp_path / f"{batch_time.minute}.parquet"
        write_messages(file, orders(range(message_count)))
        os.utime(file, (batch_time.timestamp(), batch_time.timestamp()))
    for batch_id, batch_time in enumerate(batch_times):
        metrics = {
            "numInputRows": 2,
            "batchDuration": 1000,
            "processedRowsPerSecond": 2.0,
        }
        batch = {
            "batchId": batch_id,
            "timestamp": batch_time.isoformat(),
            "sources": [None],
        }
        recorder.record(SimpleNamespace(**batch, **metrics))

    batches_df = recorder.table.read().select(
        "batch_id", "backlog_messages", "falling_behind"
    )
    assert_same_rows(
        batches_df, [(0, 0, False), (1, 3, True), (2, 10, True), (3, 9, False)]
    )
