"""Live table results must not depend on arrival order, batch boundaries, restarts or replays."""

import random

import pytest
from pyspark.sql import functions as F

from cartlake import INVENTORY, ORDERS, SESSIONS, Extract, FolderTopic, Table
from cartlake.errors import StepsFailed
from cartlake.operators.decoding import decode_messages
from cartlake.operators.visits import VISIT_GAP
from cartlake.plans.gold import DIM_PRODUCTS, DIM_USERS, store_marts
from cartlake.sources import changelog
from cartlake.sources.changelog import ChangeLog
from cartlake.streaming import enrichment, page_traffic, state, visits
from cartlake.streaming.checkouts import CheckoutOrders
from cartlake.streaming.clean_views import LiveSilverSessions
from cartlake.streaming.dead_letters import DeadLetters
from cartlake.streaming.enrichment import EnrichedOrders
from cartlake.streaming.page_traffic import PageTraffic
from cartlake.streaming.quality_monitor import QualityMonitor
from cartlake.streaming.totals import HourlyRevenue, StockLevels
from cartlake.streaming.visits import LiveVisits
from tests.support.compare import (
    assert_matches_spec,
    assert_same_rows,
    collect_sorted_rows,
    shuffled_scans,
)
from tests.support.faults import InjectedFailure, failing
from tests.support.shop import (
    at,
    message,
    read_messages,
    write_messages,
    write_edge_case_extract,
)


class MessageFeeder:
    """Delivers messages to a live table in batches, restarting its query for each batch."""

    def __init__(self, table, folder):
        self.table = table
        self.folder = folder
        self.waves = 0
        self.topics = {
            feed: FolderTopic(table.spark, str(folder / feed.name))
            for feed in table.feeds
        }

    def deliver(self, messages):
        self.waves += 1
        for feed, rows in messages.items():
            write_messages(self.folder / feed.name / f"{self.waves}.parquet", rows)
        return self.table.run(self.topics)


def make_shuffled_batches(data_dir, feeds, num_batches):
    messages = {feed: read_messages(data_dir, feed) for feed in feeds}
    for rows in messages.values():
        random.Random(4).shuffle(rows)
    return [
        {feed: rows[n::num_batches] for feed, rows in messages.items()}
        for n in range(num_batches)
    ]


def crash_after_writing(table, monkeypatch):
    """Fail the next micro-batch after its writes complete, forcing Spark to replay it."""
    original_apply = table.apply

    def apply_and_crash(batch, version):
        original_apply(batch, version)
        monkeypatch.setattr(table, "apply", original_apply)
        raise InjectedFailure

    monkeypatch.setattr(table, "apply", apply_and_crash)


@pytest.mark.parametrize(
    "table_type",
    [
        LiveSilverSessions,
        HourlyRevenue,
        StockLevels,
        PageTraffic,
        LiveVisits,
        CheckoutOrders,
        QualityMonitor,
    ],
)
def test_upserted_table_matches_spec_after_replay(
    table_type, lake, odd_dir, tmp_path, monkeypatch
):
    lake.bronze[INVENTORY].overwrite(
        Extract(lake.spark, odd_dir).bronze[INVENTORY].read()
    )
    table = table_type(lake)
    feeder = MessageFeeder(table, tmp_path)
    first, second, third = make_shuffled_batches(odd_dir, table.feeds, 3)

    feeder.deliver(first)
    crash_after_writing(table, monkeypatch)
    with pytest.raises(StepsFailed, match="InjectedFailure"):
        feeder.deliver(second)
    assert_matches_spec(feeder.deliver(third), f"stream_{table.name}", odd_dir)


@pytest.mark.parametrize("table_type", [StockLevels, LiveVisits, PageTraffic])
def test_snapshots_and_clock_rollback_do_not_affect_results(
    table_type, lake, tmp_path, monkeypatch
):
    data_dir = write_edge_case_extract(tmp_path, seed=8)
    lake.bronze[INVENTORY].overwrite(
        Extract(lake.spark, data_dir).bronze[INVENTORY].read()
    )
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    clock = iter([50, 30, 40])
    for module in (state, visits, page_traffic):
        monkeypatch.setattr(module, "batch_mark", lambda: F.lit(next(clock)))

    table = table_type(lake)
    feeder = MessageFeeder(table, tmp_path)
    for batch in make_shuffled_batches(data_dir, table.feeds, 3):
        feeder.deliver(batch)
    assert_matches_spec(table.read(), f"stream_{table.name}", data_dir)


def test_enriched_orders_are_appended_exactly_once(spark, lake, odd_dir, tmp_path):
    store_marts(lake, Extract(spark, odd_dir), DIM_USERS, DIM_PRODUCTS)
    feeder = MessageFeeder(EnrichedOrders(lake), tmp_path)
    first, second = make_shuffled_batches(odd_dir, [ORDERS], 2)
    with failing(Table, "_refresh", when=lambda table: "/batch-" in table.path):
        with pytest.raises(StepsFailed, match="InjectedFailure"):
            feeder.deliver(first)
    assert_matches_spec(feeder.deliver(second), "stream_enriched_orders", odd_dir)


@pytest.mark.usefixtures("split_small_groups")
def test_enrichment_salts_hot_keys_above_broadcast_threshold(
    lake, odd_dir, monkeypatch
):
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_KEYS", 0)
    enriched_df = enrichment.stream_enriched_orders(lake.spark, odd_dir)
    assert_matches_spec(enriched_df, "stream_enriched_orders", odd_dir)


def test_enrichment_does_not_shuffle_gold_tables(
    spark, lake, odd_dir, fixed_shuffles, monkeypatch
):
    extract, table, shuffled_paths = Extract(spark, odd_dir), EnrichedOrders(lake), []
    store_marts(lake, extract, DIM_USERS, DIM_PRODUCTS)
    original_stage = table.stage

    def stage_spy(part, df):
        shuffled_paths.extend(shuffled_scans(df))
        return original_stage(part, df)

    monkeypatch.setattr(table, "stage", stage_spy)
    orders_df = table.transform(
        {ORDERS: decode_messages(extract.topics[ORDERS].read(), ORDERS)}
    )
    shuffled_paths += shuffled_scans(table.enrich(orders_df))
    assert shuffled_paths and not any("/gold/" in path for path in shuffled_paths)


def test_dead_letters_are_appended_exactly_once_with_raw_payload(
    lake, odd_dir, tmp_path
):
    feeder = MessageFeeder(DeadLetters(lake), tmp_path)
    for batch in make_shuffled_batches(odd_dir, DeadLetters.feeds, 2):
        feeder.deliver(batch)
    stored_df = feeder.deliver({})
    assert_matches_spec(
        stored_df, "dead_letter_messages", odd_dir, ["msg_timestamp", "msg_value"]
    )

    sent = {(offset, value) for offset, *_, value in read_messages(odd_dir, ORDERS)}
    assert (
        set(
            collect_sorted_rows(
                stored_df.where("feed = 'orders'").select("msg_offset", "msg_value")
            )
        )
        < sent
    )


def test_revenue_adds_new_orders_and_retracts_superseded_orders(lake, tmp_path):
    def make_order(
        offset,
        received_at,
        order_id,
        product_id,
        amount,
        event_time="2026-04-01T10:30:00",
    ):
        payload = (order_id, "u", product_id, amount, "placed", event_time)
        return message(ORDERS, offset, f"2026-04-01T{received_at}", payload)

    table = HourlyRevenue(lake)
    hour = at("2026-04-01T10:00")
    feeder = MessageFeeder(table, tmp_path)
    feeder.deliver(
        {
            ORDERS: [
                make_order(0, "11:00", "a", "p", 0.1),
                make_order(1, "11:00", "b", "q", 5.0),
            ]
        }
    )
    retry = make_order(2, "11:05", "a", "p", 9.0)
    stale = make_order(3, "11:05", "c", "p", 9.0, "2026-03-01")
    totals_df = feeder.deliver(
        {ORDERS: [retry, stale, make_order(4, "11:05", "d", "p", 0.2)]}
    )
    assert_same_rows(totals_df, [(hour, "p", 2, 0, 0.3), (hour, "q", 1, 0, 5.0)])
    assert_same_rows(table.set_aside.read().select("order_id"), [("c",)])

    earlier_invalid_duplicate = make_order(5, "10:59", "b", "q", -5.0)
    with failing(ChangeLog, "read", when=lambda log, *_: log is table.events):
        totals_df = feeder.deliver(
            {ORDERS: [earlier_invalid_duplicate, make_order(6, "10:59", "d", "p", 0.7)]}
        )
    assert collect_sorted_rows(totals_df) == [(hour, "p", 2, 0, 0.8)]


def test_superseded_latest_movement_falls_back_to_previous(
    spark, lake, empty_dir, tmp_path
):
    def make_movement(offset, received_at, event_id, warehouse_id, day):
        return message(
            INVENTORY,
            offset,
            received_at,
            (event_id, "p", warehouse_id, 5, "restock", day),
        )

    table = StockLevels(lake, Extract(spark, empty_dir).bronze[INVENTORY])
    feeder = MessageFeeder(table, tmp_path)
    initial_movements = [
        make_movement(n, "2026-04-09", f"e{n}", "north", f"2026-04-0{n}")
        for n in (1, 2)
    ]
    feeder.deliver({INVENTORY: initial_movements})
    with failing(ChangeLog, "read", when=lambda log, *_: log is not table.totals):
        levels_df = feeder.deliver(
            {INVENTORY: [make_movement(3, "2026-04-08", "e2", "south", None)]}
        )
    expected = [
        ("p", "north", 1, 5, False, at("2026-04-01")),
        ("p", "south", 1, 5, False, None),
    ]
    assert_same_rows(levels_df, expected)


def test_late_view_merges_multi_day_visit_with_next_visit(lake, tmp_path):
    def make_views(*half_hours):
        times = {n: (at("2026-04-01") + n * VISIT_GAP).isoformat() for n in half_hours}
        payloads = {
            n: (f"v{n % 202}", "guest", "home", 5, "mobile", t)
            for n, t in times.items()
        }
        return {
            SESSIONS: [
                message(SESSIONS, n, "2026-04-09", row) for n, row in payloads.items()
            ]
        }

    feeder = MessageFeeder(LiveVisits(lake), tmp_path)
    separate_visits_df = feeder.deliver(make_views(*range(201), 202))
    assert_same_rows(separate_visits_df.select("view_count"), [(201,), (1,)])
    merged_visits_df = feeder.deliver(make_views(201))
    assert_same_rows(
        merged_visits_df, [("guest", at("2026-04-01"), at("2026-04-05T05:00"), 202)]
    )
