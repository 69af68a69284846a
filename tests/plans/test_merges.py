"""Test that interrupted, retried and replayed merges match a single successful merge."""

import pytest

from cartlake import ORDERS, SESSIONS, Extract, Table
from cartlake.errors import CartlakeError
from cartlake.plans.merge import DailyFactOrders, MergedSilver, get_earliest_payloads
from cartlake.plans.order_states import CurrentOrders
from cartlake.plans.user_updates import UpdatedUsers
from cartlake.sources.bucketed import BucketedTable
from cartlake.sources.changelog import ChangeLog
from tests.support.compare import assert_matches_spec, assert_same_rows, shuffled_scans
from tests.support.faults import InjectedFailure, failing
from tests.support.shop import make_bronze_rows, message, write_extract


@pytest.fixture
def extract(spark, odd_dir):
    return Extract(spark, odd_dir)


def early(messages):
    return messages.where("msg_timestamp < '2026-02-15'")


def test_merged_silver_recovers_from_failure_between_writes(extract, lake):
    orders = MergedSilver(lake, ORDERS)
    messages = extract.topics[ORDERS].read()
    orders.load_history(extract.bronze[ORDERS].read())
    with (
        failing(
            BucketedTable, "append", when=lambda table, _: table == orders.rejected_ids
        ),
        pytest.raises(InjectedFailure),
    ):
        orders.merge(early(messages))
    orders.merge(early(messages))
    orders.merge(messages.exceptAll(early(messages)))
    orders.merge(messages)
    assert_matches_spec(orders.read(), "merge_silver_orders", extract.folder)


def test_current_orders_ignore_stale_and_duplicate_messages(extract, lake):
    orders = CurrentOrders(lake)
    messages = extract.topics[ORDERS].read()
    orders.load_history(extract.bronze[ORDERS].read())
    for batch_df in (messages.exceptAll(early(messages)), early(messages), messages):
        orders.merge(batch_df)
    assert_matches_spec(orders.read(), "upsert_current_orders", extract.folder)
    assert orders.table.changes(2).isEmpty()


def test_failed_user_merge_leaves_table_unchanged(extract, lake):
    users = UpdatedUsers(lake)
    messages = [extract.topics[feed].read() for feed in (ORDERS, SESSIONS)]
    users.load_history(extract.bronze[ORDERS].read(), extract.bronze[SESSIONS].read())
    with (
        failing(ChangeLog, "commit", when=lambda log, *_: log is users.table),
        pytest.raises(InjectedFailure),
    ):
        users.merge(*messages)
    assert_matches_spec(users.read(), "dim_users", extract.folder, ["outcome"])

    users.merge(*map(early, messages))
    users.merge(*messages)
    assert_matches_spec(users.read(), "update_dim_users", extract.folder)


def test_backfill_overwrites_only_partitions_with_new_orders(spark, lake, tmp_path):
    def make_order(order_id, time):
        return order_id, "u", "p", 1.0, "cancelled", time

    history = make_bronze_rows(
        [
            make_order("a", "2026-01-01"),
            make_order("b", "2026-01-02"),
            make_order("c", None),
        ]
    )
    late_orders = [
        make_order("a", "2026-01-01"),
        make_order("d", "2026-01-02"),
        make_order("e", "n/a"),
    ]
    pending_messages = [
        message(ORDERS, n, "2026-04-01", payload)
        for n, payload in enumerate(late_orders)
    ]
    extract = Extract(
        spark, write_extract(tmp_path, {ORDERS: history}, {ORDERS: pending_messages})
    )
    facts = DailyFactOrders(lake)
    messages = extract.topics[ORDERS].read()

    facts.load_history(extract.bronze[ORDERS].read())
    files_before = set(facts.read().inputFiles())
    with failing(Table, "replace_partitions", when=lambda *_: True), pytest.raises(
        InjectedFailure
    ):
        facts.merge(messages)
    assert_matches_spec(facts.merge(messages), "backfill_fact_orders", extract.folder)

    files_after = set(facts.read().inputFiles())
    (unchanged_file,) = files_before & files_after
    assert "order_day=2026-01-01" in unchanged_file
    rerun_report = facts.merge(messages).select("rows_after", "rewritten")
    assert_same_rows(rerun_report, [(1, False), (2, False), (2, False)])
    assert set(facts.read().inputFiles()) == files_after


def test_backfill_reads_only_affected_partitions(extract, lake):
    facts = DailyFactOrders(lake)
    facts.load_history(extract.bronze[ORDERS].read())
    with failing(Table, "replace_partitions", when=lambda *_: True) as write_calls:
        with pytest.raises(InjectedFailure):
            facts.merge(early(extract.topics[ORDERS].read()))
    ((_, replacement_df),) = write_calls
    plan = replacement_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(order_day" in plan
    assert "snapshots" not in " ".join(replacement_df.inputFiles())


def test_merge_does_not_shuffle_stored_ids(extract, lake, fixed_shuffles):
    orders = MergedSilver(lake, ORDERS)
    messages = extract.topics[ORDERS].read()
    with pytest.raises(CartlakeError, match="history must be loaded"):
        orders.merge(messages)
    orders.load_history(extract.bronze[ORDERS].read())
    shuffled_paths = shuffled_scans(
        orders.unseen(get_earliest_payloads(messages, ORDERS))
    )
    assert shuffled_paths and all("/staged/" in path for path in shuffled_paths)
