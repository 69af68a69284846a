"""The command line: one command per job, for a scheduler or a person to call.

A command that fails exits with status 1, so that a scheduler can hold back what depends on it.
"""

import argparse
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import CartlakeError
from cartlake.feeds import FEEDS, ORDERS, SESSIONS, Feed
from cartlake.plans import compaction, delivery, end_to_end, gold, retention, silver
from cartlake.plans.dictionary import data_dictionary
from cartlake.plans.merge import DailyFactOrders, MergedSilver
from cartlake.plans.order_states import CurrentOrders
from cartlake.plans.rebuild import rebuild_tables
from cartlake.plans.user_updates import UpdatedUsers
from cartlake.quality import inspection, rejections
from cartlake.reports import REPORTS, Inputs, store_report
from cartlake.session import build_session
from cartlake.sources.added_fields import get_evolved_bronze, widen_bronze
from cartlake.sources.lake import Lake
from cartlake.sources.paths import to_absolute_uri
from cartlake.sources.tables import read_layer
from cartlake.sources.topics import FolderTopic, KafkaTopic, Topics
from cartlake.sources.warehouse import Warehouse
from cartlake.streaming.checkouts import CheckoutOrders
from cartlake.streaming.clean_views import LiveSilverSessions
from cartlake.streaming.dead_letters import DeadLetters
from cartlake.streaming.enrichment import EnrichedOrders
from cartlake.streaming.ingest import catch_up
from cartlake.streaming.merges import merge_new_messages
from cartlake.streaming.page_traffic import PageTraffic
from cartlake.streaming.preview import start_preview
from cartlake.streaming.progress import run_recorded_ingests
from cartlake.streaming.quality_monitor import QualityMonitor
from cartlake.streaming.runner import run_streams
from cartlake.streaming.totals import HourlyRevenue, StockLevels
from cartlake.streaming.visits import LiveVisits

log = logging.getLogger(__name__)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

LIVE_TABLES = {
    table.name: table
    for table in (
        CheckoutOrders,
        DeadLetters,
        EnrichedOrders,
        HourlyRevenue,
        LiveSilverSessions,
        LiveVisits,
        PageTraffic,
        QualityMonitor,
        StockLevels,
    )
}

# Each table that grows by merging, with the feeds it is built from.
MERGED_TABLES = {
    **{
        f"silver_{feed.name}": (partial(MergedSilver, feed=feed), [feed])
        for feed in FEEDS
    },
    "fact_orders": (DailyFactOrders, [ORDERS]),
    "current_orders": (CurrentOrders, [ORDERS]),
    "dim_users": (UpdatedUsers, [ORDERS, SESSIONS]),
}


class Commands:
    """The jobs, bound to the lake and topics of one command line. Docstrings are their help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.lake = Lake(
            spark, to_absolute_uri(spark, args.lake), args.database, args.format
        )

    @property
    def feed(self) -> Feed:
        return FEEDS_BY_NAME[self.args.feed]

    @property
    def topics(self) -> Topics:
        options = dict(option.split("=", 1) for option in self.args.topic_option)
        if servers := self.args.kafka:
            return {
                feed: KafkaTopic(self.spark, servers, feed.topic, options)
                for feed in FEEDS
            }
        folder = self.args.topic_folder or self.lake.path("topics")
        return {
            feed: FolderTopic(self.spark, f"{folder}/{feed.topic}", options)
            for feed in FEEDS
        }

    def ingest(self) -> None:
        """Land the topics in bronze, resuming where the last run stopped."""
        topics = {
            feed: self.topics[feed] for feed in FEEDS if feed.name in self.args.feeds
        }
        run_recorded_ingests(topics, self.lake, self.args.every)

    def catch_up(self) -> DataFrame:
        """Drain one topic into bronze, then show that each offset has landed just once."""
        return catch_up(self.topics[self.feed], self.lake, self.feed)

    def preview(self) -> None:
        """Print a topic's new messages, decoded, until interrupted."""
        start = partial(start_preview, self.topics[self.feed], self.feed)
        run_streams("preview", {self.feed.name: start})

    def inspect(self) -> DataFrame:
        """Show a bronze table's schema, size and newest rows."""
        return inspection.latest_ingested(
            get_evolved_bronze(self.lake, self.feed).read()
        )

    def verify(self) -> DataFrame:
        """Check that every bronze table loads, and show its size and schema."""
        return inspection.layer_report(self.spark, self.lake.bronze)

    def clean(self) -> None:
        """Rebuild one silver table, from and to any location."""
        source = self.lake.bronze[self.feed]
        target = self.lake.silver[self.feed]
        silver.rebuild_table(
            replace(source, path=self.args.input or source.path),
            replace(target, path=self.args.output or target.path),
            self.feed,
        )

    def refresh(self) -> DataFrame:
        """Rebuild and verify all silver tables: the daily run."""
        retry_delay = timedelta(seconds=self.args.retry_seconds)
        return silver.refresh_layer(self.lake.bronze, self.lake, retry_delay)

    def build(self) -> DataFrame:
        """Publish the staging views and rebuild the gold tables."""
        gold.build_models(self.lake)
        return gold.reconcile_models(self.lake)

    def rebuild(self) -> DataFrame:
        """Rebuild silver and gold as far as possible. A table that fails keeps its rows."""
        rebuild_tables(self.lake.bronze, self.lake)
        return gold.reconcile_models(self.lake)

    def describe(self) -> DataFrame:
        """Publish all models with their descriptions, and store the data dictionary."""
        delivery.register_silver(self.lake)
        gold.register_models(self.lake)
        return self.lake.store("reports", "data_dictionary", data_dictionary(self.lake))

    def widen(self) -> None:
        """Add columns to a bronze table. The ingest fills them from its next start on."""
        widen_bronze(self.lake, self.feed, self.args.fields)

    def erase(self) -> DataFrame:
        """Erase the users who have not been seen since a date from bronze, silver and gold."""
        return retention.erase_users_inactive_since(self.lake, self.args.unseen_since)

    def check(self) -> DataFrame:
        """Test the staging views and gold tables against their assertions."""
        gold.register_models(self.lake)
        return gold.check_models(self.lake)

    def run_all(self) -> DataFrame:
        """Ingest, refresh, build and check, one after the other."""
        return end_to_end.run_all_layers(self.topics, self.lake)

    def live(self) -> DataFrame:
        """Keep a table current straight from the topics."""
        return LIVE_TABLES[self.args.table](self.lake).run(self.topics, self.args.every)

    def snapshot(self) -> DataFrame:
        """Publish a live table's current rows as a table that SQL can query."""
        return LIVE_TABLES[self.args.table](self.lake).publish_snapshot()

    def merge(self) -> DataFrame:
        """Add the topics' new messages to a stored table without rebuilding it."""
        table_type, feeds = MERGED_TABLES[self.args.table]
        table = table_type(self.lake)
        if self.args.load_history:
            table.load_history(*[self.lake.bronze[feed].read() for feed in feeds])
        topics = {feed: self.topics[feed] for feed in feeds}
        merge_new_messages(
            table.merge, topics, self.lake, self.args.table, self.args.every
        )
        return table.read()

    def report(self) -> DataFrame:
        """Compute a report and store it under reports/ in the lake."""
        return store_report(
            self.args.name, Inputs(self.lake, self.topics, self.args.as_of)
        )

    def quarantine(self) -> DataFrame:
        """Store the raw rows that cleaning removes, and count them by reason."""
        rejected = rejections.store_quarantine(read_layer(self.lake.bronze), self.lake)
        return rejected.groupBy("feed", "reason").count()

    def compact(self) -> None:
        """Copy a bronze table into few large files, split by ingestion date."""
        compaction.compact_bronze(
            get_evolved_bronze(self.lake, self.feed).read(), self.feed, self.lake
        )

    def register(self) -> DataFrame:
        """Register the silver tables in the catalog."""
        return delivery.register_layer(self.lake)

    def export(self) -> DataFrame:
        """Copy the silver layer to other storage."""
        return delivery.export_layer(self.lake, self.args.destination, self.args.prefix)

    def publish(self) -> None:
        """Send a silver table to its feed's topic as JSON messages."""
        events = self.lake.silver[self.feed].read()
        delivery.publish_events(events, self.feed, self.topics[self.feed])

    def load_warehouse(self) -> DataFrame:
        """Replace the gold tables in the database at spark.cartlake.warehouse.url."""
        return delivery.load_warehouse(self.lake, Warehouse.from_settings(self.spark))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder or URI of the lake")
    parser.add_argument(
        "--database", default="cartlake", help="catalog database to publish in"
    )
    parser.add_argument(
        "--format", default="parquet", help="table format, such as delta"
    )
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    source.add_argument(
        "--topic-folder", help="one subfolder per topic (default: LAKE/topics)"
    )
    parser.add_argument(
        "--topic-option", action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, parents=shared)
        command.set_defaults(job=job)
        return command

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("feed", choices=FEEDS_BY_NAME)
    every = argparse.ArgumentParser(add_help=False)
    every.add_argument(
        "--every", help='run until stopped, with a batch every "10 seconds", say'
    )

    ingest = add(Commands.ingest, every)
    ingest.add_argument(
        "--feeds", nargs="+", choices=FEEDS_BY_NAME, default=list(FEEDS_BY_NAME)
    )
    add(Commands.catch_up, feed)
    add(Commands.preview, feed)
    add(Commands.inspect, feed)
    add(Commands.verify)
    clean = add(Commands.clean, feed)
    clean.add_argument("--input", help="bronze table to read (default: the lake's)")
    clean.add_argument("--output", help="silver table to replace (default: the lake's)")
    add(Commands.refresh).add_argument("--retry-seconds", type=float, default=120)
    add(Commands.build)
    add(Commands.rebuild)
    add(Commands.describe)
    add(Commands.widen, feed).add_argument(
        "fields", help='all added fields: "a string, b int"'
    )
    add(Commands.erase).add_argument(
        "--unseen-since", type=date.fromisoformat, required=True
    )
    add(Commands.check)
    add(Commands.run_all)
    add(Commands.live, every).add_argument("table", choices=LIVE_TABLES)
    add(Commands.snapshot).add_argument("table", choices=LIVE_TABLES)
    merge = add(Commands.merge, every)
    merge.add_argument("table", choices=MERGED_TABLES)
    merge.add_argument(
        "--load-history", action="store_true", help="start from bronze, once"
    )
    report = add(Commands.report)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    add(Commands.quarantine)
    add(Commands.compact, feed)
    add(Commands.register)
    export = add(Commands.export)
    export.add_argument("destination")
    export.add_argument("--prefix", default="silver")
    add(Commands.publish, feed)
    add(Commands.load_warehouse)
    return parser


def _create_cli_session() -> SparkSession:
    """A session in which an interrupt or a termination stops the running streams in good order.

    This replaces PySpark's own handler, which fails while a call into the JVM is waiting.
    """
    spark = build_session()
    for stop_request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_request, signal.default_int_handler)
    return spark


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print the start of its result and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        result = args.job(Commands(spark or _create_cli_session(), args))
    except CartlakeError as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info("stopped")
        return 130
    if result is not None:
        result.show(25, truncate=False)
    return 0
