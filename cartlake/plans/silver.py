"""Rebuild the silver layer: one valid row per id, with a parsed event timestamp."""

import logging
import time
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from cartlake.errors import CartlakeError, ChecksFailed
from cartlake.feeds import INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.operators.checks import NotNull, Unique, raise_if_failed, run_checks
from cartlake.operators.cleaning import clean
from cartlake.operators.decoding import with_audit_timestamp
from cartlake.operators.frames import count_each, literal_frame
from cartlake.session import run_concurrently
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.paths import overlaps
from cartlake.sources.tables import Layer, Table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "feed string, bronze_rows bigint, silver_rows bigint, rows_removed bigint, verified boolean"


@dataclass(frozen=True)
class CleaningAudit:
    """Input and output row counts of a silver rebuild."""

    bronze_rows: int
    silver_rows: int

    @property
    def rows_removed(self) -> int:
        """Total number of duplicate and invalid rows dropped."""
        return self.bronze_rows - self.silver_rows


def to_silver(bronze: DataFrame, feed: Feed, now: Column | None = None) -> DataFrame:
    """Clean the bronze rows and add a ``processed_timestamp`` audit column."""
    return with_audit_timestamp(clean(bronze, feed), "processed_timestamp", now)


def rebuild_table(bronze: Table, silver: Table, feed: Feed) -> CleaningAudit:
    """Fully overwrite one silver table and return the input and output row counts.

    Both counts come from file metadata. Metrics collected during the write would overcount when
    tasks are retried after an executor is lost.
    """
    if overlaps(bronze.spark, bronze.path, silver.path):
        raise CartlakeError(
            f"writing to {silver.path} would overwrite the bronze table"
        )
    raw_events = bronze.read()
    count_source = bronze.read_for_counting()
    if set(count_source.inputFiles()) != set(raw_events.inputFiles()):
        # A concurrent ingest has just written rows that this rebuild will not read.
        count_source = raw_events
    silver.overwrite(to_silver(raw_events, feed))
    audit = CleaningAudit(*count_each(count_source, silver.read_for_counting()))
    log.info(
        "%s: %d bronze rows, %d silver rows, %d removed",
        feed.name,
        audit.bronze_rows,
        audit.silver_rows,
        audit.rows_removed,
    )
    return audit


def rebuild_layer(
    bronze: Layer, lake: Lake, retry_delay: timedelta = timedelta(0)
) -> dict[str, CleaningAudit]:
    """Rebuild the silver table of each feed in ``bronze`` concurrently, with one retry each."""

    def rebuild_with_retry(feed: Feed) -> CleaningAudit:
        try:
            return rebuild_table(bronze[feed], lake.silver[feed], feed)
        except Exception:
            log.exception(
                "rebuilding %s failed; trying once more in %s", feed.name, retry_delay
            )
            time.sleep(retry_delay.total_seconds())
            return rebuild_table(bronze[feed], lake.silver[feed], feed)

    steps = {feed.name: partial(rebuild_with_retry, feed) for feed in bronze}
    return run_concurrently(lake.spark, "silver rebuild", steps)


def verify_table(silver: Table, feed: Feed) -> None:
    """Raise unless the table is readable, has the expected schema and has unique, non-null ids."""
    df = silver.read_as_stored()
    actual = df.schema.simpleString()
    expected = feed.silver_schema.simpleString()
    if actual != expected:
        raise ChecksFailed(f"expected {expected}, found {actual}")
    rules = [Unique(feed.key), NotNull(feed.key)]
    raise_if_failed(run_checks({feed.name: df}, {feed.name: rules}))


def refresh_layer(
    bronze: Layer, lake: Lake, retry_delay: timedelta = timedelta(0)
) -> DataFrame:
    """Run the daily refresh: rebuild all silver tables, verify them and reconcile row counts.

    Raises:
        StepsFailed: If a rebuild fails twice, in which case verification is skipped, or if a
            written table fails verification. The run is safe to retry.
    """
    audits = rebuild_layer(bronze, lake, retry_delay)
    checks = {
        feed.name: partial(verify_table, lake.silver[feed], feed) for feed in bronze
    }
    verified = run_concurrently(lake.spark, "silver verification", checks)
    report_rows = [
        (
            name,
            audit.bronze_rows,
            audit.silver_rows,
            audit.rows_removed,
            name in verified,
        )
        for name, audit in audits.items()
    ]
    return literal_frame(lake.spark, report_rows, _REPORT_SCHEMA)


def create_silver_lake(spark: SparkSession, data_dir: str, *feeds: Feed) -> Lake:
    """Create a scratch lake with silver tables for ``feeds``, built from an extract."""
    lake = Lake.scratch(spark)
    bronze = Extract(spark, data_dir).bronze
    rebuild_layer({feed: bronze[feed] for feed in feeds}, lake)
    return lake


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the silver order table."""
    return create_silver_lake(spark, data_dir, ORDERS).silver[ORDERS].read()


def silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the silver page view table."""
    return create_silver_lake(spark, data_dir, SESSIONS).silver[SESSIONS].read()


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the silver stock movement table."""
    return create_silver_lake(spark, data_dir, INVENTORY).silver[INVENTORY].read()


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each feed's row counts before and after cleaning."""
    return refresh_layer(Extract(spark, data_dir).bronze, Lake.scratch(spark))
