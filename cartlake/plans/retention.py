"""Data retention: erase the rows of users who have been inactive beyond the retention period.

Stop the ingestion streams and the daily job first, and complete any interrupted erasure before
restarting them. The streams then resume from their checkpoints.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.analytics import DEFAULT_REPORTING_DATE
from cartlake.errors import CartlakeError, ChecksFailed
from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.times import midnight
from cartlake.operators.frames import group_count, literal_frame, union_all
from cartlake.operators.skew import broadcast_if_small
from cartlake.plans.evolution import create_bronze_lake
from cartlake.plans.gold import DIM_USERS, FACT_ORDERS
from cartlake.plans.rebuild import rebuild_tables
from cartlake.session import materialize, run_concurrently
from cartlake.sources import paths
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Table

RETENTION = timedelta(days=90)

_USER_FEEDS = (ORDERS, SESSIONS)
_USER_MARTS = (FACT_ORDERS, DIM_USERS)
_BRONZE = {f"bronze_{feed.name}": feed for feed in _USER_FEEDS}
_REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint,
    users_deleted bigint, users_after bigint
"""

_TableCounts = tuple[int, int, int]


def get_user_tables(lake: Lake) -> Mapping[str, Table]:
    return {
        **{name: lake.bronze[feed] for name, feed in _BRONZE.items()},
        **{f"silver_{feed.name}": lake.silver[feed] for feed in _USER_FEEDS},
        **{mart.name: lake.gold(mart.name) for mart in _USER_MARTS},
    }


def summarize_user_activity(lake: Lake) -> DataFrame:
    """Return ``last_seen`` and row counts per bronze table for each ``user_id``, including null."""
    events = union_all(
        lake.bronze[feed]
        .read()
        .select("user_id", "ingestion_timestamp", F.lit(True).alias(name))
        for name, feed in _BRONZE.items()
    )
    counts = [F.count(name).alias(name) for name in _BRONZE]
    return events.groupBy("user_id").agg(
        F.max("ingestion_timestamp").alias("last_seen"), *counts
    )


def find_dormant_users(activity: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the users with no rows, valid or invalid, ingested on or after ``cutoff_date``.

    ``activity`` is the output of :func:`summarize_user_activity`.
    """
    return activity.where(_is_dormant(cutoff_date)).select("user_id")


def _is_dormant(cutoff_date: date) -> Column:
    return F.isnotnull("user_id") & (F.col("last_seen") < midnight(cutoff_date))


def erase_users_inactive_since(lake: Lake, cutoff_date: date) -> DataFrame:
    """Erase dormant users from bronze, silver and gold, and return a per-table audit report.

    Cleaning and aggregation are not rerun. Bronze is processed last because it determines which
    users are dormant, so a rerun still finds every user with rows left to erase.

    Raises:
        StepsFailed: If a table cannot be rewritten, or still contains a dormant user afterwards.
    """
    tables = get_user_tables(lake)
    if not all(table.is_plain for table in tables.values()):
        raise CartlakeError(
            f"erase from {lake.table_format} tables with their DELETE and VACUUM"
        )
    for table in tables.values():
        _finish_erasure(table)
    activity = materialize(summarize_user_activity(lake))
    dormant = broadcast_if_small(materialize(find_dormant_users(activity, cutoff_date)))
    bronze_counts = _get_bronze_counts(activity, cutoff_date)
    report_rows = []
    for is_bronze in (False, True):
        table_names = [
            name for name in tables if name.startswith("bronze") == is_bronze
        ]
        steps = {
            name: partial(
                _erase_and_verify, name, tables[name], dormant, bronze_counts.get(name)
            )
            for name in table_names
        }
        report_rows += run_concurrently(lake.spark, "erasure", steps).values()
    return literal_frame(lake.spark, report_rows, _REPORT_SCHEMA)


def _erase_and_verify(
    name: str, table: Table, dormant: DataFrame, before: _TableCounts | None
) -> tuple:
    table_copies = table.replaced_versions()
    draft = table.beside("drafts")
    if paths.is_complete(table.spark, draft.path):
        table_copies.append(draft)
    for table_copy in table_copies:
        _finish_erasure(table_copy)
        if _get_table_counts(table_copy, dormant)[-1]:
            _erase(table_copy, dormant)
    rows_before, users_before, dormant_before = before or _get_table_counts(
        table, dormant
    )
    if dormant_before:
        _erase(table, dormant)
    rows_after, users_after, dormant_after = _get_table_counts(table, dormant)
    if dormant_after:
        raise ChecksFailed(f"{name} still holds {dormant_after} dormant users")
    return (
        name,
        rows_before,
        rows_before - rows_after,
        rows_after,
        users_before - users_after,
        users_after,
    )


def _get_table_counts(table: Table, dormant: DataFrame) -> _TableCounts:
    """Return the number of rows, distinct users and dormant users in a table."""
    user_counts = group_count(table.read(), "user_id")
    flagged = user_counts.join(
        dormant.withColumn("is_dormant", F.lit(True)), "user_id", "left"
    )
    return flagged.agg(
        F.zeroifnull(F.sum("n")), F.count("user_id"), F.count("is_dormant")
    ).first()


def _get_bronze_counts(
    activity: DataFrame, cutoff_date: date
) -> dict[str, _TableCounts]:
    """Return the same counts as :func:`_get_table_counts` for each bronze table.

    Reuses the output of :func:`summarize_user_activity` to avoid another scan.
    """

    def build_counts_struct(name: str) -> Column:
        has_rows = F.col(name) > 0
        user_count = F.count_if(has_rows & F.isnotnull("user_id"))
        dormant_count = F.count_if(has_rows & _is_dormant(cutoff_date))
        return F.struct(F.zeroifnull(F.sum(name)), user_count, dormant_count).alias(
            name
        )

    return activity.agg(*map(build_counts_struct, _BRONZE)).first().asDict()


def _erase(table: Table, dormant: DataFrame) -> None:
    """Erase dormant users' rows, staging the retained rows before modifying the table.

    Schemas are merged on read to preserve columns added by schema evolution.
    """
    df = table.read_as_stored(mergeSchema="true")
    retained_rows = df.join(dormant, "user_id", "left_anti").select(*df.columns)
    table.beside("retained").overwrite_in_place(retained_rows)
    _finish_erasure(table)


def _finish_erasure(table: Table) -> None:
    """Replace the table with its retained rows if fully staged, keeping no previous version."""
    retained = table.beside("retained")
    if paths.is_complete(table.spark, retained.path):
        table.overwrite_in_place(retained.read_as_stored().limit(0))
        table.swap_in(retained)


def erase_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables with user data, erase users inactive for 90 days and return the report."""
    lake = create_bronze_lake(Extract(spark, data_dir), *_USER_FEEDS)
    rebuild_tables({feed: lake.bronze[feed] for feed in _USER_FEEDS}, lake, _USER_MARTS)
    return erase_users_inactive_since(lake, DEFAULT_REPORTING_DATE - RETENTION)
