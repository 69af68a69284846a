"""Rebuild silver and gold in one best-effort run, preserving any table that cannot be rebuilt."""

from collections.abc import Sequence
from functools import partial

from cartlake.errors import StepsFailed
from cartlake.plans.gold import MARTS, Mart, try_build_models
from cartlake.plans.silver import rebuild_table
from cartlake.session import try_run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Layer


def rebuild_tables(bronze: Layer, lake: Lake, marts: Sequence[Mart] = MARTS) -> None:
    """Rebuild the silver table of each feed in ``bronze``, then the downstream gold tables.

    Raises:
        StepsFailed: Lists the tables that failed to write and those skipped due to an upstream
            failure. All of them keep their existing data, and the run is safe to retry.
    """
    step_names = {feed: f"silver_{feed.name}" for feed in bronze}
    steps = {
        step_names[feed]: partial(rebuild_table, table, lake.silver[feed], feed)
        for feed, table in bronze.items()
    }
    audits, failed_silver = try_run_concurrently(lake.spark, steps)
    rebuilt_feeds = [feed for feed in bronze if step_names[feed] in audits]
    failed_models, skipped = try_build_models(lake, rebuilt_feeds, marts)
    if failures := failed_silver | failed_models:
        raise StepsFailed("rebuild", failures, skipped)
