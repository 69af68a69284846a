"""Customer journey reports: visits, the purchase funnel, attribution and abandoned carts."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions import ColumnOrName, as_column
from cartlake.functions.counts import fill_default
from cartlake.functions.times import DAY, slot_start, is_within
from cartlake.operators.cleaning import filter_timestamped
from cartlake.operators.frames import union_all
from cartlake.operators.sequences import Sequences, asof_join
from cartlake.operators.visits import VIEW_ORDER, VISIT_GAP, group_by_visit
from cartlake.sources.extract import Extract

FUNNEL_PAGES = ("product_detail", "cart", "checkout", "order_confirmation")


def _sortable_view_struct(*columns: str) -> Column:
    """Wrap ``columns`` in a struct whose minimum is the first view and maximum is the last."""
    return F.struct(*VIEW_ORDER, *columns)


def _when_page(page: str | int, value: ColumnOrName) -> Column:
    return F.when(F.col("page_viewed") == page, as_column(value))


def summarize_visits(views: DataFrame) -> DataFrame:
    """Return each visit's time range, totals, entry and exit pages, and first device."""
    return group_by_visit(
        filter_timestamped(views),
        F.count("*").alias("views"),
        F.sum("duration_seconds").alias("seconds"),
        F.min(_sortable_view_struct("page_viewed", "device")).alias("first"),
        F.max(_sortable_view_struct("page_viewed")).alias("last"),
    ).agg(
        F.max("end").alias("visit_end"),
        F.sum("views").alias("view_count"),
        F.sum("seconds").alias("total_seconds"),
        F.min("first")["page_viewed"].alias("entry_page"),
        F.max("last")["page_viewed"].alias("exit_page"),
        F.min("first")["device"].alias("device"),
    )


def compute_funnel_by_device(
    views: DataFrame, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Count the visits per device that reach each funnel step in order.

    ``pages`` must be distinct. Funnel runs are matched within each time slot, then merged across
    a user's slots. Views are shuffled once, and a skewed user's task only merges slot aggregates.
    """
    step_number = F.array_position(F.lit(list(pages)), F.col("page_viewed")).alias(
        "page_viewed"
    )
    views = filter_timestamped(views).select(
        "user_id", *VIEW_ORDER, step_number, "device"
    )
    by_user = Sequences.of(views, ["user_id"], VIEW_ORDER)
    groups = by_user.split_by(slot=slot_start("timestamp", VISIT_GAP))
    visits = union_all(
        _count_steps_reached(group, range(1, len(pages) + 1)) for group in groups
    )

    visit_counts = [
        F.count_if(F.col("reached") >= step) for step in range(len(pages) + 1)
    ]
    step_metrics = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(page).alias("page"),
            visit_counts[step].alias("visits"),
            F.try_divide(visit_counts[step], visit_counts[step - 1]).alias("step_rate"),
        )
        for step, page in enumerate(pages, start=1)
    ]
    device_funnels = visits.groupBy("device").agg(F.array(*step_metrics).alias("steps"))
    return device_funnels.select("device", F.inline("steps"))


def _count_steps_reached(slots: Sequences, steps: range) -> DataFrame:
    """Return each visit's ``device`` and steps ``reached``, given pages encoded as step numbers.

    ``from_k`` is the lowest step from which the views within a slot reach step ``k`` in order. A
    visit has reached step ``k`` if a run through the first ``k`` steps started within it.
    """
    start_step = _when_page(1, F.lit(1))
    for step in steps[:-1]:
        slots = slots.with_last_known(**{f"from_{step}": start_step})
        start_step = _when_page(step + 1, fill_default(f"from_{step}", step + 1))
    visits = group_by_visit(
        slots.rows().withColumn(f"from_{steps[-1]}", start_step),
        F.min(_sortable_view_struct("device"))["device"].alias("device"),
        *[F.min(f"from_{step}").alias(f"from_{step}") for step in steps],
        slot="slot",
        across_slots=partial(_merge_funnel_runs, steps=steps),
    )
    reached = [
        F.when(F.max(f"began_{step}") >= F.col("visit_start"), step) for step in steps
    ]
    return visits.agg(
        F.min_by("device", "start").alias("device"),
        F.greatest(F.lit(0), *reached).alias("reached"),
    )


def _merge_funnel_runs(spans: DataFrame, steps: range) -> DataFrame:
    """Add ``began_k`` to each slot: the start of the slot where its latest run to step ``k`` began.

    A run that enters a slot after step 1 continues the latest run that reached the previous step.
    """
    slot_window = Window.partitionBy("user_id").orderBy("slot")
    preceding_slots = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    for step in steps:
        start_step = F.col(f"from_{step}")
        run_start = F.when(start_step == 1, F.col("start"))
        for prev_step in range(1, step):
            run_start = run_start.when(
                start_step == prev_step + 1,
                F.max(f"began_{prev_step}").over(preceding_slots),
            )
        spans = spans.withColumn(f"began_{step}", run_start)
    return spans


def find_last_view_before_order(
    orders: DataFrame, views: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """As-of join each order to its buyer's last view within ``lookback``, with nulls if none."""
    view_time = F.col("timestamp").alias("view_timestamp")
    attributed = asof_join(
        orders.select("order_id", "user_id", "timestamp"),
        filter_timestamped(views).select(
            "user_id", "session_id", "page_viewed", "device", view_time
        ),
        key="user_id",
        candidate_time="view_timestamp",
        lookback=lookback,
    )
    return attributed.withColumnRenamed("timestamp", "order_timestamp")


def find_abandoned_carts(
    orders: DataFrame, views: DataFrame, grace_period: timedelta = DAY
) -> DataFrame:
    """Find visits with a cart view whose user placed no order within the conversion window.

    The window runs from the first cart view to ``grace_period`` after the last. It is at least
    ``grace_period`` long, so if it contains any order it also contains the first or last order of
    a time slot of that length. Keeping only those bounds a user's orders by the number of slots,
    as is already the case for their visits.
    """
    visits = group_by_visit(
        filter_timestamped(views),
        F.min(_sortable_view_struct("device")).alias("first"),
        F.min(_when_page("cart", "timestamp")).alias("first_cart_at"),
        F.max(_when_page("cart", "timestamp")).alias("last_cart_at"),
        F.bool_or(F.col("page_viewed") == "checkout").alias("reached_checkout"),
    ).agg(
        F.min("first")["device"].alias("device"),
        F.min("first_cart_at").alias("first_cart_at"),
        F.max("last_cart_at").alias("last_cart_at"),
        F.bool_or("reached_checkout").alias("reached_checkout"),
    )
    order_times = (
        filter_timestamped(orders)
        .groupBy("user_id", slot_start("timestamp", grace_period))
        .agg(
            F.array_distinct(F.array(F.min("timestamp"), F.max("timestamp"))).alias(
                "times"
            )
        )
        .select("user_id", F.explode("times").alias("ordered_at"))
    )
    descending_window = Window.partitionBy("user_id").orderBy(
        F.desc(F.coalesce("ordered_at", "first_cart_at"))
    )
    is_converted = fill_default(
        is_within("last_cart_at", "next_order_at", grace_period), False
    )
    return (
        union_all([visits.where(F.isnotnull("first_cart_at")), order_times])
        .withColumn("next_order_at", F.min("ordered_at").over(descending_window))
        .where(F.isnull("ordered_at") & ~is_converted)
        .select("user_id", "visit_start", "device", "last_cart_at", "reached_checkout")
    )


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the extract's page views into visits."""
    return summarize_visits(Extract(spark, data_dir).clean(SESSIONS))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's funnel from product page to order confirmation, by device."""
    views = Extract(spark, data_dir).stored_clean(
        SESSIONS, without=["duration_seconds"]
    )
    return compute_funnel_by_device(views)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the extract with its last-touch page view."""
    extract = Extract(spark, data_dir)
    return find_last_view_before_order(
        extract.stored_clean(ORDERS, without=["product_id", "amount", "status"]),
        extract.stored_clean(SESSIONS, without=["duration_seconds"]),
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits in the extract that reached the cart but did not convert within a day."""
    extract = Extract(spark, data_dir)
    return find_abandoned_carts(extract.clean(ORDERS), extract.clean(SESSIONS))
