"""Compare the funnel with a plain-Python reference implementation on synthetic page views."""

import random
from datetime import timedelta
from itertools import product

import pytest

from cartlake import SESSIONS
from cartlake.analytics.journeys import FUNNEL_PAGES, compute_funnel_by_device
from cartlake.operators import sequences
from cartlake.operators.visits import VISIT_GAP
from tests.support.compare import assert_same_rows
from tests.support.faults import failing
from tests.support.shop import at, make_dataframe

pytestmark = pytest.mark.usefixtures("split_small_groups")

NOON = at("2026-01-07T12:00")


def generate_views(user, n_views, gap_minutes):
    """Yield random page views for one user, with time gaps sampled from ``gap_minutes``."""
    rng, time = random.Random(repr(user)), NOON
    for view_id in rng.sample(range(n_views), n_views):
        time += timedelta(minutes=rng.choice(gap_minutes))
        page = rng.choice([*FUNNEL_PAGES * 3, "Cart", "", None])
        yield f"{user}-{view_id}", user, page, 5, rng.choice(["mobile", "", None]), time


def reference_funnel(views, pages):
    visits, latest_visits = [], {}
    timestamped_views = [view for view in views if view[-1] is not None]
    for _, user, page, _, device, time in sorted(
        timestamped_views, key=lambda view: (view[-1], view[0])
    ):
        if user not in latest_visits or time - latest_visits[user]["end"] > VISIT_GAP:
            latest_visits[user] = {"device": device, "reached": 0}
            visits.append(latest_visits[user])
        visit = latest_visits[user]
        visit["end"] = time
        if visit["reached"] < len(pages) and page == pages[visit["reached"]]:
            visit["reached"] += 1
    for device in {visit["device"] for visit in visits}:
        depths = [visit["reached"] for visit in visits if visit["device"] == device]
        for step, page in enumerate(pages, start=1):
            prev_count, count = (
                sum(depth >= n for depth in depths) for n in (step - 1, step)
            )
            yield device, step, page, count, count / prev_count if prev_count else None


def assert_matches_reference(spark, views, pages=FUNNEL_PAGES):
    funnel_df = compute_funnel_by_device(
        make_dataframe(spark, SESSIONS.clean_schema, views), pages
    )
    assert_same_rows(funnel_df, reference_funnel(views, pages))


def test_all_short_paths_match_reference_across_time_slot_boundaries(spark):
    views = []
    paths = product(product(FUNNEL_PAGES, repeat=5), product([0, 1], repeat=4))
    for user, (pages, gap_flags) in enumerate(paths):
        for n, page in enumerate(pages):
            time = NOON + sum(gap_flags[:n]) * VISIT_GAP
            views.append((f"{user}-{n}", f"u{user}", page, 5, str(gap_flags), time))
    assert_matches_reference(spark, views)


@pytest.mark.parametrize("pages", [FUNNEL_PAGES, FUNNEL_PAGES[:1]])
def test_handles_hot_keys_ties_duplicates_and_nulls(spark, pages):
    views = [
        *generate_views("guest", 900, [0, 1, 5, 5, 10] * 4 + [30, 31]),
        *generate_views("stuck", 300, [0]),
    ]
    for user in [None, "", *map(str, range(40))]:
        views += generate_views(user, 30, [0, 10, 20] * 3 + [30, 31])
    views += [*views[::7], ("undated", "guest", FUNNEL_PAGES[0], 5, "tablet", None)]
    assert_matches_reference(spark, views, pages)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])


def test_views_are_shuffled_once_and_sorted_once_even_with_a_hot_key(spark, capsys):
    views = list(generate_views("guest", 400, [20]))
    for user in range(100):
        views += generate_views(str(user), 8, [20])
    with failing(sequences, "materialize", when=lambda _: True):
        compute_funnel_by_device(
            make_dataframe(spark, SESSIONS.clean_schema, views)
        ).explain()
    plan = capsys.readouterr().out
    # One shuffle each for regular views, hot-key views, hot-key time slots and per-device totals.
    assert plan.count("Exchange") == 4
    # Views and visits are sorted for both regular and hot keys, plus one sort for hot-key slots.
    assert plan.count("- Sort [") == 5
