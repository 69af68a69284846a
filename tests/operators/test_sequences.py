import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartlake.operators.sequences import Sequences, asof_join
from cartlake.operators.skew import SaltedRows, build_hot_key_predicate
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.shop import at, make_dataframe

pytestmark = pytest.mark.usefixtures("split_small_groups")

SCHEMA = "key string, time int, id int, value long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: half share one key and time, so time bucketing cannot split them."""
    rng = random.Random(3)
    key_times = [("hot", 0)] * 400
    key_times += [(f"k{rng.randrange(90)}", rng.randrange(3)) for _ in range(400)]
    return [
        (*key_time, n, n if rng.random() < 0.05 else None)
        for n, key_time in enumerate(key_times)
    ]


def reference_window_values(sequence):
    """Yield each row with its lag, lead, running sum and last non-null value, in plain Python."""
    values = [None, *[value for *_, value in sequence], None]
    for position, row in enumerate(sequence, start=1):
        non_null = [value for value in values[: position + 1] if value is not None]
        running_values = (sum(non_null), non_null[-1]) if non_null else (None, None)
        yield *row, values[position - 1], values[position + 1], *running_values


def test_window_functions_match_reference_per_key(spark, rows):
    sequences = Sequences.of(
        make_dataframe(spark, SCHEMA, rows), ["key"], ["time", "id"]
    )
    assert sequences.hot is not None
    result = (
        sequences.with_previous(previous="value")
        .with_next(following="value")
        .with_running_sum(total="value")
        .with_last_known(known="value")
    )
    by_key = groupby(sorted(rows), key=lambda row: row[0])
    assert_same_rows(
        result.rows(),
        [row for _, group in by_key for row in reference_window_values(list(group))],
    )


def test_without_keys_all_rows_form_one_sequence(spark, rows):
    numbered = Sequences.of(
        make_dataframe(spark, SCHEMA, rows), [], ["id"]
    ).with_running_sum(n=F.lit(1))
    assert_same_rows(
        numbered.rows().select("id", "n"), [(n, n + 1) for n in range(len(rows))]
    )


def test_split_by_resets_each_period_and_distributes_hot_key(
    spark, rows, fixed_shuffles
):
    sequences = Sequences.of(
        make_dataframe(spark, SCHEMA, rows), ["key"], ["time", "id"]
    )
    result_rows = []
    for group in sequences.split_by(period=F.col("time")):
        numbered_df = group.with_running_sum(n=F.lit(1)).rows()
        result_rows += collect_sorted_rows(
            numbered_df.select("key", "id", "n", F.spark_partition_id())
        )
    periods = groupby(sorted(rows), key=lambda row: row[:2])
    expected = [
        (row[2], n) for _, period in periods for n, row in enumerate(period, start=1)
    ]
    assert sorted(row[1:3] for row in result_rows) == sorted(expected)
    partition_counts = Counter(row[-1] for row in result_rows if row[0] == "hot")
    assert max(partition_counts.values()) < 0.4 * partition_counts.total()


def test_hot_key_predicate_matches_only_skewed_keys(spark, rows):
    df = make_dataframe(spark, SCHEMA, rows)
    assert_same_rows(
        df.where(build_hot_key_predicate(df, ["key"])).select("key").distinct(),
        [("hot",)],
    )
    assert build_hot_key_predicate(df, ["id"]) is None


def test_salted_join_does_not_drop_or_duplicate_rows(spark, rows):
    labels_df = make_dataframe(
        spark, "key string, label string", [("hot", "H"), ("k1", "K")]
    )
    joined_df = SaltedRows(
        make_dataframe(spark, SCHEMA, rows), ["key"], spread_by="id"
    ).join(labels_df, "left")
    assert_same_rows(
        joined_df, [(*row, {"hot": "H", "k1": "K"}.get(row[0])) for row in rows]
    )


def test_hot_key_is_distributed_across_partitions(spark, rows, fixed_shuffles):
    df = make_dataframe(spark, SCHEMA, rows)
    windowed_df = (
        Sequences.of(df, ["key"], ["time", "id"]).with_previous(previous="value").rows()
    )
    joined_df = SaltedRows(df, ["key"], spread_by="id").join(df.groupBy("key").count())
    for result_df in (windowed_df, joined_df):
        result_rows = collect_sorted_rows(
            result_df.withColumn("task", F.spark_partition_id())
        )
        partition_counts = Counter(row[-1] for row in result_rows if row[0] == "hot")
        assert max(partition_counts.values()) < 0.4 * partition_counts.total()


def test_asof_join_lookback_bounds_are_inclusive(spark):
    noon = at("2026-01-07T12:00")
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    events = {
        "same time": (noon, "b"),
        "at the limit": (noon + hour, "b"),
        "too late": (noon + hour + microsecond, None),
        "too early": (noon - microsecond, None),
        "undated": (None, None),
    }
    candidates = [
        ("u", "a", noon),
        ("u", "b", noon),
        ("u", "c", None),
        ("v", "d", noon),
    ]
    rows = [("u", name, time) for name, (time, _) in events.items()]
    joined_df = asof_join(
        make_dataframe(spark, "user string, id string, timestamp timestamp", rows),
        make_dataframe(
            spark, "user string, matched string, seen_at timestamp", candidates
        ),
        key="user",
        candidate_time="seen_at",
        lookback=hour,
    )
    expected = [(name, match) for name, (_, match) in events.items()]
    assert_same_rows(joined_df.select("id", "matched"), expected)
