import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlake.errors import CartlakeError
from cartlake.sources import changelog
from cartlake.sources.changelog import DELETED, ChangeLog
from tests.support.compare import assert_same_rows, shuffled_scans
from tests.support.shop import make_dataframe

SCHEMA = "key int, event_day int, value int"


@pytest.fixture
def log(lake, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 4)
    return ChangeLog(lake, lake.path("log"), SCHEMA, ["key"])


def test_versioned_reads_match_in_memory_reference(spark, log):
    rng, latest_by_key, expected_by_version = random.Random(2), {}, []
    for version in range(10):
        changes = [
            (key, key % 3, version, rng.random() < 0.3)
            for key in rng.sample(range(8), 3)
        ]
        log.commit(
            version,
            make_dataframe(spark, f"{SCHEMA}, {DELETED} boolean", changes).coalesce(1),
        )
        latest_by_key |= {row[0]: row for row in changes}
        expected_by_version.append(
            [row[:3] for row in latest_by_key.values() if not row[3]]
        )

    assert log.latest_version() == 9
    for version in (0, 3, 7, 8, 9):
        assert_same_rows(log.read(version), expected_by_version[version])
    scanned_dirs = {
        re.search(r"log/(\w+)/0*(\d+)", file).groups()
        for file in log.read().inputFiles()
    }
    assert scanned_dirs == {("snapshots", "8"), ("changes", "8"), ("changes", "9")}

    lookup_df = make_dataframe(spark, "event_day int", [(1,), (1,)])
    assert_same_rows(
        log.lookup(lookup_df, 9), [row for row in expected_by_version[9] if row[1] == 1]
    )


def test_failed_commit_is_not_visible_and_can_be_retried(spark, log):
    assert_same_rows(log.read(), [])
    df = spark.range(1).select(F.lit(1).alias("key"), F.col("id").alias("value"))
    log.commit(0, df)
    with pytest.raises(Exception, match="disk full"):
        log.commit(1, df.withColumn("value", F.raise_error("disk full")))
    assert_same_rows(log.read(), [(1, None, 0)])

    log.commit(1, df.withColumn("value", F.lit(5)))
    assert_same_rows(log.read(), [(1, None, 5)])
    with pytest.raises(CartlakeError, match="moved past version 0"):
        log.commit(0, df)


def test_lookup_prunes_buckets_without_shuffling_snapshot(spark, lake, fixed_shuffles):
    keys_df = spark.range(10_000).select(F.col("id").alias("key"))
    ChangeLog(lake, lake.path("ids"), "key long", ["key"]).start_from(keys_df)
    other_lake = replace(lake, database=f"{lake.database}_later")
    log = ChangeLog(other_lake, lake.path("ids"), "key long", ["key"])

    single_key_df = log.lookup(keys_df.where("key = 7"), -1)
    multi_key_df = log.lookup(keys_df.where("key < 5000"), -1)
    assert (single_key_df.collect(), multi_key_df.count()) == ([(7,)], 5000)
    assert (
        "SelectedBucketsCount: 1 out of"
        in single_key_df._jdf.queryExecution().executedPlan().toString()
    )
    assert shuffled_scans(multi_key_df) == shuffled_scans(log.read()) == []
