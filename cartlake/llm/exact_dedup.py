"""Exact deduplication of texts after collapsing each run of whitespace to a single space.

Texts are grouped by a 128-bit hash, which avoids shuffling the text itself. Only rows that share a
hash are then re-read and compared byte by byte, so even a crafted collision cannot merge different
texts. Every grouping uses partial aggregation before the shuffle, regardless of group size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.corpus import WHITESPACE_PATTERN, identity, text_or_empty
from cartlake.llm.frames import (
    join_documents,
    keep_representatives,
    join_lookup,
    broadcast_if_small,
    stored,
)
from cartlake.operators.skew import SaltedRows

ContentHash = Callable[[Column], Column]

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))"
)


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the smallest id in the duplicate group, with nulls sorted last. Null and empty
    texts are treated as equal. Rows that share the smallest id all count towards ``group_size`` and
    are all marked ``kept``. ``text_sha256`` identifies the normalised text across runs.
    """
    keep_id = F.col("leader.doc_id")
    return _group_duplicates(docs, content_hash).select(
        "identity.doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        keep_id.eqNullSafe(F.col("identity.doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with ``keep_id``, with all its columns."""
    return keep_representatives(
        docs, _group_duplicates(docs, content_hash).where(F.col("group_size") > 1)
    )


def _group_duplicates(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    """Return each row's ``identity`` and ``sha256`` and its group's ``leader`` and ``group_size``."""
    texts = docs.select(identity().alias("identity"), text_or_empty().alias("text"))

    def add_hashes(df: DataFrame) -> DataFrame:
        normalised = df.withColumn(
            "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
        )
        text = F.col("text")
        return normalised.withColumns(
            {"hash": content_hash(text), "sha256": F.unhex(F.sha2(text, 256))}
        )

    def find_duplicate_hashes(df: DataFrame) -> DataFrame:
        return stored(
            df.groupBy("hash").count().where(F.col("count") > 1).select("hash")
        )

    digests = stored(add_hashes(texts).drop("text"))

    def fetch_texts(hashes: DataFrame) -> DataFrame:
        doc_keys = stored(
            join_lookup(digests, hashes, ["hash"], spread_by="identity").select(
                "identity"
            )
        )
        return add_hashes(join_documents(texts, doc_keys, "identity", "left_semi"))

    def group_by_text(df: DataFrame) -> DataFrame:
        aggregations = (
            F.min("identity").alias("leader"),
            F.count("*").alias("group_size"),
        )
        return df.groupBy("hash", "text").agg(*aggregations)

    groups = stored(
        group_by_text(fetch_texts(find_duplicate_hashes(digests))).drop("text")
    )
    collisions = find_duplicate_hashes(groups)
    if collisions.isEmpty():
        grouped = join_lookup(
            digests, groups, ["hash"], spread_by="identity", how="left"
        )
    else:
        noncolliding_digests, noncolliding_groups = (
            df.join(broadcast_if_small(collisions), "hash", "left_anti")
            for df in (digests, groups)
        )
        colliding_texts = stored(fetch_texts(collisions))
        salted = SaltedRows(colliding_texts, ["hash", "text"], spread_by="identity")
        resolved_collisions = salted.join(group_by_text(colliding_texts))
        grouped = join_lookup(
            noncolliding_digests,
            noncolliding_groups,
            ["hash"],
            spread_by="identity",
            how="left",
        )
        grouped = grouped.unionByName(resolved_collisions.drop("text"))
    return grouped.select(
        "identity",
        "sha256",
        F.coalesce("leader", "identity").alias("leader"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
