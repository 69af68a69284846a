import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.llm import exact_dedup
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows


def corpus():
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices("ab \t\n ", k=rng.randint(0, 5))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *["the  hot text"] * 100,
        "long " * 50_000,
        "long\n" * 50_000,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def reference_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    return sorted(expected, key=repr)


def test_duplicate_groups_match_reference(spark):
    actual_df = exact_dedup.find_exact_duplicates(documents(spark, corpus()))
    assert sorted_rows(actual_df) == reference_duplicates(corpus())


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_bytes, F.length])
def test_hash_collisions_and_salting_do_not_affect_results(
    spark, at_scale, content_hash
):
    actual_df = exact_dedup.find_exact_duplicates(
        documents(spark, corpus()), content_hash
    )
    assert sorted_rows(actual_df) == reference_duplicates(corpus())


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b"),
        (0, "b"),
        (None, "a"),
    ]
    docs = documents(spark, [*rows, (None, "c"), (None, "c"), (7, None), (8, "")])
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(0, "b", None), (1, "a", "x"), (7, None, None), (None, "c", None)]
    assert sorted_rows(deduped_df.drop("source")) == expected


def test_keeps_same_rows_when_duplicates_exceed_broadcast_limit(spark, at_scale):
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, corpus() * 2))
    expected = [
        (doc_id,)
        for doc_id, _, _, is_canonical, _ in reference_duplicates(corpus())
        if is_canonical
    ]
    assert sorted_rows(deduped_df.select("doc_id")) == sorted(expected, key=repr)
