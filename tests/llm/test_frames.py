import pytest
from pyspark.sql import functions as F

from cartlake.llm import frames
from cartlake.llm.corpus import identity
from tests.llm.support import documents, sorted_rows

N_ROWS = 5000


@pytest.fixture(scope="module")
def rows(spark):
    docs = [
        *((n * 7919 - 10**6, f"text {n}") for n in range(N_ROWS)),
        *[(None, "text 0")] * 2,
    ]
    return frames.stored(
        documents(spark, docs).select(identity().alias("identity"), "text")
    )


@pytest.fixture(scope="module")
def tenth(rows):
    return frames.stored(
        rows.where(F.col("text").endswith("0")).select("identity").distinct()
    )


def count_shuffled_text_rows(plan):
    """Count the rows written by shuffles that include ``text`` in an executed physical plan."""
    shuffles_text = plan.nodeName() == "Exchange" and "text" in list(
        plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    children = plan.children()
    return records_written + sum(
        count_shuffled_text_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "words", [1, 20, 1 << 20], ids=["saturated", "crowded", "roomy"]
)
def test_matches_plain_join_for_any_bloom_filter_size(
    rows, tenth, at_scale, monkeypatch, how, words
):
    monkeypatch.setattr(frames, "MAX_SIEVE_WORDS", words)
    joined_df = frames.join_documents(rows, tenth, "identity", how)
    assert sorted_rows(joined_df) == sorted_rows(rows.join(tenth, "identity", how))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_most_unmatched_texts_are_not_shuffled(
    rows, tenth, fixed_shuffles, monkeypatch, how
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    joined_df = frames.join_documents(rows, tenth, "identity", how)
    joined_df.collect()
    n_shuffled = count_shuffled_text_rows(
        joined_df._jdf.queryExecution().executedPlan()
    )
    assert 0.1 * N_ROWS <= n_shuffled <= 0.12 * N_ROWS
