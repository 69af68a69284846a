"""Tests for the queries and the corpus pipeline on realistic, edge-case and empty tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlake.llm import packing, queries, specifications
from cartlake.llm.corpus import read_documents, read_labels
from cartlake.llm.frames import stored
from cartlake.llm.tokenizing import ID_TYPE, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMA, prose, sorted_rows

PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.language_model_scores,
    queries.secret_spans,
    queries.exact_copies,
    queries.source_mix,
    queries.token_record_digests,
    queries.toxicity_scores,
    queries.near_copies,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity document key count n size start length score kept toxic hash leader node label "
    "words block uses ids piece offset owner _range _salt a.b"
).split()

EDGE_CASE_ROWS = [
    *(
        (n, text, ["en", None][n % 2], ["a", None, "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, prose(1, 40_000), "de", "a"),
    (21, "x" * 20_000, "de", "a"),
    *[(22, prose(2), "en", "b")] * 3,
    (22, prose(3), "en", "b"),
    (None, prose(4), "en", "b"),
    (None, None, None, None),
]


def write_tables(corpus_dir, rows, labels):
    docs_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        docs_table = docs_table.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    pq.write_table(docs_table, corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    labels = [(n, 0) for n in range(1, 23)] + [(0, 1), (3, 1), (4, None), (None, 1)]
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_ROWS, labels)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, query):
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(None not in tuple(row) for row in rows if row.doc_id is not None)
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, odd_corpus, empty_corpus, name, stage
):
    docs_df = read_documents(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    if stage is corpus_pipeline.pack_sequences:
        assert result_df.where("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set() < set(result_df.collect()) <= set(docs_df.collect())
    assert stage(spark, read_documents(spark, empty_corpus), empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, specifications.EXACT_DUPLICATES_SQL),
        (queries.quality_verdicts, specifications.TEXT_MEASURES_SQL),
    ],
    ids=["exact_copies", "text_measures"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual_df = query(spark, sample_dir).select(*expected.columns)
        assert sorted_rows(actual_df) == sorted(expected.fetchall(), key=repr)


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels_df = read_labels(spark, sample_dir)
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    rows = [row for row in verdicts_df.collect() if not row.base_failed]
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows)


def test_language_detection_is_accurate_on_holdout(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir)
    rows = predictions_df.join(
        read_documents(spark, sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_context_mixing_beats_word_count_baseline_with_oov_penalty(spark, sample_dir):
    holdout_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    # The baseline ignores the cost of encoding OOV words, so add a mild penalty of two bytes each.
    oov_penalty = (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(256**2))
    model_score, baseline_score = holdout_df.agg(
        F.sum("score"), F.sum(F.col("base_score") - oov_penalty)
    ).first()
    assert baseline_score < model_score < 0


def test_toxicity_has_high_recall_and_specificity_on_holdout(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    rows = scored_df.join(read_labels(spark, large_sample_dir), "doc_id").collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    texts = [prose(1, 1500), prose(2), prose(3), ""]
    corpus_dir = write_tables(tmp_path, list(enumerate(texts)), [])
    packed_df = stored(
        corpus_pipeline.pack_sequences(
            spark, read_documents(spark, corpus_dir), corpus_dir
        )
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = b"".join(
        sequences[row.sequence_id][row.offset * ID_TYPE.itemsize :][
            : row.length * ID_TYPE.itemsize
        ]
        for row in packed_df.orderBy("doc_id", "piece").collect()
    )
    expected_ids, _ = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=2).encode(
        pa.array(texts)
    )
    assert actual == expected_ids.tobytes()


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    # The insult and the duplicates are synthetic.
    clean = [(n, prose(n, 100), "en", "abc"[n % 3]) for n in range(200)]
    toxic = [(n, f"grobnik {prose(n)} grobnik", "en", "a") for n in range(200, 230)]
    duplicates = [(300, prose(1, 100).replace(" ", "  ")), (301, prose(2, 100).upper())]
    labels = [(n, int(n >= 200)) for n in range(0, 230, 2)]
    corpus_dir = write_tables(tmp_path, clean + toxic + duplicates, labels)

    docs_df, id_counts_by_stage = read_documents(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    *filtered_counts, mixed_counts = id_counts_by_stage
    assert filtered_counts == [
        Counter([*range(200), *duplicate_ids])
        for duplicate_ids in ([300, 301], [301], [])
    ]
    assert set(mixed_counts) < set(range(200)) and set(mixed_counts.values()) == {1, 2}
    assert mixed_counts.total() == pytest.approx(300, abs=10)
    first_pieces_df = corpus_pipeline.run(spark, corpus_dir).where("piece = 0")
    assert Counter(row.doc_id for row in first_pieces_df.collect()) == mixed_counts
