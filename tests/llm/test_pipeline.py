"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from deskpulse.llm.corpus import DOCUMENT_COLUMNS
from deskpulse.llm.kneser_ney import KneserNey
from deskpulse.sources.storage import materialize
from tests.llm.rows import count_row_occurrences
from tests.llm.scratch import scratch_sizes, make_high_cardinality_rows


def count_ids_per_stage(spark, docs, data_dir) -> list[Counter]:
    """Return the doc_id counts after each stage, counting only the first piece of a packed document."""
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_counts or docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize(stage(spark, docs, str(data_dir)))
        docs_to_count = docs.where("piece = 0") if "piece" in docs.columns else docs
        stage_counts.append(
            Counter(
                {
                    doc_id: count
                    for (doc_id,), count in count_row_occurrences(
                        docs_to_count, "doc_id"
                    ).items()
                }
            )
        )
    return stage_counts


def test_each_stage_handles_edge_case_rows(spark, samples, documents, odd_rows):
    unlabelled = [(doc_id and doc_id + 1000, text) for doc_id, text in odd_rows]
    long_id = 2**40 + 1000
    rows = [*unlabelled, (long_id + 1, dict(unlabelled)[long_id] + " and one more")]
    filtered, exact_deduped, near_deduped, mixed, packed = count_ids_per_stage(
        spark, documents(rows), samples / "sf0.001"
    )
    assert filtered == {
        996: 1,
        1005: 1,
        1007: 2,
        1009: 2,
        long_id: 1,
        long_id + 1: 1,
        None: 2,
    }
    assert filtered - exact_deduped == {1007: 2}
    assert exact_deduped - near_deduped == {long_id + 1: 1}
    assert (
        near_deduped <= mixed <= near_deduped + near_deduped and mixed != near_deduped
    )
    assert packed == mixed


def test_deduplication_keeps_one_row_per_duplicate_group(spark, documents):
    docs = documents(
        [
            (1, "same text", "en"),
            (1, "same text", "de"),
            (None, "other"),
            (None, "other"),
        ]
    )
    for stage in (
        corpus_pipeline.drop_exact_duplicates,
        corpus_pipeline.drop_near_duplicates,
    ):
        assert count_row_occurrences(stage(spark, docs, ""), "doc_id lang") == {
            (1, "de"): 1,
            (None, None): 1,
        }


def test_each_stage_handles_empty_input(spark, samples, documents):
    assert count_ids_per_stage(spark, documents([]), samples / "sf0.001") == [{}] * 5


def test_pipeline_removes_low_quality_and_duplicate_documents(
    spark, samples, sample_rows
):
    pieces = corpus_pipeline.run(spark, str(samples / "sf0.001"))
    id_counts = {
        doc_id: count
        for (doc_id,), count in count_row_occurrences(
            pieces.where("piece = 0"), "doc_id"
        ).items()
    }
    texts = [text for doc_id, text, *_ in sample_rows if doc_id in id_counts]
    labels = pq.read_table(samples / "sf0.001" / "labels.parquet").to_pylist()
    assert len(set(texts)) == len(texts) > len(sample_rows) / 2
    assert set(id_counts.values()) == {1, 2}
    assert (
        sum(label["doc_id"] in id_counts for label in labels if label["quality"] == 0)
        <= 2
    )


def test_quality_filter_trains_on_all_trusted_texts(
    spark, documents, tmp_path, monkeypatch
):
    rows = [(n, f"this is text number {n}", "en") for n in range(500)]
    labels = pa.table(
        {
            "doc_id": range(400),
            "quality": pa.array([1] * 400, "i4"),
            "toxic": pa.array([0] * 400, "i4"),
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    training_rows = []
    original_train = KneserNey.train
    monkeypatch.setattr(
        KneserNey,
        "train",
        lambda texts, order: training_rows.extend(texts.collect())
        or original_train(texts, order),
    )
    corpus_pipeline.filter_quality(spark, documents(rows), str(tmp_path))
    assert sorted(row.text for row in training_rows) == sorted(
        text for _, text, _ in rows[:400]
    )


def test_quality_filter_releases_scratch_space(spark, documents, tmp_path):
    rows = make_high_cardinality_rows(200)
    labels = pa.table(
        {
            "doc_id": range(200),
            "quality": pa.array([1] * 200, "i4"),
            "toxic": pa.array([0] * 200, "i4"),
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    with scratch_sizes(spark) as sizes:
        filtered_df = corpus_pipeline.filter_quality(
            spark, documents(rows), str(tmp_path)
        )
    assert sizes[-1] < sum(len(text) for _, text, _ in rows) / 4
    assert count_row_occurrences(filtered_df, "doc_id text lang") == Counter(rows)
