"""Tests for exact deduplication within and across batches."""

import hashlib
import re
from collections import Counter

import duckdb
import pyarrow as pa

from deskpulse import cli
from deskpulse.catalog import discover_jobs
from deskpulse.llm import jobs
from deskpulse.llm.equivalents import EXACT_DUPLICATES_SQL
from deskpulse.llm.exact_dedup import DIGESTS_PER_BUCKET, DigestIndex
from deskpulse.operators.slicing import SLICE_ROWS_SETTING
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from tests.comparing import assert_same_rows, data_files
from tests.llm.rows import count_row_occurrences

RESULT_COLUMNS = "doc_id keep_id group_size kept"


def run_reference_sql(rows: list[tuple]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table(list(zip(*rows))[:2], ["doc_id", "text"])
        )
        return pa.table(connection.sql(EXACT_DUPLICATES_SQL))


def test_sample_data_matches_reference_sql(spark, samples, sample_rows):
    assert_same_rows(
        jobs.exact_duplicates(spark, str(samples / "sf0.001")),
        run_reference_sql(sample_rows),
    )


def test_cli_writes_dedup_results(spark, samples, sample_rows, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    argv = [
        "exact_duplicates",
        "--input",
        str(samples / "sf0.001"),
        "--output",
        output_dir,
    ]
    assert cli.main(argv, discover_jobs(jobs)) == 0
    output_table = SnapshotTable(
        Folder(spark, f"{output_dir}/exact_duplicates/verdicts")
    )
    assert_same_rows(output_table.read(), run_reference_sql(sample_rows))


def test_edge_cases_and_salted_hot_key_match_reference_sql(
    spark, documents, odd_rows, output_dir, setting
):
    setting(SLICE_ROWS_SETTING, 7)
    rows = [*odd_rows, *((100 + n, "a hot  text") for n in range(40))]
    result_df = DigestIndex(Folder(spark, output_dir)).deduplicate(documents(rows))
    assert_same_rows(result_df.drop("text_hash"), run_reference_sql(rows))


def test_index_deduplicates_across_batches(spark, documents, output_dir):
    index = DigestIndex(Folder(spark, output_dir))
    assert index.deduplicate(documents([])).collect() == []
    first_df = index.deduplicate(
        documents([(5, "a b"), (6, "a\r\n b"), (7, "a b "), (8, "A b"), (9, "a\xa0b")])
    )
    assert set(count_row_occurrences(first_df, RESULT_COLUMNS)) == {
        (5, 5, 2, True),
        (6, 5, 2, False),
        *((n, n, 1, True) for n in (7, 8, 9)),
    }
    assert (
        first_df.where("doc_id = 6").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )

    # Simulate a new session, which has the data files but no catalog entry.
    spark.sql(f"DROP TABLE {index.table}")
    reopened_index = DigestIndex(
        Folder(spark, output_dir), expected_texts=100 * DIGESTS_PER_BUCKET
    )
    assert reopened_index.buckets == index.buckets
    for _ in range(2):
        second_df = reopened_index.deduplicate(
            documents([(1, "a\tb"), (2, "new"), (3, "new")])
        )
        assert count_row_occurrences(second_df, RESULT_COLUMNS) == Counter(
            [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
        assert sorted(row.keep_id for row in reopened_index.read().collect()) == [
            2,
            5,
            7,
            8,
            9,
        ]


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(
    spark, documents, tmp_path
):
    index = DigestIndex(Folder(spark, tmp_path / "grown"))
    for start_id in (0, 100):
        index.deduplicate(
            documents((n, f"text {n}") for n in range(start_id, start_id + 100))
        )
    original_files = data_files(tmp_path / "grown")
    assert len(original_files) > 20
    for _ in range(2):
        compacted_index = index.compacted(
            Folder(spark, tmp_path / "compacted"), 20 * DIGESTS_PER_BUCKET
        )
        assert compacted_index.buckets == len(data_files(tmp_path / "compacted")) == 20
    assert data_files(tmp_path / "grown") == original_files
    assert_same_rows(compacted_index.read(), index.read().toArrow())
    result_df = compacted_index.deduplicate(documents([(1, "text  150"), (300, "new")]))
    assert set(count_row_occurrences(result_df, RESULT_COLUMNS)) == {
        (1, 150, 1, False),
        (300, 300, 1, True),
    }


def test_bucketed_join_does_not_shuffle_index(spark, output_dir, capsys):
    index = DigestIndex(Folder(spark, output_dir))
    batch_df = (
        spark.range(9)
        .selectExpr("unhex(sha2(string(id), 256)) AS digest")
        .repartition(index.buckets, "digest")
    )
    batch_df.join(index.read(), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
