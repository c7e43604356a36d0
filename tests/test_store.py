"""Test that stored tables commit atomically, rewrite only affected partitions and never delete files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daymark import StoredTable
from daymark.streaming import log
from daymark.streaming.runner import is_new_batch
from tests.comparison import collect_sorted_rows


def numbers(spark, first_id, last_id):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "n", lit(1).cast("bigint")
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, f"{tmp_path}/numbers", "id bigint, n bigint", partition_by="id div 10"
    )
    stored_table.replace(numbers(spark, 8, 11))
    return stored_table


def test_replace_partitions_rewrites_only_affected_partitions(spark, table):
    unchanged_dirs = table.folders([0])
    replaced_dirs = table.folders([1])
    table.replace_partitions(
        [1], add_up(table.read([1]).union(numbers(spark, 11, 12))), progress=["first"]
    )
    reopened_table = StoredTable(spark, table.path)
    assert collect_sorted_rows(reopened_table.read()) == [
        (8, 1),
        (9, 1),
        (10, 1),
        (11, 2),
        (12, 1),
    ]
    assert reopened_table.progress == ["first"]
    assert (
        reopened_table.folders([0]) == unchanged_dirs
        and reopened_table.superseded_folders() == replaced_dirs
    )


def test_log_compacts_recent_writes_without_rewriting_older_tiers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(log, "WRITES_PER_TIER", 2)
    totals_log = log.MergeOnReadLog(spark, str(tmp_path), "id bigint, n bigint", add_up)
    for batch_id in (0, 1, 1, 2, 3):
        totals_log.add(numbers(spark, 0, batch_id), batch_id)
    compacted_dirs = totals_log.table.folders()
    totals_log.add(numbers(spark, 0, 0), 4)
    assert len(compacted_dirs) == 1 and totals_log.table.folders([2]) == compacted_dirs
    assert collect_sorted_rows(totals_log.read()) == [(0, 5), (1, 3), (2, 2), (3, 1)]


def test_interrupted_write_preserves_previous_version(
    spark, table, stop_before_publishing
):
    stop_before_publishing("numbers", version=2)
    with pytest.raises(InterruptedError):
        table.append(numbers(spark, 12, 13))
    reopened_table = StoredTable(spark, table.path)
    assert reopened_table.read().count() == 4
    reopened_table.append(numbers(spark, 12, 13))
    assert collect_sorted_rows(reopened_table.read(), "id") == [
        (row_id,) for row_id in range(8, 14)
    ]


def test_replace_preserves_reader_snapshot_and_existing_files(spark, table, tmp_path):
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.replace(numbers(spark, 1, 0))
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        4,
        0,
        ["id", "n"],
    )
    assert files_before < set(tmp_path.rglob("*"))


def test_compaction_preserves_rows_and_progress(spark, table):
    table.append(numbers(spark, 12, 13), progress=7)
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert (
        collect_sorted_rows(table.read()),
        table.progress,
        len(table.folders()),
    ) == (rows_before, 7, 2)


def test_is_new_batch_distinguishes_stream_reset_from_replay(spark, table):
    table.append(numbers(spark, 12, 13), progress=7)
    assert (is_new_batch(table, 7), is_new_batch(table, 8)) == (False, True)
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        is_new_batch(table, 0)


def test_rejects_commit_from_stale_writer(spark, table):
    StoredTable(spark, table.path).append(numbers(spark, 1, 1))
    with pytest.raises(FileExistsError):
        table.append(numbers(spark, 2, 2))


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_view_reflects_commits_from_any_writer(spark, table):
    table.expose_as("numbers_view")
    assert collect_sorted_rows(spark.table("numbers_view")) == collect_sorted_rows(
        table.read()
    )
    table = StoredTable(spark, table.path)
    table.replace_partitions([1], numbers(spark, 19, 20))
    assert collect_sorted_rows(spark.table("numbers_view"), "id") == [
        (8,),
        (9,),
        (19,),
        (20,),
    ]
    table.replace(numbers(spark, 1, 0))
    assert (
        spark.table("numbers_view").dtypes == table.read().dtypes
        and spark.table("numbers_view").isEmpty()
    )


def test_write_settings_do_not_leak_into_caller_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda key, _: pytest.fail(f"{key} was changed for all jobs")
    )
    stored_table = StoredTable(
        spark, str(tmp_path), write_settings={"spark.sql.files.maxRecordsPerFile": "2"}
    )
    stored_table.replace(numbers(spark, 1, 6))
    assert (stored_table.read().count(), len(stored_table.read().inputFiles())) == (
        6,
        3,
    )
