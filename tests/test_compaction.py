"""Tests that compacting streaming output never loses or duplicates rows, even if interrupted."""

from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import collect_sorted_rows
from tests.failing import dying
from windrow import storage
from windrow.jobs.compaction import Compaction, DayReport, IncompleteMergeError
from windrow.sinks.destination import FileSink

FIRST, SECOND, OPEN = (date(2019, 5, day) for day in (16, 17, 18))
OUTPUTS = [
    (FIRST, "a", "NULL"),
    (FIRST, "b", "''"),
    (FIRST, "c", "''"),
    (OPEN, "d", "'x'"),
]


@pytest.fixture
def index(spark, tmp_path):
    sink = FileSink(f"{tmp_path}/index")
    for day, label, body in OUTPUTS:
        df = spark.range(2, numPartitions=1).selectExpr(
            "id", f"CAST({body} AS STRING) AS body"
        )
        sink.publish(df, day, label)
    return sink


@pytest.fixture
def documents(spark, index):
    return lambda: collect_sorted_rows(
        index.published(spark, "id BIGINT, body STRING").drop("cycle")
    )


def test_closed_partitions_are_recompacted_only_after_late_data(
    spark, tmp_path, index, documents
):
    rows_before = documents()
    open_partition_files = set(tmp_path.glob(f"index/day={OPEN}/*/*"))
    job = Compaction(spark, index.path)
    assert job.run(OPEN) == [DayReport(FIRST, 6, 3, 1)]
    assert documents() == rows_before
    assert set(tmp_path.glob(f"index/day={OPEN}/*/*")) == open_partition_files

    files_before = set(tmp_path.rglob("*"))
    assert job.run(OPEN) == [DayReport(FIRST, 6, 1, 1)]
    assert set(tmp_path.rglob("*")) == files_before

    late_df = spark.range(1, numPartitions=1).selectExpr("id", "'late' AS body")
    for day in (FIRST, SECOND):
        index.publish(late_df, day, "e")
    assert job.run(OPEN) == [DayReport(FIRST, 7, 2, 1), DayReport(SECOND, 1, 1, 1)]


@pytest.mark.parametrize("renames", [1, 2], ids=["merged", "outputs set aside"])
def test_rerun_completes_interrupted_compaction(spark, index, documents, renames):
    rows_before = documents()
    job = Compaction(spark, index.path)
    with dying(storage, "rename", call=renames):
        job.run(OPEN)
    assert len(documents()) <= len(rows_before)
    assert [report.files_after for report in job.run(OPEN)] == [1]
    assert documents() == rows_before


def test_row_count_mismatch_leaves_original_data_intact(
    spark, index, documents, monkeypatch
):
    rows_before = documents()
    monkeypatch.setattr(
        DataFrame, "repartition", lambda df, num_partitions: df.limit(5)
    )
    with pytest.raises(IncompleteMergeError):
        Compaction(spark, index.path).run(OPEN)
    assert documents() == rows_before


def test_target_file_size_determines_file_count(spark, index):
    total_bytes = sum(storage.get_file_sizes(spark, f"{index.path}/day={FIRST}/*/*"))
    (report,) = Compaction(spark, index.path, file_bytes=total_bytes - 1).run(OPEN)
    assert report.files_after == 2
