"""Tests for idempotency and failure recovery in table, log and export sinks."""

import csv
import math
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from smogline.operators.readings import decode_readings, rejects
from smogline.schema import READING as READING_SCHEMA
from smogline.session import configured
from smogline.sinks import versioned
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.csv_export import CsvExport
from smogline.sinks.daily_summary import DailySummary
from smogline.sinks.location_table import LocationTable
from smogline.sinks.versioned import VersionedTable
from smogline.sources.dataset import Dataset
from smogline.streaming.replay import compute_chunk_end_offsets
from tests.support import brute_force, rules
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import fail_once_after
from tests.support.records import READING, make_dataframe


def readings(spark, *overrides):
    return make_dataframe(
        spark, [READING | override for override in overrides], READING_SCHEMA
    )


def count_scanned_rows(df):
    """Execute `df` and return the total number of rows output by its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (query := df.select("*")).collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def test_location_upsert_is_idempotent_across_overlapping_batches(spark, odd, tmp_path):
    dataset = Dataset(spark, odd.folder)
    for batch_filter in (
        "upload_id < 40",
        "upload_id BETWEEN 20 AND 99",
        "upload_id > 99",
        "upload_id < 40",
    ):
        table = LocationTable(spark, str(tmp_path))
        table.create(dataset.locations())
        table.merge(dataset.location_uploads().where(batch_filter))
    assert_same_rows(
        table.read(),
        (
            rules.pick(row, *table.read().columns)
            for row in brute_force.location_upsert(odd)
        ),
    )
    invalid_ids = {
        row["upload_id"]
        for row in odd["location_uploads"]
        if rules.upload_error(row["value"])
    }
    assert sorted(
        row["upload_id"] for row in collect_rows(table.quarantine.read())
    ) == sorted(invalid_ids)


def test_overlapping_and_interrupted_merges_do_not_double_count(
    spark, odd, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd.folder)
    records_df = dataset.reading_messages()
    first_end_offset, second_end_offset, _ = compute_chunk_end_offsets(
        records_df, min_chunks=3
    )
    summary = DailySummary(spark, str(tmp_path), dataset.stored_readings())
    summary.create()
    undated_files = summary.table.read(["undated"]).inputFiles()
    fail_once_after(monkeypatch, BatchLog, "append")
    with pytest.raises(OSError, match="made up"):
        summary.merge(records_df.where(f"offset <= {first_end_offset}"))
    for batch_filter in (
        f"offset > {first_end_offset} AND offset <= {second_end_offset}",
        "true",
        f"offset > {second_end_offset}",
    ):
        summary.merge(records_df.where(batch_filter))
    assert_same_rows(summary.table.read(), brute_force.refresh_daily_summary(odd))
    assert summary.table.read(["undated"]).inputFiles() == undated_files != []


def test_csv_export_round_trip_is_lossless(spark, odd, tmp_path):
    special_strings = [
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\r\n",
        "\x00",
        "a\x00b",
        "\ufeffa",
        "\x85 ",
        " , ",
        "null",
        "#",
    ]
    rows = odd["stored_readings"] + [
        rules.to_storage_row(READING) | {"message_id": text, "city": text}
        for text in special_strings
    ]
    export = CsvExport(spark, str(tmp_path))
    export.export(make_dataframe(spark, rows, READING_SCHEMA))
    assert_same_rows(export.read().drop("folder"), rows)
    cities = []
    for path in tmp_path.glob("readings/folder=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            cities += [row["city"] for row in csv.DictReader(file)]
    assert sorted(cities) == sorted(row["city"] for row in rows)


def test_csv_export_overwrites_only_matching_date_partition(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.export(
        readings(
            spark,
            {"message_id": "a"},
            {"message_id": "b"},
            {"message_id": "c", "date": "2024-01-06"},
        )
    )
    export.export(readings(spark, {"message_id": "d"}))
    assert sorted(row["message_id"] for row in collect_rows(export.read())) == [
        "c",
        "d",
    ]
    manifest = {
        row["folder"]: (row["readings"], row["min_id"])
        for row in collect_rows(export.manifest())
    }
    assert manifest == {"2024-01-05": (1, "d"), "2024-01-06": (1, "c")}


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", partition_by="id % 3")
    table.replace(spark.range(6), step=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(6).selectExpr("if(id = 5, raise_error('made up'), id) AS id"),
            step=2,
        )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(spark.range(2), ["0"], step=2)
    assert (table.read().count(), table.notes()) == (6, {"step": 1})
    table.replace(spark.range(9, 10), ["0", "1"])
    assert sorted(
        row["id"]
        for row in collect_rows(
            VersionedTable(spark, str(tmp_path), "id BIGINT").read()
        )
    ) == [2, 5, 9]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", grace=1)
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert sorted(
        int(path.name.split("-")[0]) for path in (tmp_path / "data").iterdir()
    ) == [0, 3, 4]
    assert table.read().count() == 5
    assert [
        int(Path(folder).parent.name.split("-")[0]) for folder in table.unused_folders()
    ] == [0, 3]


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    for row_id in range(5):
        table.append(spark.range(row_id, row_id + 1))
    assert [segment.appends for segment in table.pieces()] == [4, 1]
    assert sorted(row.id for row in table.read().collect()) == list(range(5))


def test_concurrent_rewrite_of_same_rows_raises_conflict(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )
    first_writer.append(spark.range(2))
    segments = second_writer.pieces()
    first_writer.swap(segments, first_writer.read())
    pytest.raises(
        versioned.ConflictError,
        second_writer.swap,
        segments,
        second_writer.read_pieces(segments),
    )
    assert second_writer.read().count() == 2
