"""Batch loads between saved API responses, topics, tables and files."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smogline.functions.expressions import aliased_columns
from smogline.operators.locations import describe_changes, select_poll_locations
from smogline.operators.readings import (
    DECODABLE,
    REJECT_SCHEMA,
    encode_readings,
    rejects,
    parse_unvalidated_readings,
)
from smogline.operators.readings import decode_readings as decode
from smogline.operators.responses import rebuild_readings
from smogline.schema import AQI_THRESHOLD, LOCATION_SCHEMA, READING_COLUMNS
from smogline.sinks import loading
from smogline.sinks.archive import HourlyArchive
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.csv_export import CsvExport
from smogline.sinks.daily_summary import DailySummary
from smogline.sinks.location_table import LocationTable, decode_location_uploads
from smogline.sinks.readings_table import ParquetReadings
from smogline.sinks.relational import Database, RelationalReadings
from smogline.sinks.warehouse_copy import WarehouseCopy
from smogline.sources.dataset import Dataset
from smogline.sources.topics import FolderTopic
from smogline.sources.warehouse import WarehouseTable, extract
from smogline.storage import materialize, scratch_folder
from smogline.streaming.replay import (
    Replay,
    compute_chunk_end_offsets,
    last_offset_before,
)

STORED_PER_LISTED_CITY = f"""
WITH listed AS (
    SELECT name, count(DISTINCT location_id) AS location_count FROM locations WHERE name IS NOT NULL GROUP BY name
), stored AS (
    SELECT city, count(*) AS readings, count_if(aqi > {AQI_THRESHOLD}) AS high_readings, max(date) AS last_date
    FROM stored_readings GROUP BY city
)
SELECT name, location_count, coalesce(readings, 0) AS readings, coalesce(high_readings, 0) AS high_readings, last_date
FROM listed LEFT JOIN stored ON city = name
"""


def _create_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_folder(spark, "topic"))


def _create_quarantine(spark: SparkSession, schema: str = REJECT_SCHEMA) -> BatchLog:
    return BatchLog(spark, scratch_folder(spark, "quarantine"), schema)


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decodable messages on the readings topic as typed rows, at full precision."""
    return (
        decode(Dataset(spark, folder).reading_messages())
        .where(DECODABLE)
        .select("message_offset", *READING_COLUMNS)
    )


def rejected_readings(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return the invalid records on the readings topic. With `strict`, fail on the first instead."""
    quarantine = _create_quarantine(spark)
    quarantine.append_missing(
        rejects(decode(Dataset(spark, folder).reading_messages(), strict)),
        "message_offset",
    )
    return quarantine.read()


def high_pollution_alerts(
    spark: SparkSession, folder: str, threshold: int = AQI_THRESHOLD
) -> DataFrame:
    """Publish and return an alert for every reading on the topic whose index is above the threshold."""
    return loading.publish_alerts(
        Dataset(spark, folder).reading_messages(), _create_topic(spark), threshold
    )


def redrive_rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Repair, publish and return the records rejected only for a misspelled key or an incorrectly formatted number."""
    rejected = rejects(decode(Dataset(spark, folder).reading_messages()))
    return loading.redrive(rejected, _create_topic(spark), _create_quarantine(spark))


def backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the readings topic into a copy of the readings table, and return the copy with new rows flagged."""
    dataset = Dataset(spark, folder)
    table = ParquetReadings(spark, scratch_folder(spark, "table"))
    table.insert(dataset.stored_readings())
    original_segments = table.pieces()
    loading.backfill(dataset.reading_messages(), table, _create_quarantine(spark))
    return table.read_marked(since=original_segments)


def relational_load(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load the readings topic into a database table twice, and return the table.

    `database` defaults to an embedded database, which tasks can only access in local mode.
    """
    table = RelationalReadings(
        database or Database.embedded(spark, scratch_folder(spark, "database"))
    )
    quarantine = _create_quarantine(spark)
    for _ in range(2):
        loading.backfill(Dataset(spark, folder).reading_messages(), table, quarantine)
    return table.read()


def database_to_warehouse_sync(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    first_sync: str = "2024-03-06 00:00",
) -> DataFrame:
    """Load the readings topic into a database in two stages, sync a warehouse copy three times, and return the copy.

    `database` defaults to an embedded database, which tasks can only access in local mode.
    """
    table = RelationalReadings(
        database or Database.embedded(spark, scratch_folder(spark, "database"))
    )
    warehouse_copy = WarehouseCopy(
        spark,
        f"smogline_{uuid.uuid4().hex}",
        "readings",
        scratch_folder(spark, "warehouse"),
    )
    records = Dataset(spark, folder).reading_messages()
    quarantine = _create_quarantine(spark)
    last_offset = last_offset_before(records, first_sync)
    first_stage_filter = "false" if last_offset is None else f"offset <= {last_offset}"
    for run_id, stage_filter in enumerate(
        (first_stage_filter, f"NOT {first_stage_filter}"), 1
    ):
        loading.backfill(records.where(stage_filter), table, quarantine)
        warehouse_copy.sync(table, run_id)
    warehouse_copy.sync(table, 3)
    return warehouse_copy.read()


def expire_old_readings(
    spark: SparkSession,
    folder: str,
    cut_offs: tuple[date, ...] = (date(2024, 2, 23), date(2024, 2, 27)),
) -> DataFrame:
    """Roll up expired readings from a copy of the readings table into an hourly archive, and return both tiers."""
    table = ParquetReadings(spark, scratch_folder(spark, "table"))
    archive = HourlyArchive(spark, scratch_folder(spark, "archive"))
    table.insert(Dataset(spark, folder).stored_readings())
    for cut_off in cut_offs:
        archive.expire(table, cut_off)
    archived = archive.read().select(
        *aliased_columns(tier="'archive'", message_id="string(NULL)"), "*"
    )
    retained = table.read().select(
        "message_id", *aliased_columns(tier="'table'", readings="1L")
    )
    return archived.unionByName(retained, allowMissingColumns=True)


def republish_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored readings in the topic's format, and return the messages read back from the topic."""
    topic = _create_topic(spark)
    loading.republish(Dataset(spark, folder).stored_readings(), topic)
    return parse_unvalidated_readings(topic.read())


def missed_alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missed alerts into a copy of the alerts topic, and return them."""
    dataset = Dataset(spark, folder)
    topic = Replay(
        dataset.alert_messages(), scratch_folder(spark, "topic")
    ).release_all()
    return loading.publish_missed_alerts(dataset.stored_readings(), topic)


def _rebuild_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return rebuild_readings(
        dataset.api_responses(), dataset.locations(), dataset.poll_cycles()
    )


def flatten_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, publish and return readings from the saved responses, without calling the API."""
    readings = materialize(
        _rebuild_from_responses(spark, folder)
        .where("reason IS NULL")
        .select("response_id", *READING_COLUMNS)
    )
    _create_topic(spark).publish(encode_readings(readings))
    return readings


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the saved responses that yield no reading."""
    schema = "response_id BIGINT, cycle_id BIGINT, location_id BIGINT, status INT, reason STRING, body STRING"
    quarantine = _create_quarantine(spark, schema)
    quarantine.append_missing(
        _rebuild_from_responses(spark, folder).where("reason IS NOT NULL"),
        "response_id",
    )
    return quarantine.read()


def location_poll_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic list of at most ten locations, for a poller with a small API quota."""
    return select_poll_locations(
        Dataset(spark, folder).locations().select("lat", "lon", "name")
    )


def location_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the uploads into a copy of the locations table, and return its rows annotated with the changes."""
    dataset = Dataset(spark, folder)
    table = LocationTable(spark, scratch_folder(spark, "locations"))
    table.create(dataset.locations())
    table.merge(dataset.location_uploads())
    valid_uploads = decode_location_uploads(dataset.location_uploads()).where(
        "error IS NULL"
    )
    return describe_changes(dataset.locations(), table.read(), valid_uploads)


def warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the uploads to a new catalog table seeded with the locations, and return its rows and the rejected uploads."""
    dataset = Dataset(spark, folder)
    namespace = f"smogline_{uuid.uuid4().hex}"
    table = WarehouseTable(
        spark,
        namespace,
        "locations",
        LOCATION_SCHEMA,
        "location_id",
        scratch_folder(spark, "warehouse"),
    )
    table.append(dataset.locations())
    rejected_uploads = table.append_json(dataset.location_uploads())
    return table.read().unionByName(
        rejected_uploads.select("upload_id", "error"), allowMissingColumns=True
    )


def warehouse_sql_extract(
    spark: SparkSession, folder: str, statement: str = STORED_PER_LISTED_CITY
) -> DataFrame:
    """Run a SQL query over `locations` and `stored_readings`. The default summarises stored readings per listed city."""
    dataset = Dataset(spark, folder)
    return extract(
        spark,
        statement,
        {
            "locations": dataset.locations(),
            "stored_readings": dataset.stored_readings(),
        },
    )


def export_readings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings table as CSV partitioned by date, and return the manifest."""
    export = CsvExport(spark, scratch_folder(spark, "export"))
    export.export(Dataset(spark, folder).stored_readings())
    return export.manifest()


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored readings by city and day, incrementally merge in the topic, and return the summary."""
    dataset = Dataset(spark, folder)
    summary = DailySummary(
        spark, scratch_folder(spark, "summary"), dataset.stored_readings()
    )
    summary.create()
    pending = records = dataset.reading_messages()
    for end_offset in compute_chunk_end_offsets(records):
        summary.merge(pending.where(f"offset <= {end_offset}"))
        pending = records.where(f"offset > {end_offset}")
    return summary.table.read()
