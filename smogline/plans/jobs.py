"""Run the ingest, process and monitor jobs on archived input, with and without simulated failures."""

from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from smogline.functions import clock, geo
from smogline.functions.expressions import aliased_columns
from smogline.operators.alerts import decode_alerts
from smogline.operators.calls import CYCLE_PREFIX_LENGTH, cycle_prefix_expr
from smogline.operators.readings import parse_unvalidated_readings
from smogline.schema import ALERT_COLUMNS, MAX_TEXT_LENGTH
from smogline.sinks.batch_log import BatchLog
from smogline.sinks.location_table import LocationTable
from smogline.sources.dataset import Dataset
from smogline.sources.service import RecordedService
from smogline.sources.topics import GROUP_ID, FolderTopic, Start
from smogline.storage import scratch_folder
from smogline.streaming.deployment import Deployment
from smogline.streaming.drills import crash_after_writing
from smogline.streaming.ingest import CALL_SCHEMA, to_schedule_records
from smogline.streaming.process import JOURNAL_SCHEMA
from smogline.streaming.replay import (
    Replay,
    compute_chunk_end_offsets,
    last_offset_before,
    split_at_send_time,
)

POLLABLE_LOCATIONS = f"SELECT * FROM locations WHERE {geo.in_range()} AND length(name) BETWEEN 1 AND {MAX_TEXT_LENGTH}"


def _set_up_polling(dataset: Dataset) -> tuple[Deployment, Replay]:
    folder = scratch_folder(dataset.spark, "ingest")
    return Deployment(dataset.spark, folder), Replay(
        to_schedule_records(dataset.poll_cycles()), f"{folder}/topics/schedule"
    )


def _replay_settings(dataset: Dataset, cycles: Replay) -> dict[str, Any]:
    """Return poller settings that replay archived cycles against recorded API responses with no delay."""
    return {
        "service": RecordedService(dataset.api_responses()),
        "schedule": cycles.topic,
        "pause_seconds": 0,
    }


def _set_up_processing(
    records: DataFrame, ends: list[int] | None = None
) -> tuple[Deployment, Replay]:
    folder = scratch_folder(records.sparkSession, "process")
    replay = Replay(records, f"{folder}/topics/readings", ends)
    return Deployment(records.sparkSession, folder, readings=replay.topic), replay


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Poll every location on every archived cycle, and return the published readings."""
    dataset = Dataset(spark, folder)
    deployment, cycles = _set_up_polling(dataset)
    cycles.feed(
        deployment.ingest(dataset.locations, **_replay_settings(dataset, cycles))
    )
    return parse_unvalidated_readings(deployment.readings.read()).drop("value")


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Crash the poller after it has published, restart it, and count each cycle's readings and failed calls."""
    dataset = Dataset(spark, folder)
    deployment, cycles = _set_up_polling(dataset)
    job = deployment.ingest(dataset.locations, **_replay_settings(dataset, cycles))
    cycles.release()
    crash_after_writing(job, "readings")
    cycles.feed(job)

    published_counts = (
        parse_unvalidated_readings(deployment.readings.read())
        .groupBy(
            *aliased_columns(tag=f"left(message_id, {CYCLE_PREFIX_LENGTH})"),
            "date",
            "time",
        )
        .agg(*aliased_columns(readings="count(DISTINCT message_id)"))
    )
    failed_counts = (
        deployment.failed_calls.read()
        .groupBy("cycle_id")
        .agg(*aliased_columns(failed_calls="count(*)"))
    )
    join_keys = aliased_columns(
        date=clock.format_date("started_at"),
        time=clock.format_time("started_at"),
        tag=cycle_prefix_expr(job.poller_id),
    )
    return (
        dataset.poll_cycles()
        .select("cycle_id", *join_keys)
        .join(published_counts, ["tag", "date", "time"], "full")
        .join(failed_counts, "cycle_id", "left")
        .select("cycle_id", "date", "time", "readings", "failed_calls")
        .fillna({"readings": 0, "failed_calls": 0})
    )


def poll_selected_locations(
    spark: SparkSession,
    folder: str,
    statement: str = POLLABLE_LOCATIONS,
    uploads_at: str = "2024-03-09 00:00",
) -> DataFrame:
    """Poll the locations selected by `statement`, upserting the uploads at `uploads_at`, and return every API call."""
    dataset = Dataset(spark, folder)
    scratch_path = scratch_folder(spark, "ingest")
    deployment = Deployment(spark, scratch_path)
    table = LocationTable(spark, f"{scratch_path}/locations")
    call_log = BatchLog(spark, f"{scratch_path}/calls", CALL_SCHEMA)

    def poll(schedule: DataFrame) -> None:
        cycles = Replay(
            schedule,
            f"{scratch_path}/topics/schedule",
            compute_chunk_end_offsets(schedule, min_chunks=1),
        )
        cycles.feed(
            deployment.ingest(
                partial(table.select, statement),
                journal=call_log,
                **_replay_settings(dataset, cycles),
            )
        )

    before_uploads, after_uploads = split_at_send_time(
        to_schedule_records(dataset.poll_cycles()), uploads_at
    )
    table.create(dataset.locations())
    poll(before_uploads)
    table.merge(dataset.location_uploads())
    poll(after_uploads)
    readings = parse_unvalidated_readings(deployment.readings.read()).selectExpr(
        "message_id", "true AS published", "city", "aqi"
    )
    outcomes = (
        call_log.read()
        .withColumnRenamed("city", "name")
        .join(readings, "message_id", "left")
    )
    return outcomes.drop("message_id").fillna({"published": False})


def process_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the readings topic from the earliest offset, and return the union of the table, alerts and quarantine."""
    deployment, replay = _set_up_processing(Dataset(spark, folder).reading_messages())
    replay.feed(deployment.process(start_at=Start.EARLIEST))
    sinks = {
        "table": deployment.table.read(),
        "alert": decode_alerts(deployment.alerts.read()).select(*ALERT_COLUMNS),
        "reject": deployment.rejects.read().drop("value"),
    }
    labelled_dfs = (
        df.selectExpr(f"'{sink}' AS sink", "*") for sink, df in sinks.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def process_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the table, crash the process job between sink writes, restart it, and reconcile the output by message ID."""
    dataset = Dataset(spark, folder)
    deployment, replay = _set_up_processing(dataset.reading_messages())
    deployment.table.insert(dataset.stored_readings())
    job = deployment.process(start_at=Start.EARLIEST)
    replay.release()
    crash_after_writing(job, "table")
    replay.feed(job)

    stored = deployment.table.read().selectExpr(
        "message_id", "date", "aqi", "false AS alerted"
    )
    alerts = (
        decode_alerts(deployment.alerts.read())
        .where("readable")
        .selectExpr("message_id", "true AS alerted")
    )
    aggregations = aliased_columns(
        stored_rows="count_if(NOT alerted)",
        stored_date="max(date)",
        stored_aqi="max(aqi)",
        alerted="bool_or(alerted)",
    )
    return (
        stored.unionByName(alerts, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(*aggregations)
    )


def _check_journal(journal: DataFrame, deployment: Deployment) -> None:
    """Reconcile the journal with the table, alerts and quarantine, and raise on any mismatch."""
    expected = journal.selectExpr(
        """stack(3, if(outcome = 'stored', 'table', NULL), message_id, if(alerted, 'alerts', NULL), message_id,
            if(outcome IN ('stored', 'duplicate'), NULL, outcome), string(message_offset)) AS (sink, key)"""
    )
    actual = [
        deployment.table.read().selectExpr("'table'", "message_id", "-1"),
        decode_alerts(deployment.alerts.read()).selectExpr(
            "'alerts'", "message_id", "-1"
        ),
        deployment.rejects.read().selectExpr("reason", "string(message_offset)", "-1"),
    ]
    signed_counts = reduce(
        DataFrame.union,
        actual,
        expected.where("sink IS NOT NULL").selectExpr("*", "1 AS rows"),
    )
    if (
        mismatch := signed_counts.groupBy("sink", "key")
        .agg(*aliased_columns(missing="sum(rows)"))
        .where("missing != 0")
        .first()
    ):
        raise RuntimeError(
            f"the journal and the sinks disagree, for example in {mismatch}"
        )


def process_from_latest(
    spark: SparkSession, folder: str, first_start: str = "2024-03-06 00:00:00"
) -> DataFrame:
    """Start the process job from the latest offset as of `first_start`, and return the outcome of each later record."""
    records = Dataset(spark, folder).reading_messages()
    backlog_end = last_offset_before(records, first_start)
    if backlog_end is None:
        deployment, replay = _set_up_processing(records)
    else:
        deployment, replay = _set_up_processing(
            records,
            [
                backlog_end,
                *compute_chunk_end_offsets(records.where(f"offset > {backlog_end}")),
            ],
        )
        replay.release()
    journal = BatchLog(spark, f"{deployment.folder}/journal", JOURNAL_SCHEMA)
    job = deployment.process(start_at=Start.LATEST, journal=journal)
    job.catch_up()
    replay.feed(job)
    _check_journal(journal.read(), deployment)
    return journal.read()


def monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the alerts topic from the earliest offset, and return the values that the monitor emitted."""
    scratch_path = scratch_folder(spark, "monitor")
    replay = Replay(
        Dataset(spark, folder).alert_messages(), f"{scratch_path}/topics/alerts"
    )
    deployment = Deployment(spark, scratch_path, alerts=replay.topic)
    replay.feed(deployment.monitor(start_at=Start.EARLIEST))
    return deployment.shown.read()


def consumer_group_lag(
    spark: SparkSession,
    folder: str,
    store_stops: str = "2024-03-06 00:00",
    desk_stops: str = "2024-03-01 00:00",
) -> DataFrame:
    """Stop two consumer groups partway through their topics, let a third finish, and report each group's lag."""
    dataset = Dataset(spark, folder)
    # Use separate deployments so that alerts raised by the process job are not mixed with the archived ones.
    process_deployment, monitor_deployment = (
        Deployment(spark, scratch_folder(spark, job_name))
        for job_name in ("process", "monitor")
    )

    def publish_records(records: DataFrame, topic: FolderTopic) -> None:
        Replay(
            records, str(topic.folder), compute_chunk_end_offsets(records, min_chunks=1)
        ).release_all()

    for create_job, group_id, topic, (before_stop, after_stop) in (
        (
            process_deployment.process,
            "store",
            process_deployment.readings,
            split_at_send_time(dataset.reading_messages(), store_stops),
        ),
        (
            monitor_deployment.monitor,
            "desk",
            monitor_deployment.alerts,
            split_at_send_time(dataset.alert_messages(), desk_stops),
        ),
    ):
        publish_records(before_stop, topic)
        create_job(start_at=Start.EARLIEST, client={GROUP_ID: group_id}).catch_up()
        publish_records(after_stop, topic)
    monitor_deployment.monitor(
        start_at=Start.EARLIEST, client={GROUP_ID: "audit"}
    ).catch_up()

    lag_by_topic = {
        "reading_messages": process_deployment.lag("process", "store"),
        "alert_messages": monitor_deployment.lag("monitor", "desk").union(
            monitor_deployment.lag("monitor", "audit")
        ),
    }
    labelled_dfs = (
        df.selectExpr("group_id", f"'{name}' AS topic", "* EXCEPT (group_id)")
        for name, df in lag_by_topic.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def poll_to_monitor_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three jobs end to end, and reconcile every polled reading with the table and the monitor output."""
    dataset = Dataset(spark, folder)
    deployment, cycles = _set_up_polling(dataset)
    cycles.feed(
        *deployment.chain(dataset.locations, **_replay_settings(dataset, cycles))
    )
    return deployment.accounts()
