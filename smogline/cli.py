"""The command line. Secrets come from the environment, so that they show in no process list or shell history."""

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smogline.plans.catalog import PLANS
from smogline.schema import AQI_THRESHOLD
from smogline.session import build_session, prepare
from smogline.sinks import loading
from smogline.sinks.archive import HourlyArchive
from smogline.sinks.console import Console
from smogline.sinks.location_table import LocationTable
from smogline.sinks.readings_table import (
    FILE_ROWS,
    ID_BUCKETS,
    ParquetReadings,
    ReadingsTable,
)
from smogline.sinks.relational import (
    CONNECTIONS,
    DEFAULT_TABLE,
    Database,
    RelationalReadings,
)
from smogline.sinks.warehouse_copy import WarehouseCopy
from smogline.sources.service import HttpService
from smogline.sources.topics import GROUP_ID, FolderTopic, KafkaTopic, Start, Topic
from smogline.sources.warehouse import WarehouseTable, extract
from smogline.streaming import (
    alert_views,
    cooldown,
    health,
    horizon,
    levels,
    notifications,
    sites,
)
from smogline.streaming.deployment import Deployment
from smogline.streaming.ingest import POLL_PAUSE_SECONDS
from smogline.streaming.job import StreamJob
from smogline.streaming.view import LiveView, ViewGroup

SERVICE_KEY_ENV_VAR = "SMOGLINE_SERVICE_KEY"
DATABASE_ENV_VARS = {
    "user": "SMOGLINE_DATABASE_USER",
    "password": "SMOGLINE_DATABASE_PASSWORD",
}

VIEWS: dict[str, Callable[[Deployment, str], LiveView]] = {
    "latest-board": lambda system, folder: sites.LatestBoard(
        source=system.readings, folder=folder
    ),
    "silent-sites": lambda system, folder: sites.SilentSites(
        source=system.readings, folder=folder
    ),
    "hourly-levels": lambda system, folder: levels.HourlyCityLevels(
        source=system.readings, folder=folder
    ),
    "sliding-ozone": lambda system, folder: levels.SlidingOzone(
        source=system.readings, folder=folder
    ),
    "cooldown": lambda system, folder: cooldown.AlertCooldown(
        source=system.readings, folder=folder
    ),
    "raise-and-clear": lambda system, folder: notifications.RaiseAndClear(
        source=system.readings, folder=folder
    ),
    "above-baseline": lambda system, folder: notifications.AboveBaseline(
        source=system.readings, history=system.table.read(), folder=folder
    ),
    "recent-dedup": lambda system, folder: horizon.RecentDedup(
        source=system.readings, folder=folder
    ),
    "reject-rate": lambda system, folder: health.RejectRate(
        source=system.readings, folder=folder
    ),
    "alert-latency": lambda system, folder: health.AlertLatency(
        source=system.readings, alerts=system.alerts, folder=folder
    ),
    "alert-archive": lambda system, folder: alert_views.AlertArchive(
        source=system.alerts, folder=folder
    ),
    "alert-sessions": lambda system, folder: alert_views.AlertSessions(
        source=system.alerts, folder=folder
    ),
    "frequent-cities": lambda system, folder: alert_views.FrequentAlertCities(
        source=system.alerts, folder=folder
    ),
}


def open_topic(
    spark: SparkSession, address: str, client: Mapping[str, str] | None = None
) -> Topic:
    """`kafka://servers/name`, or else the path of a folder topic. The group in `client` is left to the consumers."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        options = {
            f"kafka.{name}": value
            for name, value in (client or {}).items()
            if name != GROUP_ID
        }
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"), options=options)
    return FolderTopic(spark, address)


def open_table(
    spark: SparkSession,
    address: str,
    name: str = DEFAULT_TABLE,
    connections: int = CONNECTIONS,
    id_buckets: int = ID_BUCKETS,
) -> ReadingsTable:
    """A JDBC URL, or else the path of a Parquet table."""
    if not address.startswith("jdbc:"):
        return ParquetReadings(spark, address, id_buckets)
    credentials = {
        key: os.environ[variable]
        for key, variable in DATABASE_ENV_VARS.items()
        if variable in os.environ
    }
    return RelationalReadings(Database(spark, address, credentials), name, connections)


def _build_deployment(spark: SparkSession, options: argparse.Namespace) -> Deployment:
    table = options.table or f"{options.state}/table"
    return Deployment(
        spark,
        options.state,
        readings=options.readings
        and open_topic(spark, options.readings, dict(options.client)),
        alerts=options.alerts
        and open_topic(spark, options.alerts, dict(options.client)),
        table=open_table(
            spark,
            table,
            options.table_name,
            options.database_connections,
            options.id_buckets,
        ),
        console=Console(options.quiet, options.gather),
    )


def _build_polling_kwargs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    if not os.environ.get(SERVICE_KEY_ENV_VAR):
        raise SystemExit(
            f"put the service key in the environment variable {SERVICE_KEY_ENV_VAR}"
        )
    if not (options.locations or options.location_table or options.select):
        raise SystemExit(
            "name the locations with --locations, --location-table or --select"
        )
    statement = options.select or "SELECT * FROM locations"

    def locations() -> DataFrame:
        if options.location_table:
            return LocationTable(spark, options.location_table).select(statement)
        if not options.locations:
            return extract(spark, statement)
        if "/" in options.locations:
            return extract(
                spark, statement, {"locations": spark.read.parquet(options.locations)}
            )
        spark.catalog.refreshTable(options.locations)
        return extract(spark, statement, {"locations": spark.table(options.locations)})

    service = HttpService(
        options.endpoint,
        os.environ[SERVICE_KEY_ENV_VAR],
        options.calls_per_second,
        options.connections,
    )
    pace = {"location_limit": options.limit, "pause_seconds": options.pause}
    return {"locations": locations, "service": service, **pace}


def _run_jobs(
    spark: SparkSession, options: argparse.Namespace, *jobs: StreamJob
) -> None:
    if options.once:
        for job in jobs:
            job.catch_up()
    else:
        for job in jobs:
            job.start()
        spark.streams.awaitAnyTermination()


def _write_output(
    rows: DataFrame, options: argparse.Namespace, subfolder: str = ""
) -> None:
    if options.output:
        rows.write.parquet(f"{options.output}/{subfolder}")
    else:
        Console().show_rows(rows)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll the service for every location, and publish the readings."""
    _run_jobs(
        spark,
        options,
        _build_deployment(spark, options).ingest(
            **_build_polling_kwargs(spark, options)
        ),
    )


def process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store every reading once, alert on the high ones and quarantine bad records."""
    settings = {
        "threshold": options.threshold,
        "strict": options.strict,
        "client": dict(options.client),
    }
    _run_jobs(
        spark,
        options,
        _build_deployment(spark, options).process(start_at=options.start, **settings),
    )


def monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the alerts topic."""
    _run_jobs(
        spark,
        options,
        _build_deployment(spark, options).monitor(
            start_at=options.start, client=dict(options.client)
        ),
    )


def lag(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report how far a consumer group is behind its topic."""
    _write_output(
        _build_deployment(spark, options).lag(
            options.job, dict(options.client).get(GROUP_ID)
        ),
        options,
    )


def chain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ingest, process and monitor together."""
    _run_jobs(
        spark,
        options,
        *_build_deployment(spark, options).chain(
            threshold=options.threshold, **_build_polling_kwargs(spark, options)
        ),
    )


def view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep live views current, several of them on one deduplication. With --once, also deliver their results."""
    system = _build_deployment(spark, options)
    names = sorted(set(options.names))
    views = [VIEWS[name](system, f"{options.state}/views/{name}") for name in names]
    if len(views) == 1:
        _run_jobs(spark, options, *views)
    else:
        folder = f"{options.state}/views/{'+'.join(names)}"
        _run_jobs(
            spark,
            options,
            ViewGroup(source=views[0].source, folder=folder, views=views),
        )
    for name, finished in zip(names, views):
        _write_output(finished.read(), options, name)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load everything on the readings topic into the table, and publish any alert that was lost."""
    system = _build_deployment(spark, options)
    loading.backfill(system.readings.read(), system.table, system.rejects)
    loading.publish_missed_alerts(system.table.read(), system.alerts, options.threshold)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the small files of a Parquet readings table as few large ones, and list the folders now unused."""
    table = ParquetReadings(spark, options.table)
    table.compact(options.dates, options.file_rows)
    print(*table.files.unused_folders(), sep="\n")


def expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the sound readings before a day from a Parquet readings table into an hourly archive."""
    HourlyArchive(spark, options.archive).expire(
        ParquetReadings(spark, options.table), options.cut_off
    )


def sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a warehouse copy of the readings table up to date."""
    WarehouseCopy(spark, options.namespace, options.name).sync(
        _build_deployment(spark, options).table, options.number
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse."""
    _write_output(extract(spark, options.statement), options)


def append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append JSON lines to a warehouse table, creating it if needed, and deliver the refused lines."""
    table = WarehouseTable(
        spark, options.namespace, options.name, StructType.fromDDL(options.schema)
    )
    _write_output(table.append_json(spark.read.text(options.rows)), options)


def plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made plan over a dataset folder."""
    _write_output(PLANS[options.name](spark, options.dataset), options)


def _client_property(argument: str) -> tuple[str, str]:
    name, value = argument.split("=", 1)
    return name, value


def _add_system(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--state",
        required=True,
        help="shared folder for checkpoints, quarantines and defaults",
    )
    command.add_argument(
        "--readings", help="readings topic: kafka://servers/name or a folder"
    )
    command.add_argument(
        "--alerts", help="alerts topic: kafka://servers/name or a folder"
    )
    command.add_argument("--table", help="readings table: a JDBC URL or a folder")
    command.add_argument(
        "--table-name", default=DEFAULT_TABLE, help="name of the table in the database"
    )
    command.add_argument(
        "--database-connections",
        type=int,
        default=CONNECTIONS,
        help="connections to load over",
    )
    command.add_argument(
        "--id-buckets",
        type=int,
        default=ID_BUCKETS,
        help="size of a new folder table's id index",
    )
    command.add_argument(
        "--client",
        type=_client_property,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=f"a property of the broker's client, such as {GROUP_ID}=desk; give secret ones in an @FILE",
    )
    command.add_argument(
        "--quiet", action="store_true", help="do not print the messages"
    )
    command.add_argument(
        "--gather",
        action="store_true",
        help="on a cluster, print them here and not on the executors",
    )


def _add_once(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--once", action="store_true", help="handle the present input and stop"
    )


def _add_polling(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--locations", help="catalog table or Parquet path with lat, lon and name"
    )
    command.add_argument(
        "--location-table", help="folder of a locations table that uploads keep current"
    )
    command.add_argument(
        "--select",
        help="SQL that chooses what to poll on each cycle; `locations` is the table",
    )
    command.add_argument(
        "--endpoint",
        required=True,
        help=f"base URL of the service; its key goes in {SERVICE_KEY_ENV_VAR}",
    )
    command.add_argument(
        "--pause",
        type=float,
        default=POLL_PAUSE_SECONDS,
        help="seconds to wait after each cycle",
    )
    command.add_argument("--limit", type=int, help="poll only this many locations")
    command.add_argument(
        "--calls-per-second", type=float, default=HttpService.calls_per_second
    )
    command.add_argument("--connections", type=int, default=HttpService.connections)


def _add_threshold(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--threshold", type=int, default=AQI_THRESHOLD, help="alert above this index"
    )


def _add_start(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--start",
        type=Start,
        choices=Start,
        default=Start.LATEST,
        help="position on the first start",
    )


def _add_output(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="new folder for the rows as Parquet; without it, all are printed as JSON",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smogline",
        description="Air-quality ingestion, alerting and analytics. @FILE reads options from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True)

    def add(
        run: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    add(ingest, _add_system, _add_once, _add_polling)
    command = add(process, _add_system, _add_once, _add_threshold, _add_start)
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    add(monitor, _add_system, _add_once, _add_start)
    add(lag, _add_system, _add_output).add_argument(
        "job", choices=("process", "monitor")
    )
    add(chain, _add_system, _add_once, _add_polling, _add_threshold)
    add(view, _add_system, _add_once, _add_output).add_argument(
        "names", nargs="+", choices=VIEWS
    )
    add(backfill, _add_system, _add_threshold)
    command = add(compact)
    command.add_argument("table", help="folder of the readings table")
    command.add_argument(
        "--dates", nargs="+", help="the yyyy-MM-dd days to rewrite; by default all"
    )
    command.add_argument(
        "--file-rows", type=int, default=FILE_ROWS, help="the most rows in a file"
    )
    command = add(expire)
    command.add_argument("table", help="folder of the readings table")
    command.add_argument("archive", help="folder of the archive")
    command.add_argument(
        "cut_off", type=date.fromisoformat, help="the first day that stays"
    )
    command = add(sync, _add_system)
    command.add_argument("namespace")
    command.add_argument("name")
    command.add_argument(
        "number", type=int, help="the number with which this run marks its rows"
    )
    add(sql, _add_output).add_argument("statement")
    command = add(append, _add_output)
    command.add_argument("namespace")
    command.add_argument("name")
    command.add_argument(
        "schema", help="columns, such as 'id BIGINT NOT NULL, name STRING'"
    )
    command.add_argument("rows", help="text files with one JSON object per line")
    command = add(plan, _add_output)
    command.add_argument("name", choices=PLANS, metavar="name")
    command.add_argument("dataset", help="folder with the Parquet tables")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}" for name, run in PLANS.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    prepare(spark)
    options.run(spark, options)
