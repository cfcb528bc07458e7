"""Fault injection: crash a job between write and commit to verify that a restart causes no data loss or duplicates."""

from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from smogline.sinks.readings_table import ReadingsTable
from smogline.sources.topics import Topic
from smogline.streaming.job import StreamJob


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash during a recovery drill."""


@dataclass
class _CrashingSink:
    sink: Topic | ReadingsTable
    crashed: bool = False

    def __getattr__(self, name: str) -> object:
        return getattr(self.sink, name)

    def publish(self, messages: DataFrame) -> None:
        self.sink.publish(messages)
        self._crash()

    def insert(self, df: DataFrame) -> None:
        self.sink.insert(df)
        self._crash()

    def _crash(self) -> None:
        self.crashed = True
        raise InjectedFailure(
            "recovery drill: stopping after writing and before saving progress"
        )


def crash_after_writing(job: StreamJob, sink_field: str) -> None:
    """Run `job` and inject a failure right after it writes a batch to the topic or table in `sink_field`."""
    sink = _CrashingSink(getattr(job, sink_field))
    try:
        replace(job, **{sink_field: sink}).catch_up()
    except StreamingQueryException:
        if not sink.crashed:
            raise
