"""Base class for streaming jobs: per-job checkpoints, background and catch-up run modes, and batch labels."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smogline.session import configured
from smogline.storage import SharedPath


def job_id(spark: SparkSession, checkpoint: str) -> str:
    """Return an ID that is unique to `checkpoint` and stable across restarts."""
    return SharedPath(spark, checkpoint).remember("job-id", lambda: uuid.uuid4().hex)


@dataclass(kw_only=True)
class StreamJob(ABC):
    """A streaming query that passes each micro-batch to `handle`.

    After a crash, Spark replays the uncommitted batch with the same rows. The batch also keeps its label,
    which sinks use as an idempotency key.
    """

    checkpoint: str
    interval_seconds: float = 1.0

    output_mode: ClassVar[str] = "append"
    stop_grace_seconds: ClassVar[float] = 0.0

    @abstractmethod
    def stream(self) -> DataFrame:
        """Prepare the sinks, and return the streaming DataFrame."""

    @abstractmethod
    def handle(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch."""

    def query_settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this job's query."""
        return {}

    def rest(self) -> None:
        """Pause after each batch when running in the background. Does nothing by default."""

    def start(self) -> StreamingQuery:
        """Run in the background until stopped, triggering every `interval_seconds`.

        The returned query's `stop` first waits up to `stop_grace_seconds` for the in-flight batch to finish writing.
        """
        write_lock = Lock()

        def handle_and_pause(batch: DataFrame, label: str) -> None:
            with write_lock:
                self.handle(batch, label)
            self.rest()

        def stop_gracefully() -> None:
            if write_lock.acquire(timeout=self.stop_grace_seconds):
                write_lock.release()
            original_stop()

        query = self._start(
            handle_and_pause,
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds",
        )
        original_stop, query.stop = query.stop, stop_gracefully
        return query

    def catch_up(self) -> None:
        """Process all currently available input, commit the checkpoint and stop."""
        self._start(self.handle, availableNow=True).awaitTermination()

    def _start(
        self, batch_handler: Callable[[DataFrame, str], None], **trigger: object
    ) -> StreamingQuery:
        stream = self.stream()
        instance_id = job_id(stream.sparkSession, self.checkpoint)
        writer = (
            stream.writeStream.queryName(f"{type(self).__name__}-{instance_id}")
            .option("checkpointLocation", self.checkpoint)
            .outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: batch_handler(
                    batch, f"{batch_id:012d}-{instance_id}"
                )
            )
            .trigger(**trigger)
        )
        with configured(stream.sparkSession, self.query_settings()):
            return writer.start()
