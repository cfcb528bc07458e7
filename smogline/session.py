"""SparkSession setup for the CLI, and the one setting that the library requires in externally created sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key. Spark only exposes this as a session-level setting.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoding JSON takes far longer than reading it, so even a small split justifies its own scan task.
    "spark.sql.files.openCostInBytes": "256k",
    # Streams build their plans once per micro-batch, and recording Python call sites dominates that time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that share a session use more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so a stage that generates one is faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("smogline").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the setting required for message decoding to a session not created by `build_session`."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. A stream started in the block keeps them because it clones the session."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
