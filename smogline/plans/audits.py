"""Data quality and health audits for the readings table, the topics and the poller."""

from pyspark.sql import DataFrame, SparkSession

from smogline.analytics import audits, polling, timelines
from smogline.sources.dataset import Dataset


def reading_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid and out-of-range values in the readings table."""
    return audits.reading_range_audit(Dataset(spark, folder).stored_readings())


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map spelling variants of city names to their canonical spelling."""
    dataset = Dataset(spark, folder)
    return audits.city_name_variants(dataset.stored_readings(), dataset.locations())


def duplicate_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate message ids on the readings topic and whether the duplicates conflict."""
    return audits.duplicate_message_audit(Dataset(spark, folder).reading_messages())


def topic_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each reading on the topic exists in the table with matching values."""
    dataset = Dataset(spark, folder)
    return audits.topic_table_reconciliation(
        dataset.reading_messages(), dataset.stored_readings()
    )


def alert_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile alerts with stored readings, classifying them as missing, duplicate, unstored, spurious or valid."""
    dataset = Dataset(spark, folder)
    return audits.alert_reconciliation(
        dataset.alert_messages(), dataset.stored_readings()
    )


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON keys and value types that producers sent to the readings topic each day."""
    return audits.message_schema_drift(Dataset(spark, folder).reading_messages())


def delivery_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily delivery latency and how far out of order readings arrive."""
    return audits.delivery_delay_report(Dataset(spark, folder).reading_messages())


def poll_cycle_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the API call outcomes and duration of each poll cycle."""
    dataset = Dataset(spark, folder)
    return polling.poll_cycle_health(
        dataset.poll_cycles(), dataset.api_responses(), dataset.locations()
    )


def location_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report API reliability per location and whether responses match the requested coordinates."""
    dataset = Dataset(spark, folder)
    return polling.location_health(
        dataset.locations(), dataset.poll_cycles(), dataset.api_responses()
    )


def poll_interval_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Count each site's polls that returned unchanged data and recommend a polling interval."""
    return polling.poll_interval_advice(
        timelines.collapse_unchanged_readings(Dataset(spark, folder).stored_readings())
    )
