"""Data quality and reconciliation checks for the readings table and the two topics. `records` are raw topic records."""

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, regexp_replace

from smogline.algorithms.percentiles import exact_percentiles
from smogline.algorithms.running import INTEGER_BLOCKS, with_preceding_aggregate
from smogline.functions import clock
from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
    text,
)
from smogline.functions.strict_json import json_type_of, parse
from smogline.operators.alerts import decode_valid_alerts
from smogline.operators.readings import (
    DECODABLE,
    MESSAGE_SCHEMA,
    TOPIC_KEYS,
    decode_readings,
    deduplicate_storable,
    to_storage_rows,
)
from smogline.operators.soundness import NUMBER_RULES, TEXT_RULES
from smogline.schema import AQI_THRESHOLD, IS_HIGH, NUMBER_COLUMNS, READING_COLUMNS
from smogline.storage import materialize

_PAYLOAD_COLUMNS = READING_COLUMNS[1:]


def reading_range_audit(readings: DataFrame) -> DataFrame:
    """Return one row per validation rule violation in the table. A reading is valid if and only if it has none."""
    rules = TEXT_RULES | NUMBER_RULES
    stack_args = sql_list(
        [f"{rule}, '{name}', {name}, double(NULL)" for name, rule in TEXT_RULES.items()]
        + [
            f"{rule}, '{name}', string(NULL), double({name})"
            for name, rule in NUMBER_RULES.items()
        ]
    )
    return (
        readings.where(f"NOT ({' AND '.join(rules.values())})")
        .selectExpr(
            "message_id",
            "city",
            f"stack({len(rules)}, {stack_args}) AS (ok, column_name, bad_text, bad_number)",
        )
        .where("NOT ok")
        .select("message_id", "column_name", "city", "bad_text", "bad_number")
    )


def _folded(column: str) -> Column:
    """Trim whitespace and normalize a column for Unicode caseless matching."""

    @arrow_udf("STRING")
    def casefold_names(names: pa.Array) -> pa.Array:
        decomposed = (normalize("NFD", name) for name in names.to_pylist())
        return pa.array(
            [normalize("NFD", name.casefold()) for name in decomposed], pa.string()
        )

    return casefold_names(regexp_replace(column, r"(?U)\A\s+|\s+\z", ""))


def city_name_variants(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Find names that split a city's data because they differ only in case, surrounding whitespace or Unicode form.

    `preferred` is the spelling with the most readings, then the most locations, then the first in code point order.
    """
    name_counts = materialize(
        readings.selectExpr("city AS name", "1 AS readings", "0 AS locations")
        .union(
            locations.where("name IS NOT NULL").distinct().selectExpr("name", "0", "1")
        )
        .groupBy("name")
        .agg(*aliased_columns(readings="sum(readings)", locations="sum(locations)"))
        .withColumn("folded", _folded("name"))
    )
    variant_aggs = aliased_columns(
        spellings="count(*)", preferred="min(struct(-readings, -locations, name)).name"
    )
    variant_groups = (
        name_counts.groupBy("folded").agg(*variant_aggs).where("spellings > 1")
    )
    return name_counts.join(variant_groups, "folded").select(
        "name", "preferred", "readings", "locations"
    )


def duplicate_message_audit(records: DataFrame) -> DataFrame:
    """Find message ids that the readings topic delivered more than once. Multiple versions indicate a conflict."""
    version_aggs = aliased_columns(
        copies="count(*)",
        first_offset="min(message_offset)",
        last_offset="max(message_offset)",
    )
    id_aggs = aliased_columns(
        copies="sum(copies)",
        versions="count(*)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
        high_copies=f"sum(if({IS_HIGH}, copies, 0))",
    )
    messages = decode_readings(records).where(f"{DECODABLE} AND message_id IS NOT NULL")
    return (
        messages.groupBy(*READING_COLUMNS)
        .agg(*version_aggs)
        .groupBy("message_id")
        .agg(*id_aggs)
        .where("copies > 1")
    )


def topic_table_reconciliation(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Report whether each storable id on the readings topic exists in the table, and which columns differ."""
    expected = to_storage_rows(
        deduplicate_storable(decode_readings(records)), "message_offset"
    )
    actual = readings.select(
        "message_id", *aliased_columns(found=f"struct({sql_list(_PAYLOAD_COLUMNS)})")
    )
    mismatches = sql_list(
        f"if({name} = found.{name}, NULL, '{name}')" for name in _PAYLOAD_COLUMNS
    )
    status = "CASE WHEN found IS NULL THEN 'missing' WHEN differing IS NULL THEN 'equal' ELSE 'different' END"
    return (
        expected.join(actual, "message_id", "left")
        .select(
            "*",
            *aliased_columns(
                differing=f"if(found IS NULL, NULL, nullif(concat_ws(',', {mismatches}), ''))"
            ),
        )
        .select(
            "message_id", "message_offset", *aliased_columns(status=status), "differing"
        )
    )


def alert_reconciliation(
    records: DataFrame, readings: DataFrame, threshold: int = AQI_THRESHOLD
) -> DataFrame:
    """Reconcile the alerts topic with the table for each id that triggered, or should have triggered, an alert."""
    alerts = (
        decode_valid_alerts(records)
        .groupBy("message_id")
        .agg(
            *aliased_columns(alerts="count(*)", first_alert_offset="min(alert_offset)")
        )
    )
    status = f"""CASE WHEN stored_aqi IS NULL THEN 'unstored' WHEN stored_aqi <= {threshold:d} THEN 'unwarranted'
        WHEN alerts IS NULL THEN 'missed' WHEN alerts > 1 THEN 'repeated' ELSE 'ok' END"""
    return (
        alerts.join(
            readings.selectExpr("message_id", "aqi AS stored_aqi"), "message_id", "full"
        )
        .where(f"alerts IS NOT NULL OR stored_aqi > {threshold:d}")
        .select("*", *aliased_columns(status=status))
        .fillna({"alerts": 0})
    )


def message_schema_drift(records: DataFrame) -> DataFrame:
    """Report the top-level JSON keys and value types on the readings topic per send date, including missing keys.

    Messages in the standard layout all have the same keys and types, so they are counted first and exploded afterwards.
    """

    def entry_expr(key: str, json_type: str) -> str:
        return f"named_struct('json_key', {key}, 'kind', {json_type})"

    expected_keys = sql_list(map(text, TOPIC_KEYS.values()))
    standard_entries = sql_list(
        entry_expr(text(key), "'number'" if name in NUMBER_COLUMNS else "'string'")
        for name, key in TOPIC_KEYS.items()
    )
    present = f"transform(map_entries(members), member -> {entry_expr('member.key', json_type_of('member.value'))})"
    absent = f"""transform(array_except(array({expected_keys}), map_keys(members)), key -> {entry_expr("key", "'absent'")})"""
    parsed = parse(records, "value", MESSAGE_SCHEMA)
    objects = select_with_pushdown_barrier(
        parsed,
        ["offset", "sent_at"],
        usual="usual",
        members="try_cast(document AS MAP<STRING, VARIANT>)",
    )
    return (
        objects.where("usual OR members IS NOT NULL")
        .select(
            "offset",
            *aliased_columns(
                sent_date="date(sent_at)",
                entry=f"explode_outer(concat({present}, {absent}))",
            ),
        )
        .groupBy("sent_date", "entry")
        .agg(*aliased_columns(messages="count(*)", first_offset="min(offset)"))
        .selectExpr(
            "* EXCEPT (entry)",
            f"inline(if(entry IS NULL, array({standard_entries}), array(entry)))",
        )
        .groupBy("sent_date", "json_key", "kind")
        .agg(
            *aliased_columns(
                expected=f"json_key IN ({expected_keys})",
                messages="sum(messages)",
                first_offset="min(first_offset)",
            )
        )
    )


def delivery_delay_report(
    records: DataFrame, late_seconds: int = 600, out_of_order_minutes: int = 60
) -> DataFrame:
    """Report delivery delay percentiles and counts of late and out-of-order readings per send date.

    A reading is out of order if its event time is more than `out_of_order_minutes` behind the maximum at any lower
    offset. Future timestamps are excluded from that maximum, as one bad clock would make all others look out of order.
    """
    readings = (
        decode_readings(records)
        .where(DECODABLE)
        .select("*", *aliased_columns(minute=clock.epoch_minute()))
    )
    delay_cols = aliased_columns(
        sent_date="date(sent_at)",
        delay=clock.elapsed(clock.minute_start("minute"), "sent_at", 1_000_000),
    )
    delays = materialize(
        readings.where("minute IS NOT NULL").select(
            "message_offset", "minute", *delay_cols
        )
    )
    with_running_max = with_preceding_aggregate(
        delays,
        "max",
        "if(delay >= 0, minute, NULL)",
        [],
        "message_offset",
        INTEGER_BLOCKS,
    )
    counts = aliased_columns(
        late=f"count_if(delay > {late_seconds:d})",
        out_of_order=f"count_if(preceding - minute > {out_of_order_minutes:d})",
    )
    percentiles = aliased_columns(
        p50_seconds="delay[0]", p99_seconds="delay[1]", max_seconds="delay[2]"
    )
    return (
        with_running_max.groupBy("sent_date")
        .agg(*counts)
        .join(
            exact_percentiles(delays, ["sent_date"], ["delay"], [50, 99, 100]),
            "sent_date",
        )
        .select(
            "sent_date",
            *aliased_columns(messages="readings"),
            "late",
            "out_of_order",
            *percentiles,
        )
    )
