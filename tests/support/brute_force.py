"""Brute-force reference models that compute expected results row by row. Each is named after the plan it verifies."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from statistics import fmean

import numpy as np

from tests.support import rules
from tests.support.records import POLLUTANTS, topic_key
from tests.support.rules import (
    COLUMNS,
    SITE_COLUMNS,
    to_storage_row,
    group_by,
    parse_json_object,
    pick,
)
from tests.support.tables import Tables

Rows = Iterable[dict]
REFERENCE_MODELS: dict[str, tuple[Callable[[Tables], Rows], float]] = {}
ALERT = {"message": "Pollution Level High"}
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
by_id = itemgetter("message_id")


def exact(model: Callable[[Tables], Rows]) -> Callable[[Tables], Rows]:
    REFERENCE_MODELS[model.__name__] = model, 0.0
    return model


def up_to_rounding(model: Callable[[Tables], Rows]) -> Callable[[Tables], Rows]:
    REFERENCE_MODELS[model.__name__] = model, 1e-8
    return model


@cache
def messages(tables: Tables) -> list[dict]:
    return [
        record | rules.validate_reading(parse_json_object(record["value"]))
        for record in tables["reading_messages"]
    ]


def decodable_messages(tables: Tables) -> list[dict]:
    return [
        row
        for row in messages(tables)
        if row["reason"] in (None, "null_value", "too_long")
    ]


def deduplicate_storable(rows: list[dict]) -> list[dict]:
    return [
        copies[0]
        for copies in group_by(
            (row for row in rows if row["reason"] is None), by_id
        ).values()
    ]


def live_readings(tables: Tables) -> list[dict]:
    return rules.filter_valid(deduplicate_storable(messages(tables)))


@cache
def sound_stored(tables: Tables) -> list[dict]:
    return rules.filter_valid(tables["stored_readings"])


@cache
def stored_by_id(tables: Tables) -> dict[str, dict]:
    return {row["message_id"]: row for row in tables["stored_readings"]}


@cache
def alerts(tables: Tables) -> list[dict]:
    return [
        record | alert
        for record in tables["alert_messages"]
        if (alert := rules.parse_alert(record["value"]))
    ]


def locations(tables: Tables) -> dict[int, dict]:
    return {row["location_id"]: row for row in tables["locations"]}


@cache
def responses(tables: Tables) -> list[dict]:
    return list(
        {
            row["response_id"]: row | rules.validate_response(row)
            for row in tables["api_responses"]
        }.values()
    )


def cycle_timestamps(tables: Tables) -> dict[int, dict]:
    return {
        cycle["cycle_id"]: {
            "date": f"{cycle['started_at']:%Y-%m-%d}",
            "time": f"{cycle['started_at']:%H:%M}",
        }
        for cycle in tables["poll_cycles"]
    }


def expected_calls(tables: Tables) -> Rows:
    responses_by_call = group_by(
        responses(tables), itemgetter("cycle_id", "location_id")
    )
    for cycle_id, timestamp in cycle_timestamps(tables).items():
        for location in tables["locations"]:
            response = responses_by_call.get(
                (cycle_id, location["location_id"]), [{"reason": "fetch_failed"}]
            )[0]
            yield response | timestamp | {
                "cycle_id": cycle_id,
                "city": location["name"],
            }


def count_high(rows: Rows) -> int:
    return sum(row["aqi"] is not None and row["aqi"] > 3 for row in rows)


def ingested_readings(tables: Tables) -> Rows:
    return [
        pick(call, *COLUMNS[1:])
        for call in expected_calls(tables)
        if call["reason"] is None
    ]


def rebuilt_readings(tables: Tables) -> Rows:
    timestamps = cycle_timestamps(tables)
    locations_by_id = locations(tables)
    for row in responses(tables):
        if (
            row["reason"] is None
            and row["location_id"] in locations_by_id
            and row["cycle_id"] in timestamps
        ):
            reading = (
                row
                | timestamps[row["cycle_id"]]
                | {"city": locations_by_id[row["location_id"]]["name"]}
            )
            yield pick(reading, "response_id", *COLUMNS[1:])


@exact
def ingest_restart(tables: Tables) -> Rows:
    counts = Counter(
        (call["cycle_id"], call["reason"] is None) for call in expected_calls(tables)
    )
    for cycle, timestamp in cycle_timestamps(tables).items():
        yield {
            "cycle_id": cycle,
            **timestamp,
            "readings": counts[cycle, True],
            "failed_calls": counts[cycle, False],
        }


@exact
def poll_to_monitor_chain(tables: Tables) -> Rows:
    for rows in group_by(
        ingested_readings(tables), itemgetter("date", "time", "city")
    ).values():
        rejected = sum(None in row.values() or len(row["city"]) > 255 for row in rows)
        counts = {
            "published": len(rows),
            "stored": len(rows) - rejected,
            "rejected": rejected,
        }
        yield pick(rows[0], "date", "time", "city") | counts | {
            "shown": count_high(rows)
        }


@exact
def rejected_responses(tables: Tables) -> Rows:
    timestamps = cycle_timestamps(tables)
    locations_by_id = locations(tables)
    for row in responses(tables):
        reason = row["reason"] or (
            row["location_id"] not in locations_by_id and "unknown_location"
        )
        if reason := reason or (row["cycle_id"] not in timestamps and "unknown_cycle"):
            yield pick(
                row, "response_id", "cycle_id", "location_id", "status", "body"
            ) | {"reason": reason}


@exact
def decode_readings(tables: Tables) -> Rows:
    return [pick(row, "message_offset", *COLUMNS) for row in decodable_messages(tables)]


@exact
def rejected_readings(tables: Tables) -> Rows:
    return [
        pick(row, "message_offset", "reason", "value")
        for row in messages(tables)
        if row["reason"]
    ]


@exact
def high_pollution_alerts(tables: Tables) -> Rows:
    return [row | ALERT for row in decode_readings(tables) if row["aqi"] > 3]


@exact
def relational_load(tables: Tables) -> Rows:
    return [to_storage_row(row) for row in deduplicate_storable(messages(tables))]


@exact
def process_job(tables: Tables) -> Rows:
    nulls = dict.fromkeys((*COLUMNS, "message", "message_offset", "reason"))
    yield from (nulls | row | {"sink": "table"} for row in relational_load(tables))
    yield from (
        nulls | row | {"sink": "alert", "message_offset": None}
        for row in high_pollution_alerts(tables)
    )
    yield from (
        nulls | pick(row, "message_offset", "reason") | {"sink": "reject"}
        for row in rejected_readings(tables)
    )


@exact
def backfill_merge(tables: Tables) -> Rows:
    yield from (row | {"inserted": False} for row in tables["stored_readings"])
    yield from (
        row | {"inserted": True}
        for row in relational_load(tables)
        if by_id(row) not in stored_by_id(tables)
    )


@exact
def process_restart(tables: Tables) -> Rows:
    merged_by_id = {row["message_id"]: row for row in backfill_merge(tables)}
    alerted_ids = set(map(by_id, high_pollution_alerts(tables))) - {None}
    for message_id in merged_by_id.keys() | alerted_ids:
        row = merged_by_id.get(message_id, {})
        stored_fields = {
            "stored_rows": int(bool(row)),
            "stored_date": row.get("date"),
            "stored_aqi": row.get("aqi"),
        }
        yield {
            "message_id": message_id,
            **stored_fields,
            "alerted": message_id in alerted_ids,
        }


@exact
def process_from_latest(tables: Tables) -> Rows:
    backlog_offsets = (
        row["message_offset"]
        for row in messages(tables)
        if row["sent_at"] < datetime(2024, 3, 6)
    )
    last_backlog_offset = max(backlog_offsets, default=-math.inf)
    processed = [
        row for row in messages(tables) if row["message_offset"] > last_backlog_offset
    ]
    stored_offsets = {row["message_offset"] for row in deduplicate_storable(processed)}
    for row in processed:
        is_decodable = row["reason"] in (None, "null_value", "too_long")
        yield {
            "message_offset": row["message_offset"],
            "message_id": row["message_id"] if is_decodable else None,
            "outcome": row["reason"]
            or ("stored" if row["message_offset"] in stored_offsets else "duplicate"),
            "alerted": is_decodable and row["aqi"] > 3,
        }


@exact
def missed_alert_backfill(tables: Tables) -> Rows:
    alerted_ids = set(map(by_id, alerts(tables)))
    return [
        row | ALERT
        for row in tables["stored_readings"]
        if row["aqi"] > 3 and by_id(row) not in alerted_ids
    ]


@exact
def redrive_rejected_readings(tables: Tables) -> Rows:
    for record in rejected_readings(tables):
        payload = parse_json_object(record["value"]) or {}
        if "fine_particles2_5" in payload:
            payload.setdefault("fine_particles2.5", payload["fine_particles2_5"])
        for key in map(topic_key, (*rules.FLOAT_COLUMNS, "aqi")):
            if isinstance(payload.get(key), str) and re.fullmatch(
                r"-?[0-9]+(\.[0-9]+)?", payload[key]
            ):
                payload[key] = float(payload[key])
        if isinstance(payload.get("aqi"), float) and payload["aqi"].is_integer():
            payload["aqi"] = int(payload["aqi"])
        if (row := record | rules.validate_reading(payload))["reason"] is None:
            yield pick(row, "message_offset", *COLUMNS)


@exact
def warehouse_append(tables: Tables) -> Rows:
    nulls = dict.fromkeys(("location_id", "lat", "lon", "name", "upload_id", "error"))
    yield from (nulls | row for row in tables["locations"])
    for upload in tables["location_uploads"]:
        if error := rules.upload_error(upload["value"]):
            yield nulls | {"upload_id": upload["upload_id"], "error": error}
        else:
            yield nulls | rules.cast_floats(parse_json_object(upload["value"]))


@exact
def location_upsert(tables: Tables) -> Rows:
    existing = locations(tables)
    merged, upload_counts = dict(existing), Counter()
    for value in {
        row["upload_id"]: row["value"] for row in tables["location_uploads"]
    }.values():
        if rules.upload_error(value) is None:
            change = rules.cast_floats(parse_json_object(value))
            key = change["location_id"]
            merged[key] = (
                merged.get(key, dict.fromkeys(("lat", "lon", "name"))) | change
            )
            upload_counts[key] += 1
    for key, row in merged.items():
        change = (
            "inserted"
            if key not in existing
            else "unchanged" if row == existing[key] else "updated"
        )
        yield row | {"change": change, "uploads": upload_counts[key]}


@exact
def poll_selected_locations(tables: Tables) -> Rows:
    by_call = group_by(responses(tables), itemgetter("cycle_id", "location_id"))
    updated = list(location_upsert(tables))
    for cycle in tables["poll_cycles"]:
        for location in (
            locations(tables).values()
            if cycle["started_at"] < datetime(2024, 3, 9)
            else updated
        ):
            if rules.in_range(location) and 1 <= len(location["name"] or "") <= 255:
                response = by_call.get(
                    (cycle["cycle_id"], location["location_id"]),
                    [{"reason": "fetch_failed"}],
                )[0]
                is_valid = response["reason"] is None
                outcome = {"published": is_valid, "city": None, "aqi": None}
                if is_valid:
                    outcome |= {"city": location["name"], "aqi": response["aqi"]}
                yield pick(cycle, "cycle_id") | pick(
                    location, "location_id", "lat", "lon", "name"
                ) | outcome


@exact
def consumer_group_lag(tables: Tables) -> Rows:
    for group_id, topic, offset_column, cutoff in (
        ("store", "reading_messages", "message_offset", datetime(2024, 3, 6)),
        ("desk", "alert_messages", "alert_offset", datetime(2024, 3, 1)),
        ("audit", "alert_messages", "alert_offset", datetime.max),
    ):
        offsets, send_times = (
            [row[name] for row in tables[topic]] for name in (offset_column, "sent_at")
        )
        consumed = next(
            (index for index, sent_at in enumerate(send_times) if sent_at >= cutoff),
            len(send_times),
        )
        lag = (
            (max(send_times) - min(send_times[consumed:])) // timedelta(seconds=1)
            if send_times[consumed:]
            else 0
        )
        counts = {
            "consumed": consumed,
            "waiting": len(send_times) - consumed,
            "lag_seconds": lag,
        }
        positions = {
            "last_offset": max(offsets[:consumed], default=None),
            "end_offset": max(offsets, default=None),
        }
        yield {"group_id": group_id, "topic": topic} | counts | positions


@exact
def database_to_warehouse_sync(tables: Tables) -> Rows:
    first_run_offsets = (
        row["message_offset"]
        for row in messages(tables)
        if row["sent_at"] < datetime(2024, 3, 6)
    )
    high_watermark = max(first_run_offsets, default=-math.inf)
    for row in deduplicate_storable(messages(tables)):
        yield to_storage_row(row) | {
            "sync_run": 1 + (row["message_offset"] > high_watermark)
        }


@up_to_rounding
def expire_old_readings(tables: Tables) -> Rows:
    expired = [row for row in sound_stored(tables) if row["date"] < "2024-02-27"]
    mean_columns = {f"mean_{name}": name for name in POLLUTANTS}
    nulls = dict.fromkeys(
        (
            "message_id",
            *SITE_COLUMNS,
            "hour_start",
            "high_readings",
            "max_aqi",
            *mean_columns,
        )
    )
    for message_id in stored_by_id(tables).keys() - set(map(by_id, expired)):
        yield nulls | {"tier": "table", "message_id": message_id, "readings": 1}
    for (_, hour), rows in group_by(expired, itemgetter("site", "hour")).items():
        counts = {
            "readings": len(rows),
            "high_readings": count_high(rows),
            "max_aqi": max(row["aqi"] for row in rows),
        }
        means = {
            alias: fmean(row[name] for row in rows)
            for alias, name in mean_columns.items()
        }
        yield nulls | pick(rows[0], *SITE_COLUMNS) | {
            "tier": "archive",
            "hour_start": hour,
        } | counts | means


@exact
def stream_bounded_dedup(tables: Tables) -> Rows:
    topic_time, last_emitted_at = datetime.min, {}
    for row in messages(tables):
        topic_time = max(topic_time, row["sent_at"])
        if (
            row["reason"] is None
            and topic_time - last_emitted_at.get(by_id(row), datetime.min) > HOUR
        ):
            last_emitted_at[by_id(row)] = topic_time
            yield pick(row, "message_offset", *COLUMNS) | {"topic_time": topic_time}


@exact
def refresh_daily_summary(tables: Tables) -> Rows:
    for rows in group_by(backfill_merge(tables), itemgetter("date", "city")).values():
        yield pick(rows[0], "date", "city") | {
            "readings": len(rows),
            "high_readings": count_high(rows),
            "max_aqi": max(row["aqi"] for row in rows),
            "added": sum(row["inserted"] for row in rows),
        }


@exact
def duplicate_message_audit(tables: Tables) -> Rows:
    for message_id, copies in group_by(decodable_messages(tables), by_id).items():
        if message_id is not None and len(copies) > 1:
            yield {
                "message_id": message_id,
                "copies": len(copies),
                "versions": len(set(map(itemgetter(*COLUMNS), copies))),
                "first_offset": copies[0]["message_offset"],
                "last_offset": copies[-1]["message_offset"],
                "high_copies": count_high(copies),
            }


@exact
def topic_table_reconciliation(tables: Tables) -> Rows:
    for row in deduplicate_storable(messages(tables)):
        stored = stored_by_id(tables).get(row["message_id"])
        mismatches = stored and ",".join(
            name for name, value in to_storage_row(row).items() if stored[name] != value
        )
        status = "missing" if stored is None else "different" if mismatches else "equal"
        yield pick(row, "message_id", "message_offset") | {
            "status": status,
            "differing": mismatches or None,
        }


@exact
def alert_reconciliation(tables: Tables) -> Rows:
    alerts_by_id = group_by(alerts(tables), by_id)
    for message_id in alerts_by_id.keys() | {
        by_id(row) for row in tables["stored_readings"] if row["aqi"] > 3
    }:
        deliveries = alerts_by_id[message_id]
        aqi = stored_by_id(tables).get(message_id, {}).get("aqi")
        delivery_status = ("missed", "ok", "repeated")[min(len(deliveries), 2)]
        yield {
            "message_id": message_id,
            "alerts": len(deliveries),
            "first_alert_offset": deliveries[0]["alert_offset"] if deliveries else None,
            "stored_aqi": aqi,
            "status": (
                "unstored"
                if aqi is None
                else "unwarranted" if aqi <= 3 else delivery_status
            ),
        }


@exact
def message_schema_drift(tables: Tables) -> Rows:
    kinds = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    absent = dict.fromkeys(map(topic_key, COLUMNS), "absent")
    key_occurrences = (
        {
            "sent_date": record["sent_at"].date(),
            "json_key": key,
            "kind": kind,
            "first_offset": record["message_offset"],
        }
        for record in tables["reading_messages"]
        if (payload := parse_json_object(record["value"])) is not None
        for key, kind in (
            absent
            | {key: kinds.get(type(value), "number") for key, value in payload.items()}
        ).items()
    )
    for rows in group_by(
        key_occurrences, itemgetter("sent_date", "json_key", "kind")
    ).values():
        yield rows[0] | {
            "expected": rows[0]["json_key"] in absent,
            "messages": len(rows),
        }


def percentile(values: Iterable[float], percent: int) -> float:
    ordered = sorted(values)
    return next(
        value
        for rank, value in enumerate(ordered, 1)
        if rank * 100 >= percent * len(ordered)
    )


@exact
def delivery_delay_report(tables: Tables) -> Rows:
    max_event_time, deliveries = datetime.min, []
    for row in decodable_messages(tables):
        if event_time := rules.parse_timestamp(row):
            delay = (row["sent_at"] - event_time) // timedelta(seconds=1)
            deliveries.append(
                {
                    "day": row["sent_at"].date(),
                    "delay": delay,
                    "behind": max_event_time - event_time > HOUR,
                }
            )
            max_event_time = (
                max(max_event_time, event_time) if delay >= 0 else max_event_time
            )
    for day, rows in group_by(deliveries, itemgetter("day")).items():
        delays = [row["delay"] for row in rows]
        yield {
            "sent_date": day,
            "messages": len(rows),
            "late": sum(delay > 600 for delay in delays),
            "out_of_order": sum(row["behind"] for row in rows),
            "p50_seconds": percentile(delays, 50),
            "p99_seconds": percentile(delays, 99),
            "max_seconds": max(delays),
        }


@exact
def poll_cycle_health(tables: Tables) -> Rows:
    by_cycle = group_by(responses(tables), itemgetter("cycle_id"))
    for cycle in tables["poll_cycles"]:
        rows = by_cycle[cycle["cycle_id"]]
        reason_counts = Counter(row["reason"] for row in rows)
        durations = (
            (row["fetched_at"] - cycle["started_at"]) // timedelta(milliseconds=1)
            for row in rows
        )
        yield cycle | {
            "responses": len(rows),
            "good": reason_counts[None],
            "failed": reason_counts["fetch_failed"],
            "bad": reason_counts["bad_response"],
            "throttled": sum(row["status"] == 429 for row in rows),
            "uncalled": len(
                locations(tables).keys() - {row["location_id"] for row in rows}
            ),
            "duration_ms": max(durations, default=None),
        }


@up_to_rounding
def location_health(tables: Tables) -> Rows:
    cycles = sorted(tables["poll_cycles"], key=itemgetter("started_at"))
    known_cycles = cycle_timestamps(tables)
    valid_responses = (
        row
        for row in responses(tables)
        if row["reason"] is None and row["cycle_id"] in known_cycles
    )
    by_location = group_by(valid_responses, itemgetter("location_id"))
    for key, location in locations(tables).items():
        served = [
            any(row["cycle_id"] == cycle["cycle_id"] for row in by_location[key])
            for cycle in cycles
        ]
        distances = (
            rules.haversine_km(location, row)
            for row in by_location[key]
            if rules.in_range(location) and rules.in_range(row)
        )
        yield pick(location, "location_id", "name") | {
            "in_range": rules.in_range(location),
            "served_cycles": sum(served),
            "longest_miss": max(
                (len(list(run)) for hit, run in groupby(served) if not hit), default=0
            ),
            "last_served_at": max(
                (cycle["started_at"] for cycle, hit in zip(cycles, served) if hit),
                default=None,
            ),
            "max_shift_km": max(distances, default=None),
        }


@exact
def city_name_variants(tables: Tables) -> Rows:
    n_readings = Counter(row["city"] for row in tables["stored_readings"])
    n_locations = Counter(
        row["name"] for row in locations(tables).values() if row["name"] is not None
    )
    counts = (
        {"name": name, "readings": n_readings[name], "locations": n_locations[name]}
        for name in n_readings | n_locations
    )
    for rows in group_by(
        counts, lambda row: unicodedata.normalize("NFC", row["name"].strip().casefold())
    ).values():
        canonical = min(
            rows, key=lambda row: (-row["readings"], -row["locations"], row["name"])
        )
        yield from (
            row | {"preferred": canonical["name"]} for row in rows if len(rows) > 1
        )


@up_to_rounding
def poll_interval_advice(tables: Tables) -> Rows:
    for rows in group_by(sound_stored(tables), itemgetter("site")).values():
        runs = groupby(
            sorted(rows, key=itemgetter("stamp", "message_id")),
            itemgetter("aqi", *POLLUTANTS),
        )
        run_starts = [next(run)["stamp"] for _, run in runs]
        gaps = [
            (later - earlier) // MINUTE
            for earlier, later in pairwise(run_starts)
            if later > earlier
        ]
        metrics = {
            "readings": len(rows),
            "unchanged_share": 1 - len(run_starts) / len(rows),
        }
        yield pick(rows[0], *SITE_COLUMNS) | metrics | {
            "interval_minutes": percentile(gaps, 10) if gaps else None
        }


@exact
def choose_poll_locations(tables: Tables) -> Rows:
    candidates = {
        key: location
        for key, location in locations(tables).items()
        if rules.in_range(location)
    }
    coverage = {
        a: {
            b
            for b in candidates
            if rules.haversine_km(candidates[a], candidates[b]) <= 25
        }
        for a in candidates
    }
    covered = set()
    for rank in range(1, 11):
        if len(covered) < len(candidates):
            best_id = min(
                candidates, key=lambda key: (-len(coverage[key] - covered), key)
            )
            newly_covered = len(coverage[best_id] - covered)
            covered |= coverage[best_id]
            yield {
                "pick": rank,
                "location_id": best_id,
                "newly_covered": newly_covered,
                "total_covered": len(covered),
            }


@exact
def alert_spread(tables: Tables) -> Rows:
    by_hour_and_site = group_by(sound_stored(tables), itemgetter("hour", "site"))
    onsets = {}
    for (hour, site), rows in sorted(by_hour_and_site.items()):
        previous_rows = by_hour_and_site.get((hour - HOUR, site))
        if count_high(rows) and previous_rows and not count_high(previous_rows):
            onset = pick(rows[0], *SITE_COLUMNS)
            recent = (
                other
                for step in (1, 2, 3)
                for other in onsets.get(hour - step * HOUR, [])
            )
            parents = [
                other
                for other in recent
                if pick(other, *SITE_COLUMNS) != onset
                and rules.haversine_km(onset, other) <= 25
            ]
            depth = max((parent["depth"] + 1 for parent in parents), default=0)
            origin_at = min((parent["origin_at"] for parent in parents), default=hour)
            onsets.setdefault(hour, []).append(
                onset | {"onset_at": hour, "depth": depth, "origin_at": origin_at}
            )
    return [onset for rows in onsets.values() for onset in rows]


@exact
def stream_latest_board(tables: Tables) -> Rows:
    for rows in group_by(live_readings(tables), itemgetter("site")).values():
        row = max(rows, key=itemgetter("stamp", "message_offset"))
        yield pick(row, *SITE_COLUMNS, "message_id", "aqi", *POLLUTANTS) | {
            "observed_at": row["stamp"],
            "high": row["aqi"] > 3,
        }


@exact
def stream_silent_sites(tables: Tables) -> Rows:
    topic_time = max(
        (record["sent_at"] for record in tables["reading_messages"]), default=None
    )
    for rows in group_by(live_readings(tables), itemgetter("site")).values():
        row = max(rows, key=itemgetter("sent_at", "message_offset"))
        if (idle_time := topic_time - row["sent_at"]) > 4 * HOUR:
            last_seen = {"last_heard_at": row["sent_at"], "last_aqi": row["aqi"]}
            yield pick(row, *SITE_COLUMNS) | last_seen | {
                "silent_minutes": idle_time // MINUTE
            }


@up_to_rounding
def stream_hourly_city_levels(tables: Tables) -> Rows:
    for (city, hour), rows in group_by(
        live_readings(tables), itemgetter("city", "hour")
    ).items():
        yield {
            "city": city,
            "hour_start": hour,
            "readings": len(rows),
            "sites": len({row["site"] for row in rows}),
            "high_readings": count_high(rows),
            "max_aqi": max(row["aqi"] for row in rows),
            "mean_pm25": fmean(row["fine_particles2_5"] for row in rows),
            "mean_pm10": fmean(row["coarse_particles10"] for row in rows),
        }


@up_to_rounding
def stream_sliding_ozone(tables: Tables) -> Rows:
    on_time_rows = (
        row
        for row in live_readings(tables)
        if row["sent_at"] - row["stamp"] <= 6 * HOUR
    )
    windowed_rows = (
        row | {"start": row["hour"] - step * HOUR}
        for row in on_time_rows
        for step in range(8)
    )
    for (city, start), rows in group_by(
        windowed_rows, itemgetter("city", "start")
    ).items():
        ozone = [row["ozone"] for row in rows]
        window = {
            "city": city,
            "window_start": start,
            "window_end": start + 8 * HOUR,
            "readings": len(rows),
        }
        yield window | {
            "mean_ozone": fmean(ozone),
            "max_ozone": max(ozone),
            "over_limit": round(fmean(ozone), 6) > 100,
        }


@exact
def stream_alert_cooldown(tables: Tables) -> Rows:
    for rows in group_by(
        (row for row in live_readings(tables) if row["aqi"] > 3), itemgetter("city")
    ).values():
        last_index = -1
        for index, row in enumerate(rows):
            if (
                last_index < 0
                or row["sent_at"] >= rows[last_index]["sent_at"] + 3 * HOUR
                or row["aqi"] > rows[last_index]["aqi"]
            ):
                alert = pick(
                    row, "message_offset", "message_id", "city", "sent_at", "aqi"
                )
                yield alert | {"suppressed_before": index - last_index - 1}
                last_index = index


@exact
def stream_raise_and_clear(tables: Tables) -> Rows:
    for rows in group_by(live_readings(tables), itemgetter("site")).values():
        max_event_time = datetime.min
        raised_at = None
        low_streak = 0
        for row in rows:
            if row["stamp"] <= max_event_time:
                continue
            max_event_time = row["stamp"]
            low_streak = 0 if row["aqi"] > 3 else low_streak + 1
            event_fields = pick(row, "message_offset", *SITE_COLUMNS, "aqi") | {
                "observed_at": max_event_time
            }
            if raised_at is None and not low_streak:
                raised_at = max_event_time
                yield event_fields | {"event": "raised", "raised_minutes": None}
            elif raised_at and low_streak == 2:
                yield event_fields | {
                    "event": "cleared",
                    "raised_minutes": (max_event_time - raised_at) // MINUTE,
                }
                raised_at = None


@exact
def stream_above_baseline(tables: Tables) -> Rows:
    baselines = {
        city: percentile((row["fine_particles2_5"] for row in rows), 95)
        for city, rows in group_by(sound_stored(tables), itemgetter("city")).items()
        if len(rows) >= 24
    }
    for row in live_readings(tables):
        pm25 = to_storage_row(row)["fine_particles2_5"]
        baseline = baselines.get(row["city"])
        if baseline is not None and pm25 > baseline:
            yield pick(row, "message_id", "message_offset", "city", "aqi") | {
                "pm25": pm25,
                "baseline": baseline,
            }


@exact
def stream_reject_rate(tables: Tables) -> Rows:
    by_hour = group_by(
        messages(tables),
        lambda row: row["sent_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in by_hour.items():
        reasons = (
            "malformed",
            "missing_key",
            "bad_date",
            "null_aqi",
            "null_value",
            "too_long",
        )
        counts = {
            reason: sum(row["reason"] == reason for row in rows) for reason in reasons
        }
        rejected = sum(counts.values())
        metrics = {
            "reject_share": rejected / len(rows),
            "alarm": 5 <= len(rows) < 4 * rejected,
        }
        yield {"hour_start": hour, "messages": len(rows), **counts, **metrics}


@exact
def stream_alert_archive(tables: Tables) -> Rows:
    for deliveries in group_by(alerts(tables), by_id).values():
        yield pick(deliveries[0], *COLUMNS, "message", "alert_offset") | {
            "deliveries": len(deliveries)
        }


@exact
def stream_alert_sessions(tables: Tables) -> Rows:
    timestamped_rows = (
        row | {"stamp": rules.parse_timestamp(row)}
        for row in stream_alert_archive(tables)
    )
    valid_rows = (
        row for row in timestamped_rows if row["stamp"] and row["city"] is not None
    )
    sessions = []
    for row in sorted(valid_rows, key=itemgetter("city", "stamp")):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous is None
            or previous["city"] != row["city"]
            or row["stamp"] - previous["stamp"] > 90 * MINUTE
        ):
            sessions.append([])
        sessions[-1].append(row)
    for rows in sessions:
        session = {
            "city": rows[0]["city"],
            "first_at": rows[0]["stamp"],
            "last_at": rows[-1]["stamp"],
        }
        yield session | {
            "alerts": len(rows),
            "peak_aqi": max({row["aqi"] for row in rows} - {None}, default=None),
        }


@exact
def stream_alert_latency(tables: Tables) -> Rows:
    alerts_by_id = group_by(alerts(tables), by_id)
    for row in decodable_messages(tables):
        if row["aqi"] > 3 and row["message_id"] is not None:
            delays = (
                (alert["sent_at"] - row["sent_at"], alert["alert_offset"])
                for alert in alerts_by_id[by_id(row)]
            )
            matches = [
                (delay, offset)
                for delay, offset in delays
                if timedelta() <= delay <= 10 * MINUTE
            ]
            delay, offset = min(matches, default=(None, None))
            latency_ms = delay // timedelta(milliseconds=1) if matches else None
            yield pick(row, "message_offset", "message_id") | {
                "alert_offset": offset,
                "latency_ms": latency_ms,
            }


def log_transform(rows: Rows) -> np.ndarray:
    return np.log1p([[row[name] for name in POLLUTANTS] for row in rows])


@up_to_rounding
def impute_missing_pollutants(tables: Tables) -> Rows:
    training_data = log_transform(sound_stored(tables))
    for target_index, name in enumerate(POLLUTANTS):
        design_matrix = np.column_stack(
            [
                np.ones(len(training_data)),
                np.delete(training_data, target_index, axis=1),
            ]
        )
        weights = np.linalg.lstsq(design_matrix, training_data[:, target_index])[0]
        for row in decodable_messages(tables):
            features = [row[other] for other in POLLUTANTS if other != name]
            if row[name] is None and all(map(rules.is_concentration, features)):
                estimate = max(0.0, math.expm1(weights @ [1, *np.log1p(features)]))
                yield pick(row, "message_offset", "message_id") | {
                    "pollutant": name,
                    "estimate": estimate,
                }


@up_to_rounding
def pollutant_components(tables: Tables) -> Rows:
    eigenvectors, eigenvalues, _ = np.linalg.svd(
        np.corrcoef(log_transform(sound_stored(tables)).T)
    )
    for component, vector in enumerate(eigenvectors.T[:3]):
        for name, loading in zip(
            POLLUTANTS, vector * math.copysign(1, max(vector, key=abs))
        ):
            share = float(eigenvalues[component] / 8)
            yield {
                "component": component + 1,
                "pollutant": name,
                "loading": float(loading),
                "variance_share": share,
            }


@up_to_rounding
def unusual_pollutant_mixes(tables: Tables) -> Rows:
    features = log_transform(sound_stored(tables))
    centred = features - features.mean(axis=0)
    scores = np.sum(
        centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred, axis=1
    )
    for row, score in zip(sound_stored(tables), scores.tolist()):
        if score > 40:
            yield pick(row, "message_id", "city", "date", "time", "aqi") | {
                "score": score
            }
