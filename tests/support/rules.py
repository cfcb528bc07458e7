"""Pure-Python reference implementation of the validation rules, independent of the library."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime

import numpy as np

from tests.support.records import COMPONENTS, POLLUTANTS, READING, topic_key

FLOAT_COLUMNS = ("lat", "lon", *POLLUTANTS)
COLUMNS = tuple(READING)
SITE_COLUMNS = ("city", "lat", "lon")


def pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def fits(column: str, value: object) -> bool:
    if value is None:
        return True
    if column in FLOAT_COLUMNS:
        return type(value) in (int, float)
    if bits := {"aqi": 31, "location_id": 63}.get(column):
        return type(value) is int and -(2**bits) <= value < 2**bits
    return isinstance(value, str)


def cast_floats(values: dict) -> dict:
    return {
        name: float(value) if name in FLOAT_COLUMNS and value is not None else value
        for name, value in values.items()
    }


def normalise_date(text: str | None) -> str | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return date(*map(int, match.groups())).isoformat() if match else None
    except ValueError:
        return None


def validate_reading(document: dict | None) -> dict:
    """Return a parsed message's rejection `reason` (None if valid), plus its columns if it matches the schema."""
    if document is None or not all(
        fits(name, document.get(topic_key(name))) for name in COLUMNS
    ):
        return {"reason": "malformed"}
    if any(topic_key(name) not in document for name in COLUMNS):
        return {"reason": "missing_key"}
    row = cast_floats({name: document[topic_key(name)] for name in COLUMNS}) | {
        "date": normalise_date(document["date"])
    }
    violations = {
        "bad_date": row["date"] is None,
        "null_aqi": row["aqi"] is None,
        "null_value": None in row.values(),
        "too_long": any(
            len(row[name] or "") > 255 for name in ("message_id", "time", "city")
        ),
    }
    return row | {
        "reason": next(
            (reason for reason, violated in violations.items() if violated), None
        )
    }


def parse_alert(text: str | None) -> dict | None:
    document = parse_json_object(text) or {}
    names = (*COLUMNS, "message")
    if (
        all(name in document and fits(name, document[name]) for name in names)
        and document["message_id"] is not None
    ):
        return cast_floats(pick(document, *names))
    return None


def validate_response(response: dict) -> dict:
    """Return a saved API response's rejection `reason` (None if valid), plus its measurements if valid."""
    if response["error"] is not None or not 200 <= (response["status"] or 0) <= 299:
        return {"reason": "fetch_failed"}
    try:
        body = parse_json_object(response["body"])
        first_entry = body["list"][0]
        values = {
            "lat": body["coord"]["lat"],
            "lon": body["coord"]["lon"],
            "aqi": first_entry["main"]["aqi"],
        }
        values |= {
            name: first_entry["components"][key]
            for name, key in zip(POLLUTANTS, COMPONENTS)
        }
    except (TypeError, LookupError):
        return {"reason": "bad_response"}
    return (
        cast_floats(values) | {"reason": None}
        if all(map(fits, values, values.values()))
        else {"reason": "bad_response"}
    )


def upload_error(text: str | None) -> str | None:
    document = parse_json_object(text)
    if document is None:
        return "malformed"
    if document.keys() - {"location_id", "lat", "lon", "name"}:
        return "unknown_field"
    if not all(map(fits, document, document.values())):
        return "wrong_type"
    return "missing_id" if document.get("location_id") is None else None


def to_storage_row(row: dict) -> dict:
    with np.errstate(over="ignore"):
        return {
            name: float(np.float32(row[name])) if name in FLOAT_COLUMNS else row[name]
            for name in COLUMNS
        }


def parse_timestamp(row: dict) -> datetime | None:
    is_valid_date = (
        row["date"] is not None and normalise_date(row["date"]) == row["date"]
    )
    if is_valid_date and re.fullmatch(
        r"([01][0-9]|2[0-3]):[0-5][0-9]", row["time"] or ""
    ):
        return datetime.fromisoformat(f"{row['date']} {row['time']}")
    return None


def in_range(row: dict) -> bool:
    return (
        None not in (row["lat"], row["lon"])
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    )


def is_concentration(value: float | None) -> bool:
    return value is not None and 0 <= value < math.inf


def filter_valid(rows: Iterable[dict]) -> list[dict]:
    """Return the valid rows with `stamp`, `hour` and `site` fields added."""
    return [
        row
        | {
            "stamp": timestamp,
            "hour": timestamp.replace(minute=0),
            "site": (row["city"], row["lat"], row["lon"]),
        }
        for row in rows
        if (timestamp := parse_timestamp(row))
        and in_range(row)
        and 1 <= row["aqi"] <= 5
        if all(is_concentration(row[name]) for name in POLLUTANTS)
    ]


def haversine_km(a: dict, b: dict) -> float:
    lat_a, lon_a, lat_b, lon_b = map(
        math.radians, (a["lat"], a["lon"], b["lat"], b["lon"])
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))
