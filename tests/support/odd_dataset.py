"""A small dataset of awkward rows. Everything in it, the corrupted texts included, is made up for the tests."""

import json
import math
from datetime import datetime, timedelta
from random import Random

import numpy as np

from tests.support.records import (
    ABSENT,
    POLLUTANTS,
    alert_text,
    body_text,
    reading_text,
)

NAMES = [
    "Hub",
    "hub",
    "Hub ",
    "",
    " ",
    "Caf\u00e9",
    "Cafe\u0301",
    'a "b", c\\',
    "two\nlines\r\nand\ra\ttab",
    "#null",
    "Infinity",
    "\uffee",
    "\U0001f32b" * 255,
]
# Covers a chain of sites 22 km apart, both sides of the date line, the polar region, and names sharing coordinates.
SITES = [
    ("Hub", 10.0, 20.0),
    *(("Hub", 10.0 + 0.2 * step, 20.01) for step in range(6)),
    ("Dateline", -16.5, 179.95),
    ("Dateline", -16.5, -179.98),
    ("Dateline", -16.5, 180.0),
    ("Pole", 90.0, 0.0),
    ("Pole", 89.95, -120.0),
    ("Pole", 89.95, 60.0),
    *((name, 0.0, 0.0) for name in NAMES[1:6]),
    *((name, -0.03 * step, -0.04 * step) for step, name in enumerate(NAMES[6:])),
    ("Alone", 48.0, -100.0),
]
# The generated period spans the start of daylight saving time in the test time zone.
FIRST_HOUR = datetime(2024, 3, 8, 20)
EDGE_CASE_VALUES = [
    *(
        {"time": time}
        for time in ("25:99", "9:05", "", "24:00", "09:30\n", "\u0660\u0669:30")
    ),
    *({"date": date} for date in ("1969-12-31", "2024-02-29", "2031-01-01")),
    *({"aqi": aqi} for aqi in (0, 99, -1, 2**31 - 1)),
    {"lat": 999.0},
    {"lon": -180.5},
    {"ozone": -9999.0},
    {"ammonia": -0.0},
]
BAD_DATES = [
    "2024-02-30",
    "2024-03-09\n",
    "0000-01-01",
    "",
    "2024/03/09",
    "24-03-09",
    "../x",
    "2024-03-09 x",
]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_VALUES,
    *({"date": date} for date in (*BAD_DATES, "2024-3-9", None, 20240309)),
    *({"aqi": aqi} for aqi in (None, "4", "4.0", 4.0, 3.5, True, 2**31, [4], ABSENT)),
    *(
        {"ozone": ozone}
        for ozone in (
            None,
            "61.5",
            "-007",
            "1e3",
            "NaN",
            " 1",
            math.nan,
            math.inf,
            {},
            ABSENT,
            10**40,
        )
    ),
    *(
        {"city": city}
        for city in (None, 7, False, "x" * 256, "\U0001f32b" * 256, {"name": "Hub"})
    ),
    *(
        {"message_id": id_}
        for id_ in (None, "", "same", "same ", "Same", "y" * 256, 12)
    ),
    {"fine_particles2_5": None},
    {"aqi": None, "ozone": None},
    {"date": None, "lat": ABSENT},
]
CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: " \t",
    lambda text: "null",
    lambda text: "{}",
    lambda text: text[:-9],
    lambda text: text + " x",
    lambda text: text + "]",
    lambda text: text + ",1]",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: json.dumps(text),
    lambda text: "\ufeff" + text,
    lambda text: text.replace('"', "'"),
    lambda text: text[:-1] + ",}",
    lambda text: f" \n{text}\r\n\t",
    lambda text: text.replace(", ", ",\n  "),
    lambda text: text.replace('2.5"', '2_5"'),
    lambda text: text.replace('"lat"', '"\\u006cat"'),
    lambda text: text.replace('"lat"', '"Lat"'),
    lambda text: text.replace('"lat":', '"lat": "overridden", "lat":'),
    lambda text: text.replace('"lon":', '"lon": -1e999, "_":'),
    lambda text: text[:-1]
    + ', "extra": {"a": [1, {"b": 1, "b": null}]}, "flag": true}',
    lambda text: text[:-1] + ', "lat": null}',
    lambda text: json.dumps(
        dict(reversed(json.loads(text).items())), ensure_ascii=False
    ),
]
EDGE_CASE_BODIES = [
    *(body_text(aqi=aqi) for aqi in (None, "4", 4.0, 2**31, 99, ABSENT)),
    *(body_text(pm2_5=value) for value in (None, "1", True, ABSENT)),
    *(body_text(lat=lat) for lat in (None, 91, "north", ABSENT)),
    body_text().replace("}]}", '}, 5, "x", {"main": {"aqi": "bad"}}]}'),
    body_text().replace("[", "[null, "),
    body_text().replace("[", "").replace("]", ""),
    body_text().replace("1704447047", '"noon"'),
    '{"coord": {"lon": 1, "lat": 2}, "list": []}',
    '{"coord": null, "list": null}',
    "<html>Bad gateway</html>",
    *(corrupt(body_text()) for corrupt in CORRUPTIONS),
]


def _readings(rng: Random, id_prefix: str) -> list[tuple[datetime, dict]]:
    """Generate four days of drifting readings with outages, stuck values, spikes and one frequently polled site."""
    readings = []
    for site_index, (city, lat, lon) in enumerate(SITES):
        values, aqi = dict.fromkeys(POLLUTANTS, 20.0), 3
        for hour in range(90):
            if (
                40 <= hour < 46
                or (hour // 9 + site_index) % 7 == 0
                or rng.random() < 0.12
            ):
                continue
            for _ in range(14 if site_index == 0 else 1):
                if rng.random() < (0.1 if site_index == 3 else 0.7):
                    aqi = min(5, max(1, aqi + rng.choice((-1, 0, 1, 4 - aqi))))
                    values = {
                        name: round(rng.lognormvariate(0, 0.6) * 12 * aqi, 2)
                        for name in POLLUTANTS
                    }
                    values |= {
                        "Pole": {"fine_particles2_5": 0.0},
                        "Alone": {"ozone": 100.0},
                    }.get(city, {})
                event_time = FIRST_HOUR + timedelta(
                    hours=hour, minutes=rng.choice((0, 0, 7, 30, 59))
                )
                site_fields = {"lat": lat, "lon": lon, "city": city, "aqi": aqi}
                id_fields = {
                    "message_id": f"{id_prefix}{rng.getrandbits(40):x}",
                    "date": f"{event_time:%Y-%m-%d}",
                }
                readings.append(
                    (
                        event_time,
                        {
                            **id_fields,
                            "time": f"{event_time:%H:%M}",
                            **site_fields,
                            **values,
                        },
                    )
                )
    return readings


def _topic(
    rng: Random, offset_column: str, messages: list[tuple[datetime, str | None]]
) -> list[dict]:
    """Build topic records in approximate send order, with offsets that start negative and have gaps of varying size."""
    ordered = sorted(
        messages,
        key=lambda message: message[0] + timedelta(minutes=rng.expovariate(1 / 40)),
    )
    offset, rows = -(2**44), []
    for sent_at, value in ordered:
        offset += rng.choice((1, 1, 1, 101, 2**19, 2**36))
        rows.append({offset_column: offset, "sent_at": sent_at, "value": value})
    return rows


def _generate_message_tables(rng: Random, stored: list[dict]) -> dict[str, list[dict]]:
    delays = [0, 1.5, 30, 600, 600.5, 601, 21600, 21600.001, 90000, -0.5, -7200]
    sent = [
        (
            event_time
            + timedelta(seconds=rng.choice(delays) if rng.random() < 0.2 else 2),
            reading,
        )
        for event_time, reading in _readings(rng, "m")
    ]
    sent += [
        (datetime(2024, 3, 5, 12), row | rng.choice([{}, {"aqi": 5, "lon": 1.5}]))
        for row in stored[:40]
    ]
    for sent_at, reading in rng.sample(sent, 150):
        override = rng.choice(
            [{}, {"aqi": 5}, {"date": "2024-3-7"}, {"ozone": None}, {"time": "99:99"}]
        )
        sent.append(
            (
                sent_at + timedelta(hours=rng.choice((-30, -0.1, 0, 0.1, 50))),
                reading | override,
            )
        )
    sent += [
        (sent_at, reading | {"message_id": "hot"})
        for sent_at, reading in rng.sample(sent, 200)
    ]
    sent += [
        (sent_at, reading | override)
        for override in EDGE_CASE_FIELDS
        for sent_at, reading in rng.sample(sent, 2)
    ]
    sent.append((datetime(2024, 3, 12, 15), {"date": None}))

    latencies = [0, 0.0004, 2, 2, 599.9, 600, 600.001, -0.001, 4000]
    alerts = [
        (sent_at + timedelta(seconds=latency), reading)
        for sent_at, reading in sent
        if reading.get("aqi") not in (1, 2, 3) or rng.random() < 0.05
        for latency in rng.choices(latencies, k=rng.choice((0, 1, 1, 2, 3)))
    ]

    def build_payloads(
        events: list[tuple[datetime, dict]], serialize: object
    ) -> list[tuple[datetime, str | None]]:
        payloads = [(sent_at, serialize(**reading)) for sent_at, reading in events]
        return payloads + [
            (sent_at, corrupt(text))
            for corrupt in CORRUPTIONS
            for sent_at, text in rng.sample(payloads, 2)
        ]

    return {
        "reading_messages": _topic(
            rng, "message_offset", build_payloads(sent, reading_text)
        ),
        "alert_messages": _topic(
            rng, "alert_offset", build_payloads(alerts, alert_text)
        ),
    }


def _generate_polling_tables(rng: Random) -> dict[str, list[dict]]:
    sites = [(lat, lon, city) for city, lat, lon in SITES]
    sites += [(10.0 + 0.008 * step, 20.0, "Hub") for step in range(12)]
    sites += [(rng.gauss(11, 0.4), rng.gauss(20, 0.4), "Hub") for _ in range(40)]
    sites += [
        (-16.5, -180.0, "Dateline"),
        (-16.5, -179.995, None),
        (90.0, 77.0, "Pole"),
        (5.0, 5.0, "z" * 256),
    ]
    sites += [
        (None, 1.0, ""),
        (math.nan, 1.0, ""),
        (1.0, math.inf, ""),
        (91.0, 0.0, "Off"),
        (None, None, None),
    ]
    locations = [
        dict(zip(("location_id", "lat", "lon", "name"), (2**33 - n, *site)))
        for n, site in enumerate(sites)
    ]

    starts = [
        "03-09 23:59:59.999",
        "03-10 00:00:00",
        "03-10 02:30:10",
        "03-10 02:30:10",
        "03-09 22:00:00",
    ]
    cycles = [
        {"cycle_id": 2**34 + n, "started_at": datetime.fromisoformat(f"2024-{s}")}
        for n, s in enumerate(starts)
    ]
    outcomes = [(200, body, None) for body in EDGE_CASE_BODIES]
    outcomes += [
        (status, body_text(), None) for status in (199, 204, 299, 300, 429, 500, None)
    ]
    outcomes += [
        (200, body_text(), "reset"),
        (200, body_text(), ""),
        (None, None, "timed out"),
    ]
    responses = []
    for cycle in [*cycles[1:], {"cycle_id": 1, "started_at": FIRST_HOUR}]:
        for location in [
            *locations[1:],
            *rng.sample(locations, 20),
            {"location_id": 404},
        ]:
            success = (200, body_text(rng.uniform(9, 11), 20, rng.randint(1, 5)), None)
            status, body, error = (
                outcomes[len(responses) // 3 % len(outcomes)]
                if len(responses) % 3 == 0
                else success
            )
            call = {
                "cycle_id": cycle["cycle_id"],
                "location_id": location["location_id"],
            }
            response = {"status": status, "body": body, "error": error}
            latency = timedelta(
                microseconds=rng.randint(-900, cycle["cycle_id"] % 2 * 10**6)
            )
            fetched_at = cycle["started_at"] + latency
            responses.append(
                {
                    "response_id": rng.getrandbits(50),
                    **call,
                    "fetched_at": fetched_at,
                    **response,
                }
            )

    payloads = []
    for _ in range(120):
        fields = {
            "lat": rng.choice((10.0, 1, None, ABSENT)),
            "lon": rng.choice((20.0, 500.5, None, ABSENT)),
        }
        fields = {"location_id": 2**33 - rng.randint(-6, 12), **fields}
        fields["name"] = rng.choice((*NAMES, None, ABSENT))
        payloads.append(
            json.dumps(
                {key: value for key, value in fields.items() if value is not ABSENT}
            )
        )
    unchanged = json.dumps(locations[30])
    payloads += [corrupt(unchanged) for corrupt in CORRUPTIONS[:-3]] + [
        json.dumps({"location_id": 2**33 - len(sites) + 4})
    ]
    payloads += [
        json.dumps({"location_id": id_})
        for id_ in (None, "5", 5.0, True, 2**63, 2**63 - 1, -(2**63))
    ]
    payloads += [
        '{"location_id": 5, "name": 5}',
        '{"location_id": "x", "height": 1}',
        '{"lat": "x"}',
    ]
    uploads = [
        {"upload_id": n, "uploaded_at": FIRST_HOUR, "value": value}
        for n, value in enumerate(payloads, -3)
    ]
    return {
        "locations": locations + locations[:3] + locations[:1] * 9 + locations[-4:],
        "poll_cycles": cycles,
        "api_responses": responses + responses[::9],
        "location_uploads": uploads + uploads[::7],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored = [reading for _, reading in _readings(rng, "s")]
    overrides = [
        *EDGE_CASE_VALUES,
        *({"date": date} for date in (*BAD_DATES, "2024-3-9", "undated")),
    ]
    overrides += [
        {name: value}
        for name in ("lat", "ozone")
        for value in (math.nan, math.inf, -math.inf)
    ]
    for override in overrides * 2:
        stored.append(
            rng.choice(stored) | {"message_id": f"odd{len(stored)}"} | override
        )
    stored = [
        {
            name: float(np.float32(value)) if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in stored
    ]
    tables = {
        "stored_readings": stored,
        **_generate_message_tables(rng, stored),
        **_generate_polling_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
