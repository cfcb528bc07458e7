"""Helpers for reading and writing Parquet test datasets as lists of dicts."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.records import POLLUTANTS

_ID = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "locations": {"location_id": _ID, "lat": _REAL, "lon": _REAL, "name": _TEXT},
    "location_uploads": {"upload_id": _ID, "uploaded_at": _TIME, "value": _TEXT},
    "poll_cycles": {"cycle_id": _ID, "started_at": _TIME},
    "api_responses": {
        **dict.fromkeys(("response_id", "cycle_id", "location_id"), _ID),
        **{"fetched_at": _TIME, "status": pa.int32(), "body": _TEXT, "error": _TEXT},
    },
    "reading_messages": {"message_offset": _ID, "sent_at": _TIME, "value": _TEXT},
    "alert_messages": {"alert_offset": _ID, "sent_at": _TIME, "value": _TEXT},
    "stored_readings": {
        **dict.fromkeys(("message_id", "date", "time"), _TEXT),
        **{"lat": _REAL, "lon": _REAL, "city": _TEXT, "aqi": pa.int32()},
        **dict.fromkeys(POLLUTANTS, _REAL),
    },
}


class Tables:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        """Return a table's rows sorted by its first column."""
        return (
            pq.read_table(f"{self.folder}/{name}.parquet")
            .sort_by(next(iter(SCHEMAS[name])))
            .to_pylist()
        )

    def query(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                path = Path(self.folder, f"{name}.parquet")
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_tables(folder: Path, **rows: list[dict]) -> Tables:
    """Write a dataset, leaving omitted tables empty. Each table has two files to exercise merging partial aggregates."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(schema))
        (folder / f"{name}.parquet").mkdir()
        for part_index, part in enumerate(
            (table[: len(table) // 2], table[len(table) // 2 :])
        ):
            pq.write_table(part, folder / f"{name}.parquet" / f"{part_index}.parquet")
    return Tables(folder)
