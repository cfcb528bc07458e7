"""Select the locations to poll and apply upserts to the location list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from smogline.functions.expressions import sql_list, aliased_columns

DEFAULT_POLL_LIMIT = 10
_FIELDS = ("lat", "lon", "name")


def select_poll_locations(
    locations: DataFrame, limit: int | None = DEFAULT_POLL_LIMIT
) -> DataFrame:
    """Return the first `limit` rows, ordered by name and coordinates for determinism, or all rows if it is None."""
    if limit is None:
        return locations
    sort_columns = [
        name
        for name in ("name", "lat", "lon", "location_id")
        if name in locations.columns
    ]
    return locations.orderBy(*map(asc_nulls_last, sort_columns)).limit(limit)


def apply_uploads(locations: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert the valid decoded `uploads` in `upload_id` order, returning one row per location.

    Uploads are partial updates: a present key overwrites its field, even with null, and an absent key leaves it
    unchanged. Each field is last-write-wins, which allows partial aggregation however many uploads a location has.
    """
    existing = locations.select(
        "location_id",
        *aliased_columns(
            **{
                name: f"struct(bigint(NULL) AS upload_id, {name} AS value)"
                for name in _FIELDS
            }
        ),
    )
    field_updates = {
        name: f"if(present.{name}, struct(upload_id, record.{name} AS value), NULL)"
        for name in _FIELDS
    }
    changes = uploads.select(
        *aliased_columns(location_id="record.location_id", **field_updates)
    )
    latest_values = aliased_columns(**{name: f"max({name}).value" for name in _FIELDS})
    return existing.unionByName(changes).groupBy("location_id").agg(*latest_values)


def describe_changes(
    before: DataFrame, after: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return each row of `after` with its change type relative to `before` and its count of distinct valid uploads."""
    row_struct = f"struct({sql_list(_FIELDS)})"
    original = before.distinct().select(
        "location_id", *aliased_columns(original=row_struct)
    )
    upload_counts = (
        uploads.select("record.location_id", "upload_id")
        .groupBy("location_id")
        .agg(*aliased_columns(uploads="count(DISTINCT upload_id)"))
    )
    is_unchanged = " AND ".join(f"original.{name} <=> {name}" for name in _FIELDS)
    change_type = f"CASE WHEN original IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    return (
        after.join(original, "location_id", "left")
        .join(upload_counts, "location_id", "left")
        .select(
            "location_id",
            *_FIELDS,
            *aliased_columns(change=change_type, uploads="coalesce(uploads, 0)"),
        )
    )
