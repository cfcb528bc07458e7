"""SQL expressions for timezone-naive date and time arithmetic.

Times are represented as whole minutes, hours or days since the Unix epoch, so gaps and windows reduce to integer
arithmetic. Nothing here depends on the session time zone or its daylight-saving transitions.
"""

from smogline.functions.expressions import floor_div

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440
UNDATED = "undated"

_LOOSE_DATE_PATTERN = r"r'\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z'"
_PADDED_DATE_PATTERN = r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_TIME_PATTERN = r"r'\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z'"


def normalise_date(date: str) -> str:
    """Normalise a valid date string with a one- or two-digit month and day to yyyy-MM-dd. Anything else yields null."""
    return f"CASE WHEN {date} RLIKE {_LOOSE_DATE_PATTERN} THEN string(try_cast({date} AS DATE)) END"


def epoch_day(date: str) -> str:
    """Convert a yyyy-MM-dd string to days since the epoch, or null if it is invalid."""
    return f"CASE WHEN {date} RLIKE {_PADDED_DATE_PATTERN} THEN bigint(unix_date(try_cast({date} AS DATE))) END"


def date_partition_value(date: str) -> str:
    """Return a path-safe partition value: the string itself if it is a valid yyyy-MM-dd date, otherwise `UNDATED`."""
    return f"if({epoch_day(date)} IS NULL, '{UNDATED}', {date})"


def minute_of_day(time: str) -> str:
    """Convert an HH:mm string to minutes since midnight, or null if it is invalid."""
    return f"CASE WHEN {time} RLIKE {_TIME_PATTERN} THEN int(substr({time}, 1, 2)) * 60 + int(substr({time}, 4)) END"


def epoch_minute(date: str = "date", time: str = "time") -> str:
    """Convert date and time strings to minutes since the epoch, or null if either is invalid."""
    return f"({epoch_day(date)} * {MINUTES_PER_DAY} + {minute_of_day(time)})"


def epoch_hour(minute: str) -> str:
    """Convert an epoch minute to the epoch hour that contains it."""
    return f"floor(({minute}) / 60)"


def minute_start(minute: str) -> str:
    """Convert an epoch minute to its start timestamp."""
    return f"({EPOCH} + ({minute}) * INTERVAL 1 MINUTE)"


def hour_start(hour: str) -> str:
    """Convert an epoch hour to its start timestamp."""
    return f"({EPOCH} + ({hour}) * INTERVAL 1 HOUR)"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the epoch."""
    return f"(({timestamp} - {EPOCH}) div INTERVAL '0.000001' SECOND)"


def elapsed(start: str, end: str, unit_micros: int) -> str:
    """Return the number of whole units from `start` to `end`, rounded down. The result may be negative."""
    return floor_div(f"{epoch_micros(end)} - {epoch_micros(start)}", unit_micros)


def format_date(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd."""
    return f"string(date({timestamp}))"


def format_time(timestamp: str) -> str:
    """Format a timestamp as HH:mm, truncating the seconds."""
    return f"concat(lpad(string(hour({timestamp})), 2, '0'), ':', lpad(string(minute({timestamp})), 2, '0'))"
