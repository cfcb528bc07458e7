"""Record schemas and business constants. All other schemas are derived from these definitions."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Pollutant columns in table order, mapped to their keys in the API response.
SERVICE_KEYS = {
    "carbon_monoxide": "co",
    "nitrogen_monoxide": "no",
    "nitrogen_dioxide": "no2",
    "ozone": "o3",
    "sulphur_dioxide": "so2",
    "fine_particles2_5": "pm2_5",
    "coarse_particles10": "pm10",
    "ammonia": "nh3",
}
POLLUTANTS = tuple(SERVICE_KEYS)

# Columns whose JSON key on the readings topic differs from the column name. Alerts use the column names.
READING_TOPIC_KEYS = {"fine_particles2_5": "fine_particles2.5"}

# A reading is high when its AQI exceeds the threshold. Its alert uses ALERT_TEXT as the message.
AQI_THRESHOLD = 3
ALERT_TEXT = "Pollution Level High"
IS_HIGH = f"aqi > {AQI_THRESHOLD}"
AQI_LEVELS = (1, 2, 3, 4, 5)

# Maximum string length in the readings table, in code points.
MAX_TEXT_LENGTH = 255

READING = StructType(
    [
        StructField("message_id", StringType()),
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("city", StringType()),
        StructField("aqi", IntegerType()),
        *(StructField(name, DoubleType()) for name in POLLUTANTS),
    ]
)
READING_COLUMNS = tuple(READING.names)
FLOAT_COLUMNS = ("lat", "lon", *POLLUTANTS)
NUMBER_COLUMNS = (*FLOAT_COLUMNS, "aqi")

ALERT_SCHEMA = StructType([*READING, StructField("message", StringType())])
ALERT_COLUMNS = tuple(ALERT_SCHEMA.names)

LOCATION_SCHEMA = StructType(
    [
        StructField("location_id", LongType(), nullable=False),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("name", StringType()),
    ]
)

# Composite key that identifies a measurement site, since readings have no location ID.
SITE_COLUMNS = ("city", "lat", "lon")

# Record schema shared by all topics, regardless of transport.
TOPIC_RECORD_SCHEMA = "offset BIGINT, sent_at TIMESTAMP_NTZ, value STRING"
