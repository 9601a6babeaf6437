"""One column specification for the activity data.

The raw read keys, the clean store schema, the type groups used by cleaning
and the report schema are all derived from the lists below, so they cannot
drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Store columns in table order, with their Spark types.  Missing numbers are
# stored as 0 and missing text as '' (start_date may stay NULL).
STORE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("activity_id", T.LongType()),
    ("name", T.StringType()),
    ("distance", T.DoubleType()),
    ("moving_time", T.DoubleType()),
    ("elapsed_time", T.DoubleType()),
    ("total_elevation_gain", T.DoubleType()),
    ("type", T.StringType()),
    ("workout_type", T.StringType()),
    ("location_country", T.StringType()),
    ("achievement_count", T.LongType()),
    ("kudos_count", T.LongType()),
    ("comment_count", T.LongType()),
    ("athlete_count", T.LongType()),
    ("photo_count", T.LongType()),
    ("average_speed", T.DoubleType()),
    ("max_speed", T.DoubleType()),
    ("average_cadence", T.DoubleType()),
    ("average_temp", T.DoubleType()),
    ("average_heartrate", T.DoubleType()),
    ("max_heartrate", T.LongType()),
    ("suffer_score", T.LongType()),
    ("start_date", T.TimestampNTZType()),
    ("timezone", T.StringType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
]

STORE_NAMES: list[str] = [n for n, _ in STORE_COLUMNS]
STORE_TYPES: dict[str, T.DataType] = dict(STORE_COLUMNS)
STORE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STORE_COLUMNS])

# The 21 scalar keys the loader copies from each record, in record order.
SCALAR_KEYS: list[str] = [
    "id", "name", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
    "type", "workout_type", "location_country", "achievement_count", "kudos_count",
    "comment_count", "athlete_count", "photo_count", "average_speed", "max_speed",
    "average_cadence", "average_temp", "average_heartrate", "max_heartrate",
    "suffer_score",
]

# All 24 top-level keys the loader reads.
READ_KEYS: list[str] = SCALAR_KEYS + ["start_date", "timezone", "start_latlng"]

# Raw key -> store column.  Only id is renamed.
RENAMES: dict[str, str] = {"id": "activity_id"}


def store_name(raw_key: str) -> str:
    return RENAMES.get(raw_key, raw_key)


# Number keys of a record (everything numeric except id), grouped by store type.
NUMBER_KEYS: list[str] = [
    k for k in SCALAR_KEYS
    if k != "id" and isinstance(STORE_TYPES[store_name(k)], (T.LongType, T.DoubleType))
]
DOUBLE_KEYS: list[str] = [k for k in NUMBER_KEYS if isinstance(STORE_TYPES[k], T.DoubleType)]
LONG_KEYS: list[str] = [k for k in NUMBER_KEYS if isinstance(STORE_TYPES[k], T.LongType)]
TEXT_KEYS: list[str] = [
    k for k in SCALAR_KEYS + ["timezone"] if isinstance(STORE_TYPES[store_name(k)], T.StringType)
]
# Speeds arrive in m/s and are stored in km/h.
SPEED_KEYS: list[str] = ["average_speed", "max_speed"]
KMH_PER_MS = 3.6

# Fixed feed time format: zero-padded UTC clock time with a literal Z.
START_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Report columns in order (13).
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("activity_period", T.StringType()),
    ("activity_count", T.LongType()),
    ("run_count", T.LongType()),
    ("ride_count", T.LongType()),
    ("total_km_ran", T.DoubleType()),
    ("total_km_rode", T.DoubleType()),
    ("total_time_hours", T.DoubleType()),
    ("total_elevation_gain_meters", T.DoubleType()),
    ("total_people_exercised_with", T.LongType()),
    ("avg_people_exercised_with", T.LongType()),
    ("avg_kudos", T.LongType()),
    ("std_kudos", T.DoubleType()),
    ("period_type", T.StringType()),
]
REPORT_NAMES: list[str] = [n for n, _ in REPORT_COLUMNS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REPORT_COLUMNS])

# Run history table.
HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType(), False),
    T.StructField("updated_datetime", T.TimestampNTZType(), False),
])

# Activity types counted by the reports (compared upper-cased, right-trimmed).
RUN_TYPE = "RUN"
RIDE_TYPES = ["RIDE", "VIRTUALRIDE"]
REPORT_TYPES = [RUN_TYPE] + RIDE_TYPES

# First month of the monthly calendar.
CALENDAR_START = "2015-06-01"


def _location(location: str | None) -> str:
    return "" if location is None else "\nLOCATION '" + location.replace("'", "\\'") + "'"


def store_ddl(table: str, partitioned: bool = True, location: str | None = None) -> str:
    """CREATE TABLE statement for the activity store as a Parquet table."""
    cols = ",\n  ".join(f"{n} {t.simpleString().upper()}" for n, t in STORE_COLUMNS)
    part = ",\n  activity_month DATE" if partitioned else ""
    clause = "\nPARTITIONED BY (activity_month)" if partitioned else ""
    return f"CREATE TABLE IF NOT EXISTS {table} (\n  {cols}{part}\n) USING parquet{clause}{_location(location)}"


def history_ddl(table: str, location: str | None = None) -> str:
    return (f"CREATE TABLE IF NOT EXISTS {table} (run_id INT NOT NULL, "
            f"updated_datetime TIMESTAMP_NTZ NOT NULL) USING parquet{_location(location)}")
