"""Schemas, column lists and fixed vocabularies shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Local zone of the readings; 'Europe/Kyiv' is an alias that resolves identically.
LOCAL_TZ = "Europe/Kiev"

# The daily request window assumes local midnight at a fixed UTC+3 all year.
FIXED_OFFSET_HOURS = 3

# Batch days the pipeline is scheduled for (inclusive).
SPAN_START = "2025-09-01"
SPAN_END = "2026-03-31"

# Pollutant fields of the API document and their warehouse column names (values in µg/m³,
# no unit conversion).
POLLUTANTS = [
    ("co", "co_ugm3"),
    ("no", "no_ugm3"),
    ("no2", "no2_ugm3"),
    ("o3", "o3_ugm3"),
    ("so2", "so2_ugm3"),
    ("pm2_5", "pm25_ugm3"),
    ("pm10", "pm10_ugm3"),
    ("nh3", "nh3_ugm3"),
]
POLLUTANT_FIELDS = [src for src, _ in POLLUTANTS]
POLLUTANT_COLUMNS = [dst for _, dst in POLLUTANTS]

# Air-quality index categories of the API's 1..5 scale.
AQI_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
AQI_MIN, AQI_MAX = 1, 5

# Warehouse key.
KEY = ["ts_local", "lat", "lon"]

# Reading columns in warehouse order (the insert is positional).
READING_COLUMNS = [
    "day_local",
    "ts_local_str",
    "ts_local",
    "lat",
    "lon",
    "aqi",
    "aqi_category",
    *POLLUTANT_COLUMNS,
]

# Columns that identify a processed run file.
RUN_COLUMNS = ["batch_day", "run_tag", "file_path"]

COMPONENTS = T.StructType([T.StructField(f, T.DoubleType()) for f in POLLUTANT_FIELDS])

ELEMENT = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.LongType())])),
        T.StructField("components", COMPONENTS),
    ]
)

# One API document as the history endpoint returns it (fields we do not use are dropped).
RAW_DOCUMENT = T.StructType(
    [
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField("list", T.ArrayType(ELEMENT)),
    ]
)

# Raw layer table: landing metadata plus the document.
RAW_TABLE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        *RAW_DOCUMENT.fields,
    ]
)

# Warehouse types of the reading columns.
READING = T.StructType(
    [
        T.StructField("day_local", T.StringType()),
        T.StructField("ts_local_str", T.StringType()),
        T.StructField("ts_local", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("aqi_category", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in POLLUTANT_COLUMNS],
    ]
)

# A cleaned reading of the processed layer: its batch day and run, then the reading.
PROCESSED = T.StructType(
    [T.StructField("batch_day", T.DateType()), T.StructField("run_tag", T.StringType()), *READING.fields]
)
