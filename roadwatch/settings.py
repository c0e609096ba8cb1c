"""Schemas of the stored inputs and the detection settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The passage log as the cameras store it. Read with this schema, never inferred.
PASSAGES_SCHEMA = T.StructType(
    [
        T.StructField("passage_id", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("passed_at", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("lane", T.StringType()),
        T.StructField("speed_raw", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# A device file (locations or names) loaded one text line per row.
DEVICE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Key/value dump of the stored last sighting per plate.
STATE_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CLEAN_COLUMNS = [
    "passage_id",
    "plate",
    "passed_at",
    "direction",
    "device_id",
    "lane",
    "speed_raw",
    "speed",
    "ingested_at",
]

ALERT_COLUMNS = [
    "plate",
    "prev_passed_at",
    "prev_device_id",
    "prev_device_name",
    "passed_at",
    "device_id",
    "device_name",
    "speed_mps",
    "detected_at",
]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("prev_passed_at", T.TimestampType()),
        T.StructField("prev_device_id", T.StringType()),
        T.StructField("prev_device_name", T.StringType()),
        T.StructField("passed_at", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("speed_mps", T.DoubleType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Detection:
    """Thresholds of the cloned-plate rule and the plate texts that mean "not read".

    A leg alerts when its implied speed is strictly above ``speed_mps`` and its
    street-grid distance strictly above ``distance_km``. Equal timestamps give the
    ``same_second_gap_s`` gap, so two sightings in one second never alert.
    """

    speed_mps: float = 30.0
    distance_km: float = 3.0
    gap_pad_s: int = 20
    same_second_gap_s: int = 10_000_000
    placeholder_plates: tuple[str, ...] = ("00000000", "null")


DEFAULT_DETECTION = Detection()

# Earth radius in km used by the street-grid distance (degrees -> km).
EARTH_RADIUS_KM = 6371

# Seconds without a sighting that end a trip, and without a stored row that make an outage.
TRIP_BREAK_S = 1800
OUTAGE_GAP_S = 1800

# Event time further than this from the ingest time marks a camera clock fault.
CLOCK_FAULT_S = 86_400
