"""The individual steps of the detection and flow pipelines, each runnable on its own.

Each function reads the tables in one folder and returns the output of one
step, so a step can be inspected, tested or reused by another job. The
end-to-end jobs in ``detection_jobs`` and ``report_jobs`` compose the same
operators.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import adjusted_gap_s, flow_key_expr, implied_speed_mps, minute_of
from roadwatch.operators import detection as det
from roadwatch.operators import flow
from roadwatch.plans.interval_job import ingest_span
from roadwatch.plans.tables import Tables
from roadwatch.sources.devices import parse_locations, parse_names
from roadwatch.sources.passages import filter_ingest_interval as _interval_rows
from roadwatch.sources.passages import with_event_time

SIGHTING_COLUMNS = ["plate", "passed_at", "device_id"]


def scan_device_locations(spark: SparkSession, root: str) -> DataFrame:
    """(device_id, x, y) from the location file; the later line of a device wins."""
    return parse_locations(Tables(spark, root).location_lines())


def scan_device_names(spark: SparkSession, root: str) -> DataFrame:
    """(device_id, device_name) from the name file; the later line of a device wins."""
    return parse_names(Tables(spark, root).name_lines())


def dedupe_devices(spark: SparkSession, root: str) -> DataFrame:
    """One location row per device listed in the location file (the later line wins)."""
    return scan_device_locations(spark, root)


def filter_ingest_interval(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Stored rows with begin <= ingested_at < end (default: the first ingest hour of the log)."""
    tables = Tables(spark, root)
    if (begin is None) != (end is None):
        raise ValueError("give both bounds of the interval or neither")
    if begin is None:
        begin, _ = ingest_span(tables.passages(), 3600)
        end = begin + timedelta(hours=1)
    return _interval_rows(tables.passages(), begin, end)


def normalize_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passage log with typed event time and speed; unreadable event times dropped."""
    return Tables(spark, root).clean()


def filter_moving(spark: SparkSession, root: str) -> DataFrame:
    """Normalised passages that count in flow: speed text not exactly '0'."""
    return flow.moving(Tables(spark, root).clean())


def filter_valid_plates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised passages with a read plate (not NULL, '00000000' or 'null')."""
    return det.sightings(Tables(spark, root).clean())


def project_flow_input(spark: SparkSession, root: str) -> DataFrame:
    """What flow aggregates: device, event minute, speed and plate of each moving passage."""
    return flow.moving(Tables(spark, root).clean()).select(
        "device_id", minute_of("passed_at").alias("minute"), "speed", "plate"
    )


def project_sightings(spark: SparkSession, root: str) -> DataFrame:
    """(plate, passed_at, device_id) of each valid-plate passage."""
    return det.sightings(Tables(spark, root).clean()).select(*SIGHTING_COLUMNS)


def plate_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each sighting paired with the one before it of the same plate, the stored sighting first."""
    tables = Tables(spark, root)
    return det.plate_legs(det.sightings(tables.clean()), tables.state())


def join_prior_state(spark: SparkSession, root: str) -> DataFrame:
    """The legs that start from the stored sighting: each plate's first log sighting after its state."""
    return plate_legs(spark, root).where("from_state")


def join_leg_distance(spark: SparkSession, root: str) -> DataFrame:
    """Legs with the street-grid distance between their cameras (0.0 when one has no location)."""
    tables = Tables(spark, root)
    legs = det.plate_legs(det.sightings(tables.clean()), tables.state())
    return det.score_legs(legs, tables.cameras()).select(
        "plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id", "distance_km"
    )


def leg_distance(spark: SparkSession, root: str) -> DataFrame:
    """Street-grid distance of every leg (the distance step of the score)."""
    return join_leg_distance(spark, root)


def leg_gap(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted gap of every leg: absolute seconds plus 20, or 10,000,000 in the same second."""
    return plate_legs(spark, root).select(
        "plate", "prev_passed_at", "passed_at", adjusted_gap_s("prev_passed_at", "passed_at").alias("gap_s")
    )


def leg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Implied speed of every leg in m/s: distance * 1000 / adjusted gap."""
    legs = join_leg_distance(spark, root)
    gap = adjusted_gap_s("prev_passed_at", "passed_at")
    return legs.select(
        "plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id", implied_speed_mps("distance_km", gap).alias("speed_mps")
    )


def filter_impossible_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs faster than 30 m/s over more than 3 km, before names are attached."""
    tables = Tables(spark, root)
    legs = det.plate_legs(det.sightings(tables.clean()), tables.state())
    return det.score_legs(legs, tables.cameras()).where("is_alert").select(*det.LEG_COLUMNS)


def join_device_names(spark: SparkSession, root: str) -> DataFrame:
    """The alerting legs with the names of both cameras (NULL without a name)."""
    tables = Tables(spark, root)
    cameras = tables.cameras()
    legs = det.score_legs(det.plate_legs(det.sightings(tables.clean()), tables.state()), cameras)
    return det.alerts_from_legs(legs, cameras, F.lit(None).cast("timestamp")).drop("detected_at")


def flow_key(spark: SparkSession, root: str) -> DataFrame:
    """The legacy flow key ``device-yyyy-MM-dd-HH-mm`` of every normalised passage."""
    typed = with_event_time(Tables(spark, root).passages()).where(F.col("event_time").isNotNull())
    return typed.select("passage_id", "device_id", flow_key_expr("device_id", "passed_at").alias("flow_key"))
