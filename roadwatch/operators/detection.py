"""Cloned-plate detection.

A car cannot be in two distant places within a short time. Each plate's
sightings are put in order, each sighting is paired with the one before it (a
*leg*), and a leg is flagged when the street-grid distance between its cameras
is more than 3 km and the implied speed more than 30 m/s.

The plate's stored last sighting (from an earlier run) comes before all of its
sightings in the log. When the log is replayed interval by interval, sightings
are ordered by (interval, event time, device), so a late row is placed in the
interval that stored it, as a scheduled job would see it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import (
    adjusted_gap_s,
    grid_distance_km,
    implied_speed_mps,
    is_impossible,
    is_valid_plate,
    minute_number,
)
from roadwatch.operators.joins import is_small, lookup
from roadwatch.operators.sequence import pair_with_previous
from roadwatch.settings import ALERT_COLUMNS, DEFAULT_DETECTION, Detection
from roadwatch.sources.devices import located_devices, named_devices

LONG_MIN = -(2**63)

LEG_COLUMNS = [
    "plate",
    "prev_passed_at",
    "prev_device_id",
    "passed_at",
    "device_id",
    "distance_km",
    "gap_s",
    "speed_mps",
    "is_alert",
    "from_state",
]


@dataclass(frozen=True)
class Cameras:
    """Located and named cameras, and whether they are small enough to replicate."""

    locations: DataFrame
    names: DataFrame
    replicate: bool

    @classmethod
    def from_dimension(cls, dimension: DataFrame) -> Cameras:
        """Cameras of a dimension table, which is cached: it is small and read by several joins."""
        dimension = dimension.cache()
        return cls(located_devices(dimension), named_devices(dimension), is_small(dimension))


def sightings(clean_passages: DataFrame, settings: Detection = DEFAULT_DETECTION) -> DataFrame:
    """Valid-plate passages narrowed to (plate, passed_at, device_id) plus any extra columns kept.

    Placeholder and NULL plates are removed here, before any shuffle on the
    plate, because the placeholder is by far the hottest key.
    """
    return clean_passages.where(is_valid_plate("plate", settings))


def plate_legs(
    sightings_df: DataFrame,
    state: DataFrame | None = None,
    interval: str | Column | None = None,
) -> DataFrame:
    """One row per sighting that has a predecessor in its plate's sequence.

    The sequence is the stored sighting in ``state`` (if any) followed by the
    plate's sightings in (passed_at, device_id) order - or, with ``interval``,
    in (interval, passed_at, device_id) order, where ``interval`` is a numeric
    interval index (such as the ingest minute) of each sighting. Repeated rows
    stay, so identical legs can repeat.

    Output: plate, prev_passed_at, prev_device_id, passed_at, device_id,
    from_state, plus ``interval_no`` when ``interval`` is given.
    """
    rows = sightings_df.select(
        "plate",
        "passed_at",
        "device_id",
        F.lit(1).alias("src"),
        *(
            [(F.col(interval) if isinstance(interval, str) else interval).cast("long").alias("interval_no")]
            if interval is not None
            else []
        ),
    )
    if state is not None:
        seeded = state.select("plate", "passed_at", "device_id", F.lit(0).alias("src"))
        if interval is not None:
            seeded = seeded.withColumn("interval_no", F.lit(LONG_MIN))
        rows = rows.unionByName(seeded)
    if interval is not None:
        # Each interval is one bucket; the stored sighting sorts before every interval.
        rows = rows.withColumn("bucket", F.col("interval_no"))
        order = ["src", "passed_at", "device_id"]
    else:
        # Event minutes split a hot plate's sequence; the stored sighting comes first.
        rows = rows.withColumn(
            "bucket",
            F.when(F.col("src") == 0, F.lit(LONG_MIN)).otherwise(minute_number("passed_at")),
        )
        order = ["src", "passed_at", "device_id"]
    paired = pair_with_previous(
        rows, "plate", "bucket", order, carry=["src", "passed_at", "device_id"]
    )
    out = paired.where(F.col("prev_passed_at").isNotNull() & (F.col("src") == 1)).select(
        "plate",
        "prev_passed_at",
        "prev_device_id",
        "passed_at",
        "device_id",
        (F.col("prev_src") == 0).alias("from_state"),
        *(["interval_no"] if interval is not None else []),
    )
    return out


def score_legs(
    legs: DataFrame, cameras: Cameras, settings: Detection = DEFAULT_DETECTION
) -> DataFrame:
    """Adds distance_km (0.0 when either camera has no location), gap_s, speed_mps and is_alert."""
    with_prev = lookup(legs, cameras.locations, "prev_device_id", "device_id", "prev_", cameras.replicate)
    with_both = lookup(with_prev, cameras.locations, "device_id", "device_id", "cur_", cameras.replicate)
    distance = F.coalesce(
        grid_distance_km("prev_x", "prev_y", "cur_x", "cur_y"), F.lit(0.0)
    )
    return (
        with_both.withColumn("distance_km", distance)
        .withColumn("gap_s", adjusted_gap_s("prev_passed_at", "passed_at", settings))
        .withColumn("speed_mps", implied_speed_mps("distance_km", "gap_s"))
        .withColumn("is_alert", is_impossible("speed_mps", "distance_km", settings))
        .drop("prev_x", "prev_y", "cur_x", "cur_y")
    )


def alerts_from_legs(scored: DataFrame, cameras: Cameras, detected_at: Column) -> DataFrame:
    """Alerting legs with both camera names (NULL when a camera has no name) and detected_at."""
    alerts = scored.where("is_alert")
    named = lookup(alerts, cameras.names, "prev_device_id", "device_id", "prev_", cameras.replicate)
    named = lookup(named, cameras.names, "device_id", "device_id", "", cameras.replicate)
    return named.withColumn("detected_at", detected_at).select(*ALERT_COLUMNS)


def clone_alerts(
    clean_passages: DataFrame,
    cameras: Cameras,
    state: DataFrame | None,
    detected_at: Column,
    settings: Detection = DEFAULT_DETECTION,
) -> DataFrame:
    """Suspected cloned plates over a whole log, in one batch."""
    legs = plate_legs(sightings(clean_passages, settings), state)
    return alerts_from_legs(score_legs(legs, cameras, settings), cameras, detected_at)


def clone_alerts_by_interval(
    clean_passages: DataFrame,
    cameras: Cameras,
    state: DataFrame | None,
    interval_seconds: int = 60,
    settings: Detection = DEFAULT_DETECTION,
) -> DataFrame:
    """Alerts of a replay of the log in consecutive ingest intervals of ``interval_seconds``.

    Equivalent to running the interval job on every interval in ingest order
    while carrying each plate's last sighting between runs, but computed in one
    pass: ordering each plate's sightings by (ingest interval, event time,
    device) reproduces exactly the predecessor each run would have stored.
    ``detected_at`` is the end of the interval holding the later sighting.
    """
    interval_no = F.floor(F.unix_seconds("ingested_at") / F.lit(interval_seconds)).cast("long")
    legs = plate_legs(sightings(clean_passages, settings), state, interval_no)
    detected_at = F.timestamp_seconds((F.col("interval_no") + 1) * F.lit(interval_seconds))
    scored = score_legs(legs, cameras, settings)
    return alerts_from_legs(scored, cameras, detected_at)


def scored_legs(
    clean_passages: DataFrame,
    cameras: Cameras,
    state: DataFrame | None,
    settings: Detection = DEFAULT_DETECTION,
) -> DataFrame:
    """Every leg of every plate with distance, adjusted gap, implied speed and verdict."""
    legs = plate_legs(sightings(clean_passages, settings), state)
    return score_legs(legs, cameras, settings).select(*LEG_COLUMNS)
