"""End-to-end detection jobs over the tables in one folder.

Each function takes a session and the folder holding the input tables and
returns the result as a DataFrame. Jobs whose purpose is to maintain a stored
table write it under the session's checkpoint folder (or ``out_dir``) and return
the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import (
    adjusted_gap_s,
    grid_distance_km,
    hour_of,
    implied_speed_mps,
    is_impossible,
    minute_number,
)
from roadwatch.operators import detection as det
from roadwatch.operators import tracks
from roadwatch.operators.joins import lookup
from roadwatch.operators.sequence import pair_with_previous
from roadwatch.plans.tables import Tables, end_of_last_ingest_minute, store
from roadwatch.session import checkpoint_root, new_work_dir
from roadwatch.settings import DEFAULT_DETECTION, Detection

log = logging.getLogger("roadwatch")


def _detected_at(tables: Tables, detected_at):
    if detected_at is None:
        detected_at = end_of_last_ingest_minute(tables.passages())
    return F.lit(detected_at).cast("timestamp")


def clone_alerts(
    spark: SparkSession,
    root: str,
    detected_at=None,
    out_dir: str | None = None,
    settings: Detection = DEFAULT_DETECTION,
) -> DataFrame:
    """Suspected cloned plates over the whole log, seeded with the stored state; writes the alert table.

    ``detected_at`` defaults to the end of the last ingest minute of the log.
    Rows dropped for an unreadable event time are counted while the job runs
    and logged.
    """
    tables = Tables(spark, root)
    dropped = Observation("clone_alerts_input")
    alerts = det.clone_alerts(
        tables.clean(dropped), tables.cameras(), tables.state(), _detected_at(tables, detected_at), settings
    )
    stored = store(alerts, out_dir or new_work_dir(spark, "alerts"))
    metrics = dropped.get
    log.info(
        "clone_alerts: %s of %s stored rows dropped for an unreadable event time",
        metrics.get("dropped_rows"),
        metrics.get("stored_rows"),
    )
    return stored


def clone_alerts_no_state(spark: SparkSession, root: str, detected_at=None) -> DataFrame:
    """Suspected cloned plates over the whole log as a first run over an empty state table."""
    tables = Tables(spark, root)
    return det.clone_alerts(tables.clean(), tables.cameras(), None, _detected_at(tables, detected_at))


def clone_alerts_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of replaying the log as consecutive one-minute ingest intervals with carried state.

    Computed in one pass (see ``clone_alerts_by_interval``). The operational
    form, one stored run per interval in ingest order that resumes at the first
    interval without a commit after a stop, is ``interval_job.replay``; both
    give the same rows.
    """
    tables = Tables(spark, root)
    return det.clone_alerts_by_interval(tables.clean(), tables.cameras(), tables.state(), 60)


def scored_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every leg with distance, adjusted gap, implied speed, verdict and whether it starts from state."""
    tables = Tables(spark, root)
    return det.scored_legs(tables.clean(), tables.cameras(), tables.state())


def _batch_alerts(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return det.clone_alerts(tables.clean(), tables.cameras(), tables.state(), F.lit(None).cast("timestamp"))


def clone_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The sightings of every plate that several cars use, each given to one of the cars."""
    tables = Tables(spark, root)
    checkpoint_root(spark)
    return tracks.clone_tracks(det.sightings(tables.clean()), tables.cameras())


def clone_suspects(spark: SparkSession, root: str) -> DataFrame:
    """One row per plate with an alert: how often and how fast it jumped, over how many cameras."""
    alerts = _batch_alerts(spark, root)
    ends = alerts.select("plate", F.explode(F.array("prev_device_id", "device_id")).alias("dev"))
    devices = ends.groupBy("plate").agg(F.count_distinct("dev").alias("devices"))
    stats = alerts.groupBy("plate").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("passed_at").alias("first_alert_at"),
        F.max("passed_at").alias("last_alert_at"),
        F.max("speed_mps").alias("max_speed_mps"),
    )
    return stats.join(devices, "plate").select(
        "plate", "alerts", "first_alert_at", "last_alert_at", "devices", "max_speed_mps"
    )


def alert_device_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered camera pairs with impossible jumps: alert rows and distinct plates."""
    return (
        _batch_alerts(spark, root)
        .groupBy("prev_device_id", "device_id")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("plate").alias("plates"))
    )


def top_alert_plates(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` plates with the most alerts (ties by plate), ranked 1..k."""
    counts = _batch_alerts(spark, root).groupBy("plate").agg(F.count(F.lit(1)).alias("alerts"))
    top = counts.orderBy(F.col("alerts").desc(), F.col("plate").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("plate").asc())
    return top.select(F.row_number().over(w).alias("rank"), "plate", "alerts")


def alerts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows and distinct plates per event hour of the later sighting."""
    return (
        _batch_alerts(spark, root)
        .groupBy(hour_of("passed_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("plate").alias("plates"))
    )


def same_second_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Legs seen at two cameras over 3 km apart in the same second, which never alert."""
    legs = scored_legs(spark, root)
    return legs.where(
        (F.col("passed_at") == F.col("prev_passed_at"))
        & (F.col("distance_km") > F.lit(DEFAULT_DETECTION.distance_km))
    ).select("plate", "passed_at", "prev_device_id", "device_id", "distance_km")


def alert_threshold_sweep(
    spark: SparkSession,
    root: str,
    speeds=(20.0, 25.0, 30.0, 35.0, 40.0),
    distances=(1.0, 2.0, 3.0, 5.0),
) -> DataFrame:
    """Alerts and distinct plates the detector would raise under each pair of thresholds.

    One pass over the legs: each leg contributes to every threshold pair it
    exceeds via a conditional aggregate, so the legs are scanned once.
    """
    legs = scored_legs(spark, root)
    pairs = [(float(s), float(d)) for s in speeds for d in distances]
    names = [f"t{i}" for i in range(len(pairs))]
    # Per plate first, so distinct plates need no separate distinct aggregate per pair.
    per_plate = legs.groupBy("plate").agg(
        *[
            F.count_if((F.col("speed_mps") > F.lit(s)) & (F.col("distance_km") > F.lit(d))).alias(n)
            for (s, d), n in zip(pairs, names)
        ]
    )
    wide = per_plate.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(f"{n}_alerts") for n in names],
        *[F.count_if(F.col(n) > 0).alias(f"{n}_plates") for n in names],
    )
    rows = [
        F.struct(
            F.lit(s).cast("double").alias("speed_threshold"),
            F.lit(d).cast("double").alias("distance_threshold"),
            F.col(f"{n}_alerts").cast("long").alias("alerts"),
            F.col(f"{n}_plates").cast("long").alias("plates"),
        )
        for (s, d), n in zip(pairs, names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _sighting_triples(tables: Tables, settings: Detection) -> DataFrame:
    """Every three consecutive sightings a, z, c of a plate (the stored sighting may be a).

    The legs are paired once more with their own predecessors, so each leg
    z -> c also knows the sighting a before z. Legs are ordered like their
    later sightings; among legs ending in the same sighting text, the one from
    the stored sighting and then the earlier predecessor come first, which is
    the order of the first pairing.
    """
    legs = det.plate_legs(det.sightings(tables.clean(), settings), tables.state())
    legs = legs.withColumn("bucket", minute_number("passed_at")).withColumn(
        "prev_rank", F.when(F.col("from_state"), 0).otherwise(1)
    )
    two_back = pair_with_previous(
        legs,
        "plate",
        "bucket",
        ["passed_at", "device_id", "prev_rank", "prev_passed_at", "prev_device_id"],
        carry=["prev_passed_at", "prev_device_id"],
        prefix="a_",
    ).where(F.col("a_prev_passed_at").isNotNull())
    return two_back.select(
        "plate",
        F.col("a_prev_passed_at").alias("a_passed_at"),
        F.col("a_prev_device_id").alias("a_device_id"),
        F.col("prev_passed_at").alias("z_passed_at"),
        F.col("prev_device_id").alias("z_device_id"),
        F.col("passed_at").alias("c_passed_at"),
        F.col("device_id").alias("c_device_id"),
    )


def hidden_jumps(spark: SparkSession, root: str, settings: Detection = DEFAULT_DETECTION) -> DataFrame:
    """Impossible jumps a -> c hidden by a camera z without location between them."""
    tables = Tables(spark, root)
    cameras = tables.cameras()
    triples = _sighting_triples(tables, settings)
    loc = cameras.locations
    marks = loc.select("device_id", F.lit(True).alias("located"))
    hidden = lookup(triples, marks, "z_device_id", "device_id", "z_", cameras.replicate).where(
        F.col("z_located").isNull()
    )
    with_a = lookup(hidden, loc, "a_device_id", "device_id", "a_", cameras.replicate)
    with_c = lookup(with_a, loc, "c_device_id", "device_id", "c_", cameras.replicate)
    scored = (
        with_c.where(F.col("a_x").isNotNull() & F.col("c_x").isNotNull())
        .withColumn("distance_km", grid_distance_km("a_x", "a_y", "c_x", "c_y"))
        .withColumn("gap_s", adjusted_gap_s("a_passed_at", "c_passed_at", settings))
        .withColumn("speed_mps", implied_speed_mps("distance_km", "gap_s"))
    )
    return scored.where(is_impossible("speed_mps", "distance_km", settings)).select(
        "plate", "a_passed_at", "a_device_id", "z_device_id", "c_passed_at", "c_device_id",
        "distance_km", "speed_mps",
    )


def alert_confirmations(spark: SparkSession, root: str, settings: Detection = DEFAULT_DETECTION) -> DataFrame:
    """Alerts confirmed by an impossible jump straight back: a -> b and b -> c both alert, c near a.

    Two cars sharing one plate make the plate alternate between two areas;
    a jump away that is immediately followed by a jump back to within the
    distance threshold of the start is a much stronger signal than one alert.
    """
    tables = Tables(spark, root)
    cameras = tables.cameras()
    t = _sighting_triples(tables, settings)
    loc = cameras.locations
    for end in ("a", "z", "c"):
        t = lookup(t, loc, f"{end}_device_id", "device_id", f"{end}_", cameras.replicate)
    first_km = F.coalesce(grid_distance_km("a_x", "a_y", "z_x", "z_y"), F.lit(0.0))
    second_km = F.coalesce(grid_distance_km("z_x", "z_y", "c_x", "c_y"), F.lit(0.0))
    back_km = grid_distance_km("a_x", "a_y", "c_x", "c_y")
    first = implied_speed_mps(first_km, adjusted_gap_s("a_passed_at", "z_passed_at", settings))
    second = implied_speed_mps(second_km, adjusted_gap_s("z_passed_at", "c_passed_at", settings))
    confirmed = t.where(
        is_impossible(first, first_km, settings)
        & is_impossible(second, second_km, settings)
        & (back_km <= F.lit(settings.distance_km))
    )
    return confirmed.select(
        "plate",
        "a_passed_at",
        "a_device_id",
        F.col("z_passed_at").alias("b_passed_at"),
        F.col("z_device_id").alias("b_device_id"),
        "c_passed_at",
        "c_device_id",
        first.alias("away_speed_mps"),
        second.alias("back_speed_mps"),
    )


