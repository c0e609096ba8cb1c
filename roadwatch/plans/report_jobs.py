"""Flow, companion, plate, quality, export and SQL jobs over the tables in one folder.

Each function takes a session and the folder of input tables and returns a
DataFrame. Jobs that maintain a stored table (flow, companion index, state,
quarantine) write it under the session's checkpoint folder, or ``out_dir``,
and return the stored rows.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import grid_distance_km, is_valid_plate
from roadwatch.functions.sql import register_flow_key, register_passages_view, sql_traffic_flow as _sql_flow
from roadwatch.operators import companion as comp
from roadwatch.operators import detection as det
from roadwatch.operators import export, flow, placement, plates, quality
from roadwatch.operators.forecast import forecast_hourly
from roadwatch.operators.joins import is_small, lookup
from roadwatch.plans.detection_jobs import clone_alerts
from roadwatch.plans.tables import Tables, store
from roadwatch.session import checkpoint_root, new_work_dir
from roadwatch.sources.devices import located_devices
from roadwatch.sources.passages import filter_ingest_interval, normalise, quarantine, with_event_time

log = logging.getLogger("roadwatch")


# ---- sources -----------------------------------------------------------------


def clean_passages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The passage log normalised to typed columns, stored; rows with an unreadable event time dropped.

    The dropped rows are counted while the table is written (no extra pass)
    and logged.
    """
    counts = Observation("clean_passages")
    stored = store(Tables(spark, root).clean(counts), out_dir or new_work_dir(spark, "clean"))
    m = counts.get
    log.info("clean_passages: %s of %s stored rows dropped", m.get("dropped_rows"), m.get("stored_rows"))
    return stored


def quarantine_passages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stored rows that normalisation drops, with a reason, written to their own table."""
    rows = quarantine(Tables(spark, root).passages())
    return store(rows, out_dir or new_work_dir(spark, "quarantine"))


def device_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per camera with its current location and name."""
    return Tables(spark, root).dimension()


def scan_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """The stored last sighting per plate, decoded into typed rows; undecodable values counted and logged."""
    skipped = Observation("scan_last_seen")
    state = Tables(spark, root).state(skipped)
    state.write.format("noop").mode("overwrite").save()
    log.info("scan_last_seen: %s values skipped", skipped.get.get("skipped_rows"))
    return Tables(spark, root).state()


def device_distance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Street-grid distance for every ordered pair of located cameras, self-pairs included.

    The product is the requested output. One side is broadcast if it is small;
    the other is spread over all tasks first, since the table itself is tiny.
    """
    located = located_devices(Tables(spark, root).dimension())
    b = located.select(
        F.col("device_id").alias("to_device_id"), F.col("x").alias("x2"), F.col("y").alias("y2")
    )
    b = F.broadcast(b) if is_small(located) else b
    return located.repartition(spark.sparkContext.defaultParallelism, "device_id").crossJoin(b).select(
        F.col("device_id").alias("from_device_id"),
        "to_device_id",
        grid_distance_km("x", "y", "x2", "y2").alias("distance_km"),
    )


def run_counts(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Valid passages of the run (all stored rows, or one ingest interval) and device pairs."""
    tables = Tables(spark, root)
    passages = tables.passages()
    if (begin is None) != (end is None):
        raise ValueError("give both bounds of the interval or neither")
    if begin is not None:
        passages = filter_ingest_interval(passages, begin, end)
    valid = passages.agg(F.count_if(is_valid_plate("plate"))).first()[0]
    located = located_devices(tables.dimension()).agg(F.count_distinct("device_id")).first()[0]
    return spark.createDataFrame(
        [(int(valid), int(located) ** 2)], "valid_passages bigint, device_pairs bigint"
    )


# ---- flow ---------------------------------------------------------------------


def traffic_flow(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean speed and vehicle count per camera and event minute; writes the flow table."""
    return store(flow.traffic_flow(Tables(spark, root).clean()), out_dir or new_work_dir(spark, "flow"))


def traffic_flow_interval(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Flow partials of one ingest interval (default: the first ingest hour of the log)."""
    tables = Tables(spark, root)
    if (begin is None) != (end is None):
        raise ValueError("give both bounds of the interval or neither")
    if begin is None:
        begin, end = _first_ingest_hour(tables.passages())
    rows = filter_ingest_interval(tables.passages(), begin, end)
    return flow.flow_partials(normalise(rows))


def _first_ingest_hour(passages: DataFrame):
    first = passages.agg(F.min("ingested_at").alias("m")).first()["m"]
    begin = first.replace(minute=0, second=0, microsecond=0)
    return begin, begin + timedelta(hours=1)


def flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Flow per camera and event hour."""
    return flow.flow_hourly(Tables(spark, root).clean())


def device_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-camera vehicles, mean speed and distinct valid plates."""
    return flow.device_daily(Tables(spark, root).clean())


def flow_peak_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest event minutes of each camera."""
    return flow.flow_peak_minutes(flow.traffic_flow(Tables(spark, root).clean()))


def flow_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Typical hourly traffic per camera by UTC hour of day."""
    return flow.flow_hour_of_day(flow.flow_hourly(Tables(spark, root).clean()))


def flow_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Camera-hours far from the camera's usual traffic for that hour of day."""
    return flow.flow_anomalies(flow.flow_hourly(Tables(spark, root).clean()))


def speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 85th percentile of measured speed per camera."""
    return flow.speed_quantiles(Tables(spark, root).clean())


def distinct_plates_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct valid plates per camera and day."""
    return flow.distinct_plates_approx(Tables(spark, root).clean())


def flow_forecast(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Each camera's hourly vehicle count forecast for the hours after the end of the flow history.

    Hours later than the last ingest come from camera clocks set ahead and don't count.
    """
    tables = Tables(spark, root)
    ingested = tables.passages().agg(F.max("ingested_at").alias("last_ingest"))
    hourly = flow.flow_hourly(tables.clean()).crossJoin(F.broadcast(ingested)).where("hour <= last_ingest")
    # The model reads the history several times; the passages are read once.
    history = store(hourly.select("device_id", "hour", "vehicle_count"), new_work_dir(spark, "hourly-flow"))
    return forecast_hourly(history, horizon_hours=horizon_hours)


def flow_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The hourly forecast of the last whole ingest day, as it would have been made when that day began.

    The model and the naive guess (the same hour a day earlier) know only rows
    stored before the day; the actual counts include late rows. One row per
    camera with any flow by then and hour of the day.
    """
    tables = Tables(spark, root)
    last = tables.passages().agg(F.max(F.unix_seconds("ingested_at"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "device_id string, hour timestamp, actual_count long, naive_count long, predicted_count double")
    begin = datetime.fromtimestamp((last // 86_400 - 1) * 86_400, tz=timezone.utc)
    known = flow.flow_hourly(tables.clean().where(F.col("ingested_at") < F.lit(begin))).select("device_id", "hour", "vehicle_count").persist()
    day = F.sequence(F.lit(begin), F.lit(begin) + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    hours = known.select("device_id").distinct().select("device_id", F.explode(day).alias("hour"))
    of_day = F.col("passed_at").between(F.lit(begin), F.lit(begin) + F.expr("INTERVAL 24 HOURS"))
    actual = flow.flow_hourly(tables.clean().where(of_day)).select("device_id", "hour", F.col("vehicle_count").alias("actual_count"))
    naive = known.select("device_id", (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"), F.col("vehicle_count").alias("naive_count"))
    made = forecast_hourly(known, origin=begin).select("device_id", "hour", F.col("forecast_vehicle_count").alias("predicted_count"))
    key = ["device_id", "hour"]
    return hours.join(actual, key, "left").join(naive, key, "left").join(made, key, "left").fillna(0)


# ---- cameras -----------------------------------------------------------------------


def locate_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated location of every camera that cars reach from a located one, beside its known location."""
    tables = Tables(spark, root)
    return placement.located_from_transits(_sightings(spark, root), tables.cameras())


# ---- companions ------------------------------------------------------------------


def companion_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Plates per camera, direction and event minute; writes the companion table."""
    index = comp.companion_index(Tables(spark, root).clean())
    return store(index, out_dir or new_work_dir(spark, "companion"))


def companion_cell_sizes(spark: SparkSession, root: str) -> DataFrame:
    """How many cells hold each number of distinct plates."""
    return comp.cell_sizes(comp.companion_index(Tables(spark, root).clean()))


def _companion_pairs(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    index = store(comp.companion_index(Tables(spark, root).clean()), new_work_dir(spark, "companion-cells"))
    return comp.companion_pairs(index)


def companion_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Plate pairs seen in the same cell at least three times."""
    return _companion_pairs(spark, root)


def companion_groups(spark: SparkSession, root: str) -> DataFrame:
    """Convoys: connected groups of plates linked by repeated companionship."""
    pairs = _companion_pairs(spark, root)
    return comp.connected_groups(pairs.select("plate_a", "plate_b"))


def top_companions(spark: SparkSession, root: str) -> DataFrame:
    """Each plate's five most frequent companions."""
    return comp.top_companions(_companion_pairs(spark, root))


# ---- plates ------------------------------------------------------------------------


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return det.sightings(Tables(spark, root).clean())


def last_seen(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each plate's latest sighting after applying the log on the stored state; writes the state table."""
    tables = Tables(spark, root)
    latest = plates.latest_sighting(det.sightings(tables.clean()), tables.state())
    return store(latest, out_dir or new_work_dir(spark, "last_seen"))


def plate_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-plate sightings, active days, cameras and time range."""
    return plates.plate_activity(_sightings(spark, root))


def plate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each plate's sightings split into trips at gaps of more than 30 minutes."""
    return plates.plate_trips(_sightings(spark, root))


def origin_destination_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly matrix of trips between the cameras where they begin and end."""
    return plates.origin_destination_hourly(plate_trips(spark, root))


def heavy_plates_approx(spark: SparkSession, root: str) -> DataFrame:
    """Plates with more than 0.1 % of all sightings."""
    return plates.heavy_plates(_sightings(spark, root))


def alert_cut_differences(spark: SparkSession, root: str) -> DataFrame:
    """Legs alerting in only one of the one-batch run and the one-minute replay, with the side.

    Both alert sets are tagged and grouped once on the leg; a leg found on one
    side only is reported with that side.
    """
    tables = Tables(spark, root)
    cameras = tables.cameras()
    key = ["plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id"]
    batch = det.clone_alerts(tables.clean(), cameras, tables.state(), F.lit(None).cast("timestamp"))
    minute = det.clone_alerts_by_interval(tables.clean(), cameras, tables.state(), 60)
    tagged = batch.select(*key, F.lit("batch_only").alias("side")).unionByName(
        minute.select(*key, F.lit("minute_only").alias("side"))
    )
    return (
        tagged.groupBy(*key)
        .agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select(*key, F.col("lo").alias("side"))
    )


def device_pair_transit(spark: SparkSession, root: str) -> DataFrame:
    """Observed travel times between distinct located cameras from consecutive sightings."""
    tables = Tables(spark, root)
    cameras = tables.cameras()
    legs = det.score_legs(det.plate_legs(det.sightings(tables.clean()), tables.state()), cameras)
    travel = F.unix_seconds("passed_at") - F.unix_seconds("prev_passed_at")
    located = cameras.locations.select("device_id", F.lit(True).alias("ok"))
    marked = lookup(legs, located, "prev_device_id", "device_id", "a_", cameras.replicate)
    marked = lookup(marked, located, "device_id", "device_id", "b_", cameras.replicate)
    kept = marked.where(
        ~F.col("from_state")
        & (F.col("prev_device_id") != F.col("device_id"))
        & F.col("a_ok").isNotNull()
        & F.col("b_ok").isNotNull()
        & travel.between(1, 1800)
    ).withColumn("travel_s", travel)
    return kept.groupBy("prev_device_id", "device_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("travel_s").alias("mean_travel_s"),
        F.min("travel_s").alias("min_travel_s"),
        F.first("distance_km").alias("distance_km"),
    )


# ---- quality ------------------------------------------------------------------------


def passage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Dirty-row counts per camera and ingest day."""
    return quality.passage_quality(Tables(spark, root).passages())


def duplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """Capture records stored more than once."""
    return quality.duplicate_passages(Tables(spark, root).passages())


def late_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, passages stored after their event minute and how late."""
    return quality.late_passages(Tables(spark, root).clean())


def ingest_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail ingest delay per camera."""
    return quality.ingest_delay_quantiles(Tables(spark, root).clean())


def device_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cameras in the log without a location or a name."""
    tables = Tables(spark, root)
    dim = tables.dimension()
    return quality.device_coverage(tables.passages(), dim, is_small(dim))


def device_clock_faults(spark: SparkSession, root: str) -> DataFrame:
    """Cameras whose event times are more than a day from the ingest time."""
    return quality.device_clock_faults(Tables(spark, root).clean())


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than 30 minutes in which a camera stored nothing."""
    return quality.device_outages(Tables(spark, root).passages())


def plate_variants(spark: SparkSession, root: str) -> DataFrame:
    """Plates read in several forms differing only in case or surrounding white space."""
    return quality.plate_variants(Tables(spark, root).passages())


# ---- legacy key/value renderings --------------------------------------------------


def export_flow_kv(spark: SparkSession, root: str) -> DataFrame:
    return export.flow_kv(flow.traffic_flow(Tables(spark, root).clean()))


def export_last_seen_kv(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return export.last_seen_kv(plates.latest_sighting(det.sightings(tables.clean()), tables.state()))


def export_alerts_kv(spark: SparkSession, root: str) -> DataFrame:
    return export.alerts_kv(clone_alerts(spark, root))


def export_companion_kv(spark: SparkSession, root: str) -> DataFrame:
    return export.companion_kv(comp.companion_index(Tables(spark, root).clean()))


# ---- SQL -------------------------------------------------------------------------------


def _passages_with_text(tables: Tables) -> DataFrame:
    typed = with_event_time(tables.passages())
    return typed.where(F.col("event_time").isNotNull()).select(
        "passage_id", "plate", F.col("passed_at").alias("passed_at_text"), "device_id",
        "direction", "speed_raw", "speed",
    )


def sql_flow_key(spark: SparkSession, root: str) -> DataFrame:
    """The SQL function flow_key applied to every normalised passage's stored time text."""
    view = register_passages_view(_passages_with_text(Tables(spark, root)), "passages_clean")
    register_flow_key(spark)
    return spark.sql(
        f"SELECT passage_id, device_id, passed_at_text, flow_key(device_id, passed_at_text) AS flow_key FROM {view}"
    )


def sql_traffic_flow(spark: SparkSession, root: str) -> DataFrame:
    """Camera-minute flow as a SQL statement over a registered view, grouped on the flow key."""
    view = register_passages_view(_passages_with_text(Tables(spark, root)), "passages_clean")
    return _sql_flow(spark, view)

