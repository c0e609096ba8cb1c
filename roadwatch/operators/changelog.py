"""How late passages change the alerts of a log that is read in one batch.

Two sightings form a leg from when both are stored until one between them is.
A passage that arrives late can thus end a leg, and with it an alert, and begin
two others. When every leg began and ended follows from the ingest minutes alone,
so the history of the alerts is found without running the detection again for
each minute.

Nearly all sightings are stored in the order in which they passed. Only runs of
late ones, with the sightings beside them, are gone through one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import minute_number
from roadwatch.operators.detection import LONG_MIN, Cameras, score_legs
from roadwatch.operators.sequence import least_later, pair_with_previous, running_count
from roadwatch.settings import DEFAULT_DETECTION, Detection

ALERT_KEY = ["plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id"]
_ORDER = ["passed_at", "device_id"]
_TANGLED = ["plate", "part", "passed_us", "device_id", "stored"]
_TANGLED_LEG = "plate string, prev_us long, prev_device_id string, passed_us long, device_id string, since long, until long"


def first_stored(sightings: DataFrame) -> DataFrame:
    """(plate, passed_at, device_id, stored): each distinct sighting with the first ingest minute that holds it."""
    minute = F.floor(F.unix_seconds("ingested_at") / F.lit(60)).cast("long")
    return sightings.groupBy("plate", *_ORDER).agg(F.min(minute).alias("stored"))


def untangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leg that existed at some time, of rows sorted by plate, part and passing.

    ``open_ends`` holds the sightings that a later one can still follow directly:
    those stored before all sightings since.
    """
    names = ["plate", "prev_us", "prev_device_id", "passed_us", "device_id", "since", "until"]
    group, open_ends = None, []
    for batch in batches:
        legs = []
        for plate, part, *sighting in zip(*(batch.column(c).to_pylist() for c in _TANGLED), strict=True):
            if (plate, part) != group:
                group, open_ends = (plate, part), []
            stored, until = sighting[2], None
            while open_ends and open_ends[-1][2] > stored:
                before = open_ends.pop()
                legs.append((plate, *before[:2], *sighting[:2], before[2], until))
                until = before[2]
            if open_ends:
                legs.append((plate, *open_ends[-1][:2], *sighting[:2], stored, until))
                if open_ends[-1][2] == stored:
                    open_ends.pop()
            open_ends.append(sighting)
        columns = zip(*legs, strict=True) if legs else [[]] * len(names)
        text, number = pa.string(), pa.int64()
        types = [text, number, text, number, text, number, number]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)


def leg_lifetimes(stored: DataFrame, state: DataFrame | None) -> DataFrame:
    """Every leg that existed after some ingest minute: its two sightings, ``since`` and ``until``.

    ``stored`` is what :func:`first_stored` returns. A leg exists from the end of
    minute ``since`` to the end of minute ``until`` (NULL: it still does). The
    sighting in ``state`` comes before all others of its plate and was always known.
    """
    rows = stored.select("plate", *_ORDER, "stored", minute_number("passed_at").alias("bucket"))
    if state is not None:
        always = F.lit(LONG_MIN).cast("long")
        rows = rows.unionByName(state.select("plate", *_ORDER, always.alias("stored"), always.alias("bucket")))
    rows = least_later(rows, "plate", "bucket", _ORDER, "stored", "later")
    # Nothing that passed after a settled sighting was stored before it, so no leg ever spans it.
    rows = rows.withColumn("settled", F.coalesce(F.col("stored") <= F.col("later"), F.lit(True))).drop("later")
    rows = running_count(rows, "plate", "bucket", _ORDER, "settled", "part")
    pairs = pair_with_previous(rows, "plate", "bucket", _ORDER, [*_ORDER, "stored", "settled", "part"])
    pairs = pairs.where("prev_passed_at is not null")
    in_order = F.col("prev_settled") & F.col("settled")
    plain = pairs.where(in_order).select(*ALERT_KEY, F.col("stored").alias("since"), F.lit(None).cast("long").alias("until"))

    ends = [
        F.struct(F.unix_micros(f"{side}passed_at").alias("passed_us"), F.col(f"{side}device_id").alias("device_id"), F.col(f"{side}stored").alias("stored"))
        for side in ("prev_", "")
    ]
    tangled = pairs.where(~in_order).select("plate", F.col("prev_part").alias("part"), F.inline(F.array(*ends))).distinct()
    tangled = tangled.repartition("plate", "part").sortWithinPartitions("plate", "part", F.col("stored") != LONG_MIN, "passed_us", "device_id")
    late = tangled.select(*_TANGLED).mapInArrow(untangle, _TANGLED_LEG)
    late = late.withColumn("prev_passed_at", F.timestamp_micros("prev_us")).withColumn("passed_at", F.timestamp_micros("passed_us"))
    return plain.unionByName(late.select(*ALERT_KEY, "since", "until"))


def alert_changes(stored: DataFrame, state: DataFrame | None, cameras: Cameras, settings: Detection = DEFAULT_DETECTION) -> DataFrame:
    """One row per alert that an ingest minute added to the batch result or withdrew from it.

    ``changed_at`` is the minute's end. An alert that one leg gives up and another
    takes over within a minute does not change.
    """
    alerts = score_legs(leg_lifetimes(stored, state), cameras, settings).where("is_alert")
    turns = F.array(F.struct(F.col("since").alias("minute"), F.lit(1).alias("n")), F.struct(F.col("until").alias("minute"), F.lit(-1).alias("n")))
    turned = alerts.select(*ALERT_KEY, "speed_mps", F.inline(turns)).where("minute is not null")
    changes = turned.groupBy(*ALERT_KEY, "minute").agg(F.sum("n").alias("n"), F.max("speed_mps").alias("speed_mps")).where("n != 0")
    return changes.select(
        *ALERT_KEY,
        F.when(F.col("n") > 0, "added").otherwise("withdrawn").alias("change"),
        F.timestamp_seconds((F.col("minute") + 1) * 60).alias("changed_at"),
        "speed_mps",
    )
