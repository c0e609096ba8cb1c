"""Telling apart the cars that share a plate.

The sightings of a plate are taken in order, and each goes to a car that could
have driven there from where it was last seen. What a sighting does depends on
all cars found so far, so this step runs through a plate's rows one by one. It
keeps only the cars' latest sightings, whatever the number of rows. Nearly all
plates belong to one car and never get there: a second car can only appear at a
leg that no car can drive, and those legs are found first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import epoch_seconds, grid_distance_km, minute_number
from roadwatch.operators.detection import Cameras
from roadwatch.operators.joins import is_small, lookup
from roadwatch.operators.sequence import pair_with_previous
from roadwatch.settings import DEFAULT_DETECTION, EARTH_RADIUS_KM, Detection


def assign_cars(batches: Iterator[pa.RecordBatch], settings: Detection = DEFAULT_DETECTION) -> Iterator[pa.RecordBatch]:
    """Adds ``car_no`` to rows (plate, passed_at, device_id, second, x, y) sorted by plate, time and camera."""
    plate, cars = None, []
    for batch in batches:
        numbers = []
        for row_plate, second, x, y in zip(*(batch.column(c).to_pylist() for c in ("plate", "second", "x", "y")), strict=True):
            if row_plate != plate:
                plate, cars = row_plate, []
            best = None
            for number, (seen, car_x, car_y) in enumerate(cars, 1):
                km = (abs(car_x - x) + abs(car_y - y)) * math.pi * EARTH_RADIUS_KM / 180
                if km <= settings.distance_km or km * 1000 / (second - seen + settings.gap_pad_s) <= settings.speed_mps:
                    best = min(best or (km, -seen, number), (km, -seen, number))
            number = best[2] if best else len(cars) + 1
            cars[number - 1 : number] = [(second, x, y)]
            numbers.append(number)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(numbers, pa.int32())], names=["plate", "passed_at", "device_id", "car_no"])


def clone_tracks(sightings: DataFrame, cameras: Cameras, settings: Detection = DEFAULT_DETECTION) -> DataFrame:
    """(plate, passed_at, device_id, car_no, cars) of the plates that at least two cars use.

    A car could have driven to a sighting if it is at most ``distance_km`` away,
    or at most ``speed_mps`` fast after adding ``gap_pad_s`` to the time, also
    within one second. The nearest such car gets the sighting, then the one seen
    last, then the one with the lower number. ``car_no`` is NULL at cameras
    without location. Repeated sightings count once.
    """
    rows = sightings.select("plate", "passed_at", "device_id")
    placed = lookup(rows, cameras.locations, "device_id", "device_id", "", cameras.replicate)
    # A repeated sighting is no distance from itself, so repeats don't change which plates have such a leg.
    located = placed.where("x is not null").withColumn("bucket", minute_number("passed_at"))
    legs = pair_with_previous(located, "plate", "bucket", ["passed_at", "device_id"], ["passed_at", "x", "y"])
    km = grid_distance_km("prev_x", "prev_y", "x", "y")
    gap = epoch_seconds("passed_at") - epoch_seconds("prev_passed_at") + settings.gap_pad_s
    broken = (km > settings.distance_km) & (km * 1000 / gap > settings.speed_mps)
    plates = legs.where(broken).select("plate").distinct().checkpoint()
    shared = placed.join(F.broadcast(plates) if is_small(plates) else plates, "plate", "left_semi").distinct()

    ordered = shared.where("x is not null").select("plate", "passed_at", "device_id", epoch_seconds("passed_at").alias("second"), "x", "y")
    ordered = ordered.repartition("plate").sortWithinPartitions("plate", "passed_at", "device_id")
    tracks = ordered.mapInArrow(assign_cars, "plate string, passed_at timestamp, device_id string, car_no int")
    unplaced = shared.where("x is null").select("plate", "passed_at", "device_id", F.lit(None).cast("int").alias("car_no"))
    cars = F.max("car_no").over(Window.partitionBy("plate"))
    return tracks.unionByName(unplaced).select("plate", "passed_at", "device_id", "car_no", cars.alias("cars"))
