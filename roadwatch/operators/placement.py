"""Estimating where cameras stand from the plates that travel between them.

The fastest tenth of the cars between two cameras drive undisturbed, so their
time is nearly proportional to the distance. A camera's place is where the
street-grid distances to its neighbours fit those times best, at a speed that is
fitted with it. Errors count relative to the distance and each at most once, so
some wrong neighbours or detours don't matter. Only the neighbours' locations are used, never its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import epoch_seconds, grid_distance_km, minute_number
from roadwatch.operators.detection import Cameras
from roadwatch.operators.joins import lookup
from roadwatch.operators.sequence import pair_with_previous
from roadwatch.settings import EARTH_RADIUS_KM, TRIP_BREAK_S

SPEEDS_KMH = np.arange(10, 81, 5)
# Places tried along each axis, and how often the grid is drawn closer around the best one.
GRID = 31
ROUNDS = 4
MARGIN_DEGREES = 0.05


def transit_legs(sightings: DataFrame, longest_s: int = TRIP_BREAK_S) -> DataFrame:
    """(plate, from_device_id, to_device_id, travel_s) of consecutive sightings at two cameras; repeated rows count once."""
    rows = sightings.select("plate", "passed_at", "device_id").distinct().withColumn("bucket", minute_number("passed_at"))
    paired = pair_with_previous(rows, "plate", "bucket", ["passed_at", "device_id"], ["passed_at", "device_id"])
    travel = epoch_seconds("passed_at") - epoch_seconds("prev_passed_at")
    legs = paired.select("plate", F.col("prev_device_id").alias("from_device_id"), F.col("device_id").alias("to_device_id"), travel.alias("travel_s"))
    return legs.where((F.col("from_device_id") != F.col("to_device_id")) & F.col("travel_s").between(1, longest_s))


def best_place(x: np.ndarray, y: np.ndarray, seconds: np.ndarray, legs: np.ndarray) -> tuple[float, float]:
    """Longitude and latitude whose distances to the points (x, y) fit the travel times best."""
    km = math.pi * EARTH_RADIUS_KM / 180
    driven = SPEEDS_KMH[:, None] / 3600 * seconds
    weight = np.sqrt(legs)
    low = np.array([x.min(), y.min()]) - MARGIN_DEGREES
    high = np.array([x.max(), y.max()]) + MARGIN_DEGREES
    for _ in range(ROUNDS):
        across, up = np.linspace(low[0], high[0], GRID), np.linspace(low[1], high[1], GRID)
        far = (np.abs(across[:, None, None] - x) + np.abs(up[None, :, None] - y)) * km
        errors = np.stack([(np.abs(far - d) / (1 + far + d)) @ weight for d in driven]).min(0)
        i, j = np.unravel_index(errors.argmin(), errors.shape)
        best, step = np.array([across[i], up[j]]), (high - low) / (GRID - 1)
        low, high = best - 2 * step, best + 2 * step
    return float(best[0]), float(best[1])


def located_from_transits(sightings: DataFrame, cameras: Cameras) -> DataFrame:
    """(device_id, legs, known_x, known_y, x, y, error_km) of every camera with a transit from or to a located one.

    A group holds one row per neighbour, so at most as many as there are cameras.
    """
    legs = transit_legs(sightings)
    ends = F.array(
        F.struct(F.col("from_device_id").alias("device_id"), F.col("to_device_id").alias("other")),
        F.struct(F.col("to_device_id").alias("device_id"), F.col("from_device_id").alias("other")),
    )
    links = (
        legs.select("travel_s", F.inline(ends))
        .groupBy("device_id", "other")
        .agg(F.count(F.lit(1)).alias("legs"), F.percentile("travel_s", F.lit(0.1)).alias("seconds"))
    )
    links = lookup(links, cameras.locations, "other", "device_id", "", cameras.replicate).where("x is not null")

    def place(rows: pa.Table) -> pa.Table:
        # In a fixed order, so that equal inputs give equal sums.
        rows = rows.sort_by("other")
        x, y = best_place(*(rows[c].to_numpy() for c in ("x", "y", "seconds", "legs")))
        return pa.table({"device_id": rows["device_id"][:1], "legs": [sum(rows["legs"].to_pylist())], "x": [x], "y": [y]})

    placed = links.groupBy("device_id").applyInArrow(place, "device_id string, legs long, x double, y double")
    known = lookup(placed, cameras.locations, "device_id", "device_id", "known_", cameras.replicate)
    return known.select("device_id", "legs", "known_x", "known_y", "x", "y", grid_distance_km("known_x", "known_y", "x", "y").alias("error_km"))
