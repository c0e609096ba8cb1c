"""Generated passages against a plain-Python model of the rules (brute force)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import multiset
from roadwatch.operators import detection, flow
from test_hand_cases import cameras, passages

XY = {"A": (116.00, 39.00), "B": (116.02, 39.00), "C": (116.03, 39.02), "D": (116.10, 39.10)}
NAMES = {"A": "North Gate", "B": "Market", "C": "Bridge", "Z": "Depot"}

# Made-up plates, including the placeholder texts and a case/space variant.
plate = st.sampled_from(["P1", "P2", "p1", "P1 ", "00000000", "null", None])
device = st.sampled_from(["A", "B", "C", "D", "Z"])
second = st.integers(min_value=0, max_value=900)
speed = st.sampled_from(["40", "0", "0.0", "abc", None, " 61", "999"])
row = st.tuples(plate, second, device, st.sampled_from(["0", "1", None]), speed)


def _hms(s):
    return f"{8 + s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"


def model_alerts(rows):
    by_plate = {}
    for p, s, d, _, _ in rows:
        if p is None or p in ("00000000", "null"):
            continue
        by_plate.setdefault(p, []).append((s, d))
    out = []
    for p, seq in by_plate.items():
        seq.sort()
        for (s0, d0), (s1, d1) in zip(seq, seq[1:]):
            if d0 in XY and d1 in XY:
                (x0, y0), (x1, y1) = XY[d0], XY[d1]
                km = (abs(x0 - x1) + abs(y0 - y1)) * math.pi * 6371 / 180
            else:
                km = 0.0
            gap = abs(s1 - s0) + 20 if s1 != s0 else 10_000_000
            mps = km * 1000 / gap
            if mps > 30 and km > 3.0:
                out.append((p, d0, NAMES.get(d0), d1, NAMES.get(d1), round(mps, 6)))
    return sorted(out, key=repr)


def model_flow(rows):
    cells = {}
    for p, s, d, _, sp in rows:
        if sp == "0":
            continue
        c = cells.setdefault((d, s // 60), [0.0, 0, 0])
        try:
            v = float(sp.strip()) if sp is not None else None
        except ValueError:
            v = None
        if v is not None:
            c[0] += v
            c[1] += 1
        if p is not None:
            c[2] += 1
    return sorted(
        ((d, m, round(t / n, 6) if n else None, k) for (d, m), (t, n, k) in cells.items()), key=repr
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_alerts_and_flow_match_the_model(spark, rows):
    df = passages(spark, [(p, _hms(s), d, dr, sp) for p, s, d, dr, sp in rows])
    cams = cameras(spark)
    got = detection.clone_alerts(df, cams, None, F.lit(None).cast("timestamp")).collect()
    got = sorted(
        ((r.plate, r.prev_device_id, r.prev_device_name, r.device_id, r.device_name, round(r.speed_mps, 6)) for r in got),
        key=repr,
    )
    assert got == model_alerts(rows)
    base = dt.datetime(2024, 1, 1, 8)
    fl = flow.traffic_flow(df).collect()
    got_flow = sorted(
        (
            (r.device_id, int((r.minute - base).total_seconds()) // 60,
             None if r.avg_speed is None else round(r.avg_speed, 6), r.vehicle_count)
            for r in fl
        ),
        key=repr,
    )
    assert got_flow == model_flow(rows)
    assert multiset(fl) == multiset(flow.traffic_flow(df.repartition(5)).collect())
