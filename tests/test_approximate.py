"""Approximate reports against exact counts, within the bounds each report promises."""

from pyspark.sql import functions as F

from tables import data_dir
from roadwatch.functions.columns import is_valid_plate
from roadwatch.operators import flow
from roadwatch.plans.tables import Tables


def _rank_ok(values, value, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    target = q * n
    return value in values and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


def test_speed_quantiles_rank_error(spark):
    clean = Tables(spark, data_dir("odd")).clean()
    got = {r.device_id: r for r in flow.speed_quantiles(clean).collect()}
    rows = flow.moving(clean).where(F.col("speed").isNotNull()).select("device_id", "speed").collect()
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r.device_id, []).append(r.speed)
    assert set(got) == set(by_dev)
    for dev, vals in by_dev.items():
        g = got[dev]
        assert g.rows == len(vals) and g.p50 <= g.p85
        assert _rank_ok(vals, g.p50, 0.5) and _rank_ok(vals, g.p85, 0.85)


def test_distinct_plates_estimate_error(spark):
    clean = Tables(spark, data_dir("sf0.1")).clean()
    approx = flow.distinct_plates_approx(clean)
    exact = flow.device_daily(clean).select("device_id", "day", "distinct_plates")
    joined = exact.join(approx, ["device_id", "day"], "full_outer").collect()
    errors = []
    for r in joined:
        assert r.distinct_plates is not None and r.approx_plates is not None
        e = abs(r.approx_plates - r.distinct_plates)
        assert e <= 0.10 * r.distinct_plates + 1e-9
        errors.append(e <= 0.05 * r.distinct_plates)
    assert sum(errors) >= 0.95 * len(errors)


def test_valid_plate_rule_is_exact_text(spark):
    df = spark.createDataFrame([("00000000",), ("null",), (None,), ("NULL",), (" 00000000",)], "plate string")
    assert [r.plate for r in df.where(is_valid_plate("plate")).collect()] == ["NULL", " 00000000"]
