"""Physical-plan checks: pushdown, pruning, no cartesian products, no Python in batch detection."""

import datetime as dt

from pyspark.sql import functions as F

from tables import data_dir
from roadwatch.operators import detection, flow
from roadwatch.plans import report_jobs
from roadwatch.plans.tables import Tables
from roadwatch.sources.passages import filter_ingest_interval, normalise


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_detection_plan_is_native_and_pushed_down(spark):
    t = Tables(spark, data_dir("sf0.001"))
    alerts = detection.clone_alerts(t.clean(), t.cameras(), t.state(), F.lit(None).cast("timestamp"))
    text = formatted(alerts)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text
    assert "Not(In(plate, [00000000,null]))" in text
    assert "ReadSchema: struct<plate:string,passed_at:string,device_id:string>" in text
    # Both camera lookups of both leg ends are broadcast joins; only the small
    # dimension itself is built with a shuffle join of its two files.
    assert text.count("BroadcastHashJoin LeftOuter") >= 4
    for kind in ("Inner", "LeftOuter", "LeftSemi", "LeftAnti", "RightOuter"):
        assert f"SortMergeJoin {kind}" not in text


def test_interval_predicate_reaches_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = filter_ingest_interval(t.passages(), dt.datetime(2024, 5, 6, 1), dt.datetime(2024, 5, 6, 2))
    text = formatted(normalise(rows))
    assert "GreaterThanOrEqual(ingested_at" in text and "LessThan(ingested_at" in text


def test_flow_reads_only_the_columns_it_needs(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = formatted(flow.traffic_flow(t.clean()))
    assert "ReadSchema: struct<plate:string,passed_at:string,device_id:string,speed_raw:string>" in text


def test_top_k_is_limited_before_the_shuffle(spark):
    text = formatted(report_jobs.flow_peak_minutes(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_interval_prunes_ingest_date_partitions(spark, scratch_dir):
    from roadwatch.functions.columns import utc_date

    t = Tables(spark, data_dir("sf0.001"))
    t.passages().withColumn("ingest_date", utc_date("ingested_at")).write.partitionBy("ingest_date").parquet(
        f"{scratch_dir}/passages"
    )
    stored = spark.read.parquet(f"{scratch_dir}/passages")
    rows = filter_ingest_interval(stored, dt.datetime(2024, 5, 7, 1), dt.datetime(2024, 5, 7, 2))
    text = formatted(rows)
    assert "PartitionFilters: [isnotnull(ingest_date" in text
    expected = filter_ingest_interval(t.passages(), dt.datetime(2024, 5, 7, 1), dt.datetime(2024, 5, 7, 2))
    assert rows.count() == expected.count() > 0


def test_duplicates_compare_only_repeated_rows(spark):
    text = formatted(report_jobs.duplicate_passages(spark, data_dir("sf0.001")))
    assert "LeftSemi" in text and "distinct" not in text and "SortMergeJoin" not in text


def test_forecast_reads_the_passages_once(spark):
    files = report_jobs.flow_forecast(spark, data_dir("sf0.001")).inputFiles()
    assert files and not any("passages" in f for f in files)


def test_plate_activity_holds_each_visit_once(spark):
    assert "Expand" not in formatted(report_jobs.plate_activity(spark, data_dir("sf0.001")))


def test_clone_tracks_find_shared_plates_first(spark):
    """The legs of all plates are paired once; the rest of the job reads only plates that several cars use."""
    from roadwatch.plans import detection_jobs

    text = formatted(detection_jobs.clone_tracks(spark, data_dir("sf0.001")))
    assert "LeftSemi" in text and "prev_passed_at" not in text
