"""The stored table of captures that analysts query, extended interval by interval."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.captures import facts, first_captures
from roadwatch.plans.interval_job import ingest_span
from roadwatch.plans.interval_store import IntervalStore, epoch, instant
from roadwatch.plans.tables import Tables
from roadwatch.session import new_work_dir
from roadwatch.sources.passages import filter_ingest_interval, normalise, quarantine

# Ids in a range, and the most ranges in which stored captures are looked up one by one.
RANGE_IDS = 100_000
MAX_RANGES = 200


def known_captures(store: IntervalStore, captures: DataFrame, before: int) -> DataFrame:
    """Ids of stored captures from intervals before ``before``, in the id ranges that ``captures`` touch.

    Stored rows are sorted by id within each day, so the ranges reach the scan and
    most of the table is skipped. A copy sent again years later only adds a range.
    """
    stored = store.read("facts", before).select("passage_id")
    block = F.floor(F.col("passage_id") / RANGE_IDS)
    blocks = sorted(r["b"] for r in captures.select(block.alias("b")).distinct().limit(MAX_RANGES + 1).collect())
    if len(blocks) > MAX_RANGES:
        low, high = captures.agg(F.min("passage_id"), F.max("passage_id")).first()
        return stored.where(F.col("passage_id").between(low, high))
    near = F.lit(False)
    for b in blocks:
        near = near | F.col("passage_id").between(b * RANGE_IDS, (b + 1) * RANGE_IDS - 1)
    return stored.where(near)


def add_interval(spark: SparkSession, tables_root: str, store_root: str, begin, end) -> None:
    """Adds the captures first stored in ``[begin, end)`` to the table, and sets unreadable rows aside.

    Intervals are added in ingest order. A capture that an earlier interval holds
    isn't repeated. Running an interval again replaces what it added.
    """
    tables, store = Tables(spark, tables_root), IntervalStore(spark, store_root)
    start, stop = epoch(begin), epoch(end)
    outputs = ("facts", "quarantine")
    store.reject_overlap(start, stop, stop - start, outputs)
    run_id = f"r{uuid.uuid4().hex[:16]}"
    rows = filter_ingest_interval(tables.passages(), instant(start), instant(stop))
    clean = normalise(rows)
    new = clean.join(known_captures(store, clean, start), "passage_id", "left_anti")
    # Dealt by ranges of ids, the copies of a capture meet and the table is sorted with the same shuffle.
    captures = first_captures(new.repartitionByRange("passage_id"))
    store.write("facts", facts(captures, tables.dimension()).sortWithinPartitions("passage_id"), run_id, start=start)
    store.write("quarantine", quarantine(rows), run_id, start=start)
    store.commit(start, stop, run_id, outputs=outputs)


def passage_facts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Each capture of the whole log once, with repaired plate, typed values and its camera; stores the table."""
    store_root = store_root or new_work_dir(spark, "facts")
    add_interval(spark, root, store_root, *ingest_span(Tables(spark, root).passages(), 60))
    return IntervalStore(spark, store_root).read_all("facts")
