"""The stored log of alerts that passages add or prove wrong."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.changelog import alert_changes, first_stored
from roadwatch.operators.detection import sightings
from roadwatch.plans.interval_job import ingest_span
from roadwatch.plans.interval_store import IntervalStore, epoch, instant
from roadwatch.plans.tables import Tables, store as store_table
from roadwatch.session import new_work_dir
from roadwatch.sources.passages import normalise

OUTPUT = "alert_changes"


def log_changes(spark: SparkSession, tables_root: str, store_root: str, until=None) -> None:
    """Appends the changes of all ingest minutes since the last call and before ``until``.

    ``until`` is the end of a minute, by default of the last one that holds a
    passage. Only plates with new passages are looked at. What is stored is never
    rewritten, and minutes that were logged before add nothing.
    """
    tables, store = Tables(spark, tables_root), IntervalStore(spark, store_root)
    passages = tables.passages()
    if passages.isEmpty():
        return
    first, last = ingest_span(passages, 60)
    stop = epoch(until or last)
    done = store.runs().where(F.col("output") == OUTPUT).agg(F.max("interval_end")).first()[0]
    start = epoch(first) if done is None else done
    if start >= stop:
        return
    seen = sightings(normalise(passages.where(F.col("ingested_at") < F.lit(instant(stop)))))
    if done is not None:
        new = seen.where(F.col("ingested_at") >= F.lit(instant(done)))
        seen = seen.join(new.select("plate").distinct(), "plate", "left_semi")
    stored = store_table(first_stored(seen), new_work_dir(spark, "first-stored"))
    changes = alert_changes(stored, tables.state(), tables.cameras()).where(F.col("changed_at") > F.lit(instant(start)))
    run_id = f"r{uuid.uuid4().hex[:16]}"
    store.write(OUTPUT, changes, run_id, start=start)
    store.commit(start, stop, run_id, outputs=(OUTPUT,))


def alert_changelog(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The log of every alert that an ingest minute added or withdrew, brought up to date with the passages.

    The alerts whose latest change is 'added' are those of one batch over the whole log.
    """
    store_root = store_root or new_work_dir(spark, "alert-changes")
    log_changes(spark, root, store_root)
    return IntervalStore(spark, store_root).read_all(OUTPUT)
