"""Where the interval job stores its four outputs, and how they are read back.

Each output is a table of rows marked with the ingest interval and the run that
stored them, in folders by day. A run writes its files first and then adds one
file to the ``commits`` table. Readers see, for each output and interval, the
rows of the latest committed run. So

* a rerun of an interval replaces that interval's outputs and nothing else,
* a run that fails half way leaves no visible output, and a retry is safe,
* the latest commit tells the next run where to begin.

:func:`compact` folds old intervals into one snapshot per output. Readers turn
to all snapshots at once, with the one commit file that names them. The
snapshot of the plate state lies in hash buckets sorted by plate, so a run
reads only the parts that can hold its own plates.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators import companion, flow
from roadwatch.operators.captures import FACT_COLUMNS
from roadwatch.operators.detection import LONG_MIN
from roadwatch.operators.joins import is_small
from roadwatch.plans.tables import store as store_table
from roadwatch.session import new_work_dir
from roadwatch.settings import ALERT_SCHEMA, PASSAGES_SCHEMA

OUTPUTS = ("flow_partials", "alerts", "last_seen", "companion")

INTERVAL_FIELDS = [T.StructField("interval_start", T.LongType()), T.StructField("run_id", T.StringType())]

SCHEMAS = {
    "flow_partials": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("minute", T.TimestampType()),
            T.StructField("avg_speed", T.DoubleType()),
            T.StructField("vehicle_count", T.LongType()),
            T.StructField("speed_sum", T.DoubleType()),
            T.StructField("speed_n", T.LongType()),
            *INTERVAL_FIELDS,
        ]
    ),
    "alerts": T.StructType([*ALERT_SCHEMA.fields, *INTERVAL_FIELDS]),
    "last_seen": T.StructType(
        [
            T.StructField("plate", T.StringType()),
            T.StructField("passed_at", T.TimestampType()),
            T.StructField("device_id", T.StringType()),
            *INTERVAL_FIELDS,
        ]
    ),
    "companion": T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("direction", T.StringType()),
            T.StructField("minute", T.TimestampType()),
            T.StructField("plates", T.ArrayType(T.StringType())),
            *INTERVAL_FIELDS,
        ]
    ),
}

# The table of captures shares the store's way of committing, but runs on its own.
_FACT_TYPES = {"passage_id": T.LongType(), "passed_at": T.TimestampType(), "ingested_at": T.TimestampType()} | dict.fromkeys(("x", "y", "speed"), T.DoubleType())
SCHEMAS["facts"] = T.StructType([T.StructField(c, _FACT_TYPES.get(c, T.StringType())) for c in FACT_COLUMNS])
SCHEMAS["quarantine"] = T.StructType([*PASSAGES_SCHEMA.fields, T.StructField("reason", T.StringType())])
# So does the log of changed alerts.
_ALERT_FIELDS = {f.name: f for f in ALERT_SCHEMA}
SCHEMAS["alert_changes"] = T.StructType(
    [
        *[_ALERT_FIELDS[c] for c in ("plate", "prev_passed_at", "prev_device_id", "passed_at", "device_id")],
        T.StructField("change", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        _ALERT_FIELDS["speed_mps"],
    ]
)
for _name in ("facts", "quarantine", "alert_changes"):
    SCHEMAS[_name] = T.StructType([*SCHEMAS[_name].fields, *INTERVAL_FIELDS])

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("interval_start", T.LongType()),
        T.StructField("interval_end", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("dropped_rows", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


DAY_S = 86_400
# Plates in a bucket of the plate state, and bytes of a part of it that a lookup can skip.
BUCKET_PLATES = 500_000
PART_BYTES = 1 << 18
# Most plates that are looked up by name; with more, the whole state is read.
MAX_LOOKUP = 20_000


def epoch(ts) -> int:
    if isinstance(ts, datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        return int(ts.timestamp())
    return int(ts)


def instant(seconds: int) -> datetime:
    """An aware UTC datetime, so Spark reads it as the same instant in any session time zone."""
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def bucket_of(plate: str, buckets: int):
    return F.pmod(F.xxhash64(plate), F.lit(buckets)).cast("int")


class IntervalStore:
    """The store folder of the interval job (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _load(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored table ``name``, or an empty one if nothing was stored yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._load("commits", COMMIT_SCHEMA)

    def runs(self) -> DataFrame:
        """Commits of intervals, without those of snapshots."""
        return self.commits().where(~F.col("run_id").startswith("s"))

    def latest_commits(self, name: str) -> DataFrame:
        """One row per interval of the output ``name``: its latest committed run."""
        latest = F.max_by(F.struct("run_id", "interval_end"), "committed_at").alias("c")
        return self.runs().where(F.col("output") == name).groupBy("interval_start").agg(latest).select("interval_start", "c.run_id", "c.interval_end")

    def snapshot(self, name: str) -> tuple[str, int] | None:
        """Run id of the latest snapshot of ``name`` and the end of what it folds, if there is one."""
        found = self.commits().where(F.col("run_id").startswith("s") & (F.col("output") == name))
        row = found.agg(F.max_by(F.struct("run_id", "interval_end"), F.struct("interval_end", "committed_at")).alias("c")).first()
        return (row["c"]["run_id"], int(row["c"]["interval_end"])) if row and row["c"] else None

    def read(self, name: str, before: int | None = None, snapshot: tuple[str, int] | None = None) -> DataFrame:
        """Rows of ``name`` from the latest run of every interval that ``snapshot`` doesn't fold.

        With ``before``, only of intervals that start earlier. Folders of days
        outside these bounds aren't read.
        """
        data = self._rows(name)
        latest = self.latest_commits(name)
        if snapshot:
            latest = latest.where(F.col("interval_end") > snapshot[1])
            data = data.where(F.col("day") >= snapshot[1] // DAY_S)
        if before is not None:
            latest = latest.where(F.col("interval_start") < before)
            data = data.where(F.col("day") <= before // DAY_S)
        latest = latest.select("interval_start", "run_id")
        if is_small(latest):
            latest = F.broadcast(latest)
        return data.drop("day").join(latest, ["interval_start", "run_id"], "left_semi")

    def _rows(self, name: str) -> DataFrame:
        return self._load(name, T.StructType([*SCHEMAS[name].fields, T.StructField("day", T.LongType())]))

    def read_run(self, name: str, start: int, run_id: str) -> DataFrame:
        """What one run stored for the interval that begins at ``start``."""
        rows = self._rows(name).where((F.col("day") == start // DAY_S) & (F.col("run_id") == run_id))
        return rows.drop("day", "interval_start", "run_id")

    def read_snapshot(self, name: str, run_id: str) -> DataFrame:
        fields = [f for f in SCHEMAS[name].fields if f not in INTERVAL_FIELDS]
        if name == "last_seen":
            fields = [*fields, T.StructField("bucket", T.IntegerType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(f"snapshots/{name}/{run_id}"))

    def read_all(self, name: str) -> DataFrame:
        """Rows of ``name`` from its snapshot, if any, and from all later intervals."""
        snapshot = self.snapshot(name)
        rows = self.read(name, snapshot=snapshot).drop(*[f.name for f in INTERVAL_FIELDS])
        return rows.unionByName(self.read_snapshot(name, snapshot[0])) if snapshot else rows

    def write(self, name: str, rows: DataFrame, run_id: str, interval_col: str | None = None, start: int | None = None) -> None:
        """Appends the rows of one run; ``interval_col`` holds each row's interval start (or ``start``).

        Rows of many intervals are regrouped by day, so that each folder gets few
        files; Spark splits the rows of a large day over as many tasks as their
        size asks for. Rows of one interval are written by the tasks that hold them.
        """
        part = F.col(interval_col) if interval_col else F.lit(start)
        staged = rows.withColumn("interval_start", part.cast("long")).withColumn("run_id", F.lit(run_id))
        staged = staged.select(*SCHEMAS[name].fieldNames(), F.expr(f"interval_start div {DAY_S}").alias("day"))
        if interval_col:
            staged = staged.hint("rebalance", "day")
        staged.write.mode("append").partitionBy("day").parquet(self.path(name))

    def commit(self, start: int, stop: int, run_id: str, dropped: int = 0, outputs: tuple[str, ...] = OUTPUTS) -> None:
        """Make a run's rows of these outputs the visible ones of the interval."""
        now = datetime.now(timezone.utc)
        rows = [(start, stop, run_id, now, int(dropped), name) for name in outputs]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("commits"))

    def reject_overlap(self, start: int, stop: int, seconds: int, outputs: tuple[str, ...] = OUTPUTS) -> None:
        """Raise an error if ``[start, stop)``, cut every ``seconds``, partly overlaps a stored interval or reaches into a snapshot.

        Passages would count twice. Reruns with the same bounds are fine until the interval is folded.
        """
        for name in outputs:
            snapshot = self.snapshot(name)
            if snapshot and start < snapshot[1]:
                raise ValueError(f"the intervals before {snapshot[1]} are folded into a snapshot and can't be stored again")
        length = F.col("interval_end") - F.col("interval_start")
        other = (length != seconds) | (F.pmod(F.col("interval_start") - F.lit(start), F.lit(seconds)) != 0)
        runs = self.runs().where(F.col("output").isin(*outputs))
        row = runs.where((F.col("interval_start") < stop) & (F.col("interval_end") > start) & other).first()
        if row is not None:
            raise ValueError(f"[{start}, {stop}) partly overlaps the stored interval [{row['interval_start']}, {row['interval_end']})")

    def next_unfinished(self, first_start: int) -> int:
        """End of the last interval that all outputs were stored for (``first_start`` if there is none)."""
        ends = {r["output"]: r["stop"] for r in self.runs().groupBy("output").agg(F.max("interval_end").alias("stop")).collect()}
        return max(first_start, min(ends.get(name, first_start) for name in OUTPUTS))


# ---- reading back ---------------------------------------------------------------


def read_flow(store: IntervalStore) -> DataFrame:
    """Merged camera-minute flow: partial counts and speed sums added over intervals."""
    return flow.merge_partials(store.read_all("flow_partials"))


def read_alerts(store: IntervalStore) -> DataFrame:
    return store.read_all("alerts")


def read_companion(store: IntervalStore) -> DataFrame:
    return companion.merge_cells(store.read_all("companion"))


def stored_state(store: IntervalStore, prior: DataFrame | None, before: int | None = None, plates: DataFrame | None = None) -> DataFrame:
    """Per plate, the sighting of the latest stored interval holding it (before ``before``), else ``prior``.

    A snapshot of the state replaces ``prior`` and every interval it folds. With
    ``plates``, only these plates are returned. Up to MAX_LOOKUP of them are
    looked up by name, so of the snapshot only the parts that can hold them are
    read; more are joined.
    """
    snapshot = store.snapshot("last_seen")
    rows = store.read("last_seen", before, snapshot)
    base = prior
    if snapshot:
        base = store.read_snapshot("last_seen", snapshot[0])
    names = None
    if plates is not None:
        found = plates.limit(MAX_LOOKUP + 1).collect()
        names = [r["plate"] for r in found] if len(found) <= MAX_LOOKUP else None
    if names is not None:
        rows = rows.where(F.col("plate").isin(names))
        if snapshot:
            buckets = buckets_of(store.spark, names, int(snapshot[0][1:].split("-")[0]))
            base = base.where(F.col("bucket").isin(buckets))
        if base is not None:
            base = base.where(F.col("plate").isin(names))
    ranked = rows.select("plate", F.struct(F.col("interval_start").alias("rank"), "passed_at", "device_id").alias("s"))
    if base is not None:
        oldest = F.struct(F.lit(LONG_MIN).cast("long").alias("rank"), "passed_at", "device_id").alias("s")
        ranked = ranked.unionByName(base.select("plate", oldest))
    if plates is not None and names is None:
        ranked = ranked.join(plates, "plate", "left_semi")
    return ranked.groupBy("plate").agg(F.max("s").alias("s")).select("plate", "s.passed_at", "s.device_id")


def buckets_of(spark: SparkSession, plates: list[str], buckets: int) -> list[int]:
    """The buckets that hold the named plates."""
    if not plates:
        return []
    named = spark.createDataFrame([(p,) for p in plates], "plate string")
    return [r["b"] for r in named.select(bucket_of("plate", buckets).alias("b")).distinct().collect()]


# ---- compaction -----------------------------------------------------------------


def compact(store: IntervalStore, prior: DataFrame | None, until, outputs: tuple[str, ...] = OUTPUTS) -> None:
    """Folds the intervals that end by ``until`` into one snapshot per output.

    ``prior`` is the state from before the store began. All snapshots become
    visible with one commit file; until then, and if this fails, readers get the
    intervals as before. Outputs already folded up to ``until`` are left alone,
    so a second call changes nothing. Intervals that end later stay as they are.
    """
    cut = epoch(until)
    due = [name for name in outputs if (store.snapshot(name) or ("", -1))[1] < cut]
    if not due:
        return
    straddling = store.runs().where((F.col("interval_start") < cut) & (F.col("interval_end") > cut) & F.col("output").isin(*due)).first()
    if straddling is not None:
        raise ValueError(f"{cut} lies within the stored interval [{straddling['interval_start']}, {straddling['interval_end']})")
    buckets = 1
    if "last_seen" in due:
        plates = store_table(stored_state(store, prior, cut), new_work_dir(store.spark, "folded-state"))
        buckets = -(-max(plates.count(), 1) // BUCKET_PLATES)
    run_id = f"s{buckets}-{uuid.uuid4().hex[:16]}"
    for name in due:
        path = store.path(f"snapshots/{name}/{run_id}")
        if name == "last_seen":
            dealt = plates.withColumn("bucket", bucket_of("plate", buckets)).repartition(buckets, "bucket").sortWithinPartitions("bucket", "plate")
            dealt.write.partitionBy("bucket").option("parquet.block.size", PART_BYTES).parquet(path)
            continue
        before = store.snapshot(name)
        rows = store.read(name, cut, before).drop(*[f.name for f in INTERVAL_FIELDS])
        if before:
            rows = rows.unionByName(store.read_snapshot(name, before[0]))
        FOLDED[name](rows).write.parquet(path)
    store.commit(cut, cut, run_id, outputs=tuple(due))


FOLDED = {"flow_partials": flow.add_partials, "alerts": lambda rows: rows, "companion": companion.merge_cells}
