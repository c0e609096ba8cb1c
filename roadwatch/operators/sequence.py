"""Ordered-sequence operators that stay balanced when one key is very hot.

A plain ``lag(...).over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task. A plate read millions of times, or an arterial camera,
would then make one straggler task hold a large share of the data. These
operators split each key's sequence into buckets (for example event minutes)
that are monotone in the sort order:

1. a partial aggregate finds the last row of every (key, bucket) - combined
   map-side, so it ships one row per bucket;
2. a window over those small summaries finds, for every bucket, the last row of
   the key's previous non-empty bucket;
3. that row is added as a seed in front of the bucket, and the real work is a
   window partitioned by (key, bucket).

Each task then holds at most one bucket of one key, and the only per-key window
runs over bucket summaries, whose number is bounded by the time span, not by the
data volume.

The bucketed path costs two extra small shuffles, so it is used only for hot
keys: one map-side-combined count per key finds the keys with more rows than a
task should hold, and every other key is paired by one plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEED = "__is_seed"
_LAST = "__last"
_HOT = "__hot"

# Rows of one key above which its sequence is split into buckets: about the
# most one task should sort and scan for a single key.
HOT_KEY_ROWS = 2_000_000

# Most hot keys replicated to every task; with more, every key is bucketed.
MAX_HOT_KEYS = 10_000


def split_hot_keys(rows: DataFrame, keys: list[str], hot_rows: int) -> tuple[DataFrame | None, DataFrame | None]:
    """(cold rows, hot rows): rows of keys with at most / more than ``hot_rows`` rows.

    One aggregate counts rows per key (combined map-side). The hot keys number
    at most total rows / ``hot_rows``; they are replicated to the tasks only if
    there are at most ``MAX_HOT_KEYS`` of them, else all rows count as hot.
    Either part is None when it is empty.
    """
    if hot_rows <= 0:
        return None, rows
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > hot_rows).select(*keys)
    found = hot.limit(MAX_HOT_KEYS + 1).count()
    if found == 0:
        return rows, None
    if found > MAX_HOT_KEYS:
        return None, rows
    marked = rows.join(F.broadcast(hot.withColumn(_HOT, F.lit(True))), keys, "left")
    return (
        marked.where(F.col(_HOT).isNull()).drop(_HOT),
        marked.where(F.col(_HOT).isNotNull()).drop(_HOT),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pair_with_previous(
    rows: DataFrame,
    key: str | Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    hot_rows: int | None = None,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows are ordered within a key by ``(bucket, *order)``; ``bucket`` must be
    non-decreasing in that order. The first row of a key gets NULLs. Rows tied on
    the whole order are interchangeable, so ``carry`` should be part of ``order``
    (or functionally determined by it) for a deterministic result.

    Keys with more than ``hot_rows`` rows are split into buckets; the others
    use one plain window per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cold, hot = split_hot_keys(rows, keys, HOT_KEY_ROWS if hot_rows is None else hot_rows)
    parts = []
    if cold is not None:
        w = Window.partitionBy(*keys).orderBy(bucket, *order)
        parts.append(cold.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry]))
    if hot is not None:
        parts.append(_bucketed_previous(hot, keys, bucket, order, carry, prefix))
    return _union(parts)


def _bucketed_previous(rows, keys, bucket, order, carry, prefix):
    order = list(order)
    carry = list(carry)
    fields = list(dict.fromkeys(order + carry))

    summary = rows.groupBy(*keys, bucket).agg(F.max(F.struct(*fields)).alias(_LAST))
    w_buckets = Window.partitionBy(*keys).orderBy(bucket)
    seeds = (
        summary.select(*keys, bucket, F.lag(_LAST).over(w_buckets).alias(_LAST))
        .where(F.col(_LAST).isNotNull())
        .select(*keys, bucket, *[F.col(f"{_LAST}.{f}").alias(f) for f in fields])
        .withColumn(_SEED, F.lit(True))
    )
    combined = rows.withColumn(_SEED, F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(*keys, bucket).orderBy(F.col(_SEED).desc(), *order)
    return (
        combined.select(
            "*", *[F.lag(c).over(w).alias(prefix + c) for c in carry]
        )
        .where(~F.col(_SEED))
        .drop(_SEED)
    )


def running_count(
    rows: DataFrame,
    key: str | Sequence[str],
    bucket: str,
    order: Sequence[str],
    flag: str | Column,
    out: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Adds ``out``: number of rows with ``flag`` true up to and including this row, per key.

    Ordered by ``(bucket, *order)``; rows tied on the order are counted
    together (a range frame), so the result is deterministic. Keys with more
    than ``hot_rows`` rows are balanced like :func:`pair_with_previous`: a
    per-bucket total, a prefix sum over bucket totals, then a window per
    (key, bucket).
    """
    keys = [key] if isinstance(key, str) else list(key)
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    flagged = rows.withColumn("__flag", flag_col.cast("long"))
    cold, hot = split_hot_keys(flagged, keys, HOT_KEY_ROWS if hot_rows is None else hot_rows)
    parts = []
    if cold is not None:
        w = Window.partitionBy(*keys).orderBy(bucket, *order).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        parts.append(cold.withColumn(out, F.sum("__flag").over(w)).drop("__flag"))
    if hot is not None:
        parts.append(_bucketed_running_count(hot, keys, bucket, order, out))
    return _union(parts)


def _bucketed_running_count(flagged, keys, bucket, order, out):
    totals = flagged.groupBy(*keys, bucket).agg(F.sum("__flag").alias("__total"))
    w_buckets = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        totals.select(*keys, bucket, F.sum("__total").over(w_buckets).alias("__flag"))
        .where(F.col("__flag") > 0)
        .withColumn(_SEED, F.lit(True))
    )
    combined = flagged.withColumn(_SEED, F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(*keys, bucket).orderBy(F.col(_SEED).desc(), *order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        combined.withColumn(out, F.sum("__flag").over(w))
        .where(~F.col(_SEED))
        .drop(_SEED, "__flag")
    )


def least_later(
    rows: DataFrame, key: str | Sequence[str], bucket: str, order: Sequence[str], value: str, out: str, hot_rows: int | None = None
) -> DataFrame:
    """Adds ``out``: the least ``value`` on the rows after this one, per key; NULL on the last row.

    Ordered by ``(bucket, *order)``, which must tell the rows of a key apart. For
    keys with more than ``hot_rows`` rows, the least values of whole buckets come first.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def after(by: list[str], order_by: list[str]) -> Window:
        return Window.partitionBy(*by).orderBy(*[F.col(c).desc() for c in order_by]).rowsBetween(Window.unboundedPreceding, -1)

    cold, hot = split_hot_keys(rows, keys, HOT_KEY_ROWS if hot_rows is None else hot_rows)
    parts = []
    if cold is not None:
        parts.append(cold.withColumn(out, F.min(value).over(after(keys, [bucket, *order]))))
    if hot is not None:
        least = hot.groupBy(*keys, bucket).agg(F.min(value).alias("__least"))
        least = least.select(*keys, bucket, F.min("__least").over(after(keys, [bucket])).alias("__beyond"))
        within = F.min(value).over(after([*keys, bucket], list(order)))
        parts.append(hot.join(least, [*keys, bucket]).withColumn(out, F.least(within, "__beyond")).drop("__beyond"))
    return _union(parts)


def top_k_per_key(
    rows: DataFrame, key: str | Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each key by ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot key ships at most ``k`` rows per input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
