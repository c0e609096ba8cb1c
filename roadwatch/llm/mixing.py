"""Mixing sources to target token counts by hash thresholds.

Each source takes whole copies of all its documents, plus one more copy of the
documents whose hash lies below the source's threshold. Thresholds come from
histograms of tokens by hash bucket. Only the bucket in which a budget runs out
is looked at more finely, so no rows are sorted. A smaller budget always picks a
subset of what a larger one picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.store import stored

# Weights of the sources in code point order, repeated as needed.
SOURCE_WEIGHTS = (5, 2, 1)
# Tokens of the mix over all tokens, and the most copies of a document.
MIX_SHARE = 1.5
MAX_COPIES = 2
# Hash bits used per histogram, and the number of histograms.
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: str) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def row_hash(key: str, text: str) -> Column:
    """A non-negative hash of the row with LEVEL_BITS * LEVELS bits."""
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources share ``share`` times all tokens by weight. No target exceeds
    ``most`` times its source; what is cut goes to the others by weight. That
    ends where target = min(cap, level * weight) for one common level, which
    the running sums below find in one step.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    out = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(weights, ((F.row_number().over(in_order) - 1) % len(SOURCE_WEIGHTS)) + 1))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * share)
    )
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    out = out.withColumn("level", (F.col("total") - before) / rest)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    out = out.withColumn("common", F.min(fits).over(every)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return out.select("source", "source_size", target.alias("target"))


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, copies, threshold) from (source, size, hash) rows and targets.

    Every document of the source is taken ``copies`` times, and once more if its
    hash is below ``threshold``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(
        targets.withColumn("copies", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = rows.alias("r").join(found.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")))
        if level > 1:
            inside = inside.where(F.shiftright("r.hash", shift + LEVEL_BITS) == F.shiftright("f.threshold", shift + LEVEL_BITS))
        buckets = inside.groupBy(F.col("r.source").alias("source"), F.shiftright("r.hash", shift).alias("bucket")).agg(
            F.sum("r.size").alias("tokens"), F.first("f.budget").alias("budget")
        )
        upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket"))
        crossed = (
            buckets.withColumn("upto", upto)
            .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("tokens") <= F.col("budget")))
            .select(
                F.col("source").alias("in_source"),
                F.shiftleft("bucket", shift).alias("new_threshold"),
                (F.col("budget") - F.col("upto") + F.col("tokens")).alias("left"),
                "tokens",
            )
        )
        joined = found.join(crossed, found["source"].eqNullSafe(crossed["in_source"]), "left")
        start, left = F.coalesce("new_threshold", "threshold"), F.coalesce("left", "budget")
        if level == LEVELS:  # the last bucket goes in whole if that comes nearer to the budget
            start = start + F.when(F.col("left") * 2 > F.col("tokens"), 1).otherwise(0)
        found = stored(
            joined.select("source", "source_size", "target", "copies", left.alias("budget"), start.alias("threshold")),
            "mix-thresholds",
        )
    return found.drop("budget")


def mix_plan(df: DataFrame, key: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The narrow rows (key, source, size, hash) and the thresholds of a table."""
    rows = stored(
        df.select(
            F.col(f"`{key}`").alias("key"),
            F.col(f"`{source}`").alias("source"),
            word_count(text).alias("size"),
            row_hash(key, text).alias("hash"),
        ),
        "mix-rows",
    )
    return rows, thresholds(rows, source_targets(rows))


def times_taken(hash_column: Column) -> Column:
    return F.col("copies") + F.when(hash_column < F.col("threshold"), 1).otherwise(0)


def mixed_rows(df: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """The mix itself: the input's columns, each row as often as it is taken (perhaps never)."""
    _, plan = mix_plan(df, key, text, source)
    plan = plan.select(F.col("source").alias("mix_source"), F.col("copies").alias("mix_copies"), F.col("threshold").alias("mix_threshold"))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    kept = df.select(row, F.col(f"`{source}`").alias("of"), row_hash(key, text).alias("hash"))
    times = F.col("mix_copies") + F.when(F.col("hash") < F.col("mix_threshold"), 1).otherwise(0)
    joined = kept.join(plan, kept["of"].eqNullSafe(plan["mix_source"])).withColumn("times", times)
    return joined.where("times > 0").select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Null and empty texts have size 0 and add nothing. Null sources form one
    source, last in order.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows, plan = mix_plan(docs, "doc_id", "text", "source")
    joined = rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * times_taken(F.col("hash"))).cast("long").alias("taken"),
        "source",
    )
