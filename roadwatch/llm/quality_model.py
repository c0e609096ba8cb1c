"""A quality classifier on statistics of whole texts.

Random Fourier features of the statistics approximate a Gaussian kernel, so a
ridge regression on them fits what a kernel regression would. Each partition
adds up its part of the normal equations; only their sum, of a fixed size,
reaches the driver. The equations are kept apart by fold, which gives every
labelled text a score from the other folds. Those scores choose the penalty and
calibrate the result by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.perplexity_rules import sums
from roadwatch.llm.store import share_package, stored
from roadwatch.llm.text import U64, map_texts, texts_of, window_hashes, words_of

STATISTICS = [
    "log_words", "word_bytes", "word_bytes_spread", "distinct_words", "repeated_words", "repeated_phrases",
    "capital_words", "capitals", "digits", "stops", "signs", "beyond_ascii", "lines",
]
FEATURES = 256
PENALTIES = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2)
# Standard deviations beyond which a statistic counts no further.
REACH = 4
# Raw scores are counted in this many steps between the bounds for calibration.
STEPS, LOWEST, HIGHEST = 2000, -0.5, 1.5


def byte_table(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


CAPITALS, DIGITS, BEYOND = byte_table(range(65, 91)), byte_table(range(48, 58)), byte_table(range(128, 256))
STOPS = byte_table(b".,;:?'\"()-")
SIGNS = byte_table(b"!#$%&*+/<=>@[\\]^_`{|}~")


def text_statistics(column: pa.Array) -> list[pa.Array]:
    """The STATISTICS of each text; all but the first three are shares of its bytes or words."""
    texts = texts_of(column)
    words, data = words_of(texts), texts.data
    size, n = np.maximum(np.diff(texts.offsets), 1), np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    mean = sums(lengths, words.bounds) / n
    spread = np.sqrt(np.maximum(sums(lengths**2, words.bounds) / n - mean**2, 0))
    of_text = words.text_of_each()

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, at = np.unique(hashes + owner.astype(np.uint64) * U64(0x9E3779B97F4A7C15), return_index=True)
        return np.bincount(owner[at], minlength=len(texts))

    again = np.zeros(len(lengths), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_text[1:] == of_text[:-1])
    phrases, at = window_hashes(words.hashes, words.bounds, 3)
    n_phrases = np.maximum(words.counts - 2, 1)
    made = [
        np.log1p(words.counts),
        mean,
        spread,
        distinct(words.hashes, of_text) / n,
        sums(again, words.bounds) / n,
        1 - distinct(phrases, of_text[at]) / n_phrases,
        sums(CAPITALS[data[words.starts]], words.bounds) / n,
        *[sums(table[data], texts.offsets) / size for table in (CAPITALS, DIGITS, STOPS, SIGNS, BEYOND)],
        sums(data == 10, texts.offsets) / n,
    ]
    return [pa.array(np.asarray(m, np.float64)) for m in made]


def with_statistics(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The columns ``keep`` and the STATISTICS of every text; null counts as empty."""
    return map_texts(df, keep, text, [T.StructField(name, T.DoubleType()) for name in STATISTICS], text_statistics)


@dataclass
class Model:
    """Centre and scale of the statistics, weights of their features by fold (0: all folds), and the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: pa.RecordBatch) -> np.ndarray:
        """Random Fourier features of the statistics, and a constant."""
        values = np.stack([rows.column(name).to_numpy() for name in STATISTICS], 1)
        values = np.clip((values - self.centre) / self.scale, -REACH, REACH)
        rng = np.random.default_rng(12)
        # Directions of a Gaussian kernel whose width is the root of the number of statistics.
        directions = rng.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
        waves = np.cos(values @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([waves, np.ones(len(values))])

    def scores(self, rows: pa.RecordBatch) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights[0], self.raw, self.calibrated)


def normal_equations(labelled: DataFrame, model: Model) -> dict[int, np.ndarray]:
    """By fold, the sums of features times features and, in the last column, of features times labels."""
    size = FEATURES + 1

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            features, folds = model.features(batch), batch.column("fold").to_numpy()
            both = np.column_stack([features, batch.column("label").to_numpy()])
            for fold in np.unique(folds).tolist():
                some = folds == fold
                found[fold] = found.get(fold, 0) + features[some].T @ both[some]
        for fold, total in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([fold] * size), pa.array(range(size)), pa.array(list(total))], names=["fold", "line", "total"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum(np.stack(rows["total"].to_pylist()), 0)
        return pa.table({"fold": rows["fold"][:1], "line": rows["line"][:1], "total": pa.array([total])})

    schema = "fold long, line long, total array<double>"
    # Every partition sends one line of each fold, so a group has no more rows than there are partitions.
    lines = labelled.mapInArrow(part, schema).groupBy("fold", "line").applyInArrow(add, schema).toPandas().sort_values(["fold", "line"])
    return {int(fold): np.stack(rows["total"].to_list()) for fold, rows in lines.groupby("fold")}


def ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Weights that minimise squared error plus ``penalty`` times the number of rows times the weights' squares."""
    left, right = equations[:, :-1], equations[:, -1]
    # The constant's own entry in the sums is the number of rows.
    return np.linalg.solve(left + np.eye(len(left)) * penalty * max(left[-1, -1], 1), right)


def isotonic(steps: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the share of positives: centre and height of each of its level stretches."""
    blocks: list[list[float]] = []
    for step, n, hits in zip(steps.tolist(), counts.tolist(), positives.tolist(), strict=True):
        blocks.append([step * n, n, hits])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    moved, n, hits = np.array(blocks).T
    return moved / n, hits / n


def fit(labelled: DataFrame) -> Model:
    """Fits the classifier to the STATISTICS, a 0/1 ``label`` and a ``fold`` (1 or more) of every row.

    Without rows every score is one half.
    """
    share_package(labelled.sparkSession)
    about = labelled.agg(*[f(name) for f in (F.avg, F.stddev_pop) for name in STATISTICS]).first()
    centre, scale = np.array([x or 0.0 for x in about]).reshape(2, -1)
    model = Model(centre, np.maximum(scale, 1e-9), np.zeros((1, FEATURES + 1)), np.zeros(1), np.full(1, 0.5))
    equations = normal_equations(labelled, model)
    if not equations:
        return model
    total = sum(equations.values())
    folds = range(max(equations) + 1)
    # By penalty and fold: weights learned from the other folds. No fold is number 0, so that one learns from all.
    weights = np.stack([[ridge(total - equations.get(fold, 0), penalty) for fold in folds] for penalty in PENALTIES])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, labels = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
            raw = np.einsum("nf,pnf->pn", model.features(batch), weights[:, folds])
            step = np.clip((raw - LOWEST) / (HIGHEST - LOWEST) * STEPS, 0, STEPS - 1).astype(np.int64)
            for k in range(len(PENALTIES)):
                at, back = np.unique(step[k], return_inverse=True)
                columns = [np.full(len(at), k), at, np.bincount(back), np.bincount(back, labels), np.bincount(back, (raw[k] - labels) ** 2)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["penalty", "step", "n", "hits", "error"])

    counts = labelled.mapInArrow(count, "penalty long, step long, n long, hits double, error double")
    counts = counts.groupBy("penalty", "step").agg(*[F.sum(c).alias(c) for c in ("n", "hits", "error")]).toPandas()
    best = int(counts.groupby("penalty")["error"].sum().idxmin())
    chosen = counts[counts["penalty"] == best].sort_values("step")
    raw = LOWEST + (chosen["step"].to_numpy() + 0.5) * (HIGHEST - LOWEST) / STEPS
    return Model(model.centre, model.scale, weights[best][:1], *isotonic(raw, chosen["n"].to_numpy(), chosen["hits"].to_numpy()))


def with_scores(statistics: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1: how likely the label is 1."""
    share_package(statistics.sparkSession)
    shared = statistics.sparkSession.sparkContext.broadcast(model)
    names = [*keep, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(shared.value.scores(batch))], names=names)

    schema = T.StructType([*[statistics.schema[c] for c in keep], T.StructField("score", T.DoubleType())])
    return statistics.mapInArrow(run, schema)


def document_quality_scores(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is of good quality, learned from labelled ones.

    A fifth of the documents, by a checksum of their ids, is held out: their
    labels are never read. All other labelled documents are learned from. Null
    and empty texts are scored as texts without words; repeated rows are scored
    each. Without labels every score is one half. A document is predicted good
    from ``threshold`` on.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    statistics = with_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"], "text")
    statistics = stored(statistics.withColumn("fold", fold), "statistics")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").cast("double").alias("label")).where("label is not null")
    labelled = stored(statistics.where("fold > 0").join(labels, "doc_id").drop("doc_id"), "labelled-statistics")
    scored = with_scores(statistics, ["doc_id", "fold"], fit(labelled))
    return scored.select("doc_id", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
