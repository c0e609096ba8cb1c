"""Quality rules on text statistics and character n-gram perplexity.

Spark counts the character 4-grams of all documents by language. A modified
Kneser-Ney model per language is fitted from those counts and kept in arrays
sorted by n-gram. Characters fall into 64 classes, so a model has at most 64**4
entries however large the corpus is. A document is kept if it passes the base
rules and its perplexity lies within its language's band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.store import share_package, stored
from roadwatch.llm.text import U64, Texts, range_hashes, slices, texts_of, window_hashes, words_of

ORDER = 4
BITS = 6
NO_LANGUAGE = ""

# Fewest words, and the largest percentage of words in repeated 8-word windows.
LEAST_WORDS = 20
REPEAT_PERCENT = 30
# A band reaches this many interquartile ranges beyond the quartiles of log perplexity,
# and further for short texts, whose perplexity varies more.
BAND_RANGES = 0.5
SHORT_TEXT_SLACK = 1.5


def character_classes() -> np.ndarray:
    """Class 0..63 of each byte: lower-case letters and common signs have their own."""
    classes = np.full(256, 63, np.uint8)
    classes[97:123] = np.arange(26)
    classes[65:91] = 26
    classes[48:58] = 27
    for i, sign in enumerate(b" \n\t.,;:!?'\"()-|#*$%&<>@/_=+"):
        classes[sign] = 28 + i
    classes[128:] = 55 + np.arange(128) % 8
    return classes


CLASSES = character_classes()


def grams_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams of all texts, and the first gram of each text."""
    codes = CLASSES[texts.data].astype(np.uint32)
    n = max(0, len(codes) - ORDER + 1)
    grams = np.zeros(n, np.uint32)
    for k in range(ORDER):
        grams = (grams << np.uint32(BITS)) | codes[k : k + n]
    inside = np.ones(n + ORDER, bool)
    for k in range(1, ORDER):  # grams that reach into the next text
        inside[np.maximum(texts.offsets[1:] - k, 0)] = False
    lengths = np.maximum(np.diff(texts.offsets) - ORDER + 1, 0)
    return grams[inside[:n]], np.concatenate([[0], np.cumsum(lengths)])


def count_grams(df: DataFrame, text: str, language: str) -> DataFrame:
    """(language, gram, n) over all texts; each task adds up its own grams first."""
    share_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                names = part.column(0).to_pylist()
                grams, bounds = grams_of(texts_of(part.column(1)))
                for name in sorted(set(names)):
                    own = np.repeat(np.array([n == name for n in names]), np.diff(bounds))
                    values, n = np.unique(grams[own], return_counts=True)
                    if name in totals:
                        values = np.concatenate([totals[name][0], values])
                        n = np.concatenate([totals[name][1], n])
                        values, back = np.unique(values, return_inverse=True)
                        n = np.bincount(back, n).astype(np.int64)
                    totals[name] = np.stack([values.astype(np.int64), n])
        for name, (values, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(values), pa.string()), pa.array(values), pa.array(n)], names=["language", "gram", "n"]
            )

    rows = df.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit(NO_LANGUAGE)), F.col(f"`{text}`").cast("string"))
    counted = rows.mapInArrow(count, "language string, gram long, n long")
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """One order of a model: values sorted by n-gram, found through each context's set of next classes."""

    following: np.ndarray
    first: np.ndarray
    log_p: np.ndarray
    log_rest: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each n-gram in the sorted values, and whether it is there."""
        context, last = grams >> BITS, (grams & 63).astype(np.uint64)
        after = self.following[context] >> last
        place = self.first[context + 1] - np.bitwise_count(after)
        return place, (after & U64(1)).astype(bool)


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of order 1 to ORDER of a modified Kneser-Ney model, from sorted distinct top-order grams."""
    tables = [(grams.astype(np.int64), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts a gram occurs
        shorter = tables[0][0] & ((1 << (BITS * order)) - 1)
        values, n = np.unique(shorter, return_counts=True)
        tables.insert(0, (values, n.astype(np.float64)))
    levels: list[Level] = []
    lower = np.full(64, 1 / 64)
    for order, (values, n) in enumerate(tables, 1):
        size = 1 << (BITS * (order - 1))
        context = values >> BITS
        total = np.bincount(context, n, size)
        of = [float((n == k).sum()) for k in (1, 2, 3, 4)]
        share = of[0] / (of[0] + 2 * of[1]) if of[0] else 0.0
        # Discounts for counts of 1, 2 and more; the middle values when the corpus is too small to tell.
        cut = [k - (k + 1) * share * of[k] / of[k - 1] if of[k - 1] and of[k] else 0.5 * k for k in (1, 2, 3)]
        cut = np.clip(cut, 0.05, [0.95, 1.9, 2.8])
        taken = np.minimum(cut[np.clip(n, 1, 3).astype(int) - 1], n)
        rest = np.bincount(context, taken, size) / np.maximum(total, 1)
        rest[total == 0] = 1.0
        if order == 1:
            below = lower[values]
        else:
            place, _ = levels[-1].find(values & ((1 << (BITS * (order - 1))) - 1))
            below = np.exp(levels[-1].log_p[place])
        p = (n - taken) / total[context] + rest[context] * below
        following = np.zeros(size, np.uint64)
        np.bitwise_or.at(following, context, U64(1) << (values & 63).astype(np.uint64))
        first = np.concatenate([[0], np.cumsum(np.bitwise_count(following), dtype=np.int64)])
        levels.append(Level(following, first, np.log(p).astype(np.float32), np.log(np.maximum(rest, 1e-9)).astype(np.float32)))
    return levels


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Natural log probability of each gram's last character, backing off where the gram is unknown."""
    if not len(grams):
        return np.zeros(0, np.float32)
    place, known = levels[-1].find(grams)
    out = levels[-1].log_p[np.minimum(place, len(levels[-1].log_p) - 1)]
    missing = np.flatnonzero(~known)
    if len(missing):
        rest = grams[missing]
        context = levels[-1].log_rest[rest >> BITS]
        if len(levels) == 1:
            out[missing] = context + np.float32(np.log(1 / 64))
        else:
            out[missing] = context + log_probabilities(levels[:-1], rest & np.uint32((1 << (BITS * (len(levels) - 1))) - 1))
    return out


def fit_models(df: DataFrame, text: str, language: str) -> dict[str, list[Level]]:
    """A model per language, from all rows of the table."""
    # Bounded by the character classes, not by the corpus.
    table = count_grams(df, text, language).toPandas().sort_values(["language", "gram"])
    return {name: kneser_ney(part["gram"].to_numpy(), part["n"].to_numpy()) for name, part in table.groupby("language")}


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])[bounds])


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    texts = texts_of(column)
    words, data = words_of(texts), texts.data
    opening = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = opening[words.ends] - opening[words.starts]
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    of_text = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, breaks, "right") - 1])
    order = np.lexsort((starts, of_text))
    starts, of_text = starts[order], of_text[order]
    ends = np.concatenate([starts[1:] - 1, texts.offsets[-1:]])
    last = np.flatnonzero(np.diff(of_text, append=len(texts)))
    ends[last] = texts.offsets[of_text[last] + 1]
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, of_text = starts[worded], ends[worded], of_text[worded]
    lines = range_hashes(data, starts, ends) + of_text.astype(np.uint64) * U64(0x9E3779B97F4A7C15)
    _, at = np.unique(lines, return_index=True)
    repeats = np.bincount(of_text, minlength=len(texts)) - np.bincount(of_text[at], minlength=len(texts))

    windows, at = window_hashes(words.hashes, words.bounds, 8)
    windows += words.text_of_each()[at].astype(np.uint64) * U64(0x9E3779B97F4A7C15)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    cover = np.zeros(len(words.hashes) + 9, np.int64)
    if len(twice):
        near = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        found = at[twice[near] == windows]
        cover[found] += 1
        cover[found + 8] -= 1
    repeated = np.cumsum(cover)[: len(words.hashes)] > 0
    return {
        "n_words": words.counts,
        "word_chars": sums(chars, words.bounds),
        "n_symbols": sums(symbols[data], texts.offsets),
        "n_dup_lines": repeats,
        "n_repeat_words": sums(repeated, words.bounds),
    }


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def log_perplexity(models: dict[str, list[Level]], names: list[str], column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log perplexity of each text under its language's model, and the number of characters scored."""
    grams, bounds = grams_of(texts_of(column))
    out = np.zeros(len(grams), np.float32)
    for name in sorted(set(names)):
        own = np.repeat(np.array([n == name for n in names]), np.diff(bounds))
        if name in models:
            out[own] = log_probabilities(models[name], grams[own])
    n = np.diff(bounds)
    return -sums(out, bounds) / np.maximum(n, 1), n


def scored(df: DataFrame, keep: list[str], text: str, language: str, models: dict[str, list[Level]]) -> DataFrame:
    """The columns ``keep``, the text statistics, ``log_perplexity``, ``n_scored`` and ``language_model``."""
    share_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(models)
    counts = [*STATISTICS, "n_scored"]
    schema = T.StructType(
        [T.StructField(c, df.schema[c].dataType) for c in keep]
        + [T.StructField("language_model", T.StringType()), T.StructField("log_perplexity", T.DoubleType())]
        + [T.StructField(c, T.LongType()) for c in counts]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.columns[-1]):
                part = batch.slice(lo, hi - lo)
                *kept, names, column = part.columns
                found = text_statistics(column)
                value, found["n_scored"] = log_perplexity(shared.value, names.to_pylist(), column)
                made = [names, pa.array(value), *[pa.array(found[c].astype(np.int64)) for c in counts]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=schema.names)

    name = F.coalesce(F.col(f"`{language}`").cast("string"), F.lit(NO_LANGUAGE)).alias("language_of_text")
    picked = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    return df.select(*picked, name, F.col(f"`{text}`").cast("string").alias("text_to_score")).mapInArrow(run, schema)


def bands(rows: DataFrame) -> DataFrame:
    """(language_model, lowest, highest) log perplexity per language, from the quartiles of all its texts that pass the base rules."""
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10000))
    found = rows.where(~base_failed()).groupBy("language_model").agg(quartiles.alias("q"))
    reach = (F.col("q")[1] - F.col("q")[0]) * BAND_RANGES
    return found.select("language_model", (F.col("q")[0] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest"))


def base_failed():
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT)


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Scored rows with ``base_failed`` and ``kept``. A language without a band keeps what passes the base rules."""
    slack = F.lit(SHORT_TEXT_SLACK) / F.sqrt(F.greatest(F.col("n_scored"), F.lit(1)))
    inside = F.col("log_perplexity").between(F.col("lowest") - slack, F.col("highest") + slack)
    # A handful of languages, each with one row.
    joined = rows.join(F.broadcast(limits), "language_model", "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))


def quality_verdicts(df: DataFrame, key: str, text: str, language: str) -> DataFrame:
    """Statistics, perplexity and verdict of every row. Null texts have no words and fail."""
    rows = stored(scored(df, [key], text, language, fit_models(df, text, language)), "quality-scores")
    return judged(rows, bands(rows))


def passing(df: DataFrame, text: str, language: str) -> DataFrame:
    """The rows of ``df`` that pass, with all their columns."""
    models = fit_models(df, text, language)
    limits = stored(bands(scored(df, [], text, language, models)), "quality-bands")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    whole = df.select(row, F.col(f"`{text}`").alias("own_text"), F.col(f"`{language}`").alias("own_language"))
    return judged(scored(whole, ["row"], "own_text", "own_language", models), limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_verdicts(docs, "doc_id", "text", "lang").select(
        "doc_id", *STATISTICS, "base_failed", "kept", F.exp("log_perplexity").alias("perplexity"), "language_model"
    )
