"""Log probabilities of whole texts under a language model of the corpus.

Every text is read as subword tokens. A causal self-attention model predicts
the class of each token from the tokens of a window before it. Tokens that
occur together, as those of one language do, share classes. Which word begins
with a token of that class follows from the corpus counts; words without a
count are spelled token by token. Counts, classes and attention weights are all
learned from every training text: tasks learn from their own texts, and the
driver gets only sums whose size depends on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm import attention
from roadwatch.llm.bpe import packed_ids, vocabulary, vocabulary_size, word_vocabulary
from roadwatch.llm.perplexity_rules import sums
from roadwatch.llm.store import share_package, stored
from roadwatch.llm.text import Words, give_back_memory, map_texts, slices, texts_of, words_of

# Most words whose counts every task holds; rarer words get theirs through a join.
SHARED_WORDS = 1 << 17
# Windows that the first guess at the topics is made from; all training texts then refine it.
FIRST_WINDOWS = 4000
TOPIC_ROUNDS = 2
# Tasks learn attention weights apart and average them this many times while they read all windows.
AVERAGES = 4
RATE = 0.01
# Taken off the count of each known word, in favour of words that are spelled.
DISCOUNT = 0.75
TOPICS = 8
# Share of a word's probability that is left independent of the words before it.
GENERAL = 0.02
# Windows scored at a time.
CHUNK = 128
# Tokens that are handled at a time.
SLICE_TOKENS = 1 << 16
# Numbers that are added up at a time.
PIECE = 1 << 14
# Tokens of the runs that are each taken to be of one topic.
RUN_TOKENS = 32


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a fifth of all, by its key. Rows without a key are not."""
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % 5 == 1, F.lit(False))


def gathered(texts: DataFrame, definition: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep``, the text, the packed ids of its subword tokens (tokens) and how many of them each word has (lengths)."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def encode(column: pa.Array) -> list[pa.Array]:
        words = words_of(texts_of(column, lower=True))
        ids, lengths = vocabulary(shared.value).tokens_of(words)
        first = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return [column, packed(ids.astype(token_type(vocabulary(shared.value).size)), first[words.bounds]), packed(lengths, words.bounds)]

    fields = [T.StructField("text", T.StringType()), T.StructField("tokens", T.BinaryType()), T.StructField("lengths", T.BinaryType())]
    return map_texts(texts, list(keep), "text", fields, encode, lambda: vocabulary(shared.value).forget())


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of values[bounds[i]:bounds[i + 1]] for each i."""
    offsets = np.ascontiguousarray(bounds * values.itemsize, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def token_type(size: int) -> type:
    """What ids below ``size`` are stored as. Every pass over the texts reads them, so they are kept short."""
    return np.uint16 if size <= 1 << 16 else np.int32


def unpacked(column: pa.Array, kind: type = np.int32) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of this type that ``packed`` put into a column, and each row's first."""
    rows = packed_ids(column)
    return rows.data.view(kind).astype(np.int64), rows.offsets // np.dtype(kind).itemsize


def in_slices(column: pa.Array, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What ``unpacked`` gives for a few texts at a time."""
    for lo, hi in slices(column, SLICE_TOKENS * np.dtype(kind).itemsize):
        yield unpacked(column.slice(lo, hi - lo), kind)


def summed(tokens: DataFrame, size: int, function: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> np.ndarray | float:
    """The sum of the arrays that ``function`` makes of each task's texts, whose ids are below ``size``; 0 without texts.

    Tasks add them up piece by piece, so the driver gets a single array.
    """
    kind = token_type(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = function(texts for batch in batches for texts in in_slices(batch.column(0), kind))
        pieces = [value[a : a + PIECE].astype(np.float32).tobytes() for a in range(0, len(value), PIECE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names=["piece", "value"])
        give_back_memory()

    made = tokens.mapInArrow(run, "piece int, value binary").rdd.map(lambda row: (row[0], np.frombuffer(row[1], np.float32).astype(np.float64)))
    found = sorted(made.reduceByKey(lambda a, b: a + b).collect(), key=lambda piece: piece[0])
    return np.concatenate([value for _, value in found]) if found else 0.0


def counted_words(texts: DataFrame, size: int) -> DataFrame:
    """(word, opening, n): the hash of each distinct word, its first token (null if it has none), and how often it stands in the gathered texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lo, hi in slices(batch.column(0)):
                text, tokens, lengths = (column.slice(lo, hi - lo) for column in batch.columns)
                hashes, first, n = np.unique(words_of(texts_of(text, lower=True)).hashes, return_index=True, return_counts=True)
                (ids, _), (each, _) = unpacked(tokens, token_type(size)), unpacked(lengths)
                opening = np.append(ids, -1)[np.cumsum(each) - each]
                found.append((hashes, np.where(each > 0, opening, -1)[first], n))
            if found:
                hashes, opening, n = map(np.concatenate, zip(*found, strict=True))
                values, first, code = np.unique(hashes, return_index=True, return_inverse=True)
                n = np.bincount(code, n, len(values)).astype(np.int64)
                opening = pa.array(opening[first].astype(np.int32), mask=opening[first] < 0)
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), opening, pa.array(n)], names=["word", "opening", "n"])

    found = texts.select("text", "tokens", "lengths").mapInArrow(count, "word long, opening int, n long")
    return found.groupBy("word", "opening").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """(word, n) of the most frequent words, ``most`` at most. Words of equal count are all in or all out, so nothing has to be sorted in one place."""
    counts = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    taken = counts["n"][counts["words"].cumsum() <= most]
    return words.select("word", "n").where(F.col("n") >= int(taken.min())) if len(taken) else words.select("word", "n").limit(0)


def runs_of(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The first token of each run of at most RUN_TOKENS tokens of one text."""
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.flatnonzero(place % RUN_TOKENS == 0)


def first_topics(windows: np.ndarray, size: int, rounds: int = 40) -> np.ndarray:
    """How often each token occurs in each topic: a mixture of TOPICS token distributions, fitted to a few windows of token ids."""
    row, at = np.nonzero(windows >= 0)
    token = windows[row, at]
    frequent = np.argsort(-np.bincount(token, minlength=size), kind="stable")[:2048]
    column = np.full(size, -1)
    column[frequent] = np.arange(len(frequent))
    counted = np.zeros((len(windows), len(frequent)), np.float32)
    np.add.at(counted, (row[column[token] >= 0], column[token[column[token] >= 0]]), 1)
    # Start from windows that are least like those chosen before.
    scaled = np.sqrt(counted)
    scaled /= np.maximum(np.sqrt(counted.sum(1, keepdims=True)), 1)
    likeness = np.zeros(len(windows))
    member = np.zeros((len(windows), TOPICS), np.float32)
    for k in range(TOPICS if len(windows) else 0):
        near = scaled @ scaled[np.argmin(likeness)]
        member[:, k] = near**2 + 1e-3
        likeness = np.maximum(likeness, near)
    del scaled
    member /= np.maximum(member.sum(1, keepdims=True), 1e-9)
    overall = (counted.sum(0) + 0.1) / (counted.sum() + 0.1 * len(frequent))
    for _ in range(rounds):
        chance = member.T @ counted + 5 * overall
        chance = np.log(chance / chance.sum(1, keepdims=True))
        member = counted @ chance.T + np.log(member.sum(0) + 1)
        member = np.exp(member - member.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
    return np.stack([np.bincount(token, member[row, k], size) for k in range(TOPICS)], 1)


def token_topics(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each token occurs in each topic, from all texts."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, bounds in in_slices(batch.column(0), token_type(size)):
                first = runs_of(ids, bounds)
                full = first[np.diff(first, append=len(ids)) == RUN_TOKENS][::64]
                yield pa.RecordBatch.from_arrays([pa.array([ids[a : a + RUN_TOKENS].astype(np.int32).tobytes() for a in full], pa.binary())], names=["run"])

    runs = stored(tokens.mapInArrow(some, "run binary"), "runs")
    # Every task would send the driver its lowest hashes; only runs that can be among the lowest of all go there.
    share = 16 * FIRST_WINDOWS / max(runs.count(), 1)
    if share < 1:
        runs = runs.where(F.xxhash64("run") < int(share * 2**64) - 2**63)
    start = runs.orderBy(F.xxhash64("run"), "run").limit(FIRST_WINDOWS).collect()
    by_topic = first_topics(np.array([np.frombuffer(r["run"], np.int32) for r in start], np.int64).reshape(-1, RUN_TOKENS), size)
    for _ in range(TOPIC_ROUNDS):
        overall = (by_topic.sum(1, keepdims=True) + 0.1) / (by_topic.sum() + 0.1 * size)
        chance = by_topic + 5 * overall
        shared = tokens.sparkSession.sparkContext.broadcast((np.log(chance / chance.sum(0)).astype(np.float32), np.log(by_topic.sum(0) + 1)))

        def refine(texts: Iterator[tuple[np.ndarray, np.ndarray]], shared=shared) -> np.ndarray:
            found = np.zeros((TOPICS, size))
            for ids, bounds in texts:
                if len(ids):
                    first = runs_of(ids, bounds)
                    member = np.add.reduceat(shared.value[0][ids], first, 0) + shared.value[1]
                    member = np.exp(member - member.max(1, keepdims=True))
                    member /= member.sum(1, keepdims=True)
                    lengths = np.diff(first, append=len(ids))
                    for k in range(TOPICS):
                        found[k] += np.bincount(ids, np.repeat(member[:, k], lengths), size)
            return found.ravel()

        by_topic = (np.zeros(TOPICS * size) + summed(tokens, size, refine)).reshape(TOPICS, size).T
    return by_topic


def largest(by_topic: np.ndarray) -> np.ndarray:
    """The topic of each token. Tokens that no text holds are in the largest topic."""
    share = by_topic.sum(0) + 1
    return np.argmax(by_topic + 0.1 * share / share.sum(), 1)


def attention_weights(tokens: DataFrame, classes: np.ndarray, counts: np.ndarray, topics: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Attention weights learned in one pass over all windows of all texts, however many there are.

    ``classes`` includes those of a border and of nothing. ``topics``, how often each token occurs in each topic, gives a start.
    """
    size = len(classes) - 2
    context = tokens.sparkSession.sparkContext

    def count_pairs(texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        found = np.zeros(attention.CLASSES**2 + 1)
        for ids, bounds in texts:
            # One border between texts closes one and opens the next.
            ring = classes[np.concatenate([[size], np.insert(ids, bounds[1:], size)])]
            found[:-1] += np.bincount(ring[:-1] * attention.CLASSES + ring[1:], minlength=attention.CLASSES**2)
            found[-1] += (-(-(np.diff(bounds) + 1) // (attention.WINDOW - attention.CONTEXT))).sum()
        return found

    found = np.zeros(attention.CLASSES**2 + 1) + summed(tokens, size, count_pairs)
    p = attention.new_parameters(found[:-1].reshape(attention.CLASSES, -1), counts, size, classes, topics)
    for turn in range(AVERAGES if found[-1] else 0):
        shared = context.broadcast((p, RATE * (1 - turn / AVERAGES)))

        def learn(texts: Iterator[tuple[np.ndarray, np.ndarray]], shared=shared, turn=turn) -> np.ndarray:
            start, rate = shared.value
            trainer = attention.Trainer(start, classes, rate)
            for ids, bounds in texts:
                before, after, _ = attention.cut(ids, bounds, size, slice(turn, None, AVERAGES))
                trainer.learn(before, after)
            # Each row's change counts as often as the task has moved it.
            return np.concatenate([x for k, v in start.items() for x in (((trainer.p[k] - v).T * trainer.steps[k]).T.ravel(), trainer.steps[k])])

        change, at = summed(tokens, size, learn), 0
        for k, v in p.items():
            moved, steps = change[at : at + v.size].reshape(v.shape), change[at + v.size : at + v.size + len(v)]
            p[k] = v + (moved.T / np.maximum(steps, 1)).T.astype(np.float32)
            at += v.size + len(v)
        shared.unpersist()
    return p


def token_classes(token_counts: np.ndarray, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and the log probability of the token within its class.

    The most frequent tokens have classes of their own; the others share a few
    for each topic, in order of frequency. Class 0 is the border of a text.
    """
    order = np.argsort(-token_counts, kind="stable")
    groups = attention.CLASSES // 2 // TOPICS
    own = attention.CLASSES - 1 - groups * TOPICS
    classes = np.empty(len(order), np.int64)
    classes[order[:own]] = np.arange(1, own + 1)[: len(order)]
    for topic in range(TOPICS):
        tokens = order[own:][topics[order[own:]] == topic]
        upto = np.cumsum(token_counts[tokens] + 0.5)
        classes[tokens] = 1 + own + topic * groups + np.minimum((upto / upto[-1:] * groups).astype(np.int64), groups - 1)
    weight = token_counts + 0.5
    return classes, np.log(weight / np.bincount(classes, weight)[classes]).astype(np.float32)


# A word whose count the task does not hold: its hash, the probability that each of its
# counted places adds, and that of its being spelled.
RARE = T.StructType([T.StructField("word", T.LongType()), T.StructField("each", T.DoubleType()), T.StructField("spelled", T.DoubleType())])


class Scorer:
    """What a task needs to score texts."""

    def __init__(self, classes: np.ndarray, within: np.ndarray):
        self.classes, self.within = classes, within
        self.model: attention.Predictor | None = None
        self.words, self.word_counts = np.zeros(0, np.uint64), np.zeros(0)
        self.class_words, self.spelled_chance = np.ones(attention.CLASSES), np.zeros(attention.CLASSES)
        self.total = self.distinct = self.texts = 0

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of a token with this count, smoothed by a half."""
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def learn_openings(self, first_counts: np.ndarray, distinct: np.ndarray) -> None:
        """Take over how many words, and how many distinct ones, begin with each token."""
        words, taken = (np.bincount(self.classes, n, attention.CLASSES) for n in (first_counts, DISCOUNT * distinct))
        self.class_words = np.maximum(words, 1)
        self.spelled_chance = np.log(np.where(words > 0, np.clip(taken / self.class_words, 1e-6, 1), 1))

    def learn_words(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Take over the counts of common words."""
        order = np.argsort(hashes)
        self.words, self.word_counts = hashes[order], counts[order]

    def token_scores(self, words: Words, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word the class of its first token (or -1), the natural log probability of that class, and that of its spelling given the class."""
        first = np.concatenate([[0], np.cumsum(lengths)])
        bounds = first[words.bounds]
        before, after, place = attention.cut(ids, bounds, len(self.classes))
        out = np.zeros(len(ids) + len(bounds) - 1, np.float32)
        for k in range(0, len(before), CHUNK):
            part = place[k : k + CHUNK, attention.CONTEXT :]
            value = self.model.class_log_probabilities(before[k : k + CHUNK], after[k : k + CHUNK])
            out[part[part >= 0]] = value[part >= 0]
        inner = np.ones(len(out), bool)
        inner[bounds[1:] + np.arange(len(bounds) - 1)] = False
        by_class = np.append(out[inner], np.float32(0))
        some = np.diff(first) > 0
        opening = np.where(some, by_class[first[:-1]], 0)
        spelling = sums(by_class[:-1] + self.within[ids], first) - opening
        return np.where(some, np.append(self.classes[ids], 0)[first[:-1]], -1), opening, spelling

    def score(self, column: pa.Array, tokens: pa.Array, lengths: pa.Array) -> list[pa.Array]:
        """n_tokens, n_known, base_score and score as far as shared words go, and what the scores of the other words take besides their counts."""
        words = words_of(texts_of(column, lower=True))
        coded = pa.array(words.hashes).dictionary_encode()
        hashes, codes = coded.dictionary.to_numpy(zero_copy_only=False).astype(np.uint64), coded.indices.to_numpy()
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        shared = (self.words[at] == hashes) if len(self.words) else np.zeros(len(hashes), bool)
        count = np.where(shared, self.word_counts[at] if len(self.words) else 0, 0)
        known, base = shared[codes], np.where(shared, self.base(count), 0)[codes]
        first_class, opening, spelling = self.token_scores(words, unpacked(tokens, token_type(len(self.classes)))[0], unpacked(lengths)[0])
        # Every word counts half a time more, as in the base score, and texts end as often as in the corpus.
        closing = float(self.base(np.array(self.texts)))
        smoothing = 10 ** float(self.base(np.array(0)))
        left = max(0.0, 1 - smoothing * (self.distinct + 1)) * (1 - min(10**closing, 0.5))
        left = np.where(first_class < 0, 0, left)
        each = left * np.exp(opening) / self.class_words[first_class]
        spelled = left * np.exp(opening + self.spelled_chance[first_class] + spelling)
        n = count[codes]
        by_model = each * np.maximum(n - DISCOUNT, 0) + spelled
        likely = np.log10(GENERAL * smoothing * 2 * n + (1 - GENERAL) * by_model + smoothing)
        rare = ~known
        others = [pa.array(words.hashes[rare].astype(np.int64)), pa.array(each[rare]), pa.array(spelled[rare])]
        offsets = np.concatenate([[0], np.cumsum(rare)])[words.bounds].astype(np.int32)
        return [
            pa.array(words.counts + 1),
            pa.array(sums(known, words.bounds) + (self.texts > 0)),
            pa.array(sums(base, words.bounds) + closing),
            pa.array(sums(np.where(known, likely, 0), words.bounds) + closing),
            pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(others, [f.name for f in RARE])),
        ]


def fit(train: DataFrame, size: int) -> tuple[Scorer, DataFrame]:
    """A scorer learned from all gathered texts of ``train``, and (word, n), the counts of all its words. Tokens are below ``size``."""
    words = stored(counted_words(train, size), "word-counts")
    tokens = train.select("tokens")
    by_topic = token_topics(tokens, size)
    anywhere = np.rint(by_topic.sum(1))
    scorer = Scorer(*token_classes(anywhere, largest(by_topic)))
    classes = np.concatenate([scorer.classes, [attention.BORDER, attention.NOTHING]])
    weights = attention_weights(tokens, classes, np.bincount(scorer.classes, anywhere, attention.CLASSES), by_topic)
    scorer.model = attention.Predictor(weights, classes)

    scorer.texts = train.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scorer.total, scorer.distinct = totals[0] + scorer.texts, totals[1] + (scorer.texts > 0)
    openings = words.where("opening is not null").groupBy("opening").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    scorer.learn_openings(*(np.bincount(openings["opening"], openings[c], size) for c in ("n", "words")))
    common = frequent_words(words, SHARED_WORDS).toPandas()
    scorer.learn_words(common["word"].to_numpy(np.int64).astype(np.uint64), common["n"].to_numpy(float))
    return scorer, words.select("word", "n")


def part_scores(texts: DataFrame, scorer: Scorer) -> DataFrame:
    """(key, held_out, row) of each gathered text and what ``Scorer.score`` makes of it."""
    shared = texts.sparkSession.sparkContext.broadcast(scorer)
    kept = texts.select("key", "held_out", "row", "text", "tokens", "lengths")
    schema = T.StructType(
        [
            *kept.schema.fields[:3],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()),
            T.StructField("base_part", T.DoubleType()),
            T.StructField("score_part", T.DoubleType()),
            T.StructField("rare", T.ArrayType(RARE)),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(3)):
                columns = batch.slice(lo, hi - lo).columns
                yield pa.RecordBatch.from_arrays([*columns[:3], *shared.value.score(*columns[3:])], names=schema.names)

    return kept.mapInArrow(run, schema)


def text_scores(df: DataFrame, key: str, text: str, tokenizer_path: str) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Scores are log10 probabilities of the whole text, its end included. The
    base score takes words on their own. The score is that of an even mixture of
    the base and the language model, so no text falls far below its base. Null and empty texts consist of their
    end. Repeated rows are scored each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rows = df.select(F.col(f"`{key}`").alias("key"), held_out(key).alias("held_out"), F.monotonically_increasing_id().alias("row"), F.col(f"`{text}`").alias("text"))
    texts = stored(gathered(rows, definition, ("key", "held_out", "row")), "gathered", "zstd")
    scorer, word_counts = fit(texts.where(~F.col("held_out")), vocabulary_size(definition))
    rows = stored(part_scores(texts, scorer), "shared-scores")
    joined = rows.select("row", F.inline("rare")).join(word_counts, "word", "left")
    n, smoothing = F.coalesce("n", F.lit(0)), 0.5 / (scorer.total + 0.5 * (scorer.distinct + 1))
    by_model = F.col("each") * F.greatest(n - DISCOUNT, F.lit(0.0)) + F.col("spelled")
    rest = joined.groupBy("row").agg(
        F.sum(F.log10(smoothing * (2 * n + 1))).alias("base_rest"),
        F.sum(F.log10(GENERAL * smoothing * 2 * n + (1 - GENERAL) * by_model + smoothing)).alias("score_rest"),
        F.count("n").alias("known"),
    )
    whole = rows.join(rest, "row", "left").select(
        "key",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(scorer.total).cast("long").alias("train_tokens"),
        (F.col("base_part") + F.coalesce("base_rest", F.lit(0.0))).alias("base_score"),
        (F.col("score_part") + F.coalesce("score_rest", F.lit(0.0))).alias("score"),
    )
    base, score = F.col("base_score"), F.col("score")
    both = F.greatest(base, score) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(base - score))) / 2)
    return whole.select("key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", both.alias("score"))


def document_scores(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Log probabilities of all documents under a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return text_scores(docs, "doc_id", "text", tokenizer_path or word_vocabulary()).withColumnRenamed("key", "doc_id")
