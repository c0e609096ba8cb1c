"""Finding and masking personal data: rules, and a character tagger for what the rules miss.

Every kind of personal data here holds an at sign or a digit. So the tagger
decodes only the surroundings of those characters, which loses nothing. It
reads overlapping windows; each character takes its tag from the window in which
it stands furthest from the border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm import tagger
from roadwatch.llm.perplexity_rules import CLASSES
from roadwatch.llm.text import Texts, map_texts, runs, texts_of

KINDS = ["email", "ip", "card", "phone"]
# Nothing is given back after a mismatch, so each pattern runs through a long text once.
PATTERNS = {
    "ip": re.compile(rb"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(rb"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]"),
}
MAILBOX = re.compile(rb"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(rb"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
MASKS = {kind: f"[{kind.upper()}]".encode() for kind in KINDS}

# Characters of a window, and those at each inner border that another window decides.
WINDOW = 96
OVERLAP = 24
OUTSIDE = 64  # code of the places beyond a text
# Windows that the tagger is fitted on at most; the sample is the same on every run.
TRAINING_WINDOWS = 6000


def passes_luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def valid(kind: str, found: bytes, checksum: bool = True) -> bool:
    digits = re.sub(rb"[^0-9]", b"", found)
    if kind == "ip":
        return all(len(part.lstrip(b"0")) <= 3 and int(part.lstrip(b"0") or b"0") <= 255 for part in found.split(b"."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and (not checksum or passes_luhn(digits))
    return kind == "email" or 8 <= len(digits) <= 15


def places(texts: Texts, allowed: bytes, needed: bytes) -> Iterator[tuple[int, int]]:
    """Runs of the allowed bytes that hold a needed one. No match of such characters reaches beyond its run."""
    table = np.zeros((2, 256), bool)
    table[0, list(allowed)], table[1, list(needed)] = True, True
    starts, ends = runs(table[0][texts.data], texts.offsets)
    upto = np.concatenate([[0], np.cumsum(table[1][texts.data])])
    holds = upto[ends] > upto[starts]
    return zip(starts[holds].tolist(), ends[holds].tolist(), strict=True)


DIGITS = b"0123456789"
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


def matches(kind: str, text: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost ranges of a kind's shape that don't overlap."""
    if kind != "email":
        yield from (match.span() for match in PATTERNS[kind].finditer(text))
        return
    # An address is looked for around each at sign; before it stand the mailbox characters since the last one.
    free, at = 0, text.find(b"@")
    while at >= 0:
        mailbox = MAILBOX.match(text[free:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if mailbox else None
        if domain:
            yield at - mailbox, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find(b"@", free)


def rule_spans(texts: Texts, checksum: bool = True) -> list[tuple[int, int, int]]:
    """(start, end, kind number) byte ranges of all valid matches, per kind leftmost and not overlapping."""
    data, out = texts.data.tobytes(), []
    for kinds, allowed, needed in ((["email"], DIGITS + LETTERS + b"._%+-@", b"@"), (["ip", "card", "phone"], DIGITS + b" .()+-", DIGITS)):
        for a, b in places(texts, allowed, needed):
            for kind in kinds:
                for start, end in matches(kind, data[a:b]):
                    if valid(kind, data[a + start : a + end], checksum):
                        out.append((a + start, a + end, KINDS.index(kind)))
    return sorted(out)


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and byte positions of the windows around all at signs and digits.

    Both are (window, place); a position beyond the text is -1.
    """
    anchors = np.flatnonzero(((texts.data - np.uint8(48)) < 10) | (texts.data == 64))
    if not len(anchors):
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    text = np.searchsorted(texts.offsets, anchors, "right") - 1
    step = WINDOW - 2 * OVERLAP
    number = (anchors - texts.offsets[text]) // step
    # Each text is cut into steps; a window surrounds one step, and is needed if it may hold part of a span.
    wanted = np.unique(np.concatenate([(text << 40) + np.maximum(number + k, 0) for k in (-1, 0, 1)]))
    text, number = wanted >> 40, wanted & ((1 << 40) - 1)
    at = (texts.offsets[text] + number * step - OVERLAP)[:, None] + np.arange(WINDOW)
    inside = (at >= texts.offsets[text][:, None]) & (at < texts.offsets[text + 1][:, None])
    at = np.where(inside, at, -1)
    return np.where(inside, CLASSES[texts.data[np.maximum(at, 0)]], OUTSIDE).astype(np.int64), at


def training_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags (0: none) as the rules label them by shape; a checksum can't be learned."""
    texts = texts_of(column)
    codes, at = windows(texts)
    tags = np.zeros(len(texts.data) + 1, np.int64)
    for start, end, kind in rule_spans(texts, checksum=False):
        tags[start:end] = kind + 1
    return codes, tags[at]


def fit(df: DataFrame, text: str, most: int = TRAINING_WINDOWS) -> dict[str, np.ndarray]:
    """A tagger fitted to at most ``most`` labelled windows, those with the smallest hashes.

    Windows with a span and windows without one make up half of the sample each.
    In half of the phone numbers the plus sign and country code are cut, so that
    the tagger learns the shape that the rules miss.
    """

    def sample(column: pa.Array) -> list[pa.Array]:
        codes, tags = training_rows(column)
        rows = np.concatenate([codes, tags], 1).astype(np.uint8)
        return [pa.array([[r.tobytes() for r in rows]] + [[]] * (len(column) - 1), pa.list_(pa.binary()))]

    found = map_texts(df, [], text, [T.StructField("rows", T.ArrayType(T.BinaryType()))], sample)
    tagged = F.substring("row", WINDOW + 1, WINDOW) != F.lit(bytes(WINDOW))
    found = found.select(F.explode("rows").alias("row")).select("row", F.xxhash64("row").alias("order"), tagged.alias("tagged"))
    # Half of all hashes have the highest level, a quarter the next. The first levels
    # that hold enough windows have about twice as many different ones at most.
    found = found.withColumn("level", F.floor(F.log2(F.shiftrightunsigned("order", 1) + 1)).cast("int"))
    counts = found.groupBy("tagged", "level").count().orderBy("level").collect()
    rows, upto = [], {}
    for kind in (True, False):
        levels = [(r["level"], r["count"]) for r in counts if r["tagged"] == kind]
        held = np.cumsum([n for _, n in levels])
        upto[kind] = levels[min(int(np.searchsorted(held, most // 2)), len(levels) - 1)][0] if levels else -1
    near = found.where(F.col("level") <= F.when(F.col("tagged"), upto[True]).otherwise(upto[False])).dropDuplicates(["row"]).collect()
    for kind in (True, False):
        chosen = sorted((r["level"], r["order"], bytes(r["row"])) for r in near if r["tagged"] == kind)[: most // 2]
        rows += [np.frombuffer(row, np.uint8) for _, _, row in chosen]
    table = np.array(rows, np.int64).reshape(-1, 2 * WINDOW)
    codes, tags = table[:, :WINDOW].copy(), table[:, WINDOW:].copy()
    plus, digit, space = CLASSES[43], CLASSES[48], CLASSES[32]
    for k in range(0, len(codes), 2):
        for at in np.flatnonzero((codes[k, :-2] == plus) & (tags[k, :-2] == KINDS.index("phone") + 1)):
            gap = at + 1 + int(np.argmax(codes[k, at + 1 :] != digit))
            if gap + 1 < WINDOW and codes[k, gap] == space:
                codes[k, at : gap + 1], tags[k, at : gap + 1] = space, 0
    return tagger.train(codes, tags, OUTSIDE + 1, len(KINDS) + 1)


def tagged_spans(model: dict[str, np.ndarray], texts: Texts) -> list[tuple[int, int, int]]:
    """Byte ranges that the tagger finds, reconciled over all windows and checked like the rules' matches."""
    codes, at = windows(texts)
    tags = np.zeros(len(texts.data) + 1, np.int8)
    inner = slice(OVERLAP, WINDOW - OVERLAP)
    for k in range(0, len(codes), 2048):
        decoded = tagger.decode(model, codes[k : k + 2048])[:, inner]
        place = at[k : k + 2048, inner]
        tags[place[place >= 0]] = decoded[place >= 0]
    data, out = texts.data.tobytes(), []
    for kind in range(len(KINDS)):
        for start, end in zip(*runs(tags[:-1] == kind + 1, texts.offsets), strict=True):
            found = data[start:end]
            end, start = start + len(found.rstrip(b" .,;:!?")), end - len(found.lstrip(b" .,;:!?"))
            if end > start and plausible(KINDS[kind], data[start:end]):
                out.append((int(start), int(end), kind))
    return sorted(out)


def plausible(kind: str, found: bytes) -> bool:
    """Whether a tagged range is complete: the whole of an address or a number with its checks."""
    shapes = {"email": rb"\S+@\S+\.\S+", "ip": rb"\d+(\.\d+){3}", "card": rb"\d[\d -]+\d", "phone": rb"\+?[(\d][\d ().-]+\d"}
    return bool(re.fullmatch(shapes[kind], found)) and (kind != "phone" or bool(re.search(rb"[ ()-]", found))) and valid(kind, found)


def all_spans(model: dict[str, np.ndarray], texts: Texts) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The rules' spans, and those of the tagger that touch none of them."""
    base = rule_spans(texts)
    covered = np.zeros(len(texts.data) + 1, bool)
    for start, end, _ in base:
        covered[start:end] = True
    return base, [s for s in tagged_spans(model, texts) if not covered[s[0] : s[1]].any()]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
SPAN_FIELD = "array<struct<kind:string,start:bigint,end:bigint,by_rule:boolean>>"


def personal_spans(df: DataFrame, keep: list[str], text: str, model: dict[str, np.ndarray]) -> DataFrame:
    """The columns ``keep`` and ``spans``: kind and code point range, by kind as in KINDS, then by start.

    Null and empty texts have none.
    """

    def find(column: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        base, more = all_spans(model, texts)
        for start, end, kind, by_rule in [(*s, True) for s in base] + [(*s, False) for s in more]:
            text = int(np.searchsorted(texts.offsets, start, "right")) - 1
            first = chars[texts.offsets[text]]
            found[text].append((kind, int(chars[start] - first), int(chars[end] - first), by_rule))
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for k, a, b, r in sorted(row)] for row in found]
        return [pa.array(rows, pa.list_(SPAN))]

    return map_texts(df, keep, text, T.StructType.fromDDL(f"spans {SPAN_FIELD}").fields, find)


def masked(df: DataFrame, text: str, model: dict[str, np.ndarray]) -> DataFrame:
    """``df`` with each span of personal data replaced by its kind in brackets. Null texts stay null."""

    def mask(column: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        data, base_and_more = texts.data.tobytes(), sorted(sum(all_spans(model, texts), []))
        pieces: list[list[bytes]] = [[] for _ in range(len(texts))]
        at = texts.offsets[:-1].tolist()
        for start, end, kind in base_and_more:
            k = int(np.searchsorted(texts.offsets, start, "right")) - 1
            if start >= at[k]:
                pieces[k] += [data[at[k] : start], MASKS[KINDS[kind]]]
            at[k] = max(at[k], end)
        out = [b"".join([*piece, data[a:b]]) for piece, a, b in zip(pieces, at, texts.offsets[1:].tolist(), strict=True)]
        return [pa.array(out, pa.binary(), mask=np.asarray(column.is_null())).cast(pa.string())]

    others = [c for c in df.columns if c != text]
    return map_texts(df, others, text, [T.StructField(text, T.StringType())], mask).select(*[F.col(f"`{c}`") for c in df.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = personal_spans(docs, ["doc_id"], "text", fit(docs, "text"))
    base = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
