"""License and rights statements found by ordered signature rules.

A rule is a regular expression over a passage's words, joined by single spaces.
It is tried only where one of its keywords stands. Rules come in order of
priority. A detection inside the words of one with higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import Texts, map_texts, range_hashes, runs, texts_of

# Phrases whose every place is reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Words read on each side of a keyword.
REACH = 24

# Names of licenses with versions: label, names, versions ("" stands for no version).
VERSIONED = [
    ("gpl", "gnu general public license|gnu gpl|gpl", "1 0|2 0|3 0|1|2|3|"),
    ("lgpl", "gnu lesser general public license|gnu library general public license|gnu lgpl|lgpl", "2 0|2 1|3 0|2|3|"),
    ("agpl", "gnu affero general public license|affero general public license|gnu agpl|agpl", "1 0|3 0|3|"),
    ("gfdl", "gnu free documentation license|gfdl", "1 1|1 2|1 3|"),
    ("apache", "apache software license|apache license|apache", "1 0|1 1|2 0|2"),
    ("mpl", "mozilla public license|mpl", "1 0|1 1|2 0|"),
    ("epl", "eclipse public license|epl", "1 0|2 0|"),
    ("eupl", "european union public licence|european union public license|eupl", "1 0|1 1|1 2|"),
    ("cddl", "common development and distribution license|cddl", "1 0|1 1|"),
    ("artistic", "artistic license", "1 0|2 0|"),
    ("ofl", "sil open font license|open font license", "1 0|1 1|"),
    ("afl", "academic free license", "2 0|2 1|3 0|"),
    ("osl", "open software license", "1 0|2 0|2 1|3 0|"),
    ("lppl", "latex project public license|lppl", "1 0|1 1|1 2|1 3|"),
    ("zpl", "zope public license", "1 1|2 0|2 1|"),
    ("php", "php license", "3 0|3 01|"),
]
# Licenses without versions: label, expression.
NAMED = [
    ("mit", r"mit license|permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-2-clause", r"(simplified|2 clause|two clause) bsd license|bsd 2 clause"),
    ("bsd-3-clause", r"(new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause"),
    ("bsd-4-clause", r"(original|old|4 clause|four clause) bsd license|bsd 4 clause"),
    ("bsd", r"bsd license|redistribution and use in source and binary forms"),
    ("isc", r"isc license"),
    ("zlib", r"zlib license"),
    ("boost-1.0", r"boost software license( version)?( 1 0)?"),
    ("unlicense", r"the unlicense|free and unencumbered software released into the public domain"),
    ("wtfpl", r"do what the fuck you want to public license|wtfpl"),
    ("cc0-1.0", r"cc0( 1 0)?( universal)?|creative commons zero"),
    ("public-domain", r"(released|dedicated|placed) (in|into|to) the public domain|public domain dedication"),
    ("odbl-1.0", r"open database license|odbl"),
    ("odc-by-1.0", r"open data commons attribution license|odc by"),
    ("pddl-1.0", r"public domain dedication and license|pddl"),
    ("ogl-uk", r"open government licen[cs]e"),
    ("proprietary", r"proprietary and confidential|unauthorized copying of this file"),
    ("copyright", r"copyright( c)?( \d{4})+"),
    ("licensed", r"licensed under( the)?( terms of)?( the)?"),
]
CC_TERMS = {"by": "attribution", "sa": "sharealike|share alike", "nc": "noncommercial|non commercial", "nd": "noderivatives|noderivs|no derivatives"}
CC_KINDS = ["by nc sa", "by nc nd", "by sa", "by nd", "by nc", "by"]
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0", ""]

# Certainty of a detection: with a version, by name only, a mere hint.
CERTAIN, LIKELY, HINT = 1.0, 0.8, 0.4


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    keywords: frozenset[str]
    certainty: float


def _first_words(expression: str) -> frozenset[str]:
    """One word that every match holds, for each alternative at the top level."""
    plain = re.sub(r"\([^()]*\)\??", " ", expression)
    return frozenset(max(re.findall(r"[a-z0-9]+", re.sub(r"licen\[cs\]e|\\d\{4\}", " ", part)), key=len) for part in plain.split("|"))


def _rule(label: str, expression: str, certainty: float, names: str | None = None) -> Rule:
    return Rule(label, re.compile(rf"(?<!\S)(?:{expression})(?!\S)"), _first_words(names or expression), certainty)


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, the most specific first."""
    out = []
    for version in CC_VERSIONS:
        for kind in CC_KINDS:
            tail = f" {version}" if version else ""
            label = "-".join(["cc", *kind.split(), *([version.replace(" ", ".")] if version else [])])
            long = " ".join(f"(?:{CC_TERMS[t]})" for t in kind.split())
            certainty = CERTAIN if version else LIKELY
            out.append(_rule(label, rf"cc {kind}{tail}", certainty, "cc"))
            out.append(_rule(label, rf"(?:creative commons )?{long}(?: \d 0)?(?: international| unported| generic)? licen[cs]e" if not version else rf"creative commons {long}{tail}", certainty, "attribution"))
            out.append(_rule(label, rf"creativecommons org licenses {kind}{tail}", certainty, "creativecommons"))
    for label, names, versions in VERSIONED:
        for version in versions.split("|"):
            for name in names.split("|"):
                if version:
                    own = f"{label}-{version.replace(' ', '.')}" + ("" if " " in version else ".0")
                    out.append(_rule(own, rf"{name}(?: version| v)? {version}(?: or later| only)?", CERTAIN, name))
                    out.append(_rule(own, rf"{name} v{version}(?: or later| only)?", CERTAIN, name))
                else:
                    out.append(_rule(label, name, LIKELY))
    out += [_rule(label, expression, HINT if label in ("copyright", "licensed") else LIKELY) for label, expression in NAMED]
    return sorted(out, key=lambda r: -r.certainty)


def letter_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of runs of letters, digits and non-ASCII characters, and each text's first."""
    data = texts.data
    starts, ends = runs(((data - np.uint8(48)) < 10) | ((data - np.uint8(97)) < 26) | (data >= 128), texts.offsets)
    return starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, texts.offsets)


@lru_cache(maxsize=4096)
def hash_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(range_hashes(data, np.array([0]), np.array([len(data)]))[0])


@lru_cache(maxsize=1)
def keyword_filter() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all keywords, and a small table that rules out most other words."""
    hashes = np.sort(np.array([hash_of(w) for w in {w for r in rules() for w in r.keywords}], np.uint64))
    table = np.zeros(1 << 16, bool)
    table[hashes & np.uint64(0xFFFF)] = True
    return hashes, table


def detections(words: list[str], first: int) -> Iterator[tuple[str, int, int, float]]:
    """(label, first word, last word, certainty) in one passage whose first word has number ``first``."""
    text, present = " ".join(words), set(words)
    numbers = np.cumsum([0] + [len(w) + 1 for w in words])
    taken: list[tuple[int, int]] = []
    for rule in rules():
        if rule.keywords.isdisjoint(present):
            continue
        for match in rule.pattern.finditer(text):
            a, b = int(np.searchsorted(numbers, match.start())), int(np.searchsorted(numbers, match.end())) - 1
            if not any(c <= a and b <= d for c, d in taken):
                taken.append((a, b))
                yield rule.label, first + a, first + b, rule.certainty


def base_places(hashes: np.ndarray, room: np.ndarray) -> Iterator[tuple[str, int, np.ndarray]]:
    """Label, length and word numbers of each base phrase; ``room`` is the end of each word's text."""
    for phrase, label in BASE_PHRASES.items():
        words = [np.uint64(hash_of(w)) for w in phrase.split()]
        at = np.flatnonzero(hashes == words[0])
        at = at[at + len(words) <= room[at]]
        for k, word in enumerate(words[1:], 1):
            at = at[hashes[at + k] == word]
        yield label, len(words), at


PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base", pa.bool_()), ("certainty", pa.float64())])
PLACE_FIELD = "array<struct<label:string,first_word:bigint,last_word:bigint,base:boolean,certainty:double>>"


def scan(column: pa.Array) -> list[pa.Array]:
    texts = texts_of(column, lower=True)
    starts, ends, hashes, bounds = letter_words(texts)
    room = np.repeat(bounds[1:], np.diff(bounds))
    found: list[list[dict]] = [[] for _ in range(len(texts))]

    def add(label: str, a: int, b: int, base: bool, certainty: float) -> None:
        text = int(np.searchsorted(bounds, a, "right")) - 1
        found[text].append({"label": label, "first_word": a - int(bounds[text]), "last_word": b - int(bounds[text]), "base": base, "certainty": certainty})

    for label, size, places in base_places(hashes, room):
        for a in places.tolist():
            add(label, a, a + size - 1, True, LIKELY)
    keywords, table = keyword_filter()
    near = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
    near = near[np.isin(hashes[near], keywords)]
    data = texts.data.tobytes()
    at = 0
    while at < len(near):  # keywords whose surroundings touch form one passage
        last = at
        while last + 1 < len(near) and near[last + 1] - near[last] <= 2 * REACH and near[last + 1] < room[near[at]]:
            last += 1
        text = int(np.searchsorted(bounds, near[at], "right")) - 1
        a, b = max(int(near[at]) - REACH, int(bounds[text])), min(int(near[last]) + REACH + 1, int(bounds[text + 1]))
        words = [data[s:e].decode(errors="replace") for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
        for label, first_word, last_word, certainty in detections(words, a):
            add(label, first_word, last_word, False, certainty)
        at = last + 1
    return [pa.array(np.diff(bounds)), pa.array(found, pa.list_(PLACE))]


def license_places(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The columns ``keep``, ``n_words`` and ``places``: label, word range, certainty, and whether a base phrase stands there.

    Words are numbered from 0 in each text. Null and empty texts have none.
    """
    fields = [T.StructField("n_words", T.LongType()), *T.StructType.fromDDL(f"places {PLACE_FIELD}").fields]
    return map_texts(df, keep, text, fields, scan)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases.

    The score is the certainty of the surest detection, 0 without any.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = F.filter("places", lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["first_word"])
    return license_places(docs, ["doc_id"], "text").select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["certainty"])), F.lit(0.0)).alias("score"),
    )
