"""Operators on single texts against plain versions, on small rows with odd ones among them."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import ODD_TEXTS
from tokenizers import Tokenizer

from roadwatch.llm import attention, bpe, licenses, model_scores, perplexity_rules, personal_data, tagger

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_tokens_match_the_library(documents, vocabulary_file):
    texts = [*ODD_TEXTS, "It's CC-BY, we'll see <|endoftext|> 12 ++--"]
    coded = bpe.encoded(documents(texts), ["doc_id"], "text", vocabulary_file)
    got = {r["doc_id"]: r for r in bpe.decoded(coded, ["doc_id", "n_tokens", "ids"], "ids", vocabulary_file).collect()}
    library = Tokenizer.from_file(vocabulary_file)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == ids and got[k]["n_tokens"] == len(ids)
        assert got[k]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_joined_words_have_the_same_tokens(vocabulary_file):
    """Encoding many words in one go gives the library's ids, whatever characters they hold."""
    rng = random.Random(12)
    letters = ["abcdefghij", "the'sll're've", "09 \n", "ÀÉßéü×÷", "-=<|>&", "的e\u0301\x01\x02\x7f\x85\xa0", "ąЖŸ"]
    texts = [*ODD_TEXTS, "a<|endoftext|>b", "x" * 5000]
    texts += ["".join(rng.choice(rng.choice(letters)) for _ in range(200)) for _ in range(300)]
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    words = bpe.words_of(bpe.texts_of(pa.array(texts)))
    ids, lengths = vocabulary.tokens_of(words)
    data = words.texts.data.tobytes()
    for k, found in enumerate(np.split(ids, np.cumsum(lengths)[:-1])):
        word = data[words.starts[k] : words.ends[k]].decode()
        assert found.tolist() == vocabulary.tokenizer.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("leaf", [1, 3, 16, 50])
def test_tree_encoding_of_runs(vocabulary_file, leaf):
    with open(vocabulary_file, encoding="utf-8") as file:
        model = bpe.Vocabulary(file.read()).tokenizer.model
    tokenize = lambda part: [(t.id, t.offsets[1] - t.offsets[0]) for t in model.tokenize(part)]
    rng = random.Random(leaf)
    for _ in range(200):
        text = "".join(rng.choice(rng.choice(["ab", "theringandofti", "=-", "xyzqj"])) for _ in range(rng.randint(1, 300)))
        assert bpe.tokenize_run(tokenize, text, leaf) == tokenize(text)


@pytest.mark.parametrize("letters", ["éàüñôß", "的一是不了人我在有他这中大来上国", "aéthe的ingü是"])
def test_long_runs_beyond_ascii(vocabulary_file, letters):
    with open(vocabulary_file, encoding="utf-8") as file:
        words = bpe.Vocabulary(file.read())
    rng = random.Random(7)
    for size in (2049, 5000, 9001):
        text = "".join(rng.choice(letters) for _ in range(size))
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode_long(text), "<u4").tolist() == ids


def test_text_statistics():
    texts = [*ODD_TEXTS, "a b c d e f g h a b c d e f g h tail # $", "x\n\nx\n \nx"]
    got = perplexity_rules.text_statistics(pa.array(texts))
    for k, text in enumerate(t or "" for t in texts):
        words, seen, repeats, cover = WORDS.findall(text), set(), 0, set()
        for line in text.split("\n"):
            if WORDS.search(line):
                repeats += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        for i, window in enumerate(windows):
            cover.update(range(i, i + 8) if counts[window] > 1 else ())
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(cover)]
        assert [int(got[c][k]) for c in perplexity_rules.STATISTICS] == expected


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(0)
    grams, counts = np.unique(rng.integers(0, 5, 4000) * 0 + (rng.integers(0, 5, (4000, 4)) << [18, 12, 6, 0]).sum(1), return_counts=True)
    levels = perplexity_rules.kneser_ney(grams, counts)
    for context in {int(g) >> 6 for g in grams[:50]} | {(9 << 12) + 70}:
        every = ((context << 6) + np.arange(64)).astype(np.uint32)
        assert np.exp(perplexity_rules.log_probabilities(levels, every)).sum() == pytest.approx(1, abs=1e-3)


def test_quality_verdicts(documents):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["river", "stone", "walks", "under", "light"]) + rng.choice("aeiou") for _ in range(60)) for _ in range(60)]
    junk = "".join(chr(33 + k % 90) + " " for k in range(400))
    table = documents([*good, junk, *ODD_TEXTS])
    kept = {r["doc_id"] for r in perplexity_rules.passing(table, "text", "lang").collect()}
    assert set(range(60)) <= kept and 60 not in kept and not kept & {61, 62, 63, 64}
    assert perplexity_rules.passing(table, "text", "lang").columns == table.columns
    assert perplexity_rules.passing(table.limit(0), "text", "lang").count() == 0


def test_quality_rejects_symbol_junk(documents):
    """Prose with made-up symbol junk on some of its words fails; nearly all plain prose passes."""
    rng = random.Random(8)
    words = [a + b + c for a in ("ri", "sto", "wal", "un", "li") for b in ("ver", "ne", "ks", "der", "ght") for c in "aeiou"]
    prose = [[rng.choice(words) for _ in range(400)] for _ in range(220)]
    texts = [" ".join(w + "&&&" if k >= 200 and i % 7 == 0 else w for i, w in enumerate(text)) for k, text in enumerate(prose)]
    kept = {r["doc_id"] for r in perplexity_rules.passing(documents(texts), "text", "lang").collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 220))


def test_license_places(documents):
    # License lines made up for the test.
    texts = [*ODD_TEXTS, "Licensed under CC BY-NC 4.0. All rights reserved.", "The GNU General Public License, version 3", "cc bypass general public licenses"]
    rows = {r["doc_id"]: r["places"] for r in licenses.license_places(documents(texts), ["doc_id"], "text").collect()}
    n = len(ODD_TEXTS)
    assert [(p["label"], p["first_word"]) for p in rows[n] if p["base"]] == [("cc-by", 2), ("reserved", 7)]
    assert "cc-by-nc-4.0" in {p["label"] for p in rows[n]}
    assert "gpl-3.0" in {p["label"] for p in rows[n + 1]}
    assert not any(rows[k] for k in [*range(n), n + 2])


# Personal data made up for the tests.
PRIVATE = ["write to ann.b+c@mail.example.org.", "from 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111 here", "call +1 (555) 010-9999 now", "ünlich 4111111111111111"]


def test_rules_match_their_patterns():
    """Base matches against plain patterns, on random texts made of the characters that matter."""
    plain = {
        "email": rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": rb"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(10)
    for _ in range(3000):
        text = "".join(rng.choice("aB@@..-_1122 +") for _ in range(rng.randint(1, 40))).encode()
        for kind, pattern in plain.items():
            assert list(personal_data.matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)]


def test_long_runs_take_linear_time():
    texts = ["1" * 1_000_000, "a@" + "b" * 1_000_000, "0" * 9000 + ".1.1.1", "7.7.7.7 " * 50_000]
    column = pa.array(texts)
    began = time.time()
    found = personal_data.rule_spans(personal_data.texts_of(column))
    assert len(found) == 50_001 and time.time() - began < 20


def test_personal_spans_and_masks(documents):
    table = documents([*PRIVATE, *ODD_TEXTS])
    model = tagger.new_parameters(personal_data.OUTSIDE + 1, len(personal_data.KINDS) + 1)
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["by_rule"]] for r in personal_data.personal_spans(table, ["doc_id"], "text", model).collect()}
    assert [rows[k] for k in range(5)] == [[("email", 9, 33)], [("ip", 19, 28)], [("card", 5, 24)], [("phone", 5, 22)], [("card", 7, 23)]]
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(table, "text", model).collect()}
    assert masked[2] == "card [CARD] here" and masked[5] is None and masked[6] == "" and masked[13] == ODD_TEXTS[8]


def test_tagger_learns_spans(documents):
    rng = random.Random(3)
    texts = [f"text {rng.choice('abc')} to u{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com and {rng.randint(1, 99)} more" for _ in range(300)]
    model = personal_data.fit(documents(texts[:200]), "text")
    codes, tags = personal_data.training_rows(pa.array(texts[200:]))
    assert (tagger.decode(model, codes) == tags).mean() > 0.97


def test_model_scores(documents, vocabulary_file):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *[" ".join(rng.choice(["the", "and", "of", f"w{rng.randint(1, 50)}"]) for _ in range(80)) for _ in range(60)]]
    rows = model_scores.text_scores(documents(texts), "doc_id", "text", vocabulary_file).collect()
    counts = Counter()
    for r in rows:
        if not r["held_out"]:
            counts.update([*WORDS.findall(lowered(texts[r["key"]])), None])
    total = sum(counts.values())
    for r in rows:
        words = [*WORDS.findall(lowered(texts[r["key"]])), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base) and base + len(words) * np.log10(0.5) < r["score"] < 0


def test_model_scores_use_what_came_before(documents, vocabulary_file):
    """Texts in one of two made-up languages: held-out ones are likelier under the model than word by word."""
    rng = np.random.default_rng(11)
    languages = [[f"{a}{b}" for a in first for b in ("an", "or", "il", "ut", "es", "om")] for first in (["b", "d", "g", "k", "l"], ["m", "p", "r", "s", "t"])]
    texts = [" ".join(rng.choice(languages[k % 2], 120)) for k in range(300)]
    rows = [r for r in model_scores.text_scores(documents(texts), "doc_id", "text", vocabulary_file).collect() if r["held_out"]]
    assert len(rows) > 30
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows) + 0.05 * sum(r["n_tokens"] for r in rows)


def test_model_scores_count_rare_words(documents, vocabulary_file, monkeypatch):
    """How many word counts every task holds does not change a score."""
    rng = random.Random(6)
    table = documents([*ODD_TEXTS, *[" ".join(f"w{int(rng.paretovariate(0.6)) % 999}" for _ in range(60)) for _ in range(60)]])
    scores = []
    for shared in (0, 20, 1 << 17):
        monkeypatch.setattr(model_scores, "SHARED_WORDS", shared)
        scores.append({r["key"]: r["score"] for r in model_scores.text_scores(table, "doc_id", "text", vocabulary_file).collect()})
    assert scores[0] == pytest.approx(scores[2]) and scores[1] == pytest.approx(scores[2])


def test_frequent_words_are_not_sorted_on_the_driver(spark):
    """Each task would send as many words as are wanted of all tasks together."""
    words = spark.range(0, 100, 1, 20).select(F.col("id").alias("word"), F.greatest(F.lit(3), F.col("id") - 80).alias("n"))
    for most, least in ((100, 0), (99, 84), (10, 90), (0, 100)):
        found = model_scores.frequent_words(words, most)
        assert sorted(r["word"] for r in found.collect()) == list(range(least, 100))
        assert "TakeOrdered" not in found._jdf.queryExecution().toString()


def test_summed_sends_the_driver_one_array(spark):
    """However many tasks there are, their arrays are added up before the driver gets them."""
    tokens = spark.range(0, 40, 1, 40).select(F.lit(b"\x01\x00").alias("tokens"))
    found = model_scores.summed(tokens, 9, lambda texts: sum(len(ids) for ids, _ in texts) * np.arange(40_000.0))
    assert (found == 40 * np.arange(40_000.0)).all()


def test_class_chances_add_up_to_one():
    """The chances of all classes after the same tokens."""
    rng = np.random.default_rng(2)
    classes = np.append(np.arange(640) % 64, [0, 64])
    weights = attention.new_parameters(rng.random((64, 64)), np.ones(64), 640, classes)
    weights["out"] *= 20
    model, before = attention.Predictor(weights, classes), rng.integers(0, 640, (3, attention.WINDOW))
    chances = [np.exp(model.class_log_probabilities(before, np.full_like(before, c))) for c in range(64)]
    assert np.sum(chances, 0) == pytest.approx(np.ones((3, attention.WINDOW - attention.CONTEXT)), abs=1e-5)


def test_attention_learns_in_one_pass_at_any_size(documents, vocabulary_file, monkeypatch):
    """Small and larger tables are read equally often."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    classes = np.append(np.arange(bpe.vocabulary(definition).size) % 63 + 1, [0, 64])
    passes, summed = [], model_scores.summed
    monkeypatch.setattr(model_scores, "summed", lambda *a: passes.append(1) or summed(*a))
    for n in (3, 40_000):
        tokens = model_scores.gathered(documents(["a river"] * n).select("text"), definition).select("tokens")
        model_scores.attention_weights(tokens, classes, np.ones(64))
    assert len(passes) == 2 * (1 + model_scores.AVERAGES)


def test_attention_weights_use_all_windows(documents, vocabulary_file, monkeypatch):
    """Every window of every text is stepped through, however many there are."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    size = bpe.vocabulary(definition).size
    classes = np.append(np.arange(size) % 63 + 1, [0, 64])
    texts = ["the river " * 9000, *["a stone"] * 9000]
    tokens = model_scores.gathered(documents(texts).select("text"), definition).select("tokens").where("tokens is not null")
    seen = []
    summed = model_scores.summed
    monkeypatch.setattr(model_scores, "summed", lambda *a: seen.append(summed(*a)) or seen[-1])
    model_scores.attention_weights(tokens, classes, np.ones(64))
    assert seen[0][-1] == 9750 + 1 and len(seen) == 1 + model_scores.AVERAGES
    # The last numbers are how often each token's vector moved: in every part, for tokens of every text.
    ids = [bpe.vocabulary(definition).tokenizer.encode(w).ids[0] for w in ("river", "stone")]
    assert all(found[-(size + 2) :][ids].min() > 0 for found in seen[1:])
