"""A small causal self-attention language model over subword tokens, in numpy.

Tokens fall into CLASSES classes. The model gives the probability of the next
token's class; how often the corpus has each token of a class gives the rest.
The logits are those of the last token's class alone (a table), plus a
projection of what masked attention gathers from the tokens of the window. A
token's query, key and value are those of its class plus its own difference, so
rare tokens act like others of their class.
"""

from __future__ import annotations

import numpy as np

CLASSES = 64
KEY = 8
VALUE = 16
WINDOW = 32
CONTEXT = 8  # places of a window that only serve as context
BORDER = 0  # class of a text's border
NOTHING = CLASSES  # class of what fills places beyond a text
BATCH = 128


def cut(tokens: np.ndarray, bounds: np.ndarray, size: int, part: slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts, given as tokens below ``size`` and each text's first token.

    Returns the tokens read and the tokens to predict, both (window, place),
    and for each predicted place its number among all predictions, or -1. Every
    token and every text's closing border is predicted once, with at least
    CONTEXT places before it unless the text starts there. ``size`` stands for
    a border and ``size + 1`` for nothing. ``part`` picks some of the windows.
    """
    lengths = np.diff(bounds) + 1  # predictions of each text
    first = np.concatenate([[0], np.cumsum(lengths)])
    step = WINDOW - CONTEXT
    counts = -(-lengths // step)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text, number = text[part], number[part]
    place = number[:, None] * step - CONTEXT + np.arange(WINDOW)
    inside = (place >= 0) & (place < lengths[text][:, None])
    border, nothing = size, size + 1
    ring = np.concatenate([tokens, [border]])
    before = np.where(place > 0, ring[np.where(inside, bounds[text][:, None] + place - 1, -1)], border)
    last = place == lengths[text][:, None] - 1
    after = np.where(last, border, ring[np.where(inside & ~last, bounds[text][:, None] + place, -1)])
    scored = inside & (np.arange(WINDOW) >= CONTEXT)
    return np.where(inside, before, nothing), after, np.where(scored, first[text][:, None] + place, -1)


def new_parameters(pairs: np.ndarray, counts: np.ndarray, size: int, classes: np.ndarray | None = None, topics: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Start from the classes that follow each class; ``pairs`` counts them, and ``counts`` each class in the whole corpus.

    With ``topics``, how often each token occurs in each of at most VALUE topics, the first
    values of a token are its topics, and they speak for the classes that are frequent there.
    """
    rng = np.random.default_rng(3)
    smoothed = pairs + 5 * (counts + 0.5) / (counts + 0.5).sum()
    out = {
        "last": np.concatenate([np.log(smoothed / smoothed.sum(1, keepdims=True)), np.zeros((1, CLASSES))]),
        "shared": rng.normal(0, np.repeat([0.2, 0.3], [2 * KEY, VALUE]), (CLASSES + 1, 2 * KEY + VALUE)),
        "near": np.zeros(WINDOW),
        "out": rng.normal(0, 0.05, (VALUE, CLASSES)),
        "token": np.zeros((size + 2, 2 * KEY + VALUE)),
    }
    if topics is not None:
        share = (topics.sum(0) + 1) / (topics.sum() + topics.shape[1])
        values = slice(2 * KEY, 2 * KEY + topics.shape[1])
        out["shared"][:, values] = 0
        out["token"][:size, values] = (topics + 5 * share) / (topics.sum(1, keepdims=True) + 5) - share
        of_class = np.stack([np.bincount(classes[:size], n, CLASSES) for n in topics.T]) + 0.5 * share[:, None]
        within = of_class / of_class.sum(1, keepdims=True)
        out["out"][: len(share)] = np.log((within + 1e-4) / (of_class.sum(0) / of_class.sum() + 1e-4))
    return {k: v.astype(np.float32) for k, v in out.items()}


DISTANCE = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))
CAUSAL = DISTANCE >= 0


def extended(vectors: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, keys and values with one more dimension: it rules out places beyond the text, and adds up the weights."""
    one = np.ones((*classes.shape, 1), np.float32)
    beyond = np.where(classes == NOTHING, np.float32(-60), np.float32(0))[..., None]
    parts = (vectors[..., :KEY], one), (vectors[..., KEY : 2 * KEY], beyond), (vectors[..., 2 * KEY :], one)
    return tuple(np.concatenate(part, -1) for part in parts)


def attend(query: np.ndarray, key: np.ndarray, value: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights (window, place, place) before they are divided by their sums, the sums, and what the weights gather (window, place, VALUE).

    There may be queries for the last places only.
    """
    weights = query @ key.transpose(0, 2, 1)
    weights += np.where(CAUSAL, near[np.maximum(DISTANCE, 0)], np.float32(-60))[WINDOW - query.shape[1] :]
    np.exp(weights, out=weights)
    gathered = weights @ value
    total = gathered[:, :, VALUE:] + np.float32(1e-9)
    return weights, total, gathered[:, :, :VALUE] / total


def class_logits(gathered: np.ndarray, last: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """Logits of the next class (place, class) from what attention gathers and the last token's class."""
    logits = gathered @ p["out"]
    logits += p["last"].take(last, 0)
    return logits


class Predictor:
    """A fitted model with the vectors of all tokens put together."""

    def __init__(self, p: dict[str, np.ndarray], classes: np.ndarray):
        self.p, self.classes = {k: p[k] for k in ("last", "near", "out")}, classes
        self.query, self.key, self.value = extended(p["token"] + p["shared"][classes], classes)

    def class_log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural log probability of the class of each token in ``after`` at the places past the context."""
        scored = before[:, CONTEXT:]
        _, _, gathered = attend(self.query.take(scored, 0), self.key.take(before, 0), self.value.take(before, 0), self.p["near"])
        right = np.minimum(self.classes.take(after[:, CONTEXT:].ravel()), CLASSES - 1)
        logits = class_logits(gathered.reshape(-1, VALUE), self.classes.take(scored.ravel()), self.p)
        chosen = logits.take(np.arange(len(right)) * CLASSES + right)
        np.exp(logits, out=logits)
        return (chosen - np.log(logits @ np.ones(CLASSES, np.float32))).reshape(len(before), -1)


def gradients(p: dict[str, np.ndarray], classes: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean loss at the places past the context, over windows as ``cut`` returns them.

    Those of "token" are only for the distinct tokens, which come second.
    """
    # Numpy sorts 16-bit numbers in linear time.
    order = np.argsort(x.astype(np.uint16 if len(classes) <= 1 << 16 else np.int64), axis=None, kind="stable")
    ordered = x.take(order)
    opens = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=opens[1:])
    first = np.flatnonzero(opens)
    tokens = ordered[first]
    number = np.empty(x.shape, np.int64)
    number.ravel()[order] = np.cumsum(opens) - 1
    of = classes.take(tokens)
    vectors = extended(p["token"].take(tokens, 0) + p["shared"].take(of, 0), of)
    query, key, value = (v.take(n, 0) for v, n in zip(vectors, (number[:, CONTEXT:], number, number), strict=True))
    weights, total, gathered = attend(query, key, value, p["near"])

    # Places in the order of the class before them, so that each class has a range of rows.
    last = classes.take(x[:, CONTEXT:].ravel())
    by_class = np.argsort(last.astype(np.uint8), kind="stable")
    borders = np.searchsorted(last.take(by_class), np.arange(CLASSES + 2)).tolist()
    right = np.minimum(classes.take(y[:, CONTEXT:].ravel().take(by_class)), CLASSES - 1)
    real = borders[NOTHING]
    flat = gathered.reshape(-1, VALUE).take(by_class, 0)
    chances = class_logits(flat, last.take(by_class), p)
    np.exp(chances, out=chances)
    sums = chances @ np.ones(CLASSES, np.float32)
    share = np.float32(1 / max(1, real)) / sums
    share[real:] = 0
    # Times its share, each row is the gradient of its logits.
    chances.ravel()[np.arange(len(right)) * CLASSES + right] -= sums
    d_last = np.stack([share[a:b] @ chances[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)])
    d_gathered = np.empty((len(last), VALUE + 1), np.float32)
    d_gathered[by_class, :VALUE] = (chances @ p["out"].T) * share[:, None]
    d_gathered = d_gathered.reshape(*gathered.shape[:2], -1)
    d_gathered[:, :, :VALUE] /= total
    # The value's last dimension is one: it takes off the mean over the places read.
    d_gathered[:, :, VALUE] = -np.einsum("wpv,wpv->wp", d_gathered[:, :, :VALUE], gathered)
    d_scores = d_gathered @ value.transpose(0, 2, 1)
    d_scores *= weights
    d_vectors = np.zeros((*x.shape, 2 * KEY + VALUE), np.float32)
    np.matmul(d_scores, key[:, :, :KEY], out=d_vectors[:, CONTEXT:, :KEY])
    np.matmul(d_scores.transpose(0, 2, 1), query[:, :, :KEY], out=d_vectors[:, :, KEY : 2 * KEY])
    np.matmul(weights.transpose(0, 2, 1), d_gathered[:, :, :VALUE], out=d_vectors[:, :, 2 * KEY :])
    d_token = np.add.reduceat(d_vectors.reshape(x.size, -1).take(order, 0), first, 0)
    near = np.bincount(np.maximum(DISTANCE[CONTEXT:], 0).ravel(), (d_scores.sum(0) * CAUSAL[CONTEXT:]).ravel(), WINDOW).astype(np.float32)
    return {
        "last": d_last,
        "shared": members(of) @ d_token,
        "near": near,
        "out": (flat * share[:, None]).T @ chances,
        "token": d_token,
    }, tokens


def members(classes: np.ndarray) -> np.ndarray:
    """A row per class with ones where it stands."""
    out = np.zeros((CLASSES + 1, len(classes)), np.float32)
    out[classes, np.arange(len(classes))] = 1
    return out


class Trainer:
    """Fits parameters by Adam, one batch of windows at a time; of the tokens' own vectors only those in the batch move."""

    def __init__(self, p: dict[str, np.ndarray], classes: np.ndarray, rate: float):
        self.p, self.classes, self.rate = {k: v.copy() for k, v in p.items()}, classes, rate
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        self.steps = {k: np.zeros(len(v), np.int64) for k, v in p.items()}
        self.rng = np.random.default_rng(4)

    def learn(self, before: np.ndarray, after: np.ndarray) -> None:
        """Step once through all windows, in random order."""
        for rows in np.array_split(self.rng.permutation(len(before)), -(-len(before) // BATCH) or 1):
            if len(rows):
                found, tokens = gradients(self.p, self.classes, before[rows], after[rows])
                for k, d in found.items():
                    self.move(k, tokens if k == "token" else slice(None), d)

    def move(self, k: str, at: np.ndarray | slice, d: np.ndarray) -> None:
        mean, square, steps = ((x[k].take(at, 0) if isinstance(at, np.ndarray) else x[k]) for x in (self.mean, self.square, self.steps))
        steps = steps + 1
        mean = mean * np.float32(0.9) + np.float32(0.1) * d
        square = square * np.float32(0.99) + np.float32(0.01) * d * d
        self.mean[k][at], self.square[k][at], self.steps[k][at] = mean, square, steps
        # Both means start at zero, which the step's number makes up for.
        number = steps.reshape(-1, *[1] * (d.ndim - 1)).astype(np.float32)
        change = np.sqrt(square / (1 - np.float32(0.99) ** number))
        change += np.float32(1e-6)
        np.divide(mean, change, out=change)
        change *= np.float32(self.rate) / (1 - np.float32(0.9) ** number)
        self.p[k][at] -= change
