"""A character tagger in numpy: a bidirectional LSTM with CRF transitions between tags."""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_parameters(classes: int, tags: int, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    out = {}
    for side in ("f", "b"):
        out[f"in_{side}"] = rng.normal(0, 0.3, (classes, 4 * HIDDEN))
        out[f"in_{side}"][:, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        out[f"re_{side}"] = rng.normal(0, 0.3, (HIDDEN, 4 * HIDDEN))
    out["out"] = rng.normal(0, 0.3, (2 * HIDDEN, tags))
    out["bias"] = np.zeros(tags)
    out["moves"] = np.zeros((tags, tags))
    return {k: v.astype(np.float32) for k, v in out.items()}


def lstm(table: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, row, unit) for codes (time, row); ``keep`` collects what the gradient needs."""
    h = np.zeros((codes.shape[1], HIDDEN), np.float32)
    c, out = h, np.empty((*codes.shape, HIDDEN), np.float32)
    for t, code in enumerate(codes):
        z = table[code] + h @ recurrent
        gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, last = c, h
        c = f * before + i * new
        shown = np.tanh(c)
        h = out[t] = o * shown
        if keep is not None:
            keep.append((i, f, o, new, before, shown, last))
    return out


def lstm_gradient(recurrent: np.ndarray, codes: np.ndarray, kept: list, d_out: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    d_table, d_recurrent = np.zeros((classes, 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    d_h = np.zeros_like(d_out[0])
    d_c = np.zeros_like(d_h)
    for t in range(len(codes) - 1, -1, -1):
        i, f, o, new, before, shown, last = kept[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - shown * shown)
        d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * shown * o * (1 - o), d_c * i * (1 - new * new)], 1)
        np.add.at(d_table, codes[t], d_z)
        d_recurrent += last.T @ d_z
        d_h, d_c = d_z @ recurrent.T, d_c * f
    return d_table, d_recurrent


def tag_scores(p: dict[str, np.ndarray], codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores (time, row, tag) and the joined hidden states."""
    ahead = lstm(p["in_f"], p["re_f"], codes, keep and keep[0])
    back = lstm(p["in_b"], p["re_b"], codes[::-1], keep and keep[1])[::-1]
    states = np.concatenate([ahead, back], 2)
    return states @ p["out"] + p["bias"], states


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of the tags, and its gradient by scores and transitions."""
    steps, rows, kinds = scores.shape
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + back - total[None, :, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None]).sum((0, 1))
    right = np.take_along_axis(scores, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
    d_scores -= np.eye(kinds, dtype=np.float32)[tags]
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return float((total.sum() - right) / rows), d_scores / rows, pairs / rows


def train(codes: np.ndarray, tags: np.ndarray, classes: int, kinds: int, steps: int = 200, batch: int = 64, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Parameters fitted by Adam to windows of character codes and their tags, both (window, time)."""
    p = new_parameters(classes, kinds)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    rng = np.random.default_rng(2)
    for step in range(1, steps + 1 if len(codes) else 1):
        rows = rng.integers(0, len(codes), batch)
        x, y = codes[rows].T, tags[rows].T
        keep: tuple[list, list] = ([], [])
        scores, states = tag_scores(p, x, keep)
        _, d_scores, d_moves = crf_gradient(scores, p["moves"], y)
        d_states = d_scores @ p["out"].T
        g = {"out": np.einsum("tbh,tbk->hk", states, d_scores), "bias": d_scores.sum((0, 1)), "moves": d_moves}
        g["in_f"], g["re_f"] = lstm_gradient(p["re_f"], x, keep[0], d_states[:, :, :HIDDEN], classes)
        g["in_b"], g["re_b"] = lstm_gradient(p["re_b"], x[::-1], keep[1], d_states[::-1, :, HIDDEN:], classes)
        for k, d in g.items():
            mean[k] += 0.1 * (d - mean[k])
            square[k] += 0.01 * (d * d - square[k])
            p[k] -= (rate * min(1, 3 * (1 - step / steps)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def decode(p: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The best tag sequence of each window, (window, time)."""
    scores, _ = tag_scores(p, codes.T)
    best, came = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        options = best[:, :, None] + p["moves"]
        came[t] = options.argmax(1)
        best = options.max(1) + scores[t]
    out = np.zeros(scores.shape[:2], np.int8)
    out[-1] = best.argmax(1)
    for t in range(len(scores) - 1, 0, -1):
        out[t - 1] = np.take_along_axis(came[t], out[t][:, None].astype(np.int64), 1)[:, 0]
    return out.T
