"""A small bidirectional LSTM with a CRF over its tags, in numpy, for windows of equal length."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(codes: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Hidden states over time, and what the gradient needs. ``codes`` and the states start with time."""
    steps, batch, size = *codes.shape, len(wh)
    hidden = np.zeros((steps + 1, batch, size), wx.dtype)
    cells, gates = np.zeros_like(hidden), np.empty((steps, batch, 4 * size), wx.dtype)
    for t in range(steps):
        z = wx[codes[t]] + hidden[t] @ wh
        gates[t, :, : 3 * size] = _sigmoid(z[:, : 3 * size])
        gates[t, :, 3 * size :] = np.tanh(z[:, 3 * size :])
        keep, take, give, new = np.split(gates[t], 4, axis=1)
        cells[t + 1] = keep * cells[t] + take * new
        hidden[t + 1] = give * np.tanh(cells[t + 1])
    return hidden[1:], (codes, hidden, cells, gates)


def _lstm_gradient(outer: np.ndarray, held: tuple, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, hidden, cells, gates = held
    dz, dh, dc = np.empty_like(gates), np.zeros_like(hidden[0]), np.zeros_like(hidden[0])
    for t in reversed(range(len(gates))):
        keep, take, give, new = np.split(gates[t], 4, axis=1)
        dh, squashed = dh + outer[t], np.tanh(cells[t + 1])
        dc = dc + dh * give * (1 - squashed**2)
        parts = dc * cells[t] * keep * (1 - keep), dc * new * take * (1 - take), dh * squashed * give * (1 - give), dc * take * (1 - new**2)
        dz[t] = np.concatenate(parts, axis=1)
        dh, dc = dz[t] @ wh.T, dc * keep
    ones = np.eye(len(wx), dtype=wx.dtype)[codes.reshape(-1)]
    return ones.T @ dz.reshape(-1, dz.shape[2]), np.einsum("tbh,tbz->hz", hidden[:-1], dz)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Gives each character of a window a tag, both as small whole numbers."""

    def __init__(self, codes: int, tags: int, *, size: int = 16, seed: int = 3):
        random = np.random.default_rng(seed)
        shapes = {"fx": (codes, 4 * size), "fh": (size, 4 * size), "bx": (codes, 4 * size), "bh": (size, 4 * size), "out": (2 * size, tags), "bias": (tags,), "step": (tags, tags)}
        self.weights = {k: (random.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        for k in ("fx", "bx"):
            self.weights[k][:, :size] += 1

    def _emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        ahead, held = _lstm(codes, w["fx"], w["fh"])
        back, held_back = _lstm(codes[::-1], w["bx"], w["bh"])
        states = np.concatenate((ahead, back[::-1]), axis=2)
        return states @ w["out"] + w["bias"], (states, held, held_back)

    def loss_and_gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log probability of the tags of windows (one a row), and its gradient."""
        codes, tags, w = codes.T, tags.T, self.weights
        emitted, (states, held, held_back) = self._emissions(codes)
        steps, batch, count = emitted.shape
        before, after = emitted.copy(), np.zeros_like(emitted)
        for t in range(1, steps):
            before[t] += _log_sum(before[t - 1][:, :, None] + w["step"], 1)
            after[-t - 1] = _log_sum(w["step"] + (emitted[-t] + after[-t])[:, None, :], 2)
        total = _log_sum(before[-1], 1)
        ones = np.eye(count, dtype=emitted.dtype)[tags]
        pairs = np.exp(before[:-1, :, :, None] + w["step"] + (emitted + after)[1:, :, None, :] - total[:, None, None])
        taken = np.einsum("tbi,tbj->ij", ones[:-1], ones[1:])
        loss = (total.sum() - (emitted * ones).sum() - (taken * w["step"]).sum()) / batch
        de = (np.exp(before + after - total[:, None]) - ones) / batch
        ds, half = de @ w["out"].T, states.shape[2] // 2
        fx, fh = _lstm_gradient(ds[:, :, :half], held, w["fx"], w["fh"])
        bx, bh = _lstm_gradient(ds[::-1, :, half:], held_back, w["bx"], w["bh"])
        out = np.einsum("tbh,tbk->hk", states, de)
        return float(loss), {"fx": fx, "fh": fh, "bx": bx, "bh": bh, "out": out, "bias": de.sum(axis=(0, 1)), "step": (pairs.sum(axis=(0, 1)) - taken) / batch}

    def fit(self, batches, *, rate: float = 0.02) -> None:
        """One step of Adam for each batch of (codes, tags), with a falling rate."""
        batches = list(batches)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "ms")
        for i, (codes, tags) in enumerate(batches, 1):
            for k, g in self.loss_and_gradient(codes, tags)[1].items():
                mean[k] += 0.1 * (np.clip(g, -1, 1) - mean[k])
                spread[k] += 0.01 * (np.clip(g, -1, 1) ** 2 - spread[k])
                self.weights[k] -= rate * (1 - (i - 1) / len(batches)) * mean[k] / (1 - 0.9**i) / (np.sqrt(spread[k] / (1 - 0.99**i)) + 1e-8)

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The most probable tags of windows, one a row."""
        emitted, _ = self._emissions(codes.T)
        best, came = emitted[0], np.empty(emitted.shape, np.int8)
        for t in range(1, len(emitted)):
            paths = best[:, :, None] + self.weights["step"]
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + emitted[t]
        tags, every = np.empty(emitted.shape[:2], np.int8), np.arange(emitted.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(emitted) - 1, 0, -1):
            tags[t - 1] = came[t, every, tags[t]]
        return tags.T
