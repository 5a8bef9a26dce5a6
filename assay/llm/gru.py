"""A small bidirectional gated recurrent network with attention pooling, in numpy.

The network scores windows of words. A word's input is its own vector plus the mean vector of
its character n-grams, so that inflected and unseen forms are read through their parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SIZE, HIDDEN, GRAMS = 16, 12, 1 << 14
GRAM_LENGTHS = (3, 5)
WINDOW, STRIDE = 32, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def character_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of ``<word>``, in a row, and the word each belongs to."""
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "").cast(pa.large_string())
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    owner, ends = np.repeat(np.arange(len(marked)), np.diff(offsets)), np.repeat(offsets[1:] - offsets[0], np.diff(offsets))
    grams, owners, value = [], [], np.zeros(len(data), np.uint64)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        value = value[:len(data) - n + 1] * np.uint64(1_099_511_628_211) + data[n - 1:] + np.uint64(1)
        if n in GRAM_LENGTHS and len(value):
            inside = np.arange(len(value)) + n <= ends[:len(value)]
            grams.append(((value[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAMS.bit_length() + 1)).astype(np.int64))
            owners.append(owner[:len(value)][inside])
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return grams[order], owners[order]


def windows_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every overlapping window, and the text it belongs to; one at least per text."""
    lengths = np.diff(starts)
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), counts)
    step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[:-1][text] + step * STRIDE, text


def window_words(codes: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word codes of each window (rows); places after the text's end hold -1."""
    places = first[:, None] + np.arange(WINDOW)
    return np.where(places < ends[:, None], np.append(codes, -1)[np.minimum(places, len(codes))], -1)


@dataclass
class Network:
    """Parameters by name; ``vocabulary`` gives the rows of ``words`` from 1 on."""

    vocabulary: pa.Array
    values: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, vocabulary: pa.Array, seed: int = 5) -> Network:
        draws = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * draws.standard_normal(shape)).astype(np.float32)
        values = {"words": draw(0.05, len(vocabulary) + 1, SIZE), "grams": draw(0.05, GRAMS, SIZE),
                  "focus": draw(0.3, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "bias": np.full(1, -3, np.float32)}
        for side in ("right", "left"):
            values |= {f"in_{side}": draw(0.3, SIZE, 3 * HIDDEN), f"back_{side}": draw(0.2, HIDDEN, 3 * HIDDEN), f"bias_{side}": np.zeros(3 * HIDDEN, np.float32)}
        return cls(vocabulary, values)

    def inputs(self, words: pa.Array) -> tuple[np.ndarray, tuple]:
        """Input vectors of distinct words, and what the gradient needs."""
        rows = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        grams, owners = character_grams(words)
        return self.combine(rows, grams, owners), (rows, grams, owners)

    def combine(self, rows: np.ndarray, grams: np.ndarray, owners: np.ndarray) -> np.ndarray:
        counts = np.bincount(owners, minlength=len(rows))
        x = self.values["words"][rows]
        if len(grams):
            starts, present = np.cumsum(counts) - counts, counts > 0
            x[present] += np.add.reduceat(self.values["grams"][grams], starts[present], axis=0) / counts[present, None]
        return x

    def forward(self, x: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """The score (log odds) of every window of codes into ``x``."""
        v, kept, n = self.values, {}, len(windows)
        real = (windows.T >= 0).astype(np.float32)[:, :, None]
        states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
        for k, (side, steps) in enumerate((("right", range(WINDOW)), ("left", range(WINDOW - 1, -1, -1)))):
            given = np.concatenate([x @ v[f"in_{side}"] + v[f"bias_{side}"], np.zeros((1, 3 * HIDDEN), np.float32)])
            state, back = np.zeros((n, HIDDEN), np.float32), v[f"back_{side}"]
            for t in steps:
                own, past = given[windows[:, t]], state @ back
                gates = _sigmoid(own[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(own[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
                if keep:
                    kept[side, t] = state, past[:, 2 * HIDDEN:], update, reset, new
                state = state + update * real[t] * (new - state)
                states[t, :, k * HIDDEN:(k + 1) * HIDDEN] = state
        focus = states @ v["focus"] + (real[:, :, 0] - 1) * 1e9
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return pooled @ v["out"] + v["bias"], {"states": states, "share": share, "pooled": pooled, "real": real, "steps": kept}

    def backward(self, x: np.ndarray, source: tuple, windows: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss gradient of every window's score."""
        v, states, share = self.values, kept["states"], kept["share"]
        out = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * v["out"]
        by_share = np.einsum("tnh,nh->tn", states, pooled)
        by_focus = share * (by_share - (share * by_share).sum(axis=0))
        out["focus"] = np.einsum("tn,tnh->h", by_focus, states)
        by_state = share[:, :, None] * pooled + by_focus[:, :, None] * v["focus"]
        padded = np.concatenate([x, np.zeros((1, SIZE), np.float32)])
        by_input = np.zeros((len(x) + 1, SIZE))
        for k, (side, steps) in enumerate((("right", range(WINDOW - 1, -1, -1)), ("left", range(WINDOW)))):
            back, carried = v[f"back_{side}"], np.zeros((len(windows), HIDDEN), np.float32)
            by_back, by_own = np.zeros_like(back), np.zeros((WINDOW, len(windows), 3 * HIDDEN), np.float32)
            for t in steps:
                state, past, update, reset, new = kept["steps"][side, t]
                carried = carried + by_state[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                real = kept["real"][t]
                by_new = carried * update * real * (1 - new * new)
                by_gates = np.concatenate([carried * (new - state) * real * update * (1 - update), by_new * past * reset * (1 - reset)], axis=1)
                by_own[t] = np.concatenate([by_gates, by_new], axis=1)
                by_past = np.concatenate([by_gates, by_new * reset], axis=1)
                by_back += state.T @ by_past
                carried = carried * (1 - update * real) + by_past @ back.T
            flat, codes = by_own.reshape(-1, 3 * HIDDEN), windows.T.ravel()
            present = codes >= 0
            out |= {f"back_{side}": by_back, f"bias_{side}": flat[present].sum(axis=0), f"in_{side}": padded[codes].T @ flat}
            to_input = flat @ v[f"in_{side}"].T
            for i in range(SIZE):
                by_input[:, i] += np.bincount(np.where(present, codes, len(x)), weights=to_input[:, i], minlength=len(x) + 1)
        rows, grams, owners = source
        by_input = by_input[:-1]
        by_gram = (by_input / np.maximum(np.bincount(owners, minlength=len(x)), 1)[:, None])[owners]
        for name, at, value in (("words", rows, by_input), ("grams", grams, by_gram)):
            out[name] = np.stack([np.bincount(at, weights=value[:, i], minlength=len(v[name])) for i in range(SIZE)], axis=1)
        return out
