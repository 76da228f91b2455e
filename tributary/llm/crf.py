"""A linear-chain conditional random field over word shapes, in numpy batches."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Feature slots; features share a slot where their hashes agree.
SLOTS = 1 << 12
_DIGIT, _LETTERS, _RUN = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]+"), re.compile(r"(.)\1+")


def word_shape(word: str) -> str:
    """Letters as ``a``, digits as ``0``, other characters as they are; of long words the first 40."""
    return _DIGIT.sub("0", _LETTERS.sub("a", word[:40]))


def features(words: Sequence[str]) -> list[list[int]]:
    """Slots of each word's shape, its outline and length, and its neighbours' shapes."""
    shapes = [word_shape(w) for w in words]
    outlines = [_RUN.sub(r"\1", s) for s in shapes]
    out = []
    for i, (word, shape) in enumerate(zip(words, shapes)):
        before = shapes[i - 1] if i else "^"
        after = shapes[i + 1] if i + 1 < len(words) else "$"
        named = (f"s{shape}", f"o{outlines[i]}", f"n{min(sum(map(str.isdigit, word[:40])), 20)}",
                 f"b{before}|{outlines[i]}", f"a{outlines[i]}|{after}", "always")
        out.append([zlib.crc32(name.encode()) % SLOTS for name in named])
    return out


def _pad(chains: Sequence[Sequence[Sequence[int]]]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(c) for c in chains])
    table = np.zeros((len(chains), int(length.max()), 6), dtype=np.int64)
    for i, chain in enumerate(chains):
        table[i, :len(chain)] = chain
    return table, length


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Field:
    """Weights of features per label, and of label pairs."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, chains: Sequence[Sequence[Sequence[int]]]) -> list[np.ndarray]:
        """The likeliest labels of each chain (Viterbi), chains of similar length at a time."""
        out, order = [None] * len(chains), sorted(range(len(chains)), key=lambda i: len(chains[i]))
        for low in range(0, len(order), 512):
            mine = order[low:low + 512]
            table, length = _pad([chains[i] for i in mine])
            score = self.emit[table].sum(axis=2)
            best, back = score[:, 0], np.zeros(score.shape, dtype=np.int8)
            for t in range(1, table.shape[1]):
                reach = best[:, :, None] + self.move
                back[:, t] = reach.argmax(axis=1)
                inside = (t < length)[:, None]
                best = np.where(inside, reach.max(axis=1) + score[:, t], best)
            label = best.argmax(axis=1)
            path = np.zeros(table.shape[:2], dtype=np.int8)
            for t in range(table.shape[1] - 1, -1, -1):
                path[:, t] = label
                label = np.where(t < length, back[np.arange(len(mine)), t, label], label)
            for i, row, n in zip(mine, path, length):
                out[i] = row[:n]
        return out


def train(sentences: Sequence[tuple[Sequence[str], Sequence[int]]], n_labels: int, steps: int = 120) -> Field:
    """Maximise the penalised likelihood of labelled word sequences (Adam, whole table per step)."""
    table, length = _pad([features(words) for words, _ in sentences])
    n, longest = table.shape[:2]
    inside = np.arange(longest) < length[:, None]
    gold = np.zeros((n, longest), dtype=np.int64)
    for i, (_, labels) in enumerate(sentences):
        gold[i, :len(labels)] = labels
    truth = np.eye(n_labels)[gold] * inside[:, :, None]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    weights = [np.zeros((SLOTS, n_labels)), np.zeros((n_labels, n_labels))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        emit, move = weights
        score = emit[table].sum(axis=2)
        ahead, behind = [score[:, 0]], [np.zeros((n, n_labels))]
        for t in range(1, longest):
            new = _log_sum(ahead[-1][:, :, None] + move, 1) + score[:, t]
            ahead.append(np.where(inside[:, t, None], new, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            new = _log_sum(move + (score[:, t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(inside[:, t, None], new, behind[-1]))
        behind, total = behind[::-1], _log_sum(ahead[-1], 1)
        chance = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None]) * inside[:, :, None]
        expected = np.zeros_like(move)
        for t in range(1, longest):
            both = ahead[t - 1][:, :, None] + move + (score[:, t] + behind[t])[:, None, :] - total[:, None, None]
            expected += np.exp(both[inside[:, t]]).sum(axis=0)
        slope = np.zeros_like(emit)
        np.add.at(slope, table, (truth - chance)[:, :, None, :])
        for w, (m, v), g in zip(weights, moments, (slope - .05 * emit, pairs - expected - .05 * move)):
            m += .1 * (g - m)
            v += .01 * (g * g - v)
            w += .1 * (m / (1 - .9 ** step)) / (np.sqrt(v / (1 - .99 ** step)) + 1e-8)
    return Field(*weights)
