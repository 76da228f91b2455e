"""Static range asymmetric numeral coding of token ids, in interleaved lanes.

Blocks share a frequency table.  Inside a block, token ``i`` belongs to lane
``i % LANES``; all lanes advance together as numpy vectors.  A lane's state stays in
``[2**31, 2**63)`` and moves 32-bit words in and out, at most one per token.

A block holds a number of checkpoints: the lane states and the position in the word
stream after every ``CHECK_STEPS`` steps.  Decoding can begin at any of them.
"""

from __future__ import annotations

import numpy as np

LANES = 2048
CHECK_STEPS = 64
#: Frequencies of the table sum up to two to this power.
TABLE_BITS = 20
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to sum up to ``2**TABLE_BITS``, each that occurs at least 1."""
    table, seen = np.zeros(len(counts), dtype=np.int64), np.flatnonzero(counts)
    if len(seen) > 1 << (TABLE_BITS - 1):
        raise ValueError("too many distinct token ids for the table")
    if len(seen):
        table[seen] = 1 + counts[seen] * ((1 << TABLE_BITS) - len(seen)) // counts.sum()
        # What rounding leaves goes to the most frequent token.
        table[np.argmax(counts)] += (1 << TABLE_BITS) - int(table.sum())
    return table.astype(np.uint32)


class Coder:
    """Encoder and decoder over one frequency table."""

    def __init__(self, table: np.ndarray):
        self.size = table.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words (uint32), lane states per checkpoint, and the first word of each checkpoint."""
        steps = -(-len(tokens) // LANES)
        state = np.full(LANES, _LOW, dtype=np.uint64)
        words, states, behind, written = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            token = tokens[step * LANES:(step + 1) * LANES]
            size, x = self.size[token], state[:len(token)]
            full = x >= size << np.uint64(63 - TABLE_BITS)
            if full.any():
                words.append(x[full].astype(np.uint32))
                written += len(words[-1])
                x = np.where(full, x >> _WORD, x)
            whole = x // size
            state[:len(token)] = (whole << np.uint64(TABLE_BITS)) + (x - whole * size) + self.start[token]
            if step % CHECK_STEPS == 0:
                states.append(state.copy())
                behind.append(written)
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        first = written - np.array(behind[::-1], dtype=np.int64)
        return stream, np.array(states[::-1], dtype=np.uint64).reshape(-1, LANES), first

    def decode(self, words: np.ndarray, state: np.ndarray, count: int) -> np.ndarray:
        """The next ``count`` tokens from lane states and the words from their checkpoint on."""
        out = np.empty(count, dtype=np.uint32)
        state, at, mask = state.copy(), 0, np.uint64((1 << TABLE_BITS) - 1)
        for low in range(0, count, LANES):
            x = state[:min(LANES, count - low)]
            slot = x & mask
            token = self.symbol[slot]
            out[low:low + LANES] = token
            x = self.size[token] * (x >> np.uint64(TABLE_BITS)) + slot - self.start[token]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | words[at:at + len(short)]
            at += len(short)
            state[:len(x)] = x
        return out
