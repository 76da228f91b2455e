"""N-best SentencePiece segmentation of whole texts, and decoding.

A forward Viterbi pass gives the best score from the start to every position.  An
A-star search then runs backward from the end with these scores as its heuristic.
They are exact, so paths leave the queue in order of their score.

Where no piece of the vocabulary spans two neighbouring characters, the lattice falls
into independent parts.  Parts (mostly words) repeat, so each is searched once per
worker and remembered.  Texts are cut into parts, looked up and put together by arrays,
without a Python object per part, and the N best of a text are combined from those few
parts where another segmentation costs least.

A vocabulary of merge ranks holds no probabilities; its pieces then score by Zipf's
law, ``-log(rank + 1)``.
"""

from __future__ import annotations

import gc
import heapq
import math
import re
import zlib
from bisect import insort
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import chunks, hash_spans, of_columns, prepare

SPACE = "▁"
#: Distinct parts that a worker remembers.
KEPT_PARTS = 500_000
#: A part that fits no piece costs this more per byte than the rarest piece.
BYTE_COST = 10.0
#: Scores are whole numbers of this fraction, so that equal paths tie exactly.
UNIT = 1 << 20
#: A lower-case letter before one of these marks ends a part.
_MARKS, _LETTERS = re.escape(".,;:!?*%&$"), "a-zà-öø-ÿ"
_MARK, _SMALL, _ACCENTED = (np.zeros(256, dtype=bool) for _ in range(3))
_MARK[list(b".,;:!?*%&$")] = True
_SMALL[97:123] = True
# Second bytes of the accented letters, which follow 0xC3.
_ACCENTED[0xA0:0xC0], _ACCENTED[0xB7] = True, False
#: Stands for the score of a segmentation that a part doesn't have, and for its gap.
NONE = -(1 << 60)


class Parts(NamedTuple):
    """Parts of a chunk's texts: where each text's begin, and each part's place in memory."""

    head: np.ndarray
    slot: np.ndarray


class Segmenter:
    """Searches the piece lattice of a SentencePiece model."""

    def __init__(self, model: bytes, n: int):
        from sentencepiece import SentencePieceProcessor
        processor, self.n = SentencePieceProcessor(model_proto=model), n
        plain = [i for i in range(processor.get_piece_size())
                 if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        score = {i: processor.get_score(i) for i in plain}
        if score and min(score.values()) < -1000:
            score = {i: -math.log(1 - s) for i, s in score.items()}
        low = round((min(score.values(), default=0.0) - BYTE_COST) * UNIT)
        score = {i: round(s * UNIT) for i, s in score.items()}
        self.pieces = {processor.id_to_piece(i).replace(SPACE, " "): (i, score[i]) for i in plain}
        # Every beginning of a piece, with the piece if it is one itself.
        self.starts = {piece[:k]: () for piece in self.pieces for k in range(1, len(piece))} | self.pieces
        self.text = {i: piece.encode() for piece, (i, _) in self.pieces.items()}
        for value in range(256):
            i = processor.piece_to_id(f"<0x{value:02X}>")
            if not processor.is_byte(i):
                raise ValueError("the vocabulary has no piece for each byte")
            self.text[i] = bytes([value])
        self.bytes = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.low = low
        # Texts are cut only where no piece of the vocabulary can cross.
        self.whole = any(re.search(rf"[^ ] |\n.|.\n|[{_LETTERS}][{_MARKS}]", piece) for piece in self.pieces)
        size = np.zeros(max(self.text) + 1, dtype=np.int64)
        size[list(self.text)] = [len(raw) for raw in self.text.values()]
        self.size, self.start = size, np.cumsum(size) - size
        self.raw = np.frombuffer(b"".join(self.text[i] for i in sorted(self.text)), dtype=np.uint8)
        self._clear()

    def _clear(self) -> None:
        """Forget all parts."""
        self.hashes, self.slot = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.score, self.first, self.count = (np.zeros((0, self.n), dtype=np.int64) for _ in range(3))
        self.known_ids = np.zeros(0, dtype=np.int32)

    def search(self, part: str) -> list[tuple[int, tuple[int, ...]]]:
        """The best segmentations of one part with their scores, best first."""
        size, n, find = len(part), self.n, self.starts.get
        least, edges = [0] * (size + 1), [[] for _ in range(size + 1)]
        for start in range(size):
            before, end = least[start], start + 1
            found = find(part[start:end])
            if not found:
                raw = part[start].encode()
                cost = self.low * len(raw)
                edges[end].append((before - cost, start, (tuple(self.bytes[b] for b in raw), cost)))
            # Longer pieces are looked up only as long as some piece begins like this.
            while found is not None:
                if found:
                    edges[end].append((before - found[1], start, found))
                if end == size:
                    break
                end += 1
                found = find(part[start:end])
            # All edges into the next place are known now.
            into = edges[start + 1]
            if len(into) > 1:
                into.sort()
            least[start + 1] = into[0][0]
        # Each entry stands for other paths than the rest, the best of which has just
        # the entry's cost.  So no more entries than missing paths are worth keeping.
        # Of equal paths, the one nearest the start goes first.
        out, queue = [], [(least[size], size, 0, 0, None)]
        count = 0
        while queue and len(out) < n:
            _, end, _, behind, path = queue.pop(0)
            if end == 0:
                pieces = []
                while path:
                    pieces.extend(path[0]) if isinstance(path[0], tuple) else pieces.append(path[0])
                    path = path[1]
                out.append((behind, tuple(pieces)))
                continue
            room = n - len(out)
            for cost, start, (pieces, score) in edges[end]:
                cost -= behind
                full = len(queue) >= room
                if full and cost > queue[-1][0]:
                    break
                count += 1
                entry = (cost, start, count, score + behind, (pieces, path))
                if full:
                    if entry > queue[-1]:
                        break
                    queue.pop()
                insort(queue, entry)
        return out

    def _learn(self, parts: list[str], hashes: np.ndarray) -> None:
        """Search new parts and remember their segmentations; ``hashes`` are in ascending order."""
        with _no_cycles():
            found = [self.search(part) for part in parts]
        score, count = (np.full((len(found), self.n), empty, dtype=np.int64) for empty in (NONE, 0))
        for row, listed in enumerate(found):
            for k, (value, ids) in enumerate(listed):
                score[row, k], count[row, k] = value, len(ids)
        first = len(self.known_ids) + np.cumsum(count).reshape(count.shape) - count
        ids = np.fromiter(chain.from_iterable(ids for listed in found for _, ids in listed), np.int32, int(count.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.slot = np.insert(self.slot, at, len(self.score) + np.arange(len(found)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.score, self.first, self.count, self.known_ids = (np.concatenate(both) for both in (
            (self.score, score), (self.first, first), (self.count, count), (self.known_ids, ids)))

    def parts(self, data: np.ndarray, offsets: np.ndarray) -> Parts:
        """The parts of a chunk of texts, each of which has a leading space or is empty."""
        begins = np.zeros(len(data) + 1, dtype=bool)
        if not self.whole and len(data):
            space, line = data == 32, data == 10
            begins[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
            small = _SMALL[data]
            small[1:] |= _ACCENTED[data[1:]] & (data[:-1] == 0xC3)
            begins[1:-1] |= _MARK[data[1:]] & small[:-1]
        begins[offsets] = True
        begins[-1] = False
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[:len(start)]
        unique, at, part = np.unique(hash_spans(data, start, end, lower=False), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_PARTS:
            self._clear()
        new = ~np.isin(unique, self.hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn([raw[a:b].decode() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist())], unique[new])
        return Parts(np.searchsorted(start, offsets), self.slot[np.searchsorted(self.hashes, unique)][part])

    def best(self, parts: Parts) -> list[list[tuple[int, tuple]]]:
        """The N best of every text: score, and which parts take which other segmentation.

        Changing a part costs at least its first gap, so only the N - 1 parts with
        the smallest gaps can differ from the best among the N best.
        """
        head, slot = parts
        totals = np.concatenate([[0], np.cumsum(self.score[slot, 0])])
        totals = (totals[head[1:]] - totals[head[:-1]]).tolist()
        if self.n == 1 or not len(slot):
            return [[(total, ())] for total in totals]
        gap = self.score[:, 0] - self.score[:, 1]
        # One number per part orders by gap, then place.
        key = np.minimum(gap[slot], (1 << 62) // len(slot) - 1) * len(slot) + np.arange(len(slot))
        lone, filled = self.score[slot, 1] == NONE, np.flatnonzero(np.diff(head))
        key[lone] = 1 << 62
        changes = [[] for _ in totals]
        for _ in range(self.n - 1):
            low = np.minimum.reduceat(key, head[filled])
            there = low < 1 << 62
            at = low[there] % len(slot)
            for text, place, scores in zip(filled[there].tolist(), at.tolist(), self.score[slot[at]].tolist()):
                changes[text].append((place, scores))
            key[at] = 1 << 62
        return [self._combine(total, listed) for total, listed in zip(totals, changes)]

    def _combine(self, total: int, changes: list[tuple[int, list[int]]]) -> list[tuple[int, tuple]]:
        out = [(0, ())]
        for at, scores in changes:
            out = heapq.nsmallest(self.n, ((cost + scores[0] - score, (*taken, (at, k)) if k else taken)
                                           for cost, taken in out for k, score in enumerate(scores) if score != NONE))
        return [(total - cost, taken) for cost, taken in out]

    def ids(self, parts: Parts, texts: np.ndarray, taken: Sequence[tuple] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Ids of segmentations, and where each ends.

        ``texts`` names the text of each segmentation, and ``taken`` what it changes in the best.
        """
        low, size = parts.head[texts], parts.head[texts + 1] - parts.head[texts]
        base = np.cumsum(size) - size
        slot = parts.slot[np.arange(size.sum()) + np.repeat(low - base, size)]
        choice = np.zeros(len(slot), dtype=np.int64)
        for row, changes in enumerate(taken):
            for at, k in changes:
                choice[base[row] + at - low[row]] = k
        first, count = self.first[slot, choice], self.count[slot, choice]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.known_ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)], ends[base + size]

    def raw_text(self, ids: np.ndarray) -> np.ndarray:
        """Bytes that a sequence of ids stands for, with the leading space of each text."""
        size = self.size[ids]
        return self.raw[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that a sequence of ids stands for."""
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=1)
def _segmenter(model: bytes, n: int) -> Segmenter:
    """The worker's segmenter, which keeps its parts from one task to the next."""
    return Segmenter(model, n)


@contextmanager
def _no_cycles():
    """Pause the cycle collector, which would walk the remembered parts over and over."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _spaced(texts: pa.Array) -> pa.Array:
    """Texts with a leading space; null and empty ones stay empty."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))


def segment(docs: DataFrame, model: bytes, n: int = 4) -> DataFrame:
    """``doc_id, rank, score, ids``: the up to ``n`` best segmentations of every text.

    Reads ``doc_id`` and ``text``.  Rank 1 is the best; equal scores keep the order in
    which the search finds them, which is the same in every run.  A null or empty text
    has one segmentation without ids.  Repeated rows are segmented each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model, n)
        for batch in batches:
            for low, data, offsets in chunks(_spaced(batch["text"])):
                parts = segmenter.parts(data, offsets)
                best = segmenter.best(parts)
                texts = np.repeat(np.arange(len(best)), [len(b) for b in best])
                ids, ends = segmenter.ids(parts, texts, [taken for b in best for _, taken in b] if n > 1 else ())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(low + texts)), pa.array([k for b in best for k in range(1, len(b) + 1)], pa.int32()),
                    pa.array([score / UNIT for b in best for score, _ in b], pa.float64()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()), ("ids", pa.list_(pa.int32()))])
    prepare(docs.sparkSession)
    docs = of_columns(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, rank int, score double, ids array<int>")


def segment_summary(docs: DataFrame, model: bytes, n: int = 4) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32, scores, exact, sizes, crcs`` of every text, without its ids.

    ``scores``, ``sizes`` (numbers of ids) and ``crcs`` (of the ids as little-endian 32-bit
    integers) are those of the ``n`` best segmentations, best first; ``n_tokens`` and
    ``ids_crc32`` repeat the best one's.  ``exact`` tells that all of them decode to the
    text.  Rows are treated as by :func:`segment`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model, n)
        for batch in batches:
            for low, data, offsets in chunks(_spaced(batch["text"])):
                parts = segmenter.parts(data, offsets)
                best = segmenter.best(parts)
                count = np.array([len(b) for b in best])
                head, texts = np.cumsum(count) - count, np.repeat(np.arange(len(best)), count)
                ids, ends = segmenter.ids(parts, texts, [taken for b in best for _, taken in b] if n > 1 else ())
                starts, text, size = np.append(0, ends[:-1]), segmenter.raw_text(ids), np.append(0, np.cumsum(segmenter.size[ids]))
                exact = np.array([np.array_equal(text[a:b], data[c:d]) for a, b, c, d in zip(
                    size[starts].tolist(), size[ends].tolist(), offsets[texts].tolist(), offsets[texts + 1].tolist())])
                raw = memoryview(ids.astype("<i4")).cast("B")
                crcs = np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], dtype=np.int64)
                lists = pa.array(np.append(head, len(texts)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(low, len(best)), pa.array((ends - starts)[head]), pa.array(crcs[head]),
                    pa.ListArray.from_arrays(lists, pa.array([score / UNIT for b in best for score, _ in b], pa.float64())),
                    pa.array(np.logical_and.reduceat(exact, head)),
                    pa.ListArray.from_arrays(lists, pa.array(ends - starts)), pa.ListArray.from_arrays(lists, pa.array(crcs))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        ("scores", pa.list_(pa.float64())), ("exact", pa.bool_()),
                        ("sizes", pa.list_(pa.int64())), ("crcs", pa.list_(pa.int64()))])
    prepare(docs.sparkSession)
    docs = of_columns(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, scores array<double>, exact boolean, "
                                "sizes array<long>, crcs array<long>")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model, 1)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(
                [segmenter.decode(ids or []) for ids in batch["ids"].to_pylist()], pa.string())})

    prepare(tokens.sparkSession)
    tokens = of_columns(tokens, "doc_id", "ids").select(F.col("doc_id").cast("long"), "ids")
    return tokens.mapInArrow(run, "doc_id long, text string")
