"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.  A
text is cut into windows of a few words, and each is compressed with both.  Where
the toxic dictionary saves more than a few bytes, the window resembles what marks
toxic texts.  The savings per window, calibrated on labelled texts that the
dictionaries were not trained on, give the score.

zstandard's own trainer fills a dictionary with what is frequent, which in toxic
texts is mostly ordinary language.  So the content is selected here: words with
segments that far more toxic than ordinary texts hold.  Both dictionaries then get
the same ordinary words, so that these cost the same with either.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import chunks, of_columns, prepare, spans

WINDOW_WORDS = 6
#: Bytes of a window saved by the toxic dictionary that count as chance, and that count at most.
CHANCE, MOST = 1, 6
SEGMENT = 5
#: Log-likelihood ratio from which a segment marks toxic texts, also as a share of the greatest.
MARK, MARK_SHARE = 24, 1 / 30
#: How much larger a share of toxic than of ordinary texts must hold a marking word or segment.
TIMES = 20
LEVEL = 5
TOXIC_BYTES, ORDINARY_BYTES = 4096, 8192

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Model:
    """Dictionary contents and the calibration ``1 / (1 + exp(-(bias + slope * sqrt(savings))))``."""

    toxic: bytes
    ordinary: bytes
    bias: float
    slope: float


class Meter:
    """Measures windows with both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.by_class = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False) for content in (toxic, ordinary)]

    def savings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean bytes per window, beyond chance, that the toxic dictionary saves; 0 without words."""
        n = len(offsets) - 1
        row, start, end = spans(data, offsets)
        if not len(row):
            return np.zeros(n)
        count = np.bincount(row, minlength=n)
        place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        head = np.flatnonzero(place % WINDOW_WORDS == 0)
        tail = np.append(head[1:], len(row)) - 1
        cuts = np.column_stack([start[head], end[tail] - start[head]]).astype(np.uint64)
        windows = zstandard.BufferWithSegments(_LOWER[data].tobytes(), cuts.tobytes())
        toxic, ordinary = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(head))
                           for c in self.by_class)
        saved = np.clip(ordinary - toxic - CHANCE, 0, MOST)
        owner = row[head]
        return np.bincount(owner, saved, n) / (np.bincount(owner, minlength=n) + 2)


def _ratio(toxic: int, ordinary: int, n_toxic: int, n_ordinary: int) -> float:
    """Log-likelihood ratio of two shares against one common share."""
    def likely(k: int, n: int, p: float) -> float:
        return (k * math.log(p) if k else 0) + ((n - k) * math.log(1 - p) if n > k else 0)
    common = (toxic + ordinary) / (n_toxic + n_ordinary)
    return 2 * (likely(toxic, n_toxic, toxic / n_toxic) + likely(ordinary, n_ordinary, ordinary / n_ordinary)
                - likely(toxic, n_toxic, common) - likely(ordinary, n_ordinary, common))


class Statistics:
    """In how many toxic and ordinary texts each word and segment occurs."""

    def __init__(self, texts: Sequence[tuple[str, bool]] = ()):
        self.n, self.words, self.segments = [0, 0], (Counter(), Counter()), (Counter(), Counter())
        for text, toxic in texts:
            found = {w.decode().strip(".,;:!?") for w in text.encode().lower().split()}
            kind = 0 if toxic else 1
            self.n[kind] += 1
            self.words[kind].update(found)
            self.segments[kind].update({w[i:i + SEGMENT] for w in found for i in range(len(w) - SEGMENT + 1)})

    def add(self, other: Statistics) -> Statistics:
        for kind in (0, 1):
            self.n[kind] += other.n[kind]
            self.words[kind].update(other.words[kind])
            self.segments[kind].update(other.segments[kind])
        return self


def train_dictionaries(seen: Statistics) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary."""
    n, words, segments = seen.n, seen.words, seen.segments
    ratios = {s: _ratio(k, segments[1][s], *n) for s, k in segments[0].items()
              if k / n[0] > TIMES * segments[1][s] / n[1]}
    least = max(MARK, MARK_SHARE * max(ratios.values(), default=0))
    marks = {s for s, ratio in ratios.items() if ratio >= least}

    def content(listed: Iterator[str], room: int) -> bytes:
        kept = []
        for word in listed:
            room -= len(word.encode()) + 1
            if room < 0:
                break
            kept.append(word)
        return " ".join([*reversed(kept), ""]).encode()

    marked = [w for w, k in sorted(words[0].items(), key=lambda x: (-x[1], x[0]))
              if k / n[0] > TIMES * words[1][w] / n[1] and any(w[i:i + SEGMENT] in marks for i in range(len(w) - SEGMENT + 1))]
    common = [w for w, _ in sorted(words[1].items(), key=lambda x: (-x[1], x[0])) if len(w) > 3]
    special, shared = content(iter(marked), TOXIC_BYTES), content(iter(common), ORDINARY_BYTES)
    # What both share lies at the same place in both, so it costs the same.
    filler = content(iter(common[shared.count(b" "):]), len(special))
    return special + shared, filler.ljust(len(special)) + shared


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, with a weak pull of the slope to 0."""
    design, at = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        pull = np.array([1e-3, 1e-2])
        slope = design.T @ (y - p) - pull * at
        at = at + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), slope)
    return float(at[0]), max(float(at[1]), 0.0)


def fit(texts: Sequence[str], toxic: Sequence[bool]) -> Model:
    """Train on labelled texts; without texts of both kinds, the score is the share of toxic ones."""
    both = list(dict(zip(texts, toxic)).items())
    halves, scores, labels = (both[::2], both[1::2]), [], []
    if min(sum(y == kind for _, y in half) for half in halves for kind in (True, False)) == 0:
        share = (sum(map(bool, toxic)) + 1) / (len(toxic) + 2)
        return Model(b"", b"", math.log(share / (1 - share)), 0.0)
    counted = [Statistics(half) for half in halves]
    for trained, scored in zip(counted, halves[::-1]):
        meter = Meter(*train_dictionaries(trained))
        for _, data, offsets in chunks(pa.array([t for t, _ in scored], pa.string())):
            scores.append(meter.savings(data, offsets))
        labels += [y for _, y in scored]
    bias, slope = _calibrate(np.sqrt(np.concatenate(scores)), np.array(labels, dtype=float))
    return Model(*train_dictionaries(counted[0].add(counted[1])), bias, slope)


def train_model(docs: DataFrame, labels: DataFrame, sample: int = 5_000) -> Model:
    """Fit on at most ``sample`` labelled rows, chosen by a hash of the id.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``toxic`` (0 or 1) of
    ``labels``.  Rows with a null in any of these are left out.
    """
    marked = of_columns(labels, "doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (of_columns(docs, "doc_id", "text").dropna().join(F.broadcast(marked), "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    return fit(rows["text"].to_pylist(), [t == 1 for t in rows["toxic"].to_pylist()])


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = Meter(model.toxic, model.ordinary)
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                saved = meter.savings(data, offsets) if model.slope else np.zeros(len(offsets) - 1)
                score = 1 / (1 + np.exp(-(model.bias + model.slope * np.sqrt(saved))))
                part = batch.slice(first, len(score))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "score"])
    return run


def score_toxicity(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The ``keep`` columns (``text`` among them) of every row, and ``score``.

    ``score`` is the chance that the text is toxic; a kept column of that name is
    replaced.  Whole texts are scored.  Null and empty texts get the score of a text
    without any toxic window.
    """
    prepare(docs.sparkSession)
    kept = of_columns(docs, *[name for name in keep if name != "score"])
    return kept.mapInArrow(_score(model), kept.select("*", F.lit(0.0).alias("score")).schema)
