"""Compression of vectors to codes: product quantisation by active-entry Lloyd rounds.

Vectors are cut into equal parts, and every part position has a codebook.  A round
assigns each part to its nearest entry and then moves the entries to the means of
their parts.  Each part keeps its entry and exact distance between rounds.  Where that
entry has not moved, only the entries that have moved can be nearer, so only these
are compared with the stored distance; all other parts are compared with the whole
codebook.  Most entries rest after a few rounds, and with them most of the work.

All components are whole numbers, so distances, ties and means are exact.  Codebooks
are small and go through the driver; vectors and assignments stay in written tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import of_columns, prepare
from tributary.plans.common import run_dir, write_parquet

#: Vectors compared with a codebook at once.
ROWS = 4096
PLACED = "vec_id long, label int, v array<long>, entry array<int>, away array<long>"


def _lists(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of whole numbers; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _nested(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))


def distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all parts to all entries (exact below 2**53)."""
    left, right = parts.astype(float), book.astype(float)
    return ((left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T).astype(np.int64)


def reassign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray,
             away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and distance of each part of one position, the lower index among equals.

    ``entry`` and ``away`` hold the last assignment, ``moved`` tells which entries have
    changed since.  Entry -1 stands for none.
    """
    entry, away = entry.copy(), away.copy()
    lost = (entry < 0) | moved[entry]
    if lost.any():
        to_all = distances(parts[lost], book)
        entry[lost] = to_all.argmin(1)
        away[lost] = to_all.min(1)
    active, kept = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(kept):
        to_active = distances(parts[kept], book[active])
        best, near = active[to_active.argmin(1)], to_active.min(1)
        nearer = (near < away[kept]) | ((near == away[kept]) & (best < entry[kept]))
        entry[kept[nearer]], away[kept[nearer]] = best[nearer], near[nearer]
    return entry, away


def _assign(books: np.ndarray, moved: np.ndarray) -> Callable:
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS):
                batch = whole.slice(low, ROWS)
                v = _lists(batch["v"], parts * size).reshape(-1, parts, size)
                entry, away = _lists(batch["entry"], parts), _lists(batch["away"], parts)
                for p in range(parts):
                    entry[:, p], away[:, p] = reassign(v[:, p], books[p], moved[p], entry[:, p], away[:, p])
                yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "v": batch["v"],
                                       "entry": _nested(entry, pa.int32()), "away": _nested(away, pa.int64())})
    return run


def _sums(parts: int, entries: int, size: int) -> Callable:
    """Counts and component sums of each entry's parts, one set of rows per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(parts * entries, dtype=np.int64)
        total = np.zeros((parts * entries, size), dtype=np.int64)
        for batch in batches:
            v = _lists(batch["v"], parts * size).reshape(-1, size)
            owner = (_lists(batch["entry"], parts) + np.arange(parts) * entries).ravel()
            count += np.bincount(owner, minlength=len(count))
            order = np.argsort(owner, kind="stable")
            found, first = np.unique(owner[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(v[order], first, axis=0)
        used = np.flatnonzero(count)
        yield pa.record_batch({"slot": pa.array(np.repeat(used, size), pa.int32()),
                               "place": pa.array(np.tile(np.arange(size), len(used)), pa.int32()),
                               "n": np.repeat(count[used], size), "total": total[used].ravel()})
    return run


def _means(placed: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries after a round: floored means of their parts; unused entries stay."""
    parts, entries, size = books.shape
    sums = (placed.select("v", "entry").mapInArrow(_sums(parts, entries, size), "slot int, place int, n long, total long")
            .groupBy("slot", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
    slot, place, n, total = (sums[name].to_numpy() for name in ("slot", "place", "n", "total"))
    out = books.reshape(-1, size).copy()
    out[slot, place] = total // n
    return out.reshape(books.shape)


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and components.

    Reads ``vec_id``, ``embedding`` and ``label``; components count as ``floor(scale * x)``.
    The codebooks start from the ``entries`` smallest ids (of equal ids, the smaller
    vector first; null last).  Returns one row per vector: ``vec_id``, ``label``,
    ``code`` (one byte per part) and ``error``, the squared distance to the entries.

    Vectors that are null, or hold a null, NaN or infinity, are left out.  Repeated rows
    stay.  Shorter vectors are filled up with zeros to the longest, rounded up to whole
    parts.  Without any vector, the codebooks are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    prepare(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nothing = F.array_repeat(F.lit(-1), parts)
    folder = run_dir(vectors.sparkSession, "vector-codes")
    placed = write_parquet(
        of_columns(vectors, "vec_id", "embedding", "label").filter("embedding is not null").filter(finite)
        .select(F.col("vec_id").cast("long"), F.col("label").cast("int"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
                nothing.alias("entry"), nothing.cast("array<long>").alias("away")), f"{folder}/vectors")
    longest = placed.agg(F.max(F.size("v"))).first()[0] or 0
    size = -(-longest // parts)
    first = placed.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()["v"]
    books = _lists(first.combine_chunks(), parts * size).reshape(len(first), parts, size).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], dtype=bool)
    if len(first):
        for n in range(rounds + 1):
            placed = write_parquet(placed.mapInArrow(_assign(books, moved), PLACED), f"{folder}/round-{n}")
            if n < rounds:
                after = _means(placed, books)
                books, moved = after, (after != books).any(axis=2)
    code = F.concat(*[F.substring(F.unhex(F.lpad(F.hex(F.element_at("entry", p + 1)), 2, "0")), 1, 1) for p in range(parts)])
    return placed.select("vec_id", "label", code.alias("code"), F.aggregate(
        "away", F.lit(0).cast("long"), lambda s, x: s + x).alias("error")), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all rows of the same label (nulls together)."""
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
