"""Items that have a key in common, found with few bytes moved per key.

Most keys of a corpus belong to one item only.  So each task packs its keys by hash into one
binary value per part of all keys, and only the items that meet at a key come out as
rows.  Where an item has a key tells, without its content, most of those apart that
cannot be close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that one part holds on average.
PART_KEYS = 2_000_000
#: Items with the same key from which all count as close here.
OFTEN = 100
#: Sizes and places from which an item may be close to any other.
UNKNOWN = 65_535
POSTING = np.dtype([("key", "<u4"), ("id", "<i8"), ("size", "<u2"), ("place", "<u2")])
SCHEMA = "part int, postings binary"


def parts(keys: int) -> int:
    """Number of parts for so many keys."""
    return 1 + keys // PART_KEYS


def pack(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray, keys: np.ndarray, n: int) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for keys, each with its item's id and size and its place in the item.

    A key at a negative place has no certain one.  Keys are evenly spread 64-bit hashes.
    """
    part = (keys % np.uint64(n)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    rows = np.empty(len(keys), dtype=POSTING)
    # Items that meet by a clash of the shorter keys are told apart when they are compared.
    rows["key"], rows["id"] = (keys // np.uint64(n)).astype(np.uint32)[order], ids[order]
    rows["size"] = np.where(places < 0, UNKNOWN, np.minimum(sizes, UNKNOWN))[order]
    rows["place"] = np.clip(places, 0, UNKNOWN)[order]
    used, first = np.unique(part[order], return_index=True)
    ends = (np.append(first, len(keys)) * POSTING.itemsize).astype(np.int32)
    data = [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())]
    return pa.record_batch({"part": pa.array(used), "postings": pa.Array.from_buffers(pa.binary(), len(used), data)})


def _shared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct postings whose key occurs more than once, by key, and how often it does."""
    rows = rows[np.argsort(rows["key"].astype(np.uint64) << np.uint64(32) | rows["id"].astype(np.uint64) & np.uint64(0xFFFFFFFF))]
    rows = rows[np.repeat(*_more_than_one(rows["key"]))]
    rows = rows[np.append(True, rows[1:] != rows[:-1])[:len(rows)]]
    more, times = _more_than_one(rows["key"])
    return rows[np.repeat(more, times)], times[more]


def _more_than_one(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each run of equal keys has several, and its length."""
    times = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))) if len(key) else np.zeros(0, np.int64)
    return times > 1, times


def _met(rows: np.ndarray, times: np.ndarray, many: int, close: Callable[..., np.ndarray]) -> pa.RecordBatch:
    """``(pivot, id)`` of the items that are close to another one with the same key."""
    end = np.repeat(np.cumsum(times), times)
    found = np.repeat(times > many, times)
    at, step = np.flatnonzero(~found), 1
    size, place = rows["size"].astype(np.int64), rows["place"].astype(np.int64)
    while len(at := at[at + step < end[at]]):
        to = at + step
        near = (size[at] == UNKNOWN) | (size[to] == UNKNOWN) | close(size[at], place[at], size[to], place[to])
        found[at[near]] = found[to[near]] = True
        step += 1
    ids, key = rows["id"][found], rows["key"][found]
    _, times = _more_than_one(key)
    pivot = np.minimum.reduceat(ids, np.cumsum(times) - times) if len(ids) else ids
    pairs = np.unique(np.stack([np.repeat(pivot, times), ids]), axis=1) if len(ids) else np.zeros((2, 0), np.int64)
    return pa.record_batch({"pivot": pairs[0], "id": pairs[1]})


def meet(packed: DataFrame, n: int, close: Callable[..., np.ndarray]) -> DataFrame:
    """``(pivot, id)`` of the items that may be close to another one with a common key.

    ``packed`` has the rows of :func:`pack` for ``n`` parts.  ``close`` tells from the sizes of two
    items and the places of a key in them (size, place, size, place) whether they may be.  Of
    two close items, one common key at least must pass; both then get its pivot, the smallest
    item there.  Rows may repeat.
    """
    room, many = 4 * PART_KEYS, OFTEN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new, most = np.empty(0, POSTING), [], room
        often = np.empty(0, POSTING)
        for batch in batches:
            for value in batch["postings"]:
                new.append(np.frombuffer(value.as_buffer(), POSTING))
            if len(held) + sum(map(len, new)) > most:
                # The items of a very frequent key leave at once, all with the pivot that it has now.
                held, new = np.concatenate([held, *new]), []
                held = held[np.lexsort((held["id"], held["key"]))]
                held = held[np.append(True, held[1:] != held[:-1])]
                _, times = _more_than_one(held["key"])
                first = held[np.cumsum(times) - times][times > many]
                often = np.concatenate([often, first[~np.isin(first["key"], often["key"])]])
                often = often[np.argsort(often["key"])]
                known = np.isin(held["key"], often["key"])
                gone, held = held[known], held[~known]
                yield pa.record_batch({"pivot": often["id"][np.searchsorted(often["key"], gone["key"])], "id": gone["id"]})
                most = max(most, 2 * len(held))
        held = np.concatenate([held, *new])
        known = np.isin(held["key"], often["key"])
        gone = held[known]
        if len(gone):
            yield pa.record_batch({"pivot": often["id"][np.searchsorted(often["key"], gone["key"])], "id": gone["id"]})
        yield _met(*_shared(held[~known]), many, close)

    return packed.repartitionById(n, "part").mapInArrow(run, "pivot long, id long")
