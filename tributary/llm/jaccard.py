"""Exact Jaccard self-join of documents on word shingles, by metric regions.

The Jaccard distance is a metric, but unrelated texts all lie at distance 1 from
each other, so distances to a few sampled pivots cannot tell them apart.  The
pivots are therefore found from the sets themselves:

1. All shingles have one order, those of rare words first.  A set that is close enough to
   another one shares with it a shingle among its first few: so many as a linked set
   may lack, and one more.  The smallest document with a shingle in that window is a
   pivot for all others that have it there.
2. A document joins the region of each of its pivots.  Boundary documents are so
   replicated to every region in which a partner may lie.
3. Inside a region, documents are ordered by distance to one of them.  By the
   triangle inequality, only those within the link distance on that order are
   compared.  Regions above a size limit are first cut into pairs of blocks.

Before texts move to their regions, documents are compared there by size and by a sketch of
one parity bit per hash slice of the set.  Each shingle that only one of two sets has
flips one bit, so the sketches of linked sets differ little.  The texts of documents
without a possible partner stay where they are.

Documents with equal sets are joined as one and get the same component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import regions, shared_keys
from tributary.llm.components import components
from tributary.llm.text import chunks, mix, of_columns, prepare, words
from tributary.plans.common import run_dir, write_step

#: Counters that tell frequent words from others; words share them by hash.
COUNTERS = 1 << 18
#: Bits of the sketches of small and usual sets, which have up to twice as many shingles.
#: Larger sets have a bit for each shingle.
SMALL_BITS, SKETCH_BITS = 256, 1024
#: Partial tables of counters that reach the driver.
PARTIAL_TABLES = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int, rank: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``(row, hash)`` of the distinct shingles of each text, ordered by both.

    A text of fewer than ``width`` words has its whole word sequence as one shingle.
    With the ranks of the words' counters, each shingle's sum of them comes third.
    """
    found = words(data, offsets)
    count = np.bincount(found.row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    room = count[found.row] - (np.arange(len(found.row)) - first[found.row])
    head = (room >= width) | (np.arange(len(found.row)) == first[found.row])
    at = np.flatnonzero(head)
    size = np.minimum(room[at], width)
    value = size.astype(np.uint64)
    padded = np.concatenate([found.hash, np.zeros(width, np.uint64)])
    often = np.zeros(len(at), dtype=np.int32)
    for k in range(width):
        if rank is not None:
            often += np.where(k < size, rank[_counter(padded[at + k])], 0)
        value = np.where(k < size, mix(value * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), value)
    row = found.row[at]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    keep = np.ones(len(row), dtype=bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return (row[keep], value[keep]) if rank is None else (row[keep], value[keep], often[order][keep])


def _counter(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


class Counters:
    """How many values of one task fall on each counter, as a row of ``part int, counts binary``."""

    def __init__(self) -> None:
        self.total, self.some = np.zeros(COUNTERS, dtype=np.int64), 0

    def add(self, values: np.ndarray) -> None:
        self.total += np.bincount(_counter(values), minlength=COUNTERS)
        self.some = self.some * 31 + len(values)

    def row(self) -> dict[str, pa.Array]:
        return {"part": pa.array([self.some % PARTIAL_TABLES], pa.int32()), "counts": pa.array([self.total.tobytes()], pa.binary())}


def summed_counts(rows: DataFrame) -> np.ndarray:
    """The sum of the counters of all tasks."""
    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for table in tables:
            for counts in table["counts"]:
                total = np.frombuffer(counts.as_py(), dtype=np.int64) + (0 if total is None else total)
        # Tasks without a table send none, however many there are.
        if total is not None:
            yield pa.record_batch({"counts": [total.tobytes()]})

    rows = rows.select("part", "counts").repartition(PARTIAL_TABLES, "part").mapInArrow(add, "counts binary").collect()
    return sum((np.frombuffer(r["counts"], dtype=np.int64) for r in rows), np.zeros(COUNTERS, dtype=np.int64))


def hash_counts(docs: DataFrame, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How many of the values that ``hashes`` finds in chunks of text fall on each counter, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counters()
        for batch in batches:
            for _, data, offsets in chunks(batch["text"]):
                counters.add(hashes(data, offsets))
        yield pa.record_batch(counters.row())

    return summed_counts(docs.select("text").mapInArrow(count, "part int, counts binary"))


def ranks(counts: np.ndarray) -> np.ndarray:
    """Ranks of the counters, from 0 to 511, in steps of a sixteenth of a doubling."""
    return np.minimum(16 * np.log2(1 + counts), 511).astype(np.uint16)


def _window_keys(row: np.ndarray, value: np.ndarray, count: np.ndarray, percent: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, shingle)`` of the rarest shingles of each set, one more than a linked set may lack."""
    order = np.lexsort((value, often, row))
    row, value = row[order], value[order]
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    kept = place <= (count - -(-count * percent // 100))[row]
    return row[kept], value[kept]


def _features(width: int, percent: int, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                n = len(offsets) - 1
                row, value, often = shingle_sets(data, offsets, width, rank)
                count = np.bincount(row, minlength=n)
                prints = np.zeros((2, n), dtype=np.uint64)
                np.add.at(prints[0], row, mix(value))
                np.add.at(prints[1], row, mix(value ^ np.uint64(0xD6E8FEB86659FD93)))
                owner, key = _window_keys(row, value, count, percent, often)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, n), "n_shingles": pa.array(count, pa.int64()),
                    "print_a": prints[0].view(np.int64), "print_b": prints[1].view(np.int64),
                    "sketch": pa.array(_sketches(row, value, count), pa.binary()),
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(key.view(np.int64)))})
    return run


def _packed_keys(n: int):
    """The keys of all sets for ``n`` parts, each with its place in the order of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["keys"].value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            yield shared_keys.pack(batch["print_a"].to_numpy()[owner], batch["n_shingles"].to_numpy()[owner], place,
                                   batch["keys"].flatten().to_numpy().view(np.uint64), n)
    return run


def _may_meet(percent: int):
    """Whether two sets may be linked whose first common shingle has these places."""
    def close(n: np.ndarray, at: np.ndarray, m: np.ndarray, to: np.ndarray) -> np.ndarray:
        # What comes before is in one set only, and so is what one has more behind.
        return at + to + np.abs(n - at - m + to) <= (100 - percent) * (n + m) // (100 + percent)
    return close


def _sketches(row: np.ndarray, value: np.ndarray, count: np.ndarray) -> list[bytes]:
    """A sketch for each set: the parity of its shingles in each hash slice."""
    def parity(slot: np.ndarray, size: int) -> np.ndarray:
        return np.packbits((np.bincount(slot, minlength=size) & 1).astype(bool), bitorder="little")

    usual = parity(row * SKETCH_BITS + (value % np.uint64(SKETCH_BITS)).astype(np.int64), len(count) * SKETCH_BITS)
    usual = usual.reshape(len(count), SKETCH_BITS // SMALL_BITS, -1)
    small = np.bitwise_xor.reduce(usual, axis=1)
    out = [(s if n <= 2 * SMALL_BITS else u).tobytes() for s, u, n in zip(small, usual, count.tolist())]
    first = np.cumsum(count) - count
    for at in np.flatnonzero(count > 2 * SKETCH_BITS).tolist():
        size = 1 << int(count[at] - 1).bit_length()
        out[at] = parity((value[first[at]:first[at] + count[at]] % np.uint64(size)).astype(np.int64), size).tobytes()
    return out


def _apart(a: np.ndarray, b: np.ndarray) -> int:
    """Differing bits of two sketches; the longer one is folded to the size of the other."""
    a, b = sorted((a, b), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _may_link(percent: int):
    """Whether the sketches and sizes of two sets allow a link."""
    def compare(rows: pa.Table):
        size = rows["weight"].to_numpy()
        raw = [np.frombuffer(sketch, dtype=np.uint64) for sketch in rows["sketch"].to_pylist()]
        bits = np.array([64 * len(sketch) for sketch in raw])
        small = np.array([np.bitwise_xor.reduce(sketch.reshape(-1, SMALL_BITS // 64), axis=0) for sketch in raw])
        usual = np.zeros((len(raw), SKETCH_BITS // 64), dtype=np.uint64)
        for at in np.flatnonzero(bits == SKETCH_BITS).tolist():
            usual[at] = raw[at]

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            even = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            # Of the shingles of two linked sets, so many are in one set only.
            most = (100 - percent) * (size[a] + size[b]) // (100 + percent)
            even &= np.bitwise_count(small[a] ^ small[b]).sum(axis=1, dtype=np.int64) <= most
            least, top = np.minimum(bits[a], bits[b]), np.maximum(bits[a], bits[b])
            both = np.flatnonzero(even & (least == SKETCH_BITS) & (top == SKETCH_BITS))
            even[both] = np.bitwise_count(usual[a[both]] ^ usual[b[both]]).sum(axis=1, dtype=np.int64) <= most[both]
            for at in np.flatnonzero(even & (least > SMALL_BITS) & (top > SKETCH_BITS)).tolist():
                even[at] = _apart(raw[a[at]], raw[b[at]]) <= most[at]
            return even
        return near
    return compare


def _link_sets(width: int, percent: int):
    def one(table: pa.Table) -> np.ndarray:
        parts = []
        for first, data, offsets in chunks(table["text"]):
            row, value = shingle_sets(data, offsets, width)
            parts.append((row + first, value))
        row, value = (np.concatenate(p) for p in zip(*parts))
        return link_sets(row, value, table.num_rows, percent)

    def run(table: pa.Table, ends: np.ndarray) -> np.ndarray:
        starts = [0, *ends[:-1].tolist()]
        return np.concatenate([low + one(table.slice(low, high - low)) for low, high in zip(starts, ends.tolist())])
    return run


def link_sets(row: np.ndarray, value: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Groups of sets joined by links, as each set's first group member."""
    size = np.bincount(row, minlength=n)
    _, column, often = np.unique(value, return_inverse=True, return_counts=True)
    shared = often[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    # The distance of every set to the first orders the region.
    in_first = np.zeros(column.max(initial=-1) + 1, dtype=bool)
    in_first[column[row == 0]] = True
    both = np.bincount(row, weights=in_first[column], minlength=n)
    both[0] = size[0]
    apart = 1 - both / np.maximum(size + size[0] - both, 1)
    order = np.argsort(apart, kind="stable")
    place = np.argsort(order)
    common = np.zeros((n, n), dtype=np.float32)
    last = np.searchsorted(apart[order], apart[order] + (100 - percent) / 100 + 1e-9, side="right")
    by_column = np.argsort(column, kind="stable")
    row, column = place[row[by_column]], column[by_column]
    step = max(1, 4_000_000 // n)
    for low in range(0, len(in_first), step):
        part = slice(*np.searchsorted(column, [low, low + step]))
        has = np.zeros((n, min(step, len(in_first) - low)), dtype=np.float32)
        has[row[part], column[part] - low] = 1
        for top in range(0, n, 256):
            end = last[min(top + 256, n) - 1]
            common[top:top + 256, top:end] += has[top:top + 256] @ has[top:end].T
    size = size[order]
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    linked |= linked.T
    group = np.empty(n, dtype=np.int64)
    group[order] = order[regions.groups_of(linked)]
    return group


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id`` with
    one row per input row.  ``component_id`` is the smallest id reachable by links.
    A null, empty or blank text has no shingles, links with nothing and is its own
    component.  Rows that repeat an id count as further documents of that id.
    Rows without an id are left out.
    """
    spark = prepare(docs.sparkSession)
    folder = run_dir(spark, "jaccard")
    docs = of_columns(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    counts = hash_counts(docs, lambda data, offsets: words(data, offsets).hash)
    sets = write_step(docs.mapInArrow(
        _features(width, percent, ranks(counts)),
        "doc_id long, n_shingles long, print_a long, print_b long, sketch binary, keys array<long>"), f"{folder}/sets")
    first = write_step(sets.filter("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b")
                          .agg(F.min("doc_id").alias("id"), F.max("sketch").alias("sketch")), f"{folder}/first")
    # Keys meet by set fingerprint, so that exact copies count once there.
    parts = shared_keys.parts(int(counts.sum()) * (100 - percent) // 100)
    met = write_step(shared_keys.meet(sets.select("print_a", "n_shingles", "keys").mapInArrow(_packed_keys(parts), shared_keys.SCHEMA),
                                      parts, _may_meet(percent)).distinct(), f"{folder}/met")
    first_of = first.select(F.col("print_a").alias("print"), "id", F.col("n_shingles").alias("weight"), "sketch")
    members = met.withColumnRenamed("id", "print").join(first_of.drop("sketch"), "print").select("pivot", "id", "weight")
    # Regions are cut by ids and sizes; the sketches move once, to their tiles.
    placed = regions.tiles(members).join(first_of.drop("print"), "id")
    tiles = write_step(regions.with_partner(placed, _may_link(percent)), f"{folder}/tiles")
    # The condition holds for all tiles.  With one, Spark builds a Bloom filter of their ids.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(tiles.filter("i >= 0"), "id", "left_semi")
    linked = components(regions.solve(tiles, texts, _link_sets(width, percent)))
    merged = first.join(linked, "id", "left").select(
        "n_shingles", "print_a", "print_b", F.coalesce("component", "id").alias("component_id"))
    return (sets.drop("keys", "sketch").join(merged, ["n_shingles", "print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
