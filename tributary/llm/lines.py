"""Near-duplicate lines across a corpus: one occurrence of each group is kept.

Lines are compared by their letters only.  All word pairs have one order, those of
rare words first, and lines meet at equal pairs among the first few of each.  An edited word
touches two pairs of a line at most.  So no close lines are missed with one pair more
than the allowed edits may touch.

Lines that meet at a pair are first compared by sketches with one parity bit per hash
slice of their words, in which close lines differ little.  Only those with a possible
partner are then verified by the edit distance of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import regions, shared_keys
from tributary.llm.components import components
from tributary.llm.jaccard import Counters, _counter, summed_counts
from tributary.llm.jaccard import ranks as _ranks
from tributary.llm.text import chunks, hash_spans, mix, of_columns, prepare
from tributary.plans.common import run_dir, write_step

#: Columns of a line's sketch, of 64 bits each.
SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]
#: Letters from which a line of few words loses its exact copies.
LEAST_LETTERS = 20
#: Bits per line by which lines are told apart before their words are compared, and words from which these tell too little.
LINE_BITS, LONG = 1024, 512
#: Pairs of lines, and words of them, that are compared at once.
PAIRS, BAND_ITEMS = 5_000, 50_000
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Letters in lower case, and zero for all other bytes.
_LETTERS = bytes(0 if _NOT_LETTER[i] else i + 32 if i < 91 else i for i in range(256))
_LOW_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], dtype=np.uint64)
#: Bytes up to which words are hashed eight bytes at a time.
USUAL_BYTES = 64


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in text order."""
    plain = data.tobytes().translate(_LETTERS) + bytes(8)
    inside = np.frombuffer(plain, dtype=np.uint8, count=len(data)) != 0
    first, last = inside.copy(), inside.copy()
    np.greater(inside[1:], inside[:-1], out=first[1:])
    np.greater(inside[:-1], inside[1:], out=last[:-1])
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    size, eight = end - start, np.ndarray(len(data) + 1, "<u8", plain, strides=(1,))
    word = mix((eight[start] & _LOW_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more = np.flatnonzero((size > 8) & (size <= USUAL_BYTES))
    for at in range(8, USUAL_BYTES, 8):
        word[more] = mix(word[more] * np.uint64(0x9E3779B97F4A7C15) + (eight[start[more] + at] & _LOW_BYTES[np.minimum(size[more] - at, 8)]))
        more = more[size[more] > at + 8]
    if len(more := np.flatnonzero(size > USUAL_BYTES)):
        word[more] = hash_spans(data, start[more], end[more])
    return start, end, word


def _width(percent: int) -> int:
    """Words per key: pairs, or single words where the allowed edits may touch every pair."""
    return 2 if percent >= 75 else 1


def _keys(word: np.ndarray, line: np.ndarray, count: np.ndarray, percent: int, rank: np.ndarray,
          pairs: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(line, key, place)`` of the rarest keys of each line, one more than the allowed edits may touch or ``pairs``.

    The place is the number of words before the key, or -1 where the line has the key again.
    """
    width = _width(percent)
    at = np.flatnonzero(line[:len(line) - width + 1] == line[width - 1:])
    often = rank[_counter(word)]
    key, total = np.full(len(at), width, dtype=np.uint64), np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word[at + k])
        total += often[at + k]
    owner = line[at]
    # One number orders by line (28 bits), frequency (10) and the first bits of the key.
    order = np.argsort(owner.astype(np.uint64) << np.uint64(36) | total << np.uint64(26) | key >> np.uint64(38))
    # Keys stay with their line, whose order does not change.
    head = np.searchsorted(line, np.arange(len(count)))
    key, before = key[order], at[order] - head[owner]
    new = np.ones(len(key) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    before[~new[1:]] = -1
    new = new[:-1]
    owner, key, before = owner[new], key[new], before[new]
    place = np.arange(len(key)) - np.searchsorted(owner, np.arange(len(count)))[owner]
    kept = place <= (width * (100 - percent) * count // 100)[owner]
    if pairs is not None:
        kept &= place < pairs
    return owner[kept], key[kept], before[kept]


def _long_lines(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, ...], least: int) -> tuple[np.ndarray, ...]:
    """Of the lines long enough to be duplicates: row, number, first word, word count and fingerprint; then all their words."""
    start, end, word = words
    breaks = np.flatnonzero(data == 10)
    line = np.sort(np.concatenate([offsets[:-1], breaks]))
    head = np.searchsorted(start, line)
    count = np.diff(np.append(head, len(start)))
    line, head, count = line[count > 0], head[count > 0], count[count > 0]
    long = count >= least
    if not long.all():
        # Bytes that continue a character are no letters of their own.
        letters = end - start if data.max() < 128 else np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.stack([start, end])], axis=0)[0]
        long |= np.add.reduceat(letters, head) >= LEAST_LETTERS
    word, line, count = word[np.repeat(long, count)], line[long], count[long]
    row = np.searchsorted(offsets, line, side="right") - 1
    number = np.searchsorted(breaks, line, side="right") - np.searchsorted(breaks, offsets[row])
    head = np.cumsum(count) - count
    place = np.arange(len(word)) - np.repeat(head, count)
    print_ = np.add.reduceat(mix(word + mix(place.astype(np.uint64))), head) if len(head) else word
    return row, number, head, count, print_, word


def _packed_keys(percent: int, least: int, rank: np.ndarray, pairs: int | None, n: int):
    """The keys of all lines for ``n`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in chunks(batch["text"]):
                *_, count, print_, word = _long_lines(data, offsets, _words(data, offsets), least)
                # Copies have the same keys, which are needed once.
                once = np.zeros(len(count), dtype=bool)
                once[np.unique(print_, return_index=True)[1]] = True
                once &= count >= least
                line = np.repeat(np.arange(len(count)), count)
                owner, key, place = _keys(word[once[line]], line[once[line]], count, percent, rank, pairs)
                found.append((print_.view(np.int64)[owner], count[owner], place, key))
            if found:
                yield shared_keys.pack(*map(np.concatenate, zip(*found)), n)
    return run


def _may_meet(percent: int):
    """Whether two lines may be linked that keep a common key at these places."""
    def close(n: np.ndarray, at: np.ndarray, m: np.ndarray, to: np.ndarray) -> np.ndarray:
        # Each word more before the key takes an edit, and so does each behind it.
        return np.abs(at - to) + np.abs(n - at - m + to) <= (100 - percent) * np.maximum(n, m) // 100
    return close


def _features(least: int):
    """Features of all lines; the last row of a task has no line, but the counters of all its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counters()
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                words = _words(data, offsets)
                counters.add(words[2])
                row, number, head, count, print_, word = _long_lines(data, offsets, words, least)
                if not len(row):
                    continue
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(first + row)),
                    "text_hash": batch["text_hash"].take(pa.array(first + row)),
                    "line": pa.array(number, pa.int32()), "print": print_.view(np.int64),
                    "n_words": pa.array(count, pa.int32()),
                    **dict(zip(SKETCH, _sketches(word, head).view(np.int64))),
                    "part": pa.nulls(len(row), pa.int32()), "counts": pa.nulls(len(row), pa.binary())})
        none = {name: pa.nulls(1, pa.int32() if name in ("line", "n_words") else pa.int64())
                for name in ("doc_id", "text_hash", "line", "print", "n_words", *SKETCH)}
        yield pa.record_batch(none | counters.row())
    return run


def _sketches(word: np.ndarray, head: np.ndarray) -> np.ndarray:
    """One row per column of ``SKETCH``: the parity bits of the words from each ``head`` to the next."""
    bit, column = np.uint64(1) << (word & np.uint64(63)), word >> np.uint64(62)
    return np.stack([np.bitwise_xor.reduceat(np.where(column == k, bit, np.uint64(0)), head) for k in range(len(SKETCH))])


def _near(size: np.ndarray, sketch: np.ndarray, percent: int):
    """Whether the sketches and lengths of two lines allow a link."""
    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most = np.maximum(size[a], size[b])
        # An edit takes one word away and adds another at most.
        apart = np.bitwise_count(sketch[:, a] ^ sketch[:, b]).sum(axis=0, dtype=np.int64)
        return (apart <= 2 * ((100 - percent) * most // 100)) & (100 * np.minimum(size[a], size[b]) >= percent * most)
    return near


def _may_link(percent: int):
    def compare(rows: pa.Table):
        size = rows["weight"].to_numpy().astype(np.int64)
        return _near(size, np.stack([rows[name].to_numpy() for name in SKETCH]).view(np.uint64), percent)
    return compare


def edit_distance(a: list, b: list) -> int:
    """Levenshtein distance of two sequences, with one bit per item of ``a`` in parallel."""
    if not a:
        return len(b)
    places, full, top = {}, (1 << len(a)) - 1, 1 << (len(a) - 1)
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    up, down, distance = full, 0, len(a)
    for item in b:
        match = places.get(item, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & top) - bool(less & top)
        more = more << 1 | 1
        up, down = (less << 1 | ~((match | down) | more)) & full, more & (match | down)
    return distance


def _band_distances(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, most: int) -> np.ndarray:
    """Edit distances of the rows of ``a`` (``n`` items each) and ``b`` (``m``, no more than ``n``), exact up to ``most``.

    Like :func:`edit_distance`, for all rows at once and only for the items up to ``most`` (31
    at most, and no more than ``n``) places apart, whose bits move along with the diagonal.
    """
    one, high = np.uint64(1), np.uint64(63)
    beside = np.full((len(a), 63 - most), -1, dtype=a.dtype)
    a = np.concatenate([beside, a, np.full((len(a), 64), -1, dtype=a.dtype)], axis=1)
    up, down = np.full(len(a), (1 << 64) - (1 << 63 - most), dtype=np.uint64), np.zeros(len(a), dtype=np.uint64)
    distance = np.full(len(a), most)
    for i in range(b.shape[1]):
        match = np.packbits(a[:, i:i + 64] == b[:, i, None], axis=1, bitorder="little").view("<u8")[:, 0]
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up), across & up
        # The last item of a row comes into reach, and then leaves the end of the band.
        past = i - (n - most)
        bit = high - one - np.clip(past, 0, 62).astype(np.uint64)
        edge = (more >> bit & one).astype(np.int64) - (less >> bit & one).astype(np.int64)
        distance += np.where(i < m, np.where(past < 0, 1 - (across >> high).astype(np.int64), edge), 0)
        across >>= one
        up, down = less | ~(across | more), across & more
    return distance


def close_pairs(item: np.ndarray, first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the edit distance of each two sequences ``a`` and ``b`` leaves ``percent`` of the longer one.

    Sequence ``k`` has the ``size[k]`` items from ``first[k]`` on, as numbers from 0.
    """
    a, b = np.where(size[a] < size[b], b, a), np.where(size[a] < size[b], a, b)
    most = (100 - percent) * size[a] // 100
    found = np.zeros(len(a), dtype=bool)
    item = np.append(item, [-1, -2]).astype(np.int32)
    # Pairs of similar length are compared together.
    order = np.argsort(size[a], kind="stable")
    step = (2 * np.log2(size[a][order] + 1)).astype(np.int64) + (most[order] > 31)
    for group in np.split(order, np.flatnonzero(np.diff(step)) + 1):
        room = max(1, BAND_ITEMS // int(size[a[group]].max(initial=1)))
        for at in np.split(group, range(room, len(group), room)):
            n, m = size[a[at]][:, None], size[b[at]][:, None]
            place = np.arange(n.max(initial=0))
            x = item[np.where(place < n, first[a[at]][:, None] + place, -2)]
            y = item[np.where(place < m, first[b[at]][:, None] + place, -1)]
            # To replace item by item is one way, and often enough.
            found[at] = (x != y).sum(axis=1) - (len(place) - n[:, 0]) <= most[at]
            rest = np.flatnonzero(~found[at] & ((n - m)[:, 0] <= most[at]))
            if not len(rest):
                continue
            at, n, m, far = at[rest], n[rest, 0], m[rest, 0], int(most[at[rest]].max())
            if far <= min(31, n.min()):
                found[at] = _band_distances(x[rest], y[rest, :m.max()], n, m, far) <= most[at]
            else:
                found[at] = [edit_distance(p[:i].tolist(), q[:j].tolist()) <= k for p, i, q, j, k in zip(x[rest], n, y[rest], m, most[at])]
    return found


def _share_enough(item: np.ndarray, first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether long lines have so many words in common that they may be close, which their sketches don't tell."""
    most = np.maximum(size[a], size[b])
    enough, held = np.ones(len(a), dtype=bool), np.zeros(int(item.max(initial=0)) + 1, dtype=bool)
    for k in np.flatnonzero(most > LONG):
        mine = item[first[a[k]]:first[a[k]] + size[a[k]]]
        held[mine] = True
        enough[k] = 100 * np.count_nonzero(held[item[first[b[k]]:first[b[k]] + size[b[k]]]]) >= percent * most[k]
        held[mine] = False
    return enough


def _bags(item: np.ndarray, word: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``LINE_BITS`` parity bits per column, in which each occurrence of a word in its line counts by itself."""
    line = np.repeat(np.arange(len(size)), size)
    order = np.argsort(line << 32 | item)
    new = np.ones(len(order), dtype=bool)
    new[1:] = (item[order][1:] != item[order][:-1]) | (line[1:] != line[:-1])
    again = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    slot = line * LINE_BITS + (mix(word[order] + again.astype(np.uint64)) % np.uint64(LINE_BITS)).astype(np.int64)
    bits = np.zeros((LINE_BITS // 64, len(size)), dtype=np.uint64)
    for low in range(0, len(size), 1000):
        high = min(low + 1000, len(size))
        some = slot[first[low]:first[high - 1] + size[high - 1]] - low * LINE_BITS
        odd = np.bincount(some, minlength=(high - low) * LINE_BITS) & 1
        bits[:, low:high] = np.packbits(odd.astype(bool)).view(np.uint64).reshape(high - low, -1).T
    return bits


def _link_lines(percent: int):
    def run(table: pa.Table, ends: np.ndarray) -> np.ndarray:
        sizes, words = [], []
        for _, data, offsets in chunks(table["text"]):
            start, _, word = _words(data, offsets)
            sizes.append(np.diff(np.searchsorted(start, offsets)))
            words.append(word)
        size, word = np.concatenate(sizes), np.concatenate(words)
        first, item = np.cumsum(size) - size, np.unique(word, return_inverse=True)[1]
        bits, group = _bags(item, word, first, size), np.arange(len(size))
        near = _near(size, np.bitwise_xor.reduce(bits.reshape(-1, len(SKETCH), len(size)), axis=0), percent)
        nearer = _near(size, bits, percent)

        def top(at: np.ndarray) -> np.ndarray:
            while np.any((up := group[at]) != at):
                at = up
            return at

        def link(a: np.ndarray, b: np.ndarray) -> None:
            for test in (lambda: top(a) != top(b), lambda: _share_enough(item, first, size, a, b, percent),
                         lambda: close_pairs(item, first, size, a, b, percent)):
                kept = test()
                a, b = a[kept], b[kept]
            for i, j in zip(a.tolist(), b.tolist()):
                while group[i] != i:
                    i = group[i]
                while group[j] != j:
                    j = group[j]
                group[max(i, j)] = min(i, j)

        end, at, step = np.repeat(ends, np.diff(ends, prepend=0)), np.arange(len(size)), 1
        waiting, n = [np.zeros((2, 0), np.int64)], 0
        while len(at := at[at + step < end[at]]):
            a = at[top(at) != top(at + step)]
            a = a[near(a, a + step)]
            a = a[nearer(a, a + step)]
            if len(a):
                waiting.append(np.stack([a, a + step]))
                n += len(a)
            # Lines of one group need no comparison, so neighbours are linked first.
            if step == 1 or n > PAIRS:
                link(*np.concatenate(waiting, axis=1))
                waiting, n = waiting[:1], 0
            step += 1
        link(*np.concatenate(waiting, axis=1))
        return top(np.arange(len(size)))
    return run


def duplicate_lines(docs: DataFrame, percent: int = 80, least: int = 5, pairs: int | None = None) -> DataFrame:
    """``doc_id, text_hash, line`` (from 0) of every line but the first of its group.

    Reads ``doc_id`` and ``text``.  Two lines are linked when the edit distance of
    their words, letters only and in lower case, leaves ``percent`` of the longer
    one; groups are connected by links, and the smallest ``(doc_id, text_hash,
    line)`` is the first.  Lines of fewer than ``least`` words are duplicates only as
    exact copies with ``LEAST_LETTERS`` letters or more.  Every link is found,
    unless ``pairs`` asks for a faster search by so many word pairs of a line only, which
    may miss links between long lines with many edits.  Rows that repeat an id and its text
    are taken for one document, and rows without an id are left out.
    ``text_hash`` is Spark's ``xxhash64`` of the text.
    """
    spark = prepare(docs.sparkSession)
    folder = run_dir(spark, "lines")
    docs = of_columns(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").filter("doc_id is not null")
    rows = write_step(docs.mapInArrow(
        _features(least), "doc_id long, text_hash long, line int, print long, n_words int, "
        + "".join(f"{name} long, " for name in SKETCH) + "part int, counts binary"), f"{folder}/lines")
    counts, lines = summed_counts(rows.filter("line is null")), rows.filter("line is not null").drop("part", "counts")
    first = write_step(lines.groupBy(F.col("print").alias("id")).agg(
        F.min(F.struct("doc_id", "text_hash", "line")).alias("first"), F.max("n_words").alias("weight"), F.count("*").alias("times"),
        *[F.max(name).alias(name) for name in SKETCH]), f"{folder}/first")
    parts = shared_keys.parts(int(counts.sum()) * _width(percent) * (100 - percent) // 100)
    packed = docs.select("text").mapInArrow(_packed_keys(percent, least, _ranks(counts), pairs, parts), shared_keys.SCHEMA)
    met = write_step(shared_keys.meet(packed, parts, _may_meet(percent)).distinct(), f"{folder}/met")
    members = met.join(first.drop("first", "times"), "id").select(
        "pivot", "weight", F.struct("id", "weight", *SKETCH).alias("id"))
    tiles = write_step(regions.with_partner(regions.tiles(members).select("pivot", "i", "j", "id.*"), _may_link(percent)),
                          f"{folder}/tiles")
    wanted = tiles.select("id").distinct().join(first, "id").select("id", "first.*")
    texts = docs.join(wanted.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("id", "line")).alias("wanted")), ["doc_id", "text_hash"])
    texts = (texts.dropDuplicates(["doc_id", "text_hash"]).withColumn("lines", F.split("text", "\n"))
             .select(F.explode(F.transform("wanted", lambda w: F.struct(
                 w["id"].alias("id"), F.get("lines", w["line"]).alias("text")))).alias("w")).select("w.*"))
    linked = components(regions.solve(tiles, texts, _link_lines(percent)))
    # A group's smallest line has no row of its own yet.  Lines that occur once, without a link, need no look.
    linked = linked.unionAll(linked.select(F.col("component").alias("id"), "component").distinct())
    groups = (first.join(linked, "id", "left").filter("component is not null or times > 1")
              .select("id", "first", F.coalesce("component", "id").alias("component")))
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"))
    kept = groups.join(kept, "component").select(F.col("id").alias("print"), "kept")
    return (lines.select("doc_id", "text_hash", "line", "print").join(kept, "print")
            .filter(F.struct("doc_id", "text_hash", "line") != F.col("kept")).select("doc_id", "text_hash", "line").distinct())


def drop_duplicate_lines(docs: DataFrame, percent: int = 80, least: int = 5, pairs: int | None = None) -> DataFrame:
    """``docs`` with all its columns, ``text`` without its duplicate lines, and ``lines_dropped``.

    A column ``lines_dropped`` of the input is replaced.  See :func:`duplicate_lines`
    for what counts as a duplicate.  Texts without duplicates stay as they are.
    """
    gone = duplicate_lines(docs, percent, least, pairs).groupBy(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list("line")).alias("_gone"))
    rows = docs.join(gone, (docs["doc_id"].cast("long") == gone["_of"]) & (F.xxhash64(docs["text"]) == gone["_hash"]), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return (rows.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
            .withColumn("lines_dropped", F.coalesce(F.size("_gone"), F.lit(0))).drop("_of", "_hash", "_gone"))
