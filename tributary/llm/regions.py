"""Exact joins inside regions of similar items, in tasks of bounded size.

A region is a pivot item with all items that may be close to it.  A region above
the limits is cut into blocks, and each pair of blocks becomes a task of its own,
so that a very large group of copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items and summed item weight (words, say) that one block may hold.
BLOCK_ITEMS = 1500
BLOCK_WEIGHT = 1_000_000


def tiles(members: DataFrame) -> DataFrame:
    """Tasks for ``(pivot, id, weight)`` rows: adds ``i`` and ``j``, the pair of blocks.

    Every two items of a region meet in at least one ``(pivot, i, j)``.
    """
    blocks = members.groupBy("pivot").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ITEMS), F.ceil(F.sum("weight") / BLOCK_WEIGHT), F.lit(1)).cast("int").alias("n"))
    mine = members.join(blocks, "pivot").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    return (mine.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .select("pivot", "id", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))


def _tile_ends(rows: pa.Table) -> np.ndarray:
    """End of each run of rows of one tile."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for name in ("pivot", "i", "j"):
        value = rows[name].to_numpy()
        new[1:] |= value[1:] != value[:-1]
    return np.append(np.flatnonzero(new), rows.num_rows)


def with_partner(tiles: DataFrame, compare: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """``pivot, id, i, j`` of the items that may link to another one of their tile.

    ``tiles`` also has the small features that ``compare`` reads: for a table of items, it
    returns a function that tells which pairs of rows may be linked.  So the payload of
    all others needs no move.
    """
    def keep(rows: pa.Table) -> pa.Table:
        ends, may_link = _tile_ends(rows), compare(rows)
        end = np.repeat(ends, np.diff(ends, prepend=0))
        found, at, step = np.zeros(len(end), dtype=bool), np.arange(len(end)), 1
        while len(at := at[at + step < end[at]]):
            # Two items that both have a partner need no look.
            near = at[~(found[at] & found[at + step])]
            near = near[may_link(near, near + step)]
            found[near] = found[near + step] = True
            step += 1
        return rows.select(["pivot", "id", "i", "j"]).filter(pa.array(found))

    return _by_tile(tiles, keep, "pivot long, id long, i int, j int")


def _by_tile(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` over tables of whole tiles, many small ones at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last tile of a batch may go on in the next one.
        rest = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
                cut = int(_tile_ends(table)[:-1].max(initial=0))
                if cut:
                    yield from work(table.slice(0, cut)).to_batches()
                rest = table.slice(cut)
        if rest:
            yield from work(rest).to_batches()

    return rows.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j").mapInArrow(run, schema)


def solve(tiles: DataFrame, payload: DataFrame, link: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Edges ``(a, b)`` that ``link`` finds within each tile.

    ``payload`` has one row per ``id`` with what ``link`` compares.  ``link`` gets a
    table of whole tiles, each of distinct items, with the end of each tile.  It returns for
    each item the row of the first item of its group.
    """
    def edges(table: pa.Table) -> pa.Table:
        ids, group = table["id"].to_numpy(), link(table, _tile_ends(table))
        far = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[far], "b": ids[group[far]]})

    return _by_tile(tiles.join(payload, "id"), edges, "a long, b long")


def groups_of(linked: np.ndarray) -> np.ndarray:
    """First member of each row's connected group in a square boolean link matrix."""
    group = np.full(len(linked), -1)
    for row in range(len(linked)):
        if group[row] >= 0:
            continue
        group[row], front = row, np.array([row])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
            group[front] = row
    return group
