"""Ranked search over an inverted index, skipping documents by joint bounds of term pairs.

The index holds shards of documents.  A shard has one posting list per term: the
documents that hold it, and the impact of each.  A term can add no more to a score than
its greatest impact, so documents that hold only weak terms need no look once ten better
ones are known (MaxScore).  Frequent terms are weak one by one, but many together, and
their greatest impacts seldom meet in one document.  So the index also stores, for every
pair of the most frequent terms, the blocks of documents in which both occur, with the
greatest sum that one document reaches.  A query pairs its frequent terms and takes these
joint bounds in place of the two single ones; more terms then count as weak.

The best documents found so far stay with the task from shard to shard, so the later
shards are mostly skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.text import chunks, hash_spans, of_columns, prepare, spans
from tributary.plans.common import write_parquet

#: Terms whose pairs get joint bounds, and documents per block of a bound.
FREQUENT, BLOCK = 48, 128
#: Query terms that one pass over the index looks for; longer query tables take several.
PASS_TERMS = 50_000
#: Shards per index file, which bounds what a reader holds at once.
FILE_SHARDS = 16

#: Bytes between terms: ASCII but for digits and letters.
OUTSIDE = np.arange(256) < 128
for _first, _last in ("09", "AZ", "az"):
    OUTSIDE[ord(_first):ord(_last) + 1] = False

_LISTS = "docs array<int>, first array<int>, terms array<long>, ids array<long>"
_LEFT, _RIGHT = np.triu_indices(FREQUENT, 1)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term of whole texts, A-Z as a-z."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, data, offsets in chunks(texts):
        row, start, end = spans(data, offsets, OUTSIDE)
        rows.append(row + first)
        hashes.append(hash_spans(data, start, end))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _lists(*columns: np.ndarray) -> list[pa.ListArray]:
    """Each array as the only row of a list column."""
    return [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard per batch of documents, with how often each document holds each term."""
    for batch in batches:
        row, term = _terms(batch["text"])
        if not len(row):
            continue
        terms, code = np.unique(term, return_inverse=True)
        held, times = np.unique(code * batch.num_rows + row, return_counts=True)
        code, doc = np.divmod(held, batch.num_rows)
        sizes = np.bincount(row, minlength=batch.num_rows)
        first = np.searchsorted(code, np.arange(len(terms) + 1))
        yield pa.RecordBatch.from_arrays(
            [*_lists(doc.astype(np.int32), first.astype(np.int32), terms, batch["doc_id"].to_numpy()),
             *_lists(times.astype(np.int32), sizes), pa.array([np.count_nonzero(sizes)]), pa.array([len(row)])],
            ["docs", "first", "terms", "ids", "times", "sizes", "n_docs", "n_terms"])


def _weigh(n_docs: int, n_terms: int, frequent: np.ndarray, weights: np.ndarray) -> Callable:
    """Turn counts into impacts, and add the joint bounds of pairs of frequent terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                docs, first, terms, times, sizes = (batch[c][n].values.to_numpy() for c in
                                                    ("docs", "first", "terms", "times", "sizes"))
                length = 10 + 90 * sizes * n_docs // n_terms
                times = times.astype(np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[docs])
                full = np.zeros((FREQUENT, len(sizes)), dtype=np.int64)
                for row, (term, weight) in enumerate(zip(frequent, weights)):
                    at = np.searchsorted(terms, term)
                    if at < len(terms) and terms[at] == term:
                        held = slice(first[at], first[at + 1])
                        full[row, docs[held]] = weight * impact[held]
                joint = [np.maximum.reduceat(np.where((full[i] > 0) & (full[i + 1:] > 0), full[i] + full[i + 1:], 0),
                                             np.arange(0, len(sizes), BLOCK), axis=1) for i in range(FREQUENT - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(n, 1) for c in ("docs", "first", "terms", "ids")),
                     *_lists(impact.astype(np.int32), np.concatenate(joint).ravel())],
                    ["docs", "first", "terms", "ids", "impact", "joint"])
    return run


class Index(NamedTuple):
    """A written index: its shards, the documents per term, and the frequent terms in order."""

    shards: DataFrame
    terms: DataFrame
    frequent: np.ndarray


def build_index(docs: DataFrame, folder: str) -> Index:
    """Index the whole ``text`` of every row of ``docs`` that has a ``doc_id``.

    Terms are runs of ASCII letters and digits and of all other characters from 128 up;
    only A-Z are lower-cased.  Null and empty texts have none and count nowhere.  Rows
    that repeat an id are documents of their own.
    """
    prepare(docs.sparkSession)
    counted = of_columns(docs, "doc_id", "text").filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counted.mapInArrow(_count, f"{_LISTS}, times array<int>, sizes array<long>, n_docs long, n_terms long").write.option(
        "maxRecordsPerFile", FILE_SHARDS).parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    n_docs, n_terms = counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = F.transform("terms", lambda term, at: F.struct(
        term.alias("term"), (F.get("first", at + 1) - F.get("first", at)).cast("long").alias("n")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n") + 1)))
    terms = write_parquet(counts.select(F.inline(held)).groupBy("term").agg(F.sum("n").alias("n"), weight.alias("weight")),
                          f"{folder}/terms")
    top = terms.orderBy(F.desc("n"), "term").limit(FREQUENT).toArrow()
    frequent, weights = top["term"].to_numpy(), top["weight"].to_numpy()
    counts.mapInArrow(_weigh(n_docs, n_terms, frequent, weights), f"{_LISTS}, impact array<int>, joint array<long>").write.option(
        "maxRecordsPerFile", FILE_SHARDS).parquet(f"{folder}/shards")
    return Index(docs.sparkSession.read.parquet(f"{folder}/shards"), terms, frequent)


class Query(NamedTuple):
    """Terms of a query in units of one or two; -1 stands for no second term or no pair."""

    one: np.ndarray
    two: np.ndarray
    pair: np.ndarray


def plan_query(terms: np.ndarray, wanted: np.ndarray, frequent: np.ndarray) -> Query:
    """Pair the frequent terms of a query, the most frequent first; the others stay single."""
    rank = {term: n for n, term in enumerate(frequent.tolist())}
    common = sorted((t for t in terms.tolist() if t in rank), key=rank.get)
    paired = common[:len(common) // 2 * 2]
    single = [t for t in terms.tolist() if t not in set(paired)]
    pairs = {(i, j): n for n, (i, j) in enumerate(zip(_LEFT.tolist(), _RIGHT.tolist()))}
    one, two = paired[::2] + single, paired[1::2]
    empty = [-1] * len(single)
    return Query(np.searchsorted(wanted, np.array(one, np.int64)),
                 np.append(np.searchsorted(wanted, np.array(two, np.int64)), empty).astype(int),
                 np.array([pairs[rank[a], rank[b]] for a, b in zip(one, two)] + empty, dtype=int))


class Shard:
    """Posting lists of the wanted terms of one shard, cut into blocks, with their bounds."""

    def __init__(self, row: dict, wanted: np.ndarray, weights: np.ndarray):
        self.docs, first, terms, self.ids, impact, joint = row
        n_blocks = -(-len(self.ids) // BLOCK)
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        here = terms[at] == wanted
        low, high = first[at], np.where(here, first[at + 1], first[at])
        # Where each list enters each block: a rising key over all lists tells it at once.
        key = np.repeat(np.arange(len(terms)), np.diff(first)) * len(self.ids) + self.docs
        edges = at[:, None] * len(self.ids) + np.minimum(np.arange(n_blocks + 1) * BLOCK, len(self.ids))
        self.edges = np.clip(np.searchsorted(key, edges), low[:, None], high[:, None])
        self.impact, self.weights = impact, weights
        # The last row stands for no term and no pair.
        self.single = np.zeros((len(wanted) + 1, n_blocks), dtype=np.int64)
        start, end = self.edges[:, :-1], self.edges[:, 1:]
        row, block = np.nonzero(start < end)
        if len(row):
            cuts = np.column_stack([start[row, block], end[row, block]]).ravel()
            self.single[row, block] = np.maximum.reduceat(np.append(impact, 0), cuts)[::2] * weights[row]
        self.joint = np.vstack([joint.reshape(len(_LEFT), n_blocks), np.zeros((1, n_blocks), np.int64)])

    def bounds(self, query: Query) -> np.ndarray:
        """The most that each unit of the query adds to a document of each block."""
        return np.maximum(np.maximum(self.single[query.one], self.single[query.two]), self.joint[query.pair])

    def add(self, query: Query, unit: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Score of every document from these units in these blocks."""
        two = query.two[unit]
        term, block = np.append(query.one[unit], two[two >= 0]), np.append(block, block[two >= 0])
        start, size = self.edges[term, block], self.edges[term, block + 1] - self.edges[term, block]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        # Sums stay far below 2**53, so they are exact.
        return np.bincount(self.docs[at], self.impact[at] * np.repeat(self.weights[term], size), len(self.ids)).astype(np.int64)

    def best(self, query: Query, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge this shard's documents into the ``k`` best scores and ids found so far."""
        bounds = self.bounds(query)
        order = np.argsort(bounds.max(axis=1), kind="stable")
        reach = np.vstack([np.zeros(bounds.shape[1], np.int64), np.cumsum(bounds[order], axis=0)])
        top = reach[-1].argmax()
        for blocks in ([top], np.delete(np.arange(reach.shape[1]), top)):
            least = scores[-1] if len(scores) == k else 1
            blocks = np.asarray(blocks)[reach[-1, blocks] >= least]
            if not len(blocks):
                continue
            # Documents that hold only the weak units of their block can't reach the least score.
            weak = (reach[1:, blocks] < least).sum(axis=0)
            strong = np.arange(len(order))[:, None] >= weak
            unit, column = np.nonzero(strong)
            score = self.add(query, order[unit], blocks[column])
            rest = np.zeros(reach.shape[1], dtype=np.int64)
            rest[blocks] = reach[weak, blocks]
            doc = np.flatnonzero(score)
            doc = doc[score[doc] + rest[doc // BLOCK] >= least]
            unit, column = np.nonzero(~strong & np.isin(blocks, doc // BLOCK))
            if len(unit):
                score += self.add(query, order[unit], blocks[column])
            doc = doc[score[doc] >= least]
            scores, ids = np.append(scores, score[doc]), np.append(ids, self.ids[doc])
            kept = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[kept], ids[kept]
        return scores, ids


def _search(items: pa.Table, frequent: np.ndarray, k: int) -> Callable:
    names = items["item_id"].combine_chunks()
    listed = [(row["terms"], row["weights"]) for row in items.select(["terms", "weights"]).to_pylist()]
    wanted, at = np.unique(np.concatenate([np.array(t, np.int64) for t, _ in listed]), return_index=True)
    weights = np.concatenate([np.array(w, np.int64) for _, w in listed])[at]
    queries = [plan_query(np.array(t, np.int64), wanted, frequent) for t, _ in listed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for n in range(batch.num_rows):
                shard = Shard([batch[c][n].values.to_numpy() for c in ("docs", "first", "terms", "ids", "impact", "joint")],
                              wanted, weights)
                found = [shard.best(query, k, *best) for query, best in zip(queries, found)]
        owner = np.repeat(np.arange(len(found)), [len(ids) for _, ids in found])
        yield pa.record_batch({"item_id": names.take(pa.array(owner)), "doc_id": np.concatenate([ids for _, ids in found]),
                               "score": np.concatenate([scores for scores, _ in found])})
    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, term = _terms(batch["text"])
        yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(row)), "term": term})


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the terms of each item's ``text``.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, and only
    scores above 0 count.  Rows that share an ``item_id`` (null too) are one item with the
    terms of all.  Items without a term that any document holds have no row.
    """
    prepare(items.sparkSession)
    asked = of_columns(items, "item_id", "text")
    kind = asked.schema["item_id"].dataType.simpleString()
    asked = asked.mapInArrow(_item_terms, f"item_id {kind}, term long").distinct().join(index.terms, "term")
    asked = asked.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("listed")).select(
        "item_id", F.col("listed.term").alias("terms"), F.col("listed.weight").alias("weights")).persist()
    try:
        total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
        passes = -(-total // PASS_TERMS)
        found = None
        for n in range(passes):
            part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).toArrow()
            if part.num_rows:
                rows = index.shards.mapInArrow(_search(part, index.frequent, k), f"item_id {kind}, doc_id long, score long")
                found = rows if found is None else found.unionAll(rows)
    finally:
        asked.unpersist()
    if found is None:
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
