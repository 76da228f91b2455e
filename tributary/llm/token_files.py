"""Token ids of a corpus as compressed binary blocks, written and read in parallel.

A token file set is a folder with a Parquet table ``segments``.  Each row is a run of
whole documents in id order: their ids, the number of token ids of each, and a
frequency table of just these token ids.  All blocks of the segment share that table.
A block is an entropy-coded run of token ids (see :mod:`tributary.llm.rans`) with its
checkpoints and the crc32 of its ids, so rows, blocks and the stretches between
checkpoints can all be decoded on their own.

Every text is tokenized once, and nothing but the paths passes the driver.  Spark's
writer commits the files, so a lost executor leaves no partial segment.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.rans import CHECK_STEPS, LANES, Coder, frequency_table
from tributary.llm.text import chunks, hash_spans, of_columns, prepare, spans

#: Token ids of a block.
BLOCK_IDS = 1 << 18
#: Token ids after which a segment is closed; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 22
#: Distinct words that a worker keeps encoded.
KEPT_WORDS = 1_000_000
#: Words are cut between an ASCII letter and one of these marks.
_MARK, _LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?*%&$#")] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True

BLOCK = pa.struct([("n_ids", pa.int64()), ("payload", pa.binary()), ("states", pa.binary()), ("firsts", pa.list_(pa.int64())), ("crc32", pa.int64())])
SEGMENTS = ("part int, segment int, doc_ids array<long>, counts array<long>, sizes binary, "
            "blocks array<struct<n_ids: long, payload: binary, states: binary, firsts: array<long>, crc32: long>>")


class WordEncoder:
    """Encodes texts with a tokenizer, one distinct word at a time.

    The tokenizer must drop white space and never join a letter and a following
    punctuation mark.  A text's ids are then the ids of its words and marks in turn.
    """

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = end_id
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.array([self.end], dtype=np.uint32)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words that are new; ``hashes`` are in ascending order."""
        raw = data.tobytes()
        found = self.tokenizer.encode_batch_fast([raw[s:e].decode() for s, e in zip(start.tolist(), end.tolist())],
                                                 add_special_tokens=False)
        ids = [f.ids for f in found]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, the end id after each, and the number of ids per text."""
        _, start, end = spans(data, offsets)
        cut = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
        edge = np.zeros((2, len(data) + 1), dtype=bool)
        edge[0, start] = edge[1, end] = edge[:, cut] = True
        start, end = np.flatnonzero(edge[0]), np.flatnonzero(edge[1])
        row = np.searchsorted(offsets, start, side="right") - 1
        unique, at, word = np.unique(hash_spans(data, start, end, lower=False), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self._clear()
        place = np.searchsorted(self.hashes, unique)
        new = np.ones(len(unique), dtype=bool)
        within = place < len(self.hashes)
        new[within] = self.hashes[place[within]] != unique[within]
        if new.any():
            self._learn(data, start[at[new]], end[at[new]], unique[new])
            place = np.searchsorted(self.hashes, unique)
        place = place[word]
        n = len(offsets) - 1
        # The end id follows the last word of each text.
        position = np.cumsum(np.bincount(row, minlength=n))
        first = np.insert(self.first[place], position, 0)
        count = np.insert(self.count[place], position, 1)
        owner = np.insert(row, position, np.arange(n))
        base = np.cumsum(count) - count
        ids = self.ids[np.repeat(first - base, count) + np.arange(int(count.sum()))]
        return ids, np.bincount(owner, weights=count, minlength=n).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """The encoder of a worker process, with the words that earlier tasks learnt."""
    return WordEncoder(tokenizer, end_id)


def _segment(part: int, number: int, doc_ids: list, counts: list, ids: list) -> pa.RecordBatch:
    ids, blocks = np.concatenate(ids), []
    sizes = frequency_table(np.bincount(ids))
    coder = Coder(sizes)
    for first in range(0, len(ids), BLOCK_IDS):
        block = ids[first:first + BLOCK_IDS]
        words, states, firsts = coder.encode(block)
        blocks.append({"n_ids": len(block), "payload": words.astype("<u4").tobytes(), "states": states.astype("<u8").tobytes(),
                       "firsts": firsts.tolist(), "crc32": zlib.crc32(block.astype("<u4"))})
    return pa.record_batch({
        "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
        "doc_ids": pa.array([np.concatenate(doc_ids)], pa.list_(pa.int64())),
        "counts": pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
        "sizes": [zlib.compress(sizes.astype("<u4"))], "blocks": pa.array([blocks], pa.list_(BLOCK))})


def _write(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, encoder = TaskContext.get().partitionId(), _encoder(tokenizer, end_id)
        number, held, size = 0, ([], [], []), 0
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                ids, counts = encoder.encode(data, offsets)
                for kept, more in zip(held, (batch["doc_id"].slice(first, len(counts)).to_numpy(), counts, ids)):
                    kept.append(more)
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield _segment(part, number, *held)
                    number, held, size = number + 1, ([], [], []), 0
        if size:
            yield _segment(part, number, *held)
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the token file set, in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text``.  A null or empty text is the end id alone; rows
    that repeat an id follow each other; rows without an id are left out.  See
    :class:`WordEncoder` for the tokenizers that fit.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    docs = of_columns(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(tokenizer, end_id), SEGMENTS).write.parquet(f"{folder}/segments"))


def _decode(coder: Coder, block: dict) -> np.ndarray:
    words = np.frombuffer(block["payload"], "<u4")
    states = np.frombuffer(block["states"], "<u8").reshape(-1, LANES).astype(np.uint64)
    span, count = LANES * CHECK_STEPS, block["n_ids"]
    ids = np.concatenate([coder.decode(words[first:], state, min(span, count - k * span))
                          for k, (first, state) in enumerate(zip(block["firsts"], states))]).astype("<u4")
    if zlib.crc32(ids) != block["crc32"]:
        raise ValueError("a block of token ids is damaged")
    return ids


def _read(each):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                coder = Coder(np.frombuffer(zlib.decompress(row["sizes"]), "<u4"))
                yield each(row, np.concatenate([_decode(coder, block) for block in row["blocks"]]))
    return run


def _digest(row: dict, ids: np.ndarray) -> pa.RecordBatch:
    ends = np.cumsum(row["counts"])
    begins = ends - row["counts"]
    return pa.record_batch({
        "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(begins + row["start"], pa.int64()),
        "n_tokens": pa.array(row["counts"], pa.int64()),
        "ids_crc32": pa.array([zlib.crc32(ids[b:e]) for b, e in zip(begins, ends)], pa.int64())})


def _ids(row: dict, ids: np.ndarray) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(row["counts"])]).astype(np.int32)
    return pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()),
                            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))})


def read_token_files(spark, folder: str) -> DataFrame:
    """``doc_id, ids`` of every document of a token file set."""
    return prepare(spark).read.parquet(f"{folder}/segments").mapInArrow(_read(_ids), "doc_id long, ids array<int>")


def token_index(spark, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files.

    ``start`` is the number of ids of all documents before it.
    """
    segments = prepare(spark).read.parquet(f"{folder}/segments")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = segments.select("part", "segment", total.alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = (sizes.withColumn("start", F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("segment")), F.lit(0)))
              .join(parts, "part").select("part", "segment", (F.col("start") + F.col("part_start")).alias("start")))
    return segments.join(starts, ["part", "segment"]).mapInArrow(
        _read(_digest), "doc_id long, start long, n_tokens long, ids_crc32 long")
