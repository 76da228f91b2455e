"""Language identification by compression.

Each language has a dictionary of sample text.  A text is cut into short windows, and
each window is compressed with every dictionary on its own; the language whose
dictionary leaves the fewest bytes wins.  Short windows keep a long text from
becoming its own dictionary.  Where the best two languages leave nearly the same,
the guess is marked as uncertain.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import chunks, of_columns, prepare

WINDOW_BYTES = 512
LEVEL = 5
#: Text that a dictionary holds.
DICTIONARY_BYTES = 128 << 10
#: Smallest lead over the second language, as a share of the compressed bytes, for a certain guess.
LEAD = 0.02

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Model(NamedTuple):
    """Languages, the most common first, each with the content of its dictionary."""

    languages: list[str]
    contents: list[bytes]


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and size of consecutive windows that cover all texts of a chunk."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW_BYTES)
    row = np.repeat(np.arange(len(sizes)), count)
    start = offsets[row] + WINDOW_BYTES * (np.arange(len(row)) - (np.cumsum(count) - count)[row])
    return row, start, np.minimum(WINDOW_BYTES, offsets[row + 1] - start)


def _dictionary(rows: pa.Table) -> pa.Table:
    """Dictionary of one language: distinct windows of its sample texts in order of a hash."""
    found = set()
    for _, data, offsets in chunks(rows["text"]):
        text = _LOWER[data].tobytes()
        found.update(text[a:a + n] for _, a, n in zip(*(x.tolist() for x in windows(data, offsets))))
    order = sorted(found, key=lambda w: (zlib.crc32(w), w))
    return pa.table({"lang": rows["lang"][:1], "content": pa.array([b"".join(order)[:DICTIONARY_BYTES]], pa.binary())})


def train_languages(docs: DataFrame, sample: int = 400) -> Model:
    """Learn a dictionary per language from about ``sample`` documents of each.

    Reads ``doc_id``, ``text`` and ``lang``; rows without text or language teach nothing.
    The sample is chosen by a hash of the id, and each language is learned in its own task.
    """
    prepare(docs.sparkSession)
    known = of_columns(docs, "doc_id", "text", "lang").filter("lang is not null and text != ''")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return Model([], [])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], sample / r["count"])])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    rows = (known.filter(chosen).select("lang", "text").groupBy("lang")
            .applyInArrow(_dictionary, "lang string, content binary").collect())
    learned = {r["lang"]: bytes(r["content"]) for r in rows}
    order = [r["lang"] for r in sizes if r["lang"] in learned]
    return Model(order, [learned[lang] for lang in order])


def compressed_bytes(model: Model) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives, per text of a chunk and language, the bytes that its windows take."""
    by_language = [zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False, write_checksum=False, write_dict_id=False) for content in model.contents]

    def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, start, size = windows(data, offsets)
        out = np.zeros((len(offsets) - 1, len(by_language)))
        if len(row):
            cut = zstandard.BufferWithSegments(_LOWER[data].tobytes(), np.column_stack([start, size]).astype(np.uint64).tobytes())
            for n, compressor in enumerate(by_language):
                sizes = np.fromiter(map(len, compressor.multi_compress_to_buffer(cut, threads=1)), np.int64, len(row))
                out[:, n] = np.bincount(row, sizes, len(out))
        return out
    return measure


def _identify(model: Model) -> Callable:
    names = pa.array([*model.languages, "und"], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = compressed_bytes(model)
        for batch in batches:
            texts = batch.columns[-1]
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(texts):
                known = lettered[first:first + len(offsets) - 1]
                best, score, lead = np.full(len(known), len(names) - 1), np.zeros(len(known)), np.zeros(len(known))
                if model.languages:
                    size = measure(data, offsets)
                    least = np.maximum(size.min(axis=1), 1)
                    # A byte more in the mean window makes a language 256 times less likely.
                    count = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
                    odds = 256.0 ** np.maximum((least[:, None] - size) / count[:, None], -100)
                    best = np.where(known, size.argmin(axis=1), best)
                    score = np.where(known, 1 / np.maximum(odds.sum(axis=1), 1), 0)
                    second = np.partition(size, 1, axis=1)[:, 1] if len(model.languages) > 1 else 2 * least
                    lead = np.where(known, second / least - 1, 0)
                part = batch.slice(first, len(known))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], names.take(pa.array(best)), pa.array(score), pa.array(lead >= LEAD)],
                                                 [*part.schema.names[:-1], "lang_pred", "score", "certain"])
    return run


def identify_languages(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred``, ``score`` and ``certain``.

    Whole texts count.  ``score`` (0 to 1) weighs the best language against all others, and
    ``certain`` is false where its lead is narrow; reject such guesses where a wrong
    language costs more than none.  Texts that are null or hold no letter are ``und`` with
    score 0, and so are all texts under a model without languages.  Equal languages go
    to the more common one.
    """
    prepare(docs.sparkSession)
    results = ("lang_pred", "score", "certain")
    kept = [docs[name] for name in keep if name not in results]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("certain")).schema
    return docs.select(*kept, docs["text"]).mapInArrow(_identify(model), schema)
