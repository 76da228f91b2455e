"""N-best segmentation against an enumeration of all paths, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest

from tributary.llm.pieces import Segmenter, decode, segment, segment_summary


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def every_path(segmenter, text):
    """Scores of all segmentations of a text."""
    if not text:
        return [0]
    out = []
    for end in range(1, len(text) + 1):
        found = segmenter.pieces.get(text[:end])
        if found:
            out += [found[1] + s for s in every_path(segmenter, text[end:])]
    if text[0] not in segmenter.pieces:
        out += [segmenter.low * len(text[0].encode()) + s for s in every_path(segmenter, text[1:])]
    return out


def test_equals_all_paths(model):
    segmenter, rng = Segmenter(model, 6), random.Random(1)
    for text in ["a", "the cat", "  no. ", "x\ny", "é日\n", *("".join(rng.choices("then aio\n", k=11)) for _ in range(25))]:
        want = sorted(every_path(segmenter, " " + text), reverse=True)[:6]
        raw = np.frombuffer(f" {text}".encode(), np.uint8)
        parts = segmenter.parts(raw, np.array([0, len(raw)]))
        best = segmenter.best(parts)[0]
        assert [s for s, _ in best] == want
        ids, ends = segmenter.ids(parts, np.zeros(len(best), int), [taken for _, taken in best])
        found = [tuple(x.tolist()) for x in np.split(ids, ends[:-1])]
        assert len(set(found)) == len(best) and {segmenter.decode(x) for x in found} == {text}


def test_every_segmentation_decodes_to_the_text(spark, model):
    texts = ["", None, " ", "Hello  world \n\n", "▁ under▁line", "日本語 é\x00\t", "a" * 3000, "word " * 30_000, "<s> </s> <0x41>"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(None, "x", 1.0)], "doc_id long, text string, score double")
    rows = segment(docs, model, 3)
    back = decode(rows, model).collect()
    assert {(r.doc_id, r.text) for r in back} == {*((i, t or "") for i, t in enumerate(texts)), (None, "x")}
    assert len(back) > len(texts) + 1
    summary = segment_summary(docs, model, 3).collect()
    assert len(summary) == len(texts) + 1 and all(r.exact for r in summary)
    assert segment(docs.limit(0), model).collect() == []


def test_summary_covers_every_segmentation(spark, model):
    docs = spark.createDataFrame([(1, "Hello wonderful world"), (2, None), (3, "x\ny")], "doc_id long, text string")
    want = {}
    for r in segment(docs, model, 3).orderBy("doc_id", "rank").collect():
        want.setdefault(r.doc_id, []).append((r.score, len(r.ids), zlib.crc32(np.array(r.ids, "<i4").tobytes())))
    got = {r.doc_id: list(zip(r.scores, r.sizes, r.crcs)) for r in segment_summary(docs, model, 3).collect()}
    assert got == want and len(want[1]) == 3


def test_looks_up_only_beginnings_of_pieces(model):
    """The text is made up for the test: no piece goes on after its first letters."""
    class Counted(str):
        looked = 0

        def __getitem__(self, at):
            Counted.looked += 1
            return str.__getitem__(self, at)

    segmenter = Segmenter(model, 4)
    part = " " + "qzxj" * 10
    assert segmenter.search(Counted(part)) == segmenter.search(part)
    assert Counted.looked < 4 * len(part)
