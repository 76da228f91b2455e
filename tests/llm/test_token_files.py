"""Exact round trips of the token files, and ids against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import rans, token_files
from tributary.llm.token_files import read_token_files, token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 300_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    tokens = np.minimum(rng.zipf(1.3, n), 999).astype(np.uint32)
    coder = rans.Coder(rans.frequency_table(np.bincount(tokens, minlength=1000)))
    words, states, first = coder.encode(tokens)
    span = rans.LANES * rans.CHECK_STEPS
    for k, (begin, state) in enumerate(zip(first, states)):
        assert (coder.decode(words[begin:], state, min(span, n - k * span)) == tokens[k * span:(k + 1) * span]).all()
    assert len(states) == -(-n // span)


@pytest.mark.parametrize("block_ids,segment_ids,kept", [(1 << 18, 1 << 22, 200_000), (50, 120, 5)])
def test_files_hold_the_tokenizers_ids(spark, tmp_path, monkeypatch, block_ids, segment_ids, kept):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment_ids)
    monkeypatch.setattr(token_files, "KEPT_WORDS", kept)
    texts = ["", None, "Hello, World's  end", "ΑΣ ΣΑΣ. café café ́x", "a b　c\x1cd\x85e", "x" * 5000,
             "<|endoftext|> <|start of text|> y", "it's 12 3.5 \n\t ok" * 400, " \n", "İI ǅ ß\x00z", "日本語 テキスト",
             "a.b's,'ll x,\u0301y e\u0301, Don't!! q<|ENDOFTEXT|>.'s", "end.", ", start"]
    rows = [(9 * i % 14, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    write_token_files(docs, str(tmp_path / "set"), TOKENIZER, end_id=2)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows if i is not None)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "set")).collect())) == want
    index = sorted(token_index(spark, str(tmp_path / "set")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == sorted(i for i, _ in want)
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in index) == sorted(
        (i, len(ids), zlib.crc32(np.array(ids, "<u4"))) for i, ids in want)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "set"), TOKENIZER, end_id=2)
    assert token_index(spark, str(tmp_path / "set")).collect() == []
