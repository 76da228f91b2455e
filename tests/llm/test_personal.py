"""Patterns against plain regular expressions, the random field on new sequences, odd rows.

All addresses and numbers are made up for the test."""

import random
import re

import pytest

from tributary.llm.crf import features
from tributary.llm.personal import find_personal, labelled_words, passes_luhn, pattern_spans, train_field


@pytest.fixture(scope="module")
def field():
    return train_field()


def plain(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        out += [(2, *m.span())] if 13 <= len(digits) <= 19 and total % 10 == 0 else []
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns():
    rng = random.Random(1)
    parts = ["a@b.c", "@", "%d", ".", "é", " ", "+1 (555) 010-0199", "4111 1111 1111 1111", "10.0.0.256", "010.1.2.3", "-", "1", "\n", "x_y", "+"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert pattern_spans(text) == plain(text)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_field_on_new_sequences(field):
    rows = labelled_words(300, seed=99)
    found = field.decode([features(words) for words, _ in rows])
    pairs = [(a, b) for (_, labels), got in zip(rows, found) for a, b in zip(labels, got.tolist())]
    assert sum(a == b for a, b in pairs) > .96 * len(pairs)


def test_spans_and_odd_rows(spark, field):
    texts = [None, "", "call (555) 010-0199 now", "mail joe@example.org.", "é 10.1.2.3, version 4.0. of 2024-01-02", "9" * 50_000, "a" * 200_000 + "@", "1 " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "x", "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal(docs, field).collect()}
    assert len(got) == len(texts) + 1
    assert got[2].spans == "phone:5:19" and got[2].n_phone == 0
    assert got[3].spans == "email:5:20" and got[4].spans == "ip:2:10"
    assert got[0].spans == got[5].spans == got[6].spans == got[7].spans == ""
    assert find_personal(docs.limit(0), field).collect() == []
