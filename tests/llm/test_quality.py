"""Text statistics against plain Python, and the decision list on held-out texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.quality import judge, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(words), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_statistics(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "é😀 # b\n\x0b\nx\r\nx\r", "w " * 30_000, "　x y\x1cz"]
    texts += [" ".join(rng.choices("abc#", k=n)) + rng.choice(["", "\n"]) * 2 + "a b c" for n in range(40)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r[0]: tuple(r)[1:] for r in text_statistics(docs).select(
        "doc_id", "word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_hold_on_new_texts(spark):
    """Texts made up for the test: bad ones are full of symbols or of very long words."""
    rng, rows = random.Random(2), []
    for i in range(2700):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        kind = rng.choices(["good", "symbols", "long"], [6, 1, 1])[0]
        if kind == "symbols":
            words = [w + rng.choice(["%%%", "***", ""]) for w in words]
        if kind == "long":
            words = [w * 4 for w in words]
        rows.append((i, " ".join(words), int(kind == "good")))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = judge(table.drop("quality"), table.drop("text").filter("doc_id < 2400"))
    new = got.join(table.select("doc_id", "quality"), "doc_id").filter("doc_id >= 2400")
    assert new.filter(F.col("kept") != (F.col("quality") == 1)).count() <= 6


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b " * 10), (2, None), (3, " ".join(map(str, range(90))))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge(docs, none).collect()} == {1: False, 2: False, 3: True}
    assert judge(docs.limit(0), none).collect() == []
