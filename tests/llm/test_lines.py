"""Line groups against all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import lines
from tributary.llm.lines import drop_duplicate_lines, duplicate_lines, edit_distance


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", range(3))
def test_edit_distance(seed):
    rng = random.Random(seed)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 70)) for _ in range(2))
        assert edit_distance(a, b) == slow_distance(a, b)


def test_keeps_one_line_of_each_group(spark):
    """Lines made up for the test: random words, copies, and copies with one other word."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)]
    bases = [rng.choices(vocabulary, k=rng.randint(20, 60)) for _ in range(60)]
    rows, seen = [], set()
    for doc_id in range(80):
        text = ["short line", ""]
        for _ in range(6):
            which = rng.randrange(60)
            line = list(bases[which])
            if which % 2:
                line[rng.randrange(20)] = rng.choice(vocabulary)
            text.append((" ".join(line) + ".").capitalize() if rng.random() < .5 else "  ".join(line) + " 17")
        rows.append((doc_id, "\n".join(text), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(5)
    got = {r.doc_id: r for r in drop_duplicate_lines(docs).collect()}
    for doc_id, text, _ in rows:
        want = []
        for line in text.split("\n"):
            key = next((k for k, b in enumerate(bases) if len(set(b) & set(line.lower().replace(".", "").split())) > len(b) * .7), None)
            if key is None or key not in seen:
                want.append(line)
            seen.add(key)
        assert got[doc_id].text == "\n".join(want) and got[doc_id].lines_dropped == len(text.split("\n")) - len(want)


@pytest.mark.parametrize("percent", [80, 60])
def test_finds_all_close_pairs(spark, percent):
    """Lines made up for the test: pairs at every distance around the limit, from 5 words up."""
    rng = random.Random(percent)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    rows, want = [], set()
    for pair in range(600):
        a = rng.choices(vocabulary, k=rng.choice([5, 6, 7, 9, 10, 15, 20, 40, 90]))
        b = list(a)
        for _ in range(rng.randint(0, len(a) * (100 - percent) // 100 + 1)):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        rows += [(2 * pair, " ".join(a)), (2 * pair + 1, " ".join(b))]
        most = max(len(a), len(b))
        if len(b) >= 5 and 100 * (most - slow_distance(a, b)) >= percent * most:
            want.add((2 * pair + 1, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {(r.doc_id, r.line) for r in duplicate_lines(docs, percent, pairs=None).collect()} == want
    found = {(r.doc_id, r.line) for r in duplicate_lines(docs, percent).collect()}
    assert found <= want and len(found) >= .95 * len(want)


def test_odd_rows(spark):
    long = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, long), (3, long), (4, f"\n{long}\nx\n{long}!"), (None, long), (5, "é ü " * 50_000), (6, "1 2 3 4 5 6")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in drop_duplicate_lines(docs).collect()), key=str)
    assert got == sorted([r if r[0] != 4 else (4, "\nx") for r in rows], key=str)
    assert drop_duplicate_lines(docs.limit(0)).collect() == []


def test_copies_of_lines_without_spaces(spark):
    """Lines made up for the test: long ones of one word lose exact copies only."""
    long = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"
    rows = [(1, long), (2, f"天地\n{long}"), (3, long + "秋"), (4, "天地")]
    got = {r.doc_id: r.text for r in drop_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: long, 2: "天地", 3: long + "秋", 4: "天地"}


def test_two_texts_of_one_id(spark):
    """Each text loses its own duplicates only."""
    same, other = "one two three four five six", "red green blue black white grey"
    rows = [(1, same), (2, f"x\n{same}"), (2, f"y\n{other}")]
    got = drop_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(1, same), (2, "x"), (2, f"y\n{other}")}


def test_long_lines_with_many_edits(spark):
    """Lines made up for the test: a tenth of the words, the rare ones among them, differ."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    rows = []
    for pair in range(40):
        line = rng.choices(vocabulary, k=60)
        for side in range(2):
            for k in range(10):
                line[6 * k] = f"{'xy'[side]}{'abcdefghij'[k]}{''.join(rng.choices('klmnop', k=9))}"
            rows.append((2 * pair + side, " ".join(line)))
    docs = spark.createDataFrame(rows + [(1000 + i, " ".join(vocabulary)) for i in range(20)], "doc_id long, text string")
    assert {r.doc_id for r in duplicate_lines(docs).collect()} == {*range(1, 80, 2), *range(1001, 1020)}


def test_keys_of_one_line_make_no_rows(spark, monkeypatch):
    """Lines made up for the test, without a common word: no keys are stored, and none comes out."""
    steps, write = {}, lines.write_step

    def written(df, path):
        steps[path.rsplit("/", 1)[1]] = out = write(df, path)
        return out

    monkeypatch.setattr(lines, "write_step", written)
    docs = spark.range(300).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 30), k -> translate(concat('w', id, 'x', k), '0123456789', 'abcdefghij'))) AS text")
    assert duplicate_lines(docs).count() == 0
    assert "keys" not in steps["lines"].columns and steps["met"].count() == 0


def test_word_order_counts_all_documents(spark, monkeypatch):
    seen, ranks = [], lines._ranks
    monkeypatch.setattr(lines, "_ranks", lambda counts: seen.append(counts.sum()) or ranks(counts))
    docs = spark.range(100).selectExpr("id AS doc_id", "'one two, three\\nfour' AS text")
    assert duplicate_lines(docs).count() == 0 and seen == [400]


@pytest.mark.parametrize("percent", [80, 60, 30])
def test_pairs_compared_at_once(percent):
    rng, items = random.Random(percent), []
    for _ in range(1000):
        a = rng.choices(range(30), k=rng.choice([1, 2, 5, 9, 14, 30, 60, 100, 160, 220]))
        b = list(a)
        for _ in range(rng.randint(0, len(a) * (100 - percent) // 100 + 2)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choices(range(30), k=rng.randint(0, 1))
        items += rng.sample([a, b or [1]], 2)
    size, at = np.array([len(x) for x in items]), np.arange(0, len(items), 2)
    got = lines.close_pairs(np.concatenate(items), np.cumsum(size) - size, size, at, at + 1, percent)
    want = [edit_distance(items[k], items[k + 1]) <= (100 - percent) * max(size[k], size[k + 1]) // 100 for k in at]
    assert got.tolist() == want and not all(want)


def test_usual_lines_need_no_comparison_of_their_own(monkeypatch):
    """Lines made up for the test: each lost its first word and got another one at the end."""
    words = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(4000)]
    text = [" ".join(words[40 * k + side:40 * k + side + 30]) for k in range(90) for side in range(2)]
    monkeypatch.setattr(lines, "edit_distance", lambda a, b: pytest.fail("compared by itself"))
    group = lines._link_lines(80)(pa.table({"text": text}), np.array([100, 180]))
    assert group.tolist() == [k - k % 2 for k in range(180)]
