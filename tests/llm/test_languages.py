"""Language identification: held-out accuracy, and odd inputs."""

import random

import numpy as np

from tributary.llm.languages import WINDOW_BYTES, Model, identify_languages, train_languages, windows

SYLLABLES = {"aa": "ta rin mo sel ku ven dar", "bb": "sho gry plo wex tho ing", "cc": "éla ouè çon nai leu eau", "rare": "ijk zzo qua yxe"}


def made_up(seed, n):
    """Texts made up for the test: each language has syllables of its own."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = rng.choices(list(SYLLABLES), [6, 3, 3, .3])[0]
        word = lambda: "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.choice([4, 30, 300]))), lang))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string"
    model = train_languages(spark.createDataFrame(made_up(1, 800), schema), sample=50)
    assert sorted(model.languages) == sorted(SYLLABLES)
    new = made_up(2, 400)
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, schema), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in new) >= .97 * len(new)
    assert all(got[i].lang_pred == lang for i, text, lang in new if got[i].certain and len(text) > 200)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string, certain int"
    train = [(i, t, lang, "x", 1) for i, t, lang in made_up(3, 200)] + [(900, None, "aa", "x", 1), (901, "x", None, "x", 1), (902, "", "zz", "x", 1)]
    model = train_languages(spark.createDataFrame(train, schema))
    assert "zz" not in model.languages
    rows = [(1, None, "aa", "x", 1), (2, "", "aa", "x", 1), (3, "12 !? \x00", "aa", "x", 1), (None, "rinmo tasel", "bb", "x", 1),
            (5, "éla ouèçon " * 200_000, None, "x", 1), (5, "éla ouèçon " * 200_000, None, "x", 1)]
    docs = spark.createDataFrame(rows, schema)
    got = identify_languages(docs, model, ("doc_id", "text", "score")).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (5, "cc"), (5, "cc")]
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(docs.limit(0), model).collect() == []
    nothing = train_languages(docs.filter("doc_id = 1"))
    assert nothing == Model([], []) and {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_equal_languages_are_uncertain(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    got = identify_languages(docs, Model(["xx", "yy"], [b"some words", b"some words"])).first()
    assert (got.lang_pred, got.certain) == ("xx", False) and abs(got.score - .5) < 1e-9


def test_windows_cover_every_byte():
    offsets = np.array([0, 0, 1, WINDOW_BYTES + 1, 3 * WINDOW_BYTES + 50])
    covered = [i for _, a, n in zip(*windows(np.zeros(offsets[-1], np.uint8), offsets)) for i in range(a, a + n)]
    assert covered == list(range(offsets[-1]))
