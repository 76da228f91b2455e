"""Held-out accuracy of the compression-distance classifier, and odd inputs."""

import random

from tributary.llm.toxicity import fit, score_toxicity, train_model


def made_up(seed, n):
    """Texts made up for the test: syllable words, and in marked ones some words on made-up stems."""
    rng = random.Random(seed)
    syllables = ["ta", "rin", "mo", "sel", "ku", "ven", "dar", "po", "lis", "gen"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words, marked = [word() for _ in range(rng.randint(30, 200))], rng.random() < .3
        if marked:
            for _ in range(len(words) // 15 + 2):
                words[rng.randrange(len(words))] = rng.choice(["blorzag", "wexquif"]) + rng.choice(syllables)
        rows.append((i, " ".join(words), int(marked)))
    return rows


def test_held_out_accuracy(spark):
    rows, new = made_up(1, 1200), made_up(2, 400)
    schema = "doc_id long, text string, toxic int"
    table = spark.createDataFrame(rows, schema)
    model = train_model(table.drop("toxic"), table.drop("text"))
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, schema), model).collect()}
    right = sum((got[i] >= .3) == bool(y) for i, _, y in new)
    assert right >= .95 * len(new)


def test_odd_rows(spark):
    model = fit([t for _, t, _ in made_up(3, 300)], [y for *_, y in made_up(3, 300)])
    rows = [(1, None, 9.0), (None, "", 9.0), (3, "blorzagta " * 100_000, None), (3, "\x00 é\n", 1.0), (3, "\x00 é\n", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_toxicity(docs, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert max(got, key=lambda r: r.score).text.startswith("blorzag")
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_labels_of_one_kind(spark):
    model = fit(["a b", "c"], [False, False])
    assert score_toxicity(spark.createDataFrame([(1, "x")], "doc_id long, text string"), model).first().score == .25
