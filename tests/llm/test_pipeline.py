"""The whole pipeline on a small copy of the tables with odd rows."""

import corpus_pipeline
from tributary.plans.common import load, run_dir, write_parquet


def test_stages_on_odd_rows(spark, odd):
    docs = load(spark, odd, "documents")
    columns, seen = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = write_parquet(stage(spark, docs, odd), f"{run_dir(spark, 'test')}/{number}")
        seen.append(docs.count())
        assert docs.columns == columns or number == 4
    assert seen[0] > seen[1] > seen[3] > 0 and seen[4] == seen[5]


def test_repeated_and_missing_ids(spark):
    """Documents made up for the test: repeated rows, one id with two texts, and rows without an id."""
    def words(start):
        return " ".join(f"w{i}" for i in range(start, start + 40))
    rows = [(1, words(0), "a")] * 30 + [(2, words(100), "a"), (2, words(200), "b"), (3, words(100) + " end", "a"),
                                        (None, words(300), "b"), (None, words(0), "b"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, words(0), "a"), (2, words(100), "a"), (2, words(200), "b"), (None, words(300), "b"), (4, None, "a")], key=str)
    taken = corpus_pipeline.mixed(spark, docs, "").collect()
    assert len(rows) < len(taken) <= 2 * len(rows) and None in {r.doc_id for r in taken}


def test_empty_table(spark, odd):
    docs = load(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.collect() == []
