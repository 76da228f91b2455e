"""From raw documents to token ids: filter, deduplicate, mix and segment a corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before it kept.  Stages are written to the shared folder and read again, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.jaccard import jaccard_components
from tributary.llm.lines import drop_duplicate_lines
from tributary.llm.mixing import mix_sources, word_count
from tributary.llm.pieces import segment
from tributary.llm.plans import TOXIC, vocabulary
from tributary.llm.toxicity import score_toxicity, train_model
from tributary.plans.common import load, run_dir, write_step


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = train_model(docs, load(spark, data_dir, "labels"))
    return score_toxicity(docs, model, docs.columns).filter(F.col("score") < TOXIC).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without a word go."""
    rows = drop_duplicate_lines(docs).filter((F.col("lines_dropped") == 0) | (word_count("text") > 0))
    return rows.withColumn("n_chars", F.when(F.col("lines_dropped") == 0, F.col("n_chars"))
                           .otherwise(F.length("text").cast("long"))).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Rows that repeat an id and its text count once.  Different texts of one id are
    compared like those of different ids, and so are texts without an id, which are
    kept only where no copy has one.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    kept = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("kept"))
    return rows.join(kept.select("kept._row"), "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each row by itself."""
    rows = mix_sources(docs.select(F.struct(*docs.columns).alias("doc_id"), "text", "source")).filter("times > 0")
    return rows.select("doc_id", F.explode(F.sequence(F.lit(1), "times"))).select("doc_id.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the best segmentation of every document."""
    return segment(docs, vocabulary("piece_bpe_32k.model"), n=1).select("doc_id", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("pieces", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = run_dir(spark, "corpus"), load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_step(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
