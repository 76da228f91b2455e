"""Runnable corpus jobs: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.codes import compress_vectors, fingerprint, with_label_error
from tributary.llm.jaccard import jaccard_components
from tributary.llm.languages import identify_languages, train_languages
from tributary.llm.mixing import mix_sources
from tributary.llm.neighbours import nearest
from tributary.llm.lines import drop_duplicate_lines
from tributary.llm.personal import find_personal
from tributary.llm.pieces import segment_summary
from tributary.llm.quality import judge
from tributary.llm.ranked import build_index, search
from tributary.llm.token_files import token_index, write_token_files
from tributary.llm.toxicity import score_toxicity, train_model
from tributary.plans.common import load, run_dir

#: Score from which a document counts as toxic.
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary(name: str) -> bytes:
    """The content of a vocabulary file."""
    with open(tokenizer_file(name), "rb") as file:
        return file.read()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles are at least 90% alike."""
    return jaccard_components(load(spark, data_dir, "documents"), width=3, percent=90)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document for a mix of all sources, weighted 5, 2, 1 in turn."""
    return mix_sources(load(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products with every other vector, for each hundredth vector."""
    return nearest(load(spark, data_dir, "embeddings"), asks=F.col("id") % 100 == 0)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token blocks and index it from the files."""
    folder = run_dir(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_index(spark, folder)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = train_model(docs, load(spark, data_dir, "labels").filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best SentencePiece segmentations of every document, checked by decoding."""
    return segment_summary(load(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"), n=4)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document by base rules and a learned decision list."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    return judge(load(spark, data_dir, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one of the corpus."""
    return drop_duplicate_lines(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal(load(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and the codebooks' fingerprint."""
    codes, books = compress_vectors(load(spark, data_dir, "embeddings"), parts=16, entries=64, rounds=2)
    return with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out (a third is)."""
    docs = load(spark, data_dir, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_languages(docs, train_languages(docs.filter(~held))).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score", "certain")


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = build_index(load(spark, data_dir, "documents"), run_dir(spark, "index"))
    return search(index, load(spark, data_dir, "benchmark"), k=10)
