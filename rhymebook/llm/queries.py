"""The corpus operators as jobs over a folder of Parquet tables, with the parameters they run with in production.

Each job takes (spark, dataset folder), covers its whole table and returns one row per document, page, query or chat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhymebook.llm import (boilerplate, common_lines, infill, language, mixing, nearest, passages, pieces, quality, resampling, similar,
                           warc)
from rhymebook.plans.workspace import new_output_dir
from rhymebook.sources.tables import load

SOURCE_WEIGHTS = (3, 1, 2)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with one and a half times the words of the corpus."""
    docs = load(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, "size", SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _fold(parts: int):
    """Which of so many folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = load(spark, root, "documents")
    model = language.train(docs, docs.where(_fold(5) != 0).select("doc_id", F.col("lang").alias("label")))
    found = language.identify(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def judge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document mostly holds content, with the numbers behind the verdict."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    field = boilerplate.train(docs, labels)
    return boilerplate.judge(docs, field, keep_text=False).drop("boilerplate")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = load(spark, root, "documents").select("doc_id", (_fold(4) == 2).alias("held_out"), "text", "n_chars")
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels.where(_fold(4) != 2))
    scored = quality.score(docs, model, keep_text=False)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, with digests of their ids and of the text decoded from them."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return pieces.encode(docs, tokenizer_model(), ids=False, keep_text=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = load(spark, root, "embeddings").select("vec_id", nearest.quantised("embedding").alias("vector"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, make their records readable one by one, and describe each as it reads back."""
    folder = new_output_dir(spark, "archives")
    archives = warc.write_archives(warc.plan_records(load(spark, root, "pages")), folder)
    records = warc.read_records(warc.normalise(archives, folder + "/records"), folder, payloads=False)
    return records.select(warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_of("refers_to").alias("refers_to"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages that came before, and a digest of the words left, with one space between."""
    left = passages.remove_repeats(load(spark, root, "documents").select("doc_id", "text"), one_space=True)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document: three-word shingles, at least 90 % of them shared."""
    return similar.similar_groups(load(spark, root, "documents"), words_each=3, percent=90)


def make_infill(spark: SparkSession, root: str) -> DataFrame:
    """Form and size of the parts of each document's fill-in-the-middle example, with digests of it and of the text read back."""
    made = infill.make_infill(load(spark, root, "documents").select("doc_id", "text"))
    read = made.select("doc_id", "n_units", "form", "output").withColumn("parts", infill.read_parts("output", "form"))
    return read.select("doc_id", F.col("n_units").alias("n"), "form", F.length("parts.prefix").cast("long").alias("prefix_chars"),
                       F.length("parts.middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored("output", "parts"), 256).alias("restored_sha256"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document are common ones that a later document keeps, and a digest of the text without them."""
    left = common_lines.drop_common_lines(load(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def resample_to_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents so that their words come near those of the benchmark texts."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    gains = resampling.bucket_gains(resampling.count_features(docs), resampling.count_features(load(spark, root, "benchmark")))
    drawn = resampling.draw(resampling.weigh(docs, gains, keep_text=False))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
