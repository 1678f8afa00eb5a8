"""From raw documents to token ids: the stages of the corpus pipeline.

Each stage takes (spark, documents, dataset folder) and returns documents with the same columns, the last one tokens. A
stage reads what the one before it wrote, so a failed stage starts again from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rhymebook.llm import language, mixing, passages, pieces, queries, similar
from rhymebook.operators.ordering import number_rows
from rhymebook.plans.workspace import new_output_dir, reliable_checkpoint
from rhymebook.sources.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents as doc_id, text and row, where each has a doc_id of its own and row holds the columns besides text.

    Documents without a doc_id, or with one that others have, get new ones after all the rest, or before if no numbers
    are left there. As the operators see no other columns, theirs can't clash with any.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others.alias("row"))
    shared = reliable_checkpoint(packed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
                                 .select(F.col("doc_id").alias("shared"), "n"))
    count = shared.agg(F.sum("n")).first()[0]
    if not count:
        return packed
    same = F.col("doc_id").eqNullSafe(F.col("shared"))
    numbered = number_rows(packed.join(shared, same, "left_semi"), [F.asc_nulls_last("doc_id"), F.xxhash64("text")], "number")
    low, high = packed.agg(F.coalesce(F.min("doc_id"), F.lit(0)), F.coalesce(F.max("doc_id"), F.lit(0))).first()
    new = F.lit(high) + F.col("number") if high + count < 2**63 else F.lit(low) - F.col("number")
    return packed.join(shared, same, "left_anti").unionByName(numbered.select(new.alias("doc_id"), "text", "row"))


def _unpacked(keyed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents with the columns they had before `_keyed`, some of them changed."""
    found = {"text": F.col("text")} | changed
    return keyed.select(*[found.get(c, F.col("row")[c]).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without any letter."""
    keyed = _keyed(docs)
    model = language.train(keyed, keyed.select("doc_id", F.col("row.lang").alias("label")))
    return _unpacked(language.identify(keyed, model).where(~F.col("rejected")), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    keyed = _keyed(docs)
    copies = reliable_checkpoint(similar.similar_groups(keyed).where(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    few = copies.count() <= similar.BROADCAST_IDS  # then the texts need no shuffle
    return _unpacked(keyed.join(F.broadcast(copies) if few else copies, "doc_id", "left_anti"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go. Others stay as they are."""
    cut = passages.remove_repeats(_keyed(docs)).where("n_removed < n_words OR n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))
    return _unpacked(cut, docs.columns, text=text, n_chars=size.cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thin or repeat the documents of each source to its weight."""
    keyed = _keyed(docs)
    # Only ids are ranked; the texts are joined to the copies that each document gets.
    sized = keyed.select("doc_id", F.col("row.source").alias("source"), mixing.word_count("text").alias("words"))
    copies = mixing.mix(sized, "words", queries.SOURCE_WEIGHTS).select("doc_id", "copies")
    return _unpacked(mixing.take(keyed.join(copies, "doc_id")), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with their number and digests."""
    return pieces.encode(docs.select("doc_id", "text"), queries.tokenizer_model(), keep_text=False, forget=True)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("mix of sources", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes its result before the next one reads it."""
    docs, folder = load(spark, root, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
