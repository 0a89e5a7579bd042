"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitml.llm import bpe, divergence, exact_dedup, language_model, main_text, near_copies, nearest, packing, quality, secrets, toxicity
from visitml.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), with_ids=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the rest are held out."""
    docs, held_out = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade. Of the labels, low quality is grade 0,
    good but toxic grade 1, and good and harmless grade 2."""
    docs, good = read_table(spark, folder, "documents"), F.col("quality") == 1
    ratings = read_table(spark, folder, "labels").select("doc_id", F.when(good & (F.col("toxic") == 0), 2).when(good, 1).otherwise(0).alias("grade"))
    return quality.grade_documents(docs, quality.train_quality(docs, ratings))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to each hundredth vector."""
    return nearest.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from four fifths of the documents; the rest are held out."""
    docs, held_out = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
