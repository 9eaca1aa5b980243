"""Queries that run the operators with production settings. Each takes ``(spark, data_dir)``.

The data directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.llm import (
    boilerplate,
    decontamination,
    language,
    licences,
    mixing,
    near_duplicates,
    substrings,
    toxicity,
)
from editlake.llm.columns import text_or_empty
from editlake.sources.storage import join_path

SOURCE_WEIGHTS = mixing.round_robin_weights([5, 2, 1])


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Flag documents in the 25% holdout set, which is excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity probability and predicted label for each document."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        docs, table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = docs.select("doc_id", held_out(), model.score().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the paragraphs that contain a licence statement."""
    docs = table(spark, data_dir, "documents")
    scanned = licences.train_licence_scanner(docs).scan(docs)
    return scanned.select("doc_id", "licence", "families", "n_paragraphs", "findings")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = boilerplate.remove_boilerplate(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words and return each document's word counts and a hash of its remaining text."""
    cleaned = substrings.remove_repeats(table(spark, data_dir, "documents"))
    single_spaced = F.trim(
        F.regexp_replace(
            text_or_empty(), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a source-weighted mixture the same size as the corpus."""
    return mixing.plan_mixture(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).allocation()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a contamination flag."""
    overlap = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the prediction was rejected for low confidence."""
    docs = table(spark, data_dir, "documents")
    predictions = language.train_language_model(docs.filter(~held_out())).identify(docs)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the least id and the size of its class of near duplicates."""
    clusters = near_duplicates.find_near_duplicates(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return clusters.labelled().select("doc_id", "class_id", "class_size")
