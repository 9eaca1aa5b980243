"""Build a training mixture from raw documents in five stages, each consuming the full output of the previous one.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.llm import boilerplate, decontamination, mixing, near_duplicates, toxicity
from editlake.llm.queries import SOURCE_WEIGHTS, held_out, table
from editlake.sources.scratch import materialize, materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset. Without labels, nothing is dropped."""
    return toxicity.train_toxicity(
        docs, table(spark, sf_dir, "labels").filter(~held_out())
    ).keep_clean(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop boilerplate-only documents. Null and empty texts are kept."""
    return _recompute_n_chars(boilerplate.strip_boilerplate(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return near_duplicates.find_near_duplicates(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words, and remove the overlap from the rest."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, with one row per document occurrence. Documents with no words are excluded."""
    return mixing.plan_mixture(docs, SOURCE_WEIGHTS).documents()


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after ``text`` has been modified."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the mixture, writing it to a new ``output_dir`` if given.

    Intermediate results are materialized as Parquet in the shared directory. Each is deleted once the next is written.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for name, stage in cleaning_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                materialized(stage(spark, docs, sf_dir), name)
            )
    with cleanup_stack:
        mixture = last_stage(spark, docs, sf_dir)
        if output_dir is None:
            return materialize(mixture, last_name)
        mixture.write.parquet(output_dir)
        return spark.read.parquet(output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
