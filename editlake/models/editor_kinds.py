"""Clustering of editors by editing behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null
from editlake.operators.copies import deduplicate_records
from editlake.sources.scratch import materialize_with_metrics


def cluster_editors(
    stored_silver: DataFrame, kinds: int = 5, seed: int = 1
) -> DataFrame:
    """Return each editor's activity statistics and k-means ``cluster``.

    Edit count and change size span orders of magnitude, so they are log-transformed. All four features are
    standardized to unit variance so that none dominates the distance.
    """
    edits_df = deduplicate_records(
        stored_silver.filter(all_not_null("editor_name")),
        "editor_name",
        "is_minor_edit",
        "is_patrolled",
        "size_change",
    )
    editor_stats_df = edits_df.groupBy("editor_name").agg(
        F.count("*").alias("edits"),
        (F.count_if("is_minor_edit") / F.count("*")).alias("minor_share"),
        (F.count_if("is_patrolled") / F.count("*")).alias("patrolled_share"),
        F.avg(F.abs(F.coalesce("size_change", F.lit(0)).cast("double"))).alias(
            "mean_change"
        ),
    )
    features = {
        "volume": F.log("edits"),
        "minor": F.col("minor_share"),
        "patrolled": F.col("patrolled_share"),
        "change": F.log1p("mean_change"),
    }
    editor_stats_df, feature_stats = materialize_with_metrics(
        editor_stats_df,
        "editor-habits",
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    # Drop zero-variance features: they carry no information and cannot be standardized.
    scaled_features = [
        (feature - feature_stats[f"{name}_mean"]) / stddev
        for name, feature in features.items()
        if (stddev := feature_stats[f"{name}_spread"])
    ]
    if not scaled_features:
        return editor_stats_df.withColumn("cluster", F.lit(0))

    features_df = editor_stats_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=kinds, seed=seed, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
