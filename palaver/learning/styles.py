"""Cluster chat participants into writing styles by message length, smiley usage and media share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.assembly import filter_user_messages
from palaver.operators.participants import participant_profiles
from palaver.operators.scopes import SCOPE_KEYS
from palaver.session import shuffle_partitions
from palaver.workspace import materialize_with_metrics

FEATURES = ("log1p(words_per_message)", "smileys_per_message", "media_share")


def sender_style_clusters(
    messages: DataFrame, n_clusters: int = 4, min_messages: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster senders with at least ``min_messages`` using k-means on standardized features."""
    sender_features = (
        participant_profiles(filter_user_messages(messages))
        .filter(F.col("n_messages") >= min_messages)
        .selectExpr(
            *SCOPE_KEYS,
            "n_words / n_messages AS words_per_message",
            "n_smileys / n_messages AS smileys_per_message",
            "n_media / n_messages AS media_share",
        )
    )
    sender_features, metrics = materialize_with_metrics(
        sender_features,
        **{
            f"mean_{i}": F.expr(f"avg({feature})") for i, feature in enumerate(FEATURES)
        },
        **{
            f"spread_{i}": F.expr(f"stddev_pop({feature})")
            for i, feature in enumerate(FEATURES)
        },
    )
    # Drop zero-variance features, which cannot separate clusters.
    standardized = [
        (F.expr(feature) - metrics[f"mean_{i}"]) / metrics[f"spread_{i}"]
        for i, feature in enumerate(FEATURES)
        if (metrics[f"spread_{i}"] or 0) > 1e-12
    ]
    if not standardized:
        return sender_features.withColumn("cluster", F.lit(0))

    # K-means samples initial centers per partition; fix partitioning and order for reproducibility.
    feature_vectors = (
        sender_features.repartition(shuffle_partitions(sender_features), *SCOPE_KEYS)
        .sortWithinPartitions(*SCOPE_KEYS)
        .withColumn("features", array_to_vector(F.array(*standardized)))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
