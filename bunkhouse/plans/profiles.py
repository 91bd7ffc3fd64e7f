"""Cluster rooms into profiles by running k-means on the report measures."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.session import run_concurrently
from bunkhouse.storage.scratch import materialize_counted

_FEATURES = ("ln(number_of_students)", "mean_age", "age_difference", "female_share")


def room_profiles(
    statistics: DataFrame, num_clusters: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Return each occupied room with its measures and a `profile` cluster label below `num_clusters`.

    Features are standardised for equal weight, and rooms with identical features get the same profile.
    K-means can converge to a poor local optimum, so several models are fitted concurrently and the
    one with the lowest training cost is used.
    """
    rooms, room_count = materialize_counted(
        statistics.where("number_of_students > 0").selectExpr(
            "room_id",
            "number_of_students",
            "mean_age",
            "age_difference",
            "female_count / number_of_students AS female_share",
        )
    )
    if not room_count:
        return rooms.withColumn("profile", F.lit(0))

    feature_stats = rooms.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    scaled_features = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    training_data = rooms.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="profile"
        )
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        rooms.sparkSession,
        *(partial(estimator.fit, training_data) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )
