"""Reviewer segmentation by review volume, average rating and reader engagement."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import reaction_total
from starloom.runtime import map_concurrently, materialize_with_metrics
from starloom.sources.raw import RawTables, SourcesLike

_SEEDS = (1, 2, 3)

# A fit has converged when no centroid moves more than this many standard deviations.
_CENTER_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def segment_users(
    spark: SparkSession, sources: SourcesLike, segments: int = 5
) -> DataFrame:
    """Cluster known users with at least one rating, using k-means on three standardized features.

    The features are the log review count, the mean rating and the log of reactions per review.
    """
    raw = RawTables(spark, sources)
    feature_exprs = {
        "volume": F.log1p("review_count"),
        "rating": F.col("average_stars"),
        "echo": F.log1p(F.col("reactions_count") / F.col("review_count")),
    }
    profiles, feature_stats = materialize_with_metrics(
        _build_user_features(raw.reviews, raw.users),
        **{f"{name}_mean": F.avg(expr) for name, expr in feature_exprs.items()},
        **{
            f"{name}_deviation": F.stddev_pop(expr)
            for name, expr in feature_exprs.items()
        },
    )
    standardized = [
        (expr - (feature_stats[f"{name}_mean"] or 0.0))
        / (feature_stats[f"{name}_deviation"] or float("inf"))
        for name, expr in feature_exprs.items()
    ]
    users = profiles.withColumn("point", F.array(*standardized))
    # Deduplicate feature vectors: most users have one or two reviews, so many are identical.
    points, metrics = materialize_with_metrics(
        users.groupBy("point").count(), points=F.count("*")
    )
    if metrics["points"] < 2:
        return profiles.withColumn("segment", F.lit(0))

    features = array_to_vector(F.col("point"))
    model = _fit_best_kmeans(points.withColumn("features", features), segments)
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(*profiles.columns, F.col("prediction").alias("segment"))


def _build_user_features(reviews: DataFrame, users: DataFrame) -> DataFrame:
    return (
        reviews.filter(F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("stars").alias("average_stars"),
            F.greatest(F.sum(reaction_total()), F.lit(0)).alias("reactions_count"),
        )
        .join(users.select("user_id"), "user_id")
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit a model per seed and return the one with the fewest empty clusters, then lowest cost.

    Random initialization from distinct points gives ``k`` distinct centroids and is less sensitive
    to a single outlier than the default initialization.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            initMode="random",
            tol=_CENTER_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
            weightCol="count",
        ).fit(points)

    models = map_concurrently(points.sparkSession, fit, _SEEDS)
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
