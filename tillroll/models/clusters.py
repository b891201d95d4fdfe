"""Customer segmentation with k-means, as an alternative to fixed quartile rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    when,
)

from tillroll.functions.statistics import has_variation
from tillroll.session import checkpoint_to_shared_dir

# Training stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01

Centroid = tuple[float, ...]


def assign_buyer_clusters(
    metrics: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster`` to the ``rfm_metrics`` rows with non-null recency. Cluster 0 bought most recently.

    Frequency and spend are log-transformed so that outliers do not each get their own cluster, and all
    three features are standardised.
    """
    valid_df = metrics.filter(isnotnull("Recency"))
    features = [col("Recency"), log("Frequency"), log1p(greatest("Monetary", lit(0)))]
    features_df = valid_df.withColumn(
        "point", _standardised_features(valid_df, features)
    )
    points = checkpoint_to_shared_dir(
        features_df.groupBy("point").agg(count("*").alias("weight"))
    )
    centroids = _fit_centroids(points, num_clusters, seed)
    return features_df.withColumn("cluster", _nearest_centroid(centroids)).drop("point")


def _standardised_features(df: DataFrame, features: list[Column]) -> Column:
    moments = df.agg(
        *[array(avg(x), when(has_variation(x), stddev_pop(x))) for x in features]
    ).first()
    scaled = [
        (x - mean) / sd if sd else lit(0.0)
        for x, (mean, sd) in zip(features, moments, strict=True)
    ]
    return array(*scaled)


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Centroid]:
    """Return sorted centroids of ``num_clusters`` non-empty clusters, or one per point if there are fewer."""
    sample_points = [
        tuple(row.point) for row in points.limit(num_clusters + 1).collect()
    ]
    if len(sample_points) <= num_clusters:
        return sorted(sample_points)
    estimator = KMeans(
        k=num_clusters,
        weightCol="weight",
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=100,
    )
    model = estimator.fit(points.withColumn("features", array_to_vector(col("point"))))
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    while True:
        non_empty = [
            centroids[i]
            for (i,) in points.select(_nearest_centroid(centroids)).distinct().collect()
        ]
        if len(non_empty) == num_clusters:
            return centroids
        # k-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
        farthest = points.agg(
            max_by("point", array_min(_squared_distances(non_empty)))
        ).first()[0]
        centroids = sorted([*non_empty, tuple(farthest)])


def _squared_distances(centroids: list[Centroid]) -> Column:
    point = col("point")
    return array(
        *[
            sum(F.pow(point[axis] - x, 2) for axis, x in enumerate(centroid))
            for centroid in centroids
        ]
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
