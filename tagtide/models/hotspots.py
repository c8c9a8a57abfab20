"""Cluster geotagged posts to help choose which bounding boxes to request from the feed."""

import math
from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    element_at,
    explode,
    least,
    lit,
    row_number,
    var_pop,
)

from tagtide.functions import geo
from tagtide.operators.deliveries import first_deliveries
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS

# Training uses one row per distinct location, plus at most this many for frequent locations.
EXTRA_ROWS = 100_000
# Convergence threshold: maximum centroid shift as a fraction of the points' standard deviation.
TOLERANCE = 0.001

Point = tuple[float, float]


def geo_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return up to `k` centroids of geotagged posts, each with a post count and bounding box."""
    posts = first_deliveries(POSTS.read(spark, data_dir), "lon", "lat")
    return find_hotspots(posts.where(geo.inside(geo.WORLD)), k)


def find_hotspots(points: DataFrame, k: int) -> DataFrame:
    """Cluster rows by `lon` and `lat` with k-means, using Euclidean distance in degrees.

    Trains on every distinct location, weighted by row count. The tolerance scales with the spread
    of the points, so clustering works at both city and global scale.
    """
    points = materialize(points.select("lon", "lat"), "points")
    n_points, variance = points.agg(count("*"), var_pop("lon") + var_pop("lat")).first()
    tolerance = max(TOLERANCE * math.sqrt(variance or 0), 1e-7)
    centroids = (
        _fit_centres(points, n_points, k, tolerance) if n_points else [(0.0, 0.0)]
    )
    while True:
        clusters = materialize(_summarize_clusters(points, centroids), "clusters")
        cluster_rows = clusters.select(
            "center_lon", "center_lat", "mean_lon", "mean_lat"
        ).collect()
        if all(math.dist(row[:2], row[2:]) <= tolerance for row in cluster_rows):
            break
        centroids = [row[2:] for row in cluster_rows]

    hotspot_no = (
        row_number().over(Window.orderBy("center_lon", "center_lat")).cast("bigint")
    )
    return clusters.select(hotspot_no.alias("hotspot_no"), "*").drop(
        "mean_lon", "mean_lat"
    )


def _fit_centres(
    points: DataFrame, n_points: int, k: int, tolerance: float
) -> list[Point]:
    locations = points.groupBy(array("lon", "lat").alias("at")).agg(
        count("*").alias("n")
    )
    # Centroid initialization ignores weights, so split frequent locations into several rows.
    n_replicas = least("n", ceil(col("n") * EXTRA_ROWS / n_points))
    weights = array_repeat(col("n") / n_replicas, n_replicas.cast("int"))
    weighted = materialize(
        locations.select("at", explode(weights).alias("n")), "places"
    )
    # The default solver fails when there are fewer locations than centroids.
    k_means = KMeans(
        k=k, weightCol="n", tol=tolerance, maxIter=1000, seed=0, solver="row"
    )
    model = k_means.fit(weighted.withColumn("features", array_to_vector("at")))
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _summarize_clusters(points: DataFrame, centroids: Iterable[Point]) -> DataFrame:
    """Aggregate points by nearest centroid, breaking ties by lowest longitude, then latitude."""
    lon, lat = col("lon"), col("lat")
    centroids = sorted(centroids)
    distances = array(*((lon - x) ** 2 + (lat - y) ** 2 for x, y in centroids))
    nearest = array_position("distances", array_min("distances")).cast("int")
    return (
        points.withColumn("distances", distances)
        .groupBy(nearest.alias("nearest"))
        .agg(
            count("*").alias("n_posts"),
            F.min(lon).alias("west"),
            F.min(lat).alias("south"),
            F.max(lon).alias("east"),
            F.max(lat).alias("north"),
            avg(lon).alias("mean_lon"),
            avg(lat).alias("mean_lat"),
        )
        .select(
            element_at(lit([x for x, _ in centroids]), col("nearest")).alias(
                "center_lon"
            ),
            element_at(lit([y for _, y in centroids]), col("nearest")).alias(
                "center_lat"
            ),
            "*",
        )
        .drop("nearest")
    )
