"""K-means segmentation of sites by the time of day of their requests."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from starmart.functions.clock import TWO_HOUR_BANDS
from starmart.operators.ranking import global_row_number
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import UNKNOWN_ID
from starmart.session import run_concurrently
from starmart.sources.scratch import checkpoint

# K-means can converge to a local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def segment_sites(
    spark: SparkSession, data: MartLike, *, segments: int = 4, min_services: int = 20
) -> DataFrame:
    """Cluster sites with at least ``min_services`` by their share of requests per two-hour band.

    Segments are numbered from 1 in order of their lowest site id. ``distance`` is the Euclidean
    distance to the segment's centroid, so a high value indicates a site that fits no segment well.
    """
    band_counts = [
        count_if(col("hora").between(first_hour, last_hour))
        for first_hour, last_hour, _ in TWO_HOUR_BANDS
    ]
    requests = open_mart(spark, data).services("id_sede", "hora")
    sites = (
        requests.filter(col("id_sede") != UNKNOWN_ID)
        .groupBy("id_sede")
        .agg(
            F.count("*").alias("services"),
            array(*(count / F.count("*") for count in band_counts)).alias("shares"),
        )
    )
    clustered = _with_cluster(
        checkpoint(sites.filter(col("services") >= min_services)), segments
    )

    centroids = clustered.groupBy("cluster").agg(
        F.min("id_sede").alias("lowest"),
        array(*(avg(col("shares")[band]) for band in range(len(band_counts)))).alias(
            "centre"
        ),
    )
    centroids = centroids.withColumn("segment", global_row_number("lowest").cast("int"))
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster").select(
        "id_sede", "services", "segment", distance.alias("distance")
    )


def _with_cluster(sites: DataFrame, num_clusters: int) -> DataFrame:
    if sites.isEmpty():
        return sites.withColumn("cluster", lit(0))
    features_df = sites.withColumn("features", array_to_vector(col("shares")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct feature vectors than clusters.
        return KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
        ).fit(features_df)

    models = run_concurrently(sites.sparkSession, fit, _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
