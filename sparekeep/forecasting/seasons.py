"""Cluster parts by their seasonal demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.aggregates import collect_map
from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import total_or_zero, safe_divide, squared, total
from sparekeep.sources.scratch import materialize

_MONTHS_PER_YEAR = 12


def build_seasonal_profiles(
    sales: DataFrame, period: Period, min_lines: int = 24
) -> DataFrame:
    """Compute each part's `profile`: the share of its quantity sold in each calendar month.

    Only parts with at least `min_lines` positive-quantity sales lines are included.
    """
    profile = F.transform(
        F.sequence(F.lit(1), F.lit(_MONTHS_PER_YEAR)),
        lambda month: safe_divide(total_or_zero(F.col("by_month")[month]), "sold"),
    )
    return (
        sales.filter(period.holds() & (F.col("quantity") > 0))
        .groupBy("part_id", F.month("sale_date").alias("month_no"))
        .agg(total("quantity").alias("quantity"), F.count("*").alias("lines"))
        .groupBy("part_id")
        .agg(
            collect_map("month_no", "quantity").alias("by_month"),
            F.min_by("month_no", F.struct(-F.col("quantity"), "month_no")).alias(
                "peak_month"
            ),
            F.sum("quantity").alias("sold"),
            F.sum("lines").alias("lines"),
        )
        .filter(F.col("lines") >= min_lines)
        .select("part_id", "peak_month", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each part's k-means `cluster_id` and its Euclidean `distance` to the centroid."""
    profiles = materialize(profiles).withColumn("features", array_to_vector("profile"))
    # KMeans fails unless initialization finds k distinct profiles, so cap k and run one
    # initialization step per cluster.
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=40,
            seed=seed,
            predictionCol="cluster_id",
        )
        clustered = kmeans.fit(profiles).transform(profiles)

    # Recompute the centroids because the model's lag one iteration behind its final assignment.
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(
            *[F.avg(F.col("profile")[month]) for month in range(_MONTHS_PER_YEAR)]
        ).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: squared(share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "part_id", "peak_month", "cluster_id", distance.alias("distance")
    )
