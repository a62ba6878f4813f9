"""Cluster hosts by usage profile with k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    least,
    lit,
    transform,
    when,
)

from deskpulse.functions.severity import CPU_WARNING
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_gauges
from deskpulse.sources.versioned import publish

USAGE_FEATURES = ("mean_cpu", "mean_memory", "busy_pct")
MIN_READINGS = 10

# k-means can converge to a poor local optimum, so keep the best of several initializations.
N_INIT = 3

Point = list[float]


def host_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 4,
) -> DataFrame:
    """Cluster hosts by mean CPU, mean memory and percentage of busy readings, numbering clusters by ascending load.

    Writes the assignments to the ``hosts`` table, and each cluster's size and centroid to ``centres``.
    """
    points = materialize(
        compute_usage_features(read_gauges(spark, data_dir, ["cpu", "memory"]))
    )
    assigned = _with_nearest_centroid(points, fit_centroids(points, clusters))
    means = assigned.groupBy("nearest").agg(
        count("*").alias("n_hosts"), *(avg(name).alias(name) for name in USAGE_FEATURES)
    )
    clusters_by_load = [
        row.nearest for row in means.orderBy(*USAGE_FEATURES).take(clusters)
    ]
    load_rank = array_position(
        lit(clusters_by_load).cast("array<bigint>"), col("nearest")
    )
    cluster_no = load_rank.cast("int").alias("cluster_no")

    folder = get_job_folder(spark, output_dir, "host_usage_clusters")
    publish(means.select(cluster_no, "n_hosts", *USAGE_FEATURES), folder / "centres")
    return publish(assigned.select(*points.columns, cluster_no), folder / "hosts")


def compute_usage_features(readings: DataFrame) -> DataFrame:
    """Compute the usage features for each host with enough finite CPU and memory readings."""
    cpu, memory = (
        when(col("metric") == metric, col("value")) for metric in ("cpu", "memory")
    )
    return (
        deduplicate_messages(readings.select("seq", "host", "metric", "value"))
        .groupBy("host")
        .agg(
            avg(cpu).alias("mean_cpu"),
            avg(memory).alias("mean_memory"),
            (100 * avg((cpu >= CPU_WARNING).cast("int"))).alias("busy_pct"),
            least(count(cpu), count(memory)).alias("n_readings"),
        )
        .where(col("n_readings") >= MIN_READINGS)
        .drop("n_readings")
    )


def fit_centroids(points: DataFrame, n_clusters: int) -> list[Point]:
    """Fit k-means and return the centroids, or the distinct points if there are at most ``n_clusters`` of them."""
    if n_clusters < 2:
        raise ValueError(f"at least two clusters are needed, not {n_clusters}")
    distinct_points = points.select(*USAGE_FEATURES).distinct().take(n_clusters + 1)
    if len(distinct_points) <= n_clusters:
        return [list(point) for point in distinct_points]

    features = VectorAssembler(
        inputCols=list(USAGE_FEATURES), outputCol="features"
    ).transform(points)
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100) for seed in range(N_INIT)
    ]
    with ThreadPoolExecutor(N_INIT) as pool:
        best = min(
            pool.map(lambda kmeans: kmeans.fit(features), estimators),
            key=lambda model: model.summary.trainingCost,
        )
    centroids = [
        centroid.tolist()
        for centroid, size in zip(best.clusterCenters(), best.summary.clusterSizes)
        if size
    ]
    # With many duplicate points, k-means may find too few clusters. Seed the missing ones from the farthest points.
    while len(centroids) < n_clusters:
        centroids.append(
            list(
                _with_nearest_centroid(points, centroids)
                .orderBy(desc("distance"))
                .select(*USAGE_FEATURES)
                .first()
            )
        )
    return centroids


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the 1-based index of each point's ``nearest`` centroid and the squared ``distance`` to it."""
    distances = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid: sum(
            (col(name) - centroid[i]) ** 2 for i, name in enumerate(USAGE_FEATURES)
        ),
    )
    min_distance = array_min(distances)
    return points.withColumns(
        {"distance": min_distance, "nearest": array_position(distances, min_distance)}
    )
