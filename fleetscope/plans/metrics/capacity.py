"""Capacity analysis from usage metrics: disk forecasts, anomaly detection and usage clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    hypot,
    lit,
    median,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from fleetscope.functions.times import HOUR, seconds_between
from fleetscope.operators.joins import broadcast_if_small, join_skewed
from fleetscope.operators.quantiles import exact_median
from fleetscope.sinks.outputs import OutputWriter, run_concurrently
from fleetscope.sources.metrics import (
    CPU,
    DISK,
    MEMORY,
    filter_finite_samples,
    get_series_points,
)
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5
MIN_SERIES_POINTS = 20
MAX_SAMPLES_PER_TASK = 500_000

_SERIES_KEY = ["target_id", "metric"]
_KMEANS_RESTARTS = 4


def disk_full_forecast(
    spark: SparkSession,
    source: Source,
    min_points: int = 10,
    min_percent_per_hour: float = 0.1,
) -> DataFrame:
    """Estimate the least-squares growth rate and hours until full for each target with rising disk usage."""
    samples = read_table(spark, source, "metric_samples")
    last_seen = (
        filter_finite_samples(samples, DISK)
        .groupBy("target_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    # Measure time from the last point, so the fit is numerically stable and the intercept is the usage at that point.
    return (
        join_skewed(get_series_points(samples, DISK), last_seen, ["target_id"])
        .withColumn("hours", seconds_between("last_ts", "ts") / HOUR)
        .groupBy("target_id")
        .agg(
            count("*").alias("points"),
            F.max("ts").alias("last_ts"),
            regr_slope("reading", "hours").alias("percent_per_hour"),
            regr_intercept("reading", "hours").alias("fitted_percent"),
        )
        .filter(
            (col("points") >= min_points)
            & (col("percent_per_hour") > min_percent_per_hour)
        )
        .withColumn(
            "hours_to_full",
            expr("greatest((100 - fitted_percent) / percent_per_hour, 0D)"),
        )
    )


def _with_baselines_single_shuffle(points: DataFrame) -> DataFrame:
    """Add each series' ``baseline`` (median) and ``spread`` (MAD) using a single shuffle."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    return (
        points.withColumns(
            {
                "size": count("*").over(series_window),
                "baseline": median("reading").over(series_window),
            }
        )
        .filter(col("size") >= MIN_SERIES_POINTS)
        .withColumn(
            "spread", median(expr("abs(reading - baseline)")).over(series_window)
        )
        .drop("size")
    )


def _with_baselines_distributed(points: DataFrame) -> DataFrame:
    """Add each series' ``baseline`` (median) and ``spread`` (MAD) without shuffling a whole series to one task."""
    points = checkpoint_df(points)
    eligible_series = (
        points.groupBy(*_SERIES_KEY).count().filter(col("count") >= MIN_SERIES_POINTS)
    )
    baselines = checkpoint_df(
        exact_median(points, _SERIES_KEY, "reading", "baseline").join(
            eligible_series, _SERIES_KEY, "left_semi"
        )
    )
    points_with_baselines = points.join(broadcast_if_small(baselines), _SERIES_KEY)
    deviations = points_with_baselines.selectExpr(
        *_SERIES_KEY, "abs(reading - baseline) AS distance"
    )
    spreads = checkpoint_df(exact_median(deviations, _SERIES_KEY, "distance", "spread"))
    return points_with_baselines.join(broadcast_if_small(spreads), _SERIES_KEY)


def metric_anomalies(
    spark: SparkSession, source: Source, task_samples: int = MAX_SAMPLES_PER_TASK
) -> DataFrame:
    """Detect CPU and memory outliers using each series' median and median absolute deviation (MAD).

    Medians are exact. A series with up to ``task_samples`` samples is processed in a single task;
    longer series use distributed selection.
    """
    samples = read_table(spark, source, "metric_samples")
    long_series = (
        filter_finite_samples(samples, CPU, MEMORY)
        .groupBy(*_SERIES_KEY)
        .count()
        .filter(col("count") > task_samples)
    )
    if long_series.isEmpty():
        points_with_baselines = _with_baselines_single_shuffle(
            get_series_points(samples, CPU, MEMORY)
        )
    else:
        long_series = broadcast_if_small(checkpoint_df(long_series))
        short_points = get_series_points(
            samples.join(long_series, _SERIES_KEY, "left_anti"), CPU, MEMORY
        )
        long_points = get_series_points(
            samples.join(long_series, _SERIES_KEY, "left_semi"), CPU, MEMORY
        )
        points_with_baselines = _with_baselines_single_shuffle(
            short_points
        ).unionByName(_with_baselines_distributed(long_points))
    score = try_divide(MAD_SCALE * expr("reading - baseline"), "spread")
    scored_points = points_with_baselines.select(
        *_SERIES_KEY, "ts", "reading", "baseline", score.alias("score")
    )
    return scored_points.filter(F.abs("score") > OUTLIER_SCORE)


def compute_node_usage(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(target_id, cpu_mean, mem_mean)`` for node targets that report both CPU and memory."""
    node_samples = join_skewed(
        samples, targets.filter("job = 'nodes'").select("target_id"), ["target_id"]
    )
    means = (
        avg(when(col("metric") == metric, col("reading"))) for metric in (CPU, MEMORY)
    )
    usage = (
        get_series_points(node_samples, CPU, MEMORY).groupBy("target_id").agg(*means)
    )
    return usage.toDF("target_id", "cpu_mean", "mem_mean").dropna()


def _nearest_centroid_index(centroids: list[tuple[float, float]]) -> Column:
    """Return the index of the centroid nearest to a node's usage."""
    distances = array(
        *(hypot(col("cpu_mean") - cpu, col("mem_mean") - mem) for cpu, mem in centroids)
    )
    return (
        array_position(distances, array_min(distances)) - 1 if centroids else lit(None)
    ).cast("int")


def assign_profiles(usage: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest saved centroid's ``cluster_no`` to the ``compute_node_usage`` output for new nodes.

    ``centroids`` is small enough to collect to the driver.
    """
    sorted_centroids = (
        centroids.sort("cluster_no").select("cpu_centre", "mem_centre").collect()
    )
    return usage.withColumn("cluster_no", _nearest_centroid_index(sorted_centroids))


def _fit_centroids(
    usage: DataFrame, profiles: int
) -> tuple[list[tuple[float, float]], bool]:
    """Run k-means with several seeds and return the best fit's centroids and whether it converged.

    Fits are ranked by most non-empty clusters, then by lowest cost.
    """
    if profiles < 2 or usage.isEmpty():
        return [(0.0, 0.0)], True
    features = usage.select(
        array_to_vector(array("cpu_mean", "mem_mean")).alias("features")
    )

    def fit_kmeans(seed: int) -> tuple:
        model = KMeans(k=profiles, seed=seed, initSteps=2 + seed, maxIter=100).fit(
            features
        )
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        converged = model.summary.numIter < model.getMaxIter()
        # Floating-point summation order is nondeterministic, so round the cost before comparing.
        return (
            -non_empty_count,
            float(f"{model.summary.trainingCost:.9g}"),
            seed,
            model.clusterCenters(),
            converged,
        )

    fits = run_concurrently(
        usage.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(_KMEANS_RESTARTS)),
    )
    *_, centroids, converged = min(fits)
    return [(float(cpu), float(mem)) for cpu, mem in centroids], converged


def node_usage_clusters(
    spark: SparkSession, source: Source, out_dir: str | None = None, profiles: int = 4
) -> DataFrame:
    """Cluster nodes into usage ``profiles`` by mean CPU and memory load, numbered by ascending CPU load.

    Writes ``nodes`` and ``centres``. The latter holds the centroids that ``assign_profiles`` uses for
    new nodes, along with a ``converged`` flag for the fit.
    """
    usage = compute_node_usage(
        *read_tables(spark, source, "metric_samples", "scrape_targets")
    )
    # k-means samples initial centroids by row position, so fix the partitioning and sort order for reproducibility.
    usage = checkpoint_df(
        usage.repartition(
            spark.sparkContext.defaultParallelism, "target_id"
        ).sortWithinPartitions("target_id")
    )
    fitted_centroids, converged = _fit_centroids(usage, profiles)
    assignments = usage.withColumn("cluster", _nearest_centroid_index(fitted_centroids))
    cluster_means = assignments.groupBy("cluster").agg(
        avg("cpu_mean").alias("cpu_centre"), avg("mem_mean").alias("mem_centre")
    )
    centroids = checkpoint_df(
        cluster_means.selectExpr(
            "sort_array(collect_list(struct(cpu_centre, mem_centre, cluster))) AS centres"
        )
        .selectExpr("posexplode(centres) AS (cluster_no, centre)")
        .select("cluster_no", "centre.*")
    )
    # Safe to broadcast: there is only one centroid per profile.
    nodes = assignments.join(broadcast(centroids), "cluster").drop("cluster")
    output_centroids = centroids.drop("cluster").withColumn("converged", lit(converged))
    return OutputWriter(spark, out_dir, "node_usage_clusters").tables(
        nodes=nodes, centres=output_centroids
    )["nodes"]
