"""Cluster stations by their daily water level profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.series import DAY_KEYS, deduplicate_by_day
from weirline.operators.ranks import exact_percentile
from weirline.storage.scratch import materialize

_QUARTERS = range(4)
_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's median offset from the daily median level per quarter of the day.

    Stations with no readings in one of the quarters are excluded.
    """
    quarter = (F.hour("observed_at") / 6).cast("int").alias("quarter")
    day_median = F.median("level_m").over(Window.partitionBy(DAY_KEYS))
    offsets = deduplicate_by_day(readings).select(
        "station_name", quarter, (F.col("level_m") - day_median).alias("offset_m")
    )
    medians = exact_percentile(offsets, ["station_name", "quarter"], "offset_m", 50)
    median = F.round((F.col("lower") + F.col("upper")) / 2, 4)
    profile = F.array([F.max(F.when(F.col("quarter") == i, median)) for i in _QUARTERS])
    return (
        medians.groupBy("station_name")
        .agg(profile.alias("profile"), F.count("*").alias("n_quarters"))
        .filter(F.col("n_quarters") == len(_QUARTERS))
        .drop("n_quarters")
    )


def cluster_stations(readings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each station's profile, k-means cluster and distance to the cluster centroid.

    This separates pumped tanks on different schedules from each other and from steady reservoirs.
    """
    profiles = materialize(daily_profiles(readings), "profiles")
    distinct_profiles = profiles.select("profile").distinct().take(n_clusters + 1)
    if len(distinct_profiles) > n_clusters:
        centroids = _fit_centroids(profiles, n_clusters)
    else:
        centroids = [row.profile for row in distinct_profiles] or [
            [0.0] * len(_QUARTERS)
        ]
    return profiles.withColumn("nearest", _nearest_centroid(sorted(centroids))).select(
        "station_name", "profile", "nearest.cluster_id", "nearest.distance_m"
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    points = profiles.select(array_to_vector("profile").alias("features"))
    # An extreme outlier can consume a whole initialisation step, so use one step per cluster.
    k_means = KMeans(
        k=n_clusters, initSteps=n_clusters, tol=1e-12, maxIter=_MAX_ITERATIONS
    )
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means found no {n_clusters} non-empty clusters")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the nearest centroid's ``distance_m`` and ``cluster_id``."""

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        distance = F.sqrt(
            sum((F.col("profile")[i] - centroid[i]) ** 2 for i in _QUARTERS)
        )
        return F.struct(
            distance.alias("distance_m"), F.lit(cluster_id).alias("cluster_id")
        )

    return F.array_min(
        F.array([build_candidate(*cluster) for cluster in enumerate(centroids)])
    )
