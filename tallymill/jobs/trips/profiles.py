"""Cluster regions by the distribution of their trips across weekdays."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, least, weekday, when

from tallymill.jobs.trips.records import aggregate_daily_trips
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k
from tallymill.plans.parallel import run_together
from tallymill.plans.workspace import materialize
from tallymill.sinks.tables import write_table

_WEEKDAYS = range(7)


def build_weekly_profiles(reports: DataFrame) -> DataFrame:
    """Build each region's ``profile``: mean trips per weekday, normalized to sum to 1.

    Profiles start on Monday. Regions without a positive mean on all seven days are excluded.
    """
    mean_cols = [f"mean_{day}" for day in _WEEKDAYS]
    weekday_trips = (
        when(weekday("report_date") == day, col("trips")) for day in _WEEKDAYS
    )
    weekday_means = (
        aggregate_daily_trips(reports)
        .groupBy("region_code")
        .agg(*(avg(trips).alias(name) for trips, name in zip(weekday_trips, mean_cols)))
        .dropna()
        .where(least(*mean_cols) > 0)
    )
    weekly_total = sum(map(col, mean_cols))
    shares = array(*(col(name) / weekly_total for name in mean_cols))
    return weekday_means.select("region_code", shares.alias("profile"))


def _assign_clusters(profiles: DataFrame, clusters: int, starts: int) -> DataFrame:
    """Add each profile's cluster as ``group``, using the lowest-cost of ``starts`` k-means runs."""
    profiles = materialize(profiles)
    # MLlib fails when there are fewer distinct points than requested clusters.
    if profiles.select("profile").distinct().count() <= clusters:
        return profiles.withColumn("group", col("profile"))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(k=clusters, initSteps=clusters, predictionCol="group")
    estimators = (k_means.copy().setSeed(seed) for seed in range(starts))
    models = run_together(
        profiles.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)


def cluster_regions(
    reports: DataFrame, output_path: str, *, clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Cluster regions by weekly profile, and write each cluster's size and mean profile.

    Returns every region's profile and ``cluster_no``. Clusters are numbered by their smallest
    region code, so the numbering does not depend on which of the ``starts`` runs found them.
    """
    assignments = _assign_clusters(build_weekly_profiles(reports), clusters, starts)
    cluster_stats = assignments.groupBy("group").agg(
        F.min("region_code").alias("first_region"),
        count("*").alias("region_count"),
        array(*(avg(get("profile", day)) for day in _WEEKDAYS)).alias("mean_profile"),
    )
    numbered = top_k(cluster_stats, ["first_region"], clusters).withColumnRenamed(
        "place", "cluster_no"
    )
    cluster_table = write_table(numbered, output_path)
    return lookup_join(assignments, cluster_table, "group").select(
        "region_code", "profile", "cluster_no"
    )
