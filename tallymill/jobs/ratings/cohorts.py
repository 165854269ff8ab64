"""Monthly user cohort retention based on rating activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, months_between, trunc


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating.

    Any row with a user ID and a timestamp counts as activity. The month set per user and the rows
    per cohort are bounded by the number of calendar months, so neither grows with rating volume.
    """
    month = trunc(col("rated_at").cast("date"), "month")
    activity = ratings.dropna(subset=["user_id", "rated_at"])
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        activity.groupBy("user_id")
        .agg(collect_set(month).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )
