"""Related-video links aggregated by source and target category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallymill.jobs.videos.records import get_current_links
from tallymill.operators.joins import lookup_join
from tallymill.plans.workspace import materialize


def compute_category_flows(lines: DataFrame) -> DataFrame:
    """Count links per source and target category, using each video's latest listing.

    ``to_category`` is null for dead links, whose target has no listing. ``source_count`` and
    ``target_count`` count distinct source and target videos, and ``share`` is the fraction of all
    outgoing links of ``from_category``.
    """
    videos_df = materialize(get_current_links(lines))
    links_df = videos_df.selectExpr(
        "video_id", "category AS from_category", "explode(related) AS target"
    )
    targets_df = videos_df.selectExpr("video_id AS target", "category AS to_category")
    flows_df = materialize(
        lookup_join(links_df, targets_df, "target", "left")
        .groupBy("from_category", "to_category")
        .agg(
            count("*").alias("link_count"),
            count_distinct("video_id").alias("source_count"),
            count_distinct("target").alias("target_count"),
        )
    )
    totals_df = flows_df.groupBy("from_category").agg(
        F.sum("link_count").alias("leaving")
    )
    share = (col("link_count") / col("leaving")).alias("share")
    return lookup_join(flows_df, totals_df, "from_category").select(
        *flows_df.columns, share
    )
