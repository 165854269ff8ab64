"""Price statistics per product code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, percentile_approx

from tallymill.jobs.products.records import (
    label_lines,
    parse_labels,
    parse_products,
    product_lines,
)
from tallymill.operators.ranking import latest_per_key

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_prices_by_code(lines: DataFrame) -> DataFrame:
    """Return each code's latest description, current product count and current price statistics."""
    products = parse_products(product_lines(lines)).accepted.drop(
        "file_name", "arrived_at"
    )
    labels = parse_labels(label_lines(lines)).accepted.drop("file_name", "arrived_at")
    price_stats = (
        latest_per_key(products, ["product_id"], "line_id")
        .groupBy("code")
        .agg(
            count("*").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("mean_price"),
        )
    )
    descriptions = latest_per_key(labels, ["code"], "line_id").select(
        "code", "description"
    )
    return descriptions.join(price_stats, "code", "full").fillna({"product_count": 0})


def estimate_price_quantiles(
    lines: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of all listed prices, per code and overall.

    The overall row has a null code. Each estimate is an observed price with a rank error of at most
    ``relative_error`` times the group size. Only small, mergeable sketches are shuffled.
    """
    estimates = percentile_approx(
        "price", list(_QUANTILES.values()), round(1 / relative_error)
    )
    aggregated = (
        parse_products(product_lines(lines))
        .accepted.rollup("code")
        .agg(count("*").alias("price_count"), estimates.alias("estimates"))
    )
    quantile_columns = (
        get("estimates", index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    return aggregated.select("code", "price_count", *quantile_columns)
