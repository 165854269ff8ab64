"""Entry points that run the product jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.products import codes, history, joins, prices
from tallymill.jobs.products.records import label_lines, product_lines
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table


def product_code_joins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inner, left, right and full joins of products and labels and write text reports."""
    lines = read_table(spark, data_dir, "relation_lines")
    prefix = make_temp_path(spark, "products")
    return joins.write_code_joins(
        spark, product_lines(lines), label_lines(lines), prefix
    )


def product_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one description by code for each product line and write a text report."""
    lines = read_table(spark, data_dir, "relation_lines")
    return joins.write_product_lookup(
        spark, lines, make_temp_path(spark, "product_lookup")
    )


def product_sorted_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join products to labels and write a text report sorted by code."""
    lines = read_table(spark, data_dir, "relation_lines")
    return joins.write_sorted_join(spark, lines, make_temp_path(spark, "sorted_join"))


def relation_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labels and products sorted and numbered within each code, labels first."""
    lines = read_table(spark, data_dir, "relation_lines")
    return codes.write_code_sequences(lines, make_temp_path(spark, "code_sequences"))


def relation_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the product-label join for unmatched keys and row fan-out per code."""
    return codes.audit_join_keys(read_table(spark, data_dir, "relation_lines"))


def code_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current description and price statistics for each code."""
    return prices.summarize_prices_by_code(
        read_table(spark, data_dir, "relation_lines")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles, per code and overall."""
    return prices.estimate_price_quantiles(
        read_table(spark, data_dir, "relation_lines")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's price and code, with validity intervals."""
    lines = read_table(spark, data_dir, "relation_lines")
    return history.update_price_history(lines, make_temp_path(spark, "price_history"))
