"""Secondary sort and join key audit over the union of products and labels, keyed by code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, desc, when

from tallymill.jobs.products.records import (
    label_lines,
    parse_labels,
    parse_products,
    product_lines,
)
from tallymill.operators.joins import tagged_union
from tallymill.operators.ordered import sort_with_row_number
from tallymill.plans.workspace import materialize
from tallymill.sinks.tables import write_table

PRODUCT_TAG, LABEL_TAG = "A", "B"


def union_with_source_tag(lines: DataFrame) -> DataFrame:
    """Union valid products and labels, recording each row's source in ``source_tag``."""
    products = parse_products(product_lines(lines)).accepted.select(
        "code", "product_id", "price"
    )
    labels = parse_labels(label_lines(lines)).accepted.select("code", "description")
    return tagged_union("source_tag", {PRODUCT_TAG: products, LABEL_TAG: labels})


def code_sequences(lines: DataFrame) -> DataFrame:
    """Sort and number the rows within each code, with labels before products."""
    sort_columns = [desc("source_tag"), "description", "product_id", "price"]
    numbered = sort_with_row_number(
        materialize(union_with_source_tag(lines)), ["code"], sort_columns, "seq"
    )
    return numbered.select(
        "code", "seq", "source_tag", "product_id", "price", "description"
    )


def write_code_sequences(lines: DataFrame, output_path: str) -> DataFrame:
    """Write products and labels to one table sorted by code, with labels first within each code."""
    return write_table(code_sequences(lines), output_path)


def audit_join_keys(lines: DataFrame) -> DataFrame:
    """Report the join row count per code, flagging unmatched keys and conflicting descriptions."""
    product_count = col("product_lines")
    label_count = col("label_lines")
    status = (
        when(label_count == 0, "no_label")
        .when(product_count == 0, "no_product")
        .when(col("descriptions") > 1, "conflicting")
        .otherwise("matched")
    )
    return (
        union_with_source_tag(lines)
        .groupBy("code")
        .agg(
            count_if(col("source_tag") == PRODUCT_TAG).alias("product_lines"),
            count_if(col("source_tag") == LABEL_TAG).alias("label_lines"),
            count_distinct("description").alias("descriptions"),
        )
        .withColumns({"joined_rows": product_count * label_count, "status": status})
    )
