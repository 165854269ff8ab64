"""Jobs that join products to labels on code."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import format_template
from tallymill.jobs.products.records import Relations, parse_labels, parse_products
from tallymill.operators.joins import balanced_join, lookup_join, tagged_union
from tallymill.plans.parallel import run_together
from tallymill.sinks.quarantine import materialize_with_quarantine, run_with_quarantine
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines

# Join type -> (output directory suffix, predicate that selects its rows from the full outer join).
_JOIN_TYPES = {
    "inner": ("_join", "product_id IS NOT NULL AND description IS NOT NULL"),
    "left": ("_leftOuterJoin", "product_id IS NOT NULL"),
    "right": ("_rightOuterJoin", "description IS NOT NULL"),
    "full": ("_fullOuterJoin", "true"),
}

# The columns after code let range partitioning split a skewed code across partitions.
_SORT_COLUMNS = ("code", "product_id", "price", "description")


def _join_products_with_labels(relations: Relations, how: str) -> DataFrame:
    return balanced_join(relations.products, relations.labels, "code", how).select(
        *_SORT_COLUMNS
    )


def write_code_joins(
    spark: SparkSession,
    product_source: LineSource,
    label_source: LineSource,
    output_prefix: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the inner, left, right and full outer joins of product and label files.

    Writes ``code|product_id|price|description`` lines, with empty fields for an unmatched side, to
    ``output_prefix`` plus ``_join``, ``_leftOuterJoin``, ``_rightOuterJoin`` and ``_fullOuterJoin``.
    Fails before writing if any of these paths exists. Codes must match exactly, including
    whitespace. Malformed lines are quarantined, or fail the job if ``strict`` is set.

    Only the full outer join is computed; the other three are derived by filtering it.
    """
    products = read_lines(spark, product_source)
    labels = read_lines(spark, label_source)
    output_line = format_template("{}|{}|{}|{}", *_SORT_COLUMNS)
    reports = {
        join_type: TextReport(f"{output_prefix}{suffix}", output_line)
        for join_type, (suffix, _) in _JOIN_TYPES.items()
    }
    for report in reports.values():
        report.check(products)
    relations = Relations.of(
        parse_products(products, trim=False), parse_labels(labels, trim=False)
    )
    full_join = _join_products_with_labels(relations, "full")
    full_join = materialize_with_quarantine(
        full_join, relations.rejected, output_prefix, strict=strict
    )
    joins = {
        join_type: full_join.where(predicate)
        for join_type, (_, predicate) in _JOIN_TYPES.items()
    }
    run_together(
        spark,
        *(partial(reports[join_type].write, df) for join_type, df in joins.items()),
    )
    return tagged_union("join_kind", joins)


def described_products(relations: Relations) -> DataFrame:
    """Enrich each product row with its code's max description, or an empty string if unmatched."""
    descriptions = relations.labels.groupBy("code").agg(
        F.max("description").alias("description")
    )
    return lookup_join(relations.products, descriptions, "code", "left").fillna(
        {"description": ""}
    )


def _publish_sorted_by_code(
    lines: DataFrame,
    join_fn: Callable[[Relations], DataFrame],
    output_path: str,
    strict: bool,
) -> DataFrame:
    output_line = format_template("{}\t{} {}", "product_id", "price", "description")
    report = TextReport(output_path, output_line, order=_SORT_COLUMNS, replace=True)
    report.check(lines)
    # Bad input cannot fail the job after parsing, so write the join without materializing it first.
    relations = Relations.from_mixed_lines(lines)
    joined = join_fn(relations).select(*_SORT_COLUMNS)
    run_with_quarantine(
        partial(report.write, joined), relations.rejected, output_path, strict=strict
    )
    return joined.withColumn("out_line", output_line)


def write_product_lookup(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Look up one description for each product in a directory of product and label files.

    Writes ``product_id<tab>price description`` lines sorted by code, overwriting any existing
    report. Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    lines = read_lines(spark, source)
    return _publish_sorted_by_code(lines, described_products, output_path, strict).drop(
        "code"
    )


def write_sorted_join(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Inner join the products and labels in a mixed input directory on code.

    Writes ``product_id<tab>price description`` lines sorted by code, overwriting any existing
    report. Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    lines = read_lines(spark, source)
    return _publish_sorted_by_code(
        lines, partial(_join_products_with_labels, how="inner"), output_path, strict
    )
