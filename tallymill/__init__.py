"""Spark jobs for aggregations, joins, rankings and matrix products over delimited text files."""

__version__ = "0.2.0"
