"""Ingestion and data quality checks for raw input files, upstream of the other jobs."""
