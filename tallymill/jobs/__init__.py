"""Batch jobs, organized as one package per data domain.

Each package has three standard modules alongside its jobs:

* ``records`` defines how its lines are parsed and its tables are read;
* ``queries`` runs each job on the tables in a data directory, as ``query(spark, data_dir)``;
* ``sql`` holds DuckDB reference queries that produce the exact expected results for tests.
"""
