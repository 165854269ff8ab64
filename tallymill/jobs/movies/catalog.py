"""Incrementally upsert incoming movie files into the movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallymill.jobs.movies.records import movie_lines, parse_catalog_entries
from tallymill.sinks.ledger import (
    PROCESSED_FILES,
    REJECTED_LINES,
    build_ledger_entries,
    filter_unprocessed_lines,
)
from tallymill.sinks.merge import build_precedence_upserts
from tallymill.sinks.store import Table, TableStore

CATALOG = Table(
    "catalog",
    "movie_id bigint, title string, genres string, line_id bigint",
    keys=("movie_id",),
)


def _with_merge_outcome(
    merged_catalog: DataFrame, previous_catalog: DataFrame
) -> DataFrame:
    entry = struct("title", "genres")
    joined = merged_catalog.join(
        previous_catalog.select("movie_id", entry.alias("earlier")), "movie_id", "left"
    )
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(entry == col("earlier"), "unchanged")
        .otherwise("updated")
    )
    return joined.select("movie_id", "title", "genres", outcome.alias("outcome"))


def upsert_catalog(movies: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Upsert movie files into the catalog and return it with each movie's ``outcome`` for this run.

    Each movie takes its title and genres from its latest line, and movies are never deleted. The
    table stores that ``line_id``, so reprocessing a file or merging older records is a no-op.
    ``movies`` seeds the catalog on the first run.
    """
    store = TableStore(lines.sparkSession, store_path)
    previous_catalog = movies if store.is_new() else store.read(CATALOG)
    unprocessed_lines = filter_unprocessed_lines(store, movie_lines(lines))
    parsed = parse_catalog_entries(unprocessed_lines)
    entries = parsed.accepted.select("movie_id", "title", "genres", "line_id")
    store.commit(
        upsert={
            CATALOG: build_precedence_upserts(
                store, CATALOG, entries, ["line_id"], initial=movies
            )
        },
        append={
            PROCESSED_FILES: build_ledger_entries(unprocessed_lines),
            REJECTED_LINES: parsed.rejected,
        },
    )
    return _with_merge_outcome(store.read(CATALOG), previous_catalog)
