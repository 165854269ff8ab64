"""Command-line interface, run as ``python -m tallymill COMMAND ...`` or via ``spark-submit``.

Each command maps to a job function. The function's parameters become the command's arguments, with
a Parquet table path in place of each DataFrame, and its docstring becomes the help text.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import discover_queries
from tallymill.jobs.deliveries.ingest import ingest_text_files
from tallymill.jobs.employees.salaries import write_salary_ranking, write_top_salaries
from tallymill.jobs.matrices.products import write_dense_product, write_matrix_product
from tallymill.jobs.movies.audience import write_genre_audience
from tallymill.jobs.movies.best_of_genre import write_top_genre_movies
from tallymill.jobs.movies.catalog import upsert_catalog
from tallymill.jobs.movies.genre_counts import (
    write_genre_counts,
    write_untrimmed_genre_counts,
)
from tallymill.jobs.products.codes import write_code_sequences
from tallymill.jobs.products.history import update_price_history
from tallymill.jobs.products.joins import (
    write_code_joins,
    write_product_lookup,
    write_sorted_join,
)
from tallymill.jobs.ratings.biases import (
    backtest_rating_predictions,
    write_rating_predictions,
)
from tallymill.jobs.ratings.loads import (
    load_ratings,
    merge_current_ratings,
    refresh_movie_totals,
)
from tallymill.jobs.recommend.recommenders import (
    write_learned_recommendations,
    write_recommendations,
)
from tallymill.jobs.trips.forecast import write_demand_forecast
from tallymill.jobs.trips.profiles import cluster_regions
from tallymill.jobs.trips.restatements import restate_trip_days
from tallymill.jobs.trips.weekdays import (
    write_lenient_weekday_trips,
    write_trip_rejects,
    write_weekday_trips,
)
from tallymill.jobs.videos.charts import write_top_video_categories
from tallymill.jobs.videos.model import backtest_video_ratings, write_video_predictions
from tallymill.jobs.words.counts import write_word_counts
from tallymill.jobs.words.search import write_word_index
from tallymill.plans.workspace import scratch_scope
from tallymill.session import build_session
from tallymill.sinks.tables import write_table
from tallymill.streaming.launch import run_stream


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a built-in query on the tables in a data directory and write the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    return write_table(queries[name](spark, data_dir), output_path)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {_get_docstring_summary(query)}")


COMMANDS = {
    # Text reports built from text files.
    "word-count": write_word_counts,
    "genre-count": write_genre_counts,
    "genre-count-untrimmed": write_untrimmed_genre_counts,
    "weekday-trips": write_weekday_trips,
    "weekday-trips-lenient": write_lenient_weekday_trips,
    "top-genre-movies": write_top_genre_movies,
    "top-video-categories": write_top_video_categories,
    "top-salaries": write_top_salaries,
    "product-code-joins": write_code_joins,
    "product-lookup": write_product_lookup,
    "product-sorted-join": write_sorted_join,
    "matrix-multiply": write_matrix_product,
    # Incremental tables that persist across runs.
    "ingest": ingest_text_files,
    "load-ratings": load_ratings,
    "merge-ratings": merge_current_ratings,
    "refresh-movie-totals": refresh_movie_totals,
    "upsert-catalog": upsert_catalog,
    "restate-trip-days": restate_trip_days,
    "update-price-history": update_price_history,
    # Tables that are written once.
    "trip-rejects": write_trip_rejects,
    "word-index": write_word_index,
    "code-sequences": write_code_sequences,
    "salary-ranking": write_salary_ranking,
    "dense-product": write_dense_product,
    "audience-sketches": write_genre_audience,
    # Models.
    "forecast-trips": write_demand_forecast,
    "cluster-regions": cluster_regions,
    "learn-ratings": backtest_rating_predictions,
    "predict-ratings": write_rating_predictions,
    "learn-video-ratings": backtest_video_ratings,
    "predict-video-ratings": write_video_predictions,
    "learn-recommendations": write_learned_recommendations,
    "recommend": write_recommendations,
    # Streaming jobs and built-in queries over a data directory.
    "stream": run_stream,
    "query": run_query,
    "queries": list_queries,
}

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    converter = _CONVERTERS.get(parameter.annotation, str)
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    else:
        default = parameter.default
        parser.add_argument(
            option, type=converter, default=default, help=f"default: {default}"
        )


def _build_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    program: str = "tallymill",
    jobs: Mapping[str, Callable] = COMMANDS,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(_build_parser(program, jobs).parse_args(argv))
    command = arguments.pop("command")
    job = jobs[command]
    if job is list_queries:
        list_queries()
        return
    spark = build_session(f"{program} {command}")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif parameter.annotation is DataFrame:
            arguments[name] = spark.read.parquet(arguments[name])
    with scratch_scope(spark):
        job(**arguments)
