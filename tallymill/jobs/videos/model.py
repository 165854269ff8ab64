"""An additive model that predicts ratings for unrated videos.

    rating = linear regression on log(length) and log(views) + category effect + uploader effect

Components are fitted sequentially, each on the residuals of the previous ones. Effects are shrunk
towards 0 for groups with few videos, and are 0 for an unseen uploader or category.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    log1p,
)

from tallymill.functions.dates import start_of_day
from tallymill.jobs.videos.records import get_first_rated_listings
from tallymill.operators.joins import lookup_join
from tallymill.plans.workspace import materialize
from tallymill.sinks.store import Table, TableStore
from tallymill.sinks.tables import write_table
from tallymill.sources.tables import literal_table

_COEFFICIENTS = Table(
    "line", "intercept double, per_log_length double, per_log_views double"
)
_EFFECTS = {
    key: Table(f"{key}_effects", f"{key} string, {key}_effect double")
    for key in ("category", "uploader")
}


def _log_features() -> list[Column]:
    return [log1p("length"), log1p("views")]


@dataclass(frozen=True)
class VideoRatingModel:
    """Regression coefficients (``line``) and an effects table for each fitted grouping key."""

    line: tuple[float, ...]
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, videos: DataFrame, damping: float = 1.0) -> "VideoRatingModel":
        """Fit on rated videos. ``damping`` is a pseudo-count that shrinks each effect towards 0."""
        model = cls(_fit_linear_regression(videos), {})
        for key in _EFFECTS:
            residual_sum = F.sum(col("rating") - col("predicted"))
            effect = (residual_sum / (count("*") + damping)).alias(f"{key}_effect")
            effects_df = materialize(model.predict(videos).groupBy(key).agg(effect))
            model = cls(model.line, {**model.effects, key: effects_df})
        return model

    def predict(self, videos: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to [1, 5], based on uploader, category, length and views."""
        intercept, *slopes = self.line
        rating = sum(
            (slope * feature for slope, feature in zip(slopes, _log_features())),
            lit(intercept),
        )
        joined_df = videos
        for key, effects_df in self.effects.items():
            joined_df = lookup_join(joined_df, effects_df, key, "left")
            rating += coalesce(f"{key}_effect", lit(0.0))
        clipped_rating = least(greatest(rating, lit(1.0)), lit(5.0))
        return joined_df.select(*videos.columns, clipped_rating.alias("predicted"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        coefficients_df = literal_table(spark, [self.line], _COEFFICIENTS.schema)
        effect_tables = {
            _EFFECTS[key]: effects_df for key, effects_df in self.effects.items()
        }
        TableStore(spark, path).commit(
            replace={_COEFFICIENTS: coefficients_df, **effect_tables}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VideoRatingModel":
        """Load the latest model version from ``path``."""
        store = TableStore.existing(spark, path)
        effects = {key: store.read(table) for key, table in _EFFECTS.items()}
        return cls(tuple(store.read(_COEFFICIENTS).first()), effects)


def _fit_linear_regression(videos: DataFrame) -> tuple[float, ...]:
    """Fit least squares from single-pass moments; empty input gives the rating scale's midpoint."""
    features = _log_features()
    moments = videos.agg(
        avg("rating").alias("rating"),
        array(*map(avg, features)).alias("sizes"),
        array(*(covar_pop(feature, "rating") for feature in features)).alias(
            "with_rating"
        ),
        array(*(covar_pop(x, y) for x in features for y in features)).alias("spread"),
    ).first()
    if moments.rating is None:
        return (3.0, 0.0, 0.0)
    covariance_matrix = np.reshape(moments.spread, (len(features), len(features)))
    slopes = np.linalg.lstsq(covariance_matrix, moments.with_rating, rcond=1e-9)[0]
    return (float(moments.rating - slopes @ moments.sizes), *slopes.tolist())


def backtest_video_ratings(
    lines: DataFrame, model_path: str, cutoff: date
) -> DataFrame:
    """Train on videos listed before ``cutoff``, save the model, and score the remaining videos."""
    spark = lines.sparkSession
    videos = materialize(get_first_rated_listings(lines))
    is_train = col("arrived_at") < start_of_day(cutoff)
    VideoRatingModel.fit(videos.where(is_train)).save(spark, model_path)
    scored_df = VideoRatingModel.load(spark, model_path).predict(
        videos.where(~is_train)
    )
    return scored_df.select("video_id", col("rating").alias("actual"), "predicted")


def write_video_predictions(
    videos: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score videos with a saved model and write the predictions, without retraining."""
    model = VideoRatingModel.load(videos.sparkSession, model_path)
    return write_table(model.predict(videos), output_path)
