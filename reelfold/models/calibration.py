"""Map mean MovieLens ratings to IMDb's ten-point scale by linear regression instead of doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from reelfold.functions.numbers import clip
from reelfold.operators.measures import MIN_SUPPORT, has_min_votes
from reelfold.storage.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0

_STARS = "movielens_average_rating"
_SCORE = "imdb_average_rating"


def calibrate_score_scales(
    movies: DataFrame, min_ratings: int = 30, min_votes: int = MIN_SUPPORT
) -> DataFrame:
    """Predict an IMDb score for every movie with at least `min_ratings`, even if it has no score.

    The least-squares fit uses those movies whose IMDb score has at least `min_votes`. Coefficients
    and predictions are null unless the training set has at least two distinct mean ratings.
    """
    is_training = (isnotnull(_SCORE) & has_min_votes(min_votes)).eqNullSafe(True)
    eligible = movies.filter(col("movielens_rating_count") >= min_ratings)
    eligible = materialize(
        eligible.select("movie_id", _STARS, _SCORE, is_training.alias("is_training"))
    )
    coefficients = struct(
        regr_slope(_SCORE, _STARS).alias("slope"),
        regr_intercept(_SCORE, _STARS).alias("intercept"),
    )
    regression = eligible.filter("is_training").agg(
        when(F.min(_STARS) < F.max(_STARS), coefficients)
    )
    prediction = col("line.intercept") + col("line.slope") * col(_STARS)
    return eligible.withColumn("line", regression.scalar()).select(
        *eligible.columns,
        "line.*",
        clip(prediction, LOWEST_SCORE, HIGHEST_SCORE).alias("predicted_imdb_rating"),
    )
