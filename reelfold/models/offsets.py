"""Model a rating as the global mean plus a movie offset and a user offset (bias terms).

This is the baseline predictor of Koren, "Factor in the Neighbors" (2010), fitted by alternating
least squares. Damping regularizes the offsets of movies and users with few ratings towards zero.

Ratings are partitioned by user once. If the movie offsets are small enough, user offsets are
refitted with a broadcast join. Otherwise, a second copy of the ratings is partitioned by movie.
Either way, an iteration shuffles only offsets and partial aggregates, never the ratings.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, expr, lit

from reelfold.functions.numbers import clip
from reelfold.operators.joins import is_broadcastable, lookup_join
from reelfold.operators.partitioning import SaltedPartitioning
from reelfold.operators.ratings import HIGHEST_RATING, LOWEST_RATING
from reelfold.storage.scratch import Workspace, cached

_RATINGS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class OffsetModel:
    """A fitted offset model. `movies` also holds the raw `rating_count` and `average_rating`."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def movie_scores(self) -> DataFrame:
        """Return each movie's `adjusted_rating`: its expected rating from a user with zero bias."""
        adjusted_rating = (col("movie_offset") + self.mean).alias("adjusted_rating")
        return self.movies.select(
            "movie_id", "rating_count", "average_rating", adjusted_rating
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` and `baseline_rating`, the movie's unadjusted mean.

        Offsets default to zero for users and movies not seen in training.
        """
        joined = lookup_join(
            lookup_join(pairs, self.users, ["user_id"]), self.movies, ["movie_id"]
        )
        prediction = (
            expr("coalesce(movie_offset, 0) + coalesce(user_offset, 0)") + self.mean
        )
        return joined.select(
            *pairs.columns,
            clip(prediction, LOWEST_RATING, HIGHEST_RATING).alias("predicted_rating"),
            coalesce("average_rating", lit(self.mean)).alias("baseline_rating"),
        )


def fit_offsets(
    ratings: DataFrame, sweeps: int = 10, damping: float = 5.0
) -> OffsetModel:
    """Fit movie offsets and then user offsets for `sweeps` iterations, starting users at zero."""
    if sweeps < 1:
        raise ValueError(f"sweeps must be positive, not {sweeps}")
    with ExitStack() as stack, Workspace() as workspace:

        @cache
        def partition_ratings(key: str) -> tuple[SaltedPartitioning, DataFrame]:
            partitioning = SaltedPartitioning.measure(ratings, key, _RATINGS_PER_TASK)
            partitioned = (
                partitioning.partition(ratings)
                .drop("rating_timestamp")
                .sortWithinPartitions(key)
            )
            return partitioning, stack.enter_context(cached(partitioned))

        user_partitioning, ratings_by_user = partition_ratings("user_id")
        mean = (
            ratings_by_user.agg(avg("rating")).first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )

        def compute_offset(side: str, fixed_side: str) -> Column:
            residual = col("rating") - mean - col(f"{fixed_side}_offset")
            return (F.sum(residual) / (count("*") + damping)).alias(f"{side}_offset")

        def fit_movies(df: DataFrame) -> DataFrame:
            rating_stats = count("*").alias("rating_count"), avg("rating").alias(
                "average_rating"
            )
            return df.groupBy("movie_id").agg(
                compute_offset("movie", "user"), *rating_stats
            )

        movies = workspace.store(
            fit_movies(ratings_by_user.withColumn("user_offset", lit(0.0)))
        )
        can_broadcast_movies = is_broadcastable(movies)

        def fit_users(movies: DataFrame) -> DataFrame:
            offsets = movies.select("movie_id", "movie_offset")
            if can_broadcast_movies:
                joined = ratings_by_user.join(broadcast(offsets), "movie_id")
            else:
                movie_partitioning, ratings_by_movie = partition_ratings("movie_id")
                joined = movie_partitioning.join(ratings_by_movie, offsets)
            return joined.groupBy("user_id").agg(compute_offset("user", "movie"))

        # Materialize each iteration to truncate lineage and limit recomputation on executor loss.
        for _ in range(sweeps - 1):
            movies = workspace.replace(
                movies,
                fit_movies(user_partitioning.join(ratings_by_user, fit_users(movies))),
            )
        return OffsetModel(
            mean, workspace.keep(movies), workspace.keep(fit_users(movies))
        )


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the model and of the baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out_ratings",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline_rating - rating, 2))) AS baseline_rmse",
    )
