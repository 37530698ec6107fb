"""Personalized top-N recommendations based on what users with the same taste liked.

A user's taste is their top genre by TF-IDF: the sum of their ratings in the genre, weighted by its
inverse frequency. A movie's score blends the fraction of users with that taste who liked it with
the fraction of all users who did, scaled by the user's normalized mean rating.

Results are exact without a cross join of users and movies. Users with the same taste share one
ranking, so a user's recommendations are the top movies in that ranking that they haven't rated.
For a user with n ratings, the top 10 lie within the first n + 10 ranks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    log1p,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from reelfold.functions.titles import distinct_genres
from reelfold.models.holdout import split_ratings
from reelfold.operators.joins import with_hash_join_hint, lookup_join
from reelfold.operators.open_ranks import explode_ranks, get_first_available_ranks
from reelfold.operators.ordering import with_row_number, with_row_number_per_key
from reelfold.operators.partitioning import SaltedPartitioning
from reelfold.operators.ratings import HIGHEST_RATING
from reelfold.operators.reshape import combine_summaries, union_all
from reelfold.session import run_concurrently
from reelfold.storage.scratch import materialize

# Ratings at or above this threshold count as likes.
MIN_LIKED_RATING = 4.0

# Weight of the per-taste like rate against the global like rate; see `tune_taste_weight`.
TASTE_WEIGHT = 0.25

# Target ratings per task when computing tastes. Each task holds one sum per (user, genre) pair.
RATINGS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Recommender:
    """A fitted model that recommends `count` movies per user.

    `users` holds each user's `taste`, `mean_liking` and `depth`, the maximum rank to scan for them.
    `history` holds their ratings of candidates. `rankings` holds each candidate's `rank` and
    `appeal` per taste, and `candidates` holds its `rank` by rating count.
    """

    count: int
    users: DataFrame
    history: DataFrame
    rankings: DataFrame
    candidates: DataFrame

    def recommend(self) -> DataFrame:
        """Return each user's highest-scoring candidates, excluding those they have rated."""
        rankings = with_hash_join_hint(self.rankings)
        rated = lookup_join(self.history, rankings, ["taste", "movie_id"], "inner")
        top_ranks = get_first_available_ranks(
            self.users, rated.filter("rank <= depth"), "user_id", self.count
        )
        return lookup_join(top_ranks, rankings, ["taste", "rank"], "inner").selectExpr(
            "user_id", "place", "movie_id", "appeal * mean_liking AS score"
        )

    def evaluate(self, recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
        """Count hits on liked holdout candidates for the model and for a popularity baseline."""
        join_keys = ["user_id", "movie_id"]
        liked = (
            holdout.filter(col("rating") >= MIN_LIKED_RATING)
            .select(*join_keys)
            .distinct()
        )
        unrated = liked.join(self.history, join_keys, "left_anti")
        unrated = lookup_join(
            unrated, self.users.select("user_id", "depth"), ["user_id"], "inner"
        )
        targets = materialize(
            lookup_join(unrated, self.candidates, ["movie_id"], "inner")
        )

        eligible_users = (
            targets.filter("rank <= depth").select("user_id", "depth").distinct()
        )
        rated = lookup_join(self.history, self.candidates, ["movie_id"], "inner")
        baseline = get_first_available_ranks(
            eligible_users, rated.filter("rank <= depth"), "user_id", self.count
        )
        metric_inputs = {
            "targets": targets,
            "model_hits": recommendations.join(
                with_hash_join_hint(targets), join_keys, "left_semi"
            ),
            "baseline_hits": baseline.join(targets, ["user_id", "rank"], "left_semi"),
        }
        return combine_summaries(
            *(df.agg(F.count("*").alias(name)) for name, df in metric_inputs.items())
        )


def fit_recommender(
    training: DataFrame,
    catalog: DataFrame,
    count: int = 10,
    min_ratings: int = 30,
    taste_weight: float = TASTE_WEIGHT,
) -> Recommender:
    """Fit a recommender. Candidates are `catalog` movies with at least `min_ratings` in `training`.

    `catalog` must have one row per movie and a `genres` column.
    """
    training = training.withColumn("liked", col("rating") >= MIN_LIKED_RATING)
    movie_stats = training.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), count_if("liked").alias("likes")
    )
    movies = materialize(
        movie_stats.join(catalog.select("movie_id", "genres"), "movie_id")
    )
    eligible_movies = movies.filter(col("ratings") >= min_ratings).drop("genres")
    depth = least(F.sum("ratings") + count, lit(max(eligible_movies.count(), 1))).alias(
        "depth"
    )
    candidates, users = run_concurrently(
        training.sparkSession,
        lambda: materialize(
            with_row_number(eligible_movies, [desc("ratings"), "movie_id"], "rank")
        ),
        lambda: materialize(_compute_user_tastes(training, movies, depth)),
    )
    popularity_ranks = with_hash_join_hint(candidates.select("movie_id", "rank"))
    history = lookup_join(training, popularity_ranks, ["movie_id"], "left_semi")
    history = lookup_join(history, with_hash_join_hint(users), ["user_id"])
    history = materialize(
        history.select("user_id", "taste", "depth", "movie_id", "liked")
    )
    rankings = materialize(_rank_candidates(users, history, candidates, taste_weight))
    return Recommender(count, users, history, rankings, popularity_ranks)


def tune_taste_weight(
    training: DataFrame,
    catalog: DataFrame,
    weights: Sequence[float] = (0.1, 0.25, 0.5, 0.75),
) -> float:
    """Return the weight with the most hits on a validation split of `training`."""
    train_split, validation_split = split_ratings(training, one_in=7)

    def count_hits(weight: float) -> int:
        model = fit_recommender(train_split, catalog, taste_weight=weight)
        return model.evaluate(model.recommend(), validation_split).first()["model_hits"]

    return max(weights, key=count_hits)


def _compute_user_tastes(
    training: DataFrame, movies: DataFrame, depth: Column
) -> DataFrame:
    """Return one row per user. `taste` is their top genre's rank by rating count, or 0 if none."""
    movie_genres = movies.withColumn("genre", explode(distinct_genres("genres")))
    genres = movie_genres.groupBy("genre").agg(F.sum("ratings").alias("ratings"))
    genres = with_row_number(genres, [desc("ratings"), "genre"], "taste")
    idf = log1p(genres.agg(F.sum("ratings")).scalar() / col("ratings"))
    tastes = lookup_join(
        movie_genres, genres.select("genre", "taste", idf.alias("rarity")), ["genre"]
    )
    tastes = tastes.groupBy("movie_id").agg(
        expr("collect_list(struct(taste, rarity)) AS tastes")
    )

    # The join is skewed on popular movies. Repartition by user so that no single task holds the
    # partial aggregates for all of a movie's raters.
    partitioning = SaltedPartitioning.measure(training, "user_id", RATINGS_PER_TASK)
    ratings = training.select("user_id", "movie_id", "rating")
    ratings = partitioning.partition(
        lookup_join(ratings, with_hash_join_hint(materialize(tastes)), ["movie_id"])
    )

    # Count each rating only on its first exploded row, so the same pass also yields user totals.
    exploded = ratings.select("*", posexplode_outer("tastes"))
    first_row_rating = when(zeroifnull("pos") == 0, col("rating"))
    user_taste_stats = exploded.groupBy(
        "user_id", zeroifnull("col.taste").alias("taste")
    ).agg(
        (F.sum("rating") * first("col.rarity")).alias("strength"),
        F.count(first_row_rating).alias("ratings"),
        F.sum(first_row_rating).alias("stars"),
    )
    return user_taste_stats.groupBy("user_id").agg(
        max_by("taste", struct("strength", -col("taste"))).alias("taste"),
        (F.sum("stars") / F.sum("ratings") / HIGHEST_RATING).alias("mean_liking"),
        depth,
    )


def _rank_candidates(
    users: DataFrame, history: DataFrame, candidates: DataFrame, taste_weight: float
) -> DataFrame:
    """Rank candidates by `appeal` per taste, covering at least the maximum `depth` of its users.

    A movie with no likes within a taste is scored on global likes alone, so only the top `depth`
    movies by global likes need to be added.
    """
    tastes = users.groupBy("taste").agg(
        F.count("*").alias("members"), F.max("depth").alias("depth")
    )
    ranked_by_likes = with_row_number(
        candidates.drop("rank"), [desc("likes"), "movie_id"], "rank"
    )
    most_liked = lookup_join(explode_ranks(tastes), ranked_by_likes, ["rank"], "inner")
    like_counts = (
        union_all([history.filter("liked"), most_liked])
        .groupBy("taste", "movie_id")
        .agg(F.count("liked").alias("member_likes"))
    )
    like_counts = lookup_join(
        lookup_join(like_counts, candidates, ["movie_id"]), tastes, ["taste"]
    )
    taste_like_rate = col("member_likes") / col("members")
    global_like_rate = col("likes") / users.agg(F.count("*")).scalar()
    appeal = taste_weight * taste_like_rate + (1 - taste_weight) * global_like_rate
    scored = like_counts.select("taste", "movie_id", appeal.alias("appeal"))
    return with_row_number_per_key(
        scored, "taste", [desc("appeal"), "movie_id"], "rank"
    )
