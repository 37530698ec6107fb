"""Audience segmentation using k-means on the genre distribution of each user's ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from reelfold.functions.titles import distinct_genres
from reelfold.operators.joins import lookup_join
from reelfold.operators.ordering import with_row_number
from reelfold.schemas import record
from reelfold.storage.scratch import materialize


def build_taste_profiles(
    ratings: DataFrame, movies: DataFrame, min_points: int = 20
) -> DataFrame:
    """Return `genre_points` and a `profile` of genre shares for users with at least `min_points`.

    A rating adds one point per distinct genre of its movie. `movies` must have one row per movie.
    A profile is a sparse vector with one dimension per genre.
    """
    movie_genres = movies.select(
        "movie_id", explode(distinct_genres("genres")).alias("genre")
    )
    genres = with_row_number(
        movie_genres.groupBy("genre").count(), [desc("count"), "genre"], "rank"
    )
    genre_indices = genres.selectExpr("genre", "int(rank - 1) AS slot")
    movie_genre_indices = materialize(
        lookup_join(movie_genres, genre_indices, ["genre"])
        .groupBy("movie_id")
        .agg(collect_list("slot").alias("slots"))
    )
    user_genres = lookup_join(
        ratings, movie_genre_indices, ["movie_id"], "inner"
    ).select("user_id", explode("slots").alias("slot"))
    users = (
        user_genres.groupBy("user_id", "slot")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("genre_points"),
            sort_array(collect_list(struct("slot", "count"))).alias("points"),
        )
    )
    shares = transform("points.count", lambda count: count / col("genre_points"))
    profile = _sparse_vector(genres.count(), col("points.slot"), shares)
    active_users = users.filter(col("genre_points") >= min_points)
    return active_users.select("user_id", "genre_points", profile.alias("profile"))


def cluster_taste_profiles(
    profiles: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each user from `build_taste_profiles` to the `segment` with the nearest centroid."""
    users = materialize(profiles)
    if users.isEmpty():
        return users.select("user_id", "genre_points", lit(0).alias("segment"))
    # The block solver fails on sparse rows with fewer distinct values than there are centroids.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=25, tol=1e-3, solver="row")
    model = kmeans.setFeaturesCol("profile").setPredictionCol("segment").fit(users)
    return model.transform(users).select("user_id", "genre_points", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column.

    Spark has no built-in for this, but `from_json` can parse the storage format of `VectorUDT`.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), record(vector=VectorUDT()))["vector"]
