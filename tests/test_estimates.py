"""Test sketch error bounds and evaluate models on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from reelfold.models import nominations, offsets, recommender, segments
from reelfold.models.recommender import fit_recommender
from reelfold.operators import joins, open_ranks, sketches
from reelfold.queries import audience, models, sql
from reelfold.schemas import CORE_SCHEMAS
from reelfold.session import settings
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    rows,
    run_duckdb_sql,
    read_stored_rows,
)


def relation(name: str, data_dir: str, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        run_duckdb_sql(sql.statement(name), data_dir, columns), columns=columns
    )


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(data_dir):
    return relation("fact_ratings", data_dir, CORE_SCHEMAS["fact_ratings"].names)


@pytest.fixture(scope="module")
def genre_ratings(data_dir, fact):
    genres = relation("listed_genres", data_dir, ["movie_id", "release_year", "genre"])
    return fact.merge(genres[["movie_id", "genre"]].drop_duplicates())


def split(fact):
    is_held_out = fact.rating_timestamp % 5 == 0
    return fact[~is_held_out], fact[is_held_out]


def test_approx_distinct_raters_within_five_percent(spark, data_dir, genre_ratings):
    exact = dict(iter(genre_ratings.groupby(["genre", "rating_year"]).user_id))
    exact |= {
        (genre, None): users for genre, users in genre_ratings.groupby("genre").user_id
    }
    estimates = rows(audience.approx_distinct_raters(spark, data_dir))
    assert len(estimates) == len(exact)
    for genre, year, rating_count, estimate in estimates:
        users = exact[genre, year]
        assert rating_count == len(users)
        assert abs(estimate - users.nunique()) <= max(0.05 * users.nunique(), 2)


def test_approx_distinct_raters_ignores_duplicates_and_row_order(spark):
    fact = spark.range(60_000).selectExpr(
        "id user_id", "id % 101 movie_id", "id % 3 rating_year"
    )
    movies = spark.range(101).selectExpr("id movie_id", "'Drama' genres")
    duplicated = fact.union(fact).orderBy(F.hash("user_id")).coalesce(1)
    once, twice = (
        sketches.approx_distinct_raters(df, movies) for df in (fact, duplicated)
    )
    assert rows(once, "rating_year", "approx_users") == rows(
        twice, "rating_year", "approx_users"
    )


def test_approx_quantiles_within_rank_error_bound(spark, data_dir, fact):
    votes = [row["num_votes"] for row in read_stored_rows(data_dir, "title_ratings")]
    sorted_counts = {
        "ratings_per_movie": sorted(fact.groupby("movie_id").size()),
        "ratings_per_user": sorted(fact.groupby("user_id").size()),
        "votes_per_title": sorted(count for count in votes if count is not None),
    }
    estimates = rows(audience.approx_support_quantiles(spark, data_dir))
    assert len(estimates) == 18
    for population, percentile, size, value in estimates:
        assert size == len(sorted_counts[population])
        ranks = [
            n for n, count in enumerate(sorted_counts[population], 1) if count == value
        ]
        rank_errors = [abs(rank - size * percentile / 100) for rank in ranks]
        assert min(rank_errors) <= 0.001 * size + 1


def test_approx_heavy_movies_finds_all_heavy_hitters(spark, data_dir, fact):
    totals = Counter(fact.rating_year)
    counts = Counter(zip(fact.rating_year, fact.movie_id))
    actual = {
        row[:2]: row[2:] for row in rows(audience.approx_heavy_movies(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (total, estimate) in actual.items():
        assert total == totals[key[0]] and counts[key] >= 0.008 * total
        assert abs(estimate - counts[key]) <= 0.002 * total


def compute_expected_debiased_scores(fact):
    mean, user_offset = fact.rating.mean(), 0.0
    for _ in range(10):
        by_movie = (fact.rating - mean - user_offset).groupby(fact.movie_id)
        movie_offsets = by_movie.sum() / (by_movie.size() + 5)
        by_user = (fact.rating - mean - fact.movie_id.map(movie_offsets)).groupby(
            fact.user_id
        )
        user_offset = fact.user_id.map(by_user.sum() / (by_user.size() + 5))
    expected = fact.groupby("movie_id").rating.agg(["size", "mean"])
    expected["score"] = mean + movie_offsets
    return expected.itertuples()


def test_debiased_scores_match_pandas_reference(spark, data_dir, fact):
    assert_same_rows(
        models.debiased_movie_scores(spark, data_dir),
        compute_expected_debiased_scores(fact),
    )


def test_debiased_scores_match_reference_with_skewed_user(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    data = [
        (n % 50 if n % 3 else 0, n * 7 % 31, n % 9 / 2 + 0.5, n + 1) for n in range(900)
    ]
    ratings = make_df(spark, "ratings", data)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = offsets.fit_offsets(ratings).movie_scores()
    assert_same_rows(scores, compute_expected_debiased_scores(ratings.toPandas()))


def test_predicted_ratings_beat_movie_mean_baseline(spark, medium_dir, tmp_path):
    training, held_out = split(
        relation("fact_ratings", medium_dir, CORE_SCHEMAS["fact_ratings"].names)
    )
    predicted = models.predict_ratings(spark, medium_dir, str(tmp_path)).toPandas()
    assert_same_rows(
        *(df.iloc[:, :4].itertuples(False) for df in (predicted, held_out))
    )
    assert predicted.predicted_rating.between(0.5, 5).all()
    means = held_out.movie_id.map(training.groupby("movie_id").rating.mean())
    baseline_rmse = np.sqrt(
        ((means.fillna(training.rating.mean()) - held_out.rating) ** 2).mean()
    )
    model_rmse = np.sqrt(((predicted.predicted_rating - predicted.rating) ** 2).mean())
    assert model_rmse <= 0.95 * baseline_rmse
    report = spark.read.json(str(tmp_path / "evaluation"))
    assert_same_rows(
        report.select("model_rmse", "baseline_rmse"), [(model_rmse, baseline_rmse)]
    )


def test_unseen_users_and_movies_fall_back_to_global_mean(spark):
    model = offsets.fit_offsets(
        make_df(spark, "ratings", [(1, 1, 5.0, 1), (2, 2, 2.0, 1)]), sweeps=1
    )
    pairs = make_df(
        spark, "user_id long, movie_id long", [(9, 9), (9, 1), (None, None)]
    )
    assert rows(model.predict(pairs), "predicted_rating") == [(3.5,), (3.5,), (3.75,)]


def test_recommendations_exclude_rated_movies_and_meet_baseline(
    spark, data_dir, fact, tmp_path
):
    training, held_out = split(fact)
    catalog = {movie["movie_id"] for movie in read_stored_rows(data_dir, "movies")}
    counts = Counter(training.movie_id)
    candidates = sorted(
        (m for m in catalog if counts[m] >= 30), key=lambda m: (-counts[m], m)
    )
    rated = training.groupby("user_id").movie_id.agg(set)
    unrated = {
        user: [m for m in candidates if m not in seen] for user, seen in rated.items()
    }

    recommendations = defaultdict(list)
    for user, *entry in rows(models.recommend_movies(spark, data_dir, str(tmp_path))):
        recommendations[user].append(entry)
    assert recommendations.keys() == {
        user for user, movies in unrated.items() if movies
    }
    for user, entries in recommendations.items():
        ranks, movies, scores = map(list, zip(*entries))
        assert ranks == list(range(1, min(10, len(unrated[user])) + 1))
        assert len(set(movies) & set(unrated[user])) == len(movies)
        assert scores == sorted(scores, reverse=True)

    liked = held_out[held_out.rating >= 4]
    targets = {
        (u, m) for u, m in zip(liked.user_id, liked.movie_id) if m in unrated.get(u, ())
    }
    hits = sum(
        any(entry[1] == movie for entry in recommendations[user])
        for user, movie in targets
    )
    baseline_hits = sum(movie in unrated[user][:10] for user, movie in targets)
    assert hits >= baseline_hits
    report = spark.read.json(str(tmp_path / "evaluation"))
    reported = rows(report, "targets", "model_hits", "baseline_hits")
    assert reported == [(len(targets), hits, baseline_hits)]


def test_recommendations_reflect_user_genre_preference(spark):
    fan_ratings = [
        (user, movie + 2 * (user % 2), 5.0, 1) for user in range(20) for movie in (1, 2)
    ]
    new_user_ratings = [(100, 1, 5.0, 1), (101, 3, 5.0, 1), (102, 99, 1.0, 1)]
    training = make_df(spark, "ratings", fan_ratings + new_user_ratings)
    catalog = make_df(
        spark, "movies", [(n, "Tide", genre) for n, genre in enumerate("AABB", 1)]
    )
    top_df = (
        fit_recommender(training, catalog, 1, min_ratings=2)
        .recommend()
        .where("user_id >= 100")
    )
    assert rows(top_df, "user_id", "movie_id") == [(100, 2), (101, 4), (102, 1)]


@pytest.mark.parametrize("genres", [["A", "B|A", "C", None], [None]])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, genres):
    monkeypatch.setattr(open_ranks, "PAGE_RANKS", 4)
    rng = random.Random(8)
    seen = [
        (user, int(40 * rng.random() ** 2))
        for user in range(2, 80)
        for _ in range(user % 9)
    ]
    seen += [(0, movie) for movie in range(38)] + [(1, movie) for movie in range(40)]
    data = [(user, movie, rng.choice([2.0, 4.0, 5.0]), 1) for user, movie in seen]
    catalog = make_df(
        spark, "movies", [(n, "Tide", genres[n % len(genres)]) for n in range(40)]
    )
    model = fit_recommender(make_df(spark, "ratings", data), catalog, 3, min_ratings=1)

    tastes = dict(rows(model.users, "user_id", "taste"))
    users_per_taste = Counter(tastes.values())
    weight = recommender.TASTE_WEIGHT
    likes = Counter(movie for _, movie, rating, _ in data if rating >= 4)
    taste_likes = Counter(
        (tastes[user], movie) for user, movie, rating, _ in data if rating >= 4
    )
    expected = []
    for user, taste in tastes.items():
        scores = {
            movie: weight * (taste_likes[taste, movie] / users_per_taste[taste])
            + (1 - weight) * (likes[movie] / len(tastes))
            for movie in range(40)
            if (user, movie) not in seen
        }
        top_movies = sorted(scores, key=lambda movie: -scores[movie])[:3]
        expected += [(user, rank, movie) for rank, movie in enumerate(top_movies, 1)]
    assert rows(model.recommend(), "user_id", "place", "movie_id") == expected


def test_nominations_are_predicted_for_held_out_years(spark, data_dir, tmp_path):
    predicted = models.predict_nominations(spark, data_dir, str(tmp_path)).toPandas()
    movies = relation("dim_movies", data_dir, CORE_SCHEMAS["dim_movies"].names)
    movies = movies[movies.release_year.between(1979, 2023)]
    assert dict(zip(predicted.movie_id, predicted.held_out)) == dict(
        zip(movies.movie_id, movies.release_year % 4 == 0)
    )
    assert predicted.probability.between(0, 1).all()
    held_out = predicted[predicted.held_out]
    positives, negatives = (
        held_out[held_out.nominated == y].probability.values for y in (True, False)
    )
    reported_auc = spark.read.json(str(tmp_path / "evaluation")).first().area_under_roc
    if len(positives) and len(negatives):
        auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        assert auc >= 0.75 and reported_auc == pytest.approx(auc)
    else:
        assert reported_auc is None


def test_segments_converge_with_low_within_cluster_variance(
    spark, data_dir, genre_ratings
):
    genre_counts = pd.crosstab(genre_ratings.user_id, genre_ratings.genre)
    genre_counts = genre_counts[genre_counts.sum(axis=1) >= 20]
    actual = (
        models.taste_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert actual.genre_points.to_dict() == genre_counts.sum(axis=1).to_dict()
    assert set(actual.segment) <= set(range(8))
    profiles = genre_counts.div(genre_counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    assigned_sq_dists = (
        (profiles.values - centroids.loc[actual.segment].values) ** 2
    ).sum(axis=1)
    all_sq_dists = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (assigned_sq_dists <= all_sq_dists.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dists.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def compute_segments(spark, genres_by_user: list[list[int]]) -> list[int]:
    """Return each user's segment, generating one rating per entry in their genre list."""
    data = [
        (user, genre) for user, genres in enumerate(genres_by_user) for genre in genres
    ]
    movies = spark.range(2000).selectExpr("id AS movie_id", "string(id) AS genres")
    ratings = make_df(spark, "user_id long, movie_id long", data)
    profiles = segments.build_taste_profiles(ratings, movies, min_points=1)
    return [segment for *_, segment in rows(segments.cluster_taste_profiles(profiles))]


@pytest.mark.parametrize("users", [1, 101])
def test_one_segment_per_distinct_profile_when_fewer_than_k(spark, users):
    labels = compute_segments(spark, [[user % 3, 7] for user in range(users)])
    assert len(set(labels)) == min(users, 3) and labels[3:] == labels[:-3]


def test_segments_distinguish_genres_at_high_cardinality(spark):
    genres_by_user = [[0] * 20] * 50 + [[1999] * 20] * 50 + [list(range(1, 1024))]
    labels = compute_segments(spark, genres_by_user)
    shares = pd.DataFrame([Counter(genres) for genres in genres_by_user]).fillna(0)
    shares = shares.div(shares.sum(axis=1), axis=0)
    inertia = (
        (shares - shares.groupby(pd.Series(labels)).transform("mean")) ** 2
    ).values.sum()
    assert (
        shares.shape[1] == 1025
        and inertia <= 0.01 * ((shares - shares.mean()) ** 2).values.sum()
    )


def test_recommender_captures_rare_genre_preference(spark):
    catalog = make_df(
        spark, "movies", [(n, "Tide", f"genre {n // 2}") for n in range(50)]
    )
    data = [
        (100 * (n // 2) + user, n, 5.0, 1)
        for n in range(50)
        for user in range(40 - n // 2)
    ]
    model = fit_recommender(
        make_df(spark, "ratings", [*data, (-1, 48, 5.0, 1)]), catalog, 1, 2
    )
    assert len(set(rows(model.users, "taste"))) == 25
    assert rows(model.recommend().where("user_id = -1"), "movie_id") == [(49,)]


def test_nomination_model_has_no_genre_feature_collisions(spark):
    input_df = spark.range(3000).selectExpr(
        "id AS movie_id",
        "string(id % 300) AS genres",
        "int(2000 + id div 300) AS release_year",
    )
    movies = make_df(spark, CORE_SCHEMAS["movie_metrics"], []).unionByName(
        input_df, allowMissingColumns=True
    )
    predicted = nominations.predict_nominations(
        movies, input_df.where("movie_id % 300 < 150")
    )
    bounds = predicted.groupBy("nominated").agg(
        F.min("probability"), F.max("probability")
    )
    (_, _, max_negative_prob), (_, min_positive_prob, _) = rows(bounds)
    assert max_negative_prob < 0.5 < min_positive_prob


def test_recommender_bounds_task_size_for_skewed_movie(spark, monkeypatch):
    monkeypatch.setattr(recommender, "RATINGS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    data = [(user, 1, 5.0, 1) for user in range(3000)] + [(-1, 2, 5.0, 1)]
    catalog = make_df(spark, "movies", [(1, "Tide", "A|B|C"), (2, "Tide", "A")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = fit_recommender(
            make_df(spark, "ratings", data), catalog, 1, min_ratings=1
        )
        recommendations = model.recommend()
        plan = get_final_plan(recommendations)
    users_per_task = Counter(rows(model.users.select(input_file_name())))
    assert max(users_per_task.values()) < 150
    assert "SortMergeJoin [_own_key" not in plan
    assert rows(recommendations, "user_id", "movie_id") == [
        (-1, 1),
        *((n, 2) for n in range(3000)),
    ]
