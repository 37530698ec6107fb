"""Test the distributed algorithms against brute-force results, with partitioning forced on."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from reelfold.operators import audience, components, near_matches, ordering, similarity
from reelfold.operators.joins import tiled_join
from reelfold.operators.near_matches import fuzzy_match_titles
from reelfold.operators.similarity import find_top_k_neighbors
from reelfold.session import settings
from tests.support import assert_same_rows, make_df, rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(current[-1] + 1, previous[column + 1] + 1, substitution_cost)
            )
        previous = current
    return previous[-1]


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = [
        (0 if row_id % 3 == 0 else row_id * 37 % 101, row_id) for row_id in range(1000)
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        df = make_df(spark, "value int, id int", values)
        numbered_df = ordering.with_row_number(df, [desc("value"), "id"], "position")
    sorted_rows = sorted(values, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("block_entries, block_movies", [(10_000, 1000), (40, 7)])
def test_top_k_neighbors_are_exact_for_any_block_size(
    spark, block_entries, block_movies
):
    rng = random.Random(4)
    interactions = [
        (user, int(30 * rng.random() ** 2)) for user in range(150) for _ in range(4)
    ]
    interactions += [(0, movie) for movie in range(40)] + [
        (user, 2**60) for user in range(150)
    ]
    interactions += [(user, -1) for user in range(900, 905)]
    users_by_movie = defaultdict(set)
    for user, movie in interactions:
        users_by_movie[movie].add(user)
    users_by_movie = {
        movie: users for movie, users in users_by_movie.items() if len(users) >= 5
    }
    expected = []
    for movie, users in users_by_movie.items():
        neighbors = [
            (
                other_movie,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other_movie, other_users in users_by_movie.items()
            if other_movie != movie and users & other_users
        ]
        top_k = sorted(neighbors, key=lambda neighbor: (-neighbor[2], neighbor[0]))[:3]
        expected += [(movie, rank, *neighbor) for rank, neighbor in enumerate(top_k, 1)]
    interactions_df = make_df(spark, "user_id long, movie_id long", set(interactions))
    assert_same_rows(
        find_top_k_neighbors(interactions_df, 3, 5, block_entries, block_movies),
        expected,
    )


def test_tiles_are_pruned_by_similarity_bound_and_skewed_user_spans_tasks(spark):
    movies_df = spark.range(40).selectExpr(
        "id movie_id",
        "id code",
        "id block",
        "bigint(100 * pow(1.5, id)) audience",
        "0.5d floor",
    )
    user_lists_df = similarity._build_user_lists(
        movies_df.selectExpr("7L user_id", "movie_id"), movies_df
    )
    tiles_df = similarity._build_off_diagonal_tiles(
        user_lists_df, 10**15, 8
    ).withColumn("task", spark_partition_id())
    assert set(rows(tiles_df, "low_block", "high_block")) == {
        (n, n + 1) for n in range(39)
    }
    assert len(set(rows(tiles_df, "task"))) == 8


def test_user_lists_are_packed_and_replicated_only_to_rated_blocks(spark):
    movies_df = spark.range(12).selectExpr(
        "id movie_id", "id code", "id div 2 block", "100L audience", "0.5d floor"
    )
    interactions = [
        (user, (user + offset) % 12) for user in range(3000) for offset in (0, 2, 4)
    ]
    user_lists_df = similarity._build_user_lists(
        make_df(spark, "user_id long, movie_id long", interactions * 2), movies_df
    )
    tile_rows = rows(
        similarity._build_off_diagonal_tiles(user_lists_df, 10**15, 8), "codes"
    )
    assert len(tile_rows) < 100
    assert sum(len(codes) for (codes,) in tile_rows) == 2 * 2 * len(interactions)


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = spark.range(90).selectExpr("IF(id < 80, 0, id) AS key", "id AS ours")
    right_df = spark.range(5, 85).selectExpr(
        "IF(id < 80, 0, id) AS key", "id AS theirs"
    )
    joined_df = tiled_join(left_df, right_df, "key", 10)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert len(set(rows(joined_df.filter("key = 0").select(spark_partition_id())))) > 1


def test_candidate_count_scales_linearly_for_titles_with_common_prefix(
    spark, monkeypatch
):
    candidate_counts = []
    original_candidates = near_matches._candidates

    def candidates_spy(*args):
        candidate_counts.append((pairs_df := original_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(near_matches, "_candidates", candidates_spy)
    for size in (1000, 2000):
        series_df = spark.range(size).selectExpr(
            "id movie_id",
            "'theadventuresof' || left(md5(string(id)), 10) title_key",
            "2000 release_year",
        )
        misspelled_df = series_df.selectExpr(
            "'awards' source",
            "title_key title",
            "2000 sought_year",
            "overlay(title_key, 'z', 20) title_key",
            "'no_such_title' reason",
        )
        assert fuzzy_match_titles(misspelled_df, series_df).count() == size
    assert candidate_counts[1] < 2.2 * candidate_counts[0] < 200_000


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = list(range(300))
    random.Random(5).shuffle(chain)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1500)] + [(-1, -2), (-1, -2)]
    components_df = components.connected_components(
        make_df(spark, "high long, low long", edges)
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (leaf, 1000) for leaf in range(1001, 1500)
    ]
    assert_same_rows(components_df, [*expected, (2000, 1000), (-1, -2)])


@pytest.mark.parametrize(
    "max_distance, crowded_from", [(1, 32), (2, 32), (3, 32), (1, 0), (2, 0)]
)
def test_fuzzy_match_finds_all_titles_within_distance(
    spark, monkeypatch, max_distance, crowded_from
):
    monkeypatch.setattr(near_matches, "_CANDIDATES_PER_KEY", crowded_from)
    rng = random.Random(6)

    def add_typos(key):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(key) + 1)
            key = (
                key[:index]
                + rng.choice(["", "a", "z"])
                + key[index + rng.randrange(2) :]
            )
        return key

    lengths = [*range(4, 14)] * 8 + [40, 41]
    movies = [
        (n, "".join(rng.choices("abc", k=k)), 2000 + n % 3)
        for n, k in enumerate(lengths)
    ]
    search_keys = {
        (add_typos(key), 2000 + rng.randrange(3))
        for _, key, _ in movies
        for _ in range(8)
    }
    expected = [
        ("awards", key, year, movie_id, release_year, distance)
        for key, year in search_keys
        for movie_id, movie_key, release_year in movies
        if abs(year - release_year) <= 1
        and min(len(key), len(movie_key)) >= 6
        and (distance := edit_distance(key, movie_key)) <= max_distance
    ]
    unmatched_df = make_df(
        spark,
        "source string, title string, sought_year int, title_key string, reason string",
        [("awards", key, year, key, "no_such_title") for key, year in search_keys]
        + [("awards", "left out", 2000, movies[9][1], "ambiguous")],
    )
    edge_cases = [
        (-1, None, 2000),
        (-2, movies[9][1], None),
        (-3, movies[9][1], 2**31 - 1),
    ]
    movie_keys_df = make_df(
        spark, "movie_id long, title_key string, release_year int", movies + edge_cases
    )
    assert_same_rows(
        fuzzy_match_titles(unmatched_df, movie_keys_df, max_distance), expected
    )


def test_median_is_exact_for_arbitrary_rating_values(spark):
    rng = random.Random(7)
    ratings_by_movie = {
        1: [rng.uniform(0.5, 5) for _ in range(2001)],
        2: [3 + rng.random() / 5000 for _ in range(100)],
        3: [0.5, 5.0],
        4: [3.25],
        5: [1.0, 2.0, 2.0, 5.0],
    }
    ratings = [
        (movie, rating)
        for movie, values in ratings_by_movie.items()
        for rating in values
    ]
    result_df = audience.compute_rating_distribution(
        make_df(spark, "movie_id long, rating double", ratings)
    )
    medians = [
        (movie, statistics.median(values)) for movie, values in ratings_by_movie.items()
    ]
    assert rows(result_df, "movie_id", "median_rating") == medians
