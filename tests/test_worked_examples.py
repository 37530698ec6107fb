"""Tests for reports on a small catalog, with hand-calculated results. All films are synthetic.

id  title and year    genres         ratings        IMDb score     votes
1   Tide 1990         Drama, Comedy  1000 of 4      8              1000
2   Ember 2009        Drama twice    1000 of 4      none           3000
3   Ash 2009          Comedy         999 of 5       9              1000
4   Brook 2010        Drama          1000 of 2      4              999
5   Cove 1989         Comedy         30 of 3        4              2000
6   Dune, no year     drama          29 of 1        2              5000
7   Twin 1979         none listed    none           6              1000
8   TWIN! 1979        null           none           no row
9   Old 1978          null           none           7              1000
10  Edge 2023         null           none           none           1000
11  Late 2024         null           none           5              1000
12  null              null           none           link without an id
13  null              null           none           no link
"""

from datetime import UTC, datetime

import pytest

from reelfold.cli import discover_queries
from tests.samples import (
    NAN,
    make_award_file,
    binding,
    chart,
    page,
    make_batch_response,
    make_response,
)
from tests.support import assert_same_rows, make_timestamp, write_raw

END_OF_1999, START_OF_2000 = 946684799, 946684800

TITLES = [
    "Tide (1990)",
    "Ember (2009)",
    "Ash (2009)",
    "Brook (2010)",
    "Cove (1989)",
    "Dune",
]
TITLES += [
    "Twin (1979)",
    "TWIN! (1979)",
    "Old (1978)",
    "Edge (2023) ",
    "Late (2024)",
    None,
    None,
]
GENRES = [
    "Drama|Comedy",
    "Drama|Drama",
    "Comedy",
    "Drama",
    "Comedy",
    "drama",
    "(no genres listed)",
]
RATING_COUNTS_AND_STARS = [
    (1000, 4.0),
    (1000, 4.0),
    (999, 5.0),
    (1000, 2.0),
    (30, 3.0),
    (29, 1.0),
]
SCORES = {
    1: (8, 1000),
    2: (None, 3000),
    3: (9, 1000),
    4: (4, 999),
    5: (4, 2000),
    6: (2, 5000),
}
SCORES |= {7: (6, 1000), 9: (7, 1000), 10: (None, 1000), 11: (5, 1000)}
AWARDS_CSV = b"""1,1991,Picture,Tide,Ann,1
2,1991,Picture,Tide,Bo,1
3,1991,Script,TIDE,Cy,0
4,2010,Picture,Ember,Di,1
5,2011,Picture,Brook,Ed,1
6,1979,Script,Old,Flo,0
7,1980,Script,Twin,Gus,0
8,2005,Script,Tide,Hal,0
9,2005,Script,,Ida,0
"""
CHARTS = [
    chart(
        (2, "Tide", "$9", 1990), (1, "Unheard Of", "$5", 2001), (3, "シロ", "$1", 2001)
    ),
    chart(
        (1, "Tide", "$7", 1990), (2, "Unheard Of", "$5", 2001), (3, "Dune", "$1", 1984)
    ),
]


def format_imdb_id(movie_id: int) -> str:
    return f"tt{movie_id:07d}"


def make_rating_rows(movie_id: int, count: int, stars: float) -> list[tuple]:
    return [(user_id, movie_id, stars, START_OF_2000) for user_id in range(count)]


def epoch_to_utc_datetime(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def assert_query_returns(spark, data_dir, query_name, expected, columns="*"):
    assert_same_rows(
        discover_queries()[query_name](spark, data_dir).select(*columns.split()),
        expected,
    )


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    bindings = [
        binding(format_imdb_id(1), "Q1", country)
        for country in ("Zed", "Norland", "Zed")
    ]
    return write_raw(
        tmp_path_factory.mktemp("worked"),
        movies=zip(range(1, 14), TITLES, GENRES + [None] * 6),
        links=[(movie_id, str(movie_id), None) for movie_id in range(1, 12)]
        + [(12, None, None)],
        title_ratings=[
            (format_imdb_id(movie_id), *score) for movie_id, score in SCORES.items()
        ],
        ratings=[
            row
            for movie_id, count_and_stars in enumerate(RATING_COUNTS_AND_STARS, 1)
            for row in make_rating_rows(movie_id, *count_and_stars)
        ]
        + [*make_rating_rows(99, 2, 3.0), (1, 3, 5.5, 1)],
        gross_pages=[page(page_id, html) for page_id, html in enumerate(CHARTS)],
        award_files=[make_award_file(1, AWARDS_CSV)],
        entity_responses=[make_response(1, [format_imdb_id(1)], bindings)],
    )


EXPECTED_CATALOG_RESULTS = {
    "join_coverage": [
        ("no_link", 1, 0),
        ("no_imdb_id", 1, 0),
        ("no_title_rating", 1, 0),
        ("no_score", 2, 1000),
        ("scored", 8, 3058),
        ("unknown_movie", 1, 2),
    ],
    "release_year_metrics": [
        (1978, 0, 0, None, 1, 1000, 7.0),
        (1979, 0, 0, None, 1, 1000, 6.0),
        (1989, 1, 30, 3.0, 1, 2000, 4.0),
        (1990, 1, 1000, 4.0, 1, 1000, 8.0),
        (2009, 2, 1999, 8995 / 1999, 1, 4000, 9000 / 4000),
        (2010, 1, 1000, 2.0, 1, 999, 4.0),
        (2023, 0, 0, None, 0, 1000, None),
        (2024, 0, 0, None, 1, 1000, 5.0),
    ],
    "genre_summary": [
        ("Drama", 4000, 3.5, 1, 2),
        ("Comedy", 2029, 9085 / 2029, 2, 1),
        ("drama", 29, 1.0, 3, 3),
    ],
    "top_rated_movies": [
        (1, 1, "Tide (1990)", 1990, 1000, 4.0, 1000, 8.0),
        (2, 2, "Ember (2009)", 2009, 1000, 4.0, 3000, None),
    ],
    "year_range_measures": [
        ("years", 2, 2999, 5000, 12995 / 2999, 17000 / 5000),
        ("genres", 4, 4999, None, 20995 / 4999, None),
        ("movies", 2, 2000, 4000, 4.0, 8.0),
        ("overview", 1, 4058, 16999, None, None),
    ],
    "genre_decade_totals": [
        ("genre_decade", "Drama", 1990, 1, 1000, 4.0, 4.0),
        ("genre_decade", "Drama", 2000, 1, 1000, 4.0, 4.0),
        ("genre_decade", "Drama", 2010, 1, 1000, 2.0, 2.0),
        ("genre_decade", "Comedy", 1980, 1, 30, 3.0, 3.0),
        ("genre_decade", "Comedy", 1990, 1, 1000, 4.0, 4.0),
        ("genre_decade", "Comedy", 2000, 1, 999, 5.0, 5.0),
        ("genre_decade", "drama", None, 1, 29, 1.0, 1.0),
        ("genre", "Drama", None, 3, 3000, 10 / 3, 10 / 3),
        ("genre", "Comedy", None, 3, 2029, 9085 / 2029, 4.0),
        ("genre", "drama", None, 1, 29, 1.0, 1.0),
        ("decade", None, 1970, 3, 0, None, None),
        ("decade", None, 1980, 1, 30, 3.0, 3.0),
        ("decade", None, 1990, 1, 1000, 4.0, 4.0),
        ("decade", None, 2000, 2, 1999, 8995 / 1999, 4.5),
        ("decade", None, 2010, 1, 1000, 2.0, 2.0),
        ("decade", None, 2020, 2, 0, None, None),
        ("decade", None, None, 3, 29, 1.0, 1.0),
        ("all", None, None, 13, 4058, 15114 / 4058, 19 / 6),
    ],
    # The Comedy correlation is computed from the points (8, 8), (10, 9) and (6, 4).
    "score_agreement": [
        ("Comedy", 3, 8.0, 7.0, 10 / 112**0.5),
        ("Drama", 1, 8.0, 8.0, None),
    ],
    # Linear regression on the same three movies gives score = 2.5 * stars - 3.
    "calibrate_score_scales": [
        (1, 4.0, 8.0, True, 2.5, -3.0, 7.0),
        (2, 4.0, None, False, 2.5, -3.0, 7.0),
        (3, 5.0, 9.0, True, 2.5, -3.0, 9.5),
        (4, 2.0, 4.0, False, 2.5, -3.0, 2.0),
        (5, 3.0, 4.0, True, 2.5, -3.0, 4.5),
    ],
    "match_candidates": [
        (1, "tide", 1990, 1),
        (2, "ember", 2009, 1),
        (3, "ash", 2009, 1),
        (4, "brook", 2010, 1),
        (5, "cove", 1989, 1),
        (6, "dune", None, 1),
        (7, "twin", 1979, 2),
        (8, "twin", 1979, 2),
        (9, "old", 1978, 1),
        (10, "edge2023", 2023, 1),
        (11, "late", 2024, 1),
        (12, None, None, 2),
        (13, None, None, 2),
    ],
    "recent_award_films": [
        (1, 2011, "Brook", 1, 1, 4, 1000, 2.0),
        (2, 2010, "Ember", 1, 1, 2, 1000, 4.0),
        (3, 1991, "Tide", 2, 2, 1, 1000, 4.0),
        (4, 1991, "TIDE", 1, 0, 1, 1000, 4.0),
    ],
    "award_summary": [
        (title, wins, nominations, score, make_timestamp(1).replace(tzinfo=None), rank)
        for title, wins, nominations, score, rank in [
            ("Tide", 2, 3, 8.0, 1),
            ("Brook", 1, 1, 4.0, 2),
            ("Ember", 1, 1, None, 3),
            ("Old", 0, 1, None, 4),
            ("TIDE", 0, 1, 8.0, 5),
            ("Twin", 0, 1, None, 6),
        ]
    ],
    "never_nominated": [
        (3, "Ash (2009)", 2009, 1000, 9.0),
        (5, "Cove (1989)", 1989, 2000, 4.0),
        (7, "Twin (1979)", 1979, 1000, 6.0),
        (10, "Edge (2023) ", 2023, 1000, None),
    ],
    "award_cohorts": [
        ("winner", 2, 8.0),
        ("nominee", 1, 8.0),
        ("never_nominated", 4, 19 / 3),
    ],
    "award_category_scores": [
        ("Picture", True, 4, 4, 3, 10 / 3, 6.0),
        ("Script", False, 5, 1, 1, 4.0, 8.0),
    ],
    "unmatched_title_reasons": [
        ("awards", "Old", 1978, "old", "before_1980", 1),
        ("awards", "Twin", 1979, "twin", "ambiguous", 1),
        ("awards", "Tide", 2004, "tide", "other_year", 1),
        ("box_office", "Dune", 1984, "dune", "other_year", 1),
        ("box_office", "シロ", 2001, "", "empty_key", 1),
        ("box_office", "Unheard Of", 2001, "unheardof", "no_such_title", 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_CATALOG_RESULTS)
def test_catalog_report_returns_expected_rows(spark, catalog_dir, name):
    assert_query_returns(spark, catalog_dir, name, EXPECTED_CATALOG_RESULTS[name])


def test_movie_profile_does_not_double_count_sources(spark, catalog_dir):
    expected = [(1, ["Norland", "Zed"], 2, 1, 9, 3, 2)]
    expected += [
        (movie_id, [], 0, None, None, *[int(movie_id in (2, 4))] * 2)
        for movie_id in range(2, 14)
    ]
    columns = "movie_id countries chart_rows best_rank highest_gross_usd nomination_count win_count"
    assert_query_returns(spark, catalog_dir, "movie_profile", expected, columns)


def test_top_n_queries_break_ties_and_apply_limit(spark, tmp_path):
    movie_ids = range(10, 32)
    nominations = "".join(f"{n},{1961 + 2 * n},Picture,F{n},Ann,0\n" for n in movie_ids)
    data_dir = write_raw(
        tmp_path,
        movies=[
            (n, f"F{n} ({1960 + 2 * n})", "a" if n < 20 else "B") for n in movie_ids
        ]
        + [(1, "Undated", "B")],
        links=[(n, str(n), None) for n in movie_ids],
        title_ratings=[(format_imdb_id(n), 5.0, 1000) for n in movie_ids],
        ratings=[row for n in [1, *movie_ids] for row in make_rating_rows(n, 1000, 3.3)]
        + [(0, 19, 3.4, 1)],
        gross_pages=[
            page(
                1, chart(*((n, "Unheard Of", f"${n}", 2000) for n in range(12, 0, -1)))
            )
        ],
        award_files=[
            make_award_file(1, f"{nominations}1,2023,Picture,f31,Bo,0\n".encode())
        ],
    )

    def assert_ranking(query_name, columns, top_rows):
        expected = [(rank, *row) for rank, row in enumerate(top_rows, 1)]
        assert_query_returns(spark, data_dir, query_name, expected, columns)

    assert_ranking("top_rated_movies", "place movie_id", zip([19, *range(10, 19)]))
    assert_ranking(
        "latest_release_years", "place release_year", zip(range(2022, 2002, -2))
    )
    tied_rows = [("B", year) for year in [None, *range(2000, 2016, 2)]]
    assert_ranking(
        "top_genre_years", "place genre release_year", [("a", 1998), *tied_rows]
    )
    assert_ranking(
        "top_grossing",
        "rank worldwide_gross_usd movie_id",
        [(n, None) for n in range(1, 11)],
    )
    titles = ["F31", "f31", *(f"F{n}" for n in range(30, 12, -1))]
    assert_ranking("recent_award_films", "place film_title", zip(titles))


def test_rejected_ratings_reports_first_failed_check(spark, tmp_path):
    ratings = [
        (None, None, None, None),
        (1, None, 9.0, 0),
        (1, 1, NAN, None),
        (1, 1, 0.49, 1),
    ]
    ratings += [(1, 1, 5.01, 0), (1, 1, 4.0, None), (1, 1, 4.0, 0)]
    ratings += [(1, 99, 0.5, 1), (2, 1, 5.0, 1), (2, 1, 5.0, 1)]
    expected = [
        ("missing_user", 1, 0.1),
        ("missing_movie", 1, 0.1),
        ("missing_rating", 0, 0.0),
        ("rating_out_of_range", 3, 0.3),
        ("missing_timestamp", 1, 0.1),
        ("bad_timestamp", 1, 0.1),
        ("valid", 3, 0.3),
    ]
    assert_query_returns(
        spark, write_raw(tmp_path, ratings=ratings), "rejected_ratings", expected
    )


def test_duplicate_key_count_excludes_null_keys_and_includes_identical_rows(
    spark, tmp_path
):
    data_dir = write_raw(
        tmp_path,
        ratings=[*[(1, 1, 4.0, 1)] * 3, *[(None, 1, 4.0, 1)] * 2, (1, 2, 9.0, 0)],
        movies=[
            (1, "Tide", None),
            (1, "Ash", None),
            (2, "Cove", None),
            (3, "Dune", None),
        ],
        links=[(1, "42", None), (2, "0000042", None)],
        title_ratings=[("tt1", 1.0, 1), ("TT1", 1.0, 1)],
        title_rating_updates=[
            ("tt1", 1.0, 1, make_timestamp(1)),
            ("tt1", 1.0, 1, make_timestamp(2)),
        ],
    )
    expected = [
        ("ratings", 6, 2, 1, 2, False),
        ("movies", 4, 0, 1, 1, False),
        ("links", 2, 0, 0, 0, True),
        ("title_basics", 0, 0, 0, 0, True),
        ("title_ratings", 2, 0, 0, 0, True),
        ("title_rating_updates", 2, 0, 0, 0, True),
        ("dim_movies", 3, 0, 0, 0, True),
        ("dim_movies_tconst", 3, 1, 1, 1, False),
    ]
    assert_query_returns(spark, data_dir, "key_violations", expected)


def test_rating_activity_groups_by_utc_year_and_includes_duplicates(spark, tmp_path):
    ratings = [
        (1, 1, 2.0, END_OF_1999),
        (1, 1, 4.0, START_OF_2000),
        (1, 2, 1.5, START_OF_2000),
    ]
    ratings += [
        *[(2, 1, 5.0, START_OF_2000)] * 2,
        (2, 1, 7.0, END_OF_1999),
        (3, None, 1.0, 1),
    ]
    data_dir = write_raw(tmp_path, ratings=ratings)
    expected_activity = [(1999, 1, 2.0, 1, 1, 1), (2000, 4, 15.5 / 4, 2, 2, 1)]
    assert_query_returns(spark, data_dir, "rating_year_activity", expected_activity)
    earlier_ts = epoch_to_utc_datetime(END_OF_1999)
    later_ts = epoch_to_utc_datetime(START_OF_2000)
    expected_profiles = [
        (1, 3, 2, 2.5, (4 + 4 + 1.5) / 3, earlier_ts, later_ts),
        (2, 2, 1, 5.0, 4.0, later_ts, later_ts),
    ]
    assert_query_returns(spark, data_dir, "rater_profiles", expected_profiles)


def test_lookup_gaps_and_completeness_report_status_of_each_id(spark, tmp_path):
    imdb_ids = ["1", "2", "3", "4", "4", "9999999.0"]
    data_dir = write_raw(
        tmp_path,
        movies=[(movie_id, "Tide", None) for movie_id in range(7)],
        links=[(movie_id, imdb_id, None) for movie_id, imdb_id in enumerate(imdb_ids)],
        entity_responses=[
            make_batch_response(
                0, [format_imdb_id(1)], [binding(format_imdb_id(1), "Q1")] * 2
            ),
            make_batch_response(1, [format_imdb_id(2)], []),
            make_batch_response(
                2, [format_imdb_id(3)], [binding(format_imdb_id(3), "no item")]
            ),
        ],
    )
    expected_gaps = [
        (format_imdb_id(2), "not_found", 1),
        (format_imdb_id(3), "refused_response", 1),
    ]
    expected_gaps += [
        (format_imdb_id(4), "never_requested", 2),
        ("tt9999999.0", "malformed_id", 1),
    ]
    assert_query_returns(spark, data_dir, "entity_lookup_gaps", expected_gaps)
    completeness_df = discover_queries()["lookup_completeness_gate"](
        spark, data_dir, batch_size=1
    )
    assert_same_rows(completeness_df, [(1, 6, 2, 1, 1, 2, 4, 1, False)])
