"""Test dashboard measures against a row-by-row Python reference implementation."""

import json
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from reelfold.errors import MissingInput
from reelfold.operators.measures import MEASURES
from reelfold.plans.dashboard import PAGES, Dashboard
from reelfold.queries.publishing import dashboard_refresh
from tests.support import assert_same_rows, rows

PANELS = [(page, name, panel) for page in PAGES for name, panel in PAGES[page].items()]
YEARS = (1990, 2009)
RATINGS = "movielens_rating_count"
STARS = "movielens_average_rating"
VOTES = "imdb_vote_count"
SCORE = "imdb_average_rating"


def compute_expected_measures(view: str, group: list[dict], movies: list[dict]) -> dict:
    def non_null_values(column, records=group):
        return [row[column] for row in records if row[column] is not None]

    def total(column):
        return sum(non_null_values(column)) if non_null_values(column) else None

    def mean(column, records=group):
        return (
            fmean(non_null_values(column, records))
            if non_null_values(column, records)
            else None
        )

    def weighted_mean(column, weight_col, min_weight=1, scale=1):
        terms = [
            row[column] * row[weight_col] for row in group if row[column] is not None
        ]
        return (
            scale * sum(terms) / total(weight_col)
            if terms and total(weight_col) >= min_weight
            else None
        )

    def latest_snapshot():
        timestamps = non_null_values("snapshot_at_utc")
        return max(timestamps).replace(tzinfo=None) if timestamps else None

    def filter_by_min_votes(records):
        return [row for row in records if (row[VOTES] or 0) >= 1000]

    match view:
        case "catalog_overview":
            counts = {
                name: total(name) for name in ("movie_count", "rated_movie_count")
            }
            return counts | {"rating_total": total(RATINGS), "vote_total": total(VOTES)}
        case "release_year_metrics":
            return {
                "rating_total": total(RATINGS),
                "movielens_ten_point": weighted_mean(STARS, RATINGS, 1000, 2),
                "imdb_ten_point": weighted_mean(
                    "imdb_weighted_average_rating", VOTES, 1000
                ),
            }
        case "genres_view":
            return {
                "rating_count": total("rating_count"),
                STARS: weighted_mean(STARS, "rating_count"),
            }
        case "movies_view":
            return {
                "movie_count": len(group),
                "movielens_mean": mean(STARS),
                "imdb_mean": mean(SCORE),
                "rating_total": total(RATINGS),
                "vote_total": total(VOTES),
            }
        case "box_office_matches":
            return {
                "chart_rows": len(group),
                "matched_rows": len(non_null_values("movie_id")),
                "total_gross_usd": total("worldwide_gross_usd"),
                "movielens_mean": mean(STARS),
                "imdb_mean": mean(SCORE),
                "latest_snapshot": latest_snapshot(),
            }
        case "movie_entities":
            found_count = len(non_null_values("wikidata_id"))
            coverage = found_count / len(group)
            return {
                "found_movie_count": found_count,
                "coverage": coverage,
                "latest_snapshot": latest_snapshot(),
            }
        case "movie_countries":
            coproductions = [row for row in group if row["movie_country_count"] > 1]
            return {
                "movie_count": len(set(non_null_values("movie_id"))),
                "coproduction_count": len(
                    set(non_null_values("movie_id", coproductions))
                ),
                STARS: weighted_mean(STARS, RATINGS),
            }
    nominated_ids = set(non_null_values("movie_id"))
    eligible = [
        m
        for m in filter_by_min_votes(movies)
        if 1979 <= (m["release_year"] or 0) <= 2023
    ]
    never_nominated = [
        movie for movie in eligible if movie["movie_id"] not in nominated_ids
    ]
    return {
        "win_count": total("win_count"),
        "nomination_count": total("nomination_count"),
        "imdb_mean": mean(SCORE),
        "latest_snapshot": latest_snapshot(),
        "winner_imdb_mean": mean(
            SCORE, [f for f in filter_by_min_votes(group) if f["win_count"]]
        ),
        "nominee_imdb_mean": mean(
            SCORE, [f for f in filter_by_min_votes(group) if not f["win_count"]]
        ),
        "never_nominated_imdb_mean": mean(SCORE, never_nominated),
    }


def group_rows(view_rows: list[dict], group_cols) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in view_rows:
        grouped[tuple(row[column] for column in group_cols)].append(row)
    return grouped


@pytest.fixture(scope="module")
def refreshed(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    measure_rows = rows(dashboard_refresh(spark, medium_dir, str(output_dir), YEARS))
    views = {
        name: spark.read.parquet(f"{output_dir}/dashboard/{name}") for name in MEASURES
    }
    return (
        measure_rows,
        views,
        {name: df.toArrow().to_pylist() for name, df in views.items()},
    )


def test_six_pages_show_all_33_measures_of_eight_views():
    displayed_measures = {
        (panel.view, measure) for *_, panel in PANELS for measure in panel.measures
    }
    assert (len(PAGES), len(displayed_measures), len(MEASURES)) == (6, 33, 8)


def test_measures_on_all_pages_match_reference(refreshed):
    measure_rows, _, rows_by_view = refreshed
    expected = []
    for page, title, panel in PANELS:
        view_rows = rows_by_view[panel.view]
        if (
            page in ("overview", "movies", "genres")
            and panel.view != "catalog_overview"
        ):
            view_rows = [
                row
                for row in view_rows
                if YEARS[0] <= (row["release_year"] or 0) <= YEARS[1]
            ]
        if page == "movies":
            view_rows = [
                row
                for row in view_rows
                if min(row[RATINGS] or 0, row[VOTES] or 0) >= 1000
            ]
        grouped = group_rows(view_rows, panel.by)
        for key, group in grouped.items():
            num_larger_groups = panel.top and sum(
                len(other) > len(group) for other in grouped.values()
            )
            if panel.top and num_larger_groups >= panel.top:
                continue
            measures = compute_expected_measures(
                panel.view, group, rows_by_view["movies_view"]
            )
            key_json = json.dumps(
                dict(zip(panel.by, key)), ensure_ascii=False, separators=",:"
            )
            for name in panel.measures:
                value = measures[name]
                typed_values = (
                    value if type(value) is dtype else None
                    for dtype in (int, float, datetime)
                )
                expected.append((page, title, key_json, name, *typed_values))
    assert_same_rows(measure_rows, expected)


@pytest.mark.parametrize(
    "view, by, column",
    [
        ("award_films", ["ceremony_year", "release_year"], "nomination_count"),
        ("movie_countries", ["movie_country_count"], RATINGS),
        ("release_year_metrics", [], "rated_movie_count"),
        ("box_office_matches", ["page_id"], "rank"),
    ],
)
def test_evaluate_supports_custom_grouping_and_filter(refreshed, view, by, column):
    _, views, rows_by_view = refreshed
    filtered_rows = [row for row in rows_by_view[view] if (row[column] or 0) > 2]
    expected = [
        (
            *key,
            *compute_expected_measures(
                view, group, rows_by_view["movies_view"]
            ).values(),
        )
        for key, group in group_rows(filtered_rows, by).items()
    ]
    assert_same_rows(Dashboard(views).evaluate(view, by, f"{column} > 2"), expected)


def test_panel_rows_are_sorted_in_display_order(refreshed):
    panel_rows = Dashboard(refreshed[1]).panel(PAGES["countries"]["leaders"]).collect()
    assert len(panel_rows) >= 15 and panel_rows == sorted(
        panel_rows, key=lambda row: (-row[1], row[0])
    )


def test_panels_distinguish_remakes_by_year_and_sort_genres_by_mean(spark, refreshed):
    views = dict(refreshed[1])
    movie_df = spark.sql(
        f"SELECT 'Tide' title, 1000L {RATINGS}, 1000L {VOTES}, 7d {SCORE}"
    )
    releases_expr = f"stack(2, 1950, 3d, 1999, 4d) AS (release_year, {STARS})"
    views["movies_view"] = movie_df.selectExpr("*", releases_expr)
    panel_rows = Dashboard(views).panel(PAGES["movies"]["by_title_and_year"]).collect()
    assert [row[:2] for row in panel_rows] == [("Tide", 1999), ("Tide", 1950)]
    means = [
        row[STARS]
        for row in Dashboard(views).panel(PAGES["genres"]["by_mean"]).collect()
    ]
    assert means == sorted(means, reverse=True)
    assert (
        "release_year" in Dashboard(views).panel(PAGES["box_office"]["charts"]).columns
    )


def test_dashboard_reports_missing_views():
    with pytest.raises(MissingInput, match="award_films"):
        Dashboard({})
