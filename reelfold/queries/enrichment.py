"""Queries that enrich the catalog with box office, country and award data, and related reports."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import duplicates, entities, matching, near_matches, quality
from reelfold.operators import enrichment_reports as reports
from reelfold.plans.mart import Mart
from reelfold.storage.scratch import materialize


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title join key and the number of movies with the same key and year."""
    return matching.match_candidates(Mart(spark, data_dir).movies(years=True))


def box_office_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all box office films, with the catalog movie and scores for unambiguous matches."""
    mart = Mart(spark, data_dir)
    return mart.box_office_matches(mart.movie_metrics)


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films of each box office chart, with their scores."""
    return reports.top_grossing(box_office_matches(spark, data_dir))


def gross_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each box office title's total gross with its MovieLens and IMDb scores."""
    return reports.compare_gross_to_ratings(box_office_matches(spark, data_dir))


def movie_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its Wikidata entities and their countries."""
    mart = Mart(spark, data_dir)
    return entities.movie_entities(mart.movie_metrics, mart.entity_films)


def movie_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and production country."""
    mart = Mart(spark, data_dir)
    return mart.movie_countries(mart.movies(scores=True, stars=True))


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Wikidata coverage of the catalog and the number of co-productions."""
    mart = Mart(spark, data_dir)
    movies = mart.movies()
    entity_films = mart.entity_films
    return reports.entity_coverage(
        entities.with_entities(movies, entity_films),
        entities.movie_countries(movies, entity_films),
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, co-production count and mean rating per production country."""
    mart = Mart(spark, data_dir)
    return reports.summarize_countries(mart.movie_countries(mart.movies(stars=True)))


def top_country_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies from the top fifteen countries by movie count."""
    return reports.filter_to_top_countries(movie_countries(spark, data_dir))


def award_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominations and wins per film and ceremony, matched to the catalog from 1980 on."""
    mart = Mart(spark, data_dir)
    return mart.award_films(mart.movie_metrics)


def award_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nomination with its matched movie and scores."""
    return Mart(spark, data_dir).award_details()


def recent_award_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent matched award films, those with the most wins first."""
    mart = Mart(spark, data_dir)
    return reports.recent_award_films(
        mart.award_films(mart.movies(years=True, stars=True))
    )


def award_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank film titles by wins, including their nominations and IMDb score."""
    mart = Mart(spark, data_dir)
    return reports.award_summary(mart.award_films(mart.dim_movies))


def never_nominated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popular movies from 1979 to 2023 with no matching nomination."""
    mart = Mart(spark, data_dir)
    return reports.never_nominated(
        mart.dim_movies, mart.award_films(mart.movies(years=True))
    )


def award_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean IMDb score of winners, non-winning nominees and movies never nominated."""
    mart = Mart(spark, data_dir)
    return reports.award_cohorts(
        mart.dim_movies, materialize(mart.award_films(mart.dim_movies))
    )


def award_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of winning and non-winning films in each award category."""
    return reports.award_category_scores(award_details(spark, data_dir))


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie with its scores, countries, box office results and awards."""
    mart = Mart(spark, data_dir)
    movies = materialize(mart.movie_metrics)
    movies_with_year = movies.select("movie_id", "title", "release_year")
    return reports.movie_profile(
        movies,
        mart.entity_countries,
        mart.box_office_matches(movies_with_year),
        mart.award_films(movies_with_year),
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog match rate and freshness of each enrichment source."""
    mart = Mart(spark, data_dir)
    movies_with_year = mart.movies(years=True)
    return quality.compute_match_coverage(
        mart.box_office_matches(movies_with_year),
        entities.with_entities(mart.movies(), mart.entity_films),
        mart.award_films(movies_with_year),
    )


def unmatched_title_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box office and nominated films with no catalog match, with the reason for each."""
    mart = Mart(spark, data_dir)
    movie_keys = matching.build_movie_keys(mart.movies(years=True))
    return matching.find_unmatched_titles(
        mart.gross_films, mart.award_counts, movie_keys
    )


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unmatched films to catalog movies within two edits and one release year."""
    mart = Mart(spark, data_dir)
    movie_keys = materialize(matching.build_movie_keys(mart.movies(years=True)))
    unmatched = materialize(
        matching.find_unmatched_titles(mart.gross_films, mart.award_counts, movie_keys)
    )
    return near_matches.fuzzy_match_titles(unmatched, movie_keys)


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate catalog entries that share an external ID, or a title and year."""
    return duplicates.group_duplicate_movies(Mart(spark, data_dir).movies(years=True))
