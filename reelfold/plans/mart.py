"""Lazy definitions of all relations derived from a directory of raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import (
    awards,
    catalog,
    charts,
    entities,
    lookups,
    matching,
    metrics,
    ratings,
)
from reelfold.operators.reshape import min_row_per_key
from reelfold.schemas import CORE_SCHEMAS
from reelfold.sources.tables import read_documents, read_raw
from reelfold.storage.scratch import materialize


class Mart:
    """Query plans over the raw tables in `data_dir` that require no published tables.

    Evaluation is lazy, except for the intermediate results that `entity_films` and
    `lookup_completeness` materialize.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def documents(self, name: str) -> DataFrame:
        return read_documents(self.spark, self.data_dir, name)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        return ratings.valid_ratings(self.raw("ratings"))

    @cached_property
    def fact_ratings(self) -> DataFrame:
        return ratings.fact_ratings(self.raw("ratings"))

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per movie, with only its title and genres."""
        return min_row_per_key(self.raw("movies"), ["movie_id"], ["title", "genres"])

    def movies(
        self, *, years: bool = False, scores: bool = False, stars: bool = False
    ) -> DataFrame:
        """Return one row per movie with its IDs, joining only the requested sources.

        `years` adds release year and runtime, `scores` adds the external score and vote count,
        and `stars` adds the movie's rating statistics.
        """
        movies_df = catalog.join_movie_links(self.raw("movies"), self.raw("links"))
        if stars:
            movies_df = metrics.with_rating_stats(movies_df, self.valid_ratings)
        if years:
            movies_df = catalog.with_title_attributes(
                movies_df, self.raw("title_basics")
            )
        if scores:
            movies_df = catalog.with_title_scores(movies_df, self.raw("title_ratings"))
        return movies_df

    @cached_property
    def dim_movies(self) -> DataFrame:
        return self.movies(years=True, scores=True).select(
            *CORE_SCHEMAS["dim_movies"].names
        )

    @cached_property
    def movie_metrics(self) -> DataFrame:
        return self.movies(years=True, scores=True, stars=True).select(
            *CORE_SCHEMAS["movie_metrics"].names
        )

    @cached_property
    def genre_metrics(self) -> DataFrame:
        return metrics.genre_metrics(self.movies(years=True, stars=True))

    @cached_property
    def parsed_pages(self) -> DataFrame:
        return charts.parse_pages(self.documents("gross_pages"))

    @cached_property
    def parsed_responses(self) -> DataFrame:
        return entities.parse_responses(self.documents("entity_responses"))

    @cached_property
    def parsed_award_files(self) -> DataFrame:
        return awards.parse_files(self.documents("award_files"))

    @cached_property
    def gross_films(self) -> DataFrame:
        return charts.gross_films(self.parsed_pages)

    @cached_property
    def entity_films(self) -> DataFrame:
        return entities.entity_films(
            materialize(self.parsed_responses.drop("requested_ids"))
        )

    @cached_property
    def entity_countries(self) -> DataFrame:
        return entities.entity_countries(self.parsed_responses)

    @cached_property
    def award_records(self) -> DataFrame:
        return awards.award_records(self.parsed_award_files)

    @cached_property
    def award_counts(self) -> DataFrame:
        return awards.award_counts(self.award_records)

    def lookup_completeness(self, batch_size: int) -> DataFrame:
        lookup_ids = lookups.get_lookup_ids(self.movies())
        return lookups.check_lookup_completeness(
            lookup_ids, self.parsed_responses, batch_size
        )

    def box_office_matches(self, movies_df: DataFrame) -> DataFrame:
        return matching.box_office_matches(self.gross_films, movies_df)

    def movie_countries(self, movies_df: DataFrame) -> DataFrame:
        return entities.movie_countries(movies_df, self.entity_countries)

    def award_films(self, movies_df: DataFrame) -> DataFrame:
        return matching.award_films(self.award_counts, movies_df)

    def award_details(self) -> DataFrame:
        return matching.award_details(self.award_records, self.movie_metrics)
