"""Reports on box office, countries and awards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    when,
)

from reelfold.functions.numbers import sum_or_zero
from reelfold.operators import measures
from reelfold.operators.entities import with_countries
from reelfold.operators.joins import lookup_join
from reelfold.operators.measures import AWARD_RELEASE_YEARS, MIN_SUPPORT
from reelfold.operators.metrics import mean_of_all_ratings
from reelfold.operators.ordering import top_n, with_count_rank, with_row_number
from reelfold.operators.reshape import (
    unpivot_summary,
    combine_summaries,
    union_labelled,
)
from reelfold.schemas import SCORE_COLUMNS
from reelfold.storage.scratch import materialize


def top_grossing(box_office_matches: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` films per chart. Accepted charts rank 1 to n, so no sort is needed."""
    return box_office_matches.filter(col("rank") <= count)


def compare_gross_to_ratings(box_office_matches: DataFrame) -> DataFrame:
    """Return the total gross and both mean scores per charted title."""
    return measures.evaluate(box_office_matches, "box_office_matches", ["web_title"])


def entity_coverage(movie_entities: DataFrame, movie_countries: DataFrame) -> DataFrame:
    """Return a single-row summary of Wikidata coverage and production country counts."""
    entity_stats = movie_entities.agg(
        F.count("*").alias("movie_count"),
        *measures.get_measure_columns("movie_entities"),
    )
    country_stats = movie_countries.agg(
        count_distinct("movie_id").alias("movies_with_country"),
        *measures.get_measure_columns("movie_countries", ["coproduction_count"]),
        count_distinct("country").alias("country_count"),
    )
    return combine_summaries(entity_stats, country_stats)


def summarize_countries(movie_countries: DataFrame) -> DataFrame:
    """Aggregate movies, co-productions and ratings per country, and rank by movie count."""
    country_stats = movie_countries.groupBy("country").agg(
        F.count("*").alias("movie_count"),
        count_if(col("movie_country_count") > 1).alias("coproduction_count"),
        sum_or_zero("movielens_rating_count").alias("rating_count"),
        mean_of_all_ratings().alias("movielens_average_rating"),
    )
    return with_count_rank(materialize(country_stats), "movie_count", "movie_rank")


def filter_to_top_countries(movie_countries: DataFrame, count: int = 15) -> DataFrame:
    """Keep the rows of the top `count` countries by movie count, including ties at the cutoff."""
    rows = materialize(movie_countries)
    ranked = with_count_rank(rows.groupBy("country").count(), "count", "movie_rank")
    top_countries = ranked.filter(col("movie_rank") <= count).drop("count")
    other_columns = rows.drop("movie_id", "country").columns
    filtered = lookup_join(rows, top_countries, ["country"], "inner")
    return filtered.select("movie_id", "country", "movie_rank", *other_columns)


def recent_award_films(award_films: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest matched award films, ordered by most wins within each ceremony year."""
    matched = award_films.filter("movie_id IS NOT NULL").select(
        *("ceremony_year", "film_title", "nomination_count", "win_count"),
        *("movie_id", "movielens_rating_count", "movielens_average_rating"),
    )
    return top_n(
        matched, [desc("ceremony_year"), desc("win_count"), "film_title"], count
    )


def award_summary(award_films: DataFrame) -> DataFrame:
    """Sum wins and nominations per film title across ceremonies, ranked by wins in `place`."""
    measure_names = ["win_count", "nomination_count", "imdb_mean", "latest_snapshot"]
    title_stats = measures.evaluate(
        award_films, "award_films", ["film_title"], measure_names
    )
    return with_row_number(title_stats, [desc("win_count"), "film_title"], "place")


def nominated_movies(award_films: DataFrame) -> DataFrame:
    return award_films.filter("movie_id IS NOT NULL").select("movie_id").distinct()


def never_nominated(
    movies: DataFrame,
    award_films: DataFrame,
    min_votes: int = MIN_SUPPORT,
    years: tuple[int, int] = AWARD_RELEASE_YEARS,
) -> DataFrame:
    """Return eligible movies with no matched nomination, including unmatched nominees."""
    eligible = measures.filter_award_eligible(movies, min_votes, years)
    return eligible.join(nominated_movies(award_films), "movie_id", "left_anti").select(
        "movie_id", "title", "release_year", "imdb_vote_count", "imdb_average_rating"
    )


def award_cohorts(
    movies: DataFrame, award_films: DataFrame, min_votes: int = MIN_SUPPORT
) -> DataFrame:
    """Return the count and mean IMDb rating of winners, losing nominees and non-nominees."""
    cohort_conditions = {
        "winner": measures.is_winner(min_votes),
        "nominee": measures.is_losing_nominee(min_votes),
    }
    summary = award_films.agg(
        *(
            count_if(condition).alias(f"{name}_rows")
            for name, condition in cohort_conditions.items()
        ),
        *(
            measures.mean_score_where(condition).alias(name)
            for name, condition in cohort_conditions.items()
        ),
    )
    cohort_metrics = {
        name: {"row_count": col(f"{name}_rows"), "imdb_mean": col(name)}
        for name in cohort_conditions
    }
    never_nominated_stats = never_nominated(movies, award_films, min_votes).agg(
        F.count("*").alias("row_count"), avg("imdb_average_rating").alias("imdb_mean")
    )
    return unpivot_summary(summary, "cohort", cohort_metrics).unionByName(
        union_labelled("cohort", {"never_nominated": never_nominated_stats})
    )


def award_category_scores(award_details: DataFrame) -> DataFrame:
    """Return mean scores per category and outcome, counting each movie once per group."""
    score_columns = ("movielens_average_rating", "imdb_average_rating")
    per_movie = award_details.groupBy(
        "category", "won", "movie_id", *score_columns
    ).count()
    return per_movie.groupBy("category", "won").agg(
        F.sum("count").alias("record_count"),
        sum_or_zero(when(isnotnull("movie_id"), col("count"))).alias("matched_records"),
        F.count("movie_id").alias("movie_count"),
        *measures.get_measure_columns("movies_view", ["movielens_mean", "imdb_mean"]),
    )


def movie_profile(
    movie_metrics: DataFrame,
    entity_films: DataFrame,
    box_office_matches: DataFrame,
    award_films: DataFrame,
) -> DataFrame:
    """Return one row per movie with its scores, countries, box office results and awards.

    Each source is aggregated to one row per movie before the join to avoid double counting.
    """
    box_office_stats = box_office_matches.groupBy("movie_id").agg(
        F.count("*").alias("chart_rows"),
        F.min("rank").alias("best_rank"),
        F.max("worldwide_gross_usd").alias("highest_gross_usd"),
    )
    award_stats = measures.evaluate(
        award_films, "award_films", ["movie_id"], ["nomination_count", "win_count"]
    )
    movie_attributes = with_countries(movie_metrics, entity_films).select(
        "movie_id", "title", "release_year", *SCORE_COLUMNS, "countries"
    )
    profile = movie_attributes.join(box_office_stats, "movie_id", "left").join(
        award_stats, "movie_id", "left"
    )
    return profile.fillna(0, ["chart_rows", "nomination_count", "win_count"])
