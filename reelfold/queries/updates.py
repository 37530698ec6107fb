"""Incremental table updates: snapshot upserts and streaming jobs backfilled from raw tables."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import score_history
from reelfold.plans.increments import TitleScores
from reelfold.plans.mart import Mart
from reelfold.sources.tables import raw_path, read_raw
from reelfold.storage.scratch import materialize, resolve_output_folder
from reelfold.streaming.entities import EntityImport
from reelfold.streaming.job import StreamJob
from reelfold.streaming.ratings import (
    FactIngest,
    GenreMonths,
    LatestRatings,
    MovieStats,
)
from reelfold.streaming.replay import replay


def upsert_title_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer snapshots into the stored IMDb scores; return rows with their change status."""
    initial_scores = read_raw(spark, data_dir, "title_ratings")
    scores = TitleScores(
        spark, resolve_output_folder(spark, output_dir, "title_scores")
    )
    scores.load(initial_scores)
    scores.merge(read_raw(spark, data_dir, "title_rating_updates"))
    return score_history.with_change_status(scores.read(), initial_scores)


def title_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each title's IMDb score with its validity period (SCD Type 2)."""
    return score_history.build_score_history(
        read_raw(spark, data_dir, "title_rating_updates")
    )


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ratings into a fact table; return row counts per year and the rejected row count."""
    return _backfill(
        FactIngest(spark, resolve_output_folder(spark, output_dir, "fact_ingest")),
        data_dir,
    )


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the ratings stream into count, mean and standard deviation per catalog movie."""
    root = resolve_output_folder(spark, output_dir, "movie_stats")
    return _backfill(MovieStats(spark, root, Mart(spark, data_dir).catalog), data_dir)


def stream_genre_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the ratings stream into count and mean per genre and month, including late data."""
    root = resolve_output_folder(spark, output_dir, "genre_months")
    return _backfill(
        GenreMonths(spark, root, materialize(Mart(spark, data_dir).catalog)), data_dir
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie from the ratings stream."""
    root = resolve_output_folder(spark, output_dir, "latest_ratings")
    return _backfill(LatestRatings(spark, root), data_dir)


def stream_entity_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the lookup responses into the entity table."""
    root = resolve_output_folder(spark, output_dir, "entity_import")
    return _backfill(EntityImport(spark, root), data_dir)


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, raw_path(data_dir, job.source))
