"""Model training queries. Those that use a holdout set write their metrics to `evaluation`."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.models import calibration, nominations, offsets, segments
from reelfold.models.holdout import split_ratings
from reelfold.models.recommender import fit_recommender
from reelfold.plans.mart import Mart
from reelfold.sinks.parquet import write_table
from reelfold.sinks.reports import write_dated_report
from reelfold.storage.scratch import resolve_output_folder


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score, adjusted for user bias and low rating counts."""
    return offsets.fit_offsets(Mart(spark, data_dir).valid_ratings).movie_scores()


def predict_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the ratings and predict the 20% holdout set."""
    folder = resolve_output_folder(spark, output_dir, "predicted_ratings")
    training, holdout = split_ratings(Mart(spark, data_dir).valid_ratings)
    model = offsets.fit_offsets(training, sweeps=2, damping=2.0)
    predictions = write_table(model.predict(holdout), folder, "predictions")
    write_dated_report(offsets.compute_rmse(predictions), f"{folder}/evaluation")
    return predictions.drop("baseline_rating")


def recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten catalog movies per user, holding out 20% of the ratings for evaluation."""
    mart = Mart(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "recommendations")
    training, holdout = split_ratings(mart.valid_ratings)
    model = fit_recommender(training, mart.catalog)
    recommendations = write_table(model.recommend(), folder, "recommendations")
    write_dated_report(model.evaluate(recommendations, holdout), f"{folder}/evaluation")
    return recommendations


def calibrate_score_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from mean rating to IMDb score and apply it to movies with enough ratings."""
    movies = Mart(spark, data_dir).movies(scores=True, stars=True)
    return calibration.calibrate_score_scales(movies)


def predict_nominations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each movie's nomination probability, holding out every fourth release year."""
    mart = Mart(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "nominations")
    award_films = mart.award_films(mart.movies(years=True))
    predictions = nominations.predict_nominations(mart.movie_metrics, award_films)
    predictions = write_table(predictions, folder, "predictions")
    write_dated_report(
        nominations.evaluate_holdout(predictions), f"{folder}/evaluation"
    )
    return predictions


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genres they rate."""
    mart = Mart(spark, data_dir)
    return segments.cluster_taste_profiles(
        segments.build_taste_profiles(mart.valid_ratings, mart.catalog)
    )
