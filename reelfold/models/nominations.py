"""Predict award nominations with logistic regression on movie scores and catalog data."""

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    from_json,
    isnotnull,
    lit,
    transform,
    unwrap_udt,
    when,
)

from reelfold.functions.titles import distinct_genres
from reelfold.operators.enrichment_reports import nominated_movies
from reelfold.operators.measures import AWARD_RELEASE_YEARS, filter_by_release_year
from reelfold.storage.scratch import materialize

# Numeric features, each centred on a typical value. Missing values are imputed as zero and flagged
# by a per-feature indicator. IDs, titles and award data are excluded.
_FEATURE_EXPRS = (
    "log1p(movielens_rating_count)",
    "movielens_average_rating - 3.5",
    "movielens_rating_stddev - 1",
    "log1p(imdb_vote_count)",
    "imdb_average_rating - 6.5",
    "ln(runtime_minutes / 100)",
    "release_year - 2000",
)
_ALL_GENRES = 2**31 - 1


def predict_nominations(
    movie_metrics: DataFrame, award_films: DataFrame, holdout_interval: int = 4
) -> DataFrame:
    """Predict the nomination `probability` of every movie released in `AWARD_RELEASE_YEARS`.

    Release years divisible by `holdout_interval` are `held_out`: scored but excluded from training.
    """
    nominees = nominated_movies(award_films).withColumn("nominated", lit(True))
    movies = filter_by_release_year(movie_metrics, *AWARD_RELEASE_YEARS).join(
        nominees, "movie_id", "left"
    )
    numeric_features = [F.expr(f"double({expr})") for expr in _FEATURE_EXPRS]
    finite_flags = [
        (F.abs(feature) < float("inf")).eqNullSafe(True) for feature in numeric_features
    ]
    examples = materialize(
        movies.select(
            "movie_id",
            isnotnull("nominated").alias("nominated"),
            (col("release_year") % holdout_interval == 0).alias("held_out"),
            coalesce(distinct_genres("genres"), array()).alias("genres"),
            array(
                *(
                    when(flag, feature).otherwise(0.0)
                    for flag, feature in zip(finite_flags, numeric_features)
                ),
                *(flag.cast("double") for flag in finite_flags),
            ).alias("numbers"),
        )
    )
    return _fit_and_score(examples).select(
        "movie_id", "nominated", "held_out", "probability"
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout counts and ROC AUC. The AUC is null unless both classes occur."""
    holdout = predictions.filter("held_out").withColumn(
        "label", col("nominated").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = None if holdout.isEmpty() else evaluator.evaluate(holdout)
    has_both_classes = F.min("label") < F.max("label")
    return holdout.agg(
        count("*").alias("held_out_movies"),
        count_if("nominated").alias("nominated_movies"),
        when(has_both_classes, lit(auc).cast("double")).alias("area_under_roc"),
    )


def _fit_and_score(examples: DataFrame) -> DataFrame:
    labelled = examples.withColumn("label", col("nominated").cast("double"))
    base_rate = labelled.filter("NOT held_out").agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return labelled.withColumn("probability", lit(base_rate))

    vectorizer = CountVectorizer(
        inputCol="genres", outputCol="flags", vocabSize=_ALL_GENRES
    )
    vectorizer_model = vectorizer.fit(labelled.filter("NOT held_out"))
    encoded = vectorizer_model.transform(
        labelled.withColumn("numbers", array_to_vector("numbers"))
    )
    assembled = VectorAssembler(
        inputCols=["numbers", "flags"], outputCol="features"
    ).transform(encoded)
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(
        assembled.filter("NOT held_out")
    )
    # Send only the weights to executors: the model's training summary references the SparkSession.
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = transform(
        features["values"],
        lambda value, i: value * weights[coalesce(features["indices"][i], i)],
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return assembled.withColumn("probability", 1 / (1 + exp(-log_odds)))
