"""Train/holdout splitting of ratings for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def split_ratings(ratings: DataFrame, one_in: int = 5) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout sets, split deterministically on timestamp modulo `one_in`."""
    is_holdout = col("rating_timestamp") % one_in == 0
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)
