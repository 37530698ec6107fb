"""Update stored summary tables incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import moments, ratings, score_history
from reelfold.storage.merged import MergedTable


class RatingSummary:
    """Per-movie rating count, mean, standard deviation and latest timestamp, stored under `root`.

    Use `layered` for frequent, small increments; see `MergedTable`.
    """

    def __init__(self, spark: SparkSession, root: str, layered: bool = False):
        self._table = MergedTable(spark, root, moments.combine_moments, layered)

    def merge(self, increment_df: DataFrame, name: str, sequence: int = 0) -> bool:
        """Merge the valid ratings of a raw increment. Return False if `name` was already merged."""
        moments_df = moments.compute_rating_moments(ratings.valid_ratings(increment_df))
        return self._table.merge(moments_df, name, sequence)

    def read(self) -> DataFrame:
        return moments.moments_to_stats(self._table.read())


class TitleScores:
    """The latest external score for each title, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(spark, root, score_history.newest_scores)

    def load(self, title_ratings: DataFrame) -> bool:
        """Load the initial snapshot as a baseline that any update supersedes."""
        return self.merge(
            score_history.build_baseline_updates(title_ratings), "first download"
        )

    def merge(self, updates_df: DataFrame, name: str | None = None) -> bool:
        """Upsert a later snapshot idempotently. Older rows never overwrite newer ones."""
        return self._table.merge(updates_df, name)

    def read(self) -> DataFrame:
        return self._table.read()
