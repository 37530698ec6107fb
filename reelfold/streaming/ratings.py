"""Streaming jobs that process incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode

from reelfold.functions.numbers import sum_or_zero
from reelfold.functions.times import utc_month
from reelfold.functions.titles import genre_pieces
from reelfold.operators import ratings
from reelfold.operators.reshape import max_row_per_key, union_all
from reelfold.plans.increments import RatingSummary
from reelfold.sinks.parquet import FACT_ENCODING
from reelfold.storage import files
from reelfold.storage.layouts import BucketedLayout, PartitionedLayout
from reelfold.storage.merged import MergedTable
from reelfold.storage.scratch import cached
from reelfold.streaming.job import STREAM, StreamJob

_KEY_COLUMNS = ("user_id", "movie_id")


class FactIngest(StreamJob):
    """Appends valid ratings to a fact table partitioned by rating year and counts rejected rows."""

    source = "ratings"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        layout = PartitionedLayout("rating_year", FACT_ENCODING)
        self._fact = MergedTable(
            spark, f"{root}/fact_ratings", lambda df: df, True, layout
        )
        self._rejected = MergedTable(spark, f"{root}/rejected", self._add_counts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._fact.merge(ratings.fact_ratings(batch_df), STREAM, batch_id)
            rejected_count = (count("*") - count_if(ratings.is_valid())).alias(
                "row_count"
            )
            self._rejected.merge(batch_df.agg(rejected_count), STREAM, batch_id)

    def fact(self) -> DataFrame:
        return self._fact.read()

    def read(self) -> DataFrame:
        """Return the row count and average rating for each `rating_year`.

        The rejected row count is reported in an extra row with a null year.
        """
        by_year = self.fact().groupBy("rating_year")
        stats_df = by_year.agg(
            count("*").alias("row_count"), avg("rating").alias("average_rating")
        )
        return union_all([stats_df, self._rejected.read()])

    @staticmethod
    def _add_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.agg(sum_or_zero("row_count").alias("row_count"))


class MovieStats(StreamJob):
    """Maintains the rating count, mean and standard deviation, one row per movie in `catalog`."""

    source = "ratings"

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self._titles = catalog.select("movie_id", "title")
        self._summary = RatingSummary(spark, f"{root}/summary", layered=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.merge(batch_df, STREAM, batch_id)

    def read(self) -> DataFrame:
        return self._titles.join(self._summary.read().drop("last_rated_at"), "movie_id")


class GenreMonths(StreamJob):
    """Aggregates ratings by genre and calendar month. Late data updates its event-time month."""

    source = "ratings"

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self._genres = catalog.select("movie_id", "genres")
        self._months = MergedTable(spark, f"{root}/months", self._add_months)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        month = utc_month(col("rating_timestamp")).alias("rating_month")
        per_movie_df = (
            ratings.valid_ratings(batch_df)
            .groupBy("movie_id", month)
            .agg(count("*").alias("rating_count"), F.sum("rating").alias("stars"))
        )
        per_genre_df = per_movie_df.join(self._genres, "movie_id").select(
            explode(genre_pieces("genres")).alias("genre"),
            *per_movie_df.drop("movie_id").columns,
        )
        self._months.merge(per_genre_df, STREAM, batch_id)

    def read(self) -> DataFrame:
        return self._months.read().selectExpr(
            "genre",
            "rating_month",
            "rating_count",
            "stars / rating_count AS average_rating",
        )

    @staticmethod
    def _add_months(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("rating_count", "stars"))
        return df.groupBy("genre", "rating_month").agg(*sums)


class LatestRatings(StreamJob):
    """Upserts the latest rating per user and movie, breaking timestamp ties by highest rating.

    The table is bucketed by (user_id, movie_id). The bucket count is fixed at the number of
    shuffle partitions in the job's first session.
    """

    source = "ratings"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        if not files.exists(spark, bucket_count_path := f"{root}/buckets"):
            files.create_text_atomically(
                spark, bucket_count_path, spark.conf.get("spark.sql.shuffle.partitions")
            )
        layout = BucketedLayout(
            _KEY_COLUMNS, int(files.read_text(spark, bucket_count_path))
        )
        self._pairs = MergedTable(spark, f"{root}/pairs", self._latest, True, layout)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pairs.merge(ratings.valid_ratings(batch_df), STREAM, batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()

    @staticmethod
    def _latest(valid_df: DataFrame) -> DataFrame:
        latest_df = max_row_per_key(
            valid_df, _KEY_COLUMNS, ["rating_timestamp", "rating"]
        )
        return latest_df.select(*valid_df.columns)
