"""Merge lookup responses into the entity table as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from reelfold.functions.numbers import sum_or_zero
from reelfold.functions.text import sort_and_concat
from reelfold.operators import entities
from reelfold.operators.reshape import union_all
from reelfold.sinks.reports import read_report, write_report
from reelfold.storage.merged import MergedTable
from reelfold.storage.scratch import cached
from reelfold.streaming.job import STREAM, StreamJob

_KEY_COLUMNS = ("imdb_id", "wikidata_id")


class EntityImport(StreamJob):
    """Tracks the countries, response count and last-seen time of each IMDb and Wikidata ID pair.

    The table stores one row per pair and country, plus a row with a null country for the pair's
    response statistics. Rejected responses are recorded and don't stop the stream.
    """

    source = "entity_responses"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._rows = MergedTable(spark, f"{root}/entities", self._combine, layered=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(entities.parse_responses(batch_df)) as parsed:
            rejected = entities.response_audit(parsed).filter("status != 'ok'")
            write_report(rejected, f"{self.root}/refused/batch_id={batch_id}")
            bindings = entities.extract_accepted_bindings(parsed)
            response_stats = bindings.groupBy(*_KEY_COLUMNS).agg(
                count_distinct("file_name").alias("response_count"),
                F.max("snapshot_at").alias("last_seen_at"),
            )
            countries = bindings.filter("country != ''").select(
                *_KEY_COLUMNS, "country"
            )
            self._rows.merge(union_all([response_stats, countries]), STREAM, batch_id)

    def read(self) -> DataFrame:
        countries = sort_and_concat(entities.collect_countries()).alias(
            "country_of_origin"
        )
        return (
            self._rows.read()
            .groupBy(*_KEY_COLUMNS)
            .agg(countries, *_build_response_aggregates())
        )

    def refused(self) -> DataFrame:
        """Return the rejected responses, with the rejection reason in `status`."""
        schema = (
            "file_name string, status string, binding_count bigint, batch_id bigint"
        )
        return read_report(self.spark, f"{self.root}/refused", schema)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*_KEY_COLUMNS, "country").agg(*_build_response_aggregates())


def _build_response_aggregates() -> list[Column]:
    return [
        sum_or_zero("response_count").alias("response_count"),
        F.max("last_seen_at").alias("last_seen_at"),
    ]
