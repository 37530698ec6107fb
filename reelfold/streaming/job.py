"""Base class for checkpointed streaming jobs that ingest a landing directory into a table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelfold.schemas import RAW_SCHEMAS

# Source name under which a stream's batch IDs are recorded in its target tables.
STREAM = "stream"


class StreamJob(ABC):
    """Merges micro-batches of the raw table `source` into tables under `root`.

    State is kept in those tables rather than Spark's state store. Arbitrarily late rows are
    accepted, so no watermark could evict it, and tables can be queried between batches. Spark may
    replay the last batch after a restart, so `apply` must be idempotent.
    """

    source: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""

    def start(
        self, landing_dir: str, max_files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start streaming Parquet files from `landing_dir`, resuming from the checkpoint.

        `trigger` is forwarded to Spark, e.g. `availableNow=True` or `processingTime="1 minute"`.
        """
        reader = self.spark.readStream.schema(RAW_SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = reader.parquet(landing_dir).writeStream.foreachBatch(self.apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.root}/progress")
