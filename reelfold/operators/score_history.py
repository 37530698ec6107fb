"""External title scores: the latest record per title and an SCD Type 2 change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from reelfold.functions.text import first_matching_label
from reelfold.operators.reshape import max_row_per_key
from reelfold.storage.scratch import materialize

# Ties on snapshot time are broken by the higher vote count, then the higher rating.
_VALUE_COLUMNS = ["num_votes", "average_rating"]


def build_baseline_updates(title_ratings: DataFrame) -> DataFrame:
    """Convert baseline scores to updates, with a null `snapshot_at` so they sort as the oldest."""
    return title_ratings.withColumn("snapshot_at", lit(None).cast("timestamp"))


def newest_scores(updates: DataFrame) -> DataFrame:
    """Return each title's latest row regardless of arrival order. Nulls overwrite older values."""
    latest = max_row_per_key(updates, ["tconst"], ["snapshot_at", *_VALUE_COLUMNS])
    return latest.select("tconst", "average_rating", "num_votes", "snapshot_at")


def with_change_status(scores: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Label each title "inserted", "updated" or "unchanged" relative to `title_ratings`."""
    baseline = title_ratings.select("tconst", struct(*_VALUE_COLUMNS).alias("original"))
    conditions = {
        "inserted": isnull("original"),
        "updated": struct(*_VALUE_COLUMNS) != col("original"),
    }
    joined = scores.join(baseline, "tconst", "left")
    return joined.select(
        *scores.columns, first_matching_label(conditions, "unchanged").alias("outcome")
    )


def build_score_history(
    updates: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history: one row per score version, from `valid_from` until `valid_to`.

    Updates can be heavily skewed by title, so no window spans all of a title's updates. They are
    range-partitioned by title and time into `num_partitions` slices (Spark chooses the default).
    Changes are detected within each slice, then merged using one summary row per title and slice.
    """
    score = F.max(struct(*_VALUE_COLUMNS)).alias("score")
    deduplicated = updates.groupBy("tconst", "snapshot_at").agg(score)
    range_keys = ["tconst", "snapshot_at"]
    partitioned = deduplicated.repartitionByRange(
        *([num_partitions] if num_partitions else []), *range_keys
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))

    slice_window = Window.partitionBy("tconst", "slice").orderBy("snapshot_at")
    versions = (
        sliced.withColumn("previous", lag("score").over(slice_window))
        .filter("previous IS DISTINCT FROM score")
        .withColumns(
            {
                "local_no": row_number().over(slice_window),
                "local_end": lead("snapshot_at").over(slice_window),
            }
        )
    )
    with_boundaries = versions.join(
        _compute_slice_boundaries(versions), ["tconst", "slice"]
    )
    return with_boundaries.filter("local_no > carried_over").selectExpr(
        "tconst",
        "CAST(earlier_versions + local_no - carried_over AS INT) AS version_no",
        "score.average_rating",
        "score.num_votes",
        "snapshot_at AS valid_from",
        "coalesce(local_end, next_start) AS valid_to",
    )


def scores_as_of(history: DataFrame, timestamp) -> DataFrame:
    """Return the versions from `build_score_history` that were valid at `timestamp`."""
    started = col("valid_from") <= timestamp
    ended = col("valid_to") <= timestamp
    return history.filter(started & ~ended.eqNullSafe(True))


def _compute_slice_boundaries(versions: DataFrame) -> DataFrame:
    """Compute, per title and slice, whether its first version continues the previous slice
    (1 or 0), the number of earlier versions, and the start time of the next version after it.
    """
    summaries = versions.groupBy("tconst", "slice").agg(
        count("*").alias("versions"),
        F.min(struct("snapshot_at", "local_end", "score")).alias("opening"),
        max_by("score", "snapshot_at").alias("closing_score"),
    )
    title_window = Window.partitionBy("tconst").orderBy("slice")
    is_continuation = (
        lag("closing_score").over(title_window).eqNullSafe(col("opening.score"))
    )
    new_version_count = expr("versions - carried_over")
    first_change_at = expr(
        "IF(carried_over = 1, opening.local_end, opening.snapshot_at)"
    )
    return summaries.withColumn("carried_over", is_continuation.cast("int")).select(
        "tconst",
        "slice",
        "carried_over",
        (F.sum(new_version_count).over(title_window) - new_version_count).alias(
            "earlier_versions"
        ),
        F.min(first_change_at)
        .over(title_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_start"),
    )
