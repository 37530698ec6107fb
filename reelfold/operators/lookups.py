"""Split the catalog's title ids into request batches for the lookup service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    stack,
    substring,
    when,
    zeroifnull,
)

from reelfold.functions.numbers import sum_or_zero
from reelfold.functions.text import first_matching_label
from reelfold.functions.titles import TITLE_ID_PATTERN, all_match
from reelfold.operators.ordering import with_row_number
from reelfold.operators.reshape import union_all

# Maximum ids per request, and the response file name format: batch index, then a digest of its ids.
MAX_BATCH_SIZE = 200
RESPONSE_NAME_TEMPLATE = "wikidata_%03d_%s.json"
DIGEST_LENGTH = 12


def validate_batch_size(batch_size: int) -> None:
    if not 1 <= batch_size <= MAX_BATCH_SIZE:
        raise ValueError(f"a batch holds 1 to {MAX_BATCH_SIZE} ids, not {batch_size}")


def get_lookup_ids(movies: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each movie's non-null `tconst`. For trial runs, `limit` keeps the smallest ids."""
    if limit is not None and limit < 1:
        raise ValueError(f"a limit must be positive, not {limit}")
    ids = movies.filter("tconst IS NOT NULL").select("tconst", "movie_id")
    return ids if limit is None else ids.orderBy("tconst", "movie_id").limit(limit)


def build_lookup_batches(ids: DataFrame, batch_size: int = MAX_BATCH_SIZE) -> DataFrame:
    """Batch ids in lexicographic order, returning `batch_index`, `requested_ids` and `file_name`."""
    validate_batch_size(batch_size)
    numbered = with_row_number(ids, ["tconst", "movie_id"], "position")
    batches = numbered.groupBy(
        expr(f"(position - 1) div {batch_size}").alias("batch_index")
    ).agg(sort_array(collect_list("tconst")).alias("requested_ids"))
    digest = substring(sha2(array_join("requested_ids", "\n"), 256), 1, DIGEST_LENGTH)
    return batches.withColumn(
        "file_name", format_string(RESPONSE_NAME_TEMPLATE, "batch_index", digest)
    )


def with_fetch_status(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `status`: "stored" if a response exists, "invalid" for malformed ids, else "pending"."""
    stored_responses = responses.select("file_name", lit(True).alias("is_stored"))
    status_conditions = {
        "stored": col("is_stored"),
        "invalid": ~all_match("requested_ids", TITLE_ID_PATTERN),
    }
    joined = batches.join(stored_responses, "file_name", "left")
    return joined.select(
        *batches.columns,
        first_matching_label(status_conditions, "pending").alias("status"),
    )


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's id count, first and last id, file name and `status`."""
    return batches.select(
        "batch_index",
        size("requested_ids").alias("id_count"),
        array_min("requested_ids").alias("first_id"),
        array_max("requested_ids").alias("last_id"),
        "file_name",
        "status",
    )


def check_lookup_completeness(
    ids: DataFrame, parsed: DataFrame, batch_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Return a single-row summary of lookup progress for `ids`, given the `parsed` responses.

    Responses are matched to batches by exact file name. `passed` is true if every batch has an
    accepted response and at least one title was found overall.
    """
    batches = with_fetch_status(build_lookup_batches(ids, batch_size), parsed)
    accepted_responses = parsed.filter("status = 'ok'").selectExpr(
        "file_name", "bindings.imdb_id AS found"
    )
    batch_bindings = batches.join(accepted_responses, "file_name", "left").selectExpr(
        "IF(found IS NULL, status, 'accepted') AS status",
        "size(requested_ids) AS id_count",
        "posexplode_outer(found) AS (place, imdb_id)",
    )
    # A batch has one row per binding, so count only its first row.
    status = when(zeroifnull("place") == 0, col("status"))
    counts = batch_bindings.agg(
        lit(batch_size).alias("batch_size"),
        count(status).alias("planned_batches"),
        count_if(status == "accepted").alias("accepted_batches"),
        count_if(status == "stored").alias("refused_batches"),
        count_if(status == "invalid").alias("invalid_batches"),
        count_if(status == "pending").alias("pending_batches"),
        sum_or_zero(when(status != "accepted", col("id_count"))).alias(
            "outstanding_ids"
        ),
        count_distinct("imdb_id").alias("matched_ids"),
    )
    passed = expr("accepted_batches = planned_batches AND matched_ids > 0")
    return counts.withColumn("passed", passed)


def find_unresolved_ids(ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return ids from `get_lookup_ids` with no item in any accepted response, and the `reason`.

    "not_found" ids were requested but are unknown to the service. "refused_response" and
    "never_requested" ids can be retried, while a "malformed_id" needs a corrected link.
    """
    is_accepted = col("status") == "ok"
    request_outcome = when(is_accepted, "answered").otherwise("refused")
    found_ids = when(is_accepted, col("bindings.imdb_id"))
    ids_by_event = parsed.select(
        stack(lit(2), request_outcome, "requested_ids", lit("found"), found_ids)
    )
    events = union_all(
        [
            ids.selectExpr("tconst", "'listed' AS event"),
            ids_by_event.toDF("event", "ids").select(
                explode("ids").alias("tconst"), "event"
            ),
        ]
    )
    event_types = ("listed", "answered", "refused", "found")
    count_exprs = (
        count_if(col("event") == event_type).alias(event_type)
        for event_type in event_types
    )
    event_counts = events.groupBy("tconst").agg(*count_exprs)
    reasons = {
        "malformed_id": ~col("tconst").rlike(TITLE_ID_PATTERN),
        "not_found": col("answered") > 0,
        "refused_response": col("refused") > 0,
    }
    return event_counts.filter("listed > 0 AND found = 0").select(
        "tconst",
        first_matching_label(reasons, "never_requested").alias("reason"),
        col("listed").alias("movie_count"),
    )
