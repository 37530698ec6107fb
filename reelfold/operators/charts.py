"""Parse saved box-office pages into ranked film records.

Each page is parsed and validated within a single row, so these steps need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelfold.functions.numbers import dollar_amount, leading_rank, standalone_year
from reelfold.functions.text import first_matching_label
from reelfold.functions.titles import strip_footnote_marks
from reelfold.schemas import ENRICHMENT_SCHEMAS
from reelfold.sources.html_tables import with_table_rows

# CSS class and caption that identify the chart table, and the zero-based cell index of each field.
CHART_CLASS = "wikitable"
CHART_CAPTION = "Highest-grossing films"
RANK_CELL = 0
TITLE_CELL = 2
GROSS_CELL = 3
YEAR_CELL = 4


def parse_pages(
    pages: DataFrame, css_class: str = CHART_CLASS, caption: str = CHART_CAPTION
) -> DataFrame:
    """Return one row per page with its complete chart rows as `films` and a validation `status`.

    A page is "ok" only if those rows are ranked exactly 1 to n, in any order.
    """
    charts = with_table_rows(pages, css_class, caption)
    rows = coalesce("table_rows", array())
    parsed = charts.withColumns(
        {
            "has_chart": isnotnull("table_rows"),
            "films": F.filter(transform(rows, _parse_film), _is_complete),
            "table_rows": size(rows).cast("bigint"),
        }
    )
    ranks = col("films.rank")
    with_counts = parsed.withColumns(
        {
            "parsed_rows": size(ranks).cast("bigint"),
            "distinct_ranks": size(array_distinct(ranks)).cast("bigint"),
        }
    )
    failure_conditions = {
        "no_table": ~col("has_chart"),
        "no_rows": size(ranks) == 0,
        "bad_ranks": sort_array(ranks) != sequence(lit(1), size(ranks)),
    }
    return with_counts.withColumn(
        "status", first_matching_label(failure_conditions)
    ).drop("has_chart")


def extract_chart_cells(
    pages: DataFrame, css_class: str = CHART_CLASS, caption: str = CHART_CAPTION
) -> DataFrame:
    """Return the `cells` of every chart row on each page, with a one-based `row_no`."""
    charts = with_table_rows(pages.select("page_id", "html"), css_class, caption)
    rows = charts.select("page_id", posexplode("table_rows").alias("row_no", "cells"))
    return rows.withColumn("row_no", col("row_no") + 1)


def page_audit(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "page_id", "status", "table_rows", "parsed_rows", "distinct_ranks"
    )


def get_listed_films(parsed: DataFrame) -> DataFrame:
    """Return the films from all valid pages, with their position on the page as `listed_at`."""
    valid_films = when(col("status") == "ok", col("films"))
    films = parsed.select("*", posexplode(valid_films).alias("listed_at", "film"))
    return films.selectExpr(
        "page_id", "listed_at", "film.*", "source_url", "snapshot_at AS snapshot_at_utc"
    )


def gross_films(parsed: DataFrame) -> DataFrame:
    """Return one row per film on each valid page, with its source URL and snapshot time."""
    return get_listed_films(parsed).select(*ENRICHMENT_SCHEMAS["gross_films"].names)


def _parse_film(cells: Column) -> Column:
    return struct(
        leading_rank(get(cells, RANK_CELL)).alias("rank"),
        strip_footnote_marks(get(cells, TITLE_CELL)).alias("title"),
        dollar_amount(get(cells, GROSS_CELL)).alias("worldwide_gross_usd"),
        standalone_year(get(cells, YEAR_CELL)).alias("release_year"),
    )


def _is_complete(film: Column) -> Column:
    return (
        isnotnull(film["rank"])
        & (film["title"] != "")
        & isnotnull(film["worldwide_gross_usd"])
        & isnotnull(film["release_year"])
    )
