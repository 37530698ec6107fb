"""Definitions of the six dashboard pages, with each panel's measures and grouping columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, to_json

from reelfold.errors import MissingInput
from reelfold.operators import measures
from reelfold.operators.measures import MEASURES, NEVER_NOMINATED_MEAN
from reelfold.operators.ordering import with_count_rank
from reelfold.operators.reshape import union_all
from reelfold.session import run_concurrently
from reelfold.sinks.parquet import replace_parquet


@dataclass(frozen=True)
class Panel:
    """A card, chart or table showing the measures of `view`, grouped by the `by` columns.

    `only` selects a subset of the view's measures. Groups are sorted by key, or in descending
    order of the `ranked_by` measure. `top` limits the result to that many ranks, including ties.
    """

    view: str
    by: Sequence[str] = ()
    only: Sequence[str] = ()
    ranked_by: str | None = None
    top: int | None = None

    @property
    def measures(self) -> list[str]:
        return list(self.only or MEASURES[self.view])


_AWARD_MEASURES = ["win_count", "nomination_count", "imdb_mean"]
_BOX_OFFICE_MEASURES = ["total_gross_usd", "movielens_mean", "imdb_mean"]

PAGES = {
    "overview": {
        "totals": Panel("catalog_overview"),
        "by_release_year": Panel("release_year_metrics", by=["release_year"]),
    },
    "movies": {
        "totals": Panel("movies_view", only=["movie_count"]),
        "by_title": Panel("movies_view", by=["title"], ranked_by="movielens_mean"),
        "by_title_and_year": Panel(
            "movies_view", by=["title", "release_year"], ranked_by="movielens_mean"
        ),
    },
    "genres": {
        "by_genre": Panel("genres_view", by=["genre"], ranked_by="rating_count"),
        "by_mean": Panel(
            "genres_view", by=["genre"], ranked_by="movielens_average_rating"
        ),
    },
    "box_office": {
        "totals": Panel("box_office_matches"),
        "by_title": Panel(
            "box_office_matches", ["web_title"], _BOX_OFFICE_MEASURES, "total_gross_usd"
        ),
        "charts": Panel(
            "box_office_matches",
            ["page_id", "rank", "web_title", "release_year"],
            _BOX_OFFICE_MEASURES,
        ),
    },
    "countries": {
        "coverage": Panel("movie_entities"),
        "totals": Panel("movie_countries", only=["coproduction_count"]),
        "by_country": Panel("movie_countries", by=["country"], ranked_by="movie_count"),
        "leaders": Panel(
            "movie_countries", ["country"], ["movie_count"], "movie_count", top=15
        ),
    },
    "awards": {
        "totals": Panel("award_films"),
        "passed_over": Panel("award_films", only=[NEVER_NOMINATED_MEAN]),
        "by_film": Panel("award_films", ["film_title"], _AWARD_MEASURES, "win_count"),
        "by_ceremony": Panel(
            "award_films", ["film_title", "ceremony_year"], _AWARD_MEASURES, "win_count"
        ),
    },
}

_VALUE_COLUMNS = {
    "bigint": "whole_value",
    "double": "value",
    "timestamp_ntz": "time_value",
}

# The views whose pages have a release year slicer.
SLICED_VIEWS = ("release_year_metrics", "movies_view", "genres_view")


class Dashboard:
    """Evaluates measures over the eight views that the dashboard uses."""

    def __init__(self, views: Mapping[str, DataFrame]):
        missing = [name for name in MEASURES if name not in views]
        if missing:
            raise MissingInput("the dashboard needs the views: " + ", ".join(missing))
        self.views = {name: views[name] for name in MEASURES}

    def imported(self, folder: str) -> "Dashboard":
        """Return a dashboard with its views materialized in `folder`, so each is computed once."""
        spark = self.views["movies_view"].sparkSession
        writes = (
            partial(replace_parquet, df, f"{folder}/{name}")
            for name, df in self.views.items()
        )
        return Dashboard(dict(zip(self.views, run_concurrently(spark, *writes))))

    def evaluate(
        self,
        view: str,
        by: Sequence[str] = (),
        where: Column | str | None = None,
        measure_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter `view` by `where` and compute the given measures (all by default) per group."""
        df = self.views[view] if where is None else self.views[view].filter(where)
        if measure_names is None:
            measure_names = [
                *MEASURES[view],
                *([NEVER_NOMINATED_MEAN] if view == "award_films" else []),
            ]
        return self._measure(df, view, by, measure_names)

    def panel(
        self,
        panel: Panel,
        year_range: tuple[int, int] | None = None,
        min_support: int = measures.MIN_SUPPORT,
    ) -> DataFrame:
        """Return a panel in display order, applying the year slicer and minimum movie support."""
        ranking = [desc(panel.ranked_by)] if panel.ranked_by else []
        values = self._panel_values(panel, year_range, min_support)
        return values.orderBy(*ranking, *panel.by) if panel.by else values

    def all_values(
        self,
        year_range: tuple[int, int] | None = None,
        min_support: int = measures.MIN_SUPPORT,
    ) -> DataFrame:
        """Return all dashboard values in long format, keyed by `page`, `panel`, `item`, `measure`.

        `item` is a JSON object of the group's keys. A count or dollar total is in `whole_value`,
        any other number in `value`, and a snapshot time in `time_value`.
        """
        return union_all(
            _unpivot_panel(
                page, name, panel, self._panel_values(panel, year_range, min_support)
            )
            for page, panels in PAGES.items()
            for name, panel in panels.items()
        )

    def _panel_values(
        self, panel: Panel, year_range: tuple[int, int] | None, min_support: int
    ) -> DataFrame:
        df = self.views[panel.view]
        if year_range and panel.view in SLICED_VIEWS:
            df = measures.filter_by_release_year(df, *year_range)
        if panel.view == "movies_view":
            df = measures.filter_by_min_support(df, min_support, min_support)
        values = self._measure(df, panel.view, panel.by, panel.measures)
        if panel.top is None:
            return values
        ranked = with_count_rank(values, panel.ranked_by, "standing")
        return ranked.filter(col("standing") <= panel.top).drop("standing")

    def _measure(
        self, df: DataFrame, view: str, by: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        if NEVER_NOMINATED_MEAN not in measure_names:
            return measures.evaluate(df, view, by, measure_names)
        never_nominated = measures.compute_never_nominated_mean(
            df, self.views["movies_view"], by
        )
        other_measures = [
            name for name in measure_names if name != NEVER_NOMINATED_MEAN
        ]
        if not other_measures:
            return never_nominated
        combined = union_all(
            [measures.evaluate(df, view, by, other_measures), never_nominated]
        )
        return combined.groupBy(*by).agg(
            *(F.max(name).alias(name) for name in measure_names)
        )


def _unpivot_panel(
    page: str, panel_name: str, panel: Panel, values: DataFrame
) -> DataFrame:
    def build_measure_struct(name: str) -> Column:
        target_column = _VALUE_COLUMNS[dict(values.dtypes)[name]]
        value_fields = (
            (col(name) if column == target_column else lit(None).cast(dtype)).alias(
                column
            )
            for dtype, column in _VALUE_COLUMNS.items()
        )
        return struct(lit(name).alias("measure"), *value_fields)

    return values.select(
        lit(page).alias("page"),
        lit(panel_name).alias("panel"),
        to_json(struct(*panel.by), {"ignoreNullFields": "false"}).alias("item"),
        inline(array(*map(build_measure_struct, panel.measures))),
    )
