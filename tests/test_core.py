"""Test core table and title matching rules on datasets small enough to verify by hand."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from reelfold.errors import CheckFailed
from reelfold.operators import quality
from reelfold.operators.enrichment_reports import filter_to_top_countries
from reelfold.operators.ratings import fact_ratings
from reelfold.operators.score_reports import compute_ten_point_trend
from reelfold.plans import transform
from reelfold.plans.mart import Mart
from reelfold.queries import core, enrichment
from reelfold.schemas import CORE_SCHEMAS, PUBLISHED_SCHEMAS
from reelfold.session import settings
from reelfold.sinks.parquet import read_tables
from reelfold.sources.delimited import build_header_line, read_source_file
from tests.support import assert_same_rows, get_final_plan, make_df, rows, write_raw


def test_operator_outputs_match_declared_schemas(spark, clean_dir):
    mart = Mart(spark, clean_dir)
    for name, schema in PUBLISHED_SCHEMAS.items():
        assert getattr(mart, name).dtypes == [
            (f.name, f.dataType.simpleString()) for f in schema
        ]


def test_fact_ratings_rerun_drops_stale_year_partitions(spark, clean_dir, tmp_path):
    def list_partitions():
        return sorted(
            path.name for path in Path(output_dir, "fact_ratings").glob("rating_year=*")
        )

    output_dir = str(tmp_path / "out")
    core.fact_ratings(spark, clean_dir, output_dir)
    assert list_partitions() == [
        "rating_year=1999",
        "rating_year=2000",
        "rating_year=2020",
    ]
    single_year_dir = write_raw(tmp_path / "raw", ratings=[(1, 1, 3.3, 946684800)] * 2)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert rows(
            core.fact_ratings(spark, single_year_dir, output_dir), "rating_year"
        ) == [(2000,), (2000,)]
    assert list_partitions() == ["rating_year=2000"]


def test_dim_movies_keeps_smallest_duplicate_and_prefers_imdb_year(spark, awkward_dir):
    dim_movies_df = Mart(spark, awkward_dir).dim_movies.filter(
        "movie_id IN (1, 2, 3, 5, 12)"
    )
    assert rows(
        dim_movies_df, "movie_id", "title", "tconst", "release_year", "runtime_minutes"
    ) == [
        (1, "Tide (1999)", "tt0000042", 1999, 90),
        (2, "Ember Road (2005)", "tt12345678", 2005, None),
        (3, "Twin Peak (2001)", None, 2001, None),
        (5, None, "tt000045 ", None, None),
        (12, "Ember Road (2005)", "tt0000052", 2006, -1),
    ]


def test_unrated_movie_has_null_metrics_and_single_rating_has_null_stddev(
    spark, clean_dir
):
    metrics = rows(Mart(spark, clean_dir).movie_metrics)
    assert [row[-3:] for row in metrics] == [
        (2, 4.0, 2**0.5),
        (1, 4.0, None),
        (None, None, None),
    ]


def test_trend_applies_minimum_count_per_source(spark):
    yearly_df = make_df(
        spark,
        "release_year int, movielens_rating_count long, movielens_average_rating double, "
        "imdb_vote_count long, imdb_weighted_average_rating double",
        [(1, 1000, 4.0, 999, 7.0), (2, 999, 4.0, 1000, 7.0)],
    )
    assert rows(compute_ten_point_trend(yearly_df)) == [
        (1, 1000, 999, 8.0, None),
        (2, 999, 1000, None, 7.0),
    ]


def test_ambiguous_and_early_award_films_stay_unmatched(spark, awkward_dir):
    movie_id_by_title = dict(
        rows(enrichment.award_films(spark, awkward_dir), "film_title", "movie_id")
    )
    assert movie_id_by_title["Tide"] == movie_id_by_title["TIDE"] == 1
    assert movie_id_by_title['He said "hi", \\ ok'] == 9
    assert (
        movie_id_by_title["Twin Peak"] is None
        and movie_id_by_title["Old Glory"] is None
    )


def test_country_lists_are_concatenated_verbatim_but_split_for_counting(
    spark, awkward_dir
):
    entity = (
        enrichment.movie_entities(spark, awkward_dir).filter("movie_id = 1").first()
    )
    assert entity.wikidata_id == "Q10; Q9"
    assert entity.country_of_origin == " Östmark ;Zed; Norland; Norland"
    countries_df = enrichment.movie_countries(spark, awkward_dir).filter("movie_id = 1")
    assert rows(countries_df, "country", "movie_country_count") == [
        ("Norland", 3),
        ("Zed", 3),
        ("Östmark", 3),
    ]


def test_top_countries_include_ties_at_cutoff(spark):
    movie_countries_df = make_df(
        spark, "movie_id long, country string", enumerate("AAABBCCD")
    )
    top_df = (
        filter_to_top_countries(movie_countries_df, count=2)
        .select("country", "movie_rank")
        .distinct()
    )
    assert rows(top_df) == [("A", 1), ("B", 2), ("C", 2)]


def test_sampled_check_detects_stale_aggregates(spark, clean_dir):
    mart = Mart(spark, clean_dir)
    ratings_df = mart.raw("ratings")
    quality.assert_checks_passed(
        quality.check_sampled_aggregates(mart.movie_metrics, ratings_df), "sample"
    )
    modified_df = ratings_df.filter("movie_id = 1").withColumn(
        "rating", col("rating") - 1e-6
    )
    checks_df = quality.check_sampled_aggregates(mart.movie_metrics, modified_df)
    assert rows(checks_df, "movie_id", "source_count", "passed") == [
        (1, 2, False),
        (2, 0, False),
    ]
    with pytest.raises(CheckFailed, match="sample failed"):
        quality.assert_checks_passed(checks_df, "sample")


def test_null_in_required_column_fails_key_check(spark):
    df = make_df(spark, "id int, name string", [(1, "a"), (2, None)])
    assert rows(quality.check_keys(df, ["id"])) == [(2, 0, 0, 0, True)]
    assert rows(quality.check_keys(df, ["id"], ["name"])) == [(2, 1, 0, 0, False)]


@pytest.mark.parametrize("in_time_order", [True, False])
def test_raw_ratings_are_counted_when_all_are_invalid(spark, tmp_path, in_time_order):
    data_dir = write_raw(
        tmp_path / "raw", ratings=[(1, 1, 7.5, 9), (None, None, None, None)]
    )
    raw_tables = transform.read_core_inputs(spark, data_dir)
    report_df = transform.transform(
        raw_tables, str(tmp_path / "out"), data_dir, in_time_order
    )
    assert rows(report_df) == [(2, 0, 2, 0, 0, 0, 0)]


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each core table, keyed by table name."""
    written_dfs = {}
    original_write = transform.write_table

    def write_spy(df, output_dir, name):
        written_dfs[name] = df
        return original_write(df, output_dir, name)

    monkeypatch.setattr(transform, "write_table", write_spy)
    return written_dfs


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("names", [["dim_movies"], list(CORE_SCHEMAS)])
def test_reused_tables_are_copied_without_recomputation(
    spark, awkward_dir, tmp_path, written, names, empty
):
    raw_tables = transform.read_core_inputs(
        spark, write_raw(tmp_path / "raw") if empty else awkward_dir
    )
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    original_tables = transform.write_core_tables(raw_tables, first_dir)
    transform.write_core_tables(
        raw_tables, second_dir, reuse=read_tables(spark, first_dir, names)
    )
    for name, df in read_tables(spark, second_dir, CORE_SCHEMAS).items():
        assert_same_rows(df, rows(original_tables[name]))
    for name in names:
        assert all(first_dir in path for path in written[name].inputFiles())
        assert "Exchange" not in get_final_plan(written[name])


def inputs_with_rating_lines(
    spark, data_dir: str, csv_dir: Path, lines: list[str]
) -> dict:
    (csv_dir / "ratings.csv").write_text(
        "\n".join([build_header_line("ratings"), *lines])
    )
    ratings_df = read_source_file(spark, str(csv_dir / "ratings.csv"), "ratings")
    return {**transform.read_core_inputs(spark, data_dir), "ratings": ratings_df}


def test_report_does_not_rescan_ratings_file_or_fact_table(
    spark, clean_dir, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    report_input_files = []
    original_write = transform.write_dated_report

    def write_spy(counts_df, path, **labels):
        report_input_files.extend(counts_df.inputFiles())
        return original_write(counts_df, path, **labels)

    monkeypatch.setattr(transform, "write_dated_report", write_spy)
    raw_tables = inputs_with_rating_lines(
        spark, clean_dir, tmp_path, ["1,1,4.0,9", "1,2,7.5,9"]
    )
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    raw_tables["ratings"] = raw_tables["ratings"].filter(count_row_udf())
    assert transform.transform(raw_tables, str(tmp_path / "out"), "files").first()[
        :3
    ] == (2, 1, 1)
    assert rows_read.value == 2
    assert report_input_files and not any(
        "fact_ratings" in path for path in report_input_files
    )


# Synthetic CSV lines with missing, malformed and out-of-range fields.
INVALID_LINES = [
    ",,,",
    r"\N,\N,\N,\N",
    "x,1,4.0,9",
    "1,1",
    '"1,1,4.0,9',
    "# note",
    "1,1,NaN,9",
]
INVALID_LINES += ["1,1,4.0,0", f"1,1,4.0,{-(2**63)}"]
VALID_LINES = [
    "1,1,4.0,9",
    "1,1,4.0,9",
    "2,99,0.5,946684800,extra",
    f"3,1,5.0,{2**63 - 1}",
]


@pytest.mark.parametrize(
    "lines, expected",
    [
        ([], (0, 0, 0)),
        (INVALID_LINES, (9, 0, 9)),
        ([*INVALID_LINES, "", " ", *VALID_LINES], (13, 4, 9)),
    ],
)
def test_report_counts_match_parsed_rows_for_malformed_csv(
    spark, clean_dir, tmp_path, lines, expected
):
    raw_tables = inputs_with_rating_lines(spark, clean_dir, tmp_path, lines)
    output_dir = str(tmp_path / "out")
    assert transform.transform(raw_tables, output_dir, "files").first()[:3] == expected
    fact_df = read_tables(spark, output_dir, CORE_SCHEMAS)["fact_ratings"]
    assert (raw_tables["ratings"].count(), fact_df.count()) == expected[:2]
    assert_same_rows(fact_df, rows(fact_ratings(raw_tables["ratings"])))


def test_ratings_are_counted_after_shuffle_to_avoid_double_counting(
    spark, clean_dir, tmp_path, written
):
    raw_tables = inputs_with_rating_lines(spark, clean_dir, tmp_path, VALID_LINES)
    transform.transform(raw_tables, str(tmp_path / "out"), "files")
    write_stage, scan_stage = get_final_plan(written["fact_ratings"]).split("Exchange")
    assert "CollectMetrics" in write_stage and "CollectMetrics" not in scan_stage
