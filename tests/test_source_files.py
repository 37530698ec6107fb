"""Tests for reading delimited source files. All titles are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import transform

from reelfold.session import settings
from reelfold.sources import delimited
from tests.support import make_df, rows


def read_movies(spark, directory, text: str, split_bytes: int) -> list[tuple]:
    (directory / "movies.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return rows(
            delimited.read_source_file(spark, str(directory / "movies.csv"), "movies")
        )


@pytest.mark.parametrize("split_bytes", [10**6, 16])
@pytest.mark.parametrize("first, rest", [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_mixed_line_endings(spark, tmp_path, first, rest, split_bytes):
    text = f'id,title,genres{first}1,Tide,Drama{rest}{rest}2,"Ash, The",Drama{first}3,Ember,War'
    expected = [(1, "Tide", "Drama"), (2, "Ash, The", "Drama"), (3, "Ember", "War")]
    assert read_movies(spark, tmp_path, text, split_bytes) == expected


@pytest.mark.parametrize("split_bytes", [10**6, 16])
def test_reads_multiline_titles_and_preserves_rows_after_unclosed_quote(
    spark, tmp_path, split_bytes
):
    lines = [
        "movieId,title,genres",
        '1,"Tide',
        "",
        '2,""x""",Drama',
        '3,"Open,Drama',
        "4,Ash,War",
    ]
    lines += [
        '5,"Open too',
        '6,12" single,War',
        "7,Short",
        '8,"Last\r',
        'lines",War',
        '9,"A, B",',
    ]
    assert read_movies(spark, tmp_path, "\n".join(lines), split_bytes) == [
        (1, 'Tide\n\n2,"x"', "Drama"),
        (3, "Open,Drama", None),
        (4, "Ash", "War"),
        (5, "Open too", None),
        (6, '12" single', "War"),
        (7, "Short", None),
        (8, "Last\nlines", "War"),
        (9, "A, B", None),
    ]


def test_read_titles_by_id_matches_filtered_full_read(spark, tmp_path):
    lines = [
        delimited.build_header_line("title_basics"),
        'tt1\tmovie\t"open\t\\N\t\t1999',
        "",
        "tt2\tx",
    ]
    lines += ["tt3", "tt3" + "\ta" * 12, "tt11\tmovie"]
    path = tmp_path / "titles.tsv.gz"
    path.write_bytes(gzip.compress("\r\n".join(lines).encode()))
    title_ids_df = make_df(
        spark, "tconst string", [("tt1",), ("tt1",), ("tt3",), (None,)]
    )
    all_titles_df = delimited.read_source_file(spark, str(path), "title_basics")
    actual = rows(delimited.read_titles_by_id(spark, str(path), title_ids_df))
    assert len(actual) == 3 and actual == rows(
        all_titles_df.filter("tconst IN ('tt1', 'tt3')")
    )


def test_csv_splitting_matches_stdlib_reader_on_random_text(spark):
    rng = random.Random(9)
    fragments = [
        *'""",,,\n ab\\\t#é\x00\x85',
        *map(chr, (0x2028, 0xFEFF, 0xFFFF)),
        '""',
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    fields = transform(delimited.split_records("text"), delimited.split_fields)
    actual_df = make_df(spark, "number int, text string", enumerate(texts)).select(
        "number", fields
    )
    expected = [
        list(filter(None, csv.reader(io.StringIO(text, newline="")))) for text in texts
    ]
    assert rows(actual_df) == list(enumerate(expected))


def test_filtering_on_multiple_fields_parses_each_line_once(spark, capsys):
    lines_df = make_df(spark, "line string", [("1,2,3.5,4",), ("1,,x",)]).repartition(2)
    filtered_df = delimited.parse_lines(lines_df, "ratings").filter(
        "movie_id > 0 AND rating > 0"
    )
    filtered_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert rows(filtered_df) == [(1, 2, 3.5, 4)]
