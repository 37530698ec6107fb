"""Tests for page, award file and lookup response snapshots. All malformed input is synthetic."""

import csv
import hashlib
import io
import random

import pytest

from reelfold.operators import awards, charts, entities, lookups
from reelfold.queries import snapshots
from reelfold.sources.html_tables import with_table_rows
from tests import page_model
from tests.samples import make_award_file, binding, chart, page, make_response
from tests.support import make_timestamp, make_df, rows, write_raw

TABLE_START_HTML = '<table class="wikitable"><caption>Highest-grossing films</caption>'


def make_pages_df(spark, *html_pages):
    return make_df(
        spark,
        "gross_pages",
        [page(page_id, html) for page_id, html in enumerate(html_pages)],
    )


def test_extracts_cell_text(spark):
    cases = {
        "<TR><TD> a <b>b</b>c<!-- x -->d </TD><th></th></TR>": [["a b c d", ""]],
        "<tr><td>1 < 2 &amp;&nbsp;3&#160;</td></tr>": [["1 < 2 &\xa03"]],
        "<tr><td>a<script>'<td>b</td>'</script></td></tr>": [["a"]],
        "<tr><td>a<table><tr><td>b</td><td>c</td></tr></table></td></tr><tr></tr>": [
            ["a b c"],
            ["b", "c"],
            [],
        ],
        "<tr><td>a<td>b<tr><td>c": [["a", "b"], ["c"]],
    }
    actual = rows(
        charts.extract_chart_cells(
            make_pages_df(spark, *(f"{TABLE_START_HTML}{c}</table>" for c in cases))
        )
    )
    assert actual == [
        (page_id, row_no, cells)
        for page_id, table in enumerate(cases.values())
        for row_no, cells in enumerate(table, 1)
    ]


def test_html_parsing_matches_stdlib_parser_on_random_markup(spark):
    rng = random.Random(1)
    inline_fragments = [
        *(
            "Top",
            "a b",
            " \n",
            "&amp;",
            "&#x2020;",
            "&nbsp",
            "&eacute;",
            "&unknown;",
            "1 < 2 > 0",
        ),
        *("<b>", "</B>", "<br/>", "<track>", "<thead>", "<td-like>", "<?note <td ?>"),
        *("""<a title="<td>" href='x>y'>""", "<i data=it's>", '<p title="<!--">'),
        *(
            "<!-- </td><tr> -->",
            "<script>'</td><!--'</script>",
            "<STYLE a='b'>td>a{}</style >",
        ),
    ]
    table_attrs = [
        'class="x chart"',
        "CLASS = 'chart'",
        "class=chart",
        'class="charts"',
        "id=chart",
    ]
    table_attrs += [
        'data-class="chart"',
        """title="class='chart'" """,
        'title=">" class="ch&#97;rt"',
    ]

    def make_element(tag, inner_html, attributes=""):
        return f"<{rng.choice([tag, tag.upper()])} {attributes}>{inner_html}</{tag}\n>"

    def make_siblings(make_node, depth):
        return "".join(make_node(depth) for _ in range(rng.randrange(5)))

    def make_fragment(depth):
        return (
            make_table(depth - 1)
            if rng.random() < depth / 20
            else rng.choice(inline_fragments)
        )

    def make_cell(depth):
        return make_element(
            rng.choice(["td", "th"]), make_siblings(make_fragment, depth)
        )

    def make_row(depth):
        return make_element("tr", make_siblings(make_cell, depth))

    def make_table(depth):
        caption = make_element(
            "caption", rng.choice(["Top", "top"]) + make_siblings(make_fragment, 0)
        )
        return make_element(
            "table", caption + make_siblings(make_row, depth), rng.choice(table_attrs)
        )

    html_pages = [
        make_siblings(make_fragment, 0)
        + make_table(2)
        + make_siblings(make_fragment, 0)
        + make_table(2)
        for _ in range(500)
    ]
    actual_df = with_table_rows(make_pages_df(spark, *html_pages), "chart", "Top")
    expected = [page_model.table_rows(html, "chart", "Top") for html in html_pages]
    assert rows(actual_df, "page_id", "table_rows") == list(enumerate(expected))


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<a b="', "<!--", "<script>", "<!", "</"]
)
def test_parses_unterminated_markup_in_one_pass(spark, unfinished):
    html = f"{TABLE_START_HTML}<tr><td>a{unfinished * 200_000}"
    assert rows(charts.extract_chart_cells(make_pages_df(spark, html)), "cells") == [
        (["a"],)
    ]


def test_selects_first_table_matching_class_and_caption(spark):
    wrong_row = (1, "Wrong", "$1", 2000)
    html = "".join(
        [
            chart(wrong_row, css_class="Wikitable"),
            chart(wrong_row, caption="highest-grossing films"),
            chart(
                (1, "Right", "$1", 2000),
                caption="<b>Highest-grossing</b>\nfilms of all",
            ),
            chart(wrong_row),
        ]
    )
    films_df = charts.gross_films(charts.parse_pages(make_pages_df(spark, html)))
    assert rows(films_df, "title") == [("Right",)]


def test_page_validation_requires_ranks_one_to_n(spark):
    rankings = [(2, 1, 3), (1, 3), (1, 1, 3), (0, 1), ()]
    html_pages = [
        chart(*[(rank, "Tide", "$1", 2000) for rank in ranks]) for ranks in rankings
    ]
    parsed_df = charts.parse_pages(
        make_pages_df(spark, *html_pages, "<h1>Try later</h1>")
    )
    assert rows(charts.page_audit(parsed_df)) == [
        (0, "ok", 4, 3, 3),
        (1, "bad_ranks", 3, 2, 2),
        (2, "bad_ranks", 4, 3, 2),
        (3, "bad_ranks", 3, 2, 2),
        (4, "no_rows", 1, 0, 0),
        (5, "no_table", 0, 0, 0),
    ]
    assert rows(charts.gross_films(parsed_df), "page_id", "rank") == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]


def test_award_file_status_reports_first_failed_check(spark):
    valid_row = b"1,2000,Picture,Tide,Ann,1\n"
    cases = [
        (
            "ok",
            make_award_file(
                1, valid_row, header=b'\n"id",year,category,film,nominee,"won"\r\n'
            ),
        ),
        ("bad_checksum", make_award_file(2, b"x\n", pinned="0" * 64)),
        (
            "bad_header",
            make_award_file(
                3, valid_row, header=b"id,year,category,film,nominee,won,\n"
            ),
        ),
        ("bad_header", make_award_file(4, b"", header=b"")),
        ("bad_value", make_award_file(5, b"1.0,2000,Picture,Tide,Ann,1\n")),
        ("bad_value", make_award_file(6, b"1,2025,Picture,Tide,Ann,1\n")),
        ("bad_value", make_award_file(7, b"1,2000,\xc2\xa0,Tide,Ann,1\n")),
        ("bad_value", make_award_file(8, b"1,2000,Picture,Tide,Ann,1 \n")),
        ("bad_value", make_award_file(9, valid_row + b" \n")),
        ("too_few_rows", make_award_file(10, valid_row * 2, min_rows=3)),
        ("duplicate_id", make_award_file(11, valid_row + b" +" + valid_row)),
    ]
    parsed_df = awards.parse_files(
        make_df(spark, "award_files", [file for _, file in cases])
    )
    assert rows(parsed_df, "file_id", "status") == [
        (file[0], status) for status, file in cases
    ]
    assert rows(awards.award_records(parsed_df), "file_id") == [(1,)]


def test_award_titles_round_trip_through_csv_quoting(spark):
    rng = random.Random(2)
    fragments = ['"', ",", "\n", "\r\n", "\\", "\\N", " ", "é", "#", "''"]
    titles = [
        f"<{''.join(rng.choices(fragments, k=rng.randrange(6)))}>" for _ in range(400)
    ]
    titles += ['"', '""', '"a" b', "\\", "\\N", "x" * 100_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (n, 2000, "Picture", title, "", 0) for n, title in enumerate(titles)
    )
    files_df = make_df(
        spark, "award_files", [make_award_file(1, buffer.getvalue().encode())]
    )
    parsed_df = awards.parse_files(files_df)
    assert rows(awards.award_records(parsed_df), "award_id", "film_title") == list(
        enumerate(titles)
    )


def test_response_status_reports_first_failed_check(spark):
    title_id = "tt0000001"
    empty_body = '{"results": {"bindings": []}}'
    cases = [
        ("ok", 0, [title_id, title_id], f" {empty_body}\n"),
        ("bad_request", 0, [], empty_body),
        ("bad_request", 1, [title_id + "\n"], [binding(title_id, "Q1")]),
        ("unreadable", 0, [title_id], empty_body[:-1]),
        ("unreadable", 0, [title_id], empty_body + "}"),
        ("unreadable", 0, [title_id], empty_body + ', "more": 1'),
        ("unreadable", 0, [title_id], f"{empty_body}, {empty_body}"),
        ("unreadable", 0, [title_id], f"[{empty_body}]"),
        ("unreadable", 0, [title_id], empty_body.replace('"', "'")),
        ("unreadable", 0, [title_id], '{"results": {"bindings": {}}}'),
        ("unreadable", 0, [title_id], ""),
        ("foreign_id", 3, [title_id], [7, None, binding(title_id, "Q1")]),
        ("foreign_id", 1, [title_id], [binding("tt0000002", "q1")]),
        ("bad_item", 1, [title_id], [binding(title_id, "Q1\n")]),
        ("bad_item", 1, [title_id], [{"imdb": {"value": title_id}}]),
    ]
    responses = [
        make_response(index, *case[2:]) for index, case in enumerate(cases, 10)
    ]
    parsed_df = entities.parse_responses(make_df(spark, "entity_responses", responses))
    audit_df = entities.response_audit(parsed_df)
    assert [row[1:] for row in rows(audit_df)] == [case[:2] for case in cases]


def test_import_reports_rejected_responses_and_takes_provenance_from_valid_responses(
    spark, awkward_dir, tmp_path
):
    films_df = snapshots.import_entities(spark, awkward_dir, str(tmp_path))
    assert set(rows(films_df, "source_url", "snapshot_at_utc")) == {
        ("https://entities.example/10", make_timestamp(10))
    }
    rejected_df = spark.read.json(str(tmp_path / "entity_films_refused"))
    reasons = [status for (status,) in rows(rejected_df, "status")]
    assert reasons == ["bad_item", "bad_request", "foreign_id", *["unreadable"] * 4]


def test_empty_import_overwrites_existing_rows_and_fails_quality_check(
    spark, clean_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert snapshots.import_entities(spark, clean_dir, output_dir).count() == 1
    no_results_dir = write_raw(
        tmp_path / "raw", entity_responses=[make_response(1, ["tt0000001"], [])]
    )
    assert snapshots.import_entities(spark, no_results_dir, output_dir).count() == 0
    assert rows(spark.read.json(f"{output_dir}/entity_films_check"), "passed") == [
        (False,)
    ]


def test_resume_lookup_exports_only_pending_batches(spark, tmp_path):
    imdb_ids = ["1", "1", "2", "3", "4x"]
    digest = hashlib.sha256(b"tt0000001\ntt0000001").hexdigest()[:12]
    data_dir = write_raw(
        tmp_path / "raw",
        movies=[(movie_id, "Tide", None) for movie_id in range(6)],
        links=[(movie_id, imdb_id, None) for movie_id, imdb_id in enumerate(imdb_ids)],
        entity_responses=[
            (f"wikidata_000_{digest}.json", "url", make_timestamp(1), [], "cut short")
        ],
    )
    batches_df = snapshots.resume_entity_lookup(
        spark, data_dir, str(tmp_path), batch_size=2
    )
    assert rows(batches_df, "batch_index", "id_count", "status") == [
        (0, 2, "stored"),
        (1, 2, "pending"),
        (2, 1, "invalid"),
    ]
    pending_df = spark.read.json(str(tmp_path / "pending_batches"))
    assert rows(pending_df, "requested_ids") == [(["tt0000002", "tt0000003"],)]


def test_lookup_limit_selects_lexicographically_smallest_ids(spark):
    movies_df = make_df(
        spark, "tconst string, movie_id int", [("tt9", 1), ("tt10", 2), (None, 3)]
    )
    assert rows(lookups.get_lookup_ids(movies_df, limit=1)) == [("tt10", 2)]


@pytest.mark.parametrize("batch_size", [0, 201])
def test_rejects_out_of_range_batch_size(spark, clean_dir, batch_size):
    with pytest.raises(ValueError, match="1 to 200"):
        snapshots.resume_entity_lookup(spark, clean_dir, batch_size=batch_size)
