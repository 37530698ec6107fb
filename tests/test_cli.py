"""End-to-end CLI tests, from downloaded source files to query results."""

import gzip
import hashlib
import json
import os

import pytest

from reelfold.cli import main
from reelfold.plans.mart import Mart
from tests import samples
from tests.support import make_timestamp, rows, write_raw

RESPONSE_NAME = f"wikidata_000_{hashlib.sha256(b'tt0000042').hexdigest()[:12]}.json"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its output without spaces; ~ is a relative path to tmp_path."""

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        assert (
            main(
                [*command.replace("~", os.path.relpath(tmp_path)).split(), *extra_args]
            )
            == status
        )
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


@pytest.fixture
def downloads(tmp_path):
    tables = samples.make_clean_tables()
    _, url, _, pinned_sha256, min_rows, award_bytes = tables["award_files"][0]
    manifest_entry = {"file_id": 1, "file_name": "awards.csv", "source_url": url}
    contents = {
        **{
            name.removeprefix("catalog/"): text
            for name, text in samples.MEMBERS.items()
        },
        **{name: gzip.compress(text) for name, text in samples.TITLE_FILES.items()},
        "movies.csv": b'id,title,genres\r\n1,Tide (1999),Drama\r\n2,"Say ""hi"",\nEmber",\\N\r\n',
        "chart.html": tables["gross_pages"][0][3].encode(),
        RESPONSE_NAME: tables["entity_responses"][0][4].encode(),
        "awards.csv": award_bytes,
        "pins.jsonl": json.dumps(
            manifest_entry | {"pinned_sha256": pinned_sha256, "min_rows": min_rows}
        ).encode(),
    }
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for name, content in contents.items():
        (download_dir / name).write_bytes(content)
        os.utime(download_dir / name, (make_timestamp(5).timestamp(),) * 2)
    return download_dir


def test_list_prints_query_descriptions(run):
    assert "top_rated_moviesThetenbest-rated" in run("list")


def test_transform_reports_missing_files_and_writes_nothing(run, downloads, tmp_path):
    (downloads / "links.csv").unlink()
    (downloads / "title.basics.tsv.gz").unlink()
    error_output = run("transform --input-dir ~/downloads --output-dir ~/out", status=1)
    assert "links.csv" in error_output and "title.basics.tsv.gz" in error_output
    assert "movies.csv" not in error_output and not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "line",
    [
        "query top_rated_movies --data-dir ~",
        "sql nothing --serving-dir ~",
        "dashboard --serving-dir ~",
        "export --serving-dir ~ --output-dir ~/out",
        "merge --input-dir ~/absent --output-dir ~/out",
        "stream fact --input-dir ~/absent --output-dir ~/out",
    ],
)
def test_missing_input_prints_single_line_error(run, line):
    error_output = run(line, status=1)
    assert error_output.startswith("reelfold:") and error_output.count("\n") == 1


def test_transform_publish_and_export(run, downloads):
    for _ in range(2):
        assert "|2|2|0|2|1|2|1|" in run(
            "transform --input-dir ~/downloads --output-dir ~/clean"
        )
    assert "|movies_view|view|2|" in run(
        "publish --input-dir ~/clean --serving-dir ~/served"
    )
    assert "|2|1|2|1|10|" in run(
        "sql --serving-dir ~/served", "SELECT * FROM catalog_overview"
    )
    assert "|genre_metrics|1|0|5|" in run(
        "export --serving-dir ~/served --output-dir ~/csv"
    )


def test_collect_refresh_and_dashboard(spark, run, downloads, tmp_path):
    dir_args = "--input-dir ~/downloads --data-dir ~/raw"
    run(f"collect catalog {dir_args}")
    run(f"collect pages {dir_args} --source-url https://charts.example")
    run(f"collect responses {dir_args} --source-url https://entities.example")
    run(f"collect awards {dir_args} --manifest ~/downloads/pins.jsonl")
    assert "|award_details|view|1|" in run(
        "refresh --data-dir ~/raw --serving-dir ~/served"
    )
    provenance = rows(spark.table("entity_films"), "source_url", "snapshot_at_utc")
    assert provenance == [("https://entities.example", make_timestamp(5))]
    countries_output = run(
        "dashboard --serving-dir ~/served --view movie_countries --by country"
    )
    assert "|Norland|1|0|3.5|" in countries_output

    (downloads / RESPONSE_NAME).unlink()
    assert RESPONSE_NAME in run(
        f"collect responses {dir_args} --source-url x", status=1
    )


def test_enrich_fails_when_blocked_or_empty(run, tmp_path):
    write_raw(
        tmp_path / "raw",
        **samples.make_clean_tables() | {"gross_pages": [samples.page(1, "")]},
    )
    dir_args = "--data-dir ~/raw --serving-dir ~/served"
    run(f"refresh {dir_args} --until publish_core --in-time-order")
    assert "gavenorows" in run(f"enrich {dir_args} --step box_office", status=1)
    assert "'web_matched_movies':0" in run(f"enrich {dir_args}", status=1)


def test_lookup_plan_and_completeness_gate_respect_batch_size(run, clean_dir):
    assert RESPONSE_NAME in run(
        f"query resume_entity_lookup --data-dir {clean_dir} --batch-size 1"
    )
    gate_command = (
        f"query lookup_completeness_gate --data-dir {clean_dir} --strict --batch-size"
    )
    assert "|2|1|1|0|0|0|0|1|true|" in run(f"{gate_command} 2")
    assert "'pending_batches':2" in run(f"{gate_command} 1", status=1)
    for invalid_command in (
        f"{gate_command} 201",
        f"query genre_summary --data-dir {clean_dir} --batch-size 1",
    ):
        with pytest.raises(SystemExit):
            run(invalid_command)


def test_delivery_is_ingested_from_landing_dir_into_database(spark, run, tmp_path):
    for path, *_, content in [
        *samples.make_delivery_files(7),
        ("landing/notes.txt", b"x"),
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    run("collect landed_files --input-dir ~/landing --data-dir ~/raw")
    landed_df = Mart(spark, str(tmp_path / "raw")).raw("landed_files")
    assert rows(landed_df, "delivery_id") == [(7,)] * 4

    announcement = {
        "announced_at": "2024-03-01T00:00:00",
        "declared_ratings": 2,
        "declared_movies": 2,
    }
    for delivery_ids, status in (((7, 7), 1), ((7, 8), 0)):
        lines = (
            json.dumps(announcement | {"delivery_id": delivery_id})
            for delivery_id in delivery_ids
        )
        (tmp_path / "announced.jsonl").write_text("\n".join(lines))
        run(
            "collect deliveries --input-dir ~/announced.jsonl --data-dir ~/raw",
            status=status,
        )
    assert "|8|missing_file|" in run(
        "deliveries --data-dir ~/raw --output-dir ~/passed"
    )

    publish_command = "publish --input-dir ~/passed --serving-dir ~/served --delivery"
    assert "delivery8isnot" in run(f"{publish_command} 8", status=1)
    run(f"{publish_command} 7")
    run("expose delivered --serving-dir ~/served")
    assert rows(spark.table("delivered.catalog_overview")) == [(2, 1, 2, 1, 10)]


def test_score_updates_use_file_modification_time(spark, run, tmp_path):
    for version in (2, 3):
        download_path = tmp_path / "scores" / str(version) / "title.ratings.tsv.gz"
        download_path.parent.mkdir(parents=True)
        download_path.write_bytes(
            gzip.compress(b"tconst\ta\tb\ntt1\t\\N\t%d\n" % version)
        )
        os.utime(download_path, (make_timestamp(version).timestamp(),) * 2)
    run("collect score_updates --input-dir ~/scores --data-dir ~/raw")
    updates_df = Mart(spark, str(tmp_path / "raw")).raw("title_rating_updates")
    assert rows(updates_df) == [
        ("tt1", None, 2, make_timestamp(2)),
        ("tt1", None, 3, make_timestamp(3)),
    ]


def test_query_merge_and_stream(run, clean_dir, tmp_path):
    run(f"query fact_ratings --data-dir {clean_dir} --save ~/new")
    for path_variant in ("~/new", "~/new/", tmp_path / "new"):
        assert "|1|2|4.0|" in run(
            f"merge --input-dir {path_variant} --output-dir ~/summary"
        )
    stats_output = run(
        f"stream movie_stats --input-dir ~/new --output-dir ~/live --data-dir {clean_dir}"
    )
    assert "|1|Tide(1999)|2|4.0|" in stats_output
