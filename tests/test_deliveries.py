"""Test delivery ingestion from landed files to published tables. All corrupt data is synthetic."""

import gzip
import zipfile
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from reelfold.errors import MissingInput
from reelfold.operators.deliveries import Layout, find_missing_files
from reelfold.operators.provenance import snapshot_digests
from reelfold.plans import deliveries as jobs
from reelfold.queries import deliveries
from reelfold.sources import archives, folders, payloads
from reelfold.sources.archives import explode_block_lines, scan_files
from reelfold.storage.journal import Journal
from reelfold.storage.scratch import materialize
from tests import delivery_model
from tests.samples import MEMBERS, TITLE_FILES, make_delivery_files, make_zip
from tests.support import assert_same_rows, make_timestamp, make_df, rows, write_raw

RATINGS, MOVIES, LINKS, TAGS = MEMBERS
SCORES, BASICS = TITLE_FILES

# Each case is (expected status, uncompressed content overrides, landed file overrides).
CASES = [
    ("ok", {}, {"catalog.zip.tmp": b"left over"}),
    (
        "ok",
        {
            MOVIES: b'h\r\n\r\n1,"A ""b"", \\ (2001)",X,y\r\nnone,Odd\r\n,Odder',
            TAGS: b"",
        },
        {},
    ),
    (
        "ok",
        {
            SCORES: TITLE_FILES[SCORES] + b"tt9\t1\t1\ntt9\tn/a\t1,204\n",
            TAGS: b"\n\n\r",
        },
        {},
    ),
    ("missing_file", {}, {BASICS: None, "catalog.zip.md5": b""}),
    ("bad_checksum", {}, {"catalog.zip.md5": b" \n"}),
    ("damaged_archive", {}, {"catalog.zip": make_zip(MEMBERS)[:-30]}),
    (
        "damaged_archive",
        {},
        {"catalog.zip": make_zip(MEMBERS).replace(b"Tide", b"Tidy")},
    ),
    ("missing_member", {TAGS: None, "old/tags.csv": b""}, {}),
    ("bad_header", {SCORES: b"Tconst\tscore\n"}, {}),
    ("bad_header", {}, {SCORES: b"<html>Try later</html>"}),
    ("bad_header", {}, {SCORES: gzip.compress(TITLE_FILES[SCORES])[:-4]}),
    ("rating_total", {RATINGS: b""}, {}),
    ("invalid_ratings", {RATINGS: b'h\n"1","1","7.5","9",web\n4 stars,\\N\n'}, {}),
    (
        "movie_total",
        {BASICS: TITLE_FILES[BASICS] * 2, SCORES: TITLE_FILES[SCORES] * 3},
        {},
    ),
    (
        "no_imdb_ratings",
        {LINKS: b"h\n,0000042,1\n", BASICS: b'tconst\t\ntt1\t"open\tquote\n'},
        {},
    ),
    (
        "repeated_title",
        {MOVIES: b"h\n1,Tide,Drama\n", SCORES: TITLE_FILES[SCORES] * 2},
        {},
    ),
    ("unknown_movies", {RATINGS: b"h\n1,1,4,9\n1,99,4,9\n"}, {}),
    (
        "no_release_years",
        {MOVIES: b"h\n1,Tide,Drama\n2,Ash,Drama\n", BASICS: b"tconst\t\n"},
        {},
    ),
    ("no_genres", {MOVIES: b"h\n1,Tide,(no genres listed)\n2,Ash,Drama\n"}, {}),
]


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("deliveries"),
        deliveries=[
            (delivery_id, make_timestamp(1), 2, 2)
            for delivery_id in range(len(CASES) + 1)
        ],
        landed_files=[
            f for n, case in enumerate(CASES) for f in make_delivery_files(n, *case[1:])
        ]
        + make_delivery_files(999),
    )


@pytest.fixture(scope="module", params=["cases_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def everything(data_dir):
    return delivery_model.load(data_dir)


@pytest.fixture(scope="module")
def accepted(everything):
    return [delivery for delivery in everything if delivery.status == "ok"]


def test_verify_sources(spark, data_dir, everything):
    expected = [(d.id, d.status, d.missing_files) for d in everything]
    assert_same_rows(deliveries.verify_sources(spark, data_dir), expected)


def test_audit_archive_members(spark, data_dir, everything):
    audit_df = deliveries.audit_archive_members(spark, data_dir)
    announced_audit_df = audit_df.filter(
        audit_df.delivery_id.isin([d.id for d in everything])
    )
    assert_same_rows(
        announced_audit_df, [row for d in everything for row in d.member_audit()]
    )


def test_swapped_columns_fail_header_audit(spark, tmp_path):
    content_overrides = {
        RATINGS: b"movieId,userId,rating,timestamp\n",
        MOVIES: b"movieId,title,genres\r\n1,Tide,Drama\r\n",
        LINKS: b"",
        SCORES: b"tconst\taverageRating\tnumVotes",
    }
    data_dir = write_raw(
        tmp_path,
        landed_files=make_delivery_files(1, content_overrides, {BASICS: b"no gzip"}),
    )
    assert rows(deliveries.audit_file_headers(spark, data_dir), "member", "passed") == [
        (LINKS, False),
        (MOVIES, True),
        (RATINGS, False),
        (SCORES, True),
    ]


def test_extract_archives(spark, data_dir, accepted):
    expected = [
        (d.id, name, *line)
        for d in accepted
        for name in MEMBERS
        for line in enumerate(d.lines(name), 1)
    ]
    assert_same_rows(deliveries.extract_archives(spark, data_dir), expected)


def test_read_ratings_csv(spark, data_dir, accepted):
    expected = [(d.id, *rating) for d in accepted for rating in d.ratings]
    assert_same_rows(deliveries.read_ratings_csv(spark, data_dir), expected)


def test_read_catalog_csv(spark, data_dir, accepted):
    expected = [
        (d.id, MOVIES, *movie, None, None) for d in accepted for movie in d.movies
    ]
    expected += [
        (d.id, LINKS, ids[0], None, None, *ids[1:]) for d in accepted for ids in d.links
    ]
    assert_same_rows(deliveries.read_catalog_csv(spark, data_dir), expected)


def test_read_titles_tsv(spark, data_dir, accepted):
    expected = [
        (d.id, BASICS, *title, None, None) for d in accepted for title in d.basics
    ]
    expected += [
        (d.id, SCORES, s[0], *[None] * 8, *s[1:]) for d in accepted for s in d.scores
    ]
    assert_same_rows(deliveries.read_titles_tsv(spark, data_dir), expected)


def test_quality_gate(spark, data_dir, accepted, tmp_path):
    report_df = deliveries.quality_gate(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, [delivery.gate() for delivery in accepted])
    assert spark.read.json(str(tmp_path / "delivery_reports")).count() == len(accepted)


def test_published_metrics(spark, medium_dir):
    accepted = [d for d in delivery_model.load(medium_dir) if d.status == "ok"]
    expected = [row for delivery in accepted for row in delivery.published_metrics()]
    assert_same_rows(deliveries.delivery_refresh(spark, medium_dir), expected)


def test_refresh_quarantines_failed_deliveries_and_is_idempotent(
    spark, cases_dir, tmp_path
):
    deliveries.delivery_refresh(spark, cases_dir, str(tmp_path))
    published_df = deliveries.delivery_refresh(spark, cases_dir, str(tmp_path))
    valid_deliveries = delivery_model.load(cases_dir)[:3]
    assert_same_rows(
        published_df, [row for d in valid_deliveries for row in d.published_metrics()]
    )
    assert jobs.read_published(spark, str(tmp_path), "fact_ratings").count() == 6
    expected = [*(case[0] for case in CASES), "missing_file"]
    assert (
        rows(jobs.read_quarantined_deliveries(spark, str(tmp_path)))
        == list(enumerate(expected))[3:]
    )


def write_landing_files(spark, landing_dir, landed_files):
    """Write the files to disk and return their listing, inlining content only for tiny files."""
    for path, *_, content in landed_files:
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
    return materialize(folders.landed_files(spark, str(landing_dir), inline_bytes=50))


def test_streamed_and_inlined_files_produce_same_results(spark, cases_dir, tmp_path):
    inline_landing = jobs.Landing.from_tables(spark, cases_dir)
    landed_df = write_landing_files(
        spark, tmp_path / "50% of é", rows(inline_landing.landed_files)
    )
    assert landed_df.filter(
        "file_name = 'catalog.zip' AND content IS NOT NULL"
    ).isEmpty()

    def collect_results(landing):
        digests_df = snapshot_digests({"landed_files": landing.landed_files}).filter(
            "size_bytes > 0"
        )
        unpacked = landing.unpack_tables()
        return (
            rows(unpacked.verified, "delivery_id", "status", "missing_files"),
            rows(find_missing_files(landing.announced, landing.landed_files)),
            rows(digests_df, "size_bytes", "sha256"),
            [rows(df) for df in unpacked.read_core().values()],
        )

    assert collect_results(
        jobs.Landing(inline_landing.announced, landed_df)
    ) == collect_results(inline_landing)


def test_deleted_or_modified_streamed_file_affects_only_its_delivery(spark, tmp_path):
    landed_df = write_landing_files(
        spark, tmp_path, make_delivery_files(1) + make_delivery_files(2)
    )
    landing = jobs.Landing(
        make_df(spark, "deliveries", [(n, make_timestamp(1), 2, 2) for n in (1, 2)]),
        landed_df,
    )
    (tmp_path / "landing/2/catalog.zip").unlink()
    unpacked = landing.unpack_tables(["ratings"])
    assert rows(unpacked.verified, "delivery_id", "status") == [
        (1, "ok"),
        (2, "missing_file"),
    ]
    assert rows(find_missing_files(landing.announced, landed_df)) == [
        (2, "catalog.zip")
    ]

    (tmp_path / "landing/1/catalog.zip").write_bytes(
        make_zip(MEMBERS | {RATINGS: b"h\n9,9,1,9\n"})
    )
    assert rows(unpacked.read("ratings"), "user_id") == [(1,), (2,)]
    assert rows(landing.unpack_tables(["ratings"]).read("ratings")) == []


def test_archive_modified_during_scan_is_not_reported_as_valid(tmp_path):
    (path := tmp_path / "catalog.zip").write_bytes(make_zip(MEMBERS))
    scan = archives._scan([RATINGS], [], 100, path.name, str(path), None)
    assert next(scan)["member"] == RATINGS
    path.write_bytes(make_zip(MEMBERS | {"late.csv": b"x"}))
    assert list(scan)[-1]["members"] is None


def test_transport_error_is_not_treated_as_corruption():
    def failing_read_at(*_):
        raise ConnectionResetError

    with pytest.raises(payloads.TransportError) as exc_info:
        unreachable_file = SimpleNamespace(
            size=lambda: 99, read_at=failing_read_at, close=lambda: None
        )
        zipfile.ZipFile(payloads._RemoteStream(unreachable_file))
    assert not isinstance(exc_info.value, archives._CORRUPT_ARCHIVE_ERRORS)


def test_all_reports_use_latest_file_version(spark, tmp_path):
    newer_path, tied_path = (f"again/{n}" for n in (1, 2))
    duplicates = [
        (newer_path, 1, "catalog.zip", make_timestamp(2), b""),
        (tied_path, 2, "catalog.zip", make_timestamp(1), b""),
    ]
    announcements = [
        (delivery_id, make_timestamp(1), 2, 2) for delivery_id in (1, 2, 3)
    ]
    landed_files = make_delivery_files(1) + make_delivery_files(2) + duplicates
    data_dir = write_raw(tmp_path, deliveries=announcements, landed_files=landed_files)
    expected_statuses = [(1, "missing_file", 1), (2, "ok", 0), (3, "missing_file", 4)]
    assert rows(deliveries.verify_sources(spark, data_dir)) == expected_statuses
    undelivered_files = [
        (3, name) for name in ("catalog.zip", "catalog.zip.md5", BASICS, SCORES)
    ]
    missing_files = rows(deliveries.missing_delivery_files(spark, data_dir))
    assert missing_files == [(1, "catalog.zip"), *undelivered_files]
    audit_rows = rows(
        deliveries.audit_archive_members(spark, data_dir), "delivery_id", "status"
    )
    assert audit_rows == [(1, "unreadable_archive")] * 4 + [(2, "ok")] * 4


def test_long_header_is_not_truncated(spark, tmp_path):
    header = "é," * 3000
    data_dir = write_raw(
        tmp_path, landed_files=make_delivery_files(1, {LINKS: f"{header}\n1".encode()})
    )
    assert (header,) in rows(deliveries.audit_file_headers(spark, data_dir), "header")


def test_empty_directory_from_failed_write_raises_missing_input(spark, tmp_path):
    table_path = tmp_path / "landed_files.parquet"
    data_dir = write_raw(tmp_path)
    table_path.unlink()
    table_path.mkdir()
    with pytest.raises(MissingInput, match="landed_files"):
        deliveries.delivery_refresh(spark, data_dir)


def test_extraction_skips_committed_and_retries_interrupted_deliveries(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "extracted")
    announcements = [(1, make_timestamp(1), 2, 2), (2, make_timestamp(1), 2, 2)]
    first_dir = write_raw(
        tmp_path / "first",
        deliveries=announcements,
        landed_files=make_delivery_files(1),
    )
    updated_files = make_delivery_files(1, {TAGS: b"changed\n"}) + make_delivery_files(
        2
    )
    second_dir = write_raw(
        tmp_path / "second", deliveries=announcements, landed_files=updated_files
    )
    initial_lines = rows(deliveries.extract_archives(spark, first_dir, output_dir))

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", raise_interrupted)
        deliveries.extract_archives(spark, second_dir, output_dir)
    for _ in range(2):
        all_lines = rows(deliveries.extract_archives(spark, second_dir, output_dir))
        assert all_lines == initial_lines + [(2, *line[1:]) for line in initial_lines]
    assert Journal(spark, output_dir).latest()["version"] == 2


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_line_splitting_is_independent_of_block_boundaries(spark, block_bytes):
    lines = [f"é{number}\r " * (number % 3) for number in range(200)]
    content = make_zip({"big.csv": "\r\n".join(lines).encode(), "other.csv": b"x"})
    landed_df = make_df(
        spark, "landed_files", [("1/a.zip", 1, "a.zip", make_timestamp(1), content)]
    )
    blocks_df = scan_files(
        landed_df, ["file_name"], ["big.csv"], block_bytes=block_bytes
    )
    assert rows(explode_block_lines(blocks_df), "line_no", "line") == list(
        enumerate(lines, 1)
    )


def test_only_large_deliveries_are_split_across_partitions(spark):
    ratings_csv = b"h\n" + b"".join(
        b"%d,1,4.0,1000000000\n" % user for user in range(300_000)
    )
    landing = jobs.Landing(
        make_df(
            spark,
            "deliveries",
            [(1, make_timestamp(1), 2, 2), (2, make_timestamp(1), 300_000, 2)],
        ),
        make_df(
            spark,
            "landed_files",
            make_delivery_files(1) + make_delivery_files(2, {RATINGS: ratings_csv}),
        ),
    )
    ratings_df = (
        landing.unpack_tables().read("ratings").withColumn("task", spark_partition_id())
    )
    distribution_df = ratings_df.groupBy("delivery_id").agg(
        count("user_id"), count_distinct("task") > 1
    )
    assert rows(distribution_df) == [(1, 2, False), (2, 300_000, True)]


def test_reads_latest_file_version_with_custom_layout(spark):
    archive = make_zip(
        {name.replace("catalog/", "v2/"): text for name, text in MEMBERS.items()}
    )
    landed_files = [
        (path, delivery_id, name.replace("catalog", "v2"), make_timestamp(2), content)
        for path, delivery_id, name, _, content in make_delivery_files(
            1, files={"catalog.zip": archive}
        )
    ]
    landed_files.append(("older/v2.zip", 1, "v2.zip", make_timestamp(1), b"cut short"))
    landing = jobs.Landing(
        make_df(spark, "deliveries", [(1, make_timestamp(1), 2, 2)]),
        make_df(spark, "landed_files", landed_files),
        Layout("v2.zip", "v2"),
    )
    ratings_df = landing.unpack_tables().read("ratings")
    assert rows(ratings_df) == [(1, 1, 1, 4.0, 1000), (1, 2, 1, 3.0, 2000)]
