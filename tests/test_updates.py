"""Tests for incremental merges, score history and streaming jobs."""

import random
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelfold.operators.score_history import build_score_history, scores_as_of
from reelfold.plans.increments import RatingSummary, TitleScores
from reelfold.queries import updates
from reelfold.schemas import RAW_SCHEMAS
from reelfold.session import settings
from reelfold.streaming.entities import EntityImport
from reelfold.streaming.ratings import (
    FactIngest,
    GenreMonths,
    LatestRatings,
    MovieStats,
)
from tests.samples import binding, make_response
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    get_final_plan,
    make_df,
    rows,
    write_raw,
)

JANUARY, FEBRUARY = 946684800, 949363200
TITLE_ID = "tt0000001"

# Two batches per source; the second contains late-arriving, duplicate and invalid rows.
BATCHES = {
    "ratings": (
        [(1, 1, 2.0, FEBRUARY), (1, 1, 9.0, FEBRUARY + 1)],
        [
            (1, 1, 5.0, JANUARY),
            (1, 1, 2.0, FEBRUARY),
            (2, 99, 1.0, 1),
            (None, 1, 1.0, 1),
        ],
    ),
    "entity_responses": (
        [make_response(2, [TITLE_ID], [binding(TITLE_ID, "Q1", "Zed")] * 2)],
        [
            make_response(1, [TITLE_ID], [binding(TITLE_ID, "Q1", "Norland")]),
            make_response(3, [TITLE_ID], "cut"),
        ],
    ),
}


def with_catalog(job_class):
    return lambda spark, root: job_class(
        spark, root, make_df(spark, "movies", [(1, "Tide", "A|A")])
    )


def month(month_number):
    return make_timestamp(1).date().replace(year=2000, month=month_number)


STREAMS = {
    "fact": (FactIngest, [(None, 2, None), (1970, 1, 1.0), (2000, 3, 3.0)]),
    "movie_stats": (with_catalog(MovieStats), [(1, "Tide", 3, 3.0, 3**0.5)]),
    "genre_months": (
        with_catalog(GenreMonths),
        [("A", month(1), 2, 5.0), ("A", month(2), 4, 2.0)],
    ),
    "latest_ratings": (LatestRatings, [(1, 1, 2.0, FEBRUARY), (2, 99, 1.0, 1)]),
    "entities": (
        EntityImport,
        [(TITLE_ID, "Q1", "Norland; Zed", 2, make_timestamp(2))],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_applies_batch_exactly_once_after_crash_before_checkpoint_commit(
    spark, tmp_path, name
):
    make_job, expected = STREAMS[name]
    landing_dir = Path(tmp_path, "landing")
    root = str(tmp_path / "job")
    landing_dir.mkdir()
    failing_job = make_job(spark, root)
    first_batch, second_batch = (
        make_arrow_table(RAW_SCHEMAS[failing_job.source], batch)
        for batch in BATCHES[failing_job.source]
    )

    def apply_then_fail(batch_df, batch_id):
        make_job(spark, root).apply(batch_df, batch_id)
        raise InterruptedError("power cut")

    failing_job.apply = apply_then_fail
    pq.write_table(first_batch, landing_dir / "first.parquet")
    with pytest.raises(Exception, match="power cut"):
        failing_job.start(str(landing_dir), availableNow=True).awaitTermination()

    pq.write_table(second_batch, landing_dir / "second.parquet")
    job = make_job(spark, root)
    job.start(
        str(landing_dir), max_files_per_batch=1, availableNow=True
    ).awaitTermination()
    assert_same_rows(job.read(), expected)
    if name == "entities":
        assert rows(job.refused()) == [("r3.json", "unreadable", 0, 1)]


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "job")
    original_apply = FactIngest.apply
    applied_batch_ids = []

    def apply_then_fail_once(job, batch_df, batch_id):
        original_apply(job, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise InterruptedError("power cut")

    expected = rows(updates.stream_fact_ingest(spark, awkward_dir))
    monkeypatch.setattr(FactIngest, "apply", apply_then_fail_once)
    with pytest.raises(Exception, match="power cut"):
        updates.stream_fact_ingest(spark, awkward_dir, root)
    for _ in range(2):
        assert_same_rows(updates.stream_fact_ingest(spark, awkward_dir, root), expected)
    assert applied_batch_ids == [0, 1, 1, 2]
    with pytest.raises(FileExistsError, match="other rows"):
        updates.stream_fact_ingest(spark, write_raw(tmp_path / "other"), root)


def test_fact_ingest_compacts_files(spark, tmp_path):
    job = FactIngest(spark, str(tmp_path))
    for batch_id in range(4):
        job.apply(
            make_df(
                spark, "ratings", [(batch_id, 1, 2.0, 1), (batch_id, 2, 2.0, JANUARY)]
            ),
            batch_id,
        )
    assert (job.fact().count(), len(job.fact().inputFiles())) == (8, 2)


def test_latest_ratings_reads_layers_without_shuffle(spark, tmp_path):
    root = str(tmp_path / "it's 100% new")
    for batch_id in range(6):
        ratings = [
            (user_id, 1, 0.5 + batch_id / 2, batch_id + 1)
            for user_id in range(batch_id, 20)
        ]
        with settings(spark, {"spark.sql.shuffle.partitions": str(3 + batch_id)}):
            LatestRatings(spark, root).apply(
                make_df(spark, "ratings", ratings), batch_id
            )
    latest_df = LatestRatings(spark, root).read()
    assert rows(latest_df, "user_id", "rating") == [
        (n, 0.5 + min(n, 5) / 2) for n in range(20)
    ]
    assert "Exchange" not in get_final_plan(latest_df)


def test_incremental_merge_of_equal_ratings_has_zero_stddev(spark, tmp_path):
    summary = RatingSummary(spark, str(tmp_path))
    for increment_name, row_count in {"a": 7, "b": 1, "c": 1000}.items():
        assert summary.merge(
            make_df(spark, "ratings", [(1, 1, 3.3, row_count)] * row_count),
            increment_name,
        )
    assert not summary.merge(make_df(spark, "ratings", [(1, 1, 1.0, 1)]), "b")
    assert_same_rows(summary.read().drop("last_rated_at"), [(1, 1008, 3.3, 0.0)])


def test_late_arriving_update_does_not_overwrite_newer_score(spark, tmp_path):
    scores = TitleScores(spark, str(tmp_path))
    newer_df = make_df(
        spark, "title_rating_updates", [(TITLE_ID, None, 5, make_timestamp(3))]
    )
    scores.merge(newer_df, "newer")
    scores.merge(
        make_df(spark, "title_rating_updates", [(TITLE_ID, 9.0, 9, make_timestamp(2))]),
        "late",
    )
    scores.load(make_df(spark, "title_ratings", [(TITLE_ID, 1.0, 99), ("tt2", 2.0, 2)]))
    scores.merge(newer_df, "newer again")
    assert rows(scores.read()) == [
        (TITLE_ID, None, 5, make_timestamp(3)),
        ("tt2", 2.0, 2, None),
    ]


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_score_history_is_independent_of_slice_count(spark, slices):
    rng = random.Random(3)
    score_updates = []
    expected = []
    for title_id, update_count in {"busy": 300, "quiet": 3, "single": 1}.items():
        score, title_updates = (None, None), []
        for minute in range(update_count):
            if rng.random() < 0.15:
                score = rng.choice([None, 5.0]), rng.choice([None, 1])
            title_updates.append(
                (title_id, *score, make_timestamp(1) + timedelta(minutes=minute))
            )
        versions = [
            next(group)
            for _, group in groupby(title_updates, key=lambda update: update[1:3])
        ]
        end_times = [version[3] for version in versions[1:]] + [None]
        expected += [
            (title_id, n + 1, *version[1:], end_times[n])
            for n, version in enumerate(versions)
        ]
        score_updates += title_updates + title_updates[:2]
    rng.shuffle(score_updates)
    assert_same_rows(
        build_score_history(
            make_df(spark, "title_rating_updates", score_updates), slices
        ),
        expected,
    )


def test_scores_as_of_uses_inclusive_start_and_exclusive_end(spark):
    score_updates = [
        (TITLE_ID, 5.0, 1, make_timestamp(2)),
        (TITLE_ID, 6.0, 2, make_timestamp(4)),
    ]
    history_df = build_score_history(
        make_df(spark, "title_rating_updates", score_updates)
    )
    active_versions = [
        rows(scores_as_of(history_df, make_timestamp(day)), "version_no")
        for day in range(1, 6)
    ]
    assert active_versions == [[], [(1,)], [(1,)], [(2,)], [(2,)]]
