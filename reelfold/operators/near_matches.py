"""Fuzzy matching of unmatched titles to catalog movies, tolerating typos and year differences.

Segment-based blocking finds every pair within the edit distance. Each key is split into segments;
d edits affect at most d of them, so the others appear unchanged in the matching key. Both sides are
therefore joined on what remains after removing d segments, a fixed number of signatures per key.

Titles in a series share most of their key, and therefore a signature. Oversized buckets are refined
iteratively by segmenting and comparing the removed parts, which contain all the edits.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from reelfold.operators.joins import lookup_join, tiled_join
from reelfold.operators.partitioning import estimate_task_count
from reelfold.operators.reshape import union_all
from reelfold.storage.scratch import Workspace

_NUM_SEGMENTS = 5
_KEYS_PER_TASK = 100_000

# Refine a signature if its bucket would produce more than this many candidate pairs per key.
_CANDIDATES_PER_KEY = 32
_TILE_SIZE = 1024


def fuzzy_match_titles(
    unmatched: DataFrame,
    movie_keys: DataFrame,
    max_distance: int = 2,
    year_tolerance: int = 1,
    min_length: int = 6,
) -> DataFrame:
    """Fuzzy-match `find_unmatched_titles` rows missing from the catalog to `build_movie_keys` rows.

    Keys shorter than `min_length` are excluded, since nearly all of them are similar to each other.
    Both inputs are read several times, so materialize them first.
    """
    if not 1 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(
            f"max_distance must be from 1 to {_NUM_SEGMENTS - 1}, not {max_distance}"
        )
    has_min_length = F.length("title_key") >= min_length
    queries = unmatched.filter(
        col("reason").isin("other_year", "no_such_title") & has_min_length
    )
    movies = movie_keys.filter(has_min_length & isnotnull("release_year"))
    movies = movies.withColumnRenamed("title_key", "movie_key")

    query_keys = queries.selectExpr(
        "true sought", "title_key key", "sought_year year", "0L shift"
    )
    catalog_keys = movies.selectExpr(
        "false",
        "movie_key",
        "release_year",
        f"explode(sequence(-{year_tolerance}L, {year_tolerance}L))",
    )
    distance = levenshtein("title_key", "movie_key", max_distance).alias(
        "edit_distance"
    )
    with Workspace() as work:
        scored_pairs = _candidates(
            query_keys.union(catalog_keys), max_distance, work
        ).select("*", distance)
        matches = work.keep(scored_pairs.filter("edit_distance >= 0").distinct())
    suggestions = lookup_join(movies, matches, ["movie_key", "release_year"], "inner")
    return lookup_join(
        suggestions, queries, ["title_key", "sought_year"], "inner"
    ).select(
        "source", "title", "sought_year", "movie_id", "release_year", "edit_distance"
    )


def _candidates(keys: DataFrame, edits: int, work: Workspace) -> DataFrame:
    """Return pairs of query and catalog keys that share a shifted year and a signature."""
    pending = keys.selectExpr(
        "sought", "key", "year", "year + shift AS signature", "key AS rest"
    )
    finalized = []
    while (pending_count := pending.count()) or not finalized:
        num_tasks = estimate_task_count(
            keys.sparkSession, pending_count, _KEYS_PER_TASK
        )
        signatures = work.store(
            _build_signatures(pending.repartition(num_tasks, "key").distinct(), edits)
        )
        query_count = count_if("sought")
        movie_count = count_if(~col("sought"))
        is_oversized = (
            query_count / (query_count + movie_count) * movie_count
            > _CANDIDATES_PER_KEY
        )
        can_refine = F.min(when(~col("sought"), F.length("rest"))) >= _NUM_SEGMENTS
        buckets = signatures.groupBy("signature").agg(
            (least(query_count, movie_count) > 0).alias("met"),
            (is_oversized & can_refine).alias("crowded"),
        )
        matched = lookup_join(signatures, buckets.filter("met"), ["signature"], "inner")
        matched = work.replace(signatures, matched)
        finalized.append(matched.filter("NOT crowded"))
        pending = matched.filter("crowded").select(*pending.columns)
    all_keys = union_all(finalized)
    columns = ("signature", "key", "year")
    query_keys = (
        all_keys.filter("sought")
        .select(*columns)
        .toDF("signature", "title_key", "sought_year")
    )
    catalog_keys = (
        all_keys.filter("!sought")
        .select(*columns)
        .toDF("signature", "movie_key", "release_year")
    )
    return tiled_join(query_keys, catalog_keys, "signature", _TILE_SIZE).drop(
        "signature"
    )


def _enumerate_segment_edits(
    edits: int, length_deltas: list[int]
) -> list[list[tuple[int, int]]]:
    """List every choice of `edits` segments to remove, as (segment, length delta) pairs.

    Adjacent segments form one gap in which only the total delta matters, so one ordering of their
    deltas is enough. Such a gap also covers multiple edits within one segment.
    """
    patterns = (
        list(zip(segments, deltas))
        for segments in combinations(range(_NUM_SEGMENTS), edits)
        for deltas in product(length_deltas, repeat=edits)
    )
    return [
        p
        for p in patterns
        if all(s1 + 1 < s2 or d1 <= d2 for (s1, d1), (s2, d2) in pairwise(p))
    ]


def _build_signatures(keys: DataFrame, edits: int) -> DataFrame:
    """Per edit pattern, hash retained segments into `signature` and leave removed ones in `rest`.

    Segment boundaries follow the catalog side, whose length is the query length minus the deltas.
    """

    def build_pattern_array(length_deltas: list[int]) -> Column:
        pattern_exprs = (
            [f"struct({s} segment, {d} growth)" for s, d in p]
            for p in _enumerate_segment_edits(edits, length_deltas)
        )
        return array(*(expr(f"array({', '.join(gaps)})") for gaps in pattern_exprs))

    patterns = when(col("sought"), build_pattern_array([-1, 0, 1])).otherwise(
        build_pattern_array([0])
    )
    text = col("rest")
    gaps = [col("cut")[i] for i in range(edits)]
    length = F.length(text) - sum(gap["growth"] for gap in gaps)
    retained_parts = []
    removed_spans = []
    start = lit(0)
    offset = lit(0)
    for gap in gaps:
        end = floor(gap["segment"] * length / _NUM_SEGMENTS) + offset
        retained_parts += [gap["segment"], substr(text, start + 1, end - start)]
        offset += gap["growth"]
        start = floor((gap["segment"] + 1) * length / _NUM_SEGMENTS) + offset
        removed_spans.append((end, start))
    signature = xxhash64("signature", length, *retained_parts, substr(text, start + 1))
    removed_text = concat(*(substr(text, lo + 1, hi - lo) for lo, hi in removed_spans))
    exploded = keys.withColumn("cut", explode(patterns))
    return exploded.withColumns({"signature": signature, "rest": removed_text}).drop(
        "cut"
    )
