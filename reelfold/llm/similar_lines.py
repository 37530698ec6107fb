"""Near-duplicate line removal using an exact set-similarity join.

Texts are split on line feeds, and each line is represented by its set of lower-cased words. Lines
are ordered by `doc_id` and then by line number. A line is removed if any earlier input line,
removed or not, meets the similarity threshold. Candidate pairs come from the prefix, length and
positional filters of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).

Lines without words are always kept, so null and empty texts are unchanged. Lines and texts are
never truncated, and words are compared as 64-bit hashes. Rows with a null `doc_id` are dropped, and
the rest are deduplicated on it (`corpus.deduplicate_by_doc_id`). Other columns are ignored, and
empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelfold.llm import corpus
from reelfold.llm.arrays import mark_run_starts, split_by_weight, concat_ranges
from reelfold.llm.batches import ColumnBatch, map_groups, map_text_batches
from reelfold.llm.token_sets import COUNT_SLOTS, Jaccard, Tokens, count_tokens
from reelfold.llm.words import split_words
from reelfold.operators.joins import broadcast_if_small, lookup_join
from reelfold.operators.partitioning import estimate_group_count
from reelfold.operators.reshape import union_all
from reelfold.storage.scratch import Workspace

_LINE_KEY = ["doc_id", "line"]
_PAIR_SCHEMA = "doc_id long, line int, distance int, other_doc_id long, other_line int"

# The index entries are larger than the stored texts, so process them in passes to limit disk usage.
_NUM_PASSES = 3

_ENTRIES_PER_GROUP = 300_000
_PAIRS_PER_BATCH = 250_000

# Entries sampled per tile to estimate posting list lengths. The estimates only affect partitioning.
_SAMPLES_PER_TILE = 16


@dataclass(frozen=True)
class LineSimilarityJoin:
    """Self-join that matches lines whose word sets have Jaccard similarity >= `similarity`.

    The other settings only affect performance: `count_slots` is the size of the frequency table
    used to order words, and `tile` is the approximate maximum number of entries that a task
    processes from one word's posting list.
    """

    similarity: float = 0.8
    count_slots: int = COUNT_SLOTS
    tile: int = 2048

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the lines to remove: `doc_id`, `line` (0-based), `other_doc_id` and `other_line`.

        The last two columns identify one earlier matching line.
        """
        with Workspace() as workspace:
            return workspace.keep(self._matches(corpus.documents(docs), workspace))

    def remove_later(
        self, docs: DataFrame, listed_as: str = "removed_lines"
    ) -> DataFrame:
        """Remove near-duplicate lines from `text` and record their numbers in column `listed_as`.

        The remaining lines are joined with line feeds. An existing `listed_as` column is replaced.
        """
        docs = corpus.deduplicate_by_doc_id(docs).drop(listed_as)
        with Workspace() as workspace:
            matches = self._matches(corpus.select_id_and_text(docs), workspace)
            line_numbers = sort_array(collect_list("line")).alias(listed_as)
            annotated_docs = corpus.attach(
                docs, workspace.keep(matches.groupBy("doc_id").agg(line_numbers))
            )
        removed_indices = col(listed_as)

        def join_kept_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), F.size(lines) - 1), removed_indices
            )
            return array_join(
                transform(kept_indices, lambda index: get(lines, index)), "\n"
            )

        deduplicated_text = transform(array(split("text", "\n")), join_kept_lines)[0]
        return annotated_docs.withColumns(
            {
                "text": when(removed_indices.isNull(), col("text")).otherwise(
                    deduplicated_text
                ),
                listed_as: coalesce(removed_indices, array()),
            }
        )

    @property
    def _jaccard(self) -> Jaccard:
        return Jaccard.at_least(self.similarity)

    def _matches(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        """Match in stages: identical sets, each line's best candidate, then all other candidates.

        One match is enough to remove a line, so a large cluster of near duplicates needs few pairs.
        """
        lines = self._describe(docs, workspace)
        fingerprint_groups = lines.groupBy("fingerprint").agg(
            F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("count")
        )
        first_occurrences = workspace.store(
            fingerprint_groups.filter("count > 1").drop("count")
        )
        annotated_lines = lookup_join(
            lines, broadcast_if_small(first_occurrences), ["fingerprint"]
        ).drop("fingerprint")
        lines = workspace.replace(
            lines,
            annotated_lines.withColumn("first", nullif("first", struct(*_LINE_KEY))),
        )
        exact_matches = lines.filter("first IS NOT NULL").select(*_LINE_KEY, "first.*")

        entries, num_groups = self._entries(
            lines.filter("first IS NULL").drop("first"), workspace
        )
        best_candidates = self._likeliest(entries, num_groups, workspace)
        best_matches = self._verified(docs, best_candidates, workspace)

        # Avoid an anti join, which would be pushed below the `tiles` filter and shuffle every entry.
        status_dfs = [
            best_candidates,
            entries.filter("tiles > 1"),
            best_matches.withColumn("done", lit(True)),
        ]
        line_status = (
            union_all(status_dfs).groupBy(*_LINE_KEY).agg(F.max("done").alias("done"))
        )
        unresolved_lines = workspace.store(
            line_status.filter("done IS NULL").drop("done")
        )
        probes = workspace.store(
            entries.join(broadcast_if_small(unresolved_lines), _LINE_KEY, "left_semi")
        )
        postings = self._within_reach(entries, probes)
        probes = probes.withColumn(
            "tile", expr("explode(sequence(0, coalesce(tiles, 1) - 1))")
        )
        all_tile_entries = probes.selectExpr(
            "*", "true AS asks", "false AS listed"
        ).unionByName(postings.selectExpr("*", "false AS asks", "true AS listed"))
        candidates = workspace.store(
            self._candidates(all_tile_entries, num_groups, best_only=False).distinct()
        )
        near_matches = best_matches.union(
            _keep_best_match_per_line(self._verified(docs, candidates, workspace))
        )
        return near_matches.drop("distance").union(exact_matches)

    def _describe(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the set size, prefix, fingerprint and parity bitmaps of each line with words."""
        jaccard = self._jaccard
        token_counts = count_tokens(docs, _hash_words, self.count_slots)

        def compute_signatures(batch: pa.RecordBatch) -> ColumnBatch:
            lines = pc.split_pattern(batch["text"], "\n")
            lines_per_doc = lines.value_lengths().to_numpy()
            token_sets = _hash_words(lines.flatten()).rarest_first(token_counts.value)
            return {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), lines_per_doc),
                "line": concat_ranges(0, lines_per_doc),
                "size": token_sets.sizes,
                "fingerprint": token_sets.fingerprints(),
                "prefix": token_sets.first(
                    jaccard.prefix_length(token_sets.sizes)
                ).as_lists(),
                **dict(zip(("low_parity", "high_parity"), token_sets.parities(2).T)),
            }

        schema = """doc_id long, line int, size long, fingerprint binary, prefix array<long>,
            low_parity long, high_parity long"""
        lines = workspace.store(
            map_text_batches(docs, compute_signatures, schema).filter("size > 0")
        )
        token_counts.unpersist()
        return lines

    def _entries(self, lines: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
        """Return the inverted index entries and the number of groups needed to process them.

        There is one entry per line and prefix word, assigned to one of that word's `tiles`.
        """
        entries = lines.selectExpr("*", "posexplode(prefix) AS (position, token)").drop(
            "prefix"
        )
        sample_interval = max(self.tile // _SAMPLES_PER_TILE, 1)
        sample_counts = (
            entries.filter(pmod(F.hash(*_LINE_KEY), lit(sample_interval)) == 0)
            .groupBy("token")
            .count()
        )
        list_lengths = workspace.store(
            sample_counts.select(
                "token", (col("count") * sample_interval).alias("length")
            )
        )
        tile_counts = list_lengths.select(
            "token", ceil(col("length") / self.tile).alias("tiles")
        )
        entries = lookup_join(
            entries, broadcast_if_small(tile_counts.filter("tiles > 1")), ["token"]
        )
        tile = zeroifnull(pmod(xxhash64(*_LINE_KEY), col("tiles")))
        total_entries = list_lengths.agg(F.sum("length")).first()[0] or 0
        num_groups = estimate_group_count(
            lines.sparkSession, total_entries, _ENTRIES_PER_GROUP
        )
        return entries.withColumn("tile", tile), num_groups

    def _likeliest(
        self, entries: DataFrame, num_groups: int, workspace: Workspace
    ) -> DataFrame:
        """Return each line's closest candidate, searching only the tiles it is assigned to."""
        local_entries = entries.withColumns({"asks": lit(True), "listed": lit(True)})
        pass_dfs = (
            local_entries.filter(pmod("token", lit(_NUM_PASSES)) == n)
            for n in range(_NUM_PASSES)
        )
        candidate_dfs = [
            workspace.store(self._candidates(df, num_groups, best_only=True))
            for df in pass_dfs
        ]
        return workspace.store(_keep_best_match_per_line(union_all(candidate_dfs)))

    def _within_reach(self, entries: DataFrame, probes: DataFrame) -> DataFrame:
        """Filter to the entries whose token, size and `doc_id` could match a line in `probes`."""
        size, position = col("size"), col("position")
        probe_bounds = probes.groupBy(col("token").alias("sought")).agg(
            F.min(self._jaccard.smallest_partner(size)).alias("smallest"),
            F.max(self._jaccard.largest_partner(size, position)).alias("largest"),
            F.max("doc_id").alias("latest"),
        )
        join_condition = expr(
            "token = sought AND size BETWEEN smallest AND largest AND doc_id <= latest"
        )
        return entries.join(
            broadcast_if_small(probe_bounds), join_condition, "left_semi"
        )

    def _candidates(
        self, entries: DataFrame, num_groups: int, best_only: bool
    ) -> DataFrame:
        keyed = entries.withColumn("list", xxhash64("token", "tile"))
        keyed = keyed.drop("token", "tile", "tiles")
        search = partial(_search_posting_lists, self._jaccard, best_only)
        return map_groups(keyed, pmod("list", lit(num_groups)), search, _PAIR_SCHEMA)

    def _verified(
        self, docs: DataFrame, pairs: DataFrame, workspace: Workspace
    ) -> DataFrame:
        if pairs.isEmpty():
            return pairs
        line_keys = pairs.selectExpr(
            "stack(2, doc_id, line, other_doc_id, other_line)"
        ).toDF(*_LINE_KEY)
        required_lines = workspace.store(
            line_keys.groupBy("doc_id").agg(collect_set("line").alias("wanted"))
        )

        def tokenize_lines(batch: pa.RecordBatch) -> ColumnBatch:
            lines = pc.split_pattern(batch["text"], "\n")
            rows = pc.list_parent_indices(batch["wanted"])
            line_numbers = batch["wanted"].flatten()
            selected_lines = lines.values.take(
                pc.add(lines.offsets.take(rows), line_numbers)
            )
            tokens = _hash_words(selected_lines).as_lists()
            return {
                "doc_id": batch["doc_id"].take(rows),
                "line": line_numbers,
                "tokens": tokens,
            }

        schema = "doc_id long, line int, tokens array<long>"
        token_sets = workspace.store(
            map_text_batches(
                corpus.attach(docs, required_lines, "inner"), tokenize_lines, schema
            )
        )
        return workspace.replace(
            token_sets, self._jaccard.verified(pairs, token_sets, _LINE_KEY)
        )


def _hash_words(texts: pa.Array) -> Tokens:
    words = split_words(pc.utf8_lower(texts))
    return Tokens(words.hashes(), words.offsets)


def _search_posting_lists(
    jaccard: Jaccard, best_only: bool, entries: pa.Table
) -> Iterator[ColumnBatch]:
    """Pair each probe with the earlier entries in its posting list that pass all filters."""
    list_keys = (
        entries["list"].chunk(0).dictionary_encode().indices.to_numpy().astype(np.int64)
        << 40
    )
    sort_keys = list_keys | entries["size"].to_numpy()
    order = np.argsort(sort_keys)
    list_keys = list_keys[order]
    sort_keys = sort_keys[order]
    doc_id, line, size, position, low_parity, high_parity, is_probe, postings = (
        entries[name].to_numpy()[order]
        for name in (
            *_LINE_KEY,
            "size",
            "position",
            "low_parity",
            "high_parity",
            "asks",
            "listed",
        )
    )
    low_parity, high_parity = low_parity.view(np.uint64), high_parity.view(np.uint64)
    probes = np.flatnonzero(is_probe)
    postings = np.flatnonzero(postings)
    max_match_size = jaccard.largest_partner(size, position)
    starts = np.searchsorted(
        sort_keys[postings], (list_keys | jaccard.smallest_partner(size))[probes]
    )
    counts = (
        np.searchsorted(
            sort_keys[postings], (list_keys | max_match_size)[probes], "right"
        )
        - starts
    )
    for chunk in split_by_weight(counts, _PAIRS_PER_BATCH):
        left = np.repeat(probes[chunk], counts[chunk])
        right = postings[concat_ranges(starts[chunk], counts[chunk])]
        hamming_distance = sum(
            np.bitwise_count(parity[left] ^ parity[right])
            for parity in (low_parity, high_parity)
        )
        within_bound = np.flatnonzero(
            jaccard.allows_difference(hamming_distance, size[left] + size[right])
        )
        left, right, hamming_distance = (
            left[within_bound],
            right[within_bound],
            hamming_distance[within_bound],
        )
        is_earlier_in_doc = (doc_id[right] == doc_id[left]) & (line[right] < line[left])
        is_earlier = is_earlier_in_doc | (doc_id[right] < doc_id[left])
        selected = np.flatnonzero(is_earlier & (size[left] <= max_match_size[right]))
        if best_only:
            selected = selected[
                np.lexsort(
                    [
                        key[selected]
                        for key in (line[right], doc_id[right], hamming_distance, left)
                    ]
                )
            ]
            selected = selected[mark_run_starts(left[selected])]
        left, right = left[selected], right[selected]
        yield {
            "doc_id": doc_id[left],
            "line": line[left],
            "distance": hamming_distance[selected],
            "other_doc_id": doc_id[right],
            "other_line": line[right],
        }


def _keep_best_match_per_line(pairs: DataFrame) -> DataFrame:
    closest = F.min(struct("distance", "other_doc_id", "other_line")).alias("closest")
    return pairs.groupBy(*_LINE_KEY).agg(closest).select(*_LINE_KEY, "closest.*")
