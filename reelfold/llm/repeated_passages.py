"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

The suffix tree is sparse: it indexes only suffixes that start at an anchor (minimizer), the phrase
with the smallest hash in a window of `min_words` words. Identical windows select the same anchor,
so every repeat contains one, and anchors unique to one document need no leaf. As in Mansour et al.,
"ERA" (2011), suffixes are partitioned by prefixes that are extended until each subtree fits in
memory. Subtrees are built from the actual words; hashes select and partition the suffixes.

Words are compared without normalization, and null text has no words. Repeats within a single
document are ignored, and texts are never truncated. Rows with a null `doc_id` are dropped, and the
rest are deduplicated by `doc_id` (`corpus.deduplicate_by_doc_id`). Other columns are ignored, and
empty input gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)

from reelfold.llm import corpus
from reelfold.llm.arrays import mark_run_starts, offsets_of, concat_ranges
from reelfold.llm.batches import (
    ColumnBatch,
    to_binary_array,
    map_groups,
    map_text_batches,
)
from reelfold.llm.suffix_trees import find_repeat_extents
from reelfold.llm.words import WORD_PATTERN, hash_phrases, split_words
from reelfold.operators.joins import broadcast_if_small, lookup_join
from reelfold.operators.partitioning import estimate_group_count
from reelfold.operators.reshape import union_all
from reelfold.storage.scratch import Workspace

# Subtrees are hash-partitioned into groups, so each must be much smaller than a group.
_SUBTREES_PER_GROUP = 16


@dataclass(frozen=True)
class RepeatedPassageFinder:
    """Finds passages of at least `min_words` words that also occur under a smaller `doc_id`.

    `group_suffixes` is the approximate number of suffixes a task holds in memory at once. It only
    affects performance.
    """

    min_words: int = 50
    group_suffixes: int = 32_000

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return maximal repeated word spans: `doc_id`, `start` (zero-based), `stop` (exclusive)."""
        with Workspace() as work:
            return work.keep(self._repeats(corpus.documents(docs), work))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove the spans reported by `repeats` from each document.

        Returns `doc_id`, the remaining `text`, `n_words` (before removal) and `n_removed`.
        Whitespace following a removed span is also removed; all other whitespace is preserved.
        """
        docs = corpus.documents(docs)
        sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias(
            "repeats"
        )
        with Workspace() as work:
            spans_by_doc = work.keep(
                self._repeats(docs, work).groupBy("doc_id").agg(sorted_spans)
            )
        schema = "doc_id long, text string, n_words long, n_removed long"
        return map_text_batches(
            corpus.attach(docs, spans_by_doc), _remove_spans, schema
        )

    @property
    def _anchor_words(self) -> int:
        return max(self.min_words // 3, 1)

    def _repeats(self, docs: DataFrame, work: Workspace) -> DataFrame:
        suffixes = self._suffixes(docs, work)
        num_groups = estimate_group_count(
            docs.sparkSession, suffixes.count(), self.group_suffixes
        )
        prefix_hashes = self._prefix_hashes()
        extended_prefixes = self._extended_prefixes(
            suffixes.select(array(prefix_hashes).alias("path")), work
        )
        with_anchor = suffixes.withColumn("anchor", prefix_hashes[-1])
        with_prefix = lookup_join(
            with_anchor, broadcast_if_small(extended_prefixes), ["anchor"]
        )
        subtree_spans = map_groups(
            with_prefix.filter("crowded IS NOT TRUE"),
            pmod(coalesce("prefix", prefix_hashes[0]), lit(num_groups)),
            partial(_search_subtrees, self.min_words, self._anchor_words),
            "doc_id long, start int, stop int",
        )
        skewed_anchors = broadcast_if_small(extended_prefixes.filter("crowded"))
        skewed_spans = self._search_crowded(
            lookup_join(with_anchor, skewed_anchors, ["anchor"], "left_semi"), work
        )
        return _merge_spans(subtree_spans.union(skewed_spans))

    def _suffixes(self, docs: DataFrame, work: Workspace) -> DataFrame:
        """Return suffixes at shared anchors, with their window context in `before` and `after`."""
        schema = (
            "anchor long, doc_id long, position int, back int, length int, echo int"
        )
        extract_fn = partial(_extract_anchors, self.min_words, self._anchor_words)
        anchors = work.store(map_text_batches(docs, extract_fn, schema))
        anchor_flags = anchors.groupBy("anchor").agg(
            expr("min(doc_id) < max(doc_id) AS shared")
        )
        shared_anchors = lookup_join(
            anchors, anchor_flags.filter("shared"), ["anchor"], "left_semi"
        )
        anchor_list = collect_list(struct("position", "back", "length", "echo")).alias(
            "anchors"
        )
        anchors = work.replace(
            anchors, shared_anchors.groupBy("doc_id").agg(anchor_list)
        )
        # Avoid a broadcast: anchor lists grow with the texts, even if they look small on disk.
        tokenized = docs.join(anchors.hint("merge"), "doc_id").select(
            "doc_id",
            "anchors",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        )
        suffixes = tokenized.select("*", inline("anchors")).selectExpr(
            "doc_id",
            "position",
            "echo",
            "array_join(slice(words, position - back + 1, back), ' ') AS before",
            "array_join(slice(words, position + 1, length - back), ' ') AS after",
        )
        return work.replace(anchors, suffixes)

    def _prefix_hashes(self) -> list[Column]:
        """Return hashes of a suffix's prefixes, doubling in length up to the full anchor.

        Suffixes that differ only after the anchor can still share a repeat, so they must stay in
        the same partition.
        """
        max_length = self._anchor_words
        lengths = sorted(
            {max_length, *(1 << power for power in range(max_length.bit_length()))}
        )
        return [xxhash64(substring_index("after", " ", length)) for length in lengths]

    def _extended_prefixes(self, paths: DataFrame, work: Workspace) -> DataFrame:
        """Extend the `prefix` of each `anchor` whose first word has an oversized subtree.

        Selects the shortest prefix with a small enough subtree, falling back to the full anchor.
        The anchor is flagged as `crowded` if its subtree is too large for a single task.
        """
        leaf_counts = work.store(paths.groupBy("path").agg(count("*").alias("leaves")))
        prefixes = leaf_counts.selectExpr("*", "posexplode(path) AS (step, prefix)")
        subtree_sizes = prefixes.groupBy("prefix").agg(F.sum("leaves").alias("size"))
        oversized = subtree_sizes.filter(
            col("size") > self.group_suffixes // _SUBTREES_PER_GROUP
        )
        oversized_by_path = lookup_join(
            prefixes, oversized, ["prefix"], "left_semi"
        ).groupBy("path", "leaves")
        extended_prefixes = oversized_by_path.count().selectExpr(
            "element_at(path, -1) AS anchor",
            "coalesce(get(path, int(count)), anchor) AS prefix",
            f"leaves > {self.group_suffixes} AS crowded",
        )
        return work.replace(leaf_counts, extended_prefixes)

    def _search_crowded(self, suffixes: DataFrame, work: Workspace) -> DataFrame:
        """Find repeats in skewed subtrees too large for one task, e.g. for a very common passage.

        Aggregations find the earliest document for each full path, which resolves exact duplicates,
        and then for each `min_words`-word window of the remaining paths. Both are keyed by hash.
        """

        def with_earliest_doc_id(df: DataFrame, words: Column) -> DataFrame:
            hashed = df.withColumn("node", xxhash64(words))
            earliest = hashed.groupBy("anchor", "node").agg(
                F.min("doc_id").alias("earliest")
            )
            return lookup_join(hashed, earliest, ["anchor", "node"])

        paths = suffixes.selectExpr(
            "doc_id",
            "anchor",
            "split(concat_ws(' ', nullif(before, ''), after), ' ') AS words",
            "position + size(split(after, ' ')) - size(words) AS start",
            "start + size(words) AS stop",
            "echo",
        )
        paths = work.store(with_earliest_doc_id(paths, col("words")))
        window_offset = explode(sequence(lit(0), size("words") - self.min_words))
        windows = (
            paths.filter("doc_id = earliest")
            .drop("earliest")
            .withColumn("shift", window_offset)
        )
        nodes = with_earliest_doc_id(
            windows, F.slice("words", col("shift") + 1, self.min_words)
        )
        start = col("start") + col("shift")
        nodes = nodes.withColumns({"start": start, "stop": start + self.min_words})
        duplicates = union_all([paths, nodes]).filter("doc_id > earliest")
        return duplicates.selectExpr("doc_id", "start", "stop + echo")


def _extract_anchors(min_words: int, width: int, batch: pa.RecordBatch) -> ColumnBatch:
    """Return each anchor's hash, its position and the word span of the windows that selected it.

    Repetitive text produces a run of identical suffixes. Only the first is kept, with the distance
    to the last stored in `echo`. Any repeat found at that suffix is extended by this distance.
    """
    words = split_words(batch["text"])
    word_hashes = words.hashes()
    phrase_hashes = hash_phrases(
        word_hashes, np.arange(len(word_hashes) - width + 1), width
    )
    # Store the position in the low bits to break ties in favor of the leftmost phrase.
    rolling_min = phrase_hashes >> 32 << 32 | np.arange(
        len(phrase_hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, min_words - width + 1 - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    min_positions = rolling_min[window_starts] & 0xFFFFFFFF
    run_starts = np.flatnonzero(mark_run_starts(min_positions))
    anchor_positions = min_positions[run_starts].astype(np.int64)
    span_starts = window_starts[run_starts]
    row_idx = np.searchsorted(words.offsets, anchor_positions, "right") - 1
    span_lengths = np.diff(run_starts, append=len(window_starts)) + min_words - 1
    keep_idx = np.flatnonzero(
        mark_run_starts(row_idx, hash_phrases(word_hashes, span_starts, span_lengths))
    )
    return {
        "anchor": phrase_hashes[anchor_positions[keep_idx]].view(np.int64),
        "doc_id": batch["doc_id"].take(row_idx[keep_idx]),
        "position": (anchor_positions - words.offsets[row_idx])[keep_idx],
        "back": (anchor_positions - span_starts)[keep_idx],
        "length": span_lengths[keep_idx],
        "echo": np.maximum.reduceat(anchor_positions, keep_idx)
        - anchor_positions[keep_idx],
    }


def _search_subtrees(
    min_words: int, width: int, suffixes: pa.Table
) -> Iterator[ColumnBatch]:
    before = _build_word_id_matrix(
        suffixes["before"], min_words - width, backwards=True
    )
    after = _build_word_id_matrix(suffixes["after"], min_words)
    doc_ids, positions, run_extents = (
        suffixes[c].to_numpy() for c in ("doc_id", "position", "echo")
    )
    left_extents, right_extents = find_repeat_extents(before, after, doc_ids, min_words)
    spans = {
        "doc_id": doc_ids,
        "start": positions - left_extents,
        "stop": positions + right_extents + run_extents,
    }
    yield {name: values[right_extents > 0] for name, values in spans.items()}


def _build_word_id_matrix(
    phrases: pa.ChunkedArray, width: int, backwards: bool = False
) -> np.ndarray:
    """Dictionary-encode each phrase as a zero-padded row of one-based word ids."""
    phrases = phrases.chunk(0)
    words = pc.split_pattern(pc.if_else(pc.equal(phrases, ""), None, phrases), " ")
    counts = words.value_lengths().fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(counts)), counts)
    col_idx = concat_ranges(0, counts)
    matrix = np.zeros((len(counts), width), np.int32)
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    matrix[row_idx, counts[row_idx] - 1 - col_idx if backwards else col_idx] = word_ids
    return matrix


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_stop)
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _remove_spans(batch: pa.RecordBatch) -> ColumnBatch:
    words = split_words(batch["text"])
    row_idx = pc.list_parent_indices(batch["repeats"]).to_numpy()
    start, stop = (
        words.offsets[row_idx] + positions
        for positions in batch["repeats"].flatten().flatten()
    )
    next_word_start = np.append(words.starts, len(words.data))[stop]
    removed_ranges = np.column_stack(
        (words.starts[start], np.minimum(next_word_start, words.bounds[row_idx + 1]))
    )

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(batch)).astype(np.int64)

    remaining_bytes = np.concatenate(np.split(words.data, removed_ranges.ravel())[::2])
    lengths = np.diff(words.bounds) - sum_per_row(
        removed_ranges[:, 1] - removed_ranges[:, 0]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": to_binary_array(remaining_bytes, offsets_of(lengths)),
        "n_words": words.counts,
        "n_removed": sum_per_row(stop - start),
    }
