"""Benchmark contamination detection with spaced seeds, using only Spark built-ins.

A mask such as `111011` selects words from a short window and skips the rest, so its hash is
unaffected by a substitution at a skipped position. Seeds are generated at every position of the
documents and benchmark items, then joined on that hash. Each match gives a candidate alignment of a
document with an item, which is verified word by word.

Words are lower-cased runs of letters and digits; a null text has none. Texts are never truncated.
Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`
(`corpus.deduplicate_by_doc_id`). Duplicate items count once, and items with a null id are still
matched. Other columns are ignored. An empty benchmark leaves all documents clean.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelfold.llm import corpus
from reelfold.operators.joins import broadcast_if_small, lookup_join
from reelfold.storage.scratch import Workspace


@dataclass(frozen=True)
class SpacedSeeds:
    """Detects overlaps: `min_words` aligned matching words with at most `substitutions` in between.

    Shorter items allow `substitutions` mismatches per `min_words` of their length, rounded down.
    Items with fewer than `min_item_words` words are skipped because their matches can't be
    distinguished from chance. `masks` are rejected unless they detect every overlap of `min_words`,
    and are truncated for short items until they detect every overlap with those items too.
    """

    min_words: int = 13
    substitutions: int = 3
    min_item_words: int = 6
    masks: tuple[str, ...] = ("111011", "1101011")

    def __post_init__(self) -> None:
        patterns = []
        for length in range(self.min_words, self._span + 1):
            mismatches = combinations(range(1, length - 1), length - self.min_words)
            patterns += [
                set(range(length)).difference(positions) for positions in mismatches
            ]
        for match_positions in patterns:
            if not _any_mask_matches(self.masks, match_positions):
                raise ValueError(
                    f"the masks miss an overlap with equal words at {sorted(match_positions)}"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per overlapping alignment of a document with an item (`item_id`, `text`).

        Each row has `doc_id` and `item_id`, and describes the word range from the first overlap to
        the last: `doc_start` and `item_start` (0-based), `n_words`, and the match count `n_equal`.
        """
        with Workspace() as workspace:
            return workspace.keep(
                self._overlaps(corpus.documents(docs), benchmark, workspace)
            )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, matched `item_ids` and max `n_equal` per document."""
        docs = corpus.documents(docs)
        with Workspace() as workspace:
            overlaps_by_doc = self._overlaps(docs, benchmark, workspace).groupBy(
                "doc_id"
            )
            item_ids = sort_array(collect_set("item_id")).alias("item_ids")
            overlaps_by_doc = workspace.keep(
                overlaps_by_doc.agg(item_ids, F.max("n_equal").alias("n_equal"))
            )
        return corpus.attach(docs, overlaps_by_doc).selectExpr(
            "doc_id",
            "n_equal IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "zeroifnull(n_equal) AS n_equal",
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents with no benchmark overlap, preserving all columns."""
        return corpus.attach(
            corpus.deduplicate_by_doc_id(docs),
            self.overlaps(docs, benchmark),
            "left_anti",
        )

    @property
    def _span(self) -> int:
        """Overlap length in words, including all substitutions. Longer items are treated alike."""
        return self.min_words + self.substitutions

    def _needed(self, length: int) -> int:
        """Return the number of matches required for an item of `length` words, up to `_span`."""
        max_mismatches = min(
            length * self.substitutions // self.min_words, self.substitutions
        )
        return max(length - max_mismatches, 1)

    def _masks_for(self, length: int) -> tuple[str, ...]:
        """Return the longest prefixes of `masks` that detect every overlap at this item length."""
        if length >= self._span:
            return self.masks
        patterns = [
            set(positions)
            for positions in combinations(range(length), self._needed(length))
        ]
        candidates = (
            tuple(
                mask[: _get_mask_positions(mask)[:weight][-1] + 1]
                for mask in self.masks[:num_masks]
            )
            for weight in range(max(mask.count("1") for mask in self.masks), 1, -1)
            for num_masks in range(1, len(self.masks) + 1)
        )
        return next(
            (
                masks
                for masks in candidates
                if all(_any_mask_matches(masks, p) for p in patterns)
            ),
            ("1",),
        )

    def _overlaps(
        self, docs: DataFrame, benchmark: DataFrame, workspace: Workspace
    ) -> DataFrame:
        items = benchmark.select("item_id", _extract_words().alias("words")).distinct()
        items = items.selectExpr(
            "*", "monotonically_increasing_id() item", "size(words) length"
        )
        items = workspace.store(items.filter(col("length") >= self.min_item_words))

        # Shorter masks produce more false positives, so apply them only to items that need them.
        span = least("length", lit(self._span))
        masks_by_length = {
            n: self._masks_for(n) for (n,) in items.select(span).distinct().collect()
        }
        masks = sorted(set().union(*masks_by_length.values()) or self.masks)
        item_masks = {
            mask: span.isin([n for n in masks_by_length if mask in masks_by_length[n]])
            for mask in masks
        }
        item_seeds = self._seeds(items, item_masks, "item", "length")
        item_seeds = item_seeds.withColumnRenamed("position", "in_item")

        doc_masks = dict.fromkeys(masks, lit(True))
        doc_seeds = self._seeds(
            docs.select("doc_id", _extract_words().alias("words")), doc_masks, "doc_id"
        )
        hits = doc_seeds.join(broadcast_if_small(workspace.store(item_seeds)), "seed")
        alignment = expr("struct(item, length, position - in_item AS shift)")
        alignments = workspace.store(
            hits.groupBy("doc_id").agg(collect_set(alignment).alias("hits"))
        )

        candidate_docs = corpus.attach(docs, alignments, "inner").select(
            "*", _extract_words().alias("doc_words")
        )
        candidate_spans = candidate_docs.select("*", inline("hits")).selectExpr(
            "doc_id",
            "item",
            "greatest(shift, 0) AS doc_from",
            "greatest(-shift, 0) AS item_from",
            "slice(doc_words, doc_from + 1, length - item_from) AS aligned",
        )
        return self._verified(
            lookup_join(candidate_spans, broadcast_if_small(items), ["item"], "inner")
        )

    def _seeds(
        self, df: DataFrame, mask_conditions: dict[str, Column], *key_cols: str
    ) -> DataFrame:
        """Hash `words` under each mask whose condition holds, at every `position` where it fits."""
        word_hashes = col("hashes")
        position = col("position")
        hashed = df.select(
            *key_cols, transform("words", lambda w: xxhash64(w)).alias("hashes")
        )
        with_positions = hashed.withColumn(
            "position", explode(sequence(lit(0), size(word_hashes)))
        )
        seed_exprs = [
            when(
                condition & (position + len(mask) <= size(word_hashes)),
                xxhash64(
                    lit(mask_index),
                    *(word_hashes[position + i] for i in _get_mask_positions(mask)),
                ),
            )
            for mask_index, (mask, condition) in enumerate(mask_conditions.items())
        ]
        seeds = with_positions.select(
            *key_cols, "position", explode(array(seed_exprs)).alias("seed")
        )
        return seeds.filter("seed IS NOT NULL")

    def _verified(self, alignments: DataFrame) -> DataFrame:
        is_match = "aligned[at] = get(words, item_from + at)"
        required_by_length = ", ".join(
            str(self._needed(length)) for length in range(self._span + 1)
        )
        with_matches = alignments.selectExpr(
            "*",
            f"get(array({required_by_length}), least(size(words), {self._span})) AS needed",
            f"filter(sequence(0, size(aligned) - 1), at -> {is_match}) AS equal",
        )
        # An overlap starts wherever `needed` successive matches stay within the substitution limit.
        is_overlap_start = f"get(equal, n + needed - 1) - get(equal, n) < needed + {self.substitutions}"
        with_starts = with_matches.selectExpr(
            "*",
            f"filter(sequence(0, size(equal) - 1), n -> {is_overlap_start}) AS starts",
        )
        verified = with_starts.filter("size(starts) > 0").selectExpr(
            "*", "array_min(starts) AS first", "array_max(starts) + needed - 1 AS last"
        )
        return verified.selectExpr(
            "doc_id",
            "item_id",
            "doc_from + equal[first] AS doc_start",
            "item_from + equal[first] AS item_start",
            "equal[last] - equal[first] + 1 AS n_words",
            "last - first + 1 AS n_equal",
        )


def _extract_words() -> Column:
    return regexp_extract_all(
        lower(corpus.clean_text("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _any_mask_matches(masks: tuple[str, ...], positions: set[int]) -> bool:
    """Return whether any mask, at some offset, selects only words at the matching `positions`."""
    return any(
        {start + i for i in _get_mask_positions(mask)} <= positions
        for mask in masks
        for start in positions
    )


def _get_mask_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]
