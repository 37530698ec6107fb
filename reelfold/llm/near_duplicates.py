"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Each shingle set is sorted by ascending frequency. If two sets match, their prefixes share at least
one shingle; if each prefix is extended by `m - 1` shingles, they share at least `m`. Each document
uses the `m` with the lowest estimated cost: a longer prefix means more posting lists to scan, but
fewer candidates to verify. See Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).

A document's shingle set contains its distinct n-grams of `shingle_words` words, with A-Z
lowercased. A shorter document yields a single shingle. A document with no words or null text has
an empty set and matches nothing. Shingles are compared as 64-bit hashes, and texts are never
truncated. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`
(`corpus.deduplicate_by_doc_id`). Other columns are ignored, and empty input gives an empty result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from reelfold.llm import corpus
from reelfold.llm.arrays import offsets_of, concat_ranges
from reelfold.llm.batches import ColumnBatch, map_text_batches
from reelfold.llm.token_sets import COUNT_SLOTS, Jaccard, Tokens, count_tokens
from reelfold.llm.words import hash_phrases, split_words
from reelfold.operators.components import connected_components
from reelfold.operators.joins import lookup_join, tiled_join
from reelfold.storage.scratch import Workspace

# Number of 64-bit words in a parity signature. This is enough to prune most near misses of up to
# about 700 shingles before verification.
_NUM_PARITIES = 4


@dataclass(frozen=True)
class ShingleJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    The remaining settings only affect performance: `max_matches` is the largest `m` considered,
    `count_slots` is the size of the frequency table used to sort shingles, and `tile` is the number
    of entries from one posting list that are compared in a task.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    max_matches: int = 6
    count_slots: int = COUNT_SLOTS
    tile: int = 512

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

        `component_id` is the smallest id in the connected component, and `class_id` is the smallest
        id with an identical shingle set. A large cluster of near-duplicates has too many edges to
        enumerate, so the first pass compares documents only with each shingle's most representative
        document, which connects most clusters. A second pass searches all pairs still in different
        components, so no connection is missed.
        """
        docs = corpus.documents(docs)
        with Workspace() as work:
            doc_classes, index = self._index(docs, work)
            leader_rank = struct(col("reach") / col("size"), -col("doc_id"))
            leader_pairs = self._links(
                docs, index.withColumn("rank", leader_rank), work, leaders_only=True
            )
            components = connected_components(_pairs_to_edges(leader_pairs))

            component_sizes = components.groupBy("low").count()
            all_members = components.union(component_sizes.select("low", "low"))
            labels = lookup_join(
                all_members, component_sizes, ["low"]
            ).withColumnRenamed("high", "doc_id")
            component_rank = struct(zeroifnull("count"), coalesce("low", "doc_id"))
            ranked = corpus.attach(index, work.store(labels)).withColumn(
                "rank", component_rank
            )
            remaining_pairs = self._links(docs, ranked.drop("low", "count"), work)
            if not remaining_pairs.isEmpty():
                components = connected_components(
                    components.union(_pairs_to_edges(remaining_pairs))
                )

            labeled = lookup_join(
                work.keep(doc_classes), components.toDF("class_id", "low"), ["class_id"]
            )
            return labeled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(low, class_id) AS component_id",
                "class_id",
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges (`high`, `low`) between classes, and each document's class.

        A class is a group of documents with identical shingle sets.
        """
        docs = corpus.documents(docs)
        with Workspace() as work:
            doc_classes, index = self._index(docs, work)
            pairs = self._links(docs, index.withColumn("rank", col("doc_id")), work)
            return _pairs_to_edges(work.keep(pairs)), work.keep(doc_classes)

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` in each component, preserving all columns."""
        with Workspace() as work:
            duplicate_ids = (
                self.components(docs).filter("doc_id != component_id").select("doc_id")
            )
            return corpus.attach(
                corpus.deduplicate_by_doc_id(docs),
                work.keep(duplicate_ids),
                "left_anti",
            )

    @property
    def _jaccard(self) -> Jaccard:
        return Jaccard.at_least(self.similarity)

    def _index(self, docs: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
        """Return each document's class and an inverted index of shared prefix shingles."""
        shingle_fn = partial(_hash_shingles, self.shingle_words)
        frequencies = count_tokens(docs, shingle_fn, self.count_slots)
        jaccard = self._jaccard
        extension = self.max_matches - 1

        def compute_signatures(batch: pa.RecordBatch) -> ColumnBatch:
            shingle_sets = shingle_fn(batch["text"]).rarest_first(frequencies.value)
            max_prefix_lengths = jaccard.prefix_length(shingle_sets.sizes) + extension
            return {
                "doc_id": batch["doc_id"],
                "size": shingle_sets.sizes,
                "fingerprint": shingle_sets.fingerprints(),
                "prefix": shingle_sets.first(max_prefix_lengths).as_lists(),
                "parity": shingle_sets.parities(_NUM_PARITIES).tolist(),
            }

        schema = """doc_id long, size long, fingerprint binary,
            prefix array<long>, parity array<long>"""
        signatures = work.store(map_text_batches(docs, compute_signatures, schema))
        frequencies.unpersist()
        classes = (
            signatures.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        doc_classes = work.store(
            lookup_join(signatures, classes, ["fingerprint"]).selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS class_id"
            )
        )
        deduplicated = corpus.attach(
            signatures, doc_classes.filter("doc_id != class_id"), "left_anti"
        )
        postings = deduplicated.selectExpr(
            "doc_id", "size", "posexplode(prefix) AS (position, token)"
        )
        token_counts = postings.groupBy("token").agg((count("*") - 1).alias("others"))
        # The number of shared shingles grows with the corpus, so never broadcast them.
        token_counts = work.store(token_counts.filter("others > 0")).hint("merge")
        shared_postings = lookup_join(postings, token_counts, ["token"], "inner")
        index = self._with_matches(shared_postings).join(
            signatures.select("doc_id", "parity"), "doc_id"
        )
        return doc_classes, work.replace(signatures, index)

    def _with_matches(self, shared_postings: DataFrame) -> DataFrame:
        """Add each document's lowest-cost `matches` value and its `reach`.

        `reach` is the shingle count minus the prefix shingles that occur in no other prefix. It is
        not an upper bound on overlap, since another document may contain those shingles outside its
        prefix. However, if `reach` is below the minimum size of a matching set, too few postings
        remain to supply the required prefix matches, so the document is pruned.

        Scanning a posting list costs one unit per entry, and verifying a candidate costs one per
        shingle. Overlapping shingles mostly occur in the same documents, so the length of the m-th
        longest list estimates how many documents appear in m lists.
        """
        size = col("size")
        posting = struct("position", "token", "others")
        min_prefix_length = self._jaccard.prefix_length(size)

        def estimate_cost(matches: Column) -> Column:
            lengths = F.filter(
                "entries", lambda e: e.position < min_prefix_length + matches - 1
            ).others
            scan_cost = aggregate(
                lengths, lit(0.0), lambda total, length: total + length
            )
            num_candidates = zeroifnull(
                get(sort_array(lengths, asc=False), matches - 1)
            )
            return struct(
                (scan_cost + size * num_candidates).alias("cost"),
                matches.alias("matches"),
            )

        match_limit = least(
            lit(self.max_matches), self._jaccard.smallest_partner(size)
        ).cast("int")
        num_unshared = least(size, min_prefix_length + self.max_matches - 1) - F.size(
            "entries"
        )
        postings_by_doc = shared_postings.groupBy("doc_id").agg(
            F.max(size).alias("size"), collect_list(posting).alias("entries")
        )
        with_matches = postings_by_doc.withColumns(
            {
                "matches": array_min(
                    transform(sequence(lit(1), match_limit), estimate_cost)
                ).matches,
                "reach": size - num_unshared,
            }
        )
        eligible_docs = with_matches.filter(
            col("reach") >= self._jaccard.smallest_partner(size)
        )
        return eligible_docs.select("*", inline("entries")).drop("entries", "others")

    def _links(
        self,
        docs: DataFrame,
        index: DataFrame,
        work: Workspace,
        leaders_only: bool = False,
    ) -> DataFrame:
        """Return verified pairs of a document and a higher-ranked one that shares a shingle."""
        rank_bounds = index.groupBy("token").agg(
            F.max("rank").alias("top"), F.min("rank").alias("end")
        )
        mixed_rank_postings = lookup_join(
            index, rank_bounds.filter("top != end"), ["token"], "inner"
        )
        postings = work.store(
            mixed_rank_postings.select(*index.columns, expr("rank = top AS leads"))
        )
        prefix_length = self._jaccard.prefix_length(col("size")) + col("matches") - 1
        probes = postings.filter(~col("leads") & (col("position") < prefix_length))
        targets = postings.toDF(
            *(c if c == "token" else f"other_{c}" for c in postings.columns)
        )
        if leaders_only:
            joined = lookup_join(
                probes, targets.filter("other_leads"), ["token"], "inner"
            )
        else:
            joined = tiled_join(probes, targets, "token", self.tile)
        match_counts = (
            joined.filter(self._may_match())
            .groupBy("doc_id", "other_doc_id", "matches")
            .count()
        )
        candidate_pairs = work.store(
            match_counts.filter("count >= matches").select("doc_id", "other_doc_id")
        )

        candidate_ids = candidate_pairs.selectExpr(
            "explode(array(doc_id, other_doc_id)) AS doc_id"
        )
        candidate_docs = corpus.attach(docs, candidate_ids.distinct(), "left_semi")
        shingle_fn = partial(_build_shingle_lists, self.shingle_words)
        shingle_sets = work.store(
            map_text_batches(
                candidate_docs, shingle_fn, "doc_id long, tokens array<long>"
            )
        )
        return work.replace(
            shingle_sets,
            self._jaccard.verified(candidate_pairs, shingle_sets, ["doc_id"]),
        )

    def _may_match(self) -> Column:
        """Return whether a shared shingle can be among the first `matches` of a similar pair."""
        min_overlap = self._jaccard.overlap(col("size"), col("other_size"))
        hamming_distances = [
            expr(f"bit_count(parity[{i}] ^ other_parity[{i}])")
            for i in range(_NUM_PARITIES)
        ]
        num_remaining = expr("least(size - position, other_size - other_position)")
        return (
            (col("rank") < col("other_rank"))
            & (num_remaining + col("matches") > min_overlap)
            & (expr("size + other_size") - sum(hamming_distances) >= 2 * min_overlap)
            & (self._largest_overlap() >= min_overlap)
        )

    def _largest_overlap(self) -> Column:
        """Return an upper bound on the number of shingles a pair can share.

        Each shared shingle is either in both prefixes or after the prefix that ends first in sort
        order. That prefix may belong to either document, so the bound uses the longer suffix.
        """
        suffix_length, other_suffix_length = (
            greatest(
                self._jaccard.smallest_partner(col(size_col)) - self.max_matches, lit(0)
            )
            for size_col in ("size", "other_size")
        )
        max_prefix_overlap = least(
            col("reach") - suffix_length, col("other_reach") - other_suffix_length
        )
        return max_prefix_overlap + greatest(suffix_length, other_suffix_length)


def _hash_shingles(width: int, texts: pa.Array) -> Tokens:
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return Tokens(
        hash_phrases(words.hashes(), starts, widths.repeat(counts)), offsets_of(counts)
    )


def _build_shingle_lists(width: int, batch: pa.RecordBatch) -> ColumnBatch:
    return {
        "doc_id": batch["doc_id"],
        "tokens": _hash_shingles(width, batch["text"]).as_lists(),
    }


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "greatest(doc_id, other_doc_id) AS high", "least(doc_id, other_doc_id) AS low"
    )
