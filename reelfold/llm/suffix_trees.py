"""Suffix subtrees for one group of suffixes, used to find repeated passages from deep nodes."""

from typing import NamedTuple

import numpy as np


class SuffixTree(NamedTuple):
    """A compact trie stored as a suffix array and its longest common prefix (LCP) array.

    An internal node of depth `d` is a maximal run of leaves whose `branch_depths` are at least `d`.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, suffixes: np.ndarray) -> "SuffixTree":
        """Build a tree from one row of word ids per suffix. Zero is a terminator and never matches."""
        rows = np.pad(suffixes, ((0, 0), (0, 1)))
        leaves = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
        rows = rows[leaves]
        is_mismatch = (rows[1:] != rows[:-1]) | (rows[1:] == 0)
        return cls(leaves, np.concatenate(([0], is_mismatch.argmax(axis=1))))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the node id of each suffix's shallowest ancestor at `depth` or deeper."""
        node_ids = np.empty_like(self.leaves)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def find_repeat_extents(
    left_contexts: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of an earlier document extend left and right of each suffix's start.

    `left_contexts` holds the words preceding each suffix, nearest first. Leaves below a node of
    depth `d` form a long enough repeat if they also share `min_words - d` words to the left, which
    is checked with a tree of the left contexts. Both extents are 0 if there is no such repeat.
    """
    forward_tree = SuffixTree.build(suffixes)
    backward_tree = SuffixTree.build(left_contexts)
    left_extents, right_extents = np.zeros((2, len(doc_ids)), np.int64)
    doc_order = np.argsort(doc_ids)
    for left_depth in range(left_contexts.shape[1] + 1):
        right_depth = min_words - left_depth
        node_keys = (
            forward_tree.nodes_at(right_depth) << 32
            | backward_tree.nodes_at(left_depth)
        )[doc_order]
        _, first_indices, group_ids = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        repeats = doc_order[
            doc_ids[doc_order] > doc_ids[doc_order[first_indices]][group_ids]
        ]
        left_extents[repeats], right_extents[repeats] = left_depth, np.maximum(
            right_extents[repeats], right_depth
        )
    return left_extents, right_extents
