"""Binary encoding that packs many users' movie lists into one value, at two bytes per movie.

Each row holds the lists for one user cohort and one movie block. `codes` stores each movie as an
offset from `first_code`, with the last entry of each list bitwise complemented. `meets` is a bitmap
over `other_blocks` and lists, with a bit set if the list's user has another movie in that block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PACKED_SCHEMA = "cohort long, block long, first_code long, codes binary"
LIST_SCHEMA = f"{_PACKED_SCHEMA}, other_blocks array<long>, meets binary"
REPLICA_SCHEMA = f"{_PACKED_SCHEMA}, other_block long"

# The codes of one block must lie within a range of this size.
CODE_RANGE = 2**15

_ENTRY_DTYPE = np.dtype("<i2")


def pack(cohort: pa.Table) -> pa.Table:
    """Deduplicate a cohort's (`user_id`, `block`, `code`) rows and pack them as `LIST_SCHEMA`."""
    users = (
        cohort["user_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    blocks, block_indices = np.unique(cohort["block"].to_numpy(), return_inverse=True)
    codes = cohort["code"].to_numpy()
    membership = np.zeros((len(blocks), users.max() + 1), bool)
    membership[block_indices, users] = True
    # Sort users in the same order in every block so their lists can be paired by position later.
    sort_key = (
        block_indices * membership.shape[1] + users
    ) * CODE_RANGE + codes % CODE_RANGE
    _, unique_indices = np.unique(sort_key, return_index=True)
    indices_by_block = np.split(
        unique_indices, np.cumsum(np.bincount(block_indices[unique_indices]))[:-1]
    )
    rows = []
    for block_index, row_indices in enumerate(indices_by_block):
        list_ends = np.flatnonzero(np.diff(users[row_indices], append=-1))
        first_code = codes[row_indices].min()
        packed = (codes[row_indices] - first_code).astype(_ENTRY_DTYPE)
        packed[list_ends] = ~packed[list_ends]
        pair_mask = membership[:, users[row_indices[list_ends]]]
        pair_mask[block_index] = _get_list_lengths(packed) > 1
        has_pairs = pair_mask.any(axis=1)
        rows.append(
            {
                "cohort": cohort["cohort"][0].as_py(),
                "block": blocks[block_index],
                "first_code": first_code,
                "codes": packed.tobytes(),
                "other_blocks": blocks[has_pairs],
                "meets": np.packbits(pair_mask[has_pairs]).tobytes(),
            }
        )
    return pa.Table.from_pylist(rows)


def copies(
    batches: Iterator[pa.RecordBatch], own_block: bool
) -> Iterator[pa.RecordBatch]:
    """Replicate each list for the blocks it pairs with, yielding `REPLICA_SCHEMA` batches.

    Emits only same-block replicas if `own_block` is true, otherwise only cross-block replicas.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        packed, other_blocks = (
            np.frombuffer(row["codes"], _ENTRY_DTYPE),
            row["other_blocks"],
        )
        lengths = _get_list_lengths(packed)
        bits = np.unpackbits(np.frombuffer(row["meets"], np.uint8)).view(bool)
        pair_mask = bits[: len(other_blocks) * len(lengths)].reshape(
            len(other_blocks), len(lengths)
        )
        header = {name: row[name] for name in ("cohort", "block", "first_code")}
        replicas = [
            header
            | {
                "codes": packed[np.repeat(list_mask, lengths)].tobytes(),
                "other_block": other_block,
            }
            for other_block, list_mask in zip(other_blocks, pair_mask)
            if (other_block == row["block"]) == own_block
        ]
        if replicas:
            yield pa.RecordBatch.from_pylist(replicas)


def unpack(
    replicas: pa.Table, block: int, base_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the lists of `block`, in cohort order, into `base_code` offsets and list lengths."""
    rows = replicas.filter(pc.equal(replicas["block"], block)).sort_by("cohort")
    chunks = [np.frombuffer(codes, _ENTRY_DTYPE) for codes in rows["codes"].to_pylist()]
    offsets = (rows["first_code"].to_numpy() - base_code).astype(_ENTRY_DTYPE)
    packed = np.concatenate(chunks)
    entries = np.maximum(packed, ~packed) + np.repeat(
        offsets, [len(chunk) for chunk in chunks]
    )
    return entries, _get_list_lengths(packed)


def _get_list_lengths(packed: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(packed < 0), prepend=-1)
