"""Item-item dot products between two blocks of a sparse user-item matrix."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS_PER_BATCH = 2**16


class _BlockEntries(NamedTuple):
    """A block's matrix entries sorted by user. ``sizes`` holds the entry count for each user."""

    users: np.ndarray
    sizes: np.ndarray
    item_ids: np.ndarray
    items: np.ndarray
    units: np.ndarray
    asks: np.ndarray


def top_k_item_products(
    user_vectors: pa.Table, k: int, min_users: int, decimals: int
) -> pa.Table:
    """Return each query item's top ``k`` positive dot products with items in the other block.

    ``user_vectors`` has one row of ``item_ids, units, asks`` per ``user_id`` and ``block``, plus
    ``other_block``, which may equal ``block``. ``asks`` flags the query items. Products are rounded
    to ``decimals`` places for ranking, with ties broken by item id.
    """
    block_pairs = (
        user_vectors.group_by(["block", "other_block"]).aggregate([]).to_pylist()
    )
    blocks = {
        pair["block"]: _entries(user_vectors, pair["block"]) for pair in block_pairs
    }
    results = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    for pair in block_pairs:
        left = blocks[pair["block"]]
        right = blocks[pair["other_block"]]
        for left_items, right_items, n_common, sims in _iter_pair_products(
            left, right, min_users
        ):
            rounded = np.rint(sims * 10.0**decimals)
            order = np.lexsort([right_items, -rounded, left_items])
            top_k = order[
                np.arange(len(left_items)) - np.searchsorted(left_items, left_items) < k
            ]
            top_k = top_k[rounded[top_k] > 0]
            ids = left.item_ids[left_items[top_k]], right.item_ids[right_items[top_k]]
            results.append((*ids, n_common[top_k], sims[top_k]))
    columns = list(map(np.concatenate, zip(*results)))
    return pa.table(columns, names=["item_id", "other_id", "n_common", "sim"])


def _entries(vectors: pa.Table, block: int) -> _BlockEntries:
    vectors = vectors.filter(pc.equal(vectors["block"], block)).sort_by("user_id")
    ids, values, is_query = (
        pc.list_flatten(vectors[name]) for name in ("item_ids", "units", "asks")
    )
    item_ids = pc.unique(ids).sort()
    sizes = pc.list_value_length(vectors["units"])
    columns = (
        vectors["user_id"],
        sizes,
        item_ids,
        pc.index_in(ids, item_ids),
        values,
        is_query,
    )
    return _BlockEntries(*(column.to_numpy() for column in columns))


def _iter_pair_products(
    left: _BlockEntries, right: _BlockEntries, min_users: int
) -> Iterator[tuple]:
    """Yield batches of item pairs with their common-user counts and dot products.

    Self-pairs and pairs with fewer than ``min_users`` common users are excluded.
    """
    query_idx = np.flatnonzero(left.asks)
    query_idx = query_idx[np.argsort(left.items[query_idx], kind="stable")]
    items = left.items[query_idx].astype(np.int64)
    values = left.units[query_idx]
    user_idx = np.searchsorted(right.users, left.users).repeat(left.sizes)[query_idx]
    sizes = right.sizes[user_idx]
    ends = right.sizes.cumsum()[user_idx]
    item_starts = np.flatnonzero(np.diff(items, prepend=-1))
    batch_ids = (sizes.cumsum() - sizes)[item_starts] // _PRODUCTS_PER_BATCH
    batch_bounds = [
        *item_starts[np.flatnonzero(np.diff(batch_ids, prepend=-1))],
        len(items),
    ]
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        n = sizes[batch]
        entry_idx = (ends[batch] - n.cumsum()).repeat(n) + np.arange(n.sum())
        pair_keys = (items[batch] << 32).repeat(n) | right.items[entry_idx]
        pair_keys, pair_idx, n_common = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        sims = np.bincount(pair_idx, values[batch].repeat(n) * right.units[entry_idx])
        valid_idx = np.flatnonzero(n_common >= min_users)
        left_items, right_items = np.divmod(pair_keys[valid_idx], 2**32)
        not_self = left.item_ids[left_items] != right.item_ids[right_items]
        yield left_items[not_self], right_items[not_self], n_common[
            valid_idx[not_self]
        ], sims[valid_idx[not_self]]
