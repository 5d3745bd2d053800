"""Compute tag profiles for one partition of users from their ratings and the rated items' tags.

Each partition arrives as Parquet blobs of two tables: ``ratings``, with ``user_id, item_id,
rating``, and ``tags``, with ``item_id, tag, freq`` and any additional tag attributes.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tagloom.functions.parcels import (
    Batches,
    dense_ranks,
    deserialize_tables,
    run_starts,
)

# Pickle this module by value so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTRIBUTIONS_PER_BATCH = 2**16

_WEIGHTS_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "tag": pa.string(), "weight": pa.float64()}
)


@dataclass(frozen=True)
class ContributionBatch:
    """Contributions for a batch of users: one per (user, item, tag), sorted by user and tag.

    ``pairs`` holds the start offset in ``rows`` of each distinct (user, item) pair. ``pair`` and
    ``freq`` hold each contribution's pair index and tag frequency. Contributions with the same
    user and tag form a profile *entry*, described by ``starts, users, codes``. Each code is a row
    index into ``vocabulary``.
    """

    rows: pa.Table
    pairs: np.ndarray
    pair: np.ndarray
    freq: np.ndarray
    starts: np.ndarray
    users: np.ndarray
    codes: np.ndarray
    vocabulary: pa.RecordBatch

    def over_rows(self, values: pa.ChunkedArray) -> np.ndarray:
        """Sum row-level ``values`` by (user, item) pair and return each contribution's pair sum."""
        return np.add.reduceat(values.to_numpy(), self.pairs)[self.pair]

    def rating_sums(self) -> np.ndarray:
        """Return the sum of ratings for each contribution."""
        return self.over_rows(self.rows["rating"].fill_null(0.0))

    def n_ratings(self) -> np.ndarray:
        """Return the number of non-null ratings for each contribution."""
        return self.over_rows(self.rows["rating"].is_valid().cast(pa.int64()))

    def per_entry(self, values: np.ndarray) -> np.ndarray:
        """Sum contribution-level ``values`` by entry."""
        return np.add.reduceat(values, self.starts)

    def sizes(self) -> np.ndarray:
        """Return the number of contributions in each entry."""
        return np.diff(self.starts, append=len(self.pair))

    def weights(self) -> np.ndarray:
        """Return each entry's weight: the sum of rating times tag frequency."""
        return self.per_entry(self.rating_sums() * self.freq) + 0.0


def iter_contributions(tables: dict[str, pa.Table]) -> Iterator[ContributionBatch]:
    """Pop ``tags`` and ``ratings`` from ``tables`` and yield contribution batches in user order."""
    if "tags" not in tables:
        return
    tagged_items, offsets, codes, freqs, vocabulary = _index_item_tags(
        tables.pop("tags")
    )
    ratings = tables.pop("ratings")
    ratings = ratings.filter(pc.is_in(ratings["item_id"], pa.array(tagged_items)))
    ratings = ratings.sort_by([("user_id", "ascending"), ("item_id", "ascending")])
    users, items = (ratings[name].to_numpy() for name in ("user_id", "item_id"))
    item_idx = np.searchsorted(tagged_items, items)
    ends = offsets[item_idx + 1]
    sizes = np.diff(offsets)[item_idx]
    user_starts = run_starts(users)
    batch_starts = user_starts[
        run_starts((sizes.cumsum() - sizes)[user_starts] // _CONTRIBUTIONS_PER_BATCH)
    ]
    for batch in map(slice, batch_starts, [*batch_starts[1:], len(users)]):
        pair_starts = run_starts(users[batch], items[batch])
        user_ids, user_idx = np.unique(users[batch][pair_starts], return_inverse=True)
        n = sizes[batch][pair_starts]
        tag_idx = (ends[batch][pair_starts] - n.cumsum()).repeat(n) + np.arange(n.sum())
        keys = (user_idx << 32).repeat(n) | codes[tag_idx]
        order = np.argsort(keys)
        keys = keys[order]
        tag_idx = tag_idx[order]
        pair_idx = np.arange(len(n)).repeat(n)[order]
        entry_starts = run_starts(keys)
        entries = (
            entry_starts,
            user_ids[keys[entry_starts] >> 32],
            codes[tag_idx[entry_starts]],
        )
        yield ContributionBatch(
            ratings[batch], pair_starts, pair_idx, freqs[tag_idx], *entries, vocabulary
        )


def _index_item_tags(tags: pa.Table) -> tuple:
    """Build a CSR-style index of item ids, offsets, tag codes, frequencies and the vocabulary."""
    items = tags["item_id"].to_numpy()
    codes = dense_ranks(tags["tag"])
    row_by_code = np.empty(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    vocabulary = (
        tags.drop_columns(["item_id", "freq"]).take(row_by_code).combine_chunks()
    )
    order = np.argsort(items, kind="stable")
    item_starts = run_starts(items[order])
    freqs = tags["freq"].to_numpy()[order]
    offsets = np.append(item_starts, len(items))
    return (
        items[order[item_starts]],
        offsets,
        codes[order],
        freqs,
        vocabulary.to_batches()[0],
    )


def sum_profiles(parcels: Batches) -> Batches:
    """Aggregate contributions into one ``user_id, entries`` row per user, sorted by user."""
    for batch in iter_contributions(deserialize_tables(parcels)):
        tags, n_ratings = batch.vocabulary.take(batch.codes), batch.n_ratings()
        fields = {
            "tag": tags["tag"],
            "weight": batch.weights(),
            "exposure": batch.per_entry(n_ratings * batch.freq),
            "n_ratings": batch.per_entry(n_ratings),
            "n_items": batch.sizes(),
            **{attribute: tags[attribute] for attribute in tags.column_names[1:]},
        }
        user_starts = run_starts(batch.users)
        offsets = np.append(user_starts, len(batch.users)).astype(np.int32)
        entries = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        yield pa.record_batch({"user_id": batch.users[user_starts], "entries": entries})


def explain_profiles(parcels: Batches) -> Batches:
    """Yield ``user_id, item_id, tag, freq, n_ratings, contribution`` for each user's top tag."""
    for batch in iter_contributions(deserialize_tables(parcels)):
        weights = batch.weights()
        user_starts = run_starts(batch.users)
        max_weights = np.maximum.reduceat(weights, user_starts).repeat(
            np.diff(user_starts, append=len(weights))
        )
        # Treat NaN as greater than any number, matching Spark's sort order.
        tied_entries = np.flatnonzero((weights == max_weights) | np.isnan(weights))
        top_entries = tied_entries[run_starts(batch.users[tied_entries])]
        entry_idx = np.arange(len(weights)).repeat(batch.sizes())
        top_idx = np.flatnonzero(np.isin(entry_idx, top_entries))
        columns = {
            "user_id": batch.users[entry_idx[top_idx]],
            "item_id": batch.rows["item_id"]
            .take(batch.pairs[batch.pair[top_idx]])
            .combine_chunks(),
            "tag": batch.vocabulary["tag"].take(batch.codes[entry_idx[top_idx]]),
            "freq": batch.freq[top_idx],
            "n_ratings": batch.n_ratings()[top_idx],
            "contribution": batch.rating_sums()[top_idx] * batch.freq[top_idx],
        }
        yield pa.record_batch(columns)


def list_weights(parcels: Batches) -> Batches:
    """Yield ``user_id, tag, weight`` sorted by user and tag.

    Any precomputed ``weights`` for other users are merged into the output.
    """
    tables = deserialize_tables(parcels)
    sort_keys = [("user_id", "ascending"), ("tag", "ascending")]
    precomputed = tables.pop("weights", _WEIGHTS_SCHEMA.empty_table()).sort_by(
        sort_keys, null_placement="at_start"
    )
    precomputed_users = precomputed["user_id"].to_numpy()
    merge_start = 0
    for batch in iter_contributions(tables):
        tags = batch.vocabulary["tag"].take(batch.codes)
        table = pa.table([batch.users, tags, batch.weights()], schema=_WEIGHTS_SCHEMA)
        if (
            merge_end := np.searchsorted(precomputed_users, batch.users[-1])
        ) > merge_start:
            table = pa.concat_tables(
                [table, precomputed[merge_start:merge_end]]
            ).sort_by("user_id")
            merge_start = merge_end
        yield from table.to_batches(_CONTRIBUTIONS_PER_BATCH)
    yield from precomputed[merge_start:].to_batches(_CONTRIBUTIONS_PER_BATCH)


def match_profiles(parcels: Batches) -> Batches:
    """Yield ``user_id, item_id, n_tags, weight, exposure`` for each pair with a null-rating row.

    Sums cover the tags shared by the item and the user's profile. Pairs with no shared tags are
    omitted.
    """
    for batch in iter_contributions(deserialize_tables(parcels)):
        n_ratings = batch.n_ratings()
        entry_idx = np.arange(len(batch.starts)).repeat(batch.sizes())
        is_query = batch.over_rows(batch.rows["rating"].is_null().cast(pa.int64())) > 0
        shared_idx = np.flatnonzero(
            is_query & (batch.per_entry(n_ratings) > 0)[entry_idx]
        )
        if not len(shared_idx):
            continue
        pairs, pair_idx, n_tags = np.unique(
            batch.pair[shared_idx], return_inverse=True, return_counts=True
        )
        matches = batch.rows.select(["user_id", "item_id"]).take(batch.pairs[pairs])
        matches = matches.append_column("n_tags", pa.array(n_tags))
        measures = {
            "weight": batch.weights(),
            "exposure": batch.per_entry(n_ratings * batch.freq),
        }
        for name, values in measures.items():
            sums = np.bincount(
                pair_idx,
                batch.freq[shared_idx]
                * values[entry_idx[shared_idx]].astype(np.float64),
            )
            matches = matches.append_column(name, pa.array(sums))
        yield from matches.to_batches()
