"""NumPy kernels run inside Arrow-batched tasks.

A user's score vector against a catalog-sized matrix M is the sum of M's rows for the
items the user holds (X(u) . M). The kernels take a batch of users with their item
lists, add up the rows of each user and keep the top k per user, ties to the smaller item
index. When M holds integers (fixed-point similarities) every
partial sum stays below 2^53, so float64 sums are exact in any order and ``integral``
turns them back into int64 for exact ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

#: Scores held at a time: few enough for the processor's cache.
MAX_BLOCK_CELLS = 1_000_000
#: Pairs of items formed at a time.
MAX_PAIRS = 1_000_000


def _item_lists(series: pd.Series) -> list[np.ndarray]:
    return [np.asarray(v, dtype=np.int64) if v is not None else np.empty(0, dtype=np.int64) for v in series]


def _blocks(lists: list[np.ndarray], n_cols: int) -> Iterator[tuple[int, int]]:
    """Cut users into consecutive blocks whose scores fit the cell budget."""
    size = max(1, MAX_BLOCK_CELLS // max(1, n_cols))
    for start in range(0, len(lists), size):
        yield start, min(start + size, len(lists))


def block_scores(lists: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Score rows for a block of users: out[b] = sum of matrix[i] over i in lists[b].

    Histories are sparse, so a user's rows are gathered and added rather than multiplied as a
    mostly-zero dense block. One user's rows fit the cache, those of many users do not.
    """
    out = np.zeros((len(lists), matrix.shape[1]), dtype=matrix.dtype)
    for row, items in zip(out, lists):
        np.add.reduce(matrix.take(items, axis=0), axis=0, out=row)
    return out


def count_pairs(batches: Iterator[pa.RecordBatch], items: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(item_idx, neighbor_idx, n_both) with item_idx <= neighbor_idx: how many users hold both.

    The rows (user_idx, item_idx) come sorted, and a user's may be spread over several batches.
    ``items`` are the sorted ids of all items; the counts are held as a dense matrix.
    """
    counts = np.zeros(len(items) ** 2, dtype=np.int64)
    user, place = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        user = np.concatenate((user, batch.column("user_idx").to_numpy()))
        place = np.concatenate((place, np.searchsorted(items, batch.column("item_idx").to_numpy())))
        # The last user's rows may go on in the next batch.
        whole = np.searchsorted(user, user[-1:])[0] if len(user) else 0
        _add_pairs(counts, user[:whole], place[:whole], len(items))
        user, place = user[whole:], place[whole:]
    _add_pairs(counts, user, place, len(items))
    found = np.flatnonzero(counts)
    for start in range(0, len(found), MAX_PAIRS):
        pairs = found[start:start + MAX_PAIRS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items[pairs // len(items)]), pa.array(items[pairs % len(items)]), pa.array(counts[pairs])],
            names=["item_idx", "neighbor_idx", "n_both"])


def _add_pairs(counts: np.ndarray, user: np.ndarray, place: np.ndarray, n_items: int) -> None:
    """Count each row with itself and with the later rows of the same user."""
    n_partners = np.searchsorted(user, user, side="right") - np.arange(len(user))
    total = np.cumsum(n_partners)
    cuts = [0, *np.searchsorted(total, range(MAX_PAIRS, int(n_partners.sum()), MAX_PAIRS)), len(user)]
    for start, end in pairwise(cuts):
        n = n_partners[start:end]
        first = np.repeat(np.arange(start, end), n)
        later = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        np.add.at(counts, place[first] * n_items + place[first + later], 1)


def top_k_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k best columns per row: score descending, then index ascending."""
    n = scores.shape[1]
    k = min(k, n)
    if k == 0:
        return np.empty((scores.shape[0], 0), dtype=np.int64)
    if np.issubdtype(scores.dtype, np.integer):
        shift = int(n).bit_length()
        lo, hi = int(scores.min()), int(scores.max())
        if max(abs(lo), abs(hi)) < (1 << (62 - shift)):
            key = (scores << shift) + (n - 1 - np.arange(n, dtype=np.int64))
            part = np.argpartition(-key, k - 1, axis=1)[:, :k]
            picked = np.take_along_axis(key, part, axis=1)
            order = np.argsort(-picked, axis=1)
            return np.take_along_axis(part, order, axis=1)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def score_top_k(batches: Iterator[pd.DataFrame], matrix: np.ndarray, k: int, scale: float,
                user_col: str = "user_idx", items_col: str = "items", depth_col: str | None = None,
                integral: bool = False, first_item: int = 0) -> Iterator[pd.DataFrame]:
    """Top-k rows (user, item_idx, score_fp, score, rank) for each input user.

    The matrix holds the columns of the items from ``first_item`` on. With ``depth_col`` each user keeps its own number of rows (at most ``k``).
    """
    for pdf in batches:
        if pdf.empty:
            continue
        users = pdf[user_col].to_numpy()
        lists = _item_lists(pdf[items_col])
        depths = pdf[depth_col].to_numpy() if depth_col else None
        for lo, hi in _blocks(lists, matrix.shape[1]):
            scores = block_scores(lists[lo:hi], matrix)
            if integral:
                scores = np.rint(scores).astype(np.int64)
            kk_max = k if depths is None else int(min(k, depths[lo:hi].max()))
            top = top_k_rows(scores, kk_max)
            kk = top.shape[1]
            picked = np.take_along_axis(scores, top, axis=1)
            out = pd.DataFrame({
                user_col: np.repeat(users[lo:hi], kk).astype(np.int32),
                "item_idx": (top.reshape(-1) + first_item).astype(np.int32),
                "score_fp": picked.reshape(-1).astype(np.int64) if np.issubdtype(picked.dtype, np.integer)
                else np.zeros(picked.size, dtype=np.int64),
                "score": (picked.reshape(-1) / scale).astype(np.float64),
                "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), hi - lo),
            })
            if depths is not None:
                out = out[out["rank"].to_numpy() <= np.repeat(depths[lo:hi], kk)]
            yield out


def score_all(batches: Iterator[pd.DataFrame], matrix: np.ndarray, scale: float, min_abs: float,
              user_col: str = "user_idx", items_col: str = "items", integral: bool = False,
              first_item: int = 0) -> Iterator[pd.DataFrame]:
    """Every (user, item_idx, score) whose |score| exceeds ``min_abs``."""
    for pdf in batches:
        if pdf.empty:
            continue
        users = pdf[user_col].to_numpy()
        lists = _item_lists(pdf[items_col])
        for lo, hi in _blocks(lists, matrix.shape[1]):
            raw = block_scores(lists[lo:hi], matrix)
            scores = (np.rint(raw) if integral else raw) / scale
            rows, cols = np.nonzero(np.abs(scores) > min_abs)
            yield pd.DataFrame({
                user_col: users[lo:hi][rows].astype(np.int32),
                "item_idx": (cols + first_item).astype(np.int32),
                "score": scores[rows, cols],
            })
