"""Executor-side scoring of a batch of listeners against one page of an artist chart."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.session import register_pickle_by_value

# Upper bound on the relative rounding difference between sums of the same non-negative products.
SCORE_TOLERANCE = 1e-6

SCORED_SCHEMA = "listener_id bigint, artist_id string, score double"

_MAX_SCORES_PER_BATCH = 1 << 19


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _score_top_candidates(listeners: pa.Table, page: pa.Table, count: int) -> pa.Table:
    """Select candidate pairs with a matrix product, then rescore them by sequential summation."""
    listener_factors = _to_matrix(listeners["taste"])
    artist_factors = _to_matrix(page["factors"])
    prior = page["prior"].to_numpy()
    approx_scores = (
        listener_factors.astype(float) @ artist_factors.astype(float).T + prior
    )
    known_rows = np.repeat(
        np.arange(len(listeners)), pc.list_value_length(listeners["known"]).to_numpy()
    )
    known_cols = pc.index_in(
        pc.list_flatten(listeners["known"]), page["artist_id"]
    ).to_numpy()
    approx_scores[known_rows, known_cols] = -np.inf
    thresholds = listeners["floor"].to_numpy().copy()
    over_limit = (approx_scores >= thresholds[:, None]).sum(axis=1) > count
    if over_limit.any():
        thresholds[over_limit] = np.partition(approx_scores[over_limit], -count)[
            :, -count
        ]

    rows, cols = np.nonzero(
        approx_scores >= thresholds[:, None] * (1 - SCORE_TOLERANCE)
    )
    scores = (
        np.cumsum(listener_factors[rows] * artist_factors[cols], axis=1, dtype=float)[
            :, -1
        ]
        + prior[cols]
    )
    order = np.lexsort((cols, -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return _scored(
        listeners["listener_id"].take(rows[top_k]),
        page.take(cols[top_k]),
        scores[top_k],
    )


def _scored(
    listener_ids: pa.ChunkedArray, artists: pa.Table, scores: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "listener_id": listener_ids,
            "artist_id": artists["artist_id"],
            "score": scores,
        }
    )


def top_artists_on_page(listeners: pa.Table, page: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` artists on the page for each listener.

    A score is the dot product of ``taste`` and ``factors``, plus the artist's ``prior``. Artists
    are excluded if they are ``known`` to the listener or score below the listener's ``floor`` by
    more than :data:`SCORE_TOLERANCE`.
    """
    if not len(listeners):
        return _scored(listeners["listener_id"], page.slice(0, 0), np.empty(0))
    page, batch_size = page.sort_by("artist_id"), max(
        1, _MAX_SCORES_PER_BATCH // len(page)
    )
    return pa.concat_tables(
        _score_top_candidates(listeners.slice(offset, batch_size), page, count)
        for offset in range(0, len(listeners), batch_size)
    )


register_pickle_by_value(__name__)
