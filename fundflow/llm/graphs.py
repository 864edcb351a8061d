"""A hierarchical navigable small-world graph over vectors, in flat NumPy arrays.

Points are added in batches: a whole batch searches the graph at once, so each
step is a few array operations for many points. Closeness is the inner
product; for points of equal length that is also the order by distance.
"""

from __future__ import annotations

import numpy as np

#: Links per point on the lowest layer, and on the layers above.
WIDE, NARROW = 32, 16
#: One point in so many is also on the next layer.
THINNING = 16
#: Points that search at the same time.
BATCH = 512
#: Candidates that a point's search keeps while the graph is built.
BUILD_BEAM = 64


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest points that a walk from ``entries`` finds for each query, closest first.

    Returns places in ``points`` (-1 where there are fewer) and closeness.
    Each step follows the links of the four best points not yet followed.
    """
    n = len(queries)
    seen = np.zeros((n, len(points)), bool)
    found = np.full((n, beam), -1)
    close = np.full((n, beam), -np.inf, points.dtype)
    followed = np.ones((n, beam), bool)
    active, new = np.arange(n), entries
    while len(active):
        new = np.sort(new, axis=1)
        fresh = new >= 0
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        fresh &= ~seen[active[:, None], new]
        near = np.einsum("qnd,qd->qn", points[new], queries[active])
        rows, cols = np.nonzero(fresh)
        seen[active[rows], new[rows, cols]] = True
        all_close = np.concatenate([close[active], np.where(fresh, near, -np.inf)], axis=1)
        all_found = np.concatenate([found[active], np.where(fresh, new, -1)], axis=1)
        all_followed = np.concatenate([followed[active], ~fresh], axis=1)
        order = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
        close[active] = np.take_along_axis(all_close, order, 1)
        found[active] = np.take_along_axis(all_found, order, 1)
        open_ = ~np.take_along_axis(all_followed, order, 1)
        step = open_ & (np.cumsum(open_, axis=1) <= 4)
        followed[active] = ~open_ | step
        going = step.any(axis=1)
        first = np.argsort(~step[going], axis=1, kind="stable")[:, :4]
        chosen = np.take_along_axis(np.where(step[going], found[active[going]], -1), first, 1)
        active = active[going]
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), chosen.shape[1] * links.shape[1])
    return found, close


def diverse(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per point out of candidates sorted by closeness.

    A candidate that is closer to a link already chosen than to the point is
    put off, so links lead in all directions; free places go to those put off.
    """
    among = np.einsum("nad,nbd->nab", points[candidates], points[candidates])
    valid = (candidates >= 0) & (candidates != of[:, None])
    taken = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        covered = (taken & (among[:, :, c] > close[:, c, None])).any(axis=1)
        taken[:, c] = valid[:, c] & ~covered & (taken.sum(axis=1) < most)
    order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(candidates, order, 1), -1)


def _relinked(points: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
    """Add the links back from the neighbours of a new batch, keeping the best where there are too many."""
    ends, starts = links[batch].ravel(), np.repeat(batch, links.shape[1])
    starts, ends = starts[ends >= 0], ends[ends >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", points[starts], points[ends]), ends))
    starts, ends = starts[order], ends[order]
    nodes, first = np.unique(ends, return_index=True)
    place = np.arange(len(ends)) - np.repeat(first, np.diff([*first, len(ends)]))
    room = links.shape[1]
    incoming = np.full((len(nodes), room), -1)
    kept = place < room
    incoming[np.searchsorted(nodes, ends[kept]), place[kept]] = starts[kept]
    for at in range(0, len(nodes), BATCH):
        some = nodes[at : at + BATCH]
        both = np.sort(np.concatenate([links[some], incoming[at : at + BATCH]], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        close = np.where(both >= 0, np.einsum("nmd,nd->nm", points[both], points[some]), -np.inf)
        order = np.argsort(-close, axis=1)
        links[some] = diverse(points, some, np.take_along_axis(both, order, 1), np.take_along_axis(close, order, 1), room)


def build(points: np.ndarray, seed: int = 1) -> list[np.ndarray]:
    """Links per layer, lowest first; ``links[l][p]`` are the neighbours of point ``p``, -1 for none.

    The points of a layer are the first ones: ``points`` should be in random
    order. Point 0 is on every layer.
    """
    n = len(points)
    sizes = [n]
    while sizes[-1] > 4 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    layers = [np.full((size, NARROW if k else WIDE), -1, np.int32) for k, size in enumerate(sizes)]
    done = 0
    while done < n:
        batch = np.arange(done, min(n, done + max(1, min(BATCH, done))))
        entries = np.zeros((len(batch), 1), int)
        for links in reversed(layers):
            own = batch[batch < len(links)]
            lowest = links is layers[0]
            beam = BUILD_BEAM if len(own) else 8
            found, close = beam_search(points[: max(done, 1)], links, points[batch], entries, beam)
            if len(own):
                inside = points[own] @ points[own].T
                np.fill_diagonal(inside, -np.inf)
                best = np.argsort(-inside, axis=1)[:, : links.shape[1]]
                found_own = np.concatenate([found[: len(own)], own[best]], axis=1)
                close_own = np.concatenate([close[: len(own)], np.take_along_axis(inside, best, 1)], axis=1)
                order = np.argsort(-close_own, axis=1)[:, :BUILD_BEAM]
                links[own] = diverse(
                    points, own, np.take_along_axis(found_own, order, 1), np.take_along_axis(close_own, order, 1), links.shape[1]
                )
                _relinked(points, links, own)
            if not lowest:
                entries = np.where(found[:, :4] >= 0, found[:, :4], 0)
        done += len(batch)
    return layers


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Places of the ``beam`` points closest to each query, as far as the graph leads; -1 where there are fewer."""
    out = []
    for at in range(0, len(queries), BATCH):
        some = queries[at : at + BATCH]
        entries = np.zeros((len(some), 1), int)
        for links in reversed(layers[1:]):
            found, _ = beam_search(points[: len(links)], links, some, entries, 8)
            entries = np.where(found[:, :4] >= 0, found[:, :4], 0)
        out.append(beam_search(points, layers[0], some, entries, beam)[0])
    return np.concatenate(out) if out else np.zeros((0, beam), int)
