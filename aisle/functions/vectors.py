"""NumPy kernels that run inside Spark tasks on Arrow batches of vectors.

Spark partitions and shuffles the work; inside a task a batch of stored
vectors becomes one matrix and a whole block of queries is scored against it
with one matrix product. Each task forwards only its best few candidates per
query, so no (query, vector) pair ever becomes a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Rows are kept when their score is within this much of a task's k-th best:
# ranks compare scores rounded to 6 decimals, so a candidate further below
# can never rank inside the global top k.
RANK_MARGIN = 2e-6
# Number of query x vector scores computed in one block.
SCORE_BLOCK = 4_000_000
# Pairs of a query and a vector whose values are copied side by side.
PAIR_BLOCK = 4096


def list_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """A list<float> Arrow column whose lists all hold ``dim`` values, as an (n, dim) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, dim))
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(len(arr), dim)


def prune_top(qidx: np.ndarray, scores: np.ndarray, ks: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Candidates to keep: per query, those within RANK_MARGIN of its k-th best score, to which ``least`` is raised."""
    if len(qidx) == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort((-scores, qidx))
    q_sorted = qidx[order]
    s_sorted = scores[order]
    m = len(ks)
    starts = np.searchsorted(q_sorted, np.arange(m), side="left")
    counts = np.searchsorted(q_sorted, np.arange(m), side="right") - starts
    threshold = np.full(m, -np.inf)
    full = counts >= ks
    threshold[full] = s_sorted[starts[full] + ks[full] - 1]
    np.maximum(least, threshold, out=least)
    keep = s_sorted >= threshold[q_sorted] - RANK_MARGIN
    return order[keep]


class TopKAccumulator:
    """Best candidates per query seen by one task, with their payload columns.

    ``least`` has a score that k candidates of each query are known to reach.
    """

    def __init__(self, ks: np.ndarray):
        self.ks = ks
        self.least = np.full(len(ks), -np.inf)
        self.parts: list[tuple[np.ndarray, np.ndarray, list[pa.Array]]] = []
        self.size = 0
        self.limit = 4 * int(ks.sum()) + 100_000

    def add(self, q: np.ndarray, s: np.ndarray, payload: list[pa.Array]) -> None:
        if len(q) == 0:
            return
        self.parts.append((q, s, payload))
        self.size += len(q)
        if self.size > self.limit:
            q, s, payload = self.result()
            self.parts, self.size = [(q, s, payload)], len(q)

    def result(self) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0), []
        q = np.concatenate([p[0] for p in self.parts])
        s = np.concatenate([p[1] for p in self.parts])
        payload = [pa.concat_arrays([p[2][i] for p in self.parts]) for i in range(len(self.parts[0][2]))]
        keep = prune_top(q, s, self.ks, self.least)
        ids = payload[0].take(pa.array(keep, type=pa.int64())).to_numpy(zero_copy_only=False).astype(str)
        keep = keep[cap_ties(q[keep], s[keep], ids, self.ks)]
        idx = pa.array(keep, type=pa.int64())
        return q[keep], s[keep], [col.take(idx) for col in payload]


def cap_ties(q: np.ndarray, s: np.ndarray, ids: np.ndarray, ks: np.ndarray) -> np.ndarray:
    """Indexes of candidates that can still rank within their query's k, ties included.

    Ranks compare (score rounded half-up to 6 decimals, descending; id
    ascending). Where the rounded value is certain, only the first k by that
    key can matter. Scores within a hair of a rounding boundary are grouped
    by their exact value instead, keeping the k smallest ids of each group,
    since equal scores round alike. Either way a dropped candidate has k
    candidates of the same task ahead of it, so copies of one vector (all
    scoring alike) never pass more than k rows per query out of a task.
    """
    if len(q) == 0:
        return np.zeros(0, dtype=np.int64)
    scaled = s * 1e6
    frac = scaled - np.floor(scaled)
    uncertain = np.abs(frac - 0.5) < 1e-6
    rounded = np.floor(scaled + 0.5)
    key = np.where(uncertain, s, rounded)
    order = np.lexsort((ids, -key, uncertain, q))
    qo, ko, uo = q[order], key[order], uncertain[order]
    start = np.ones(len(order), dtype=bool)
    # Certain rows rank within their query; uncertain rows within (query, exact score).
    start[1:] = (qo[1:] != qo[:-1]) | (uo[1:] != uo[:-1]) | (uo[1:] & (ko[1:] != ko[:-1]))
    group = np.cumsum(start) - 1
    first = np.flatnonzero(start)
    position = np.arange(len(order)) - first[group]
    return np.sort(order[position < ks[qo]])


def directions(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in single precision; norm 0 gives NaN."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.divide(vectors, norms[:, None], out=np.empty(vectors.shape, np.float32), casting="same_kind")


def pair_cosine(q: np.ndarray, q_norms: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Cosine of aligned rows, summed row by row so a pair's score never depends on its batch."""
    return np.sum(q * v, axis=1) / (q_norms * np.linalg.norm(v, axis=1))


def picked_cosine(queries: np.ndarray, q_norms: np.ndarray, vectors: np.ndarray, qi: np.ndarray, vi: np.ndarray) -> np.ndarray:
    """``pair_cosine`` of the picked rows, of which only ``PAIR_BLOCK`` are copied at a time."""
    out = np.empty(len(qi))
    for start in range(0, len(qi), PAIR_BLOCK):
        q, v = qi[start:start + PAIR_BLOCK], vi[start:start + PAIR_BLOCK]
        out[start:start + PAIR_BLOCK] = pair_cosine(queries[q], q_norms[q], vectors[v])
    return out


def score_step(n_queries: int, ks: np.ndarray) -> int:
    """Vectors that are scored at a time against a block of queries."""
    return max(int(ks.max()) + 1, SCORE_BLOCK // n_queries)


def batch_candidates(queries: np.ndarray, q_norms: np.ndarray, ks: np.ndarray, vectors: np.ndarray,
                     least: np.ndarray | None = None, toward: np.ndarray | None = None):
    """Score a batch of vectors against a block of queries; keep each query's best.

    Returns (query index, score, vector row) of the kept candidates. Zero
    vectors are never kept, nor scores below ``least``, which the first vectors
    raise for queries that have none yet. Candidates are found in single precision,
    with room for its error, and then scored exactly. ``toward`` has the ``directions``
    of the queries.
    """
    none = np.zeros(0, np.int64)
    if len(vectors) == 0 or len(queries) == 0:
        return none, np.zeros(0), none
    least = np.full(len(queries), -np.inf) if least is None else least
    toward = directions(queries, q_norms) if toward is None else toward
    margin = RANK_MARGIN + (vectors.shape[1] + 2) * np.finfo(np.float32).eps
    step, kmax = score_step(len(queries), ks), int(ks.max())
    out_q, out_s, out_v = [none], [np.zeros(0)], [none]
    for start in range(0, len(vectors), step):
        part = vectors[start:start + step]
        norms = np.linalg.norm(part, axis=1)
        rows = np.flatnonzero((norms > 0) & np.isfinite(norms))
        scores = toward @ directions(part[rows], norms[rows]).T
        if len(rows) > kmax and np.isneginf(least).any():
            best = np.sort(np.partition(scores, -kmax, axis=1)[:, -kmax:], axis=1)
            np.fmax(least, best[np.arange(len(best)), kmax - ks], out=least)
        qi, vi = np.nonzero(scores >= (least - margin).astype(np.float32)[:, None])
        vi = start + rows[vi]
        out_q.append(qi)
        out_s.append(picked_cosine(queries, q_norms, vectors, qi, vi))
        out_v.append(vi)
    return np.concatenate(out_q), np.concatenate(out_s), np.concatenate(out_v)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the ``n`` centroid indexes of greatest cosine (ties to the lower index)."""
    c_norms = np.linalg.norm(centroids, axis=1)
    v_norms = np.linalg.norm(vectors, axis=1)
    n = min(n, len(centroids))
    order, best = np.empty((len(vectors), n), np.int64), np.empty((len(vectors), n))
    step = max(1, SCORE_BLOCK // max(len(centroids), 1))
    for start in range(0, len(vectors), step):
        part = slice(start, start + step)
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = (vectors[part] @ centroids.T) / np.outer(v_norms[part], c_norms)
        scores[np.isnan(scores)] = -np.inf
        order[part] = (np.argmax(scores, axis=1)[:, None] if n == 1 else
                       np.argsort(-scores, axis=1, kind="stable")[:, :n])
        best[part] = np.take_along_axis(scores, order[part], axis=1)
    return order, best
