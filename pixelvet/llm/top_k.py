"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of blocks is a tile.
A tile sorts its candidates once per dimension and scans these lists from both ends, scoring each new
row. The values at the current depth bound the score of every unseen row, and a query stops
when that bound cannot beat its k-th result. Each tile emits only its top rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelvet.llm.batches import get_offsets

BLOCK_ROWS = 8_192
_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``; return null for a null vector or any non-finite component."""
    doubles = F.transform(vector, lambda component: component.cast("double"))
    is_finite = F.forall(doubles, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(scale * component))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "vector",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all of them if there are fewer.

    Both inputs need an integer ``key`` and an integer array ``vector``; see ``quantize``. The output has
    ``query_id``, a one-based ``rank``, the candidate's key and ``score``. Ties go to the smaller key, and
    self-matches (a candidate with the query's key) are excluded.

    Rows with a null key, vector or component are dropped, and rows are deduplicated by key, keeping the
    lexicographically smallest vector. Short vectors are zero-padded. Scores are exact, but clipped to
    the int64 range. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    num_query_blocks, num_candidate_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, candidates)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        vectors = df.select(
            F.col(key).cast("bigint").alias("id"),
            F.col(vector).cast("array<bigint>").alias("vector"),
        )
        valid = vectors.filter(
            F.isnotnull("id")
            & F.forall("vector", lambda component: component.isNotNull())
        )
        deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
        bucketed = deduplicated.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(num_blocks))
        )
        replicated = bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return replicated.groupBy("query_block", "candidate_block")

    query_tiles = group_by_tile(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_tiles = group_by_tile(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id BIGINT, id BIGINT, score BIGINT",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
    ).filter(F.col("rank") <= k)


class SortedCandidateIndex:
    """An index over a block of candidate vectors, sorted along each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scores_computed = 0

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k``, unsorted; ties go to the lower index."""
        size = len(self._vectors)
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)
        is_seen = np.arange(size) < k
        top_keys = self._merits(queries, np.flatnonzero(is_seen))
        active, depth = np.arange(len(queries)), 0
        while len(active) and not is_seen.all():
            next_depth = min(2 * depth + 1, size - 1)
            is_scanned = np.full(size, 2 * next_depth >= size)
            is_scanned[self._rows[depth:next_depth]] = is_scanned[
                self._rows[size - next_depth : size - depth]
            ] = True
            new_rows = np.flatnonzero(is_scanned & ~is_seen)
            is_seen[new_rows] = True
            merged_keys = np.hstack(
                [top_keys[active], self._merits(queries[active], new_rows)]
            )
            top_keys[active] = np.partition(merged_keys, -k, axis=1)[:, -k:]

            threshold = (
                positive_part[active] @ self._values[size - 1 - next_depth]
                + negative_part[active] @ self._values[next_depth]
            )
            active = active[threshold >= top_keys[active].min(axis=1) // size]
            depth = next_depth
        return (size - 1 - top_keys % size).astype(np.int64), top_keys // size

    def _merits(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Pack each score and row index into one sort key, which is higher for the better candidate."""
        scores = queries @ self._vectors[rows].T
        self.scores_computed += scores.size
        int_scores = scores if scores.dtype == object else scores.astype(np.int64)
        return (int_scores + 1) * len(self._vectors) - 1 - rows


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        query_matrix, candidate_matrix = _to_aligned_matrices(
            queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        index = SortedCandidateIndex(candidate_matrix)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            # Fetch one extra candidate, as the results may include a self-match.
            rows, scores = index.best(query_matrix[batch], k + 1)
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            triples = np.stack(
                np.broadcast_arrays(query_ids[batch, None], candidate_ids[rows], scores)
            )
            matches.append(triples[:, triples[0] != triples[1]])
    return pa.table(
        list(np.ascontiguousarray(np.hstack(matches))), ["query_id", "id", "score"]
    )


def _to_aligned_matrices(
    queries: pa.ListArray, candidates: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad both inputs to the same width, as doubles if every score stays exact, else as Python integers."""
    vectors = pa.concat_arrays([queries, candidates.cast(queries.type)])
    lengths = np.diff(get_offsets(vectors))
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_squared_norm = np.square(matrix, dtype=float).sum(axis=1).max()
    matrix = matrix.astype(
        float if max_squared_norm < min(2**52, 2**62 // len(candidates)) else object
    )
    return matrix[: len(queries)], matrix[len(queries) :]
