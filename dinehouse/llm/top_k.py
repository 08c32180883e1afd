"""Exact search for the highest inner products with an impact-ordered index.

An index block holds some thousand vectors.  For each dimension, its postings
fall into segments by impact: the value, rounded to a few levels.  A search adds
up whole segments for a block of queries, highest impact first.  How far a
vector is from what has been added bounds the error of its scores, which proves
that most vectors can't belong to the result; the others are scored exactly.

The index stays where it is and every query visits each block, so that only
queries are copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinehouse.session import stored

BLOCK_ROWS = 8_192
QUERY_ROWS = 512
#: A value's impact is its share of the block's largest one, in so many steps.
LEVELS = 32
#: Look for the proof after the segments of these levels; the last look decides.
LOOKS = (16, 8, 4, 2, 1)
#: Rescore once so small a share of all pairs is still possible.
FEW = 0.02


def exact_top_k(vectors: DataFrame, k: int = 5) -> DataFrame:
    """The `k` highest inner products of each query with every other row.

    `vectors` has ``vec_id`` (long), ``vector`` (array of longs) and ``query``
    (boolean).  Null ids, null vectors and those holding null take no part; the
    shorter of two vectors is filled up with 0.  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller ``vec_id``.  A repeated row is a row
    of its own.  An empty table gives an empty result.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = stored(
        vectors.where(whole & F.col("vec_id").isNotNull()).select(
            "vec_id", "vector", "query", F.monotonically_increasing_id().alias("row")
        ), "vectors",
    )
    count = max(1, -(-rows.count() // BLOCK_ROWS))
    member = ["row", "vec_id", "vector"]
    index = rows.select(F.pmod(F.xxhash64("row"), F.lit(count)).cast("int").alias("block"),
                        F.lit(False).alias("asks"), *member)
    asked = rows.where("query").select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"),
                                       F.lit(True).alias("asks"), *member)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        at, index = None, None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            new = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for first, end in zip([0, *new], [*new, len(block)]):
                part = batch.slice(first, end - first)
                if not asks[first]:
                    if block[first] != at:
                        at, held, index = block[first], [], None
                    held.append(part)
                elif block[first] == at:  # a block without vectors has nothing to find
                    index = index or ImpactIndex(*unpacked(held))
                    for start in range(0, part.num_rows, QUERY_ROWS):
                        found = index.best(*unpacked([part.slice(start, QUERY_ROWS)]), k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in found], ["row", "query_id", "vec_id", "score"]
                        )

    found = (
        index.union(asked).repartitionById(count, "block").sortWithinPartitions("block", "asks")
        .mapInArrow(search, "row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def unpacked(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and the matrix of some vectors."""
    table = pa.Table.from_batches(parts).combine_chunks()
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["row"].to_numpy(), table["vec_id"].to_numpy(), matrix


class ImpactIndex:
    """One block's vectors with their posting segments, highest impact first."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.step = max(1.0, float(np.abs(vectors).max(initial=0))) / LEVELS
        impact = np.rint(vectors / self.step).astype(np.int64)
        which, dimension = np.nonzero(impact)
        impact = impact[which, dimension]
        order = np.lexsort((which, impact, dimension, -np.abs(impact)))
        which, dimension, impact = which[order], dimension[order], impact[order]
        new = np.flatnonzero((np.diff(dimension) != 0) | (np.diff(impact) != 0)) + 1
        starts = [0, *new.tolist()] if len(which) else []
        #: Impact, dimension and vectors of each segment.
        self.segments = [
            (int(impact[a]), int(dimension[a]), which[a:b]) for a, b in zip(starts, [*starts[1:], len(which)])
        ]

    def best(
        self, query_rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block's `k` best vectors for each query: its row and id, their ids and scores."""
        v, q = np.nonzero(self.possible(query_rows, queries, k))
        width = min(self.vectors.shape[1], queries.shape[1])
        score = np.concatenate([
            (queries[q[at : at + 100_000], :width] * self.vectors[v[at : at + 100_000], :width]).sum(1)
            for at in range(0, max(1, len(q)), 100_000)
        ])
        order = np.lexsort((self.ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        return query_rows[q[first]], query_ids[q[first]], self.ids[v[first]], score[first]

    def possible(self, query_rows: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """By vector and query: may it be among the query's `k` best?  Its own row never is."""
        weights = np.ascontiguousarray(queries.T, np.float64) * self.step
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        total = np.zeros((len(self.rows), len(queries)))
        missing = self.vectors.astype(np.float64)
        size = np.sqrt((missing**2).sum(1))
        other = self.rows[:, None] != query_rows
        kth = min(k, len(self.rows)) - 1
        segments = iter(self.segments)
        segment = next(segments, None)
        for level in LOOKS:
            while segment and abs(segment[0]) >= level:
                impact, dimension, which = segment
                if dimension < len(weights):
                    total[which] += impact * weights[dimension]
                missing[which, dimension] -= impact * self.step
                segment = next(segments, None)
            # What is missing changes a score by no more than the product of both lengths.
            error = np.sqrt((missing**2).sum(1)) * (1 + 1e-9) + 1e-9 * size + 1e-9
            slack = error[:, None] * lengths
            floor = np.where(other, total - slack, -np.inf)
            least = np.partition(floor, len(self.rows) - 1 - kth, axis=0)[len(self.rows) - 1 - kth]
            possible = (total + slack >= least) & other
            if possible.mean() <= FEW:
                break
        return possible
