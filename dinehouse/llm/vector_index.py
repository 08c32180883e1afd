"""Approximate nearest vectors by inner product, from an inverted multi-index.

Both halves of a vector are quantised on their own; a pair of centroids names
the cell that lists it.  A query visits the cells in descending order of the
summed products with their two centroids, taken from a heap, until it has seen
a share of all entries.  The entries of these cells are ranked by their exact
products.  How large a share it takes is measured on a sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinehouse.llm.blocks import in_blocks, numbered
from dinehouse.session import stored

#: Centroids of each half.
CENTROIDS = 64
CELLS = CENTROIDS * CENTROIDS
#: Centroids and the share to visit are learned from so many vectors at most.
SAMPLE = 16_384
TRIALS = 512
RECALL = 0.95
QUERIES = 16_384
ENTRIES, VISITORS = 4_096, 512


def nearest_neighbours(vectors: DataFrame, k: int = 20) -> DataFrame:
    """About the `k` highest inner products of each query with every other row.

    `vectors` has ``vec_id`` (long), ``vector`` (array of doubles) and ``query``
    (boolean).  Returns ``query_id, rank, vec_id, score``: exact scores, ties to
    the smaller ``vec_id``.  Queries visit as many entries as it took to find
    `RECALL` of the true neighbours on a sample, and always enough for `k` rows
    if there are so many.  Rows without an id and vectors that are null, zero or
    hold null, NaN or infinite values take no part; the shorter of two vectors
    is filled up with 0.  A repeated row is a row of its own.
    """
    usable = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = numbered(
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select("vec_id", "vector", "query"), "vectors",
    )
    found = rows.sparkSession.createDataFrame([], "row long, query_id long, vec_id long, score double")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).toArrow()
        index = MultiIndex(matrix(sample["vector"], width), k)
        entries = stored(in_cells(rows, index), "entries")
        filled = np.zeros(CELLS, np.int64)
        for cell, n in entries.groupBy("cell").count().collect():
            filled[cell] = n
        # One more than k: a query's own row doesn't count.
        enough = max(index.share * filled.sum(), k + 1)
        asked = stored(with_visits(entries.where("query"), index, filled, enough), "queries")
        for block in in_blocks(asked, QUERIES):
            found = found.unionByName(search_block(entries, index, block, k))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of `width` numbers for each vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class MultiIndex:
    """Centroids of both halves, and the share of all entries that a query visits."""

    def __init__(self, sample: np.ndarray, k: int):
        self.width = sample.shape[1]
        self.half = (self.width + 1) // 2
        self.first = centroids(sample[:, : self.half])
        self.second = centroids(sample[:, self.half :])
        self.share = self.learned_share(sample, k)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one = nearest(vectors[:, : self.half], self.first)
        return one * CENTROIDS + nearest(vectors[:, self.half :], self.second)

    def products(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return queries[:, : self.half] @ self.first.T, queries[:, self.half :] @ self.second.T

    def learned_share(self, sample: np.ndarray, k: int) -> float:
        """The share of entries after which `RECALL` of the true neighbours were seen."""
        asked = sample[:TRIALS]
        cells = self.cells(sample)
        true = asked @ sample.T
        np.fill_diagonal(true, -np.inf)
        near = np.argsort(-true, axis=1)[:, : min(k, len(sample) - 1)]
        one, two = self.products(asked)
        seen = []
        for q in range(len(asked)):
            product = one[q][cells // CENTROIDS] + two[q][cells % CENTROIDS]
            seen.append((product >= product[near[q], None]).mean(1))
        seen = np.concatenate(seen)
        return float(np.quantile(seen, RECALL)) if len(seen) else 1.0

    def visited(self, one: np.ndarray, two: np.ndarray, filled: np.ndarray, enough: float) -> np.ndarray:
        """Which cells a query visits, best first, until they hold `enough` entries."""
        rows, columns = np.argsort(-one).tolist(), np.argsort(-two).tolist()
        a, b = (-one[rows]).tolist(), (-two[columns]).tolist()
        heap, held = [(a[0] + b[0], 0, 0)], 0
        cells = np.zeros(CELLS, bool)
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * CENTROIDS + columns[j]
            cells[cell] = True
            held += filled[cell]
            if j + 1 < CENTROIDS:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < CENTROIDS:
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells


def centroids(vectors: np.ndarray, steps: int = 12) -> np.ndarray:
    """`CENTROIDS` means that the vectors gather around."""
    means = vectors[np.linspace(0, len(vectors) - 1, CENTROIDS).astype(int)].copy()
    for _ in range(steps):
        own = nearest(vectors, means)
        size = np.bincount(own, minlength=CENTROIDS)
        total = np.zeros_like(means)
        np.add.at(total, own, vectors)
        means[size > 0] = total[size > 0] / size[size > 0, None]
    return means


def nearest(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    return (vectors @ means.T - (means**2).sum(1) / 2).argmax(1)


def in_cells(rows: DataFrame, index: MultiIndex) -> DataFrame:
    """The rows with the ``cell`` that lists them, sorted by it.

    A cell with very many entries spreads over several partitions.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(matrix(batch["vector"], index.width))
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    schema = T.StructType([*rows.schema, T.StructField("cell", T.IntegerType())])
    cells = rows.mapInArrow(assign, schema)
    return cells.repartitionByRange("cell", "row").sortWithinPartitions("cell")


def with_visits(queries: DataFrame, index: MultiIndex, filled: np.ndarray, enough: float) -> DataFrame:
    """``row, vec_id, vector, cells`` of the queries, with one bit for each cell to visit."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.products(matrix(batch["vector"], index.width))
            cells = [np.packbits(index.visited(a, b, filled, enough)).tobytes() for a, b in zip(one, two)]
            yield batch.append_column("cells", pa.array(cells, pa.binary()))

    queries = queries.select("row", "vec_id", "vector").repartition("row")
    return queries.mapInArrow(visit, T.StructType([*queries.schema, T.StructField("cells", T.BinaryType())]))


def search_block(entries: DataFrame, index: MultiIndex, block: pa.Table, k: int) -> DataFrame:
    """The `k` best entries that every task finds for each query of a block."""
    rows, ids = block["row"].to_numpy(), block["vec_id"].to_numpy()
    queries = matrix(block["vector"], index.width)
    bits = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(len(rows), -1)
    bits = np.ascontiguousarray(bits.T)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.full((len(rows), k), -np.inf)
        near = np.zeros((len(rows), k), np.int64)
        for batch in batches:
            vectors = matrix(batch["vector"], index.width)
            own, vec_id, cells = (batch[c].to_numpy() for c in ("row", "vec_id", "cell"))
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            for at, end in zip(starts, [*starts[1:], len(cells)]):
                cell = cells[at]
                visitors = np.flatnonzero(bits[cell // 8] & (128 >> cell % 8))
                for at in range(at, end, ENTRIES):
                    here = slice(at, min(at + ENTRIES, end))
                    rank_entries(queries, rows, visitors, vectors[here], own[here], vec_id[here], score, near)
        q, place = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (rows[q], ids[q], near[q, place], score[q, place])],
            ["row", "query_id", "vec_id", "score"],
        )

    return entries.mapInArrow(search, "row long, query_id long, vec_id long, score double")


def rank_entries(
    queries: np.ndarray, rows: np.ndarray, visitors: np.ndarray,
    vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, score: np.ndarray, near: np.ndarray,
) -> None:
    """Takes entries of a cell up into the best of the queries that visit it."""
    k = score.shape[1]
    for at in range(0, len(visitors), VISITORS):
        who = visitors[at : at + VISITORS]
        # Summed in the same order for all, so that equal vectors get equal scores.
        products = np.einsum("qd,ed->qe", queries[who], vectors)
        products[rows[who, None] == own] = -np.inf
        better = (products >= score[who, -1:]).any(1)
        who, products = who[better], products[better]
        scores = np.hstack([score[who], products])
        vec_ids = np.hstack([near[who], np.broadcast_to(ids, products.shape)])
        best = np.lexsort((vec_ids, -scores))[:, :k]
        score[who] = np.take_along_axis(scores, best, 1)
        near[who] = np.take_along_axis(vec_ids, best, 1)
