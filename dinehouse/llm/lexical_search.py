"""Ranks documents for text queries by weighted terms, exactly, with two trees.

A score is the inner product of an item's term weights and a document's term
impacts.  One tree groups the items, the other one a chunk of documents; every
node holds the largest value of each term below it.  The product of two nodes
bounds all scores between them, so a pair of nodes that can't reach the weakest
result found so far for its items is passed over with everything below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinehouse.llm.blocks import in_blocks, numbered
from dinehouse.session import stored

ITEMS = 256
#: Values in the table of terms by documents that a chunk is searched in.
CELLS = 8_000_000
LEAF = 32
FAN_OUT = 8
ITEM_FAN_OUT = 4
#: Letters and digits of ASCII, A to Z in lower case, and all bytes of other characters.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    `docs` has ``doc_id`` (long) and ``text``, `items` ``item_id`` (long) and
    ``text``; other columns don't matter.  A term counts more the fewer
    documents have it, and the more often it occurs in a document for that
    document's length.  Documents without a common term aren't listed, so an
    item may have fewer rows or none; ties go to the smaller ``doc_id``.  Rows
    without an id take no part; a null text has no terms.  A repeated document
    is a document of its own, a repeated item is answered once for each row.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "row long, item_id long, doc_id long, score long")
    asked = numbered(items.where("item_id is not null").select("item_id", "text"), "items")
    for block in in_blocks(asked, ITEMS):
        found = found.unionByName(search_block(docs, block, k))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def search_block(docs: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """Candidates of a block of items: the `k` best documents of every task."""
    texts = [terms_of(x) for x in block["text"].to_pylist()]
    known = {term: n for n, term in enumerate(sorted(set().union(*texts)), 1)}
    postings = stored(term_counts(docs, known), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(known) + 1, np.int64)
    for term, df in zip(holders["term"].to_pylist(), holders["count"].to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    counted = [np.unique([known[t] for t in text], return_counts=True) for text in texts]
    tree = ItemTree([(t.astype(np.intp), n * weights[t.astype(np.intp)]) for t, n in counted])
    rows, ids = block["row"].to_numpy(), block["item_id"].to_numpy()
    width = len(known) + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(rows), k)
        size = max(LEAF, min(4096, CELLS // width) // LEAF * LEAF)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                chunk = DocumentTree(batch.slice(at, size), width, n_docs, n_terms)
                tree.search(chunk, best)
        for i, (scores, docs) in enumerate(zip(best.scores, best.docs)):
            n = len(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, rows[i])), pa.array(np.full(n, ids[i])), pa.array(docs), pa.array(scores)],
                ["row", "item_id", "doc_id", "score"],
            )

    return postings.mapInArrow(search, "row long, item_id long, doc_id long, score long")


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms' number, and which `known` ones occur how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                held = list(filter(None, map(known.get, words)))
                each, often = np.unique(np.array(held, np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(each)
                counts.append(often)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"],
            )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Best:
    """The best documents found so far for each item."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.docs = [np.zeros(0, np.int64)] * items
        #: No score under this one can still count.
        self.weakest = np.ones(items, np.int64)

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.weakest[item]
        if not high.any():
            return
        docs = np.concatenate([self.docs[item], docs[high]])
        scores = np.concatenate([self.scores[item], scores[high]])
        first = np.lexsort((docs, -scores))[: self.k]
        self.docs[item], self.scores[item] = docs[first], scores[first]
        if len(first) == self.k:
            self.weakest[item] = scores[first[-1]]


class DocumentTree:
    """A chunk of documents with the largest impact of each term at every node."""

    def __init__(self, postings: pa.RecordBatch, width: int, n_docs: int, n_terms: int):
        terms, counts = postings["terms"], postings["counts"]
        held = np.diff(terms.offsets.to_numpy())
        term = terms.flatten().to_numpy().astype(np.intp)
        tf = counts.flatten().to_numpy()
        n = postings["n"].to_numpy()
        length = 75 + 25 * n * n_docs // max(1, n_terms)
        doc = np.repeat(np.arange(len(n)), held)
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * length[doc])
        # Documents that share their rarest known term become neighbours.
        rare = np.zeros(len(n), np.intp)
        spread = np.bincount(term, minlength=width)
        by_rarity = np.lexsort((-spread[term], doc))
        rare[doc[by_rarity]] = term[by_rarity]
        order = np.argsort(rare, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids = postings["doc_id"].to_numpy()[order]
        values = np.zeros((width, -(-len(n) // LEAF) * LEAF), np.int32)
        values[term, place[doc]] = impact
        self.levels = [values]
        fan_out = LEAF
        while self.levels[-1].shape[1] > 1:
            below = self.levels[-1]
            starts = np.arange(0, below.shape[1], fan_out)
            self.levels.append(np.maximum.reduceat(below, starts, axis=1))
            fan_out = FAN_OUT

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level under the given ones; level 0 holds the documents."""
        fan_out = LEAF if level == 1 else FAN_OUT
        under = (nodes[:, None] * fan_out + np.arange(fan_out)).ravel()
        return under[under < self.levels[level - 1].shape[1]]


class ItemTree:
    """Items with the largest weight of each term at every node."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]]):
        # Items with the same heaviest term become neighbours.
        heaviest = [t[w.argmax()] if len(t) else 0 for t, w in items]
        self.order = np.argsort(heaviest, kind="stable")
        self.levels = [[items[i] for i in self.order]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([
                largest(below[at : at + ITEM_FAN_OUT]) for at in range(0, len(below), ITEM_FAN_OUT)
            ])

    def search(self, docs: DocumentTree, best: Best) -> None:
        """Adds to `best` all documents of the chunk that may belong there."""
        top = len(docs.levels) - 1
        self.descend(len(self.levels) - 1, 0, docs, top, np.arange(docs.levels[top].shape[1]), best)

    def descend(self, level: int, node: int, docs: DocumentTree, depth: int, nodes: np.ndarray, best: Best) -> None:
        terms, weights = self.levels[level][node]
        span = ITEM_FAN_OUT**level
        weakest = best.weakest[self.order[node * span : (node + 1) * span]].min()
        while True:
            bounds = weights @ docs.levels[depth][np.ix_(terms, nodes)].astype(np.int64)
            high = bounds >= weakest
            nodes = nodes[high]
            if not len(nodes):
                return
            if level or not depth:
                break
            depth -= 1
            nodes = docs.below(depth + 1, nodes)
        if not level:
            real = nodes < len(docs.ids)
            best.add(self.order[node], docs.ids[nodes[real]], bounds[high][real])
            return
        if depth > 1:
            depth, nodes = depth - 1, docs.below(depth, nodes)
        for child in range(node * ITEM_FAN_OUT, min((node + 1) * ITEM_FAN_OUT, len(self.levels[level - 1]))):
            self.descend(level - 1, child, docs, depth, nodes, best)


def largest(nodes: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all given nodes, each with its largest weight."""
    terms = np.concatenate([t for t, _ in nodes])
    weights = np.concatenate([w for _, w in nodes])
    each, place = np.unique(terms, return_inverse=True)
    most = np.zeros(len(each), np.int64)
    np.maximum.at(most, place, weights)
    return each, most
