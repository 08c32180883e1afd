"""Groups documents whose sets of five-word shingles are nearly the same.

Circulant MinHash proposes the candidates: one permutation scatters the
shingles over a fixed range, a second one, shifted by one place for each
coordinate, gives all signature coordinates, and bands of these put likely
pairs in one bucket.  Links are then confirmed on the full sets.

A bucket can hold a large share of all documents, so its pairs are never listed.
Shingles that no other candidate has bound how alike a document can be to any
other; whoever can't reach the threshold leaves the bucket.  The rest are
compared with the bucket's most typical document.  Those that it doesn't reach
are compared with whom they share one of their rarest shingles, as any two
similar sets must: with one partner for each shingle first, as long as that joins
many, then with all that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinehouse.llm.components import components
from dinehouse.session import stored

WORDS = 5
PERCENT = 85
#: 12 bands of 3 coordinates miss a pair that shares 85% once in 90,000 times,
#: and one that shares 80% once in 5,500 times.
BANDS, ROWS = 12, 3
RANGE_BITS = 20
CHUNK = 200
KNOWN_WORDS = 500_000
#: Nodes are compared with single partners as long as this share of them or less stays apart.
SHRINKS = 0.8


class Shingler:
    """Distinct shingles of a text as sorted 64-bit hashes."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.known: dict[bytes, int] = {}
        self.factors = np.random.default_rng(11).integers(1, 2**63, words).astype(np.uint64) * 2 + 1

    def __call__(self, text: str | None) -> np.ndarray:
        """Words are runs of anything but spaces, with A to Z in lower case."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(words) < self.words:
            whole = [xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else []
            return np.array(whole, np.uint64)
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.words + 1
        mixed = hashes[:n] * self.factors[0]
        for k in range(1, self.words):
            mixed += hashes[k : k + n] * self.factors[k]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed.sort()
        return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


class CirculantMinHash:
    """All coordinates of a signature from two permutations of a range."""

    def __init__(self, coordinates: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        size = 1 << RANGE_BITS
        self.scatter = draw.permutation(size).astype(np.uint32)
        second = draw.permutation(size).astype(np.uint32)
        self.shifted = np.concatenate([second, second[:coordinates]])
        self.coordinates = coordinates

    def __call__(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of coordinates for each of the sets, which aren't empty."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        at = self.scatter[np.concatenate(sets) >> np.uint64(64 - RANGE_BITS)].astype(np.intp)
        out = np.empty((len(sets), self.coordinates), np.uint64)
        for k in range(self.coordinates):
            out[:, k] = np.minimum.reduceat(self.shifted[at + k], starts)
        return out


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, digest, bands`` of every row.

    Equal sets have equal digests.  A text without words has no digest.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, signature = Shingler(), CirculantMinHash(BANDS * ROWS)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                sets = [shingles(x.as_py()) for x in part["text"]]
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signature(full)).tolist() if full else [])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "digest", "bands"],
                )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("text_key", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(sketch, schema)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A band's coordinates and its number fill the 64 bits of its key."""
    keys = np.empty((len(signatures), BANDS), np.uint64)
    for b in range(BANDS):
        key = np.full(len(signatures), b, np.uint64)
        for r in range(ROWS):
            key = (key << np.uint64(RANGE_BITS)) | signatures[:, b * ROWS + r]
        keys[:, b] = key
    return keys.view(np.int64)


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when they share at least `percent` of all their
    distinct shingles; a text of fewer than five words is one shingle, and one
    without words, or null, is linked with nothing.  Returns for every row of
    `docs` ``doc_id, text_key, n_shingles, component_id, kept, group``:
    `component_id` is the smallest ``doc_id`` reachable over links, `group`
    numbers the groups (null without words).  Rows that repeat a ``doc_id``
    with another text are documents of their own.
    """
    rows = stored(sketches(docs), "sketches")
    nodes = stored(
        rows.where("digest is not null").groupBy("digest").agg(
            F.min("doc_id").alias("label"), F.min("bands").alias("bands"),
            F.min("n_shingles").alias("n"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("c")).where("c > 1").drop("c")
    members = stored(members.join(shared, "bucket"), "members")
    likely = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = stored(shingle_sets(docs, likely), "sets")
    links = confirmed_links(members, sets, percent)
    roots = components(links)

    whole = nodes.join(roots, "node", "left").select(
        "digest", "label", F.coalesce("root", "node").alias("group")
    )
    smallest = whole.groupBy("group").agg(F.min("label").alias("component_id"))
    named = whole.join(smallest, "group").select("digest", "group", "component_id")
    return rows.join(named, "digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"), "group",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` with the same text count as one document;
    texts without words are like no other and stay.
    """
    rows = stored(
        near_duplicates(docs, percent).where("group is not null").select("doc_id", "text_key", "group"),
        "groups",
    )
    first = rows.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    others = rows.join(first, "group").where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
    others = others.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))
    return row.join(others, same, "left_anti").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, n, shingles`` of the given nodes, computed again from their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                sets = [shingles(x.as_py()) for x in part["text"]]
                # Another document may have the same doc_id.
                own = [i for i, d in enumerate(part["digest"])
                       if xxhash.xxh3_128_digest(sets[i]) == d.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [part["node"].take(pa.array(own, pa.int64())),
                     pa.array([len(sets[i]) for i in own], pa.int64()),
                     pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))],
                    ["node", "n", "shingles"],
                )

    wanted = nodes.select("node", "digest", "label").hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("label")))
    found = texts.select("node", "digest", "text").mapInArrow(cut, "node long, n long, shingles array<long>")
    return found.dropDuplicates(["node"])


def confirmed_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all nodes which similar sets connect."""
    single = (
        sets.select("node", F.explode("shingles").alias("s")).groupBy("s")
        .agg(F.count("*").alias("c"), F.min("node").alias("node")).where("c = 1")
        .groupBy("node").agg(F.count("*").alias("own"))
    )
    sizes = stored(
        sets.select("node", "n").join(single, "node", "left")
        .select("node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")), "sizes",
    )
    at = members.join(sizes, "node")
    # The smallest partner that could still be similar, from each bucket's distinct sizes.
    near = Window.partitionBy("bucket").orderBy(F.floor(1e6 * F.log("n"))).rangeBetween(
        int(1e6 * np.log(percent / 100)) - 2, 0
    )
    least = at.groupBy("bucket", "n").agg(F.lit(1).alias("one")).select(
        "bucket", "n", F.min("n").over(near).alias("least")
    )
    at = at.join(least, ["bucket", "n"])
    at = at.where(similar(F.col("common"), F.col("n"), F.greatest("least", "common"), percent))
    left = stored(at.select("bucket", "node", "n", "common", "least"), "left")

    typical = left.groupBy("bucket").agg(
        F.max_by(F.struct("node", "n", "common"), F.struct(F.col("common") / F.col("n"), "node")).alias("t")
    ).select("bucket", F.col("t.node").alias("b"), F.col("t.n").alias("nb"), F.col("t.common").alias("cb"))
    pairs = left.join(typical, "bucket").where(
        (F.col("node") != F.col("b")) & similar(F.least("common", "cb"), F.col("n"), F.col("nb"), percent)
    )
    links = confirmed(pairs.select(F.col("node").alias("a"), "b"), sets, percent)

    nodes = open_nodes(left, typical, links)
    rare = stored(rare_shingles(nodes, sets, percent), "rare")
    apart = nodes.where("apart").count()
    while apart:
        links = stored(
            links.unionByName(confirmed(one_partner_each(rare, nodes, apart), sets, percent)), "links"
        )
        nodes = open_nodes(left, typical, links)
        before, apart = apart, nodes.where("apart").count()
        if apart > SHRINKS * before:
            break
    return links.unionByName(confirmed(rare_pairs(rare, nodes, percent), sets, percent))


def open_nodes(left: DataFrame, typical: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes of buckets that links don't join yet: ``node, least, apart, root``.

    A node is ``apart`` when no link leads from it to the typical one of a bucket.
    """
    roots = components(links)
    rooted = left.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    middle = typical.join(roots, F.col("b") == F.col("node"), "left").select(
        "bucket", F.coalesce("root", "b").alias("middle")
    )
    apart = stored(
        rooted.join(middle, "bucket").withColumn("apart", F.col("root") != F.col("middle")), "apart"
    )
    mixed = apart.groupBy("bucket").agg(F.max("apart").alias("mixed")).where("mixed").select("bucket")
    return stored(apart.join(mixed, "bucket").groupBy("node").agg(
        F.min("least").alias("least"), F.max("apart").alias("apart"), F.min("root").alias("root")
    ), "open")


def rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles ``s`` by which a node can be found: ``node, n, s, rank``.

    With the shingles in order of how few sets hold them, two similar sets
    share one of their first few: so many as one set may lack, and one more.
    """
    each = nodes.join(sets, "node").select("node", "n", "least", F.explode("shingles").alias("s"))
    # Shingles that no other set has come first of all; they need no join, only their number.
    held = each.groupBy("s").agg(F.count("*").alias("holders")).where("holders > 1")
    lacking = F.floor(F.col("n") - percent * (F.col("n") + F.col("least")) / (100 + percent) + 1e-6)
    node = Window.partitionBy("node")
    own = F.col("n") - F.count("*").over(node)
    return (
        each.join(held, "s")
        .withColumn("rank", own + F.row_number().over(node.orderBy("holders", "s")))
        .where(F.col("rank") <= lacking + 1).select("node", "n", "s", "rank")
    )


def one_partner_each(rare: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """For each node apart and each of its rare shingles, one other node that has it.

    In a large group nearly every node has many partners, so a few turns, each
    with other partners, leave hardly any pairs to list.
    """
    at = rare.join(nodes.select("node", "apart", "root"), "node")
    partner = at.groupBy("s").agg(F.max_by(
        F.struct("node", "root"), F.struct(~F.col("apart"), F.xxhash64("node", F.lit(turn)))
    ).alias("p")).select("s", F.col("p.node").alias("b"), F.col("p.root").alias("rb"))
    return at.where("apart").join(partner, "s").where("root != rb").select(F.col("node").alias("a"), "b")


def rare_pairs(rare: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a, b`` that could be similar though no link joins it yet.

    Only pairs with a node that is ``apart`` count.  Where two sets first meet in
    a shingle, they can share no more than what follows it in both.
    """
    at = rare.join(nodes.select("node", "apart", "root"), "node").withColumn("after", F.col("n") - F.col("rank") + 1)
    other = at.select("s", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("root").alias("rb"),
                      F.col("after").alias("later"))
    return at.where("apart").join(other, "s").where(
        (F.col("root") != F.col("rb")) & similar(F.least("after", "later"), F.col("n"), F.col("nb"), percent)
    ).select(F.col("node").alias("a"), "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets are similar, each once."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select(F.col("node").alias(side), F.col("n").alias(f"n{side}"),
                        F.col("shingles").alias(f"s{side}")), side,
        )
    shared = F.size(F.array_intersect("sa", "sb"))
    return stored(pairs.where(similar(shared, F.col("na"), F.col("nb"), percent)).select("a", "b"), "links")


def similar(shared: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (one + other - shared)
