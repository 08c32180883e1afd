"""Connected components of a link table, however large, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinehouse.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``a, b`` links.

    Returns ``node, root`` for every node that has a link; both are longs.
    Each step takes the smallest root among a node and its neighbours, then
    follows that root's own root, so long chains shorten by half or more.
    """
    both = stored(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct(), "links",
    )
    roots = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")),
        "roots",
    )
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        above = roots.select(F.col("node").alias("n"), F.col("root").alias("above"))
        new = stored(
            lower.join(above, F.col("root") == F.col("n")).select(
                "node", "old", F.least("root", "above").alias("root")
            ), "roots",
        )
        roots = new.select("node", "root")
        if new.where("root < old").isEmpty():
            return roots
