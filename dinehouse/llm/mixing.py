"""Mixes sources to target weights along a curriculum.

Each source gets a share of all words by its weight, repeating its documents
where it is too small, up to a limit.  A source's schedule says how its weight
changes over the training time from 0 to 1: its integral, inverted, turns the
words that a source has given so far into the time at which to give the next
ones.  Sorting all documents by that time gives the training order.

Whole documents seldom add up to a target.  So a source's last words come from a
few documents of falling size that are given once more or once less often.

Running totals within a source come from two levels, sums of small buckets and
sums within one bucket, so that a source with most rows is still spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinehouse.llm.text import word_count
from dinehouse.session import stored

WEIGHTS = (1.0, 2.0, 3.0)
#: Rates at evenly spaced times: fading out, steady, and growing.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0), (0.5, 1.0, 1.5))
MAX_REPEATS = 3
BUCKET_ROWS = 5_000
#: Documents that may settle a source's total differ in size by at least this factor.
SIZE_STEP = 1.1


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Which documents to take, how often and when.

    Sources in code point order, null last, take `weights` and `schedules` in
    turn.  All targets together equal the words of all documents; a target
    stops at `max_repeats` times its source's words, and the others share the
    excess by weight.  Returns for every row of `docs`
    ``doc_id, row_key, size, source_size, target, positions``: one position in
    [0, 1) for each time that the document is taken.  A document without words
    (a null text too) is never taken.  Reruns agree.
    """
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    sized = stored(
        docs.select(
            "doc_id", "source", word_count("text").alias("size"),
            F.xxhash64(*[docs[c] for c in hashed]).alias("row_key"),
        ),
        "sizes",
    )
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    dealt = sized.withColumn(
        "bucket", F.floor(F.shiftrightunsigned("row_key", 32) * F.lit(buckets) / F.lit(2.0**32))
    )
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(
        sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    s = sums.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    s = s.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    s = s.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "before", "source_size",
                 "target", "turn")
    within = Window.partitionBy("source", "bucket").orderBy("row_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = dealt.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        s, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))
    )
    # Where a document's words begin among those of its source.
    placed = placed.select("doc_id", "row_key", "size", "source_size", "target", "turn",
                           (F.col("before") + F.col("inner")).alias("at"))
    given = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda n: n * F.col("source_size") + F.col("at") + F.col("size") / 2,
    )
    taken = F.filter(given, lambda x: (x < F.col("target")) & (F.col("size") > 0))
    placed = stored(placed.withColumn("times", F.size(taken)), "placed")
    changes = settling_changes(placed, max_repeats).select(
        F.col("turn").alias("t"), F.col("at").alias("a"), "change"
    )
    settled = placed.join(
        changes, (F.col("turn") == F.col("t")) & (F.col("at") == F.col("a")) & (F.col("size") > 0), "left"
    )
    # A time beyond the target's end starts again at its beginning.
    timed = F.transform(
        F.slice(given, F.lit(1), F.col("times") + F.coalesce("change", F.lit(0))),
        lambda x: _time_of(x % F.col("target") / F.col("target"), schedules),
    )
    return settled.select("doc_id", "row_key", "size", "source_size", "target",
                          timed.alias("positions"))


def settling_changes(placed: DataFrame, max_repeats: int) -> DataFrame:
    """Which documents to give once more or once less, so that each source meets its target.

    `placed` has ``turn, at, size, target`` and ``times``, how often a document
    is given so far.  Of each size, to within `SIZE_STEP`, one document may be
    given once more and one once less.  From the largest down, a change is made
    if it brings the total nearer to the target.  Returns ``turn, at, change``.
    """
    more = F.when(F.col("times") < max_repeats, F.lit(1))
    less = F.when(F.col("times") > 0, F.lit(-1))
    sizes = F.floor(F.log("size") / F.log(F.lit(SIZE_STEP)))
    able = placed.where("size > 0").select(
        "turn", "at", "size", sizes.alias("class"), F.explode(F.array(more, less)).alias("change")
    ).where("change is not null")
    one = able.groupBy("turn", "class", "change").agg(F.min(F.struct("at", "size")).alias("doc")).select(
        "turn", F.struct(F.col("doc.size").alias("size"), F.col("doc.at").alias("at"), "change").alias("option")
    )
    options = one.groupBy("turn").agg(F.sort_array(F.collect_list("option"), asc=False).alias("options"))
    gaps = placed.groupBy("turn").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("times"))).alias("gap")
    )
    start = F.struct(F.col("gap").alias("gap"), F.slice("options", 1, 0).alias("made"))

    def settle(state: Column, option: Column) -> Column:
        gap = state["gap"] - option["size"] * option["change"]
        nearer = F.abs(gap) < F.abs(state["gap"])
        return F.struct(
            F.when(nearer, gap).otherwise(state["gap"]).alias("gap"),
            F.when(nearer, F.concat(state["made"], F.array(option))).otherwise(state["made"]).alias("made"),
        )

    made = options.join(gaps, "turn").select("turn", F.explode(F.aggregate("options", start, settle)["made"]).alias("o"))
    return made.groupBy("turn", F.col("o.at").alias("at")).agg(F.sum("o.change").cast("int").alias("change"))


def training_order(docs: DataFrame, position: str | None = None, **how) -> DataFrame:
    """The documents that the mix takes, repeated as planned, in training order.

    Takes what `mixing_plan` takes and returns the columns of `docs`.  Files may
    be read back in another order; a column named by `position` (one of that
    name is replaced) keeps each row's time, from 0 to 1.
    """
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    plan = mixing_plan(docs, **how).where(F.size("positions") > 0)
    # Equal rows share a key: their positions go to one of them.
    when = plan.groupBy(F.col("doc_id").alias("d"), F.col("row_key").alias("k")).agg(
        F.flatten(F.collect_list("positions")).alias("positions")
    )
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(
        row, docs["doc_id"].alias("doc"), F.xxhash64(*[docs[c] for c in hashed]).alias("key")
    ).dropDuplicates(["doc", "key"])
    return (
        rows.join(when, F.col("doc").eqNullSafe(F.col("d")) & (F.col("key") == F.col("k")))
        .select("row", F.explode("positions").alias("position"), "key")
        .orderBy("position", "key")
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != position],
                *([F.col("position").alias(position)] if position else []))
    )


def with_places(plan: DataFrame) -> DataFrame:
    """Adds to a `mixing_plan` the ``places`` of each document in the training order, from 0.

    All copies are sorted by position, a short stretch of time in each task, and
    numbered on from the copies of the stretches before.
    """
    rows = stored(plan.withColumn("row", F.monotonically_increasing_id()), "plan")
    copies = rows.select("row", "row_key", F.explode("positions").alias("position"))
    stretches = max(1, -(-copies.count() // BUCKET_ROWS))
    copies = copies.withColumn("stretch", F.floor(F.col("position") * stretches))
    earlier = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy(F.col("stretch").alias("s")).count().select(
        "s", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("stretch").orderBy("position", "row_key", "row")) - 1
    places = copies.withColumn("within", within).join(starts, F.col("stretch") == F.col("s")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.col("start") + F.col("within"))).alias("places")
    )
    none = F.array().cast("array<long>")
    return rows.join(places, "row", "left").select(*plan.columns, F.coalesce("places", none).alias("places"))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds each source's ``target`` and its ``turn`` in code point order.

    With the sources in order of the words that they can give for their weight,
    the first ones may reach their limit; what these leave, shared by weight,
    is the level for the others.  One row a source meets in one task here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") % len(weights) + 1)
    most = (max_repeats * F.col("source_size")).cast("double")
    whole = Window.partitionBy(F.lit(0))
    rising = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = sources.withColumn("turn", turn).withColumn("weight", weight).withColumn("most", most)
    table = table.withColumn("level", left / others)
    fits = F.col("most") >= F.col("level") * F.col("weight")
    first = F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), "turn", "level"))).over(whole)
    table = table.withColumn("level", first["level"])
    return table.select("source", "source_size", "turn",
                        F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _time_of(share: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The time by which a source has given a `share` of its words."""
    ways = [_inverse(share, s) for s in schedules]
    return F.element_at(F.array(*ways), F.col("turn") % len(ways) + 1)


def _inverse(share: Column, rates: Sequence[float]) -> Column:
    """Inverts the integral of a rate that runs straight from knot to knot."""
    step = 1.0 / (len(rates) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(rates, rates[1:])]
    given = share * sum(areas)
    found = F.lit(None).cast("double")
    for n in reversed(range(len(areas))):
        a, b, done = rates[n], rates[n + 1], sum(areas[:n])
        rest = F.greatest(given - done, F.lit(0.0))
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * rest / step, F.lit(0.0)))
        time = n * step + F.when(rest > 0, 2 * rest / (a + root)).otherwise(0.0)
        found = F.when(given < done + areas[n], time).otherwise(F.coalesce(found, time))
    return F.least(found, F.lit(1.0))
