"""Drops lines whose template recurs across documents, such as boilerplate.

A line's template is its place in a tree of fixed depth: the number of its
words, then its leading words, then the rest with one variable field left out.
In a line with enough words, digits stand for any number, and the field may be any
quarter of the rest, so that lines differing in a name, a date or a phrase meet in
one template.  Rows of figures only match the same figures.

The sentences of a line are parsed as lines of their own, so a passage is found
inside longer lines too, and a change in it spares only the changed sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinehouse.session import stored

#: Shorter lines recur by chance: they go only if this share of all documents has
#: them, and so many at least.
LEAST_WORDS = 5
SHORT_SHARE = 0.002
SHORT_DOCUMENTS = 10
#: Slots of the filter that spares templates without a second holder the shuffle.
FILTER_SLOTS = 1 << 20
#: From this length on a sentence may differ in one field.
FIELD_WORDS = 12
LEADING = 3
#: The place between two sentences; the space belongs to the first one.
BETWEEN = r"(?<=[.!?][\x22\x27)]?[\x20\x09]{1,3})(?=[^\x20\x09])"
#: Matches what has `LEAST_WORDS` words.
LONG = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{LEAST_WORDS - 1}}}[^\x20\x09-\x0D]"
#: Matches what has `LEAST_WORDS` words with a letter.
WORDY = rf"^(?:\P{{L}}*+\p{{L}}[^\x20\x09-\x0D]*+){{{LEAST_WORDS}}}"
HAS_WORD = r"[^\x20\x09-\x0D]"


def line_templates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, part, short, templates`` of every sentence and short line.

    `part` has ``line`` and ``sentence``, from 0; `templates` are hashes of the
    templates that fit it.  A line under `LEAST_WORDS` words is `short` and one
    part; such sentences of longer lines have no row.
    """
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "content"),
    ).withColumn("short", ~F.col("content").rlike(LONG))
    sentences = lines.select(
        "doc_id", "text_key", "line", "short",
        F.posexplode(F.when(F.col("short"), F.array("content")).otherwise(F.split("content", BETWEEN)))
        .alias("sentence", "content"),
    )
    figures = F.col("content").rlike("[0-9]") & F.col("content").rlike(WORDY)
    words = sentences.withColumn(
        "content", F.when(figures, F.regexp_replace("content", "[0-9]+", "0")).otherwise(F.col("content"))
    ).select(
        "doc_id", "text_key", F.struct("line", "sentence").alias("part"), "short",
        F.expr(r"filter(split(content, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("words"),
    ).withColumn("n", F.size("words")).where((F.col("n") >= LEAST_WORDS) | (F.col("short") & (F.col("n") > 0)))
    field = f"cast(ceil((n - {LEADING}) / 4) as int)"
    without = ", ".join(
        f"xxhash64(n, {k}, slice(words, 1, {LEADING} + {k} * {field}),"
        f" slice(words, {LEADING + 1} + {k + 1} * {field}, n))"
        for k in range(4)
    )
    return words.select(
        "doc_id", "text_key", "part", "short",
        F.expr(f"case when n < {FIELD_WORDS} then array(xxhash64(n, words)) else array({without}) end")
        .alias("templates"),
    )


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Removes each sentence or line whose template an earlier document already has.

    The document with the smallest ``doc_id`` keeps its lines, so nothing is
    lost from the corpus.  Lines that recur only within one document stay, and
    so do lines under `LEAST_WORDS` words that few documents have, and short
    sentences beside one that goes.  A line goes when nothing of it is left.
    Returns the columns of `docs` with the new ``text``, and ``dropped_lines``,
    the number of lines that lost something (a column of that name is
    replaced).  Null texts stay null; rows without a ``doc_id`` stay whole.
    """
    found = stored(line_templates(docs.where("doc_id is not null")), "line-templates")
    each = found.select("doc_id", "text_key", "part", "short", F.explode("templates").alias("template"))
    several = each.where("not short").groupBy("template").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ).where("first < last").select("template", "first")
    many = max(SHORT_DOCUMENTS, SHORT_SHARE * docs.count())
    common = each.where("short").select("template", "doc_id").distinct().groupBy("template").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("holders")
    ).where(F.col("holders") >= many).select("template", "first")
    recurring = stored(several.unionByName(common), "recurring")
    dropped = (
        likely(each, recurring).join(recurring, "template").where("first < doc_id")
        .groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
        .agg(F.collect_set("part").alias("gone"))
    )
    whole = docs.drop("dropped_lines")
    joined = whole.select(
        F.struct(*whole.columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key")
    ).join(dropped.hint("shuffle_hash"), (F.col("doc_id") == F.col("d")) & (F.col("text_key") == F.col("k")), "left")

    def rest(line: Column, n: Column) -> Column:
        """What stays of a line; null for nothing."""
        left = F.filter(F.split(line, BETWEEN), lambda s, k: ~F.array_contains(
            F.col("gone"), F.struct(n.alias("line"), k.alias("sentence"))))
        text = F.transform(F.array(left), lambda x: F.when(
            F.exists(x, lambda s: s.rlike(HAS_WORD)), F.rtrim(F.array_join(x, ""))))[0]
        return F.when(F.array_contains(F.col("gone.line"), n), text).otherwise(line)

    kept = F.array_join(F.filter(F.transform(F.split("text", "\n"), rest), lambda x: x.isNotNull()), "\n")
    return joined.select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text")
          if c == "text" else F.col("row").getField(c).alias(c) for c in whole.columns],
        F.coalesce(F.size(F.array_distinct("gone.line")), F.lit(0)).alias("dropped_lines"),
    )


def likely(each: DataFrame, recurring: DataFrame) -> DataFrame:
    """The rows whose template may be among the `recurring` ones; few others pass.

    The filter has one bit for many templates and never more than
    `FILTER_SLOTS` rows, so it can go to all tasks however large the corpus is.
    """
    slot = F.col("template").bitwiseAND(F.lit(FILTER_SLOTS - 1))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(template, 32) & 63 as int))")
    bits = recurring.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    return each.join(F.broadcast(bits), slot == F.col("slot")).where(F.col("bits").bitwiseAND(bit) != 0).drop(
        "slot", "bits"
    )
