"""Cleans documents line by line and rejects those that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinehouse.llm.text import WORD

#: A line of prose ends with one of these, perhaps inside quotes or brackets: Latin, Greek
#: and Cyrillic, Armenian, Arabic and Urdu, Indic, Burmese, Ethiopic, Khmer, Chinese and Japanese.
ENDS = ".!?:;…" "։" "؟؛۔" "।॥" "၊။" "፡።፧" "។៕" "。！？｡"
#: Scripts that write no mark at a sentence's end: their letters, vowel signs and digits may end a line.
UNMARKED = r"\p{IsThai}\p{IsLao}\p{IsTibetan}"
SENTENCE_END = rf"""[{ENDS}{UNMARKED}]["'”’»」』)\]]*\s*$"""
#: Symbols that prose has few of: markup signs and repeated exclamation marks.
NOISE = r"[#*$%&|<>]+|[!?]{2,}"
#: Phrases of page furniture.
BOILERPLATE = (
    r"(?i)\b(cookies?|privacy policy|terms of (use|service)|all rights reserved|copyright|"
    r"enable javascript|subscribe|newsletter|sign (in|up)|log ?in|click here|read more|"
    r"share this|skip to content|back to top)\b"
)
MOST_LOST = 0.3


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measures every document and removes its lines that fail a rule.

    A line fails without a sentence's end in its script (Thai, Lao and Tibetan have
    none), with noise in more than a tenth as
    many places as it has words, as navigation (three or more items between
    bars), or as boilerplate of at most 30 words.  Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``, the
    cleaned ``text`` and ``lost``, the share of characters in removed lines.  A
    document fails the base rules with under 50 words or with over half of them
    in repeated three-word windows; it is kept if it passes them and loses at
    most `MOST_LOST`.  A null text counts as empty; a repeated row is judged like any other,
    and an empty table gives an empty result.
    """
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    )
    measured = parts.select(
        "doc_id", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),"
            " i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
        ).cast("array<bigint>").alias("windows"),
        F.filter("lines", lambda x: ~line_fails(x)).alias("good"),
    )
    # Equal windows stand side by side once sorted.
    repeated = measured.withColumn("sorted", F.expr(
        "if(size(array_distinct(windows)) = size(windows), null,"
        " array_sort(transform(windows, (w, i) -> struct(w, i))))"
    )).withColumn("places", F.expr(
        "array_sort(transform(filter(sorted, (p, i) -> p.w <=> get(sorted, i - 1).w"
        " or p.w <=> get(sorted, i + 1).w), p -> p.i))"
    )).withColumn("n_repeat_words", F.expr(
        "coalesce(aggregate(transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3))),"
        " 0L, (a, x) -> a + x), 0L)"
    ))
    chars = F.length(F.array_join("lines", ""))
    return repeated.withColumn(
        "lost", F.when(chars > 0, 1 - F.length(F.array_join("good", "")) / chars).otherwise(0.0)
    ).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("lost") <= MOST_LOST)).alias("kept"),
        F.array_join("good", "\n").alias("text"), "lost",
    )


def line_fails(line: Column) -> Column:
    words = F.regexp_count(line, F.lit(WORD))
    return (
        ~line.rlike(SENTENCE_END)
        | (10 * F.regexp_count(line, F.lit(NOISE)) > words)
        | line.rlike(r"\|[^|]+\|")
        | (line.rlike(BOILERPLATE) & (words <= 30))
    )
