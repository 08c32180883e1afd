"""Labels the languages of a text word by word.

The scripts of a word's letters narrow the languages that it may belong to;
letter groups score it in each of them.  A Viterbi search then finds the most
likely language of each word, at a price for every switch, so that text in
several languages falls into few spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
#: First and last letter of each script's main ranges.
SCRIPTS = [
    ("Latin", 0x41, 0x24F), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F),
    ("Armenian", 0x530, 0x58F), ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x77F),
    ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF), ("Tamil", 0xB80, 0xBFF),
    ("Thai", 0xE00, 0xE7F), ("Georgian", 0x10A0, 0x10FF), ("Latin", 0x1E00, 0x1EFF),
    ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
]
GROUPS = 1 << 16
SWITCH = 12.0
#: Texts are labelled so many at a time, or fewer that hold about so many bytes.
CHUNK, CHUNK_BYTES = 2_000, 8 << 20
#: Letters are looked up for so many words at a time; each takes a few hundred bytes meanwhile.
WORDS = 10_000
#: About so many documents of each language are learned from, evenly over all of them.
SAMPLE_ROWS = 2_000


@dataclass
class LanguageModel:
    """Scores of letter groups and the scripts of each language."""

    languages: list[str]
    scores: np.ndarray  # by letter group and language
    scripts: np.ndarray  # by script and language: may it occur?


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter groups (three for each letter), scripts, and each word's first letter.

    Words aren't empty and hold no line feed, which marks their ends here.
    """
    text = "\n" + "\n".join(words) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    inner = np.flatnonzero(codes != 10)
    before, here, after = codes[inner - 1], codes[inner], codes[inner + 1]
    mix = np.uint64(0x9E3779B97F4A7C15)
    one = here * mix
    two = (one ^ (after + np.uint64(1 << 32))) * mix
    three = (two ^ (before + np.uint64(1 << 33))) * mix
    groups = np.stack([one, two, three]) >> np.uint64(48)
    ends = np.flatnonzero(codes == 10)[:-1]
    return groups.astype(np.intp), script_of(here), ends - np.arange(len(ends))


def script_of(codes: np.ndarray) -> np.ndarray:
    """The number of each letter's script in `SCRIPTS`; the last number for none."""
    first = np.array([a for _, a, _ in SCRIPTS], np.uint64)
    last = np.array([b for _, _, b in SCRIPTS], np.uint64)
    at = np.searchsorted(first, codes, "right") - 1
    inside = (at >= 0) & (codes <= last[at])
    return np.where(inside, at, len(SCRIPTS))


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows that lack either, or letters, are ignored.

    About `sample_rows` rows of each language are read, all if it has fewer and
    always at least one, so rare languages are learned from a table of any size.
    What comes to the driver is one number for each language and letter group.
    """
    hashed = [f.name for f in labelled.schema.fields if "map<" not in f.dataType.simpleString()]
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64(*hashed), 1).alias("draw")
    )
    limits = known.groupBy("lang").agg(
        F.greatest(F.min("draw"), (F.lit(2.0**63) * F.least(F.lit(1.0), sample_rows / F.count("*"))).cast("long"))
        .alias("limit")
    )
    sample = known.join(F.broadcast(limits), "lang").where("draw <= limit").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(lang, []).extend(text.lower().split())
            for lang, words in by_language.items():
                if words:
                    seen = np.zeros(GROUPS + len(SCRIPTS) + 1, np.int64)
                    for at in range(0, len(words), WORDS):
                        groups, scripts, _ = letter_groups(words[at : at + WORDS])
                        seen[:GROUPS] += np.bincount(groups.ravel(), minlength=GROUPS)
                        seen[GROUPS:] += np.bincount(scripts, minlength=len(SCRIPTS) + 1)
                    which = np.flatnonzero(seen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(which), pa.string()), pa.array(which, pa.int64()),
                         pa.array(seen[which], pa.int64())], ["lang", "part", "n"],
                    )

    counts = (
        sample.mapInArrow(count, "lang string, part long, n long")
        .groupBy("lang", "part").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    seen = np.zeros((GROUPS + len(SCRIPTS) + 1, len(languages)))
    seen[counts["part"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    groups, scripts = seen[:GROUPS], seen[GROUPS:]
    scores = np.log((groups + 0.5) / (groups.sum(0) + 0.5 * GROUPS))
    allowed = scripts > 0.001 * scripts.sum(0)
    allowed[-1] = True
    return LanguageModel(languages, scores.astype(np.float32), allowed)


def word_scores(words: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """One row of scores a word, and whether some language uses its script.

    The best language has score 0; so have all where none uses the script.
    """
    parts = [_word_scores(words[at : at + WORDS], model) for at in range(0, len(words), WORDS)]
    return np.concatenate([scores for scores, _ in parts]), np.concatenate([known for _, known in parts])


def _word_scores(words: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    groups, scripts, starts = letter_groups(words)
    letters = (model.scores[groups[0]] + model.scores[groups[1]] + model.scores[groups[2]]) / 3
    scores = np.add.reduceat(letters, starts)
    allowed = np.logical_and.reduceat(model.scripts[scripts], starts)
    scores = np.where(allowed, scores, scores.min(1, keepdims=True) - 50)
    known = allowed.any(1)
    scores[~known] = 0
    return scores - scores.max(1, keepdims=True), known


def best_path(scores: np.ndarray, which: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The language of each word: Viterbi over all texts at once, word by word.

    `which` has the row of `scores` for each word, text after text.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came = np.empty((len(which), scores.shape[1]), np.uint8 if scores.shape[1] < 256 else np.uint32)
    own = np.arange(scores.shape[1], dtype=came.dtype)
    for t in range(steps):
        now = total[: active[t]]
        best = now.argmax(1)
        switched = now[np.arange(len(now)), best][:, None] - SWITCH
        at = starts[: active[t]] + t
        came[at] = np.where(now >= switched, own, best[:, None])
        np.maximum(now, switched, out=now)
        now += scores[which[at]]
    path = np.empty(len(which), np.intp)
    state = total.argmax(1)
    for t in reversed(range(steps)):
        at, now = starts[: active[t]] + t, state[: active[t]]
        path[at] = now
        state[: active[t]] = came[at, now]
    return path


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Returns ``doc_id, text_key, lang_pred, score, spans`` for every row.

    `lang_pred` is the language of most letters, and `score` their share; it is
    ``und`` with score 0 for null and for texts without a letter, or if the
    model knows no language.  Text in scripts that no learned language uses gets
    one of them with score 0.  `spans` lists ``first`` and ``last`` word, from
    0, and ``lang``; words are what white space parts.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                langs, shares, spans = label_texts(part["text"], part["lettered"], model)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(langs, pa.string()),
                     pa.array(shares, pa.float64()), pa.array(spans, span)],
                    ["doc_id", "text_key", "lang_pred", "score", "spans"],
                )

    span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())]))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("text_key", T.LongType()),
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
            T.StructField("lang", T.StringType()),
        ]))),
    ])
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    ).mapInArrow(label, schema)


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in parts of bounded size; a longer text is alone or last in its part."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        full = np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES) + 1
        end = min(at + CHUNK, int(full), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def label_texts(texts: pa.Array, lettered: pa.Array, model: LanguageModel) -> tuple[list, list, list]:
    """Language, its share and the spans of each text."""
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    words = pc.utf8_split_whitespace(texts)
    flat = words.flatten().dictionary_encode()
    which, distinct = flat.indices.to_numpy(), flat.dictionary.to_pylist()
    # White space at the ends of a text leaves empty words, which score nothing.
    if distinct:
        scores, known = word_scores([w.lower() or " " for w in distinct], model)
    else:
        scores, known = np.zeros((0, 1)), np.zeros(0, bool)
    letters = np.array([len(w) for w in distinct])
    known &= np.array([bool(w) for w in distinct], bool)
    scores[~known] = 0
    lengths = np.diff(words.offsets.to_numpy())
    path = best_path(scores, which, lengths)
    langs, shares, spans = [], [], []
    start = 0
    for size, has_letter in zip(lengths.tolist(), lettered.to_pylist()):
        own, start = slice(start, start + size), start + size
        if not has_letter:
            langs.append(UNKNOWN), shares.append(0.0), spans.append([])
            continue
        labels, weight = path[own], letters[which[own]] * known[which[own]]
        by_language = np.bincount(labels, weight, len(model.languages))
        best = int(by_language.argmax())
        firsts = np.concatenate([[0], np.flatnonzero(labels[1:] != labels[:-1]) + 1])
        lasts = [*(firsts[1:] - 1), size - 1]
        langs.append(model.languages[best])
        shares.append(float(by_language[best] / max(1, by_language.sum())))
        spans.append([{"first": int(a), "last": int(b), "lang": model.languages[labels[a]]}
                      for a, b in zip(firsts, lasts)])
    return langs, shares, spans
