"""Mines phrases whose words occur together far more often than by chance.

A phrase can't be frequent unless every part of it is.  So frequent words are
found first, then the pairs of such words.  From each word on, a text is then cut
into the run of up to five words made of such pairs only.  Equal runs are added up,
and those that begin alike meet in one task.

There, what begins often enough a run becomes a candidate, and double-array tries
count the candidates: many runs advance through a trie together, one word at a time,
and the states that end a phrase are tallied.  Each trie holds the phrases of some
runs only, so a run is looked up once, however many candidates there are.  Filters
have a fixed size: a full one lets more through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinehouse.common import sql
from dinehouse.session import stored

LONGEST = 5
LEAST = 100
#: Bytes of text that are split at once; a longer text is split whole.
CHUNK = 4 << 20
FILTER_BITS = 1 << 26
#: Runs whose phrases share a trie, about.
TRIE_PHRASES = 200_000
UNKNOWN = "und"
#: A to Z in lower case, tabs as spaces, and a line break for all that ends a piece.
BYTES = bytes(
    b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)
)
COUNTS = "lang string, phrase string, n long"


def collocations(docs: DataFrame, least: int = LEAST, first: int = 2000, percent: int = 100) -> DataFrame:
    """The `first` strongest collocations of each language, of two to five words.

    `docs` has ``text`` and ``lang``; other columns don't matter, null languages
    are one of their own (``und``), and repeated rows count each.  A phrase must
    occur `least` times.  Its score compares that number with what its two
    parts would give by chance, at the cut where that is least surprising.
    A phrase is left out if a longer frequent one accounts for `percent` of its
    occurrences.  Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences
    of the phrase and of both parts, and words of the language.  Texts that are
    null or empty, or an empty table, have no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text <> ''")
    words = stored(summed(texts.mapInArrow(word_counts, COUNTS), least, "phrase is null"), "words")
    frequent = words.where("phrase is not null")
    known = bit_filter(frequent, F.xxhash64("lang", "phrase"))
    pairs = stored(summed(frequent_pairs(texts, known), least), "pairs")
    parts = F.split("phrase", " ")
    one, two = (F.xxhash64("lang", parts[k]) for k in (0, 1))
    joined = bit_filter(pairs, F.shiftleft(one, 1).bitwiseXOR(two))
    phrases = stored(counted(runs_of_pairs(texts, joined), least), "phrases")
    return ranked(phrases, frequent, words.where("phrase is null"), first, percent)


def summed(counts: DataFrame, least: int, always: str = "false") -> DataFrame:
    """Partial counts added up; only those of at least `least`, or where `always` holds."""
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= least) | F.expr(always))


class Words:
    """The words of some texts: their ``codes`` in a ``vocabulary``, and the ``piece`` each is in."""

    def __init__(self, texts: pa.Array):
        joined = b"\n".join(t.encode("utf-8", "surrogatepass") for t in texts.to_pylist())
        text = np.frombuffer(b"\n" + joined.translate(BYTES) + b"\n", np.uint8)
        inside = (text != 32) & (text != 10)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(text == 10, dtype=np.int32)[starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])]
        ).dictionary_encode()
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.vocabulary = words.dictionary

    def hashes(self, lang: str) -> np.ndarray:
        """What Spark's ``xxhash64(lang, word)`` gives for each word of the vocabulary."""
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        each = (xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary.to_pylist())
        return np.fromiter(each, np.uint64, len(self.vocabulary))


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch, some texts of one language at a time."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        chunk = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for at, end in zip(starts, [*starts[1:], len(texts)]):
            yield lang, Words(texts.slice(at, end - at))


def count_rows(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(phrases)), phrases.cast(pa.string()), pa.array(n, pa.int64())],
        ["lang", "phrase", "n"],
    )


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and those of all words under a null phrase."""
    for batch in batches:
        for lang, words in by_language(batch):
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield count_rows(lang, words.vocabulary, n)
            yield count_rows(lang, pa.nulls(1), n.sum(keepdims=True))


def bit_filter(rows: DataFrame, key: Column) -> np.ndarray:
    """A bit set for the key of every row; a few others may share theirs."""
    at = key.bitwiseAND(F.lit(FILTER_BITS - 1))
    found = rows.select(at.alias("bit")).groupBy(F.shiftright("bit", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & 1).astype(bool)


def joined_words(phrases: pa.Array, words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(phrases, words, pa.scalar(b" ", pa.large_binary()))


def frequent_pairs(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Partial counts of all pairs of words, each within a piece, whose words a filter knows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in by_language(batch):
                codes, size = words.codes, len(words.vocabulary)
                known = passes(bits, words.hashes(lang))[codes]
                at = np.flatnonzero((words.piece[1:] == words.piece[:-1]) & known[1:] & known[:-1])
                each, n = np.unique(codes[at] * size + codes[at + 1], return_counts=True)
                first, second = (words.vocabulary.take(pa.array(k)) for k in np.divmod(each, max(size, 1)))
                yield count_rows(lang, joined_words(first, second), n)

    return texts.mapInArrow(count, COUNTS)


def runs_of_pairs(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Partial counts of the runs that start at each word: as long as a filter knows each pair
    in them, within a piece, and of two to five words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in by_language(batch):
                codes, size = words.codes, len(words.vocabulary)
                hashes = words.hashes(lang)
                joined = np.zeros(len(codes) + LONGEST, bool)
                joined[: max(len(codes) - 1, 0)] = (words.piece[1:] == words.piece[:-1]) & passes(
                    bits, hashes[codes[:-1]] << np.uint64(1) ^ hashes[codes[1:]]
                )
                at = np.flatnonzero(joined)
                key, phrases = codes[at], words.vocabulary
                for length in range(2, LONGEST + 1):
                    each, key = np.unique(key * size + codes[at + length - 1], return_inverse=True)
                    phrases = joined_words(
                        phrases.take(pa.array(each // max(size, 1))), words.vocabulary.take(pa.array(each % max(size, 1)))
                    )
                    more = joined[at + length - 1] if length < LONGEST else np.zeros(len(at), bool)
                    n = np.bincount(key[~more], minlength=len(phrases))
                    ended = np.flatnonzero(n)
                    yield count_rows(lang, phrases.take(pa.array(ended)), n[ended])
                    at, key = at[more], key[more]

    return texts.mapInArrow(count, COUNTS)


class DoubleArrayTrie:
    """Phrases as paths of words: from state s, word w leads to t = base[s] + w if check[t] = s."""

    def __init__(self, phrases: list[bytes]):
        self.phrases = phrases
        split = [p.split(b" ") for p in phrases]
        self.words = {w: n for n, w in enumerate(sorted(set().union(*split)), 1)}
        children: list[dict[int, int]] = [{}]
        ends = []
        for phrase in split:
            node = 0
            for word in phrase:
                code = self.words[word]
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                node = children[node][code]
            ends.append(node)
        self.lay_out(children)
        self.ends = self.state[ends]

    def lay_out(self, children: list[dict[int, int]]) -> None:
        """Gives each node a base at which the states of all its words are free.

        A node with one word fills the first gap; the others search on from where
        the last one was placed, so that no search starts over.
        """
        width = len(self.words) + 1
        check = [-1] * (2 * width)
        check[0] = 0
        self.state = np.zeros(len(children), np.int64)
        base = {}
        gap = last = 1
        nodes = [0]
        for node in nodes:
            codes = sorted(children[node])
            if not codes:
                continue
            if len(codes) == 1 and node:
                while check[gap] != -1:
                    gap += 1
                at = gap - codes[0]
            else:
                at = last if node else 0
                while any(check[at + c] != -1 for c in codes):
                    at += 1
                    if at + 2 * width > len(check):
                        check += [-1] * len(check)
                last = max(1, at)
            state = int(self.state[node])
            base[state] = at
            for code in codes:
                check[at + code] = state
                self.state[children[node][code]] = at + code
                nodes.append(children[node][code])
            if max(gap, at) + 2 * width > len(check):
                check += [-1] * len(check)
        self.check = np.array(check)
        self.base = np.zeros(len(check), np.int64)
        self.base[list(base)] = list(base.values())

    def tally(self, words: Words, times: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase occurs.

        With `times`, a number for each piece, only what begins a piece counts, that many times.
        """
        letters = [self.words.get(w, 0) for w in words.vocabulary.to_pylist()]
        letter = np.array(letters, np.int64)[words.codes]
        seen = np.zeros(len(self.check), np.int64)
        counts = letter > 0
        if times is not None:
            begins = np.diff(words.piece, prepend=-1) > 0
            counts &= begins
            times = times[np.cumsum(begins)[counts] - 1]
        at = np.flatnonzero(counts)
        state = np.zeros(len(at), np.int64)
        for depth in range(LONGEST):
            there = at + depth < len(letter)
            there[there] = words.piece[at[there] + depth] == words.piece[at[there]]
            there[there] = letter[at[there] + depth] > 0
            at, state = at[there], state[there]
            times = None if times is None else times[there]
            after = self.base[state] + letter[at + depth]
            leads = self.check[after] == state
            at, state = at[leads], after[leads]
            times = None if times is None else times[leads]
            np.add.at(seen, state, 1 if times is None else times)
        return seen[self.ends]


def counted(runs: DataFrame, least: int) -> DataFrame:
    """The phrases that occur `least` times, ``lang, phrase, n``, from partial counts of runs.

    An occurrence begins the run that starts at its first word.
    """
    pair, three = (F.substring_index("phrase", " ", k) for k in (2, 3))
    dealt = runs.repartition("lang", pair).groupBy("lang", pair.alias("pair"), three.alias("three"), "phrase")
    rows = dealt.agg(F.sum("n").alias("n")).sortWithinPartitions("lang", "pair", "three")
    return summed(rows.mapInArrow(tallies(least, TRIE_PHRASES), COUNTS), least)


def tallies(least: int, in_a_trie: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases in sorted runs, some runs at a time.

    Runs with the same three first words stay together.  So only pairs can be
    counted in several parts, and these are candidates however often they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= in_a_trie:
                runs = pa.Table.from_batches(held)
                last = pc.and_(*(pc.equal(runs[c], runs[c][-1]) for c in ("lang", "three")))
                yield from tallied(runs.filter(pc.invert(last)), least)
                held = runs.filter(last).to_batches()
        if held:
            yield from tallied(pa.Table.from_batches(held), least)

    return count


def tallied(runs: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    for lang in pc.unique(runs["lang"]).to_pylist():
        each = runs.filter(pc.equal(runs["lang"], lang))
        words, times = Words(each["phrase"]), each["n"].to_numpy()
        trie = DoubleArrayTrie(candidates(words, times, least))
        yield count_rows(lang, pa.array(trie.phrases, pa.binary()), trie.tally(words, times))


def candidates(words: Words, times: np.ndarray, least: int) -> list[bytes]:
    """The pairs that begin a run, and the longer phrases that do so `least` times."""
    at = np.flatnonzero(np.diff(words.piece, prepend=-1))
    key, phrases, size = words.codes[at], words.vocabulary, len(words.vocabulary)
    found = []
    for length in range(2, LONGEST + 1):
        there = at + length - 1 < len(words.codes)
        there[there] = words.piece[at[there] + length - 1] == words.piece[at[there]]
        at, key, times = at[there], key[there], times[there]
        each, key = np.unique(key * size + words.codes[at + length - 1], return_inverse=True)
        often = np.bincount(key, times, len(each)) >= (least if length > 2 else 0)
        phrases = joined_words(phrases.take(pa.array(each // size)), words.vocabulary.take(pa.array(each % size)))
        found += phrases.filter(pa.array(often)).to_pylist()
        # What begins with a rare phrase is rare too.
        at, times, key = at[often[key]], times[often[key]], key[often[key]]
    return found


def ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, first: int, percent: int) -> DataFrame:
    """Scores phrases by their counts and keeps the `first` of each language."""
    return sql(
        f"""
        WITH parts AS (SELECT lang, phrase, n FROM {{phrases}} UNION ALL SELECT lang, phrase, n FROM {{words}}),
        split AS (SELECT lang, phrase, n AS a, split(phrase, ' ') AS w FROM {{phrases}}),
        cuts AS (
          SELECT lang, phrase, a, k, array_join(slice(w, 1, k), ' ') AS head,
                 array_join(slice(w, k + 1, size(w)), ' ') AS tail
          FROM split LATERAL VIEW explode(sequence(1, size(w) - 1)) AS k
        ),
        scored AS (
          SELECT c.lang, c.phrase, c.a, t.n, min(named_struct(
                   'score', CAST(1000 * c.a AS DECIMAL(19,0)) * CAST(t.n AS DECIMAL(18,0))
                            DIV (CAST(h.n AS DECIMAL(19,0)) * CAST(r.n AS DECIMAL(18,0))),
                   'k', c.k, 'l', h.n, 'r', r.n)) AS cut
          FROM cuts c
          JOIN parts h ON h.lang = c.lang AND h.phrase = c.head
          JOIN parts r ON r.lang = c.lang AND r.phrase = c.tail
          JOIN {{totals}} t ON t.lang = c.lang
          GROUP BY c.lang, c.phrase, c.a, t.n
        ),
        inner_parts AS (
          SELECT lang, array_join(slice(w, at, length), ' ') AS phrase, max(a) AS longer
          FROM split LATERAL VIEW explode(sequence(1, size(w) - 1)) AS at
                     LATERAL VIEW explode(sequence(2, greatest(2, size(w) - 1))) AS length
          WHERE length < size(w) AND at + length - 1 <= size(w)
          GROUP BY 1, 2
        ),
        ranks AS (
          SELECT s.*, row_number() OVER (
                   PARTITION BY s.lang ORDER BY s.cut.score DESC, s.a DESC, s.phrase) AS rank
          FROM scored s LEFT JOIN inner_parts i ON i.lang = s.lang AND i.phrase = s.phrase
          WHERE i.longer IS NULL OR 100 * i.longer < {int(percent)} * s.a
        )
        SELECT lang, rank, phrase, a, cut.l, cut.r, n, cut.score FROM ranks WHERE rank <= {int(first)}
        """,
        phrases=phrases, words=words, totals=totals,
    )
