"""Searches and phrase counts against brute force, on small tables with odd rows.

All texts here are made up.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinehouse.llm import collocations as phrases
from dinehouse.llm.collocations import DoubleArrayTrie, Words, collocations
from dinehouse.llm.lexical_search import ranked_documents
from dinehouse.llm.vector_index import nearest_neighbours

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def said(seed, words, letters="abcÀé"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 2))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rows = [(i, said(i, 10 + i % 40), "aa" if i % 3 else None) for i in range(300)]
    rows += [rows[5], (5, said(901, 30), "aa"), (700, None, "aa"), (701, "", None), (702, " ., !", "bb"),
             (703, said(902, 20_000), "aa"), (704, "A b\tc. A b\x0bc a\x00b! Ab", "bb"), (705, "Ꮳ ß İ É é", "bb")]
    return rows


def test_ranked_documents_equal_brute_force(spark, texts):
    items = [(1, said(1, 10)), (2, said(500, 40)), (2, said(500, 40)), (3, None), (4, "zzz, nothing"), (5, said(7, 3000)), (6, "É")]
    docs = spark.createDataFrame([(*r, "x") for r in texts] + [(None, "a", "aa", "x")], "doc_id long, text string, lang string, row string")
    found = ranked_documents(docs.repartition(4), spark.createDataFrame(items, "item_id long, text string"), 7)

    def terms(text):
        return [t.translate(LOWER) for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = [(i, Counter(terms(t))) for i, t, _ in texts]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score else []
        want += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert ranked_documents(docs.where("false"), docs.selectExpr("doc_id as item_id", "text")).count() == 0
    assert ranked_documents(docs, docs.where("false").selectExpr("doc_id as item_id", "text")).count() == 0


@pytest.mark.parametrize("in_a_trie", [200_000, 40])
def test_collocations_equal_brute_force(spark, texts, monkeypatch, in_a_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_a_trie)
    seen = defaultdict(Counter)
    for _, text, lang in texts:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                seen[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, c in seen.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        often = {p: v for p, v in c.items() if len(p) > 1 and v >= 30}
        inside = {p[i : i + k] for p, v in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if v >= c[p[i : i + k]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, rank, p.decode(), -a, left, right, n, -s)
                 for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:50], 1)]
    docs = spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, lang string, n int")
    assert sorted(map(tuple, collocations(docs.repartition(3), 30, 50).collect())) == sorted(want)
    assert {w[0] for w in want} == {"aa", "und"}
    assert collocations(docs.where("false")).count() == 0


def test_texts_are_read_equally_often_for_any_number_of_candidates(spark, texts, monkeypatch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    docs = docs.withColumn("text", read.asNondeterministic()("text"))
    seen = []
    for in_a_trie in (200_000, 40):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", in_a_trie)
        before = reads.value
        assert collocations(docs, 30, 50).count() > 40
        seen.append(reads.value - before)
    assert seen[0] == seen[1] > 0


def test_trie_counts_overlapping_phrases():
    import pyarrow as pa

    trie = DoubleArrayTrie([b"a a", b"a a a", b"b a", b"a b a", b"c c"])
    assert trie.tally(Words(pa.array(["a a a a b a", "a\ta. a", "", "x"]))).tolist() == [4, 2, 1, 1, 0]


def test_nearest_neighbours_are_mostly_found(spark):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(40, 16))
    vectors = np.vstack([middles[i % 40] + 0.4 * draw.normal(size=16) for i in range(3000)])
    rows = [(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)]
    rows += [(0, rows[0][1], False), (3000, rows[20][1], True), (3001, None, True), (3002, [1.0, None], True),
             (3003, [0.0] * 16, True), (3004, [float("nan")] * 16, True), (3005, [float("inf")], False), (3006, [2.0], True)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, query boolean")
    found = nearest_neighbours(table.repartition(5), 10).collect()
    good = [r for r in rows if r[0] not in (3001, 3002, 3003, 3004, 3005)]
    whole = np.zeros((len(good), 16))
    for n, (_, v, _) in enumerate(good):
        whole[n, : len(v)] = v
    products = whole @ whole.T
    np.fill_diagonal(products, -np.inf)
    ids = np.array([r[0] for r in good])
    near = defaultdict(list)
    for r in sorted(found, key=lambda r: r.rank):
        near[r.query_id].append((-r.score, r.vec_id))
    hits = 0
    asked = [n for n, r in enumerate(good) if r[2]]
    for n in asked:
        got = near[good[n][0]]
        assert len(got) == 10 and got == sorted(got)
        assert all(abs(products[n, ids == i] + s).min() < 1e-9 for s, i in got)
        hits += len({i for _, i in got} & set(ids[np.lexsort((ids, -products[n]))[:10]].tolist()))
    assert hits / len(asked) >= 9
    few = nearest_neighbours(table.where("vec_id in (1, 20, 40)"), 10).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(20, 1), (20, 40), (40, 1), (40, 20)]
    assert nearest_neighbours(table.where("false")).count() == 0
