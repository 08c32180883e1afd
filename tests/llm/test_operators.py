"""Small tables with odd rows: nulls, empty texts, repeated rows and ids, clashing columns.

All texts here are made up.
"""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import known_language, mixed_by_source, one_of_each_group, packed
from dinehouse.llm.chat import conversation_digests
from dinehouse.llm.languages import label_languages, learn_languages
from dinehouse.llm import languages, licenses, top_k
from dinehouse.llm.licenses import license_notices, notices
from dinehouse.llm.line_dedup import drop_recurring_lines
from dinehouse.llm.mixing import mixing_plan, source_targets, training_order, with_places
from dinehouse.llm.near_duplicates import distinct_documents, near_duplicates
from dinehouse.llm.packing import best_fit, pack_lengths, packed_documents
from dinehouse.llm.quality import clean_lines
from dinehouse.llm.token_counts import token_counts
from dinehouse.llm.tokens import load_encoder
from dinehouse.llm.top_k import exact_top_k
from dinehouse.session import stored

COLUMNS = "doc_id long, text string, lang string, source string, row string, position string, n int"
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, words, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 90)
    rows = [
        (1, long, "aa", "s1"), (2, long, "aa", "s1"), (3, long.replace(" ", "  ", 3), "aa", None),
        (4, long + " and a new end.", "aa", "s2"), (5, None, None, "s2"), (6, "", "aa", "s2"),
        (7, " \n\t ", None, None), (8, "one two", "bb", "s3"), (8, prose(2, 60, "mnopqrst"), "bb", "s3"),
        (9, prose(3, 5000), "aa", "s1"), (9, prose(3, 5000), "aa", "s1"), (None, prose(4, 30), None, "s1"),
        (10, "12 34 !!", "bb", "s2"),
    ]
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_near_duplicates_group_equal_and_similar_texts(docs, none):
    found = {(r.doc_id, r.n_shingles): r for r in near_duplicates(docs).collect()}
    assert [found[i, n].component_id for i, n in ((1, 86), (2, 86), (3, 86), (4, 90))] == [1] * 4
    assert found[5, 0].component_id == 5 and found[8, 1].kept and found[8, 56].kept
    left = distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 5, 6, 7, 8, 8, 9, 10]
    assert near_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(8)
    texts = [prose(i, 60) for i in range(30)]
    # A large group: copies of one text with up to nine other words.
    for i in range(220):
        words = texts[0].split()
        for at in draw.sample(range(60), draw.randint(0, 9) // 3):
            words[at] = f"w{i % 7}"
        texts.append(" ".join(words[draw.randint(0, 3):]))
    texts += ["", None, "a b", "A  b", "a b c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in split]
    smallest = list(range(len(sets)))
    pairs = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert found == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}


def test_near_duplicate_threshold(spark):
    words = prose(5, 104).split()
    changed = [*words[:50], "other", *words[51:60], "again", *words[61:]]  # 90 of 110 shingles are shared
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert distinct_documents(table, 85).count() == 2
    assert distinct_documents(table, 80).count() == one_of_each_group(spark, table, "").count() == 1


def test_lines_that_an_earlier_document_has_go(spark, none):
    body = "please call the office at 555 {} before you leave the old house today"
    rows = [(1, body.format(1) + "\nfirst own line of text here"), (2, "second own line of words\n" + body.format(22)),
            (3, body.format(3).replace("office", "station")), (4, "short line"), (5, "short line"), (6, None), (None, body)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(table).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("second own line of words", 1), 3: ("", 1),
                     4: ("short line", 0), 5: ("short line", 0), 6: (None, 0), None: (body, 0)}
    assert drop_recurring_lines(none).count() == 0


def test_passages_inside_lines_and_common_short_lines_go(spark):
    said = [prose(i, 9) for i in range(6)]
    changed = [*said[:2], said[2].replace(" ", " new ", 1), *said[3:]]
    rows = [(1, " ".join(said)), (2, "Own beginning of this other line. " + " ".join(changed) + " Yes.\nOwn end."),
            (3, " ".join(said[:3]) + " Yes.")]
    rows += [(i, f"All rights reserved.\nRare {'x' * i}") for i in range(10, 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(table).collect()}
    assert found[1] == (rows[0][1], 0) and found[3] == ("Yes.", 1)
    assert found[2] == (f"Own beginning of this other line. {changed[2]} Yes.\nOwn end.", 1)
    assert found[10] == (rows[3][1], 0) and found[11] == ("Rare " + "x" * 11, 1)


def test_what_does_not_recur_stays(spark):
    said = prose(1, 9)
    rows = [(1, f"1 2 3 4 5\n{said}"), (2, f"99 87 76 65 54\n{said} Door code: 77."), (3, "99 87 76 65 54")]
    table = spark.createDataFrame(
        [(*r, "a", "b", "c", "d") for r in rows], "doc_id long, text string, gone string, d string, k string, row string"
    )
    cleaned = drop_recurring_lines(table)
    assert cleaned.columns == [*table.columns, "dropped_lines"]
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found == {1: rows[0][1], 2: "99 87 76 65 54\nDoor code: 77.", 3: ""}


def test_packing_is_whole_and_gapless(docs, none):
    encoder = load_encoder(WORD_FILE)
    rows = packed_documents(docs, WORD_FILE, 128).collect()
    want = sorted((r.doc_id or -1, tuple([*encoder.ids(r.text or ""), 0])) for r in docs.collect())
    assert sum(len(ids) for _, ids in want) == sum(r.length for r in rows)
    by_doc = {r.doc_id: b"".join(p.ids for p in sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece))
              for r in rows if r.doc_id in (1, 4, 5)}
    assert by_doc == {i: np.array(dict(want)[i], "<u4").tobytes() for i in (1, 4, 5)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128
    assert packed_documents(none, WORD_FILE, 128).count() == 0


def test_packed_sequences_follow_the_training_order(spark):
    table = spark.createDataFrame([(i, prose(i, 20), f"s{i % 3}") for i in range(1500)], "doc_id long, text string, source string")
    source = {i: i % 3 for i in range(1500)}
    rows = packed(spark, stored(mixed_by_source(spark, table, ""), "mixed"), "").collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    third = len(rows) // 3
    early, late = ([source[r.doc_id] for r in part] for part in (rows[:third], rows[-third:]))
    assert early.count(0) > 1.5 * late.count(0) and late.count(2) > 1.5 * early.count(2)
    times = [r.training_time for r in rows]
    assert max(abs(t - n / len(rows)) for n, t in enumerate(times)) < 0.3


def test_local_search_beats_best_fit_where_it_fails():
    lengths = np.random.default_rng(2).integers(600, 800, 600)
    bins = pack_lengths(lengths, 2048)
    assert np.bincount(bins, lengths).max() <= 2048
    assert bins.max() + 1 < best_fit(lengths, 2048).max() + 1


def test_mix_meets_targets_and_limits(spark, docs, none):
    plan = mixing_plan(docs).collect()
    assert len(plan) == docs.count() and all(len(r.positions) <= 3 for r in plan)
    assert all(0 <= p <= 1 for r in plan for p in r.positions)
    many = spark.createDataFrame([(i, prose(i, 20), f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    taken = {}
    for r in mixing_plan(many).collect():
        taken[r.target] = taken.get(r.target, 0) + r.size * len(r.positions)
    assert all(abs(have - want) <= 20 for want, have in taken.items())
    assert sorted(round(t) for t in taken) == [3000, 6000, 9000]
    assert training_order(docs).columns == docs.columns
    assert training_order(none).count() == 0


def test_mix_of_uneven_documents_meets_targets(spark):
    """Few documents of very different sizes, also equal rows; a limit of three times for each."""
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * int(5 * 1.5 ** draw.uniform(0, 14))), f"s{i % 4}") for i in range(160)]
    rows += [rows[3]] * 3 + [(900, "", "s1"), (901, None, "s2")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {}
    for r in mixing_plan(table).collect():
        assert len(r.positions) <= 3 and all(0 <= p < 1 for p in r.positions)
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.size * len(r.positions)
    assert len(taken) == 4
    assert all(abs(have - want) <= 0.005 * want for (_, want), have in taken.items())


def test_places_are_those_of_the_training_order(spark, none, monkeypatch):
    monkeypatch.setattr("dinehouse.llm.mixing.BUCKET_ROWS", 50)
    table = spark.createDataFrame(
        [(i, prose(i, 5 + i % 30) if i % 9 else None, f"s{i % 4}") for i in range(400)], "doc_id long, text string, source string"
    )
    rows = with_places(mixing_plan(table)).collect()
    assert len(rows) == 400 and all(len(r.places) == len(r.positions) for r in rows)
    found = sorted((place, r.doc_id) for r in rows for place in r.places)
    assert found == list(enumerate(r.doc_id for r in training_order(table).collect()))
    assert with_places(mixing_plan(none)).count() == 0


def test_mix_of_sources_that_tie(spark):
    for sizes, want in (([100, 200], [100, 200]), ([100] * 6, [50, 100, 150] * 2)):
        table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = source_targets(table, (1.0, 2.0, 3.0), 3).orderBy("source").collect()
        assert [round(r.target, 6) for r in found] == want


def test_clean_text_of_other_scripts_is_kept(spark):
    """Made-up lines of ten words each, without a full stop in the Latin sense."""
    ends = {"हिन्दी": "।", "عربي": "؟", "اردو": "۔", "ไทย": "", "ລາວ": "", "አማርኛ": "።", "中文": "。", "Latin": "."}
    rows = []
    for n, (word, end) in enumerate(ends.items()):
        rows.append((n, "\n".join(" ".join(f"{word[:1]}{i}{j}{word}" for j in range(10)) + end for i in range(6))))
        rows.append((n + 100, rows[-1][1].replace("\n", "\n| a | b | c |\n" * 9)))
    rows.append((8, rows[-2][1].replace(".", "")))
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {n for n, r in found.items() if r.kept} == set(range(8))
    assert all(found[n].text == found[n + 100].text == rows[2 * n][1] for n in range(8))


def test_quality_measures_match_plain_counting(spark):
    """Against a count in plain Python, on made-up texts from a few words."""
    draw = random.Random(5)
    rows = [(n, "".join(draw.choice(["a", "b", "c#", "é", "$", "x"]) + draw.choice([" ", " ", "\n", "\t", "\u00a0"])
                        for _ in range(draw.choice([0, 1, 2, 3, 20, 90])))) for n in range(60)]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words))

    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {n: plain(text) for n, text in rows}


def test_quality_measures(docs, none):
    found = {(r.doc_id, r.n_words): r for r in clean_lines(docs).collect()}
    assert found[1, 90].kept and found[5, 0].base_failed and not found[10, 3].kept
    assert clean_lines(none).count() == 0


def test_conversations_read_back(spark):
    odd = r"<|end|> <\|end|> [\\INST] </s>[INST] <<|turn|>"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 1, "assistant", None), (2, None, None, "x"), (None, 0, "user", "")]
    found = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = f"user\n{odd}\nassistant\n{odd}\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(odd.encode()).hexdigest()
    assert found[1].valid and not found[2].valid and found[2].n_turns == 2 and found[None].n_turns == 1


def test_license_notices(spark):
    rows = [(1, "Text. Licensed under the Apache\nLicense, Version 2.0. More."), (2, "Licensed under the Apache License, Version 1.1."),
            (3, None), (4, "My driving license is old."), (5, "Released under the MIT License.\nLicensed under CC BY-NC 4.0.")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (5, "CC-BY-NC-4.0"), (5, "MIT")]


def test_what_compresses_best_is_the_notice(monkeypatch):
    text = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
            " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
    (name, first, last, saved, differences), = notices(text)
    assert (name, first, last, differences) == ("Apache-2.0", 0, len(text), []) and saved > 100
    padded = text.replace("Licensed under", "Licensed " + "* " * 3000 + "under")
    assert [n[1:3] for n in notices(padded)] == [(0, len(padded))]
    monkeypatch.setattr(licenses, "saving", lambda *_: 1)
    assert notices(text)[0][2] < len(text)


def test_standard_notices_across_line_breaks():
    gnu = ("# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {}Public"
           " License\n# as published by the Free Software Foundation; either version {}\n# of the License, or (at your"
           " option) any later version.\n")
    cases = {
        gnu.format("General ", "2"): "GPL-2.0", gnu.format("General ", "3"): "GPL-3.0",
        gnu.format("Lesser General ", "2.1").replace("program", "library"): "LGPL-2.1",
        gnu.format("Affero General ", "3"): "AGPL-3.0",
        "Own text. This work is\nlicensed under the GNU General Public License, version 3.": "GPL-3.0",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted,"
        " provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "// SPDX-License-Identifier: GPL-2.0-only OR MIT\nint x;": "GPL-2.0-only OR MIT",
    }
    assert {text: [n[0] for n in notices(text)] for text in cases} == {text: [name] for text, name in cases.items()}
    assert notices("Your driving license and free software, with permission to use the car.") == []


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_exact_top_k_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    rows = [(int(i), [int(x) for x in draw.integers(-99, 99, 8)], i % 10 == 0) for i in range(300)]
    rows += [rows[0], rows[7], (999, None, True), (998, [1, None], True), (997, [], True), (996, [5], False)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>, query boolean"), 4).collect()
    good = [r for r in rows if r[1] is not None and None not in r[1]]
    want = []
    for n, (i, v, asked) in enumerate(good):
        if asked:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, (j, w, _) in enumerate(good) if m != n)
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scores[:4])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_languages_of_mixed_text(spark, none):
    rows = [(i, prose(i, 80, "abcdefgh" if i % 2 else "ghijklmn"), "ab" if i % 2 else "gn") for i in range(60)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = prose(91, 40, "abcdef") + " " + prose(92, 20, "ijklmn")
    table = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, "привет мир"), (5, " ")], "doc_id long, text string")
    found = {r.doc_id: r for r in label_languages(table, model).collect()}
    assert [(s.first, s.last, s.lang) for s in found[1].spans] == [(0, 39, "ab"), (40, 59, "gn")]
    assert found[1].lang_pred == "ab" and 0.5 < found[1].score < 0.8
    assert [found[i].lang_pred for i in (2, 3, 5)] == ["und"] * 3 and found[4].lang_pred in ("ab", "gn")
    assert label_languages(none, learn_languages(none)).count() == 0


def test_corpus_in_one_language_stays(spark):
    rows = [(i, prose(i, 30), "aa") for i in range(20)] + [(20, "привет мир", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, table, "").collect()) == list(range(20))


def test_every_labelled_language_is_learned(spark):
    rows = [(i, prose(i, 5), "aa") for i in range(3000)] + [(3000, "привет мир", "ru"), (3001, "12 34", "xx")]
    # The hash of a null text alone is so small that any sample by it has the row.
    rows += [(i, None, "aa") for i in range(3002, 3012)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert learn_languages(table.select("text", "lang"), 10).languages == ["aa", "ru"]
    assert learn_languages(table).languages == ["aa", "ru"]


def test_language_labels_take_bounded_memory():
    width = len(languages.SCRIPTS) + 1
    scores = np.arange(languages.GROUPS * 4, dtype=np.float32).reshape(-1, 4) % 7
    model = languages.LanguageModel([*"abcd"], scores, np.ones((width, 4), bool))
    words = [f"word{i}" for i in range(100_000)]
    tracemalloc.start()
    found, _ = languages.word_scores(words, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    for i in (0, languages.WORDS - 1, languages.WORDS, 99_999):
        assert (found[i] == languages.word_scores([words[i]], model)[0]).all()


def test_texts_are_labelled_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(languages, "CHUNK", 3)
    monkeypatch.setattr(languages, "CHUNK_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["a", "", "b", "c", "d" * 30, "e", "f" * 9, "g"]})
    parts = [part["text"].to_pylist() for part in languages.chunks(batch)]
    assert parts == [["a", "", "b"], ["c", "d" * 30], ["e", "f" * 9], ["g"]]
    assert list(languages.chunks(batch.slice(0, 0))) == []


def test_token_counts_are_remembered(docs, none, scratch):
    encoder = load_encoder(BYTE_FILE)
    cache = f"{scratch}/counts"
    want = sorted((r.doc_id or 0, len(encoder.ids(r.text or ""))) for r in docs.collect())
    for _ in range(2):
        found = token_counts(docs, BYTE_FILE, cache).collect()
        assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == want
    distinct = len({r.text or "" for r in docs.collect()})
    assert docs.sparkSession.read.parquet(cache).count() == distinct
    assert token_counts(none, BYTE_FILE, cache).count() == 0
