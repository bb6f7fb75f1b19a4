"""Text operators on small rows that the tests make up, odd ones included."""

import math
import os
import random

import pytest

import corpus_pipeline
from shopstream.llm import decontamination, html_extraction, language_id, license_scan, packing, quality_model, quality_rules, simhash_dedup

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, words, letters="abcdefg"):
    """Invented words without meaning."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_main_text(spark):
    body = prose(1, 60)
    page = f'<html><nav>menu</nav><div class="ad">buy</div><article><h1>A &amp; B</h1><p>{body}<br>x</p><div class="comments">nice</div></article><footer>f</footer>'
    rows = html_extraction.extract_text(spark.createDataFrame([(1, page, 5), (2, None, 5), (2, "", None)], "page_id long, html string, n_chars int"))
    assert sorted(r.text for r in rows.collect()) == ["", "", f"A & B {body} x"]
    assert rows.columns == ["page_id", "html", "text", "n_chars"]


def test_licenses(spark):
    sentence = license_scan.SENTENCES
    texts = ["Released under the MIT License.", None, "", f"{sentence['mit-condition']}. {sentence['mit-grant']}.", f"Intro.\n\n{sentence['mit-grant'].capitalize()}.\n\n{sentence['mit-condition'].capitalize()}."]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.licenses for r in rows.collect()} == {0: ["MIT"], 1: [], 2: [], 3: [], 4: ["MIT"]}


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
ENDORSE = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_standard_notices(spark):
    """Every rule finds its licence's notice as it is usually printed."""
    notices = [
        (APACHE, ["Apache-2.0"]),
        (APACHE[APACHE.index("you may not") :], ["Apache-2.0"]),
        ("# " + APACHE.replace("\n", "\n# "), ["Apache-2.0"]),
        (MIT, ["MIT"]),
        (GPL, ["GPL-3.0-or-later"]),
        (GPL.replace("software:", "software;").replace("version 3", "version 2"), ["GPL-2.0-or-later"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE, ["BSD-3-Clause"]),
        ("Licensed under the MIT License.", ["MIT"]),
        ("Some words\nThis project is licensed under the MIT License - see the LICENSE.md file for details", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        (BSD + "\n\n" + BSD + ENDORSE, ["BSD-2-Clause", "BSD-3-Clause"]),
        (BSD + ENDORSE + "\n\n" + BSD + ENDORSE, ["BSD-3-Clause"]),
        (GPL.replace("General", "Lesser General"), ["LGPL-3.0-or-later"]),
        (GPL.replace("General", "Lesser General").replace("version 3", "version 2.1"), ["LGPL-2.1-or-later"]),
        (GPL.replace("General", "Affero General"), ["AGPL-3.0-or-later"]),
        ("Released under the AGPL v3.", ["AGPL-3.0"]),
        ("This library is licensed under the GNU Lesser General Public License, version 2.1 or later.", ["LGPL-2.1"]),
        (MPL, ["MPL-2.0"]),
        (ISC, ["ISC"]),
        (ISC[: ISC.index(", provided")] + ".", ["0BSD"]),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", ["Unlicense"]),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
        ("Released under CC0 1.0 Universal.", ["CC0-1.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("// SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0\n#include <x>", ["GPL-2.0-or-later"]),
        ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib */ int x;", ["Apache-2.0", "MIT", "Zlib"]),
        ("This is not licensed under the MIT License.", []),
        ("They asked whether it was released under the MIT License.", []),
    ]
    rows = license_scan.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string"))
    assert {r.doc_id: r.licenses for r in rows.collect()} == {i: licenses for i, (_, licenses) in enumerate(notices)}


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", prose(1, 300), prose(1, 300) + " tail", prose(2, 300), "One two", "one TWO"]
    got = simhash_dedup.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [simhash_dedup.fingerprint(t or "") for t in texts]
    groups = {i: {i} for i in range(len(texts))}
    for i in groups:
        for j in groups:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and groups[i] is not groups[j]:
                merged = groups[i] | groups[j]
                for k in merged:
                    groups[k] = merged
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", min(groups[i])) for i in groups}


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Don't stop; ÉTÉ naïve... x1,y2!", "a" * 9000, *(prose(i, 40 * i) for i in range(40))]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), TOKENIZER).collect()
    tokenizer, sequences = Tokenizer.from_file(TOKENIZER), {}
    for i, text in enumerate(texts):
        ids = packing.pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END])
        assert b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)) == ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048


def test_limits_on_segments_and_loss(spark):
    df = spark.createDataFrame([(i, prose(i, 20), i % 2 == 0) for i in range(60)], "doc_id long, text string, own boolean").coalesce(1)
    limits = packing.Limits(tokens=1024, segments=4, loss_tokens=300)
    rows = packing.pack(df, TOKENIZER, limits, loss="own").collect()
    for s in {r.sequence_id for r in rows}:
        own = [r for r in rows if r.sequence_id == s]
        assert len(own) <= 4 and sum(r.length for r in own if r.doc_id % 2 == 0) <= 300


def test_leaks(spark):
    items = [prose(i, 30) + ". " + prose(100 + i, 8) + "." for i in range(50)]
    docs = [(0, prose(900, 400) + " " + items[7] + " " + prose(901, 400)), (1, prose(902, 500)), (2, None), (3, ""), (4, items[9])]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string"), shard=20)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (4, 9)}
    assert decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_do_not_depend_on_shards(spark):
    """Altered copies near the threshold: each item's score counts words of all items."""
    rng = random.Random(8)
    items = [prose(i % 7, 30, "abc") + ". " + prose(100 + i, 12, "abcd") + "." for i in range(60)]
    docs = []
    for i, item in enumerate(items):
        words = item.split()
        for at in rng.sample(range(len(words)), i % 9):
            words[at] = "x" * rng.randint(1, 9)
        docs.append((i, prose(900 + i, 100) + " " + " ".join(words)))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [sorted((r.doc_id, r.item_id, r.score) for r in decontamination.find_leaks(docs, items, shard=n).collect()) for n in (7, 20_000)]
    assert [x[:2] for x in found[0]] == [x[:2] for x in found[1]] and 10 < len(found[0])
    assert [x[2] for x in found[0]] == pytest.approx([x[2] for x in found[1]])


def test_letters_before_marks_keep_their_ids():
    from tokenizers import Tokenizer

    tokenizer, words = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    letters = [c for c in map(chr, range(0x30, 0x20000)) if c.isalpha()]
    texts = [f"{a}{c}{mark}" for c in letters for a, mark in (("", ","), ("e", "%|"))]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if words.of(t) != packing.pack_ids(e.ids)]
    assert not wrong


def test_latin_letters_and_their_neighbours_keep_their_ids():
    """Made-up words of Latin letters, capitals, accents of their own and marks."""
    from tokenizers import Tokenizer

    tokenizer, words, rng = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER), random.Random(4)
    signs = [chr(c) for c in range(0x21, 0x250)] + list("ΣσςẞŒ½\u0301\u0307\u0085 .,;|")
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 6))) for _ in range(30_000)]
    assert not [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if words.of(t) != packing.pack_ids(e.ids)]


def test_numbers_are_no_letters():
    assert [language_id.has_letter(t) for t in ("½", "12 ²", "①", "_", "a½", "¼ é")] == [False] * 4 + [True] * 2


def test_long_texts_are_learned_whole():
    """Gradients of texts that go through in stretches are those of the whole texts, but for windows that cross an edge."""
    texts = [(prose(i, n)).encode() for i, n in enumerate((5, 40, 30_000, 900))]
    labels, weight = quality_model.np.array([0.0, 1, 0, 1]), quality_model.np.array([1.0, 2, 1, 1])
    network = quality_model.Network()
    got = quality_model._slopes(network, texts, labels, weight)
    logits, kept = network.logits(texts)
    want = network.gradients((quality_model._sigmoid(logits) - labels) * weight, kept)
    assert len(texts[2]) > 2 * quality_model._BATCH_BYTES
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=5e-3 * float(abs(want[k]).max()))


def test_languages(spark):
    rows = [(i, prose(i, 80, "abcde" if i % 2 else "vwxyz"), "first" if i % 2 else "second") for i in range(40)]
    learned = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, prose(77, 50, "abcde")), (2, None), (3, "12 !"), (4, prose(78, 60, "abcde") + " " + prose(79, 40, "vwxyz"))]
    got = {r.doc_id: r.found for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), learned).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["first", "und", "und", "first"]
    assert got[4].languages == ["first", "second"] and 0.5 < got[4].score < 0.7


@pytest.mark.parametrize("rows", [0, 60])
def test_quality_scores(spark, rows):
    docs = spark.createDataFrame([(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "### ")) for i in range(rows)] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(rows)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score(docs, quality_model.learn(docs, labels, how=quality_model.Training(rounds=100))).collect()}
    assert len(scores) == rows + 1 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(rows))
    kept = {r.doc_id: r for r in quality_rules.score_quality(docs, labels).collect()}
    assert kept[1000].n_words == 0 and kept[1000].base_failed and not kept[1000].kept


def test_log_ratios_count_every_trusted_document(spark):
    n, buckets = 25_000, quality_rules.BUCKETS
    docs = spark.range(n).selectExpr("id as doc_id", "'word' as text").union(spark.createDataFrame([(None, None)], "doc_id long, text string"))
    ratios = quality_rules.log_ratios(docs, spark.range(n).selectExpr("id as doc_id", "1 as quality"))
    # One bucket holds the word and one its end, each n times.
    raw = (n + 1) / (2 * n + buckets)
    assert sorted(ratios)[-2:] == pytest.approx([math.log((n + buckets * raw) / (2 * n + buckets) / raw)] * 2)


def test_pipeline_stages(spark):
    """Nulls, copies, a repeated id and a benchmark item in one made-up corpus."""
    item, passage = prose(500, 40) + ". " + prose(501, 9) + ".", prose(502, 60)
    texts = [prose(1, 200), prose(1, 200), None, "", "123", prose(3, 90) + " " + item, passage + " " + prose(4, 90), prose(5, 90) + " " + passage]
    docs = spark.createDataFrame([(i, t, "en" if t else None, "s", len(t or "")) for i, t in enumerate(texts)], DOCS)
    language, near, repeats = (f for _, f in corpus_pipeline.STAGES[:3])
    known = language(spark, docs, "")
    assert {r.doc_id for r in known.collect()} == {0, 1, 5, 6, 7}
    left = near(spark, known.union(known.where("doc_id = 6")), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 5, 6, 7]
    cut = {r.doc_id: r for r in repeats(spark, left, "").collect()}
    assert passage in cut[6].text and passage not in cut[7].text and cut[7].n_chars == len(cut[7].text)
    assert left.columns == docs.columns == repeats(spark, left, "").columns


def test_cuts_keep_replacement_characters_of_the_source(spark):
    """The cut ends within the last letter; what is left of it goes, other marks stay."""
    passage = prose(600, 60)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate((passage + "é", "\ufffd a " + passage + "ĩ b \ufffd", passage + "è c \ufffd"))], DOCS)
    assert {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()} == {0: passage + "é", 1: "\ufffd a ĩ b \ufffd", 2: " c \ufffd"}


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(0, prose(1, 20), None, "s", 1), (1, None, None, "s", 0), (2, "12 !", None, "s", 4)], DOCS)
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(0, None)]
