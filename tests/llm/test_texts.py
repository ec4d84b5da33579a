"""Corpus operators against brute-force versions, round trips and held-out rows, on small made-up texts."""

import hashlib
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import decontamination, language, licenses, packing, pii, quality, repeats, simhash, token_counts, tokens
from tradewind.llm.components import connected_components


def operators(vocabulary, benchmark):
    return {
        "near_duplicates": simhash.near_duplicates,
        "first_of_group": simhash.keep_first_of_each_group,
        "token_counts": lambda d: token_counts.count_tokens(d, vocabulary),
        "packing": lambda d: packing.pack(d, vocabulary),
        "languages": lambda d: language.identify(d, language.learn_filters(d)),
        "quality": quality.classify,
        "accepted": quality.keep_accepted,
        "personal_data": pii.personal_data,
        "masking": pii.mask_personal_data,
        "repeats": repeats.remove_repeats,
        "licenses": licenses.scan_licenses,
        "leaks": lambda d: decontamination.find_leaks(d, benchmark),
        "without_leaks": lambda d: decontamination.drop_leaks(d, benchmark),
    }


ONE_ROW_EACH = {"near_duplicates", "token_counts", "languages", "quality", "personal_data", "masking", "repeats", "without_leaks"}


@pytest.mark.parametrize("name", sorted(operators(None, None)))
def test_odd_rows_and_empty_tables(odd_docs, no_docs, spark, vocabulary, name):
    benchmark = spark.createDataFrame([(None, None), (1, ""), (2, "too short"), (3, "words " * 9)], "item_id LONG, text STRING")
    run = operators(vocabulary, benchmark)[name]
    assert run(no_docs).count() == 0
    rows = run(odd_docs).collect()
    if name in ONE_ROW_EACH:
        assert len(rows) == 16
    else:
        assert bool(rows) == (name != "leaks")


def test_fingerprints_and_components_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    texts = []
    for i in range(160):
        copy = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append((i, " ".join(copy)))
    texts += [(160, None), (161, ""), (162, "Two Words")]

    def print_of(text):
        w = (text or "").lower().split()
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i: print_of(t) for i, t in texts}
    component = dict(zip(want, want, strict=True))
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[a] == component[b] for a in want for b in want if (want[a] ^ want[b]).bit_count() <= 3):
            break
    got = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == component
    assert len(set(component.values())) < len(component)


def test_anchors_find_every_fingerprint_within_three_bits(spark):
    rng = random.Random(8)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(3_000)}
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node LONG, fingerprint LONG"))
    assert connected_components(links).where("component = 0").count() == len(prints) - 1


def test_crowded_anchors_are_dealt_out_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED_CELL", 300)
    # All agree in one half, as texts from one template can; the other half has groups of near ones.
    rng = random.Random(9)
    centers = [rng.getrandbits(32) for _ in range(900)]
    for shift in (0, 32):
        fixed = 0x5A5A5A5A << (32 - shift)
        near = lambda: rng.choice(centers) ^ sum(1 << b for b in rng.sample(range(32), rng.randrange(3)))
        prints = sorted({fixed | near() << shift for _ in range(1_800)})
        signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
        classes = spark.createDataFrame(signed, "node LONG, fingerprint LONG")
        hub = list(range(len(prints)))
        for i, p in enumerate(prints):
            for j in range(i):
                if (p ^ prints[j]).bit_count() <= 3 and hub[i] != hub[j]:
                    low, high = sorted((hub[i], hub[j]))
                    hub = [low if h == high else h for h in hub]
        got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(classes)).collect()}
        assert [got.get(i, i) for i in range(len(prints))] == hub
        cells = simhash._dealt(
            classes.select("node", "fingerprint", F.inline(simhash._anchor_rows(F.lit(fixed >> (32 - shift)) % 2**31, int(not shift))))
        )
        assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] < 300


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (1001, 1000), (5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "src LONG, dst LONG")).collect()}
    assert got == {**dict.fromkeys(range(1, 301), 0), 1001: 1000}


def random_text(rng):
    parts = [*"abcdthei  \n\t'srevml12.,!?éñ漢😀\u0085<|", "<|endoftext|>", "'re", " the", "ing"]
    return "".join(rng.choices(parts, k=rng.randrange(30)))


def test_every_prefix_has_the_count_of_its_own_encoding(vocabulary):
    library, rng = Tokenizer.from_file(vocabulary), random.Random(1)
    counter, encode = tokens.prefix_counts(vocabulary), tokens.encoder(vocabulary)
    for text in [random_text(rng) for _ in range(500)]:
        counts = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert np.cumsum(counter.steps(text), dtype=int).tolist() == counts
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_fitting_prefix(spark, vocabulary):
    docs = spark.createDataFrame([(1, "The old house " * 50)], "doc_id LONG, text STRING")
    row = token_counts.count_tokens(docs, vocabulary, limit=10).first()
    encode = tokens.encoder(vocabulary)
    text = "The old house " * 50
    assert row.over_limit and row.n_tokens == len(encode(text))
    assert len(encode(text[: row.fitting_chars])) <= 10 < len(encode(text[: row.fitting_chars + 1]))


def test_packing_places_every_token_once(odd_docs, vocabulary):
    rows = packing.pack(odd_docs, vocabulary, capacity=256).collect()
    encode, texts = tokens.encoder(vocabulary), {r.doc_id: r.text or "" for r in odd_docs.collect()}
    taken = {}
    for r in rows:
        ids = np.r_[encode(texts[r.doc_id]), 0].astype("<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 256 or r.piece == 0
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(encode(texts[r.doc_id])) + 1 for r in odd_docs.collect())
    for places in taken.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 256


@pytest.mark.parametrize("phrase", ["", "This phrase is in every document. "])
def test_repeats_equal_a_search_of_every_passage(spark, monkeypatch, phrase):
    rng = random.Random(5)
    base = ["".join(rng.choices("ab", k=200)) for _ in range(3)]
    cut = lambda: rng.choice(base)[rng.randrange(150) :][: rng.randint(5, 90)]
    texts = [(d, "".join(cut() for _ in range(rng.randrange(7)))) for d in range(120)]
    if phrase:  # with other text around it each time, and enough buckets for it to overfill one
        monkeypatch.setattr(repeats, "BUCKET_BYTES", 2_000)
        few = lambda: "".join(rng.choices("xy", k=rng.randint(1, 9)))
        texts = [(d, t + few() + phrase + few() + t[:20]) for d, t in texts]
        sample = spark.createDataFrame([(d, t.encode()) for d, t in texts], "id LONG, data BINARY")
        buckets = 1 + sum(len(t) for _, t in texts) // 2_000
        assert len(repeats._sampled_splitters(sample, len(texts), 50, buckets)[1])
    first = {}
    for d, t in texts:
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], d)
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(texts, "doc_id LONG, text STRING")).collect()}
    for d, t in texts:
        gone = {j for i in range(len(t) - 49) if first[t[i : i + 50]] < d for j in range(i, i + 50)}
        kept = "".join(c for i, c in enumerate(t) if i not in gone)
        assert (got[d].n_removed, got[d].kept_sha256) == (len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert got[d].n_spans == len([i for i in gone if i - 1 not in gone])
    assert sum(r.n_removed for r in got.values())


def test_exact_spans_equal_the_plain_patterns():
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def plain(t):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
        found += [("ip", *m.span()) for m in ips if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
            digits = re.sub("[^0-9]", "", m[0])
            found += [("card", *m.span())] if 16 <= len(digits) <= 19 and luhn(digits) else []
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t)
        return found + [("phone", *m.span()) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]

    # Made-up fragments that join into valid and broken addresses and numbers.
    parts, rng = [*"a1.@+ -()0é9%", "4111111111111111", "1.2.3.4", "a@b.c", "+12 345 6789"], random.Random(2)
    for text in ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5_000)]:
        assert pii.base_spans(text) == plain(text), text


def test_keys_are_found_and_masked(spark):
    # Made-up keys and numbers.
    texts = [(i, f'the token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and mail a{i}@example.com end') for i in range(40)]
    masked = pii.mask_personal_data(spark.createDataFrame(texts, "doc_id LONG, text STRING"))
    assert {r.text for r in masked.collect()} == {'the token = "[secret]" and mail [email] end'}


def test_licences_by_sentences(spark):
    notice = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Released under the MIT License. Another license nobody knows."""
    row = licenses.scan_licenses(spark.createDataFrame([(1, notice), (2, "No notice.")], "doc_id LONG, text STRING")).collect()
    assert [(r.doc_id, r.licenses, r.n_unmatched) for r in row] == [(1, ["Apache-2.0", "MIT"], 1)]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
GPL_2 = GPL_3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
BSD_3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = BSD_3[: BSD_3.index("3. Neither")] + BSD_3[BSD_3.index("THIS SOFTWARE") :]
CC = "This work is licensed under a Creative Commons\nAttribution{} 4.0 International License."
LGPL = GPL_3.replace("General", "Lesser General").replace("program", "library").replace("version 3", "version 2.1").replace(
    "If not, see <https://www.gnu.org/licenses/>.", "if not, write to the Free Software\nFoundation, Inc., 51 Franklin Street, Boston, MA"
).replace("library.  if", "library; if")
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors
of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this
software under copyright law.

""" + MIT[MIT.index("THE SOFTWARE IS") :].replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS") + """

For more information, please refer to <https://unlicense.org/>"""
REGENTS = BSD_3.replace("the copyright holder nor", "the University nor").replace(
    "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE REGENTS AND CONTRIBUTORS"
).replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR")
NOTICES = [
    (LGPL, "LGPL-2.1-or-later"), (GPL_3.replace("General", "Affero General"), "AGPL-3.0-or-later"), (MPL, "MPL-2.0"), (ISC, "ISC"),
    (UNLICENSE, "Unlicense"), (REGENTS, "BSD-3-Clause"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only"),
    ("This file is licensed under the MIT License and may be copied.", "MIT"),
    (APACHE, "Apache-2.0"), (MIT, "MIT"), (GPL_3, "GPL-3.0-or-later"), (GPL_2, "GPL-2.0-or-later"), (BSD_3, "BSD-3-Clause"),
    (BSD_2, "BSD-2-Clause"), (CC.format(""), "CC-BY-4.0"), (CC.format("-ShareAlike"), "CC-BY-SA-4.0"),
    (CC.format("-NonCommercial"), "CC-BY-NC-4.0"), ("Licensed under the Apache License,\nVersion 2.0.", "Apache-2.0"),
    ("Released under the\nMIT License.", "MIT"), ("Licensed under the GNU General\nPublic License, version 2.", "GPL-2.0"),
    ("This work is licensed under the\nGNU General Public License, version 3.", "GPL-3.0"), ("All rights\nreserved.", "Proprietary"),
]


def test_official_notices_are_known_in_whole_however_wrapped(spark):
    texts, want = [], []
    for notice, name in NOTICES:
        again = "\n\n".join(textwrap.fill(p, 50) for p in notice.split("\n\n"))
        comment = "\n".join(f"# {line}".rstrip() for line in notice.split("\n"))
        for text in (notice, again, comment, f"A tool for ships\n{notice}\nThe code starts here"):
            texts.append((len(texts), text))
            want.append(([name], 0))
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id LONG, text STRING")).orderBy("doc_id").collect()
    assert [(r.licenses, r.n_unmatched) for r in rows] == want


def test_leaks_with_small_changes_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, [word() for _ in range(rng.randint(40, 60))]) for i in range(20)]
    noise = lambda: [word() for _ in range(rng.randrange(80))]
    docs = [(i, noise() + w + noise()) for i, w in items]
    docs += [(100 + i, noise() + w[:20] + ["changed"] + w[21:] + noise()) for i, w in items]
    docs += [(200 + i, noise() + w[: len(w) // 2] + noise()) for i, w in items] + [(300, noise())]
    docs += [(400 + i, noise() + w[len(w) // 2 :] + w[: len(w) // 2] + noise()) for i, w in items]
    docs += [(500 + i, w[3:]) for i, w in items]

    def similarity(doc, item):
        bag = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        windows = [bag(doc[i : i + len(item)]) for i in range(max(1, len(doc) - len(item) + 1))]
        return max(len(w & bag(item)) / len(w | bag(item)) for w in windows)

    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w).upper()) for i, w in rows], f"{key} LONG, text STRING")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == {(d, i) for d, w in docs for i, item in items if similarity(w, item) >= 0.8}
    assert {d // 100 for d, _ in got} == {0, 1, 4, 5}


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = language.document_languages(spark, base).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{base}/labels.parquet")
    judged = quality.classify(docs.select("doc_id", "text"), labels.where("doc_id % 3 <> 0")).join(labels, "doc_id")
    rates = judged.where("doc_id % 3 = 0").groupBy(F.expr("quality = 1 AND toxic = 0").alias("clean")).agg(
        F.avg(F.col("accepted").cast("double")).alias("rate")
    )
    share = {r.clean: r.rate for r in rates.collect()}
    assert share[True] > 0.93 and share[False] < 0.35


@pytest.mark.parametrize("annotated", ["none", "no values", "few", "all"])
def test_quality_with_any_number_of_annotations(spark, data_root, annotated):
    """Most rejected documents are poor, and most poor ones are rejected, however few are annotated."""
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    few = labels.orderBy("doc_id").limit(20)
    none = F.lit(None).cast("int")
    given = {"none": None, "no values": few.withColumns({"quality": none, "toxic": none}), "few": few, "all": labels}[annotated]
    judged = quality.classify(docs.union(docs.limit(5)), given).distinct().join(labels, "doc_id")
    clean = F.expr("quality = 1 AND toxic = 0")
    share = {r[0]: r[1] for r in judged.groupBy(clean).agg(F.avg(F.col("accepted").cast("double"))).collect()}
    assert share[True] > 0.95 and share[False] < 0.5


def test_columns_named_like_results(spark):
    """Filters keep them; operators that add results replace them."""
    docs = spark.createDataFrame(
        [(1, "The house by the river was old and it had a garden.", 7, 8, 9, 10, 11)], "doc_id INT, text STRING, accepted INT, score INT, _score INT, Scores INT, found INT"
    )
    assert quality.keep_accepted(docs).collect() == docs.collect()
    judged = quality.classify(docs)
    assert judged.columns == [*docs.columns, "junk_score", "toxic_score"] and judged.first().accepted is True
    learned = language.learn_filters(docs.selectExpr("text", "'en' AS lang"))
    found = language.identify(docs, learned)
    assert found.columns == [*docs.columns, "lang_pred"] and 0 < found.first().score <= 1
