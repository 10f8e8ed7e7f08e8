from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from kosar.llm import licenses, page_text, text_fingerprints, url_rules
from tests.llm.conftest import ODD_TEXTS


def test_edits_follow_descending_ids(documents_of, prose):
    texts = ODD_TEXTS + [prose(n, n) for n in (5, 80, 81, 400)]
    ids = random.Random(1).sample(range(10_000), len(texts))
    got = {r.doc_id: r for r in text_fingerprints.fingerprints_after_edit(documents_of(texts, ids)).collect()}
    order = sorted(zip(ids, texts), reverse=True)
    assert len(got) == len(texts)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        new = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert (got[i].near_next == 1) == (got[i].fingerprint == got[j].fingerprint)
    long = got[dict((t, i) for i, t in zip(ids, texts))[prose(400, 400)]]
    assert 0.3 < long.near_edited < 0.9 and long.near_next < 0.3
    assert text_fingerprints.fingerprints_after_edit(documents_of([])).count() == 0
    assert text_fingerprints.fingerprints_after_edit(documents_of(["only one"])).first().near_next == 1


def test_block_tables_find_all_within_distance(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(128) for _ in range(30)]
    for value in values[:20]:
        for n in range(1, 9):
            for bit in rng.sample(range(128), n):
                value ^= 1 << bit
            values.append(value)
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    found = text_fingerprints.within_distance(table.limit(40), table, 6).collect()
    names = [r.fingerprint for r in table.limit(40).collect() if r.fingerprint]
    expected = {(a, f"{v:032x}", (int(a, 16) ^ v).bit_count()) for a in names for v in values if (int(a, 16) ^ v).bit_count() <= 6}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<p>Plain &amp; simple<p>Second\n  line<br>here", "Plain & simple\n\nSecond line here"),
        (
            "<head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>"
            "<div class=ad>Buy this now.</div><article><h1>Head</h1><p><b>Bold start.<br><p>&Uuml;ber &#8364;5.</article>"
            "<div class='comments'><p>First! I liked this one a lot, thank you for writing it.</p></div><footer>&copy; us</footer>",
            "Head\n\nBold start.\n\nÜber €5.",
        ),
        ("<article><p>Cut off in the mid", "Cut off in the mid"),
        ("<![weird[ <!-- open <p>x", "x"),
        ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be given.</article>", "Let x=2 be given."),
    ],
)
def test_main_text(html, text):
    assert page_text.default_model().main_text(html or "") == text


@pytest.mark.parametrize("tag", ["b", "div", "li", "p", "table", "head"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.process_time()
    assert page_text.default_model().main_text(f"<{tag}>a" * 100_000).count("a") in (0, 100_000)
    assert time.process_time() - start < 8


def test_marginals_equal_the_sum_over_all_states():
    from itertools import product
    from math import exp, log

    model = page_text.default_model()
    nodes = page_text.PageTree("<div class=ad><p>Some text</p></div><article><h1>A</h1></article>").nodes
    totals = [[0.0, 0.0] for _ in nodes]
    for states in product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for node, state in zip(nodes, states):
            weight *= exp(state * sum(model.evidence.get(f, 0) for f in node.features()))
            if node.parent >= 0:
                inside = model.agree[states[node.parent]]
                weight *= inside if state else 1 - inside
        for total, state in zip(totals, states):
            total[state] += weight
    assert model.marginals(nodes) == pytest.approx([log(b / a) for a, b in totals])


def test_pages_keep_every_row(spark):
    deep = "<div>" * 3000 + "<article>deep</article>" + "</div>" * 3000
    rows = [(1, "u", None), (1, "u", "<p>Words in a page.</p>"), (None, None, deep)]
    got = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, "deep"), (1, ""), (1, "Words in a page.")]


def test_url_rules(spark):
    cases = [
        ("http://a.example.org/es/1?x=/en/", "example.org/es/", "block"),
        ("HTTPS://EXAMPLE.org/en/17#top", "example.org/en/1", "block"),
        ("https://example.org/en/27", "org/", "allow"),
        ("http://example.org", None, "allow"),
        ("http://notexample.org/es/", "org/", "allow"),
        ("http://shop.com/de/x", "com/de/", "block"),
        ("no scheme com/de/", None, "allow"),
        (None, None, "allow"),
        ("x://?://com/de/", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, _, _) in enumerate(cases)] + [(0, cases[0][0], "again")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES + [("block", None, "/")], url_rules.RULE_SCHEMA)
    got = url_rules.judged(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {(i, rule, verdict) for i, (_, rule, verdict) in enumerate(cases)}
    assert {r.verdict for r in url_rules.judged(pages, rules.limit(0), "block").collect()} == {"block"}


def test_licence_notices(documents_of, prose):
    long = dict((len(t), (n, t)) for n, t in licenses.NOTICES)
    name, notice = long[max(long)]
    words = notice.split()
    changed = " ".join(words[:10] + ["another"] + words[11:])
    texts = ODD_TEXTS + [
        f"{prose(100, 1)}\nReleased under the MIT License.",
        f"{prose(33, 2)} {changed} {prose(50, 3)} licensed under cc by-nc 4.0",
        " ".join(words[: len(words) // 2]),
        notice,
    ]
    got = {r.doc_id: r.licences for r in licenses.licence_matches(documents_of(texts), licenses.NOTICES).collect()}
    n = len(ODD_TEXTS)
    assert got == {**{i: [] for i in range(n)}, n: ["MIT"], n + 1: sorted({"CC-BY-NC-4.0", name}), n + 2: [], n + 3: [name]}


GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)


def test_licences_of_one_family_are_told_apart(documents_of, prose):
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 7.", []),
        (GNU_HEADER.format("General Public License", "2"), ["GPL-2.0"]),
        (GNU_HEADER.format("General Public License", "3"), ["GPL-3.0"]),
        (GNU_HEADER.format("General Public License", "7"), []),
        (GNU_HEADER.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (GNU_HEADER.format("Lesser General Public License", "3"), ["LGPL-3.0"]),
        (GNU_HEADER.format("Affero General Public License", "3"), ["AGPL-3.0"]),
        (
            GNU_HEADER.format("General Public License", "2") + " " + GNU_HEADER.format("Lesser General Public License", "3"),
            ["GPL-2.0", "LGPL-3.0"],
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
            ["MPL-2.0"],
        ),
        (
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            ["ISC"],
        ),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", ["CC-BY-3.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("The MIT License (MIT)", ["MIT"]),
        ("Licensed under the BSD 3-Clause License", ["BSD"]),
        ("Released under the GPLv3 licence", ["GPL-3.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0"]),
    ]
    texts = [text for text, _ in cases] + [f"{prose(60, i)} {text} {prose(60, i + 50)}" for i, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.licences for r in licenses.licence_matches(documents_of(texts), licenses.NOTICES).collect()}
    assert [got[i] for i in range(len(texts))] == [names for _, names in cases] * 2


def test_licences_equal_a_search_over_all_positions(documents_of, prose):
    rng = random.Random(3)
    notices, texts = licenses.NOTICES, []
    for _ in range(30):
        parts = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choice(notices)[1].split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
            parts += [prose(rng.randint(0, 60), rng.randrange(99)), " ".join(words[rng.randint(0, 1) :])]
        texts.append(" ".join(parts))
    got = {r.doc_id: r.licences for r in licenses.licence_matches(documents_of(texts), notices).collect()}
    templates = [licenses._template(text) for _, text in notices]
    size_of = {i: size for size, members in licenses._window_sizes(templates).items() for i in members}
    for doc, text in enumerate(texts):
        words = licenses.find_words(pa.array([text]), licenses.ALPHANUMERIC, licenses.LOWER)
        runs, plain = words.runs(5)[words.left() >= 5], f" {' '.join(re.findall('[a-z0-9é]+', text.lower()))} "
        expected = {n for n, t in notices if f" {' '.join(re.findall('[a-z0-9]+', t.lower()))} " in plain and len(t.split()) < 5}
        for i, size in size_of.items():
            if licenses.np.isin(runs, templates[i].runs).any():
                for start in range(len(runs)):
                    a, b = max(0, start - size), start + 2 * size
                    if licenses._share(templates[i], runs[a:b], words.value[a : b + 4]) >= 0.8:
                        expected.add(notices[i][0])
        assert got[doc] == sorted(expected), text
