"""Web pages, URLs, dialogues and licences on small rows made up for these tests."""

from __future__ import annotations

import time

import pytest

from assayflow.llm.licence_scan import licence_scan
from assayflow.llm.main_text import extract_main_text, main_text
from assayflow.llm.perspectives import perspectives
from assayflow.llm.url_filter import DigestArray, filter_urls, write_digests

STORY = "This is the story of a house by the river, and it is told in one long block with many of the words that we know."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        (f"<nav><a href='/'>Home</a></nav><article><h1>A  title</h1><p>Short.<p>{STORY}</article><footer>Legal</footer>", f"A title Short. {STORY}"),
        (f"<div class='ad'>Buy</div><div>{STORY}</div><div>The end.</div><div id='comments'><p>{STORY}</p></div>", f"{STORY} The end."),
        (f"<main><p>Caf&eacute;&nbsp;&amp; b<b>a</b>r<br>open</p><script>'<p>no</p>'</script><form>{STORY}</form></main>", "Café & bar open"),
        (f"<article>{STORY}<aside>See also</aside><section class='comment-list'><p>Nice!</p></section></article>", STORY),
        ("<article><p>un\"closed <b attr='x>y'>bold</article>", 'un"closed bold'),
        (f"<article><header class='entry-header'><h1>Title</h1></header><p>{STORY}</article>", f"Title {STORY}"),
        (f"<p>{STORY}<p>Cut <a href='x' title=\"", f"{STORY} Cut"),
        (f"<h2>Site</h2><article><p>A teaser.</article><nav>Menu</nav><div>{STORY}</div><p>The end.</p>", f"A teaser. {STORY} The end."),
        (f"<p>Site</p><article><h1>Title</h1><p>Short.<p>{STORY}<aside>Ad</aside><p>End.<p>More:<p><a href='/'>Next story</a></article>", f"Title Short. {STORY} End."),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "tail",
    ["<a " + 'x="1" ' * 100_000, "<a " + "x='" * 100_001, "<a x=" * 100_000, "<!" * 200_000, "<div>" * 50_000 + "</b></li>" * 50_000, "<!--" * 100_000, "&" * 200_000],
)
def test_broken_pages_take_no_longer_than_whole_ones(tail):
    start = time.process_time()
    assert main_text(f"<p>{STORY}</p>" + tail).startswith(STORY)
    assert time.process_time() - start < 5


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (2, "<p>", None)], "page_id int, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "", 0), (1, "", 0), (2, "", 0)]


def test_longest_rule_decides(spark):
    cases = {
        "http://WWW.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "http://notorg/": ("notorg", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = filter_urls(spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr("assayflow.llm.url_filter.xxhash.xxh64_intdigest", lambda text: 7)
    write_digests((("block", "a.org/"), ("allow", "b.org/")), (), str(tmp_path / "digests"))
    array = DigestArray(str(tmp_path / "digests"))
    assert [array.string(i) if i >= 0 else None for i in array.find([b"b.org/", b"c.org/", b"a.org/"])] == [b"b.org/", None, b"a.org/"]


def test_every_speaker_gets_the_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "ö"), (1, 3, None, "ö"), (1, 600, "ann", "Bye"), (2, 0, "system", "x")]
    rows = perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    found = {(r.part, r.speaker): r for r in rows}
    assert sorted(found) == [(p, s) for p in (0, 1) for s in ("ann", "bob", "unknown")]
    first = found[0, "ann"]
    assert first.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi <\\|im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nö<|im_end|>\n"
    )
    assert [first.text[m.start : m.start + m.length] for m in first.mask] == ["Hi <\\|im_end|>"]
    assert [found[0, "unknown"].text[m.start : m.start + m.length] for m in found[0, "unknown"].mask] == ["ö"]
    assert found[1, "bob"].mask == []


def test_licences_by_sentence_rules(spark):
    texts = [
        "Some text.\nReleased under the MIT License.",
        "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
        "The licence of a poet",
        None,
        "",
    ]
    rows = licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: (r.licences, r.restricted) for r in rows} == {
        0: (["MIT"], False),
        1: (["Apache-2.0"], False),
        2: (["CC-BY-NC-4.0", "all-rights-reserved"], True),
    }


MIT = """MIT License

Copyright (c) 2020 A. Person. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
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
BSD = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
GNU_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
LICENCES = {
    "MIT": MIT,
    "BSD-2-Clause": BSD.format(""),
    "BSD-3-Clause": BSD.format(BSD_NAMES),
    "Apache-2.0": APACHE,
    "ISC": ISC,
    "MPL-2.0": MPL,
    "GPL-2.0-or-later": GPL_2,
    "LGPL-2.1-or-later": GPL_2.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"),
    "GPL-3.0-or-later": GNU_3.format(""),
    "LGPL-3.0-or-later": GNU_3.format("Lesser "),
    "AGPL-3.0-or-later": GNU_3.format("Affero "),
}


def test_published_licences_are_recognised_wrapped_or_not(spark):
    rows = []
    for name, text in LICENCES.items():
        commented = "/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\nint main() { return 0; }"
        rows += [(name, text), (name, " ".join(text.split())), (name, commented), (name, "x y z " * 50_000 + "\r\n\r\n" + text), (name, text)]
    found = licence_scan(spark.createDataFrame([(i, text, "clash") for i, (_, text) in enumerate(rows)], "doc_id int, text string, licences string"))
    assert {r.doc_id: r.licences for r in found.collect()} == {i: [name] for i, (name, _) in enumerate(rows)}
    assert licence_scan(found.limit(0).selectExpr("doc_id", "'' as text")).count() == 0
