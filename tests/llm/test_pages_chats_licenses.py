import random

from pyspark.sql import functions as F

from rows import documents, sentence

from lakeshelf.llm import chat, dom, licenses, wrapper


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, text string")


def test_articles_without_what_surrounds_them(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><p>menu</p></nav><div class="ad big">buy</div>
    <article><header><h1>A &amp; B</h1></header><p>one  <b>two</b><br>three&nbsp;four<p>five<script>var t="</p>x";</script>
    <div class="comments"><p>first!</p></div><form>mail</form></article><footer>&copy; us</footer>"""
    got = wrapper.extract_main_text(pages(spark, [("http://a.example/1", page), (None, None), ("no url", "")])).orderBy("page_id").collect()
    assert [r.text for r in got] == ["A & B\none two three four\nfive", "", ""]


def test_texts_that_a_host_repeats_are_its_template(spark):
    page = "<body><div><p>Welcome to us</p><p>{}</p><p>{}</p></div><div><p>All rights</p></div></body>"
    rows = [(f"http://a.example/{i}", page.format(sentence(i, 5), sentence(i + 50, 5))) for i in range(6)]
    got = wrapper.extract_main_text(pages(spark, [*rows, ("http://b.example/", page.format("x", "y"))])).orderBy("page_id").collect()
    assert [r.text for r in got[:6]] == [f"{sentence(i, 5)}\n{sentence(i + 50, 5)}" for i in range(6)]
    assert got[6].text == "Welcome to us\nx\ny\nAll rights"  # a single page shows no template


def test_layout_names_do_not_hide_the_content():
    for page in ('<body class="no-sidebar"><nav>menu</nav><article class="post comments-open"><p>one two</p><div class="comments">hi</div></article></body>',
                 '<div class="has-sidebar"><p>one two</p><div class="sidebar">hi</div></div>',
                 '<form id="page"><p>one two</p></form><div class="ad">buy</div>'):
        assert wrapper.main_text(page, frozenset()) == "one two"


def test_the_template_decides_in_articles_too(spark):
    page = "<article><p>Share this story</p><p>{}</p></article>"
    teasers = "<div><p>{}</p></div><article><p>more</p></article>"
    rows = [(f"http://a.example/{i}", page.format(sentence(i, 5))) for i in range(6)] + [("http://b.example/", teasers.format(sentence(9, 30)))]
    got = wrapper.extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r.text for r in got] == [*(sentence(i, 5) for i in range(6)), sentence(9, 30) + "\nmore"]
    same = wrapper.extract_main_text(pages(spark, [("http://a.example/", "<nav>menu</nav><article>one</article>")] * 4)).collect()
    assert [r.text for r in same] == ["one"] * 4


def test_a_host_with_many_pages_has_one_template(spark):
    page = "<div><p>Welcome to us</p><p>{}</p></div>"
    rows = [("http://large.example/", page.format(sentence(i, 5))) for i in range(700)]
    got = wrapper.extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r.text for r in got] == [sentence(i, 5) for i in range(700)]


def test_an_article_on_half_of_the_pages_is_content(spark):
    page = "<body><div><p>Welcome to us</p></div><article><h1>{}</h1><p>{}</p><p>Printed {} May</p></article></body>"
    rows = [("http://a.example/", page.format("Same", sentence(1, 40), i)) for i in range(4)]
    rows += [("http://a.example/", page.format(sentence(i, 3), sentence(i, 40), i)) for i in range(5, 8)]
    got = wrapper.extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r.text for r in got[:4]] == [f"Same\n{sentence(1, 40)}\nPrinted {i} May" for i in range(4)]
    assert got[4].text == f"{sentence(5, 3)}\n{sentence(5, 40)}\nPrinted 5 May"


def test_odd_markup_swallows_nothing():
    cases = {'<p>one</p><svg class="i"/><p>two</p>': "one\ntwo", "<p title=it's>one</p><p>two don't stop</p><p>three</p>": "one\ntwo don't stop\nthree",
             '<p title="a > b">one</p><p title="open>two</p>': "one\ntwo",
             '<article><p>one</p><section id="related-work"><p>two</p></section><section id="search-methods"><p>three</p></section>'
             '<div class="related-posts">four</div></article>': "one\ntwo\nthree"}
    assert {page: wrapper.main_text(page, frozenset()) for page in cases} == cases


def best_matching(a, b):
    """The size of the best simple tree matching, from its definition."""
    if a.label != b.label:
        return 0
    x, y = a.children, b.children
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, m in enumerate(x, 1):
        for j, n in enumerate(y, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + best_matching(m, n))
    return 1 + best[-1][-1]


def test_trees_are_matched_as_well_as_can_be():
    r = random.Random(4)

    def tree(depth):
        return "".join(f"<{t}>{tree(depth - 1)}x</{t}>" for t in r.choices(["div", "ul", "h2"], k=r.randint(0, 4))) if depth else "y"

    for _ in range(60):
        a, b = dom.parse(tree(3)), dom.parse(tree(3))
        pairs = dom.align(a, b)
        assert len(pairs) == best_matching(a, b) and len({id(m) for m, _ in pairs}) == len({id(n) for _, n in pairs}) == len(pairs)


def test_very_long_rows_of_siblings_are_aligned_in_full():
    page = lambda n: "<div>" + "<p>x</p>" * n + "<h2>own</h2>" + "<p>x</p>" * n + "</div>"
    pairs = dom.align(dom.parse(page(2100)), dom.parse(page(2300)))
    assert sum(m.text == n.text == "own" for m, n in pairs) == 1
    assert sum(m.tag == "p" for m, _ in pairs) == 4200


def test_long_pages_are_aligned_in_full():
    def page(every, own):
        return "".join(f'<div class="part{i}">{i}</div>' + own * (i % every == 0) for i in range(1500))

    same = [(m.text, n.text) for m, n in dom.align(dom.parse(page(3, "<h2>own</h2>")), dom.parse(page(7, "<h3>own</h3>"))) if m.text.isdigit()]
    assert sorted(same) == sorted((str(i), str(i)) for i in range(1500))


def test_very_deep_pages_are_read(spark):
    page = "<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000 + "<p>after</p>"
    got = wrapper.extract_main_text(pages(spark, [("http://a.example/", page)] * 2)).collect()
    assert [r.text for r in got] == ["deep\nafter"] * 2


def test_formatted_chats_can_be_read_back(spark):
    # Made-up turns; some imitate control strings.
    turns = [(1, 1, "assistant", "b<|end|>\n~1"), (1, 0, "user", "a<|and|>~"), (1, 2, "assistant", None), (1, 3, "user", "<"), (2, None, "odd|>role", "x"),
             (2, 5, None, ""), (2, 5, None, ""), (3, 0, "assistant", "é😀"), (3, 1, "assistant", "more"), (None, 0, "user", "lost")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")), chat.learned_text(F.col("formatted"), F.col("loss_spans")), "formatted").collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t or -1, r or "", x or "") for c, t, r, x in turns if c == conv))
        assert [tuple(t) for t in got[conv][1]] == [(r, x) for _, r, x in own]
        assert got[conv][2] == "".join(x for _, r, x in own if r == "assistant")
    assert got[3].formatted == "<|assistant|>é😀<|and|>more<|end|>\n"
    assert chat.format_conversations(formatted.select("conv_id", F.lit(1).alias("turn"), F.lit("a").alias("role"), F.lit("b").alias("text")).limit(0)).count() == 0


def test_license_notices_are_told_apart(spark):
    texts = ["Prose.\nLicensed under CC BY-NC 4.0.\nmore", "Licensed under CC BY 4.0.", "this work is Licensed under the GNU General Public License version 2",
             "My driving license is old.", None, "", "x\n" + "Released under the MIT License. " + sentence(1)]
    got = {(r.doc_id, r.line, r.license) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert got == {(0, 1, "CC-BY-NC-4.0"), (1, 0, "CC-BY-4.0"), (2, 0, "GPL-2.0"), (6, 1, "MIT")}


def test_headers_texts_tags_and_several_licenses_are_found(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to do so."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    third = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
    texts = [gnu.format("", 3), gnu.format("Lesser ", "2.1"), "x\n\n" + mit, bsd, bsd + third, "// SPDX-License-Identifier: Apache-2.0\ncode",
             "SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)", "Licensed under the MIT License or the Apache License, Version 2.0.",
             "Licensed under CC BY 4.0. Licensed under CC BY 4.0.", "Er kam mit license under the arm."]
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.find_licenses(documents(spark, texts)).collect())
    assert got == [(0, 1, "GPL-3.0"), (1, 1, "LGPL-2.1"), (2, 2, "MIT"), (3, 0, "BSD-2-Clause"), (4, 0, "BSD-3-Clause"), (5, 0, "Apache-2.0"),
                   (6, 0, "GPL-2.0"), (6, 0, "MIT"), (7, 0, "Apache-2.0"), (7, 0, "MIT"), (8, 0, "CC-BY-4.0"), (8, 0, "CC-BY-4.0")]


def test_common_wordings_are_found_and_talk_about_licenses_is_not(spark):
    found = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under the GPLv3 license": ["GPL-3.0"],
        "GNU GPL v3": ["GPL-3.0"],
        "It is distributed under the 3-clause BSD license": ["BSD-3-Clause"],
        "This program is made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"],
        "MIT License\n\nCopyright (c) us": ["MIT"],
        "License: Apache-2.0": ["Apache-2.0"],
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": ["Apache-2.0", "MIT"],
        "The MIT License is short, and the GNU GPL v3 has many more words.": [],
        "Which license should I choose, version 2 or 3?": [],
        "A license fee of 4.0 percent is due under this work contract.": [],
    }
    got = {i: [] for i in range(len(found))}
    for row in licenses.find_licenses(documents(spark, list(found))).collect():
        got[row.doc_id].append(row.license)
    assert [sorted(names) for names in got.values()] == list(found.values())


def test_savings_rank_the_wordings_that_a_block_holds():
    # Without the comparison of words, the wording that saves most is the notice's own.
    scanner = licenses.Scanner(licenses.NOTICES)
    for name, wordings in licenses.NOTICES.items():
        for wording in wordings:
            if len(wording.split()) > 8:
                found = licenses.Words(f"some words before {wording} and words after it")
                group = next(g for g in scanner._groups if any(w.name == name and len(w.words) == len(found.words) - 7 for w in g))
                best = scanner._ranked(group, 0, len(found.words), found)
                assert name in [w.name for saved, w in best if saved == best[0][0]]
