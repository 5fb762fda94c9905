from importlib import resources

import pytest

from shoplens.llm.licenses import LEAST_COSINE, NoticeIndex, scan_licenses
from shoplens.llm.main_text import extract_main_text, main_text


def _page(i):
    """A made-up page that marks no article; only its title and text differ from page to page."""
    return f"""<html><body class="no-sidebar"><div id="top-nav"><a href=x>Home {i}</a></div><div class="box">Welcome to our site</div>
<div class="content"><h1>Title {i}</h1><p>One &amp; <b>two</b> {i}<br>x<p>3 < 4 words{i * 7}</div><div class="comments"><p>nice {i}</div>
<form><label>Name</label></form><span class="ad">buy{i}</span><section id=cookie-notice>We use cookies</section><footer>f</footer></body></html>"""


def test_text_without_what_surrounds_it(spark):
    article = "<nav>Menu</nav><article><h1>A</h1><p>b  c<script>x</script><aside>no</aside><p>&eacute;</article><p>after"
    rows = [(i, f"http://h.example/{i}", _page(i)) for i in range(4)] + [
        (8, "http://other.example", article), (9, None, None), (10, "u", "plain text"), (10, "u", "plain text")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 8 and all(r.n_chars == len(r.text) for r in found)
    assert texts[2] == "Title 2\nOne & two 2 x\n3 < 4 words14"
    assert texts[8] == "A\nb c\né" and texts[9] == "" and texts[10] == "plain text"


def test_a_text_is_template_only_if_nearly_all_pages_of_the_site_hold_it(spark):
    menu = "".join(f"<div><a href=x>{name}</a></div>" for name in ("Home", "Shop", "About"))
    pages = [(i, f"http://h.example/{i}", f"{menu}<p>Own text {i}") for i in range(10)]
    pages[9] = (9, "http://h.example/9", f"{menu}<h2>Only here</h2><p>Own text 9")
    copies = [(i, f"http://copies.example/{i}", "<p>One<p>Two") for i in (20, 21)]
    found = extract_main_text(spark.createDataFrame(pages + copies, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {**{i: f"Own text {i}" for i in range(9)}, 9: "Only here\nOwn text 9", 20: "One\nTwo", 21: "One\nTwo"}


def test_ids_made_from_titles_do_not_hide_an_articles_text():
    article = """<article id="social-media"><h2 id="search">Search</h2><section id="related-work"><p>Earlier</section>
<div id="social-impact">Impact</div><div class="share">Share this</div><div id="comments">Nice</div></article>"""
    assert main_text(article) == "Search\nEarlier\nImpact"


@pytest.mark.parametrize("around", [
    '<article class="post comments-open">{}</article>', '<main class="page-content sidebar-left">{}</main>',
    '<div class="page header-fixed"><article>{}</article></div>', '<div id="page" class="nav-closed"><main>{}</main></div>',
    '<div class="page header-fixed">{}</div>', '<div id="page" class="nav-closed">{}</div>',
    '<div class="page header-fixed"><div class="sidebar-left">Side</div><article>{}</article></div>'])
def test_layout_labels_do_not_hide_a_page(around):
    assert main_text("<nav>Menu</nav>" + around.format("<h1>Title</h1><p>One text.") + "<footer>F</footer>") == "Title\nOne text."


@pytest.mark.parametrize("label", ["comment-list", "ad-slot", "cookie-banner", "related-posts", "newsletter-signup"])
def test_compound_labels_inside_an_article(label):
    assert main_text(f'<article><h1>Title</h1><div class="{label}"><p>x</div><p>Text</article>') == "Title\nText"
    assert main_text(f'<article><h1>Title</h1><section id="{label}"><p>x</section><p>Text</article>') == "Title\nx\nText"


def test_words_in_a_sentence_stay():
    assert main_text('<article><p>The <span class="share">share</span> fell</p></article>') == "The share fell"


def test_a_very_long_page():
    assert main_text("<article>" + "<p>a &amp; b</p>" * 200_000 + "</article>") == "\n".join(["a & b"] * 200_000)


def test_a_hot_folder_and_clashing_columns(spark):
    rows = [(i, f"a/{i}.txt", "code", "x", "y") for i in range(300)] + [(900, "a/LICENSE", "Released under the MIT License.", "x", "y")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string, folder string, stated string")).collect()
    assert len(found) == 301 and {r.license for r in found} == {"MIT"}


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (4, "ab/y", None), (5, None, "q"),
        (3, "a/b/LICENSE.txt", "x\nGNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007\ny"), (7, "top", ""),
        (6, "a/z", "text\nLicensed under CC BY-NC 4.0."), (8, "a/b2/k", "the license of a long line about other things")],
        "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.origin, r.from_folder) for r in scan_licenses(files).collect()}
    none = (None, "none", None)
    assert found == {1: ("MIT", "file", None), 2: ("GPL-3.0", "folder", "a/b"), 3: ("GPL-3.0", "file", None), 4: none, 5: none,
                     6: ("CC-BY-NC-4.0", "file", None), 7: none, 8: ("MIT", "folder", "a")}
    assert scan_licenses(files.limit(0)).count() == 0


GPL_HEADER = """/* A tool.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}"""


@pytest.mark.parametrize("text, name", [
    (GPL_HEADER.format("", 3), "GPL-3.0"), (GPL_HEADER.format("", 2), "GPL-2.0"), (GPL_HEADER.format("Affero ", 3), "AGPL-3.0"),
    (GPL_HEADER.format("Lesser ", "2.1"), "LGPL-2.1"), ("MIT License", "MIT"), ("Apache License", "Apache-2.0"),
    ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0"), ("# SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "LGPL-3.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License, version 9", None), ("We spoke about the MIT License for hours today", None)])
def test_headers_name_their_family_and_version(text, name):
    assert NoticeIndex().stated(text.encode(), LEAST_COSINE)[1] == name


def test_full_licence_texts_are_recognised():
    for file in (resources.files("shoplens.llm") / "license_texts").iterdir():
        assert NoticeIndex().stated(file.read_bytes(), LEAST_COSINE)[1] == file.name.removesuffix(".txt")
