"""The main text of page layouts that the training pages don't hold, and of broken pages."""

from __future__ import annotations

import time

import pytest

from stockledger.llm import main_text
from stockledger.llm.labelled_pages import labelled_pages

MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>News</a></li></ul></nav>"
READ = "<h1>Title</h1><p>A long enough sentence to be read by all.</p>"
#: A comment made up for the test.
REMARK = "<div><b>Bob</b><p>I liked this article very much, thank you.</p></div>"


@pytest.fixture(scope="module")
def extractor():
    return main_text.Extractor(main_text.train(labelled_pages()))


@pytest.mark.parametrize("body, want", [
    ("<article><p>To read:</p><ul><li><a href=x>The first guide</a></li><li>A plain item</li><li>Another.</li></ul></article>",
     ["To read:", "The first guide", "A plain item", "Another."]),
    ("<article><p>We are closed today.</p></article>", ["We are closed today."]),
    ("<main>We are closed today</main>", ["We are closed today"]),
    (f"<article>{READ}<form><select><option>Red</option><option>Green apples</option></select></form></article>", None),
    (f"<article>{READ}</article><div id='disqus_thread'>{REMARK}</div>", None),
    (f"<article>{READ}<div id='disqus_thread'>{REMARK}</div></article>", None),
])
def test_layouts(extractor, body, want):
    page = f"<html><head><title>T</title></head><body>{MENU}{body}<footer>&copy; 2024 Us</footer></body></html>"
    assert extractor.text(page).split("\n") == (want or ["Title", "A long enough sentence to be read by all."])


@pytest.mark.parametrize("unit", [
    "</p", "<a b=\"", "<p '>a", "<p \"'>a", "<!", "<svg ", "<svg><foreignobject ><p>", "<div>a", "<x-a><p>", "<x-a>a</y>", "<dt><x-b>a",
])
@pytest.mark.parametrize("end", ["", ">"])
def test_broken_pages_take_time_in_step_with_their_length(unit, end):
    start = time.process_time()
    main_text.blocks(unit * (500_000 // len(unit)) + end)
    assert time.process_time() - start < 10  # about a second; minutes if each tag read the rest of the page


def test_tags_close_what_they_should():
    page = "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><p>f<div>g</p>h</div><table><tr><td>i<p>j<td>k<tr><td>l</table>m"
    assert [(b.text, b.inside, len(b.around)) for b in main_text.blocks(page)] == [
        ("a", "li", 2), ("b", "li", 2), ("c", "li", 2), ("d", "li", 2), ("e", "li", 2), ("f", "p", 1), ("g", "div", 1), ("h", "div", 1),
        ("i", "td", 3), ("j", "p", 4), ("k", "td", 3), ("l", "td", 3), ("m", "none", 0)]


def test_text_after_the_last_tag_stays():
    assert [b.text for b in main_text.blocks("<p>a</p>b < c")] == ["a", "b < c"]
    assert [b.text for b in main_text.blocks("<p>a</p>b<!-- c")] == ["a", "b"]
    assert [b.text for b in main_text.blocks("<p>a</p>b<script c")] == ["a", "b"]
