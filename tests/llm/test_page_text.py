"""Main text of pages that are made up for the tests."""

from __future__ import annotations

import pytest

from tidemark.llm import page_text
from tidemark.llm.scratch import Scratch


def _texts(spark, pages: list[str | None], **how) -> list[str]:
    rows = [(i, f"https://one.example/{i}", page) for i, page in enumerate(pages)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), Scratch(spark, "t"), **how)
    return [r.text for r in got.orderBy("page_id").collect()]


@pytest.mark.parametrize("most_sent", [page_text.MOST_SENT, 0])
def test_recurring_parts_of_a_text_stay_and_recurring_containers_go(spark, most_sent):
    own = "<h2>Summary</h2><table><tr><td>Vegetarian</td><td>Yes</td></tr><tr><td>Minutes</td><td>{0}</td></tr></table><ul><li>Salt</li><li>Item {0}</li></ul><div><h3>Steps</h3></div><p>Text {0}</p>"
    site = "<div>Read us daily <p>on every page</p></div><ul><li>Home</li><li>Archive</li></ul>"
    expected = [f"Summary Vegetarian Yes Minutes {i} Salt Item {i} Steps Text {i}" for i in range(12)]
    for page in (f"<body>{site}<article>{own}</article></body>", f"<body>{site}<div>{own}</div></body>", f"<article>{own}{site}</article>"):
        assert _texts(spark, [page.format(i) for i in range(12)], most_sent=most_sent) == expected


READS = {
    "<p it's>One</p><p class=\"a>b\" title='c>d'>two</p><p x = 'e>f'>three</p>": "One two three",
    "<article><p>A longer story</p><form>Your name <button>Join our list</button></form></article>": "A longer story",
    "<p>Long story here</p><form><label>Your name</label></form>": "Long story here",
    "<form id='page'><p>All of the page</p></form><p>End</p>": "All of the page End",
    "<form><p>Search</p><article>Story</article></form>": "Story",
    "<p>Story</p><div class='cookie-banner'>We use</div><div class='ad-slot'>Buy</div><div id='user-comments'>First!</div><div class='reader-comments'>No</div>": "Story",
    "<p>a<b>b</b>&amp;\n c</p>": "ab& c",
    "": "",
}


@pytest.mark.parametrize("page", READS)
def test_named_parts_forms_and_stray_quotes(page):
    assert page_text.main_text(page, "", lambda found: [False] * len(found)) == READS[page]


def test_no_pages_and_null_pages(spark):
    empty = page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"), Scratch(spark, "t"))
    assert empty.columns == ["page_id", "url", "text"] and empty.collect() == []
    assert _texts(spark, [None, "<p>x</p>", "<p>x</p>"]) == ["", "x", "x"]
