"""Main-text extraction: invented pages with known article texts."""

import pytest

from trafficlens.llm.html_text import Page, extract_text, learn_tag_costs

LABELLED = (
    '<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
    '<div class="ad">Buy this</div><article><h1>Title {0}</h1><p>Some words of text.</p><p>And <b>more</b> of it.</p>'
    "</article><footer>Contact us</footer></body></html>"
)
COSTS = {"div": 2.0, "p": 0.01, "h1": 0.01, "a": 2.0, "li": 2.0, "ul": 2.0}

PAGES = [
    ("<p>unclosed <b>x<br>y", "unclosed x y"),
    ("no   tags\n at all", "no tags at all"),
    ("a < b and c > d", "a < b and c > d"),
    ("<article></article>", ""),
    ("<!-- never closed <p>text</p>", ""),
    ("<p>&lt;b&gt; &#x41;&nbsp;&amp;</p>", "<b> A &"),
    ("<main><h1>A</h1>one two<aside>no</aside></main><p>many other words outside the article</p>", "A\n\none two"),
    ("<nav><ul>" + "<li>item" * 250 + "</ul></nav><article><p>one two</p></article>", "one two"),
    ("<article>" + "<p>one two" * 250 + "</article><div>" + "other " * 2000 + "</div>", "\n\n".join(["one two"] * 250)),
    (
        '<header>Site name and slogan</header><div id="cookie-notice"><p>We use cookies, many of them</p></div>'
        '<div class="content"><h1>Head</h1><p>One two three.</p><div class="ad">buy it now</div><p>More '
        '<a title="a>b">text</a> here.</p><form>Your name</form></div>'
        '<div class="comments"><p>I like this article very much</p></div>',
        "Head\n\nOne two three.\n\nMore text here.",
    ),
]


BODY = "<h1>Head</h1><p>" + "one two three " * 20 + "</p><p>four five</p>"
TEXT = "Head\n\n" + "one two three " * 19 + "one two three\n\nfour five"
PAGES += [(f'<div class="{name}">{BODY}</div>', TEXT) for name in ("layout has-sidebar", "post no-comments", "market share analysis")]
PAGES += [
    (f"<div>{BODY}</div><article><h2>Next</h2><p>Read this other story, too</p></article>", TEXT),
    (f"<article>{BODY}</article><div>between</div><article><p>{'six ' * 30}</p></article>", TEXT + "\n\n" + "six " * 29 + "six"),
    (f"<article>{BODY}</article><article><p>Read this, too</p></article>", TEXT),
    (f'{BODY}<div class="box ad">buy</div><div id="comments" class="wide list area"><p>{"I agree " * 90}</p></div>', TEXT),
]


@pytest.mark.parametrize(("source", "text"), PAGES)
def test_main_text(source, text):
    assert Page(source).main_text(COSTS) == text


def test_extraction_learns_from_marked_pages_and_keeps_every_row(spark):
    rows = [(i, "u", LABELLED.format(i), 1) for i in range(5)] + [(5, None, None, 1), (None, "u", "", 1), (4, "u", LABELLED.format(4), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    costs = learn_tag_costs(pages)
    assert costs["li"] > costs["p"] > 0
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_text(pages, costs).collect()]
    expected = [f"Title {i}\n\nSome words of text.\n\nAnd more of it." for i in (0, 1, 2, 3, 4, 4)]
    assert sorted(f[1] for f in found) == ["", "", *expected]
    assert all(len(text) == n for _, text, n in found)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages, learn_tag_costs(pages)).count() == 0
