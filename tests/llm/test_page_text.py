"""Main text of small made-up pages."""

from __future__ import annotations

import random

from ledgerlake.llm.page_text import PageLines, extract_page_text, shared_lines

MARKED = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <article> --><div class="ad">Buy</div><div id="cookie-notice">We use</div>
<article><h1>A &amp; B</h1><p><b>One   <i>t</i>wo.<br>three<p>Caf&eacute;&nbsp;&#8364;5 &lt;b&gt;</p><div class="ad-banner"><p>Buy</p></div>
<form><label>Mail</label></form><ul><li>x<li>y</ul><section class="comments"><p>First!</p></section>last</article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def page(*lines):
    return "<body>" + "".join(f"<div>{x}</div>" for x in lines) + "</body>"


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
        row = new
    return row[-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in "ab")
        places = sorted(shared_lines(a, b))
        assert len(places) == longest(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in places)


def test_names_do_not_discard_the_article():
    story = "<article><p>Story</p></article>"
    comments = '<div id="comments"><article class="comment"><p>First!</p></article></div>'
    for html in (
        f'<p>Site</p><div class="content has-sidebar">{story}</div>',
        '<p>Site</p><main class="no-sidebar"><p>Story</p></main>',
        '<p>Site</p><main class="sidebar"><p>Story</p></main>',
        f'<p>Site</p><div class="search"><main><div class="widget">{story}{comments}</div></main></div>',
        '<article><div class="with-sidebar"><p>Story</p></div><div class="sidebar">More</div></article>',
        f"<main>{story}{comments}</main>",
    ):
        found = PageLines(html)
        assert (found.main, found.rest) == (["Story"], []), html
    found = PageLines(f'<nav>Menu</nav><div class="search">{story}{comments}</div>')
    assert (found.main, found.rest) == ([], ["Story"])
    found = PageLines(f"<div>Story</div>{comments}")
    assert (found.main, found.rest) == ([], ["Story", "First!"])


def test_pages(spark):
    rows = [
        (0, "http://a.org/x", MARKED),
        (1, "http://a.org/news/1?p=1", page("Site", "Story one", "Read more", "End")),
        (2, "https://A.org/news/2", page("Site", "Story two", "Also", "End")),
        (3, "http://a.org/zebra", page("Site", "Zebra", "End")),
        (4, "http://b.org/copy/1", page("Same", "page")),
        (5, "http://b.org/copy/2", page("Same", "page")),
        (6, None, page("Alone")),
        (7, "http://c.org/", None),
        (8, "http://c.org/", ""),
        (9, "http://c.org/", "plain < text & more</p></div>"),
        (9, "http://d.org/", "<article></article><p>outside</p>"),
        (10, "http://e.org/", "<div>" * 3000 + "deep"),
    ]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_page_text(docs).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {(r.page_id, r.url): r.text for r in found}
    assert [texts[r[0], r[1]] for r in rows] == [
        "A & B\nOne two. three\nCafé €5 <b>\nx\ny\nlast", "Story one\nRead more", "Story two\nAlso", "Zebra",
        "Same\npage", "Same\npage", "Alone", "", "", "plain < text & more", "", "deep",
    ]
    assert extract_page_text(docs.limit(0)).collect() == []


def test_articles_are_compared_with_neighbouring_pages(spark):
    def story(*articles):
        return "<div>Site</div>" + "".join(f"<article>{''.join(f'<p>{x}</p>' for x in a)}</article>" for a in articles)

    teaser, quoted = ["Most read", "Ten tips"], "A quoted paragraph"
    rows = [
        (0, "http://a.org/news/1", story(["One", quoted], teaser)),
        (1, "http://a.org/news/2", story(["Two", quoted, "End"], teaser)),
        (2, "http://b.org/1", f"<main><p>Back to top</p>{story(['Three'])}</main>"),
        (3, "http://b.org/2", f"<main><p>Back to top</p>{story(['Four'])}</main>"),
        (4, "http://c.org/1", story(["Copy"], teaser)),
        (5, "http://c.org/2", story(["Copy"], teaser)),
    ]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"One\n{quoted}", f"Two\n{quoted}\nEnd", "Three", "Four", "Copy\nMost read\nTen tips", "Copy\nMost read\nTen tips"]


def test_forms_around_and_ids_inside_an_article():
    html = """<body><form id="aspnetForm"><nav>Menu</nav><article><h2 id="related-work">Related work</h2>
    <section id="search-algorithms"><p>Binary search.</p></section><div id="comments-section">Nice!</div>
    <form>Leave a comment</form><p>End.</p></article></form></body>"""
    page = PageLines(html)
    assert page.main == ["Related work", "Binary search.", "End."]
