"""The main text of web pages, from their structure and from differences between neighbouring pages.

Menus, adverts and the like are recognised by their elements and class names, and an ``article`` or
``main`` element holds the text. Every page is compared with the page of the same host whose URL path is
nearest: lines that both have in the same order (their longest common subsequence) belong to the site's
template and are deleted. An article stands or falls as a whole: teasers that the neighbour shows too are
deleted, while an article with any line of its own keeps them all, quoted paragraphs included.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.texts import read_table, stored, with_text_columns
from ledgerlake.sources.storage import work_root

NOISE_ELEMENTS = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea",
}
#: Words in class, id or role that mark an element as something other than the text.
NOISE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var",
}
#: Words that name a place on the page. An id within the text is noise only if all its other words are such:
#: "comments-section" is, while "related-work" names what a section is about.
PLACES = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list", "outer", "page",
    "posts", "right", "section", "signup", "site", "slot", "top", "wrap", "wrapper",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words of a name; "has-sidebar" and the like tell what stands beside an element, so they are one word.
_NAME = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+|[a-z]+")
#: Degrees of noise: text is dropped, by name until an article or main element begins, by element for good.
BY_NAME, BY_ELEMENT = 1, 2
#: Where text stands: outside, in a main element, or in an article (0 and up: marked names on and around it).
OUTSIDE, IN_MAIN = -2, -1


class PageLines(HTMLParser):
    """Collects a page's lines, one per block, apart for the main element and the rest.

    Names alone never discard a main element or the page's article, since a wrapper may be named after
    what stands beside the text. Comments and teasers are often articles too, under more such names, so
    only the articles with the fewest count. If even those are marked and there is no main element,
    they may be just comments, and the rest of the page is kept with them. ``parts`` numbers, for each
    line found, the part of the page that is kept or deleted together: an article, a main element's text
    around its articles, or else a single line.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.has_main = False
        self.lines: list[tuple[int, int, str]] = []  # where it stands, part, text
        self.open: list[tuple[str, int, int, int, int]] = []  # element, noise, marked names, where its text stands, part
        self.n_parts = 0
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        article = min((place for place, _, _ in self.lines if place >= 0), default=0)
        wanted = (article, IN_MAIN if self.has_main else OUTSIDE)
        found = [line for place, _, line in self.lines if place in wanted]
        self.main, self.rest = (found, []) if self.has_main else ([], found)
        self.parts = [part for place, part, _ in self.lines if place in wanted] if self.has_main else list(range(len(found)))

    def _end_block(self) -> None:
        line = " ".join("".join(self.words).split())
        if line:
            self.lines.append((*(self.open[-1][3:] if self.open else (OUTSIDE, 0)), line))
        self.words = []

    @staticmethod
    def _is_noise(attribute: str, value: str, place: int) -> bool:
        if attribute not in ("class", "id", "role"):
            return False
        words = set(_NAME.findall(value))
        return not words.isdisjoint(NOISE_NAMES) and (attribute != "id" or place == OUTSIDE or words <= NOISE_NAMES | PLACES)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.words.append(" ")
        elif tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in ("p", "li") and tag in (x[0] for x in self.open[-4:]):
            self.handle_endtag(tag)
        noise, marks, place, part = self.open[-1][1:] if self.open else (0, 0, OUTSIDE, 0)
        if tag in NOISE_ELEMENTS:
            # some sites put the whole page into a form
            noise = max(noise, BY_NAME) if tag == "form" else BY_ELEMENT
        elif noise != BY_ELEMENT:
            if tag not in ("html", "body") and any(v and self._is_noise(k, v.lower(), place) for k, v in attrs):
                noise, marks = BY_NAME, marks + 1
            if tag == "main" or tag == "article" and place < 0:
                self.n_parts = part = self.n_parts + 1
            if tag == "main":
                noise, marks, place = 0, 0, IN_MAIN
            elif tag == "article":
                noise, place = 0, marks
            self.has_main |= place in (IN_MAIN, 0)
        self.open.append((tag, noise, marks, place, part))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] not in INLINE and tag in INLINE:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of two lists of lines."""
    places: dict[object, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []  # smallest last place in b of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            n = bisect_left(ends, j)
            chain = (i, chains[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[n]:
                ends[n], chains[n] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def own_lines(lines: list, parts: list[int], path: str, neighbours: list[tuple[str, list]]) -> list[bool]:
    """Which lines are in a part of the page that the nearest neighbour lacks or has only pieces of.

    A neighbour that has every line is a copy and is passed over.
    """
    for _, other in sorted(neighbours, key=lambda n: -len(commonprefix([path, n[0]]))):
        shared = shared_lines(lines, other)
        if len(shared) < len(lines):
            own = {part for i, part in enumerate(parts) if i not in shared}
            return [part in own for part in parts]
    return [True] * len(lines)


def template_lines(parsed: DataFrame) -> DataFrame:
    """The ``row`` of every page that has template lines, and for each of its lines if it is the page's ``own``.

    Pages are compared by hashes of their lines, with neighbours that have a main element if they have one.
    """
    # Neighbours in URL order: within a sorted part, and across parts through each part's first and last page.
    place = F.regexp_replace("url", r"^[^/]*//|[?#].*$", "")
    pages = parsed.where(F.size("lines") > 0).select(
        "row", F.struct(F.coalesce(F.lower(F.regexp_extract(place, "^[^/]*", 0)), F.concat(F.lit("?"), "row")).alias("host"), "has_main").alias("site"),
        F.coalesce(place, F.lit("")).alias("path"), F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"), "parts",
    )
    ordered = (
        pages.repartitionByRange("site", "path", "row")
        .sortWithinPartitions("site", "path", "row")
        .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    page, in_task = F.struct("site", "path", "lines"), Window.partitionBy("task").orderBy("place")
    outer = ordered.groupBy("task").agg(F.min_by(page, "place").alias("first"), F.max_by(page, "place").alias("last"))
    tasks = Window.orderBy("task")
    outer = outer.select("task", F.lag("last").over(tasks).alias("outer_before"), F.lead("first").over(tasks).alias("outer_after"))
    paired = ordered.select("*", F.lag(page).over(in_task).alias("before"), F.lead(page).over(in_task).alias("after")).join(outer, "task")
    near = F.array(F.coalesce("before", "outer_before"), F.coalesce("after", "outer_after"))
    paired = paired.select("row", "lines", "parts", "path", F.filter(near, lambda x: x["site"] == F.col("site")).alias("near"))

    def compare(batches):
        for batch in batches:
            own = [
                own_lines(lines, parts, path, [(n["path"], n["lines"]) for n in near])
                for lines, parts, path, near in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True)
            ]
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.bool_()))], ["row", "own"])
            yield found.filter(pa.array([not all(x) for x in own], pa.bool_()))

    return paired.mapInArrow(compare, "row long, own array<boolean>")


def extract_page_text(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but ``html``) with ``text`` and ``n_chars``, one row per input row.

    Each block of a page gives one line, with character references decoded and white space reduced to
    single spaces. Null and empty pages have an empty text. A page that is alone on its host, or has a
    null URL, keeps all lines outside menus and the like. Kept columns named ``text`` or ``n_chars`` are
    replaced. Pages are parsed once, whole, and stored; the comparison moves only hashes of their lines.
    """
    work_root(pages.sparkSession)
    kept = [c for c in (keep or [c for c in pages.columns if c != html]) if c.lower() not in ("text", "n_chars")]
    numbered = pages.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html")
    )

    def parse(texts):
        found = [PageLines(t.decode("utf-8", "replace") if t else "") for t in texts]
        return [[p.main or p.rest for p in found], [p.parts for p in found], [p.has_main for p in found]]

    parsed = stored(with_text_columns(numbered, parse, "lines array<string>, parts array<int>, has_main boolean", "html", ["row", "kept", "url"]))
    own = F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, i: F.get("own", i)))
    found = parsed.join(stored(template_lines(parsed)), "row", "left").select("kept", F.concat_ws("\n", own).alias("text"))
    return found.select("kept.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_page_text(read_table(spark, root, "pages"), keep=["page_id", "url"])
