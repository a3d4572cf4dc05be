"""Main text of web pages, with site templates removed per host.

Navigation, notices, adverts and the like go by their element names, roles and
class names. What a site repeats under neutral names is found by counting: every
page emits a hash of each of its boxes (``BOXES``), Spark counts them per host, and
boxes that recur on many pages of a host are deleted from its pages. Single lines and
table cells are never template, however often other pages hold them. Where text is split
over several articles, all count but teasers and comments.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import join_groups, map_slices, stored
from failwatch.session import broadcast_if_small

# A subtree is template if it occurs on this many pages of its host, however many pages the host has.
MIN_PAGES = 8
# A subtree holding more than this share of a page's text is its content, however often it is mirrored.
CONTENT_SHARE = 0.4

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|title|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*>", re.S | re.I)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|\b(hidden)\b(?!\s*=\s*\"?false)", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that never hold main text.
ASIDE = frozenset("head nav footer aside menu dialog button".split())
# Words in class names, ids and roles that mark something other than main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal "
    "overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead footer comment comments disqus respond reply replies "
    "share sharing social related recommended newsletter subscribe subscription signup login search contentinfo complementary hidden "
    "pagination pager toolbar widget".split())
# Words that mark an article as something other than main text, if it is not the longest one.
TEASER_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo related recommended teaser teasers card cards preview excerpt "
    "comment comments reply replies widget".split())
BLOCKS = frozenset(
    "html body main article section div header hgroup h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd blockquote pre table caption thead tbody "
    "tfoot tr td th figure figcaption address details summary fieldset hr center form".split())
BOXES = frozenset("div section header ul ol dl table details figure fieldset".split())
# Elements that may lack an end tag: those on the right end where one on the left begins.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Page:
    """Text blocks of a page and the element subtrees over them."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[str, int, int, bool]] = field(default_factory=list)  # tag, first block, end, inside an article
    articles: list[tuple[str, int, int, bool]] = field(default_factory=list)  # tag, first block, end, marked as a teaser or the like
    forms: list[tuple[int, int]] = field(default_factory=list)  # first block and end of forms without an article


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in attributes.lower() or "=" not in attributes and "hidden" not in attributes:
        return False
    return _is_marked(attributes, ASIDE_WORDS)


def _is_marked(attributes: str, words: frozenset[str]) -> bool:
    found = HINTS.findall(attributes)
    return any(hidden or words.intersection(w.lower() for w in WORD.findall(a or b or c)) for a, b, c, hidden in found)


def parse(source: str) -> Page:
    """Blocks and subtrees of a page, without what is aside from the main text. Unclosed elements are tolerated."""
    page, text = Page(), []
    # Open elements: tag, first block, in an article, marked as a teaser or the like, aside from the main text.
    stack: list[tuple[str, int, bool, bool, bool]] = []

    def end_block():
        block = "".join(text)
        text.clear()
        block = " ".join((html.unescape(block) if "&" in block else block).split())
        if block:
            page.blocks.append(block)

    def pop():
        tag, first, in_article, marked, aside = stack.pop()
        end = len(page.blocks)
        if aside or end <= first:
            return
        if tag in ("article", "main"):
            page.articles.append((tag, first, end, marked))
        if tag == "form" and not any(a[1] >= first for a in page.articles):
            page.forms.append((first, end))
        if tag == "article" or tag in BOXES:
            page.subtrees.append((tag, first, end, in_article))

    def pop_to(tag):
        while stack[-1][0] != tag:
            pop()
        pop()

    at = 0
    for mark in MARKUP.finditer(source):
        aside = bool(stack) and stack[-1][4]
        if not aside and mark.start() > at:
            text.append(source[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br" and not aside:
            text.append(" ")
        if tag not in BLOCKS and tag not in ASIDE and tag != "span":
            continue
        if tag != "span":
            end_block()
        names = [s[0] for s in stack]
        if mark[2]:  # an end tag also ends what was left open inside
            if tag in names:
                pop_to(tag)
            continue
        if tag != "span" and "p" in names[-3:]:
            pop_to("p")
        while stack and stack[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            pop()
        if tag == "hr" or mark[4].endswith("/"):
            continue
        in_article = bool(stack) and (stack[-1][2] or stack[-1][0] in ("article", "main"))
        aside = bool(stack) and stack[-1][4] or _is_aside(tag, mark[4], in_article)
        stack.append((tag, len(page.blocks), in_article, tag == "article" and _is_marked(mark[4], TEASER_WORDS), aside))
    if not stack or not stack[-1][4]:
        text.append(source[at:])
    end_block()
    while stack:
        pop()
    return page


def subtree_hash(tag: str, blocks: list[str]) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest("\n".join([tag, *blocks]).encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(source: str, templates: frozenset[int] = frozenset()) -> str:
    """Main text of a page, one line a block. ``templates`` holds those of its subtrees that recur on the host."""
    page = parse(source)
    length = lambda first, end: sum(map(len, page.blocks[first:end]))
    # An outer <main> counts only where no article is marked. Outer elements end after those inside them.
    marked = [a for a in reversed(page.articles) if a[0] == "article"]
    outer = marked or page.articles or [("body", 0, len(page.blocks), False)]
    longest = max(outer, key=lambda a: length(a[1], a[2]))
    keep, reach = [False] * len(page.blocks), 0
    for article in sorted(marked, key=lambda a: (a[1], -a[2])) or [longest]:
        _, first, end, teaser = article
        if end > reach:
            keep[first:end] = [article is longest or not teaser] * (end - first)
            reach = end
    most = CONTENT_SHARE * sum(len(b) for b, k in zip(page.blocks, keep) if k)
    for first, end in page.forms:
        if length(first, end) <= most:  # a form around the whole text is no form to fill in
            keep[first:end] = [False] * (end - first)
    if templates:
        for tag, a, b, _ in page.subtrees:
            if any(keep[a:b]) and length(a, b) <= most and subtree_hash(tag, page.blocks[a:b]) in templates:
                keep[a:b] = [False] * (b - a)
    return "\n".join(b for b, k in zip(page.blocks, keep) if k)


def page_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page, the hashes of its subtrees that recur across its host: ``page`` (see :func:`page_key`) and ``templates``.

    Pages without any are left out. A list holds subtrees of one page only, so none grows with the host.
    """
    def make():
        def work(keys, hosts, sources):
            out = {"page": [], "host": [], "subtree": []}
            for key, host, source in zip(keys, hosts, sources):
                page = parse(source or "")
                found = {subtree_hash(t, page.blocks[a:b]) for t, a, b, _ in page.subtrees}
                out["page"] += [key] * len(found)
                out["host"] += [host] * len(found)
                out["subtree"] += found
            return out
        return work

    host = page_host(url_col)
    subtrees = stored(map_slices(pages.where(host != ""), [page_key(url_col, html_col), F.xxhash64(host), html_col], make,
                                 "page long, host long, subtree long")
                      .select("page", "subtree", F.xxhash64("host", "subtree").alias("on_host")))
    recurring = stored(subtrees.groupBy("on_host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES))
    return (join_groups(subtrees, recurring, "on_host", "n", subtrees.count())
            .groupBy("page").agg(F.collect_set("subtree").alias("templates")))


def page_key(url_col: str, html_col: str):
    """Key of a page's host and source; copies of a page on one host share it."""
    return F.xxhash64(page_host(url_col), F.col(f"`{html_col}`"))


def page_host(url_col: str):
    """Lower-case host of a URL column, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: id, url, text and n_chars (code points).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by a line feed. A NULL or empty page
    gives an empty text. Pages without a host are extracted without template counts.
    Repeated rows get equal results; an empty table gives an empty result.
    """
    templates = broadcast_if_small(stored(page_templates(pages, url_col, html_col)), 100_000)
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"),
                        page_key(url_col, html_col).alias("page")).join(templates, "page", "left")

    def make():
        def work(ids, urls, sources, found):
            texts = [main_text(s, frozenset(t or ())) if s else "" for s, t in zip(sources, found)]
            return {"id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}
        return work

    out = map_slices(rows, ["id", "url", "html", "templates"], make, "id long, url string, text string, n_chars long")
    return out.withColumnRenamed("id", id_col)
