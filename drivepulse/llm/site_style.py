"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree: a branch is the path of tags and
classes from the root, as many pages share it; it is also judged without ids and
numbered classes, which often differ by page.  Its importance grows with the
variety of its content and of its presentation across the pages, both measured
as entropy.  Menus, notices and other frame parts look the same everywhere and
score low; such branches are cut from every page of the host.

Two things are known beforehand: what names itself navigation, footer, advert,
form or comment has no importance, and an ``article`` or ``main`` element holds
the content.  Of its text only whole boxes can be cut, and only the lesser part:
headings and paragraphs that repeat belong to the story.  Names such as
``right-sidebar`` on what holds the page's ``main`` or longest ``article`` tell of
the layout and do not count, nor does a form around them.  Branches seen on fewer than ``MIN_PAGES`` pages of a host are kept, as
they show no pattern yet.

A null page gives an empty text.  Pages without a readable host count as one
host.  Repeated rows count one by one.  A "<" that starts no tag is text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table

MIN_PAGES = 8
MIN_IMPORTANCE = 0.2
#: Weight of content variety against presentation variety.
CONTENT_WEIGHT = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|select|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    # No part but a quoted value runs past the next "<", so that a page is read in linear time.
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^<>]*+>|<[!?][^<>]*+>",
    re.S | re.I,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NOISE_TAGS = frozenset("head title nav header footer aside button menu dialog".split())
_CONTENT_TAGS = frozenset(("article", "main"))
#: Elements that may be a box of their own inside an article; headings and paragraphs belong to the story.
_BOX_TAGS = frozenset("div section details fieldset table".split())
_NOISE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header login "
    "menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
#: Elements around the whole page: their names tell of its layout.
_PAGE_TAGS = frozenset(("html", "body", "main"))
_COMMENT_NAMES = frozenset(("comment", "comments"))
_DIGITS = re.compile(r"[0-9]+")
#: A longer branch goes on from its hash, so that deeply nested pages take little memory.
_LONGEST_BRANCH = 1000
_NAME_PARTS = re.compile(r"[^a-z0-9]+")


#: The path of an element by all names, and by those alone that pages share.
Branch = tuple[str, str]


def text_blocks(html: str) -> list[tuple[Branch | None, str, int]]:
    """``(branch, text, known)`` in page order; known is -1 for noise, 1 for content, 0 if the markup does not say.

    Text in ``article`` and ``main`` has the branch of the box that holds it, and none if it stands in no box.
    """
    blocks, layout = _read_page(html, frozenset())
    return _read_page(html, layout)[0] if layout else blocks


def _read_page(html: str, layout: frozenset) -> tuple[list[tuple[Branch | None, str, int]], frozenset]:
    """Text blocks, and the elements that only seem noise by name, as they hold the page's ``main`` or longest ``article``.

    ``layout`` holds such elements from an earlier reading, as ``(tag, names)``.
    """
    blocks: list[tuple[Branch | None, str, int]] = []
    held: list[str] = []
    # Text length of each outermost article or main element, whether it is a main, and the noise names around it.
    contents: list[list] = []
    # Tag, branch, known (-2 for noise by tag), place in contents, the element if it is noise by name, and the branch that judges it.
    stack: list[tuple] = [("", ("", ""), 0, -1, None, ("", ""))]
    open_tags: Counter[str] = Counter()

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            _, _, known, content, _, judged_by = stack[-1]
            blocks.append((judged_by, text, max(known, -1)))
            if content >= 0:
                contents[content][0] += len(text)

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            held.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        close_block()
        if tag in _VOID:
            continue
        if token[2]:
            while open_tags[tag]:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == tag:
            open_tags[stack.pop()[0]] -= 1
        elif tag == "body" and stack[-1][0] == "head":
            open_tags[stack.pop()[0]] -= 1
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _CLASS.findall(token[4])] if token[4] else []
        names = " ".join(value for _, value in named)
        _, branch, known, content, _, judged_by = stack[-1]
        branch = _longer(branch, tag, named)
        noise = None
        if tag in _NOISE_TAGS and not (tag == "header" and known == 1):
            known, content = -2, -1
        elif tag not in _PAGE_TAGS and (tag == "form" or names and not _NOISE_NAMES.isdisjoint(_NAME_PARTS.split(names))):
            element = tag, _DIGITS.sub("", names)
            if element not in layout:
                noise, known, content = element, min(known, -1), -1
                if tag == "article" and not _COMMENT_NAMES.isdisjoint(_NAME_PARTS.split(names)):
                    known = -2
        if tag in _CONTENT_TAGS and known > -2 and content < 0:
            around = {e[4] for e in stack if e[4]} | ({noise} if noise else set())
            content = len(contents)
            contents.append([0, tag == "main", around])
            known = known or 1
            judged_by = None
        elif known <= 0 or tag in _BOX_TAGS:
            judged_by = branch
        stack.append((tag, branch, known, content, noise, judged_by))
        open_tags[tag] += 1
    if at < len(html):
        held.append(html[at:])
    close_block()
    longest = max((c[0] for c in contents), default=0)
    return blocks, frozenset().union(*(around for length, is_main, around in contents if length and (is_main or length == longest)))


def _longer(branch: Branch, tag: str, named: list[tuple[str, str]]) -> Branch:
    """The branch of an element below ``branch``.  Ids and numbered classes may be the page's own, so pages don't share them."""
    shared, own = [], []
    for kind, value in named:
        for name in value.replace("/", "|").replace("#", "|").split():
            (own if kind == "id" or _DIGITS.search(name) else shared).append(name)
    full, common = (b if len(b) < _LONGEST_BRANCH else f"{_key(b):x}" for b in branch)
    step = f"/{tag}.{' '.join(shared)}" if shared else f"/{tag}"
    return (f"{full}{step}#{' '.join(own)}" if own else full + step), common + step


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "replace")) - (1 << 63)


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))


def page_branches(pages: DataFrame) -> DataFrame:
    """``(host, branch, content, style)``: what each page shows in each of its branches, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                branches: dict[str, list[str]] = {}
                for names, text, _ in text_blocks(html.as_py() or ""):
                    for branch in set(names or ()):
                        branches.setdefault(branch, []).append(text)
                rows += [(host, _key(b), _key("\n".join(texts)), len(texts)) for b, texts in branches.items()]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = {"host": pa.string(), "branch": pa.int64(), "content": pa.int64(), "style": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return pages.select(_host().alias("host"), "html").mapInArrow(run, "host string, branch bigint, content bigint, style bigint")


def branch_importance(branches: DataFrame) -> DataFrame:
    """``(host, branch, pages, importance)`` of every branch of the merged trees.

    The entropy of a value is taken to the base of the number of pages: 0 if
    all pages agree, 1 if every page differs.
    """
    def variety(value: str) -> DataFrame:
        same = branches.groupBy("host", "branch", value).agg(F.count("*").alias("n"))
        pages = F.sum("n")
        entropy = F.when(pages > 1, 1 - F.sum(F.col("n") * F.log("n")) / (pages * F.log(pages))).otherwise(1.0)
        return same.groupBy("host", "branch").agg(pages.alias("pages"), entropy.alias(value))

    both = variety("content").join(variety("style").drop("pages"), ["host", "branch"])
    importance = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("style")
    return both.select("host", "branch", "pages", importance.alias("importance"))


def _kept(blocks: list[tuple[Branch | None, str, int]], cut: frozenset[int]) -> list[str]:
    """Texts of a page without noise and without the branches to cut.

    What frames an article is less than the article: where the branches to cut
    hold most of the text in ``article`` and ``main``, the site has many copies
    of that text, and all of it is kept.
    """
    judged = [(text, known, bool(cut) and any(_key(b) in cut for b in branch or ())) for branch, text, known in blocks if known >= 0]
    inside = sum(len(text) for text, known, _ in judged if known)
    copies = 2 * sum(len(text) for text, known, low in judged if known and low) > inside
    return [text for text, known, low in judged if not low or known and copies]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page."""
    spark = pages.sparkSession
    path = new_work_dir(spark, "site-frames")
    low = branch_importance(page_branches(pages)).where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    low.groupBy("host").agg(F.collect_list("branch").alias("low")).write.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, low in zip(batch.column(2), batch.column(3)):
                cut = frozenset(low.as_py() or ())
                texts.append(" ".join(_kept(text_blocks(html.as_py() or ""), cut)))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    marked = pages.select("page_id", "url", "html", _host().alias("host")).join(spark.read.parquet(path), "host", "left")
    return marked.select("page_id", "url", "html", "low").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
