"""Extract the main text of web pages.

The standard library's parser streams a page's events. They are gathered into
lines, one per block element, each with its text and its number of tags. Text
runs high against tags in an article and low in menus and link lists: the ratio
per line is smoothed with a Gaussian and the lines above a threshold mark the
content. An article's headings and short lines may fall below it, so the region
is the smallest section that holds all marked lines and most text, without its lists of links
and the parts that their element or class names as something else. Class names
also say what stands beside an article ("has-sidebar"), so they never discard the
article itself or the bulk of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SECTIONS = frozenset("article main section div td body".split())
#: Elements that never hold an article's text.
OTHER_PARTS = frozenset("head nav footer aside script style noscript template button select textarea iframe object svg canvas menu dialog".split())
#: Words in a class, id or role that name such parts. A form is one too, unless it wraps the page.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr login menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those of readers' comments, which are no main text however long they are.
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())
#: Words that may stand beside such a name: "commentList", but not "share-price" or "has-sidebar".
PLACE_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form global group header holder icons inner item items left links list main outer page panel posts right "
    "row section site stories text thread top wrap wrapper".split()
)


def other_names(value: str) -> set[str]:
    """The names of other parts in a class, id or role, from those of its words that say nothing else."""
    found = set()
    for name in value.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)}
        if words <= OTHER_NAMES | PLACE_NAMES:
            found |= words & OTHER_NAMES
    return found


@dataclass
class Part:
    """A section of the page, or an element whose name speaks against it."""

    tag: str
    named: bool
    comments: bool
    parent: int
    size: int = 0
    links: int = 0
    link_size: int = 0


class PageLines(HTMLParser):
    """Lines of text outside the other parts: pieces with their part, and tags per line.

    A part comes after the part that holds it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[int, str]], int]] = []
        self.parts = [Part("", False, False, 0)]
        self.stack: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        self.open: Counter = Counter()
        self.text: list[tuple[int, str]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.text:
            self.lines.append((self.text, self.tags))
            self.text, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            if self.open["p"] and self.stack[-1][0] == "p":
                self.close_tag("p")
        self.tags += 1
        _, other, part, link = self.stack[-1]
        if tag in VOID:
            if tag == "br":
                self.text.append((part, " "))
            return
        other = other or tag in OTHER_PARTS or tag == "header" and not (self.open["article"] or self.open["main"])
        if not other:
            names = set()
            if tag not in ("html", "body", "main"):
                names = other_names(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
            if names or tag == "form" or tag in SECTIONS:
                comments = self.parts[part].comments or not names.isdisjoint(COMMENT_NAMES)
                self.parts.append(Part(tag, bool(names) or tag == "form", comments, part))
                part = len(self.parts) - 1
            if tag == "a" and any(k == "href" for k, _ in attrs):
                self.parts[part].links += 1
                link = True
        self.stack.append((tag, other, part, link))
        self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def close_tag(self, tag):
        while self.stack[-1][0] != tag:
            self.open[self.stack.pop()[0]] -= 1
        self.open[self.stack.pop()[0]] -= 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if self.open[tag]:
            self.close_tag(tag)

    def handle_data(self, data):
        _, other, part, link = self.stack[-1]
        if not other:
            self.text.append((part, data))
            size = len(data.strip())
            self.parts[part].size += size
            self.parts[part].link_size += size * link


def with_inner(parts: list[Part], own: list[int]) -> list[int]:
    """Each part's count with those of the parts inside it."""
    total = list(own)
    for k in range(len(parts) - 1, 0, -1):
        total[parts[k].parent] += total[k]
    return total


def discarded_parts(parts: list[Part]) -> list[bool]:
    """Parts that are named as something else, or stand in one.

    The largest article, and what it stands in, always stays. Inside it, or on the
    whole page if there is none, a named part also stays if it has more text than
    stands around it and at least half as much as the larger parts that stay. That
    does not hold for comments, in which every comment may be an article.
    """
    if not any(p.named for p in parts):
        return [False] * len(parts)
    sizes = with_inner(parts, [p.size for p in parts])
    core = 0
    for tag in ("main", "article"):
        core = max((k for k, p in enumerate(parts) if p.tag == tag and sizes[k] and not p.comments), key=sizes.__getitem__, default=core)
    stays, k = {core}, core
    while k:
        k = parts[k].parent
        stays.add(k)
    # text outside named parts counts for the named part, or the core, that holds it
    inside, holder, free = [k == core for k in range(len(parts))], list(range(len(parts))), [p.size for p in parts]
    for k, p in enumerate(parts[1:], 1):
        inside[k] = inside[k] or inside[p.parent]
        if not p.named and k != core:
            holder[k] = holder[p.parent]
            free[holder[k]] += p.size
    around, kept = {core: free[core]}, free[core]
    for k in sorted((k for k, p in enumerate(parts) if p.named and inside[k] and k != core and not p.comments), key=lambda k: (-sizes[k], k)):
        outer = around.get(holder[parts[k].parent])
        if outer is not None and sizes[k] > outer and 2 * sizes[k] > kept:
            stays.add(k)
            around[k] = outer + free[k]
            kept += free[k]
    gone = [False] * len(parts)
    for k, p in enumerate(parts[1:], 1):
        gone[k] = gone[p.parent] or p.named and k not in stays
    return gone


def region_parts(parts: list[Part], gone: list[bool], lines: list[int], marked: list[int]) -> list[bool]:
    """Parts of the smallest section that holds all marked lines, without lists of links.

    Lines are counted per part. One long paragraph in an element of its own may be
    the only marked line, so the section also has several lines and most of the text
    outside links. An article is taken as a whole, and without what stands beside it
    if it has most of the section's text.
    """
    sizes, links, link_sizes = (with_inner(parts, [0 if out else getattr(p, c) for p, out in zip(parts, gone)]) for c in ("size", "links", "link_size"))
    lines, inner = with_inner(parts, lines), with_inner(parts, marked)
    plain = [a - b for a, b in zip(sizes, link_sizes)]
    region = max((k for k, n in enumerate(inner) if n == inner[0] and lines[k] > 1 and 2 * plain[k] > plain[0]), default=0)
    k = region
    while k:
        if parts[k].tag in ("article", "main"):
            region = k
        k = parts[k].parent
    within = [k == region for k in range(len(parts))]
    for k, p in enumerate(parts[1:], 1):
        within[k] = within[k] or within[p.parent]
    article = max((k for k, p in enumerate(parts) if within[k] and p.tag == "article"), key=plain.__getitem__, default=region)
    if 2 * plain[article] > plain[region]:
        region = article
    whole, chosen = [False] * len(parts), [False] * len(parts)
    for k, p in enumerate(parts):
        whole[k] = p.tag == "article" or whole[p.parent]
        menu = not inner[k] and not whole[k] and links[k] > 1 and 2 * link_sizes[k] > sizes[k]
        chosen[k] = k == region or chosen[p.parent] and not menu
    return chosen


def content_lines(ratios: np.ndarray, sigma: float, share: float) -> np.ndarray:
    """Lines whose text-to-tag ratio reaches ``share`` of the mean, smoothed and by itself.

    Smoothing alone would also lift a menu next to a long paragraph. The highest
    smoothed line always counts.
    """
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, len(reach) // 2, "edge"), kernel / kernel.sum(), "valid")
    chosen = np.minimum(smooth, ratios) >= share * smooth.mean()
    chosen[smooth.argmax()] = True
    return chosen


def main_text(html: str | None, sigma: float = 1.0, share: float = 1.0) -> str:
    """The article's blocks in page order, one per line; empty if there are none."""
    if not html:
        return ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"</?[a-zA-Z]|<!", html[cut : cut + 3]):
        html = html[:cut]  # a tag that the page's end breaks off
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    gone = discarded_parts(page.parts)
    lines, tags = [], 0
    for pieces, more in page.lines:
        tags += more
        pieces = [(part, data) for part, data in pieces if not gone[part]]
        text = " ".join("".join(data for _, data in pieces).split())
        if text:
            lines.append((text, tags, pieces[0][0]))
            tags = 0
    if not lines:
        return ""
    held, marked = [0] * len(page.parts), [0] * len(page.parts)
    for _, _, part in lines:
        held[part] += 1
    for k in np.flatnonzero(content_lines(np.array([len(text) / max(tags, 1) for text, tags, _ in lines]), sigma, share)):
        marked[lines[k][2]] += 1
    chosen = region_parts(page.parts, gone, held, marked)
    return "\n".join(text for text, _, part in lines if chosen[part])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text, as ``text_col``, in place of ``html_col``.

    Character references are decoded and white space inside a block becomes one
    space. Null and empty pages give an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("_html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [texts], names=[*kept, text_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept), f"`{text_col}` string"])
    return pages.select(*kept, F.col(html_col).alias("_html")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Url, main text and its length in code points for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
