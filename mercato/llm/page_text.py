"""The main text of web pages, from containers that the pages of a host agree on.

Each page scores its containers by the running text that they hold and votes for the path
of the best one, written as tags and classes without numbers (``div.post-#``). Spark counts
the votes per host. Every page is then read again: its text comes from the container at
its host's winning path, or from its own best one where that path is missing. A page whose
own layout misleads (a long notice, a short article) is thus put right by its neighbours.
As an article may lie in several containers, the page then adds what stands around that one
and belongs to it: the rest of its article element, or running text beside it.

Votes are added up before they are shuffled, and the pages of a host are dealt over several
parts for the second reading, so a host may hold any share of the pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, replace
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is no text of the page.
RAW = "script|style|noscript|template|textarea|svg|iframe|object|title"
DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that an opening tag of the same group ends.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|notification|alert|popup|modal|"
    r"menu|nav\w*|breadcrumbs?|sidebar|widget|footer|header|masthead|comments?|disqus|replies|respond|shar(?:e|ing)|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|pagination|pager)(?:[\s_-]|$)", re.I)
# Names that say what a layout has, not what the element is (has-sidebar, no-left-sidebar, content-sidebar-wrap), and
# sections of scientific articles.
LAYOUT = re.compile(
    r"(?:^|(?<=[\s_-]))(?:(?:has|no|with|without)[_-]+(?:(?:left|right|both|top|sticky|fixed|main|primary)[_-]+)?[a-z]+|"
    r"content[_-]+[a-z]+[_-]+wrap(?:per)?|related[_-]+(?:works?|research|literature|studies))(?=[\s_-]|$)", re.I)
# Names that paragraphs of an article have where it points something out.
CALLOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:notices?|alert)(?=[\s_-]|$)", re.I)
# Names of noise with running text of its own, which may be longer than the article.
TALK = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|notification|alert|popup|modal|comments?|disqus|"
    r"replies|respond|related|recommended|newsletter|subscribe|signup|login)(?:[\s_-]|$)", re.I)
ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|alert|dialog)", re.I)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@lru_cache(20_000)
def _element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """The step of an element in a path, whether it looks like noise, whether such noise has running text of its own,
    and whether it is none inside an article: its header, and paragraphs that point something out."""
    names = ["".join(m) for m in NAMED.findall(attributes)] if attributes else []
    step = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for n in names for c in n.split()})])
    whole = tag in ("html", "body", "article", "main")
    names = [LAYOUT.sub("", n) for n in names]
    noise = tag in DROPPED or not whole and (any(map(NOISE.search, names)) or bool(ROLES.search(attributes)))
    talk = tag in DROPPED - {"form"} or any(map(TALK.search, names)) or bool(ROLES.search(attributes))
    own = tag == "header" or tag in PARAGRAPHS | HEADINGS
    own = own and not any(NOISE.search(CALLOUT.sub("", n)) for n in names) and not ROLES.search(attributes)
    return step, noise, talk, own


@dataclass
class Region:
    """An element that looks like noise (or the page), and what it holds outside such elements further in."""

    parent: int
    talk: bool
    in_article: bool
    text: float = 0
    mains: int = 0
    articles: int = 0
    titles: int = 0


def wrappers(regions: list[Region]) -> set[int]:
    """The regions that are no noise, as the page's article lies in them; the first region is the page."""
    total = [replace(r) for r in regions]
    for r in reversed(total[1:]):
        for name in ("text", "mains", "articles", "titles"):
            setattr(total[r.parent], name, getattr(total[r.parent], name) + getattr(r, name))
    kept = {0}
    text, marked = regions[0].text, regions[0].mains + regions[0].articles
    for i, (own, held) in enumerate(zip(regions, total)):
        if not i or own.parent not in kept:
            continue
        most = 2 * held.text > total[0].text
        article = not marked and (held.mains or held.articles and (most or held.articles == 1 and not own.talk))
        beside = marked and not own.in_article
        if article or most and not own.talk and not beside and (held.titles or 10 * text < held.text):
            kept.add(i)
            text, marked = text + own.text, marked + own.mains + own.articles
    return kept - {0}


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str, str, int]]:
    """The blocks of a page in order: path of the enclosing elements, innermost tag, text, characters in links."""
    tokens = TOKEN.findall(html)
    blocks, regions = _read(tokens, frozenset())
    kept = wrappers(regions)
    return _read(tokens, kept)[0] if kept else blocks


def _read(tokens: list[tuple[str, ...]], kept: Set[int]) -> tuple[list[tuple[tuple[str, ...], str, str, int]], list[Region]]:
    """The blocks outside noise, and all regions that look like it; those with a number in ``kept`` are read."""
    blocks: list[tuple[tuple[str, ...], str, str, int]] = []
    tags: list[str] = []
    steps: list[str] = []
    noisy = 0  # depth at which dropped content began, counted from 1
    held: list[str] = []
    linked = links = 0
    regions = [Region(-1, False, False)]
    inside = [(0, 0)]  # depth and number of the regions that are open

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            outer = [i for i, t in enumerate(tags) if t not in INLINE]
            blocks.append((tuple(steps[i] for i in outer), tags[outer[-1]] if outer else "", text, linked))
        held.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal noisy, links
        links -= tags[depth:].count("a")
        del tags[depth:], steps[depth:]
        if noisy > depth:
            noisy = 0
        while inside[-1][0] > depth:
            inside.pop()

    for raw, slash, tag, attributes, text in tokens:
        if text:
            if not links:
                block = next((t for t in reversed(tags) if t not in INLINE), "")
                regions[inside[-1][1]].text += len(text.strip()) * (1 if block in PARAGRAPHS else 0.3)
            if not noisy:
                held.append(text)
                linked += len(text) if links else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            if not noisy:
                held.append(" ")
                if tag == "hr":
                    flush()
            continue
        if tag not in INLINE and not noisy:
            flush()
        if slash:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        ended = CLOSED_BY_NEXT.get(tag, {"p"} if tag not in INLINE else set())
        for depth in range(len(tags) - 1, -1, -1):
            if tags[depth] in ended:
                close(depth)
                break
            if tags[depth] not in INLINE:
                break
        step, noise, talk, own = _element(tag, attributes)
        noise = noise and not (own and ("article" in tags or tag != "header" and "main" in tags))
        tags.append(tag)
        steps.append(step)
        links += tag == "a"
        if noise:
            regions.append(Region(inside[-1][1], talk, "article" in tags or "main" in tags))
            inside.append((len(tags), len(regions) - 1))
            if not noisy and len(regions) - 1 not in kept:
                noisy = len(tags)
        elif tag in ("main", "article", "h1"):
            region = regions[inside[-1][1]]
            region.mains += tag == "main"
            region.articles += tag == "article" and not talk
            region.titles += tag == "h1"
    flush()
    return blocks, regions


def best_container(blocks: list[tuple[tuple[str, ...], str, str, int]]) -> tuple[str, ...] | None:
    """Path of the container with the most running text: all of its own paragraphs, half of those one level down."""
    scores: dict[tuple[str, ...], float] = {}
    for path, tag, text, linked in blocks:
        worth = (len(text) - 2 * linked) * (1 if tag in PARAGRAPHS else 0.3)
        share = 1.0
        for depth in range(len(path), 0, -1):
            if path[depth - 1].split(".")[0] in CONTAINERS:
                scores[path[:depth]] = scores.get(path[:depth], 0) + worth * share
                share /= 2
                if share < 0.5:
                    break
    return max(scores, key=lambda p: (scores[p], p), default=None)


def whole_article(blocks: list[tuple[tuple[str, ...], str, str, int]], path: tuple[str, ...]) -> tuple[str, ...]:
    """The article element around a container, or else its farthest parent that adds running text and few links.

    The ``div`` elements right below the body are parts of the page, not of its article, and add nothing.
    """
    for depth, step in enumerate(path, 1):
        if step.split(".")[0] == "article":
            return path[:depth]
    beside: dict[int, list[int]] = {}  # by the depth of the parent: characters, and those of running text
    for steps, tag, text, linked in blocks:
        depth = next((i for i, (a, b) in enumerate(zip(steps, path)) if a != b), min(len(steps), len(path)))
        if 0 < depth < len(path):
            counts = beside.setdefault(depth, [0, 0])
            counts[0] += len(text)
            part_of_page = path[depth - 1].split(".")[0] == "body" and len(steps) > depth and steps[depth].split(".")[0] == "div"
            if len(steps) == depth or tag in PARAGRAPHS | HEADINGS and not part_of_page:
                counts[1] += len(text) - linked
    widest = len(path)
    for depth in sorted(beside, reverse=True):
        if 2 * beside[depth][1] <= beside[depth][0]:
            break
        widest = depth
    return path[:widest]


def main_text(html: str, agreed: str | None) -> str:
    """The blocks of the article around the agreed path, or else around the page's best container, one per line."""
    blocks = read_blocks(html)
    path = tuple(agreed.split(">")) if agreed else None
    if path is None or all(b[0][:len(path)] != path for b in blocks):
        path = best_container(blocks) or ()
    path = whole_article(blocks, path)
    inside = [i for i, (steps, *_) in enumerate(blocks) if steps[:len(path)] == path]
    if inside and all(blocks[i][1] != "h1" for i in inside):
        # The title may stand before the article, in an element around it.
        titles = [i for i in range(inside[0]) if blocks[i][1] == "h1" and blocks[i][0][:-1] == path[:len(blocks[i][0]) - 1]]
        inside = titles[-1:] + inside
    return "\n".join(blocks[i][2] for i in inside)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def agreed_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """For each host the container path with the most votes (ties: the first in order)."""
    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            best = (best_container(read_blocks(t)) for t in texts)
            yield pd.Series([p and ">".join(p) for p in best], dtype=object)

    votes = pages.select(host(F.col(url)).alias("host"), vote(F.coalesce(F.col(html), F.lit(""))).alias("path"))
    counts = votes.filter("host <> '' and path is not null").groupBy("host", "path").count()
    return counts.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias("path"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id",
                 parts_per_host: int = 64) -> DataFrame:
    """Per page: its main text and how many characters that has.

    A null or empty page has an empty text. A page without a host, or whose host never
    agreed, uses its own best container. Repeated rows vote and are answered one by one;
    other columns are ignored.
    """
    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([main_text(t, p) for t, p in zip(texts, paths)], dtype=object)

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"),
                        F.coalesce(host(F.col(url)), F.lit("")).alias("host"),
                        F.pmod(F.xxhash64(key, url, html), F.lit(parts_per_host)).alias("part"))
    paths = agreed_paths(pages, url, html).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts_per_host - 1)).cast("array<bigint>")))
    found = rows.join(paths, ["host", "part"], "left").select("key", "url", read("html", "path").alias("text"))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
