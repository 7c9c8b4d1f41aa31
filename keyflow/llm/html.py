"""Main text of web pages: the pages of a host agree on where their articles are.

Each page scores its containers by the text they hold. The path of the best
one, as tags and classes without numbers, is a vote for its host. Every page is
then read again at the path that won, which also settles pages too short or
too odd to judge alone.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a comment, a tag with its attributes, or any other markup (declarations, broken tags)
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr td th".split())
RAW = set("script style textarea title xmp noembed noframes iframe".split())  # no tags inside
DROPPED = RAW | set("head nav footer aside menu button select dialog noscript template svg math canvas object "
                    "audio video".split())
# words of class, id and role values that mark what is not part of an article
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notices|alert|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|sidebar|side|widget|menu|nav\w*|breadcrumbs?|footer|comments?|disqus|replies|"
    r"respond|share|sharing|social|related|recommended|pagination|pager|search|skip|toolbar|masthead)(?=$|[\s_-])", re.I)
# readers' remarks are never the article, however long they are
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
PARTS = 64  # of the pages of each host


@dataclass
class Page:
    """Text blocks of a page, each with its container, and the containers as a tree."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    labels: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[str, int, int]] = field(default_factory=list)  # text, container, characters in links

    def path(self, node: int) -> str:
        parts = []
        while node > 0:
            parts.append(self.labels[node])
            node = self.parents[node]
        return ">".join(reversed(parts))

    def inside(self, path: str) -> list[bool]:
        """For every container whether it is at ``path`` or below."""
        wanted = path.split(">") if path else []
        fits = [0]  # how much of the path leads to the container, or -1
        inside = [not wanted]
        for label, parent in zip(self.labels[1:], self.parents[1:]):
            at = fits[parent]
            fits.append(at + 1 if 0 <= at < len(wanted) and wanted[at] == label else -1)
            inside.append(inside[parent] or fits[-1] == len(wanted))
        return inside

    def best(self) -> tuple[int, float]:
        """The container that holds most text outside of links; half counts for each level above."""
        scores: dict[int, float] = {}
        for text, node, linked in self.blocks:
            worth = max(0, len(text) - 2 * linked)
            while node > 0 and worth >= 1:
                scores[node] = scores.get(node, 0) + worth
                node, worth = self.parents[node], worth / 2
        if not scores:
            return 0, 0.0
        node = best = max(scores, key=lambda n: (scores[n], -n))
        while node > 0:  # a section of an article stands for all of it
            if self.tags[node] in ARTICLE:
                best = node
            node = self.parents[node]
        return best, scores[best]

    def text(self, path: str | None) -> str:
        """The blocks below the containers at ``path``, or below the best one if those hold none."""
        for wanted in (path, self.path(self.best()[0])):
            inside = self.inside(wanted) if wanted is not None else [False] * len(self.tags)
            found = [text for text, node, _ in self.blocks if inside[node]]
            if found:
                return "\n".join(found)
        return ""


def parse(source: str) -> Page:
    """Read a page, leaving out elements that do not belong to an article.

    Forms and elements named like boilerplate are left out, unless they turn out
    to be wrappers: those that hold at least half of the page's text in articles
    or, on a page without these, of all its text outside of links.
    """
    wrappers: set[int] = set()
    while True:
        page, left_out, kept = read_page(source, wrappers)
        kind = int(kept[1] + sum(held[1] for held in left_out.values()) > 0)  # 1: only text in articles counts
        total = kept[kind] + sum(held[kind] for held in left_out.values())
        found = {at for at, held in left_out.items() if held[kind] and 2 * held[kind] >= total}
        if not found:
            return page
        wrappers |= found


def read_page(source: str, wrappers: set[int]) -> tuple[Page, dict[int, list[int]], list[int]]:
    """A page without its boilerplate, except for elements that begin at ``wrappers``.

    Also returns the characters outside of links, in total and in articles, of
    each element left out that may be a wrapper, by where it begins, and of the rest.
    """
    page = Page()
    left_out: dict[int, list[int]] = {}
    kept = [0, 0]
    # tag, container, dropped, characters of the possible wrapper around (None: of no interest), in an article
    stack: list[tuple[str, int, bool, list[int] | None, bool]] = [("", 0, False, kept, False)]
    words: list[str] = []
    linked = link_depth = paragraphs = at = 0

    def close_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            page.blocks.append((text, stack[-1][1], min(linked, len(text))))
        words.clear()
        linked = 0

    def pop_to(tag: str, stop: frozenset = frozenset()):
        nonlocal link_depth, paragraphs
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                if tag not in INLINE or any(s[0] not in INLINE for s in stack[i:]):
                    close_block()
                link_depth -= sum(s[0] == "a" for s in stack[i:])
                paragraphs -= sum(s[0] == "p" for s in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in stop:
                return

    while at < len(source):
        found = MARKUP.search(source, at)
        end = found.start() if found else len(source)
        if end > at:
            _, _, dropped, held, in_article = stack[-1]
            if not dropped:
                words.append(source[at:end])
                linked += (end - at) * (link_depth > 0)
            if held is not None and not link_depth:
                size = len(source[at:end].strip())
                held[0] += size
                held[1] += size * in_article
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            pop_to(tag)
            continue
        if tag in ("p", "li", "tr", "dt", "dd", "option"):
            pop_to(tag, frozenset(("ul", "ol", "table", "dl", "div", "article", "section", "blockquote")))
        if tag not in INLINE:
            if paragraphs:
                pop_to("p", frozenset(("table", "div", "article", "section")))
            close_block()
        elif tag in ("br", "td", "th", "img"):
            words.append(" ")
        if tag in VOID or found[3].endswith("/") and tag in ("svg", "path"):
            continue
        if tag in RAW:  # ends at its own closing tag only
            end = re.compile(f"</{tag}\\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        _, node, dropped, held, in_article = stack[-1]
        named = {k.lower(): v.strip("\"'") for k, v in NAMED.findall(found[3])} if "=" in found[3] else {}
        inner = tag in ("body", "html") or tag in ARTICLE
        if tag in DROPPED or tag == "header" and not in_article or not inner and any(map(REMARKS.search, named.values())):
            dropped, held = True, None
        elif not dropped and found.start() not in wrappers and (
                tag == "form" or not inner and any(map(BOILERPLATE.search, named.values()))):
            dropped, held = True, left_out.setdefault(found.start(), [0, 0])
        in_article |= tag in ARTICLE
        if tag not in INLINE and tag not in ("p", "li", "tr") and not dropped:
            page.parents.append(node)
            page.tags.append(tag)
            page.labels.append(".".join([tag, *sorted(re.sub(r"[\d>]+", "", named.get("class", "")).split())]))
            node = len(page.tags) - 1
        link_depth += tag == "a"
        paragraphs += tag == "p"
        stack.append((tag, node, dropped, held, in_article))
    close_block()
    return page, left_out, kept


def host_of(url: Column) -> Column:
    """The host name of a URL, or an empty string."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, with ``n_chars``, its code points.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.
    White space in a block is one space and blocks are lines. A null or empty
    page has an empty text. Pages without a host name vote together.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def vote(batches):
        for rows in batches:
            found = []
            for host, source in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                page = parse(source or "")
                best, score = page.best()
                if best:
                    found.append((host, page.path(best), score))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.float64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    won = (votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.max("score").alias("score"))
           .groupBy("host").agg(F.max_by("path", F.struct("n", "score", "path")).alias("path")))

    def read(batches):
        for rows in batches:
            texts = [parse(source or "").text(path) for source, path in zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    # a host may have a large share of all pages: they are joined in parts
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS))
    won = won.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (pages.withColumn("part", part).join(won, ["host", "part"], "left").select("page_id", "url", "html", "path")
            .mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long"))
