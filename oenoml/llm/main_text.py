"""Main text of web pages with a site style tree.

All pages of a host are merged into one tree of their elements, where an element
is known by its tags and classes from the root.  Each branch has two entropies:
of its presentation, the make-up of child elements, and of its content.  Menus,
adverts and footers look and read the same on every page, so they score low in
both; articles may share a layout, but not their words.  A branch of low
importance is cut from every page of its host, at any depth and within articles
too, and one that too few pages have stays.  Elements that name their purpose need
no statistics: navigation, forms, comments and the like go.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.tables import Scratch, measured
from oenoml.llm.words import blocks
from oenoml.sources.tables import read_table

# Of the entropy that as many different pages would have, what a branch needs in
# either kind, and the pages of a host that make a branch known.
LEAST_PRESENTATION = 0.3
LEAST_CONTENT = 0.5
LEAST_PAGES = 8

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
                   r"|<(script|style|noscript|template|svg|iframe|title|textarea|select|button|object|video|audio|canvas)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCK = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
            "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
            "thead tr ul".split())
# Elements that end at the next one of their kind, if not before.
OPEN_ENDED = {"p", "li", "dt", "dd", "td", "th", "tr", "hr"}
NOISE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
# Elements that hold the page whatever they are called.
WHOLE_PAGE = {"html", "body", "main"}
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|"
    r"disqus|cookies?|consent|notice|alert|newsletter|subscribe|social|share|sharing|related|recommended|widget|popup|modal|login|"
    r"signup|search|contentinfo|complementary|navigation)(?:$|[\s_-])", re.I)
# Names that say what an element has or allows, not what it is: has-sidebar, comments-open.
STATE_NAMES = re.compile(r"^(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled)$", re.I)


def named_noise(names: str) -> bool:
    """Whether any of an element's names is one of menus, adverts and the like."""
    return bool(NOISE_NAMES.search(names)) and any(NOISE_NAMES.search(n) and not STATE_NAMES.search(n) for n in names.split())


@dataclass(eq=False, slots=True)
class Element:
    """A block element, its branch and what that says of itself: "article",
    "noise", "named" (noise by its name only) or ""."""

    tag: str
    path: str
    says: str
    parent: Element | None
    in_article: bool = False
    has_article: bool = False


def read_blocks(page: str) -> list[tuple[str, str, str]]:
    """Blocks of text in page order: the text, the branch it is in and what that
    branch says of itself ("article", "noise" or "").

    Text runs on through inline elements and ends at block elements.  A name can't
    make noise of what holds the article; an article within another is a comment
    on it and changes nothing.
    """
    stack = [Element("", "", "", None)]
    elements: list[Element] = []
    held: list[str] = []
    found: list[tuple[str, Element]] = []
    at = 0

    def flush():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((text, stack[-1]))

    for token in TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag not in BLOCK:
            if tag == "br":
                held.append(" ")
            continue
        flush()
        if token[2]:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while stack[-1].tag in OPEN_ENDED and (tag == stack[-1].tag or stack[-1].tag in ("p", "hr")):
            stack.pop()
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])) if token[4] else ""
        around, says = stack[-1], ""
        path = around.path
        if tag in NOISE_TAGS or tag == "header" and not around.in_article:
            says = "noise"
        elif names and tag not in WHOLE_PAGE and named_noise(names):
            says = "named"
        elif tag in ("article", "main"):
            says = "article"
            while around and not around.has_article and not stack[-1].in_article:
                around.has_article, around = True, around.parent
        if tag not in ("html", "body") and len(stack) < 40:
            path = f"{path}>{tag}" + ("." + re.sub(r"\d+", "0", names.lower()) if names else "")
        stack.append(Element(tag, path, says, stack[-1], stack[-1].in_article or says == "article"))
        elements.append(stack[-1])
    held.append(page[at:])
    flush()
    for element in elements:
        if element.parent.says == "noise" or element.says == "named" and not element.has_article:
            element.says = "noise"
        elif element.says != "noise":
            element.says = "article" if element.in_article else ""
    return [(text, element.path, element.says) for text, element in found]


@lru_cache(1 << 16)
def _branches(path: str) -> tuple[int, ...]:
    """Hashes of all branches that a block is in: the elements around its own, and
    the text that its own holds directly."""
    parts = path.split(">")
    return *(hash_text(">".join(parts[:n])) for n in range(2, len(parts))), hash_text(path + ">")


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every host, at any depth: (host, branch,
    pages, presentation, content), the entropies as shares of the greatest
    possible.  Pages of a host with the same text count once."""

    def read(batches):
        for batch in blocks(batches, "html"):
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found: dict[int, list[list[str]]] = {}
                kept = [(text, path) for text, path, purpose in read_blocks(page) if purpose != "noise"]
                same = hash_text("\n".join(text for text, _ in kept))
                for text, path in kept:
                    for branch in _branches(path):
                        looks, says = found.setdefault(branch, [[], []])
                        looks.append(path), says.append(text)
                for branch, sides in found.items():
                    rows.append((host, same, branch, *(hash_text("\n".join(parts)) for parts in sides)))
            columns = zip(*rows) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 4))],
                                             names=["host", "page", "branch", "looks", "says"])

    found = pages.where("html is not null").select("host", "html").mapInArrow(read, "host string, page long, branch long, looks long, says long")
    counted = (found.groupBy("host", "page", "branch").agg(F.min("looks").alias("looks"), F.min("says").alias("says"))
               .select("host", "branch", F.posexplode(F.array("looks", "says")).alias("side", "value"))
               .groupBy("host", "branch", "side", "value").agg(F.count("*").alias("n")))
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    share = counted.groupBy("host", "branch", "side").agg(
        F.sum("n").alias("pages"), F.when(F.sum("n") > 1, entropy / F.log2(F.sum("n"))).otherwise(1.0).alias("share"))
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("share")))
    return share.groupBy("host", "branch").agg(F.max("pages").alias("pages"), of(0).alias("presentation"), of(1).alias("content"))


def hash_text(text: str) -> int:
    """A 63-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def main_text(page: str, unimportant: set[int]) -> str:
    """All text of a page but noise and the branches known to be unimportant."""
    return "\n".join(text for text, path, purpose in read_blocks(page)
                     if purpose != "noise" and unimportant.isdisjoint(_branches(path)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null page is an empty one, and has the empty text.  Pages without a host in
    their url form one site.  Repeated rows each get their row.
    """
    scratch = Scratch(pages.sparkSession, "main_text")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    unimportant = (F.col("pages") >= LEAST_PAGES) & (F.col("presentation") < LEAST_PRESENTATION) & (F.col("content") < LEAST_CONTENT)
    tree = scratch.store(style_tree(pages).where(unimportant).groupBy("host").agg(F.collect_set("branch").alias("unimportant")))
    types = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))

    def read(batches):
        for batch in blocks(batches, "html"):
            texts = [main_text(page or "", set(branches or ())) for page, branches in zip(batch.column("html").to_pylist(), batch.column("unimportant").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.join(measured(tree), "host", "left").select("page_id", "url", "html", "unimportant").mapInArrow(read, f"{types}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract(read_table(spark, data_dir, "pages"))
