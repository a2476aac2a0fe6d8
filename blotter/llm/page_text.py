"""Main text of web pages, found with a style tree for each site.

The pages of a host are merged into one style tree: a node is a place in the
markup (its enclosing elements with their classes), and holds how often it
occurs, how its layout varies and how its content varies over the site's
different stories. A node whose content and layout hardly vary has low entropy and
so low importance: it is a notice or frame repeated from page to page, and its own
text is removed from every page of the host, except where it is most of the page.
A branch goes only if everything in it is unimportant. This holds inside a
declared article too. Of the rest, what the markup itself declares to be a menu,
header, footer, sidebar, advert, form or comment section is removed as well,
because such parts often vary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # different stories of a host beside which a node must occur to be judged
MOST_OF_A_PAGE = 2 / 3  # share of a page's text that makes up its story

# A tag ends at the first ">" outside a quoted value, and a quote opens a value only after "=".
# One that never closes is part of a plain value, so the text after its tag isn't lost.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+|=)*+)>?""", re.DOTALL | re.ASCII | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""", re.ASCII)
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE | re.ASCII) for tag in "script style textarea title noscript iframe".split()}
INLINE = set("""a abbr acronym area b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark nobr picture q rp rt ruby s samp
small source span strike strong sub sup time track tt u var wbr""".split())
VOID = set("base br col hr link meta param".split())
ARTICLE = {"article", "main"}
APART = set("nav header footer aside form button select dialog menu head object canvas fieldset svg template".split())
APART_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notification popup promo promoted related respond search
share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Words that only say where or in what a part stands: "site-footer" is a footer, "post-header" and "share-price" are neither.
PLACE_WORDS = set("area bar block bottom box buttons container global inner left links list main right section site slot top wrap wrapper".split())

WHOSE_COMMENTS = set("article page post reader story user".split())


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def _names_apart(names: str) -> bool:
    """Whether one of an element's classes, ids or roles as a whole names a part beside the main text."""
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        known = APART_NAMES | PLACE_WORDS | (WHOSE_COMMENTS if "comments" in words else set())
        if words & APART_NAMES and words <= known:
            return True
    return False


def page_blocks(html: str | None) -> list[tuple[int, str, bool]]:
    """``(node, text, apart)`` for each block of text, in page order.

    A node is a hash of its element's tag and classes and of the node around it.

    ``apart`` is true in declared menus, adverts, comments and the like, and in
    articles inside them; only a form may hold the page's main text, as some
    sites wrap the whole page in one. Scripts and styles are left out. Broken
    markup is read as browsers do: an end tag closes what is open inside, one
    without a start is passed over. The time grows in line with the page.
    """
    html = html or ""
    open_: list[tuple[str, int, str, bool]] = [("", 0, "", False)]  # tag, node, what sets it apart, in an article
    counts: Counter[str] = Counter()  # open elements by tag
    blocks: list[tuple[int, str, bool]] = []
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append((open_[-1][1], text, bool(open_[-1][2])))

    def leave(tag: str) -> None:
        while counts[tag]:
            left = open_.pop()[0]
            counts[left] -= 1
            if left == tag:
                break

    at = 0
    while True:
        m = MARKUP.search(html, at)
        if (m.start() if m else len(html)) > at:
            pieces.append(html[at:m.start() if m else len(html)])
        if m is None:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        close_block()
        if tag in VOID:
            continue
        if m[1]:
            leave(tag)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "svg" and m[3].endswith("/"):
            continue
        if open_[-1][0] == "head" or tag in ("p", "li", "tr", "td", "option") and open_[-1][0] == tag:
            leave(open_[-1][0])
        _, node, apart, inside = open_[-1]
        named = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(m[3]))} if m[3] else {}
        if tag in ARTICLE:
            apart, inside = "" if apart == "form" else apart, True
        elif not apart and tag not in ("body", "html"):
            if tag in APART and not (tag == "header" and inside):
                apart = tag
            elif _names_apart(" ".join(named.get(name, "") for name in ("class", "id", "role"))):
                apart = "name"
        elif apart == "form" and tag in APART - {"form", "fieldset"}:
            apart = tag
        open_.append((tag, _digest(f"{node}/{tag}.{named.get('class', '').lower()}"), apart, inside))
        counts[tag] += 1
    close_block()
    return blocks


def story_nodes(blocks: list[tuple[int, str, bool]]) -> list[int]:
    """The fewest nodes that together hold most of a page's text outside declared parts, the largest first."""
    sizes: Counter[int] = Counter()
    for node, text, apart in blocks:
        if not apart:
            sizes[node] += len(text)
    found, rest = [], sizes.total() * MOST_OF_A_PAGE
    for node, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        if rest <= 0:
            break
        found.append(node)
        rest -= size
    return found


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def _entropy(column: str) -> Column:
    """Entropy of shares, from 0 (always the same) to 1 (never the same twice)."""
    share = F.col(column) / F.col("total")
    return F.coalesce(-F.sum(share * F.log(share)) / F.nullif(F.log(F.first("total")), F.lit(0.0)), F.lit(1.0))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``host, nodes``: the low-importance nodes of each host's style tree, over its different stories."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, read = [], set()
            for host, html in zip(pdf["host"], pdf["html"]):
                page = _digest(html or "")
                if (host, page) in read:
                    continue
                read.add((host, page))
                blocks = page_blocks(html)
                by_node: dict[int, list[str]] = {}
                for node, text, _ in blocks:
                    by_node.setdefault(node, []).append(text)
                contents = {node: _digest("\n".join(texts)) for node, texts in by_node.items()}
                story = _digest(" ".join(str(contents[node]) for node in story_nodes(blocks)))
                rows += [(host, story, node, contents[node], len(texts)) for node, texts in by_node.items()]
            yield pd.DataFrame(rows, columns=["host", "story", "node", "content", "layout"], dtype=object)

    # Pages with the same story count once, whatever stands around it: of each node one content is taken.
    nodes = (pages.mapInPandas(describe, "host string, story long, node long, content long, layout int")
             .groupBy("host", "story", "node").agg(F.min(F.struct("content", "layout")).alias("one"))
             .select("host", "node", "one.content", "one.layout"))
    seen = materialize(nodes.groupBy("host", "node", "content", "layout").agg(F.count(F.lit(1)).alias("pages")), "style-tree")
    totals = seen.groupBy("host", "node").agg(F.sum("pages").alias("total")).where(F.col("total") >= LEAST_PAGES)

    def varies(by: str) -> DataFrame:
        counts = seen.groupBy("host", "node", by).agg(F.sum("pages").alias("own"))
        return counts.join(totals, ["host", "node"]).groupBy("host", "node").agg(_entropy("own").alias(by))

    importance = 1 - (1 - F.col("content")) * (1 - F.col("layout"))
    return (varies("content").join(varies("layout"), ["host", "node"]).where(importance < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.collect_list("node").alias("nodes")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    White space within a block becomes one space, blocks are joined by one
    space. A null or empty page has an empty text; a repeated row is a page of its own.
    """
    # ids travel as text: next to a null, pandas would round large numbers
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"))
    # Written, so that Spark knows how small it is and doesn't shuffle the pages by host to join it.
    removed = materialize(unimportant_nodes(rows.select("host", "html")), "unimportant")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = []
            for html, nodes in zip(pdf["html"], pdf["nodes"]):
                blocks = page_blocks(html)
                low = set() if nodes is None else set(nodes)
                if low and len(story := story_nodes(blocks)) == 1:
                    low -= set(story)
                texts.append(" ".join(text for node, text, apart in blocks if not apart and node not in low))
            yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": pd.Series(texts, dtype=object), "n_chars": [len(t) for t in texts]})

    return (rows.join(removed, "host", "left").select("page_id", "url", "html", "nodes")
            .mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
