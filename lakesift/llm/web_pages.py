"""Main text of web pages by a site style tree.

All pages of a host are merged into one tree whose nodes are styled elements (the path of tags
with their classes and roles). A node's importance is how much its text tells about the page it
is on, as a share of the entropy of the host's pages: a menu says the same everywhere, an article
never does. What nodes of low importance repeat over many pages is removed, together with
elements whose tag or class says that they are not part of the article, which also serves hosts
with few pages. Copies of a page count as one page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import broadcast_small, text_runs
from lakesift.session import stored

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that start a new block of text, those of them that close an open one of their kind,
# elements that hold nothing, and elements that are never part of an article.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
SIBLINGS = frozenset("p li dt dd tr td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("nav footer aside form head menu dialog button".split())
# Elements that may stand in a head; any other one, or text, ends it, as its end tag is optional.
HEAD_PARTS = frozenset("html head base link meta".split())
# Elements that hold the article; their classes tell about the page, not about a part beside it.
WHOLE = frozenset("html body main article".split())
# A class, id or role with one of these words names a part beside the article, as "main-menu" does,
# unless another word says that it tells about the page: "no-sidebar", "has-comments".
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comments cookie cookies disqus menu nav "
    "navbar navigation newsletter related sidebar".split())
PAGE_WORDS = frozenset("has layout no non not off on open page without with".split())
# A class, id or role names a part beside the article if it consists of these words, with or
# without neutral ones: "site-footer" does, "no-sidebar" and "entry-header" do not.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe toolbar widget alert modal signup login "
    "complementary contentinfo search".split())
NEUTRAL_WORDS = frozenset("site area bar box form global list links section slot".split())
# Nodes and texts seen on fewer different pages of a host are never removed for being repeated.
LEAST_PAGES = 10
# An article or main part counts as the page's main text unless the text outside is so many times longer.
LONGER_OUTSIDE = 3
# Importance, as a share of the host's most important node, below which a repeated text is removed.
LEAST_SHARE = 0.5


@dataclass
class OpenTag:
    """An element whose end has not come yet; ``cut`` is where the text of an inline one began.

    ``inside`` is 1 in an article or main part, and -1 in an article within a part beside it,
    which may be a comment.
    """

    name: str
    path: str
    apart: bool
    inside: int
    cut: int | None = None


def names_apart(name: str) -> bool:
    """Whether a whole class, id or role names a part beside the article."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    if not SIDE_WORDS.isdisjoint(words) and PAGE_WORDS.isdisjoint(words):
        return True
    return not APART_WORDS.isdisjoint(words) and words <= APART_WORDS | NEUTRAL_WORDS


def blocks_of(html: str) -> list[tuple[str, str]]:
    """Blocks of text of one page that may belong to the article, in order: (style node, text).

    Where a page marks its article or main part, only blocks inside it count, unless most of the text is
    elsewhere: then the marked part is a teaser. Articles within a part beside it count where the page
    has no other text. Style nodes are named by short hashes, so deep pages take no more room.
    """
    found: list[tuple[str, str, int]] = []
    open_tags = [OpenTag("", "", False, 0)]
    parts: list[str] = []
    opened: Counter[str] = Counter()

    def close_block() -> None:
        """End the text of the innermost block, without what inline parts beside it hold."""
        block = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].cut is None)
        if block + 1 < len(open_tags):
            del parts[open_tags[block + 1].cut:]
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        for inline in open_tags[block + 1:]:
            inline.cut = 0
        if text and not open_tags[block].apart:
            found.append((open_tags[block].path, text, open_tags[block].inside))

    def close_head() -> None:
        if open_tags[-1].name == "head":
            close_block()
            opened[open_tags.pop().name] -= 1

    at = 0
    for tag in TAG.finditer(html):
        name = (tag["name"] or "").lower()
        if html[at:tag.start()].strip():
            close_head()
        parts.append(html[at:tag.start()])
        at = tag.end()
        if name and not tag["end"] and name not in HEAD_PARTS:
            close_head()
        if name == "br":
            parts.append(" ")
        if tag["end"]:
            if not opened[name]:
                continue
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].name == name), 0)
            if depth and open_tags[depth].cut is None:
                close_block()
            elif depth and all(t.cut is not None for t in open_tags[depth:]):
                del parts[open_tags[depth].cut:]
            else:
                continue
            opened.subtract(t.name for t in open_tags[depth:])
            del open_tags[depth:]
            continue
        if not name or name in VOID and name != "hr":
            continue
        names = {n for m in ATTRIBUTE.finditer(tag["attributes"]) for n in (m[2] or m[3] or m[4] or "").lower().split()}
        style = sorted({w for n in names for w in re.split(r"[^a-z]+", n) if w})
        beside = name in APART or name not in WHOLE and any(map(names_apart, names))
        if name not in BLOCKS:
            if beside:
                open_tags.append(OpenTag(name, open_tags[-1].path, True, open_tags[-1].inside, len(parts)))
                opened[name] += 1
            continue
        close_block()
        if name == "hr":
            continue
        if name in SIBLINGS and open_tags[-1].name == name:
            opened[open_tags.pop().name] -= 1
        inside, apart = open_tags[-1].inside, open_tags[-1].apart
        if name == "main" or name == "article" and not apart:
            inside, apart = inside if name == "article" and inside else 1, False
        elif name == "article":
            inside, apart = -1, False
        apart = apart or beside or (name == "header" and not inside)
        path = blake2b(f"{open_tags[-1].path}/{'.'.join([name, *style])}".encode(), digest_size=8).hexdigest()
        open_tags.append(OpenTag(name, path, apart, inside))
        opened[name] += 1
    if html[at:].strip():
        close_head()
    parts.append(html[at:])
    close_block()
    lengths: Counter[int] = Counter()
    for _, text, inside in found:
        lengths[inside] += len(text)
    main = max(lengths, default=0)
    if lengths[0] > LONGER_OUTSIDE * lengths[main]:
        main = 0
    return [(path, text) for path, text, inside in found if inside == main]


def page_blocks(html: Column | str) -> Column:
    """The candidate blocks of a column of pages as an array of (node, text)."""

    @arrow_udf("array<struct<node:string,text:string>>")
    def parse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string())]))
        for column in columns:
            yield pa.array([blocks_of(h) for run in text_runs(column) for h in run], kind)

    return parse(html)


def block_hash(block: Column) -> Column:
    """Tells a text in one style node apart from all others."""
    return F.xxhash64(block["node"], block["text"])


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """Per host the hashes of blocks that its unimportant nodes repeat (columns host and repeated).

    ``pages`` has the columns host and blocks. Pages with equal blocks count once, and so does a
    node on a page, however many blocks it has there. Blocks are counted per host, node and text
    before they meet, so a host with very many pages is no burden to one task.
    """
    on_pages = (pages.select("host", "blocks", F.xxhash64("blocks").alias("page"))
                .select("host", "page", F.explode("blocks").alias("b"))
                .groupBy("host", "page", F.xxhash64("b.node").alias("node"))
                .agg(F.collect_set(block_hash(F.col("b"))).alias("found"))
                .select("host", "node", "found", (1 / F.size("found")).alias("part")))
    blocks = stored(on_pages.select("host", "node", "part", F.explode("found").alias("block"))
                    .groupBy("host", "node", "block").agg(F.count("*").alias("n"), F.sum("part").alias("part")),
                    "page-counts")
    # The parts of a node add up to one on every page.
    nodes = blocks.groupBy("host", "node").agg(
        F.round(F.sum("part")).alias("seen"), F.sum(F.col("part") * F.log("n")).alias("shared"))
    importance = nodes.where(F.col("seen") >= LEAST_PAGES).withColumn(
        "importance", F.round(1 - F.col("shared") / (F.col("seen") * F.log("seen")), 6))
    most = importance.groupBy("host").agg((LEAST_SHARE * F.max("importance")).alias("least"))
    low = importance.join(most, "host").where("importance < least").select("host", "node", "seen", "least")
    return (blocks.where(F.col("n") >= LEAST_PAGES).join(low, ["host", "node"])
            .where(1 - F.log("n") / F.log("seen") < F.col("least"))
            .groupBy("host").agg(F.collect_list("block").alias("repeated")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Main text of every page: its blocks in page order, joined by line breaks.

    Returns the page's id and url, ``text`` (empty if the page has none) and ``n_chars``. NULL
    html counts as empty, and pages without a url form a site of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    parsed = stored(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("address"), host.alias("host"),
                                 page_blocks(html_col).alias("blocks")), "page-blocks")
    repeated = broadcast_small(stored(repeated_blocks(parsed), "repeated-blocks"))
    kept = F.filter("blocks", lambda b: ~F.array_contains("repeated", block_hash(b)))
    joined = parsed.join(repeated, "host", "left").withColumn(
        "repeated", F.coalesce("repeated", F.array().cast("array<bigint>")))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return joined.select(F.col("id").alias(id_col), F.col("address").alias(url_col), text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
