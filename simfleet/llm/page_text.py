"""Main text of web pages by a style tree for each site.

The pages of one host are laid over one another: elements with the same path of
tags, classes and ids are one node of the site's tree. A node that shows the
same texts on page after page says little, and neither does a container whose
children never vary. Branches of low importance are removed from each page, and
so are elements that name themselves as something other than the article.
Headings, bylines and paragraphs of an article stay, however often they recur.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from simfleet.llm.shared import read_table, staged

#: Elements without text of the article, their contents included; those of the first kind hold no tags.
RAW = "script|style|iframe|textarea"
UNREAD = {"head", "title", "noscript", "template", "svg", "math", "object", "select", "canvas", "audio", "video"}
#: What can stand in a head; anything else ends it, with or without an end tag.
HEAD_TAGS = {"base", "link", "meta", "title", "noscript", "template"}
#: Elements that end an open drawing or formula, as they can't stand in one.
NOT_DRAWN = set("blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr img li ol p pre table ul".split())
#: Elements, roles and names of things that aren't the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "fieldset", "header"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu", "menubar", "toolbar"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|footer|gdpr|header|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|notices|pager|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|topbar|widget)(?=$|[\s_-])", re.I)
#: Names that tell a state of the page, not what an element is: has-sidebar, no-footer, comments-open.
STATE_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)-\S+|\S+-(?:open|closed))(?!\S)", re.I)
#: Elements that hold the article where a page has them.
ARTICLE_TAGS = {"article", "main"}
#: Elements and names of an article's own text.
PROSE_TAGS = set("address article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 header hgroup li p pre summary td th".split())
PROSE_NAMES = re.compile(r"(?:^|[\s_-])(?:authors?|byline|dateline|headline|(?:sub)?title|(?:sub)?heading)(?=$|[\s_.-])", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr input link meta param source track".split())
#: Elements that end an open one of their own kind; a new block ends an open paragraph.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

#: A branch that varies less than so many texts, each as often, is removed, if so many pages of the host have it.
LEAST_TEXTS, LEAST_PAGES = 2, 4

BLOCKS = "blocks ARRAY<STRUCT<node: BIGINT, parent: BIGINT, text: STRING, prose: BOOLEAN>>, layouts ARRAY<STRUCT<node: BIGINT, layout: BIGINT>>"


def path_id(path: str) -> int:
    return xxhash.xxh64_intdigest(path) - (1 << 63)


def is_prose(path: str) -> bool:
    tag, _, names = path.rpartition("/")[2].partition(".")
    return tag in PROSE_TAGS or bool(PROSE_NAMES.search(names.replace(".", " ")))


class Page:
    """Blocks of text of one page, outside elements that name themselves as something else."""

    def __init__(self, source: str):
        # Open block elements: tag, path, whether it is aside, whether it is in an article.
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.children: dict[str, list[str]] = {}
        self.blocks: list[tuple[str, str, str, bool]] = []
        self.text: list[str] = []
        # Open elements from an unread one on.
        self.unread: list[str] = []
        for token in TOKEN.finditer(source):
            if token[3]:
                tag, ends = token[3].lower(), bool(token[2])
                if not self.skips(tag, ends, token[4].endswith("/")):
                    self.tag(tag, ends, token[4])
            elif token[1] is None and (token[0][0] != "<" or token[0] == "<"):
                if self.unread == ["head"] and not token[0].isspace():
                    self.unread = []
                if not self.unread:
                    self.text.append(token[0])
        self.end_block()
        if any(b[3] for b in self.blocks):
            self.blocks = [b for b in self.blocks if b[3]]

    def skips(self, tag: str, ends: bool, closed: bool) -> bool:
        """Whether a tag belongs to an unread element. One without an end tag ends with the element around it, or at what can't stand in it."""
        unread = self.unread
        if not unread:
            if tag not in UNREAD:
                return False
            if not ends and not (closed and tag in ("svg", "math")):
                self.unread = [tag]
            return True
        if ends:
            if tag in unread:
                del unread[len(unread) - 1 - unread[::-1].index(tag):]
                return True
            if tag not in INLINE and any(e[0] == tag for e in self.open):
                self.unread = []
                return False
            return True
        if (unread[0] == "head" and (tag == "body" or tag not in HEAD_TAGS and not {"noscript", "template"} & set(unread))
                or unread[0] in ("svg", "math") and tag in NOT_DRAWN and "foreignobject" not in unread):
            self.unread = []
            return self.skips(tag, ends, closed)
        if tag not in EMPTY and not closed:
            unread.append(tag)
        return True

    def end_block(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            _, path, aside, article = self.open[-1]
            if text and not aside:
                self.blocks.append((path, self.open[-2][1] if len(self.open) > 1 else "", text, article))
            self.text = []

    def tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag in EMPTY:
            return
        if ends:
            if any(e[0] == tag for e in self.open):
                while self.open.pop()[0] != tag:
                    pass
            return
        if self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in SELF_CLOSING:
            self.open.pop()
        _, above, aside, article = self.open[-1]
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
        names = f"{found.get('class', '')} {found.get('id', '')}".strip()
        holds = tag in ARTICLE_TAGS or found.get("role") == "main"
        # The article is never known by its names, nor is a header within it something else.
        named = "" if holds or tag in ("html", "body") else STATE_NAMES.sub("", names)
        if article:
            named = re.sub("header", "", named, flags=re.I)
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
        aside = (aside and tag != "main" or hidden or tag in ASIDE_TAGS and not (tag == "header" and article)
                 or found.get("role", "").lower() in ASIDE_ROLES or bool(named) and bool(ASIDE_NAMES.search(named)))
        label = f"{tag}.{'.'.join(sorted(names.lower().split()))}" if names else tag
        self.children.setdefault(above, []).append(label)
        self.open.append((tag, f"{above}/{label}", aside, article or holds))

    def row(self) -> tuple[list[dict], list[dict]]:
        parents = {parent for _, parent, _, _ in self.blocks}
        return ([{"node": path_id(path), "parent": path_id(parent), "text": text, "prose": article and is_prose(path)} for path, parent, text, article in self.blocks],
                [{"node": path_id(p), "layout": path_id(" ".join(self.children.get(p, [])))} for p in sorted(parents)])


def page_blocks(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, blocks, layouts) of each page."""
    node = pa.list_(pa.struct([("node", pa.int64()), ("parent", pa.int64()), ("text", pa.string()), ("prose", pa.bool_())]))
    layout = pa.list_(pa.struct([("node", pa.int64()), ("layout", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                rows = [Page(source or "").row() for source in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), part.column("host"), pa.array([b for b, _ in rows], node), pa.array([x for _, x in rows], layout)],
                    names=["page_id", "url", "host", "blocks", "layouts"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), host.alias("host"), F.col("html").cast("string")).mapInArrow(
        parse, f"page_id BIGINT, url STRING, host STRING, {BLOCKS}")


def unimportant_nodes(blocks: DataFrame) -> DataFrame:
    """(host, nodes): the nodes of low importance of each host's style tree.

    The importance of a node with text is the entropy of its texts over the
    pages: 0 if every page has the same one, log n for n texts on as many pages
    each, however many these are. That of a container is the entropy of its
    layouts, or that of its most important child if this is more.
    """
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("importance")
    texts = blocks.select("host", F.explode(F.array_distinct(F.transform(
        "blocks", lambda b: F.struct(b["node"], b["parent"], F.xxhash64(b["text"]).alias("text"))))).alias("b")).select("host", "b.*")
    texts = texts.groupBy("host", "node", "parent", "text").agg(F.count("*").alias("n"))
    pages = blocks.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: b["node"]))).alias("node")).groupBy("host", "node").agg(F.count("*").alias("pages"))
    leaves = texts.groupBy("host", "node", "parent").agg(entropy).join(pages.where(F.col("pages") >= LEAST_PAGES), ["host", "node"])
    layouts = blocks.select("host", F.explode("layouts").alias("b")).select("host", "b.*").groupBy("host", "node", "layout").agg(F.count("*").alias("n"))
    layouts = layouts.groupBy("host", "node").agg(entropy, F.sum("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    inside = leaves.groupBy("host", F.col("parent").alias("node")).agg(F.max("importance").alias("inside"))
    containers = layouts.join(inside, ["host", "node"]).withColumn("importance", F.greatest("importance", "inside"))
    # A little less than the limit, which sums of logarithms may miss by their last digits.
    low = leaves.select("host", "node", "importance").unionByName(containers.select("host", "node", "importance")).where(F.col("importance") < math.log(LEAST_TEXTS) - 1e-9)
    return low.groupBy("host").agg(F.collect_set("node").alias("nodes"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of ``pages`` (page_id, url, html).

    Blocks follow one another in page order, one to a line, white space within
    them is one space, and character references are decoded. A null or empty
    page gives an empty text. If a page holds nothing but what its host repeats,
    as copies of one page do, it keeps all that. Other columns are ignored.
    """
    blocks = staged(page_blocks(pages), "page-blocks")
    # Written first, so that Spark knows its size: while it is small, no host's pages have to meet in one task.
    low = staged(unimportant_nodes(blocks), "style-trees")
    joined = blocks.join(low, "host", "left")
    important = F.filter("blocks", lambda b: b["prose"] | ~(F.array_contains("nodes", b["node"]) | F.array_contains("nodes", b["parent"])))
    kept = F.when(F.col("nodes").isNull() | (F.size(important) == 0), F.col("blocks")).otherwise(important)
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
