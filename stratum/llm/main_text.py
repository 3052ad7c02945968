"""The main text of web pages, without what their site repeats on every page.

Each page's elements are hashed with all they contain.  A subtree that occurs on many pages of a host is part of the
site's template, and its text goes.  Elements that say what they are (navigation, footers, adverts, comments and the like, by tag,
role or class) go too, so that hosts with few pages are handled as well.  If a page marks its article, only that is kept,
and nothing in the article is taken for a template: its cells and list items, and copies of it, recur as well.

Pages are parsed twice, once to count subtrees and once to extract, rather than storing every parsed page in between.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import shared_dir

#: Pages of a host on which a subtree must occur to count as its template.
MIN_PAGES = 5
#: And the share of the host's pages: on a large host, a few pages have the same words by chance.
MIN_SHARE = 0.1
#: Stands for the page itself among its subtrees.
_PAGE = 0

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<svg(?=[\s/])(?:[^>"']++|"[^"]*"|'[^']*')*?/>"""
    r"""|<(?P<raw>script|style|noscript|template|iframe|svg|object|textarea|select|title)(?=[\s/>]|\Z).*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag that can stand in a line of text.
VOID_TAGS = frozenset("br img input wbr area col embed param source track link meta base".split())
#: Elements that a head can hold; any other begins the body.
HEAD_TAGS = frozenset("head base basefont bgsound link meta".split())
#: Elements around the whole text, whose classes tell what else the page has.
OUTER_TAGS = frozenset("html body main article".split())
#: Elements, and words in classes and roles, that mark what is not main text.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "complementary contentinfo disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo related reply "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset(("comment", "comments", "reply", "replies"))
MAIN_WORDS = frozenset(("main", "articlebody"))


def _is_aside(tag: str, names: list[tuple[str, str]], in_main: bool) -> bool:
    """Whether an element's class, id or role says that it is not main text.

    Ids are often made from headings, and classes from the topic, so inside a marked article only a whole name counts, and one
    that begins with the word comment.  Elsewhere, a word of a class or role is enough, as in ``site-footer``.
    """
    whole = [name for _, value in names for name in value.split()]
    if tag in OUTER_TAGS:
        return tag == "article" and not COMMENT_WORDS.isdisjoint(whole)
    if not ASIDE_WORDS.isdisjoint(whole) or any(name.startswith(("comment-", "comments-")) for name in whole):
        return True
    classes = " ".join(value for kind, value in names if kind != "id")
    return not in_main and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", classes))


@dataclass
class _Element:
    tag: str
    aside: bool
    main: bool
    parts: list[bytes] = field(default_factory=list)
    text: bool = False
    key: int = 0


def _parse(html: str) -> tuple[list[_Element], list[tuple[str, list[_Element]]]]:
    """All block elements, and each text block with the elements around it."""
    root = _Element("", False, False)
    elements, blocks, stack, words = [], [], [root], []

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            stack[-1].parts.append(text.encode())
            stack[-1].text = True
            blocks.append((text, stack[:]))

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            digest = hashlib.blake2b(b"\0".join([element.tag.encode(), *element.parts]), digest_size=8).digest()
            element.key = int.from_bytes(digest, signed=True)
            stack[-1].parts.append(digest)
            stack[-1].text |= element.text

    def leave_head() -> None:
        if stack[-1].tag == "head":
            close(len(stack) - 1)

    at = 0
    muted, depth_muted = "", 0  # an advert or button within a line of text, and how many such tags are open in it
    for token in TOKEN.finditer(html):
        if token.start() > at and not muted:
            words.append(unescape(html[at : token.start()]))
            if not words[-1].isspace():
                leave_head()
        at = token.end()
        tag = (token["tag"] or "").lower()
        names = []
        if token["attributes"] and not token["end"]:
            names = [(kind.lower(), value.strip("\"'").lower()) for kind, value in NAMES.findall(token["attributes"])]
        if tag in BLOCKS:
            muted = ""
        elif muted:
            depth_muted += (tag == muted) * (-1 if token["end"] else 1)
            muted = muted if depth_muted else ""
            continue
        elif tag and tag not in VOID_TAGS and not token["end"] and (tag == "button" or _is_aside(tag, names, True)):
            muted, depth_muted = tag, 1
            continue
        if tag and not token["end"] and tag not in HEAD_TAGS:
            leave_head()
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                close(depth)
            continue
        if stack[-1].tag == "p" or tag == "li" == stack[-1].tag:
            close(len(stack) - 1)
        if tag == "hr":
            continue
        words_named = re.split(r"[^a-z0-9]+", " ".join(value for _, value in names))
        main = stack[-1].main or tag in ("article", "main") or not MAIN_WORDS.isdisjoint(words_named)
        named = _is_aside(tag, names, stack[-1].main)
        aside = stack[-1].aside or tag in ASIDE_TAGS or named or tag == "header" and not main
        stack.append(_Element(tag, aside, main))
        elements.append(stack[-1])
    if at < len(html) and not muted:
        words.append(unescape(html[at:]))
        leave_head()
    flush()
    close(1)
    return elements, blocks


def _template_keys(html: str | None) -> set[int]:
    """Hashes of the subtrees that could belong to the site's template."""
    return {e.key for e in _parse(html or "")[0] if e.text and (e.aside or not e.main)}


def main_text(html: str | None, template: set[int]) -> str:
    """The blocks of main text joined by spaces; ``template`` has the hashes of the site's recurring subtrees."""
    blocks = [
        (text, around[-1].main) for text, around in _parse(html or "")[1]
        if not around[-1].aside
        and not any(e.key in template and not e.main for e in around)
    ]
    marked = any(main for _, main in blocks)
    return " ".join(text for text, main in blocks if main or not marked)


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """(id, url, text) of every row.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined in page order by
    one space.  A subtree is the site's template if ``min_pages`` pages and MIN_SHARE of all pages of the host have it, where
    pages with the same body count once.  NULL and empty html gives an empty text, and markup that breaks off is read as far as it goes.  Pages
    without a host in their url share one.  Repeated rows are each returned.
    Other columns are not read.
    """
    shared_dir(pages.sparkSession)
    id_type = pages.schema[id_column].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [[_PAGE, *_template_keys(html.as_py())] for html in batch.column("html")]
            rows = pa.array([row for row, found in enumerate(keys) for _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page").take(rows), batch.column("host").take(rows), pa.array([k for found in keys for k in found], pa.int64())],
                ["page", "host", "subtree"],
            )

    source = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), F.xxhash64(host).alias("host"),
    ).withColumn("page", F.expr("xxhash64(host, substring(html, greatest(1, regexp_instr(html, '(?i)<body'))))"))
    found = source.select("page", "host", "html").mapInArrow(
        subtrees, "page bigint, host bigint, subtree bigint"
    ).distinct().checkpoint()
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    sizes = counts.where(F.col("subtree") == _PAGE).select("host", F.col("pages").alias("all_pages"))
    recurring = counts.where(F.col("subtree") != _PAGE).join(sizes, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    templates = found.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), set(template.as_py() or ()))
                for html, template in zip(batch.column("html"), batch.column("template"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], [id_column, url_column, "text"]
            )

    return source.join(templates, "page", "left").select("id", "url", "html", "template").mapInArrow(
        extract, f"{id_column} {id_type}, {url_column} string, text string"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
