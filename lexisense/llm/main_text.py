"""Main text of web pages by site style trees.

All pages of a host are merged into one tree whose nodes are elements of the same name and
style at the same place. A node matters as far as it varies from page to page: by the
entropy of its arrangement of children and by that of its texts. Menus, footers and the
like are built the same way everywhere, while the article differs in every page's
paragraphs, so the branch that varies most, and those close to it, hold the main text.

Marks in the page itself help where the tree can't tell: elements named as articles are
kept, those named as menus, adverts, comments and so on are left out. On hosts with few
pages they decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import read_corpus_table
from lexisense.session import cut_lineage

# A branch is important if it varies at least so much as a share of its host's most varied one.
LEAST_IMPORTANCE = 0.5
# The tree decides on hosts with so many pages, whose most varied branch has so many bits of entropy.
LEAST_PAGES = 20
LEAST_BITS = 1.5
# A text outside of articles belongs to the site if its branch has less than this share of the highest entropy.
LEAST_VARIETY = 0.2
# Up to so many hosts' branches are sent to all tasks; more are joined by host.
BROADCAST_BRANCHES = 20_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.DOTALL)
_STYLE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is no text of the page.
_UNREAD = frozenset(("script style title noscript template textarea select option button svg math iframe object "
                     "canvas video audio").split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                     "strike strong sub sup time tt u var").split())
# Elements that end an open one of the same kind, up to their container.
_CLOSES = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th"}
_SITE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
_SITE_STYLES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo related search share sharing sidebar social sponsor sponsored subscribe widget").split())
_HEADER = "header"
# Marks of adverts, which may also stand inside a paragraph.
_ADVERTS = frozenset("ad ads advert adverts advertisement advertising promo sponsor sponsored".split())
_ROOTS = ("html", "body")


def _is_site_element(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element is marked as part of the site rather than of the article."""
    if tag in _SITE_ELEMENTS or (tag == _HEADER and not in_article):
        return True
    for name in names if tag not in ("html", "body", "main") else ():
        parts = re.split(r"[^a-z0-9]+", name.lower())
        if parts[0] in ("no", "has", "with"):  # tells of a part elsewhere on the page
            continue
        if not _SITE_STYLES.isdisjoint(parts) or (_HEADER in parts and not in_article):
            return True
    return False


def _names(attributes: str) -> list[str]:
    """The classes, id and role of an element."""
    return " ".join(part for m in _STYLE.finditer(attributes) for part in m.groups()[1:] if part).split()


class Block(NamedTuple):
    """A text of a page: its branch, which is the path of element names with their styles, and
    whether it is marked as part of the site or of an article."""

    branch: str
    text: str
    is_site: bool
    in_article: bool


def read_page(html: str) -> tuple[list[Block], list[tuple[str, str]]]:
    """The blocks of text of a page in order, and every element's branch with its arrangement
    of children.

    Scripts, styles, other unread elements and adverts inside paragraphs are left out. White
    space is joined and character references are decoded.
    """
    blocks: list[Block] = []
    arrangements: list[tuple[str, str]] = []
    stack: list[tuple[str, str, list[str]]] = [("", "", [])]  # element names, branches and children
    site_from = article_from = 0  # depth of the outermost open site element and article
    advert = ""  # the open inline element that holds an advert, and how deep it is nested in its kind
    nested = 0
    text: list[str] = []

    def end_block() -> None:
        nonlocal advert
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append(Block(stack[-1][1], joined, bool(site_from), bool(article_from)))
        text.clear()
        advert = ""

    def close(depth: int) -> None:
        nonlocal site_from, article_from
        end_block()
        arrangements.extend((branch, " ".join(children)) for _, branch, children in stack[depth:])
        del stack[depth:]
        site_from = 0 if depth <= site_from else site_from
        article_from = 0 if depth <= article_from else article_from

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        chunk = html[at:found.start() if found else len(html)]
        if chunk and not advert:
            text.append(unescape(chunk) if "&" in chunk else chunk)
        if not found:
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in _INLINE:
            if advert:
                nested += (-1 if found["end"] else 1) if tag == advert else 0
                advert = advert if nested else ""
            elif found["attributes"] and not found["end"] and not _ADVERTS.isdisjoint(
                    re.split(r"[^a-z0-9]+", " ".join(_names(found["attributes"])).lower())):
                advert, nested = tag, 1
        elif found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
        elif tag in _UNREAD:
            if not found["attributes"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag not in _VOID:
            if stack[-1][0] == "p":  # a paragraph holds no other blocks
                close(len(stack) - 1)
            elif tag in _CLOSES and stack[-1][0] in _CLOSES[tag].split():
                close(len(stack) - 1)
            else:
                end_block()
            names = _names(found["attributes"])
            # Numbers in names, such as those of posts, differ from page to page.
            label = re.sub(r"[0-9]+", "0", ".".join([tag, *names])).replace("/", "|")
            stack[-1][2].append(label)
            if not site_from and _is_site_element(tag, names, bool(article_from)):
                site_from = len(stack)
            if not article_from and tag in ("article", "main"):
                article_from = len(stack)
            stack.append((tag, f"{stack[-1][1]}/{label}", []))
    close(1)
    end_block()
    return blocks, arrangements


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def site_trees(pages: DataFrame) -> DataFrame:
    """What every host's style tree says: host, important and repeated (branches).

    ``pages`` has the columns host and html. important has the branches that vary most by
    their arrangement; it is null where there are too few pages or too little variety to
    tell. repeated has those, outside of articles, whose texts are alike on the pages.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes: Counter[tuple[str, str, bool, int]] = Counter()
            for host, html in zip(batch["host"], batch["html"].fillna(""), strict=True):
                blocks, arrangements = read_page(html)
                for branch, children in arrangements:
                    nodes[host, branch, False, xxhash.xxh64_intdigest(children) >> 1] += 1
                for block in blocks:
                    if not block.in_article:
                        nodes[host, block.branch, True, xxhash.xxh64_intdigest(block.text) >> 1] += 1
            yield pd.DataFrame([(*key, n) for key, n in nodes.items()], columns=["host", "branch", "is_text", "look", "n"])

    looks = (pages.select("host", "html").mapInPandas(merge, "host string, branch string, is_text boolean, look bigint, n bigint")
             .groupBy("host", "branch", "is_text", "look").agg(F.sum("n").alias("n")))
    total = F.sum("n")
    bits = F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total
    branches = cut_lineage(looks.groupBy("host", "branch", "is_text").agg(total.alias("n"), bits.alias("bits"))
                           .where((F.col("n") >= LEAST_PAGES)))
    most = branches.where("NOT is_text").groupBy("host").agg(F.max("bits").alias("most")).where(F.col("most") >= LEAST_BITS)
    important = branches.where("NOT is_text").join(most, "host").where(F.col("bits") >= LEAST_IMPORTANCE * F.col("most"))
    important = important.groupBy("host").agg(F.collect_set("branch").alias("important"))
    repeated = branches.where("is_text").where(F.col("bits") < LEAST_VARIETY * F.log2("n")).groupBy("host").agg(
        F.collect_set("branch").alias("repeated"))
    return important.join(repeated, "host", "full")


def _is_root(branch: str) -> bool:
    return branch.rpartition("/")[2].split(".")[0] in _ROOTS


def main_blocks(html: str, important: set[str] | None, repeated: set[str], use_marks: bool = True) -> Iterator[str]:
    """The texts of the blocks that belong to the page's main text."""
    if important is not None and any(map(_is_root, important)):
        important = None  # the paragraphs stand beside the menus, so the tree can't part them
    known: dict[str, bool] = {}
    for block in read_page(html)[0]:
        if use_marks and (block.is_site or block.in_article):
            if not block.is_site:
                yield block.text
            continue
        if block.branch not in known:
            parts = block.branch.split("/")
            known[block.branch] = block.branch not in repeated if important is None else any(
                "/".join(parts[:i]) in important for i in range(2, len(parts) + 1))
        if known[block.branch]:
            yield block.text


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      text_col: str = "text", use_marks: bool = True) -> DataFrame:
    """Add ``text_col``: the main text of every page, its blocks joined by spaces.

    Without ``use_marks`` the style tree decides alone. A null or empty page, or one without
    article text, has an empty text. Pages without a url count as one host. A column called
    ``text_col`` is replaced; names starting with ``_site`` are reserved.
    """
    hosted = pages.withColumn("_site_host", _host(url_col))
    trees = cut_lineage(site_trees(hosted.select(F.col("_site_host").alias("host"), F.col(html_col).alias("html")))
                        .withColumnsRenamed({"host": "_site_host", "important": "_site_important", "repeated": "_site_repeated"}))
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in ("_site_important", "_site_repeated")]
    size = trees.agg(F.sum(F.greatest(sizes[0], F.lit(0)) + F.greatest(sizes[1], F.lit(0)))).first()[0] or 0
    joined = hosted.join(F.broadcast(trees) if size <= BROADCAST_BRANCHES else trees, "_site_host", "left")

    @F.pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, important, repeated in batches:
            yield pd.Series([" ".join(main_blocks(html, None if a is None else set(a), set() if b is None else set(b), use_marks))
                             for html, a, b in zip(htmls.fillna(""), important, repeated, strict=True)], dtype="object")

    return joined.withColumn(text_col, main_text(F.col(html_col), F.col("_site_important"), F.col("_site_repeated"))).drop(
        "_site_host", "_site_important", "_site_repeated")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
