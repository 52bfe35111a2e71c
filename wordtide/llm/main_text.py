"""The main text of web pages, told from page furniture by what a site's pages share.

The pages of a site come from a few templates.  Merged into one tree, their branches
show what is template and what is content: menus, notices and footers look alike and
repeat their texts, articles do not.  For each branch of a site's tree,

- the entropy H of its presentation, the shapes it takes on the site's pages, gives
  sameness exp(-H): 1 for a single shape.  A shape is the sequence of tags right below
  the branch, whatever the length of a list;
- the entropy of a text that n pages have is ln n, which makes it exp(-ln n) = 1 / n
  new.  What the branch's texts lack on average is the sameness of its content.

The importance of a branch is 1 less the product of both.  Every page loses the branches
of low importance, but never the one that holds most of a site's text.  Exact copies of a
page count once, so a page that was crawled often is no template.

Some furniture does vary, such as reader comments, or stands on sites with too few
pages to compare.  It is known by the names that authors give it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.blocks import store

LEAST_PAGES = 3              # distinct pages from which a site has a tree
LEAST_SHARE = 1e-3           # of a site's pages that a template branch is on: a bound on their number
LOW_IMPORTANCE = 0.5
ROWS = 200                   # pages that a task holds as Python objects

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
  | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
  | <[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that hold a paragraph, heading, cell or the like; each starts a new block of text.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption summary "
                       "hr address legend".split())
_LIST_TAGS = frozenset("li dt dd td th tr".split())
_MAIN_TAGS = frozenset(["article", "main"])
_BRANCH_TAGS = frozenset("body div section ul ol dl table tbody thead tfoot figure details center hgroup "
                         "fieldset header form".split()) | _MAIN_TAGS
# Elements that never hold main text.
_SIDE_TAGS = frozenset("nav aside footer dialog menu svg math template noscript select button object "
                       "datalist".split())
# What authors call page furniture, and the words that turn such a name around.
_SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "disclaimer footer header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion related search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split())
_COMMENT_NAMES = frozenset("comment comments disqus respond reply replies".split())
_DENIED = frozenset("no not has have with without free".split())
KEEP, NAMED, SIDE = 0, 1, 2  # a named branch may still hold the article; a side one may not


class Branch(NamedTuple):
    """An open element that other elements hang on."""

    tag: str
    path: str
    verdict: int
    main: bool


@lru_cache(maxsize=10_000)
def branch_key(path: str) -> int:
    """A 64-bit name for a branch, the same in every task."""
    data = path.encode()
    return int(np.int64(np.uint64(zlib.crc32(data) << 32 | zlib.crc32(b"/" + data))))


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> tuple[str, int]:
    """What a branch is called in its site's tree, and what its names say of it."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    verdict = SIDE if tag in _SIDE_TAGS else NAMED if tag == "form" else KEEP
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name))
        if words & _COMMENT_NAMES:
            verdict = SIDE
        elif words & _SIDE_NAMES and not words & _DENIED:
            verdict = max(verdict, NAMED)
    return f"{tag}.{re.sub('[0-9]+', '', names)}", verdict


def page_blocks(html: str) -> tuple[list[tuple[Branch, str]], dict[str, list[str]]]:
    """A page's blocks of text with the branch that each hangs on, and the shape of each branch.

    White space in a block becomes one space, character references are decoded.  Wrong
    or missing end tags are put up with: an end tag closes the nearest open element of
    its name, and one without a start is ignored.
    """
    stack = [Branch("", "", KEEP, False)]
    blocks: list[tuple[Branch, str]] = []
    shapes: dict[str, list[str]] = {"": []}
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((stack[-1], text))

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif token[2]:
            if tag in _TEXT_TAGS or tag in _BRANCH_TAGS or tag in _SIDE_TAGS:
                end_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag in _TEXT_TAGS or tag in _BRANCH_TAGS or tag in _SIDE_TAGS:
            end_block()
            if stack[-1].tag == tag and tag in _TEXT_TAGS:      # its end tag was left out
                stack.pop()
            above = stack[-1]
            label, verdict = _label(tag, token[4])
            shape = shapes[above.path]
            if tag not in _LIST_TAGS or shape[-1:] != [tag]:
                shape.append(tag if tag in _TEXT_TAGS else label)
            if tag in _TEXT_TAGS and verdict == KEEP:
                continue
            if tag in _MAIN_TAGS and verdict != SIDE and above.verdict != SIDE:
                verdict = KEEP
            elif "header" in label and verdict == NAMED and above.main:      # an article's own heading
                verdict = above.verdict
            elif tag == "header" and not above.main:
                verdict = NAMED
            else:
                verdict = max(verdict, above.verdict)
            branch = Branch(tag, f"{above.path}/{label}", verdict, above.main or tag in _MAIN_TAGS)
            shapes.setdefault(branch.path, [])
            stack.append(branch)
    parts.append(unescape(html[at:]))
    end_block()
    return blocks, shapes


def main_blocks(html: str, low: set[int] | None) -> tuple[list[str], int]:
    """The blocks of a page's main text, and the characters lost with branches of low importance.

    ``low`` holds those branches.  It is None for a site without a tree: there a page
    that marks its main text is taken at its word.
    """
    blocks, _ = page_blocks(html)
    template = [bool(low) and branch.tag not in _MAIN_TAGS and branch_key(branch.path) in low
                for branch, _ in blocks]
    kept = [(branch, text) for (branch, text), gone in zip(blocks, template)
            if branch.verdict == KEEP and not gone]
    if low is None and any(branch.main for branch, _ in kept):
        kept = [(branch, text) for branch, text in kept if branch.main]
    return [text for _, text in kept], sum(len(text) for (_, text), gone in zip(blocks, template) if gone)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's branches with a hash of their shape and of each distinct text."""
    branch = pa.struct([("branch", pa.int64()), ("shape", pa.int32()), ("chars", pa.int64()),
                        ("texts", pa.list_(pa.int32()))])
    code = lambda text: int(np.int32(np.uint32(zlib.crc32(text.encode("utf-8", "replace")))))
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            copies, pages = [], []
            for html in part.column(1).to_pylist():
                blocks, shapes = page_blocks(html or "")
                texts: dict[str, set[int]] = {path: set() for path in shapes}
                chars = dict.fromkeys(shapes, 0)
                for at, text in blocks:
                    texts[at.path].add(code(text))
                    chars[at.path] += len(text)
                pages.append([{"branch": branch_key(path), "shape": code(" ".join(shape)),
                               "chars": chars[path], "texts": sorted(texts[path])}
                              for path, shape in shapes.items()])
                copies.append(branch_key("\n".join(text for _, text in blocks)))
            yield pa.RecordBatch.from_pydict({"host": part.column(0), "copy": pa.array(copies, pa.int64()),
                                              "branches": pa.array(pages, pa.list_(branch))})


def host(url: Column) -> Column:
    """The host in a URL, in small letters; null where there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def site_trees(pages: DataFrame) -> DataFrame:
    """The branches of low importance of each site: ``host`` and ``low``, an array of branch keys.

    Sites of fewer than ``LEAST_PAGES`` distinct pages have no row.
    """
    features = (pages.select(host(F.col("url")).alias("host"), "html").where("host is not null")
                .mapInArrow(_features, "host string, copy long, "
                                       "branches array<struct<branch:long,shape:int,chars:long,texts:array<int>>>")
                .dropDuplicates(["host", "copy"])
                .select("host", F.explode("branches").alias("b")).select("host", "b.*"))
    one = lambda is_shape, code, chars: F.struct(
        F.lit(is_shape).alias("is_shape"), code.alias("code"), chars.alias("chars"))
    each = features.select("host", "branch", F.explode(F.concat(
        F.array(one(True, F.col("shape"), F.col("chars"))),
        F.transform("texts", lambda text: one(False, text, F.lit(0).cast("long"))))).alias("f")).select(
        "host", "branch", "f.*")
    counts = each.groupBy("host", "branch", "is_shape", "code").agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars"))
    of_shapes = lambda value: F.sum(F.when(F.col("is_shape"), value))
    of_texts = lambda value: F.sum(F.when(~F.col("is_shape"), value))
    branches = counts.groupBy("host", "branch").agg(
        of_shapes(F.col("n")).alias("pages"), of_shapes(F.col("n") * F.log("n")).alias("spread"),
        of_texts(F.col("n")).alias("texts"), of_texts(F.lit(1)).alias("distinct_texts"),
        F.sum("chars").alias("chars"))
    sites = branches.groupBy("host").agg(
        F.max(F.when(F.col("branch") == branch_key(""), F.col("pages"))).alias("site_pages"),
        F.max_by("branch", F.struct("chars", "branch")).alias("fullest")).where(F.col("site_pages") >= LEAST_PAGES)
    same_shape = F.exp(F.col("spread") / F.col("pages") - F.log("pages"))
    same_text = F.coalesce(1 - F.col("distinct_texts") / F.col("texts"), F.lit(1.0))
    low = ((1 - same_shape * same_text < LOW_IMPORTANCE) & (F.col("branch") != F.col("fullest"))
           & (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= LEAST_SHARE * F.col("site_pages")))
    return branches.join(sites, "host").groupBy("host").agg(
        F.collect_list(F.when(low, F.col("branch"))).alias("low"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            texts, lost = [], []
            for html, low in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                found, template = main_blocks(html or "", None if low is None else set(low))
                texts.append("\n".join(found))
                lost.append(template)
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column(0), "url": part.column(1), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()), "n_template_chars": pa.array(lost, pa.int64())})


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, from the whole of its HTML.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    one row per input row: ``page_id``, ``url``, ``text`` (blocks in page order, joined
    by line breaks; empty if there is none), ``n_chars`` and ``n_template_chars``, the
    characters in branches of low importance.  A null page is empty.  A page without a
    host belongs to no site.
    """
    # Stored, so that Spark knows the size: few sites are sent to all tasks, and the
    # pages are not shuffled.
    sites = store(site_trees(pages).withColumnRenamed("host", "site"), "site-trees")
    return (pages.select("page_id", "url", "html").join(sites, host(F.col("url")) == F.col("site"), "left")
            .select("page_id", "url", "html", "low")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long, "
                                  "n_template_chars long"))
