"""Main text of web pages, by structure and by comparing each page with its neighbour on the same host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import saved
from streamfold.operators.scan import neighbor_row

#: Elements whose content is no text to read.
RAW = ("script", "style", "template", "noscript", "iframe", "svg", "textarea", "title")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a line of text; all others, unknown ones included, stand within it.
BLOCKS = frozenset("address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
                   "section select summary table tbody td tfoot th thead tr ul".split())
#: Elements, and parts of class, id and role names, that hold what surrounds an article.
AROUND_TAGS = frozenset("aside button dialog fieldset footer form head menu nav select".split())
AROUND_NAMES = frozenset("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
                         "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar "
                         "navigation newsletter notice notification pagination popup promo promoted related replies "
                         "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say nothing about what an element holds.
NEUTRAL_NAMES = frozenset("area bar block body box card container content group inner item items list outer panel region row section "
                          "top bottom left right text title widget wrap wrapper".split())
ROOTS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>|[^<]+|<", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SENTENCE = re.compile(r"[.!?\u2026\u3002][\"'\u201d\u2019)\]]*$")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)


def _is_around(tag: str, attributes: str, in_root: bool) -> bool:
    """Whether an element holds menus, adverts, comments and the like; an article's own header does not.

    Authors name headings, and an article's sections, after their subject, so
    those ids tell nothing. Within an article, and for an article itself, a name
    counts only if all its words are such or neutral: ``notice-box``, but not ``social-history``.
    """
    if tag in AROUND_TAGS or tag == "header" and not in_root:
        return True
    given: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(values))
    if "hidden" in given or _NOT_SHOWN.search(given.get("style", "")):
        return True
    if tag in ("main", "body"):
        return False
    whole = in_root or tag in ROOTS
    by_subject = tag in HEADINGS or in_root and tag == "section"
    names = " ".join(given.get(x, "") for x in ("class", "role", *(() if by_subject else ("id",)))).lower()
    words = [set(re.split(r"[_-]+", name)) - {""} for name in names.split()]
    return any(not AROUND_NAMES.isdisjoint(w) and (not whole or w <= AROUND_NAMES | NEUTRAL_NAMES) for w in words)


def page_lines(html: str | None) -> list[tuple[str, int, int]]:
    """Text lines of a page in order as (text, block that holds it, mark), without what surrounds it.

    The mark is 1 within an article, 2 for a heading there, and else 0.

    A line is the text between block-level tags, with character references
    decoded and white space made single. Elements left open end with the one around them.
    If a marked article holds at least half of the text, the page has no other lines; if less, the mark tells nothing.
    """
    lines: list[tuple[str, int, int]] = []
    open_tags: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, block, around, in an article
    text: list[str] = []
    blocks = 0

    def end_line() -> None:
        _, block, around, in_root = open_tags[-1]
        if not around and (line := " ".join(unescape("".join(text)).split())):
            lines.append((line, block, in_root + any(x[0] in HEADINGS for x in open_tags) if in_root else 0))
        text.clear()

    for piece in _PIECE.finditer(html or ""):
        closing, tag, attributes = piece.group(2, 3, 4)
        if tag is None:
            if piece.group(1) is None and not piece.group().startswith(("<!", "<?")):
                text.append(piece.group())
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_line()
        if closing:
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if at:
                if tag not in BLOCKS and any(x[0] in BLOCKS for x in open_tags[at:]):
                    continue
                del open_tags[at:]
        elif tag not in VOID:
            _, block, around, in_root = open_tags[-1]
            now = around or _is_around(tag, attributes, in_root)
            if now and not around:
                end_line()
            if tag == "p" and open_tags[-1][0] == "p":
                open_tags.pop()
            if tag in ("article", "body", "div", "main", "section", "table", "td"):
                blocks += 1
                block = blocks
            open_tags.append((tag, block, now, in_root or tag in ROOTS))
    end_line()
    marked = [x for x in lines if x[2]]
    if 2 * sum(len(x[0]) for x in marked) >= sum(len(x[0]) for x in lines):
        return marked
    return [(line, block, 0) for line, block, _ in lines]


def common_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``; rows of the table are bit vectors."""
    where: dict[int, int] = {}
    for i, line in enumerate(own):
        where[line] = where.get(line, 0) | 1 << i
    full = state = (1 << len(own)) - 1
    rows = []
    for line in other:
        hit = state & where.get(line, 0)
        state = ((state + hit) | (state - hit)) & full
        rows.append(state)
    row, col, shared = len(other), len(own), set()
    while row and col:
        if rows[row - 1] >> col - 1 & 1:
            col -= 1
            continue
        row -= 1
        if not row or rows[row - 1] >> col - 1 & 1:
            col -= 1
            shared.add(col)
    return shared


def main_text(lines: list[tuple[str, int, int]], neighbour: list[int]) -> str:
    """Join the lines that belong to the article.

    Lines shared with the neighbouring page are deleted, unless most of the text
    of their block is the page's own. In a marked article shared headings and
    sentences stay as well, and so does all of an article that has nothing of its own:
    quotations and copied articles are content.
    """
    shared = common_lines([line_hash(x[0]) for x in lines], neighbour)
    own: dict[int, int] = {}
    for i, (line, block, _) in enumerate(lines):
        own[block] = own.get(block, 0) + (-len(line) if i in shared else len(line))
    copied = len(shared) == len(lines)
    return " ".join(line for i, (line, block, mark) in enumerate(lines)
                    if i not in shared or (copied or mark == 2 or _SENTENCE.search(line) if mark else own[block] > 0))


def line_hash(line: str) -> int:
    return xxhash.xxh32_intdigest(line.encode("utf-8", "surrogatepass")) >> 1


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                      out: str = "main_text") -> DataFrame:
    """The article text of each page: ``key``, ``url`` and ``out``, one row per row of ``pages``.

    Pages of a host are ordered by the path of their URL, and each is compared
    with the page before it (the first with the one after). The two pages' text
    lines are aligned by longest common subsequence, and shared lines go. Only
    hashes of lines travel between pages, and a host's order is built in the parts that a sort over all pages gives,
    so a host with very many pages is not gathered in one task. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are recognised by their markup.

    A null or empty page has an empty text. A null or unreadable URL counts as
    a host of its own, and the only page of a host is compared with nothing.
    Repeated rows each return a row. An empty table gives no rows.
    """
    named = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"),
                         F.xxhash64(key, url, html).alias("print"))

    @F.pandas_udf("array<int>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[line_hash(x[0]) for x in page_lines(page)] for page in batch])

    address = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(address, "//([^/?#]*)", 1))
    path = F.regexp_extract(address, "//[^/?#]*([^?#]*)", 1)
    hashed = saved(named.select("print", host.alias("host"), path.alias("path"), hashes("html").alias("lines"))
                   .dropDuplicates(["print"]), "page-lines")
    hashed = saved(hashed.repartitionByRange("host", "path", "print").withColumn("part", F.spark_partition_id()), "ordered-pages")
    part = F.col("part")
    near = neighbor_row(hashed, ["host"], ["path", "print"], part, ["lines"], "previous", "before_")
    near = neighbor_row(near, ["host"], ["path", "print"], part, ["lines"], "next", "after_")
    near = near.select("print", F.coalesce("before_lines", "after_lines", F.array().cast("array<int>")).alias("near"))

    @F.pandas_udf("struct<lines:array<string>,blocks:array<int>,marks:array<int>>")
    def lines_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_lines(page) for page in batch]
            yield pd.DataFrame({"lines": [[x[0] for x in page] for page in found], "blocks": [[x[1] for x in page] for page in found],
                                "marks": [[x[2] for x in page] for page in found]})

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.DataFrame, pd.Series]]) -> Iterator[pd.Series]:
        for pages, others in batches:
            yield pd.Series([main_text(list(zip(*page)), list(other)) for *page, other in
                             zip(pages["lines"], pages["blocks"], pages["marks"], others)], dtype=object)

    shorter = named.select("id", "url", "print", lines_of("html").alias("page"))
    return shorter.join(near, "print").select(F.col("id").alias(key), F.col("url").alias(url), text_of("page", "near").alias(out))
