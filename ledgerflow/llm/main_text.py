"""Main text of web pages: markup decides where it can, repeated text of the host where it cannot.

Menus, footers, adverts and other parts that say what they are get dropped, and an
article that says so is kept whole.  Many pages mark nothing.  For them the token
streams of all pages of a host are put into suffix order: suffixes that begin with the
same tokens stand together, and where neighbours come from pages of different text, that
run of tokens is boilerplate.  Covered tokens are removed and unique runs stay.  Parts that other
pages of the host mark as menus or footers count as evidence.

Only the first ``RUN`` tokens of a suffix matter for that order, so equal beginnings meet
by hash and are combined before the shuffle: a line on every page of a large host
costs a row for each task, and no task gets a whole host.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

RUN = 8
PROSE = 20  # blanks in a block that is no menu item
WRAPPED = 0.1  # of a page's text: with less outside, the largest part set aside is the page itself
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?][^>]*>", re.S)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "textarea", "noscript", "template")}
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words in class, id or role, that mark what is not the article.
_ASIDE = frozenset("head title nav header footer aside form button select dialog menu iframe object svg".split())
_ASIDE_NAME = re.compile(
    r"(?i)\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|banner|nav\w*|menu|breadcrumbs?|"
    r"header|footer|side-?bar|comments?|replies|cookies?|notice|consent|newsletter|subscribe|share|social|related|promo|popup)(?![a-z])")


def page_blocks(page: str, wrappers: frozenset[int] | range = frozenset()) -> tuple[bool, list[str], list[str]]:
    """Whether the page marks an article, the blocks of the text, and the blocks that markup sets aside.

    Without a marked article, the text is everything that is not set aside.  Where that
    leaves next to nothing, the element that holds most of the page is no menu or form but
    a wrapper around the article, or was never closed: the page is read again without heeding
    its name.  ``wrappers`` are the places of such elements; after a few, no names count.
    """
    kept, loose, aside = [], [], []
    opened, held, marks, hidden = 0, Counter(), False, False
    article, skipped, depth, parts, at = 0, "", 0, [], 0

    def close() -> None:
        if parts:
            text = " ".join(entities.unescape("".join(parts)).split())
            parts.clear()
            if text:
                (aside if skipped else kept if article else loose).append(text)
                held[opened if skipped else -1] += len(text)

    while match := _PARTS.search(page, at):
        parts.append(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        name, closing = match[2].lower(), bool(match[1])
        if name in _RAW and not closing:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            close()
            continue
        marked = not closing and name not in _VOID and not skipped and match.start() not in wrappers and (
            name in _ASIDE or name not in ("html", "body") and _ASIDE_NAME.search(match[3]))
        if name not in _INLINE or marked or name == skipped:
            close()
        elif name == "br":
            parts.append(" ")
        if skipped:
            hidden |= name in ("article", "main")
            depth += (name == skipped) * (-1 if closing else 1)
            if depth == 0 or name in ("p", "li") and name == skipped:
                skipped, depth = "", 0
        elif marked:
            skipped, depth, opened = name, 1, match.start()
        elif name in ("article", "main"):
            article, marks = max(0, article + (-1 if closing else 1)), True
    parts.append(page[at:])
    close()
    if not marks and held[-1] < WRAPPED * held.total() and (hidden or any(b.count(" ") >= PROSE for b in aside)):
        return page_blocks(page, wrappers | {max(held, key=held.get)} if len(wrappers) < 3 else range(len(page)))
    return bool(kept), kept or loose, aside + (loose if kept else [])


def story(blocks: list[str]) -> int:
    """A hash of the longest blocks that make up half of a text: equal for pages that differ in a line or two."""
    longest, left = [], sum(map(len, blocks)) / 2
    for block in sorted(blocks, key=lambda b: (-len(b), b)):
        if left <= 0:
            break
        longest.append(block)
        left -= len(block)
    return xxhash.xxh3_64_intdigest("\n".join(longest)) - (1 << 63)


def suffix_beginnings(tokens: list[str]) -> list[int]:
    """A hash of the first ``RUN`` tokens of each suffix that has as many."""
    return [xxhash.xxh3_64_intdigest("\n".join(tokens[i:i + RUN])) - (1 << 63) for i in range(len(tokens) - RUN + 1)]


def unique_runs(blocks: list[str], repeated: set[int]) -> list[str]:
    """``blocks`` without the tokens that runs beginning at the ``repeated`` positions of their stream cover.

    Where a run only reaches a few tokens into a block of its own text, the block keeps them.
    """
    covered = {i for j in repeated for i in range(j, j + RUN)}
    out, at = [], 0
    for block in blocks:
        tokens = block.split(" ")
        stretches = [(own, list(part)) for own, part in groupby(range(len(tokens)), lambda i: at + i not in covered)]
        mixed = len(stretches) > 1
        left = [tokens[i] for own, part in stretches if own or mixed and len(part) < RUN // 2 for i in part]
        at += len(tokens)
        if left:
            out.append(" ".join(left))
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url, text and n_chars (code points).  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an empty line.
    A null or empty page has an empty text.  Repeated rows each give a row.  A page that is
    the only one of its host, or has no url, keeps all that markup does not set aside.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, beginnings, own, stories = [], [], [], []
            for page in batch["html"].to_pylist():
                marked, text, aside = page_blocks(page or "")
                blocks.append(text)
                stories.append(story(text))
                own.append([] if marked else suffix_beginnings(" ".join(text).split(" ")))
                beginnings.append(own[-1] + suffix_beginnings(" ".join(aside).split(" ")))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(blocks, pa.list_(pa.string())), pa.array(own, pa.list_(pa.int64())),
                 pa.array(beginnings, pa.list_(pa.int64())), pa.array(stories, pa.int64())],
                ["page_id", "url", "blocks", "own", "beginnings", "story"])

    parsed = materialize(
        pages.select("page_id", "url", "html")
        .mapInArrow(parse, "page_id bigint, url string, blocks array<string>, own array<bigint>, beginnings array<bigint>, story bigint")
        .withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]+)", 1))), "page-blocks")
    repeated = materialize(
        # Pages with one story, such as an article at several addresses, are one page: what they share is no boilerplate.
        parsed.where("host <> ''").select("host", F.col("story").alias("page"), F.explode("beginnings").alias("begins"))
        .groupBy("host", "begins").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a < b")
        .select("host", "begins"), "repeated-runs")
    unmarked = parsed.where(F.size("own") > 0).withColumn("page", F.xxhash64("host", "blocks"))
    covered = (unmarked.dropDuplicates(["page"]).select("host", "page", F.posexplode("own").alias("at", "begins"))
               .join(repeated, ["host", "begins"]).groupBy("page").agg(F.collect_set("at").alias("covered")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unique_runs(b, set(c or [])) for b, c in zip(batch["blocks"].to_pylist(), batch["covered"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.list_(pa.string()))],
                                             ["page_id", "url", "blocks"])

    cleaned = (unmarked.join(covered, "page", "left").select("page_id", "url", "blocks", "covered")
               .mapInArrow(clean, "page_id bigint, url string, blocks array<string>"))
    return (parsed.where(F.size("own") == 0).select("page_id", "url", "blocks").unionByName(cleaned)
            .select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
