"""Extract the main text of web pages as the best-scoring stretch of their markup.

A page is read as a sequence of tags and text. Words score positive where articles tend to have
them and negative inside menus, adverts and the like; tags score negative, the more so the
rarer they are in articles. One linear scan finds the contiguous stretch with the largest sum.
The weights are learned from pages that mark their own main part (article or main element).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.sampling import per_label_sample

LEARNING_PAGES = 2_000

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|head|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Elements that never belong to the text of an article.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Class, id and role names that tell the same of any element, as the first or last part of a name.
BOILERPLATE_NAMES = re.compile(
    r"(?<![^\s])(?:[^\s_-]+[_-])*?(?P<what>ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)(?:[_-][^\s_-]+)*(?!\S)",
    re.IGNORECASE,
)
# Names that only tell what a page has or lacks, such as has-sidebar.
STATE = re.compile(r"(?:^|[_-])(?:has|have|with|without|no|is|show|hide|enabled|disabled|on|off|open|closed)(?:$|[_-])", re.IGNORECASE)
MAIN = {"article", "main"}
STARTS_TEXT = {*MAIN, "h1", "h2", "p"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class Piece:
    """A tag, or the text between two tags."""

    kind: str  # the tag's name, or where the text stands: text, or the boilerplate around it
    text: str | None
    words: int
    main: bool  # inside the part that the page marks as its main one
    beside: bool  # belongs to boilerplate, tags of its own elements included


def _named_boilerplate(attributes: str) -> str | None:
    """The name that marks an element as boilerplate, if any."""
    names = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)) if attributes else ""
    return next((found["what"].lower() for found in BOILERPLATE_NAMES.finditer(names) if not STATE.search(found[0])), None)


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """For each element that is closed, by the number of its opening tag, that of its closing tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for k, tag in enumerate(tags):
        if tag[3]:
            own = opened.setdefault(tag[3].lower(), [])
            if tag[2] != "/":
                own.append(k)
            elif own:
                ends[own.pop()] = k
    return ends


def pieces(html: str) -> tuple[list[Piece], bool]:
    """Read a page; also tell whether it marks its main part.

    An element with a boilerplate name that holds the largest main part is no boilerplate. One
    that is never closed ends where a main part, a headline or a paragraph begins.
    """
    found: list[Piece] = []
    tags = list(_TAG.finditer(html))
    ends = _ends(tags)
    hints = {k: _named_boilerplate(tag[4]) for k, tag in enumerate(tags) if tag[3] and tag[2] != "/" and tag[4]}
    mains = [(tags[ends.get(k, -1)].end() - tag.end(), k) for k, tag in enumerate(tags) if tag[3] and tag[2] != "/" and tag[3].lower() in MAIN and not hints.get(k)]
    largest = max(mains)[1] if mains else None
    kind, until = None, -1  # the boilerplate around this place, and the tag that ends it
    main = at = 0
    marked = False

    def add_text(end: int) -> None:
        if end > at and (text := html[at:end]) and not text.isspace():
            text = unescape(text)
            found.append(Piece(kind or "text", text, len(text.split()), main > 0, kind is not None))

    def end_of(k: int, name: str) -> int:
        """Where boilerplate that begins at tag k ends; a paragraph does so at the next block."""
        after = range(k + 1, len(tags))
        if name == "p":
            return next((j for j in after if tags[j][3] and tags[j][3].lower() not in INLINE), len(tags))
        return ends[k] if k in ends else next((j for j in after if tags[j][3] and tags[j][2] != "/" and tags[j][3].lower() in STARTS_TEXT), len(tags))

    for k, tag in enumerate(tags):
        add_text(tag.start())
        at = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), tag[2] == "/"
        beside = kind is not None
        if k >= until and beside:
            # The closing tag still belongs to the boilerplate; any other begins something new.
            kind, beside = None, closing
        if kind is None and not closing and name not in VOID and name not in ("html", "body"):
            hint = hints.get(k)
            # An article's own header holds its headline.
            if (name in BOILERPLATE and not (name == "header" and main)) or (hint and not (main and hint == "header")):
                if largest is None or not k <= largest <= ends.get(k, -1):
                    kind, until = name if name in BOILERPLATE else hint, end_of(k, name)
        if name in MAIN and kind is None:
            main = max(0, main - 1) if closing else main + 1
            marked = True
        found.append(Piece(name, None, 0, main > 0, beside or kind is not None))
    add_text(len(html))
    return found, marked


@dataclass(frozen=True)
class ContentWeights:
    """What a word scores by where it stands, and what a tag costs by its name."""

    word: dict[str, float]
    tag: dict[str, float]

    def extract(self, html: str | None) -> str:
        """The main text: one line per block, white space as single spaces."""
        parts, marked = pieces(html or "")
        best = total = 0.0
        start = low = high = 0
        for k, piece in enumerate(parts):
            if piece.main and piece.beside:
                continue  # left out below, and no reason to leave out what stands around it
            if piece.text is None:
                total -= self.tag.get(piece.kind, 0.5)
            elif marked and not piece.main:
                total -= piece.words
            else:
                total += piece.words * self.word.get(piece.kind, -1.0)
            if total <= 0:
                total, start = 0.0, k + 1
            elif total > best:
                best, low, high = total, start, k + 1
        lines, line = [], []
        for piece in parts[low:high]:
            if piece.text is not None:
                if piece.kind == "text" and (piece.main or not marked):
                    line.append(piece.text)
            elif piece.kind == "br":
                line.append(" ")
            elif piece.kind not in INLINE:
                lines.append("".join(line))
                line = []
        lines.append("".join(line))
        return "\n".join(x for x in (" ".join(x.split()) for x in lines) if x)


def learn_weights(pages: DataFrame) -> ContentWeights:
    """Count words and tags inside and outside the main part, on at most LEARNING_PAGES pages that mark one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for html in batch.column(0).to_pylist():
                parts, marked = pieces(html)
                for piece in parts if marked else ():
                    (inside if piece.main else outside)[(piece.text is not None, piece.kind)] += piece.words or 1
            keys = sorted(inside.keys() | outside.keys())
            columns = [[k[0] for k in keys], [k[1] for k in keys], [inside[k] for k in keys], [outside[k] for k in keys]]
            types = [pa.bool_(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["is_text", "kind", "inside", "outside"])

    marking = pages.where("html ilike '%<article%' or html ilike '%<main%'").select(F.col("html").alias("text"))
    counts = per_label_sample(marking, F.lit("marked"), LEARNING_PAGES).mapInArrow(count, "is_text boolean, kind string, inside long, outside long").groupBy("is_text", "kind")
    # The learning pages are few, and so are their kinds of tags.
    rows = counts.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    # One mark is worth a few words, so that kinds never seen keep a sensible weight.
    word = {"text": 1.0} | {r.kind: max(-2.0, min(1.0, log((r.inside + 1) / (r.outside + 5)))) for r in rows if r.is_text and r.kind != "text"}
    tag = {r.kind: max(0.05, min(2.0, 0.3 * log(1 + (r.outside + 1) / (r.inside + 1)))) for r in rows if not r.is_text}
    return ContentWeights(word, tag)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded and blocks are joined by line feeds. NULL and empty pages,
    and pages without any content, have an empty text. Other columns are ignored.
    """
    weights = learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [weights.extract(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
