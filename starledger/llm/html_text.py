"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root. Per path, the text
length and the punctuation of its pieces are added up; article text has long,
punctuated pieces, navigation and notices have short, bare ones. Both ratios
are smoothed along the page and with the enclosing path, multiplied, and paths
above a share of the page's mean are content. Names like "advert" lower the
score of what they hold; only elements like ``nav`` are left out unseen.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table

# Attributes up to the end of a tag. A quote that no white space or tag end
# follows closes nothing; a tag with such a quote ends at the first ">".
ATTRIBUTES = r"(?:(?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))*>|[^>]*>)"
# A comment, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b{ATTRIBUTES}"
    rf".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})|<[!?][^>]*>",
    re.S | re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike"
                   " strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
OUTSIDE = frozenset("head nav header footer aside form button select option menu dialog".split())
# Words in class, id or role names of boxes around the article.
BOXES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget"
    " complementary contentinfo search".split())
# Last parts of names that say nothing about what an element holds.
PLAIN = frozenset("area bar block body box container content inner item items list section text wrap wrapper".split())
# What is left of the score of text in an element whose name calls it a box,
# and in one whose name only begins with such a word.
BOX_WEIGHT, MAYBE_WEIGHT = 0.01, 0.2
# The same for text outside the main part or articles of a page that has them.
AROUND_WEIGHT = 0.3
# First parts of names that tell what an element has or lacks, not what it is.
ABOUT = frozenset("no not has have with without hide show".split())
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SCOPES = frozenset("ul ol table dl div section article body select".split())
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr"
                   " main nav ol p pre section table ul".split())
LISTS = frozenset("ul ol dl table".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
SMOOTHING = np.array([0.25, 0.5, 0.25])
# Share of the page's mean score, weighted by text, that a path must reach.
THRESHOLD = 0.1


class Piece(NamedTuple):
    """A block of text with its path of tags, where these elements begin, and
    what their names and place leave of its score."""

    path: tuple[str, ...]
    text: str
    places: tuple[int, ...]
    weight: float = 1.0


def name_weight(attributes: str) -> float:
    """How far the names of an element lower the score of its text. Names like
    ``no-sidebar`` do not."""
    weight = 1.0
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if parts and parts[0] not in ABOUT:
            while len(parts) > 1 and parts[-1] in PLAIN:
                parts.pop()
            weight = min(weight, BOX_WEIGHT if parts[-1] in BOXES else MAYBE_WEIGHT if parts[0] in BOXES else 1.0)
    return weight


def pieces(page: str) -> list[Piece]:
    """Text blocks in page order, without elements that never hold article
    text. A name does not count if its element holds the main part or first
    article of the page or, without these, most paragraph text."""
    found: list[Piece] = []
    stack: list[tuple[str, bool, int]] = []
    path: tuple[str, ...] = ()
    places: tuple[int, ...] = ()
    text: list[str] = []
    named: dict[int, float] = {}
    holders: set[int] = set()
    hidden, at, marked = 0, 0, False

    def flush() -> None:
        block = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if block:
            found.append(Piece(path, block, places))

    def pop(to: int) -> None:
        nonlocal hidden, path, places
        hidden -= sum(box for _, box, _ in stack[to:])
        del stack[to:]
        path = tuple(tag for tag, _, _ in stack if tag not in INLINE)
        places = tuple(place for tag, _, place in stack if tag not in INLINE)

    for mark in MARKUP.finditer(page):
        if not hidden:
            text.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if mark[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    pop(i)
                    break
            continue
        closes = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        for i in range(len(stack) - 1, -1, -1) if closes else ():
            if stack[i][0] in closes:
                pop(i)
                break
            if stack[i][0] in SCOPES:
                break
        if tag not in VOID and not mark[4].endswith("/>"):
            weight = name_weight(mark[4][:-1]) if tag not in INLINE and tag not in ("html", "body", "main") else 1.0
            box = tag in OUTSIDE
            if not hidden and (tag == "main" or tag == "article" and not marked and weight == 1):
                holders.update(places)
                marked = True
            if weight < 1 and tag != "article":
                named[at] = weight
            stack.append((tag, box, at))
            hidden += box
            if tag not in INLINE:
                path, places = (*path, tag), (*places, at)
    if not hidden:
        text.append(page[at:])
    flush()
    if named and not marked:
        sizes = [(len(piece.text), piece.places) for piece in found if piece.path[-1:] == ("p",)]
        half = sum(size for size, _ in sizes) / 2
        holders.update(box for box in named if sum(size for size, own in sizes if box in own) > half)

    def weight(piece: Piece) -> float:
        around = AROUND_WEIGHT if marked and not {"main", "article"}.intersection(piece.path) else 1.0
        return min(around, *(named.get(place, 1.0) for place in piece.places if place not in holders), 1.0)

    return [piece._replace(weight=weight(piece)) for piece in found]


def content(found: list[Piece]) -> list[str]:
    """The blocks on paths whose smoothed and fused ratios mark content, and
    the lists and tables that belong to such text: their items are short, so
    the nearest enclosing element that holds paragraphs decides for them."""
    if not found:
        return []
    paths = [(piece.weight, *piece.path) for piece in found]  # a named box has paths of its own
    sizes = np.array([len(piece.text) for piece in found], float)
    marks = np.array([len(PUNCTUATION.findall(piece.text)) for piece in found], float)

    def ratios(values: np.ndarray) -> np.ndarray:
        """Mean per path, evened out with its neighbours on the page and with
        everything under the enclosing path."""
        own: dict[tuple, list[int]] = defaultdict(list)
        under: dict[tuple, list[int]] = defaultdict(list)
        for i, path in enumerate(paths):
            own[path].append(i)
            under[path[:-1]].append(i)
        mean = np.array([values[own[path]].mean() for path in paths])
        around = np.array([values[under[path[:-1]]].mean() for path in paths])
        return (np.convolve(np.pad(mean, 1, mode="edge"), SMOOTHING, mode="valid") + around) / 2

    score = ratios(sizes) * (1 + ratios(marks))
    by_path: dict[tuple, list[int]] = defaultdict(list)
    for i, path in enumerate(paths):
        by_path[path].append(i)
    least = THRESHOLD * np.average(score, weights=sizes)
    chosen = {path for path, own in by_path.items() if path[0] * score[own].mean() >= least}
    holds: dict[tuple[int, ...], bool] = {}
    for piece, path in zip(found, paths):
        if piece.path[-1:] == ("p",) and not LISTS.intersection(piece.path):
            holds[piece.places[:-1]] = holds.get(piece.places[:-1], False) or path in chosen

    def belongs(piece: Piece) -> bool:
        outer = next((i for i, tag in enumerate(piece.path) if tag in LISTS), 0) if piece.weight == 1 else 0
        return next((holds[piece.places[:i]] for i in range(outer, 0, -1) if piece.places[:i] in holds), False)

    return [piece.text for piece, path in zip(found, paths) if path in chosen or belongs(piece)]


def extract(pages: DataFrame, key: str = "page_id", html: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Main text of every page: key, the columns to ``keep``, and ``text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order with one space between.
    A null or empty page, or one without article text, gives the empty text.
    Broken markup is read as far as it goes. Repeated rows stay repeated, and
    other columns are not read.
    """

    def work(batch: pa.RecordBatch):
        texts = [" ".join(content(pieces(page or ""))) for page in batch.column("html").to_pylist()]
        yield {f"c{i}": batch.column(i) for i in range(len(kept))} | {"text": texts}

    kept = [key, *keep]
    kinds = [pages.schema[c].dataType.simpleString() for c in kept]
    read = pages.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)], F.col(html).alias("html"))
    out = map_slices(read, work, ", ".join([*(f"c{i} {k}" for i, k in enumerate(kinds)), "text string"]))
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in characters."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
