"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks: stretches of text between tags like ``<p>`` or ``<li>``.  Blocks within menus,
footers, forms, adverts, comments and the like are no candidates.  The first pass decides what it can: a block
that is mostly links is no content, a long one with many stop words is.  The second pass gives every other
block the label of its nearest decided neighbour; the edges of an ``<article>`` or ``<main>`` count as content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import field, packed, slices
from vaultweave.llm.markup import events

LONG = 80  # characters from which a block can be content by its stop words alone
STOPPED = 0.2  # share of stop words from which a long block is content
LINKED = 0.5  # share of linked characters above which a block is no content

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on one or our
she so some such than that the their them then there these they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die doch du durch ein eine einem einen einer er es für hat ich ihr im in ist
ja kann man mit nach nicht noch nur oder sein sich sie sind so über um und uns von vor war was wenn wie wir wird zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou par pas plus pour qu que qui sa se
ses son sont sur un une vous à été être
al como con cuando de del el ella en entre era es esta este esto fue ha hay la las lo los más me muy no o para pero por que se ser si sin sobre
son su sus también un una uno y ya
""".split())
WORD = re.compile(r"[^\W\d_]+")

BREAKING = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Breaking elements that stay open until their closing tag or that of an element around them.
NESTING = BREAKING - HEADINGS - {"p", "li", "dt", "dd", "hr", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "legend", "summary"}
NESTING |= {"noscript", "template", "svg", "button", "select", "object", "audio", "video", "canvas"}
ASIDE = frozenset("nav header footer aside form head menu dialog noscript template svg button select object audio video canvas".split())
UNSEEN = frozenset("script style textarea title iframe noembed noframes".split())
MAIN = frozenset(("article", "main"))

# Words in the classes, id or role of an element that holds something else than the article.
HINTS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar widget widgets menu nav navbar navigation
breadcrumb breadcrumbs header masthead footer contentinfo complementary cookie cookies consent gdpr notice notices alert popup modal overlay newsletter
subscribe subscription signup login search share sharing social related recommended pagination pager toolbar copyright disclaimer""".split())
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
ABOUT_LAYOUT = frozenset("has with no without".split())  # as in "has-sidebar", which names the page's layout
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""")


@dataclass(slots=True)
class Block:
    text: str
    linked: float  # share of linked characters
    prose: bool  # a paragraph or heading
    region: int  # which article it stands in; 0 for none
    content: bool | None = None  # None until decided


def hinted(attributes: str, hints: frozenset[str]) -> bool:
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = set(re.split(r"[^a-z]+", name))
            if parts & hints and not parts & ABOUT_LAYOUT:
                return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, without those in elements that hold something else than the article."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool | str, int]] = []  # name, then what held around it: whether it is left out, region
    open_names: Counter[str] = Counter()
    left_out, region, regions, prose, skip = False, 0, 0, False, False  # left_out is "comments" within these
    pieces: list[str] = []
    linked, link = 0, None  # linked characters of this block; how many elements were open when the link began

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked / max(sum(map(len, pieces)), 1), prose, region))
        pieces.clear()
        linked = 0

    for kind, value, attributes in events(page):
        if kind == "text":
            if not (left_out or skip):
                text = html.unescape(value)
                pieces.append(text)
                linked += len(text) if link is not None else 0
            skip = False
            continue
        if kind == "open" and value in UNSEEN:
            skip = True  # its content is the next text
        elif value == "a":
            link = len(open_elements) if kind == "open" else None
        elif value == "br":
            pieces.append(" ")
        elif value in BREAKING or value in NESTING:
            finish()
            prose = kind == "open" and (value == "p" or value in HEADINGS)
            if value not in NESTING:
                continue
            if kind == "open":
                open_elements.append((value, left_out, region))
                open_names[value] += 1
                comments = hinted(attributes, COMMENTS)
                if value in MAIN and not comments and left_out != "comments":
                    regions += 1
                    left_out, region = False, regions
                elif comments:
                    left_out = "comments"
                elif not left_out and value not in ("html", "body"):
                    left_out = (value in ASIDE and not (value == "header" and region)) or hinted(attributes, HINTS) or bool(HIDDEN.search(attributes))
            elif open_names[value]:
                name = None
                while name != value:
                    name, left_out, region = open_elements.pop()
                    open_names[name] -= 1
                link = None if link is not None and link > len(open_elements) else link
    finish()
    return blocks


def decide(block: Block) -> bool | None:
    """First pass: what link density, length and stop words say about a block alone."""
    if block.linked > LINKED and not (block.prose and block.region):
        return False
    if len(block.text) >= LONG:
        words = WORD.findall(block.text.lower())
        if words and sum(map(STOP_WORDS.__contains__, words)) >= STOPPED * len(words):
            return True
    return None


def inherit(blocks: list[Block], edge: bool | None) -> None:
    """Second pass, over the blocks of one region: the nearest decided neighbour's label.

    Between two as near, a paragraph, a heading and any part of an article is content, and the rest is not.
    ``edge`` is what the places before the first and after the last block count as.  Without any decided
    neighbour a block is content.
    """
    decided = [edge, *[b.content for b in blocks], edge]
    before: list[int | None] = []
    last = None
    for k, label in enumerate(decided):
        last = k if label is not None else last
        before.append(last)
    after = None
    for k in range(len(decided) - 1, 0, -1):
        after = k if decided[k] is not None else after
        if k <= len(blocks) and decided[k] is None:
            leaning = blocks[k - 1].prose or edge is True
            near = [(abs(k - n), decided[n] != leaning, decided[n]) for n in (before[k], after) if n is not None]
            blocks[k - 1].content = min(near)[2] if near else True


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by single spaces."""
    blocks = blocks_of(page)
    regions: dict[int, list[Block]] = {}
    for block in blocks:
        block.content = decide(block)
        regions.setdefault(block.region, []).append(block)
    for region, members in regions.items():
        inherit(members, True if region else None)
    size = lambda inside: sum(len(b.text) for b in blocks if b.content and bool(b.region) == inside)
    marked = size(True) >= size(False)  # else the page's articles are only teasers, or there are none
    return " ".join(b.text for b in blocks if b.content and bool(b.region) == marked)


def extracted(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Each page as struct ``row`` with its main ``text``, empty if it has none.

    Character references are decoded and white space within a block becomes one space.  A null page counts as
    empty.  Pages are scanned whole, in time proportional to their length.
    """
    rows = packed(pages)
    result = rows.select("row", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            texts = [main_text(page.as_py() or "") for page in field(batch, html_column)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    return rows.mapInArrow(run, result)
