"""Main text of web pages as the maximum-scoring run of words and tags.

A page is a sequence of words and tags. Words score by what their enclosing elements suggest
(an article, a sidebar, an advert), tags score negative, and one linear scan finds the
contiguous run with the highest sum. Blocks inside that run which belong to page furniture,
such as reader comments in an article, are left out.

The weights come from labelled pages: any table of html and main text serves, and
`labelled_pages` builds a small one from common page layouts.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = "head script style noscript template textarea select button svg math iframe object canvas audio video"
#: Elements that run inside a line of text; all others end the block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
#: Elements without content or an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{'|'.join(SILENT.split())})(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=silent)\s*>|(?=<body[\s>])|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that say nothing about their content; only their class names count.
NEUTRAL = set("html body div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th section".split())
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names such as `has-sidebar` say how the page is laid out, not what the element holds.
LAYOUT_NAME = re.compile(r"(?:has|with|without|no)(?:[-_]|(?=[A-Z]))\S*")

#: Marks of elements that hold no article even if most of a page lies in them.
NEVER_ARTICLES = set("nav aside header footer .nav .navbar .menu .comment .reply .footer .cookie".split())

#: Most that furniture between two parts of an article costs, however long it is.
MOST_GAP = 1.0


class Block(NamedTuple):
    """A run of text between block tags, the marks of its ancestors, and the tags before it."""

    text: str
    marks: frozenset[str]
    tags: tuple[str, ...]


def marks_of(tag: str, attributes: str) -> frozenset[str]:
    """The tag name if it tells something, and each word of class, id and role in the singular."""
    marks = set() if tag in NEUTRAL else {tag}
    if attributes and tag not in ("html", "body"):  # theirs describe the whole page
        for values in NAMING.findall(attributes):
            for part in NAME_PART.findall(LAYOUT_NAME.sub(" ", "".join(values))):
                marks.add("." + part.lower().removesuffix("s"))
    return frozenset(marks)


def page_blocks(page: str | None) -> list[Block]:
    """Split a whole page into blocks; unclosed and misplaced tags are tolerated."""
    page = page or ""
    blocks: list[Block] = []
    open_elements: list[tuple[str, frozenset[str]]] = []
    marks: frozenset[str] = frozenset()
    pieces: list[str] = []
    tags: list[str] = []
    position = 0

    def close_block() -> None:
        nonlocal tags
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, marks, tuple(tags)))
            tags = []

    for token in TOKEN.finditer(page):
        pieces.append(page[position : token.start()])
        position = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["silent"]:
                pieces.append(" ")
            continue
        if tag in INLINE:
            continue
        close_block()
        tags.append(tag)
        if tag in VOID or tag == "p":  # a paragraph adds no mark, and many are never closed
            continue
        if not token["end"]:
            marks = marks | marks_of(tag, token["attributes"])
            open_elements.append((tag, marks))
        elif any(name == tag for name, _ in open_elements):
            while open_elements.pop()[0] != tag:
                pass
            marks = open_elements[-1][1] if open_elements else frozenset()
    pieces.append(page[position:])
    close_block()
    return blocks


class ContentModel(NamedTuple):
    """Score of a word = bias + weights of its marks; `tags` gives the (negative) tag scores."""

    bias: float
    marks: dict[str, float]
    tags: dict[str, float]

    def word_score(self, block: Block) -> float:
        return self.bias + sum(self.marks.get(mark, 0.0) for mark in block.marks)

    def best_run(self, blocks: list[Block]) -> list[Block]:
        """Blocks of content in the run with the highest sum.

        Words add their scores. The tags and the furniture between two blocks of content cost
        something, `MOST_GAP` at most, so a long list does not cut an article in two.
        """
        best, total, gap = 0.0, 0.0, 0.0
        run: list[int] = []
        first, last = 0, 0
        for at, block in enumerate(blocks):
            score = self.word_score(block)
            gap -= sum(self.tags.get(tag, -0.01) for tag in block.tags)
            if score <= 0:
                gap -= max(score, -1.0)
                continue
            total -= min(gap, MOST_GAP)
            gap = 0.0
            if total <= 0:
                total, run = 0.0, []
            total += score * (block.text.count(" ") + 1)
            run.append(at)
            if total > best:
                best, first, last = total, run[0], at
        return [block for block in blocks[first : last + 1] if self.word_score(block) > 0] if best else []

    def extract(self, page: str | None) -> str:
        """Main text of a whole page: its blocks joined by blanks, empty if there is none.

        An article can lie in an element that is named like furniture, such as a form around
        the whole page. So if next to nothing is found, names that hold for most of the text
        are taken to describe the page, and the search runs again without them.
        """
        blocks = page_blocks(page)
        found = self.best_run(blocks)
        sizes = [block.text.count(" ") + 1 for block in blocks]
        if sum(block.text.count(" ") + 1 for block in found) * 20 < sum(sizes):
            spread = Counter()
            for block, size in zip(blocks, sizes):
                spread.update(dict.fromkeys(block.marks, size))
            wide = {mark for mark, size in spread.items() if size * 2 > sum(sizes)} - NEVER_ARTICLES
            if wide:
                found = self.best_run([block._replace(marks=block.marks - wide) for block in blocks])
        return " ".join(block.text for block in found)


def fit_content(pages: Iterable[tuple[str, str]], steps: int = 1_000) -> ContentModel:
    """Learn from (html, main text): logistic regression for the marks, odds for the tags."""
    rows: list[tuple[frozenset[str], bool]] = []
    inside, outside = Counter(), Counter()
    for page, text in pages:
        for block in page_blocks(page):
            content = block.text in text
            rows.append((block.marks, content))
            (inside if content else outside).update(block.tags)
    names = {mark: at for at, mark in enumerate(sorted(set().union(*(marks for marks, _ in rows))))}
    features, truth = np.zeros((len(rows), len(names) + 1)), np.array([content for _, content in rows], float)
    features[:, -1] = 1.0
    for at, (marks, _) in enumerate(rows):
        features[at, [names[mark] for mark in marks]] = 1.0
    weights = np.zeros(len(names) + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-features @ weights)) - truth
        weights -= 8.0 * (features.T @ error / len(rows) + 1e-5 * weights)
    tags = {
        tag: min(-0.01, float(np.log((inside[tag] + 1) / (outside[tag] + 1))) / 10)
        for tag in inside.keys() | outside.keys()
    }
    return ContentModel(float(weights[-1]), {name: float(weights[at]) for name, at in names.items()}, tags)


#: Elements and class names of page furniture: menus, headers, footers, sidebars, notices,
#: adverts, forms and reader comments.
FURNITURE_TAGS = "nav aside form"
FURNITURE_NAMES = """
    nav navbar navigation menu breadcrumb sidebar widget complementary notice cookie consent alert
    warning popup modal ad advert advertisement sponsor sponsored promo promotion banner form search
    login newsletter subscribe signup comment reply response discussion share sharing social related
    recommended pagination pager toolbar
"""
#: The same for what stands around an article only; an article's own header holds its title.
FRAME_TAGS = "header footer"
FRAME_NAMES = "header masthead footer copyright contentinfo"
#: Elements and class names that hold the article itself.
CONTAINER_TAGS = "article main section div"
CONTAINER_NAMES = "content article main body post entry story text"


def labelled_pages() -> Iterator[tuple[str, str]]:
    """Small made-up pages: each container with each piece of furniture around and inside it."""
    bodies = [
        "<h1>{}</h1><p>{}</p><div><p>{}</p></div>",
        "<h2>{}</h2><ul><li>{}</li></ul><table><tr><td>{}</td></tr></table>",
    ]
    containers = [f"<{tag}>{{}}</{tag}>" for tag in CONTAINER_TAGS.split()]
    containers += [f'<div class="{name}">{{}}</div>' for name in CONTAINER_NAMES.split()]

    def furniture(tags: str, names: str) -> list[str]:
        text = "<p>other words</p><ul><li><a>more</a></li></ul>"
        return [f"<{tag}>{text}</{tag}>" for tag in tags.split()] + [
            f'<div class="{name}">{text}</div>' for name in names.split()
        ]

    anywhere, frame = furniture(FURNITURE_TAGS, FURNITURE_NAMES), furniture(FRAME_TAGS, FRAME_NAMES)
    content = ["content one", "content two", "content three"]
    for container, body in itertools.product(containers, bodies):
        inner = body.format(*content)
        for piece in anywhere:
            yield f"<body>{piece}{container.format(inner + piece)}{piece}</body>", " ".join(content)
        for piece in frame:
            yield f"<body>{piece}{container.format(inner)}{piece}</body>", " ".join(content)
    titled = "<article><header><h1>{}</h1></header><p>{}</p><p>{}</p></article>".format(*content)
    for piece in frame * len(containers):
        yield f"<body>{piece}{titled}{piece}</body>", " ".join(content)


def main_text(page: Column, model: ContentModel | None = None) -> Column:
    """Main text of each whole page; empty for null pages and pages without any."""
    model = model or fit_content(labelled_pages())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(model.extract).astype(object)

    return extract(page)
