"""Main text of web pages, chosen block by block with a conditional random field.

A page is read into its leaf blocks: stretches of text that no block element
interrupts. Each block is described by the elements around it, by telling words
in their class and id, by its own text (length, share of links, end mark) and by
its neighbours. A linear chain over the blocks, trained on labelled pages, decides
by Viterbi which belong to the main text, which to reader comments, and which to
the rest of the page.

A null or empty page has the text "". White space inside a block, no-break
spaces included, becomes one space.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from twinmark.llm import crf, labelled_pages, text_batches

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td "
    "textarea tfoot th thead tr ul".split()
)
_HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
# Start tags that can stand in a head; any other one, and text, ends it.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the same kind, or any other block for p, begins.
_SAME_ENDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}

_AROUND = (
    "article main nav header footer aside form section ul ol li table p blockquote pre figure label button textarea h1 h2 h3 h4 b dl figcaption"
).split()
# Words in class, id and role that tell what an element is for.
_WORDS = {
    "advert": "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored",
    "comment": "comment comments commentlist disqus discussion reply replies respond",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc",
    "side": "recommended related share sharing side sidebar social tags widget widgets",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "frame": "copyright footer head header legal logo masthead",
    "text": "article body content entry main post story text",
}
_MEANING = {word: meaning for meaning, words in _WORDS.items() for word in words.split()}
_NAMES = {name: i for i, name in enumerate([*_AROUND, *(f".{m}" for m in _WORDS)])}
_SPLIT = re.compile(r"[^a-z]+")
_ON_COMMENTS = re.compile(r"comment|kommentar|comentario|repl(y|ies)|antwort|respuesta|réponse", re.IGNORECASE)
_WORD_LEVELS, _LINK_LEVELS = (2, 5, 10, 20, 40), (0.01, 0.3, 0.7)

# States of the chain, as ``data-main`` and ``data-comment`` mark them.
_REST, _MAIN, _COMMENT = range(3)


@dataclass(frozen=True)
class _Element:
    """An open element: its tag and what holds for the text inside."""

    tag: str
    names: frozenset[int] = frozenset()
    hidden: bool = False
    linked: bool = False
    state: int = _REST


class _Page(HTMLParser):
    """Leaf blocks of a page: text, characters inside links, names around, and the state of labelled pages."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, frozenset[int], int]] = []
        self.open = [_Element("")]
        # Places of the open elements of each tag, and of all block elements.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.around = [0]
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = self.open[self.around[-1]]
            self.blocks.append((text, self.linked, element.names, element.state))
        self.parts.clear()
        self.linked = 0

    def leave(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``until`` lies inside."""
        place = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if place > max((self.places[tag][-1] for tag in until if self.places[tag]), default=0):
            for element in self.open[place:]:
                self.places[element.tag].pop()
            del self.open[place:]
            while self.around[-1] >= place:
                self.around.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.leave(("head",))
        if tag == "br":
            self.parts.append(" ")
        if tag in _BLOCKS:
            self.flush()
            if tag == "body":
                self.leave(("head",))
            self.leave(("p",), ("table", "button", "body"))
            if tag in _SAME_ENDS:
                self.leave(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), _SAME_ENDS[tag])
        if tag in _VOID:
            return
        outer = self.open[-1]
        names, state = outer.names, outer.state
        own = {tag} if tag in _NAMES else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                own |= {f".{_MEANING[word]}" for word in _SPLIT.split(value.lower()) if word in _MEANING}
            elif name in ("data-main", "data-comment"):
                state = _MAIN if name == "data-main" else _COMMENT
        if own:
            names = names | {_NAMES[name] for name in own}
        self.places[tag].append(len(self.open))
        if tag in _BLOCKS:
            self.around.append(len(self.open))
        self.open.append(_Element(tag, names, outer.hidden or tag in _HIDDEN, outer.linked or tag == "a", state))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.flush()
        self.leave((tag,))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.leave(("head",))
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.linked += len(data) if self.open[-1].linked else 0


def _features(pages: list[list[tuple[str, int, frozenset[int], int]]]) -> np.ndarray:
    """One row per block of all pages: names around it, its text, its neighbours' text, and where in the page it stands."""
    blocks = [block for page in pages for block in page]
    lengths = np.array([len(page) for page in pages])
    around = np.zeros((len(blocks), len(_NAMES)), np.float32)
    for row, (_, _, names, _) in zip(around, blocks):
        row[list(names)] = 1
    words = np.array([text.count(" ") + 1 for text, *_ in blocks])
    links = np.array([linked / len(text) for text, linked, *_ in blocks])
    own = [words > level for level in _WORD_LEVELS] + [links > level for level in _LINK_LEVELS]
    own += [np.array([text[-1] in ".!?:\"" for text, *_ in blocks])]
    own = np.stack(own, 1).astype(np.float32)
    first = np.zeros(len(blocks) + 1, bool)
    first[np.cumsum(lengths)] = first[0] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]], after[first[1:]] = 0, 0
    # An article or main element somewhere in the page says much about what stands outside it.
    page = np.repeat(np.arange(len(pages)), lengths)
    outside = []
    for name in ("article", "main", "h1"):
        inside = around[:, _NAMES[name]]
        outside.append((np.bincount(page, inside, len(pages)) > 0)[page] & (inside == 0))
    titles = np.array([len(text) < 40 and bool(_ON_COMMENTS.search(text)) for text, *_ in blocks])
    seen = np.cumsum(titles)
    below_title = seen > np.repeat((seen - titles)[np.cumsum(lengths)[lengths > 0] - lengths[lengths > 0]], lengths[lengths > 0])
    marks = [np.array(["©" in text for text, *_ in blocks]), titles, below_title]
    rest = np.stack([*outside, *marks, first[:-1], first[1:], np.ones(len(blocks), bool)], 1)
    return np.hstack([around, own, before, after, rest.astype(np.float32)])


@cache
def train(pages: tuple[str, ...] | None = None) -> crf.ChainModel:
    """Fit the chain on pages whose main text is marked; by default on :func:`labelled_pages.all_pages`."""
    found = [_Page(html).blocks for html in pages or labelled_pages.all_pages()]
    states = np.array([state for page in found for *_, state in page])
    return crf.train(_features(found), states, np.array([len(page) for page in found]), n_states=3, penalty=0.3, rounds=200)


def main_texts(model: crf.ChainModel, pages: list[str | None]) -> list[str]:
    """Main text of every page: its blocks in page order, one per line."""
    found = [_Page(html).blocks if html else [] for html in pages]
    if not any(found):
        return [""] * len(pages)
    chosen = iter(crf.best_path(model, _features(found), np.array([len(page) for page in found])).tolist())
    return ["\n".join(text for text, *_ in page if next(chosen) == _MAIN) for page in found]


def with_main_text(pages: DataFrame, model: crf.ChainModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` plus the main text of every whole page."""
    return text_batches.with_columns(
        pages, html_col, [StructField(text_col, StringType())], lambda html: [pa.array(main_texts(model, html.to_pylist()), pa.string())]
    )
