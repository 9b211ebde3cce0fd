"""Main text of web pages by a graphical model over the page's tree.

Every element is either main text or not. Its tag, its attribute names, the
length of its text and its share of link text speak for one or the other; a
table of parent-child potentials says how often the two agree. Sum-product messages passed up the
tree and down again give each element's probability, exactly, for whole
batches of pages at once. The weights are learned from labelled pages by
gradient ascent on the likelihood.

The text of the elements that are more likely main text than not is returned
in page order. Character references are decoded, white space inside a block
becomes one space, and blocks are joined by one space. A null or empty page,
or one without main text, gives an empty string.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scrutin.llm.bpe import texts_of
from scrutin.llm.labelled_pages import labelled_pages

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NOT_TEXT = {"script", "style", "noscript", "template", "title", "head", "svg", "iframe", "object"}
# Elements that can stand in a head; any other one, or text, ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# "/>" ends these; it means nothing on an HTML element.
FOREIGN = {"svg", "math"}
# Elements that end when another of the listed ones starts, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
CONTAINERS = {"ul", "ol", "dl", "table", "select", "div", "article", "section", "body", "td", "th", "blockquote", "aside", "main"}
# Text in these counts as running text of the element around them.
FLOW = INLINE | {"p", "pre"}
# Lengths of text, in characters, that the model tells apart.
LENGTHS = [1, 16, 48, 128, 384, 1152, 3456]
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The elements of a page in order, and its pieces of text with the element each stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.features, self.marks = [-1], [["root"]], [None]
        self.text: list[tuple[int, str]] = []
        self.open = [(0, "root")]
        # Where each tag is open, and where the elements that aren't inline are.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks = [0]
        self.hidden = 0
        self.feed(html)
        self.close()

    def _last(self, tags: set[str]) -> int:
        """Place of the innermost open element with one of these tags, 0 if there is none."""
        return max([self.places[tag][-1] for tag in tags if self.places.get(tag)], default=0)

    def _end(self, at: int) -> None:
        for _, tag in self.open[at:]:
            self.places[tag].pop()
            self.hidden -= tag in NOT_TEXT
            if tag not in INLINE:
                self.blocks.pop()
        del self.open[at:]

    def _end_head(self) -> None:
        if self.places["head"]:
            self._end(self.places["head"][0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1][1] == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag not in INLINE:
            self.text.append((0, " "))
            for closes in [{"p"} if tag in BLOCKS else set(), ENDS.get(tag, set())]:
                at = self._last(closes)
                if at and at >= self._last(CONTAINERS - ({"td", "th"} if tag == "tr" else set())):
                    self._end(at)
        if tag in VOID:
            return
        node = len(self.parent)
        self.parent.append(self.open[-1][0])
        names = [w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in NAME.findall(v)]
        self.features.append(["tag " + tag, *sorted({"name " + w for w in names})])
        self.marks.append(next((v for k, v in attrs if k == "data-main"), None))
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((node, tag))
        self.hidden += tag in NOT_TEXT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.text.append((0, " "))
        # An inline element's end tag does not reach past the block it stands in.
        at = self._last({tag})
        if at and (tag not in INLINE or at > self.blocks[-1]):
            self._end(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append((self.open[-1][0], data))


class Forest:
    """The trees of several pages as arrays, grouped by depth for message passing."""

    def __init__(self, pages: list[Page], index: dict[str, int]):
        starts = np.cumsum([0, *[len(p.parent) for p in pages]])
        self.starts = starts
        self.parent = np.array([q + s if q >= 0 else -1 for p, s in zip(pages, starts.tolist()) for q in p.parent])
        depth = np.zeros(len(self.parent), dtype=np.int32)
        length, linked, running = np.zeros(len(self.parent)), np.zeros(len(self.parent)), np.zeros(len(self.parent))
        node, feature = [], []
        for p, start in zip(pages, starts.tolist()):
            in_link, around = [False] * len(p.parent), list(range(len(p.parent)))
            for i, (up, names) in enumerate(zip(p.parent, p.features)):
                tag = names[0][4:]
                if up >= 0:
                    depth[start + i] = depth[start + up] + 1
                    in_link[i] = in_link[up] or tag == "a"
                    if tag in FLOW:
                        around[i] = around[up]
            for i, t in p.text:
                if i and (size := len(t.strip())):
                    length[start + i] += size
                    if in_link[i]:
                        linked[start + i] += size
                    else:
                        running[start + around[i]] += size
            for i, (names, held) in enumerate(zip(p.features, running[start : start + len(p.parent)].tolist())):
                known = [name for name in names if name in index]
                if len(known) < 2:
                    known.append("plain " + names[0])
                if held >= LENGTHS[1]:  # a wrapper with text of its own is another thing than one without
                    known += ["text in " + name for name in known]
                known = [index[name] for name in known if name in index]
                node += [start + i] * len(known)
                feature += known
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, np.searchsorted(depth[by_depth], np.arange(1, int(depth.max(initial=0)) + 1)))[1:]
        for level in reversed(self.levels):  # text of everything inside
            np.add.at(length, self.parent[level], length[level])
            np.add.at(linked, self.parent[level], linked[level])
        mostly_links = np.flatnonzero(linked > 0.5 * np.maximum(length, 1))
        most = np.array([a + running[a:b].argmax() for a, b in zip(starts, starts[1:])], dtype=np.int64)
        every = np.arange(len(self.parent))
        self.node = np.concatenate([np.array(node, dtype=np.int64), mostly_links, most, every, every])
        sizes = [2 + np.digitize(length, LENGTHS), 3 + len(LENGTHS) + np.digitize(running, LENGTHS)]
        self.feature = np.concatenate([np.array(feature, dtype=np.int64), np.zeros(len(mostly_links), dtype=np.int64), np.ones(len(most), dtype=np.int64), *sizes])


class TextModel:
    """Weights of element features and of parent-child pairs."""

    def __init__(self, index: dict[str, int]):
        self.index = index
        self.weight = np.zeros(len(index))
        self.pair = np.zeros((2, 2))

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text for every element, and of each (parent, child) state for every element but roots."""
        n = len(forest.parent)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(forest.node, self.weight[forest.feature], minlength=n)
        up, sent = own.copy(), np.zeros((n, 2))
        for level in reversed(forest.levels):
            sent[level] = np.logaddexp(self.pair[:, 0] + up[level, :1], self.pair[:, 1] + up[level, 1:])
            np.add.at(up, forest.parent[level], sent[level])
        total, pairs = up.copy(), np.zeros((n, 2, 2))
        for level in forest.levels:
            rest = total[forest.parent[level]] - sent[level]
            joint = rest[:, :, None] + self.pair + up[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            pairs[level] = np.exp(joint) / np.exp(joint).sum(axis=(1, 2), keepdims=True)
            down = np.logaddexp(rest[:, :1] + self.pair[0], rest[:, 1:] + self.pair[1])
            total[level] = up[level] + down - down.max(axis=1, keepdims=True)
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), pairs

    def text(self, pages: list[Page]) -> list[str]:
        forest = Forest(pages, self.index)
        main = (self.beliefs(forest)[0] > 0.5).tolist()
        return [" ".join("".join([t for i, t in p.text if i == 0 or main[s + i]]).split()) for p, s in zip(pages, forest.starts.tolist())]


def train(pages: list[str] | None = None, rounds: int = 200, rate: float = 0.3, penalty: float = 1e-4) -> TextModel:
    """Learn from pages with ``data-main`` marks (default: the labelled pages of this package)."""
    parsed = [Page(p) for p in (pages if pages is not None else labelled_pages())]
    names = sorted({f for p in parsed for fs in p.features for f in fs})
    measured = ["mostly links", "most running text", *[f"{kind} {n}" for kind in ("length", "running") for n in [0, *LENGTHS]]]
    names += ["plain " + name for name in names if name.startswith("tag ")]
    model = TextModel({name: i for i, name in enumerate([*measured, *names, *["text in " + name for name in names]])})
    forest = Forest(parsed, model.index)
    truth = []
    for p in parsed:
        own: list[float] = []
        for up, mark in zip(p.parent, p.marks):
            own.append(float(mark == "yes") if mark else own[up] if up >= 0 else 0.0)
        truth += own
    truth = np.array(truth)
    inner = forest.parent >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parent[inner]].astype(int), truth[inner].astype(int)), 1)
    moments = [np.zeros(len(model.weight) + 4) for _ in range(2)]
    for step in range(1, rounds + 1):
        main, pairs = model.beliefs(forest)
        slope = np.bincount(forest.feature, (truth - main)[forest.node], minlength=len(model.weight))
        slope = np.concatenate([slope, (seen - pairs.sum(axis=0)).ravel()]) / len(parsed)
        slope -= penalty * np.concatenate([model.weight, model.pair.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.weight += move[:-4]
        model.pair += move[-4:].reshape(2, 2)
    return model


def main_text(html: Column | str, model: TextModel) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[str] = []
            for at in range(0, len(batch), 100):
                out += model.text([Page(h) for h in texts_of(batch.slice(at, 100))])
            yield pa.array(out, type=pa.string())

    return extract(F.col(html) if isinstance(html, str) else html)
