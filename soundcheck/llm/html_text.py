"""Extracting the main text of web pages with a graphical model over the page's tree.

Every element either belongs to the main text or does not.  Its tag (inline elements aside), the
words of its class, id and role, the same of what it stands in, how much text it has, and whether it consists of
links speak for one or the other, and so does its parent: a potential connects each element with its parent.  On a tree, sum-product message
passing, once up and once down, gives each element's exact probability given the whole page.
Training counts these features and parent-child pairs in labelled pages.

Text of elements more likely main than not is kept, in page order.  Character references are
decoded, white space inside a block becomes one space, and blocks are joined by line breaks.
Scripts, styles and the page's head have no text.  Tags are read as browsers do, stray quotes and missing ends
included, in time proportional to the page.  Null and empty pages give an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from soundcheck.llm.labelled_pages import PAGES, composed_pages

#: Where markup begins; other "<" are text.
_BEGIN = re.compile(r"<(?=[A-Za-z!?]|/[A-Za-z!?])|</>")
#: An attribute: a name, perhaps with a value, which may stand in quotes right after the "=" only.
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+""")
_TAG = re.compile(rf"<(/?+)([A-Za-z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE.pattern.replace('(', '(?:', 1).replace('("', '(?:"')})*+)>")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not text of the page.
SILENT = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "title"}
#: Elements inside a line of text; all others start and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Letters from which on an element's own text counts as a line, and as a paragraph.
LINE, PARAGRAPH = 30, 100
#: Elements that a new element of the listed kinds ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass
class Page:
    """Elements in page order: ``parent`` indices (the root's is -1) and ``features``; ``blocks`` of
    (element, text) pieces; ``marks``: labels given in the page itself."""

    parent: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    blocks: list[list[tuple[int, str]]] = field(default_factory=list)
    marks: dict[int, int] = field(default_factory=dict)


def parse(source: str) -> Page:
    """Read the page's elements and text; missing and surplus end tags are tolerated."""
    page = Page([-1], [[]])
    open_ones, block = [("", 0)], []
    size, linked, own, holder = [0], [0], [0], [0]
    is_open, endless, given = Counter(), set(), []
    at, links = 0, 0

    def element(tag: str, features: list[str]) -> int:
        number, parent = len(page.parent), open_ones[-1][1]
        page.parent.append(parent)
        page.features.append(features)
        for counts in (size, linked, own):
            counts.append(0)
        holder.append(holder[parent] if tag in INLINE and parent else number)
        if given:
            page.marks[number] = given[-1]
        return number

    def text(piece: str) -> None:
        if piece:
            if piece.isspace():
                block.append((open_ones[-1][1], piece))
                return
            # Text outside of all elements gets one of its own, as the whole page is no main text.
            at = open_ones[-1][1] or element("", ["<p>"])
            block.append((at, html.unescape(piece)))
            size[at] += len(piece)
            linked[at] += len(piece) * (links > 0)
            own[holder[at]] += len(piece)

    def end_block() -> None:
        nonlocal block
        if block:
            page.blocks.append(block)
            block = []

    def close(count: int) -> None:
        nonlocal links
        for _ in range(count):
            tag, number = open_ones.pop()
            is_open[tag] -= 1
            links -= tag == "a"
            size[page.parent[number]] += size[number]
            linked[page.parent[number]] += linked[number]

    def after(pattern: str, begin: int, inclusive: bool = True) -> int | None:
        """The place after (or of) the next match; what is missing once is not looked for again."""
        found = None if pattern in endless else re.compile(pattern, re.I).search(source, begin)
        if found is None:
            endless.add(pattern)
            return None
        return found.end() if inclusive else found.start()

    while begin := _BEGIN.search(source, at):
        text(source[at: begin.start()])
        match = _TAG.match(source, begin.start())
        if match is None:
            is_tag = source[begin.end(): begin.end() + 2].lstrip("/")[:1].isalpha()
            end = None if is_tag else after("-->" if source.startswith("<!--", begin.start()) else ">", begin.start())
            at = len(source) if end is None else end  # what never ends takes the rest of the page
            continue
        at = match.end()
        closing, tag, rest = match[1], match[2].lower(), match[3]
        if tag == "x-main":
            given = [] if closing else [1]
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            if is_open[tag]:
                close(1 + next(i for i, (name, _) in enumerate(reversed(open_ones)) if name == tag))
            continue
        if tag in SILENT:
            end = after(rf"</{tag}\s*>", at)
            body = after(r"<body\b", at, inclusive=False) if tag == "head" else None
            at = body if body is not None and (end is None or body < end) else end if end is not None else at if tag == "head" else len(source)
            continue
        if tag == "br":
            block.append((open_ones[-1][1], " "))
        if tag in VOID:
            continue
        for depth in range(len(open_ones) - 1, 0, -1):
            if tag in CLOSED_BY.get(open_ones[depth][0], ()) or open_ones[depth][0] == "p" and tag not in INLINE:
                close(len(open_ones) - depth)
                break
            if tag in INLINE or open_ones[depth][0] not in INLINE and open_ones[depth][0] != "p":
                break
        features = [] if tag in INLINE else [f"<{tag}>"]
        number = element(tag, features)
        for name, value in _ATTRIBUTE.findall(rest) if "=" in rest else ():
            if name.lower() in ("class", "id", "role"):
                features += {word.lower() for word in _TOKEN.findall(value)}
            elif name == "data-main" and value.strip("\"'") in ("0", "1"):
                page.marks[number] = int(value.strip("\"'"))
        links += tag == "a"
        is_open[tag] += 1
        open_ones.append((tag, number))
    text(source[at:])
    end_block()
    close(len(open_ones) - 1)
    named = [tuple(features) for features in page.features]
    for number, features in enumerate(page.features):
        if features and features[0][0] == "<":
            features += [f"in {name}" for name in named[holder[page.parent[number]]]]
            if linked[number] * 2 > size[number]:
                features.append("mostly links")
            elif own[number]:
                features.append("paragraph" if own[number] >= PARAGRAPH else "line" if own[number] >= LINE else "few words")
    return page


@dataclass
class TreeModel:
    """``evidence``: how much more often a feature occurs in main text than elsewhere; ``follow``: for
    a parent that is not main (0) and one that is (1), the chances of a child being so."""

    evidence: dict[str, float]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element to belong to the main text."""
        n = len(page.parent)
        here = []
        for features in page.features:
            ratio = 1.0
            for feature in features:
                ratio *= self.evidence.get(feature, 1.0)
            here.append([1.0, ratio])
        (f00, f01), (f10, f11) = self.follow
        below, message = [list(x) for x in here], [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            no, yes = below[i]
            up = (f00 * no + f01 * yes, f10 * no + f11 * yes)
            total = up[0] + up[1]
            message[i] = up = (up[0] / total, up[1] / total)
            parent = below[page.parent[i]]
            no, yes = parent[0] * up[0], parent[1] * up[1]
            total = no + yes
            parent[0], parent[1] = no / total, yes / total
        belief = [(below[0][0], 0.0)] * n  # the root holds the whole page and is not main text
        result = [0.0] * n
        for i in range(1, n):
            no, yes = belief[page.parent[i]]
            no, yes = no / max(message[i][0], 1e-300), yes / max(message[i][1], 1e-300)
            down = (no * f00 + yes * f10, no * f01 + yes * f11)
            no, yes = down[0] * below[i][0], down[1] * below[i][1]
            belief[i] = (no / (no + yes), yes / (no + yes))
            result[i] = belief[i][1]
        return result


def train(labelled: list[str], smoothing: float = 0.2, rounds: int = 60, rate: float = 0.1) -> TreeModel:
    """Learn from pages marked with ``data-main``.

    Counts of features and parent-child pairs make the first model.  Then the evidence is adjusted until
    the model's own marginals agree with the marks (the gradient of their likelihood).
    """
    seen, total, pairs, pages = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]], []
    for source in labelled:
        page = parse(source)
        labels = [0]
        for element in range(1, len(page.parent)):
            labels.append(page.marks.get(element, labels[page.parent[element]]))
            pairs[labels[page.parent[element]]][labels[element]] += 1
            seen[labels[element]].update(page.features[element])
            total[labels[element]] += 1
        pages.append((page, labels))
    evidence = {
        feature: ((seen[1][feature] + smoothing) / (total[1] + 2 * smoothing)) / ((seen[0][feature] + smoothing) / (total[0] + 2 * smoothing))
        for feature in seen[0] | seen[1]
    }
    model = TreeModel(evidence, tuple(tuple(x / sum(row) for x in row) for row in pairs))
    for _ in range(rounds):
        pull: Counter = Counter()
        for page, labels in pages:
            for features, label, chance in zip(page.features, labels, model.marginals(page)):
                for feature in features:
                    pull[feature] += label - chance
        for feature, difference in pull.items():
            evidence[feature] *= math.exp(rate * max(-5.0, min(5.0, difference)))
    return model


def main_text(source: str, model: TreeModel) -> str:
    page = parse(source)
    main = model.marginals(page)
    blocks = (" ".join("".join([piece for element, piece in block if main[element] > 0.5]).split()) for block in page.blocks)
    return "\n".join(block for block in blocks if block)


def _extractor(model: TreeModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", model) for source in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return extract


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    ``labelled`` pages (see ``labelled_pages``) replace those that the model otherwise learns from.
    """
    columns = pages.select(pages["page_id"].cast("long"), "url", "html")
    return columns.mapInArrow(_extractor(train(labelled or [*PAGES, *composed_pages()])), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
