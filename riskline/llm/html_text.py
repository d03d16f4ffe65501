"""Main text of web pages by tag-path ratios.

The path of open tags above a text tells its role: the paragraphs of an
article share one path, and so do the entries of a menu.  For each path the
mean text length and punctuation of its nodes are measured, smoothed over the
page and fused into one score.  Paths above the page's threshold hold
content, and the element around them all is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskline.llm.common import map_batches

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL,
)
ROLE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
ARTICLE = ("article", "main")
#: Elements that do not belong to an article's own text.
NOISE_TAGS = frozenset("nav footer aside button select menu dialog head".split())
NOISE_ROLES = frozenset(
    "ad ads advert advertisement banner sponsored promo nav navigation menu breadcrumb breadcrumbs sidebar footer "
    "cookie cookies consent notice popup newsletter subscribe share social related comment comments disqus form".split()
)
#: Words that a name may add to a noise word: "share-buttons" is noise, "share-price" is not.
FRAME_WORDS = frozenset(
    "area bar block bottom box button buttons container content group header inner item items left link links list "
    "main outer page panel post posts right row section site slot thread title top unit widget wrap wrapper".split()
)
#: Opening one of these ends an open element of the same group.
CLOSES = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dd", "option": "option"}
BREAKS_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
    "pre section table ul".split()
)
HEADING = re.compile("h[1-6]")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SMOOTHING = np.array([0.25, 0.5, 0.25])


BY_NAME, BY_TAG = 1, 2


@dataclass(eq=False)
class Element:
    tag: str
    path: int  # number of its path of block tags
    parent: Element | None
    level: int = 0  # where its nearest block element (or itself) lies among the open ones
    in_article: bool = False
    mark: int = 0  # BY_NAME or BY_TAG if it looks like noise
    named: bool = False  # whether its class, id or role says noise
    cleared: int = 0  # strongest kind of mark that was taken off it and all around it
    marked: Element | None = None  # the nearest marked element around it, or itself
    by_tag: bool = False  # whether it lies in an element marked by its tag

    @property
    def noise(self) -> bool:
        return self.marked is not None


@dataclass
class Block:
    element: Element
    parts: list[tuple[Element, str]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(t for e, t in self.parts if not e.noise)).split())


def _named_like_noise(tag: str, attrs: str) -> bool:
    """Whether a class, id or role consists of noise and frame words only.
    The id of a heading is often made from its text and says nothing."""
    for attr, *value in ROLE.findall(attrs):
        if attr.lower() == "id" and HEADING.fullmatch(tag):
            continue
        for name in "".join(value).lower().split():
            words = {w for w in re.split("[_-]+", name) if w and not w.isdigit()}
            if words & NOISE_ROLES and words <= NOISE_ROLES | FRAME_WORDS:
                return True
    return False


def _blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The page's text blocks, each with its block element, and all elements
    in order.  Work grows with the page, however deep its elements lie."""
    root = Element("", 0, None)
    stack, elements, blocks, block = [root], [root], [], None
    paths: dict[tuple[int, str], int] = {}
    open_tags: Counter[str] = Counter()

    def end(k: int) -> None:
        open_tags.subtract(e.tag for e in stack[k:])
        del stack[k:]

    at = 0
    while m := TOKEN.match(page, at):
        at = m.end()
        if m["text"] is not None:
            if block is None:
                block = Block(stack[stack[-1].level])
                blocks.append(block)
            block.parts.append((stack[-1], m["text"]))
            continue
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            block = None
        if m["end"]:
            if open_tags[tag]:
                k = len(stack) - 1
                while stack[k].tag != tag:
                    k -= 1
                end(k)
            continue
        if tag in VOID:
            continue
        # A new element can end an open paragraph or list entry.
        group, nearest = CLOSES.get(tag), stack[-1].level
        over = stack[nearest].tag
        if (tag in BREAKS_P and over == "p") or (group and CLOSES.get(over) == group):
            end(nearest)
        top = stack[-1]
        named = _named_like_noise(tag, m["attrs"])
        mark = BY_NAME if tag == "form" or (named and tag not in ("html", "body", *ARTICLE)) else 0
        if tag in NOISE_TAGS or (tag == "header" and not top.in_article):
            mark = BY_TAG
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif not m["attrs"].rstrip().endswith("/") or tag not in INLINE:
            inline = tag in INLINE
            path = top.path if inline else paths.setdefault((top.path, tag), len(paths) + 1)
            level = top.level if inline else len(stack)
            stack.append(Element(tag, path, top, level, top.in_article or tag in ARTICLE, mark, named))
            elements.append(stack[-1])
            open_tags[tag] += 1
    return blocks, elements


def _around(e: Element | None) -> Iterator[Element]:
    """The element and all that it lies in, innermost first."""
    while e is not None:
        yield e
        e = e.parent


def _unmark(inner: Element, strongest: int) -> None:
    for e in _around(inner):
        if e.cleared >= strongest:
            return
        e.cleared = strongest
        if e.mark <= strongest:
            e.mark = 0


def _spread(elements: list[Element]) -> None:
    for e in elements:
        e.marked = e if e.mark else e.parent and e.parent.marked
        e.by_tag = e.mark == BY_TAG or (e.parent is not None and e.parent.by_tag)


def _within(elements: list[Element], tops: set[Element]) -> set[Element]:
    """The elements that are or lie in one of ``tops``."""
    inside: set[Element] = set()
    for e in elements:
        if e in tops or e.parent in inside:
            inside.add(e)
    return inside


def _settle_noise(blocks: list[Block], elements: list[Element]) -> None:
    """Decide which elements are noise.

    A name such as "comments" or a form may also wrap the whole page.  So
    a mark does not count on an element around an article, nor on one that
    holds more text of its own than the page has outside all marks.  There,
    an article elsewhere of at least a tenth of that text speaks for the
    mark: the element may hold long comments on it.
    """
    articles = [e for e in elements if e.tag in ARTICLE and not e.named]
    for e in articles:
        _unmark(e, BY_TAG if e.tag == "main" else BY_NAME)
    _spread(elements)
    if articles and all(e.noise for e in articles):
        for e in articles:
            _unmark(e, BY_TAG)
        _spread(elements)

    free: Counter[Element] = Counter()
    held: Counter[Element] = Counter()
    for b in blocks:
        for e, text in b.parts:
            if size := len(text.strip()):
                if not e.noise:
                    free[e] += size
                elif not e.by_tag:
                    held[e.marked] += size
    if not held:
        return
    wrapper = max(held, key=held.__getitem__)
    if held[wrapper] > free.total():
        outer = set(_around(wrapper))
        rivals = _within(elements, {e for e in elements if e.tag in ARTICLE and e not in outer})
        if 10 * sum(n for e, n in free.items() if e in rivals) < held[wrapper]:
            _unmark(wrapper, BY_NAME)
            _spread(elements)


def _sizes(blocks: list[tuple[Element, str]], elements: list[Element]) -> Counter[Element]:
    """How much of the blocks' text lies in each element."""
    size: Counter[Element] = Counter()
    for e, text in blocks:
        size[e] += len(text)
    for e in reversed(elements[1:]):
        size[e.parent] += size[e]
    return size


def _article(blocks: list[tuple[Element, str]], chosen: list[tuple[Element, str]], elements: list[Element]) -> Element:
    """The element that is the article.

    An ``<article>``, or else a ``<main>``, is taken at its word if it holds a
    quarter of the page's text, or half of it where there are several.  Other
    pages give the smallest element around all chosen text.
    """
    size = _sizes(blocks, elements)
    for tag in ARTICLE:
        every = {e for e in elements if e.tag == tag and size[e]}
        inside = _within(elements, every)
        tops = [e for e in elements if e in every and e.parent not in inside]
        if tops:
            largest = max(tops, key=size.__getitem__)
            if size[largest] * (4 if len(tops) == 1 else 2) >= size[elements[0]]:
                return largest
    size = _sizes(chosen, elements)
    found = next(e for e in _around(chosen[0][0]) if size[e] == size[elements[0]])
    if found.tag in BREAKS_P - {"div", "section"} and found.parent is not None:
        return found.parent  # a lone paragraph; its title lies beside it
    return found


def main_text(page: str) -> str:
    """The article of one page: blocks in order, white space made single."""
    found, elements = _blocks(page)
    _settle_noise(found, elements)
    blocks = [(b.element, text) for b in found if not b.element.noise and (text := b.text)]
    if not blocks:
        return ""

    # Mean length and punctuation of the blocks on each path.
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for e, text in blocks:
        sums[e.path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([sums[e.path][:2] / sums[e.path][2] for e, _ in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = np.stack([np.convolve(padded[:, k], SMOOTHING, "valid") for k in (0, 1)])
    fused = smooth[0] * (1 + smooth[1])
    chosen = fused >= fused.std()
    if not chosen.any():
        chosen[:] = True

    # A heading right before content is its title.
    for k in range(len(blocks) - 1, 0, -1):
        if chosen[k] and HEADING.fullmatch(blocks[k - 1][0].tag):
            chosen[k - 1] = True

    kept = _within(elements, {_article(blocks, [b for b, good in zip(blocks, chosen) if good], elements)})
    return " ".join(text for e, text in blocks if e in kept)


def extract_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns ``id_cols``, ``text`` ('' if there is none) and ``n_chars``.  Null
    and empty pages give ''.  Rows are treated one by one, so repeated rows
    stay, and other columns do not matter.
    """
    rows = pages.select(*id_cols, pages[html_col].alias("_page"))
    names = [f"_k{i}" for i in range(len(id_cols))]
    types = [pages.schema[c].dataType.simpleString() for c in id_cols]

    def extract(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p or "") for p in batch["_page"].to_pylist()]
        keys = {n: batch[n] for n in names}
        return {**keys, "_text": texts, "_n": [len(t) for t in texts]}

    schema = ", ".join([*[f"{n} {t}" for n, t in zip(names, types)], "_text string, _n bigint"])
    return map_batches(rows.toDF(*names, "_page"), schema, extract).toDF(*id_cols, "text", "n_chars")
