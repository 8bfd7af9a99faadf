"""The main text of web pages, by a linear-chain conditional random field.

A page is cut into its leaf blocks: the runs of text that no block-level tag interrupts.
Each block is described by the tags around it, the words in their class, id and role, and
by its own length, links and punctuation. The field weighs these features and whether
neighbouring blocks belong together; Viterbi decoding picks the best labels for the
whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockledger.llm.labelled_pages import MAIN, labelled_pages
from stockledger.llm.texts import annotate

_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that an opening tag of the same group closes, unless one of ``HOLDERS`` stands between.
CLOSED_BY = {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSED_BY |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
HOLDERS = frozenset("article aside blockquote body div dl fieldset footer form header html main nav ol section table ul".split())

#: Tags that no drawing has; one of them ends a drawing that was left open.
_PAGE_TAGS = "|".join(sorted((INLINE | HOLDERS | {*CLOSED_BY, "button", "label"}) - {"a", "font"}))
_REST = r"(?:(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)"
#: Comments, scripts, styles and drawings whole; tags with quoted attributes; text. A
#: self-closed drawing is empty, and a longer name, as of <svg-icon>, is another tag.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|<svg(?=[\s/>]){_REST}(?:(?<=/)>|>(?>[^<]+|<!--.*?(?:-->|\Z)"
    r"|<foreignobject(?=[\s/>])(?>[^<]+|<(?!/?(?:foreignobject|svg)[\s/>]))*+</foreignobject\s*>"
    rf"|<(?!/svg[\s/>]|/?(?:{_PAGE_TAGS})[\s/>]))*+(?:</svg[^>]*>)?)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>{_REST})>"
    r"|<[!?/][^>]*>|(?P<text><?[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)


#: What hides the rest of a page that has no ``>`` left.
_UNENDED = re.compile(r"<!--|<(?:script|style|template|textarea)(?=[\s/])", re.IGNORECASE)
#: Names farther in than this don't describe a block; real pages are not nested so deep.
_MOST_NAMES = 64


@dataclass
class Block:
    text: str
    #: The different tags around the block, outermost first, each with the words of its attributes.
    around: tuple[str, ...]
    #: The innermost tag.
    inside: str
    linked: int


class _Open:
    """The tags open at a place of the page. Tags are counted, for the page and within each
    holder, so that the stack is searched only where something will be closed; the work
    then grows with the number of tags, however they are nested."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.count: Counter[str] = Counter()
        self.within: list[Counter[str]] = [Counter()]

    @property
    def around(self) -> tuple[str, ...]:
        return self.stack[-1][1] if self.stack else ()

    @property
    def inside(self) -> str:
        return self.stack[-1][0] if self.stack else "none"

    def push(self, tag: str, name: str) -> None:
        around = self.around
        if name not in around and len(around) < _MOST_NAMES:
            around = (*around, name)
        self.stack.append((tag, around))
        self.count[tag] += 1
        if tag in HOLDERS:
            self.within.append(Counter())
        else:
            self.within[-1][tag] += 1

    def _pop(self) -> str:
        tag = self.stack.pop()[0]
        self.count[tag] -= 1
        if tag in HOLDERS:
            self.within.pop()
        else:
            self.within[-1][tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and all it holds; nothing if none is open."""
        if self.count[tag]:
            while self._pop() != tag:
                pass

    def make_room(self, tag: str) -> None:
        """Close what an opening ``tag`` ends."""
        closes, within = CLOSED_BY.get(tag, ()), self.within[-1]
        while any(within[t] for t in closes):
            self._pop()


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page with text in them, in page order."""
    page = page or ""
    out: list[Block] = []
    tags = _Open()
    parts: list[str] = []
    linked = in_link = 0

    def end() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                out.append(Block(text, tags.around, tags.inside, linked))
            parts.clear()
        linked = 0

    last, at = page.rfind(">"), 0
    for token in _TOKENS.finditer(page):
        if token.start() > last:  # no tag can end from here on
            break
        at = token.end()
        text, tag = token["text"], token["tag"]
        if text is not None:
            parts.append(text)
            linked += len(text) * in_link
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                in_link = not token["close"] if tag == "a" else in_link
                if tag == "br":
                    parts.append(" ")
                continue
            end()
            in_link = 0
            if token["close"]:
                tags.close(tag)
                continue
            tags.make_room(tag)
            if tag not in VOID:
                rest = token["rest"]
                words = [w.lower() for names in _NAMED.findall(rest) for w in _NAME_WORDS.findall(names)] if "=" in rest else []
                hidden = ["hidden"] if _HIDDEN.search(rest) else []
                tags.push(tag, " ".join([tag, *words, *hidden]))
    text = _UNENDED.split(page[at:], maxsplit=1)[0]
    parts.append(text)
    linked += len(text) * in_link
    end()
    return out


def around_features(around: tuple[str, ...], inside: str) -> set[str]:
    """Each tag and attribute word around a block, and the innermost tag once more."""
    found = {("tag " if k == 0 else "word ") + w for name in around for k, w in enumerate(name.split())}
    return found | {"in " + inside}


def text_features(block: Block) -> tuple[str, ...]:
    """Length class, share of linked text, and how the text ends."""
    text = block.text
    return (
        f"length {min(text.count(' ').bit_length(), 6)}",
        f"links {min(4 * block.linked // len(text), 3)}",
        "sentence" if text[-1] in ".!?…»”\"" else "no sentence",
        "copyright" if "©" in text else "no copyright",
    )


@dataclass
class Field:
    """Weights for the label main against other: of features, of a first block, and of a
    block after each pair of labels (``follows[before, now]``)."""

    weights: dict[str, float]
    start: float
    follows: np.ndarray


def _sums(score: np.ndarray, sizes: np.ndarray, start: float, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the label main and of neighbouring pairs, by the forward-backward
    algorithm over all pages (rows of ``score``) side by side."""
    pages, longest = score.shape
    node = np.stack([np.zeros_like(score), score], 2)
    forward, backward = np.zeros((pages, longest, 2)), np.zeros((pages, longest, 2))
    forward[:, 0] = node[:, 0] + [0, start]
    for t in range(1, longest):
        forward[:, t] = node[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + follows, 1)
    for t in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(follows + (node[:, t + 1] + backward[:, t + 1])[:, None], 2)
        backward[:, t] = np.where((t + 1 < sizes)[:, None], step, 0)
    both = forward + backward
    main = np.exp(both[..., 1] - np.logaddexp.reduce(both, 2))
    pairs = forward[:, :-1, :, None] + follows + (node + backward)[:, 1:, None]
    total = np.logaddexp.reduce(pairs.reshape(pages, longest - 1, 4), 2)
    return main, np.exp(pairs - total[..., None, None])


def train(pages: list[str], steps: int = 150, rate: float = 0.3, penalty: float = 0.002) -> Field:
    """Fit a field to pages whose main blocks begin with ``MAIN``, by gradient ascent on the
    likelihood of their labels."""
    parsed = [b for b in map(blocks, pages) if b]
    labels = [[float(x.text.startswith(MAIN)) for x in page] for page in parsed]
    for page in parsed:
        for block in page:
            block.text = block.text.removeprefix(MAIN).strip() or "."
    features = [[sorted(around_features(x.around, x.inside)) + list(text_features(x)) for x in page] for page in parsed]
    names = {name: k for k, name in enumerate(sorted({f for page in features for x in page for f in x}))}
    sizes = np.array([len(page) for page in parsed])
    shape = len(parsed), max(2, sizes.max())
    x, y = np.zeros((*shape, len(names)), np.float32), np.zeros(shape)
    for p, page in enumerate(features):
        y[p, : sizes[p]] = labels[p]
        for t, own in enumerate(page):
            x[p, t, [names[f] for f in own]] = 1
    real = np.arange(shape[1]) < sizes[:, None]
    joined = real[:, 1:]
    flat = x.reshape(-1, len(names))
    seen = np.zeros((shape[0], shape[1] - 1, 2, 2))
    for a in (0, 1):
        for b in (0, 1):
            seen[..., a, b] = (y[:, :-1] == a) & (y[:, 1:] == b)
    values, moment = np.zeros(len(names) + 5), np.zeros(len(names) + 5)
    for _ in range(steps):
        w, start, follows = values[:-5], values[-5], values[-4:].reshape(2, 2)
        main, pairs = _sums((flat @ w).reshape(shape), sizes, start, follows)
        gap = (y - main) * real
        slope = np.concatenate([gap.ravel() @ flat, [gap[:, 0].sum()], ((seen - pairs) * joined[..., None, None]).sum((0, 1)).ravel()])
        slope = slope / len(parsed) - penalty * values / 10
        moment = 0.9 * moment + 0.1 * slope**2
        values = values + rate * slope / (np.sqrt(moment) + 1e-3) * 0.3
    return Field({name: float(values[k]) for name, k in names.items()}, float(values[-5]), values[-4:].reshape(2, 2))


class Extractor:
    """Labels pages with a field; scores of tags around a block are kept, as most pages
    share them."""

    def __init__(self, field: Field, most_kept: int = 50_000) -> None:
        self.field, self.kept, self.most_kept = field, {}, most_kept

    def _score(self, block: Block) -> float:
        weights = self.field.weights
        place = block.around, block.inside
        base = self.kept.get(place)
        if base is None:
            if len(self.kept) >= self.most_kept:
                self.kept.clear()
            base = self.kept[place] = sum(weights.get(f, 0.0) for f in around_features(*place))
        return base + sum(weights.get(f, 0.0) for f in text_features(block))

    def labels(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        (oo, om), (mo, mm) = self.field.follows.tolist()
        other, main, back = 0.0, self.field.start, []
        for k, block in enumerate(page):
            if k:
                back.append((mo + main > oo + other, mm + main >= om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += self._score(block)
        label, out = main > other, []
        for step in reversed(back):
            out.append(label)
            label = step[label]
        return [*([label] if page else []), *reversed(out)]

    def text(self, html: str | None) -> str:
        page = blocks(html)
        return "\n".join(b.text for b, main in zip(page, self.labels(page), strict=True) if main)


def extract(pages: DataFrame, field: Field | None = None, keep: list[str] | None = None) -> DataFrame:
    """``pages`` (html) with ``text``, the main text, and its ``n_chars``. A null or empty page
    has an empty text. Without a ``field`` one is trained on the package's labelled pages."""
    field = field or train(labelled_pages())

    def work(html: pa.Array) -> list:
        extractor = Extractor(field)
        texts = [extractor.text(page) for page in html.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return annotate(pages, "html", {"text": T.StringType(), "n_chars": T.LongType()}, work, keep)
