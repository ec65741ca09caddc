"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tags and texts. The streams of a host's pages are aligned
one after another: what both have stays, texts that differ become slots, and
tokens that only one has become optional. Neighbouring repeats of a group of
tokens fold into one repeated group. The result is a union-free regular
expression, the host's wrapper. Its elements are ranked by the slots inside, and
the text of each page is read from the element that holds the article, without
the texts that the wrapper shows to be the same on all pages.

Wrappers are folded together within each task and then per host, so every page
counts and a host with a third of all pages still sends one row per task.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_SPACE = re.compile(r"\s+")
#: Fewer different pages of a host do not tell its fixed texts from an article that it holds twice.
LEAST_PAGES = 3
#: Tags that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article, by tag and by words in class, id or role.
ASIDE_TAGS = frozenset("head nav header footer aside form dialog menu title".split())
_ASIDE = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|nav|navbar|navigation|"
          r"newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)")
ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE}(?:$|[\s_-])", re.I)
#: Inside an article an element is beside it only if a whole name says so: related-posts, but not related-work.
_WHOLLY_ASIDE = re.compile(
    rf"(?:^|\s){_ASIDE}(?:[_-]?(?:area|bar|block|box|buttons?|container|form|inner|links?|list|outer|posts?|section|slot|stories|"
    r"unit|wrap(?:per)?|\d+))*(?:$|\s)", re.I)
#: Layout classes such as has-sidebar say what stands near an element, not what it is.
_NEAR = re.compile(r"\b(?:has|with|no)-[\w-]+", re.I)
#: Elements that hold a page or its article, whatever their names say.
_HOLDERS = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IN_HEAD = frozenset("base link meta title".split())
_ARTICLE_NAMES = re.compile(r"\.(?:article|main|post|entry)-?(?:body|content|text)?\b")
#: A paragraph's end tag may be missing: these tags end it.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol p pre section table ul".split())


def _parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, value, aside): "open" and "close" with an element's name, "text" with its characters.

    ``aside`` goes by the element's own tag and names; inside an ``article``, its header and headings never are. Inline tags
    are left out, or give a space where they break the line. Scripts, styles and comments are left out whole. Missing end
    tags are supplied.
    """
    stack: list[tuple[str, str]] = []

    def close(count: int) -> Iterator[tuple[str, str, bool]]:
        for _ in range(count):
            yield "close", stack.pop()[1], False

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at:token.start()], False
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            yield "text", " ", False
        if not tag or tag in INLINE:
            continue
        if token[2]:
            depth = next((i for i, (name, _) in enumerate(reversed(stack)) if name == tag), None)
            if depth is not None:
                yield from close(depth + 1)
            continue
        if tag in _ENDS_PARAGRAPH and stack and stack[-1][0] == "p" or tag in ("li", "tr", "td") and stack and stack[-1][0] == tag:
            yield from close(1)
        if stack and stack[-1][0] == "head" and tag not in _IN_HEAD:
            yield from close(1)
        names = " ".join("".join(found) for found in _NAMES.findall(token[4] or ""))
        label = ".".join([tag, *re.sub(r"\d+", "0", names).split()])
        near = _NEAR.sub("", names)
        aside = tag in ASIDE_TAGS or tag not in _HOLDERS and bool(ASIDE_NAMES.search(near))
        if aside and any(name == "article" for name, _ in stack):
            aside = tag in ASIDE_TAGS - {"header"} or tag != "header" and tag not in _HEADINGS and bool(_WHOLLY_ASIDE.search(near))
        yield "open", label, aside
        if tag in VOID:
            yield "close", label, False
        else:
            stack.append((tag, label))
    if at < len(page):
        yield "text", page[at:], False
    yield from close(len(stack))


def _elements(page: str) -> list[tuple[str, str, bool]]:
    """The parts of a page, where no element around the article counts as aside.

    The article is the ``article`` and the ``main`` element with the most text.
    On a page with neither, it is inside an element that holds most of the text
    and is a form, or has a main heading or an element named as an article.
    """
    parts = list(_parts(page))
    stack: list[tuple[int, int]] = []
    asides: list[tuple[int, int, int]] = []
    largest: dict[str, tuple[int, int]] = {}
    signs: list[int] = []
    total = 0
    for at, (kind, value, _) in enumerate(parts):
        if kind == "text":
            total += len(value.strip())
        elif kind == "open":
            stack.append((at, total))
        else:
            start, before = stack.pop()
            tag = value.split(".", 1)[0]
            if parts[start][2]:
                asides.append((start, at, total - before))
            elif tag in ("article", "main"):
                largest[tag] = max(largest.get(tag, (0, 0)), (total - before, start))
            elif tag == "h1" or _ARTICLE_NAMES.search(value):
                signs.append(start)
    articles = [start for size, start in largest.values() if size]
    for start, end, size in asides:
        value = parts[start][1]
        if articles:
            around = any(start < article < end for article in articles)
        else:
            around = 2 * size > total and (value.split(".", 1)[0] == "form" or any(start < sign < end for sign in signs))
        if around:
            parts[start] = "open", value, False
    return parts


def _text(pieces: list[str]) -> str:
    """A block's text with character references decoded and white space as one space."""
    return _SPACE.sub(" ", html.unescape("".join(pieces))).strip()


def _fixed(text: str) -> str:
    """The token of a text that has been the same on all pages so far."""
    return "#" + xxhash.xxh3_64_hexdigest(text.encode("utf-8", "replace"))


def _folded(tokens: list[str]) -> list[str]:
    """Tokens with each group that repeats side by side as one, marked with +."""
    out: list[str] = []
    plain: list[str] = []
    for token in tokens:
        out.append(token)
        plain.append(token.rstrip("+?"))
        for width in range(1, min(12, len(out) // 2) + 1):
            if plain[-1] == plain[-1 - width] and plain[-2 * width:-width] == plain[-width:]:
                del out[-2 * width:], plain[-width:]
                out += [t + "+" for t in plain[-width:]]
                break
    return out


def page_wrapper(page: str) -> list[str]:
    """One page as a wrapper: ``<name``, ``>name`` and ``#`` with a hash for each text.

    Elements beside the article are one token each, with nothing inside.
    """
    tokens: list[str] = []
    pieces: list[str] = []
    skipped = 0
    for kind, value, aside in [*_elements(page), ("end", "", False)]:
        if skipped:
            skipped += {"open": 1, "close": -1}.get(kind, 0)
        elif kind == "text":
            pieces.append(value)
        else:
            text = _text(pieces)
            pieces.clear()
            if text:
                tokens.append(_fixed(text))
            if kind == "open" and aside:
                tokens.append(f"!{value}")
                skipped = 1
            elif kind != "end":
                tokens.append(("<" if kind == "open" else ">") + value)
    return tokens


def fixed_texts(wrapper: list[str]) -> set[str]:
    """The tokens of the texts that all pages of the wrapper have."""
    return {token.rstrip("+?") for token in wrapper if token[0] == "#"} - {"#"}


def with_slots(wrapper: list[str], fixed: set[str]) -> list[str]:
    """The wrapper with a slot ``#`` for every text that is not ``fixed``, and repeated groups folded."""
    return _folded([token if token[0] != "#" or token.rstrip("+?") in fixed else "#" + token[len(token.rstrip("+?")):]
                    for token in wrapper])


def align(one: list[str], other: list[str]) -> list[str]:
    """The wrapper of all pages that either wrapper describes; tokens of only one side get a ``?``.

    Texts that both have are matched first, in order, then what stands between them.
    """
    fixed = fixed_texts(one) & fixed_texts(other)
    one, other = with_slots(one, fixed), with_slots(other, fixed)
    if one == other:
        return one
    plain = [[token.rstrip("+?") for token in side] for side in (one, other)]
    places = [[i for i, token in enumerate(side) if token in fixed] for side in plain]
    texts = SequenceMatcher(None, *([side[i] for i in at] for side, at in zip(plain, places)), autojunk=False)
    anchors = [(places[0][a + i], places[1][b + i]) for a, b, size in texts.get_matching_blocks() for i in range(size)]
    out: list[str] = []

    def both(left: str, right: str) -> None:
        marks = "+" * ("+" in left[-2:] or "+" in right[-2:]) + "?" * (left[-1] == "?" or right[-1] == "?")
        out.append(left.rstrip("+?") + marks)

    start, begin = 0, 0
    for stop, end in [*anchors, (len(one), len(other))]:
        for what, a, b, c, d in SequenceMatcher(None, plain[0][start:stop], plain[1][begin:end], autojunk=False).get_opcodes():
            left, right = one[start + a:start + b], other[begin + c:begin + d]
            if what == "equal":
                for pair in zip(left, right):
                    both(*pair)
            else:
                out += [("#" if token[0] == "#" else token.rstrip("?")) + "?" for token in left + right]
        if stop < len(one):
            both(one[stop], other[end])
        start, begin = stop + 1, end + 1
    return _folded(out)


def article_element(wrapper: list[str]) -> str:
    """The element that holds the article: one named so, else the innermost with most of the text slots.

    Repeated slots count more. Empty if the wrapper has no text outside of the
    elements beside the article.
    """
    slots: dict[str, int] = {}
    depth: dict[str, int] = {}
    stack: list[str] = []
    total = 0
    for token in wrapper:
        name = token[1:].rstrip("+?")
        if token[0] == "<":
            stack.append(name)
            depth[name] = max(depth.get(name, 0), len(stack))
        elif token[0] == ">":
            if name in stack:
                del stack[len(stack) - 1 - stack[::-1].index(name):]
        elif token.rstrip("+?") == "#":
            weight = 5 if "+" in token[-2:] else 1
            total += weight
            for element in set(stack):
                slots[element] = slots.get(element, 0) + weight
    named = [e for e in slots if re.match(r"article\b|main\b", e) or _ARTICLE_NAMES.search(e)]
    if named:
        return max(named, key=lambda e: (slots[e], -depth[e]))
    holders = [e for e, n in slots.items() if 2 * n > total and e.split(".")[0] not in ("p", "li", "td", "h1", "h2", "h3")]
    return max(holders, key=lambda e: (depth[e], e), default="")


def extract(page: str, element: str, fixed: Collection[str] = ()) -> list[str]:
    """The text blocks inside ``element``, in page order; of the whole page if it has no such element.

    Blocks whose token is in ``fixed`` are left out, but not inside an article.

    Character references are decoded and white space inside a block is one
    space. Elements beside the article are left out wherever they stand.
    """
    blocks: list[str] = []
    inside: list[str] = []
    everything: list[str] = []
    depth = skipped = article = 0
    seen = False

    def end_block() -> None:
        text = _text(blocks)
        blocks.clear()
        if text and (article or not fixed or _fixed(text) not in fixed):
            everything.append(text)
            if depth:
                inside.append(text)

    for kind, value, aside in _elements(page):
        if skipped:
            skipped += {"open": 1, "close": -1}.get(kind, 0)
        elif kind == "text":
            blocks.append(value)
        else:
            end_block()
            if kind == "open" and aside:
                skipped = 1
                continue
            if article:
                article += 1 if kind == "open" else -1
            elif kind == "open" and (value.split(".", 1)[0] == "article" or value == element and _ARTICLE_NAMES.search(value)):
                article = 1
            if depth:
                depth += 1 if kind == "open" else -1
            elif kind == "open" and value == element:
                depth, seen = 1, True
    end_block()
    return inside if seen else everything


def _host(url) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


class _Host:
    """The wrapper of the pages of one host that were read so far."""

    def __init__(self) -> None:
        self.wrapper: list[str] = []
        self.fixed: set[str] = set()
        self.forms: set[int] = set()
        #: Hashes of different pages, as many as are needed.
        self.pages: set[str] = set()

    def add(self, wrapper: list[str], pages: Collection[str]) -> None:
        if len(self.pages) < LEAST_PAGES:
            self.pages.update(pages)
        if not self.wrapper:
            self.wrapper, self.fixed = wrapper, fixed_texts(wrapper)
            return
        # A form that was aligned before has all texts still fixed, and changes nothing.
        form = hash(tuple(with_slots(wrapper, self.fixed)))
        if form not in self.forms:
            self.forms.add(form)
            self.wrapper = align(self.wrapper, wrapper)
            self.fixed = fixed_texts(self.wrapper)


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, its ``wrapper``, the ``element`` that holds the article and the ``fixed`` texts, from all of the host's pages.

    Pages without text say nothing about the others and are passed over. A host
    with fewer than ``LEAST_PAGES`` different pages has no fixed texts.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, _Host] = defaultdict(_Host)
        for batch in batches:
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                wrapper = page_wrapper(page or "")
                texts = "".join(token for token in wrapper if token[0] == "#")
                if texts:
                    found[host].add(wrapper, [_fixed(texts)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), *(pa.array(column, pa.list_(pa.string())) for column in (
                [host.wrapper for host in found.values()], [sorted(host.pages) for host in found.values()]))],
            ["host", "wrapper", "pages"])

    def merged(group: pa.Table) -> pa.Table:
        host = _Host()
        for wrapper, its_pages in sorted(zip(group["wrapper"].to_pylist(), group["pages"].to_pylist())):
            host.add(wrapper, its_pages)
        fixed = host.fixed if len(host.pages) >= LEAST_PAGES else set()
        wrapper = with_slots(host.wrapper, fixed)
        return pa.table({"host": group["host"][:1], "wrapper": pa.array([wrapper], pa.list_(pa.string())),
                         "element": [article_element(wrapper)], "fixed": pa.array([sorted(fixed)], pa.list_(pa.string()))})

    parts = pages.select(_host(F.col(url_col)).alias("host"), html_col).mapInArrow(
        local, "host string, wrapper array<string>, pages array<string>")
    # Equal wrappers of different tasks are one before they meet.
    return parts.distinct().groupBy("host").applyInArrow(
        merged, "host string, wrapper array<string>, element string, fixed array<string>")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``blocks`` of every page, read by its host's wrapper.

    ``text`` is the article's blocks joined by line feeds, empty if there are
    none or the page is null. Texts that all pages of a host have are left out
    where no element is marked as the article. Pages without a host share one wrapper. Repeated
    rows are read alike; other columns are ignored.
    """
    elements = infer_wrappers(pages, url_col, html_col).select(F.col("host").alias("its_host"), "element", "fixed")
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                blocks = [extract(page or "", element or "", fixed or ())
                          for page, element, fixed in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(["\n".join(b) for b in blocks], pa.string()),
                     pa.array([len(b) for b in blocks], pa.int64())], [id_col, url_col, "text", "blocks"])

    return (pages.select(id_col, url_col, html_col, _host(F.col(url_col)).alias("host"))
            .join(elements, F.col("host") == F.col("its_host"), "left").select(id_col, url_col, html_col, "element", "fixed")
            .mapInArrow(read, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, blocks long"))
