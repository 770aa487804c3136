"""The one HTML pass: an Arrow-batched parser that reports page structure.

It turns each page body into a struct of plain values: visible text, JSON-LD blocks,
anchors, directory cards and, for link directories, where each link's organization is. It reports structure only; matching, filtering and ranking are column
expressions in the callers. The tree is built with the standard library's tokenizer
and the forgiving rules browsers' simple parsers use: void elements never open, an end
tag closes the nearest open element of its name and is ignored when none is open.
"""

from __future__ import annotations

import bisect
import html as _html
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from . import places

# Elements that never have content.
VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
}
# Elements whose text is never shown.
HIDDEN_ELEMENTS = {"script", "style", "template"}
# Directory card selectors, tried in order; the first that matches anything wins.
CARD_SELECTORS = [
    ("attr", "data-clutch-pid"),
    ("class", "provider-list-item"),
    ("class", "provider-row"),
    ("class", "directory-listing"),
    ("class", "profile-card"),
]
# Words in a class or id that mark an element holding a location.
LOCATION_MARKERS = ("location", "country", "address")
# Characters of page bodies that are parsed before the pages are handed on.
PARSED_CHARS = 500_000
_COUNTRY = re.compile(places.country_pattern(), re.IGNORECASE | re.ASCII)
_SPELLING = {name.lower(): name for name in places.KNOWN_COUNTRIES}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "hidden", "_text")

    def __init__(self, tag, attrs, parent, hidden):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.hidden = hidden
        self._text = None

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def class_text(self) -> str:
        return " ".join(self.classes())

    def elements(self):
        """Descendant elements in document order (not the node itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, _Node)]))

    def strings(self):
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, _Node):
                stack.extend(reversed(item.children))
            elif not item[1]:
                yield item[0]

    def text(self) -> str:
        """Visible strings of the subtree, each stripped, empty ones dropped, joined by a space."""
        if self._text is None:
            self._text = " ".join(s for s in (x.strip() for x in self.strings()) if s)
        return self._text

    def raw_text(self) -> str:
        """All strings of the subtree as written, joined by a space (for script bodies)."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, _Node):
                stack.extend(reversed(item.children))
            else:
                out.append(item[0])
        return " ".join(out)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {}, None, False)
        self.stack = [self.root]

    def _open(self, tag, attrs):
        parent = self.stack[-1]
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        node = _Node(tag, values, parent, parent.hidden or parent.tag in HIDDEN_ELEMENTS)
        parent.children.append(node)
        return node

    def parse_marked_section(self, i, report=1):
        """Read malformed sections, such as ``<![ x>``, as comments, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        hidden = parent.hidden or parent.tag in HIDDEN_ELEMENTS
        if parent.children and not isinstance(parent.children[-1], _Node) and parent.children[-1][1] == hidden:
            parent.children[-1] = (parent.children[-1][0] + data, hidden)
        else:
            parent.children.append((data, hidden))


def parse_tree(text: str) -> _Node:
    builder = _Builder()
    builder.feed(text)
    builder.close()
    return builder.root


def _is_marked(node: _Node) -> bool:
    cls = node.class_text().lower()
    ident = (node.attrs.get("id") or "").lower()
    return any(m in cls or m in ident for m in LOCATION_MARKERS)


def _cards(root: _Node) -> list[_Node]:
    elements = list(root.elements())
    for kind, value in CARD_SELECTORS:
        if kind == "attr":
            found = [e for e in elements if value in e.attrs]
        else:
            found = [e for e in elements if value in e.classes()]
        if found:
            return found
    return []


def _first_text(card: _Node, match) -> str:
    for e in card.elements():
        if match(e):
            return e.text()
    return ""


def _is_name(e: _Node) -> bool:
    if e.tag in ("h2", "h3") or "provider__title" in e.classes() or "company-name" in e.class_text():
        return True
    return e.tag == "a" and any("company_info" in a.classes() for a in e.ancestors())


def _is_location(e: _Node) -> bool:
    cls = e.classes()
    joined = e.class_text()
    return "locality" in cls or "location" in cls or "location" in joined or "country" in joined


ANCHOR = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("href", StringType()),
        StructField("data_link", StringType()),
        StructField("text", StringType()),
        StructField("rel", StringType()),
        StructField("aria_label", StringType()),
        StructField("classes", StringType()),
        StructField("in_pagination", BooleanType()),
        StructField("location", StringType()),
    ]
)
LINK = StructType([StructField("href", StringType()), StructField("data_link", StringType())])
CARD = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("name", StringType()),
        StructField("location", StringType()),
        StructField("links", ArrayType(LINK)),
    ]
)
PAGE = StructType(
    [
        StructField("text", StringType()),
        StructField("json_ld", ArrayType(StringType())),
        StructField("mailto", ArrayType(StringType())),
        StructField("anchors", ArrayType(ANCHOR)),
        StructField("cards", ArrayType(CARD)),
    ]
)


class _Locations:
    """Where elements say they are.

    The page's visible text is searched for countries once. Every element's text is a
    stretch of it, so the countries an element names are those found in its stretch.
    """

    def __init__(self, root: _Node):
        strings, marked = [], []
        self._span: dict[int, tuple[int, int]] = {}
        self._nearest: dict[int, str] = {}
        at = 0
        stack = [(root, None)]
        while stack:
            item, start = stack.pop()
            if start is not None:
                self._span[id(item)] = (start, at)
            elif isinstance(item, _Node):
                stack.append((item, at))
                stack.extend((c, None) for c in reversed(item.children))
                if _is_marked(item):
                    marked.append(item)
            elif not item[1] and item[0].strip():
                strings.append(item[0].strip())
                at += len(strings[-1]) + 1
        self._text = " ".join(strings)
        found = list(_COUNTRY.finditer(self._text))
        self._starts = [m.start() for m in found]
        self._ends = [m.end() for m in found]
        self._names = [m.group().lower() for m in found]
        # The innermost marked element around each country; inner elements come later.
        self._marked: list[_Node | None] = [None] * len(found)
        for element in marked:
            for i in self._named(element):
                self._marked[i] = element

    def _named(self, node: _Node) -> range:
        start, end = self._span[id(node)]
        return range(bisect.bisect_left(self._starts, start), bisect.bisect_right(self._ends, end))

    def _own(self, node: _Node) -> str:
        """Location told by the element itself; empty if it names no country."""
        named = self._named(node)
        start, end = self._span[id(node)]
        for i in named:
            if self._marked[i] is not None:
                first, last = self._span[id(self._marked[i])]
                text = self._text[first:last].strip()
                if start <= first and last <= end:
                    return text if "," in text else _SPELLING[self._names[i]]
        return _SPELLING[min((self._names[i] for i in named), key=lambda n: (-len(n), n))] if named else ""

    def of(self, anchor: _Node) -> str:
        """Location told by the nearest element around a link that names a country."""
        passed, out = [], ""
        for node in anchor.ancestors():
            if id(node) in self._nearest:
                out = self._nearest[id(node)]
                break
            passed.append(node)
            out = self._own(node)
            if out:
                break
        self._nearest.update((id(node), out) for node in passed)
        return out


def _decode(text: str) -> str:
    return _html.unescape(text) if "&" in text else text


def parse_page(text: str | None, cards: bool = False, locations: bool = False, decode: bool = False) -> dict | None:
    """Structure of one page body; ``None`` for a null body.

    ``mailto`` holds, for each anchor whose raw href starts with a lowercase
    ``mailto:``, the text after it up to the first ``?``. With ``decode`` the visible
    text, the JSON-LD blocks and the ``mailto`` values have their character references
    decoded (once more, after the parser's own decoding of text and attributes), as the
    address miner expects; it reads no ``anchors``, so these are null then. With
    ``locations`` every link carries the location that the nearest element around it tells.
    """
    if text is None:
        return None
    root = parse_tree(text)
    json_ld, mailto, anchors = [], [], []
    places_named = _Locations(root) if locations else None
    for e in root.elements():
        if e.tag == "script" and (e.attrs.get("type") or "").lower() == "application/ld+json":
            json_ld.append(e.raw_text())
        elif e.tag == "a":
            if (e.attrs.get("href") or "").startswith("mailto:"):
                mailto.append(e.attrs["href"][7:].split("?", 1)[0])
            if decode:
                continue
            in_pagination = any("pagination" in a.classes() for a in e.ancestors())
            has_href = "href" in e.attrs
            anchors.append(
                {
                    "pos": len(anchors),
                    "href": e.attrs.get("href"),
                    "data_link": e.attrs.get("data-link"),
                    "text": e.text(),
                    "rel": " ".join((e.attrs.get("rel") or "").split()) if "rel" in e.attrs else None,
                    "aria_label": e.attrs.get("aria-label"),
                    "classes": e.class_text(),
                    "in_pagination": in_pagination,
                    "location": places_named.of(e) if locations and has_href else None,
                }
            )
    found_cards = None
    if cards:
        found_cards = []
        for i, card in enumerate(_cards(root)):
            links = [
                {"href": a.attrs.get("href"), "data_link": a.attrs.get("data-link")}
                for a in card.elements()
                if a.tag == "a" and ("href" in a.attrs or "data-link" in a.attrs)
            ]
            found_cards.append({"pos": i, "name": _first_text(card, _is_name), "location": _first_text(card, _is_location), "links": links})
    visible = root.text()
    if decode:
        visible = _decode(visible)
        json_ld = [_decode(j) for j in json_ld]
        mailto = [_decode(m) for m in mailto]
    return {
        "text": visible,
        "json_ld": json_ld,
        "mailto": mailto,
        "anchors": None if decode else anchors,
        "cards": found_cards,
    }


def parser(cards: bool = False, locations: bool = False, decode: bool = False):
    """An Arrow-batched function from page bodies to their ``PAGE`` structs.

    Parsed pages are handed on after about every ``PARSED_CHARS`` of their bodies, so the
    memory a task needs doesn't depend on how many pages come in a batch.

    The function is declared nondeterministic, as Spark would otherwise copy it into every
    filter on what it returns, and parse each page again there.
    """
    kind = to_arrow_type(PAGE)
    empty = {f.name: None for f in PAGE.fields}

    @F.arrow_udf(PAGE)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            pages, chars = [], 0
            for body in bodies:
                text = body.as_py()
                pages.append(parse_page(text, cards, locations, decode) or empty)
                chars += len(text or "")
                if chars >= PARSED_CHARS:
                    yield pa.array(pages, kind)
                    pages, chars = [], 0
            yield pa.array(pages, kind)

    return parse.asNondeterministic()
