"""Lenient, browser-style HTML parser that builds a flat tree of elements and text nodes.

Elements are indexed in document order, so a parent precedes its children. The tree can therefore be
traversed top-down or bottom-up with a plain loop, and deep nesting cannot overflow the stack.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

ROOT = 0

# Standard HTML tag names, grouped by structural role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section "
    "td".split()
)
BLOCKS = CONTAINERS.union(
    HEADINGS,
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], CONTAINERS),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_TITLE = re.compile(r"<title>([^<]*+)", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Element(NamedTuple):
    """An HTML element, with the indices of its parent and nearest enclosing block and container.

    A block is its own ``block``, and a container is its own ``container``.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    container: int
    is_in_link: bool


class TextNode(NamedTuple):
    """Decoded text between two tags. ``line`` increments at each block tag or ``<br>``."""

    line: int
    element: int
    text: str


class Page:
    """A page's ``title``, ``elements`` and text nodes (``pieces``), parsed in linear time."""

    def __init__(self, html: str):
        title_match = _TITLE.search(html)
        self.title = (
            " ".join(_decode_entities(title_match[1]).split()) if title_match else ""
        )
        self.elements = [Element("body", {}, ROOT, ROOT, ROOT, False)]
        self.pieces: list[TextNode] = []
        self._open = [ROOT]
        self._open_by_tag = defaultdict(list)
        line = 0
        for text, tag, is_end, raw_attributes in _tokenize(html):
            if text:
                self.pieces.append(
                    TextNode(line, self._open[-1], _decode_entities(text))
                )
            line += tag in BLOCKS or tag == "br"
            if is_end:
                self._end([tag], ["table"] if tag in BLOCKS else CONTAINERS)
            elif tag:
                self._start(tag, raw_attributes)

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCKS:
            self._end(["p"], ["button"])
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or (
            tag not in BLOCKS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        block = index if tag in BLOCKS else parent.block
        container = index if tag in CONTAINERS else parent.container
        is_in_link = "href" in attributes if tag == "a" else parent.is_in_link
        self.elements.append(
            Element(tag, attributes, self._open[-1], block, container, is_in_link)
        )
        self._open.append(index)
        self._open_by_tag[tag].append(index)

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        """Close the innermost open element in ``tags``, along with its descendants.

        Does nothing if one of its open descendants is in ``boundary_tags``.
        """
        index = self._innermost(tags)
        if index != ROOT and (
            index == self._open[-1] or index >= self._innermost(boundary_tags)
        ):
            while self._open[-1] >= index:
                self._open_by_tag[self.elements[self._open.pop()].tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (stack[-1] for stack in map(self._open_by_tag.get, tags) if stack),
            default=ROOT,
        )


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end, raw_attributes)`` for each tag.

    Comments, declarations, non-rendered elements such as scripts, and the end of the input are
    emitted with an empty tag name.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        tag = (match["tag"] or "").lower()
        is_end = bool(match["slash"])
        if tag in _END_TAG_PATTERNS and not is_end:
            if not match["attributes"].endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, tag, is_end, match["attributes"]
    yield html[position:], "", False, ""


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long decimal references to eight digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
