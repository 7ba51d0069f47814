"""Parse an HTML page into text blocks and a tree of hashed block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_hexdigest

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TITLE = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{20,};?")

# Standard HTML tags, grouped by how they affect text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_VOID_AND_DOCUMENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Open elements that a start tag implicitly closes, innermost first. Every block tag also closes <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Element:
    """A block-level element.

    ``names`` holds the words in its class, id and role attributes. ``slot`` is a hash of the tags
    and names on its path from the root, and ``content`` is a hash of its subtree. ``prose`` is the
    number of non-link characters in the subtree.
    """

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    slot: str
    content: str = ""
    prose: int = 0
    parts: list[str] = field(default_factory=list)


@dataclass
class TextBlock:
    """A line of page text, with its non-link character count in ``prose``."""

    text: str
    prose: int
    element: Element

    @property
    def mostly_links(self) -> bool:
        return 2 * self.prose < len(self.text)


class HtmlOutline:
    """An HTML parser that tolerates malformed and arbitrarily nested markup.

    Elements are listed in pre-order, parents before their children.
    """

    def __init__(self, markup: str):
        title_match = _TITLE.search(markup)
        self.title = (
            " ".join(_decode_entities(title_match[1]).split()) if title_match else ""
        )
        self.elements = [Element("body", (), None, "")]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._stack: list[tuple[str, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        tokens = _TOKEN.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        for i in range(0, len(tokens) - 1, 5):
            text, _, closing_slash, tag, attributes = tokens[i : i + 5]
            self._add_text(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(tokens[-1])
        while self._stack:
            self._pop()
        self._end_block()

    @property
    def _hidden(self) -> bool:
        return bool(self._stack) and self._stack[-1][1]

    def _add_text(self, text: str) -> None:
        if text and not self._hidden:
            text = _decode_entities(text) if "&" in text else text
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_AND_DOCUMENT_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.tag == implied_end_tag:
                    self._end(implied_end_tag)
            self._end_block()
            path_hash = xxh3_64_hexdigest(
                f"{self._current.slot} {tag} {names}".encode()
            )
            self._current = Element(tag, names, self._current, path_hash)
            self.elements.append(self._current)
        self._stack.append((tag, is_hidden or tag in _NON_TEXT_TAGS or self._hidden))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        # An inline end tag never closes a block element unless that element is hidden.
        while self._open[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1][0] not in _BLOCK_TAGS or self._hidden
        ):
            if self._pop() == tag:
                break

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            closed, self._current = self._current, self._current.parent
            if closed.parts:
                closed.content = xxh3_64_hexdigest(
                    "\n".join([tag, *closed.parts]).encode()
                )
                self._current.parts.append(closed.content)
                self._current.prose += closed.prose
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(text, max(len(text) - self._linked, 0), self._current)
            )
            self._current.parts.append(text)
            self._current.prose += self.blocks[-1].prose
        self._pieces, self._linked = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML character references, replacing numeric ones too long for Python to parse."""
    return html.unescape(
        _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the lowercased words in an element's class, id and role, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return tuple(map(str.lower, _NAME_PART.findall(identifiers))), is_hidden
