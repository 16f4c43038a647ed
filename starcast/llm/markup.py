"""Parse HTML, including malformed HTML, into a tree of block elements and text blocks.

Inline markup is flattened into the surrounding text. Scripts, styles, comments, form controls and media
players are dropped, as are inline elements that are hidden or marked as ads. Elements may nest to any
depth: neither this module nor the consumers of its trees use recursion.
"""

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
# Elements used for page layout.
CONTAINER_TAGS = frozenset(
    "article aside caption center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary table tbody td tfoot th thead tr".split()
)
# Words in a class, id or role that mark an element as non-content, even in the middle of a sentence.
NON_CONTENT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts copyright hidden promo sponsor sponsored".split()
)

_TAG_BITS = {
    tag: 1 << bit_index
    for bit_index, tag in enumerate(sorted(PROSE_TAGS | CONTAINER_TAGS))
}
_INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
_NON_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|object|svg|canvas|video|audio|select|datalist|button"
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<({_NON_TEXT_TAGS})(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes like "has-comments" or "tag-cookies" describe an element but don't identify its purpose.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMING_ATTRIBUTE = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False)
class Part:
    """A parse tree node: an element with ``children``, or a block of ``text`` if the tag is empty.

    ``names`` holds the element's classes, id and role. ``linked`` and ``plain`` count the subtree's characters
    inside and outside links. ``tags`` is the ``tag_bits`` mask of the element and its descendants. If ``folded``
    is set, the element's names are ignored during alignment.
    """

    tag: str
    names: tuple[str, ...] = ()
    children: list["Part"] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    plain: int = 0
    tags: int = 0
    folded: bool = False

    @property
    def token(self) -> str:
        """The key used to align nodes across pages. For an unnamed or numbered container it includes the first child."""
        return self._token(() if self.folded else self.names)

    @property
    def named_token(self) -> str:
        """The alignment key computed with the node's names, regardless of ``folded``."""
        return self._token(self.names)

    def fold_names(self, kept: Container[str]) -> None:
        """Set ``folded`` on every named descendant whose label is not in ``kept``."""
        queue = list(self.children)
        for node in queue:
            node.folded = (
                bool(node.names) and _format_label(node.tag, node.names) not in kept
            )
            queue += node.children

    def _token(self, names: tuple[str, ...]) -> str:
        if not self.tag:
            return "#link" if 2 * self.linked > len(self.text) else "#text"
        label = _format_label(self.tag, names)
        if (
            (names and "0" not in names[0])
            or self.tag not in ("div", "td")
            or not self.children
        ):
            return label
        first_child = self.children[0]
        return f"{label}:{first_child.tag or first_child.token}"


def tag_bits(*tags: str) -> int:
    """Return a bitmask for testing which of the given block elements a node contains."""
    return sum(map(_TAG_BITS.get, tags))


def tokenize_names(names: tuple[str, ...]) -> set[str]:
    """Split element names into lowercase words, ignoring modifier classes."""
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return {
        word.lower() for name in semantic_names for word in _NAME_WORDS.findall(name)
    }


def extract_page_labels(source: str) -> set[str]:
    """Return the *label* (tag and first name) of every named block element, without building a tree."""
    start_tags = {
        (tag.lower(), attributes)
        for _, closing, tag, attributes in _TOKEN.findall(source)
        if not closing
    }
    block_tags = (
        (tag, attributes)
        for tag, attributes in start_tags
        if attributes and (tag in PROSE_TAGS or tag in CONTAINER_TAGS)
    )
    return {
        _format_label(tag, names)
        for tag, attributes in block_tags
        if (names := _parse_element_names(attributes))
    }


def parse_page(source: str) -> Part:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each block."""
    parser, position = _PageParser(), 0
    for token in _TOKEN.finditer(source):
        if token.start() > position:
            parser.add_text(source[position : token.start()])
        position = token.end()
        _, closing, tag, attributes = token.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(closing), attributes)
    parser.add_text(source[position:])
    parser.end_block()
    parser.close_from(1)
    return parser.open[0]


@dataclass
class _SkippedElement:
    """An open inline element whose text is skipped. It ends at the latest when the element at depth ``around`` closes."""

    tag: str
    around: int
    depth: int = 1


class _PageParser:
    def __init__(self):
        self.open = [Part("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._intruder: _SkippedElement | None = None

    def add_text(self, source: str) -> None:
        if self._intruder:
            return
        text = (
            html.unescape(re.sub(r"&#\d{100,};?", "�", source))
            if "&" in source
            else source
        )
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def add_tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._add_inline(tag, closing, attributes)
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            if closing:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
                self._in_link = False
            else:
                self._start(tag, attributes)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self._attach(
                    Part("", text=text, linked=link_chars, plain=len(text) - link_chars)
                )
            self._pieces, self._linked = [], 0

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self._depths[self.open[-1].tag].pop()
            self._attach(self.open.pop())
        if self._intruder and self._intruder.around >= depth:
            self._intruder = None

    def _attach(self, node: Part) -> None:
        parent = self.open[-1]
        parent.children.append(node)
        parent.linked += node.linked
        parent.plain += node.plain
        parent.tags |= node.tags

    def _add_inline(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if attributes.endswith("/"):
            return
        if not self._intruder:
            if (
                not closing
                and _NAMING_ATTRIBUTE.search(attributes)
                and tokenize_names(_parse_element_names(attributes)) & NON_CONTENT_WORDS
            ):
                self._intruder = _SkippedElement(tag, len(self.open) - 1)
        elif tag == self._intruder.tag:
            self._intruder.depth += -1 if closing else 1
            if not self._intruder.depth:
                self._intruder = None

    def _start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "p" or (
            self.open[-1].tag in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self.close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._depths[tag].append(len(self.open))
        self.open.append(
            Part(
                tag,
                _parse_element_names(attributes) if attributes else (),
                tags=_TAG_BITS[tag],
            )
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        if self.open[-1].tag in tags:
            self.close_from(len(self.open) - 1)
        elif (depth := self._deepest(tags)) > self._deepest(scope_tags):
            self.close_from(depth)

    def _deepest(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )


def _format_label(tag: str, names: tuple[str, ...]) -> str:
    return f"{tag}.{names[0]}" if names else tag


def _parse_element_names(attributes: str) -> tuple[str, ...]:
    """Return the element's classes, #id and role, plus "hidden" if it is hidden.

    Numbers are normalized to 0, since they are often page or record counters.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = (
        prefix + values[key]
        for prefix, key in (("", "class"), ("#", "id"), ("", "role"))
        if values.get(key)
    )
    names = re.sub(r"\d+", "0", " ".join(raw_names)).split()
    style = values.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        names.append("hidden")
    return tuple(names)
