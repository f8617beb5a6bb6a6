"""Fault-tolerant HTML tokenizer that emits block-level tags and the text between them.

A token's hash includes its *role*, the DOM path of tags and class names leading to it, so the same
tag or text under a different path is a different token. Inline markup only contributes its text.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

OPENING, CLOSING, TEXT = range(3)

# Tags grouped by their HTML semantics.
_NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre "
    "summary tfoot th thead ul".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def get_token_kind(token: int) -> int:
    """Return the token's kind: ``OPENING``, ``CLOSING`` or ``TEXT``."""
    return token % 4


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's text blocks in ``[first, end)``.

    ``furniture`` holds the element's own boilerplate markers, such as tag and class keywords.
    ``links`` is the link count, and ``linked`` and ``prose`` are the character counts of link and
    non-link text. All three exclude boilerplate descendants.
    """

    tag: str
    role: int
    parent: "Element | None"
    furniture: frozenset[str]
    first: int
    end: int = 0
    links: int = 0
    linked: int = 0
    prose: int = 0
    children: list["Element"] = field(default_factory=list)

    @property
    def is_menu(self) -> bool:
        """Whether this is a list or container of multiple links with only separators in between."""
        is_container = self.tag in ("center", "div", "ol", "table", "td", "ul")
        return (
            is_container
            and self.links > 1
            and self.prose < min(self.linked, 4 * self.links)
        )


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its parent element."""

    text: str
    token: int
    element: Element


class Outline:
    """A page's ``tokens``, ``elements`` and text ``blocks``, each in document order."""

    def __init__(self, page: str):
        self.root = Element("html", _encode_token("", 0, OPENING), None, frozenset(), 0)
        self._current = self.root
        self.tokens, self.elements, self.blocks = [self.root.role], [self.root], []
        self._open_tags = Counter()
        self._unnamed = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_in = None
        self._after_break = False
        self._muted_tag = None
        self._muted_depth = 0
        self._muted_in = None
        self._read(page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        while self._current:
            self._close()

    def _read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            closing, tag, attributes = markup.groups()
            pos, tag = markup.end(), tag and tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _NON_RENDERED_TAGS:
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_match.start() if end_match else len(page)
            elif tag:
                self._start_tag(tag, attributes)
        self._text(page[pos:])

    def _text(self, raw_text: str) -> None:
        if not self._muted_depth:
            text = html.unescape(raw_text)
            self._parts.append(text)
            self._after_break &= text.isspace()
            self._link_chars += len(text) * bool(self._link_in)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open(tag, *_parse_attributes(attributes))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag in _CONTROL_TAGS or _parse_attributes(attributes)[1]:
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a" and "href" in attributes.lower():
            self._link_in = self._current
            self._current.links += 1

    def _end_tag(self, tag: str) -> None:
        if self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "a":
            self._link_in = None
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            self._close()
        elif tag == "p":
            self._end_block()

    def _open(self, tag: str, name: str, boilerplate_markers: frozenset[str]) -> None:
        self._end_block()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._current
        if not name and tag in ("div", "td"):
            # Unnamed containers can only be distinguished by position among same-tag siblings.
            self._unnamed[parent, tag] += 1
            name = str(min(self._unnamed[parent, tag], 8))
        role = _encode_token(f"{tag} {name}", parent.role, OPENING)
        if tag in _BOILERPLATE_TAGS:
            boilerplate_markers |= {tag}
        self._current = Element(
            tag, role, parent, boilerplate_markers, len(self.blocks)
        )
        parent.children.append(self._current)
        self.elements.append(self._current)
        self.tokens.append(role)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._end_block()
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        if element.is_menu:
            element.furniture |= {"menu"}
        if element.parent and not element.furniture:
            element.parent.links += element.links
            element.parent.linked += element.linked
            element.parent.prose += element.prose
        if element is self._link_in:
            self._link_in = None
        if element is self._muted_in:
            self._muted_depth = 0
        self.tokens.append(element.role + CLOSING)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = Block(
                text, _encode_token(text, self._current.role, TEXT), self._current
            )
            self.blocks.append(block)
            self.tokens.append(block.token)
            link_chars = min(self._link_chars, len(text))
            self._current.linked += link_chars
            self._current.prose += len(text) - link_chars
        self._parts, self._link_chars = [], 0


def _encode_token(label: str, parent_role: int, kind: int) -> int:
    return (
        xxhash.xxh3_64_intdigest(label.encode(errors="replace"), parent_role) >> 3
    ) * 4 + kind


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Parse attributes into a normalized element name (without digits) and boilerplate markers."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", frozenset()
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_NAME.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    boilerplate_markers = _BOILERPLATE_NAMES.intersection(words)
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        boilerplate_markers |= {"hidden"}
    return " ".join(words), boilerplate_markers
