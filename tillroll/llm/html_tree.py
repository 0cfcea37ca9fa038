"""Parse HTML into a tree of block elements with text nodes as leaves."""

import re
from collections.abc import Set
from html import unescape

TEXT_TAG = "#text"
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 120

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS.union(
    """address article aside audio blockquote canvas caption center dd details dialog div dl dt
    fieldset figcaption figure footer form header hgroup legend li main menu nav object ol p pre
    section summary table td th tr ul video""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Matches a comment, an element that never contains body text, a tag, or a declaration.
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
        | (script|style|title|textarea|noscript|template|iframe|svg|select|button)
          (?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
        | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Node:
    """A block element with ``children``, or a ``text`` leaf with ``link_chars`` of anchor text."""

    def __init__(
        self, tag: str, attributes: str = "", text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []


def parse_html(html: str) -> Node:
    """Parse any string into a tree, inferring missing end tags and ignoring unmatched ones.

    In text nodes, character references are decoded and whitespace is collapsed to single spaces.
    """
    stack = [Node("body")]
    text_buffer: list[str] = []
    link_chars = position = 0
    in_link = False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].children.append(
                Node(TEXT_TAG, text=text, link_chars=min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            text_buffer.append(_decode_entities(html[position : markup.start()]))
            link_chars += in_link and len(text_buffer[-1])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            flush_text()
        elif tag in _BLOCK_TAGS:
            flush_text()
            if is_end_tag:
                _close_element(stack, HEADING_TAGS if tag in HEADING_TAGS else {tag})
                in_link = False
            else:
                _open_element(stack, Node(tag, attributes))
    text_buffer.append(_decode_entities(html[position:]))
    flush_text()
    return stack[0]


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects huge integers, and no code point has eight digits.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _open_element(stack: list[Node], element: Node) -> None:
    if stack[-1].tag == "p" or stack[-1].tag in HEADING_TAGS:
        stack.pop()
    if element.tag in _IMPLIED_END_TAGS:
        _close_element(stack, *_IMPLIED_END_TAGS[element.tag])
    del stack[_MAX_DEPTH:]
    stack[-1].children.append(element)
    stack.append(element)


def _close_element(
    stack: list[Node], tags: Set[str], boundaries: Set[str] = frozenset()
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in boundaries:
            return
        if stack[depth].tag in tags:
            del stack[depth:]
            return
