"""Tokenize HTML into tags and text runs, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

TEXT = "text"
LINK_TEXT = "link text"
FURNITURE = "furniture"
OTHER_TAG = "other tag"

# Block-level elements, which separate their text from the surrounding text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# Inline elements that are common enough to get their own weight.
INLINE_TAGS = frozenset("a b code em font i img small span strong sub sup u".split())
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next element with the same tag.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Elements, ARIA roles and class or ID keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg"
    " template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies search share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords indicating that a class name describes layout, state or topic, such as "has-sidebar".
_MODIFIER_KEYWORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, a text run, or an entire boilerplate element such as a menu, ad or form.

    ``landmark`` is "article" or "main" if the token is inside such an element. ``text`` is the
    token's contribution to the page text, which is a space for block-level tags.
    """

    kind: str
    landmark: str
    text: str


class _ElementContext(NamedTuple):
    element: str = ""
    landmark: str = ""
    furniture: str = ""


def tokenize_html(html: str) -> list[Token]:
    """Return the tokens in document order, with character references decoded, in linear time.

    If classes or IDs such as "content-sidebar-wrap" cause all article or main content to be treated
    as boilerplate, the page is rescanned, ignoring them on ancestors of the first article ``h1``.
    """
    stack = _OpenElements()
    tokens = list(_scan_tokens(html, stack))
    has_landmark_text = any(token.landmark and token.text.strip() for token in tokens)
    if stack.around_headline and not has_landmark_text:
        return list(_scan_tokens(html, _OpenElements(wrappers=stack.around_headline)))
    return tokens


def _scan_tokens(html: str, stack: "_OpenElements") -> Iterator[Token]:
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position and not stack.context.furniture:
            yield stack.text_token(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        parent = stack.close(tag) if is_end_tag else stack.open(tag, attributes)
        if not parent.furniture:
            kind = tag if tag in BLOCK_TAGS or tag in INLINE_TAGS else OTHER_TAG
            kind = FURNITURE if stack.context.furniture else kind
            yield Token(kind, parent.landmark, " " if tag in BLOCK_TAGS else "")
    if position < len(html) and not stack.context.furniture:
        yield stack.text_token(html[position:])


class _OpenElements:
    """Stack of open elements. ``open`` and ``close`` return the context enclosing the tag.

    Elements are numbered in document order. Those listed in ``wrappers`` are not classified as
    boilerplate based on their class or ID.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        self.context = _ElementContext()
        self.around_headline: frozenset[int] = frozenset()
        self._wrappers, self._number = wrappers, 0
        self._outer: list[tuple[int, _ElementContext]] = []
        self._counts: Counter[str] = Counter()

    def text_token(self, raw_text: str) -> Token:
        kind = LINK_TEXT if self._counts["a"] else TEXT
        if "&#" in raw_text:
            raw_text = _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text)
        return Token(kind, self.context.landmark, unescape(raw_text))

    def open(self, tag: str, attributes: str) -> _ElementContext:
        if tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag in _ITEM_TAGS and self.context.element == tag:
            self.close(tag)
        parent = self.context
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._number += 1
            self._outer.append((self._number, parent))
            self.context = _build_child_context(
                parent, tag, attributes, self._naming_attributes(tag)
            )
            self._counts[tag] += 1
            if tag == "h1" and self._counts["article"] and not self.around_headline:
                self.around_headline = frozenset(number for number, _ in self._outer)
        return parent

    def close(self, tag: str) -> _ElementContext:
        remaining = self._counts[tag] - 1
        while 0 <= remaining < self._counts[tag]:
            self._counts[self.context.element] -= 1
            _, self.context = self._outer.pop()
        return self.context

    def _naming_attributes(self, tag: str) -> tuple[str, ...]:
        """Return the attributes to check for boilerplate keywords on the element being opened.

        Classes inside code are only for syntax highlighting, and heading IDs derive from the text.
        """
        if (
            self._number in self._wrappers
            or self._counts["pre"]
            or self._counts["code"]
        ):
            return ("role",)
        return ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: str, keyword_attrs: tuple[str, ...]
) -> _ElementContext:
    if tag == "main":
        return _ElementContext(tag, parent.landmark or tag)
    if tag == "article" and parent.furniture in ("form", "header", "nav"):
        # The page is wrapped in a form, or an end tag is missing.
        parent = _ElementContext(landmark=parent.landmark)
    markers = (
        _find_boilerplate_markers(tag, attributes, keyword_attrs)
        if tag not in ("html", "body")
        else set()
    )
    if parent.landmark == "article":
        # A header inside an article holds its title, so it is not boilerplate.
        markers.discard("header")
    landmark = tag if tag == "article" else parent.landmark
    return _ElementContext(tag, landmark, parent.furniture or (tag if markers else ""))


def _find_boilerplate_markers(
    tag: str, attributes: str, keyword_attrs: tuple[str, ...]
) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = value.strip("\"'")
        if attribute in keyword_attrs:
            for label in value.split():
                words = re.findall("[a-z]+", label)
                if _MODIFIER_KEYWORDS.isdisjoint(words):
                    markers |= _BOILERPLATE_KEYWORDS.intersection(words)
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            markers.add("hidden")
    return markers
