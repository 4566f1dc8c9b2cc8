"""Parse HTML into blocks of visible text, each with its tag path from the root."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# Groups of HTML elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_PROSE_TAGS = HEADINGS | frozenset(
    """blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot thead tr
    ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Boilerplate keywords that templates also use on wrappers around the whole article.
_WRAPPER_KEYWORDS = frozenset(["sidebar", "widget"])

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes that describe a layout or topic rather than the element's purpose.
_LAYOUT_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")


@dataclass(eq=False)
class TagPath:
    """A path of block elements, with their classes, from the root to a text node.

    ``container`` is the enclosing article, or otherwise the path without trailing prose tags such
    as paragraphs and lists. ``furniture`` is the nearest ancestor-or-self path flagged as
    boilerplate, such as a menu or ad. ``may_wrap`` indicates markup that can also wrap a whole
    page, such as a form.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    container: "TagPath | None" = None
    in_article: bool = False
    in_main: bool = False
    furniture: "TagPath | None" = None
    may_wrap: bool = False
    children: dict = field(default_factory=dict)

    def below(self, element: "_Element") -> "TagPath":
        """Get or create the child path for ``element``."""
        if element not in self.children:
            tag = element.tag
            path = self.children[element] = TagPath(
                tag, self, may_wrap=element.may_wrap
            )
            path.container = (
                self.container if self.in_article or tag in _PROSE_TAGS else path
            )
            path.in_article = self.in_article or tag == "article"
            path.in_main = self.in_main or tag in ("article", "main")
            is_boilerplate = element.furniture or (element.header and not self.in_main)
            if tag != "main":
                path.furniture = path if is_boilerplate else self.furniture
        return self.children[element]

    def all_furniture(self) -> list["TagPath"]:
        """Return the enclosing boilerplate paths, outermost first."""
        ancestors, current = [], self.furniture
        while current:
            ancestors.append(current)
            current = current.parent.furniture
        return ancestors[::-1]


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed to single spaces."""

    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    label: str
    furniture: bool
    may_wrap: bool
    header: bool
    unseen: bool


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    in_link: bool
    unseen: bool


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str, label: str, hidden: bool) -> _Element:
    words = set(re.findall("[a-z]+", _LAYOUT_CLASS.sub("", names)))
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_header = (
        tag == "header"
        or "header" in words
        and words.isdisjoint(("article", "entry", "post"))
    )
    skip_text = (
        hidden or tag in _NON_TEXT_TAGS or (is_boilerplate and tag in _INLINE_TAGS)
    )
    may_wrap = (
        tag in ("div", "form")
        and not is_header
        and words & _BOILERPLATE_KEYWORDS <= _WRAPPER_KEYWORDS
    )
    return _Element(tag, label, is_boilerplate, may_wrap, is_header, skip_text)


def _parse_element(tag: str, attribute_text: str) -> _Element:
    if not attribute_text:
        return _classify_element(tag, "", "", False)
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _classify_element(
        tag, names, names if tag in ("div", "td") else attrs.get("class", ""), hidden
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return text blocks in document order, handling unclosed and stray tags like a browser."""
    state, pos = _ParserState(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            state.add_text(page[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            state.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_ENDS[tag].search(page, pos).start()
        elif not (tag in _NON_TEXT_TAGS and attribute_text.endswith("/")):
            state.open(_parse_element(tag, attribute_text))
    state.add_text(page[pos:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Track the stack of open elements and the current text block during parsing."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", TagPath(), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._texts.append(_decode_references(text))
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(self._texts[-1].split()))

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(self._stack[-1].path, text, self._link_chars))
            self._texts, self._link_chars = [], 0

    def open(self, element: _Element) -> None:
        tag = element.tag
        if tag == "br":
            self.add_text(" ")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self.end_block()
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag not in _VOID_TAGS:
            _, path, in_link, skip_text = self._stack[-1]
            path = path.below(element) if is_block else path
            self._stack.append(
                _OpenElement(
                    tag, path, in_link or tag == "a", skip_text or element.unseen
                )
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].path is not self._stack[-2].path:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return
        if tag in ("br", "p"):
            self.add_text(" ")


def _decode_references(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated, as ``html.unescape`` fails on thousands of digits.
    """
    if "&#" in text:
        text = re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)
