"""Parse an HTML page into a tree of block elements with subtree hashes and boilerplate/content flags."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements: their content is not markup and is never rendered as body text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form menu dialog button select svg template canvas video audio object".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu form".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar header masthead footer "
    "foot sidebar side aside rail widget related recommended trending share sharing social cookie cookies consent "
    "gdpr notice alert banner popup modal newsletter subscribe signup login ad ads adv advert adverts advertisement "
    "promo sponsor sponsored copyright legal disclaimer comment comments commentlist reply replies respond "
    "disqus".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*(\d{8})\d*")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State and taxonomy classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `place` hashes its path from the root; `subtree` hashes its tag, classes and content."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    is_chrome: bool = False
    is_article: bool = False
    is_main: bool = False
    in_article: bool = False
    in_main: bool = False
    holds_title: bool = False
    holds_main: bool = False
    children: list = field(default_factory=list)
    n_chars: int = 0
    place: int = 0
    subtree: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    """The text between two block-level tags, with its link density."""

    text: str
    parent: Element
    link_share: float


def hash64(*parts: object) -> int:
    """Return a signed 64-bit hash of the given values."""
    return xxh3_64_intdigest("\0".join(map(str, parts))) - 2**63


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        is_article=tag == "article",
        is_main=tag == "main",
        holds_title=tag == "h1",
    )
    signals = {tag} & BOILERPLATE_TAGS
    if raw_attributes:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element.classes = re.sub(r"\d+", "", attributes.get("class", ""))
        element.is_article |= (
            attributes.get("itemprop") == "articleBody"
            or attributes.get("role") == "article"
        )
        element.is_main |= attributes.get("role") == "main"
        classes_and_id = _STATE_CLASS.sub(
            "", f"{element.classes} {attributes.get('id', '')}"
        )
        signals |= {
            word.lower() for word in _CLASS_WORD.findall(classes_and_id)
        } & BOILERPLATE_WORDS
        signals |= {attributes.get("role")} & BOILERPLATE_ROLES
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            signals.add("hidden")
    element.holds_main = element.is_main
    element.in_article, element.in_main = (
        parent.in_article or element.is_article,
        parent.in_main or element.is_main,
    )
    # A header inside the article or main content is the headline, not boilerplate.
    element.is_chrome = bool(
        signals - {"header"} if element.in_article or element.in_main else signals
    )
    return element


class Page:
    """A parsed HTML page. The parser is iterative, runs in linear time and tolerates any malformed input."""

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._parse(html)
        self._hash_subtrees()

    def _parse(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if tag == "a":
                self._in_link = not markup[1] and "href" in markup[3].lower()
            if markup[1]:
                self._close(tag)
            elif tag in RAW_TAGS and not markup[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.I).search(html, position)
                position = end_tag.start() if end_tag else len(html)
            elif tag:
                self._open(tag, markup[3])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._pending.append(unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += len(self._pending[-1].strip()) * self._in_link

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(Block(text, self._current, self._link_chars / len(text)))
            self._current.children.append(self.blocks[-1])
        self._pending, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        is_inline = tag in INLINE_TAGS
        if is_inline and not (
            "class" in attributes or "hidden" in attributes or "style" in attributes
        ):
            return
        if not is_inline:
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        while not is_inline and (
            self._current.tag == "p"
            or self._current.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._leave()
        element = _build_element(tag, attributes, self._current)
        if element.is_chrome or not is_inline:
            self._end_block()
            self._current.children.append(element)
            self.elements.append(element)
            self._open_tags[tag] += 1
            self._current = element

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _close(self, tag: str) -> None:
        if self._open_tags[tag] or tag in ("p", "br"):
            self._end_block()
            self._in_link &= tag in INLINE_TAGS
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def _hash_subtrees(self) -> None:
        for element in reversed(self.elements):
            parts = []
            for child in element.children:
                if isinstance(child, Block):
                    parts.append(child.text)
                    element.n_chars += len(child.text)
                elif child.n_chars:
                    parts.append(child.subtree)
                    element.n_chars += child.n_chars
                    element.holds_title |= child.holds_title
                    element.holds_main |= child.holds_main
            element.subtree = hash64(element.tag, element.classes, *parts)
        page_chars = self.elements[0].n_chars
        for element in self.elements[1:]:
            element.place = hash64(element.parent.place, element.tag, element.classes)
            # A form or a class such as "sidebar-layout" may be a wrapper around the article rather than boilerplate.
            wraps_content = (
                element.holds_main
                or element.holds_title
                and 2 * element.n_chars > page_chars
            )
            element.is_chrome &= element.tag in ("header", "nav") or not wraps_content

    def subtrees(self) -> Iterator[Element]:
        """Iterate over the non-root elements that contain text."""
        return (element for element in self.elements[1:] if element.n_chars)

    def blocks_within(self, roots: Iterable[Element]) -> set[Block]:
        """Return the text blocks in the subtrees rooted at `roots`."""
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return {block for block in self.blocks if block.parent in subtree_elements}
