"""A lenient, linear-time HTML parser that extracts a page's text blocks and their enclosing elements."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements for body text, whose count varies from page to page.
_FLOW_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote figure figcaption caption address summary".split()
)
# Block elements that define the page layout.
_LAYOUT_TAGS = set(
    "article aside center details dialog div dl fieldset footer form header hgroup main menu nav ol section table tbody"
    " td tfoot th thead ul".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer footer masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply search share sidebar social"
    " sponsor sponsored subscribe".split()
)
# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_MODIFIER_KEYWORDS = set("category has no tag with without".split())
# A header inside an element with one of these keywords is the article header, not the site header.
_ARTICLE_KEYWORDS = set("article entry main post story".split())

# As in browsers, elements nested deeper than this become siblings. This bounds path length without losing text.
_MAX_TREE_DEPTH = 48

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DIGITS_RE = re.compile(r"\d+")
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{32,};?")


class Element:
    """A block element. Its `path` identifies it and its ancestors consistently across pages with the same layout."""

    __slots__ = ("tag", "look", "label", "parent", "ordinal", "children", "path")

    def __init__(
        self, tag: str, parent: "Element | None", classes: str = "", name: str = ""
    ):
        self.tag = tag
        self.look = (tag, classes)
        self.parent = parent
        # Strip digits from classes and ids, since they are often page-specific.
        self.label = label = (
            tag + _DIGITS_RE.sub("", f".{classes}#{name}") if classes or name else tag
        )
        self.children: dict[str, int] = {}
        self.path: tuple[int, ...] = (0,)
        if parent:
            self.ordinal = parent.children[label] = parent.children.get(label, 0) + 1

    def style(self) -> int:
        """Hash the element's distinct child labels, in order of first appearance."""
        return short_hash(" ".join(self.children))

    def settle(self) -> None:
        """Compute `path`; the parent's must already be set. Layout elements with equal labels differ by position."""
        position = (
            ""
            if self.tag in _FLOW_TAGS
            else f"{self.ordinal}/{self.parent.children[self.label]}"
        )
        node_hash = short_hash(f"{self.parent.path[-1]} {self.label} {position}")
        if len(self.parent.path) > _MAX_TREE_DEPTH:
            self.parent = self.parent.parent
        self.path = (*self.parent.path, node_hash)


class Block(NamedTuple):
    text: str
    element: Element
    link_chars: int
    furniture: bool
    # 2 inside an `article`, else 1 inside `main`, else 0.
    prominence: int


class _TagContext(NamedTuple):
    """Parser state inside an open tag."""

    tag: str
    element: Element
    link: bool
    furniture: str
    prominence: int
    in_story: bool


def short_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def text_feature_hash(text: str) -> int:
    """Hash a block's text, normalising digits in short texts so that dates and counters are ignored."""
    return short_hash(_DIGITS_RE.sub("0", text) if len(text) < 200 else text)


def parse_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_RES:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_RES[tag].search(html, position).end()
            )
        elif tag not in ("", "html", "head", "body"):
            parser.open(tag, attributes)
    parser.text(html[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._stack = [_TagContext("", Element("body", None), False, "", 0, False)]
        self._open_blocks = self._stack.copy()
        self._open_tags = Counter()
        self._elements: list[Element] = []
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        context = self._stack[-1]
        if context.furniture and not self._open_blocks[-1].furniture:
            return
        self._after_break &= raw.isspace()
        self._parts.append(
            unescape(_OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", raw))
            if "&" in raw
            else raw
        )
        if context.link:
            self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _FLOW_TAGS or tag in _LAYOUT_TAGS
        if tag == "br":
            self._line_break()
        elif tag == "a" and self._stack[-1].tag == "a":
            self.close("a")
        elif is_block or tag == "hr":
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag in _VOID_TAGS or tag == "svg" and raw_attributes.endswith("/"):
            return

        outer = self._stack[-1]
        attributes = _parse_attributes(raw_attributes)
        element = outer.element
        if is_block:
            self._elements.append(
                element := Element(
                    tag, element, attributes.get("class", ""), attributes.get("id", "")
                )
            )
        role = attributes.get("role", tag)
        prominence = max(outer.prominence, 2 if tag == "article" else role == "main")
        # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
        inherited = (
            ""
            if role == "main" or tag == "article" and outer.furniture == "form"
            else outer.furniture
        )
        keywords = _extract_keywords(tag, attributes)
        in_article = outer.in_story or not keywords.isdisjoint(_ARTICLE_KEYWORDS)
        boilerplate = (
            inherited
            if inherited not in ("", "form")
            else _classify_boilerplate(tag, attributes, keywords, in_article)
            or inherited
        )
        is_link = outer.link or tag == "a" and "href" in attributes
        self._stack.append(
            _TagContext(tag, element, is_link, boilerplate, prominence, in_article)
        )
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(self._stack[-1])

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1] is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self._elements:
            element.settle()
        return self._blocks

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace, and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            context = self._open_blocks[-1]
            element = context.element
            if element.tag not in _FLOW_TAGS:
                self._elements.append(element := Element("#text", element))
            self._blocks.append(
                Block(
                    text,
                    element,
                    self._link_chars,
                    bool(context.furniture),
                    context.prominence,
                )
            )
        self._parts, self._link_chars = [], 0


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(source)}
        if source
        else {}
    )


def _extract_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tag name and the words in the element's class, id and role attributes."""
    keywords = {tag}
    for name in " ".join(
        value for key, value in attributes.items() if key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_WORD_RE.findall(name)}
        if parts.isdisjoint(_MODIFIER_KEYWORDS):
            keywords |= parts
    return keywords


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], keywords: set[str], in_article: bool
) -> str:
    """Return the boilerplate type indicated by the element's markup, or an empty string if there is none."""
    if tag in _BOILERPLATE_TAGS:
        return tag
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return "hidden"
    if "style" in attributes and _HIDDEN_STYLE_RE.search(attributes["style"]):
        return "hidden"
    if "header" in keywords and not in_article:
        return "header"
    return min(keywords & _BOILERPLATE_KEYWORDS, default="")
