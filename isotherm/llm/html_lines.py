"""Parse HTML into lines of text using the standard library's event-based parser.

A line is the text between two block boundaries, so the result does not depend on how the source is wrapped. Each
line records its tag count and its enclosing element.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol
    p pre summary table tbody tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags whose text is never rendered as prose, then the tags, roles and class or id keywords that indicate boilerplate.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments
    consent cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
LAYOUT_MODIFIERS = frozenset("has no with without".split())
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with boilerplate flags.

    ``frame`` is set when the markup explicitly identifies boilerplate. ``named_frame`` is a weaker signal, set for
    forms and for boilerplate keywords in the class or id.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    frame: bool = False
    named_frame: bool = False


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    links: int
    link_chars: int
    element: Element

    @property
    def is_menu(self) -> bool:
        """Whether the line has high link density and is not just a single linked heading or paragraph."""
        menu_chars = self.link_chars + len(" | ") * max(self.links - 1, 0)
        return 4 * menu_chars >= 3 * len(self.text) and (
            self.links > 1 or self.element.tag in ("li", "div")
        )


def parse_lines(html: str) -> tuple[list[Line], list[Element], str]:
    """Return a page's non-empty lines, its block elements (parents before children) and its ``<title>`` text."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_line()
    return parser.lines, parser.elements, " ".join("".join(parser.title_parts).split())


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html")]
        self.title_parts: list[str] = []
        # Stack of open tags: (tag name, block that receives the text, whether to skip that text).
        self._open = [("", self.elements[0], False)]
        self._open_counts = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_line()
        self._tags += 1
        self._links += tag == "a"
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and not self._open[-1][2]:
            while (
                block := self._open[-1][1].tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        _, block, skip_text = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = self._element(tag, attributes, block)
        if tag in BLOCK_TAGS:
            self.elements.append(block := element)
        else:
            # Inside a paragraph or code listing, a class such as "comment" is inline styling, not boilerplate.
            skip_text |= (
                tag in NON_CONTENT_TAGS
                or element.frame
                or element.named_frame
                and block.tag in CONTAINER_TAGS
            )
        self._open.append((tag, block, skip_text))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open_counts["a"] else 0
            )
        elif self._open[-1][0] == "title" and not self._open_counts["svg"]:
            self.title_parts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class would reject the page."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(text, self._tags, self._links, self._link_chars, self._open[-1][1])
            )
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_line()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def _element(
        self, tag: str, attributes: dict[str, str], parent: Element
    ) -> Element:
        # Unlike a page header, an article header contains the title and is not boilerplate.
        exempt = {"header"} if self._open_counts["article"] else set()
        element = Element(
            tag,
            attributes.get("class", ""),
            parent,
            tag in BOILERPLATE_TAGS - exempt,
            tag == "form",
        )
        if not attributes or tag in ("html", "body"):
            return element
        role = attributes.get("role", "").lower()
        if tag in ("div", "section") and (
            role in ("article", "main") or attributes.get("itemprop") == "articleBody"
        ):
            element.tag = "main" if role == "main" else "article"
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        element.frame |= (
            hidden
            or role in BOILERPLATE_ROLES
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        for name in f"{element.classes} {attributes.get('id', '')}".split():
            name_words = {
                word.lower().rstrip(string.digits)
                for word in IDENTIFIER_WORD_PATTERN.findall(name)
            } - exempt
            element.named_frame |= (
                bool(name_words & BOILERPLATE_KEYWORDS)
                and not name_words & LAYOUT_MODIFIERS
            )
        return element
