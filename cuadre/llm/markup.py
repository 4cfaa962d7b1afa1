"""Extract lines of text from an HTML page in a single pass, even if the markup is malformed or deeply nested.

Line breaks in the source are ignored, since pages are often minified. Instead, each text block becomes a line,
and blank lines mark the boundaries between layout containers ("boxes").
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div main td".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre section summary table th tr ul""".split()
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

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_HINTS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead
    menu menubar modal nav navbar navigation newsletter notice pagination popup promo recommended related replies
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]|content[-_]sidebar"
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:(?<=--)>|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"(?<=&#)0*+(\d{1,8})\d*+|(?<=&#)(0)0*+")


class Line(NamedTuple):
    """A line of extracted text and its position in the page layout.

    ``weight`` counts the characters outside links. ``standing`` is 2 in an article, 1 in the main element, else 0.

    Boxes are numbered in opening order, with 0 for the page, and ``box`` is the innermost one containing the line.
    ``region`` is the enclosing article or main element, or else the parent box; a top-level box is its own
    region. ``region_end`` is the last box in the region.
    """

    text: str
    weight: int
    standing: int
    box: int = 0
    region: int = 0
    region_end: int = 0


class _Element(NamedTuple):
    tag: str
    block: str = ""
    hidden: bool = False
    in_form: bool = False
    linked: bool = False
    standing: int = 0
    boxes: int = 0
    box: int = 0
    region: int = 0


def extract_page_lines(html: str, blanks_per_box: int) -> list[Line]:
    """Return a page's visible, non-boilerplate lines, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(blanks_per_box), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_line()
    return [
        line._replace(region_end=parser.box_ends.get(line.region, parser.last_box))
        for line in parser.lines
    ]


class _PageParser:
    def __init__(self, blanks_per_box: int):
        self.lines: list[Line] = []
        # The most recently opened box, and a map from each closed box to the last box opened inside it.
        self.last_box, self.box_ends = 0, {}
        self._blanks_per_box = blanks_per_box
        self._stack = [_Element("")]
        self._open = Counter()
        self._pieces: list[str] = []
        self._weight = 0
        # The elements where the current and previous lines started, and the minimum box depth between them.
        self._home = self._last_home = self._stack[0]
        self._shared_boxes = self._crossed = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br" and self._open["p"]:
            self.close("p")
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._stack[-1].tag)
        if tag == "a":
            self.close("a")
        if tag in _BLOCK_TAGS:
            self.end_line()
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            parent = self._stack[-1]
            element = _build_element(tag, attributes, parent, self._open["h1"] > 0)
            if element.boxes > parent.boxes:
                self.last_box += 1
                region = (
                    parent.box if parent.box and not element.standing else self.last_box
                )
                element = element._replace(box=self.last_box, region=region)
            self._stack.append(element)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self._stack.pop()
            closed_tag = element.tag
            self._open[closed_tag] -= 1
            if element.box != self._stack[-1].box:
                self.box_ends[element.box] = self.last_box
        self._shared_boxes = min(self._shared_boxes, self._stack[-1].boxes)

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not raw_text or element.hidden or element.in_form:
            return
        text = unescape(
            _OVERLONG_CHAR_REF.sub(r"\1\2", raw_text) if "&#" in raw_text else raw_text
        )
        if not self._pieces:
            if not text.strip():
                return
            self._home, self._last_home = element, self._home
            self._crossed = (
                self._last_home.boxes + element.boxes - 2 * self._shared_boxes
            )
            self._shared_boxes = element.boxes
        self._pieces.append(text)
        self._weight += 0 if element.linked else sum(map(len, text.split()))

    def end_line(self) -> None:
        if not self._pieces:
            return
        element = self._home
        # Sibling boxes that directly contain text are paragraphs or cells, not separate layout sections.
        is_paragraph = element.boxes == self._last_home.boxes and {
            element.block,
            self._last_home.block,
        } <= {"div", "td"}
        n_boundaries = (
            0 if is_paragraph and self._crossed == 2 else min(self._crossed, 2)
        )
        self.lines += [Line("", 0, 0)] * n_boundaries * self._blanks_per_box
        # Skip link-only list items inside an article: they are navigation, but do not end the article.
        if self._weight or (element.block, element.standing) != ("li", 2):
            text = " ".join("".join(self._pieces).split())
            self.lines.append(
                Line(text, self._weight, element.standing, element.box, element.region)
            )
        self._pieces, self._weight = [], 0


def _build_element(
    tag: str, raw_attributes: str, parent: _Element, in_title: bool
) -> _Element:
    if parent.hidden:
        return parent._replace(tag=tag)
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    declared_level = (
        2
        if tag == "article"
        else int(tag == "main" or attributes.get("role") == "main")
    )
    content_level = max(parent.standing, declared_level)
    return _Element(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        hidden=tag not in ("html", "body")
        and _is_boilerplate(tag, attributes, declared_level > 0, parent.standing > 0),
        # Some sites wrap the whole page in a form, so a form does not hide an explicit article or main element.
        in_form=tag == "form" or parent.in_form and not declared_level,
        linked=parent.linked
        or tag == "a"
        and "href" in attributes
        and not (in_title and content_level),
        standing=content_level,
        boxes=parent.boxes
        + (tag in _CONTAINER_TAGS and parent.standing < max(declared_level, 1)),
        box=parent.box,
        region=parent.region,
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str], is_content: bool, in_content: bool
) -> bool:
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    names = re.sub(
        "(?<=[a-z])(?=[A-Z])",
        "-",
        " ".join(attributes.get(key, "") for key in ("class", "id", "role")),
    )
    hints = set(
        re.findall(
            "[a-z]+",
            " ".join(
                name
                for name in names.lower().split()
                if not _MODIFIER_CLASS.search(name)
            ),
        )
    )
    if is_content:
        return bool(hints & {"comment", "reply", "sponsored"})
    is_page_header = "header" in {tag, *hints} and not (
        in_content or hints & {"article", "entry", "post"}
    )
    return is_page_header or bool(hints & _BOILERPLATE_HINTS)
