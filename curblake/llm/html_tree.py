"""A lenient, linear-time HTML parser that produces elements and text nodes.

It also flags boilerplate: elements whose tag, role, class or id shows that they are not content.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no content) and raw text elements (content is not markup).
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles, and words in a class or id that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
# A class such as "has-sidebar" describes an element's context or topic, not the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its subtree, including itself, is ``Page.elements[index:end]``."""

    tag: str
    index: int
    parent: int
    furniture: bool = False
    end: int = 0

    def holds(self, other: "Element") -> bool:
        return self.index <= other.index < self.end


@dataclass
class Page:
    """A parsed page: elements in document order (body first) and text nodes with their element index.

    A text value of ``None`` marks a block boundary.
    """

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0, 0)])
    texts: list[tuple[int, str | None]] = field(default_factory=list)

    def path(self, element: Element) -> list[Element]:
        """Return the element and its ancestors, up to the body."""
        path = [element]
        while path[-1].index:
            path.append(self.elements[path[-1].parent])
        return path


def parse(html: str) -> Page:
    """Parse any string as HTML. Missing end tags are inferred and unmatched ones are ignored."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag not in ("", "html", "head", "body"):
            builder.start(tag, attributes)
    builder.text(html[position:])
    builder.close_from(0)
    _propagate_boilerplate(builder.page.elements)
    return builder.page


class _TreeBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [self.page.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])

    def text(self, raw: str) -> None:
        if "&" in raw:
            raw = unescape(_OVERLONG_REFERENCE.sub("�", raw))
        if raw:
            self.page.texts.append((self._open[-1].index, raw))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(("p",), ("button", "object", "template"))
        if tag in BLOCKS or tag == "br":
            self.page.texts.append((0, None))
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        elements = self.page.elements
        element = Element(
            tag, len(elements), self._open[-1].index, _is_boilerplate(tag, attributes)
        )
        elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close(HEADINGS if tag in HEADINGS else (tag,))
            self.page.texts.append((0, None))
        elif depth := self._innermost((tag,)):
            # A formatting element's end tag does not close a block that was opened inside it.
            force_close = (
                self._open[-1].tag == tag or tag == "a" or self._open[depth].furniture
            )
            self._close((tag,), () if force_close else BLOCKS)

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.page.elements)
            self._depths[element.tag].pop()

    def _close(self, tags, scope_tags=()) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self.close_from(depth)

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes:
        return False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or values.get("role", "").lower() in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        or any(
            words & _BOILERPLATE_NAMES and not words & _QUALIFIERS
            for words in word_sets
        )
    )


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting content wrappers and article headlines."""
    has_headline = [False] * len(elements)
    wraps_content = [False] * len(elements)
    for element in reversed(elements):
        idx = element.index
        has_headline[idx] |= element.tag == "h1"
        wraps_content[idx] |= (
            element.tag == "main" or element.tag == "article" and has_headline[idx]
        )
        has_headline[element.parent] |= has_headline[idx]
        wraps_content[element.parent] |= wraps_content[idx]
    in_article = [False] * len(elements)
    for element in elements[1:]:
        idx = element.index
        parent = elements[element.parent]
        element.furniture = (
            element.furniture or parent.furniture
        ) and not wraps_content[idx]
        is_article = element.tag == "article"
        in_article[idx] = (
            not element.furniture if is_article else in_article[parent.index]
        )
        if element.tag == "h1" and in_article[idx]:
            element.furniture = False
