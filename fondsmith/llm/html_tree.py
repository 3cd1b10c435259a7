"""Parse HTML into a tree of visible content, inferring the optional tags that HTML can omit."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from html import unescape

from fondsmith.llm.html_styles import StyleSheets


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard's parsing rules and default style sheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PARAGRAPHS = HEADINGS | LISTS | _tag_set("p pre xmp blockquote dl figure hr table")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption")
_BLOCKS = (
    PARAGRAPHS
    | _TABLE_PARTS
    | _tag_set(
        """address article aside body center dd details dialog div dt fieldset figcaption footer form
    header hgroup html legend li main nav search section summary"""
    )
)
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED = _tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_PREFORMATTED = _tag_set("pre textarea xmp")
_FOREIGN = _tag_set("svg math")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("caption object")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    "tr": (CELLS | _tag_set("tr caption"), _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCKS - HEADINGS)),
    "option": (_tag_set("option"), _tag_set("select datalist")),
    "optgroup": (_tag_set("option optgroup"), _tag_set("select")),
}

# No branch backtracks once it starts matching, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I | re.A) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_MAX_DEPTH = 128


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes.

    Attributes:
        block: Whether the element is block-level.
        displayed: False if the element and all its descendants are excluded from rendering.
        visible: False if its text is hidden. Descendants can override this.
        preformatted: Whether whitespace is preserved.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    block: bool = True
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False


def parse(html: str) -> tuple[Element, str | None]:
    """Return the page's tree of visible content and its title. Accepts any string."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    builder, title, pos = _TreeBuilder(), None, 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(unescape(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag and builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT:
            raw_text = html[pos : _RAW_TEXT_ENDS[tag].search(html, pos).start()]
            pos += len(raw_text)
            builder.add_text(unescape(raw_text) if tag == "textarea" else raw_text)
            if tag == "title" and title is None and builder.innermost(_FOREIGN) == 0:
                title = " ".join(unescape(raw_text).split())
    builder.add_text(unescape(html[pos:]))
    return builder.root, title


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self) -> None:
        self.root = Element("")
        self._sheets = StyleSheets()
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag == "style" and "template" not in self._depths:
            self._sheets.add(text, parent.attributes.get("media", ""))
        elif (
            text
            and parent.displayed
            and parent.visible
            and not _is_collapsed(parent, "")
        ):
            parent.children.append(text)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Handle a start tag and return whether it left a new element open."""
        if (
            tag in ("head", "colgroup")
            or tag in _TABLE_PARTS
            and "table" not in self._depths
        ):
            return False
        if tag in _BLOCKS:
            self._close(["p"], _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            continue
        if tag in CELLS and self.innermost(["tr"]) < self.innermost(["table"]):
            self.start("tr")
        parent = self._open[-1]
        element = _build_element(tag, attributes, parent, self._sheets)
        if len(self._open) > _MAX_DEPTH and tag != "br":
            # As in browsers, content past the depth limit attaches to the deepest allowed ancestor.
            element = replace(element, children=parent.children)
            self._break_flattened(element)
        elif element.displayed:
            parent.children.append(element)
        self_closing = attributes.endswith("/") and (
            tag in _FOREIGN or self.innermost(_FOREIGN)
        )
        if tag in _VOID or self_closing:
            return False
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "p" and not self._close(["p"], _SCOPE):
            self._open[-1].children.append(Element("p"))
        elif tag == "template":
            self._close([tag], ())
        elif tag in _TABLE_PARTS or tag == "table":
            self._close([tag], _TABLE_SCOPE)
        elif tag not in ("p", "body", "html"):
            crosses_blocks = tag in _BLOCKS or tag in _NON_RENDERED or self._hides(tag)
            boundary_tags = _SCOPE if crosses_blocks else _BLOCKS
            self._close(HEADINGS if tag in HEADINGS else [tag], boundary_tags)

    def _hides(self, tag: str) -> bool:
        """Return whether this open element starts a hidden subtree, which its end tag must close."""
        depth = self.innermost([tag])
        element = self._open[depth]
        parent = self._open[max(depth - 1, 0)]
        return parent.displayed > element.displayed or parent.visible > element.visible

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self.innermost(tags)
        if (
            depth == 0
            or depth < len(self._open) - 1
            and depth < self.innermost(boundary_tags)
        ):
            return False
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if len(self._open) > _MAX_DEPTH:
                self._break_flattened(element)
        return True

    def _break_flattened(self, element: Element) -> None:
        if element.block and element.displayed:
            element.children.append(Element("div"))


def _build_element(
    tag: str, raw_attributes: str, parent: Element, sheets: StyleSheets
) -> Element:
    """Build an element, resolving its rendering from its tag, attributes, styles and parent."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    attributes = {name.lower(): unescape("".join(values)) for name, *values in matches}
    rules = attributes.get("style", "").lower().replace("!important", "").split(";")
    style = {
        name.strip(): value.strip()
        for name, _, value in (r.partition(":") for r in rules)
    }
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    # Ignore style sheet rules that hide the whole page: they only apply until a script has run.
    hidden_by_css = tag not in ("html", "body") and sheets.hide(tag, attributes)
    hidden = "hidden" in attributes or is_closed_dialog or hidden_by_css
    display = style.get("display") or ("none" if hidden else "")
    whitespace = style.get("white-space") or ("pre" if tag in _PREFORMATTED else "")
    return Element(
        tag,
        attributes,
        block=(
            not display.startswith(("inline", "contents"))
            if display
            else tag in _BLOCKS or tag == "option"
        ),
        displayed=(
            parent.displayed
            and display != "none"
            and tag not in _NON_RENDERED
            and not _is_collapsed(parent, tag)
        ),
        visible={"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        ),
        preformatted=(
            whitespace.startswith(("pre", "break"))
            if whitespace
            else parent.preformatted
        ),
    )


def _is_collapsed(parent: Element, tag: str) -> bool:
    return (
        parent.tag == "details" and "open" not in parent.attributes and tag != "summary"
    )
