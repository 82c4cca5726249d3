"""A small, tolerant reading of one stored HTML page into the parts the order jobs need.

The page is parsed with the standard library's `html.parser`, which decodes entities in
text and treats script and style content as opaque text. A tag stack builds the element
tree as a browser would for the cases that matter here: void elements never open, a
closing slash on other tags is ignored, an open `p` closes when a block starts, a second
link or button closes the open one, and a stray end tag closes up to its matching open
element or is ignored. Comments and script or style text are dropped, but a comment
still separates the texts on its two sides.

This runs inside a Spark task, once per page, and returns plain strings and flags; the
selection, clean-up and URL rules are Spark expressions applied afterwards.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

from cellarlens.schemas import (
    ACTIONS_CLASSES,
    ORDER_LABELS,
    TEXT_COLUMN_CLASS,
    TEXT_COLUMN_TITLE_CLASS,
    TOOLBAR_ROW_CLASS,
)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta", "param", "source",
        "track", "wbr"}
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer",
            "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
            "table", "ul"}
SELF_CLOSING_SIBLINGS = {"li", "tr", "td", "th", "option", "dt", "dd"}
OPAQUE = {"script", "style"}
NEVER_NESTED = {"a", "button"}

ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*;?)(=?))")


def _decode_reference(match: re.Match) -> str:
    name, equals = match.groups()
    if name is None:
        return unescape(match[0])
    return html5[name] if name in html5 and not equals else match[0]


def read_attributes(start_tag: str) -> dict[str, str | None]:
    """Attributes of a start tag as written in the page; the first of equal names counts.

    In an attribute, a reference without a semicolon that is followed by `=`, a letter or
    a digit is plain text, so `?a=1&copy=2` keeps its parameter.
    """
    values: dict[str, str | None] = {}
    name_end = re.match(r"<[^\s/>]*", start_tag).end()
    for match in ATTRIBUTE.finditer(start_tag, name_end):
        value = next((v for v in match.groups()[1:] if v is not None), None)
        values.setdefault(match[1].lower(), None if value is None else REFERENCE.sub(_decode_reference, value))
    return values


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def first_text(self) -> str | None:
        for child in self.children:
            if isinstance(child, str):
                return child
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        self.after_comment = False

    def _close_to(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_starttag(self, tag, attrs):
        current = self.open[-1]
        if tag in CLOSES_P and any(e.tag == "p" for e in self.open[1:]):
            self._close_to("p")
        elif tag in SELF_CLOSING_SIBLINGS and current.tag == tag:
            self.open.pop()
        elif tag in NEVER_NESTED:
            self._close_to(tag)
        parent = self.open[-1]
        element = Element(tag, read_attributes(self.get_starttag_text()), parent)
        parent.children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in OPAQUE:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close_to(tag)

    def handle_data(self, data):
        current = self.open[-1]
        if current.tag in OPAQUE:
            return
        if current.children and isinstance(current.children[-1], str) and not self.after_comment:
            current.children[-1] += data
        else:
            current.children.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True

    def parse_marked_section(self, i, report=1):
        """`<![...` outside a drawing is a comment up to the next `>`, whatever its keyword."""
        return self.parse_bogus_comment(i)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def elements(root: Element):
    """All elements below `root` in document order."""
    stack: list[Element] = [c for c in reversed(root.children) if isinstance(c, Element)]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


def _first_p(container: Element | None) -> str | None:
    if container is None:
        return None
    for node in elements(container):
        if node.tag == "p":
            return node.text()
    return None


def _heading(all_elements: list[Element], label: str) -> Element | None:
    for node in all_elements:
        if node.tag == "h3" and TEXT_COLUMN_TITLE_CLASS in node.cls() and label in node.text():
            return node
    return None


EMPTY = {"signed_in": False, "anchors": [], "buttons": [], "marker": None, "date_text": None, "total_text": None}


def read_page(html: str | None) -> dict:
    """Whether the page mentions 'logout' (any case), and its anchors, buttons and order fields as raw text."""
    if html is None:
        return dict(EMPTY)
    signed_in = "logout" in html.lower()
    try:
        root = parse(html)
    except AssertionError:
        return {**EMPTY, "signed_in": signed_in}
    all_elements = list(elements(root))
    anchors, buttons = [], []
    marker = None
    actions = None
    for node in all_elements:
        if actions is None and node.tag == "div" and all(c in node.cls() for c in ACTIONS_CLASSES):
            actions = node
        if marker is None:
            first = node.first_text()
            if first is not None and any(label in first for label in ORDER_LABELS):
                marker = node.text()
        if node.tag == "a":
            anchors.append({"href": node.attrs.get("href"), "text": node.text(), "first_text": node.first_text(),
                            "cls": node.attrs.get("class")})
        elif node.tag == "button":
            ups = list(node.ancestors())
            buttons.append({
                "text": node.text(), "first_text": node.first_text(), "cls": node.attrs.get("class"),
                "onclick": node.attrs.get("onclick"),
                "in_row": any(a.tag == "div" and TOOLBAR_ROW_CLASS in a.cls() for a in ups),
                "in_actions": actions is not None and any(a is actions for a in ups),
            })
    date_heading = _heading(all_elements, "Date placed")
    date_text = None
    if date_heading is not None and date_heading.parent is not None and date_heading.parent.tag == "div":
        date_text = _first_p(date_heading.parent)
    total_heading = _heading(all_elements, "Order total")
    total_text = None
    if total_heading is not None:
        column = next((a for a in total_heading.ancestors() if a.tag == "div" and TEXT_COLUMN_CLASS in a.cls()), None)
        total_text = _first_p(column)
    return {"signed_in": signed_in, "anchors": anchors, "buttons": buttons, "marker": marker, "date_text": date_text,
            "total_text": total_text}
