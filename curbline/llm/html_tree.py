"""Parse HTML into a tree of visible elements, inferring any omitted tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
        "hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video".split()
)

_SCOPE_TAGS = CELL_TAGS | {
    "applet",
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_TAGS = _TABLE_STRUCTURE_TAGS | CELL_TAGS | {"caption"}
_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
# Maps each start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, _SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
}
_STYLE_RULE = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)")
# As in browsers, elements nested beyond this depth are flattened into siblings. Their text is preserved.
_MAX_DEPTH = 128


class Element:
    """An HTML element. `style` holds the inline and inherited CSS declarations that affect text extraction."""

    __slots__ = ("attributes", "children", "style", "tag")

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.style = (
            {name: value for name, value in parent.style.items() if name != "display"}
            if parent
            else {}
        )
        if tag in ("pre", "listing", "textarea", "xmp"):
            self.style["white-space"] = "pre"
        if inline_style := attributes.get("style"):
            self.style.update(_STYLE_RULE.findall(inline_style.lower()))

    @property
    def is_folded(self) -> bool:
        return self.tag in ("details", "dialog") and "open" not in self.attributes

    def shows(self, child: Element) -> bool:
        if (
            child.tag in HIDDEN_TAGS
            or "hidden" in child.attributes
            or child.style.get("display") == "none"
        ):
            return False
        return not self.is_folded or (self.tag, child.tag) == ("details", "summary")


class TreeBuilder(HTMLParser):
    """HTML parser that exposes the visible tree as `root` and the page title as `title` after `feed` and `close`."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Element("body", {}, None)
        self._open = [self.root]
        self._open_counts: Counter[str] = Counter()
        self._title: Element | None = None

    @property
    def title(self) -> str | None:
        parts = self._title and [
            child for child in self._title.children if isinstance(child, str)
        ]
        return " ".join("".join(parts).split()) if parts else None

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return end

    def close(self) -> None:
        """Flush buffered input, discarding a truncated trailing tag or comment instead of treating it as text."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end(("p",), _SCOPE_TAGS)
        elif tag in _TABLE_TAGS:
            if not self._open_counts["table"]:
                return self.handle_data(" ")
            self._make_room_in_table(tag)
        self._start(tag, dict(attributes))

    def handle_startendtag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._start(tag, {})
        elif tag in _TABLE_TAGS:
            self._end((tag,), ("table",))
        elif tag in HIDDEN_TAGS:
            self._end((tag,), ())
        elif (
            not self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS)
            and tag == "p"
        ):
            self.handle_startendtag("p", [])

    def handle_data(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.is_folded and parent.style.get("visibility") not in (
            "hidden",
            "collapse",
        ):
            parent.children.append(text)

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        if len(self._open) > _MAX_DEPTH:
            self._pop()
        parent = self._open[-1]
        element = Element(tag, attributes, parent)
        if parent.shows(element):
            parent.children.append(element)
        elif tag == "title" and not (self._title or self._open_counts["svg"]):
            self._title = element
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_counts[tag] += 1

    def _pop(self) -> None:
        self._open_counts[self._open.pop().tag] -= 1

    def _end(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        """Close the innermost open element in `tags` and its descendants, and return whether one was found.

        The search stops at the first element in `scope_tags`.
        """
        if any(map(self._open_counts.get, tags)):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    while len(self._open) > depth:
                        self._pop()
                    return True
                if self._open[depth].tag in scope_tags:
                    break
        return False

    def _make_room_in_table(self, tag: str) -> None:
        parents = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else {"table"}
        )
        while self._open[-1].tag not in parents:
            self._pop()
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start("tr", {})
