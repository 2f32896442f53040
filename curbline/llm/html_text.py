"""Extraction of all visible text from HTML, with text-browser layout: spaced blocks, list markers and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from curbline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    TreeBuilder,
)
from curbline.llm.rows import with_struct_fields

_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_INDENT = "    "
_COLUMN_GAP = 2
# These limits keep padding from dominating the output size. Longer lines overflow their column, and cells that would
# start beyond the maximum table width directly follow the previous cell.
_MAX_COLUMN_WIDTH = 120
_MAX_TABLE_WIDTH = 1000
_MAX_CELL_SPAN = 100


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's `title` and visible `text`, without a shuffle.

    Paragraphs and headings are separated by a blank line and other blocks by a line break. List items get a bullet or
    number and are indented by depth; table cells are aligned in columns; preformatted text keeps its whitespace.
    Scripts, styles, comments, templates and elements hidden by an attribute or inline style are omitted. Style sheets
    are not applied.

    Null input returns null, and a page with no visible text returns an empty string. Malformed or truncated markup is
    parsed on a best-effort basis. Each row is rendered independently, so duplicate rows are preserved.
    """

    @pandas_udf("title string, text string")
    def render_udf(markups: pd.Series) -> pd.DataFrame:
        results = [
            (None, None) if markup is None else render_html(markup)
            for markup in markups
        ]
        return pd.DataFrame(results, columns=["title", "text"])

    return with_struct_fields(pages, render_udf(html))


def render_html(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    builder = TreeBuilder()
    # The tokenizer raises on unknown marked sections and on numeric character references with thousands of digits.
    markup = re.sub(
        r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", markup.replace("<![", "<! [")
    )
    builder.feed(
        markup.replace("\r\n", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    builder.close()
    return builder.title, "\n".join(_render_lines(builder.root))


class _TextBuffer:
    """Output buffer that tracks completed lines, the current line, and whether a blank line is pending."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank_due = False

    def write(self, text: str, white_space: str | None) -> None:
        if white_space in ("pre", "pre-wrap", "pre-line", "break-spaces"):
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self.break_line()
                if line:
                    self._line.append(
                        " ".join(line.split()) if white_space == "pre-line" else line
                    )
            return
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def break_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line:
            self.add_lines([line])
        elif self.lines:
            self.lines.append("")

    def end_block(self, add_blank_line: bool) -> None:
        if any(map(str.strip, self._line)):
            self.break_line()
        self._line = []
        self._blank_due |= add_blank_line

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self._blank_due = False


def _render_lines(element: Element) -> list[str]:
    buffer = _TextBuffer()
    _render_children(element, buffer)
    buffer.end_block(False)
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _render_children(parent: Element, buffer: _TextBuffer) -> None:
    item_number = _get_int_attribute(parent, "start", 1) if parent.tag == "ol" else 0
    for child in parent.children:
        if isinstance(child, str):
            is_first_in_pre = parent.tag == "pre" and child is parent.children[0]
            buffer.write(
                child.removeprefix("\n") if is_first_in_pre else child,
                parent.style.get("white-space"),
            )
            continue
        tag = child.tag
        display = child.style.get("display", "")
        if tag == "br":
            buffer.break_line()
        elif display not in _BLOCK_DISPLAYS and (
            tag not in _LINE_BREAK_TAGS
            or display.startswith("inline")
            and tag != "table"
        ):
            _render_children(child, buffer)
        else:
            add_blank_line = tag in _PARAGRAPH_TAGS and not (
                tag in LIST_TAGS and (parent.tag == "li" or parent.tag in LIST_TAGS)
            )
            buffer.end_block(add_blank_line)
            if tag == "li":
                item_number = _get_int_attribute(child, "value", item_number)
                buffer.add_lines(
                    _apply_hanging_indent(
                        f"{item_number}. " if parent.tag == "ol" else "* ",
                        _render_lines(child),
                    )
                )
                item_number += 1
            elif (
                tag in ("blockquote", "dd")
                or tag in LIST_TAGS
                and parent.tag in LIST_TAGS
            ):
                buffer.add_lines(_apply_hanging_indent(_INDENT, _render_lines(child)))
            elif tag == "table":
                buffer.add_lines(_render_table(child))
            else:
                _render_children(child, buffer)
            buffer.end_block(add_blank_line)


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if line_index else marker) + line
        for line_index, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute] or ""
    )
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns that a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _iter_table_rows(
    section: Element, non_cell_content: Element
) -> Iterator[list[Element]]:
    """Yield the cells of each row, footers last. Append all other nodes, including captions, to `non_cell_content`."""
    cells, footers = [], []
    for child in section.children:
        tag = getattr(child, "tag", None)
        if tag in CELL_TAGS:
            cells.append(child)
        elif tag == "tfoot":
            footers += _iter_table_rows(child, non_cell_content)
        elif tag == "tr" or tag in ROW_GROUP_TAGS:
            yield from _iter_table_rows(child, non_cell_content)
        else:
            non_cell_content.children.append(child)
    yield from filter(None, [cells, *footers])


def _render_table(table: Element) -> list[str]:
    non_cell_content = Element("div", {}, table)
    rows: list[list[_Cell]] = []
    next_free_row: dict[int, int] = {}
    for row_number, elements in enumerate(_iter_table_rows(table, non_cell_content)):
        rows.append([])
        column = 0
        for element in elements:
            while next_free_row.get(column, 0) > row_number:
                column += 1
            colspan, rowspan = (
                min(max(_get_int_attribute(element, name, 1), 1), _MAX_CELL_SPAN)
                for name in ("colspan", "rowspan")
            )
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_number + rowspan)
            )
            rows[-1].append(_Cell(column, colspan, _render_lines(element)))
            column += colspan

    # Each column starts at the smallest offset that fits all cells ending before it.
    column_offsets = [0]
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.column + cell.span
    ):
        column_offsets += column_offsets[-1:] * (
            cell.column + cell.span + 1 - len(column_offsets)
        )
        if cell.lines:
            cell_width = (
                min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
                + _COLUMN_GAP
            )
            column_offsets[-1] = max(
                column_offsets[-1], column_offsets[cell.column] + cell_width
            )

    lines = _render_lines(non_cell_content)
    for row in rows:
        row_height = max(len(cell.lines) for cell in row)
        line_parts, line_widths = [[] for _ in range(row_height)], [0] * row_height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                gap = _COLUMN_GAP if line_widths[line_index] else 0
                padding = max(
                    min(column_offsets[cell.column], _MAX_TABLE_WIDTH)
                    - line_widths[line_index],
                    gap,
                )
                line_parts[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        lines += ["".join(parts).rstrip() for parts in line_parts]
    return lines
