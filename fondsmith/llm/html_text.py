"""Extract the visible text of web pages, laid out as in a text-mode browser."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.html_tree import CELLS, LISTS, PARAGRAPHS, ROW_GROUPS, Element, parse
from fondsmith.llm.workers import make_text_udf

_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})
_WHITESPACE = re.compile(r"[\t\n\f\r ]+")
_INDENTED = {"blockquote", "dd"}
_INDENT = "  "
_CELL_GAP = 2
# These limit padding without truncating text: a wider cell shifts the rest of its line right.
_MAX_COLUMN_WIDTH = 80
_MAX_PADDING = 400
_MAX_SPAN = 1000


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "page"
) -> DataFrame:
    """Add a struct column with each page's `title` and visible `text`. Requires no shuffle.

    Block elements get their own lines, with blank lines around paragraphs. List items get markers
    and hanging indents, table cells are aligned in columns, and preformatted text keeps its
    spacing. Scripts, comments and content hidden by attributes, inline styles or an earlier
    `<style>` are omitted; external style sheets are not fetched. Menus and footers are visible, so
    they are kept.

    A null or empty page produces empty text, and a missing title is null. Long, malformed and
    deeply nested pages are parsed in full. All rows, including duplicates, are preserved with
    their other columns; an existing `output_col` column is overwritten.
    """
    render_udf = make_text_udf(
        pages.sparkSession, _render_batch, "title string, text string"
    )
    return pages.withColumn(output_col, render_udf(sanitize_text(html_col)))


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title = parse(html)
    return title, "\n".join(_render_lines(root, in_list=False))


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array([render(html) for html in pages.to_pylist()], _PAGE_TYPE)


class _TextFlow:
    """A line buffer for rendered text that collapses the margins of adjacent blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _WHITESPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def end_line(self) -> None:
        self.lines.append(
            "".join(self._parts).replace("\xa0", " ").replace("\xad", "").rstrip()
        )
        self._parts = []

    def end_block(self, margin: bool) -> None:
        if self._parts:
            self.end_line()
        if margin and self.lines and self.lines[-1]:
            self.lines.append("")


def _render_lines(element: Element, in_list: bool) -> list[str]:
    """Render an element's content as a standalone block, trimming blank lines at both ends."""
    flow = _TextFlow()
    _render_children(flow, element, in_list)
    flow.end_block(margin=False)
    non_empty = [index for index, line in enumerate(flow.lines) if line]
    return flow.lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []


def _render_children(flow: _TextFlow, element: Element, in_list: bool) -> None:
    markers = _list_markers(element)
    for child in element.children:
        if isinstance(child, str):
            flow.write(child, element.preformatted)
        elif child.tag == "br":
            flow.end_line()
        elif not child.block and child.tag not in ("li", "table"):
            _render_children(flow, child, in_list)
        else:
            margin = child.tag in PARAGRAPHS and not (in_list and child.tag in LISTS)
            flow.end_block(margin)
            if child.tag == "table":
                flow.lines += _render_table(child)
            elif child.tag == "li":
                flow.lines += _hanging_indent(
                    next(markers), _render_lines(child, in_list=True)
                )
            elif child.tag in _INDENTED:
                flow.lines += _hanging_indent(_INDENT, _render_lines(child, in_list))
            else:
                _render_children(flow, child, in_list)
            flow.end_block(margin)


def _list_markers(element: Element) -> Iterator[str]:
    """Yield the bullet or number for each of an element's list items."""
    items = [child for child in element.children if _get_tag(child) == "li"]
    step = -1 if "reversed" in element.attributes else 1
    number = _get_int_attribute(element, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. " if element.tag == "ol" else "- "
        number += step


def _hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    non_cell_content = Element("div")
    grid = _build_grid(list(_iter_rows(table, non_cell_content)))
    offsets = _column_offsets([cell for row in grid for cell in row])
    lines = _render_lines(non_cell_content, in_list=False)
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for index, text in enumerate(cell.lines):
                gap = max(
                    offsets[cell.column] - widths[index],
                    _CELL_GAP if widths[index] else 0,
                )
                parts[index].append(" " * min(gap, _MAX_PADDING) + text)
                widths[index] += gap + _display_width(text)
        lines += ("".join(line).rstrip() for line in parts)
    return lines


def _iter_rows(element: Element, non_cell_content: Element) -> Iterator[list[Element]]:
    """Yield the cells of each row under `element`, appending anything else to `non_cell_content`."""
    cells = []
    for child in sorted(element.children, key=lambda child: _get_tag(child) == "tfoot"):
        if _get_tag(child) in CELLS:
            cells.append(child)
        elif _get_tag(child) in ROW_GROUPS or _get_tag(child) in ("tr", "form"):
            yield from _iter_rows(child, non_cell_content)
        else:
            non_cell_content.children.append(child)
    if cells or element.tag == "tr":
        yield cells


def _build_grid(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column, skipping columns occupied by a rowspan from an earlier row."""
    grid = []
    span_ends: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            colspan = min(max(_get_int_attribute(element, "colspan", 1), 1), _MAX_SPAN)
            rowspan = min(
                _get_int_attribute(element, "rowspan", 1) or len(rows), _MAX_SPAN
            )
            span_ends[column] = (row_index + rowspan, column + colspan)
            cells.append(_Cell(column, colspan, _render_lines(element, in_list=False)))
            column += colspan
        grid.append(cells)
    return grid


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's smallest start offset that leaves room for the preceding cells."""
    columns = sorted(
        {edge for cell in cells for edge in (cell.column, cell.column + cell.span)}
    )
    spans_by_end = {column: [] for column in columns}
    for cell in cells:
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            spans_by_end[cell.column + cell.span].append(
                (cell.column, width + _CELL_GAP)
            )
    offsets, offset = {}, 0
    for column in columns:
        offset = max(
            [offset, *(offsets[start] + width for start, width in spans_by_end[column])]
        )
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in ("W", "F") else 1
        for c in text
    )


def _get_tag(child: Element | str) -> str | None:
    return None if isinstance(child, str) else child.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
