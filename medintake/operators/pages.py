"""Fields collected from stored web pages, as a configuration names them."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Field(NamedTuple):
    """A column to collect: the text of every ``element``, or the value of its ``attribute``."""

    name: str
    element: str
    attribute: str | None = None


PAGE_FIELDS = (Field("title", "title"), Field("heading", "h1"), Field("link", "a", "href"))

#: A comment, a script or style with its content, any other tag, or a declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE) for name in ("script", "style")}


def _attribute(attributes: str, wanted: str) -> str | None:
    """Value of the first attribute of that name, empty if it has none; null if the tag lacks it."""
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == wanted:
            return html.unescape("".join(values))
    return None


def page_values(page: str, fields: Sequence[Field]) -> Iterator[tuple[str, int, str]]:
    """Field name, number and value of every match on one page."""
    wanted = {field.element.lower() for field in fields}
    elements: list[list] = []  # name, attributes, start and end within the page's plain text
    unclosed: dict[str, list[int]] = {name: [] for name in wanted}
    plain, length, at = [], 0, 0
    while found := MARKUP.search(page, at):
        plain.append(page[at : found.start()])
        length += found.start() - at
        at = found.end()
        name = (found["name"] or "").lower()
        if name in wanted and found[0].endswith(">"):
            if not found["close"]:
                unclosed[name].append(len(elements))
                elements.append([name, found["attributes"], length, None])
            elif unclosed[name]:
                elements[unclosed[name].pop()][3] = length
        if name in RAW_END and not found["close"]:
            end = RAW_END[name].search(page, at)
            stop = end.start() if end else len(page)
            plain.append(page[at:stop])
            length += stop - at
            at = stop
    text = "".join([*plain, page[at:]])
    for field in fields:
        number = 0
        for name, attributes, start, end in elements:
            if name != field.element.lower():
                continue
            if field.attribute:
                value = _attribute(attributes, field.attribute.lower())
            else:
                value = re.sub(r"[\x20\x09-\x0D]+", " ", html.unescape(text[start:end])).strip(" ")
            if value is not None:
                number += 1
                yield field.name, number, value


def collect_fields(pages: DataFrame, fields: Sequence[Field] = PAGE_FIELDS) -> DataFrame:
    """One row per page and matching element of ``pages (page_id, html)``: ``page_id, field, n, value``.

    ``n`` counts a field's values in page order from 1.  The text of an
    element runs to its end tag or the end of the page, without tags and
    comments and with single spaces.  Names match in any letter case; nothing
    inside comments, scripts and styles matches.  Pages without html give no
    rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = [(i, *row) for i, page in enumerate(part.column(1).to_pylist()) for row in page_values(page or "", fields)]
                place, field, number, value = zip(*rows, strict=True) if rows else ((),) * 4
                ids = part.column(0).take(pa.array(place, pa.int64()))
                columns = [ids, pa.array(field, pa.string()), pa.array(number, pa.int32()), pa.array(value, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "field", "n", "value"])

    schema = pages.select("page_id").schema.add("field", "string").add("n", "integer").add("value", "string")
    return pages.select("page_id", "html").mapInArrow(scan, schema)
