"""Normalize a generation report's XML, however it is formatted, to one line per day for the report parser."""

import re
import sys
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY_START = re.compile(rb"<((?:\w++:)?)DailyData>")
_LAYOUT = b" \t\r\n"
_FEED_BYTES = 1 << 16


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _plain(element: ElementTree.Element) -> str:
    """Serialize an element without namespaces, attributes, comments or whitespace between its children."""
    name = _get_local_name(element)
    return f"<{name}>{''.join(map(_plain, element)) or escape(element.text or '')}</{name}>"


def _compile_regular_day_pattern(prefix: str) -> re.Pattern[bytes]:
    """Compile a regex for day content with only standard elements, plain values and whitespace, hence well-formed."""
    whitespace = f"[{_LAYOUT.decode()}]*+"

    def one_or_more_of(*children: str) -> str:
        return f"{whitespace}(?:(?:{'|'.join(children)}){whitespace})++"

    def element(name: str, *children: str) -> str:
        content = one_or_more_of(*children) if children else r"[\w.+-]*+"
        return f"<{prefix}{name}>{content}</{prefix}{name}>"

    fuel_total = element(
        "FuelTotal",
        element("Fuel"),
        element("EnergyValue", element("OutputQuality"), element("Output")),
    )
    content = one_or_more_of(
        element("HourlyData", fuel_total, element("Hour")), element("Day")
    )
    return re.compile(f"{content}(?=</{prefix}DailyData>)".encode())


def _replace_with_whitespace(text: bytes) -> bytes:
    """Return whitespace ending at the same line and column as ``text``, to preserve positions in later parse errors."""
    newline_count = text.count(b"\n") + (
        text.count(b"\r") - text.count(b"\r\n") if b"\r" in text else 0
    )
    return b"\n" * newline_count + b" " * (
        len(text) - 1 - max(text.rfind(b"\n"), text.rfind(b"\r"))
    )


def _iter_days(document: bytes) -> Iterator[str]:
    """Yield one line per day, checking well-formedness. Regular days use a regex fast path that skips tree building."""
    parser = ElementTree.XMLPullParser(("start", "end"))
    open_elements = []
    fast_path_lines = {}

    def iter_completed_days() -> Iterator[str]:
        for event, element in parser.read_events():
            if event == "start":
                open_elements.append(element)
            elif (
                _get_local_name(open_elements.pop()) == "DailyData"
                and open_elements
                and _get_local_name(open_elements[-1]) == "DocBody"
            ):
                yield fast_path_lines.pop(element, None) or _plain(element)
                element.clear()

    def feed(text: bytes) -> Iterator[str]:
        for start in range(0, len(text), _FEED_BYTES):
            parser.feed(text[start : start + _FEED_BYTES])
            yield from iter_completed_days()
        try:
            # Newer parsers may defer parsing after a long comment. Older ones have no flush().
            if hasattr(parser, "flush"):
                parser.flush()
        finally:
            yield from iter_completed_days()

    try:
        position = 0
        # Skip the fast path if there is a DTD, which can add default attributes that do not appear in the tags.
        for tag in () if b"<!DOCTYPE" in document else _DAY_START.finditer(document):
            yield from feed(document[position : tag.start()])
            ancestors = [*map(_get_local_name, open_elements)]
            yield from feed(tag[0])
            position = tag.end()
            is_day_start = (
                len(open_elements) > len(ancestors)
                and ancestors[-1:] == ["DocBody"]
                and "DailyData" not in ancestors
            )
            if is_day_start and (
                content_match := _compile_regular_day_pattern(tag[1].decode()).match(
                    document, position
                )
            ):
                inner_xml = (
                    content_match[0]
                    .translate(None, _LAYOUT)
                    .decode()
                    .replace(tag[1].decode(), "")
                )
                fast_path_lines[open_elements[-1]], position = (
                    f"<DailyData>{inner_xml}</DailyData>",
                    content_match.end(),
                )
                parser.feed(_replace_with_whitespace(content_match[0]))
        yield from feed(document[position:])
        parser.close()
    except (ElementTree.ParseError, LookupError, RecursionError, ValueError) as error:
        yield f"<DailyData> cannot be read from here on: {error}"


@F.arrow_udf(ArrayType(StringType()))
def day_lines(documents: pa.Array) -> pa.Array:
    """Return one line per day in each document's ``DocBody``. Any parse error ends its output with a malformed line.

    Spark's XML reader is not a substitute: it only parses the day elements, so it accepts truncated files.
    """
    return pa.array(
        [list(_iter_days(document.as_py())) for document in documents],
        pa.list_(pa.string()),
    )
