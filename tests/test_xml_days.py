"""Test splitting XML documents into daily records. All documents, including the corrupted ones, are synthetic."""

import random
import re
from datetime import date

import pytest

from meritgrid.sources import xml_days
from tests.support import day_xml, regular_record_xml, stop

DAYS = [
    day_xml(date(2020, 1, day), regular_record_xml(1), regular_record_xml(2))
    for day in (1, 2, 3)
]
LAYOUTS = [("", ""), ("\n  ", ""), ("\r\n\t", "r:")]


def make_xml_document(layout, prefix):
    document = (
        f'<Document xmlns:r="urn:example"><DocBody>{"".join(DAYS)}</DocBody></Document>'
    )
    return re.sub("<(/?)", rf"<\1{prefix}", document.replace("><", f">{layout}<"))


@pytest.mark.parametrize(("layout", "prefix"), LAYOUTS)
def test_regular_days_use_fast_path_without_element_traversal(
    monkeypatch, layout, prefix
):
    monkeypatch.setattr(xml_days, "_plain", stop)
    assert list(xml_days._iter_days(make_xml_document(layout, prefix).encode())) == DAYS


@pytest.mark.parametrize(("layout", "prefix"), LAYOUTS)
def test_fast_path_matches_full_parser_on_corrupted_documents(
    monkeypatch, layout, prefix
):
    rng, document, corrupted_docs = (
        random.Random(7),
        make_xml_document(layout, prefix),
        [],
    )
    tag_offsets = [match.start() for match in re.finditer("(?=<)|(?<=>)", document)]
    day_tag_offsets = [
        offset
        for match in re.finditer(r"</?(r:)?DailyData>", document)
        for offset in match.span()
    ]
    wrappers = [
        ("<!--", "-->"),
        ("<![CDATA[", "]]>"),
        ("<DocBody>", "</DocBody>"),
        ("<DailyData>", "</DailyData>"),
    ]
    fragments = [
        " ",
        "\r",
        "x",
        "é",
        "&amp;",
        "&",
        "<q:Day/>",
        "</Output>",
        f"<DocBody>{DAYS[0]}</DocBody>",
    ]
    for before, after in [*wrappers, *[(fragment, "") for fragment in fragments]] * 40:
        start, end = sorted(rng.sample(rng.choice([tag_offsets, day_tag_offsets]), 2))
        mutated_doc = f"{document[:start]}{before}{document[start:end]}{after}{document[end:]}".encode()
        corrupted_docs += [mutated_doc, mutated_doc[: rng.randrange(len(mutated_doc))]]
    fast_path_lines = [list(xml_days._iter_days(doc)) for doc in corrupted_docs]
    monkeypatch.setattr(xml_days, "_DAY_START", re.compile(b"(?!)"))
    assert fast_path_lines == [list(xml_days._iter_days(doc)) for doc in corrupted_docs]
