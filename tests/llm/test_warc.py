"""Tests for reading and writing WARC archives. All pages, URLs and corrupt files are synthetic."""

import gzip
import json
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from meritgrid.llm import warc
from tests.llm.corpus import PAGE_SCHEMA, collect_by_id, generate_text, make_df
from tests.support import rows

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_warc_record(record_id, payload):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def read_warc_records(spark, archive_dir):
    return warc.read_records(warc.read_index(spark, str(archive_dir)))


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    threshold_html = "é" * 50
    pages = {
        **dict.fromkeys(range(10, 300), threshold_html),
        **{
            1: header_like_html,
            2: None,
            3: "",
            4: "x" * 99,
            5: "x" * 99,
            6: generate_text(700_000, 1),
            -7: threshold_html,
        },
    }
    page_rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in pages.items()
        if page_id > 2
    ]
    page_rows += [
        (1, "http://example.org/\r\nWARC-Type: x", header_like_html),
        (2, None),
        *[(-7, "", threshold_html)] * 2,
        (None, ""),
    ]
    archive_dir = tmp_path / "web archives 100%"
    summary_df = warc.write_archives(
        make_df(spark, PAGE_SCHEMA, page_rows), str(archive_dir), CAPTURED_AT
    )
    assert rows(summary_df.groupBy("damage").sum("records")) == [(None, len(pages))]

    records_df = read_warc_records(spark, archive_dir)
    resolved_df = warc.resolve_revisits(records_df, "payload").select(
        "page_id", "payload", "refers_to"
    )
    assert collect_by_id(resolved_df, "payload", "refers_to") == {
        page_id: ((html or "").encode(), -7 if page_id >= 10 else None)
        for page_id, html in pages.items()
    }
    assert rows(
        records_df.filter("page_id IN (1, 2, 10)"), "page_id", "record_type", "url"
    ) == [
        (1, "response", "http://example.org/%0D%0AWARC-Type: x"),
        (2, "response", "urn:page:2"),
        (10, "revisit", "http://example.org/10"),
    ]
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert archive_bytes.count(threshold_html.encode()) == 1 and archive_bytes.count(
        b"WARC-Date: 2024-05-06T07:08:09Z"
    ) == len(pages)


def test_normalise_writes_one_indexed_gzip_member_per_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "READ_BYTES", 1000)
    payloads = [bytes(range(256)) * i for i in range(30)]
    records = [
        make_warc_record(record_id, payload)
        for record_id, payload in enumerate(payloads)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "in" / "in pieces.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records))
    warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) == 3
    for archive in archives:
        data, index = (
            archive.read_bytes(),
            archive.with_suffix(".gz.idx").read_text().splitlines(),
        )
        assert [
            gzip.decompress(data[e["offset"] :][: e["length"]])
            for e in map(json.loads, index)
        ] == records
    assert rows(read_warc_records(spark, tmp_path / "out"), "payload") == sorted(
        (payload,) for payload in payloads * 3
    )
    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "record_id = '<urn:x:7>'"
    )
    assert (
        rows(warc.read_records(filtered_index_df), "payload", "page_id")
        == [(payloads[7], None)] * 3
    )


def test_keeps_complete_records_before_corruption(spark, tmp_path):
    valid_records = make_warc_record(1, b"first") + make_warc_record(2, b"second")
    last_record = make_warc_record(3, generate_text(9000, 1).encode())
    corrupt_archives = {
        "cut_stream": gzip.compress(valid_records + last_record)[:-900],
        "cut_record": gzip.compress(valid_records + last_record[:-900]),
        "cut_header": gzip.compress(valid_records + last_record[:20]),
        "no_length": gzip.compress(
            valid_records + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
        "not_warc": gzip.compress(valid_records + b"<html>"),
    }
    (tmp_path / "in").mkdir()
    for name, data in corrupt_archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    summary_df = warc.normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert (
        rows(summary_df.selectExpr("records", "damage IS NOT NULL")) == [(2, True)] * 5
    )
    assert rows(
        read_warc_records(spark, tmp_path / "out").groupBy("payload").count()
    ) == [(b"first", 5), (b"second", 5)]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_task_retry_is_idempotent(tmp_path):
    (source := tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(make_warc_record(1, b"first") + make_warc_record(2, b"second"))
    )
    (target := tmp_path / "out").mkdir()
    attempts = []
    for _ in range(2):
        list(
            warc._normalise_files(
                [pa.record_batch({"file_path": [source.as_uri()]})],
                target.as_uri(),
                level=1,
            )
        )
        attempts.append({path.name: path.read_bytes() for path in target.iterdir()})
    assert attempts[0] == attempts[1] and len(attempts[0]) == 2


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert read_warc_records(spark, tmp_path).isEmpty()
