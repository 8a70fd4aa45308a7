"""Write WARC (ISO 28500) web archives, index them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member, and writes an offset index.
Multiple tasks can then read the file in parallel, and records can be fetched individually.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    Workspace,
    salted_lookup_join,
    deduplicate_by_key,
    materialize,
    get_shuffle_partitions,
    with_group_aggregates,
)
from meritgrid.sources.folders import Folder
from meritgrid.sources.tables import escape_glob_path

INDEX_SUFFIX = ".idx"
READ_BYTES = 4 << 20
MAX_HEADER_BYTES = 16 << 20
# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = "\r\n\r\n"
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")
_GZIP = zlib.MAX_WBITS | 16
_INDEX = "offset LONG, length LONG, record_type STRING, record_id STRING, url STRING"
_SUMMARY = "source STRING, archive STRING, records LONG, damage STRING"
_RECORDS = "record_type STRING, record_id STRING, refers_to_id STRING, url STRING, page_id STRING, payload BINARY"


def _record_id(page_id: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", page_id, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the non-null fields as a header, including the terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC ``record`` string per ``page_id``, with its UTF-8 ``html`` as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes the response and the
    rest become revisits without a payload. Null html is treated as empty. A null ``url`` becomes ``urn:page:<id>``, and
    line breaks in URLs are escaped. Rows with a null id are dropped, and duplicate ids keep the greatest html value.
    """
    deduplicated = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    hashed = deduplicated.withColumn("html", F.coalesce("html", F.lit(""))).withColumn(
        "digest", F.sha2("html", 256)
    )
    grouped = with_group_aggregates(
        hashed, ["digest"], ["page_id"], first_id=F.min("page_id")
    )
    is_revisit = (F.col("page_id") != F.col("first_id")) & (
        F.octet_length("html") >= min_revisit_bytes
    )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("html"),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(url, F.concat(F.lit("urn:page:"), "page_id")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return grouped.select(
        F.concat(_format_header("WARC/1.1", warc_fields), block).alias("record")
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Returns empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if not header.startswith(b"WARC/") or len(header) > MAX_HEADER_BYTES:
                raise ValueError("what follows is not a WARC header")
            if is_blank:
                return bytes(header)
    if header:
        raise EOFError("the archive ends inside a header")
    return b""


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record of a decompressed stream, buffering one member at a time."""
    while header := _read_next_header(stream):
        fields = _parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        chunks = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (data := stream.read(min(remaining, READ_BYTES))):
                raise EOFError("the archive ends inside a record")
            chunks.append(compressor.compress(data))
            remaining -= len(data)
        yield fields, b"".join(
            [*chunks, compressor.compress(_BLANK_LINE.encode()), compressor.flush()]
        )


def _rewrite_archive(
    source: BinaryIO, archive: BinaryIO, index: BinaryIO, level: int
) -> tuple[int, str | None]:
    """Copy complete records to the archive and index them. Returns the record count and any corruption error."""
    record_count = offset = 0
    stream = (
        gzip.GzipFile(fileobj=source)
        if source.peek(2).startswith(b"\x1f\x8b")
        else source
    )
    try:
        for fields, member in _iter_gzip_members(stream, level):
            entry = {
                "offset": offset,
                "length": len(member),
                "record_type": fields.get("warc-type"),
            }
            entry |= {
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
            record_count, offset = record_count + 1, offset + len(member)
    except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
        return record_count, str(error)
    return record_count, None


def _normalise_files(
    batches: Iterator[pa.RecordBatch], target_uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Rewrite each listed file to a hidden temporary file and then rename it, so task retries are idempotent."""
    target_fs, folder = FileSystem.from_uri(target_uri)
    for source_uri in (
        uri for batch in batches for uri in batch["file_path"].to_pylist()
    ):
        source_fs, source_path = FileSystem.from_uri(source_uri)
        stem = source_path.rpartition("/")[2].partition(".")[0]
        name = f"{stem}-{xxhash.xxh64_hexdigest(source_uri.encode())}.warc.gz"
        temp_name = f".{uuid.uuid4().hex}"
        with (
            io.BufferedReader(
                source_fs.open_input_stream(source_path, None), READ_BYTES
            ) as source,
            target_fs.open_output_stream(
                f"{folder}/{temp_name}", None, READ_BYTES
            ) as archive,
            target_fs.open_output_stream(
                f"{folder}/{temp_name}{INDEX_SUFFIX}", None, READ_BYTES
            ) as index,
        ):
            record_count, error = _rewrite_archive(source, archive, index, level)
        for suffix in ("", INDEX_SUFFIX):
            target_fs.move(f"{folder}/{temp_name}{suffix}", f"{folder}/{name}{suffix}")
        yield pa.record_batch(
            {
                "source": [source_uri],
                "archive": [name],
                "records": [record_count],
                "damage": pa.array([error], pa.string()),
            }
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite and index each archive under ``source`` into the empty folder ``target``, one gzip member per record.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Record bytes and order are preserved. Returns
    one row per ``source`` with the new ``archive``, its number of ``records``, and any corruption error in ``damage``.
    All complete records before the corruption are kept. Both folders must be accessible to Arrow as well as Spark.
    """
    folder = Folder(spark, target).create()
    if not folder.holds_only():
        raise FileExistsError(f"{target} is not empty")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob_path(source))
    )
    paths = listing.select("_metadata.file_path").repartition(
        get_shuffle_partitions(listing)
    )
    return materialize(
        paths.mapInArrow(
            partial(
                _normalise_files, target_uri=quote(folder.uri(), ":/@"), level=level
            ),
            _SUMMARY,
        )
    )


def write_archives(
    pages: DataFrame, target: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Write pages as indexed archives to the empty folder ``target``. Returns the ``normalise_archives`` summary.

    The output of ``build_page_records`` is first staged as single-stream gzip files by Spark's writer, which commits
    each file exactly once even if tasks are retried.
    """
    records = build_page_records(pages, captured_at, min_revisit_bytes)
    with Workspace(pages.sparkSession) as workspace:
        staging_path = workspace.child("whole").path
        with workspace.releasing_shuffles():
            records.write.option("zlib.compress.level", "BEST_SPEED").text(
                staging_path, "gzip", _BLANK_LINE
            )
        return normalise_archives(pages.sparkSession, staging_path, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, byte ``offset`` and ``length``, ``record_type``, ``record_id`` and ``url``."""
    entries = spark.read.schema(_INDEX).json(
        escape_glob_path(folder), pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.col("_metadata.file_path")
    return entries.select(
        F.left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive"),
        *entries.columns,
    )


def _parse_record(member: memoryview) -> tuple[str | bytes | None, ...]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP))
    fields = _parse_header_fields(_read_next_header(stream))
    payload = stream.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(_END_OF_HTTP_HEADER.split(payload, maxsplit=1)[1:])
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-refers-to",
        "warc-target-uri",
        "page-id",
    )
    return *map(fields.get, field_names), payload


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _RECORDS.split(",")]
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        fs, path = FileSystem.from_uri(row["archive"])
        first, last = row["members"][0], row["members"][-1]
        with fs.open_input_file(path) as archive:
            data = memoryview(
                archive.read_at(
                    last["offset"] + last["length"] - first["offset"], first["offset"]
                )
            )
        members = (
            data[member["offset"] - first["offset"] :][: member["length"]]
            for member in row["members"]
        )
        *fields, payloads = zip(*map(_parse_record, members))
        yield pa.record_batch(
            [*(pa.array(field, pa.string()) for field in fields), pa.array(payloads)],
            column_names,
        )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, in byte ranges of a few megabytes.

    Returns ``record_type``, ``record_id``, ``refers_to_id``, ``url``, ``page_id`` (null in third-party archives) and
    ``payload``. For an HTTP record, the payload is the raw body after the HTTP header.
    """
    ranges = index.groupBy(
        "archive", F.expr(f"offset DIV {READ_BYTES}").alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members"))
    records = ranges.repartition(get_shuffle_partitions(index)).mapInArrow(
        _read_ranges, _RECORDS
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit with its response's ``columns`` and page id (``refers_to``), or nulls if unmatched."""
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = salted_lookup_join(
        records.filter(is_revisit).drop(*columns),
        responses,
        ["refers_to_id"],
        ["record_id"],
        "left",
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
