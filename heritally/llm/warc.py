"""Read and write WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so it can be fetched by its offset and length in the file.
Tasks stream the files directly, one record at a time.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from heritally.llm.files import open_output_stream, locate
from heritally.llm.frames import Columns, map_batches, stage, encode_utf8
from heritally.operators.lookups import join_lookup

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, date string, "
    "payload_digest string, payload_bytes long, refers_to_record string, page_id string, refers_to string, "
    "payload binary"
)

# Constants defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_UNKNOWN_URL = "about:invalid"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files and return a manifest of those files.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response record and
    the rest as revisit records. Null ids sort first, and rows tied for the largest id are all responses. A
    missing URL defaults to ``about:invalid`` and a missing ``captured_at`` to the Unix epoch. Other columns
    are ignored.

    The manifest has ``file``, ``records`` and ``bytes`` columns. File names are unique, so nothing is
    overwritten. Use only the files in the manifest, as failed tasks may leave orphan files. Empty input
    produces no files.
    """
    seconds = lit(0) if captured_at is None else zeroifnull(unix_seconds(captured_at))
    captures = pages.select(
        "page_id",
        col("url").cast("string"),
        seconds.alias("seconds"),
        encode_utf8("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = stage(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url", "seconds")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records = join_lookup(captures, originals, "content", "left").select(
        struct("page_id", "url", "seconds").alias("capture"),
        original.alias("original"),
        "payload",
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        members = (
            zlib.compress(
                _serialize_record(*(value.as_py() for value in row)), wbits=_GZIP_WBITS
            )
            for row in rows
        )
        for first_member in members:
            file = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            file_bytes = 0
            with open_output_stream(file) as stream:
                for member in chain([first_member], members):
                    record_count, file_bytes = (
                        record_count + 1,
                        file_bytes + stream.write(member),
                    )
                    if file_bytes >= max_file_bytes:
                        break
            yield {"file": [file], "records": [record_count], "bytes": [file_bytes]}

    return stage(
        map_batches(records, write_files, "file string, records long, bytes long")
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the paths matching a glob pattern in a ``file`` column, as input for ``read_warc``."""
    return (
        spark.read.format("binaryFile").load(pattern).select(col("path").alias("file"))
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read each ``file`` into ``RECORD_SCHEMA`` rows. Files must use per-record gzip compression.

    ``payload`` is the HTTP body, or the whole block for non-HTTP records. Revisit records have a null payload;
    their ``payload_bytes`` and ``payload_digest`` describe the referenced payload. Digests are unprefixed base32
    SHA-1 and are verified for responses. A corrupt or truncated file raises instead of returning partial results.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch[0].to_pylist()):
            file_system, path = locate(file)
            with file_system.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    records.append(
                        {"file": file, "offset": offset, "length": length}
                        | _parse_record(record)
                    )
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield _as_columns(records)
                        records, buffered_bytes = [], 0
        if records:
            yield _as_columns(records)

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        files.select("file").repartition(num_partitions), read_files, RECORD_SCHEMA
    )


def fetch_record(file: str, offset: int, length: int) -> dict:
    """Fetch one record by its offset and length from the capture index, without reading the whole file."""
    file_system, path = locate(file)
    with file_system.open_input_file(path) as archive:
        return _parse_record(
            zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the referenced response, leaving it null if the response is missing."""
    referenced_ids = records.select("refers_to_record").distinct()
    responses = records.select(
        col("record_id").alias("refers_to_record"), col("payload").alias("original")
    )
    originals = responses.join(
        referenced_ids, "refers_to_record", "left_semi"
    ).dropDuplicates(["refers_to_record"])
    resolved = join_lookup(records, originals, "refers_to_record", "left")
    return resolved.withColumn("payload", coalesce("payload", "original")).drop(
        "original"
    )


def _serialize_record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _digest(payload)
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {"WARC-Type": "revisit" if original else "response"}
    field_names = "WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"
    fields.update(
        zip(field_names, _build_capture_metadata(digest, **capture), strict=True)
    )
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        fields.update(
            zip(field_names, _build_capture_metadata(digest, **original), strict=True)
        )
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields |= {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    return _serialize_header(_VERSION, fields) + block + _BLANK_LINE


def _build_capture_metadata(
    digest: str, page_id: object, url: str | None, seconds: int
) -> tuple[str, str, str, str | None]:
    """Return the record id, URI, date and page id as header values. The record id is deterministic across reruns."""
    uri = quote(url or _UNKNOWN_URL, _URL_PUNCTUATION)
    date = f"{(datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat()}Z"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {digest} {page_id}")
    return (
        f"<{record_id.urn}>",
        uri,
        date,
        None if page_id is None else quote(str(page_id)),
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError(
            f"a gzip member does not hold exactly one WARC record: {record[:200]!r}"
        )
    http_fields = {}
    payload = body[: -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = _split_header(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        digest = declared_digest or None
        size = (
            int(http_fields["content-length"])
            if "content-length" in http_fields
            else None
        )
    else:
        digest, size = _digest(payload), len(payload)
        if (
            fields["warc-type"] == "response"
            and algorithm == "sha1"
            and declared_digest.upper() != digest
        ):
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} does not match its digest"
            )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": page_id and unquote(page_id),
        "refers_to": refers_to and unquote(refers_to),
        "payload": payload,
    }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"the archive ends within the record at offset {offset}")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _as_columns(records: list[dict]) -> Columns:
    return {name: [record[name] for record in records] for name in records[0]}
