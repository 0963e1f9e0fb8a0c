"""Read and parse web archives in the WARC format."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.batches import CHUNK_BYTES

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into parsed records. Each task holds one file at a time."""

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in split_records(content.as_buffer()):
                records.append(record)
                if (n_bytes := n_bytes + len(record)) > CHUNK_BYTES:
                    yield pa.record_batch({"record": records})
                    records, n_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("content")
    return parse_records(files.mapInArrow(extract_records, "record binary"))


def split_records(content: bytes | pa.Buffer) -> Iterator[bytes]:
    """Yield a file's raw records, skipping lines outside records and a truncated final record."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        while header := stream.readline():
            if not header.startswith(b"WARC/"):
                continue
            while (line := stream.readline()).strip():
                header += line
            if length_match := _CONTENT_LENGTH.search(header):
                block = stream.read(int(length_match[1]))
                if len(block) == int(length_match[1]):
                    yield header + line + block


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Missing or malformed fields are null.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``captured_at`` (in UTC), ``profile``
    and ``is_truncated``, plus the HTTP response's ``status``, ``headers`` (an ordered array of
    ``name`` and ``value`` structs) and ``payload``.
    """
    # Decode as Latin-1 so that character offsets equal byte offsets.
    header_text = F.substring_index(F.decode("record", "ISO-8859-1"), _BLANK_LINE, 2)
    with_headers = raw_records.select(
        "record", F.split(header_text, _BLANK_LINE).alias("heads")
    ).select("record", F.get("heads", 0).alias("warc"), F.get("heads", 1).alias("http"))

    def extract_field(name: str) -> Column:
        value = F.regexp_extract("warc", rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])", 1)
        return F.nullif(
            F.make_valid_utf8(F.encode(value, "ISO-8859-1").cast("string")), F.lit("")
        )

    warc_bytes, http_bytes = (
        F.length(name) + len(_BLANK_LINE) for name in ("warc", "http")
    )
    payload_bytes = extract_field("Content-Length").try_cast("int") - http_bytes
    unfolded = F.regexp_replace("http", r"\r\n[ \t]+", " ")
    header_pattern = F.lit(r"\n([^\s:]+):[ \t]*((?:[^\r\n]*[^\s])?)")
    names, values = (
        F.regexp_extract_all(unfolded, header_pattern, group) for group in (1, 2)
    )
    return with_headers.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("record_type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp_ntz").alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Truncated").isNotNull().alias("is_truncated"),
        F.regexp_extract("http", r"\AHTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        F.substring("record", warc_bytes + http_bytes + 1, payload_bytes).alias(
            "payload"
        ),
    )
