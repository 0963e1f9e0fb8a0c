"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loginlens.llm.revisits import (
    MISMATCH,
    NO_RESPONSE,
    NO_VALIDATOR,
    RESOLVED,
    resolve_revisits,
)
from loginlens.llm.urls import canonicalize_url
from loginlens.llm.warc import parse_records, read_warc
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns

URL = "http://example.org/page"
LAST_MODIFIED_HEADER = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(kind, name, second, url, fields, status, headers, payload=b""):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    warc_date = (
        "never"
        if second is None
        else f"{datetime(2025, 3, 9, 2) + timedelta(0, second):%FT%TZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {warc_date}",
    ]
    header_lines += [
        f"warc-target-uri: {url}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(name, second, *headers, url=URL, status=200, fields=(), payload=None):
    payload = name.encode() if payload is None else payload
    return record("response", name, second, url, fields, status, headers, payload)


def revisit(name, second, *headers, url=URL):
    return record(
        "revisit",
        name,
        second,
        url,
        [PROFILE_HEADER_PREFIX + "server-not-modified"],
        304,
        headers,
    )


def resolved(spark, records):
    raw_df = spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    ).coalesce(2)
    return resolve_revisits(with_clashing_columns(parse_records(raw_df))).collect()


def test_resolution_matches_brute_force_with_skewed_urls(spark, either_way):
    rng = random.Random(22)
    captures = [
        (
            rng.randrange(150),
            f"r{n:03}",
            f"{URL}{max(rng.randint(-9, 9), 0)}",
            rng.randint(1, 2),
        )
        for n in range(600)
    ]
    responses, revisits = captures[:70], captures[70:]
    expected = []
    for second, record_id, url, etag in revisits:
        latest = max(
            (r for r in responses if r[0] < second and r[2] == url), default=None
        )
        outcome = (
            NO_RESPONSE if not latest else RESOLVED if latest[3] == etag else MISMATCH
        )
        original_id = latest and latest[1]
        payload = original_id.encode() if outcome == RESOLVED else None
        expected.append((record_id, outcome, original_id, payload))

    records = [
        make_record(record_id, second, f'ETag: "{etag}"', url=url)
        for make_record, group in ((response, responses), (revisit, revisits))
        for second, record_id, url, etag in group
    ]
    actual = [
        (r.record_id, r.outcome, r.original_id, r.payload)
        for r in resolved(spark, records)
    ]
    assert sorted(actual) == expected


def test_matches_validators_against_full_responses_only(spark):
    records = [
        *[response("full", 10, 'ETag: "1"', LAST_MODIFIED_HEADER)] * 2,
        response("error", 11, 'ETag: "1"', status=500),
        response("cut", 12, 'ETag: "1"', fields=["WARC-Truncated: length"]),
        response("undated", None, 'ETag: "1"'),
        response("nowhere", 1, 'ETag: "1"', url=""),
        record(
            "revisit",
            "same digest",
            20,
            URL,
            [PROFILE_HEADER_PREFIX + "identical-payload-digest"],
            200,
            [],
        ),
        None,
        b"",
        b"\xff not a record",
    ]
    cases = [
        (
            revisit(
                "weak", 20, 'etag: W/"1"', url="HTTPS://www.Example.org:443/page#x"
            ),
            RESOLVED,
        ),
        *[(revisit("by date", 20, LAST_MODIFIED_HEADER), RESOLVED)] * 2,
        (revisit("tag beats date", 20, 'ETag: "2"', LAST_MODIFIED_HEADER), MISMATCH),
        (
            revisit("other date", 20, LAST_MODIFIED_HEADER.replace("2025", "2024")),
            MISMATCH,
        ),
        (revisit("bare", 20), NO_VALIDATOR),
        (revisit("same time", 10, 'ETag: "1"'), NO_RESPONSE),
        (revisit("no time", None, 'ETag: "1"'), NO_RESPONSE),
        (revisit("no address", 20, 'ETag: "1"', url=""), NO_RESPONSE),
    ]
    rows = resolved(spark, records + [raw_record for raw_record, _ in cases])
    assert len(rows) == len(cases)
    for row in rows:
        id_header = f"ID: {row.record_id}\r".encode()
        assert {
            outcome for raw_record, outcome in cases if id_header in raw_record
        } == {row.outcome}
        assert row.payload == (b"full" if row.outcome == RESOLVED else None)


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\nmore"
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: x\r\n y",
    ]
    revisit_headers = [
        'ETag: "1"',
        "Content-Length: 0",
        "set-cookie: c",
        "set-cookie: d",
        "Age: 3",
    ]
    revisit_headers += [
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Transfer-Encoding: chunked",
    ]
    (row,) = resolved(
        spark,
        [
            response("a", 0, *stored_headers, payload=payload),
            revisit("b", 1, *revisit_headers),
        ],
    )
    assert row.payload == payload
    assert row.original_captured_at == datetime(2025, 3, 9, 2)
    assert [": ".join(header) for header in row.headers] == [
        "Content-Length: 9",
        "Server: x y",
        'ETag: "1"',
        "set-cookie: c",
        "set-cookie: d",
        "Age: 3",
    ]


def test_reads_uncompressed_gzipped_and_corrupt_files(spark, tmp_path):
    nested = response(
        "nested", 0, url="http://example.org/é", payload=response("inner", 0)
    )
    (tmp_path / "a.warc").write_bytes(
        nested + b"stray line\n" + revisit("b", 1) + nested[:-30]
    )
    gzip_members = [
        gzip.compress(raw_record)
        for raw_record in (response("c", 2, payload=b""), nested)
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip_members[0] + gzip_members[1][:-20])
    result_df = read_warc(spark, str(tmp_path)).select(
        "record_id", "target_uri", "status", "payload"
    )
    assert to_sorted_tuples(result_df.collect()) == [
        ("b", URL, 304, b""),
        ("c", URL, 200, b""),
        ("nested", "http://example.org/é", 200, response("inner", 0)),
    ]


@pytest.mark.parametrize(
    ("url", "canonical"),
    [
        ("HTTP://user@WWW.Example.org:80", "example.org/"),
        ("https://example.org./A?b=2&utm_source=x&a=1#top", "example.org/A?a=1&b=2"),
        ("https://example.org:8080/a?", "example.org:8080/a"),
        ("dns:example.org", None),
    ],
)
def test_canonicalizes_urls(spark, url, canonical):
    assert spark.range(1).select(canonicalize_url(F.lit(url))).first() == (canonical,)


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []) == []
