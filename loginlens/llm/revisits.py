"""Resolve WARC revisit records to the original responses for unchanged pages.

When a server returns "304 Not Modified", the archive stores a revisit record without a payload.
The payload comes from the latest earlier full response for the same URL, provided that the
validators match. The stored headers are updated from the 304, as in an HTTP cache.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.urls import canonicalize_url
from loginlens.operators.salting import salted_left_join
from loginlens.operators.sequences import RunningAggregate, Sequences
from loginlens.runtime import staged

RESOLVED = "resolved"
NO_RESPONSE = "no_earlier_response"
MISMATCH = "validator_mismatch"
NO_VALIDATOR = "no_common_validator"

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): those that describe the stored
# payload, and hop-by-hop headers.
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
)
_CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_MIN_SLICE_ROWS = 250


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the parsed WARC records to its original response.

    Returns the revisit's ``record_id``, ``target_uri`` and ``captured_at``, an ``outcome``, and the
    ``original_id`` and ``original_captured_at`` of the latest strictly earlier full response with
    the same canonical URL. Only resolved revisits have merged ``headers`` and a ``payload``.

    A full response has status 200 and an id, and is not truncated. Timestamp ties are broken by the
    highest id. ETags are compared if both records have one, and Last-Modified dates otherwise.
    A revisit without a URL or timestamp matches no response. Duplicate revisits each produce a row,
    duplicate responses count once, payloads are never truncated, and other columns are ignored.
    Null and empty payloads pass through unchanged. The result is empty if there are no revisits.
    """
    is_full = (F.col("record_type") == "response") & (F.col("status") == 200)
    is_full &= F.col("record_id").isNotNull() & ~F.coalesce(
        "is_truncated", F.lit(False)
    )
    is_unmodified = F.col("profile").rlike("server-not-modified>?$") | (
        F.col("status") == 304
    )
    is_revisit = (F.col("record_type") == "revisit") & is_unmodified

    # Exclude payloads from the as-of join so they are shuffled only once, in the final join.
    captures = records.select(
        "record_id",
        "target_uri",
        "captured_at",
        "headers",
        F.when(is_full, True).when(is_revisit, False).alias("is_full"),
        F.monotonically_increasing_id().alias("row_no"),
    ).where(F.col("is_full").isNotNull())
    validated = staged(_validate_revisits(_attach_original_responses(captures)))
    payloads = records.select(
        F.when(is_full, F.col("record_id")).alias("payload_id"), "payload"
    )
    resolved = salted_left_join(validated, payloads, "payload_id", spread_by="row_no")
    return resolved.drop("payload_id", "row_no")


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name``, or null. ``name`` must be lower case."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def merge_304_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the updatable headers of a 304 response into the stored headers, by name."""
    hop_by_hop = F.lower(F.coalesce(header_value(incoming, "connection"), F.lit("")))

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        is_excluded = name.isin(*_PAYLOAD_HEADERS, *_CONNECTION_HEADERS)
        return ~is_excluded & ~F.array_contains(F.split(hop_by_hop, r"\s*,\s*"), name)

    def apply_updates(updates: Column) -> Column:
        def is_replaced(old: Column) -> Column:
            return F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter(stored, lambda old: ~is_replaced(old)), updates)

    # Bind the updates to a lambda argument so they are evaluated only once.
    return F.transform(F.array(F.filter(incoming, is_updatable)), apply_updates)[0]


def _attach_original_responses(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier full response for its URL, as ``original``."""
    url = F.when(
        F.col("captured_at").isNotNull(), canonicalize_url(F.col("target_uri"))
    )
    captures = staged(captures.withColumn("address", F.coalesce(url, F.lit(""))))
    is_candidate = F.col("is_full") & (F.col("address") != "")
    original = F.when(is_candidate, F.struct("record_id", "captured_at", "headers"))
    sort_keys = ("captured_at", "is_full", "record_id", "row_no")
    history = Sequences(captures, "address", sort_keys, _MIN_SLICE_ROWS)
    return history.with_running(original=RunningAggregate("nearest", original)).where(
        ~F.col("is_full")
    )


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    stored = F.col("original.headers")
    incoming = F.col("headers")
    # Conditional requests use weak ETag comparison, which ignores the "W/" prefix.
    old_etag, new_etag = (
        F.regexp_replace(header_value(headers, "etag"), "^W/", "")
        for headers in (stored, incoming)
    )
    old_date, new_date = (
        header_value(headers, "last-modified") for headers in (stored, incoming)
    )
    validators_match = F.coalesce(old_etag == new_etag, old_date == new_date)
    outcome = (
        F.when(F.col("original").isNull(), NO_RESPONSE)
        .when(validators_match, RESOLVED)
        .when(~validators_match, MISMATCH)
        .otherwise(NO_VALIDATOR)
    )
    is_resolved = F.col("outcome") == RESOLVED
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        F.when(is_resolved, merge_304_headers(stored, incoming)).alias("headers"),
        F.when(is_resolved, F.col("original.record_id")).alias("payload_id"),
        "row_no",
    )
