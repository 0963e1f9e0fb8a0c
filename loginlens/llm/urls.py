"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_HOST_STRIP_PATTERN = r"^.*@(www\d*\.)?|^www\d*\.|\.?(:80|:443|:)?\z"
_TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid)="


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no host."""
    return _extract_url_part(url, 2)


def reversed_host_key(host: Column) -> Column:
    """Convert ``a.example.org`` to ``org.example.a.``, so each parent domain's key is a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form shared by URLs that a web archive treats as equivalent.

    Strips the scheme, credentials, ``www``, default ports, tracking parameters and the fragment,
    and sorts the remaining query parameters. Returns null if the URL has no host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", path, query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
