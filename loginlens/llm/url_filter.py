"""URL allowlist and blocklist matching, implemented as a sort-merge range join.

Reversing the host labels maps a domain and all its subdomains to one contiguous key interval. URLs
and rules are sorted together by key, and a sweep maintains a stack of the active rule intervals.
Neither side is broadcast, and a task holds only the rules of one host and its parent domains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.urls import (
    reversed_host_key,
    extract_host,
    lower_ascii,
    extract_path,
)
from loginlens.operators.sequences import SLICE_COLUMN, Sequences, union_by_name
from loginlens.runtime import staged

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_MIN_RANGE_ROWS = 200


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches a ``url`` on that host or its
    subdomains by path prefix. The longest match takes precedence; ties prefer the longer host, then
    block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path matches every
    path. Rules without a host or a known verdict are ignored, and the rest are deduplicated.
    Duplicate pages and pages with a null id are evaluated as usual, and extra columns are ignored.
    URLs are never truncated, and empty ``pages`` input returns an empty result.
    """
    url = F.make_valid_utf8("url")
    urls = staged(
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        ).withColumns(
            {
                "key": reversed_host_key(F.col("host")),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    # Ranges hold equal numbers of URLs, which spreads a hot host over many ranges to avoid skew.
    ranges = Sequences(urls, None, ("key", "row_no"), _MIN_RANGE_ROWS)
    events = union_by_name([ranges.sliced(), _replicate_rules_by_range(rules, ranges)])
    schema = urls.select("page_id", "host", "path").schema.toDDL()
    return (
        events.repartition(SLICE_COLUMN)
        .sortWithinPartitions(SLICE_COLUMN, "key", "row_no")
        .mapInArrow(_match_sorted_urls, f"{schema}, rule string, verdict string")
        .fillna({"verdict": default})
    )


def _replicate_rules_by_range(rules: DataFrame, ranges: Sequences) -> DataFrame:
    """Replicate each rule to every range its key interval overlaps. Rules sort before URLs."""
    host = lower_ascii(F.col("host"))
    rules = rules.where((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
        F.lit(-1).cast("long").alias("row_no"),
    )
    start_key = reversed_host_key(F.col("host"))
    # "/" follows "." in ASCII, so replacing the trailing dot gives the exclusive upper bound.
    end_key = F.overlay(start_key, F.lit("/"), F.length(start_key))
    ends = ranges.sliced(rules.distinct().withColumn("key", end_key))
    ends = ends.withColumnRenamed(SLICE_COLUMN, "last")
    starts = ranges.sliced(ends.withColumn("key", start_key))
    return starts.withColumn(
        SLICE_COLUMN, F.explode(F.sequence(SLICE_COLUMN, "last"))
    ).drop("last")


@dataclass
class _DomainRules:
    """Rules for one host: verdicts keyed by path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = BLOCK if self.verdicts.get(path) == BLOCK else verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield matches as (rule length, host length, rule, verdict), which sort by precedence."""
        for length in self.lengths:
            if verdict := self.verdicts.get(prefix := path[:length]):
                yield len(self.host + prefix), len(
                    self.host
                ), self.host + prefix, verdict


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    domain_stack: list[_DomainRules] = []
    current_range = None
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist()
            for name in (SLICE_COLUMN, "key", "host", "path", "verdict")
        )
        for range_id, key, host, path, verdict in zip(*columns):
            while domain_stack and (
                range_id != current_range or not key.startswith(domain_stack[-1].key)
            ):
                domain_stack.pop()
            current_range = range_id
            if verdict is None:
                matches = (
                    rule for domain in domain_stack for rule in domain.fitting(path)
                )
                best_matches.append(max(matches, default=(0, 0, None, None)))
            else:
                if not domain_stack or domain_stack[-1].key != key:
                    domain_stack.append(_DomainRules(key, host))
                domain_stack[-1].add(path, verdict)
        result = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        for index, name in ((2, "rule"), (3, "verdict")):
            result = result.append_column(
                name, pa.array([m[index] for m in best_matches], pa.string())
            )
        yield result
