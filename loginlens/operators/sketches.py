"""Approximate distinct counts with HyperLogLog: one pass, fixed memory, duplicate-insensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.clock import floor_to_minutes
from loginlens.operators.features import filter_failed_logins
from loginlens.runtime import staged

# 2 ** 13 registers give a standard error of about 1.2%; small sets stay sparse and nearly exact.
_LOG2_REGISTERS = 13


def estimate_distinct_count(value: Column) -> Column:
    """Build an aggregate expression that estimates the number of distinct non-null values."""
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _LOG2_REGISTERS))


def estimate_entity_cardinalities(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct resources, devices and source IPs per entity."""
    return log.groupBy("entity_id").agg(
        estimate_distinct_count(F.col("resource_accessed")).alias("resources"),
        estimate_distinct_count(F.col("device_fingerprint")).alias("fingerprints"),
        estimate_distinct_count(F.col("source_ip")).alias("addresses"),
    )


def estimate_ip_fanout(log: DataFrame) -> DataFrame:
    """Estimate the distinct accounts tried per source IP, for each hour it had a failed login.

    The log is filtered to those hours first, so most rows are never added to a sketch.
    """
    entity_id = F.col("entity_id")
    join_keys = ["source_ip", "hour_start"]
    attempts = log.withColumn("hour_start", floor_to_minutes(60))
    failure_hours = staged(filter_failed_logins(attempts).select(*join_keys).distinct())
    return (
        attempts.join(failure_hours, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            estimate_distinct_count(entity_id).alias("entities"),
            estimate_distinct_count(F.when(~F.col("auth_success"), entity_id)).alias(
                "failed_entities"
            ),
        )
    )
