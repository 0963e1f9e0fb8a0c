"""Resource transition probabilities and unaccessed resources per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.history import with_previous
from loginlens.runtime import staged


def build_transition_table(sessions: DataFrame) -> DataFrame:
    """Compute resource-to-resource transition counts and probabilities per entity."""
    source_keys = ["entity_id", "from_resource"]
    transitions = staged(
        with_previous(sessions, "resource_accessed")
        .where(F.col("previous").isNotNull())
        .groupBy(
            "entity_id",
            F.col("previous.resource_accessed").alias("from_resource"),
            F.col("resource_accessed").alias("to_resource"),
        )
        .agg(F.count("*").alias("steps"))
    )
    outgoing_totals = transitions.groupBy(*source_keys).agg(
        F.sum("steps").alias("leaving")
    )
    return transitions.join(staged(outgoing_totals), source_keys).select(
        *transitions.columns, (F.col("steps") / F.col("leaving")).alias("probability")
    )


def find_unaccessed_resources(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog resources that each entity has never accessed.

    Only names in the catalog are collected, so each entity's array is bounded by the catalog size.
    """
    resource_name = F.col("resource_name")
    all_resources = catalog.agg(F.sort_array(F.collect_set(resource_name))).scalar()
    sensitive_resources = (
        catalog.where("is_sensitive").agg(F.collect_set(resource_name)).scalar()
    )
    accessed = (
        log.join(catalog, F.col("resource_accessed") == resource_name, "left")
        .groupBy("entity_id")
        .agg(F.collect_set(resource_name).alias("touched"))
    )
    return accessed.select(
        "entity_id", F.array_except(all_resources, "touched").alias("unseen")
    ).select(
        "*",
        F.size("unseen").cast("long").alias("unseen_count"),
        F.size(F.array_intersect("unseen", sensitive_resources))
        .cast("long")
        .alias("sensitive_unseen"),
    )
