"""Salted lookup join that handles skewed join keys regardless of the Spark session's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.sequences import MIN_SLICE_ROWS_SETTING
from loginlens.runtime import MAX_BROADCAST_ROWS

_MIN_ROWS_PER_SALT = 250


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``join_key``, matching at most one lookup row per row.

    Rows with a hot key are salted by a hash of ``spread_by``, and the lookup row is replicated for
    each salt. ``df`` is first scanned twice to find the hot keys, so it should be materialized.
    """
    spark = df.sparkSession
    min_rows_per_salt = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_ROWS_PER_SALT))
    )
    # Fewer than MAX_BROADCAST_ROWS keys can exceed this count, so hot keys are safe to broadcast.
    rows_per_salt = max(min_rows_per_salt, df.count() / MAX_BROADCAST_ROWS)
    hot_keys = (
        df.groupBy(join_key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("n_salts"))
        .where(F.col(join_key).isNotNull() & (F.col("n_salts") > 1))
    )
    hot_keys = F.broadcast(spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema))
    n_salts = F.coalesce("n_salts", F.lit(1))
    row_hash = F.xxhash64(spread_by)
    salt = F.when(F.col(join_key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, n_salts)
    )
    salted_df = (
        df.join(hot_keys, join_key, "left").withColumn("salt", salt).drop("n_salts")
    )
    replicated_lookup_df = (
        lookup_df.join(hot_keys, join_key, "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("n_salts")
        .dropDuplicates([join_key, "salt"])
    )
    return salted_df.join(replicated_lookup_df, [join_key, "salt"], "left").drop("salt")
