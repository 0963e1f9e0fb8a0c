"""Small numeric expressions with explicit handling of nulls and zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | int, denominator: Column | int) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(F.lit(numerator), F.lit(denominator)), F.lit(0.0))


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip a value to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double to up to 15 ``decimals``, avoiding the slow decimal arithmetic of ``round``.

    Falls back to ``round`` only where scaling error could matter: near ties and for large values.
    """
    scale = 10.0**decimals
    nearest = F.rint(value * scale)
    use_fast_path = (F.abs(nearest) < 2.0**43) & (F.abs(value * scale - nearest) < 0.49)
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def precision_recall_f1(
    tp_col: str, predicted_col: str, actual_col: str
) -> dict[str, Column]:
    """Compute precision, recall and F1 from count columns. Undefined metrics default to 0."""
    return {
        "precision": safe_divide(F.col(tp_col), F.col(predicted_col)),
        "recall": safe_divide(F.col(tp_col), F.col(actual_col)),
        "f1": safe_divide(2 * F.col(tp_col), F.col(predicted_col) + F.col(actual_col)),
    }


def seeded_hash(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic pseudorandom 64-bit hash of ``key_cols``.

    Unlike ``rand``, it does not depend on row order, partitioning or task retries. Values in
    different namespaces are independent even when they share a seed.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)


def seeded_uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Scale :func:`seeded_hash` to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(namespace, seed, *key_cols), 11) / float(
        2**53
    )
