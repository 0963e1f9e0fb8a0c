"""Exponentially weighted sums, means and variances as plain window aggregates.

With ``keep = 1 - decay``, each new value ``x`` updates a moving mean and variance by::

    d = x - mean
    mean = mean + decay * d
    var = keep * (var + decay * d * d)

SQL window functions cannot express a recurrence. However, both unroll to a sum of terms
``t[j] * keep ** (i - j)``: a running sum of ``t[j] / keep ** j``, scaled by ``keep ** i``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loginlens.operators.sequences import before

# Scaling by powers of ``keep`` would overflow on a long history, so the exponent resets in every
# block of steps. Each block starts with a copy of the previous block's last rows. The overlap is
# long enough that older rows have a weight below this threshold and would be lost to rounding.
_NEGLIGIBLE_WEIGHT = 1e-36
_OVERLAPS_PER_BLOCK = 4


@dataclass(frozen=True)
class LearningConfig:
    """Learning rate and cold-start settings for entity profiles.

    ``decay`` is the weight of the latest session in every moving average. After ``cold_start``
    sessions, an entity is scored against its own baseline only.
    """

    decay: float = 0.15
    cold_start: int = 15

    def __post_init__(self):
        if not (0 < self.decay < 1 and self.cold_start > 0):
            raise ValueError(
                "The decay must lie between 0 and 1, and the cold start above 0."
            )

    @property
    def keep(self) -> float:
        """The fraction of a value's weight retained after one update."""
        return 1 - self.decay

    def faded(self, steps: Column) -> Column:
        """Return the fraction of a value's weight retained after ``steps`` updates."""
        return F.pow(F.lit(self.keep), steps)


def moments(mean: Column, variance: Column) -> Column:
    """Pack a moving mean and variance into a struct."""
    return F.struct(mean.alias("mean"), variance.alias("var"))


@dataclass(frozen=True)
class ExponentialDecay:
    """Decayed aggregates per ``partition`` in ``order``. The ``step`` column counts the updates."""

    learning: LearningConfig
    step: str
    partition: Sequence[str]
    order: Sequence[str]

    def with_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over preceding rows, each decayed by its age in steps."""
        return _drop_overlap_rows(
            self._in_blocks(df).withColumn(name, self._faded_sum(value))
        )

    def with_moments(
        self, df: DataFrame, name: str, value: Column, initial: Column
    ) -> DataFrame:
        """Add the moving ``<name>_mean`` and ``<name>_var`` of ``value`` over preceding rows."""
        df = self._in_blocks(df)
        initial_weight = self.learning.faded(F.col(self.step))
        deviation = value - F.col(f"{name}_mean")
        terms = {"mean": value / self.learning.keep, "var": deviation * deviation}
        for moment, term in terms.items():
            weighted_sum = self.learning.decay * self._faded_sum(term)
            df = df.withColumn(
                f"{name}_{moment}", initial_weight * initial[moment] + weighted_sum
            )
        return _drop_overlap_rows(df)

    def with_moments_after(
        self, df: DataFrame, name: str, batch: Column, initial: Column
    ) -> DataFrame:
        """Set ``name`` to the moments after applying each row's ``batch`` of values.

        ``step`` counts the values up to the end of the batch. ``batch`` is a struct of the value
        ``count``, the ``last`` value, and the decayed sums of the deviations from it (``shift``)
        and of the squared deviations (``square``). Centering on the last value avoids
        catastrophic cancellation in the subtraction below.
        """
        retention, initial_weight = map(
            self.learning.faded, (batch["count"], F.col(self.step))
        )

        def update_moment(moment: str, increment: Column) -> Column:
            increment = F.when(batch["count"] > 0, increment).otherwise(0.0)
            return (
                initial_weight * initial[moment]
                + self._faded_sum(increment)
                + increment
            )

        mean = update_moment("mean", (1 - retention) * batch["last"] + batch["shift"])
        mean_before = F.coalesce(
            F.lag("mean_after").over(self._in_order()), initial["mean"]
        )
        delta = F.col("mean_before") - batch["last"]
        shift = retention * delta + batch["shift"]
        variance = update_moment(
            "var", retention * delta * delta + batch["square"] - shift * shift
        )
        return _drop_overlap_rows(
            self._in_blocks(df)
            .withColumn("mean_after", mean)
            .withColumn("mean_before", mean_before)
            .withColumn(name, moments(F.col("mean_after"), variance))
            .drop("mean_after", "mean_before")
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        overlap = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, self.learning.keep))
        step = F.col(self.step)
        block_size = _OVERLAPS_PER_BLOCK * overlap
        blocks = F.sequence(
            F.floor(step / block_size), F.floor((step + overlap) / block_size)
        )
        return df.withColumn("block", F.explode(blocks)).withColumn(
            "step_in_block", step - F.col("block") * block_size
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.partition, "block").orderBy(*self.order)

    def _faded_sum(self, value: Column) -> Column:
        scale = self.learning.faded(F.col("step_in_block"))
        return (
            F.coalesce(F.sum(value / scale).over(before(self._in_order())), F.lit(0.0))
            * scale
        )


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("step_in_block") >= 0).drop("block", "step_in_block")
