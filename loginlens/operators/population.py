"""Population statistics per entity type, used as baselines for entities with little history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions.clock import to_calendar_date, login_hour
from loginlens.operators.decay import moments
from loginlens.operators.sequences import before, cumulative_frame
from loginlens.runtime import materialize, prepare_lookup_table
from loginlens.sources.schemas import LONG, DOUBLE, STRING, record

# Numeric session measures tracked in profiles.
MEASURES = ("hour", "duration")

# Minimum standard deviation of login hour and session duration for an entity type.
MIN_POPULATION_STD = {"hour": 0.5, "duration": 0.1}

HABIT_COLUMNS = ("resource_accessed", "auth_method", "geo_location")

POPULATION_SCHEMA = record(
    entity_type=STRING,
    sessions=LONG,
    hour_mean=DOUBLE,
    hour_std=DOUBLE,
    duration_mean=DOUBLE,
    duration_std=DOUBLE,
)


def get_measure_column(name: str) -> Column:
    """Return the column expression for one of the :data:`MEASURES`."""
    return login_hour() if name == "hour" else F.col("session_duration")


def compute_type_baselines(sessions: DataFrame) -> DataFrame:
    """Compute the session count and each measure's mean and sample standard deviation per type."""
    statistics = []
    for name in MEASURES:
        value = get_measure_column(name)
        statistics += [
            F.avg(value).alias(f"{name}_mean"),
            _apply_std_floor(name, F.stddev_samp(value)),
        ]
    return sessions.groupBy("entity_type").agg(
        F.count("*").alias("sessions"), *statistics
    )


def build_baseline_lookup(population: DataFrame) -> DataFrame:
    """Build a lookup table keyed by entity type, with a ``<name>_baseline`` struct per measure."""
    baselines = {
        f"{name}_baseline": F.struct(
            F.col(f"{name}_mean").alias("mean"), F.col(f"{name}_std").alias("std")
        )
        for name in MEASURES
    }
    return prepare_lookup_table(
        population.withColumns(baselines).select("entity_type", *baselines)
    )


def cold_start(name: str) -> Column:
    """Return a new entity's initial mean and variance. Both are null if its type has no mean."""
    mean = F.col(f"{name}_baseline.mean")
    std = F.col(f"{name}_baseline.std")
    return moments(mean, F.when(mean.isNotNull(), std * std))


def compute_daily_type_baselines(sessions: DataFrame) -> DataFrame:
    """Return :func:`compute_type_baselines` statistics per active day, using only prior days.

    Sessions are pre-aggregated by day, so each window partition holds one row per day.
    """
    daily_aggregates = [
        F.struct(
            F.count(get_measure_column(name)).alias("n"),
            F.avg(get_measure_column(name)).alias("mean"),
            F.var_pop(get_measure_column(name)).alias("var"),
        ).alias(name)
        for name in MEASURES
    ]
    daily_stats = sessions.groupBy("entity_type", to_calendar_date().alias("day")).agg(
        F.count("*").alias("sessions"), *daily_aggregates
    )
    window = Window.partitionBy("entity_type").orderBy("day")
    preceding_window = before(window)
    # Center on the first day's mean to avoid catastrophic cancellation in the variance.
    daily_stats = daily_stats.withColumns(
        {
            f"{name}_pivot": F.first(f"{name}.mean", ignorenulls=True).over(
                cumulative_frame(window)
            )
            for name in MEASURES
        }
    )
    statistics = [
        F.coalesce(F.sum("sessions").over(preceding_window), F.lit(0)).alias("sessions")
    ]
    for name in MEASURES:
        summary = F.col(name)
        reference_mean = F.col(f"{name}_pivot")
        shift = summary["mean"] - reference_mean
        n = F.sum(summary["n"]).over(preceding_window)
        mean_shift = F.try_divide(F.sum(summary["n"] * shift).over(preceding_window), n)
        sum_of_squares = F.sum(summary["n"] * (summary["var"] + shift * shift)).over(
            preceding_window
        )
        variance = F.try_divide(sum_of_squares - n * mean_shift * mean_shift, n - 1)
        statistics += [
            (reference_mean + mean_shift).alias(f"{name}_mean"),
            _apply_std_floor(name, F.sqrt(F.greatest(variance, F.lit(0.0)))),
        ]
    return daily_stats.select("entity_type", "day", *statistics)


def compute_type_frequencies(
    sessions: DataFrame, columns: tuple[str, ...] = HABIT_COLUMNS
) -> DataFrame:
    """Compute the count and relative frequency of each non-null value in ``columns`` per type."""
    counts = materialize(
        sessions.unpivot("entity_type", list(columns), "attribute", "value")
        .where(F.col("value").isNotNull())
        .groupBy("entity_type", "attribute", "value")
        .agg(F.count("*").alias("sessions"))
    )
    totals = counts.groupBy("entity_type", "attribute").agg(
        F.sum("sessions").alias("total")
    )
    return counts.join(
        prepare_lookup_table(totals), ["entity_type", "attribute"]
    ).select(*counts.columns, (F.col("sessions") / F.col("total")).alias("frequency"))


def _apply_std_floor(name: str, std: Column) -> Column:
    """Clamp ``std`` to its minimum. ``greatest`` skips nulls, so null also becomes the minimum."""
    return F.greatest(std, F.lit(MIN_POPULATION_STD[name])).alias(f"{name}_std")
