"""Per-entity state between sessions, and its incremental update from a batch of sessions.

Each slice of a history is first aggregated to a summary, in parallel. Cumulative windows over an
entity's few summaries then give its state at the start of every slice and after the last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.operators.decay import ExponentialDecay, LearningConfig
from loginlens.operators.population import cold_start, get_measure_column
from loginlens.operators.sequences import (
    SLICE_COLUMN,
    before,
    union_by_name,
    unbounded_frame,
    cumulative_frame,
)
from loginlens.runtime import materialize
from loginlens.sources.schemas import LONG, DOUBLE, STRING, TIMESTAMP, record

LAST_SESSION_SCHEMA = record(
    ts=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    resource_accessed=STRING,
    device_fingerprint=STRING,
)
ENTITY_STATE_SCHEMA = record(
    entity_id=STRING,
    entity_type=STRING,
    n_obs=LONG,
    last_session=LAST_SESSION_SCHEMA,
    hour=record(mean=DOUBLE, var=DOUBLE),
    duration=record(mean=DOUBLE, var=DOUBLE),
)
TRANSITION_STATE_SCHEMA = record(
    entity_id=STRING,
    previous_resource=STRING,
    resource_accessed=STRING,
    steps=LONG,
    weight=DOUBLE,
)

SLICE_KEY = ["entity_id", SLICE_COLUMN]
TRANSITION_KEY = ["previous_resource", "resource_accessed"]

# Saved state is treated as an extra slice that sorts before all the others.
_SAVED_SLICE = -1


@dataclass(frozen=True)
class EntityState:
    """The full-precision state needed to resume processing entity histories.

    ``entities`` has one row per entity (:data:`ENTITY_STATE_SCHEMA`). ``transitions`` has one per
    entity and resource transition (:data:`TRANSITION_STATE_SCHEMA`), with its count and its
    contribution to the resource's recency weight. A first session has a null previous resource.
    """

    entities: DataFrame
    transitions: DataFrame

    def where(self, condition: Column) -> EntityState:
        """Filter the state by a condition on ``entity_id``."""
        return EntityState(
            self.entities.where(condition), self.transitions.where(condition)
        )

    def opening_rows(self, measures: Sequence[str]) -> list[DataFrame]:
        """Convert this state to opening-state rows for single-slice histories."""
        slice_id = F.lit(0).alias(SLICE_COLUMN)
        state = F.struct("n_obs", "last_session", *measures)
        return [
            self.entities.select("entity_id", slice_id, state.alias("opening")),
            self.transitions.select(
                "entity_id",
                slice_id,
                *TRANSITION_KEY,
                F.col("weight").alias("opening_weight"),
                F.col("steps").alias("opening_steps_from"),
                F.col("steps").alias("opening_same_steps"),
            ),
        ]


class SliceSummaries:
    """Per-slice aggregates of ``sessions``, applied to ``saved_state`` or to a cold start.

    ``sessions`` are the rows of :class:`~loginlens.operators.history.History`, with their slice
    and ``learns`` columns, processed in ``order``. ``baselines`` is needed only to track
    ``measures``. ``habit_cols`` lists categorical columns whose values also get recency weights.
    """

    def __init__(
        self,
        sessions: DataFrame,
        order: Sequence[str],
        learning: LearningConfig,
        measures: Sequence[str],
        baselines: DataFrame | None,
        saved_state: EntityState | None,
        habit_cols: Sequence[str] = (),
    ):
        totals = materialize(
            _aggregate_transitions(sessions, order, learning, measures, habit_cols)
        )
        self._learning = learning
        self._habits = habit_cols
        self._totals = totals
        slices = _aggregate_slices(totals, measures, habit_cols)
        transitions = totals.select(SLICE_COLUMN, *TRANSITION_STATE_SCHEMA.names)
        if saved_state is not None:
            slice_id = F.lit(_SAVED_SLICE)
            slices = union_by_name(
                [slices, saved_state.entities.withColumn(SLICE_COLUMN, slice_id)]
            )
            transitions = union_by_name(
                [
                    transitions,
                    saved_state.transitions.withColumn(SLICE_COLUMN, slice_id),
                ]
            )
        if measures:
            slices = slices.join(baselines, "entity_type", "left")

        self._slices = materialize(_with_states(slices, learning, measures, habit_cols))
        # Slice offsets: the entity's session count at the start and end of each slice.
        self._places = self._slices.select(
            *SLICE_KEY,
            F.col("opening.n_obs").alias("start"),
            F.col("closing.n_obs").alias("end"),
            "total",
            F.col("opening.last_session.resource_accessed").alias("entered_from"),
        )
        self._transitions = transitions
        self._is_cold = saved_state is None

    def final_state(self) -> EntityState:
        """Return the state of every entity, saved or new, after its last slice."""
        remaining_steps = F.col("total") - F.col("end")
        # A slice covering a whole history is already final. After a cold start, the other slices
        # are few enough to broadcast.
        offsets = self._places.where((F.col("start") > 0) | (remaining_steps > 0))
        transitions = self._placed_transitions(
            F.broadcast(offsets) if self._is_cold else offsets
        )
        weight = F.col("weight") * F.coalesce(
            self._learning.faded(remaining_steps), F.lit(1.0)
        )
        last_slices = self._slices.where(F.col("is_last") & (F.col("total") > 0))
        return EntityState(
            last_slices.select("entity_id", "entity_type", "closing.*"),
            transitions.groupBy("entity_id", *TRANSITION_KEY)
            .agg(F.sum("steps").alias("steps"), F.sum(weight).alias("weight"))
            .where("steps > 0"),
        )

    def habit_gains(self) -> DataFrame:
        """Return each habit's value and final ``<name>_gain`` per group of an entity's sessions.

        Only slices followed by another slice need further decay, and there are few of those.
        """
        non_final = self._slices.where(
            ~F.col("is_last") & (F.col(SLICE_COLUMN) != _SAVED_SLICE)
        )
        ages = non_final.select(*SLICE_KEY, *(f"{name}_age" for name in self._habits))
        gains = {
            f"{name}_gain": F.col(f"{name}_gain")
            * F.coalesce(self._learning.faded(F.col(f"{name}_age")), F.lit(1.0))
            for name in self._habits
        }
        decayed = self._totals.join(F.broadcast(ages), SLICE_KEY, "left").withColumns(
            gains
        )
        return decayed.select("entity_id", *self._habits, *gains)

    def opening_rows(self) -> list[DataFrame]:
        """Return each slice's opening-state rows, limited to its own resources and transitions.

        A slice needs three subtotals from the preceding slices: the transition count out of a
        resource, the weight of a resource, and the transition count from one resource to another.
        """
        slice_cols = [*SLICE_KEY, "start", "end"]
        subtotal_keys = (["previous_resource"], ["resource_accessed"], TRANSITION_KEY)
        transitions = self._placed_transitions(self._places)
        totals = transitions.groupingSets(
            [slice_cols + columns for columns in subtotal_keys],
            *slice_cols,
            *TRANSITION_KEY,
        ).agg(
            (F.grouping("previous_resource") == 1).alias("from_anywhere"),
            F.sum("steps").alias("steps"),
            F.sum("weight").alias("gain"),
        )
        partition_cols = ["entity_id", "from_anywhere", *TRANSITION_KEY]
        window = Window.partitionBy(*partition_cols).orderBy(SLICE_COLUMN)
        decay = ExponentialDecay(self._learning, "end", partition_cols, [SLICE_COLUMN])
        weights = decay.with_sum(totals, "faded_gains", F.col("gain"))
        prev_weight = F.lag(F.col("faded_gains") + F.col("gain")).over(window)
        retention = self._learning.faded(F.col("start") - F.lag("end").over(window))
        steps = F.sum("steps").over(before(window))
        resources = weights.select(
            *SLICE_KEY,
            *TRANSITION_KEY,
            F.when(F.col("from_anywhere"), prev_weight * retention).alias(
                "opening_weight"
            ),
            F.when(F.col("resource_accessed").isNull(), steps).alias(
                "opening_steps_from"
            ),
            steps.alias("opening_same_steps"),
        )
        entities = self._slices.select(*SLICE_KEY, "opening").where("opening.n_obs > 0")
        return [entities, resources.where(F.col("opening_same_steps") > 0)]

    def _placed_transitions(self, offsets: DataFrame) -> DataFrame:
        entity_transitions = self._transitions.where(F.col("entity_id").isNotNull())
        return entity_transitions.join(offsets, SLICE_KEY, "left").withColumn(
            "previous_resource", F.coalesce("previous_resource", "entered_from")
        )


def _aggregate_transitions(
    sessions: DataFrame,
    order: Sequence[str],
    learning: LearningConfig,
    measures: Sequence[str],
    habit_cols: Sequence[str],
) -> DataFrame:
    """Sum session contributions to the end-of-slice state by slice, transition and habit values."""
    window = Window.partitionBy(*SLICE_KEY).orderBy(*order)
    preceding = before(window)
    whole_slice = unbounded_frame(window)
    learns = F.col("learns")
    value_exprs = {
        "step_value": F.when(learns, 1),
        **{
            f"{name}_value": F.when(learns, get_measure_column(name))
            for name in measures
        },
        **{
            f"{name}_value": F.when(learns & F.col(name).isNotNull(), 1)
            for name in habit_cols
        },
    }
    # Spark re-evaluates a window expression for every reference, so project each to a column first.
    window_exprs = {
        "is_first": F.count("step_value").over(preceding) == 0,
        "previous_resource": F.last(
            F.when(learns, F.col("resource_accessed")), True
        ).over(preceding),
        **{
            f"{name}_last": F.last(f"{name}_value", True).over(whole_slice)
            for name in measures
        },
    }
    for name in ("step", *measures, *habit_cols):
        count = F.count(f"{name}_value")
        window_exprs[f"{name}_age"] = (
            count.over(whole_slice) - count.over(preceding) - 1
        )

    def decayed_weight(name: str) -> Column:
        weight = learning.decay * learning.faded(F.col(f"{name}_age"))
        return F.when(F.col(f"{name}_value").isNotNull(), weight)

    # Group by these columns, since aggregating strings would force a sort-based aggregation.
    boundary_exprs = {
        "entity_type": F.when(learns & F.col("is_first"), F.col("entity_type")),
        "last_session": F.when(
            learns & (F.col("step_age") == 0), F.struct(*LAST_SESSION_SCHEMA.names)
        ),
    }
    group_cols = [
        *SLICE_KEY,
        *TRANSITION_KEY,
        *habit_cols,
        *boundary_exprs,
        *(f"{name}_last" for name in measures),
    ]
    sum_exprs = {
        "steps": learns.cast("int"),
        "weight": F.coalesce(decayed_weight("step"), F.lit(0.0)),
        **{f"{name}_gain": decayed_weight(name) for name in habit_cols},
    }
    for name in measures:
        value = F.col(f"{name}_value")
        last_value = F.col(f"{name}_last")
        shift = decayed_weight(name) * (value - last_value)
        sum_exprs[f"{name}_count"] = value.isNotNull().cast("int")
        sum_exprs[f"{name}_shift"] = shift
        sum_exprs[f"{name}_square"] = shift * (value - last_value)
    return (
        sessions.withColumns(value_exprs)
        .withColumns(window_exprs)
        .withColumns(boundary_exprs | sum_exprs)
        .groupBy(*dict.fromkeys(group_cols))
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )


def _aggregate_slices(
    transition_totals: DataFrame, measures: Sequence[str], habit_cols: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per slice, with a struct of batch statistics for each measure."""
    agg_exprs = [
        F.struct(
            F.max(f"{name}_last").alias("last"),
            *(
                F.sum(f"{name}_{stat}").alias(stat)
                for stat in ("count", "shift", "square")
            ),
        ).alias(f"{name}_values")
        for name in measures
    ]
    for name in habit_cols:
        non_null_steps = F.when(F.col(name).isNotNull(), F.col("steps")).otherwise(0)
        agg_exprs.append(F.sum(non_null_steps).alias(f"{name}_count"))
    return transition_totals.groupBy(*SLICE_KEY).agg(
        F.sum("steps").alias("n_obs"),
        F.max("entity_type").alias("entity_type"),
        F.max("last_session").alias("last_session"),
        *agg_exprs,
    )


def _with_states(
    slices: DataFrame,
    learning: LearningConfig,
    measures: Sequence[str],
    habit_cols: Sequence[str],
) -> DataFrame:
    """Compute the entity's ``opening`` and ``closing`` state for each slice.

    Rows also carry the entity's first observed type and ``total`` session count. A habit's
    ``<name>_age`` is the number of its non-null values in later slices.
    """
    window = Window.partitionBy("entity_id").orderBy(SLICE_COLUMN)
    cumulative = cumulative_frame(window)
    whole_history = unbounded_frame(window)

    def get_first_slice_value(value: Column) -> Column:
        return F.first(F.when(F.col("n_obs") > 0, value), ignorenulls=True).over(
            whole_history
        )

    window_exprs = {
        "entity_type": get_first_slice_value(F.col("entity_type")),
        "n_obs": F.sum("n_obs").over(cumulative),
        "last_session": F.last("last_session", ignorenulls=True).over(cumulative),
        "total": F.sum("n_obs").over(whole_history),
        "is_last": F.lead(SLICE_COLUMN).over(window).isNull(),
    }
    for name in measures:
        has_saved_state = name in slices.columns
        initial = (
            F.coalesce(name, cold_start(name)) if has_saved_state else cold_start(name)
        )
        n_values = F.coalesce(f"{name}_values.count", F.lit(0))
        window_exprs[f"{name}_start"] = get_first_slice_value(initial)
        window_exprs[f"{name}_step"] = F.sum(n_values).over(cumulative)
    for name in habit_cols:
        count = F.sum(f"{name}_count")
        window_exprs[f"{name}_age"] = count.over(whole_history) - count.over(cumulative)
    slices = slices.withColumns(window_exprs)
    for name in measures:
        slices = ExponentialDecay(
            learning, f"{name}_step", ["entity_id"], [SLICE_COLUMN]
        ).with_moments_after(
            slices, name, F.col(f"{name}_values"), F.col(f"{name}_start")
        )
    closing_state = F.struct("n_obs", "last_session", *measures)
    return slices.select(
        *SLICE_KEY,
        "entity_type",
        "total",
        "is_last",
        closing_state.alias("closing"),
        F.lag(closing_state).over(window).alias("opening"),
        *(f"{name}_age" for name in habit_cols),
    )
